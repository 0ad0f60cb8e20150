"""Streaming jobs over inspection reports: daily aggregates, newly labelled rows and incremental model scores."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakesift.operators.columns import union_tables
from quakesift.operators.joins import (
    find_hot_keys,
    filter_by_key_ranges,
    salt_join_inputs,
)
from quakesift.operators.latest import add_counts
from quakesift.plans.buildings import is_valid_grade
from quakesift.plans.evaluation import ESTIMATE_COLUMN, read_valid_estimates
from quakesift.plans.updates import PREVIOUS_GRADE, accept_reports
from quakesift.runtime import measure_size, materialize_aggregate, run_concurrently
from quakesift.schema import FEATURE_COLUMNS, GRADE_COLUMN, KEY_COLUMN
from quakesift.sources.ledger import BatchLog, cluster_by
from quakesift.sources.store import Store
from quakesift.sources.tables import read_table_stream
from quakesift.streaming.forms import read_deduplicated_forms
from quakesift.streaming.runner import run_stream


def _read_deduplicated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reports that have a timestamp and a valid grade, deduplicated by ``report_id``."""
    reports = read_table_stream(spark, data_dir, "grade_feed").where(
        f"graded_at IS NOT NULL AND {is_valid_grade()}"
    )
    return reports.dropDuplicates(["report_id"])


def stream_daily_grade_mix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: str | None = None,
) -> DataFrame:
    """Compute the grade distribution per inspection day. Late reports update the day of their event time.

    Rewrites ``daily_grade_mix`` on every micro-batch.
    """
    store = Store.for_job(spark, output_dir, "stream_daily_grade_mix")
    daily_counts = (
        _read_deduplicated_reports(spark, data_dir)
        .groupBy(F.expr("date(graded_at) AS graded_day"), GRADE_COLUMN)
        .agg(
            F.expr("count(*) AS reports"),
            F.expr(
                "count_if(received_at > graded_at + INTERVAL 24 HOURS) AS late_reports"
            ),
        )
    )

    def write_batch(totals: DataFrame, batch_no: int) -> None:
        share_expr = "reports / sum(reports) OVER (PARTITION BY graded_day) AS share"
        distribution = totals.selectExpr(
            "graded_day", GRADE_COLUMN, "reports", share_expr, "late_reports"
        )
        store.write("daily_grade_mix", distribution, batch_no)

    run_stream(daily_counts, store, write_batch, follow, output_mode="complete")
    return store.read("daily_grade_mix")


def _store_and_join_batch(
    batch_logs: Sequence[BatchLog], batch_df: DataFrame, batch_no: int
) -> DataFrame:
    """Store a batch of forms and reports, and join them on building and period where at least one side is new."""
    batch_keys = materialize_aggregate(batch_df.select("period", KEY_COLUMN).distinct())
    periods = materialize_aggregate(batch_keys.frame.select("period").distinct())

    def prepare_join_side(batch_log: BatchLog) -> tuple[DataFrame, DataFrame]:
        new_rows = batch_log.append(
            batch_df.dropna(subset=batch_log.order[-1]).select(batch_log.schema.names),
            batch_no,
        )
        period_rows = filter_by_key_ranges(
            batch_log.read(batch_no - 1), periods, "period"
        )
        earlier_rows = period_rows.join(
            batch_keys.for_join(), ["period", KEY_COLUMN], "semi"
        )
        rows = union_tables({"new": new_rows, "earlier": earlier_rows}, "arrival")
        return rows, batch_log.store.write(
            f"{batch_log.name}_lanes", find_hot_keys(rows, [KEY_COLUMN]), batch_no
        )

    join_sides = run_concurrently(
        batch_df.sparkSession,
        [partial(prepare_join_side, batch_log) for batch_log in batch_logs],
    )
    (forms, form_hot_keys), (reports, report_hot_keys) = join_sides
    # New reports join all forms; earlier reports join only new forms, so no pair is emitted twice.
    arrivals_to_join = F.expr(
        "IF(arrival = 'new', array('new', 'earlier'), array('new'))"
    )
    reports = reports.withColumn("arrival", F.explode(arrivals_to_join))
    forms, reports = salt_join_inputs(
        forms, reports, KEY_COLUMN, "survey_id", form_hot_keys, "form_lane"
    )
    reports, forms = salt_join_inputs(
        reports, forms, KEY_COLUMN, "report_id", report_hot_keys, "report_lane"
    )
    return forms.join(
        reports, [KEY_COLUMN, "period", "arrival", "form_lane", "report_lane"]
    )


def stream_attach_grades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: str | None = None,
    max_wait_hours: int = 168,
) -> DataFrame:
    """Join each incoming form to the reports for its building graded within ``max_wait_hours`` after the survey.

    Either side may arrive first, so both are stored, in ``forms`` and ``reports``, and a batch reads only the time
    buckets it affects. Each batch recomputes its hot keys, records them in ``forms_lanes`` and ``reports_lanes``, and
    salts them to spread the skew across tasks. Appends the matches, with the form's features, to ``labelled_forms``.
    """
    store = Store.for_job(spark, output_dir, "stream_attach_grades")
    deadline = f"surveyed_at + INTERVAL {max_wait_hours} HOURS"

    def period_expr(timestamp_expr: str) -> str:
        return f"bigint({timestamp_expr} - TIMESTAMP_NTZ'1970-01-01 00:00:00') DIV {max(max_wait_hours, 1) * 3600}"

    # Bucket time into periods as long as the maximum wait, so a report only joins forms from two periods.
    forms = (
        read_deduplicated_forms(spark, data_dir)
        .drop("received_at")
        .selectExpr(
            "*",
            f"explode(sequence({period_expr('surveyed_at')}, {period_expr(deadline)})) AS period",
        )
    )
    reports = (
        _read_deduplicated_reports(spark, data_dir)
        .drop("received_at")
        .withColumn("period", F.expr(period_expr("graded_at")))
    )
    log_specs = {
        "forms": ("survey_id", forms.schema),
        "reports": ("report_id", reports.schema),
    }
    batch_logs = [
        BatchLog(store, name, schema, ["period", KEY_COLUMN, id_column])
        for name, (id_column, schema) in log_specs.items()
    ]
    is_within_window = f"graded_at >= surveyed_at AND graded_at <= {deadline}"
    columns = [
        "survey_id",
        "report_id",
        KEY_COLUMN,
        GRADE_COLUMN,
        "bigint(graded_at - surveyed_at) AS wait_seconds",
    ]

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        matches = _store_and_join_batch(batch_logs, batch_df, batch_no).where(
            is_within_window
        )
        store.write(
            "labelled_forms", matches.selectExpr(*columns, *FEATURE_COLUMNS), batch_no
        )

    run_stream(
        forms.unionByName(reports, allowMissingColumns=True), store, write_batch, follow
    )
    return store.read_appended("labelled_forms").drop(*FEATURE_COLUMNS)


def stream_micro_f1(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: str | None = None,
) -> DataFrame:
    """Incrementally update each estimator's micro F1 as grades arrive and are corrected.

    Each batch applies a delta computed only from the buildings it grades or regrades. Writes ``estimates`` once,
    appends to ``accepted_reports`` and updates ``scores``.
    """
    store = Store.for_job(spark, output_dir, "stream_micro_f1")
    estimates = store.write(
        "estimates",
        cluster_by(read_valid_estimates(spark, data_dir), [KEY_COLUMN]),
        version=1,
    )

    def write_batch(reports: DataFrame, batch_no: int) -> None:
        grade_updates = measure_size(
            accept_reports(store, reports, batch_no).select(
                KEY_COLUMN, GRADE_COLUMN, PREVIOUS_GRADE
            )
        )
        totals = (
            filter_by_key_ranges(estimates, grade_updates, KEY_COLUMN)
            .join(grade_updates.for_join(), KEY_COLUMN)
            .groupBy("estimator")
            .agg(
                F.expr(f"count_if({PREVIOUS_GRADE} IS NULL) AS pairs"),
                F.expr(
                    f"count_if({ESTIMATE_COLUMN} = {GRADE_COLUMN}) - count_if({ESTIMATE_COLUMN} = {PREVIOUS_GRADE}) AS correct"
                ),
            )
        )
        if store.has("scores"):
            totals = add_counts(
                store.read("scores").drop("micro_f1"), totals, ["pairs", "correct"]
            )
        store.write(
            "scores", totals.selectExpr("*", "correct / pairs AS micro_f1"), batch_no
        )

    run_stream(
        read_table_stream(spark, data_dir, "grade_feed"), store, write_batch, follow
    )
    return store.read("scores")
