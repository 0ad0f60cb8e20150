"""Streaming ingestion of raw CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakesift.plans.loading import parse_exports, split_valid_and_quarantine
from quakesift.sources.csv_lines import OK, SKIPPED
from quakesift.sources.store import Store
from quakesift.sources.tables import read_table_stream
from quakesift.streaming.runner import run_stream

_LINE_COUNT_CONDITIONS = {
    "lines": "true",
    "skipped": f"status = '{SKIPPED}'",
    "loaded": f"status = '{OK}'",
    "rejected": f"status NOT IN ('{OK}', '{SKIPPED}')",
}


def stream_survey_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: str | None = None,
) -> DataFrame:
    """Ingest raw CSV exports as a stream and count each file's skipped, loaded and rejected lines.

    Appends to ``buildings``, ``quarantine`` and ``line_counts``.
    """
    store = Store.for_job(spark, output_dir, "stream_survey_csv")

    def write_batch(parsed_df: DataFrame, batch_id: int) -> None:
        count_exprs = [
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _LINE_COUNT_CONDITIONS.items()
        ]
        store.write_all(
            split_valid_and_quarantine(parsed_df)
            | {"line_counts": parsed_df.groupBy("file_name").agg(*count_exprs)},
            batch_id,
        )

    run_stream(
        parse_exports(read_table_stream(spark, data_dir, "survey_csv_lines")),
        store,
        write_batch,
        follow,
    )
    total_exprs = [F.sum(name).alias(name) for name in _LINE_COUNT_CONDITIONS]
    return store.read_appended("line_counts").groupBy("file_name").agg(*total_exprs)
