"""Outlier detection and removal for the labelled buildings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakesift.functions.sql_text import literal
from quakesift.operators.frequencies import value_counts
from quakesift.operators.outliers import (
    fence_report,
    first_violated_limit,
    fit_sequential_limits,
    limits_to_table,
    within_limits_sql,
    remaining_row_counts,
    tally,
    trim_repeatedly,
)
from quakesift.plans.buildings import (
    BUSINESS_RULES,
    TRIMMED_MEASURES,
    fit_limits,
    labelled_buildings,
)
from quakesift.runtime import materialize_aggregate, create_small_df
from quakesift.schema import GRADE_COLUMN, GRADES, KEY_COLUMN, MEASURE_COLUMNS
from quakesift.sources.store import Store


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's quartiles and IQR fences independently, and count rows inside, on and outside the fences."""
    return fence_report(
        materialize_aggregate(
            value_counts(labelled_buildings(spark, data_dir), MEASURE_COLUMNS)
        )
    )


def remove_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply two business rules and three sequential IQR filters, recording each row's first failure in ``dropped_by``.

    Writes ``survivors`` and ``dropped``, which share a schema, and the ``limits`` that were applied. The limits are
    fitted on the measures alone, so the features are joined and written only once.
    """
    store = Store.for_job(spark, output_dir, "remove_outliers")
    limits = fit_limits(labelled_buildings(spark, data_dir))
    store.write("limits", limits_to_table(spark, limits))
    flagged_df = labelled_buildings(spark, data_dir, all_cores=True).withColumn(
        "dropped_by", first_violated_limit(limits)
    )
    written_dfs = store.write_apart(
        flagged_df,
        F.expr("nvl2(dropped_by, 'dropped', 'survivors')"),
        ["dropped", "survivors"],
    )
    return (
        written_dfs["dropped"]
        .union(written_dfs["survivors"])
        .select(KEY_COLUMN, GRADE_COLUMN, *MEASURE_COLUMNS, "dropped_by")
    )


def outlier_chain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the limits of each outlier filter and its input and output row counts by grade."""
    counts = tally(
        labelled_buildings(spark, data_dir), [GRADE_COLUMN, *MEASURE_COLUMNS]
    )
    limits = fit_sequential_limits(counts, BUSINESS_RULES, TRIMMED_MEASURES)
    remaining_counts_df = counts.frame.select(
        *(
            remaining_row_counts(limits, f"{GRADE_COLUMN} = {g}").alias(f"left_{g}")
            for g in GRADES
        )
    )
    struct_exprs = [
        f"""named_struct('step_no', {step}, '{GRADE_COLUMN}', {grade}, 'column_name', '{limit.column}',
                         'lower_limit', double({literal(limit.lower)}), 'upper_limit', double({literal(limit.upper)}),
                         'rows_in', left_{grade}[{step - 1}], 'rows_kept', left_{grade}[{step}])"""
        for step, limit in enumerate(limits, 1)
        for grade in GRADES
    ]
    return remaining_counts_df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")


def trim_until_stable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Iteratively refit and apply the three IQR filters until no outliers remain, and report each pass.

    Regardless of the number of passes, the input is scanned twice: once to count and once to write ``survivors``.
    """
    steps = trim_repeatedly(labelled_buildings(spark, data_dir), TRIMMED_MEASURES)
    inliers_df = labelled_buildings(spark, data_dir, all_cores=True).where(
        within_limits_sql([step.limit for step in steps])
    )
    Store.for_job(spark, output_dir, "trim_until_stable").write("survivors", inliers_df)
    return create_small_df(
        spark,
        [
            (
                s.pass_no,
                s.limit.column,
                s.limit.lower,
                s.limit.upper,
                s.rows_in,
                s.rows_kept,
            )
            for s in steps
        ],
        "pass_no int, column_name string, lower_fence double, upper_fence double, rows_in bigint, rows_kept bigint",
    )
