"""Jobs that profile the building data, producing individual tables or a full report."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakesift.functions.sql_text import is_in
from quakesift.operators.association import (
    build_contingency_tables,
    pairwise_chi_squared,
)
from quakesift.operators.columns import union_tables
from quakesift.operators.correlation import correlation_matrix, rank_correlations
from quakesift.operators.distributions import histogram
from quakesift.operators.frequencies import value_counts, value_shares
from quakesift.operators.ordering import head_rows, select_rank_range
from quakesift.operators.profile import (
    approximate_profile,
    distinct_rows,
    duplicate_summary,
    missing_indicators,
    missing_patterns,
    profile_columns,
    raise_alerts,
)
from quakesift.plans.buildings import labelled_buildings
from quakesift.runtime import materialize_aggregate, stash, run_concurrently
from quakesift.schema import (
    CATEGORY_COLUMNS,
    FEATURE_COLUMNS,
    FLAG_COLUMNS,
    GRADE_COLUMN,
    KEY_COLUMN,
    MEASURE_COLUMNS,
    REGION_COLUMNS,
)
from quakesift.sources.store import Store
from quakesift.sources.tables import read_table

PROFILED_COLUMNS = [*FEATURE_COLUMNS, GRADE_COLUMN]
# Region ids are excluded: they are stored as numbers but are categorical.
NUMERIC_COLUMNS = [*MEASURE_COLUMNS, *FLAG_COLUMNS, GRADE_COLUMN]
PREVIEW_ROWS = 10

# Per-column thresholds for each alert type. An alert fires when its metric exceeds the threshold.
ALERT_THRESHOLDS = {
    "missing": dict.fromkeys(PROFILED_COLUMNS, 0),
    "imbalanced": dict.fromkeys(CATEGORY_COLUMNS + FLAG_COLUMNS, 0.9)
    | {GRADE_COLUMN: 0.5},
    "high_cardinality": dict.fromkeys(REGION_COLUMNS + CATEGORY_COLUMNS, 20),
    "outliers": dict.fromkeys(MEASURE_COLUMNS, 0),
    "high_correlation": dict.fromkeys(MEASURE_COLUMNS, 0.5),
}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact column statistics for the labelled buildings in a single pass."""
    counts = materialize_aggregate(
        value_counts(labelled_buildings(spark, data_dir), PROFILED_COLUMNS)
    )
    return profile_columns(counts, NUMERIC_COLUMNS).drop("outlier_share")


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training buildings cheaply, with approximate distinct counts and quartiles."""
    return approximate_profile(
        read_table(spark, data_dir, "train_values"), MEASURE_COLUMNS
    )


def profile_alerts(
    spark: SparkSession, data_dir: str, *, thresholds: Mapping = ALERT_THRESHOLDS
) -> DataFrame:
    """Flag columns with missing values, imbalance, outliers, high cardinality or high correlation before modelling."""
    labelled_df = labelled_buildings(spark, data_dir)
    profile_df = profile_columns(
        materialize_aggregate(value_counts(labelled_df, PROFILED_COLUMNS)),
        MEASURE_COLUMNS,
    )
    return raise_alerts(
        profile_df, correlation_matrix(labelled_df, MEASURE_COLUMNS), thresholds
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and missing cells in the training and scoring features, per table."""
    table_names = ("train_values", "test_values")
    summaries = {
        name: duplicate_summary(read_table(spark, data_dir, name), FEATURE_COLUMNS)
        for name in table_names
    }
    return union_tables(summaries, "table_name")


def _summary_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    def select_pairwise_metric(table_name: str, metric: str) -> DataFrame:
        pairs = tables[table_name].where("column_a <> column_b")
        return pairs.selectExpr(
            "column_a AS column_name", "column_b AS item", f"{metric} AS value"
        )

    def unpivot_metrics(metrics_df: DataFrame) -> DataFrame:
        return metrics_df.unpivot("column_name", None, "item", "value")

    sections = {
        "overview": unpivot_metrics(
            tables["overview"].selectExpr("'*' AS column_name", "*")
        ),
        "column": unpivot_metrics(tables["columns"].drop("top_value")),
        "pearson": select_pairwise_metric("pearson", "correlation"),
        "spearman": select_pairwise_metric("rank_correlations", "spearman"),
        "kendall": select_pairwise_metric("rank_correlations", "kendall"),
        "cramers_v": select_pairwise_metric("associations", "cramers_v"),
        "missing_together": select_pairwise_metric("missing_together", "correlation"),
        "missing_pattern": tables["missing_patterns"].selectExpr(
            "'*' AS column_name",
            "array_join(missing_columns, ',') AS item",
            "rows AS value",
        ),
        "alert": tables["alerts"].toDF("column_name", "item", "value"),
    }
    return union_tables(sections, "section").where("value IS NOT NULL")


def full_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all data profiling tables, and return their summary metrics in long format.

    The tables are ``overview``, ``columns``, ``values``, ``histograms``, ``interactions`` (joint counts of each pair
    of measures), ``pearson``, ``rank_correlations`` (Spearman and Kendall), ``associations`` (chi-squared and
    Cramer's V), ``missing_patterns``, ``missing_together`` (nullity correlation), ``sample`` (the first rows by id),
    ``duplicates`` (the most frequent duplicate rows) and ``alerts``.
    """
    labelled_df = stash(labelled_buildings(spark, data_dir, all_cores=True))
    ordinal_columns = [*MEASURE_COLUMNS, GRADE_COLUMN]
    counts, interactions, pearson, associations = run_concurrently(
        spark,
        [
            lambda: materialize_aggregate(value_counts(labelled_df, PROFILED_COLUMNS)),
            lambda: materialize_aggregate(
                build_contingency_tables(labelled_df, ordinal_columns)
            ),
            lambda: materialize_aggregate(
                correlation_matrix(labelled_df, ordinal_columns)
            ).frame,
            lambda: pairwise_chi_squared(
                labelled_df, [*CATEGORY_COLUMNS, *FLAG_COLUMNS, GRADE_COLUMN]
            ),
        ],
    )
    profile_df = materialize_aggregate(profile_columns(counts, NUMERIC_COLUMNS)).frame
    duplicates_df = distinct_rows(
        labelled_df, PROFILED_COLUMNS, F.min(KEY_COLUMN).alias(KEY_COLUMN)
    ).where("copies > 1")
    tables = {
        "overview": duplicate_summary(labelled_df, PROFILED_COLUMNS).selectExpr(
            "*", f"{len(PROFILED_COLUMNS)} AS table_columns"
        ),
        "columns": profile_df,
        "values": value_shares(counts),
        "histograms": histogram(
            counts.where(is_in("column_name", MEASURE_COLUMNS)), ["column_name"]
        ),
        "interactions": interactions.frame,
        "pearson": pearson,
        "rank_correlations": rank_correlations(interactions),
        "associations": associations,
        "missing_patterns": missing_patterns(labelled_df, FEATURE_COLUMNS),
        "missing_together": correlation_matrix(
            missing_indicators(labelled_df, FEATURE_COLUMNS), FEATURE_COLUMNS
        ),
        "sample": head_rows(labelled_df, KEY_COLUMN, PREVIEW_ROWS),
        "duplicates": select_rank_range(
            duplicates_df, [F.desc("copies"), KEY_COLUMN], 1, PREVIEW_ROWS, "row_no"
        ),
        "alerts": raise_alerts(
            profile_df,
            pearson.where(f"'{GRADE_COLUMN}' NOT IN (column_a, column_b)"),
            ALERT_THRESHOLDS,
        ),
    }
    return _summary_metrics(
        Store.for_job(spark, output_dir, "full_profile_report").write_all(tables)
    )
