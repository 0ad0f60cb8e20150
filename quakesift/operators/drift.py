"""Detect data drift by comparing column distributions between a training table and a scoring table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakesift.operators.columns import select_columns, union_tables
from quakesift.operators.frequencies import pivot_value_counts
from quakesift.operators.ordering import with_group_total
from quakesift.runtime import materialize_aggregate


def compare_distributions(
    training_df: DataFrame, scoring_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the row count and share of each column's values, including null, in both tables."""
    splits = {
        "training": select_columns(training_df, columns),
        "scoring": select_columns(scoring_df, columns),
    }
    count_columns = {split: f"{split}_rows" for split in splits}
    counts = materialize_aggregate(
        pivot_value_counts(
            union_tables(splits, "_side"), columns, "_side", count_columns
        )
    )
    for split in splits:
        counts = with_group_total(
            counts, ["column_name"], f"{split}_rows", f"{split}_total"
        )
    share_exprs = [
        f"try_divide({split}_rows, {split}_total) AS {split}_share" for split in splits
    ]
    return counts.frame.selectExpr(
        "column_name", "value", "training_rows", "scoring_rows", *share_exprs
    )


def find_unmatched_values(comparison_df: DataFrame) -> DataFrame:
    """Return the non-null values that occur in only one table, with their row count and share in that table."""
    return comparison_df.where(
        "value IS NOT NULL AND least(training_rows, scoring_rows) = 0"
    ).selectExpr(
        "column_name",
        "value",
        "IF(training_rows > 0, 'training', 'scoring') AS only_in",
        "training_rows + scoring_rows AS rows",
        "greatest(training_share, scoring_share) AS share",
    )


def total_variation_distance(comparison_df: DataFrame) -> DataFrame:
    """Compute each column's total variation distance: 0 if identical, 1 if disjoint, null if either table is empty."""
    return comparison_df.groupBy("column_name").agg(
        F.expr("count_if(training_rows > 0) AS training_distinct"),
        F.expr("count_if(scoring_rows > 0) AS scoring_distinct"),
        F.expr("count_if(training_rows > 0 AND scoring_rows > 0) AS shared_distinct"),
        F.expr("sum(abs(training_share - scoring_share)) / 2 AS shift"),
    )
