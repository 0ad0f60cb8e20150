"""Sorting, ranking and running totals within groups that may be too large for one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakesift.operators.joins import lookup_join
from quakesift.runtime import Sized, materialize, materialize_aggregate
from quakesift.settings import ROWS_PER_TASK

SortOrder = Sequence[str | Column]


def sort_rows(
    df: DataFrame, column: str, tie_breaker: str, descending: bool = True
) -> DataFrame:
    """Sort by a column with nulls last. The unique ``tie_breaker`` makes the order deterministic."""
    return df.orderBy(
        F.desc_nulls_last(column) if descending else F.asc_nulls_last(column),
        tie_breaker,
    )


def select_rank_range(
    df: DataFrame, order_by: SortOrder, first: int, last: int, rank_column: str
) -> DataFrame:
    """Return the rows ranked ``first`` to ``last`` (1-based, inclusive). No task emits more than ``last`` rows."""
    if not 1 <= first <= last:
        raise ValueError(f"Ranks {first} to {last} are not a range that counts from 1")
    top_df = df.orderBy(*order_by).limit(last)
    return top_df.withColumn(
        rank_column, F.row_number().over(Window.orderBy(*order_by))
    ).where(F.col(rank_column) >= first)


def head_rows(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Return the rows with the smallest keys, numbered from 1 in ``row_no``."""
    return select_rank_range(df, [key], 1, num_rows, "row_no")


def with_group_total(
    table: Sized, group_by: Sequence[str], weight: str, total_column: str
) -> Sized:
    """Add each group's sum of ``weight`` to its rows, using a window for a small table and a join otherwise."""
    if table.fits_one_task:
        return table.derive(
            table.frame.withColumn(
                total_column, F.sum(weight).over(Window.partitionBy(*group_by))
            )
        )
    keyed_df = table.frame.withColumn("_group", F.struct(F.lit(True), *group_by))
    totals = materialize_aggregate(
        keyed_df.groupBy("_group").agg(F.sum(weight).alias(total_column))
    )
    return table.derive(lookup_join(keyed_df, totals, ["_group"]).drop("_group"))


def running_totals(
    table: Sized,
    group_by: Sequence[str],
    order_by: SortOrder,
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """For each named SQL expression, add its inclusive running sum ``<name>_upto`` and group total ``<name>_total``.

    A large table is range-partitioned by group and sort order. Each partition computes its own running sums, offset
    by the subtotals of the preceding partitions, so a group can be of any size.
    """
    aggs = {name: F.sum(F.expr(expression)) for name, expression in sum_exprs.items()}
    group_window = Window.partitionBy(*group_by)
    if table.fits_one_task:
        running_window = group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return table.frame.select(
            "*",
            *(
                agg.over(running_window).alias(f"{name}_upto")
                for name, agg in aggs.items()
            ),
            *(
                agg.over(group_window).alias(f"{name}_total")
                for name, agg in aggs.items()
            ),
        )

    spark = table.frame.sparkSession
    num_partitions = min(
        math.ceil(table.rows / ROWS_PER_TASK.get(spark)) + 1, ROWS_PER_TASK.get(spark)
    )
    # Checkpoint to pin the range boundaries, which Spark would otherwise resample for every downstream consumer.
    partitioned_df = materialize(
        table.frame.repartitionByRange(num_partitions, *group_by, *order_by).withColumn(
            "_piece", F.struct(F.spark_partition_id().alias("_range"), *group_by)
        )
    )
    subtotals = partitioned_df.groupBy("_piece").agg(
        *(agg.alias(f"_{name}") for name, agg in aggs.items())
    )
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select("*", "_piece.*").select(
        "_piece",
        *(
            F.coalesce(F.sum(f"_{name}").over(preceding_window), F.lit(0)).alias(
                f"{name}_upto"
            )
            for name in sum_exprs
        ),
        *(
            F.sum(f"_{name}").over(group_window).alias(f"{name}_total")
            for name in sum_exprs
        ),
    )
    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.join(offsets, "_piece")
        .withColumns(
            {
                f"{name}_upto": F.col(f"{name}_upto") + agg.over(running_window)
                for name, agg in aggs.items()
            }
        )
        .drop("_piece")
    )


def with_rank(
    table: Sized, group_by: Sequence[str], order_by: SortOrder, rank_column: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not have ties."""
    ranked_df = running_totals(table, group_by, order_by, {"_place": "1"})
    return ranked_df.withColumnRenamed("_place_upto", rank_column).drop("_place_total")
