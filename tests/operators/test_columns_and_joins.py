import math
import re

import pytest
from pyspark.sql import functions as F

from quakesift.functions.sql_text import literal
from quakesift.operators import columns
from quakesift.operators.joins import fill_template, lookup_join, require_unique_key
from quakesift.runtime import measure_size
from quakesift.schema import GRADE_LABELS
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import (
    with_large_table_strategy,
    assert_same_rows,
    with_both_strategies,
    get_physical_plan,
)

pytestmark = pytest.mark.side_by_side


def test_sql_literals_round_trip(spark):
    values = [*EDGE_CASE_STRINGS, None, True, -(2**63), 0.1, 1e-320, -math.inf]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )


@pytest.mark.parametrize(
    "use_unknown_column",
    [
        lambda df: columns.select_columns(df, ["typo"]),
        lambda df: columns.drop_columns(df, ["typo"]),
        lambda df: columns.rename_columns(df, {"typo": "x"}),
        lambda df: columns.fill_missing(df, {"typo": 0}),
    ],
)
def test_unknown_column_raises(spark, use_unknown_column):
    with pytest.raises(ValueError, match="typo"):
        use_unknown_column(spark.range(1))


def test_rename_columns_by_position_or_name(spark):
    df = spark.sql("SELECT 1 AS `a.b`, 2 AS c")
    assert columns.rename_columns(df, ["x", "y"]).columns == ["x", "y"]
    assert columns.rename_columns(df, {"a.b": "c", "c": "a.b"}).columns == ["c", "a.b"]
    with pytest.raises(ValueError, match="different column names"):
        columns.rename_columns(df, {"a.b": "C"})


def test_unmapped_values_become_null(spark):
    recoded_df = columns.recode_values(
        spark.range(1, 5), "id", GRADE_LABELS, into="name"
    )
    assert_same_rows(recoded_df, [(1, "Low"), (2, "Medium"), (3, "High"), (4, None)])


def test_fill_and_filter_treat_nan_as_missing(spark):
    df = spark.createDataFrame(
        [(1, 5.0), (2, math.nan), (3, None), (4, 3.0)], "id int, x double"
    )
    filled_df = columns.fill_missing(df, {"x": 0}, count_into="filled")
    assert_same_rows(filled_df, [(1, 5.0, 0), (2, 0.0, 1), (3, 0.0, 1), (4, 3.0, 0)])
    assert_same_rows(columns.threshold_filter(df, "x", ">", 3), [(1, 5.0)])


@pytest.mark.parametrize(
    "keys, message", [([1, 2, 2], r"2 \(2 rows\)"), ([1, None], "null")]
)
def test_duplicate_or_null_key_raises_with_examples(spark, keys, message):
    with pytest.raises(ValueError, match=f"repeated id: {message}"):
        require_unique_key(
            spark.createDataFrame([(key,) for key in keys], "id int"), "id", "people"
        )


def test_fill_template_joins_on_key(spark):
    template_df = spark.createDataFrame([(3, 1), (1, 1)], "id int, grade int")
    predictions_df = spark.createDataFrame([(1, 2), (2, 3)], "id int, grade int")
    assert_same_rows(
        fill_template(template_df, predictions_df, "id"), [(1, 2), (3, None)]
    )


@with_both_strategies
def test_lookup_join_matches_left_join(spark):
    df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = spark.range(0, 600).selectExpr("id AS key", "string(id) AS found")
    expected = df.join(lookup_df, "key", "left").select("id", "key", "found")
    assert_same_rows(lookup_join(df, measure_size(lookup_df), ["key"]), expected)


@pytest.mark.parametrize("hot_key", ["7L", "bigint(NULL)"])
@with_large_table_strategy
def test_large_lookup_is_not_broadcast_and_hot_key_is_spread_across_partitions(
    spark, hot_key
):
    df = spark.range(0, 3200, numPartitions=32).selectExpr(
        f"IF(id >= 0, {hot_key}, id) AS key"
    )
    spark.conf.set("spark.sql.adaptive.enabled", False)
    joined_df = lookup_join(
        df,
        measure_size(spark.range(50).selectExpr("id AS key", "-id AS found")),
        ["key"],
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id(), "found").count().collect()
    )
    joins = set(re.findall(r"(\w+Join) \[(\w+)", get_physical_plan(joined_df)))
    assert joins == {("SortMergeJoin", "key"), ("BroadcastHashJoin", "_digest")}
    assert max(row["count"] for row in partition_counts) <= 3200 / 3
