import math
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quakesift.operators.frequencies import (
    group_shares,
    build_level_table,
    pivot_wide,
    value_counts,
)
from quakesift.operators.ordering import select_rank_range, running_totals, sort_rows
from quakesift.runtime import materialize_aggregate
from tests.support import assert_same_rows, with_both_strategies, get_physical_plan

pytestmark = pytest.mark.side_by_side


@with_both_strategies
def test_running_totals_match_window_sum(spark):
    rng = Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, f"g{i % 9}"]), i, rng.randrange(-5, 50))
        for i in range(500)
    ]
    df = spark.createDataFrame(rows, "team string, place int, score int")
    window = Window.partitionBy("team")
    expected = df.withColumns(
        {
            "x_upto": F.sum("score").over(window.orderBy(F.desc("place"))),
            "x_total": F.sum("score").over(window),
        }
    )
    assert_same_rows(
        running_totals(
            materialize_aggregate(df), ["team"], [F.desc("place")], {"x": "score"}
        ),
        expected,
    )


def test_select_rank_range_avoids_full_sort(spark):
    ranked_df = select_rank_range(spark.range(100), [F.desc("id")], 2, 4, "place")
    assert "TakeOrderedAndProject" in get_physical_plan(ranked_df)
    assert_same_rows(ranked_df, [(98, 2), (97, 3), (96, 4)])


def test_sort_rows_puts_nulls_last_and_breaks_ties(spark):
    df = spark.createDataFrame([(4, 1), (3, None), (2, 9), (1, 1)], "id int, x int")
    assert [row.id for row in sort_rows(df, "x", "id").collect()] == [2, 1, 4, 3]


def test_value_counts_handles_mixed_types(spark):
    rows = [
        (2**53, 0.5, "", True),
        (2**53 + 1, math.nan, None, True),
        (2**53, None, "", None),
    ]
    df = spark.createDataFrame(
        rows, "whole bigint, real double, `odd name` string, flag boolean"
    )
    counts_df = value_counts(df, ["odd name", "real", "whole", "flag"]).select(
        "column_name", "value", "rows"
    )
    expected = {
        "whole": {"9007199254740992": 2, "9007199254740993": 1, None: 0},
        "real": {"0.5": 1, None: 2},
        "odd name": {"": 2, None: 1},
        "flag": {"true": 2, None: 1},
    }
    assert_same_rows(
        counts_df,
        [(name, *item) for name, counts in expected.items() for item in counts.items()],
    )


def test_levels_follow_numeric_order(spark):
    df = spark.createDataFrame([(10,), (9,), (None,), (-1,), (9,)], "x int")
    assert_same_rows(
        build_level_table(df, ["x"]), [("x", 0, "-1"), ("x", 1, "9"), ("x", 2, "10")]
    )


def test_group_shares_divide_by_total_row_count(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    assert_same_rows(group_shares(df, ["k"]), [("a", 2, 0.5), ("b", 1, 0.25)])


def test_pivot_leaves_missing_cells_null_and_rejects_duplicates(spark):
    long_df = spark.createDataFrame(
        [("a", "x", 1), ("a", "y", 2), ("b", "y", 3)], "k string, c string, v int"
    )
    wide_df = pivot_wide(long_df, ["k"], "c", "v")
    assert wide_df.columns == ["k", "x", "y"]
    assert_same_rows(wide_df, [("a", 1, 2), ("b", None, 3)])
    with pytest.raises(Exception, match="occurs twice"):
        pivot_wide(long_df.union(long_df), ["k"], "c", "v").collect()
