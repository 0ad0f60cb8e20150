from collections import Counter

import pytest

from quakesift.functions.draws import random_sort_key
from quakesift.operators.splits import exact_holdout, stable_holdout, with_folds
from quakesift.settings import ROWS_PER_TASK
from tests.support import assert_same_rows, with_both_strategies, to_sorted_rows

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize(
    "rows, held_out", [(0, 0), (1, 1), (11, 3), (15, 3), (30_001, 6_001)]
)
def test_exact_holdout_selects_lowest_random_sort_keys(spark, rows, held_out):
    df = spark.range(rows)
    spark.conf.set(ROWS_PER_TASK.name, 2)
    is_holdout = exact_holdout(df.repartition(7), ["id"], 0.2, seed=42)
    expected = df.orderBy(random_sort_key(["id"], 42, "holdout")).limit(held_out)
    assert_same_rows(df.where(is_holdout), expected)


def test_exact_holdout_supports_string_and_composite_keys(spark):
    df = spark.range(100).selectExpr(
        "string(id DIV 10) AS name", "int(id % 10) AS copy_no"
    )
    assert df.where(exact_holdout(df, df.columns, 0.07, seed=1)).count() == 7


def test_stable_holdout_depends_only_on_key_and_seed(spark):
    def collect_holdout(num_rows, seed):
        return set(
            to_sorted_rows(
                spark.range(num_rows).where(stable_holdout(["id"], 0.2, seed))
            )
        )

    large_holdout = collect_holdout(20_000, 42)
    assert (
        collect_holdout(500, 42)
        == {row for row in large_holdout if row[0] < 500}
        != collect_holdout(500, 43)
    )
    assert len(large_holdout) == pytest.approx(4_000, abs=200)


@with_both_strategies
def test_folds_are_stratified_and_evenly_sized(spark):
    df = spark.range(709).selectExpr(
        "id", "IF(id < 3, 'rare', IF(id < 106, 'some', 'most')) AS y"
    )
    assignments = to_sorted_rows(with_folds(df, ["id"], "y", folds=5, seed=42))
    assert len(assignments) == 709
    for classes in (["rare"], ["some"], ["most"], ["rare", "some", "most"]):
        fold_sizes = Counter(dict.fromkeys(range(5), 0))
        fold_sizes.update(fold for _, y, fold in assignments if y in classes)
        assert (
            len(fold_sizes) == 5
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
    spark.conf.set(ROWS_PER_TASK.name, 10)
    assert (
        to_sorted_rows(with_folds(df.repartition(3), ["id"], "y", folds=5, seed=42))
        == assignments
    )
