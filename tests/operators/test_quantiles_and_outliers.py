import math

import numpy as np
import pytest
from quakesift.operators.frequencies import value_counts
from quakesift.operators.outliers import (
    Limit,
    first_violated_limit,
    iqr_filter,
    fit_outlier_limits,
    within_limits_sql,
)
from quakesift.operators.quantiles import (
    FIVE_NUMBER_SUMMARY,
    continuous_quantiles,
    summarise,
)
from quakesift.runtime import materialize_aggregate, create_small_df
from tests.support import assert_same_rows, with_both_strategies

pytestmark = pytest.mark.side_by_side


def numbers(spark, values):
    return create_small_df(
        spark, [(value,) for value in values], "x double"
    ).repartition(4)


def create_value_counts(spark, values):
    return materialize_aggregate(value_counts(numbers(spark, values), ["x"]))


def test_quartiles_are_interpolated(spark):
    summary_df = summarise(
        create_value_counts(spark, [4, 1, None, 3, 2]), ["column_name"]
    )
    assert_same_rows(
        summary_df, [("x", 4, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0)]
    )


@pytest.mark.parametrize("rows, tied", [(1, 0), (5_002, 0), (12_000, 6_001)])
@with_both_strategies
def test_continuous_quantiles_are_exact(spark, rows, tied):
    values = [*np.random.default_rng(rows).lognormal(size=rows).tolist(), *[0.7] * tied]
    actual = continuous_quantiles(
        numbers(spark, [*values, None, math.nan, math.inf]), "x", FIVE_NUMBER_SUMMARY
    )
    assert list(actual.values()) == pytest.approx(
        np.quantile(values, list(FIVE_NUMBER_SUMMARY.values())), rel=1e-14
    )


def test_iqr_filter_drops_boundary_and_missing_values(spark):
    df = numbers(spark, [-4, 1, 2, 3, 4, 5, 6, 7, 12, None, math.nan])
    assert_same_rows(iqr_filter(df, "x"), [(float(x),) for x in range(1, 8)])


def test_zero_iqr_drops_all_rows_unless_inclusive(spark):
    df = numbers(spark, [5, 5, 5, 5, 9])
    assert iqr_filter(df, "x").count() == 0
    assert iqr_filter(df, "x", inclusive=True).count() == 4


def test_all_null_column_has_no_outlier_bounds(spark):
    assert fit_outlier_limits(numbers(spark, [None]), [], ["x"]) == [Limit("x")]
    assert_same_rows(
        numbers(spark, [1]).select(first_violated_limit([Limit("x")])), [("x",)]
    )


@with_both_strategies
def test_outlier_limits_are_fitted_sequentially_on_filtered_rows(spark):
    df = spark.createDataFrame(
        [(1, 1), (2, 2), (3, 3), (4, 4), (5, 8), (100, 9)], "a int, b int"
    )
    assert (
        df.where(within_limits_sql(fit_outlier_limits(df, [], ["a", "b"]))).count() == 4
    )
