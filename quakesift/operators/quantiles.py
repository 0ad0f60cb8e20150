"""Exact, linearly interpolated quantiles for columns of any cardinality."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakesift.functions.scalars import is_finite
from quakesift.functions.sql_text import literal, quoted
from quakesift.operators.ordering import running_totals
from quakesift.runtime import Sized, materialize_aggregate

QUARTILES = {"q1": 0.25, "q3": 0.75}
FIVE_NUMBER_SUMMARY = {
    "min_value": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "max_value": 1.0,
}

# The sketch's rank error is at most 1/10,000 of the row count. A bracket with ten times that margin on each side
# contains both values a quantile is interpolated from, provided the bracket spans at least a few rows.
_SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 0.001
_MIN_BRACKETED_ROWS = 5_000


def _interpolation_sql(fraction: float) -> str:
    """Return SQL for the value at position ``(n - 1) * fraction``, computing the position with integer arithmetic."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A quantile must lie between 0 and 1, not at {fraction}")
    numerator, denominator = (
        Fraction(fraction).limit_denominator(1_000_000).as_integer_ratio()
    )
    scaled_position = f"((rows_total - 1) * {numerator})"
    lower = f"min(IF(rows_upto > {scaled_position} DIV {denominator}, number, NULL))"
    upper = f"min(IF(rows_upto > ({scaled_position} + {denominator - 1}) DIV {denominator}, number, NULL))"
    weight = f"max({scaled_position} % {denominator}) / {denominator}"
    return f"IF({lower} = {upper}, {lower}, {lower} + {weight} * ({upper} - {lower}))"


def summarise(
    counts: Sized,
    group_columns: Sequence[str],
    quantiles: Mapping[str, float] = FIVE_NUMBER_SUMMARY,
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``stddev`` and the named quantiles for each group with non-null values.

    ``counts`` holds each group's distinct values in ``number`` and their frequencies in ``rows``.
    """
    sum_exprs = {"rows": "rows", "mass": "rows * number"}
    cumulative_df = running_totals(
        counts.where("number IS NOT NULL"), group_columns, ["number"], sum_exprs
    )
    sum_of_squares = "sum(rows * pow(number - mass_total / rows_total, 2))"
    return cumulative_df.groupBy(*group_columns).agg(
        F.expr("sum(rows) AS n"),
        F.expr("sum(rows * number) / sum(rows) AS mean"),
        F.expr(f"sqrt(try_divide({sum_of_squares}, sum(rows) - 1)) AS stddev"),
        *(
            F.expr(f"{_interpolation_sql(fraction)} AS {quoted(name)}")
            for name, fraction in quantiles.items()
        ),
    )


def continuous_quantiles(
    df: DataFrame, column: str, quantiles: Mapping[str, float]
) -> dict[str, float | None]:
    """Compute exact quantiles of the finite values in a high-cardinality column without a full sort.

    The first pass brackets each quantile with a sketch. The second counts the distinct values inside the brackets and
    clamps all others to a bracket boundary, which preserves the target ranks and keeps the shuffle small.
    """
    values_df = df.where(is_finite(column)).selectExpr(
        f"double({quoted(column)}) AS number"
    )
    bracket_fractions = [
        min(max(q + offset, 0.0), 1.0)
        for q in sorted(quantiles.values())
        for offset in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    row_count, bounds = values_df.select(
        F.count("*"), F.percentile_approx("number", bracket_fractions, _SKETCH_ACCURACY)
    ).collect()[0]
    if row_count == 0:
        return dict.fromkeys(quantiles)
    if row_count >= _MIN_BRACKETED_ROWS:
        when_clauses = " ".join(
            f"WHEN number <= {literal(high)} THEN greatest(number, {literal(low)})"
            for low, high in zip(bounds[::2], bounds[1::2])
        )
        values_df = values_df.selectExpr(
            f"CASE {when_clauses} ELSE {literal(bounds[-1])} END AS number"
        )
    counts = materialize_aggregate(
        values_df.groupBy(F.lit(column).alias("column_name"), "number").agg(
            F.expr("count(*) AS rows")
        )
    )
    return (
        summarise(counts, ["column_name"], quantiles)
        .selectExpr(*map(quoted, quantiles))
        .collect()[0]
        .asDict()
    )
