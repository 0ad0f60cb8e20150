"""Outlier removal using fixed limits and IQR fences (1.5 interquartile ranges beyond the quartiles)."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakesift.functions.scalars import is_finite
from quakesift.functions.sql_text import literal, quoted
from quakesift.operators.columns import nan_as_null
from quakesift.operators.joins import lookup_join
from quakesift.operators.quantiles import QUARTILES, continuous_quantiles, summarise
from quakesift.runtime import Sized, materialize_aggregate, create_small_df

IQR_MULTIPLIER = 1.5
INSIDE_FENCES = "number > lower_fence AND number < upper_fence"


@dataclass(frozen=True)
class Limit:
    """The allowed range of a column. Missing values always fail, and every value fails if both bounds are None."""

    column: str
    lower: float | None = None
    upper: float | None = None
    inclusive: bool = False

    @classmethod
    def at_most(cls, column: str, upper: float) -> "Limit":
        return cls(column, None, float(upper), inclusive=True)

    @classmethod
    def from_quartiles(
        cls, column: str, q1: float | None, q3: float | None, inclusive: bool = False
    ) -> "Limit":
        """Build IQR fences. Bounds are exclusive unless ``inclusive``, so equal quartiles keep no rows by default."""
        if q1 is None or q3 is None:
            return cls(column)
        return cls(
            column,
            q1 - IQR_MULTIPLIER * (q3 - q1),
            q3 + IQR_MULTIPLIER * (q3 - q1),
            inclusive,
        )

    @property
    def condition(self) -> str:
        """SQL predicate that is true for rows within the limit and false or null otherwise."""
        name = quoted(self.column)
        or_equal = "=" if self.inclusive else ""
        if self.upper is None:
            return (
                "false"
                if self.lower is None
                else f"{name} >{or_equal} {literal(self.lower)} AND NOT isnan({name})"
            )
        upper_check = f"{name} <{or_equal} {literal(self.upper)}"
        return (
            upper_check
            if self.lower is None
            else f"{name} >{or_equal} {literal(self.lower)} AND {upper_check}"
        )


def within_limits_sql(limits: Sequence[Limit]) -> str:
    """Return a SQL predicate that matches rows within all limits."""
    return " AND ".join(limit.condition for limit in limits) or "true"


def first_violated_limit(limits: Sequence[Limit]) -> Column:
    """Return the column name of the first limit a row violates, or null if it violates none."""
    violations = [
        f"IF({limit.condition}, NULL, {literal(limit.column)})" for limit in limits
    ]
    return F.expr(f"coalesce({', '.join([*violations, 'string(NULL)'])})")


def limits_to_table(spark: SparkSession, limits: Sequence[Limit]) -> DataFrame:
    """Convert limits to a DataFrame for storage, with steps numbered from 1."""
    schema = "step_no int, column_name string, lower_limit double, upper_limit double, inclusive boolean"
    return create_small_df(
        spark, [(step, *astuple(limit)) for step, limit in enumerate(limits, 1)], schema
    )


def limits_from_table(limits_df: DataFrame) -> list[Limit]:
    """Rebuild the limits from the output of ``limits_to_table``."""
    return [Limit(*row[1:]) for row in sorted(limits_df.collect())]


def with_fences(quartiles_df: DataFrame) -> DataFrame:
    """Add ``iqr``, ``lower_fence`` and ``upper_fence`` to a DataFrame with ``q1`` and ``q3``."""
    margin = f"{literal(IQR_MULTIPLIER)} * (q3 - q1)"
    return quartiles_df.selectExpr(
        "*",
        "q3 - q1 AS iqr",
        f"q1 - {margin} AS lower_fence",
        f"q3 + {margin} AS upper_fence",
    )


def attach_fences(counts: Sized) -> DataFrame:
    """Join each column's summary statistics and fences onto its value counts."""
    return lookup_join(
        counts.frame,
        materialize_aggregate(with_fences(summarise(counts, ["column_name"]))),
        ["column_name"],
    )


def fence_report(counts: Sized) -> DataFrame:
    """Report each column's quartiles and fences, with counts of the values inside, on and outside the fences."""
    conditions = {
        "inside": INSIDE_FENCES,
        "on_fence": "number IN (lower_fence, upper_fence)",
        "below": "number < lower_fence",
        "above": "number > upper_fence",
        "nulls": "number IS NULL",
    }
    return (
        attach_fences(counts)
        .groupBy("column_name", "q1", "q3", "iqr", "lower_fence", "upper_fence")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, rows, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def iqr_filter(df: DataFrame, column: str, inclusive: bool = False) -> DataFrame:
    """Keep rows within a column's exact IQR fences. The fences are literals, which allows predicate pushdown."""
    quartiles = continuous_quantiles(df, column, QUARTILES)
    return df.where(
        Limit.from_quartiles(column, **quartiles, inclusive=inclusive).condition
    )


def approximate_fences(
    df: DataFrame, column: str, group_column: str, accuracy: int = 10_000
) -> DataFrame:
    """Return per-group fences and kept-row counts, using quartiles with a rank error of at most ``1 / accuracy``."""
    values_df = (
        df.where(is_finite(column))
        .selectExpr(quoted(group_column), f"double({quoted(column)}) AS number")
        .dropna()
    )
    quartiles_df = values_df.groupBy(group_column).agg(
        F.percentile_approx("number", list(QUARTILES.values()), accuracy).alias("q")
    )
    fences = materialize_aggregate(
        with_fences(
            quartiles_df.selectExpr(quoted(group_column), "q[0] AS q1", "q[1] AS q3")
        )
    )
    stat_columns = ["q1", "q3", "lower_fence", "upper_fence"]
    return (
        lookup_join(values_df, fences, [group_column])
        .groupBy(group_column, *stat_columns)
        .agg(F.expr("count(*) AS n"), F.expr(f"count_if({INSIDE_FENCES}) AS rows_kept"))
        .select(group_column, "n", *stat_columns, "rows_kept")
    )


def tally(df: DataFrame, columns: Sequence[str]) -> Sized:
    """Count rows per combination of values, so successive fences can be fitted without rescanning the input."""
    values_df = df.selectExpr(
        *(f"{nan_as_null(df, name)} AS {quoted(name)}" for name in columns)
    )
    return materialize_aggregate(
        values_df.groupBy(*columns).agg(F.expr("count(*) AS rows"))
    )


def _fit_fences(joint_counts: Sized, column: str, inclusive: bool) -> Limit:
    values_df = joint_counts.frame.selectExpr(
        f"double({quoted(column)}) AS number", "rows"
    ).where(is_finite("number"))
    counts = joint_counts.derive(
        values_df.groupBy("number").agg(F.expr("sum(rows) AS rows"))
    )
    quartiles_df = summarise(
        counts if counts.fits_one_task else materialize_aggregate(counts.frame),
        [],
        QUARTILES,
    )
    return Limit.from_quartiles(
        column, *quartiles_df.select("q1", "q3").collect()[0], inclusive
    )


def fit_sequential_limits(
    joint_counts: Sized,
    rules: Sequence[Limit],
    columns: Sequence[str],
    inclusive: bool = False,
) -> list[Limit]:
    """Return ``rules`` followed by each column's fences, fitted in order on the rows within all earlier limits."""
    limits = list(rules)
    for column in columns:
        limits.append(
            _fit_fences(
                joint_counts.where(within_limits_sql(limits)), column, inclusive
            )
        )
    return limits


def fit_outlier_limits(
    df: DataFrame, rules: Sequence[Limit], columns: Sequence[str]
) -> list[Limit]:
    """Fit sequential limits in one pass over ``df``. Apply them with ``within_limits_sql`` or ``first_violated_limit``."""
    return [
        *rules,
        *fit_sequential_limits(
            tally(df.where(within_limits_sql(rules)), columns), [], columns
        ),
    ]


def remaining_row_counts(limits: Sequence[Limit], row_filter: str = "true") -> Column:
    """Aggregate ``tally`` output into an array of the initial row count and the count remaining after each limit."""
    count_exprs = [
        f"coalesce(sum(IF({row_filter} AND {within_limits_sql(limits[:num_steps])}, rows, 0)), 0)"
        for num_steps in range(len(limits) + 1)
    ]
    return F.expr(f"array({', '.join(count_exprs)})")


@dataclass(frozen=True)
class TrimStep:
    """The result of applying one limit during a pass of ``trim_repeatedly``."""

    pass_no: int
    limit: Limit
    rows_in: int
    rows_kept: int


def trim_repeatedly(df: DataFrame, columns: Sequence[str]) -> list[TrimStep]:
    """Iteratively refit the columns' fences on the remaining rows until a pass drops no rows."""
    joint_counts, steps, pass_no = tally(df, columns), [], 0
    while True:
        pass_no += 1
        limits = fit_sequential_limits(joint_counts, [], columns)
        row_counts = joint_counts.frame.select(remaining_row_counts(limits)).collect()[
            0
        ][0]
        steps += [
            TrimStep(pass_no, *step) for step in zip(limits, row_counts, row_counts[1:])
        ]
        if row_counts[-1] == row_counts[0]:
            return steps
        joint_counts = materialize_aggregate(
            joint_counts.frame.where(within_limits_sql(limits))
        )
