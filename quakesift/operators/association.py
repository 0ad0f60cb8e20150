"""Contingency tables and chi-squared tests between discrete columns."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakesift.functions.scalars import chi_squared_p_value
from quakesift.functions.sql_text import array_literal, literal, quoted
from quakesift.operators.columns import nan_as_null
from quakesift.operators.correlation import PAIR
from quakesift.operators.frequencies import value_counts
from quakesift.operators.ordering import with_group_total
from quakesift.runtime import Sized, materialize_aggregate, create_small_df


def _explode_cells(
    pairs: DataFrame, cells: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Explode each ``(a, b)`` row into cells, given as SQL expressions for ``(value_a, value_b, rows)``."""
    structs = (
        f"named_struct('value_a', {x}, 'value_b', {y}, 'rows', {rows})"
        for x, y, rows in cells
    )
    return pairs.selectExpr("a", "b", f"inline(array({', '.join(structs)}))")


def _count_non_modal_pairs(df: DataFrame, modes: Mapping[str, str | None]) -> DataFrame:
    """Count co-occurrences of non-modal values ``x`` and ``y`` in the columns at positions ``a < b``."""
    dtypes = dict(df.dtypes)
    entries = ", ".join(
        f"""IF({nan_as_null(df, name)} <=> CAST({literal(value)} AS {dtypes[name]}), NULL,
               named_struct('position', {position}, 'value', string({nan_as_null(df, name)})))"""
        for position, (name, value) in enumerate(modes.items())
    )
    return (
        df.selectExpr(f"array_compact(array({entries})) AS unusual")
        .selectExpr("unusual", "posexplode(unusual) AS (place, one)")
        .selectExpr("one", "explode(slice(unusual, place + 2, size(unusual))) AS other")
        .selectExpr(
            "one.position AS a",
            "other.position AS b",
            "one.value AS x",
            "other.value AS y",
        )
        .groupBy("a", "b", "x", "y")
        .agg(F.expr("count(*) AS rows"))
    )


def build_contingency_tables(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a contingency table for every column pair: ``rows`` per non-null ``value_a`` and ``value_b`` (as strings).

    Most values in a row equal their column's mode, so only the few non-modal values are paired up. Each table is then
    the sum of three parts: a's marginal counts, assuming b is always at its mode; b's non-modal rows, reassigned
    assuming a is at its mode; and a correction for the rows where both are non-modal.
    """
    marginals = materialize_aggregate(value_counts(df, columns)).frame
    mode_by_column = dict(
        marginals.groupBy("column_name").agg(F.max_by("value", "rows")).collect()
    )
    modes = {name: mode_by_column[name] for name in columns}
    mode_a, mode_b = (
        f"CAST({array_literal(modes.values())} AS array<string>)[{side}]"
        for side in "ab"
    )

    def explode_column_pairs(side: str, other_side: str) -> DataFrame:
        position = (
            f"int(array_position({array_literal(columns)}, column_name)) - 1 AS {side}"
        )
        return marginals.selectExpr(
            "*", position, f"explode(sequence(0, {len(columns) - 1})) AS {other_side}"
        ).where("a < b")

    corrections = [
        ("x", "y", "rows"),
        ("x", mode_b, "-rows"),
        (mode_a, "y", "-rows"),
        (mode_a, mode_b, "rows"),
    ]
    return (
        _explode_cells(explode_column_pairs("a", "b"), [("value", mode_b, "rows")])
        .union(
            _explode_cells(
                explode_column_pairs("b", "a"),
                [(mode_a, "value", "rows"), (mode_a, mode_b, "-rows")],
            )
        )
        .union(_explode_cells(_count_non_modal_pairs(df, modes), corrections))
        .where("value_a IS NOT NULL AND value_b IS NOT NULL")
        .groupBy("a", "b", "value_a", "value_b")
        .agg(F.expr("sum(rows) AS rows"))
        .where("rows > 0")
        .selectExpr(
            *(f"{array_literal(columns)}[{side}] AS column_{side}" for side in "ab"),
            "* EXCEPT (a, b)",
        )
    )


def chi_squared(cells: Sized, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Run Pearson's test of independence, without continuity correction, on the contingency cells of each pair.

    Returns ``n``, ``statistic``, ``dof``, ``p_value`` and ``cramers_v``. If either column has fewer than two levels,
    the test is undefined: ``dof`` is 0 and ``statistic``, ``p_value`` and ``cramers_v`` are null. An unobserved cell
    contributes exactly its expected count, so together they add ``n`` minus the expected counts of the observed cells.
    """
    for group_keys, total_column in (
        ([*PAIR, "value_a"], "rows_a"),
        ([*PAIR, "value_b"], "rows_b"),
        (PAIR, "n"),
    ):
        cells = with_group_total(cells, group_keys, "rows", total_column)
    pair_stats = (
        cells.frame.selectExpr("*", "double(rows_a) * rows_b / n AS expected")
        .groupBy(*PAIR, "n")
        .agg(
            F.expr("count(DISTINCT value_a) AS levels_a"),
            F.expr("count(DISTINCT value_b) AS levels_b"),
            F.expr(
                "sum((rows - expected) * (rows - expected) / expected) AS observed_part"
            ),
            F.expr(
                "sum(CAST(rows_a AS decimal(18)) * CAST(rows_b AS decimal(18))) AS covered"
            ),
        )
    )
    unobserved_part = (
        "double(CAST(n AS decimal(18)) * CAST(n AS decimal(18)) - covered) / n"
    )
    return (
        create_small_df(
            cells.frame.sparkSession, pairs, "column_a string, column_b string"
        )
        .join(pair_stats, PAIR, "left")
        .selectExpr("*", "least(levels_a, levels_b) - 1 AS freedom")
        .selectExpr(
            *PAIR,
            "coalesce(n, 0) AS n",
            f"IF(freedom > 0, observed_part + {unobserved_part}, NULL) AS statistic",
            "coalesce((levels_a - 1) * (levels_b - 1), 0) AS dof",
            "freedom",
        )
        .withColumn("p_value", chi_squared_p_value("statistic", "dof"))
        .withColumn(
            "cramers_v", F.expr("sqrt(try_divide(statistic, double(n) * freedom))")
        )
        .drop("freedom")
    )


def pairwise_chi_squared(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run a chi-squared test on every pair of columns, using the rows where both are non-null."""
    return chi_squared(
        materialize_aggregate(build_contingency_tables(df, columns)),
        list(combinations(columns, 2)),
    )


def chi_squared_against(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Run a chi-squared test of each column against the ``label`` column, which is reported as ``column_b``."""
    cells = value_counts(df, columns, by=[label]).selectExpr(
        "column_name AS column_a",
        f"{literal(label)} AS column_b",
        "value AS value_a",
        f"{quoted(label)} AS value_b",
        "rows",
    )
    return chi_squared(
        materialize_aggregate(cells.dropna()), [(name, label) for name in columns]
    )
