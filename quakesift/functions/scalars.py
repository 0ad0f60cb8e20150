"""Scalar expressions for recoding, finiteness checks and chi-squared p-values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from quakesift.functions.sql_text import literal, quoted


def recode(column: str, mapping: Mapping) -> Column:
    """Map a column's values through a dictionary; unmapped values become null."""
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return F.expr(f"CASE {quoted(column)} {branches} END" if mapping else "NULL")


def is_finite(column: str) -> Column:
    """Return a predicate that is true for values that are not null, NaN or infinite."""
    return F.expr(
        f"{quoted(column)} > double('-inf') AND {quoted(column)} < double('inf')"
    )


def chi_squared_p_value(statistic: str, dof: str) -> Column:
    """Return the upper-tail p-value of ``statistic``, using the Commons Math gamma function bundled with Spark."""
    return F.expr(f"""IF({quoted(dof)} > 0,
               double(java_method('org.apache.commons.math3.special.Gamma', 'regularizedGammaQ',
                                  {quoted(dof)} / 2D, {quoted(statistic)} / 2D)),
               NULL)""")
