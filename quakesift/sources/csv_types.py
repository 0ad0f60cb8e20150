"""Infer column types from a full scan of a table that was read as strings.

Spark's built-in inference also parses dates, booleans and tokens such as ``NaN`` or ``1d``, and converts very long
integers to decimals. Here a column is ``bigint``, ``double`` or ``string``, or ``void`` if it contains only nulls.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from quakesift.functions.sql_text import literal, quoted

NULL_TYPE = "void"

# Each type can represent the values of the types before it.
_TYPE_WIDENING_ORDER = [NULL_TYPE, "bigint", "double", "string"]
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def _type_rank_expr(column: str) -> str:
    return f"""CASE
        WHEN {column} IS NULL THEN 0
        WHEN {column} RLIKE {literal(_INTEGER_PATTERN)} THEN IF(try_cast({column} AS bigint) IS NULL, 2, 1)
        WHEN {column} RLIKE {literal(_NUMBER_PATTERN)} THEN 2
        ELSE 3 END"""


def infer_types(fields: DataFrame) -> dict[str, str]:
    """Infer the narrowest type for each column's non-null values in one pass. Empty strings are not numeric."""
    type_ranks = fields.selectExpr(
        *(f"max({_type_rank_expr(quoted(name))})" for name in fields.columns)
    ).first()
    return {
        name: _TYPE_WIDENING_ORDER[rank or 0]
        for name, rank in zip(fields.columns, type_ranks, strict=True)
    }


def infer_common_types(table_types: Iterable[Mapping[str, str]]) -> dict[str, str]:
    """Return the narrowest common type of each column across all tables."""
    common_types = {}
    for types in table_types:
        common_types |= {
            name: max(
                dtype, common_types.get(name, NULL_TYPE), key=_TYPE_WIDENING_ORDER.index
            )
            for name, dtype in types.items()
        }
    return common_types


def cast_columns(fields: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast each column to its type in ``types``."""
    return fields.selectExpr(
        *(
            f"CAST({quoted(name)} AS {types[name]}) AS {quoted(name)}"
            for name in fields.columns
        )
    )
