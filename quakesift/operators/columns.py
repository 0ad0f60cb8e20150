"""Select, rename, recode, fill and filter on columns. Referencing a missing column always raises an error."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from quakesift.functions.scalars import recode
from quakesift.functions.sql_text import count_true, literal, quoted

_COMPARISONS = ("<", "<=", ">", ">=")


def require_columns(
    df: DataFrame, columns: Iterable[str], origin: str = "The table"
) -> None:
    """Raise a ``ValueError`` listing any ``columns`` that are missing from ``df``."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ValueError(f"{origin} is missing the columns: {', '.join(missing)}")


def nan_as_null(df: DataFrame, column: str) -> str:
    """Return SQL that converts a column's NaNs to null; Spark would otherwise treat NaN as the largest number."""
    name = quoted(column)
    return (
        f"nanvl({name}, NULL)"
        if isinstance(df.schema[column].dataType, (FloatType, DoubleType))
        else name
    )


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in the given order."""
    require_columns(df, columns)
    return df.selectExpr(*map(quoted, columns))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns."""
    require_columns(df, columns)
    return df.drop(*columns)


def rename_columns(
    df: DataFrame, names: Mapping[str, str] | Sequence[str]
) -> DataFrame:
    """Rename some columns using a mapping, or all columns by position."""
    if isinstance(names, Mapping):
        require_columns(df, names)
        names = [names.get(name, name) for name in df.columns]
    if len({name.lower() for name in names}) != len(df.columns):
        raise ValueError(
            f"Expected {len(df.columns)} different column names, got {list(names)}"
        )
    return df.toDF(*names)


def recode_values(
    df: DataFrame, column: str, mapping: Mapping, into: str | None = None
) -> DataFrame:
    """Map a column through a dictionary, in place or into a new column. Unmapped values become null."""
    require_columns(df, [column])
    return df.withColumn(into or column, recode(column, mapping))


def fill_missing(
    df: DataFrame, fill_values: Mapping, count_into: str | None = None
) -> DataFrame:
    """Fill nulls and NaNs with one constant per column, and optionally count the filled values in each row."""
    require_columns(df, fill_values)
    value_exprs = {name: nan_as_null(df, name) for name in fill_values}
    select_exprs = [
        (
            f"coalesce({value_exprs[name]}, CAST({literal(fill_values[name])} AS {dtype})) AS {quoted(name)}"
            if name in fill_values
            else quoted(name)
        )
        for name, dtype in df.dtypes
    ]
    if count_into:
        select_exprs.append(
            f"{count_true(f'{expr} IS NULL' for expr in value_exprs.values())} AS {quoted(count_into)}"
        )
    return df.selectExpr(*select_exprs)


def threshold_filter(
    df: DataFrame, column: str, comparison: str, threshold: float
) -> DataFrame:
    """Filter rows by comparing ``column`` with ``threshold``. Rows with a null or NaN value are dropped."""
    require_columns(df, [column])
    if comparison not in _COMPARISONS:
        raise ValueError(f"The comparison must be one of {', '.join(_COMPARISONS)}")
    name = quoted(column)
    return df.where(
        f"{name} {comparison} {literal(threshold)} AND {nan_as_null(df, column)} IS NOT NULL"
    )


def union_tables(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union tables by column name, prepending a column with the source table's name. Missing columns become null."""
    tagged_dfs = [
        df.select(F.lit(name).alias(name_column), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
