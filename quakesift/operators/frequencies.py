"""Single-pass value counts over many columns, and the shares, levels and codes derived from them.

Most statistics in the library are built on these counts. Values are partially aggregated before any shuffle, so a
skewed value that accounts for a third of the table costs no more than a rare one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from quakesift.functions.sql_text import array_literal, literal, quoted
from quakesift.operators.columns import nan_as_null, require_columns
from quakesift.operators.joins import lookup_columns
from quakesift.operators.ordering import running_totals, with_group_total, with_rank
from quakesift.runtime import Sized, collect_bounded, materialize_aggregate
from quakesift.settings import MAX_CLASSES

# The storage types used for counting, each with the placeholder it holds when the source column has another type.
_TYPE_DEFAULTS = {"bigint": "0L", "double": "0D", "string": "''"}


def _storage_type_for(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "bigint"
    return "double" if isinstance(data_type, NumericType) else "string"


@dataclass(frozen=True)
class _ColumnGroup:
    """Columns that share a storage type, indexed from ``first``. Grouping by type keeps large integers exact."""

    carrier: str
    columns: list[str]
    first: int

    @property
    def name(self) -> str:
        return f"_{self.carrier}"

    def if_own(self, value: str, otherwise: str | None = None) -> str:
        """Return SQL for ``value`` if ``_position`` is in this group, else ``otherwise`` or the type's default."""
        in_group = (
            f"_position BETWEEN {self.first} AND {self.first + len(self.columns) - 1}"
        )
        return f"IF({in_group}, {value}, {otherwise or _TYPE_DEFAULTS[self.carrier]})"

    def as_array(self, df: DataFrame) -> str:
        cast_exprs = (
            f"{self.carrier}({nan_as_null(df, column)})" for column in self.columns
        )
        return f"array({', '.join(cast_exprs)}) AS {self.name}"


def _group_columns_by_type(df: DataFrame, columns: Sequence[str]) -> list[_ColumnGroup]:
    groups = []
    for storage_type in _TYPE_DEFAULTS:
        group_columns = [
            name
            for name in columns
            if _storage_type_for(df.schema[name].dataType) == storage_type
        ]
        if group_columns:
            groups.append(
                _ColumnGroup(
                    storage_type,
                    group_columns,
                    first=sum(len(group.columns) for group in groups),
                )
            )
    return groups


def _unpivot_columns(
    df: DataFrame, groups: Sequence[_ColumnGroup], by: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per cell. Indexing one array per column group is several times faster than ``stack``."""
    num_columns = sum(len(group.columns) for group in groups)
    value_exprs = [
        group.if_own(f"{group.name}[_position - {group.first}]") + f" AS {group.name}"
        for group in groups
    ]
    unpivoted_df = (
        df.selectExpr(*map(quoted, by), *(group.as_array(df) for group in groups))
        .selectExpr("*", f"explode(sequence(0, {num_columns - 1})) AS _position")
        .selectExpr(*map(quoted, by), "_position", *value_exprs, "1L AS _rows")
    )
    if by:
        return unpivoted_df
    positions_df = df.sparkSession.range(num_columns, numPartitions=1).selectExpr(
        "int(id) AS _position"
    )
    return unpivoted_df.union(
        positions_df.selectExpr(
            "_position", *(group.if_own("NULL") for group in groups), "0L"
        )
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows per column, value and combination of ``by``.

    The result has ``column_name``, the ``by`` columns, ``value`` as a string, ``number`` for numeric columns,
    ``sort_key`` for the column's natural order, and ``rows``. Missing values are counted under a null value.
    Without ``by``, every column gets that null row even if its count is 0, so an empty table still lists every column.
    """
    require_columns(df, [*columns, *by])
    groups = _group_columns_by_type(df, columns)
    string_exprs = [group.if_own(f"string({group.name})", "NULL") for group in groups]
    numeric_exprs = [
        group.if_own(group.name, "NULL")
        for group in groups
        if group.carrier != "string"
    ]
    return (
        _unpivot_columns(df, groups, by)
        .groupBy("_position", *by, *(group.name for group in groups))
        .agg(F.expr("sum(_rows) AS rows"))
        .selectExpr(
            f"{array_literal(name for group in groups for name in group.columns)}[_position] AS column_name",
            *map(quoted, by),
            f"coalesce({', '.join(string_exprs)}) AS value",
            f"coalesce({', '.join([*numeric_exprs, 'double(NULL)'])}) AS number",
            f"struct({', '.join(group.name for group in groups)}) AS sort_key",
            "rows",
        )
    )


def pivot_value_counts(
    df: DataFrame, columns: Sequence[str], pivot_column: str, count_columns: Mapping
) -> DataFrame:
    """Count each column's values, always including null, per ``pivot_column`` value in ``count_columns``."""
    count_exprs = [
        f"sum(IF({quoted(pivot_column)} = {literal(value)}, rows, 0)) AS {quoted(name)}"
        for value, name in count_columns.items()
    ]
    column_names_df = df.sparkSession.sql(
        f"SELECT explode({array_literal(columns)}) AS column_name"
    )
    counts = value_counts(df, columns, by=[pivot_column]).unionByName(
        column_names_df, allowMissingColumns=True
    )
    return counts.groupBy("column_name", "value").agg(*map(F.expr, count_exprs))


def pivot_wide(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    value: str,
    names: Mapping | None = None,
) -> DataFrame:
    """Pivot from long to wide format. Missing cells are null, and duplicate cells raise an error.

    ``names`` maps the values of ``column`` to output column names. By default each distinct value is used as its name.
    """
    names = (
        {level: str(level) for level in class_sizes(df, column)}
        if names is None
        else names
    )
    agg_exprs = [
        f"""IF(count_if({quoted(column)} = {literal(level)}) > 1, raise_error('A cell to pivot occurs twice'),
               max(IF({quoted(column)} = {literal(level)}, {quoted(value)}, NULL))) AS {quoted(name)}"""
        for level, name in names.items()
    ]
    return (
        df.groupBy(*index).agg(*map(F.expr, agg_exprs))
        if agg_exprs
        else df.select(*index).distinct()
    )


def value_shares(counts: Sized) -> DataFrame:
    """Rank each column's non-null values by descending count, then ascending value, with share and cumulative share."""
    ranked_df = running_totals(
        counts.where("value IS NOT NULL"),
        ["column_name"],
        [F.desc("rows"), "sort_key"],
        {"rows": "rows", "rank": "1"},
    )
    return ranked_df.selectExpr(
        "column_name",
        "value",
        "rows",
        "rows / rows_total AS share",
        "int(rank_upto) AS value_rank",
        "rows_upto / rows_total AS cumulative_share",
    )


def group_shares(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count of each combination of non-null keys and its share of the whole table."""
    counts = materialize_aggregate(df.groupBy(*keys).agg(F.expr("count(*) AS rows")))
    totals_df = with_group_total(counts, [], "rows", "_total").frame
    return totals_df.dropna(subset=list(keys)).selectExpr(
        *map(quoted, keys), "rows", "rows / _total AS share"
    )


def class_sizes(df: DataFrame, label: str) -> dict:
    """Return the row count of each non-null class, in ascending class order."""
    description = f"classes in {label}; {MAX_CLASSES.name} sets that limit"
    counts = df.where(f"{quoted(label)} IS NOT NULL").groupBy(label).count()
    return dict(
        sorted(collect_bounded(counts, MAX_CLASSES.get(df.sparkSession), description))
    )


def build_level_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values as strings, with a 0-based ``code`` in natural sort order."""
    counts = materialize_aggregate(value_counts(df, columns).where("value IS NOT NULL"))
    ranked_df = with_rank(counts, ["column_name"], ["sort_key"], "place")
    return ranked_df.selectExpr("column_name", "int(place - 1) AS code", "value")


def with_codes(
    df: DataFrame, levels: Sized, code_columns: Mapping[str, str]
) -> DataFrame:
    """Add each column's code from ``build_level_table`` under the mapped name. Null or unseen values get -1."""
    codes = levels.derive(levels.frame.select("column_name", "value", "code"))
    return lookup_columns(df, codes, code_columns).fillna(
        -1, subset=list(code_columns.values())
    )
