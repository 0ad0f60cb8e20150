"""Parse and validate raw CSV exports stored as one row per line of text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from quakesift.functions.csv_text import (
    parse_integer,
    is_decimal,
    is_missing,
    split_record,
)
from quakesift.functions.sql_text import array_literal, literal, quoted

OK, SKIPPED = "ok", "skipped"

# Inferred types from narrowest to widest; a column takes the widest type among its values.
_INFERRED_TYPES = ["empty", "bigint", "double", "string"]


def _is_skipped_expr(line_expr: str, first_column: str) -> str:
    return (
        f"({line_expr} = '' OR startswith({line_expr}, {literal(first_column + ',')}))"
    )


def _cast_field_expr(value_expr: str, field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        return parse_integer(value_expr, field.dataType.simpleString())
    if isinstance(field.dataType, StringType):
        return f"IF({is_missing(value_expr)}, NULL, {value_expr})"
    raise TypeError(f"Column {field.name} must hold whole numbers or text")


def parse_lines(lines_df: DataFrame, text_column: str, schema: StructType) -> DataFrame:
    """Parse each line, adding a ``status`` and the typed columns of ``schema``, whose first column is the key.

    The status is the first match among 'skipped' (an empty line or a header), 'malformed' (invalid quoting or a wrong
    field count), 'bad_number', 'no_key' and 'ok'. The typed columns are null unless the status is 'ok'.
    """
    line_expr = quoted(text_column)
    input_columns = [quoted(name) for name in lines_df.columns]
    parsed_columns = [quoted(name) for name in schema.names]
    value_exprs = [f"_fields[{position}]" for position in range(len(parsed_columns))]
    cast_failed_expr = " OR ".join(
        f"({name} IS NULL AND NOT {is_missing(value)})"
        for name, value in zip(parsed_columns, value_exprs)
    )
    status_expr = f"""CASE WHEN {_is_skipped_expr(line_expr, schema.names[0])} THEN '{SKIPPED}'
                      WHEN _fields IS NULL THEN 'malformed'
                      WHEN {cast_failed_expr} THEN 'bad_number'
                      WHEN {parsed_columns[0]} IS NULL THEN 'no_key'
                      ELSE '{OK}' END"""
    return (
        lines_df.selectExpr(
            "*", f"{split_record(line_expr, len(parsed_columns))} AS _fields"
        )
        .selectExpr(
            "*",
            *(
                f"{_cast_field_expr(value, field)} AS {name}"
                for name, value, field in zip(parsed_columns, value_exprs, schema)
            ),
        )
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            *input_columns,
            "status",
            *(
                f"IF(status = '{OK}', {name}, NULL) AS {name}"
                for name in parsed_columns
            ),
        )
    )


def infer_column_types(
    lines_df: DataFrame, text_column: str, file_column: str, column_names: Sequence[str]
) -> DataFrame:
    """Return the narrowest type and the null count per file and column, based on all well-formed lines."""
    line_expr = quoted(text_column)
    type_rank_expr = f"""CASE WHEN {is_missing("field")} THEN 0
                       WHEN {parse_integer("field", "bigint")} IS NOT NULL THEN 1
                       WHEN {is_decimal("field")} THEN 2
                       ELSE 3 END"""
    return (
        lines_df.where(f"NOT {_is_skipped_expr(line_expr, column_names[0])}")
        .selectExpr(
            quoted(file_column),
            f"posexplode({split_record(line_expr, len(column_names))}) AS (position, field)",
        )
        .selectExpr(quoted(file_column), "position", f"{type_rank_expr} AS type_no")
        .groupBy(file_column, "position")
        .agg(
            F.expr("max(type_no) AS type_no"),
            F.expr("count_if(type_no > 0) AS non_null"),
            F.expr("count_if(type_no = 0) AS nulls"),
        )
        .selectExpr(
            quoted(file_column),
            "position + 1 AS column_position",
            f"{array_literal(column_names)}[position] AS column_name",
            f"{array_literal(_INFERRED_TYPES)}[type_no] AS inferred_type",
            "non_null",
            "nulls",
        )
    )
