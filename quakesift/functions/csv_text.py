"""SQL expressions for strictly parsing a CSV record stored in a string column.

Spark's ``from_csv`` repairs stray quotes and accepts numbers such as ``+7``, so unlike these expressions it cannot
distinguish malformed records from valid ones.
"""

from quakesift.functions.sql_text import literal

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. Possessive quantifiers prevent
# backtracking, which keeps matching linear in the line length.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER = r"\A-?[0-9]++\z"
_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def split_record(line: str, n_fields: int) -> str:
    """Return SQL that splits a line into unquoted fields, or yields null if the quoting or field count is invalid."""
    record_pattern = rf"\A{_FIELD}(?:,{_FIELD}){{{n_fields - 1}}}\z"
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN
            IF(octet_length({line}) - octet_length(replace({line}, ',')) = {n_fields - 1}, split({line}, ','), NULL)
        WHEN {line} RLIKE {literal(record_pattern)} THEN
            transform(regexp_extract_all({line} || ',', {literal(f"({_FIELD}),")}),
                      raw -> IF(startswith(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw))
        END"""


def is_missing(field: str) -> str:
    """Return a SQL predicate that checks whether a field is a null marker (empty or ``NA``)."""
    return f"({field} IN ('', 'NA'))"


def parse_integer(field: str, type_name: str) -> str:
    """Return SQL that parses ASCII digits with an optional minus sign, yielding null on invalid input or overflow."""
    return (
        f"IF({field} RLIKE {literal(_INTEGER)}, try_cast({field} AS {type_name}), NULL)"
    )


def is_decimal(field: str) -> str:
    """Return a SQL predicate that checks whether a field is an integer of any size with an optional fractional part."""
    return f"({field} RLIKE {literal(_DECIMAL)})"
