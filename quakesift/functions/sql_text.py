"""Helpers for building safely escaped Spark SQL fragments.

Wide projections are written as SQL strings: parsing one string per column takes far fewer JVM calls than building the
same expression from Column objects.
"""

import re
from collections.abc import Iterable

# Arrays evaluate fastest with one inline expression per element, but planning thousands of expressions takes
# minutes. Arrays longer than this are built with array functions instead.
MAX_INLINE_TERMS = 100
# Whole-stage codegen fuses projections into one method, which the JVM will not JIT-compile beyond 8,000 bytes; a few
# dozen features reach that. The lambda in this empty array makes a projection compile separately, as small methods.
NON_CODEGEN_EMPTY_ARRAY = "filter(array(0D), value -> false)"

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .*-]*")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | bool | None) -> str:
    """Format a SQL literal. Strings with special characters are hex-encoded to bypass escaping and substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    raise TypeError(f"Cannot write a {type(value).__name__} as a SQL constant")


def array_literal(values: Iterable) -> str:
    """Format values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(column: str, values: Iterable) -> str:
    """Return a SQL ``IN`` predicate, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(literal, values))
    return f"{quoted(column)} IN ({literals})" if literals else "false"


def argmax_class(classes: Iterable, scores: str) -> str:
    """Return SQL that selects the class with the highest score in an array column. Ties go to the earlier class."""
    return f"{array_literal(classes)}[int(array_position({scores}, array_max({scores}))) - 1]"


def identifier_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def count_true(conditions: Iterable[str]) -> str:
    """Return SQL that counts how many of the conditions are true for a row."""
    return (
        "("
        + (" + ".join(f"IF({condition}, 1, 0)" for condition in conditions) or "0")
        + ")"
    )
