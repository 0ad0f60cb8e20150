"""JSON Schema 2020-12 validation, with support for the legacy syntax for tuples, dependencies and exclusive bounds.

Per the specification, ``format`` and unknown keywords are only annotations. Patterns are compiled by ``re`` with ASCII
character classes. ``check_schema`` rejects schemas that use unsupported features.
"""

import math
import operator
import re
from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import cache
from typing import Any
from urllib.parse import unquote

Schema = Mapping | bool

# Python types for each JSON Schema type. Whole numbers are always parsed as ``int``.
_PYTHON_TYPES = {
    "object": (dict,),
    "array": (list,),
    "string": (str,),
    "integer": (int,),
    "number": (int, float),
    "boolean": (bool,),
    "null": (type(None),),
}
_UNSUPPORTED_KEYWORDS = {
    "$dynamicRef",
    "$recursiveRef",
    "unevaluatedItems",
    "unevaluatedProperties",
}
_SUBSCHEMA_MAP_KEYWORDS = (
    "properties",
    "patternProperties",
    "dependentSchemas",
    "dependencies",
)
_SUBSCHEMA_KEYWORDS = (
    *(
        "allOf",
        "anyOf",
        "oneOf",
        "not",
        "if",
        "then",
        "else",
        "additionalProperties",
        "propertyNames",
    ),
    *("items", "prefixItems", "additionalItems", "contains"),
)
_BOUND_KEYWORDS = ("minimum", "exclusiveMinimum", operator.gt), (
    "maximum",
    "exclusiveMaximum",
    operator.lt,
)


def _resolve_ref(reference: str, root: Schema) -> Schema:
    prefix, *tokens = unquote(reference).split("/")
    if prefix != "#":
        raise ValueError(
            f"$ref {reference!r} is not a JSON pointer into the same schema"
        )
    try:
        for token in tokens:
            root = root[
                (
                    token.replace("~1", "/").replace("~0", "~")
                    if isinstance(root, Mapping)
                    else int(token)
                )
            ]
    except (LookupError, TypeError, ValueError):
        raise ValueError(f"$ref {reference!r} leads nowhere") from None
    return root


@cache
def _compile_pattern(pattern: str) -> re.Pattern:
    # Replace $ with \Z, because Python's $ also matches before a trailing newline.
    strict_pattern = re.sub(
        r"(\\.|\[(?:\\.|[^]\\])*])|\$", lambda match: match[1] or r"\Z", pattern
    )
    try:
        return re.compile(strict_pattern, re.ASCII)
    except re.error as error:
        raise ValueError(f"pattern {pattern!r} cannot be read: {error}") from None


def check_schema(root: Schema) -> None:
    """Raise ``ValueError`` if any reachable subschema uses a feature that ``matches_schema`` does not support."""
    pending, seen = [root], set()
    while pending:
        schema = pending.pop()
        if isinstance(schema, (list, tuple)):
            pending += schema
        elif isinstance(schema, Mapping) and id(schema) not in seen:
            seen.add(id(schema))
            if unsupported := schema.keys() & _UNSUPPORTED_KEYWORDS:
                raise ValueError(f"unsupported keyword {min(unsupported)}")
            if "$id" in schema and schema is not root and "'$ref'" in repr(schema):
                raise ValueError("$ref under a nested $id is not supported")
            for pattern in [
                schema.get("pattern", ""),
                *schema.get("patternProperties", ()),
            ]:
                _compile_pattern(pattern)
            pending.append(_resolve_ref(schema.get("$ref", "#"), root))
            pending += [schema.get(keyword) for keyword in _SUBSCHEMA_KEYWORDS]
            pending += [
                subschema
                for keyword in _SUBSCHEMA_MAP_KEYWORDS
                for subschema in schema.get(keyword, {}).values()
            ]


def _equality_key(value: Any) -> Any:
    """Return a hashable key with JSON equality semantics: 1 equals 1.0 but not true."""
    if isinstance(value, Mapping):
        return frozenset((name, _equality_key(item)) for name, item in value.items())
    return (
        tuple(map(_equality_key, value))
        if isinstance(value, (list, tuple))
        else (isinstance(value, bool), value)
    )


def _object_checks(value: dict, schema: Mapping, root: Schema) -> Iterator[bool]:
    yield schema.get("minProperties", 0) <= len(value) <= schema.get(
        "maxProperties", math.inf
    )
    yield value.keys() >= set(schema.get("required", ()))
    properties = schema.get("properties", {})
    patterns = schema.get("patternProperties", {})
    for name, item in value.items():
        subschemas = [
            subschema
            for pattern, subschema in patterns.items()
            if _compile_pattern(pattern).search(name)
        ]
        subschemas += [properties[name]] if name in properties else []
        yield all(
            matches_schema(item, subschema, root)
            for subschema in subschemas or [schema.get("additionalProperties", True)]
        )
        yield matches_schema(name, schema.get("propertyNames", True), root)
    for keyword in ("dependentRequired", "dependentSchemas", "dependencies"):
        for name, dependency in schema.get(keyword, {}).items():
            if name in value:
                yield matches_schema(
                    value,
                    (
                        dependency
                        if isinstance(dependency, Schema)
                        else {"required": dependency}
                    ),
                    root,
                )


def _array_checks(value: list, schema: Mapping, root: Schema) -> Iterator[bool]:
    yield schema.get("minItems", 0) <= len(value) <= schema.get("maxItems", math.inf)
    prefix, rest = schema.get("prefixItems", ()), schema.get("items", True)
    if not isinstance(rest, Schema):
        prefix, rest = rest, schema.get("additionalItems", True)
    yield all(
        matches_schema(item, prefix[i] if i < len(prefix) else rest, root)
        for i, item in enumerate(value)
    )
    if schema.get("uniqueItems"):
        yield len(set(map(_equality_key, value))) == len(value)
    if "contains" in schema:
        n_matches = sum(
            matches_schema(item, schema["contains"], root) for item in value
        )
        yield schema.get("minContains", 1) <= n_matches <= schema.get(
            "maxContains", math.inf
        )


def _number_checks(value: int | float, schema: Mapping) -> Iterator[bool]:
    for inclusive, exclusive, is_inside in _BOUND_KEYWORDS:
        bound = schema.get(exclusive, False)
        if inclusive in schema:
            yield is_inside(value, schema[inclusive]) or (
                value == schema[inclusive] and bound is not True
            )
        yield isinstance(bound, bool) or is_inside(value, bound)
    if "multipleOf" in schema:
        yield Fraction(str(value)) % Fraction(str(schema["multipleOf"])) == 0


def _keyword_checks(value: Any, schema: Mapping, root: Schema) -> Iterator[bool]:
    types = schema.get("type", _PYTHON_TYPES)
    yield any(
        type(value) in _PYTHON_TYPES[name]
        for name in ([types] if isinstance(types, str) else types)
    )
    if "enum" in schema:
        yield _equality_key(value) in map(_equality_key, schema["enum"])
    if "const" in schema:
        yield _equality_key(value) == _equality_key(schema["const"])
    if "$ref" in schema:
        yield matches_schema(value, _resolve_ref(schema["$ref"], root), root)
    if "allOf" in schema:
        yield all(
            matches_schema(value, subschema, root) for subschema in schema["allOf"]
        )
    if "anyOf" in schema:
        yield any(
            matches_schema(value, subschema, root) for subschema in schema["anyOf"]
        )
    if "oneOf" in schema:
        yield sum(
            matches_schema(value, subschema, root) for subschema in schema["oneOf"]
        ) == 1
    if "not" in schema:
        yield not matches_schema(value, schema["not"], root)
    if "if" in schema:
        yield matches_schema(
            value,
            schema.get(
                "then" if matches_schema(value, schema["if"], root) else "else", True
            ),
            root,
        )
    if isinstance(value, dict):
        yield from _object_checks(value, schema, root)
    elif isinstance(value, list):
        yield from _array_checks(value, schema, root)
    elif isinstance(value, str):
        yield schema.get("minLength", 0) <= len(value) <= schema.get(
            "maxLength", math.inf
        )
        yield "pattern" not in schema or bool(
            _compile_pattern(schema["pattern"]).search(value)
        )
    elif type(value) in _PYTHON_TYPES["number"]:
        yield from _number_checks(value, schema)


def matches_schema(value: Any, schema: Schema, root: Schema | None = None) -> bool:
    """Return whether a value is valid against a schema that passes ``check_schema``.

    Values that exceed the recursion limit are invalid. References resolve against ``root``, which defaults to the
    schema itself.
    """
    if isinstance(schema, bool):
        return schema
    if root is not None:
        return all(_keyword_checks(value, schema, root))
    try:
        return all(_keyword_checks(value, schema, schema))
    except RecursionError:
        return False
