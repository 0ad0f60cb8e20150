"""Serialise a chat message as canonical JSON, with its tool calls validated and sorted in dependency order."""

import json
from collections import defaultdict
from collections.abc import Mapping
from heapq import heappop, heappush
from typing import Any, NamedTuple

from quakesift.llm.kernels.json_schema import matches_schema


class FormattedMessage(NamedTuple):
    """A message's JSON, ordered call IDs, IDs of calls it depends on in other messages, and validation issues."""

    json: str
    call_ids: list[str]
    needed_ids: list[str]
    issues: list[str]


def canonical_json(value: Any) -> str:
    """Serialise to JSON with sorted keys, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def _parse_number(text: str) -> int | float:
    value = float(text)
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value


def _parse_json_or_text(text: str) -> Any:
    """Parse JSON, falling back to the raw text if it is invalid or cannot be serialised canonically."""
    try:
        value = json.loads(text, parse_float=_parse_number)
        canonical_json(value).encode()
    except (ValueError, RecursionError):
        return text
    return value


def _is_valid_call(call: Any) -> bool:
    string_schema = {"type": "string"}
    string_list_schema = {"type": ["array", "null"], "items": {"type": "string"}}
    properties = {
        "id": string_schema,
        "name": string_schema,
        "depends_on": string_list_schema,
    }
    return matches_schema(
        call, {"type": "object", "required": ["id", "name"], "properties": properties}
    )


def _normalize_call(call: dict) -> dict:
    arguments = call.get("arguments", {})
    return {
        "id": call["id"],
        "name": call["name"],
        "arguments": (
            _parse_json_or_text(arguments) if isinstance(arguments, str) else arguments
        ),
        "depends_on": sorted(set(call.get("depends_on") or ())),
    }


def topological_sort(dependencies: Mapping[str, list[str]]) -> list[str]:
    """Sort IDs with Kahn's algorithm, lowest ready ID first. IDs in or downstream of a cycle are omitted."""
    unresolved = {
        node: dependencies.keys() & deps for node, deps in dependencies.items()
    }
    dependants = defaultdict(list)
    for node, deps in unresolved.items():
        for dep in deps:
            dependants[dep].append(node)
    ready = sorted(node for node, deps in unresolved.items() if not deps)
    order = []
    while ready:
        order.append(current := heappop(ready))
        for node in dependants[current]:
            unresolved[node].remove(current)
            if not unresolved[node]:
                heappush(ready, node)
    return order


def _validate_calls(
    tool_calls: str, tools: Mapping[str, Mapping]
) -> tuple[list[dict], set[str]]:
    parsed = _parse_json_or_text(tool_calls)
    if not isinstance(parsed, list):
        return [], set() if parsed is None else {"malformed_call"}
    well_formed = [_normalize_call(call) for call in parsed if _is_valid_call(call)]
    calls = {call["id"]: call for call in reversed(well_formed)}
    order = topological_sort(
        {call_id: call["depends_on"] for call_id, call in calls.items()}
    )
    issue_flags = {
        "malformed_call": len(well_formed) < len(parsed),
        "duplicate_call": len(calls) < len(well_formed),
        "cyclic_dependency": len(order) < len(calls),
        "unknown_tool": any(call["name"] not in tools for call in calls.values()),
        "invalid_arguments": not all(
            matches_schema(call["arguments"], tools.get(call["name"], True))
            for call in calls.values()
        ),
    }
    order += sorted(calls.keys() - set(order))
    return [calls[call_id] for call_id in order], {
        issue for issue, is_present in issue_flags.items() if is_present
    }


def format_message(
    tools: Mapping[str, Mapping],
    role: str | None,
    text: str | None,
    tool_calls: str | None,
    tool_call_id: str | None,
) -> FormattedMessage:
    calls, issues = _validate_calls(tool_calls, tools) if tool_calls else ([], set())
    message = {"role": role, "content": text or ""}
    if calls:
        message["tool_calls"] = calls
    if tool_call_id is not None:
        message["tool_call_id"] = tool_call_id
    elif role == "tool":
        issues.add("orphan_result")
    if role is None:
        issues.add("missing_role")
    call_ids = [call["id"] for call in calls]
    external_dep_ids = {
        dep_id for call in calls for dep_id in call["depends_on"]
    }.difference(call_ids)
    return FormattedMessage(
        canonical_json(message), call_ids, sorted(external_dep_ids), sorted(issues)
    )
