"""Tests for tool call linking and transcript formatting. All chat turns are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from quakesift.llm.chat_format import format_conversations, link_tool_calls
from quakesift.runtime import create_small_df
from tests.support import assert_same_rows, with_both_strategies

pytestmark = pytest.mark.side_by_side

TURN_SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "required": ["a"],
        "properties": {"a": {"type": "integer"}},
    }
}


def call(
    call_id: str, *depends_on: str, name: str = "add", arguments: object = '{"a": 1}'
) -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": depends_on,
    }


def make_tool_call_turn(turn: int, *calls: object) -> tuple:
    return turn, "assistant", None, json.dumps(calls), None


def result(turn: int, call_id: str | None, text: str = "done") -> tuple:
    return turn, "tool", text, None, call_id


def test_results_follow_their_calls_in_dependency_order(spark):
    turns = [
        (0, "user", 'Sum "é"\n\x1f', None, None),
        make_tool_call_turn(
            1,
            call("a", "b", arguments='{ "z": [1.50], "a": 2.0 }'),
            call("b", arguments={"a": 1}),
        ),
        result(2, "a", "second"),
        (3, "assistant", "3", None, None),
        result(4, "b", "first"),
    ]
    messages = create_small_df(
        spark, [(7, *turn) for turn in turns * 2], TURN_SCHEMA
    ).repartition(3)
    with_colliding_columns = messages.withColumns(
        dict.fromkeys(["digest", "place", "json", "issues", "part"], F.lit("extra"))
    )
    expected_transcript = (
        '{"messages":[{"content":"Sum \\"é\\"\\n\\u001f","role":"user"},'
        '{"content":"","role":"assistant","tool_calls":[{"arguments":{"a":1},"depends_on":[],"id":"b","name":"add"},'
        '{"arguments":{"a":2,"z":[1.5]},"depends_on":["b"],"id":"a","name":"add"}]},'
        '{"content":"first","role":"tool","tool_call_id":"b"},{"content":"second","role":"tool","tool_call_id":"a"},'
        '{"content":"3","role":"assistant"}]}'
    )
    assert_same_rows(
        format_conversations(with_colliding_columns, TOOLS),
        [(7, 0, 0, 5, 2, "", expected_transcript)],
    )


@with_both_strategies
def test_reports_all_issues_without_dropping_messages(spark):
    cases = [
        (
            "",
            [
                make_tool_call_turn(0, call("a")),
                result(1, "a"),
                make_tool_call_turn(2, call("b", "a")),
                result(3, "b"),
            ],
        ),
        ("malformed_call", [(0, "assistant", "", "[{broken", None)]),
        ("malformed_call", [make_tool_call_turn(0, {"name": "add"}, 5)]),
        (
            "unknown_tool",
            [make_tool_call_turn(0, call("a", name="other")), result(1, "a")],
        ),
        (
            "invalid_arguments",
            [make_tool_call_turn(0, call("a", arguments='{"a": "1"}')), result(1, "a")],
        ),
        (
            "invalid_arguments",
            [make_tool_call_turn(0, call("a", arguments='{"a": NaN}')), result(1, "a")],
        ),
        (
            "cyclic_dependency",
            [
                make_tool_call_turn(0, call("a", "b"), call("b", "a")),
                result(1, "a"),
                result(2, "b"),
            ],
        ),
        (
            "unknown_dependency",
            [
                make_tool_call_turn(0, call("a", "b")),
                result(1, "a"),
                make_tool_call_turn(2, call("b")),
                result(3, "b"),
            ],
        ),
        (
            "duplicate_call",
            [
                make_tool_call_turn(0, call("a")),
                result(1, "a"),
                make_tool_call_turn(2, call("a")),
            ],
        ),
        (
            "duplicate_call",
            [make_tool_call_turn(0, call("a"), call("a")), result(1, "a")],
        ),
        (
            "missing_result,orphan_result",
            [make_tool_call_turn(0, call("a")), result(1, "b")],
        ),
        ("orphan_result", [result(0, None)]),
        (
            "duplicate_result",
            [
                make_tool_call_turn(0, call("a")),
                *(result(turn, "a") for turn in range(1, 200)),
            ],
        ),
        (
            "missing_role",
            [
                (None, None, None, None, None),
                (0, "user", "long " * 200_000, None, None),
            ],
        ),
    ]
    conv_ids = [None, *range(1, len(cases))]
    messages = create_small_df(
        spark,
        [
            (conv_id, *turn)
            for conv_id, (_, turns) in zip(conv_ids, cases)
            for turn in turns
        ],
        TURN_SCHEMA,
    )
    actual = format_conversations(messages, TOOLS).collect()
    summary = {
        row.conv_id: (row.issues, len(json.loads(row.transcript)["messages"]))
        for row in actual
    }
    assert summary == {
        conv_id: (issues, len(turns))
        for conv_id, (issues, turns) in zip(conv_ids, cases)
    }


def test_splits_large_conversation_into_bounded_parts_preserving_all_messages(spark):
    turns = [*range(-3, 40), *[17] * 300, *[None] * 50]
    rows = [(1, turn, "user", f"m{i}") for i, turn in enumerate(turns)]
    messages = create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    parts = (
        format_conversations(messages, {}, turns_per_part=8)
        .orderBy("first_turn", "slice")
        .collect()
    )
    contents = [
        message["content"]
        for part in parts
        for message in json.loads(part.transcript)["messages"]
    ]
    assert max(part.n_messages for part in parts) <= 64 and len(set(contents)) == len(
        turns
    )
    assert [turns[int(content[1:])] for content in contents] == sorted(
        turns, key=lambda turn: (turn is None, turn)
    )


def test_empty_input_returns_no_transcripts(spark):
    assert (
        format_conversations(create_small_df(spark, [], TURN_SCHEMA), TOOLS).collect()
        == []
    )


def test_argument_validation_resolves_schema_refs(spark):
    tools = {
        "add": {
            "$defs": {"size": {"exclusiveMinimum": 0}},
            "properties": {"a": {"$ref": "#/$defs/size"}},
        }
    }
    rows = [
        (a, *turn)
        for a in (0, 1)
        for turn in (
            make_tool_call_turn(0, call("x", arguments={"a": a})),
            result(1, "x"),
        )
    ]
    formatted = format_conversations(create_small_df(spark, rows, TURN_SCHEMA), tools)
    assert_same_rows(
        formatted.select("conv_id", "issues"), [(0, "invalid_arguments"), (1, "")]
    )


@pytest.mark.parametrize(
    "part",
    [
        {"unevaluatedProperties": False},
        {"$ref": "other.json"},
        {"$ref": "#/missing"},
        {"pattern": "("},
    ],
)
def test_rejects_unsupported_or_invalid_tool_schema(spark, part):
    with pytest.raises(ValueError, match="tool 'add' cannot be used"):
        link_tool_calls(
            create_small_df(spark, [], TURN_SCHEMA),
            {"add": {"properties": {"a": {"anyOf": [True, part]}}}},
        )
