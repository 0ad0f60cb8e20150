"""Format tool-use conversations as canonical JSON, linking each tool result to its call.

The messages table has ``conv_id``, ``turn``, ``role`` and ``text``, plus two optional columns. ``tool_calls`` is a JSON
array of objects with ``id``, ``name``, ``arguments`` and an optional ``depends_on`` list of call ids.
``tool_call_id`` marks a message as the result of that call.

Invalid messages are not dropped. Validation errors are reported in ``issues``:

==================  ===========================================================================================
malformed_call      the array cannot be parsed, or an entry has no id or name; that entry is omitted
unknown_tool        no schema is provided for the tool
invalid_arguments   the arguments are not valid JSON or violate the tool's schema
cyclic_dependency   calls in the message form a dependency cycle; they are placed last, ordered by id
unknown_dependency  a call depends on one that is in neither the same message nor an earlier turn
duplicate_call      the id was already used; the result links to the first use, and a message lists an id once
missing_result      a call has no result
orphan_result       a result has no matching call; it stays at its original turn
duplicate_result    the call already has a result; this one stays at its original turn
missing_role        the role is null
==================  ===========================================================================================
"""

from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakesift.llm.kernels.arrays import python_values
from quakesift.llm.kernels.json_schema import check_schema
from quakesift.llm.kernels.tool_calls import format_message
from quakesift.operators.joins import lookup_join
from quakesift.runtime import materialize_aggregate, stash

TURNS_PER_PART = 512

_CONTENT_COLUMNS = ["role", "text", "tool_calls", "tool_call_id"]
_MAX_TURN = 2**63 - 1
_MESSAGE_BATCH_SIZE = 1_000


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Select the expected columns and add a ``digest`` that identifies each message and breaks ties within a turn."""
    content = [
        f"string({name if name in messages.columns else 'NULL'}) AS {name}"
        for name in _CONTENT_COLUMNS
    ]
    normalized = messages.selectExpr(
        "conv_id", f"coalesce(bigint(turn), {_MAX_TURN}L) AS turn", *content
    )
    return normalized.withColumn("digest", F.unhex(F.md5(F.to_json(F.struct("*")))))


def _format_batches(
    tools: Mapping[str, Mapping], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    list_type = pa.list_(pa.string())
    msg_type = pa.struct(
        {
            "json": pa.string(),
            "call_ids": list_type,
            "needed_ids": list_type,
            "issues": list_type,
        }
    )
    for batch in batches:
        for chunk in (
            batch.slice(start, _MESSAGE_BATCH_SIZE)
            for start in range(0, len(batch), _MESSAGE_BATCH_SIZE)
        ):
            formatted = map(
                partial(format_message, tools),
                *(python_values(chunk[name]) for name in _CONTENT_COLUMNS),
            )
            yield chunk.drop_columns(_CONTENT_COLUMNS).append_column(
                "message", pa.array(list(formatted), msg_type)
            )


def _format_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    msg_type = "struct<json: string, call_ids: array<string>, needed_ids: array<string>, issues: array<string>>"
    schema = f"conv_id {dict(messages.dtypes)['conv_id']}, turn long, digest binary, message {msg_type}"
    return messages.mapInArrow(partial(_format_batches, dict(tools)), schema).select(
        "conv_id", "turn", "digest", "message.*"
    )


def _explode_call_ids(messages: DataFrame, kind: str, ids: Column) -> DataFrame:
    """Return one row per call id, with a join key unique across conversations (``link``) and a sort key (``place``)."""
    exploded = messages.select(
        "conv_id", "turn", "digest", F.posexplode(ids).alias("position", "call_id")
    )
    sort_key = F.struct("turn", "digest", (F.col("position") + 1).alias("rank"))
    join_key = F.to_json(F.struct("conv_id", "call_id"))
    return exploded.select(
        join_key.alias("link"), F.lit(kind).alias("kind"), sort_key.alias("place")
    )


def _resolve_call_links(
    calls: DataFrame, results: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Return digest, ``link_issues`` and, for linked results, the call's sort key for messages that refer to a call."""
    first_calls = calls.groupBy("link").agg(F.min("place").alias("call"))
    first_results = results.groupBy("link").agg(F.min("place").alias("result"))
    links = materialize_aggregate(
        first_calls.join(first_results.hint("shuffle_hash"), "link", "left")
    )
    issue = F.expr(
        """CASE
        WHEN kind = 'call' AND place != call THEN 'duplicate_call'
        WHEN kind = 'call' AND result IS NULL THEN 'missing_result'
        WHEN kind = 'result' AND call IS NULL THEN 'orphan_result'
        WHEN kind = 'result' AND place != result THEN 'duplicate_result'
        WHEN kind = 'need' AND (call IS NULL OR call.turn >= place.turn) THEN 'unknown_dependency' END"""
    )
    moved_to = F.expr(
        "max(IF(kind = 'result' AND place = result, call, NULL)) AS moved_to"
    )
    references = lookup_join(calls.union(results).union(dependencies), links, ["link"])
    by_message = references.groupBy(F.col("place.digest").alias("digest"))
    return by_message.agg(F.collect_set(issue).alias("link_issues"), moved_to)


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Link tool results to their calls and return conv_id, ``place``, ``json``, n_calls and issues for each input row.

    ``tools`` maps each tool name to the JSON Schema of its arguments. ``place`` is the sort key within a conversation.
    A message's calls are sorted topologically, with ties broken by id, and their results are moved to follow the
    message in that order. Messages in the same turn are ordered by content digest, and null turns sort last. Null text
    is treated as empty, and rows with a null ``conv_id`` form one conversation. Duplicate rows get the same sort key.
    Other columns are ignored.

    Raises ``ValueError`` before any call is validated if ``kernels.json_schema`` does not fully support a schema.
    """
    for name, schema in tools.items():
        try:
            check_schema(schema)
        except ValueError as error:
            raise ValueError(
                f"The schema of the tool {name!r} cannot be used: {error}"
            ) from None
    normalized = _normalize_messages(messages)
    uses_tools = F.col("tool_calls").isNotNull() | F.col("tool_call_id").isNotNull()
    tool_df = stash(_format_messages(normalized.where(uses_tools), tools))
    links_df = _resolve_call_links(
        _explode_call_ids(tool_df, "call", F.col("call_ids")),
        _explode_call_ids(
            normalized.where("tool_call_id IS NOT NULL"),
            "result",
            F.array("tool_call_id"),
        ),
        _explode_call_ids(tool_df, "need", F.col("needed_ids")),
    )
    non_tool_df = _format_messages(normalized.where(~uses_tools), tools)
    return non_tool_df.unionByName(
        tool_df.join(links_df, "digest", "left"), allowMissingColumns=True
    ).selectExpr(
        "conv_id",
        "coalesce(moved_to, struct(turn, digest, 0 AS rank)) AS place",
        "json",
        "size(call_ids) AS n_calls",
        "sort_array(array_union(issues, coalesce(link_issues, array()))) AS issues",
    )


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return conv_id, first_turn, slice, n_messages, n_calls, issues and the JSON ``transcript`` per conversation.

    Messages are linked and ordered by ``link_tool_calls``, then deduplicated. To bound the row size, a conversation
    with more than ``turns_per_part`` messages is split into parts of that many turns, and a part with many messages per
    turn is further split by turn and slice. Ordering by ``first_turn`` and ``slice`` reconstructs the conversation.
    Both are 0 for a conversation that is not split.
    """

    def with_part_key(df: DataFrame, turn_col: str) -> DataFrame:
        bucketed = df.withColumn(
            "first_turn", F.col(turn_col) - F.pmod(turn_col, F.lit(turns_per_part))
        )
        return bucketed.withColumn("part", F.to_json(F.struct("conv_id", "first_turn")))

    sizes = (
        with_part_key(_normalize_messages(messages), "turn")
        .groupBy("conv_id", "part")
        .count()
    )
    sizes = sizes.withColumn(
        "total", F.sum("count").over(Window.partitionBy("conv_id"))
    )
    n_slices = F.ceil(F.col("count") / (4 * turns_per_part)).alias("slices")
    slice_counts = materialize_aggregate(
        sizes.where(F.col("total") > turns_per_part).select("part", n_slices)
    )
    parts = lookup_join(
        with_part_key(link_tool_calls(messages, tools), "place.turn"),
        slice_counts,
        ["part"],
    )
    first_turn = F.expr(
        "CASE WHEN slices > 1 THEN place.turn WHEN slices = 1 THEN first_turn ELSE 0 END AS first_turn"
    )
    # Range-partition by digest to preserve message order and keep results in the same slice as their calls.
    bucket = F.expr(
        "int(coalesce(shiftright(bigint(conv(hex(left(place.digest, 4)), 16, 10)) * slices, 32), 0)) slice"
    )
    grouped = parts.groupBy("conv_id", first_turn, bucket).agg(
        F.sort_array(
            F.array_distinct(
                F.collect_list(F.struct("place", "json", "n_calls", "issues"))
            )
        ).alias("messages")
    )
    return grouped.selectExpr(
        *["conv_id", "first_turn", "slice", "size(messages) AS n_messages"],
        "aggregate(messages.n_calls, 0, (total, more) -> total + more) AS n_calls",
        "array_join(sort_array(array_distinct(flatten(messages.issues))), ',') AS issues",
        """concat('{"messages":[', array_join(messages.json, ','), ']}') AS transcript""",
    )
