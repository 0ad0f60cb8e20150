"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus, using suffix arrays.

A window is a substring of the minimum match length. A corpus is too large for a single suffix array, so windows are
first partitioned into buckets such that identical windows are co-located:

1. A window's anchor (minimizer) is the minimum hash over its shorter substrings. A window whose anchor occurs nowhere
   else is unique, which rules out most of a corpus without shuffling any text.
2. The remaining windows go to the bucket of the first text block that contains their anchor, so a duplicated segment
   is shuffled in one piece. A suffix array over the bucket identifies the repeated windows.
3. The windows of a skewed anchor (``is_crowded``) are salted across several buckets. Each bucket emits one copy of
   every distinct window, and these are bucketed again with longer anchors until no anchor is skewed.

Hashes are only used for partitioning. Duplicates are always confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakesift.llm.batches import slice_batches
from quakesift.llm.frames import assign_salt, merge_intervals, with_group_totals
from quakesift.llm.id_sets import join_doc_results
from quakesift.llm.kernels.anchors import find_anchor_runs
from quakesift.llm.kernels.arrays import (
    positions_within_groups,
    python_values,
    run_start_mask,
)
from quakesift.llm.kernels.suffix_array import lcp_array, suffix_array
from quakesift.llm.tables import drop_null_ids, select_texts
from quakesift.runtime import materialize, stash

WINDOW_BYTES = 400
BUCKET_RUNS = 64

# Split texts into overlapping passages, and passages into blocks, so row and bucket sizes don't grow with text length.
_PASSAGE_WINDOWS = 2**16
_BLOCK_WINDOWS = 2**12
# Small buckets are batched into one suffix array, up to roughly this size.
_SORT_BATCH_BYTES = 2**17
_PASSAGE_KEYS = ["doc_id", "origin"]


def _split_into_passages(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into passages (doc_id, origin, bytes) so that each window falls in exactly one passage."""
    encoded = drop_null_ids(texts).select(
        "doc_id", F.col("text").cast("binary").alias("bytes")
    )
    origins = F.expr(
        f"explode(sequence(0L, length(bytes) - {window}, {_PASSAGE_WINDOWS}L))"
    )
    exploded = encoded.where(F.length("bytes") >= window).withColumn("origin", origins)
    return exploded.selectExpr(
        *_PASSAGE_KEYS,
        f"substring(bytes, origin + 1, {_PASSAGE_WINDOWS + window - 1}) AS bytes",
    )


def _find_runs(
    window: int, anchor_bytes: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "bytes"):
        runs = [
            find_anchor_runs(data, window, anchor_bytes, _BLOCK_WINDOWS, seed)
            for data in python_values(batch["bytes"])
        ]
        keys = batch.select(_PASSAGE_KEYS).take(
            np.repeat(np.arange(len(runs)), [len(run[0]) for run in runs])
        )
        columns = [*keys.columns, *map(np.concatenate, zip(*runs, strict=True))]
        yield pa.record_batch(
            columns, [*_PASSAGE_KEYS, "start", "end", "anchor", "echoes"]
        )


def _find_candidate_segments(
    passages: DataFrame, window: int, depth: int, bucket_runs: int
) -> DataFrame:
    """Return segments (bucket, is_crowded, doc_id, origin, bytes) that cover every potentially repeated window."""
    # The anchor length starts at half a window and approaches a full window as the depth increases.
    find_runs = partial(_find_runs, window, window - (window // 2 >> 4 * depth), depth)
    runs = passages.mapInArrow(
        find_runs,
        "doc_id long, origin long, start long, end long, anchor long, echoes boolean",
    )
    block = F.expr(
        f"shiftleft(xxhash64(doc_id), 20) + (origin + start) DIV {_BLOCK_WINDOWS}"
    )
    runs = stash(runs).withColumn("block", block)
    counted = with_group_totals(
        runs,
        "anchor",
        F.min("block").alias("home"),
        salt=["block"],
        least_rows=2,
        how="left",
    )
    # Round the salt count up to a power of two so that most anchors in a passage get the same count.
    n_salts = F.expr(f"bigint(pow(2, ceil(log2(greatest(1, n_rows / {bucket_runs})))))")
    candidates = counted.where("n_rows > 1 OR echoes").withColumn("lanes", n_salts)
    salt = assign_salt(["block", "origin", "lanes"], F.col("lanes"))
    bucket = F.xxhash64(F.coalesce("home", "block"), "lanes", salt).alias("bucket")
    bucketed = candidates.select(
        *_PASSAGE_KEYS, bucket, F.expr("lanes > 1 AS is_crowded"), "start", "end"
    )
    intervals = merge_intervals(bucketed, [*_PASSAGE_KEYS, "bucket", "is_crowded"])
    return join_doc_results(passages, intervals, _PASSAGE_KEYS).selectExpr(
        *["bucket", "is_crowded", "doc_id", "origin + start AS origin"],
        f"substring(bytes, start + 1, end - start + {window - 1}) AS bytes",
    )


def _classify_windows(
    segments: list[bytes], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over the concatenated segments: starts of repeated windows, and of first occurrences."""
    text = np.frombuffer(b"".join(segments), np.uint8)
    lengths = np.array(list(map(len, segments)))
    order = suffix_array(text)
    group_ids = np.cumsum(lcp_array(text, order) < window)
    is_window = (
        positions_within_groups(lengths) + window <= np.repeat(lengths, lengths)
    )[order]
    positions = order[is_window]
    group_ids = group_ids[is_window]
    is_repeated, is_first = np.zeros((2, len(text)), bool)
    is_repeated[positions] = np.bincount(group_ids)[group_ids] > 1
    is_first[
        np.minimum.reduceat(positions, np.flatnonzero(run_start_mask(group_ids)))
    ] = True
    return is_repeated, is_first


def _flags_to_byte_ranges(
    flags: np.ndarray, segments: list[bytes], window: int
) -> dict[bytes, list[tuple[int, int]]]:
    """Map each segment to the byte ranges covered by its runs of flagged windows."""
    ranges, offset = {}, 0
    for segment in segments:
        padded_flags = np.concatenate(
            [[False], flags[offset : offset + len(segment) - window + 1], [False]]
        )
        edges = np.flatnonzero(padded_flags[1:] != padded_flags[:-1]).tolist()
        ranges[segment] = [
            (start, end + window - 1)
            for start, end in zip(edges[::2], edges[1::2], strict=True)
        ]
        offset += len(segment)
    return ranges


def _find_repeats_in_buckets(
    occurrences: dict[bytes, list[tuple]], window: int
) -> pa.RecordBatch:
    """Return the repeated ranges (null ``bytes``) and the next round's passages from skewed buckets (non-null)."""
    segments, rows = list(occurrences), []
    repeated, first_seen = (
        _flags_to_byte_ranges(flags, segments, window)
        for flags in _classify_windows(segments, window)
    )
    for segment, copies in occurrences.items():
        spans = repeated[segment] if len(copies) == 1 else [(0, len(segment))]
        rows += [
            (doc_id, origin + start, origin + end, None)
            for _, doc_id, origin in copies
            for start, end in spans
        ]
        is_skewed, doc_id, origin = copies[0]
        if is_skewed:
            rows += [
                (doc_id, origin + start, origin + end, segment[start:end])
                for start, end in first_seen[segment]
            ]
    fields = {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "bytes": pa.binary(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def _search_buckets(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search batches of whole buckets, keeping skewed and non-skewed apart. Identical segments are indexed once."""
    occurrences = {}
    n_bytes = 0
    previous = (None, None)
    for batch in batches:
        for bucket, is_skewed, doc_id, origin, segment in zip(
            *map(python_values, batch.columns), strict=True
        ):
            if occurrences and (
                is_skewed != previous[1]
                or bucket != previous[0]
                and n_bytes >= _SORT_BATCH_BYTES
            ):
                yield _find_repeats_in_buckets(occurrences, window)
                occurrences, n_bytes = {}, 0
            occurrences.setdefault(segment, []).append((is_skewed, doc_id, origin))
            n_bytes = n_bytes + len(segment)
            previous = (bucket, is_skewed)
    if occurrences:
        yield _find_repeats_in_buckets(occurrences, window)


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_runs: int = BUCKET_RUNS
) -> DataFrame:
    """Return the doc_id, start and end of each maximal span of UTF-8 bytes covered by repeated windows.

    A window of ``window`` bytes is repeated if it occurs at any other position, including an overlapping one in the
    same text. Windows never cross text boundaries. All occurrences are reported, including the first. Duplicate rows
    count as repeats, and rows with a null id are ignored. An anchor with more than ``bucket_runs`` runs of windows is
    treated as skewed.
    """
    if window < 1 or bucket_runs < 8:
        raise ValueError(
            "A window needs at least one byte, and a bucket room for at least eight runs"
        )
    passages = _split_into_passages(select_texts(docs), window)
    span_dfs = []
    for depth in count():
        buckets = _find_candidate_segments(
            passages, window, depth, bucket_runs
        ).repartition("bucket")
        buckets = buckets.sortWithinPartitions("is_crowded", "bucket", *_PASSAGE_KEYS)
        schema = "doc_id long, start long, end long, bytes binary"
        results = materialize(
            buckets.mapInArrow(partial(_search_buckets, window), schema)
        )
        span_dfs.append(results.where("bytes IS NULL").drop("bytes"))
        passages = results.where("bytes IS NOT NULL").selectExpr(
            "doc_id", "start AS origin", "bytes"
        )
        if passages.isEmpty():
            return merge_intervals(reduce(DataFrame.union, span_dfs), ["doc_id"])


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_runs: int = BUCKET_RUNS
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans``, returning doc_id, n_bytes, spans and kept for every row.

    ``kept`` holds the remaining bytes, and is binary because a span boundary can split a multi-byte character. Null
    texts are treated as empty. Texts that have a null id or are shorter than a window are left intact.
    """
    spans = find_repeated_spans(docs, window, bucket_runs).groupBy("doc_id")
    spans = spans.agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    texts = join_doc_results(select_texts(docs), spans, ["doc_id"], keep_rest=True)
    with_spans = texts.select(
        "doc_id",
        F.col("text").cast("binary"),
        F.coalesce("spans", F.array()).alias("spans"),
    )
    gaps_sql = """zip_with(array_prepend(spans.end, 0L), array_append(spans.start, bigint(length(text))),
                       (start, end) -> string(substring(text, start + 1, end - start)))"""
    kept_sql = f"binary(array_join({gaps_sql}, '')) AS kept"
    return with_spans.selectExpr(
        "doc_id", "bigint(length(text)) AS n_bytes", "spans", kept_sql
    )
