"""Pack tokenised documents into fixed-length training sequences, without splitting any document that fits in one.

Full-length chunks need no packing. The rest are hash-partitioned into groups of bounded size, shuffling only their
lengths rather than their tokens. Each group is packed with best-fit decreasing and refined by swaps. Bins that remain
underfull are then repartitioned so they can swap chunks with bins from other groups.

Based on Ding et al., "Fewer truncations improve language modeling", ICML 2024.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakesift.llm.batches import slice_batches
from quakesift.llm.frames import assign_salt
from quakesift.llm.kernels.arrays import python_values, run_start_mask
from quakesift.llm.kernels.bin_packing import best_fit_decreasing, refine_bins
from quakesift.llm.tables import select_texts
from quakesift.llm.token_ids import Encoder, Vocabulary
from quakesift.runtime import materialize

CHUNKS_PER_GROUP = 16_384

_PLACEMENT_SCHEMA = "piece_no long, doc_id long, length long, sequence_id long, offset long, fill long, first_doc_id long"


def _chunk_batches(
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    eos_bytes = np.array([end_id], "<u4").tobytes()
    fields = {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
    for batch in slice_batches(batches, "text"):
        chunks = []
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), python_values(batch["text"]), strict=True
        ):
            ids = encoder.encode(text).astype("<u4", copy=False).tobytes() + eos_bytes
            boundaries = [0, *reversed(range(len(ids) // 4, 0, -capacity))]
            for chunk_idx, (start, stop) in enumerate(pairwise(boundaries)):
                chunks.append(
                    (doc_id, chunk_idx, start, stop - start, ids[4 * start : 4 * stop])
                )
        yield pa.RecordBatch.from_struct_array(pa.array(chunks, pa.struct(fields)))


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Return one row per chunk: doc_id, piece (0-based index), start, length and ``ids`` (little-endian uint32).

    Each document is encoded as its token IDs followed by ``end_id``, so a null or empty text is one token. Only
    documents longer than ``capacity`` are split, and every chunk after the first is full-length. All rows are
    processed, including duplicates and rows with a null ID.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts(docs).mapInArrow(
        partial(_chunk_batches, vocabulary, end_id, capacity), schema
    )


def _pack_group(capacity: int, group: pa.Table) -> pa.Table:
    """Pack a group of chunks, or refine the existing packing if they are already assigned to sequences."""
    group = group.sort_by([("doc_id", "ascending"), ("length", "ascending")])
    lengths = group["length"].to_numpy()
    if "sequence_id" in group.column_names:
        order = np.lexsort(
            [
                group["sequence_id"].to_numpy(),
                group["first_doc_id"].fill_null(0).to_numpy(),
            ]
        )
        boundaries = np.flatnonzero(
            run_start_mask(group["sequence_id"].to_numpy()[order])
        )[1:]
        bins = [chunks.tolist() for chunks in np.split(order, boundaries)]
    else:
        bins = best_fit_decreasing(lengths.tolist(), capacity)
    bins = refine_bins(bins, lengths.tolist(), capacity)

    order, sizes = np.array(
        [chunk for chunks in bins for chunk in sorted(chunks)]
    ), list(map(len, bins))
    packed = group.take(order)
    prefix_sums = np.append(0, np.cumsum(lengths[order]))
    bin_ends = np.repeat(np.cumsum(sizes), sizes)
    bin_starts = bin_ends - np.repeat(sizes, sizes)
    return pa.table(
        {
            **{name: packed[name] for name in ("piece_no", "doc_id", "length")},
            "sequence_id": packed["piece_no"].take(bin_starts),
            "offset": prefix_sums[:-1] - prefix_sums[bin_starts],
            "fill": prefix_sums[bin_ends] - prefix_sums[bin_starts],
            "first_doc_id": packed["doc_id"].take(bin_starts),
        }
    )


def _pack_in_groups(
    chunks: DataFrame, partition_key_expr: str, capacity: int, group_pieces: int
) -> DataFrame:
    n_groups = max(1, -(-chunks.count() // group_pieces))
    group_id = assign_salt(["key"], F.lit(n_groups)).cast("int")
    salted = chunks.withColumn("key", F.expr(partition_key_expr)).withColumn(
        "group", group_id
    )
    # Groups are small in bytes but CPU-intensive, so set the partition count explicitly.
    groups = salted.repartitionById(n_groups, "group").groupBy("group")
    return groups.applyInArrow(
        lambda group: _pack_group(capacity, group), _PLACEMENT_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, group_pieces: int = CHUNKS_PER_GROUP
) -> DataFrame:
    """Assign every row of ``chunks`` a ``sequence_id`` and an ``offset`` within that sequence, contiguous from 0.

    ``chunks`` must have ``doc_id`` and a ``length`` from 1 to ``capacity``; any other length raises an error. Each task
    packs about ``group_pieces`` chunks. Ties are broken by ``doc_id``, so the same documents share a sequence on any
    cluster.
    """
    length = F.col("length").cast("long")
    length_error = F.raise_error(f"A piece must hold 1 to {capacity} tokens")
    validated_length = (
        F.when(length.between(1, capacity), length)
        .otherwise(length_error)
        .alias("length")
    )
    row_struct = F.struct("*").alias("row")
    indexed = chunks.drop("sequence_id", "offset").select(
        row_struct, F.col("doc_id").cast("long"), validated_length
    )
    indexed = materialize(
        indexed.withColumn("piece_no", F.monotonically_increasing_id())
    )
    short_chunks = indexed.where(F.col("length") < capacity)

    packed = materialize(
        _pack_in_groups(
            short_chunks.drop("row"),
            "coalesce(doc_id, piece_no)",
            capacity,
            group_pieces,
        )
    )
    is_full = F.col("fill") == capacity
    repacked = _pack_in_groups(
        packed.where(~is_full),
        "~coalesce(first_doc_id, sequence_id)",
        capacity,
        group_pieces,
    )
    assigned = short_chunks.select("piece_no", "row").join(
        packed.where(is_full).union(repacked), "piece_no"
    )
    full_chunks = indexed.where(F.col("length") == capacity).selectExpr(
        "row", "piece_no AS sequence_id", "0L AS offset"
    )
    return full_chunks.union(assigned.select(*full_chunks.columns)).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed ``chunk_documents`` output into one row per sequence: sequence_id, doc_ids, offsets and ids."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids_expr = (
        "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)) AS ids"
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets", ids_expr
    )
