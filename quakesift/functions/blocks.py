"""Serialize rows into compressed Arrow blocks, which Spark can store and shuffle without per-value conversion."""

import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def serialize_block(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_blocks(blocks: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialize one or more blocks and concatenate them into a single table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(block.as_buffer(), options=options).read_all()
        for block in blocks
    )


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _combine_chunks(lists).flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])


def pack_vectors(vectors: np.ndarray) -> pa.Array:
    """Bit-pack vectors using two bits per feature to encode 0, 1 or a non-binary value stored in ``others``."""
    is_non_binary = (vectors != 0) & (vectors != 1)
    bitmasks = matrix_to_lists(
        np.packbits(np.hstack([vectors == 1, is_non_binary]), axis=1)
    )
    offsets = pa.array(np.append(0, np.cumsum(is_non_binary.sum(axis=1))), pa.int32())
    non_binary_values = pa.ListArray.from_arrays(offsets, vectors[is_non_binary])
    return pa.StructArray.from_arrays(
        [bitmasks, non_binary_values], ["kinds", "others"]
    )


def unpack_vectors(packed: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Losslessly decode the output of ``pack_vectors``."""
    bitmasks, non_binary_values = _combine_chunks(packed).flatten()
    is_one, is_non_binary = np.hsplit(
        np.unpackbits(lists_to_matrix(bitmasks), axis=1, count=2 * width).view(bool), 2
    )
    vectors = is_one.astype(float)
    vectors[is_non_binary] = non_binary_values.flatten().to_numpy()
    return vectors


def group_indices_by_label(labels: np.ndarray) -> Iterable[tuple[int, np.ndarray]]:
    """Return a (label, indices) pair for each distinct label, in ascending label order."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, starts[1:]))
