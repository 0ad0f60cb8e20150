"""Helpers for converting between Arrow and NumPy and for splitting batches of texts into words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def distinct_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, along with their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(count)`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def mix_hash64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values. Each seed selects a different function."""
    mixed = values * np.uint64((0x9E3779B97F4A7C15 * (2 * seed + 1)) % 2**64)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def texts_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their ``len(texts) + 1`` offsets. Nulls are not allowed."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets without copying. The inverse of ``texts_to_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def python_values(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary array to a Python list. Much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def group_into_lists(
    values: np.ndarray | pa.Array, group_ids: np.ndarray, n_groups: int
) -> pa.Array:
    """Collect ``values`` into one list per group. The input must be sorted by ``group_ids``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32), values
    )


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to the text at index ``owners[i]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        text_indices = np.repeat(
            np.arange(len(texts)), pc.list_value_length(token_lists).to_numpy()
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            text_indices[is_word],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in order."""
        unique_words = python_values(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]
