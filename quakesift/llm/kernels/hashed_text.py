"""Document-level feature hashing of words, word shapes and word repeat distances."""

import numpy as np
import pyarrow as pa

from quakesift.llm.kernels.arrays import (
    Words,
    distinct_counts,
    mix_hash64,
    texts_to_buffer,
)
from quakesift.llm.kernels.linear import SparseRows

_BUCKET_BITS = 16
N_BUCKETS = 2**_BUCKET_BITS
# Repeat distance and shape features are few but influential, so reserved buckets keep them from colliding with words.
_RECURRENCE_BUCKETS, _SHAPE_BITS = 64, 13
_FIRST_WORD_BUCKET = _RECURRENCE_BUCKETS + 2**_SHAPE_BITS


def _byte_class(byte: int) -> str:
    character = chr(byte)
    if byte > 127 or character.islower():
        return "a"
    return "A" if character.isupper() else "0" if character.isdigit() else character


_BYTE_CLASSES = np.array([ord(_byte_class(byte)) for byte in range(256)], np.uint64)


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash the character classes of each word's first and last two bytes, distinguishing 'Aa.' from 'A!!' and '|'."""
    data, offsets = texts_to_buffer(words.vocabulary)
    first_pos = offsets[:-1]
    last_pos = offsets[1:] - 1
    shape_hashes = np.zeros(len(first_pos), np.uint64)
    for positions in (first_pos, np.maximum(first_pos, last_pos - 1), last_pos):
        shape_hashes = mix_hash64(shape_hashes + _BYTE_CLASSES[data[positions]])
    return (shape_hashes >> np.uint64(64 - _SHAPE_BITS)).astype(np.int64)[words.codes]


def _log_repeat_distances(words: Words) -> np.ndarray:
    """Return the bit length of the distance to each word's previous occurrence in the same text, or 0 if none."""
    sorted_keys = np.sort(words.codes << 32 | np.arange(len(words.codes)))
    positions = sorted_keys & 0xFFFFFFFF
    is_repeat = (np.diff(sorted_keys >> 32) == 0) & (
        np.diff(words.owners[positions]) == 0
    )
    log_distances = np.zeros(len(positions), np.int64)
    log_distances[positions[1:]] = np.frexp(np.diff(positions) * is_repeat)[1]
    return log_distances


def hashed_features(texts: pa.Array) -> SparseRows:
    """Return one row per text. Each value is the square root of the bucket count, normalised by the word count."""
    words = Words.of(texts)
    word_buckets = (words.hashes() % np.uint64(N_BUCKETS - _FIRST_WORD_BUCKET)).astype(
        np.int64
    )
    buckets = [
        _log_repeat_distances(words),
        _RECURRENCE_BUCKETS + _hash_word_shapes(words),
        _FIRST_WORD_BUCKET + word_buckets,
    ]
    entries, counts = distinct_counts(
        (words.owners << _BUCKET_BITS | np.stack(buckets)).ravel()
    )
    rows = entries >> _BUCKET_BITS
    return SparseRows(
        len(texts),
        rows,
        entries % N_BUCKETS,
        np.sqrt(counts / np.bincount(words.owners)[rows]),
    )
