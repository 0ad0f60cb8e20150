"""Word shingle sets and the overlap bounds implied by a Jaccard similarity threshold."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quakesift.llm.kernels.arrays import Words, run_start_mask, mix_hash64


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent`` %."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the percentage must lie between 1 and 100"
            )

    def links(self, overlap: int, size: int, other_size: int) -> bool:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_overlap(self, size: int, min_other_size: int = 0) -> int:
        """Return the minimum overlap between a set and any matching set of at least ``min_other_size`` shingles."""
        base_overlap = -(-self.percent * size // 100)
        return max(
            base_overlap,
            -(-self.percent * (size + min_other_size) // (100 + self.percent)),
        )

    def extension(self, size: int) -> int:
        """Return how many extra shingles a sketch holds beyond the number that a matching set may be missing."""
        return min(size, 4 + 6 * size * (100 - self.percent) // 1000)


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes. A text under ``width`` words is one shingle."""
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.codes)) + width * words.owners] = words.hashes()
    hashes = padded[:-width]
    for offset in range(1, width):
        hashes = mix_hash64(hashes, offset) + padded[offset : offset - width]
    hashes, start = hashes.view(np.int64), 0
    for n_words in np.bincount(words.owners, minlength=len(texts)).tolist():
        sorted_hashes = np.sort(
            hashes[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        yield sorted_hashes[run_start_mask(sorted_hashes)]
        start += n_words + width


def whole_sets(similarity: Similarity, texts: pa.Array) -> list[list]:
    """Return a single column with the full shingle set of each text."""
    return [list(_shingle_sets(texts, similarity.shingle_words))]


def sketches(similarity: Similarity, texts: pa.Array) -> list[tuple]:
    """Return four columns: each set's size, 128-bit digest, sketch and number of sketch entries allowed not to match.

    A sketch is a prefix of the sorted hashes: as many as a matching set may be missing, plus an extension. The ``j``
    lowest shingles shared by two matching sets are therefore in both sketches, for any ``j`` up to the smaller
    extension.
    """
    rows = []
    for shingles in _shingle_sets(texts, similarity.shingle_words):
        size = len(shingles)
        min_overlap = similarity.least_overlap(len(shingles))
        sketch = shingles[: size - min_overlap + similarity.extension(size)]
        rows.append(
            (
                size,
                xxhash.xxh3_128_digest(shingles),
                sketch,
                len(sketch) - similarity.extension(min_overlap),
            )
        )
    return list(zip(*rows, strict=True))
