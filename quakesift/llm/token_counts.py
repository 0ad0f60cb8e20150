"""Token counting for SentencePiece models, with a fast path for single-token words.

A pre-token is a run of spaces plus the following word. If no piece crosses a pre-token boundary, a text's token count
is the sum of the counts of its pre-tokens. Pre-tokens verified to encode to a single token count as 1. Only the rest
are run through the tokenizer, after being deduplicated within each slice of texts.
"""

from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from quakesift.llm.batches import select_document_fields, apply_text_kernel
from quakesift.llm.kernels.arrays import (
    python_values,
    texts_to_buffer,
    texts_from_buffer,
)

# SentencePiece escapes spaces with this character, and treats it as a space in the input.
_SPACE_MARK = "▁"
# Larger slices benefit more from pre-token deduplication.
_SLICE_BYTES = 16 * 2**20
_MERGE_BATCH_SIZE = 20_000


def _require_separable(processor: SentencePieceProcessor, pieces: list[str]) -> None:
    """Raise unless normalization only escapes spaces and adds a leading one, and no piece spans two pre-tokens."""
    probe = "  " + "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)])) + "  "
    if processor.normalize(probe) != (" " + probe).replace(" ", _SPACE_MARK):
        raise ValueError(
            "The model rewrites its input, so its pre-tokens cannot be counted one by one"
        )
    if " " not in pieces or any(" " in piece.lstrip(" ") for piece in pieces):
        raise ValueError(
            "The model's pieces do not stop at spaces, so its pre-tokens cannot be counted one by one"
        )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all pre-tokens in order, with their leading spaces, and the index of each text's first pre-token."""
    normalized = pc.binary_replace_slice(
        pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
    )
    data, offsets = texts_to_buffer(normalized)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return texts_from_buffer(data, boundaries), np.searchsorted(
        boundaries, offsets[:-1]
    )


def _count_bytes_and_tokens(
    model: bytes, whole_tokens: pa.Array, texts: pa.Array
) -> list[np.ndarray]:
    processor = SentencePieceProcessor(model_proto=model)
    pre_tokens, text_starts = _pre_tokenize(texts)
    encoded = pre_tokens.dictionary_encode()
    token_counts = np.ones(len(encoded.dictionary), np.int32)
    slow_path_indices = np.flatnonzero(
        ~pc.is_in(encoded.dictionary, whole_tokens).to_numpy(zero_copy_only=False)
    )
    for start in range(0, len(slow_path_indices), _MERGE_BATCH_SIZE):
        batch_indices = slow_path_indices[start : start + _MERGE_BATCH_SIZE]
        # Strip the leading space, since the model adds it back.
        words = python_values(
            pc.binary_replace_slice(encoded.dictionary.take(batch_indices), 0, 1, "")
        )
        token_counts[batch_indices] = list(
            map(len, processor.encode(words, num_threads=1))
        )
    n_bytes = pc.binary_length(texts).to_numpy().astype(np.int64)
    n_tokens = np.add.reduceat(
        token_counts[encoded.indices.to_numpy()], text_starts, dtype=np.int64
    )
    return [n_bytes, np.where(n_bytes > 0, n_tokens, 0)]


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using a SentencePiece model and the pre-tokens verified to encode to a single token."""

    model: bytes
    whole_tokens: list[str]

    @classmethod
    def from_file(cls, path: str | Path) -> "TokenCounter":
        """Load a ``.model`` file and find its single-token pre-tokens. Raise if it does not support the fast path."""
        model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        pieces = [
            processor.id_to_piece(index).replace(_SPACE_MARK, " ")
            for index in range(processor.vocab_size())
        ]
        _require_separable(processor, pieces)
        candidates = [piece for piece in pieces if piece.startswith(" ")]
        encodings = processor.encode([piece[1:] for piece in candidates], num_threads=1)
        return cls(
            model,
            [
                " ",
                *(
                    piece
                    for piece, ids in zip(candidates, encodings, strict=True)
                    if len(ids) == 1
                ),
            ],
        )

    def count(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_bytes and n_tokens for every row, including duplicates and null ids.

        BOS and EOS tokens are not counted, so a null or empty text has zero tokens. Does not trigger a shuffle.
        """
        kernel = partial(
            _count_bytes_and_tokens,
            self.model,
            pa.array(self.whole_tokens, pa.large_string()),
        )
        return select_document_fields(
            docs, apply_text_kernel(kernel, "n_bytes long, n_tokens long", _SLICE_BYTES)
        )
