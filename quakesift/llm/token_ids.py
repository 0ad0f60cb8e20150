"""Encoding of text to token ids using a Hugging Face ``tokenizers`` file.

Plain byte-level BPE uses ``tiktoken`` as a fast path, which produces the same ids about ten times as fast. Encoding
falls back to ``tokenizers`` for texts on which the two could differ, and for all other tokenizer types.
"""

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern of byte-level pre-tokenizers.
_PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Byte-level vocabularies map these bytes to themselves, and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The two libraries may use different Unicode versions, but the Latin blocks are the same in all versions.
_NON_LATIN = re.compile(r"[^\x00-\u024F]")
# tiktoken fails on a pre-token of about a million characters.
_MAX_FAST_PATH_LENGTH = 500_000


def _merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids follow merge order; otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    merged = [
        merge.replace(" ", "") if isinstance(merge, str) else "".join(merge)
        for merge in model["merges"]
    ]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged]
    }


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, in a serializable form that can be sent to executors."""

    definition: str
    ranks: dict[bytes, int] | None
    added_tokens: list[str]

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        text = Path(path).read_text(encoding="utf-8")
        definition = json.loads(text)
        return cls(
            text,
            _merge_ranks(definition),
            [token["content"] for token in definition.get("added_tokens", [])],
        )


class Encoder:
    """Encodes texts to ids without truncation, padding or added special tokens. Use one instance per task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._library: Tokenizer | None = None
        self._agreed: dict[str, bool] = {}
        self._fast = vocabulary.ranks and tiktoken.Encoding(
            "byte-level",
            pat_str=_PRE_TOKENIZER_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )

    def _by_library(self, text: str) -> list[int]:
        if self._library is None:
            self._library = Tokenizer.from_str(self._vocabulary.definition)
            self._library.no_truncation()
            self._library.no_padding()
        return self._library.encode(text, add_special_tokens=False).ids

    def _is_agreed(self, character: str) -> bool:
        """Check whether both libraries tokenize the character the same way.

        The probe uses a contraction because an unrecognized character is grouped with the following apostrophe.
        """
        if character not in self._agreed:
            probe = f"{character}'s {character}"
            self._agreed[character] = self._fast.encode_ordinary(
                probe
            ) == self._by_library(probe)
        return self._agreed[character]

    def _is_plain(self, text: str) -> bool:
        if len(text) > _MAX_FAST_PATH_LENGTH or any(
            token in text for token in self._vocabulary.added_tokens
        ):
            return False
        return text.isascii() or all(
            map(self._is_agreed, set(_NON_LATIN.findall(text)))
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids as a uint32 array."""
        if self._fast and self._is_plain(text):
            return self._fast.encode_to_numpy(text, disallowed_special=())
        return np.array(self._by_library(text), np.uint32)
