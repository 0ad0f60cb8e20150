"""Compression-based language identification.

Each language has a Zstandard dictionary of raw text in that language. A document is compressed with every dictionary,
and the smallest output determines its language. The prediction is rejected if the second-best size is too close.
"""

from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakesift.functions.draws import uniform
from quakesift.llm.batches import select_document_fields, apply_text_kernel
from quakesift.llm.kernels.arrays import python_values
from quakesift.runtime import collect_bounded, create_small_df

UNDETERMINED = "und"

_LETTER = r"\p{L}"
# Translation table that maps non-letter ASCII bytes to a space and leaves other bytes unchanged.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
# Compress long texts in blocks; otherwise back-references into the text itself would outweigh the dictionary.
_BLOCK_BYTES = 4096


def _distinct_words(text: str) -> bytes:
    """Lowercase and deduplicate words. Digits, punctuation and repeats would only add noise to the compressed sizes."""
    return b" %b " % b" ".join(
        dict.fromkeys(text.lower().encode().translate(_WORD_BYTES).split())
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # A minimum match length of four bytes lets syllables and short words match.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_DFAST,
        min_match=4,
        window_log=20,
        hash_log=17,
        chain_log=16,
        search_log=1,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    return sum(
        len(compressor.compress(text[i : i + _BLOCK_BYTES]))
        for i in range(0, len(text), _BLOCK_BYTES)
    )


def _detect_languages(
    dictionaries: dict[str, bytes], texts: pa.Array
) -> list[np.ndarray]:
    compressors = {
        lang: _build_compressor(content) for lang, content in dictionaries.items()
    }
    best_lang = np.full(len(texts), UNDETERMINED, object)
    margin = np.zeros(len(texts))
    score = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)
    if compressors:
        normalized = list(map(_distinct_words, python_values(texts.filter(has_letter))))
        sizes = np.array(
            [
                [_compressed_size(compressor, text) for text in normalized]
                for compressor in compressors.values()
            ]
        )
        sorted_sizes = np.sort(sizes, axis=0)
        best_lang[has_letter] = np.array(list(compressors), object)[
            sizes.argmin(axis=0)
        ]
        margin[has_letter] = (
            1 - sorted_sizes[0] / sorted_sizes[1] if len(compressors) > 1 else 1
        )
        # Noise grows with the square root of the compressed size, so scale the differences by it before the softmax.
        score[has_letter] = 1 / np.exp(
            4 * (sorted_sizes[0] - sorted_sizes) / np.sqrt(sorted_sizes[0])
        ).sum(axis=0)
    return [best_lang, margin, score]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language compression dictionaries, ordered from the most frequent language to the least."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_fit_rows: int = 400,
        excerpt_chars: int = 1_000,
        max_languages: int = 500,
        seed: int = 0,
    ) -> "LanguageModel":
        """Build dictionaries from a DataFrame with ``doc_id``, ``text`` and ``lang`` columns.

        Each dictionary holds the words from the middle ``excerpt_chars`` characters of at most ``max_fit_rows``
        documents in its language, sampled by a seeded hash. Rows with no language or no letters, and duplicate
        excerpts, are ignored. Exceeding ``max_languages`` raises an error, which bounds the model size.
        """
        labelled = examples.select(
            "doc_id", "text", F.col("lang").cast("string")
        ).where("lang IS NOT NULL")
        counts = dict(
            collect_bounded(
                labelled.groupBy("lang").count(), max_languages, "languages"
            )
        )
        counts_df = create_small_df(
            examples.sparkSession, counts.items(), "lang string, n_rows long"
        )
        with_random = labelled.join(F.broadcast(counts_df), "lang").withColumn(
            "draw", uniform(["doc_id"], seed, "dictionary")
        )
        # Downsample first, so ranking the most frequent language costs no more than ranking the rarest.
        sampled = with_random.where(
            F.col("draw") * F.col("n_rows") < 2 * max_fit_rows + 100
        )
        excerpt = F.expr(
            f"substring(text, greatest(0, length(text) - {excerpt_chars}) DIV 2 + 1, {excerpt_chars})"
        )
        excerpts = sampled.groupBy("lang", excerpt.alias("excerpt")).agg(
            F.min("draw").alias("draw")
        )
        rank = F.row_number().over(
            Window.partitionBy("lang").orderBy("draw", "excerpt")
        )
        ranked = excerpts.where(F.col("excerpt").rlike(_LETTER)).withColumn(
            "place", rank
        )
        fit_rows = ranked.where(F.col("place") <= max_fit_rows).collect()
        fit_rows.sort(key=lambda row: (-counts[row.lang], row.lang, row.place))
        by_language = groupby(fit_rows, lambda row: row.lang)
        return cls(
            {
                lang: b"".join(_distinct_words(row.excerpt) for row in rows)
                for lang, rows in by_language
            }
        )

    def identify(self, docs: DataFrame, min_margin: float = 0.02) -> DataFrame:
        """Return doc_id, best_lang, margin, score and accepted_lang for every row, including duplicates and null IDs.

        ``margin`` is the relative gap between the two smallest compressed sizes, and ``score`` is a confidence from 0
        to 1. Ties go to the more frequent language. ``accepted_lang`` is ``best_lang``, or ``und`` if the margin is
        below ``min_margin``. Texts that are null or have no letters get ``und`` with score 0, as do all texts if the
        model has no languages.
        """
        schema = "best_lang string, margin double, score double"
        predictions = select_document_fields(
            docs,
            apply_text_kernel(partial(_detect_languages, self.dictionaries), schema),
        )
        accepted_lang = F.when(
            F.col("margin") >= min_margin, F.col("best_lang")
        ).otherwise(UNDETERMINED)
        return predictions.withColumn("accepted_lang", accepted_lang)
