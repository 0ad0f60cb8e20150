"""Jobs that run the corpus operators on the tables in a data directory, using production settings.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id plus 0/1 quality and toxic labels, for a
subset of documents), ``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text).
"""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakesift.llm.chat_format import format_conversations
from quakesift.llm.decontamination import find_benchmark_overlap
from quakesift.llm.exact_dedup import exact_duplicates
from quakesift.llm.jaccard_join import JaccardJoin
from quakesift.llm.kernels.shingles import Similarity
from quakesift.llm.language_id import LanguageModel
from quakesift.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from quakesift.llm.quality import QualityModel
from quakesift.llm.substring_dedup import remove_repeats
from quakesift.llm.tables import read_corpus_table, tokenizer_file
from quakesift.llm.token_counts import TokenCounter
from quakesift.llm.token_ids import Vocabulary
from quakesift.llm.toxicity import ToxicityModel

_EOS_TOKEN_ID = 2
_NO_TOOLS = MappingProxyType({})
_COVERED_LENGTH_SQL = (
    "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact duplicate group and whether the document is kept."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those that exceed the context length ``limit``."""
    counter = TokenCounter.from_file(
        tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    )
    counts = counter.count(read_corpus_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.3,
    max_fit_rows: int = 10_000,
) -> DataFrame:
    """Score each document's toxicity. A quarter of the documents are excluded from training and marked ``held_out``.

    Negative labels are used only to estimate the toxic class prior. Duplicate documents count once in training.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    labels = read_corpus_table(spark, data_dir, "labels").where(
        ~held_out & F.col("toxic").isin(0, 1)
    )
    model = ToxicityModel.from_labels(docs.where(~held_out), labels, max_fit_rows)
    predicted = (F.col("score") >= threshold).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component of near-duplicates."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin.of(docs, Similarity(shingle_words, percent)).components()


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, window_words: int = 10
) -> DataFrame:
    """Return the number of words in each document that overlap benchmark items, and a digest of the item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs, benchmark, window_words).selectExpr(
        *[
            "doc_id",
            "n_words",
            f"{_COVERED_LENGTH_SQL} AS n_hit",
            "bigint(size(item_ids)) AS n_items",
        ],
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def chat_transcripts(
    spark: SparkSession, data_dir: str, *, tools: Mapping = _NO_TOOLS
) -> DataFrame:
    """Format each conversation as canonical JSON. ``tools`` maps each tool to its argument schema."""
    return format_conversations(
        read_corpus_table(spark, data_dir, "conversations"), tools
    )


def _load_and_chunk_documents(
    docs: DataFrame, tokenizer_dir: str | None, capacity: int
) -> DataFrame:
    return chunk_documents(
        docs,
        Vocabulary.from_file(tokenizer_file("byte_bpe_50k.json", tokenizer_dir)),
        _EOS_TOKEN_ID,
        capacity,
    )


def packing_plan(
    docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 1024
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum instead of its token ids."""
    chunks = _load_and_chunk_documents(docs, tokenizer_dir, capacity)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    capacity: int = 1024,
) -> DataFrame:
    """Return the packing plan for all documents."""
    return packing_plan(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir, capacity
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    capacity: int = 1024,
) -> DataFrame:
    """Return the token ids of each packed sequence and the start offsets of its documents."""
    chunks = _load_and_chunk_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir, capacity
    )
    return assemble_sequences(pack_chunks(chunks, capacity))


def document_languages(
    spark: SparkSession, data_dir: str, *, max_fit_rows: int = 400
) -> DataFrame:
    """Predict each document's language. A third of the documents are excluded from training and marked ``held_out``.

    ``accepted_lang`` is the predicted language, or ``und`` if another language scores almost as well.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = LanguageModel.fit(docs.where(~held_out), max_fit_rows).identify(docs)
    lang_pred = F.col("best_lang").alias("lang_pred")
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        lang_pred,
        "score",
        "margin",
        "accepted_lang",
    )


def fit_quality(
    spark: SparkSession, data_dir: str, max_fit_rows: int = 10_000
) -> QualityModel:
    """Fit a model with three grades: 0 for low quality, 1 for good quality but toxic, and 2 for good and non-toxic.

    A fifth of the documents are held out for evaluation.
    """
    grade = F.expr(
        "CASE quality WHEN 0 THEN 0 WHEN 1 THEN IF(toxic = 1, 1, 2) END AS grade"
    )
    ratings = (
        read_corpus_table(spark, data_dir, "labels")
        .where(~in_fold(0, 5))
        .select("doc_id", grade)
    )
    return QualityModel.fit(
        read_corpus_table(spark, data_dir, "documents"), ratings, 3, max_fit_rows
    )


def quality_grades(
    spark: SparkSession, data_dir: str, *, max_fit_rows: int = 10_000
) -> DataFrame:
    """Return each document's expected grade, the probability that its grade is above 0, and whether it is ``kept``."""
    scored = fit_quality(spark, data_dir, max_fit_rows).assess(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored.withColumn("held_out", in_fold(0, 5))


def repeated_passages(
    spark: SparkSession, data_dir: str, *, window: int = 400
) -> DataFrame:
    """Return each document's bytes covered by repeated ``window``-byte substrings, and a digest of the remainder."""
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), window
    ).selectExpr(
        *[
            "doc_id",
            "n_bytes",
            f"{_COVERED_LENGTH_SQL} AS n_removed",
            "bigint(size(spans)) AS n_spans",
        ],
        "sha2(kept, 256) AS kept_sha256",
    )


JOBS = {
    job.__name__: job
    for job in (
        exact_duplicate_groups,
        near_duplicate_components,
        repeated_passages,
        benchmark_contamination,
        quality_grades,
        toxicity_scores,
        document_languages,
        token_counts,
        packed_sequences,
        training_sequences,
        chat_transcripts,
    )
}
