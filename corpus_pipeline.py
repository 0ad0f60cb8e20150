"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last filter rows and leave the columns unchanged.
Null text is treated as empty, and empty input produces empty output. The second stage deduplicates repeated rows and
identical texts, and also drops rows with a null id.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quakesift.llm.decontamination import drop_contaminated
from quakesift.llm.exact_dedup import drop_exact_duplicates
from quakesift.llm.jaccard_join import drop_near_duplicates
from quakesift.llm.jobs import fit_quality, packing_plan
from quakesift.llm.kernels.shingles import Similarity
from quakesift.llm.tables import read_corpus_table
from quakesift.settings import session_builder
from quakesift.sources.store import Store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be low quality by a classifier trained on the labelled documents in ``sf_dir``."""
    return fit_quality(spark, sf_dir).keep_good(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole of a shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing plan.

    Each stage's output is written as Parquet under the stage name, by default in the shared directory, and read back.
    """
    store = Store.for_job(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.write(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), args.input, args.output)


if __name__ == "__main__":
    main()
