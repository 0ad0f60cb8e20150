"""Tests for the corpus jobs and pipeline, run on the sample tables and on small synthetic edge-case tables."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from quakesift.llm import jobs, jobs_sql
from quakesift.llm.tables import read_corpus_table, tokenizer_file
from quakesift.runtime import stash
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Rows,
    corpus,
    assign_doc_ids,
    generate_text,
)
from tests.support import assert_same_rows, to_sorted_rows, run_sql

pytestmark = pytest.mark.side_by_side


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    return dict(to_sorted_rows(run_sql(f"SELECT #1, {column} FROM {table}", data_dir)))


def write_job_inputs(spark, data_dir: Path, rows: Rows) -> str:
    """Write a documents table with conflicting extra column names, plus labels and benchmark tables derived from it."""
    docs_df = corpus(spark, rows).selectExpr("*", "IF(doc_id > 0, 'en', NULL) AS lang")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    labels = pa.array([(1, 1, 0, None)[i % 4] for i in range(len(rows))], pa.int32())
    pq.write_table(
        pa.table({"doc_id": ids, "quality": labels, "toxic": labels}),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": ids[:5], "text": texts[:5]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_pipeline_stage_processes_previous_stage_output(spark, medium_dir):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stash(stage(spark, stage_dfs[-1], medium_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    _, quality_filtered, exact_deduped, near_deduped, decontaminated = (
        dict(to_sorted_rows(df.select("doc_id", "text"))) for df in stage_dfs[:-1]
    )

    quality_labels = read_column_by_id(medium_dir, "labels", "quality")
    assert (
        np.mean(
            [
                (doc_id in quality_filtered) == label
                for doc_id, label in quality_labels.items()
            ]
        )
        >= 0.98
    )
    assert set(exact_deduped) == set(
        {text: doc_id for doc_id, text in sorted(quality_filtered.items())}.values()
    )
    similar_pairs = brute_force.jaccard_similar_pairs(
        list(exact_deduped.items()), 5, 80
    )
    assert set(near_deduped) == set(
        brute_force.smallest_reachable(
            list(exact_deduped), list(similar_pairs)
        ).values()
    )
    benchmark_items = list(read_column_by_id(medium_dir, "benchmark", "text").items())
    overlaps = brute_force.benchmark_overlap(
        list(near_deduped.items()), benchmark_items, 10
    )
    assert set(decontaminated) == {
        doc_id for doc_id, _, spans, _ in overlaps if not spans
    }
    assert (
        len(quality_filtered)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )
    assert {row.doc_id for row in stage_dfs[-1].collect()} == set(decontaminated)


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS * 2, generate_text(0, 30_000)]],
    ids=["empty", "odd"],
)
def test_pipeline_handles_edge_case_tables(spark, tmp_path, texts):
    rows = assign_doc_ids(texts) * 2 + [(None, text) for text in texts[:3]]
    chunks = to_sorted_rows(
        corpus_pipeline.run(spark, write_job_inputs(spark, tmp_path, rows)).select(
            "doc_id", "piece"
        )
    )
    assert len(chunks) == len(set(chunks)) and bool(chunks) == bool(texts)


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.near_duplicate_components, jobs_sql.NEAR_DUPLICATE_COMPONENTS),
        (jobs.exact_duplicate_groups, jobs_sql.EXACT_DUPLICATE_GROUPS),
        (jobs.benchmark_contamination, jobs_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["near", "exact", "benchmark"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, statement):
    assert_same_rows(job(spark, medium_dir), run_sql(statement, medium_dir))


def test_repeated_passages_match_brute_force(spark, small_dir):
    reference_rows = brute_force.remove_repeated_spans(
        list(read_column_by_id(small_dir, "documents", "text").items()), 400
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_rows
    ]
    assert_same_rows(jobs.repeated_passages(spark, small_dir), expected)


def test_repeated_passages_uses_byte_threshold_and_reports_input_length(
    spark, tmp_path
):
    # Two synthetic 80-word passages: one of 399 bytes and one of 400 (including the period appended below).
    short_passage, long_passage = (
        " ".join(f"{letter}{i:03d}" for i in range(80)) for letter in "sl"
    )
    texts = [
        f"({short_passage})",
        f"[{short_passage}]",
        f"({long_passage}.)",
        f"[{long_passage}.]",
    ]
    result_df = jobs.repeated_passages(
        spark, write_job_inputs(spark, tmp_path, list(enumerate(texts)))
    )
    expected = [(0, 401, 0, 0), (1, 401, 0, 0), (2, 402, 400, 1), (3, 402, 400, 1)]
    assert_same_rows(
        result_df.select("doc_id", "n_bytes", "n_removed", "n_spans"), expected
    )


def test_token_counts_match_sentencepiece(spark, medium_dir):
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_file("piece_bpe_32k.model"))
    )
    texts = read_column_by_id(medium_dir, "documents", "text")
    counts = [
        (doc_id, len(text.encode()), len(reference_tokenizer.encode(text)))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        jobs.token_counts(spark, medium_dir), [(*row, row[2] > 4096) for row in counts]
    )


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, small_dir
):
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    packed_df = jobs.packed_sequences(spark, small_dir)
    texts = read_column_by_id(small_dir, "documents", "text")
    rows = packed_df.collect()
    token_ids = {
        doc_id: np.array([*reference_tokenizer.encode(text).ids, 2], "<u4")
        for doc_id, text in texts.items()
    }
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    n_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in rows) == n_tokens
    assert len({row.sequence_id for row in rows}) <= 1.03 * n_tokens / 1024


def test_toxicity_accuracy_on_held_out_documents(spark, medium_dir):
    # The smaller samples have only two to four labelled toxic texts in three of the languages.
    large_dir = str(Path(medium_dir).with_name("sf0.1"))
    toxic_labels = read_column_by_id(large_dir, "labels", "toxic")
    rows = jobs.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == toxic_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in toxic_labels
            ]
        )
        >= 0.98
    )


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    languages = read_column_by_id(medium_dir, "documents", "lang")
    rows = jobs.document_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_quality_accuracy_on_held_out_documents(spark, medium_dir):
    quality_labels = read_column_by_id(medium_dir, "labels", "quality")
    rows = jobs.quality_grades(spark, medium_dir).collect()
    assert (
        np.mean(
            [
                row.kept == quality_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in quality_labels
            ]
        )
        >= 0.97
    )


@pytest.mark.parametrize(
    "job, fold",
    [
        (jobs.toxicity_scores, (2, 4)),
        (jobs.document_languages, (1, 3)),
        (jobs.quality_grades, (0, 5)),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, small_dir, tmp_path, job, fold
):
    docs_df, labels_df = (
        read_corpus_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    is_held_out = jobs.in_fold(*fold)
    relabelled_df = docs_df.where(is_held_out).selectExpr(
        "doc_id", "text", "'xx' AS lang", "source", "n_chars"
    )
    docs_df.where(~is_held_out).union(relabelled_df).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels_df = labels_df.where(is_held_out).selectExpr(
        "doc_id", "1 - quality", "1 - toxic"
    )
    labels_df.where(~is_held_out).union(flipped_labels_df).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(job(spark, str(tmp_path)), job(spark, small_dir))


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
@pytest.mark.parametrize(
    "job",
    [
        jobs.toxicity_scores,
        jobs.document_languages,
        jobs.quality_grades,
        jobs.benchmark_contamination,
    ],
)
def test_classifier_and_contamination_jobs_return_one_non_null_row_per_edge_case_document(
    spark, tmp_path, job, texts
):
    rows = to_sorted_rows(
        job(spark, write_job_inputs(spark, tmp_path, assign_doc_ids(texts)))
    )
    assert len(rows) == len(texts) and not any(None in row for row in rows)
