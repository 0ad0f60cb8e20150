"""Tests for token counting and sequence packing, checked against the reference tokenizer libraries."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quakesift.llm.kernels.bin_packing import best_fit_decreasing
from quakesift.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from quakesift.llm.tables import tokenizer_file
from quakesift.llm.token_counts import TokenCounter
from quakesift.llm.token_ids import Encoder, Vocabulary
from quakesift.runtime import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, assign_doc_ids, generate_text
from tests.support import assert_same_rows, to_sorted_rows

pytestmark = pytest.mark.side_by_side


def make_noise_texts(n_texts: int) -> list[str]:
    """Generate random texts that mix whitespace, contractions, punctuation and a wide range of Unicode characters."""
    rng = random.Random(0)
    whitespace = [" ", " ", "  ", "\n", "\r", "\t", "\x1c", "\x85", "\xa0"]
    fragments = [*whitespace, "'s", "'ll", "the", "ing", "é", "▁", ".", "--", "7"]

    def random_char() -> str:
        return chr(
            rng.choice(
                [
                    rng.randrange(0x250),
                    rng.randrange(0xD800),
                    rng.randrange(0xE000, 0x32000),
                ]
            )
        )

    return [
        "".join(
            rng.choice([*fragments, random_char()]) for _ in range(rng.randrange(30))
        )
        for _ in range(n_texts)
    ]


def test_token_counts_match_sentencepiece(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    counter = TokenCounter.from_file(path)
    reference_tokenizer = SentencePieceProcessor(model_file=str(path))
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *make_noise_texts(3000),
            generate_text(0, 200_000),
            " " * 1000,
            "x" * 5000,
        ]
    )
    rows += [rows[4], (None, "no id")]
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_tokenizer.encode(text or "")),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(counter.count(corpus(spark, rows)), expected)
    assert counter.count(corpus(spark, [])).collect() == []


def test_fast_path_only_contains_single_token_strings():
    path = tokenizer_file("piece_bpe_32k.model")
    whole_tokens = TokenCounter.from_file(path).whole_tokens
    reference_tokenizer = SentencePieceProcessor(model_file=str(path))
    assert (
        " the" in whole_tokens
        and "ing" not in whole_tokens
        and len(whole_tokens) > 10_000
    )
    assert {
        len(ids)
        for ids in reference_tokenizer.encode([f"a{token}" for token in whole_tokens])
    } == {2}


@pytest.mark.parametrize(
    "name, is_fast", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_token_ids_match_reference_tokenizer(name, is_fast):
    vocabulary = Vocabulary.from_file(tokenizer_file(name))
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    assert (vocabulary.ranks is not None) == is_fast
    encoder = Encoder(vocabulary)
    vocab_tokens = [token.decode(errors="ignore") for token in vocabulary.ranks or ()]
    for text in [
        *EDGE_CASE_TEXTS[1:],
        *make_noise_texts(3000),
        *vocab_tokens,
        " " * 300_000,
    ]:
        assert (
            encoder.encode(text).tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_documents_round_trip_through_packed_sequences(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    capacity = 32
    boundary_texts = [" a" * length for length in (30, 31, 32, 63, 64)]
    typical_texts = [generate_text(seed, seed % 30) for seed in range(300)]
    rows = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *boundary_texts, *typical_texts, generate_text(0, 9000)]
    )
    chunks_df = chunk_documents(
        corpus(spark, [*rows, (None, "no id")]), Vocabulary.from_file(path), 2, capacity
    )
    packed_df = pack_chunks(chunks_df, capacity, group_pieces=50)
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    assert max(map(len, sequences.values())) == capacity

    restored = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == capacity
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    reference_tokenizer = Tokenizer.from_file(str(path))
    assert restored == {
        doc_id: [*reference_tokenizer.encode(text or "").ids, 2]
        for doc_id, text in [*rows, (None, "no id")]
    }
    assert sum(map(len, sequences.values())) == sum(map(len, restored.values()))


def test_grouped_packing_beats_global_best_fit_and_is_independent_of_partitioning(
    spark,
):
    rng = random.Random(0)
    lengths = [rng.randint(200, 500) for _ in range(6000)]
    chunks_df = create_small_df(spark, enumerate(lengths), "doc_id long, length long")

    def pack_sequences(n_partitions: int) -> list[list[int]]:
        doc_ids_by_sequence = defaultdict(list)
        for doc_id, _, sequence_id, _ in to_sorted_rows(
            pack_chunks(chunks_df.repartition(n_partitions), 1024, 1000)
        ):
            doc_ids_by_sequence[sequence_id].append(doc_id)
        return sorted(doc_ids_by_sequence.values())

    sequences = pack_sequences(2)
    assert len(sequences) < len(
        best_fit_decreasing(lengths, 1024)
    ) and sequences == pack_sequences(5)


def test_packing_keeps_duplicate_rows_and_handles_empty_input(spark):
    vocabulary = Vocabulary.from_file(tokenizer_file("byte_bpe_50k.json"))
    packed_rows = pack_chunks(
        chunk_documents(corpus(spark, [(1, None)] * 10), vocabulary, 2, 4), 4
    ).collect()
    assert sorted(Counter(row.sequence_id for row in packed_rows).values()) == [2, 4, 4]
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == 10
    assert (
        pack_chunks(chunk_documents(corpus(spark, []), vocabulary, 2, 4), 4).collect()
        == []
    )


def test_packing_raises_when_chunk_exceeds_capacity(spark):
    with pytest.raises(Exception, match="1 to 8 tokens"):
        pack_chunks(create_small_df(spark, [(1, 9)], "doc_id long, length long"), 8)
