"""Tests for exact, near and substring deduplication and benchmark decontamination, checked against brute force."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quakesift.llm.components import connected_components
from quakesift.llm.decontamination import find_benchmark_overlap, drop_contaminated
from quakesift.llm.exact_dedup import (
    HashDirectory,
    drop_exact_duplicates,
    exact_duplicates,
)
from quakesift.llm.frames import with_group_totals
from quakesift.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from quakesift.llm.kernels.shingles import Similarity
from quakesift.llm.substring_dedup import remove_repeats
from quakesift.runtime import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    make_near_duplicate,
    assign_doc_ids,
    generate_text,
)
from tests.support import (
    with_large_table_strategy,
    assert_same_rows,
    with_both_strategies,
    get_physical_plan,
    to_sorted_rows,
)

pytestmark = pytest.mark.side_by_side

LONG_TEXT = generate_text(0, 60_000)


def uses_python_worker(df) -> bool:
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )


@pytest.mark.parametrize(
    "hash_key",
    [F.xxhash64, lambda text: F.xxhash64(F.length(text) % 3)],
    ids=["sound", "colliding"],
)
def test_exact_dedup_compares_bytes_regardless_of_hash_collisions(spark, hash_key):
    pairs_and_singletons = [generate_text(seed % 90, 9) for seed in range(120)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["common"] * 80,
        *pairs_and_singletons,
        "x" * 300,
        "x" * 299 + "y",
    ]
    rows = assign_doc_ids(texts)
    rows += [rows[4], rows[-1], rows[-1]]
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: -row[0]):
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), i == 0, sha)
        for sha, ids in groups.items()
        for i, doc_id in enumerate(ids)
    ]

    docs_df = corpus(spark, [*rows, (None, "common")])
    assert_same_rows(exact_duplicates(docs_df, hash_key=hash_key), expected)
    deduped_df = drop_exact_duplicates(docs_df, hash_key=hash_key)
    assert_same_rows(
        deduped_df.select("doc_id"), [(ids[0],) for ids in groups.values()]
    )
    assert deduped_df.columns == docs_df.columns and set(
        to_sorted_rows(deduped_df)
    ) <= set(to_sorted_rows(docs_df))
    assert not uses_python_worker(deduped_df)


def test_long_texts_differing_in_last_byte_are_not_duplicates(spark):
    result_df = exact_duplicates(
        corpus(
            spark, [(1, LONG_TEXT + "a"), (2, LONG_TEXT + "b"), (3, LONG_TEXT + "a")]
        )
    )
    assert_same_rows(result_df.select("doc_id", "keep_id"), [(1, 3), (2, 2), (3, 3)])


def test_hash_directory_doubles_until_no_bucket_overflows(spark):
    uniform_keys_df = spark.range(400).selectExpr("xxhash64(id) AS key", "10L AS load")
    clustered_keys_df = spark.range(400).selectExpr(
        "shiftrightunsigned(xxhash64(id), 5) AS key", "10L AS load"
    )
    loads_df = uniform_keys_df.union(clustered_keys_df).union(
        spark.sql("SELECT 7L, 4000L")
    )
    directory = HashDirectory.build(loads_df, bucket_bytes=300)
    key_slots_df = loads_df.where("key != 7").withColumn(
        "slot", F.shiftrightunsigned("key", 64 - directory.depth)
    )
    assert (
        max(
            load
            for _, load in to_sorted_rows(
                key_slots_df.join(directory.slots, "slot").groupBy("bucket").sum("load")
            )
        )
        <= 300
    )
    depths = [
        depth for (depth,) in to_sorted_rows(directory.slots.select("local_depth"))
    ]
    assert (
        len(depths) == 2**directory.depth
        and min(depths) < max(depths) == directory.depth
    )
    assert_same_rows(directory.heavy_keys, [(7, 14)])


def make_near_duplicate_rows() -> list:
    chain = [
        " ".join(generate_text(2, 400).split()[4 * step : 4 * step + 80])
        for step in range(25)
    ]
    cluster = [
        make_near_duplicate(generate_text(1, 90), seed, seed % 5) for seed in range(60)
    ]
    second_cluster = [
        make_near_duplicate(generate_text(1, 90) + " " + generate_text(3, 17), seed, 1)
        for seed in range(100, 115)
    ]
    boilerplate = [
        f"{generate_text(4, 60)} {generate_text(seed, seed % 14)}"
        for seed in range(200, 230)
    ]
    # With four-word shingles, a Jaccard similarity of 17/20 is exactly at the threshold and 17/21 is below it.
    boundary_cases = [
        generate_text(5, 20),
        generate_text(5, 23),
        generate_text(6, 20),
        generate_text(6, 24),
    ]
    long_pair = [LONG_TEXT, make_near_duplicate(LONG_TEXT, 7, 50)]
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *chain,
            *cluster,
            *second_cluster,
            *boilerplate,
            *boundary_cases,
            *long_pair,
            cluster[1].upper(),
        ]
    )


def check_jaccard_join(
    spark, shingle_size: int, threshold_pct: int, tile_sets: int
) -> None:
    rows = make_near_duplicate_rows()
    similar_pairs = brute_force.jaccard_similar_pairs(rows, shingle_size, threshold_pct)
    roots = brute_force.smallest_reachable(list(dict(rows)), list(similar_pairs))
    canonical_ids = brute_force.smallest_reachable(
        list(dict(rows)),
        [pair for pair, similarity in similar_pairs.items() if similarity == 1],
    )
    expected = [
        (
            doc_id,
            len(brute_force.shingle_set(text, shingle_size)),
            roots[doc_id],
            canonical_ids[doc_id],
        )
        for doc_id, text in rows
    ]

    docs_df = corpus(spark, [*rows, *rows[40:60], (None, rows[60][1])])
    jaccard_join = JaccardJoin.of(
        docs_df, Similarity(shingle_size, threshold_pct), tile_sets
    )
    assert_same_rows(jaccard_join.components(), expected)
    assert_same_rows(
        jaccard_join.pairs(),
        [
            (a, b, s)
            for (a, b), s in similar_pairs.items()
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ],
    )


def test_jaccard_join_finds_all_similar_pairs(spark):
    check_jaccard_join(spark, 5, 80, tile_sets=128)


@with_large_table_strategy
def test_jaccard_join_finds_all_similar_pairs_across_tiles(spark):
    check_jaccard_join(spark, 4, 85, tile_sets=3)


def test_drop_near_duplicates_keeps_smallest_id_per_group(spark):
    text = generate_text(1, 200)
    docs_df = corpus(
        spark,
        [
            (5, text),
            (3, make_near_duplicate(text, 1, 2)),
            (4, generate_text(2, 50)),
            (1, None),
            (2, ""),
            (None, "lost"),
        ],
    )
    assert_same_rows(
        drop_near_duplicates(docs_df), docs_df.where("doc_id IN (1, 2, 3, 4)")
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *((nodes[60], leaf) for leaf in nodes[61:390]),
        (nodes[395], nodes[395]),
    ]
    expected = [
        item
        for item in brute_force.smallest_reachable(nodes, edges).items()
        if item[0] != item[1]
    ]
    assert_same_rows(
        connected_components(
            create_small_df(spark, [*edges * 2, (None, 3)], "a long, b long")
        ),
        expected,
    )


def test_group_totals_salts_hot_key_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    totals_df = with_group_totals(
        skewed_df, "key", F.max("id").alias("last"), salt=["id"]
    ).select("*", F.spark_partition_id())
    hot_key_rows = [row[2:] for row in to_sorted_rows(totals_df) if row[0] == -1]
    assert (
        {row[:2] for row in hot_key_rows} == {(3000, 8997)}
        and len(hot_key_rows) == 3000
        and len(set(hot_key_rows)) >= 4
    )


@with_both_strategies
@pytest.mark.parametrize("window, per_scan", [(10, 10**6), (3, 60)])
def test_finds_benchmark_overlap_at_any_position(spark, window, per_scan):
    first_words = generate_text(1, 40).split()
    second_words = generate_text(2, 25).split()
    short_items = [
        "Two, WORDS",
        "one",
        "äöü ß",
        generate_text(3, 7),
        " ".join(first_words[5:16]),
        "la " * 12,
        "",
        None,
        "?!",
    ]
    items = [
        *[(9, " ".join(first_words))] * 2,
        (10, " ".join(second_words)),
        (None, generate_text(4, 12)),
        *enumerate(short_items),
    ]
    texts = [
        *[
            " ".join(first_words[start : start + length])
            for start in (0, 3, 30)
            for length in (9, 10, 14)
        ],
        f"{generate_text(5, 30)} {'--'.join(first_words[2:20]).upper()}. {' '.join(second_words)}",
        " ".join([*first_words[:9], "gap", *first_words[10:]]),
        f"{LONG_TEXT} {' '.join(second_words[-10:])}",
        *[
            "la " * 9,
            "la " * 30,
            "ÄÖÜ ß",
            generate_text(3, 6),
            generate_text(3, 8),
            generate_text(4, 11),
        ],
    ]
    rows = assign_doc_ids([*EDGE_CASE_TEXTS, *texts])
    expected = brute_force.benchmark_overlap(rows, items, window)

    docs_df = corpus(spark, [*rows, rows[17], (None, "one")])
    benchmark_df = create_small_df(spark, items, "item_id long, text string")
    assert_same_rows(
        find_benchmark_overlap(docs_df, benchmark_df, window, per_scan), expected
    )
    clean_ids = {doc_id for doc_id, _, spans, _ in expected if not spans}
    decontaminated_df = drop_contaminated(docs_df, benchmark_df, window, per_scan)
    assert_same_rows(
        decontaminated_df,
        [row for row in to_sorted_rows(docs_df) if row[0] in clean_ids],
    )


def test_empty_benchmark_yields_no_overlap(spark):
    empty_benchmark_df = create_small_df(spark, [], "item_id long, text string")
    overlap_df = find_benchmark_overlap(
        corpus(spark, [(1, "a b"), (2, None)]), empty_benchmark_df
    )
    assert_same_rows(overlap_df, [(1, 2, [], []), (2, 0, [], [])])


def check_remove_repeats(spark, texts: list, window: int, runs_per_bucket: int) -> None:
    rows = assign_doc_ids([*EDGE_CASE_TEXTS, *texts, generate_text(99, 120)])
    rows += [rows[-1], (None, texts[0])]
    expected = brute_force.remove_repeated_spans(rows, window)
    assert_same_rows(
        remove_repeats(corpus(spark, rows), window, runs_per_bucket), expected
    )


def test_removes_repeats_of_minimum_length_and_keeps_shorter_ones(spark):
    long_text = generate_text(0, 22_000)
    min_length_text = generate_text(1, 100)[:400]
    short_text = generate_text(2, 100)[:399]
    periodic_texts = ["a" * 400, "b" * 401, "wx yz" * 2000, "é" * 300 + "è"]
    texts = [
        f"<{min_length_text}>",
        f"[{min_length_text}]",
        f"<{short_text}>",
        f"[{short_text}]",
        *periodic_texts,
    ]
    split_texts = [
        generate_text(3, 100)[:250],
        generate_text(3, 100)[250:],
        generate_text(3, 100),
    ]
    cross_passage_texts = [
        long_text + long_text[:500],
        long_text[65_300:65_900],
        make_near_duplicate(long_text[:9000], 1, 12),
    ]
    check_remove_repeats(spark, [*texts, *split_texts, *cross_passage_texts], 400, 64)


@with_both_strategies
def test_finds_repeats_around_frequent_passage_across_buckets(spark):
    passage = generate_text(1, 14)
    texts = [
        f"{generate_text(seed % 170, 5)} {passage} {generate_text(seed % 190 + 500, 5)}"
        for seed in range(300)
    ]
    check_remove_repeats(spark, [*texts, *[generate_text(2, 30)] * 100], 40, 8)


def test_removes_repeats_with_small_window(spark):
    check_remove_repeats(spark, [generate_text(seed, 6) for seed in range(20)], 3, 8)


@pytest.mark.parametrize(
    "operator",
    [exact_duplicates, drop_exact_duplicates, drop_near_duplicates, remove_repeats],
)
def test_empty_corpus_returns_empty_result(spark, operator):
    assert operator(corpus(spark, [])).count() == 0
