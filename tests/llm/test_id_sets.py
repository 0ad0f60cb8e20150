"""Tests for bitmap-backed ID sets and for joins that avoid shuffling most document text."""

import pytest

from quakesift.llm.id_sets import IdSet, join_doc_results, exclude_ids
from quakesift.runtime import measure_size, create_small_df, stash
from quakesift.settings import BROADCAST_BYTES
from tests.llm.corpora import corpus
from tests.support import assert_same_rows, with_both_strategies, get_physical_plan

pytestmark = pytest.mark.side_by_side

EDGE_CASE_IDS = [
    -(2**63),
    -65,
    -64,
    -63,
    -1,
    0,
    1,
    31,
    32,
    63,
    64,
    127,
    2**40,
    2**63 - 2,
    2**63 - 1,
]


def parametrize_broadcast_limits(*limits: int) -> pytest.MarkDecorator:
    session_configs = [
        {BROADCAST_BYTES.name: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
        for limit in limits
    ]
    return pytest.mark.parametrize(
        "spark", session_configs, ids=list(map(str, limits)), indirect=True
    )


@with_both_strategies
@pytest.mark.parametrize(
    "members",
    [[], EDGE_CASE_IDS[::2], EDGE_CASE_IDS[1::2]],
    ids=["empty", "even", "odd"],
)
def test_inside_and_outside_split_rows_by_membership(spark, members):
    rows = [(doc_id, "text") for doc_id in [*EDGE_CASE_IDS, 0, 63, None]]
    docs_df = corpus(spark, rows).selectExpr(
        "doc_id", "text", "7 AS bits", "'x' AS block", "struct(1 AS bits) AS ids"
    )
    id_set = IdSet.of(
        create_small_df(
            spark, [(doc_id,) for doc_id in [*members, *members, None]], "doc_id long"
        )
    )
    assert (
        id_set.inside(docs_df).columns
        == id_set.outside(docs_df).columns
        == docs_df.columns
    )
    assert_same_rows(
        id_set.inside(docs_df).select("doc_id", "text"),
        [row for row in rows if row[0] in members],
    )
    assert_same_rows(
        id_set.outside(docs_df).select("doc_id", "text"),
        [row for row in rows if row[0] not in members],
    )


@parametrize_broadcast_limits(1_000)
def test_exclude_ids_avoids_shuffle_for_dense_ids_over_broadcast_limit(spark):
    docs_df = stash(corpus(spark, [(doc_id, "text") for doc_id in range(900)]))
    excluded_ids_df = docs_df.where("doc_id % 3 = 0").select("doc_id")
    filtered_df = exclude_ids(docs_df, excluded_ids_df)
    assert not measure_size(
        excluded_ids_df
    ).fits_broadcast and "hashpartitioning" not in get_physical_plan(filtered_df)
    assert_same_rows(filtered_df, docs_df.where("doc_id % 3 > 0"))


@parametrize_broadcast_limits(0, 500, 1_000_000)
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_doc_results_matches_plain_join_at_any_broadcast_limit(spark, how):
    docs_df = corpus(
        spark, [(doc_id, f"text {doc_id}") for doc_id in [*range(300), 5, None]]
    ).select("doc_id", "text")
    results_df = spark.range(200).selectExpr("id DIV 2 * 5 AS doc_id", "id AS finding")
    joined_df = join_doc_results(
        docs_df, results_df, ["doc_id"], keep_rest=how == "left"
    )
    assert_same_rows(joined_df, docs_df.join(results_df, "doc_id", how))
