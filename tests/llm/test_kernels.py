"""Tests for the executor-side kernels, checked against brute force on generated input."""

import os
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quakesift.llm.batches import slice_by_bytes
from quakesift.llm.kernels.anchors import find_anchor_runs
from quakesift.llm.kernels.bin_packing import best_fit_decreasing, refine_bins
from quakesift.llm.kernels.divide_skip import (
    InvertedIndex,
    find_similar_pairs,
    find_component_roots,
    merge_skip,
)
from quakesift.llm.kernels.hashed_text import hashed_features
from quakesift.llm.kernels.shingles import Similarity, sketches, whole_sets
from quakesift.llm.kernels.suffix_array import lcp_array, suffix_array
from quakesift.llm.kernels.tool_calls import matches_schema, topological_sort
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_near_duplicate, generate_text

hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)

byte_fragments = st.sampled_from([b"\x00", b"a", b"b", b"ab", b"\xff"])
byte_runs = st.lists(st.tuples(byte_fragments, st.integers(1, 20)), min_size=1)
repetitive_bytes = byte_runs.map(
    lambda runs: b"".join(fragment * n_repeats for fragment, n_repeats in runs)
)
small_sets = st.lists(st.sets(st.integers(-6, 6), min_size=1), min_size=1, max_size=12)


@hypothesis_settings
@given(repetitive_bytes | st.binary(min_size=1), st.integers(1, 3))
def test_suffix_and_lcp_arrays_match_brute_force(fragment, n_repeats):
    data = fragment * n_repeats
    text = np.frombuffer(data, np.uint8)
    expected = sorted(range(len(data)), key=lambda i: data[i:])
    assert suffix_array(text).tolist() == expected
    lcp_lengths = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(expected, expected[1:])
    ]
    assert lcp_array(text, np.array(expected)).tolist() == [0, *lcp_lengths]


@hypothesis_settings
@given(repetitive_bytes, st.integers(1, 30), st.integers(0, 20))
def test_equal_windows_share_anchor_and_runs_with_repeats_are_flagged(
    fragment, anchor_bytes, extra_bytes
):
    window = anchor_bytes + extra_bytes
    data = fragment + b"c" * window + fragment
    anchor_by_window, covered_offsets = {}, []
    for start, end, anchor, may_repeat in zip(
        *find_anchor_runs(data, window, anchor_bytes, 50, 0), strict=True
    ):
        windows = [data[i : i + window] for i in range(start, end)]
        assert all(anchor_by_window.setdefault(w, anchor) == anchor for w in windows)
        assert end - start <= 50 and (may_repeat or len(set(windows)) == len(windows))
        covered_offsets += range(start, end)
    assert covered_offsets == list(range(len(data) - window + 1))


@hypothesis_settings
@given(small_sets, st.integers(1, 6))
def test_merge_skip_finds_values_meeting_min_count(sets, min_count):
    ends = np.cumsum([len(s) for s in sets]).tolist()
    postings = [value for s in sets for value in sorted(s)]
    expected = sorted(
        item for item in Counter(postings).items() if item[1] >= min_count
    )
    assert list(merge_skip(postings, zip([0, *ends], ends), min_count)) == expected


@hypothesis_settings
@given(small_sets, st.sets(st.integers(-8, 8), min_size=1), st.integers(1, 8))
def test_divide_skip_finds_sets_meeting_min_overlap(sets, query, min_overlap):
    index = InvertedIndex([np.array(list(s)) for s in sets], range(len(sets)))
    expected = [
        (set_id, len(s & query))
        for set_id, s in enumerate(sets)
        if len(s & query) >= min_overlap
    ]
    assert list(index.search(np.array(list(query)), min_overlap)) == expected


@hypothesis_settings
@given(small_sets, st.integers(20, 100))
def test_similar_pairs_and_component_roots_match_brute_force(sets, threshold_pct):
    pairs = combinations(enumerate(sets), 2)
    expected_pairs = [
        (a, b, len(x & y))
        for (a, x), (b, y) in pairs
        if 100 * len(x & y) >= threshold_pct * len(x | y)
    ]
    kernel_args = (
        [np.array(list(s)) for s in sets],
        list(map(len, sets)),
        Similarity(1, threshold_pct),
    )
    assert list(find_similar_pairs(*kernel_args)) == expected_pairs
    roots = brute_force.smallest_reachable(
        list(range(len(sets))), [pair[:2] for pair in expected_pairs]
    )
    assert find_component_roots(*kernel_args) == list(roots.values())


@pytest.mark.parametrize("width", [1, 2, 5])
def test_hashed_shingle_overlap_matches_word_tuple_overlap(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b a b a b a",
        "b a",
        "a b",
        generate_text(1, 40),
        generate_text(1, 60),
    ]
    (hashed_sets,) = whole_sets(Similarity(width), pa.array(texts))
    reference_sets = [brute_force.shingle_set(text, width) for text in texts]
    assert [[len(set(a) & set(b)) for a in hashed_sets] for b in hashed_sets] == [
        [len(a & b) for a in reference_sets] for b in reference_sets
    ]


@hypothesis_settings
@given(st.integers(1, 200), st.integers(0, 5), st.integers(0, 30), st.integers(50, 100))
def test_sketches_of_similar_texts_differ_within_mismatch_bound(
    n_words, n_edits, n_extra_words, threshold_pct
):
    texts = [
        generate_text(n_words, n_words),
        make_near_duplicate(
            generate_text(n_words, n_words + n_extra_words), 1, n_edits
        ),
    ]
    if brute_force.jaccard_similar_pairs(list(enumerate(texts)), 2, threshold_pct):
        _, _, (left, right), max_mismatches = sketches(
            Similarity(2, threshold_pct), pa.array(texts)
        )
        assert (
            len(set(left) - set(right)) <= max_mismatches[0]
            and len(set(right) - set(left)) <= max_mismatches[1]
        )


@hypothesis_settings
@given(st.lists(st.integers(1, 30), min_size=1, max_size=40))
def test_refine_bins_stops_when_no_swap_increases_sum_of_squared_loads(lengths):
    initial_bins = best_fit_decreasing(lengths, 30)
    bins = refine_bins(initial_bins, lengths, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    bin_contents = sorted(
        ([lengths[item] for item in items] for items in bins), key=sum, reverse=True
    )
    assert len(bins) <= len(initial_bins) and sum(bin_contents[0]) <= 30
    for fuller_bin, emptier_bin in combinations(bin_contents, 2):
        outgoing_sizes = [
            sum(subset) for n in range(3) for subset in combinations(fuller_bin, n)
        ]
        incoming_sizes = [
            sum(subset) for n in range(3) for subset in combinations(emptier_bin, n)
        ]
        assert not any(
            0 < size_in - size_out <= 30 - sum(fuller_bin)
            for size_in in incoming_sizes
            for size_out in outgoing_sizes
        )


def test_refine_bins_uses_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    assert len(best_fit_decreasing(lengths, 10)) == 3
    assert len(refine_bins(best_fit_decreasing(lengths, 10), lengths, 10)) == 2


def test_hashed_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(1, 50),
        generate_text(1, 50),
    ]
    weights = np.random.default_rng(0).normal(size=2**16)
    unbatched_scores = [
        hashed_features(pa.array([text])).times(weights)[0] for text in texts
    ]
    assert hashed_features(pa.array(texts)).times(weights).tolist() == pytest.approx(
        unbatched_scores
    )


def test_slice_by_bytes_covers_all_rows_and_splits_after_long_text():
    texts = pa.array(["", "abc", "x" * 50, "", "de", "fgh", "ijklm"])
    assert list(slice_by_bytes(texts, 10)) == [slice(0, 3), slice(3, 7)]
    assert list(slice_by_bytes(texts[:0], 10)) == []


def test_topological_sort_orders_by_dependency_then_id():
    assert topological_sort(
        {"d": [], "a": ["d", "elsewhere"], "c": [], "b": ["a", "c"]}
    ) == ["c", "d", "a", "b"]
    assert topological_sort(
        {"a": ["b"], "b": ["a"], "c": ["a"], "d": ["d"], "e": []}
    ) == ["e"]


@pytest.mark.parametrize(
    "schema, good, bad",
    [
        ({"type": "integer"}, 1, True),
        ({"type": ["number", "null"], "minimum": 0, "maximum": 1}, 0.5, 2),
        ({"enum": [1, "a"]}, 1, True),
        ({"type": "string", "minLength": 1, "maxLength": 2}, "ab", ""),
        (
            {"type": "array", "items": {"type": "string"}, "maxItems": 2},
            ["a"],
            ["a", 1],
        ),
        ({"required": ["a"]}, {"a": None}, {"b": 1}),
        (
            {"properties": {"a": {}}, "additionalProperties": False},
            {"a": 1},
            {"a": 1, "b": 1},
        ),
        ({"anyOf": [{"type": "string"}, {"type": "boolean"}]}, False, 0),
        (
            {"$defs": {"a/b": {"type": "integer"}}, "items": {"$ref": "#/$defs/a~1b"}},
            [1],
            ["1"],
        ),
        ({"type": "array", "items": {"$ref": "#"}}, [[[]]], [[1]]),
        ({"oneOf": [{"minimum": 2}, {"maximum": 4}]}, 5, 3),
        ({"allOf": [{"minimum": 2}, {"maximum": 4}]}, 3, 5),
        ({"not": {"type": "null"}}, 0, None),
        ({"if": {"minimum": 5}, "then": {"const": 7}, "else": {"const": 1}}, 7, 2),
        ({"const": {"a": [1.0]}}, {"a": [1]}, {"a": [True]}),
        ({"pattern": "b[$]$"}, "ab$", "ab$\n"),
        ({"exclusiveMinimum": 0}, 0.5, 0),
        ({"exclusiveMaximum": 1}, 0.5, 1),
        ({"minimum": 0, "exclusiveMinimum": True}, 0.5, 0),
        ({"multipleOf": 0.1}, 0.3, 0.35),
        ({"uniqueItems": True}, [1, True], [[1], [1]]),
        ({"contains": {"const": 1}, "maxContains": 1}, [1, 2], [1, 1]),
        ({"prefixItems": [{"type": "string"}], "items": False}, ["a"], ["a", 1]),
        ({"items": [{"type": "string"}], "additionalItems": False}, ["a"], ["a", 1]),
        (
            {
                "patternProperties": {"^x": {"type": "integer"}},
                "additionalProperties": False,
            },
            {"x1": 1},
            {"x1": ""},
        ),
        ({"propertyNames": {"maxLength": 1}}, {"a": 1}, {"ab": 1}),
        ({"minProperties": 1}, {"a": 1}, {}),
        ({"dependentRequired": {"a": ["b"]}}, {"b": 1}, {"a": 1}),
        ({"dependentSchemas": {"a": {"maxProperties": 1}}}, {"a": 1}, {"a": 1, "b": 1}),
    ],
)
def test_matches_schema_enforces_json_schema_keywords(schema, good, bad):
    assert matches_schema(good, schema) and not matches_schema(bad, schema)
