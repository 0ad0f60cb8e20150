"""Tests for statistical jobs with no reference SQL, compared against pandas on the edge-case tables."""

from itertools import count

import numpy as np
import pandas as pd
import pytest

from quakesift.jobs import JOBS
from quakesift.plans import events, profiling, steps, trimming
from quakesift.plans.buildings import TRIMMED_MEASURES
from quakesift.schema import FEATURE_COLUMNS, GRADE_COLUMN, KEY_COLUMN, MEASURE_COLUMNS
from quakesift.sources.store import Store
from tests.brute_force import assert_within_rank_error, load_labelled_buildings
from tests.support import assert_same_rows

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize("is_awkward", [False, True])
def test_trimming_repeats_until_no_rows_are_dropped(
    spark, small_dir, awkward_dir, tmp_path, is_awkward
):
    data_dir = awkward_dir if is_awkward else small_dir
    pdf, expected = load_labelled_buildings(data_dir), []
    for pass_no in count(1):
        rows_at_start = len(pdf)
        for column in TRIMMED_MEASURES:
            q1, q3 = pdf[column].quantile([0.25, 0.75])
            lower = q1 - 1.5 * (q3 - q1)
            upper = q3 + 1.5 * (q3 - q1)
            rows_in = len(pdf)
            pdf = pdf[pdf[column].between(lower, upper, inclusive="neither")]
            fences = (None, None) if np.isnan(q1) else (lower, upper)
            expected.append((pass_no, column, *fences, rows_in, len(pdf)))
        if len(pdf) == rows_at_start:
            break
    assert_same_rows(
        trimming.trim_until_stable(spark, data_dir, str(tmp_path)), expected
    )
    assert_same_rows(
        Store(spark, str(tmp_path)).read("survivors").select(KEY_COLUMN),
        [(key,) for key in pdf.index],
    )


def test_approximate_profile_is_within_error_bounds(spark, medium_dir):
    pdf = pd.read_parquet(f"{medium_dir}/train_values.parquet")
    profile = profiling.approx_column_profile(spark, medium_dir).collect()
    assert [row.column_name for row in profile] == list(pdf.columns)
    for row in profile:
        values = pdf[row.column_name].dropna()
        assert (row.non_null, row.nulls) == (len(values), len(pdf) - len(values))
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.03)
        if row.column_name in MEASURE_COLUMNS:
            assert (row.min_value, row.max_value) == (values.min(), values.max())
            for estimate, quantile in (
                (row.q1, 0.25),
                (row.median, 0.5),
                (row.q3, 0.75),
            ):
                assert_within_rank_error(estimate, values, quantile, 0.002)
        else:
            assert row[4:] == (None,) * 5


def test_approximate_fences_report_exact_row_counts(spark, awkward_dir):
    pdf = pd.read_parquet(f"{awkward_dir}/events.parquet")
    groups = dict(iter(pdf[np.isfinite(pdf.value)].groupby("event_type").value))
    fences = events.approx_event_value_fences(spark, awkward_dir).collect()
    assert sorted(row.event_type for row in fences) == sorted(groups)
    for row in fences:
        values = groups[row.event_type]
        assert_within_rank_error(row.q1, values, 0.25, 0.001)
        assert_within_rank_error(row.q3, values, 0.75, 0.001)
        is_inlier = values.between(
            row.lower_fence, row.upper_fence, inclusive="neither"
        )
        assert (row.n, row.rows_kept) == (len(values), is_inlier.sum())


def test_full_profile_matches_pandas(spark, awkward_dir, tmp_path):
    report = profiling.full_profile_report(spark, awkward_dir, str(tmp_path)).collect()
    metrics = {row[:3]: row.value for row in report}
    pdf = load_labelled_buildings(awkward_dir)[[*FEATURE_COLUMNS, GRADE_COLUMN]]
    assert len(metrics) == len(report)
    expected = {
        ("overview", "*", "duplicate_rows"): pdf.duplicated().sum(),
        ("overview", "*", "missing_cells"): pdf.isna().to_numpy().sum(),
        ("column", "age", "stddev"): pdf.age.std(),
        ("pearson", "age", GRADE_COLUMN): pdf.age.corr(pdf[GRADE_COLUMN]),
        ("spearman", "age", GRADE_COLUMN): pdf[["age", GRADE_COLUMN]]
        .corr("spearman")
        .age[GRADE_COLUMN],
        ("missing_together", "age", "position"): pdf.age.isna().corr(
            pdf.position.isna()
        ),
        ("missing_pattern", "*", "has_secondary_use_school"): (
            pdf.isna().sum(axis=1) == 1
        ).sum(),
        ("alert", "has_secondary_use_school", "missing"): 1,
    }
    assert {key: metrics[key] for key in expected} == pytest.approx(expected)
    interactions = (
        Store(spark, str(tmp_path))
        .read("interactions")
        .where(f"column_a = 'age' AND column_b = '{GRADE_COLUMN}'")
    )
    assert interactions.count() == len(pdf.groupby(["age", GRADE_COLUMN]).size())


def test_one_hot_columns_match_pandas_get_dummies(spark, small_dir):
    actual = (
        steps.buildings_with_indicators(spark, small_dir)
        .toPandas()
        .sort_values(KEY_COLUMN)
    )
    expected = pd.get_dummies(
        pd.read_parquet(f"{small_dir}/train_values.parquet"), drop_first=True
    ).sort_values(KEY_COLUMN)
    assert [name.rstrip("_") for name in actual.columns] == list(expected.columns)
    assert np.array_equal(
        actual.to_numpy(float), expected.to_numpy(float), equal_nan=True
    )


@pytest.mark.parametrize(
    "name, rows",
    [
        ("column_profile", 39),
        ("approx_column_profile", 39),
        ("duplicate_report", 2),
        ("train_scoring_shift", 38),
        ("iqr_fences", 5),
        ("outlier_chain_report", 15),
        ("trim_until_stable", 3),
        ("encoding_leakage_check", 3),
        ("encode_users_by_event_type", 0),
        ("prepare_scoring_matrix", 0),
        ("stratified_folds", 0),
    ],
)
def test_reports_have_expected_row_count_on_empty_input(spark, empty_dir, name, rows):
    assert len(JOBS[name](spark, empty_dir).collect()) == rows
