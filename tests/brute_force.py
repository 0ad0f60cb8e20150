"""Brute-force reference implementations for checking distributed computations that cannot be expressed in SQL."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from quakesift.plans.regions_sql import LABELLED_WITH_SHARES
from quakesift.schema import (
    CATEGORY_COLUMNS,
    FLAG_COLUMNS,
    GRADE_COLUMN,
    KEY_COLUMN,
    MEASURE_COLUMNS,
)
from tests.support import to_sorted_rows, run_sql

# Maps each key to its class label and feature vector.
Points = dict[int, tuple[object, np.ndarray]]


def load_labelled_buildings(data_dir: str) -> pd.DataFrame:
    """Load the labelled buildings with their per-region grade shares, indexed by building id."""
    return run_sql(LABELLED_WITH_SHARES, data_dir).to_pandas().set_index(KEY_COLUMN)


def load_building_points(data_dir: str) -> Points:
    buildings = load_labelled_buildings(data_dir)
    indicators = [
        buildings[name] == level
        for name in CATEGORY_COLUMNS
        for level in sorted(set(buildings[name].dropna()))[1:]
    ]
    feature_blocks = [
        buildings[MEASURE_COLUMNS + FLAG_COLUMNS],
        buildings.filter(regex="geo_level_._id_"),
        *indicators,
    ]
    vectors = pd.concat(feature_blocks, axis=1).astype(float).fillna(0).to_numpy()
    return dict(zip(buildings.index, zip(buildings[GRADE_COLUMN], vectors)))


def nearest_distances(points: Points, k: int = 5) -> dict[int, np.ndarray]:
    """Return each key's distances to its ``k`` nearest neighbours in the same class, excluding itself."""
    class_vectors = defaultdict(list)
    for label, vector in points.values():
        class_vectors[label].append(vector)
    class_vectors, distances = {
        label: np.array(vectors) for label, vectors in class_vectors.items()
    }, {}
    for key, (label, vector) in points.items():
        differences = class_vectors[label] - vector
        distances[key] = np.sqrt(
            np.sort(np.einsum("ij,ij->i", differences, differences))[1 : k + 1]
        )
    return distances


def _distance(points: Points, key: int, other_key: int) -> float:
    assert key != other_key and points[key][0] == points[other_key][0]
    return float(np.linalg.norm(points[key][1] - points[other_key][1]))


def evaluate_neighbours(
    points: Points, neighbours_df: DataFrame
) -> dict[object, tuple[float, float]]:
    """Validate a neighbour table and return, per class, its recall and the ratio of its mean distance to the exact mean."""
    neighbours = defaultdict(list)
    exact_distances = nearest_distances(points)
    for key, rank, label, neighbour, distance in sorted(to_sorted_rows(neighbours_df)):
        assert (rank, label) == (len(neighbours[key]) + 1, points[key][0])
        assert math.isclose(distance, _distance(points, key, neighbour), rel_tol=1e-12)
        neighbours[key].append((distance, neighbour))
    comparisons = defaultdict(list)
    for key, top_k in exact_distances.items():
        assert neighbours[key] == sorted(set(neighbours[key])) and len(
            neighbours[key]
        ) == len(top_k)
        for (distance, _), exact_distance in zip(neighbours[key], top_k):
            comparisons[points[key][0]].append(
                (distance <= top_k[-1] * (1 + 1e-12), distance, exact_distance)
            )
    means = {label: np.mean(rows, axis=0) for label, rows in comparisons.items()}
    return {
        label: (recall, distance / exact_distance)
        for label, (recall, distance, exact_distance) in means.items()
    }


def assert_balanced(points: Points, balanced_df: DataFrame) -> dict[object, float]:
    """Validate SMOTE output and return, per class, the fraction of synthetic rows that used a true top-5 neighbour."""
    exact_distances = nearest_distances(points)
    copy_numbers = defaultdict(list)
    is_top_k = defaultdict(list)
    rows = to_sorted_rows(balanced_df)
    for key, copy_no, label, neighbour, gap, features in rows:
        expected_label, expected_features = points[key]
        assert label == expected_label and (copy_no == 0) == (neighbour is None) == (
            gap is None
        )
        copy_numbers[key].append(copy_no)
        if copy_no:
            assert 0 <= gap < 1
            is_top_k[label].append(
                _distance(points, key, neighbour)
                <= exact_distances[key][-1] * (1 + 1e-12)
            )
            expected_features = expected_features + gap * (
                points[neighbour][1] - expected_features
            )
        assert np.array_equal(features, expected_features)
    class_sizes = Counter(label for label, _ in points.values())
    assert Counter(row[2] for row in rows) == dict.fromkeys(
        class_sizes, max(class_sizes.values())
    )
    for key, (label, _) in points.items():
        assert sorted(copy_numbers[key]) == list(range(len(copy_numbers[key])))
        assert len(copy_numbers[key]) == pytest.approx(
            max(class_sizes.values()) / class_sizes[label], abs=0.999999
        )
    return {label: np.mean(flags) for label, flags in is_top_k.items()}


def chi_squared_p_value(statistic: float, dof: int) -> float:
    """Compute the chi-squared p-value using the closed form for integer degrees of freedom."""
    if statistic == 0:
        return 1.0
    half = statistic / 2
    powers = np.arange(dof % 2 / 2, dof / 2 - 0.25)
    terms = [
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    ]
    return dof % 2 * math.erfc(math.sqrt(half)) + sum(terms)


def assert_within_rank_error(
    estimate: float, values: pd.Series, quantile: float, error: float
) -> None:
    sorted_values = np.sort(values)
    last_index = len(values) - 1
    min_rank = math.floor(last_index * (quantile - error)) - 1
    max_rank = math.ceil(last_index * (quantile + error)) + 1
    assert (
        sorted_values[max(min_rank, 0)]
        <= estimate
        <= sorted_values[min(max_rank, last_index)]
    )
