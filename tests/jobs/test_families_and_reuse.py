"""Tests for the non-forest model families and for reusing the study's saved models."""

import math

import numpy as np
import pandas as pd
import pytest
from quakesift.operators.ordinal import OrdinalModel, OrdinalRegression
from quakesift.plans.scoring import score_with_saved_model
from quakesift.runtime import create_small_df
from quakesift.schema import (
    CATEGORY_COLUMNS,
    FLAG_COLUMNS,
    GRADE_COLUMN,
    MEASURE_COLUMNS,
    REGION_COLUMNS,
)

pytestmark = pytest.mark.side_by_side

FAMILIES = ["forest", "tree", "logistic", "boosted"]
PROBABILITIES = ["p_low", "p_medium", "p_high"]

LABELLED_AND_SCORING_SQL = """
SELECT 'labelled' AS source, * FROM train_values JOIN train_labels USING (building_id) WHERE damage_grade IN (1, 2, 3)
UNION ALL SELECT 'scoring', *, NULL FROM test_values
"""
SCORING_AND_NEW_SQL = """
SELECT 'scoring' AS source, building_id, NULL::int AS damage_grade FROM test_values
UNION ALL
SELECT 'new', building_id, (SELECT damage_grade FROM grade_feed
                            WHERE building_id = new.building_id AND damage_grade IN (1, 2, 3)
                            ORDER BY graded_at DESC NULLS LAST, report_id DESC LIMIT 1)
FROM (SELECT building_id FROM survey_feed EXCEPT SELECT building_id FROM train_values) new
"""


def feature_matrix(buildings: pd.DataFrame) -> np.ndarray:
    labelled = buildings[buildings.source == "labelled"]
    columns = [buildings[name] for name in MEASURE_COLUMNS + FLAG_COLUMNS]
    for region in REGION_COLUMNS:
        shares = pd.crosstab(
            labelled[region], labelled[GRADE_COLUMN], normalize="index"
        )
        columns += [buildings[region].map(shares[grade]) for grade in (3, 1, 2)]
    for name in CATEGORY_COLUMNS:
        levels = sorted(set(labelled[name].dropna()))[1:]
        columns += [
            pd.Series([value == level for value in buildings[name]]) for level in levels
        ]
    return np.column_stack([column.astype(float).fillna(0) for column in columns])


def class_probabilities(features: np.ndarray, parameters: np.ndarray) -> np.ndarray:
    weights, thresholds = np.split(parameters, [features.shape[1]])
    return np.diff(
        (1 + np.tanh((thresholds - (features @ weights)[:, None]) / 2)) / 2,
        prepend=0,
        append=1,
    )


def assert_minimizes_loss(
    features: np.ndarray,
    class_indices: np.ndarray,
    parameters: np.ndarray,
    penalty: float,
) -> None:
    """Assert that the gradient is near zero, which for a convex loss holds only at the minimum.

    Uses complex-step differentiation to avoid floating-point cancellation.
    """
    for step in 1e-30j * np.eye(len(parameters)):
        perturbed = parameters + step
        likelihoods = class_probabilities(features, perturbed)[
            np.arange(len(features)), class_indices
        ]
        loss = (
            -np.log(likelihoods).sum()
            + penalty * (perturbed[: features.shape[1]] ** 2).sum()
        )
        assert abs(loss.imag / 1e-30) < 1e-5


@pytest.mark.parametrize("classes", ["no", "abcde"])
def test_ordinal_regression_converges_on_separable_classes_and_unscaled_features(
    spark, classes
):
    features = np.random.default_rng(0).normal(size=(200, 3)) * [1, 1e3, 0]
    class_indices = features[:, 0].argsort().argsort() * len(classes) // len(features)
    rows = [
        *zip(features.tolist(), (classes[index] for index in class_indices)),
        ([9.0] * 3, None),
        ([9.0] * 3, "?"),
    ]
    df = create_small_df(
        spark, rows, "features array<double>, label string"
    ).repartition(3)
    model = OrdinalRegression("label", list(classes), penalty=0.01).fit(df)
    assert_minimizes_loss(
        features, class_indices, np.array(model.weights + model.cuts), 0.01
    )


@pytest.mark.parametrize("width", [1, 150])
def test_ordinal_model_breaks_ties_by_class_order_and_keeps_probabilities_nonzero(
    spark, width
):
    df = create_small_df(
        spark, [([0.0] * width,), ([1e9] * width,)], "features array<double>"
    )
    scored = (
        OrdinalModel([1.0] * width, [0.0], ["low", "high"])
        .transform(df)
        .drop("features")
    )
    assert list(map(tuple, scored.collect())) == [
        ([0.5, 0.5], "low"),
        ([1e-9, 1.0], "high"),
    ]
