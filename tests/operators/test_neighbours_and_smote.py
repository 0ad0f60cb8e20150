import numpy as np
import pytest
from quakesift.operators.smote import smote
from quakesift.runtime import materialize, create_small_df
from tests.brute_force import Points, assert_balanced
from tests.support import with_both_strategies

pytestmark = pytest.mark.side_by_side


def create_points_df(spark, points: Points):
    rows = [(key, label, vector.tolist()) for key, (label, vector) in points.items()]
    return materialize(
        create_small_df(
            spark, rows, "id bigint, y string, features array<double>"
        ).repartition(4)
    )


def make_points(**classes) -> Points:
    labelled = [
        (label, np.asarray(vector, float))
        for label, vectors in classes.items()
        for vector in vectors
    ]
    return {
        7919 * index % 100_003 - 50_000: point for index, point in enumerate(labelled)
    }


def make_edge_case_points() -> Points:
    """Build a class with one-third duplicates and extreme outliers, a grid with tied distances and two tiny classes."""
    rng = np.random.default_rng(3)
    cloud = [
        *rng.normal(size=(400, 3)),
        *[[0.1, 0.2, 0.3]] * 200,
        [2e9, 0, 0],
        [2e9, 1e-3, 0],
        [-2e9, 0, 0],
    ]
    return make_points(
        cloud=cloud, grid=rng.integers(0, 5, (300, 3)), few=np.eye(3), lone=[[1, 1, 1]]
    )


@with_both_strategies
def test_synthetic_rows_lie_between_neighbours(spark):
    majority = [[i, 0] for i in range(40)]
    collinear = [[i, 2 * i] for i in range(6)]
    points = make_points(big=majority, line=collinear, some=np.eye(2).repeat(15, 0))
    balanced_df = smote(create_points_df(spark, points), "id", "y")
    assert assert_balanced(points, balanced_df) == {"line": 1, "some": 1}


def test_selected_features_remain_integers(spark):
    points = make_points(big=[[0, 0]] * 20, small=[[i, i] for i in range(-3, 3)])
    synthetic = (
        smote(create_points_df(spark, points), "id", "y", whole_numbers=[1])
        .where("copy_no > 0")
        .collect()
    )
    assert len(synthetic) == 14 and all(
        row.features[0] != row.features[1] == int(row.features[0]) for row in synthetic
    )


def test_smote_samples_uniformly_under_extreme_class_imbalance(spark):
    df = spark.range(70_006).selectExpr(
        "id", "int(id < 6) AS y", "array(double(id)) AS features"
    )
    synthetic = smote(df, "id", "y").where("copy_no > 0").toPandas()
    assert len(synthetic.drop_duplicates(["id", "copy_no"])) == len(synthetic) == 69_994
    assert np.histogram(synthetic.gap, bins=4, range=(0, 1))[0] == pytest.approx(
        69_994 / 4, abs=500
    )
    assert synthetic.groupby(["id", "neighbour_id"]).size().to_numpy() == pytest.approx(
        69_994 / 30, rel=0.1
    )


def test_smote_skips_balanced_classes_and_rejects_undersized_classes(spark):
    assert (
        smote(create_points_df(spark, make_points(a=[[1]], b=[[2]])), "id", "y").count()
        == 2
    )
    with pytest.raises(ValueError, match="more than 5 rows"):
        smote(
            create_points_df(spark, make_points(a=[[1]] * 12, b=[[2]] * 5)), "id", "y"
        )
