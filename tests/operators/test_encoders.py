import pytest
from pyspark.ml import Pipeline, PipelineModel

from quakesift.operators.assembly import FeatureAssembler
from quakesift.operators.class_shares import ClassShareEncoder
from quakesift.operators.frequencies import class_sizes
from quakesift.operators.indicators import IndicatorEncoder
from tests.awkward_tables import EDGE_CASE_STRINGS
from quakesift.settings import MAX_CLASSES, MAX_LEVELS
from tests.support import assert_same_rows, with_both_strategies

pytestmark = pytest.mark.side_by_side


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "id int, k string")


@with_both_strategies
def test_class_shares_are_fitted_per_key_and_unseen_keys_get_zeros(spark):
    rows = [
        ("a", "Low"),
        ("a", "High"),
        ("a", "High"),
        ("b", "Medium"),
        ("b", None),
        (None, "Other"),
    ]
    model = ClassShareEncoder(["k"], "y").fit(
        spark.createDataFrame(rows, "k string, y string")
    )
    encoded_df = model.transform(texts(spark, ["a", "b", "z", None]))
    assert encoded_df.columns == ["id", "k_High", "k_Low", "k_Medium"]
    assert_same_rows(
        encoded_df,
        [
            (0, 2 / 3, 1 / 3, 0.0),
            (1, 0.0, 0.0, 1.0),
            (2, 0.0, 0.0, 0.0),
            (3, 0.0, 0.0, 0.0),
        ],
    )


def test_class_share_encoder_can_keep_keys_and_leave_unobserved_pairs_null(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, y int")
    encoded_df = (
        ClassShareEncoder(["k"], "y", drop_keys=False, fill_zeros=False)
        .fit(df)
        .transform(df)
    )
    assert_same_rows(encoded_df, [("a", 1, 1.0, None), ("b", 2, None, 1.0)])


def test_keys_of_different_types_are_encoded_independently(spark):
    df = spark.createDataFrame(
        [("1", 2, 0), ("01", 1, 1), ("01", 2, 1)], "text string, whole int, y int"
    )
    encoded_df = ClassShareEncoder(["text", "whole"], "y").fit(df).transform(df)
    assert_same_rows(
        encoded_df.select("text_1", "whole_1"), [(0.0, 0.5), (1.0, 1.0), (1.0, 0.5)]
    )


def test_first_level_null_and_unseen_values_encode_as_all_zeros(spark):
    model = IndicatorEncoder().fit(texts(spark, ["b", "a", None, "c"]))
    scoring_df = texts(spark, ["b", "a", None, "c", "new"])
    wide_df = model.as_columns(scoring_df)
    assert wide_df.columns == ["id", "k_b", "k_c"]
    assert_same_rows(wide_df, [(0, 1, 0), (1, 0, 0), (2, 0, 0), (3, 0, 1), (4, 0, 0)])
    assert_same_rows(scoring_df.where(model.unseen_count() == 1), [(4, "new")])


def test_levels_differing_in_case_get_distinct_parquet_columns(spark, tmp_path):
    df = texts(spark, ["b", *EDGE_CASE_STRINGS])
    IndicatorEncoder(drop_first=False).fit(df).as_columns(df).write.parquet(
        str(tmp_path / "wide")
    )
    stored_df = spark.read.parquet(str(tmp_path / "wide"))
    assert {"k_B", "k_b_"} <= set(stored_df.columns)
    assert all(sum(row[1:]) == 1 for row in stored_df.collect())


def test_encoders_handle_high_cardinality_levels_and_classes(spark):
    df = spark.range(301).selectExpr(
        "id", "id DIV 2 AS pair", "nullif(id, 300) AS k", "id % 2 AS odd"
    )
    one_hot_model = IndicatorEncoder(["k", "odd"]).fit(df)
    features_df = FeatureAssembler(["id"], one_hot_model.names).transform(
        one_hot_model.transform(df)
    )
    expected = [
        (i, [i, *(level == i for level in range(1, 300)), i % 2]) for i in range(301)
    ]
    assert_same_rows(features_df.select("id", "features"), expected)

    shares_df = (
        ClassShareEncoder(["pair"], "k")
        .fit(df)
        .with_share_arrays(df.where("id < 300"), ["shares"])
    )
    expected = [(i, [0.5 * (k // 2 == i // 2) for k in range(300)]) for i in range(300)]
    assert_same_rows(shares_df.select("id", "shares"), expected)


def test_too_many_levels_raises(spark):
    with pytest.raises(ValueError, match="more than 2 levels"):
        IndicatorEncoder(most_levels=2).fit(texts(spark, "abc"))


def test_level_and_class_limits_are_read_from_session_config(spark):
    df = texts(spark, "abc")
    spark.conf.set(MAX_LEVELS.name, 2)
    spark.conf.set(MAX_CLASSES.name, 2)
    with pytest.raises(ValueError, match=MAX_LEVELS.name):
        IndicatorEncoder().fit(df)
    with pytest.raises(ValueError, match=MAX_CLASSES.name):
        class_sizes(df, df.columns[-1])


def test_encoders_support_ml_pipeline_save_and_load(spark, tmp_path):
    df = texts(spark, EDGE_CASE_STRINGS).selectExpr(
        "*", "id % 3 AS region", "id % 2 AS y"
    )
    model = Pipeline(
        stages=[ClassShareEncoder(["region"], "y"), IndicatorEncoder()]
    ).fit(df)
    model.save(str(tmp_path / "model"))
    assert_same_rows(
        PipelineModel.load(str(tmp_path / "model")).transform(df), model.transform(df)
    )
