"""Saving a damage model and scoring unlabelled buildings with it."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakesift.operators.forest import BOUNDED_FOREST, PROBABILITIES, ForestSettings
from quakesift.plans.buildings import load_materialized_buildings
from quakesift.plans.models import fit_damage_model, predict_with_passthrough
from quakesift.plans.reporting import PREDICTION_COLUMN
from quakesift.schema import GRADE_LABELS, KEY_COLUMN
from quakesift.sources.store import Store
from quakesift.sources.tables import read_table

_GRADE_NAMES = {grade: label.lower() for grade, label in GRADE_LABELS.items()}
GRADE_PROBABILITY_EXPRS = [
    f"{PROBABILITIES}[{index}] AS p_{name}"
    for index, name in enumerate(_GRADE_NAMES.values())
]


def _score_buildings(
    model: PipelineModel, buildings_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    scored_df = predict_with_passthrough(
        model, buildings_df, [KEY_COLUMN, *passthrough_columns, "unseen_regions"]
    )
    unseen_regions_expr = (
        "unseen_regions"
        if "unseen_regions" in scored_df.columns
        else "int(NULL) AS unseen_regions"
    )
    return scored_df.selectExpr(
        KEY_COLUMN,
        *passthrough_columns,
        unseen_regions_expr,
        *GRADE_PROBABILITY_EXPRS,
        PREDICTION_COLUMN,
    )


def save_damage_model(
    store: Store, data_dir: str, forest: ForestSettings = BOUNDED_FOREST
) -> None:
    """Fit the region lookups, category levels and forest on all labelled buildings and save the pipeline as ``model``."""
    store.save_model(
        "model",
        fit_damage_model(load_materialized_buildings(store.spark, data_dir), forest),
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    forest: ForestSettings = BOUNDED_FOREST,
) -> DataFrame:
    """Load a saved model and predict grades and grade probabilities for the unlabelled buildings.

    ``model_dir`` is the output directory of an earlier job that saved a ``model``. If it is set, the training tables
    are not needed; otherwise a model is fitted and saved first. ``unseen_regions`` is null for a model without region
    lookups, such as the baseline. Writes ``scores``.
    """
    store = Store.for_job(spark, output_dir, "score_with_saved_model")
    scoring_df = read_table(spark, data_dir, "test_values", all_cores=True)
    if model_dir is None:
        save_damage_model(store, data_dir, forest)
    model = Store(spark, model_dir or store.folder).load_model("model")
    return store.write("scores", _score_buildings(model, scoring_df))


def predicted_damage_by_region(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    forest: ForestSettings = BOUNDED_FOREST,
) -> DataFrame:
    """Predict each unlabelled building's grade and aggregate the expected damage by level-2 region.

    Writes the per-building ``predictions``.
    """
    region_column = "geo_level_2_id"
    labelled_df = load_materialized_buildings(spark, data_dir)
    scoring_df = read_table(spark, data_dir, "test_values", all_cores=True)
    scored_df = _score_buildings(
        fit_damage_model(labelled_df, forest), scoring_df, region_column
    )
    predictions_df = Store.for_job(
        spark, output_dir, "predicted_damage_by_region"
    ).write("predictions", scored_df)

    grade_count_exprs = {
        f"predicted_{name}": F.count_if(F.col(PREDICTION_COLUMN) == grade)
        for grade, name in _GRADE_NAMES.items()
    }
    totals_df = (
        predictions_df.where(f"{region_column} IS NOT NULL")
        .groupBy(region_column)
        .agg(
            F.expr("count(*) AS buildings"),
            *(count_expr.alias(name) for name, count_expr in grade_count_exprs.items()),
            F.expr("sum(p_high) AS expected_high"),
        )
    )
    return totals_df.join(
        labelled_df.groupBy(region_column).count(), region_column, "left"
    ).selectExpr(
        region_column,
        "buildings",
        "coalesce(count, 0) AS labelled_buildings",
        *grade_count_exprs,
        "expected_high",
    )
