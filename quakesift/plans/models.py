"""Jobs that train and evaluate the damage models."""

from collections.abc import Collection
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakesift.operators.assembly import FEATURES_COLUMN
from quakesift.operators.columns import union_tables
from quakesift.operators.forest import (
    BOUNDED_FOREST,
    FULLY_GROWN_FOREST,
    Forest,
    ForestModel,
    ForestSettings,
)
from quakesift.operators.joins import fill_template
from quakesift.operators.neighbours import NeighbourSearch
from quakesift.operators.outliers import within_limits_sql
from quakesift.operators.smote import COPY_NO, smote
from quakesift.plans.buildings import (
    fit_levels,
    fit_limits,
    fit_preprocessing,
    fit_region_shares,
    fit_share_encoders,
    build_baseline_encoders,
    build_share_encoders,
    load_materialized_buildings,
    with_holdout,
)
from quakesift.plans.reporting import (
    PREDICTION_COLUMN,
    write_holdout_scores,
    write_submission,
    write_variant_scores,
)
from quakesift.runtime import create_small_df, stash, run_concurrently
from quakesift.schema import GRADE_COLUMN, GRADES, KEY_COLUMN
from quakesift.sources.store import Store
from quakesift.sources.tables import read_table


def fit_forest(
    training_df: DataFrame,
    settings: ForestSettings,
    prediction: str = PREDICTION_COLUMN,
) -> ForestModel:
    """Fit a random forest on the ``features`` column. The input may include synthetic rows from oversampling."""
    key_columns = [
        name for name in (KEY_COLUMN, COPY_NO) if name in training_df.columns
    ]
    return Forest(key_columns, GRADE_COLUMN, settings, GRADES, prediction).fit(
        training_df
    )


def fit_damage_model(
    labelled_df: DataFrame, settings: ForestSettings = BOUNDED_FOREST
) -> PipelineModel:
    """Fit the region and category encoders and a random forest on ``labelled_df``, as one persistable pipeline."""
    encoders = fit_share_encoders(labelled_df)
    return PipelineModel(
        [*encoders.stages, fit_forest(encoders.transform(labelled_df), settings)]
    )


def predict_with_passthrough(
    model: PipelineModel, buildings: DataFrame, passthrough_columns: Collection[str]
) -> DataFrame:
    """Apply a pipeline, passing its last stage only ``features`` and the ``passthrough_columns`` present after encoding.

    A stored forest shuffles all of its input columns, and Spark cannot prune the unused ones.
    """
    *encoders, classifier = model.stages
    encoded_df = PipelineModel(encoders).transform(buildings)
    return classifier.transform(
        encoded_df.select(
            *(name for name in encoded_df.columns if name in passthrough_columns),
            FEATURES_COLUMN,
        )
    )


def oversample_grades(encoded_df: DataFrame, probes: int | None) -> DataFrame:
    """Balance the grades with SMOTE, using exact nearest neighbours, or approximate ones if ``probes`` is set."""
    return stash(
        smote(encoded_df, KEY_COLUMN, GRADE_COLUMN, NeighbourSearch(probes=probes))
    )


def _submit_predictions(
    store: Store, data_dir: str, predictions: DataFrame, single_file: bool
) -> DataFrame:
    """Write the submission from the 'scoring' predictions, and return its union with the 'labelled' predictions."""
    scored_df = predictions.where("source = 'scoring'").select(
        KEY_COLUMN, PREDICTION_COLUMN
    )
    submission = fill_template(
        read_table(store.spark, data_dir, "submission_format"), scored_df, KEY_COLUMN
    )
    write_submission(store, submission, PREDICTION_COLUMN, single_file)
    tables = {
        "labelled": predictions.where("source = 'labelled'").select(
            KEY_COLUMN, GRADE_COLUMN, "is_holdout", PREDICTION_COLUMN
        ),
        "submission": submission.withColumn("is_holdout", F.lit(False)),
    }
    return union_tables(tables, "source")


def baseline_damage_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    forest: ForestSettings = BOUNDED_FOREST,
    single_file: bool = False,
) -> DataFrame:
    """Train the baseline random forest on one-hot features, evaluate it on a holdout set and write the submission.

    Returns predictions for all labelled buildings and submission template ids. Writes ``predictions``, the holdout
    ``micro_f1``, ``confusion_matrix`` and ``confusion_report``, ``submission`` as CSV, and the ``model`` with its
    encoders.
    """
    store = Store.for_job(spark, output_dir, "baseline_damage_model")
    labelled_df = with_holdout(load_materialized_buildings(spark, data_dir))
    training_df = labelled_df.where("NOT is_holdout")
    encoders = build_baseline_encoders(fit_levels(training_df))
    model = fit_forest(encoders.transform(training_df), forest)

    scoring_df = read_table(spark, data_dir, "test_values", all_cores=True)
    buildings = union_tables({"labelled": labelled_df, "scoring": scoring_df}, "source")
    predicted_df = model.transform(
        encoders.transform(buildings).select(
            "source", KEY_COLUMN, GRADE_COLUMN, "is_holdout", FEATURES_COLUMN
        )
    )
    save_model = partial(
        store.save_model, "model", PipelineModel([*encoders.stages, model])
    )
    predictions, _ = run_concurrently(
        spark,
        [
            partial(store.write, "predictions", predicted_df.drop(FEATURES_COLUMN)),
            save_model,
        ],
    )
    write_scores = partial(write_holdout_scores, store, predictions.where("is_holdout"))
    return run_concurrently(
        spark,
        [
            partial(_submit_predictions, store, data_dir, predictions, single_file),
            write_scores,
        ],
    )[0]


def engineered_damage_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    forest: ForestSettings = FULLY_GROWN_FOREST,
    probes: int | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Target-encode regions, remove outliers, oversample, split, train a fully grown forest and write the submission.

    The split follows preprocessing, so the holdout leaks into the region shares and synthetic rows and its scores are
    inflated; use ``engineered_model_clean_holdout`` for a leakage-free estimate. Writes the same tables and ``model``
    as the baseline, with scores for both the full holdout and its non-synthetic rows.
    """
    store = Store.for_job(spark, output_dir, "engineered_damage_model")
    labelled_df = load_materialized_buildings(spark, data_dir)
    encoders, limits = fit_preprocessing(labelled_df)
    balanced_df = oversample_grades(
        encoders.transform(labelled_df.where(within_limits_sql(limits))), probes
    )
    split_df = with_holdout(balanced_df, [KEY_COLUMN, COPY_NO])
    model = fit_forest(split_df.where("NOT is_holdout"), forest)
    store.save_model("model", PipelineModel([*encoders.stages, model]))

    inputs_by_source = {
        "labelled": split_df.where(f"{COPY_NO} = 0"),
        "synthetic": split_df.where(f"{COPY_NO} > 0 AND is_holdout"),
        "scoring": encoders.transform(
            read_table(spark, data_dir, "test_values", all_cores=True)
        ).select(KEY_COLUMN, FEATURES_COLUMN),
    }
    predicted_df = model.transform(
        union_tables(inputs_by_source, "source").drop("neighbour_id", "gap")
    )
    predictions = store.write("predictions", predicted_df.drop(FEATURES_COLUMN))
    population_expr = "explode(IF(source = 'labelled', array('all', 'real'), array('all'))) AS population"
    write_holdout_scores(
        store,
        predictions.where("is_holdout").selectExpr("*", population_expr),
        by=["population"],
    )
    return _submit_predictions(store, data_dir, predictions, single_file)


def engineered_model_clean_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    forest: ForestSettings = FULLY_GROWN_FOREST,
    probes: int | None = None,
) -> DataFrame:
    """Evaluate the engineered model without data leakage by splitting off the holdout before any preprocessing.

    Returns each building's role ('train', 'outlier' or 'holdout'), with predictions for the holdout rows only. Writes
    ``predictions`` and the holdout scores.
    """
    store = Store.for_job(spark, output_dir, "engineered_model_clean_holdout")
    labelled_df = with_holdout(load_materialized_buildings(spark, data_dir))
    training_df = labelled_df.where("NOT is_holdout")
    encoders, limits = fit_preprocessing(training_df)
    model = fit_forest(
        oversample_grades(
            encoders.transform(training_df.where(within_limits_sql(limits))), probes
        ),
        forest,
    )

    predicted_df = model.transform(
        encoders.transform(labelled_df.where("is_holdout")).select(
            KEY_COLUMN, GRADE_COLUMN, FEATURES_COLUMN
        )
    )
    holdout_df = store.write(
        "predictions",
        predicted_df.selectExpr(
            KEY_COLUMN, GRADE_COLUMN, "'holdout' AS role", PREDICTION_COLUMN
        ),
    )
    write_holdout_scores(store, holdout_df)
    non_holdout_df = training_df.selectExpr(
        KEY_COLUMN,
        GRADE_COLUMN,
        f"IF({within_limits_sql(limits)}, 'train', 'outlier') AS role",
    )
    return holdout_df.unionByName(non_holdout_df, allowMissingColumns=True)


def compare_preparation_steps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    forest: ForestSettings = BOUNDED_FOREST,
    probes: int | None = None,
) -> DataFrame:
    """Run an ablation of region encoding, outlier removal and oversampling, with the same forest settings and holdout.

    Writes ``predictions``, plus ``training_rows`` and the holdout scores for each of the four variants.
    """
    store = Store.for_job(spark, output_dir, "compare_preparation_steps")
    labelled_df = with_holdout(load_materialized_buildings(spark, data_dir))
    training_df = labelled_df.where("NOT is_holdout")
    region_shares, limits = run_concurrently(
        spark, [lambda: fit_region_shares(training_df), lambda: fit_limits(training_df)]
    )
    inliers_df = training_df.where(within_limits_sql(limits))
    levels = fit_levels(training_df)
    baseline_encoders = build_baseline_encoders(levels)
    share_encoders = build_share_encoders(region_shares, levels)
    inlier_encoders = build_share_encoders(region_shares, fit_levels(inliers_df))
    variants = {
        "baseline": (baseline_encoders, baseline_encoders.transform(training_df)),
        "encoded": (share_encoders, share_encoders.transform(training_df)),
        "trimmed": (inlier_encoders, inlier_encoders.transform(inliers_df)),
        "balanced": (
            inlier_encoders,
            oversample_grades(inlier_encoders.transform(inliers_df), probes),
        ),
    }

    predicted_df = labelled_df
    training_row_counts = []
    for variant, (encoders, variant_df) in variants.items():
        model = fit_forest(variant_df, forest, prediction=f"{variant}_grade")
        predicted_df = model.transform(encoders.transform(predicted_df)).selectExpr(
            *predicted_df.columns, model.prediction
        )
        training_row_counts.append((variant, model.training_rows))
    tables = {
        "predictions": predicted_df.select(
            KEY_COLUMN,
            GRADE_COLUMN,
            "is_holdout",
            *(f"{variant}_grade" for variant in variants),
        ),
        "training_rows": create_small_df(
            spark, training_row_counts, "variant string, training_rows bigint"
        ),
    }
    predictions = store.write_all(tables)["predictions"]
    write_variant_scores(store, predictions, list(variants))
    return predictions
