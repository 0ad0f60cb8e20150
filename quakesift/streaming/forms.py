"""Streaming jobs that encode, score and detect outliers in survey forms, deduplicated by ``survey_id``.

Anything a job fits on the training data is saved before its stream starts and reused after a restart.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from quakesift.operators.columns import select_columns
from quakesift.operators.forest import BOUNDED_FOREST, ForestSettings
from quakesift.operators.outliers import (
    first_violated_limit,
    limits_from_table,
    limits_to_table,
)
from quakesift.operators.stages import FittedStage
from quakesift.plans.buildings import (
    REGION_SHARES,
    fit_limits,
    fit_region_shares,
    labelled_buildings,
)
from quakesift.plans.models import predict_with_passthrough
from quakesift.plans.reporting import PREDICTION_COLUMN
from quakesift.plans.scoring import save_damage_model
from quakesift.schema import KEY_COLUMN, REGION_COLUMNS
from quakesift.sources.store import Store
from quakesift.sources.tables import read_table_stream
from quakesift.streaming.runner import run_stream


def read_deduplicated_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stream of survey forms, deduplicated by ``survey_id``."""
    return read_table_stream(spark, data_dir, "survey_feed").dropDuplicates(
        ["survey_id"]
    )


def stream_encode_surveys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: str | None = None,
) -> DataFrame:
    """Target-encode the regions of incoming forms with the grade shares of the labelled buildings.

    Saves the ``encoder`` and appends each full form, with shares in place of its region ids, to ``encoded_forms``.
    """
    store = Store.for_job(spark, output_dir, "stream_encode_surveys")
    if not store.has("encoder"):
        store.save_model(
            "encoder",
            PipelineModel([fit_region_shares(labelled_buildings(spark, data_dir))]),
        )
    encoder = store.load_model("encoder")

    def write_batch(forms_df: DataFrame, batch_id: int) -> None:
        store.write(
            "encoded_forms", encoder.transform(forms_df).drop(*REGION_COLUMNS), batch_id
        )

    run_stream(read_deduplicated_forms(spark, data_dir), store, write_batch, follow)
    return select_columns(
        store.read_appended("encoded_forms"),
        ["survey_id", KEY_COLUMN, *REGION_SHARES, "unseen_regions"],
    )


def stream_score_surveys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: str | None = None,
    forest: ForestSettings = BOUNDED_FOREST,
) -> DataFrame:
    """Predict a damage grade for every incoming form with a saved model.

    Saves the ``model`` and appends to ``predictions``.
    """
    store = Store.for_job(spark, output_dir, "stream_score_surveys")
    if not store.has("model"):
        save_damage_model(store, data_dir, forest)
    model = store.load_model("model")
    # Every micro-batch is cached, so score in the streaming query when possible to cache three columns, not full forms.
    needs_batch = any(
        isinstance(stage, FittedStage) and stage.needs_batch for stage in model.stages
    )

    def score(forms_df: DataFrame) -> DataFrame:
        passthrough_columns = ["survey_id", KEY_COLUMN]
        return predict_with_passthrough(model, forms_df, passthrough_columns).select(
            *passthrough_columns, PREDICTION_COLUMN
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.write(
            "predictions", score(batch_df) if needs_batch else batch_df, batch_id
        )

    forms_stream = read_deduplicated_forms(spark, data_dir)
    run_stream(
        forms_stream if needs_batch else score(forms_stream), store, write_batch, follow
    )
    return store.read_appended("predictions")


def stream_outlier_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: str | None = None,
) -> DataFrame:
    """Check incoming forms against the outlier limits fitted on the labelled buildings.

    Saves the ``limits`` and appends each form to ``accepted``, or to ``outliers`` with the first violated limit in
    ``failed_on``.
    """
    store = Store.for_job(spark, output_dir, "stream_outlier_gate")
    if not store.has("limits"):
        store.write(
            "limits",
            limits_to_table(spark, fit_limits(labelled_buildings(spark, data_dir))),
        )
    limits = limits_from_table(store.read("limits"))

    def write_batch(forms_df: DataFrame, batch_id: int) -> None:
        accepted_df = forms_df.where("failed_on IS NULL").drop("failed_on")
        store.write_all(
            {
                "accepted": accepted_df,
                "outliers": forms_df.where("failed_on IS NOT NULL"),
            },
            batch_id,
        )

    run_stream(
        read_deduplicated_forms(spark, data_dir).withColumn(
            "failed_on", first_violated_limit(limits)
        ),
        store,
        write_batch,
        follow,
    )
    checked_df = store.read_appended("outliers").unionByName(
        store.read_appended("accepted"), allowMissingColumns=True
    )
    return checked_df.select("survey_id", KEY_COLUMN, "failed_on")
