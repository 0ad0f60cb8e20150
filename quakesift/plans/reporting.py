"""Output helpers for the modelling jobs: holdout metrics, feature names and submissions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quakesift.operators.joins import require_unique_key
from quakesift.operators.metrics import class_report, confusion_cells, micro_f1
from quakesift.runtime import create_small_df
from quakesift.schema import GRADE_COLUMN, GRADE_LABELS, GRADES, KEY_COLUMN
from quakesift.sources.store import Store

PREDICTION_COLUMN = "predicted_grade"


def write_holdout_scores(
    store: Store, holdout: DataFrame, by: Sequence[str] = ()
) -> None:
    """Write ``micro_f1``, ``confusion_matrix`` and ``confusion_report`` (per-class precision and recall)."""
    store.write_all(
        {
            "micro_f1": micro_f1(holdout, GRADE_COLUMN, PREDICTION_COLUMN, by),
            "confusion_matrix": confusion_cells(
                holdout, GRADE_COLUMN, PREDICTION_COLUMN, GRADES, by
            ),
            "confusion_report": class_report(
                holdout, GRADE_COLUMN, PREDICTION_COLUMN, GRADE_LABELS, by
            ),
        }
    )


def write_variant_scores(
    store: Store, predictions_df: DataFrame, variants: Sequence[str]
) -> None:
    """Write holdout metrics for each model variant, reading its predictions from the ``<variant>_grade`` column."""
    stack_args = ", ".join(f"'{variant}', {variant}_grade" for variant in variants)
    holdout_df = predictions_df.where("is_holdout")
    unpivoted_df = holdout_df.selectExpr(
        GRADE_COLUMN,
        f"stack({len(variants)}, {stack_args}) AS (variant, {PREDICTION_COLUMN})",
    )
    write_holdout_scores(store, unpivoted_df, by=["variant"])


def write_submission(
    store: Store, submission_df: DataFrame, grade_column: str, single_file: bool
) -> None:
    """Check that ids are unique, then write ``submission`` as CSV with a header and the template's columns."""
    require_unique_key(submission_df, KEY_COLUMN, "The submission")
    store.write_csv(
        "submission",
        submission_df.selectExpr(KEY_COLUMN, f"{grade_column} AS {GRADE_COLUMN}"),
        single_file,
    )


def create_feature_names_df(
    spark: SparkSession, feature_names: Sequence[str]
) -> DataFrame:
    """Create a DataFrame that maps each zero-based index of an array column to its feature name."""
    return create_small_df(spark, enumerate(feature_names), "position int, name string")
