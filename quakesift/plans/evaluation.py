"""Evaluation of the field teams' estimates, or any other predicted grades, against the ground-truth inspection labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakesift.operators.joins import lookup_join
from quakesift.operators.metrics import (
    class_report,
    confusion_cells,
    micro_f1,
    ordinal_errors,
)
from quakesift.operators.ordering import running_totals
from quakesift.plans.buildings import (
    is_valid_grade,
    labelled_buildings,
    read_valid_labels,
)
from quakesift.runtime import materialize_aggregate
from quakesift.schema import GRADE_COLUMN, GRADE_LABELS, GRADES, KEY_COLUMN
from quakesift.sources.tables import read_table

ESTIMATE_COLUMN = "estimated_grade"


def read_valid_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read estimates with a valid grade, dropping exact duplicates. Conflicting estimates for a building are all kept."""
    return (
        read_table(spark, data_dir, "grade_estimates")
        .where(is_valid_grade(ESTIMATE_COLUMN))
        .distinct()
    )


def _join_estimates_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_valid_estimates(spark, data_dir).join(
        read_valid_labels(spark, data_dir), KEY_COLUMN
    )


def micro_f1_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the estimators by micro F1 and include the majority-class baseline score. Ties share a rank."""
    scores = materialize_aggregate(
        micro_f1(
            _join_estimates_with_labels(spark, data_dir),
            GRADE_COLUMN,
            ESTIMATE_COLUMN,
            by=["estimator"],
        )
    )
    score_counts = scores.derive(scores.frame.groupBy("micro_f1").count())
    ranks_df = running_totals(
        score_counts, [], [F.desc("micro_f1")], {"estimators": "count"}
    ).selectExpr("micro_f1", "int(estimators_upto - count + 1) AS f1_rank")
    return lookup_join(scores.frame, scores.derive(ranks_df), ["micro_f1"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actual versus predicted grades for each estimator, including cells with a zero count."""
    cells_df = confusion_cells(
        _join_estimates_with_labels(spark, data_dir),
        GRADE_COLUMN,
        ESTIMATE_COLUMN,
        GRADES,
        by=["estimator"],
    )
    return cells_df.withColumnsRenamed(
        {"actual": "actual_grade", "predicted": "predicted_grade"}
    )


def confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each estimator's totals, precision, recall and F1, per grade and overall."""
    report_df = class_report(
        _join_estimates_with_labels(spark, data_dir),
        GRADE_COLUMN,
        ESTIMATE_COLUMN,
        GRADE_LABELS,
        by=["estimator"],
    )
    return report_df.withColumnRenamed("label", "grade_label")


def micro_f1_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each estimator's errors per level-2 region, including whether it over- or underestimates the damage."""
    buildings_df = labelled_buildings(spark, data_dir).where(
        "geo_level_2_id IS NOT NULL"
    )
    labelled_estimates_df = read_valid_estimates(spark, data_dir).join(
        buildings_df, KEY_COLUMN
    )
    errors_df = ordinal_errors(
        labelled_estimates_df,
        GRADE_COLUMN,
        ESTIMATE_COLUMN,
        by=["estimator", "geo_level_2_id"],
    )
    return errors_df.withColumnRenamed("mean_error", "mean_grade_error")
