"""Shared loaders for the labelled buildings and the preprocessing configuration used by all jobs in the study."""

from collections.abc import Sequence
from functools import partial
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from quakesift.functions.sql_text import is_in
from quakesift.operators.assembly import FeatureAssembler
from quakesift.operators.class_shares import ClassShareEncoder, ClassShareModel
from quakesift.operators.columns import select_columns, union_tables
from quakesift.operators.indicators import IndicatorEncoder, IndicatorModel
from quakesift.operators.joins import attach_labels
from quakesift.operators.outliers import Limit, fit_outlier_limits, within_limits_sql
from quakesift.operators.splits import exact_holdout
from quakesift.runtime import stash, run_concurrently
from quakesift.schema import (
    CATEGORY_COLUMNS,
    FEATURE_COLUMNS,
    FLAG_COLUMNS,
    GRADE_COLUMN,
    GRADES,
    KEY_COLUMN,
    MEASURE_COLUMNS,
    REGION_COLUMNS,
)
from quakesift.sources.tables import read_table

Stage = TypeVar("Stage")

# Config key for the path of a table written by ``load_labelled_buildings``. The caller must keep that table up to date.
LABELLED_TABLE_CONF = "spark.quakesift.labelledTable"

HOLDOUT_FRACTION = 0.2
SPLIT_SEED = 42
NUM_FOLDS = 5

# Nearly all buildings have at most three floors and three families; the rest are excluded from training.
BUSINESS_RULES = [
    Limit.at_most("count_floors_pre_eq", 3),
    Limit.at_most("count_families", 3),
]
# Long-tailed numeric columns, in the order their IQR fences are fitted.
TRIMMED_MEASURES = ["age", "area_percentage", "height_percentage"]

# Maps each grade to the suffix of its region share column, in output column order.
SHARE_NAMES = {3: "high", 1: "low", 2: "medium"}
REGION_SHARES = [
    f"{region}_{suffix}" for region in REGION_COLUMNS for suffix in SHARE_NAMES.values()
]


def is_valid_grade(column: str = GRADE_COLUMN) -> str:
    """Return a SQL predicate that matches valid damage grades."""
    return is_in(column, GRADES)


def read_valid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_labels").where(is_valid_grade())


def labelled_buildings(
    spark: SparkSession, data_dir: str, all_cores: bool = False
) -> DataFrame:
    """Return the training buildings that have a valid damage grade, including the grade column.

    Features and labels are joined on every call unless ``LABELLED_TABLE_CONF`` points to a precomputed table.
    """
    if table_path := spark.conf.get(LABELLED_TABLE_CONF, None):
        return select_columns(
            spark.read.parquet(table_path), [KEY_COLUMN, *FEATURE_COLUMNS, GRADE_COLUMN]
        ).where(is_valid_grade())
    return attach_labels(
        read_table(spark, data_dir, "train_values", all_cores),
        read_valid_labels(spark, data_dir),
        KEY_COLUMN,
    )


def load_materialized_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled buildings from a materialized table, since model fitting scans them many times."""
    labelled = labelled_buildings(spark, data_dir, all_cores=True)
    return labelled if spark.conf.get(LABELLED_TABLE_CONF, None) else stash(labelled)


def read_all_buildings(
    spark: SparkSession, data_dir: str, all_cores: bool = False
) -> DataFrame:
    """Union the training and scoring buildings, recording each row's table name in ``source``."""
    tables = {
        name: read_table(spark, data_dir, name, all_cores)
        for name in ("train_values", "test_values")
    }
    return union_tables(tables, "source")


def with_holdout(df: DataFrame, keys: Sequence[str] = (KEY_COLUMN,)) -> DataFrame:
    """Add an ``is_holdout`` flag that is true for a random 20% of the rows, rounded up."""
    return df.withColumn(
        "is_holdout", exact_holdout(df, keys, HOLDOUT_FRACTION, SPLIT_SEED)
    )


def fit_limits(labelled: DataFrame) -> list[Limit]:
    """Fit the five outlier limits: two business rules, then IQR fences for each long-tailed column in order."""
    return fit_outlier_limits(labelled, BUSINESS_RULES, TRIMMED_MEASURES)


def fit_region_shares(
    labelled: DataFrame, regions: Sequence[str] = tuple(REGION_COLUMNS)
) -> ClassShareModel:
    """Fit a target encoder that adds each region's grade shares and ``unseen_regions``, keeping the region ids."""
    return ClassShareEncoder(
        regions,
        GRADE_COLUMN,
        SHARE_NAMES,
        drop_keys=False,
        unseen_column="unseen_regions",
    ).fit(labelled)


def fit_levels(training: DataFrame) -> IndicatorModel:
    """Fit a one-hot encoder for the categorical columns, dropping the first level of each."""
    return IndicatorEncoder(CATEGORY_COLUMNS).fit(training)


def build_baseline_encoders(indicator_model: IndicatorModel) -> PipelineModel:
    """Build a pipeline that assembles ``features`` from raw region ids, measures, flags and one-hot indicators."""
    return PipelineModel(
        [
            indicator_model,
            FeatureAssembler(
                REGION_COLUMNS + MEASURE_COLUMNS + FLAG_COLUMNS, indicator_model.names
            ),
        ]
    )


def build_share_encoders(
    share_model: ClassShareModel, indicator_model: IndicatorModel
) -> PipelineModel:
    """Build a pipeline that assembles ``features`` from measures, flags, region grade shares and one-hot indicators."""
    return PipelineModel(
        [
            share_model,
            indicator_model,
            FeatureAssembler(
                MEASURE_COLUMNS + FLAG_COLUMNS + share_model.output_columns,
                indicator_model.names,
            ),
        ]
    )


def fit_share_encoders(training: DataFrame) -> PipelineModel:
    """Fit the region shares and category levels on ``training`` and combine them with ``build_share_encoders``."""
    fit_tasks = [partial(fit_region_shares, training), partial(fit_levels, training)]
    return build_share_encoders(*run_concurrently(training.sparkSession, fit_tasks))


def fit_preprocessing(labelled: DataFrame) -> tuple[PipelineModel, list[Limit]]:
    """Fit region shares and outlier limits on all of ``labelled``, and category levels on the rows within the limits."""

    def fit_limits_and_levels() -> tuple[list[Limit], IndicatorModel]:
        limits = fit_limits(labelled)
        return limits, fit_levels(labelled.where(within_limits_sql(limits)))

    fit_tasks = [partial(fit_region_shares, labelled), fit_limits_and_levels]
    share_model, (limits, indicator_model) = run_concurrently(
        labelled.sparkSession, fit_tasks
    )
    return build_share_encoders(share_model, indicator_model), limits


def get_stage(pipeline: PipelineModel, stage_class: type[Stage]) -> Stage:
    """Return the first pipeline stage of the given class."""
    return next(stage for stage in pipeline.stages if isinstance(stage, stage_class))


def feature_names(encoders: PipelineModel) -> list[str]:
    return get_stage(encoders, FeatureAssembler).names
