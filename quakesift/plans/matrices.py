"""Jobs that build numeric feature matrices with the same feature layout for training and scoring."""

from itertools import count

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from quakesift.operators.assembly import FEATURES_COLUMN
from quakesift.operators.columns import fill_missing, select_columns
from quakesift.operators.indicators import (
    INDICATORS_COLUMN,
    IndicatorEncoder,
    IndicatorModel,
)
from quakesift.operators.outliers import within_limits_sql
from quakesift.plans.buildings import (
    REGION_SHARES,
    read_all_buildings,
    feature_names,
    fit_preprocessing,
    labelled_buildings,
    get_stage,
)
from quakesift.plans.reporting import create_feature_names_df
from quakesift.runtime import create_small_df
from quakesift.schema import (
    CATEGORY_COLUMNS,
    FLAG_COLUMNS,
    GRADE_COLUMN,
    KEY_COLUMN,
    MEASURE_COLUMNS,
)
from quakesift.sources.store import Store
from quakesift.sources.tables import read_table


def one_hot_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categorical columns of training and scoring buildings, dropping the first level of each.

    Writes ``training`` and ``scoring`` with the numeric features followed by one column per indicator, and
    ``indicator_names``, which maps each ``name`` to its ``column_name``. These differ when levels differ only in case.
    """
    training_df = read_table(spark, data_dir, "train_values")
    encoder = IndicatorEncoder(CATEGORY_COLUMNS).fit(training_df)
    name_rows = zip(count(), encoder.names, encoder.column_names(training_df))
    Store.for_job(spark, output_dir, "one_hot_categories").write_all(
        {
            "indicator_names": create_small_df(
                spark, name_rows, "position int, name string, column_name string"
            ),
            "training": encoder.as_columns(
                read_table(spark, data_dir, "train_values", all_cores=True)
            ),
            "scoring": encoder.as_columns(
                read_table(spark, data_dir, "test_values", all_cores=True)
            ),
        }
    )
    encoded_df = encoder.transform(read_all_buildings(spark, data_dir, all_cores=True))
    return encoded_df.select(
        "source",
        KEY_COLUMN,
        INDICATORS_COLUMN,
        encoder.unseen_count().alias("unseen_values"),
    )


def _write_feature_matrix(
    store: Store,
    encoders: PipelineModel,
    buildings: DataFrame,
    leading_columns: list[str],
) -> DataFrame:
    """Write ``matrix`` and its ``feature_names``, and return the same rows in human-readable form."""
    encoded_df = encoders.transform(buildings)
    names_df = create_feature_names_df(store.spark, feature_names(encoders))
    store.write_all(
        {
            "matrix": encoded_df.select(*leading_columns, FEATURES_COLUMN),
            "feature_names": names_df,
        }
    )
    readable_df = encoded_df.withColumn(
        INDICATORS_COLUMN, get_stage(encoders, IndicatorModel).active_names()
    )
    columns = [
        *leading_columns,
        *MEASURE_COLUMNS,
        *FLAG_COLUMNS,
        *REGION_SHARES,
        INDICATORS_COLUMN,
    ]
    return fill_missing(
        select_columns(readable_df, columns),
        dict.fromkeys(MEASURE_COLUMNS + FLAG_COLUMNS, 0),
    )


def prepare_training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training matrix: target-encode regions as grade shares, remove outliers and one-hot encode categories.

    Writes ``matrix``, ``feature_names`` and the fitted ``encoders`` needed for scoring.
    """
    store = Store.for_job(spark, output_dir, "prepare_training_matrix")
    encoders, limits = fit_preprocessing(labelled_buildings(spark, data_dir))
    store.save_model("encoders", encoders)
    inliers_df = labelled_buildings(spark, data_dir, all_cores=True).where(
        within_limits_sql(limits)
    )
    return _write_feature_matrix(
        store, encoders, inliers_df, [KEY_COLUMN, GRADE_COLUMN]
    )


def prepare_scoring_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training_dir: str | None = None
) -> DataFrame:
    """Apply saved encoders to all unlabelled buildings, producing the same features as the training matrix.

    The encoders are loaded from ``training_dir``, the output of ``prepare_training_matrix``. If it is omitted, they are
    first fitted and saved to this job's output. Writes ``matrix`` and ``feature_names``.
    """
    store = Store.for_job(spark, output_dir, "prepare_scoring_matrix")
    if training_dir is None:
        store.save_model(
            "encoders", fit_preprocessing(labelled_buildings(spark, data_dir))[0]
        )
    encoders = Store(spark, training_dir or store.folder).load_model("encoders")
    return _write_feature_matrix(
        store,
        encoders,
        read_table(spark, data_dir, "test_values", all_cores=True),
        [KEY_COLUMN],
    )
