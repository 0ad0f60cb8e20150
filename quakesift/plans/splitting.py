"""Train/holdout splits and cross-validation folds for the labelled buildings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakesift.operators.columns import union_tables
from quakesift.operators.splits import exact_holdout, stable_holdout, with_folds
from quakesift.plans.buildings import (
    NUM_FOLDS,
    HOLDOUT_FRACTION,
    SPLIT_SEED,
    labelled_buildings,
)
from quakesift.runtime import materialize
from quakesift.schema import GRADE_COLUMN, KEY_COLUMN
from quakesift.sources.store import Store


def train_holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Deterministically hold out an exact fraction of the labelled buildings, rounding the row count up.

    Writes ``training`` and ``holdout`` with all features and the grade. The split threshold is computed from the
    keys alone, so the features are joined and written only once.
    """
    is_holdout = exact_holdout(
        labelled_buildings(spark, data_dir), [KEY_COLUMN], fraction, seed
    )
    labelled_df = labelled_buildings(spark, data_dir, all_cores=True)
    split_expr = F.when(is_holdout, "holdout").otherwise("training")
    store = Store.for_job(spark, output_dir, "train_holdout_split")
    written_dfs = store.write_apart(labelled_df, split_expr, ["training", "holdout"])
    return union_tables(written_dfs, "side").selectExpr(
        KEY_COLUMN, GRADE_COLUMN, "side = 'holdout' AS is_holdout"
    )


def approx_holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Hold out an approximate fraction of the labelled buildings, keeping assignments stable as the data grows."""
    is_holdout = stable_holdout([KEY_COLUMN], fraction, seed)
    return labelled_buildings(spark, data_dir).select(
        KEY_COLUMN, GRADE_COLUMN, is_holdout.alias("is_holdout")
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = NUM_FOLDS,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Assign the labelled buildings to equal-sized cross-validation folds, stratified by grade."""
    return with_folds(
        materialize(
            labelled_buildings(spark, data_dir).select(KEY_COLUMN, GRADE_COLUMN)
        ),
        [KEY_COLUMN],
        GRADE_COLUMN,
        folds,
        seed,
    )
