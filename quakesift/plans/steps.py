"""Individual pipeline steps, for inspecting an intermediate table without running a whole job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakesift.operators import columns, frequencies, ordering, outliers
from quakesift.operators.indicators import IndicatorEncoder
from quakesift.operators.joins import lookup_join
from quakesift.operators.profile import table_shape
from quakesift.plans.buildings import BUSINESS_RULES, labelled_buildings
from quakesift.runtime import measure_size
from quakesift.schema import (
    GRADE_COLUMN,
    GRADE_LABELS,
    KEY_COLUMN,
    MEASURE_COLUMNS,
    REGION_COLUMNS,
)
from quakesift.sources.csv_files import read_csv
from quakesift.sources.store import Store
from quakesift.sources.tables import read_table

_SHORT_NAMES = {
    "count_floors_pre_eq": "floors",
    "area_percentage": "area",
    "height_percentage": "height",
    "count_families": "families",
}


def export_labelled_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the labelled buildings to ``labelled_export`` as CSV with a header, then read it back and return it."""
    labelled_df = labelled_buildings(spark, data_dir, all_cores=True)
    path = Store.for_job(spark, output_dir, "export_labelled_csv").write_csv(
        "labelled_export", labelled_df
    )
    return read_csv(spark, path, labelled_df.schema)


def labelled_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and non-key columns of the labelled buildings."""
    return table_shape(labelled_buildings(spark, data_dir), KEY_COLUMN)


def building_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key, the five measures and the grade of each labelled building."""
    return columns.select_columns(
        labelled_buildings(spark, data_dir),
        [KEY_COLUMN, *MEASURE_COLUMNS, GRADE_COLUMN],
    )


def measures_with_short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the measure columns to short names for chart labels."""
    return columns.rename_columns(building_measures(spark, data_dir), _SHORT_NAMES)


def buildings_without_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the region columns from the labelled buildings."""
    return columns.drop_columns(labelled_buildings(spark, data_dir), REGION_COLUMNS)


def named_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each grade in ``train_labels`` to its name, or to null if it is invalid."""
    return columns.recode_values(
        read_table(spark, data_dir, "train_labels"), GRADE_COLUMN, GRADE_LABELS
    )


def ordinary_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures of the labelled buildings with at most three floors and three families."""
    buildings_df = building_measures(spark, data_dir)
    for rule in BUSINESS_RULES:
        buildings_df = columns.threshold_filter(
            buildings_df, rule.column, "<=", rule.upper
        )
    return buildings_df


def buildings_of_typical_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures of the labelled buildings whose age is strictly within the IQR fences."""
    return outliers.iqr_filter(building_measures(spark, data_dir), "age")


def buildings_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the labelled buildings from oldest to newest."""
    return ordering.sort_rows(
        building_measures(spark, data_dir), "age", tie_breaker=KEY_COLUMN
    )


def largest_buildings(
    spark: SparkSession, data_dir: str, *, first_rank: int = 1, last_rank: int = 20
) -> DataFrame:
    """Rank the labelled buildings by descending footprint area and return the given rank range."""
    order_by = [F.desc_nulls_last("area_percentage"), KEY_COLUMN]
    return ordering.select_rank_range(
        building_measures(spark, data_dir), order_by, first_rank, last_rank, "area_rank"
    )


def registered_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each training building's parent regions in ``geo_regions``, joining on the level-3 region id."""
    buildings_df = read_table(spark, data_dir, "train_values").select(
        KEY_COLUMN, "geo_level_3_id"
    )
    return lookup_join(
        buildings_df,
        measure_size(read_table(spark, data_dir, "geo_regions")),
        ["geo_level_3_id"],
    )


def surveyed_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct region ids of the training buildings at each level, indexed in ascending order."""
    return frequencies.build_level_table(
        read_table(spark, data_dir, "train_values"), REGION_COLUMNS
    )


def foundation_grade_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all labelled buildings for each combination of foundation type and grade."""
    return frequencies.group_shares(
        labelled_buildings(spark, data_dir), ["foundation_type", GRADE_COLUMN]
    )


def foundation_grade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the shares to one row per foundation type and one column per grade; missing combinations are null."""
    column_by_grade = {
        grade: f"share_{label.lower()}" for grade, label in GRADE_LABELS.items()
    }
    return frequencies.pivot_wide(
        foundation_grade_shares(spark, data_dir),
        ["foundation_type"],
        GRADE_COLUMN,
        "share",
        column_by_grade,
    )


def buildings_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the training buildings' categorical features as named columns, dropping each first level."""
    buildings_df = read_table(spark, data_dir, "train_values")
    return IndicatorEncoder().fit(buildings_df).as_columns(buildings_df)
