"""Data quality checks to run before modelling: key integrity, value ranges, region hierarchy and train/scoring drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakesift.operators.columns import union_tables
from quakesift.operators.drift import (
    compare_distributions,
    total_variation_distance,
    find_unmatched_values,
)
from quakesift.operators.joins import lookup_join
from quakesift.plans.buildings import (
    read_all_buildings,
    is_valid_grade,
    labelled_buildings,
)
from quakesift.runtime import measure_size
from quakesift.schema import (
    CATEGORY_COLUMNS,
    FEATURE_COLUMNS,
    KEY_COLUMN,
    REGION_COLUMNS,
    CORE_TABLES,
    VALID_RANGES,
)
from quakesift.sources.store import Store
from quakesift.sources.tables import read_table

# SQL condition for each key violation. Each table name is a flag that is true if the table contains the building id.
_KEY_VIOLATION_CONDITIONS = {
    "no_label": "train_values AND NOT train_labels",
    "label_without_values": "train_labels AND NOT train_values",
    "bad_grade": "train_labels AND NOT has_grade",
    "in_train_and_test": "train_values AND test_values",
    "not_in_template": "test_values AND NOT submission_format",
    "template_without_values": "submission_format AND NOT test_values",
}


def check_input_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the building ids that are inconsistent across the four input tables, before a join silently drops them."""
    combined_df = union_tables(
        {name: read_table(spark, data_dir, name) for name in CORE_TABLES}, "source"
    )
    presence_df = combined_df.groupBy(KEY_COLUMN).agg(
        *(F.expr(f"bool_or(source = '{name}') AS {name}") for name in CORE_TABLES),
        F.expr(
            f"count_if(source = 'train_labels' AND {is_valid_grade()}) > 0 AS has_grade"
        ),
    )
    violation_exprs = ", ".join(
        f"IF({condition}, '{violation}', NULL)"
        for violation, condition in _KEY_VIOLATION_CONDITIONS.items()
    )
    return presence_df.selectExpr(
        KEY_COLUMN, f"explode(array({violation_exprs})) AS problem"
    ).where("problem IS NOT NULL")


def _is_invalid_expr(feature: str) -> str:
    if feature in CATEGORY_COLUMNS:
        return f"({feature} IS NULL OR {feature} = '')"
    min_value, max_value = VALID_RANGES[feature]
    upper_bound_clause = "" if max_value is None else f" OR {feature} > {max_value}"
    return f"({feature} IS NULL OR {feature} < {min_value}{upper_bound_clause})"


def _violation_struct_expr(feature: str) -> str:
    value_expr = "bigint(NULL)" if feature in CATEGORY_COLUMNS else f"bigint({feature})"
    violation_expr = f"IF({value_expr} IS NULL, 'missing', 'out_of_range')"
    return f"named_struct('column_name', '{feature}', 'problem', {violation_expr}, 'bad_value', {value_expr})"


def validate_feature_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every feature value that is missing or outside its documented range.

    Each building is written to either ``clean`` or ``quarantine``. Quarantined rows list their violations in ``problems``.
    """
    buildings_df = read_all_buildings(spark, data_dir, all_cores=True)
    any_invalid_expr = " OR ".join(map(_is_invalid_expr, FEATURE_COLUMNS))
    violation_exprs = ", ".join(
        f"IF({_is_invalid_expr(feature)}, {_violation_struct_expr(feature)}, NULL)"
        for feature in FEATURE_COLUMNS
    )
    written_dfs = Store.for_job(spark, output_dir, "validate_feature_values").write_all(
        {
            "clean": buildings_df.where(f"NOT ({any_invalid_expr})"),
            "quarantine": buildings_df.where(any_invalid_expr).selectExpr(
                "*", f"array_compact(array({violation_exprs})) AS problems"
            ),
        }
    )
    return written_dfs["quarantine"].selectExpr(
        "source", KEY_COLUMN, "inline(problems)"
    )


def check_region_nesting(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the buildings whose region ids do not match the ``geo_regions`` hierarchy and would distort the encoding."""
    hierarchy_df = read_table(spark, data_dir, "geo_regions").selectExpr(
        "geo_level_3_id",
        "geo_level_1_id AS expected_level_1_id",
        "geo_level_2_id AS expected_level_2_id",
    )
    buildings_df = (
        read_all_buildings(spark, data_dir)
        .select("source", KEY_COLUMN, *REGION_COLUMNS)
        .where("geo_level_3_id IS NOT NULL")
    )
    level_1_mismatch = "geo_level_1_id <> expected_level_1_id"
    level_2_mismatch = "geo_level_2_id <> expected_level_2_id"
    violation_expr = f"""CASE WHEN expected_level_1_id IS NULL THEN 'unknown_region'
                       WHEN {level_1_mismatch} AND {level_2_mismatch} THEN 'wrong_both'
                       WHEN {level_1_mismatch} THEN 'wrong_level_1'
                       WHEN {level_2_mismatch} THEN 'wrong_level_2' END AS problem"""
    return (
        lookup_join(buildings_df, measure_size(hierarchy_df), ["geo_level_3_id"])
        .selectExpr(
            *buildings_df.columns,
            violation_expr,
            "expected_level_1_id",
            "expected_level_2_id",
        )
        .where("problem IS NOT NULL")
    )


def unseen_scoring_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the regions and category levels that occur in only one of the labelled and scoring datasets."""
    scoring_df = read_table(spark, data_dir, "test_values")
    comparison = compare_distributions(
        labelled_buildings(spark, data_dir),
        scoring_df,
        REGION_COLUMNS + CATEGORY_COLUMNS,
    )
    return find_unmatched_values(comparison).withColumnRenamed("rows", "buildings")


def train_scoring_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift as the total variation distance between its training and scoring distributions."""
    training_df = read_table(spark, data_dir, "train_values")
    scoring_df = read_table(spark, data_dir, "test_values")
    drift_df = total_variation_distance(
        compare_distributions(training_df, scoring_df, FEATURE_COLUMNS)
    )
    return drift_df.withColumnsRenamed(
        {"training_distinct": "train_distinct", "scoring_distinct": "test_distinct"}
    )
