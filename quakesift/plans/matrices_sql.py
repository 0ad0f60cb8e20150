"""DuckDB reference queries for the feature matrix jobs."""

from quakesift.plans.buildings_sql import (
    ALL_BUILDINGS_CTE,
    OUTLIER_FILTER_CTES,
    format_columns,
    with_region_shares,
)
from quakesift.schema import CATEGORY_COLUMNS, FLAG_COLUMNS, MEASURE_COLUMNS


def _with_category_levels(table: str, training_table: str) -> str:
    """Return a subquery that adds each category's sorted levels in ``training_table`` as ``<category>_levels``."""
    levels_template = f"""(SELECT coalesce(list(DISTINCT l.{{0}} ORDER BY l.{{0}}), [])
                  FROM {training_table} l WHERE l.{{0}} IS NOT NULL) AS {{0}}_levels"""
    return f"(SELECT *, {format_columns(CATEGORY_COLUMNS, levels_template)} FROM {table}) b"


def _readable_matrix_sql(table: str, leading_columns: str) -> str:
    indicator_template = "CASE WHEN list_contains({0}_levels[2:], b.{0}) THEN ['{0}_' || b.{0}] ELSE [] END"
    return f"""
        WITH {OUTLIER_FILTER_CTES}, encoded AS ({with_region_shares(table)})
        SELECT {leading_columns}, {format_columns(MEASURE_COLUMNS + FLAG_COLUMNS, "coalesce({0}, 0) AS {0}")}, COLUMNS('geo_level_._id_'),
               flatten([{format_columns(CATEGORY_COLUMNS, indicator_template)}]) AS indicators
        FROM {_with_category_levels("encoded", "kept_5")}"""


ONE_HOT_CATEGORIES = f"""
WITH {ALL_BUILDINGS_CTE}
SELECT source, building_id,
       flatten([{format_columns(CATEGORY_COLUMNS, "[(b.{0} IS NOT DISTINCT FROM known)::INT FOR known IN {0}_levels[2:]]")}])
           AS indicators,
       {format_columns(CATEGORY_COLUMNS, "(b.{0} IS NOT NULL AND NOT list_contains({0}_levels, b.{0}))::INT", " + ")} AS unseen_values
FROM {_with_category_levels("buildings", "train_values")}"""

PREPARE_TRAINING_MATRIX = _readable_matrix_sql("kept_5", "building_id, damage_grade")

PREPARE_SCORING_MATRIX = _readable_matrix_sql("test_values", "building_id")
