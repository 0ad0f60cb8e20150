"""DuckDB SQL for the results of the individual pipeline steps."""

from quakesift.plans.buildings_sql import (
    GRADE_NAME,
    LABELLED_CTE,
    MEASURE_LIST,
    unpivot_sql,
    fences_sql,
)
from quakesift.schema import REGION_COLUMNS

_MEASURES_CTES = f"WITH {LABELLED_CTE}, measures AS (SELECT building_id, {MEASURE_LIST}, damage_grade FROM labelled)"

EXPORT_LABELLED_CSV = f"WITH {LABELLED_CTE} FROM labelled"

LABELLED_SHAPE = f"WITH {LABELLED_CTE} SELECT count(*) AS table_rows, 39 AS table_columns FROM labelled"

BUILDING_MEASURES = f"{_MEASURES_CTES} FROM measures"

MEASURES_WITH_SHORT_NAMES = f"""{_MEASURES_CTES}
SELECT building_id, count_floors_pre_eq AS floors, age, area_percentage AS area, height_percentage AS height,
       count_families AS families, damage_grade
FROM measures"""

BUILDINGS_WITHOUT_REGIONS = f"""
WITH {LABELLED_CTE} SELECT * EXCLUDE (geo_level_1_id, geo_level_2_id, geo_level_3_id) FROM labelled"""

NAMED_GRADES = f"SELECT building_id, {GRADE_NAME} AS damage_grade FROM train_labels"

ORDINARY_BUILDINGS = f"{_MEASURES_CTES} FROM measures WHERE count_floors_pre_eq <= 3 AND count_families <= 3"

BUILDINGS_OF_TYPICAL_AGE = f"""{_MEASURES_CTES}, limits AS (SELECT {fences_sql("age")} FROM measures)
FROM measures WHERE age > (SELECT lower_fence FROM limits) AND age < (SELECT upper_fence FROM limits)"""

BUILDINGS_BY_AGE = (
    f"{_MEASURES_CTES} FROM measures ORDER BY age DESC NULLS LAST, building_id"
)

LARGEST_BUILDINGS = f"""{_MEASURES_CTES}
SELECT *, row_number() OVER (ORDER BY area_percentage DESC NULLS LAST, building_id)::INT AS area_rank
FROM measures QUALIFY area_rank <= 20"""

REGISTERED_REGIONS = """
SELECT building_id, geo_level_3_id, r.geo_level_2_id, r.geo_level_1_id
FROM train_values LEFT JOIN geo_regions r USING (geo_level_3_id)"""

SURVEYED_REGIONS = f"""
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY value::BIGINT) - 1)::INT AS code, value
FROM (SELECT DISTINCT column_name, value FROM ({unpivot_sql("train_values", REGION_COLUMNS)})) WHERE value IS NOT NULL"""

FOUNDATION_GRADE_SHARES = f"""
WITH {LABELLED_CTE}
SELECT foundation_type, damage_grade, count(*) AS "rows", count(*) / (SELECT count(*) FROM labelled) AS share
FROM labelled WHERE foundation_type IS NOT NULL GROUP BY foundation_type, damage_grade"""

FOUNDATION_GRADE_TABLE = f"""
SELECT foundation_type, max(share) FILTER (damage_grade = 1) AS share_low,
       max(share) FILTER (damage_grade = 2) AS share_medium, max(share) FILTER (damage_grade = 3) AS share_high
FROM ({FOUNDATION_GRADE_SHARES}) GROUP BY foundation_type"""
