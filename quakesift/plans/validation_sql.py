"""DuckDB SQL for the expected results of the input validation checks."""

from quakesift.plans.buildings_sql import ALL_BUILDINGS_CTE, LABELLED_CTE, unpivot_sql
from quakesift.schema import CATEGORY_COLUMNS, FEATURE_COLUMNS, REGION_COLUMNS

CHECK_INPUT_KEYS = """
SELECT building_id, 'no_label' AS problem FROM train_values ANTI JOIN train_labels USING (building_id)
UNION ALL SELECT building_id, 'label_without_values' FROM train_labels ANTI JOIN train_values USING (building_id)
UNION ALL SELECT building_id, 'bad_grade' FROM train_labels WHERE damage_grade IS NULL OR damage_grade NOT IN (1, 2, 3)
UNION ALL SELECT building_id, 'in_train_and_test' FROM train_values SEMI JOIN test_values USING (building_id)
UNION ALL SELECT building_id, 'not_in_template' FROM test_values ANTI JOIN submission_format USING (building_id)
UNION ALL SELECT building_id, 'template_without_values'
          FROM submission_format ANTI JOIN test_values USING (building_id)"""

VALIDATE_FEATURE_VALUES = f"""
WITH {ALL_BUILDINGS_CTE}
SELECT source, building_id, column_name, CASE WHEN number IS NULL THEN 'missing' ELSE 'out_of_range' END AS problem,
       try_cast(value AS BIGINT) AS bad_value
FROM ({unpivot_sql("buildings", FEATURE_COLUMNS, "source, building_id,")})
WHERE value IS NULL OR value = '' OR NOT CASE column_name
    WHEN 'geo_level_1_id' THEN number BETWEEN 0 AND 30
    WHEN 'geo_level_2_id' THEN number BETWEEN 0 AND 1427
    WHEN 'geo_level_3_id' THEN number BETWEEN 0 AND 12567
    WHEN 'count_floors_pre_eq' THEN number >= 1
    WHEN 'age' THEN number BETWEEN 0 AND 995
    WHEN 'area_percentage' THEN number BETWEEN 1 AND 100
    WHEN 'height_percentage' THEN number BETWEEN 2 AND 32
    WHEN 'count_families' THEN number >= 0
    ELSE number BETWEEN 0 AND 1 END"""

CHECK_REGION_NESTING = f"""
WITH {ALL_BUILDINGS_CTE}
SELECT source, building_id, b.geo_level_1_id, b.geo_level_2_id, b.geo_level_3_id,
       CASE WHEN r.geo_level_3_id IS NULL THEN 'unknown_region'
            WHEN b.geo_level_1_id <> r.geo_level_1_id AND b.geo_level_2_id <> r.geo_level_2_id THEN 'wrong_both'
            WHEN b.geo_level_1_id <> r.geo_level_1_id THEN 'wrong_level_1'
            WHEN b.geo_level_2_id <> r.geo_level_2_id THEN 'wrong_level_2' END AS problem,
       r.geo_level_1_id AS expected_level_1_id, r.geo_level_2_id AS expected_level_2_id
FROM buildings b LEFT JOIN geo_regions r ON b.geo_level_3_id = r.geo_level_3_id
WHERE b.geo_level_3_id IS NOT NULL AND problem IS NOT NULL"""

UNSEEN_SCORING_LEVELS = f"""
WITH {LABELLED_CTE}, counted AS (
    SELECT column_name, value, only_in, count(*) AS buildings,
           count(*) / sum(count(*)) OVER (PARTITION BY only_in, column_name) AS share
    FROM ({unpivot_sql("labelled", REGION_COLUMNS + CATEGORY_COLUMNS, "'training' AS only_in,")}
          UNION ALL {unpivot_sql("test_values", REGION_COLUMNS + CATEGORY_COLUMNS, "'scoring',")})
    GROUP BY column_name, value, only_in)
FROM counted WHERE value IS NOT NULL QUALIFY count(*) OVER (PARTITION BY column_name, value) = 1"""

TRAIN_SCORING_SHIFT = f"""
WITH counted AS (
    SELECT column_name, count(*) FILTER (is_train) AS train_rows, count(*) FILTER (NOT is_train) AS test_rows
    FROM ({unpivot_sql("train_values", FEATURE_COLUMNS, "true AS is_train,")} UNION ALL {unpivot_sql("test_values", FEATURE_COLUMNS, "false,")})
    GROUP BY column_name, value)
SELECT column_name, count(*) FILTER (train_rows > 0) AS train_distinct,
       count(*) FILTER (test_rows > 0) AS test_distinct,
       count(*) FILTER (train_rows > 0 AND test_rows > 0) AS shared_distinct,
       sum(abs(train_rows / (SELECT nullif(count(*), 0) FROM train_values)
               - test_rows / (SELECT nullif(count(*), 0) FROM test_values))) / 2 AS shift
FROM counted GROUP BY column_name"""
