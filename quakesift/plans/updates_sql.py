"""DuckDB SQL for the results of the update jobs."""

from quakesift.plans.buildings_sql import FEATURE_LIST, GRADE_FRACTIONS, PER_REGION_CTE

LATEST_REPORTS_CTE = """latest_reports AS (
    FROM grade_feed WHERE damage_grade IN (1, 2, 3)
    QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY graded_at DESC NULLS LAST, report_id DESC) = 1)"""

UPSERT_BUILDINGS = f"""
SELECT building_id,
       CASE WHEN building_id IN (SELECT building_id FROM train_values) THEN 'updated' ELSE 'inserted' END AS origin,
       survey_id, surveyed_at, {FEATURE_LIST}
FROM survey_feed
QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY surveyed_at DESC NULLS LAST, survey_id DESC) = 1
UNION ALL
SELECT building_id, 'unchanged', NULL, NULL, {FEATURE_LIST}
FROM train_values ANTI JOIN survey_feed USING (building_id)"""

REFRESH_REGION_LOOKUP = f"""
WITH {LATEST_REPORTS_CTE}, graded AS (
    SELECT v.*, coalesce(r.damage_grade, l.damage_grade) AS damage_grade
    FROM train_values v LEFT JOIN latest_reports r USING (building_id) LEFT JOIN train_labels l USING (building_id)),
labelled AS (FROM graded WHERE damage_grade IN (1, 2, 3)), {PER_REGION_CTE}
SELECT geo_level, region_id, buildings, high AS p_high, low AS p_low, medium AS p_medium
FROM (SELECT geo_level, region_id, count(*) AS buildings, {GRADE_FRACTIONS} FROM per_region GROUP BY ALL)"""

CURRENT_GRADES = f"""
WITH {LATEST_REPORTS_CTE}, graded AS (
    SELECT building_id, coalesce(r.damage_grade, l.damage_grade) AS damage_grade
    FROM (SELECT building_id FROM train_values UNION SELECT building_id FROM survey_feed)
        LEFT JOIN latest_reports r USING (building_id) LEFT JOIN train_labels l USING (building_id))
FROM graded WHERE damage_grade IN (1, 2, 3)"""
