"""DuckDB SQL for the final results of the report streams."""

from quakesift.plans.updates_sql import LATEST_REPORTS_CTE

_VALID_REPORTS_SUBQUERY = (
    "(SELECT DISTINCT * FROM grade_feed WHERE damage_grade IN (1, 2, 3))"
)

STREAM_DAILY_GRADE_MIX = f"""
SELECT graded_at::DATE AS graded_day, damage_grade, count(*) AS reports,
       count(*) / sum(count(*)) OVER (PARTITION BY graded_day) AS share,
       count(*) FILTER (received_at > graded_at + INTERVAL 24 HOURS) AS late_reports
FROM {_VALID_REPORTS_SUBQUERY} WHERE graded_at IS NOT NULL GROUP BY graded_day, damage_grade"""

STREAM_ATTACH_GRADES = f"""
SELECT survey_id, report_id, building_id, damage_grade,
       (epoch_us(graded_at) - epoch_us(surveyed_at)) // 1000000 AS wait_seconds
FROM (SELECT DISTINCT * FROM survey_feed) JOIN {_VALID_REPORTS_SUBQUERY} USING (building_id)
WHERE graded_at BETWEEN surveyed_at AND surveyed_at + INTERVAL 168 HOURS"""

STREAM_MICRO_F1 = f"""
WITH {LATEST_REPORTS_CTE}
SELECT estimator, count(*) AS pairs, count(*) FILTER (estimated_grade = damage_grade) AS correct,
       correct / count(*) AS micro_f1
FROM (SELECT DISTINCT * FROM grade_estimates) JOIN latest_reports USING (building_id)
WHERE estimated_grade IN (1, 2, 3) GROUP BY estimator"""
