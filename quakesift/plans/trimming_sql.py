"""DuckDB SQL for the results of the outlier jobs."""

from quakesift.plans.buildings_sql import (
    LABELLED_CTE,
    MEASURE_LIST,
    OUTLIER_FILTER_CTES,
    unpivot_sql,
    fences_sql,
)
from quakesift.schema import MEASURE_COLUMNS

_FILTER_COLUMN_BY_STEP = dict(
    enumerate(
        [
            "count_floors_pre_eq",
            "count_families",
            "age",
            "area_percentage",
            "height_percentage",
        ],
        1,
    )
)

IQR_FENCES = f"""
WITH {LABELLED_CTE}, measured AS ({unpivot_sql("labelled", MEASURE_COLUMNS)}), limits AS (
    SELECT column_name, quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.75) AS q3, q3 - q1 AS iqr,
           {fences_sql("number")}
    FROM measured GROUP BY column_name)
SELECT limits.*, count(*) FILTER (number > lower_fence AND number < upper_fence) AS inside,
       count(*) FILTER (number = lower_fence OR number = upper_fence) AS on_fence,
       count(*) FILTER (number < lower_fence) AS below, count(*) FILTER (number > upper_fence) AS above,
       count(*) FILTER (number IS NULL) AS "nulls"
FROM limits JOIN measured USING (column_name) GROUP BY ALL"""

_FIRST_FAILED_FILTER_CASES = " ".join(
    f"WHEN building_id NOT IN (SELECT building_id FROM kept_{step}) THEN '{column}'"
    for step, column in _FILTER_COLUMN_BY_STEP.items()
)
REMOVE_OUTLIERS = f"""
WITH {OUTLIER_FILTER_CTES}
SELECT building_id, damage_grade, {MEASURE_LIST}, CASE {_FIRST_FAILED_FILTER_CASES} END AS dropped_by FROM labelled"""

OUTLIER_CHAIN_REPORT = f"WITH {OUTLIER_FILTER_CTES} " + " UNION ALL ".join(
    f"""SELECT {step} AS step_no, {grade} AS damage_grade, '{column}' AS column_name,
               lower_fence AS lower_limit, upper_fence AS upper_limit,
               (SELECT count(*) FROM kept_{step - 1} k WHERE k.damage_grade = {grade}) AS rows_in,
               (SELECT count(*) FROM kept_{step} k WHERE k.damage_grade = {grade}) AS rows_kept
        FROM limits_{step}"""
    for step, column in _FILTER_COLUMN_BY_STEP.items()
    for grade in (1, 2, 3)
)
