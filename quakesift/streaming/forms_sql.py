"""DuckDB SQL for the expected final results of the form streams."""

from quakesift.plans.buildings_sql import (
    LABELLED_CTE,
    OUTLIER_FILTER_CTES,
    format_columns,
    with_region_shares,
)
from quakesift.schema import REGION_COLUMNS

_FORMS_CTE = "forms AS (SELECT DISTINCT * FROM survey_feed)"

STREAM_ENCODE_SURVEYS = f"""
WITH {LABELLED_CTE}, {_FORMS_CTE}
SELECT survey_id, building_id, COLUMNS('geo_level_._id_'),
       {format_columns(REGION_COLUMNS, "({0}_high + {0}_low + {0}_medium = 0)::INT", " + ")} AS unseen_regions
FROM ({with_region_shares("forms")})"""

_OUTLIER_CASES = " ".join(
    f"""WHEN ({column} > (SELECT lower_fence FROM limits_{step})
              AND {column} < (SELECT upper_fence FROM limits_{step})) IS NOT TRUE THEN '{column}'"""
    for step, column in enumerate(["age", "area_percentage", "height_percentage"], 3)
)
STREAM_OUTLIER_GATE = f"""
WITH {OUTLIER_FILTER_CTES}, {_FORMS_CTE}
SELECT survey_id, building_id,
       CASE WHEN (count_floors_pre_eq <= 3) IS NOT TRUE THEN 'count_floors_pre_eq'
            WHEN (count_families <= 3) IS NOT TRUE THEN 'count_families' {_OUTLIER_CASES} END AS failed_on
FROM forms"""
