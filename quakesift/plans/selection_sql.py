"""DuckDB SQL for the results of the feature selection jobs."""

from quakesift.plans.buildings_sql import (
    LABELLED_CTE,
    unpivot_sql,
    correlations_sql,
    names,
    with_region_shares,
)
from quakesift.schema import (
    CATEGORY_COLUMNS,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
    REGION_COLUMNS,
)

_SHARE_COLUMNS = [
    f"{region}_{name}"
    for region in REGION_COLUMNS
    for name in ("low", "medium", "high")
]
_DISCRETE_COLUMNS = REGION_COLUMNS + CATEGORY_COLUMNS + FLAG_COLUMNS

ENCODED_CORRELATIONS = f"""
WITH {LABELLED_CTE}, encoded AS ({with_region_shares("labelled")}) {correlations_sql("encoded", MEASURE_COLUMNS + _SHARE_COLUMNS)}"""

RANK_FEATURES_BY_CHI_SQUARED = f"""
WITH {LABELLED_CTE},
observed AS (
    SELECT column_name, value, damage_grade, count(*) AS seen FROM ({unpivot_sql("labelled", _DISCRETE_COLUMNS, "damage_grade,")})
    WHERE value IS NOT NULL GROUP BY ALL),
per_value AS (SELECT column_name, value, sum(seen) AS value_rows FROM observed GROUP BY ALL),
per_grade AS (
    SELECT column_name, damage_grade, sum(seen) / sum(sum(seen)) OVER (PARTITION BY column_name) AS grade_share
    FROM observed GROUP BY column_name, damage_grade),
tested AS (
    SELECT column_name, coalesce(sum(seen), 0)::BIGINT AS n,
           count(DISTINCT value) AS r, count(DISTINCT damage_grade) AS c,
           CASE WHEN least(r, c) > 1
                THEN sum(pow(coalesce(seen, 0) - value_rows * grade_share, 2) / (value_rows * grade_share))
           END AS statistic
    FROM {names(_DISCRETE_COLUMNS)} LEFT JOIN per_value USING (column_name) LEFT JOIN per_grade USING (column_name)
        LEFT JOIN observed USING (column_name, value, damage_grade)
    GROUP BY column_name)
SELECT column_name, n, statistic, CASE WHEN least(r, c) > 1 THEN (r - 1) * (c - 1) ELSE 0 END AS dof,
       sqrt(statistic / (n * (least(r, c) - 1))) AS cramers_v,
       row_number() OVER (ORDER BY round(cramers_v, 9) DESC NULLS LAST, column_name)::INT AS association_rank
FROM tested"""
