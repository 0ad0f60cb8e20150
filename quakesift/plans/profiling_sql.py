"""DuckDB SQL for the results of the profiling jobs."""

from quakesift.plans.buildings_sql import (
    FEATURE_LIST,
    LABELLED_CTE,
    unpivot_sql,
    correlations_sql,
    fences_sql,
    format_columns,
)
from quakesift.schema import (
    CATEGORY_COLUMNS,
    FEATURE_COLUMNS,
    FLAG_COLUMNS,
    GRADE_COLUMN,
    MEASURE_COLUMNS,
    REGION_COLUMNS,
)

_PROFILE_CTES = f"""{LABELLED_CTE},
all_cells AS ({unpivot_sql("labelled", [*FEATURE_COLUMNS, GRADE_COLUMN])}),
commonest AS (
    SELECT column_name, value AS top_value, count(*) AS top_rows FROM all_cells WHERE value IS NOT NULL
    GROUP BY column_name, value, number
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_rows DESC, number, value) = 1),
profile AS (
    SELECT column_name, count(value) AS non_null, count(*) - count(value) AS "nulls",
           count(DISTINCT value) AS distinct_values, top_value, top_rows / count(value) AS top_share,
           CASE WHEN column_name NOT IN {REGION_COLUMNS + CATEGORY_COLUMNS} THEN count(*) FILTER (amount = 0) END AS zeros,
           min(amount) AS min_value, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
           quantile_cont(amount, 0.75) AS q3, max(amount) AS max_value, avg(amount) AS mean,
           stddev_samp(amount) AS stddev
    FROM (SELECT *, CASE WHEN column_name NOT IN {REGION_COLUMNS} THEN number END AS amount FROM all_cells)
        LEFT JOIN commonest USING (column_name)
    GROUP BY column_name, top_value, top_rows)"""

COLUMN_PROFILE = f"WITH {_PROFILE_CTES} FROM profile"

PROFILE_ALERTS = f"""
WITH {_PROFILE_CTES}
SELECT column_name, 'missing' AS alert, "nulls" / ("nulls" + non_null) AS metric FROM profile WHERE "nulls" > 0
UNION ALL
SELECT column_name, 'imbalanced', top_share FROM profile
WHERE column_name = 'damage_grade' AND top_share > 0.5 OR column_name IN {CATEGORY_COLUMNS + FLAG_COLUMNS} AND top_share > 0.9
UNION ALL
SELECT column_name, 'high_cardinality', distinct_values FROM profile
WHERE column_name IN {REGION_COLUMNS + CATEGORY_COLUMNS} AND distinct_values > 20
UNION ALL
SELECT column_name, 'outliers', avg((number < lower_fence OR number > upper_fence)::INT) AS share
FROM all_cells JOIN (SELECT column_name, {fences_sql("number")} FROM all_cells GROUP BY 1) USING (column_name)
WHERE column_name IN {MEASURE_COLUMNS} GROUP BY column_name HAVING share > 0
UNION ALL
SELECT column_a, 'high_correlation', max(abs(correlation)) AS strongest FROM ({correlations_sql("labelled", MEASURE_COLUMNS)})
WHERE column_a <> column_b GROUP BY column_a HAVING strongest > 0.5"""

DUPLICATE_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS table_rows, count(*) FILTER (copy_no > 1) AS duplicate_rows,
               count(*) FILTER (copy_no = 2) AS duplicate_groups, coalesce(sum(missing), 0)::BIGINT AS missing_cells,
               count(*) FILTER (missing > 0) AS rows_with_missing
        FROM (SELECT row_number() OVER (PARTITION BY {FEATURE_LIST}) AS copy_no,
                     {format_columns(FEATURE_COLUMNS, "(t.{0} IS NULL)::INT", " + ")} AS missing FROM {table} t)"""
    for table in ("train_values", "test_values")
)
