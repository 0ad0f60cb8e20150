"""DuckDB reference queries for the exploration jobs."""

from quakesift.plans.buildings_sql import (
    GRADE_NAME,
    LABELLED_CTE,
    unpivot_sql,
    fences_sql,
)
from quakesift.schema import (
    CATEGORY_COLUMNS,
    FEATURE_COLUMNS,
    FLAG_COLUMNS,
    GRADE_COLUMN,
    MEASURE_COLUMNS,
    CORE_TABLES,
    TABLE_SCHEMAS,
)

_LONG_TAILED_COLUMNS = ["age", "area_percentage", "height_percentage"]

_SERIES_CTES = f"""{LABELLED_CTE},
measured AS (FROM ({unpivot_sql("labelled", MEASURE_COLUMNS)}) WHERE number IS NOT NULL),
series AS (
    SELECT column_name, 'all' AS stage, number FROM measured
    UNION ALL
    SELECT column_name, 'trimmed', number
    FROM measured JOIN (SELECT column_name, {fences_sql("number")} FROM measured GROUP BY 1) USING (column_name)
    WHERE column_name IN {_LONG_TAILED_COLUMNS} AND number > lower_fence AND number < upper_fence)"""

COLUMN_INFO = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, {position} AS column_position,
               '{field.dataType.simpleString()}' AS data_type, count("{field.name}") AS non_null,
               count(*) AS table_rows, {len(TABLE_SCHEMAS[table]) - 1} AS table_columns FROM {table}"""
    for table in CORE_TABLES
    for position, field in enumerate(TABLE_SCHEMAS[table].fields[1:], 1)
)

GRADE_SHARES = f"""
WITH {LABELLED_CTE}
SELECT damage_grade, {GRADE_NAME} AS damage_label, count(*) AS buildings,
       100 * count(*) / sum(count(*)) OVER () AS "percent", max(count(*)) OVER () - count(*) AS shortfall
FROM labelled GROUP BY damage_grade"""

FEATURE_VALUE_SHARES = f"""
SELECT column_name, value, count(*) AS buildings, count(*) / sum(count(*)) OVER whole AS share,
       (row_number() OVER ranked)::INT AS value_rank,
       sum(count(*)) OVER ranked / sum(count(*)) OVER whole AS cumulative_share
FROM ({unpivot_sql("train_values", FEATURE_COLUMNS)}) WHERE value IS NOT NULL GROUP BY column_name, value, number
WINDOW whole AS (PARTITION BY column_name),
       ranked AS (PARTITION BY column_name ORDER BY count(*) DESC, number, value)"""

GRADE_MIX_BY_FEATURE_VALUE = f"""
WITH {LABELLED_CTE}
SELECT column_name, value, count(*) AS buildings, avg((damage_grade = 1)::INT) AS share_low,
       avg((damage_grade = 2)::INT) AS share_medium, avg((damage_grade = 3)::INT) AS share_high,
       share_high / (SELECT nullif(avg((damage_grade = 3)::INT), 0) FROM labelled) AS high_lift
FROM ({unpivot_sql("labelled", MEASURE_COLUMNS + CATEGORY_COLUMNS + FLAG_COLUMNS, "damage_grade,")})
WHERE value IS NOT NULL GROUP BY column_name, value"""

MEASURE_QUANTILES = f"""
WITH {LABELLED_CTE}, grouped AS (
    SELECT column_name, unnest(['All', {GRADE_NAME}]) AS grade_group, number
    FROM ({unpivot_sql("labelled", MEASURE_COLUMNS, "damage_grade,")}) WHERE number IS NOT NULL)
SELECT column_name, grade_group, unnest([0, 1, 5, 25, 50, 75, 95, 99, 100]) AS percentile, count(*) AS n,
       unnest(quantile_cont(number, [0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1])) AS value
FROM grouped GROUP BY column_name, grade_group"""

MEASURE_HISTOGRAMS = f"""
WITH {_SERIES_CTES}, layouts AS (
    SELECT column_name, stage, count(*) AS n, min(number) AS low, max(number) - min(number) AS span,
           quantile_cont(number, 0.75) - quantile_cont(number, 0.25) AS iqr,
           least(50, CASE WHEN span = 0 THEN 1 WHEN iqr = 0 THEN floor(sqrt(n))
                          ELSE ceil(span * cbrt(n) / (2 * iqr)) END)::INT AS bins
    FROM series GROUP BY column_name, stage),
all_bins AS (SELECT *, unnest(range(bins))::INT AS bin_no FROM layouts)
SELECT column_name, stage, bin_no, low + span * bin_no / bins AS lower_edge,
       low + span * (bin_no + 1) / bins AS upper_edge,
       count(*) FILTER ((number - low) * bins >= bin_no * span
                        AND ((number - low) * bins < (bin_no + 1) * span OR bin_no = bins - 1)) AS buildings,
       buildings / nullif(n * span / bins, 0) AS density
FROM all_bins JOIN series USING (column_name, stage) GROUP BY column_name, stage, bin_no, n, low, span, bins"""

MEASURE_DENSITIES = f"""
WITH {_SERIES_CTES}, grids AS (
    SELECT column_name, stage, stddev_samp(number) * pow(count(*), -0.2) AS bandwidth,
           min(number) AS low, max(number) AS high, unnest(range(200))::INT AS point_no
    FROM series GROUP BY column_name, stage HAVING low < high),
points AS (SELECT *, low - 3 * bandwidth + point_no * (high - low + 6 * bandwidth) / 199 AS x FROM grids),
curves AS (
    SELECT column_name, stage, point_no, bandwidth, x,
           avg(exp(-pow((x - number) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
    FROM points JOIN series USING (column_name, stage) GROUP BY column_name, stage, point_no, bandwidth, x)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM curves"""

EXPLORE_BUILDINGS = f"""
WITH {_SERIES_CTES}
SELECT 'shape' AS section, '*' AS column_name, unnest(['rows', 'columns']) AS item,
       unnest([count(*), 39])::DOUBLE AS value
FROM labelled
UNION ALL
SELECT 'non_null', column_name, 'count', count(value)
FROM ({unpivot_sql("labelled", [*FEATURE_COLUMNS, GRADE_COLUMN])}) GROUP BY column_name
UNION ALL
SELECT 'share', column_name,
       CASE WHEN column_name = 'damage_grade' THEN ['Low', 'Medium', 'High'][value::INT] ELSE value END,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name)
FROM ({unpivot_sql("labelled", [GRADE_COLUMN, "count_families", "count_floors_pre_eq"])})
WHERE value IS NOT NULL GROUP BY column_name, value
UNION ALL
SELECT 'trimmed', column_name, unnest(['rows', 'min', 'max']), unnest([count(number), min(number), max(number)])
FROM (SELECT unnest({_LONG_TAILED_COLUMNS}) AS column_name, 'trimmed' AS stage) LEFT JOIN series USING (column_name, stage)
GROUP BY column_name"""
