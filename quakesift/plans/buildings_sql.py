"""DuckDB SQL fragments shared by the reference queries that define the jobs' expected results."""

from quakesift.schema import (
    CATEGORY_COLUMNS,
    FEATURE_COLUMNS,
    MEASURE_COLUMNS,
    REGION_COLUMNS,
)


def format_columns(
    columns: list[str], template: str = '"{0}"', separator: str = ", "
) -> str:
    """Format each column name with ``template`` and join the results with ``separator``."""
    return separator.join(template.format(column) for column in columns)


def unpivot_sql(table: str, columns: list[str], select_prefix: str = "") -> str:
    """Return SQL that unpivots the columns into rows of ``column_name``, ``value`` (as text) and ``number``."""
    return " UNION ALL ".join(
        f"""SELECT {select_prefix} '{column}' AS column_name, "{column}"::VARCHAR AS value,
                   {"NULL" if column in CATEGORY_COLUMNS else column}::DOUBLE AS number FROM {table}"""
        for column in columns
    )


def names(columns: list[str]) -> str:
    """Return a subquery listing each ``column_name`` with its one-based ``position``."""
    return f"(SELECT unnest({columns}) AS column_name, generate_subscripts({columns}, 1) AS position)"


def fences_sql(column: str) -> str:
    """Return aggregate expressions for ``lower_fence`` and ``upper_fence``."""
    q1 = f"quantile_cont({column}::DOUBLE, 0.25)"
    q3 = f"quantile_cont({column}::DOUBLE, 0.75)"
    return f"{q1} - 1.5 * ({q3} - {q1}) AS lower_fence, {q3} + 1.5 * ({q3} - {q1}) AS upper_fence"


def with_region_shares(table: str) -> str:
    """Return SQL that adds the nine region grade shares, computed from the labelled buildings, to ``table``."""
    share_columns = ", ".join(
        f"coalesce({region}_mix.{suffix}, 0) AS {region}_{suffix}"
        for region in REGION_COLUMNS
        for suffix in ("high", "low", "medium")
    )
    joins = " ".join(
        f"""LEFT JOIN (SELECT {region} AS id, {GRADE_FRACTIONS} FROM labelled GROUP BY 1) {region}_mix
            ON t.{region} = {region}_mix.id"""
        for region in REGION_COLUMNS
    )
    return f"SELECT t.*, {share_columns} FROM {table} t {joins}"


FEATURE_LIST = format_columns(FEATURE_COLUMNS)
MEASURE_LIST = format_columns(MEASURE_COLUMNS)
GRADE_NAME = (
    "CASE damage_grade WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' WHEN 3 THEN 'High' END"
)
GRADE_FRACTIONS = """avg((damage_grade = 3)::INT) AS high, avg((damage_grade = 1)::INT) AS low,
                     avg((damage_grade = 2)::INT) AS medium"""

LABELLED_CTE = """labelled AS (
    SELECT * FROM train_values JOIN train_labels USING (building_id) WHERE damage_grade IN (1, 2, 3))"""

ALL_BUILDINGS_CTE = """buildings AS (
    SELECT 'train_values' AS source, * FROM train_values UNION ALL SELECT 'test_values', * FROM test_values)"""

# ``kept_n`` holds the buildings remaining after filter step n, and ``limits_n`` holds that step's limits.
OUTLIER_FILTER_CTES = f"""{LABELLED_CTE},
kept_0 AS (FROM labelled),
limits_1 AS (SELECT NULL::DOUBLE AS lower_fence, 3::DOUBLE AS upper_fence),
kept_1 AS (FROM kept_0 WHERE count_floors_pre_eq <= 3),
limits_2 AS (FROM limits_1),
kept_2 AS (FROM kept_1 WHERE count_families <= 3),
""" + ",\n".join(
    f"""limits_{step} AS (SELECT {fences_sql(column)} FROM kept_{step - 1}),
        kept_{step} AS (FROM kept_{step - 1} WHERE {column} > (SELECT lower_fence FROM limits_{step})
                                               AND {column} < (SELECT upper_fence FROM limits_{step}))"""
    for step, column in enumerate(["age", "area_percentage", "height_percentage"], 3)
)

PER_REGION_CTE = """per_region AS (
    FROM (SELECT unnest([1, 2, 3]) AS geo_level, damage_grade,
                 unnest([geo_level_1_id, geo_level_2_id, geo_level_3_id]) AS region_id FROM labelled)
    WHERE region_id IS NOT NULL)"""


def correlations_sql(table: str, columns: list[str]) -> str:
    """Return SQL for the Pearson correlation of every ordered pair of columns."""
    return f"""
        SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.number + b.number) AS n,
               CASE WHEN count(DISTINCT a.number + 0 * b.number) > 1 AND count(DISTINCT b.number + 0 * a.number) > 1
                    THEN corr(a.number, b.number) END AS correlation
        FROM ({unpivot_sql(table, columns, "building_id,")}) a JOIN ({unpivot_sql(table, columns, "building_id,")}) b
            USING (building_id)
        GROUP BY ALL"""
