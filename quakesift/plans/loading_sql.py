"""DuckDB reference queries for the loading jobs."""

from quakesift.plans.buildings_sql import FEATURE_LIST, GRADE_NAME, format_columns
from quakesift.schema import (
    BUILDING_SCHEMA,
    CATEGORY_COLUMNS,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_COLUMN_TYPES = [field.dataType.simpleString() for field in BUILDING_SCHEMA]
_IS_BAD_NUMBER = " OR ".join(
    f"""(fields[{i}] IS NOT NULL
         AND (NOT regexp_full_match(fields[{i}], '-?[0-9]+') OR try_cast(fields[{i}] AS {dtype}) IS NULL))"""
    for i, dtype in enumerate(_COLUMN_TYPES, 1)
    if dtype != "string"
)
_TYPED_COLUMNS = ", ".join(
    f"CASE WHEN status = 'ok' THEN try_cast(fields[{i}] AS {dtype}) END AS \"{name}\""
    for i, (name, dtype) in enumerate(zip(BUILDING_SCHEMA.names, _COLUMN_TYPES), 1)
)

PARSED_LINES_CTES = f"""
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{38}}') THEN
        [nullif(nullif(CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, ''), 'NA')
         FOR raw IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
    FROM survey_csv_lines),
parsed_lines AS (
    SELECT *, CASE WHEN line_text = '' OR starts_with(line_text, 'building_id,') THEN 'skipped'
                   WHEN fields IS NULL THEN 'malformed'
                   WHEN {_IS_BAD_NUMBER} THEN 'bad_number'
                   WHEN fields[1] IS NULL THEN 'no_key'
                   ELSE 'ok' END AS status
    FROM split_lines)"""

LOAD_LABELLED_BUILDINGS = f"""
SELECT *, {GRADE_NAME} AS damage_label FROM train_values JOIN train_labels USING (building_id)"""

LOAD_SURVEY_CSV = f"""
WITH {PARSED_LINES_CTES} SELECT line_id, status, {_TYPED_COLUMNS} FROM parsed_lines WHERE status <> 'skipped'"""

INFER_CSV_SCHEMA = f"""
WITH {PARSED_LINES_CTES}, file_fields AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS column_position, unnest(fields) AS field
    FROM parsed_lines WHERE status <> 'skipped')
SELECT file_name, column_position, {BUILDING_SCHEMA.names}[column_position] AS column_name,
       CASE WHEN count(field) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(field, '-?[0-9]+')) AND count(try_cast(field AS BIGINT)) = count(field)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(field) AS non_null, count(*) - count(field) AS nulls
FROM file_fields GROUP BY file_name, column_position"""

PREVIEW_BUILDINGS = """
SELECT 'train_values' AS source, row_number() OVER (ORDER BY building_id)::INT AS row_no, *
FROM train_values LEFT JOIN train_labels USING (building_id) QUALIFY row_no <= 5
UNION ALL
SELECT 'test_values', row_number() OVER (ORDER BY building_id)::INT AS row_no, *, NULL
FROM test_values QUALIFY row_no <= 5"""

FILL_MISSING_FEATURES = f"""
SELECT * REPLACE ({format_columns(MEASURE_COLUMNS + FLAG_COLUMNS, "coalesce({0}, 0) AS {0}")},
                  {format_columns(CATEGORY_COLUMNS, "coalesce(train_values.{0}, 'unknown') AS {0}")}),
       ({format_columns(MEASURE_COLUMNS + CATEGORY_COLUMNS + FLAG_COLUMNS, "(train_values.{0} IS NULL)::INT", " + ")}) AS filled_cells
FROM train_values"""

DISTINCT_SURVEYS = f"""
SELECT min(building_id) AS building_id, {FEATURE_LIST}, count(*) AS copies,
       (count(DISTINCT damage_grade) FILTER (damage_grade IN (1, 2, 3)))::INT AS distinct_grades
FROM train_values LEFT JOIN train_labels USING (building_id) GROUP BY {FEATURE_LIST}"""

_CATEGORY_CODE_TEMPLATE = "CASE WHEN {0} IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY {0} NULLS LAST) - 1 END::INT"
CATEGORICAL_CODES = f"""
SELECT building_id, {_CATEGORY_CODE_TEMPLATE.format("count_families")} AS families_code,
       {_CATEGORY_CODE_TEMPLATE.format("count_floors_pre_eq")} AS floors_code, {_CATEGORY_CODE_TEMPLATE.format("geo_level_3_id")} AS region_code
FROM train_values"""
