"""DuckDB SQL for the expected final result of the export stream."""

from quakesift.plans.loading_sql import PARSED_LINES_CTES

STREAM_SURVEY_CSV = f"""
WITH {PARSED_LINES_CTES}
SELECT file_name, count(*) AS lines, count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'ok') AS loaded, lines - skipped - loaded AS rejected
FROM parsed_lines GROUP BY file_name"""
