"""DuckDB reference queries for the event jobs."""

from quakesift.plans.buildings_sql import fences_sql

IQR_FILTER_EVENT_VALUES = f"""
WITH limits AS (SELECT {fences_sql("value")} FROM events WHERE isfinite(value))
SELECT event_id, user_id, event_type, value FROM events
WHERE value > (SELECT lower_fence FROM limits) AND value < (SELECT upper_fence FROM limits)"""

ENCODE_USERS_BY_EVENT_TYPE = """
WITH learning AS (FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL),
histories AS (SELECT user_id, list(event_type) AS history FROM learning GROUP BY user_id),
matched AS (
    SELECT *, (SELECT coalesce(list(DISTINCT event_type ORDER BY event_type), []) FROM learning) AS classes
    FROM events LEFT JOIN histories USING (user_id))
SELECT event_id, user_id, event_type,
       [coalesce(len([seen FOR seen IN history IF seen = kind]) / len(history), 0) FOR kind IN classes] AS class_shares
FROM matched"""
