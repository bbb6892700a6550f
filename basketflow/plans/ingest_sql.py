"""Reference SQL (DuckDB dialect) for the ingest, conversion, data-quality and approximate
report jobs, used by the tests to check the Spark jobs."""

from basketflow.plans.features_sql import CODED_ACTIONS_SQL
from basketflow.plans.reports_sql import PARSED_BEHAVIOR_LOG_SQL

# Raw hourly-log lines parsed with the ingest rules: one trailing carriage return dropped,
# blank lines skipped, exactly six tab-separated fields, unsigned integers that fit their
# type, and a space-trimmed 'yyyy-MM-dd HH' time on a real date.
PARSED_LOG_LINES_SQL = r"""
WITH stripped AS (
  SELECT regexp_replace(line, '\r$', '') AS line FROM log_lines
), fields AS (
  SELECT line, string_split(line, chr(9)) AS f FROM stripped WHERE NOT regexp_full_match(line, '\s*')
), typed AS (
  SELECT line, len(f) = 6 AS six,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS behavior_type,
         NULLIF(f[4], '') AS user_geohash,
         CASE WHEN regexp_full_match(f[5], '[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS item_category,
         regexp_replace(f[6], '^ +| +$', '', 'g') AS t
  FROM fields
), dated AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}')
                  AND CAST(substr(t, 12, 2) AS INTEGER) <= 23
             THEN CAST(try_strptime(substr(t, 1, 10), '%Y-%m-%d') AS DATE) END AS date
  FROM typed
), good AS (
  SELECT user_id, item_id, behavior_type, user_geohash, item_category, date,
         CAST(substr(t, 12, 2) AS INTEGER) AS hour
  FROM dated
  WHERE six AND user_id IS NOT NULL AND item_id IS NOT NULL AND behavior_type IS NOT NULL
    AND item_category IS NOT NULL AND date IS NOT NULL
)
"""

INGEST_BEHAVIOR_LOG_SQL = PARSED_LOG_LINES_SQL + """
SELECT user_id, item_id, behavior_type, user_geohash, item_category, date, hour FROM good
"""

INGEST_ITEM_CATALOG_SQL = """
SELECT item_id, min(item_category) AS item_category FROM item_catalog GROUP BY item_id
"""

CONVERT_LOG_TO_COLUMNAR_SQL = """
SELECT user_id, item_id, behavior_type, user_geohash, item_category, time FROM behavior_log
"""

BUCKET_BEHAVIOR_LOG_SQL = r"""
SELECT user_id, item_id, behavior_type, user_geohash, item_category, time,
       CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}')
             AND CAST(substr(t, 12, 2) AS INTEGER) <= 23
        THEN CAST(try_strptime(substr(t, 1, 10), '%Y-%m-%d') AS DATE) END AS date
FROM (SELECT *, regexp_replace(time, '^\s+|\s+$', '', 'g') AS t FROM behavior_log)
"""

ACTION_LOG_QUALITY_REPORT_SQL = """
WITH flags AS (
  SELECT "timestamp" IS NULL AS null_timestamp,
         "timestamp" IS NOT NULL AND (DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER)
             NOT BETWEEN DATE '2017-11-25' AND DATE '2017-12-03') AS time_outside_span,
         behavior_type IS NULL OR behavior_type NOT IN ('pv', 'fav', 'cart', 'buy') AS unknown_behavior,
         item_category IS NULL AS null_category
  FROM user_actions
), totals AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE null_timestamp) AS null_timestamp,
         count(*) FILTER (WHERE time_outside_span) AS time_outside_span,
         count(*) FILTER (WHERE unknown_behavior) AS unknown_behavior,
         count(*) FILTER (WHERE null_category) AS null_category,
         (SELECT count(*) FROM user_actions) - (SELECT count(*) FROM (
            SELECT DISTINCT user_id, item_id, item_category, behavior_type, "timestamp" FROM user_actions)) AS repeated_row
  FROM flags
)
SELECT c.check, c.rows, c.rows / NULLIF(t.total, 0) AS share FROM totals t, (
  SELECT 'null_timestamp' AS check, null_timestamp AS rows FROM totals
  UNION ALL SELECT 'time_outside_span', time_outside_span FROM totals
  UNION ALL SELECT 'unknown_behavior', unknown_behavior FROM totals
  UNION ALL SELECT 'null_category', null_category FROM totals
  UNION ALL SELECT 'repeated_row', repeated_row FROM totals) c
"""

CATALOG_COVERAGE_SQL = """
WITH listed AS (SELECT DISTINCT item_id FROM item_catalog),
flagged AS (SELECT a.item_id, l.item_id IS NULL AS missing
            FROM user_actions a LEFT JOIN listed l ON a.item_id = l.item_id)
SELECT count(*) AS events, count(*) FILTER (WHERE missing) AS uncatalogued_events,
       count(DISTINCT item_id) AS items, count(DISTINCT item_id) FILTER (WHERE missing) AS uncatalogued_items,
       count(*) FILTER (WHERE missing) / NULLIF(count(*), 0) AS event_share
FROM flagged
"""

APPROX_TOP_ITEMS_SQL = """
SELECT item_id, count(*) AS events FROM user_actions GROUP BY item_id
ORDER BY events DESC, item_id LIMIT 100
"""

# Exact distinct counts: the approximate jobs must land within their error bound of these.
EXACT_DAILY_UV_SQL = CODED_ACTIONS_SQL + """
SELECT date, count(DISTINCT user_id) AS uv FROM coded WHERE epoch_s IS NOT NULL GROUP BY date ORDER BY date
"""

EXACT_HOURLY_UV_SQL = PARSED_BEHAVIOR_LOG_SQL + """
SELECT hour, count(DISTINCT user_id) AS uv FROM parsed GROUP BY hour ORDER BY hour
"""
