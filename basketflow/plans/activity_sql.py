"""Reference SQL for the clean action log and the visits."""

CLEAN_ACTION_LOG_SQL = """
SELECT DISTINCT user_id, item_id, item_category, behavior_type, "timestamp"
FROM user_actions
WHERE "timestamp" >= epoch(DATE '2017-11-25') AND "timestamp" < epoch(DATE '2017-12-04')
  AND behavior_type IN ('pv', 'fav', 'cart', 'buy') AND item_category IS NOT NULL
"""

USER_SESSIONS_SQL = """
WITH gaps AS (
  SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS pause
  FROM user_actions WHERE "timestamp" IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (pause > 1800)
    OVER (PARTITION BY user_id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS visit
  FROM gaps
)
SELECT user_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS events,
  count(DISTINCT item_id) AS items,
  count(*) FILTER (behavior_type = 'pv') AS clicks, count(*) FILTER (behavior_type = 'fav') AS favourites,
  count(*) FILTER (behavior_type = 'cart') AS carts, count(*) FILTER (behavior_type = 'buy') AS buys
FROM numbered GROUP BY user_id, visit
"""
