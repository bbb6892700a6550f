"""Reference SQL (DuckDB dialect) for the final results of the streaming and daily-merge
jobs once every row has arrived."""

from basketflow.plans.features_sql import CODED_ACTIONS_SQL

STREAM_DAILY_PV_UV_SQL = CODED_ACTIONS_SQL + """
SELECT date, count(*) AS pv, count(DISTINCT user_id) AS uv FROM coded WHERE epoch_s IS NOT NULL
GROUP BY date ORDER BY date
"""

STREAM_HOURLY_BEHAVIOR_COUNTS_SQL = CODED_ACTIONS_SQL + """
SELECT make_timestamp(CAST((epoch_s - ((epoch_s % 3600) + 3600) % 3600) AS BIGINT) * 1000000) AS window_start,
       behavior_type, count(*) AS events
FROM coded WHERE epoch_s IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

STREAM_USER_LATEST_ACTIVITY_SQL = CODED_ACTIONS_SQL + """
SELECT user_id,
       max(CASE WHEN behavior_type = 1 THEN epoch_s END) AS last_click,
       max(CASE WHEN behavior_type = 2 THEN epoch_s END) AS last_favourite,
       max(CASE WHEN behavior_type = 3 THEN epoch_s END) AS last_cart,
       max(CASE WHEN behavior_type = 4 THEN epoch_s END) AS last_buy,
       max(epoch_s) AS last_seen, count(*) AS events
FROM coded GROUP BY user_id
"""

UPSERT_PAIR_COUNTS_DAILY_SQL = CODED_ACTIONS_SQL + """
SELECT user_id, item_id,
       count(*) FILTER (WHERE behavior_type = 1) AS clicks,
       count(*) FILTER (WHERE behavior_type = 2) AS favourites,
       count(*) FILTER (WHERE behavior_type = 3) AS carts,
       count(*) FILTER (WHERE behavior_type = 4) AS buys,
       max(date) AS last_date
FROM coded WHERE epoch_s IS NOT NULL GROUP BY user_id, item_id
"""
