"""Reference SQL (DuckDB dialect) for the hourly-log reports, used by the tests to check
the Spark jobs. Each query reads the table ``behavior_log``."""

# The hourly log with its text time parsed into date and hour (NULL when invalid).
PARSED_BEHAVIOR_LOG_SQL = r"""
WITH trimmed AS (
  SELECT *, regexp_replace(time, '^\s+|\s+$', '', 'g') AS t FROM behavior_log
), shaped AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}')
                  AND CAST(substr(t, 12, 2) AS INTEGER) <= 23
             THEN CAST(try_strptime(substr(t, 1, 10), '%Y-%m-%d') AS DATE) END AS date
  FROM trimmed
), parsed AS (
  SELECT user_id, item_id, behavior_type, NULLIF(user_geohash, '') AS user_geohash, item_category,
         date, CASE WHEN date IS NOT NULL THEN CAST(substr(t, 12, 2) AS INTEGER) END AS hour
  FROM shaped
)
"""

PARSE_EVENT_TIME_SQL = PARSED_BEHAVIOR_LOG_SQL + """
SELECT user_id, item_id, behavior_type, user_geohash, item_category, date, hour,
       CAST(epoch(date) AS BIGINT) + CAST(hour AS BIGINT) * 3600 AS epoch_s
FROM parsed
"""

DAILY_PV_SQL = PARSED_BEHAVIOR_LOG_SQL + """
SELECT date, count(*) AS pv FROM parsed GROUP BY date ORDER BY date
"""

DAILY_UV_SQL = PARSED_BEHAVIOR_LOG_SQL + """
SELECT date, count(DISTINCT user_id) AS uv FROM parsed GROUP BY date ORDER BY date
"""

HOURLY_PV_SQL = PARSED_BEHAVIOR_LOG_SQL + """
SELECT hour, count(*) AS pv FROM parsed GROUP BY hour ORDER BY hour
"""

HOURLY_UV_SQL = PARSED_BEHAVIOR_LOG_SQL + """
SELECT hour, count(DISTINCT user_id) AS uv FROM parsed GROUP BY hour ORDER BY hour
"""

DISTINCT_ON_DAY_SQL = PARSED_BEHAVIOR_LOG_SQL + """
SELECT count(DISTINCT item_id) AS items, count(DISTINCT user_id) AS users
FROM parsed WHERE date = DATE '2014-12-18'
"""

BEHAVIOR_HOURLY_PV_SQL = PARSED_BEHAVIOR_LOG_SQL + """
SELECT behavior_type, hour, count(*) AS pv FROM parsed GROUP BY behavior_type, hour
ORDER BY behavior_type, hour
"""

BEHAVIOR_TOTALS_SQL = PARSED_BEHAVIOR_LOG_SQL + """
SELECT behavior_type, count(*) AS count FROM parsed GROUP BY behavior_type ORDER BY behavior_type
"""

BEHAVIOR_TOTALS_ON_DAY_SQL = PARSED_BEHAVIOR_LOG_SQL + """
SELECT behavior_type, count(*) AS clicks FROM parsed WHERE date = DATE '2014-12-12'
GROUP BY behavior_type ORDER BY behavior_type
"""

USER_DAILY_BEHAVIOR_SQL = PARSED_BEHAVIOR_LOG_SQL + """
SELECT date, user_id, behavior_type, count(*) AS count FROM parsed
GROUP BY date, user_id, behavior_type ORDER BY user_id, date, behavior_type
"""

USER_DAILY_BUYS_SQL = PARSED_BEHAVIOR_LOG_SQL + """
SELECT date, user_id, count(*) AS buys FROM parsed WHERE behavior_type = 4
GROUP BY date, user_id ORDER BY user_id, date
"""

DAILY_BUYS_SQL = PARSED_BEHAVIOR_LOG_SQL + """
SELECT date, count(*) AS buys FROM parsed WHERE behavior_type = 4 GROUP BY date ORDER BY date
"""

USER_BUY_RANKING_SQL = PARSED_BEHAVIOR_LOG_SQL + """
SELECT user_id, count(*) AS buys FROM parsed WHERE behavior_type = 4
GROUP BY user_id ORDER BY buys DESC, user_id
"""

REPURCHASE_SAME_DAY_SQL = PARSED_BEHAVIOR_LOG_SQL + """
SELECT user_id, date, count(*) AS count FROM parsed
WHERE behavior_type = 4 AND date IS NOT NULL
GROUP BY user_id, date HAVING count(*) >= 2 ORDER BY user_id, date
"""

REPURCHASE_MULTI_DAY_SQL = PARSED_BEHAVIOR_LOG_SQL + """
SELECT user_id, count(DISTINCT date) AS count FROM parsed
WHERE behavior_type = 4 AND date IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT date) >= 2 ORDER BY user_id
"""

_COUNTS = """
  count(*) FILTER (WHERE behavior_type = 1) AS clicks,
  count(*) FILTER (WHERE behavior_type = 2) AS favourites,
  count(*) FILTER (WHERE behavior_type = 3) AS carts,
  count(*) FILTER (WHERE behavior_type = 4) AS buys
"""

_RATES = """
  buys / NULLIF(clicks, 0) AS buy_click_rate,
  buys / NULLIF(favourites, 0) AS buy_favourite_rate,
  buys / NULLIF(carts, 0) AS buy_cart_rate
"""

CONVERSION_RATES_SQL = PARSED_BEHAVIOR_LOG_SQL + f"""
SELECT clicks, favourites, carts, buys, {_RATES} FROM (SELECT {_COUNTS} FROM parsed)
"""

DAILY_CONVERSION_RATES_SQL = PARSED_BEHAVIOR_LOG_SQL + f"""
SELECT date, clicks, favourites, carts, buys, {_RATES}
FROM (SELECT date, {_COUNTS} FROM parsed GROUP BY date) ORDER BY date
"""

HOURLY_CONVERSION_SQL = PARSED_BEHAVIOR_LOG_SQL + """
SELECT hour, clicks, buys, buys / NULLIF(clicks, 0) AS buy_click_rate FROM (
  SELECT hour, count(*) FILTER (WHERE behavior_type = 1) AS clicks,
         count(*) FILTER (WHERE behavior_type = 4) AS buys
  FROM parsed GROUP BY hour) ORDER BY hour
"""

TOP_ITEMS_BY_BUYS_DAILY_SQL = PARSED_BEHAVIOR_LOG_SQL + """
SELECT date, CAST(rank AS INTEGER) AS rank, item_id, buys FROM (
  SELECT date, item_id, buys,
         row_number() OVER (PARTITION BY date ORDER BY buys DESC, item_id) AS rank
  FROM (SELECT date, item_id, count(*) AS buys FROM parsed
        WHERE behavior_type = 4 AND date IS NOT NULL GROUP BY date, item_id))
WHERE rank <= 10 ORDER BY date, rank
"""

TOP_CATEGORIES_BY_BUYS_SQL = PARSED_BEHAVIOR_LOG_SQL + """
SELECT CAST(rank AS INTEGER) AS rank, item_category, buys, buyers FROM (
  SELECT item_category, buys, buyers,
         row_number() OVER (ORDER BY buys DESC, item_category) AS rank
  FROM (SELECT item_category, count(*) AS buys, count(DISTINCT user_id) AS buyers
        FROM parsed WHERE behavior_type = 4 GROUP BY item_category))
WHERE rank <= 20 ORDER BY rank
"""

NEW_VS_RETURNING_DAILY_UV_SQL = PARSED_BEHAVIOR_LOG_SQL + """
, user_days AS (SELECT DISTINCT date, user_id FROM parsed WHERE date IS NOT NULL)
, firsts AS (SELECT user_id, min(date) AS first_date FROM user_days GROUP BY user_id)
SELECT d.date, count(*) AS uv,
       CAST(sum(CASE WHEN d.date = f.first_date THEN 1 ELSE 0 END) AS BIGINT) AS new_users,
       count(*) - CAST(sum(CASE WHEN d.date = f.first_date THEN 1 ELSE 0 END) AS BIGINT) AS returning_users
FROM user_days d JOIN firsts f USING (user_id) GROUP BY d.date ORDER BY d.date
"""

DAILY_FUNNEL_SQL = PARSED_BEHAVIOR_LOG_SQL + """
, per_user AS (
  SELECT date, user_id, max(CASE WHEN behavior_type = 1 THEN 1 ELSE 0 END) AS clicked,
         max(CASE WHEN behavior_type = 3 THEN 1 ELSE 0 END) AS carted,
         max(CASE WHEN behavior_type = 4 THEN 1 ELSE 0 END) AS bought
  FROM parsed WHERE date IS NOT NULL GROUP BY date, user_id
)
SELECT date, CAST(sum(clicked) AS BIGINT) AS clickers, CAST(sum(carted) AS BIGINT) AS carters,
       CAST(sum(bought) AS BIGINT) AS buyers,
       sum(carted) / NULLIF(sum(clicked), 0) AS cart_rate, sum(bought) / NULLIF(sum(carted), 0) AS buy_rate
FROM per_user GROUP BY date ORDER BY date
"""

# The median is the lower median, as the job's quantile summary returns it for small groups.
ITEM_REPURCHASE_INTERVAL_SQL = PARSED_BEHAVIOR_LOG_SQL + """
, dates AS (SELECT DISTINCT user_id, item_id, date FROM parsed WHERE behavior_type = 4 AND date <> DATE '1970-01-01')
, gaps AS (
  SELECT user_id, item_id, date - lag(date) OVER (PARTITION BY user_id, item_id ORDER BY date) AS gap FROM dates
)
SELECT item_id, count(*) AS repeats, count(DISTINCT user_id) AS users, avg(gap) AS mean_days,
       CAST(quantile_disc(gap, 0.5) AS INTEGER) AS median_days
FROM gaps WHERE gap IS NOT NULL GROUP BY item_id ORDER BY repeats DESC, item_id
"""

USER_RETENTION_DAILY_SQL = PARSED_BEHAVIOR_LOG_SQL + """
, user_days AS (SELECT DISTINCT date, user_id FROM parsed WHERE date <> DATE '1970-01-01')
, last_day AS (SELECT max(date) AS last_date FROM parsed)
, firsts AS (SELECT user_id, min(date) AS first_date FROM user_days GROUP BY user_id)
, offsets AS (
  SELECT f.first_date, d.date - f.first_date AS k FROM user_days d JOIN firsts f USING (user_id)
)
, counts AS (
  SELECT first_date, count(*) FILTER (WHERE k = 0) AS users,
         CASE WHEN first_date + 1 <= any_value(last_date) THEN count(*) FILTER (WHERE k = 1) END AS day1_users,
         CASE WHEN first_date + 3 <= any_value(last_date) THEN count(*) FILTER (WHERE k = 3) END AS day3_users,
         CASE WHEN first_date + 7 <= any_value(last_date) THEN count(*) FILTER (WHERE k = 7) END AS day7_users
  FROM offsets CROSS JOIN last_day GROUP BY first_date
)
SELECT *, day1_users / users AS day1_share, day3_users / users AS day3_share, day7_users / users AS day7_share
FROM counts ORDER BY first_date
"""
