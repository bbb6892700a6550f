"""Reference SQL for the jobs on purchases whose results can be stated exactly."""

from basketflow.plans.reports_sql import PARSED_BEHAVIOR_LOG_SQL

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE behavior_type = 4),
pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS buyers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY ALL HAVING count(*) >= 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) AS rank FROM pairs
)
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_item_id, buyers,
  buyers / (SELECT count(*) FROM bought WHERE bought.item_id = ranked.item_id) AS share
FROM ranked WHERE rank <= 10
"""

BOUGHT_INSTEAD_SQL = """
WITH catalog AS (SELECT item_id, min(item_category) AS category FROM item_catalog GROUP BY item_id),
log AS (SELECT DISTINCT user_id, item_id, category, behavior_type, "timestamp" AS t
  FROM user_actions JOIN catalog USING (item_id) WHERE "timestamp" IS NOT NULL AND behavior_type IN ('pv', 'buy')),
buys AS (SELECT * FROM log WHERE behavior_type = 'buy'),
viewed AS (SELECT * FROM log WHERE behavior_type = 'pv'
  AND NOT EXISTS (FROM buys WHERE buys.user_id = log.user_id AND buys.item_id = log.item_id)),
switched AS (
  SELECT v.item_id, b.item_id AS other_item_id, count(DISTINCT v.user_id) AS users
  FROM viewed v JOIN buys b ON v.user_id = b.user_id AND v.category = b.category AND b.t >= v.t
  GROUP BY ALL HAVING count(DISTINCT v.user_id) >= 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY users DESC, other_item_id) AS rank FROM switched
), viewers AS (SELECT item_id, count(DISTINCT user_id) AS viewers FROM viewed GROUP BY item_id)
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_item_id, users, users / viewers AS share
FROM ranked JOIN viewers USING (item_id) WHERE rank <= 10
"""

ITEM_PURCHASE_FUNNEL_SQL = """
WITH log AS (SELECT user_id, item_id, behavior_type AS b, "timestamp" AS t FROM user_actions WHERE "timestamp" IS NOT NULL),
clicked AS (SELECT user_id, item_id, min(t) AS click FROM log WHERE b = 'pv' GROUP BY ALL),
carted AS (SELECT user_id, item_id, min(t) AS cart FROM clicked JOIN log USING (user_id, item_id)
  WHERE b = 'cart' AND t >= click GROUP BY ALL),
bought AS (SELECT user_id, item_id, min(t) AS buy FROM carted JOIN log USING (user_id, item_id)
  WHERE b = 'buy' AND t >= cart GROUP BY ALL)
SELECT item_id, count(*) AS click_users, count(cart) AS cart_users, count(buy) AS buy_users,
  CAST(median(buy - click) AS DOUBLE) AS median_seconds
FROM clicked LEFT JOIN carted USING (user_id, item_id) LEFT JOIN bought USING (user_id, item_id) GROUP BY item_id
"""

REPURCHASE_SURVIVAL_SQL = PARSED_BEHAVIOR_LOG_SQL + """
, buys AS (SELECT DISTINCT user_id, item_category, date FROM parsed
  WHERE behavior_type = 4 AND date BETWEEN DATE '2014-11-18' AND DATE '2014-12-18'),
numbered AS (SELECT *, lead(date) OVER w AS again, row_number() OVER w AS k
  FROM buys WINDOW w AS (PARTITION BY user_id, item_category ORDER BY date)),
cases AS (SELECT item_category, again, coalesce(again, DATE '2014-12-18') - date AS days FROM numbered WHERE k = 1),
steps AS (
  SELECT item_category, days, count(again) AS repurchased,
    (SELECT count(*) FROM cases c WHERE c.item_category = cases.item_category AND c.days >= cases.days) AS at_risk
  FROM cases GROUP BY item_category, days HAVING count(again) > 0
)
SELECT item_category, CAST(days AS INTEGER) AS days, at_risk, repurchased,
  product(1 - repurchased / at_risk) OVER (PARTITION BY item_category ORDER BY days) AS still_waiting
FROM steps
"""
