"""Reference SQL (DuckDB dialect) for the action-log preparation, label and feature jobs,
used by the tests to check the Spark jobs. Target day 2017-12-02; history is every coded
row dated before it. Each query reads ``user_actions`` (and ``item_catalog`` where named)."""

# The coded action log: behaviour codes and the UTC date and hour of the epoch seconds.
CODED_ACTIONS_SQL = """
WITH coded AS (
  SELECT user_id, item_id, item_category,
         CASE behavior_type WHEN 'pv' THEN 1 WHEN 'fav' THEN 2 WHEN 'cart' THEN 3
                            WHEN 'buy' THEN 4 ELSE 0 END AS behavior_type,
         "timestamp" AS epoch_s,
         DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS date,
         CAST(floor((("timestamp" % 86400) + 86400) % 86400 / 3600) AS INTEGER) AS hour
  FROM user_actions
), hist AS (
  SELECT * FROM coded WHERE date < DATE '2017-12-02'
), catalog AS (
  SELECT item_id, min(item_category) AS item_category FROM item_catalog GROUP BY item_id
)
"""

PREPARE_ACTION_LOG_SQL = CODED_ACTIONS_SQL + """
SELECT user_id, item_id, item_category, behavior_type, epoch_s, date, hour FROM coded
"""

BUILD_PURCHASE_LABELS_SQL = CODED_ACTIONS_SQL + """
SELECT user_id, item_id, CASE WHEN max(behavior_type) = 4 THEN 1 ELSE 0 END AS label
FROM coded WHERE date = DATE '2017-12-02' GROUP BY user_id, item_id
"""


def _null_counts(prefix_words: list[str]) -> str:
    return ",\n".join(
        f"NULLIF(count(*) FILTER (WHERE behavior_type = {k}), 0) AS {w}"
        for k, w in enumerate(prefix_words, start=1)
    )


def _zero_counts(words: list[str]) -> str:
    return ",\n".join(
        f"count(*) FILTER (WHERE behavior_type = {k}) AS {w}" for k, w in enumerate(words, start=1)
    )


def _latest(words: list[str], default: str | None = None) -> str:
    out = []
    for k, w in enumerate(words, start=1):
        e = f"max(CASE WHEN behavior_type = {k} THEN epoch_s END)"
        out.append(f"coalesce({e}, {default}) AS {w}" if default else f"{e} AS {w}")
    return ",\n".join(out)


_U1 = ["u1_latest_click_time", "u1_latest_collect_time", "u1_latest_add_cart_time", "u1_latest_buy_time"]
_U2 = ["u2_click_count", "u2_collect_count", "u2_add_cart_count", "u2_buy_count"]
_UW = ["click", "collect", "add_cart", "buy"]
_IW = ["click", "collect", "addcart", "buy"]
_PW = ["click", "favorite", "cart", "purchase"]

_USERS = f"""
, users AS (
  SELECT user_id, {_latest(_U1, '1511452800')}, {_null_counts(_U2)} FROM hist GROUP BY user_id
)
"""

USER_FEATURE_JOB_SQL = CODED_ACTIONS_SQL + _USERS + f"""
SELECT user_id, {', '.join(_U1)}, {', '.join(_U2)},
       u2_click_count / u2_collect_count AS u3_click_count_pc,
       u2_click_count / u2_add_cart_count AS u3_collect_count_pc,
       u2_click_count / u2_buy_count AS u3_add_cart_count_pc,
       {', '.join(f'CAST({c} AS DOUBLE) AS avg_{w}' for c, w in zip(_U2, _UW))},
       {', '.join(f'CAST(NULL AS DOUBLE) AS std_{w}' for w in _UW)}
FROM users
"""

_ITEM_CATS = f"""
, item_cats AS (
  SELECT item_id, item_category, {_zero_counts([f'i1_{w}_cnt' for w in _IW])}
  FROM hist GROUP BY item_id, item_category
)
"""

ITEM_FEATURE_JOB_SQL = CODED_ACTIONS_SQL + _ITEM_CATS + f"""
SELECT item_id, item_category, {', '.join(f'i1_{w}_cnt' for w in _IW)},
       i1_buy_cnt / NULLIF(i1_click_cnt, 0) AS i2_buy_click_pc,
       i1_buy_cnt / NULLIF(i1_collect_cnt, 0) AS i2_buy_collect_pc,
       i1_buy_cnt / NULLIF(i1_addcart_cnt, 0) AS i2_buy_addcart_pc,
       {', '.join(f'avg(i1_{w}_cnt) OVER (PARTITION BY item_id) AS avg_{w}_cnt, stddev_samp(i1_{w}_cnt) OVER (PARTITION BY item_id) AS std_{w}_cnt' for w in _IW)}
FROM item_cats
"""

_PAIRS = f"""
, pairs AS (
  SELECT user_id, item_id, max(epoch_s) AS newest_time,
         arg_max(behavior_type, epoch_s * 10 + behavior_type) AS newest_code,
         {_null_counts([f'ui2_{w}_cnt' for w in _PW])}
  FROM hist GROUP BY user_id, item_id
), pair_features AS (
  SELECT user_id, item_id,
         {', '.join(f'CASE WHEN newest_code = {k} THEN newest_time END AS ui1_latest_{w}_time' for k, w in enumerate(_PW, 1))},
         {', '.join(f'ui2_{w}_cnt' for w in _PW)}
  FROM pairs
)
"""

PAIR_FEATURE_JOB_SQL = CODED_ACTIONS_SQL + _PAIRS + """
SELECT * FROM pair_features
"""

_CATEGORIES = f"""
, categories AS (
  SELECT item_category, {_null_counts([f'c1_{w}_cnt' for w in _PW])} FROM hist GROUP BY item_category
)
"""

CATEGORY_FEATURE_JOB_SQL = CODED_ACTIONS_SQL + _CATEGORIES + """
SELECT item_category, c1_click_cnt, c1_favorite_cnt, c1_cart_cnt, c1_purchase_cnt,
       c1_click_cnt / c1_favorite_cnt AS c2_click_favorite_pc,
       c1_click_cnt / c1_cart_cnt AS c2_click_cart_pc,
       c1_click_cnt / c1_purchase_cnt AS c2_click_purchase_pc
FROM categories
"""

PAIR_CATEGORY_SHARE_JOB_SQL = CODED_ACTIONS_SQL + f"""
, pc AS (
  SELECT h.user_id, h.item_id, c.item_category, {_null_counts(['n1', 'n2', 'n3', 'n4'])}
  FROM hist h JOIN catalog c USING (item_id) GROUP BY h.user_id, h.item_id, c.item_category
)
SELECT user_id, item_id, item_category,
       {', '.join(f'n{k} / sum(n{k}) OVER (PARTITION BY user_id, item_category) AS {w}_ratio' for k, w in enumerate(_PW, 1))}
FROM pc
"""

CROSS_FEATURE_JOB_SQL = CODED_ACTIONS_SQL + _USERS + _ITEM_CATS + _PAIRS + f"""
, items AS (
  SELECT item_id, {', '.join(f'avg(i1_{w}_cnt) AS avg_{w}_cnt' for w in _IW)} FROM item_cats GROUP BY item_id
)
SELECT p.user_id, p.item_id,
       {', '.join(f'ui1_latest_{pw}_time - {u1} AS f1_diff_{pw}_time' for pw, u1 in zip(_PW, _U1))},
       {', '.join(f'ui1_latest_{pw}_time - u1_latest_buy_time AS f2_diff_{pw}_time' for pw in _PW)},
       {', '.join(f'CAST(ui2_{pw}_cnt - CAST({u2} AS DOUBLE) AS DOUBLE) AS f3_diff_{pw}' for pw, u2 in zip(_PW, _U2))},
       {', '.join(f'CAST(ui2_{pw}_cnt - avg_{iw}_cnt AS DOUBLE) AS f4_diff_{pw}' for pw, iw in zip(_PW, _IW))},
       {', '.join(f'ui2_{pw}_cnt / NULLIF({u2}, 0) AS f5_ratio_{pw}' for pw, u2 in zip(_PW, _U2))}
FROM pair_features p LEFT JOIN users u USING (user_id) LEFT JOIN items i USING (item_id)
"""

ITEM_CATEGORY_SHARE_SQL = CODED_ACTIONS_SQL + _ITEM_CATS + _CATEGORIES + f"""
SELECT ic.item_id, ic.item_category,
       {', '.join(f'i1_{iw}_cnt / NULLIF(c1_{pw}_cnt, 0) AS f8_ratio_{pw}' for iw, pw in zip(_IW, _PW))}
FROM item_cats ic LEFT JOIN categories c ON ic.item_category = c.item_category
"""

USER_CONVERSION_SQL = CODED_ACTIONS_SQL + f"""
SELECT user_id, n4 / n1 AS u_buy_click_pc, n4 / n2 AS u_buy_collect_pc, n4 / n3 AS u_buy_add_cart_pc
FROM (SELECT user_id, {_null_counts(['n1', 'n2', 'n3', 'n4'])} FROM hist GROUP BY user_id)
"""


def _daily_stats(key: str, names: list[tuple[str, str]]) -> str:
    stats = []
    for k, (mean, std) in enumerate(names, start=1):
        stats.append(f"CAST(sum(d{k}) AS DOUBLE) / 28 AS {mean}")
        stats.append(
            f"sqrt(greatest((28 * CAST(sum(d{k} * d{k}) AS DOUBLE) - CAST(sum(d{k}) AS DOUBLE) ^ 2) / (28 * 27), 0)) AS {std}"
        )
    return CODED_ACTIONS_SQL + f"""
, daily AS (
  SELECT {key}, date, {_zero_counts(['d1', 'd2', 'd3', 'd4'])}
  FROM coded WHERE date >= DATE '2017-11-04' AND date < DATE '2017-12-02' GROUP BY {key}, date
)
SELECT {key}, {', '.join(stats)} FROM daily GROUP BY {key}
"""


_USER_DAILY = _daily_stats("user_id", [(f"avg_{w}", f"std_{w}") for w in _UW])
USER_DAILY_STATS_SQL = f"""
SELECT user_id, {', '.join(f'avg_{w}' for w in _UW)}, {', '.join(f'std_{w}' for w in _UW)}
FROM ({_USER_DAILY})
"""

ITEM_DAILY_STATS_SQL = _daily_stats("item_id", [(f"avg_{w}_cnt", f"std_{w}_cnt") for w in _IW])

PAIR_LATEST_PER_BEHAVIOR_SQL = CODED_ACTIONS_SQL + f"""
SELECT user_id, item_id, {_latest([f'ui_latest_{w}_time' for w in _PW])}
FROM hist GROUP BY user_id, item_id
"""

PAIR_SIBLING_RECENCY_GAP_SQL = CODED_ACTIONS_SQL + f"""
, pl AS (
  SELECT h.user_id, h.item_id, c.item_category, {_latest(['t1', 't2', 't3', 't4'])}
  FROM hist h JOIN catalog c USING (item_id) GROUP BY h.user_id, h.item_id, c.item_category
)
SELECT a.user_id, a.item_id, a.item_category,
       {', '.join(f'a.t{k} - (SELECT max(b.t{k}) FROM pl b WHERE b.user_id = a.user_id AND b.item_category = a.item_category AND b.item_id <> a.item_id) AS gap_{w}' for k, w in enumerate(_PW, 1))}
FROM pl a
"""

# The training matrix restricted to the twelve model features: label rows of the target day
# left-joined to user, pair and item features, the item contributing its smallest history
# category, latest times divided by 1000 and NULL features set to 0.
_MATRIX = CODED_ACTIONS_SQL + _USERS + _ITEM_CATS + _PAIRS + _CATEGORIES + """
, labels AS (
  SELECT user_id, item_id, CASE WHEN max(behavior_type) = 4 THEN 1 ELSE 0 END AS label
  FROM coded WHERE date = DATE '2017-12-02' GROUP BY user_id, item_id
), picks AS (
  SELECT item_id, min(item_category) AS item_category FROM item_cats GROUP BY item_id
), items AS (
  SELECT ic.item_id, ic.i1_click_cnt, ic.i1_buy_cnt, c.c1_click_cnt, c.c1_cart_cnt, c.c1_purchase_cnt
  FROM picks p
  JOIN item_cats ic ON ic.item_id = p.item_id AND ic.item_category IS NOT DISTINCT FROM p.item_category
  LEFT JOIN categories c ON c.item_category = ic.item_category
), joined AS (
  SELECT l.user_id, l.item_id, l.label, u.*, p.*, i.*
  FROM labels l
  LEFT JOIN pair_features p ON p.user_id = l.user_id AND p.item_id = l.item_id
  LEFT JOIN users u ON u.user_id = l.user_id
  LEFT JOIN items i ON i.item_id = l.item_id
)
"""

SELECT_MODEL_FEATURES_SQL = _MATRIX + """
SELECT user_id, item_id, CAST(label AS DOUBLE) AS label,
       coalesce(u1_latest_buy_time / 1000.0, 0) AS u1_latest_buy_time,
       CAST(coalesce(u2_click_count, 0) AS DOUBLE) AS u2_click_count,
       CAST(coalesce(u2_collect_count, 0) AS DOUBLE) AS u2_collect_count,
       CAST(coalesce(u2_buy_count, 0) AS DOUBLE) AS u2_buy_count,
       coalesce(u2_click_count / u2_collect_count, 0) AS u3_click_count_pc,
       coalesce(u2_click_count / u2_buy_count, 0) AS u3_add_cart_count_pc,
       CAST(coalesce(u2_click_count, 0) AS DOUBLE) AS avg_click,
       CAST(coalesce(u2_buy_count, 0) AS DOUBLE) AS avg_buy,
       coalesce(i1_buy_cnt / NULLIF(i1_click_cnt, 0), 0) AS i2_buy_click_pc,
       coalesce(c1_click_cnt / c1_cart_cnt, 0) AS c2_click_cart_pc,
       coalesce(c1_click_cnt / c1_purchase_cnt, 0) AS c2_click_purchase_pc,
       coalesce(ui2_purchase_cnt - CAST(u2_buy_count AS DOUBLE), 0) AS f3_diff_purchase
FROM joined
"""

LABEL_BALANCE_SQL = _MATRIX + """
SELECT CAST(label AS DOUBLE) AS label, count(*) AS count FROM joined GROUP BY 1 ORDER BY 1
"""

THRESHOLD_METRICS_SQL = _MATRIX + """
, per_score AS (
  SELECT CASE WHEN coalesce(ui2_cart_cnt, 0) > 0 THEN 1.0 ELSE 0.0 END AS threshold,
         count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos
  FROM joined GROUP BY 1
), running AS (
  SELECT threshold, sum(n) OVER (ORDER BY threshold DESC) AS predicted,
         sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(pos) OVER () AS positives
  FROM per_score
), rates AS (
  SELECT threshold, tp / predicted AS precision, tp / NULLIF(positives, 0) AS recall FROM running
)
SELECT threshold, precision, recall,
       CASE WHEN precision = 0 AND recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM rates ORDER BY threshold DESC
"""

# The twelve model features divided by their sample deviation over all rows, 0 where the
# deviation is 0 or undefined; no centring.
SCALE_MODEL_FEATURES_SQL = f"""
WITH selected AS ({SELECT_MODEL_FEATURES_SQL})
SELECT user_id, item_id, label,
       {', '.join(f"coalesce({c} / NULLIF(stddev_samp({c}) OVER (), 0), 0) AS {c}" for c in (
           'u1_latest_buy_time', 'u2_click_count', 'u2_collect_count', 'u2_buy_count', 'u3_click_count_pc',
           'u3_add_cart_count_pc', 'avg_click', 'avg_buy', 'i2_buy_click_pc', 'c2_click_cart_pc',
           'c2_click_purchase_pc', 'f3_diff_purchase'))}
FROM selected
"""

USER_CATEGORY_AFFINITY_SQL = CODED_ACTIONS_SQL + """
, counts AS (
  SELECT user_id, item_category, count(*) FILTER (WHERE behavior_type = 4) AS buys,
         count(*) FILTER (WHERE behavior_type = 3) AS carts
  FROM hist WHERE item_category IS NOT NULL AND behavior_type IN (3, 4)
  GROUP BY user_id, item_category
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY buys DESC, carts DESC, item_category) AS rank
  FROM counts
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_category, buys, carts FROM ranked WHERE rank <= 3
"""
