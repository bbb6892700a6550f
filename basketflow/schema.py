"""Behaviour codes, declared schemas and the feature names of the training matrix."""

from __future__ import annotations

from pyspark.sql import types as T

# Behaviour codes of the coded event log: 0 means an unknown or missing behaviour.
UNKNOWN, CLICK, FAVOURITE, CART, BUY = 0, 1, 2, 3, 4
CODES = (CLICK, FAVOURITE, CART, BUY)

# Text names of the epoch-second action log and the code each one maps to.
ACTION_CODES = {"pv": CLICK, "fav": FAVOURITE, "cart": CART, "buy": BUY}

# Stand-in "latest time" for users without any event of a behaviour:
# 2017-11-24 00:00 at UTC+8, in epoch seconds.
MISSING_TIME_SENTINEL = 1511452800

# The feature tables spell the four behaviours differently; these are the spellings,
# in code order (click, favourite, cart, buy).
USER_WORDS = ("click", "collect", "add_cart", "buy")
ITEM_WORDS = ("click", "collect", "addcart", "buy")
PAIR_WORDS = ("click", "favorite", "cart", "purchase")

BEHAVIOR_LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("behavior_type", T.IntegerType()),
        T.StructField("user_geohash", T.StringType()),
        T.StructField("item_category", T.LongType()),
        T.StructField("time", T.StringType()),
    ]
)

ITEM_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("item_geohash", T.StringType()),
        T.StructField("item_category", T.LongType()),
    ]
)

ACTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_category", T.LongType()),
        T.StructField("behavior_type", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# Column names per feature table, in matrix order.
F1 = [f"u1_latest_{w}_time" for w in USER_WORDS]
F2 = [f"u2_{w}_count" for w in USER_WORDS]
F3 = ["u3_click_count_pc", "u3_collect_count_pc", "u3_add_cart_count_pc"]
F4 = [f"avg_{w}" for w in USER_WORDS] + [f"std_{w}" for w in USER_WORDS]
F5 = [f"i1_{w}_cnt" for w in ITEM_WORDS]
F6 = ["i2_buy_click_pc", "i2_buy_collect_pc", "i2_buy_addcart_pc"]
F7 = [c for w in ITEM_WORDS for c in (f"avg_{w}_cnt", f"std_{w}_cnt")]
F8 = [f"ui1_latest_{w}_time" for w in PAIR_WORDS]
F9 = [f"ui2_{w}_cnt" for w in PAIR_WORDS]
F10 = [f"c1_{w}_cnt" for w in PAIR_WORDS]
F11 = ["c2_click_favorite_pc", "c2_click_cart_pc", "c2_click_purchase_pc"]
F12 = [f"{w}_ratio" for w in PAIR_WORDS]
F13 = [f"f1_diff_{w}_time" for w in PAIR_WORDS]
F14 = [f"f2_diff_{w}_time" for w in PAIR_WORDS]
F15 = [f"f3_diff_{w}" for w in PAIR_WORDS]
F16 = [f"f4_diff_{w}" for w in PAIR_WORDS]
F17 = [f"f5_ratio_{w}" for w in PAIR_WORDS]
F18 = [f"f8_ratio_{w}" for w in PAIR_WORDS]

MATRIX_FEATURES = (
    F1 + F2 + F3 + F4 + F5 + F6 + F7 + F8 + F9 + F10 + F11 + F13 + F14 + F15 + F16 + F17 + F18
)
MATRIX_KEYS = ["user_id", "item_id", "item_category", "label"]

# Time columns divided by 1000 in the matrix (the cross-feature gaps stay in seconds).
RESCALED_TIME_COLUMNS = F1 + F8

# The twelve inputs of the logistic-regression models.
MODEL_FEATURES = [
    "u1_latest_buy_time",
    "u2_click_count",
    "u2_collect_count",
    "u2_buy_count",
    "u3_click_count_pc",
    "u3_add_cart_count_pc",
    "avg_click",
    "avg_buy",
    "i2_buy_click_pc",
    "c2_click_cart_pc",
    "c2_click_purchase_pc",
    "f3_diff_purchase",
]

assert len(MATRIX_FEATURES) == 73

#: Columns of the coded action log, as stored.
CODED_ACTIONS_SCHEMA = (
    "user_id bigint, item_id bigint, item_category bigint, behavior_type int, epoch_s bigint, date date, hour int"
)
