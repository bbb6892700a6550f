"""Feature tables over the coded action log's history (rows dated before the target day).

Every feature is a conditional count, a latest time or a ratio of those, per user, item,
(item, category), (user, item) pair or category. ``event_facts`` turns each history row
into per-behaviour indicator counts and times; ``rollup`` sums and maxes those over any key.
Because a roll-up of facts has the same columns as the facts, a roll-up to the finest key
(user, item, category) can be rolled up again to every coarser key: the training matrix
aggregates history once and derives the user, item, pair and category blocks from that.

The user, item, pair and category blocks take further keys in ``by``, for facts that hold
several histories side by side (one for each day, say).

Two ways of counting are kept apart: a *null-count* is NULL when nothing matches, a
*zero-count* is 0. Every ratio is NULL on a NULL or zero divisor.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.codes import ratio
from basketflow.operators.prepare import history_slice
from basketflow.schema import (
    BUY,
    CART,
    CODES,
    F1,
    F2,
    F3,
    F4,
    F5,
    F6,
    F7,
    F8,
    F9,
    F10,
    F11,
    F12,
    F13,
    F14,
    F15,
    F16,
    F17,
    F18,
    ITEM_WORDS,
    MISSING_TIME_SENTINEL,
    PAIR_WORDS,
    USER_WORDS,
)

FACT_KEYS = ["user_id", "item_id", "item_category"]


#: Takes a table and a name, and returns the same rows, perhaps from a stored copy.
Keep = Callable[[DataFrame, str], DataFrame]


def _n(k: int) -> str:
    return f"n{k}"


def _t(k: int) -> str:
    return f"t{k}"


# The newest event of a group is kept as one long, epoch_s * 8 + code (codes fit in three
# bits), so its maximum is the latest time with ties going to the higher code, and the
# aggregate stays a fixed-width, code-generated hash aggregate.
_CODE_BITS = 3


def event_facts(hist: DataFrame, *others: str) -> DataFrame:
    """Per history row: key columns and ``others``, n1..n4 (1 when the row has that code, else 0),
    t1..t4 (its epoch_s under its own code) and ``newest`` (epoch_s and code packed)."""
    b, e = F.col("behavior_type"), F.col("epoch_s")
    cols = [F.col(c) for c in (*FACT_KEYS, *others)]
    for k in CODES:
        cols.append((b == k).cast("long").alias(_n(k)))
    for k in CODES:
        cols.append(F.when(b == k, e).alias(_t(k)))
    cols.append((F.shiftleft(e, _CODE_BITS) + b.cast("long")).alias("newest"))
    return hist.select(*cols)


def newest_time(packed: str = "newest"):
    return F.shiftright(F.col(packed), _CODE_BITS)


def newest_code(packed: str = "newest"):
    return F.col(packed).bitwiseAND(F.lit((1 << _CODE_BITS) - 1)).cast("int")


def rollup(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Sums the counts and takes the latest times of ``facts`` per ``keys``."""
    aggs = [F.sum(_n(k)).cast("long").alias(_n(k)) for k in CODES]
    aggs += [F.max(_t(k)).alias(_t(k)) for k in CODES]
    aggs.append(F.max("newest").alias("newest"))
    return facts.groupBy(*keys).agg(*aggs)


def fact_base(hist: DataFrame) -> DataFrame:
    """History aggregated once per (user, item, category): the input of every block."""
    return rollup(event_facts(hist), FACT_KEYS)


def _null_count(k: int):
    return F.nullif(F.col(_n(k)), F.lit(0))


# --- user features (f1 to f4) -----------------------------------------------------------


def user_block(facts: DataFrame, sentinel: int = MISSING_TIME_SENTINEL, by: Sequence[str] = ()) -> DataFrame:
    """f1 latest time per behaviour (the sentinel when none), f2 null-counts, f3 click
    ratios and f4 count statistics, one row per user.

    f4's mean and deviation are taken over the single f2 row of each user, so the mean
    equals the count and the sample deviation is NULL.
    """
    u = rollup(facts, [*by, "user_id"])
    counts = [_null_count(k) for k in CODES]
    cols = [F.col(c) for c in (*by, "user_id")]
    cols += [F.coalesce(F.col(_t(k)), F.lit(sentinel)).cast("long").alias(n) for k, n in zip(CODES, F1)]
    cols += [c.alias(n) for c, n in zip(counts, F2)]
    cols += [ratio(counts[0], counts[i]).alias(n) for i, n in zip((1, 2, 3), F3)]
    cols += [c.cast("double").alias(f"avg_{w}") for c, w in zip(counts, USER_WORDS)]
    cols += [F.lit(None).cast("double").alias(f"std_{w}") for w in USER_WORDS]
    return u.select(*cols)


def user_conversion(facts: DataFrame) -> DataFrame:
    """Per user, buys relative to clicks, favourites and carts (null-counts)."""
    u = rollup(facts, ["user_id"])
    buy = _null_count(4)
    return u.select(
        "user_id",
        ratio(buy, _null_count(1)).alias("u_buy_click_pc"),
        ratio(buy, _null_count(2)).alias("u_buy_collect_pc"),
        ratio(buy, _null_count(3)).alias("u_buy_add_cart_pc"),
    )


# --- item features (f5 to f7) and category features (f10, f11) -------------------------


def item_category_block(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """f5 zero-counts and f6 buy conversion per (item, category)."""
    ic = rollup(facts, [*by, "item_id", "item_category"])
    out = ic.select(*by, "item_id", "item_category", *[F.col(_n(k)).alias(n) for k, n in zip(CODES, F5)])
    buy = F.col(F5[3])
    return out.withColumns(
        {F6[0]: ratio(buy, F5[0]), F6[1]: ratio(buy, F5[1]), F6[2]: ratio(buy, F5[2])}
    )


def item_stats(item_categories: DataFrame) -> DataFrame:
    """f7: per item, mean and sample deviation of its f5 counts across its category rows."""
    aggs = []
    for w, c in zip(ITEM_WORDS, F5):
        aggs += [F.avg(c).alias(f"avg_{w}_cnt"), F.stddev_samp(c).alias(f"std_{w}_cnt")]
    return item_categories.groupBy("item_id").agg(*aggs).select("item_id", *F7)


def category_block(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """f10 null-counts and f11 click ratios per category (NULL is a category of its own)."""
    c = rollup(facts, [*by, "item_category"])
    out = c.select(*by, "item_category", *[_null_count(k).alias(n) for k, n in zip(CODES, F10)])
    click = F.col(F10[0])
    return out.withColumns(
        {F11[0]: ratio(click, F10[1]), F11[1]: ratio(click, F10[2]), F11[2]: ratio(click, F10[3])}
    )


def item_category_share(item_categories: DataFrame, categories: DataFrame) -> DataFrame:
    """f18: each (item, category) row's count over its category's count, per behaviour."""
    cat = categories.select("item_category", *F10)
    joined = item_categories.select("item_id", "item_category", *F5).join(cat, "item_category", "left")
    return joined.select(
        "item_id", "item_category", *[ratio(i, c).alias(n) for i, c, n in zip(F5, F10, F18)]
    )


# --- pair features (f8, f9, f12) ---------------------------------------------------------


def pair_block(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """f8: the time of the pair's newest event in the column of its behaviour (ties go to the
    higher code; all NULL when that code is 0); f9: null-counts per behaviour."""
    p = rollup(facts, [*by, "user_id", "item_id"])
    code, time = newest_code(), newest_time()
    cols = [F.col(c) for c in (*by, "user_id", "item_id")]
    cols += [F.when(code == k, time).alias(n) for k, n in zip(CODES, F8)]
    cols += [_null_count(k).alias(n) for k, n in zip(CODES, F9)]
    return p.select(*cols)


def pair_latest_per_behavior(facts: DataFrame) -> DataFrame:
    """Latest time of each behaviour per pair (NULL when the pair has none)."""
    p = rollup(facts, ["user_id", "item_id"])
    return p.select(
        "user_id", "item_id", *[F.col(_t(k)).alias(f"ui_latest_{w}_time") for k, w in zip(CODES, PAIR_WORDS)]
    )


def _catalogued_pairs(facts: DataFrame, catalog: DataFrame, keep: list[str]) -> DataFrame:
    """Pair roll-up joined to the reduced catalog; uncatalogued items drop out and the
    catalog's category replaces the logged one."""
    p = rollup(facts, ["user_id", "item_id"]).select("user_id", "item_id", *keep)
    return p.join(catalog.select("item_id", "item_category"), "item_id", "inner")


def as_is(df: DataFrame, name: str) -> DataFrame:
    """The default ``keep``: joins its input without storing it."""
    return df


def pair_category_share(facts: DataFrame, catalog: DataFrame, keep: Keep = as_is) -> DataFrame:
    """f12: a pair's count over the user's total in the item's catalog category, per
    behaviour. The group totals are an aggregate joined back on (user, category).

    Adaptive execution splits the partition of a dominant user or item only where both sides of
    the join are shuffled for it; an aggregate on the join's key isn't. ``keep(df, name)`` may
    store the aggregates and return the stored tables, whose joins can be split."""
    pairs = _catalogued_pairs(facts, keep(catalog, "catalog"), [_n(k) for k in CODES])
    pairs = pairs.select("user_id", "item_id", "item_category", *[_null_count(k).alias(_n(k)) for k in CODES])
    pairs = keep(pairs, "catalogued_pairs")
    totals = keep(
        pairs.groupBy("user_id", "item_category").agg(*[F.sum(_n(k)).alias(f"s{k}") for k in CODES]), "totals"
    )
    joined = pairs.join(totals, ["user_id", "item_category"], "inner")
    return joined.select(
        "user_id", "item_id", "item_category",
        *[ratio(_n(k), f"s{k}").alias(n) for k, n in zip(CODES, F12)],
    )


def pair_sibling_recency_gap(facts: DataFrame, catalog: DataFrame, keep: Keep = as_is) -> DataFrame:
    """Pair's latest time per behaviour minus the latest time of that behaviour on the same
    user's other items of the same catalog category.

    Per (user, category) the latest time and one item holding it are found with ``max`` and
    ``max_by``; the best time among the other items is the group maximum for every item but
    that one, and for it the maximum over the rest (equal to the maximum when another item
    ties). Both are aggregates joined back on (user, category): no group is ever collected
    into one list. ``keep`` is that of ``pair_category_share``.
    """
    pairs = keep(_catalogued_pairs(facts, keep(catalog, "catalog"), [_t(k) for k in CODES]), "catalogued_pairs")
    group = ["user_id", "item_category"]
    top = pairs.groupBy(*group).agg(
        *[F.max(_t(k)).alias(f"m{k}") for k in CODES],
        *[F.max_by("item_id", _t(k)).alias(f"a{k}") for k in CODES],
    )
    with_top = keep(pairs.join(keep(top, "latest"), group, "inner"), "pairs_with_latest")
    runner_up = with_top.groupBy(*group).agg(
        *[F.max(F.when(~F.col("item_id").eqNullSafe(F.col(f"a{k}")), F.col(_t(k)))).alias(f"r{k}") for k in CODES]
    )
    joined = with_top.join(keep(runner_up, "second_latest"), group, "inner")
    gaps = []
    for k, w in zip(CODES, PAIR_WORDS):
        others = F.when(F.col("item_id").eqNullSafe(F.col(f"a{k}")), F.col(f"r{k}")).otherwise(F.col(f"m{k}"))
        gaps.append((F.col(_t(k)) - others).alias(f"gap_{w}"))
    return joined.select("user_id", "item_id", "item_category", *gaps)


# --- cross features (f13 to f17) ---------------------------------------------------------


def cross_features(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """f13 to f17 per pair from its pair block (f8, f9), its user block (f1, f2, f4) and its
    item's f7 means. Times stay in seconds."""
    u = users.select("user_id", *F1, *F2, *[f"avg_{w}" for w in USER_WORDS])
    i = items.select("item_id", *[f"avg_{w}_cnt" for w in ITEM_WORDS])
    j = pairs.join(u, "user_id", "left").join(i, "item_id", "left")
    return j.select("user_id", "item_id", *cross_columns())


def cross_expressions() -> dict:
    """The 20 cross features by name, as expressions over joined pair, user and item columns."""
    exprs = {}
    exprs.update({n: F.col(p) - F.col(u) for p, u, n in zip(F8, F1, F13)})
    exprs.update({n: F.col(p) - F.col(F1[3]) for p, n in zip(F8, F14)})
    exprs.update({n: (F.col(p) - F.col(f"avg_{w}")).cast("double") for p, w, n in zip(F9, USER_WORDS, F15)})
    exprs.update({n: (F.col(p) - F.col(f"avg_{w}_cnt")).cast("double") for p, w, n in zip(F9, ITEM_WORDS, F16)})
    exprs.update({n: ratio(p, u) for p, u, n in zip(F9, F2, F17)})
    return exprs


def cross_columns() -> list:
    """The 20 cross-feature columns over joined pair, user and item columns."""
    return [e.alias(n) for n, e in cross_expressions().items()]


# --- daily statistics over a window of dates ---------------------------------------------


def daily_count_stats(
    log: DataFrame, day: str | dt.date, key: str, names: list[tuple[str, str]], days: int = 28
) -> DataFrame:
    """Mean and sample deviation of daily counts per behaviour over the ``days`` dates before
    ``day``, idle dates counting as 0. ``names`` gives (mean, deviation) column names per code.

    Daily counts are summed as integers (Σx and Σx²), so the moments are exact before the
    final division.
    """
    window = history_slice(log, day, lookback_days=days)
    daily = window.groupBy(key, "date").agg(
        *[F.count_if(F.col("behavior_type") == k).alias(f"d{k}") for k in CODES]
    )
    sums = daily.groupBy(key).agg(
        *[F.sum(f"d{k}").cast("long").alias(f"s{k}") for k in CODES],
        *[F.sum(F.col(f"d{k}") * F.col(f"d{k}")).cast("long").alias(f"q{k}") for k in CODES],
    )
    n = float(days)
    cols = [F.col(key)]
    for k, (mean_name, std_name) in zip(CODES, names):
        s, q = F.col(f"s{k}").cast("double"), F.col(f"q{k}").cast("double")
        var = (F.lit(n) * q - s * s) / F.lit(n * (n - 1))
        cols.append((s / F.lit(n)).alias(mean_name))
        cols.append(F.sqrt(F.greatest(var, F.lit(0.0))).alias(std_name))
    return sums.select(*cols)


def user_daily_stats(log: DataFrame, day: str | dt.date, days: int = 28) -> DataFrame:
    names = [(f"avg_{w}", f"std_{w}") for w in USER_WORDS]
    out = daily_count_stats(log, day, "user_id", names, days)
    return out.select("user_id", *[a for a, _ in names], *[s for _, s in names])


def item_daily_stats(log: DataFrame, day: str | dt.date, days: int = 28) -> DataFrame:
    names = [(f"avg_{w}_cnt", f"std_{w}_cnt") for w in ITEM_WORDS]
    return daily_count_stats(log, day, "item_id", names, days).select("item_id", *F7)


def user_category_affinity(hist: DataFrame, top: int = 3) -> DataFrame:
    """Per user, the ``top`` categories of their history ranked by purchases, then cart
    additions, then smaller category id; categories with neither are left out.

    Counts come from a partial aggregate per (user, category); the rank filter lets Spark
    keep only ``top`` rows per user in each task before the shuffle, so a user active in
    every category costs no more than ``top`` rows per task.
    """
    b = F.col("behavior_type")
    counts = (
        hist.where(F.col("item_category").isNotNull() & b.isin(CART, BUY))
        .groupBy("user_id", "item_category")
        .agg(F.count_if(b == BUY).alias("buys"), F.count_if(b == CART).alias("carts"))
    )
    w = Window.partitionBy("user_id").orderBy(F.desc("buys"), F.desc("carts"), F.asc("item_category"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("user_id", "rank", "item_category", "buys", "carts")
    )
