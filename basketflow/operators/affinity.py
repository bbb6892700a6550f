"""Items that the same users buy, and items that users buy in place of one they viewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.schema import BUY, CLICK

#: Items of a user that are paired in one place; users with more are cut into blocks.
BASKET_BLOCK = 256
#: So many of the users with the most pairs are counted without listing their pairs.
BUSIEST = 8


def bought_together(log: DataFrame, top: int = 10, least_buyers: int = 2, block: int = BASKET_BLOCK) -> DataFrame:
    """For each item, the ``top`` other items with the most users who bought both (ties: smaller id).

    ``log`` has user_id, item_id and behavior_type; repeated purchases count once. Items with fewer
    than ``least_buyers`` buyers can't be in any pair that is kept, so they go before pairs are made.
    The items of each user are dealt to blocks, and only the items of two blocks meet in one row:
    however much a user bought, the pairs are listed in many small parts all over the cluster.

    A pair needs several buyers, so most pairs of a user who bought far more than others don't count.
    The few busiest users are therefore noted at each item, as the bits of a number. What two numbers
    have in common is added to the pairs that other users make. Pairs of the busiest users alone are
    ranked for each set of these users, not for each item.

    Returns item_id, rank int, other_item_id, buyers long, share double (of the item's buyers).
    """
    bought = log.where(F.col("behavior_type") == BUY).select("user_id", "item_id").distinct()
    items = bought.groupBy("item_id").agg(F.count("*").alias("item_buyers")).where(F.col("item_buyers") >= least_buyers)
    common = bought.join(items, "item_id")

    sizes = common.groupBy("user_id").agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    busiest = _busiest(sizes, "blocks")
    by_busiest = F.coalesce(F.col("user_id").isin(busiest), F.lit(False))
    bits = F.lit(0).cast("long")
    for k, user in enumerate(busiest):
        bits = F.when(F.col("user_id") == user, F.lit(1 << k).cast("long")).otherwise(bits)
    busy = common.where(by_busiest).groupBy("item_id").agg(F.sum(bits).alias("busy"))

    others = common.where(~by_busiest).join(busy, "item_id", "left").join(sizes, "user_id", "left")
    own = F.pmod(F.xxhash64("item_id"), F.coalesce("blocks", F.lit(1)))
    met = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1))
    item = F.struct("item_id", F.coalesce("busy", F.lit(0)).alias("busy")).alias("item")
    met = others.select("user_id", item, own.alias("part"), met.alias("other"))
    low, high = F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    cells = (
        met.select("user_id", "item", "part", low, high)
        .groupBy("user_id", "low", "high")
        .agg(
            F.collect_list(F.when(F.col("part") == F.col("low"), F.col("item"))).alias("items"),
            F.collect_list(F.when(F.col("part") == F.col("high"), F.col("item"))).alias("others"),
        )
    )
    pairs = cells.select("low", "high", "others", F.explode("items").alias("a")).select("low", "high", "a", F.explode("others").alias("b"))
    # Two blocks meet in one cell; a block meets itself in another, where each pair comes twice.
    pairs = pairs.where((F.col("low") < F.col("high")) | (F.col("a.item_id") < F.col("b.item_id")))
    counted = (
        pairs.groupBy(F.least("a.item_id", "b.item_id").alias("a"), F.greatest("a.item_id", "b.item_id").alias("b"))
        .agg((F.count("*") + F.max(_common_bits("a.busy", "b.busy"))).alias("buyers"))
        .where(F.col("buyers") >= least_buyers)
    )
    both = counted.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "buyers")
    both = both.select(F.col("p.a").alias("item_id"), F.col("p.b").alias("other_item_id"), "buyers")
    if len(busiest) >= least_buyers:
        # A pair that other users make too comes here with fewer buyers.
        both = both.unionByName(_pairs_of_busiest(busy, top, least_buyers))
        both = both.groupBy("item_id", "other_item_id").agg(F.max("buyers").alias("buyers"))
    return _best(both, "buyers", top).join(items, "item_id").select(
        "item_id", "rank", "other_item_id", "buyers", (F.col("buyers") / F.col("item_buyers")).alias("share")
    )


def _busiest(users: DataFrame, size: str) -> list[int]:
    """The ids of the few users of the largest ``size``."""
    found = users.where("user_id is not null").orderBy(F.desc(size), "user_id").limit(BUSIEST)
    return [row.user_id for row in found.select("user_id").collect()]


def _common_bits(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseAND(F.col(b))).cast("long")


def _pairs_of_busiest(busy: DataFrame, top: int, least_buyers: int) -> DataFrame:
    """For each item, the ``top`` others that most of the busiest users bought too (ties: smaller id).

    Items that the same of these users bought have the same list, but for the item itself.
    """
    shared = busy.where(F.bit_count("busy") >= least_buyers)
    first = Window.partitionBy("busy").orderBy("item_id")
    others = shared.withColumn("place", F.row_number().over(first)).where(F.col("place") <= top + 1)
    others = others.select(F.col("item_id").alias("other_item_id"), F.col("busy").alias("other_busy"))
    lists = shared.select("busy").distinct().crossJoin(others).withColumn("buyers", _common_bits("busy", "other_busy"))
    best = Window.partitionBy("busy").orderBy(F.desc("buyers"), "other_item_id")
    lists = lists.where(F.col("buyers") >= least_buyers).withColumn("place", F.row_number().over(best))
    pairs = shared.join(lists.where(F.col("place") <= top + 1), "busy").where("item_id <> other_item_id")
    return pairs.select("item_id", "other_item_id", "buyers")


def bought_instead(
    log: DataFrame, catalog: DataFrame, top: int = 10, least_users: int = 2, block: int = BASKET_BLOCK
) -> DataFrame:
    """For each item, the ``top`` items of its category that users bought after viewing but not buying it.

    ``log`` is the coded action log; rows without a time are left out. ``catalog`` has one category
    for each item. The log is first reduced to one row for each user and item with the first view and
    the last purchase, which decide whether a purchase came no earlier than some view.

    A switch needs several users, so most switches of a user who saw far more than others don't count.
    The times of the few busiest users, if they make more than ``block`` * ``block`` pairs, are therefore
    noted at each item and looked up for the pairs that other users, or several of them, make.

    Returns item_id, rank int, other_item_id, users long, share double (of those who viewed the item
    and never bought it).
    """
    behavior, time = F.col("behavior_type"), F.col("epoch_s")
    seen = (
        log.where(time.isNotNull() & behavior.isin(CLICK, BUY))
        .groupBy("user_id", "item_id")
        .agg(F.min(F.when(behavior == CLICK, time)).alias("viewed"), F.max(F.when(behavior == BUY, time)).alias("bought"))
        .join(catalog, "item_id")
    )
    left = seen.where("viewed is not null and bought is null").select("user_id", "item_category", "item_id", "viewed")
    taken = seen.where("bought is not null").select("user_id", "item_category", F.col("item_id").alias("other_item_id"), "bought")
    sizes = left.groupBy("user_id", "item_category").agg(F.count("*").alias("n_left")).join(
        taken.groupBy("user_id", "item_category").agg(F.count("*").alias("n_taken")), ["user_id", "item_category"]
    )
    sizes = sizes.groupBy("user_id").agg(F.sum(F.col("n_left") * F.col("n_taken")).alias("pairs"))
    busiest = _busiest(sizes.where(F.col("pairs") > block * block), "pairs")
    by_busiest = F.col("user_id").isin(busiest)
    switched = (
        left.where(~by_busiest).join(taken.where(~by_busiest), ["user_id", "item_category"])
        .where("bought >= viewed")
        .groupBy("item_id", "other_item_id")
        .agg(F.count("*").alias("users"))
    )
    if busiest:
        switched = _with_busiest(switched, seen.where(by_busiest), busiest, least_users)
    switched = switched.where(F.col("users") >= least_users)
    viewers = left.groupBy("item_id").agg(F.count("*").alias("viewers"))
    return _best(switched, "users", top).join(viewers, "item_id").select(
        "item_id", "rank", "other_item_id", "users", (F.col("users") / F.col("viewers")).alias("share")
    )


def _with_busiest(switched: DataFrame, seen: DataFrame, busiest: list[int], least_users: int) -> DataFrame:
    """Adds the switches of the ``busiest`` users, whose views and purchases are ``seen``, to those counted.

    Pairs that fewer than ``least_users`` of them and nobody else make are left out.
    """

    def times(column: str, condition: str) -> Column:
        return F.array(*[F.max(F.when((F.col("user_id") == user) & F.expr(condition), F.col(column))) for user in busiest])

    items = seen.groupBy("item_id", "item_category").agg(
        times("viewed", "bought is null").alias("views"), times("bought", "true").alias("buys")
    )
    several = {name: F.size(F.array_compact(name)) >= least_users for name in ("views", "buys")}
    bought = items.where(several["buys"]).select("item_category", F.col("item_id").alias("other_item_id"))
    shared = items.where(several["views"]).join(bought, "item_category")
    shared = shared.select("item_id", "other_item_id", F.lit(0).cast("long").alias("users"))
    pairs = switched.unionByName(shared).groupBy("item_id", "other_item_id").agg(F.sum("users").alias("users"))
    pairs = pairs.join(items.select("item_id", "views"), "item_id", "left")
    pairs = pairs.join(items.select(F.col("item_id").alias("other_item_id"), "buys"), "other_item_id", "left")
    more = sum(F.when(F.col("buys")[k] >= F.col("views")[k], 1).otherwise(0) for k in range(len(busiest)))
    return pairs.select("item_id", "other_item_id", (F.col("users") + more).alias("users"))


def _best(pairs: DataFrame, count: str, top: int) -> DataFrame:
    by_count = Window.partitionBy("item_id").orderBy(F.desc(count), "other_item_id")
    return pairs.withColumn("rank", F.row_number().over(by_count).cast("int")).where(F.col("rank") <= top)
