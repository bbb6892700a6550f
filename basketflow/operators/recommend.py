"""Items that users have not bought yet and are likely to buy next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.schema import BUY


def popular_items(log: DataFrame, enough: int) -> DataFrame:
    """item_id, place long from 1: the ``enough`` items with the most distinct buyers, ties by smaller id."""
    buyers = log.groupBy("item_id", "user_id").agg(F.max(F.col("behavior_type") == BUY).cast("int").alias("bought"))
    counted = buyers.groupBy("item_id").agg(F.sum("bought").alias("buyers"))
    first = counted.orderBy(F.desc("buyers"), "item_id").limit(enough)
    order = Window.partitionBy(F.lit(1)).orderBy(F.desc("buyers"), "item_id")
    return first.select("item_id", F.row_number().over(order).cast("long").alias("place"))


def recommend_items(scored: DataFrame, log: DataFrame, top: int = 10) -> DataFrame:
    """``top`` items for every user of ``log``, none of which the user has bought in it.

    ``scored`` holds the pairs of the log with their number of ``buys`` and the ``probability`` of a
    purchase. What a user looked at but didn't buy comes first, by that probability. Where that isn't
    enough, the items with the most buyers follow. Which of those a user still needs is worked out from
    the places, in that ranking, of the items the user can't get, so users aren't paired with all items.

    Returns user_id, rank int, item_id, score double: the probability, or minus the place in the ranking.
    """
    best = Window.partitionBy("user_id").orderBy(F.desc("probability"), "item_id")
    own = (
        scored.where("buys = 0")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("user_id", "rank", "item_id", F.col("probability").alias("score"))
    )
    taken = scored.where("buys > 0").select("user_id", "item_id").unionByName(own.select("user_id", "item_id"))
    most = taken.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    ranking = popular_items(log, most + top)

    users = scored.groupBy("user_id").agg((top - F.least(F.count_if(F.col("buys") == 0), F.lit(top))).alias("missing"))
    users = users.where("missing > 0")
    # Before the i-th of a user's taken places there are place - i free ones.
    by_place = Window.partitionBy("user_id").orderBy("place")
    places = taken.join(ranking, "item_id").withColumn("free", F.col("place") - F.row_number().over(by_place))
    skipped = places.join(users, "user_id").where("free < missing").groupBy("user_id").agg(F.collect_list("place").alias("skipped"))
    none = F.array().cast("array<bigint>")
    filled = users.join(skipped, "user_id", "left").withColumn("skipped", F.coalesce("skipped", none))
    wanted = F.array_except(F.sequence(F.lit(1).cast("long"), F.col("missing") + F.size("skipped")), "skipped")
    fill = filled.select("user_id", "missing", F.posexplode(wanted).alias("k", "place")).join(ranking, "place")
    fill = fill.select(
        "user_id", (top - F.col("missing") + F.col("k") + 1).alias("rank"), "item_id", (-F.col("place")).cast("double").alias("score")
    )
    return own.unionByName(fill).select("user_id", F.col("rank").cast("int").alias("rank"), "item_id", "score")


def hits(suggested: DataFrame, bought: DataFrame) -> DataFrame:
    """One row, hits long: how many suggestions are among the (user_id, item_id) of ``bought``."""
    return suggested.join(bought, ["user_id", "item_id"], "left_semi").agg(F.count("*").alias("hits"))
