"""The order in which users act on items, and how long they take."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.prepare import as_date
from basketflow.schema import BUY, CART, CLICK


def purchase_funnel(log: DataFrame) -> DataFrame:
    """Per item: the users who clicked it, then added it to the cart, then bought it, in that order.

    ``log`` is the coded action log; rows without a time are left out, and equal times are in order.
    The first click of each user and item is an aggregate; the first cart row after it and the first
    purchase after that are found by joining only those rows to it. All three share the partitioning
    by user and item, so no user's whole history has to be sorted.

    Returns item_id, click_users, cart_users, buy_users long, median_seconds double from the first
    click to the purchase (NULL without one).
    """
    pair = ["user_id", "item_id"]
    rows = log.where("epoch_s is not null")

    def first(code: int, after: DataFrame | None, name: str) -> DataFrame:
        found = rows.where(F.col("behavior_type") == code).select(*pair, "epoch_s")
        if after is not None:
            found = found.join(after.withColumnRenamed(after.columns[-1], "before"), pair).where("epoch_s >= before")
        return found.groupBy(*pair).agg(F.min("epoch_s").alias(name))

    clicked = first(CLICK, None, "clicked")
    carted = first(CART, clicked, "carted")
    bought = first(BUY, carted, "bought")
    return (
        clicked.join(carted, pair, "left")
        .join(bought, pair, "left")
        .groupBy("item_id")
        .agg(
            F.count("clicked").alias("click_users"),
            F.count("carted").alias("cart_users"),
            F.count("bought").alias("buy_users"),
            F.percentile(F.col("bought") - F.col("clicked"), F.lit(0.5)).alias("median_seconds"),
        )
    )


def repurchase_survival(log: DataFrame, first_day: str | dt.date, last_day: str | dt.date) -> DataFrame:
    """How long buyers wait before they buy from a category again, by the Kaplan-Meier estimate.

    A user's first purchase in a category between ``first_day`` and ``last_day`` opens a case, and the
    next purchase on a later date ends it. Cases without one count as waiting until ``last_day``; leaving
    them out would make waits look short.

    Returns item_category, days int, at_risk long (cases that waited at least so long), repurchased long
    (those that ended then), still_waiting double (the estimated share that waits longer).
    """
    days = (
        log.where((F.col("behavior_type") == BUY) & F.col("date").between(as_date(first_day), as_date(last_day)))
        .groupBy("user_id", "item_category")
        .agg(F.array_sort(F.collect_set("date")).alias("days"))  # no more than the span has
    )
    again = F.get("days", F.lit(1))
    waits = (
        days.select("item_category", F.datediff(F.coalesce(again, as_date(last_day)), F.get("days", F.lit(0))).alias("days"), again.alias("again"))
        .groupBy("item_category", "days")
        .agg(F.count("*").alias("cases"), F.count("again").alias("repurchased"))
    )
    category = Window.partitionBy("item_category").orderBy("days")
    later = category.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    kept = F.product(1 - F.col("repurchased") / F.col("at_risk")).over(category)
    return (
        waits.withColumn("at_risk", F.sum("cases").over(later))
        .withColumn("still_waiting", kept)
        .where("repurchased > 0")
        .select("item_category", "days", "at_risk", "repurchased", "still_waiting")
    )
