"""Traffic and purchase reports over a parsed event log (columns date, hour, user_id,
item_id, item_category, behavior_type).

PV counts every event whatever its behaviour; UV is an exact count of distinct users.
Groups keep NULL keys (an event with an unreadable time lands in the NULL date or hour).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.codes import ratio
from basketflow.operators.prepare import day_slice
from basketflow.schema import BUY, CART, CLICK, FAVOURITE

#: What the log holds for an unknown event time.
PLACEHOLDER_DATE = "1970-01-01"


def activity(log: DataFrame) -> DataFrame:
    """The log counted per date, hour, user and behaviour: all that most reports need, in far fewer rows.

    Reports over it take its count column as ``events``.
    """
    return log.groupBy("date", "hour", "user_id", "behavior_type").agg(F.count(F.lit(1)).alias("events"))


def _views(events: str | None):
    """The number of events: of rows, or the sum of a column that counts them."""
    return F.sum(events).cast("long") if events else F.count(F.lit(1))


def daily_pv(log: DataFrame, events: str | None = None) -> DataFrame:
    return log.groupBy("date").agg(_views(events).alias("pv")).orderBy("date")


def daily_uv(log: DataFrame) -> DataFrame:
    return log.groupBy("date").agg(F.count_distinct("user_id").alias("uv")).orderBy("date")


def hourly_pv(log: DataFrame, events: str | None = None) -> DataFrame:
    return log.groupBy("hour").agg(_views(events).alias("pv")).orderBy("hour")


def hourly_uv(log: DataFrame) -> DataFrame:
    return log.groupBy("hour").agg(F.count_distinct("user_id").alias("uv")).orderBy("hour")


def distinct_on_day(log: DataFrame, day: str | dt.date) -> DataFrame:
    """Distinct items and users on one day (0 and 0 when the day has no rows)."""
    return day_slice(log, day).agg(
        F.count_distinct("item_id").alias("items"), F.count_distinct("user_id").alias("users")
    )


def behavior_hourly_pv(log: DataFrame, events: str | None = None) -> DataFrame:
    return (
        log.groupBy("behavior_type", "hour")
        .agg(_views(events).alias("pv"))
        .orderBy("behavior_type", "hour")
    )


def behavior_totals(behavior_hourly: DataFrame) -> DataFrame:
    """Rolls the behaviour-by-hour report up to one row per behaviour."""
    return (
        behavior_hourly.groupBy("behavior_type")
        .agg(F.sum("pv").cast("long").alias("count"))
        .orderBy("behavior_type")
    )


def behavior_totals_on_day(log: DataFrame, day: str | dt.date, events: str | None = None) -> DataFrame:
    """Events per behaviour on one day (``clicks`` counts every behaviour)."""
    return (
        day_slice(log, day)
        .groupBy("behavior_type")
        .agg(_views(events).alias("clicks"))
        .orderBy("behavior_type")
    )


def user_daily_behavior(log: DataFrame, events: str | None = None) -> DataFrame:
    return (
        log.groupBy("date", "user_id", "behavior_type")
        .agg(_views(events).alias("count"))
        .orderBy("user_id", "date", "behavior_type")
    )


def user_daily_buys(user_daily: DataFrame) -> DataFrame:
    """Purchases per user-day from the user-day behaviour report; non-buyers are absent."""
    return (
        user_daily.where(F.col("behavior_type") == BUY)
        .groupBy("date", "user_id")
        .agg(F.sum("count").cast("long").alias("buys"))
        .orderBy("user_id", "date")
    )


def daily_buys(user_buys: DataFrame) -> DataFrame:
    return user_buys.groupBy("date").agg(F.sum("buys").cast("long").alias("buys")).orderBy("date")


def user_buy_ranking(user_buys: DataFrame) -> DataFrame:
    """Users by total purchases, most first, ties by user id; no limit."""
    return (
        user_buys.groupBy("user_id")
        .agg(F.sum("buys").cast("long").alias("buys"))
        .orderBy(F.desc("buys"), "user_id")
    )


def repurchase(user_buys: DataFrame, min_count: int = 2, mode: str = "same_day") -> DataFrame:
    """Repeat purchasers from the user-day purchase report (valid dates only).

    ``same_day``: user-days with at least ``min_count`` purchases (user_id, date, count).
    ``multi_day``: users who bought on at least ``min_count`` dates (user_id, count).
    """
    dated = user_buys.where(F.col("date").isNotNull())
    if mode == "same_day":
        return (
            dated.where(F.col("buys") >= min_count)
            .select("user_id", "date", F.col("buys").cast("long").alias("count"))
            .orderBy("user_id", "date")
        )
    if mode == "multi_day":
        return (
            dated.groupBy("user_id")
            .agg(F.count_distinct("date").alias("count"))
            .where(F.col("count") >= min_count)
            .orderBy("user_id")
        )
    raise ValueError(f"unknown repurchase mode {mode!r}")


def _behaviour_counts() -> list:
    return [
        F.count_if(F.col("behavior_type") == CLICK).alias("clicks"),
        F.count_if(F.col("behavior_type") == FAVOURITE).alias("favourites"),
        F.count_if(F.col("behavior_type") == CART).alias("carts"),
        F.count_if(F.col("behavior_type") == BUY).alias("buys"),
    ]


def _rates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "buy_click_rate": ratio("buys", "clicks"),
            "buy_favourite_rate": ratio("buys", "favourites"),
            "buy_cart_rate": ratio("buys", "carts"),
        }
    )


def conversion_rates(log: DataFrame) -> DataFrame:
    """Overall buys relative to clicks, favourites and carts (one row)."""
    return _rates(log.agg(*_behaviour_counts()))


def daily_conversion_rates(log: DataFrame) -> DataFrame:
    return _rates(log.groupBy("date").agg(*_behaviour_counts())).orderBy("date")


def hourly_conversion(log: DataFrame) -> DataFrame:
    return (
        log.groupBy("hour")
        .agg(
            F.count_if(F.col("behavior_type") == CLICK).alias("clicks"),
            F.count_if(F.col("behavior_type") == BUY).alias("buys"),
        )
        .withColumn("buy_click_rate", ratio("buys", "clicks"))
        .orderBy("hour")
    )


def top_items_by_buys_daily(log: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most bought items per valid date, ties by smaller item id.

    The rank filter lets Spark cut each date to ``top`` rows per task before the shuffle
    (a partial window group limit), so a day with many bought items stays cheap.
    """
    buys = (
        log.where((F.col("behavior_type") == BUY) & F.col("date").isNotNull())
        .groupBy("date", "item_id")
        .agg(F.count(F.lit(1)).alias("buys"))
    )
    w = Window.partitionBy("date").orderBy(F.desc("buys"), F.asc("item_id"))
    return (
        buys.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("date", F.col("rank").cast("int"), "item_id", "buys")
        .orderBy("date", "rank")
    )


def top_categories_by_buys(log: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` categories by purchases (ties by smaller category), with distinct buyers."""
    per_category = (
        log.where(F.col("behavior_type") == BUY)
        .groupBy("item_category")
        .agg(F.count(F.lit(1)).alias("buys"), F.count_distinct("user_id").alias("buyers"))
    )
    w = Window.orderBy(F.desc("buys"), F.asc_nulls_last("item_category"))
    kept = per_category.orderBy(F.desc("buys"), F.asc_nulls_last("item_category")).limit(top)
    return kept.select(
        F.row_number().over(w).cast("int").alias("rank"), "item_category", "buys", "buyers"
    ).orderBy("rank")


def new_vs_returning_daily_uv(log: DataFrame) -> DataFrame:
    """Daily distinct users split by whether the date is the user's first valid date."""
    user_days = log.where(F.col("date").isNotNull()).select("date", "user_id").distinct()
    first = F.min("date").over(Window.partitionBy("user_id"))
    return (
        user_days.withColumn("is_new", (F.col("date") == first).cast("int"))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("uv"), F.sum("is_new").cast("long").alias("new_users"))
        .withColumn("returning_users", F.col("uv") - F.col("new_users"))
        .orderBy("date")
    )


def daily_funnel(log: DataFrame) -> DataFrame:
    """Per valid date: distinct users who clicked, carted and bought, and the step rates
    carters / clickers and buyers / carters.

    Users are first reduced to one row per (date, user) with flags per step (a map-side
    aggregate), so the distinct counts need no second pass over the log.
    """
    b = F.col("behavior_type")
    per_user = log.where(F.col("date").isNotNull()).groupBy("date", "user_id").agg(
        F.max((b == CLICK).cast("int")).alias("clicked"),
        F.max((b == CART).cast("int")).alias("carted"),
        F.max((b == BUY).cast("int")).alias("bought"),
    )
    counts = per_user.groupBy("date").agg(
        F.sum("clicked").cast("long").alias("clickers"),
        F.sum("carted").cast("long").alias("carters"),
        F.sum("bought").cast("long").alias("buyers"),
    )
    return counts.withColumns(
        {"cart_rate": ratio("carters", "clickers"), "buy_rate": ratio("buyers", "carters")}
    ).orderBy("date")


def item_repurchase_interval(log: DataFrame) -> DataFrame:
    """Per item bought again by the same user on a later date: how many such repeats there
    are, by how many users, and the mean and median days between a user's consecutive
    purchase dates of the item.

    Purchase dates are first reduced to distinct (user, item, date); the gaps come from a
    window over each (user, item), whose rows are that pair's purchase dates only.
    """
    dates = (
        log.where((F.col("behavior_type") == BUY) & (F.col("date") != PLACEHOLDER_DATE))
        .select("user_id", "item_id", "date")
        .distinct()
    )
    w = Window.partitionBy("user_id", "item_id").orderBy("date")
    gaps = dates.withColumn("gap", F.datediff("date", F.lag("date").over(w))).where(F.col("gap").isNotNull())
    return (
        gaps.groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("repeats"),
            F.count_distinct("user_id").alias("users"),
            F.avg("gap").alias("mean_days"),
            F.percentile_approx("gap", 0.5, 10000).cast("int").alias("median_days"),
        )
        .orderBy(F.desc("repeats"), "item_id")
    )


def user_retention_daily(log: DataFrame, offsets: tuple[int, ...] = (1, 3, 7)) -> DataFrame:
    """Per first-visit date (valid dates only, without the placeholder 1970-01-01): the users first seen that day, and for each
    offset k how many of them are active again exactly k days later, with that share. Both are
    NULL where that day lies after the log's last date.

    Users are reduced to distinct (date, user) rows first; a user's first date is a window
    over that user's own days, so no group is larger than the number of dates.
    """
    user_days = log.where(F.col("date") != PLACEHOLDER_DATE).select("date", "user_id").distinct()
    first = F.min("date").over(Window.partitionBy("user_id"))
    days = user_days.withColumn("first_date", first).withColumn("offset", F.datediff("date", "first_date"))
    counts = days.groupBy("first_date").agg(
        F.count_if(F.col("offset") == 0).alias("users"),
        *[F.count_if(F.col("offset") == k).alias(f"day{k}_users") for k in offsets],
    )
    last = log.agg(F.max("date").alias("last_date"))
    # One row of dates; it goes to every task.
    known = counts.join(F.broadcast(last), F.col("first_date") <= F.col("last_date"))
    known = known.withColumns(
        {f"day{k}_users": F.when(F.date_add("first_date", k) <= F.col("last_date"), F.col(f"day{k}_users")) for k in offsets}
    )
    return known.drop("last_date").withColumns(
        {f"day{k}_share": ratio(f"day{k}_users", "users") for k in offsets}
    ).orderBy("first_date")
