"""Estimates from small summaries: visitors of date ranges, and how far rates may vary by chance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.schema import BUY, CLICK

#: 2^14 hashes of visitors for each date: a standard error of 0.8 %, and exact below that number.
SUMMARY_SIZE = 14


def visitor_summaries(log: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """date, visitors binary: a theta sketch of the distinct users of every valid date."""
    return log.where("date is not null").groupBy("date").agg(F.theta_sketch_agg("user_id", size).alias("visitors"))


def visitor_overlap(summaries: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """Visitors of every range of dates, and those that its first and last date share.

    ``summaries`` comes from :func:`visitor_summaries`; the log isn't read again. Each range's summary
    grows out of that of the range that ends one date earlier.

    Returns first_date, last_date, visitors long, common long.
    """
    first = summaries.select(F.col("date").alias("first_date"), F.col("visitors").alias("first"))
    last = summaries.select(F.col("date").alias("last_date"), F.col("visitors").alias("last"))
    growing = Window.partitionBy("first_date").orderBy("last_date")
    return first.join(last, F.col("first_date") <= F.col("last_date")).select(
        "first_date",
        "last_date",
        F.theta_sketch_estimate(F.theta_union_agg("last", size).over(growing)).alias("visitors"),
        F.theta_sketch_estimate(F.theta_intersection("first", "last")).alias("common"),
    )


def conversion_rate_intervals(log: DataFrame, redraws: int = 2000, share: float = 0.95) -> DataFrame:
    """Buys per click of each date, with the interval that holds ``share`` of the rates of redrawn users.

    A redraw takes as many users as the date has, with replacement, each with all their rows of the
    date: rows of one user belong together and vary together. Users with equal numbers of clicks and
    buys are drawn as one group, so what a task draws from grows with the distinct pairs of numbers,
    not with the users. Draws are seeded by the date and give the same interval on every run.

    Returns date, clicks, buys long, buy_click_rate, low, high double (NULL without clicks).
    """
    behavior = F.col("behavior_type")
    users = log.groupBy("date", "user_id").agg(
        F.count_if(behavior == CLICK).alias("clicks"), F.count_if(behavior == BUY).alias("buys")
    )
    kinds = users.groupBy("date", "clicks", "buys").agg(F.count("*").alias("users"))

    def intervals(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["clicks", "buys"])
        day, total = rows["date"].iloc[0], int(rows["users"].sum())
        draw = np.random.default_rng(0 if pd.isna(day) else pd.Timestamp(day).toordinal())
        values = rows[["clicks", "buys"]].to_numpy(np.float64)
        sums = [draw.multinomial(total, rows["users"] / total, size=50) @ values for _ in range(-(-redraws // 50))]
        clicks, buys = np.concatenate(sums).T
        rates = buys[clicks > 0] / clicks[clicks > 0]
        low, high = np.quantile(rates, [(1 - share) / 2, (1 + share) / 2]) if len(rates) else (None, None)
        clicks, buys = (int((rows[name] * rows["users"]).sum()) for name in ("clicks", "buys"))
        return pd.DataFrame([[day, clicks, buys, buys / clicks if clicks else None, low, high]])

    columns = "date date, clicks long, buys long, buy_click_rate double, low double, high double"
    return kinds.groupBy("date").applyInPandas(intervals, columns)
