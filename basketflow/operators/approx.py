"""Approximate and distributional aggregates for dashboards at scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles use Spark's
Greenwald-Khanna summaries (``percentile_approx``); both merge partial sketches per task,
so no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.schema import CODES


def approx_uv(log: DataFrame, key: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per ``key`` (relative standard deviation ``rsd``)."""
    return log.groupBy(key).agg(F.approx_count_distinct("user_id", rsd).alias("uv")).orderBy(key)


def approx_daily_uv(coded: DataFrame, rsd: float = 0.01) -> DataFrame:
    return approx_uv(coded.where(F.col("epoch_s").isNotNull()), "date", rsd)


def approx_hourly_uv(hourly: DataFrame, rsd: float = 0.01) -> DataFrame:
    return approx_uv(hourly, "hour", rsd)


def top_items(actions: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` items with the most events (ties by smaller id), with their event counts.

    Counting is a map-side partial aggregate per item and the top ``n`` are taken per task
    before the final merge (TakeOrderedAndProject), so the cost is one small shuffle of
    per-item counts however skewed the item popularity is.
    """
    counts = actions.groupBy("item_id").agg(F.count(F.lit(1)).alias("events"))
    return counts.orderBy(F.desc("events"), F.asc("item_id")).limit(n)


def user_activity_quantiles(coded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per behaviour code 1-4: users with such events and the median, 90th and 99th
    percentile (approximate) and maximum (exact) of their per-user event counts."""
    per_user = (
        coded.where(F.col("behavior_type").isin(*CODES))
        .groupBy("behavior_type", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (
        per_user.groupBy("behavior_type")
        .agg(F.count(F.lit(1)).alias("users"), q.alias("_q"), F.max("n").alias("max"))
        .select(
            "behavior_type", "users",
            F.get("_q", 0).cast("long").alias("p50"), F.get("_q", 1).cast("long").alias("p90"),
            F.get("_q", 2).cast("long").alias("p99"), F.col("max").cast("long"),
        )
        .orderBy("behavior_type")
    )
