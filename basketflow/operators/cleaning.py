"""Cleaning of the epoch-second action log: each valid row once, everything else with its reason."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.operators.spread import tasks_for
from basketflow.schema import ACTION_CODES

ACTION_COLUMNS = ["user_id", "item_id", "item_category", "behavior_type", "timestamp"]

#: Copies of one row that are listed at a time, so that no array grows with the data.
COPIES_AT_ONCE = 10_000


def _midnight(day: str | dt.date) -> int:
    """Epoch seconds at which a UTC date begins."""
    return (dt.date.fromisoformat(str(day)) - dt.date(1970, 1, 1)).days * 86400


def rejection_reason(first_day: str | dt.date, last_day: str | dt.date) -> Column:
    """Why a row is invalid by itself; NULL for a valid row."""
    time, behavior = F.col("timestamp"), F.col("behavior_type")
    inside = (time >= _midnight(first_day)) & (time < _midnight(last_day) + 86400)
    return (
        F.when(time.isNull(), "null_timestamp")
        .when(~inside, "time_outside_span")
        .when(behavior.isNull() | ~behavior.isin(*ACTION_CODES), "unknown_behavior")
        .when(F.col("item_category").isNull(), "null_category")
    )


def count_valid_rows(actions: DataFrame, first_day: str | dt.date, last_day: str | dt.date) -> DataFrame:
    """Each distinct valid row with the number of its ``copies``."""
    valid = actions.where(rejection_reason(first_day, last_day).isNull()).select(*ACTION_COLUMNS)
    # Few rows are copies: grouping them before they are dealt out would only hold them twice.
    valid = valid.repartition(tasks_for(actions), *ACTION_COLUMNS)
    return valid.groupBy(*ACTION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def rejected_rows(
    actions: DataFrame, counted: DataFrame, first_day: str | dt.date, last_day: str | dt.date
) -> DataFrame:
    """Every row that ``counted`` (from ``count_valid_rows``) doesn't hold, with its ``reason``."""
    invalid = actions.select(*ACTION_COLUMNS, rejection_reason(first_day, last_day).alias("reason"))
    further = F.col("copies") - 1
    repeats = (
        counted.where(further > 0)
        .withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), further, F.lit(COPIES_AT_ONCE).cast("long"))))
        .withColumn("_copy", F.explode(F.sequence("_from", F.least(further, F.col("_from") + COPIES_AT_ONCE - 1))))
        .select(*ACTION_COLUMNS, F.lit("repeated_row").alias("reason"))
    )
    return invalid.where("reason is not null").unionByName(repeats)
