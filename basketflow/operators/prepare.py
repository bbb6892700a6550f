"""Preparation: event-time parsing, behaviour coding, history and day slices, the reduced
item catalog and purchase labels."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.codes import behavior_code, epoch_date, epoch_hour, hour_text_parts
from basketflow.schema import ACTION_CODES, BUY


def parse_event_time(raw: DataFrame) -> DataFrame:
    """Hourly log with date, hour and epoch_s parsed from its 'yyyy-MM-dd HH' text time.

    Every input row is kept; an invalid time gives NULL date, hour and epoch_s. An empty
    geohash becomes NULL.
    """
    date, hour, epoch_s = hour_text_parts(F.col("time"))
    return raw.select(
        "user_id",
        "item_id",
        "behavior_type",
        F.nullif(F.col("user_geohash"), F.lit("")).alias("user_geohash"),
        "item_category",
        date.alias("date"),
        hour.alias("hour"),
        epoch_s.alias("epoch_s"),
    )


def prepare_action_log(
    actions: DataFrame, tz: str = "UTC", mapping: Mapping[str, int] = ACTION_CODES
) -> DataFrame:
    """The coded action log: behaviour names become codes 1-4 (else 0), epoch_s is the
    timestamp unchanged, date and hour are its calendar date and hour in ``tz``."""
    return actions.select(
        "user_id",
        "item_id",
        "item_category",
        behavior_code("behavior_type", mapping).alias("behavior_type"),
        F.col("timestamp").cast("long").alias("epoch_s"),
        epoch_date("timestamp", tz).alias("date"),
        epoch_hour("timestamp", tz).alias("hour"),
    )


def as_date(day: str | dt.date):
    return F.lit(day if isinstance(day, dt.date) else dt.date.fromisoformat(day))


def history_slice(log: DataFrame, day: str | dt.date, lookback_days: int | None = None) -> DataFrame:
    """Events strictly before ``day`` (NULL dates excluded); optionally only the last
    ``lookback_days`` dates."""
    out = log.where(F.col("date") < as_date(day))
    if lookback_days is not None:
        out = out.where(F.col("date") >= F.date_sub(as_date(day), lookback_days))
    return out


def day_slice(log: DataFrame, day: str | dt.date) -> DataFrame:
    """Events of one calendar date."""
    return log.where(F.col("date") == as_date(day))


def dedupe_item_catalog(items: DataFrame) -> DataFrame:
    """One row per catalogued item with its smallest category; the geohash is dropped."""
    return items.groupBy("item_id").agg(F.min("item_category").alias("item_category"))


def purchase_labels(log: DataFrame, day: str | dt.date) -> DataFrame:
    """Every (user, item) pair active on ``day``: label 1 when it has a buy that day, else 0."""
    return (
        day_slice(log, day)
        .groupBy("user_id", "item_id")
        .agg((F.max("behavior_type") == F.lit(BUY)).cast("int").alias("label"))
    )
