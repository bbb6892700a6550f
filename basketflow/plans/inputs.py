"""The prepared forms of the input tables that several jobs share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators.prepare import parse_event_time, prepare_action_log
from basketflow.sources.tables import load_table

# Local midnight lies within these bounds of UTC midnight in every time zone.
_MAX_AHEAD_S = 14 * 3600
_MAX_BEHIND_S = 12 * 3600


def _epoch(day: str | dt.date) -> int:
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return (d - dt.date(1970, 1, 1)).days * 86400


def hourly_log(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """The hourly behaviour log with parsed date, hour and epoch_s.

    With a ``day``, only rows whose text can hold that date are read: those that start with it,
    and those that start with white space, which sorts before every digit. Parquet can skip row
    groups by both conditions.
    """
    raw = load_table(spark, data_dir, "behavior_log")
    if day is not None:
        raw = raw.where(F.col("time").startswith(day) | (F.col("time") < "0"))
    return parse_event_time(raw)


def coded_actions(
    spark: SparkSession,
    data_dir: str,
    tz: str = "UTC",
    since: str | dt.date | None = None,
    until: str | dt.date | None = None,
) -> DataFrame:
    """The epoch-second action log, coded (behaviour codes, date and hour).

    ``since`` / ``until`` keep rows whose local date is on or after / before those days. The
    bounds are applied twice: first, widened by the largest time-zone offsets, on the raw
    ``timestamp`` column, where Parquet can skip row groups by their min/max statistics;
    then exactly, on the coded date.
    """
    raw = load_table(spark, data_dir, "user_actions")
    if since is not None:
        raw = raw.where(F.col("timestamp") >= F.lit(_epoch(since) - _MAX_AHEAD_S))
    if until is not None:
        raw = raw.where(F.col("timestamp") < F.lit(_epoch(until) + _MAX_BEHIND_S))
    coded = prepare_action_log(raw, tz=tz)
    if since is not None:
        coded = coded.where(F.col("date") >= F.lit(dt.date.fromisoformat(str(since))))
    if until is not None:
        coded = coded.where(F.col("date") < F.lit(dt.date.fromisoformat(str(until))))
    return coded


def next_day(day: str | dt.date) -> dt.date:
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return d + dt.timedelta(days=1)
