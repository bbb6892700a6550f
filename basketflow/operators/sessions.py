"""Visits: runs of a user's actions without a long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.spread import tasks_for
from basketflow.schema import BUY, CART, CLICK, FAVOURITE


#: What a table of visits counts, with the behaviour code of each.
COUNTS = {"clicks": CLICK, "favourites": FAVOURITE, "carts": CART, "buys": BUY}

VISIT_COLUMNS = ["user_id", "session_start", "session_end", "events", "items", *COUNTS]

#: A visit and a share of its items. A user who never pauses has one long visit with a large part of
#: all rows, so the items of a visit are dealt to tasks in shares.
SHARE_KEYS = ["user_id", "session_start", "share"]
SHARES = 64


#: NULL is a user too, but a join finds it only by two columns without NULL: see :func:`with_user_key`.
USER = ["_user", "_unknown"]
_SLOT = [*USER, "_slot"]


def with_user_key(rows: DataFrame) -> DataFrame:
    """``rows`` with the columns USER."""
    return rows.withColumns({"_user": F.coalesce("user_id", F.lit(0)), "_unknown": F.col("user_id").isNull()})


def _with_session_start(log: DataFrame, gap_s: int, tasks: int) -> DataFrame:
    """The timed rows of the coded action log with ``session_start``, the time their visit began.

    A visit starts at a user's first row and at every row more than ``gap_s`` seconds after the
    row before it. Rows are ordered within each hour of each user, so that a very active user is
    spread over many tasks. A table of one row per user and hour carries the visit that is still
    open from one hour to the next.
    """
    rows = with_user_key(log.where("epoch_s is not null")).withColumn("_slot", F.floor(F.col("epoch_s") / 3600))
    rows = rows.repartition(tasks, *_SLOT)
    in_slot = Window.partitionBy(*_SLOT).orderBy("epoch_s")
    time = F.col("epoch_s")
    # The start of the latest visit that begins after a pause inside the hour.
    rows = rows.withColumn("_start", F.when(time - F.lag(time).over(in_slot) > gap_s, time))
    rows = rows.withColumn("_start", F.max("_start").over(in_slot))

    slots = rows.groupBy(*_SLOT).agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"), F.max("_start").alias("_latest")
    )
    slots = slots.repartition(tasks, *USER)
    by_slot = Window.partitionBy(*USER).orderBy("_slot")
    before = F.lag("_last").over(by_slot)
    slots = slots.withColumn("_opened", F.when(before.isNull() | (F.col("_first") - before > gap_s), F.col("_first")))
    slots = slots.withColumn("_latest", F.coalesce("_latest", "_opened"))
    earlier = by_slot.rowsBetween(Window.unboundedPreceding, -1)
    open_visit = slots.select(*_SLOT, F.coalesce("_opened", F.max("_latest").over(earlier)).alias("_carried"))
    return rows.join(open_visit, _SLOT).withColumn("session_start", F.coalesce("_start", "_carried"))


def visit_items(log: DataFrame, gap_s: int = 1800) -> DataFrame:
    """One row per visit and item of the coded action log, dealt to tasks by ``SHARE_KEYS``."""
    tasks, keys = tasks_for(log), [*SHARE_KEYS, "item_id"]
    rows = _with_session_start(log, gap_s, tasks).withColumn("share", F.pmod(F.hash("item_id"), F.lit(SHARES)))
    # First within each hour, where the rows are, so that few rows of a busy user's favourite item move.
    hourly = rows.groupBy(*_SLOT, *keys).agg(
        F.max("epoch_s").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.col("behavior_type") == code).alias(name) for name, code in COUNTS.items()],
    )
    return hourly.repartition(tasks, *SHARE_KEYS).groupBy(*keys).agg(*totals())


def totals() -> list[Column]:
    """The end, events and counts of rows that are put together."""
    return [F.max("session_end").alias("session_end"), *[F.sum(name).alias(name) for name in ("events", *COUNTS)]]


def visits_of(items: DataFrame, tasks: int) -> DataFrame:
    """One row per visit from its ``items``, which are dealt to tasks by ``SHARE_KEYS``."""
    shares = items.groupBy(*SHARE_KEYS).agg(*totals(), F.count("item_id").alias("items"))
    visits = shares.repartition(tasks, "user_id", "session_start").groupBy("user_id", "session_start")
    return visits.agg(*totals(), F.sum("items").alias("items")).select(*VISIT_COLUMNS)


def user_sessions(log: DataFrame, gap_s: int = 1800) -> DataFrame:
    """One row per visit of the coded action log. A pause of more than ``gap_s`` seconds ends a visit."""
    return visits_of(visit_items(log, gap_s), tasks_for(log))
