"""Features as of many days at once.

A training matrix of one day needs all history before that day. For several days, or for
examples that each have a day of their own, the log is aggregated once per key and date
(``daily_facts``). Running totals are then carried from date to date, and each example takes
those of the last date before its own. A key has at most one row for each date of the log and
one for each day asked for, so no user or item, however active, is large.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.features import FACT_KEYS, Keep, as_is, event_facts, pair_block, rollup, user_block
from basketflow.operators.matrix import item_block, join_blocks
from basketflow.operators.prepare import as_date
from basketflow.schema import BUY, CODES, MISSING_TIME_SENTINEL

COUNTS = [f"n{k}" for k in CODES]
LATEST = [*[f"t{k}" for k in CODES], "newest"]


def daily_facts(log: DataFrame) -> DataFrame:
    """The coded log aggregated per user, item, category and date; rows without a date are left out."""
    dated = log.where("date is not null")
    return rollup(event_facts(dated, "date"), [*FACT_KEYS, "date"])


def totals_as_of(facts: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
    """The facts of all dates before the one asked for, added up.

    ``asked`` holds ``keys`` and date; repeated rows count once. Keys may be NULL. Returns keys,
    date and the columns of ``facts``, without the rows that have no earlier facts.
    """
    # The facts of one pair are few already; those of a busy user or item are first added up for each date.
    daily = facts if {"user_id", "item_id"} <= set(keys) else rollup(facts, [*keys, "date"])
    daily = daily.select(*keys, "date", *COUNTS, *LATEST, F.lit(False).alias("asked"))
    asked = asked.where("date is not null").select(*keys, "date", F.lit(True).alias("asked")).distinct()
    # On its own date, a question comes before the facts.
    so_far = Window.partitionBy(*keys).orderBy("date", F.desc("asked")).rowsBetween(Window.unboundedPreceding, 0)
    running = daily.unionByName(asked, allowMissingColumns=True).select(
        *keys, "date", "asked",
        *[F.sum(c).over(so_far).alias(c) for c in COUNTS],
        *[F.max(c).over(so_far).alias(c) for c in LATEST],
    )
    return running.where(F.col("asked") & F.col(COUNTS[0]).isNotNull()).drop("asked")


def labels_of_days(facts: DataFrame, days: Iterable) -> DataFrame:
    """Every user and item active on one of ``days`` with that date; label 1 if it was bought then, else 0."""
    active = facts.where(F.col("date").isin([as_date(day) for day in days]))
    bought = (F.sum(f"n{BUY}") > 0).cast("int")
    return active.groupBy("date", "user_id", "item_id").agg(bought.alias("label"))


def features_as_of(
    facts: DataFrame, examples: DataFrame, sentinel: int = MISSING_TIME_SENTINEL, divisor: float = 1000.0, keep: Keep = as_is
) -> DataFrame:
    """The columns of ``feature_matrix`` for each of ``examples``, from what was known before its date.

    ``facts`` are ``daily_facts``; ``examples`` hold date, user_id, item_id and label, and may be of
    any dates, also after the log's end. Every example gives one row; features without history are 0.
    ``keep(df, name)`` may store the blocks and return the stored tables, whose joins can be split
    for a dominant user or item.
    """
    by = ["date"]
    pairs = totals_as_of(facts, examples, ["user_id", "item_id"])
    users = totals_as_of(facts, examples, ["user_id"])
    # An item is asked for under each of its categories, and each category as a whole.
    listed = facts.select("item_id", "item_category").distinct()
    asked = keep(examples.select("date", "item_id").distinct().join(listed, "item_id"), "asked_items")
    items = totals_as_of(facts, asked, ["item_id", "item_category"])
    categories = totals_as_of(facts, asked, ["item_category"])
    return join_blocks(
        examples,
        pair_block(pairs, by),
        keep(user_block(users, sentinel, by), "users"),
        keep(item_block(items, categories, by), "items"),
        divisor,
        by,
    )
