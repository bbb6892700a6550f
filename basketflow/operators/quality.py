"""Data-quality checks on the raw action log and its coverage by the item catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.codes import epoch_date, ratio
from basketflow.operators.spread import tasks_for
from basketflow.schema import ACTION_CODES

QUALITY_CHECKS = ("null_timestamp", "time_outside_span", "unknown_behavior", "null_category", "repeated_row")


def action_log_quality_report(
    actions: DataFrame, span_start: str | dt.date = "2017-11-25", span_end: str | dt.date = "2017-12-03"
) -> DataFrame:
    """Defective rows per check (a row may fail several), with their share of all rows.

    Rows are first grouped on all five columns (NULL equal to NULL), which both counts the
    copies beyond the first and shrinks the input of the other checks to one row per
    distinct row; every check is then a weighted conditional count in one aggregate.
    """
    cols = ["user_id", "item_id", "item_category", "behavior_type", "timestamp"]
    dealt = actions.select(*cols).repartition(tasks_for(actions), *cols)
    distinct_rows = dealt.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    start = F.lit(dt.date.fromisoformat(str(span_start)))
    end = F.lit(dt.date.fromisoformat(str(span_end)))
    day = epoch_date("timestamp")
    weight = F.col("copies")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, weight)), F.lit(0)).cast("long")

    known = F.col("behavior_type").isin(*ACTION_CODES.keys())
    totals = distinct_rows.agg(
        F.coalesce(F.sum(weight), F.lit(0)).cast("long").alias("total"),
        weighted(F.col("timestamp").isNull()).alias("null_timestamp"),
        weighted(F.col("timestamp").isNotNull() & ((day < start) | (day > end))).alias("time_outside_span"),
        weighted(F.col("behavior_type").isNull() | ~known).alias("unknown_behavior"),
        weighted(F.col("item_category").isNull()).alias("null_category"),
        F.coalesce(F.sum(weight - 1), F.lit(0)).cast("long").alias("repeated_row"),
    )
    stack = "stack(5, " + ", ".join(f"'{c}', {c}" for c in QUALITY_CHECKS) + ") AS (check, rows)"
    return totals.selectExpr("total", stack).select("check", "rows", ratio("rows", "total").alias("share"))


def catalog_coverage(actions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events and distinct items of the log whose item has no catalog row, with totals.

    Events are counted per item before the join, so the join sees one row per item and a
    hugely popular item costs no more than any other.
    """
    per_item = actions.groupBy("item_id").agg(F.count(F.lit(1)).alias("events"))
    listed = catalog.select("item_id").distinct().withColumn("listed", F.lit(True))
    joined = per_item.join(listed, "item_id", "left")
    missing = F.col("listed").isNull()
    out = joined.agg(
        F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("events"),
        F.coalesce(F.sum(F.when(missing, F.col("events"))), F.lit(0)).cast("long").alias("uncatalogued_events"),
        F.count(F.lit(1)).alias("items"),
        F.count_if(missing).alias("uncatalogued_items"),
    )
    return out.withColumn("event_share", ratio("uncatalogued_events", "events"))
