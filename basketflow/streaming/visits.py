"""A table of user visits that follows the arriving action rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketflow.operators.prepare import prepare_action_log
from basketflow.operators.sessions import (
    COUNTS,
    SHARE_KEYS,
    SHARES,
    USER,
    VISIT_COLUMNS,
    totals,
    visit_items,
    visits_of,
    with_user_key,
)
from basketflow.operators.spread import tasks_for
from basketflow.schema import ACTION_LOG_SCHEMA
from basketflow.sources.tables import table_path
from basketflow.streaming.jobs import run_to_end, start_stream
from basketflow.streaming.sources import KeyedDeltaTable, file_stream
from basketflow.workspace import run_folder

KEYS = [*SHARE_KEYS, "item_id"]
COLUMNS = [*KEYS, "session_end", "events", *COUNTS]


class VisitTable:
    """Visits, stored with one row for each item seen in them, so that joined visits count an item once.

    Visits never part again: a new row starts one, falls into one, or joins the two around it. Rows of
    visits that were joined into an earlier one are kept with 0 events, which marks them as gone.
    """

    def __init__(self, spark: SparkSession, root: str, gap_s: int = 1800):
        self.spark = spark
        self.gap_s = gap_s
        self._table = KeyedDeltaTable(spark, root, KEYS, dealt_by=SHARE_KEYS)

    def update(self, coded: DataFrame, batch_id: int) -> None:
        """Adds a batch of coded action rows. A repeated batch replaces what it stored before."""
        arrived = visit_items(coded, self.gap_s)
        if batch_id == 0 or not self._table.exists():
            self._table.upsert(arrived, batch_id)
            return
        stored = self._items(batch_id)
        tasks = tasks_for(coded) + self._table.tasks(batch_id)
        self._table.fold(COLUMNS, batch_id)
        arrived = arrived.persist()
        try:
            rows = stored.withColumn("is_new", F.lit(False)).unionByName(arrived.withColumn("is_new", F.lit(True)))
            by = [*USER, "session_start", "share"]
            moved = with_user_key(rows).repartition(tasks, *by).join(self._joined(rows, tasks).repartition(tasks, *by), by)
            merged = moved.withColumn("session_start", F.col("joined_start")).repartition(tasks, *SHARE_KEYS)
            gone = moved.where("not is_new and joined_start <> session_start").select(
                *KEYS, "session_end", *[F.lit(0).cast("long").alias(name) for name in ("events", *COUNTS)]
            )
            self._table.upsert(merged.groupBy(*KEYS).agg(*totals()).unionByName(gone), batch_id)
        finally:
            arrived.unpersist()

    def _joined(self, rows: DataFrame, tasks: int) -> DataFrame:
        """USER, session_start, share and joined_start of all visits that new rows belong to or touch."""
        # A visit has a row for each of its shares at most, and then one, whose bit k stands for share k.
        shares = rows.groupBy(*SHARE_KEYS, "is_new").agg(F.max("session_end").alias("end"))
        visits = with_user_key(shares).repartition(tasks, *USER).groupBy(*USER, "session_start").agg(
            F.max("end").alias("end"), F.max("is_new").alias("is_new"), F.bit_or(F.expr("shiftleft(1L, share)")).alias("shares")
        )
        by_start = Window.partitionBy(*USER).orderBy("session_start")
        before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
        opens = before.isNull() | (F.col("session_start") - before > self.gap_s)
        visits = visits.withColumn("opened", F.when(opens, F.col("session_start")))
        visits = visits.withColumn("joined_start", F.max("opened").over(by_start))
        touched = F.max("is_new").over(Window.partitionBy(*USER, "joined_start"))
        share = F.explode(F.expr(f"filter(sequence(0, {SHARES - 1}), k -> getbit(shares, k) = 1)"))
        return visits.withColumn("touched", touched).where("touched").select(
            *USER, "session_start", share.alias("share"), "joined_start"
        )

    def _items(self, before: int | None = None) -> DataFrame:
        return self._table.read(COLUMNS, before).where("events > 0")

    def read(self) -> DataFrame:
        """One row per visit, as ``operators.sessions.user_sessions`` gives for all rows at once."""
        if not self._table.exists():
            return self.spark.createDataFrame([], ", ".join(f"{name} long" for name in VISIT_COLUMNS))
        return visits_of(self._items(), self._table.tasks())


def user_sessions_stream(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Keeps the visits under ``root`` up to date with the action rows that arrive in ``source``.

    Rows count however late they come, since the visits are a stored table and not streaming state.
    """
    table = VisitTable(spark, f"{root}/visits")
    rows = file_stream(spark, source, ACTION_LOG_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    writer = prepare_action_log(rows).where("epoch_s is not null").writeStream.foreachBatch(table.update)
    return start_stream(writer, f"{root}/checkpoint", available_now)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits of the action log, read as a stream."""
    root = run_folder(spark, "stream_user_sessions")
    run_to_end(user_sessions_stream(spark, table_path(data_dir, "user_actions"), root))
    return VisitTable(spark, f"{root}/visits").read()
