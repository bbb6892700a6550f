"""Streaming jobs over the action log and the raw hourly-log lines.

Each job function starts its stream with an available-now trigger (process what has
arrived, then stop), waits for it and returns the stored result. Called again with the
same folders, a stream resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketflow.operators.prepare import prepare_action_log
from basketflow.plans.ingest import TYPED_LOG_COLUMNS, landing_rows
from basketflow.schema import ACTION_LOG_SCHEMA, BUY, CART, CLICK, CODED_ACTIONS_SCHEMA, FAVOURITE
from basketflow.sources.tables import table_path
from basketflow.sources.writers import read_columnar
from basketflow.streaming.sources import IncrementLog, KeyedDeltaTable, file_stream
from basketflow.workspace import run_folder

CODED_COLUMNS = ["user_id", "item_id", "item_category", "behavior_type", "epoch_s", "date", "hour"]


def start_stream(writer, checkpoint: str, available_now: bool = True, path: str | None = None) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start(path) if path else w.start()


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# --- ingest --------------------------------------------------------------------------------


def ingest_actions_stream(spark: SparkSession, source: str, dest: str, checkpoint: str, tz: str = "UTC",
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Appends arriving action rows, coded, to the log at ``dest`` partitioned by date.
    The file sink's commit log makes each batch land exactly once across restarts."""
    coded = prepare_action_log(file_stream(spark, source, ACTION_LOG_SCHEMA, max_files_per_trigger=max_files_per_trigger), tz)
    writer = coded.writeStream.format("parquet").partitionBy("date").outputMode("append")
    return start_stream(writer, checkpoint, available_now, dest)


def ingest_lines_stream(spark: SparkSession, source: str, dest: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Parses arriving raw log lines into the typed log at ``dest``; bad lines go to the
    quarantine partition with their text, exactly once across restarts."""
    lines = file_stream(spark, source, "line string", max_files_per_trigger=max_files_per_trigger)
    writer = landing_rows(lines).writeStream.format("parquet").partitionBy("quality").outputMode("append")
    return start_stream(writer, checkpoint, available_now, dest)


def stream_ingest_action_log(spark, data_dir):
    root = run_folder(spark, "stream_actions")
    run_to_end(ingest_actions_stream(spark, table_path(data_dir, "user_actions"), f"{root}/log", f"{root}/checkpoint"))
    return read_columnar(spark, f"{root}/log", schema=CODED_ACTIONS_SCHEMA).select(*CODED_COLUMNS)


def stream_ingest_log_lines(spark, data_dir):
    root = run_folder(spark, "stream_lines")
    run_to_end(ingest_lines_stream(spark, table_path(data_dir, "log_lines"), f"{root}/log", f"{root}/checkpoint"))
    return read_columnar(spark, f"{root}/log").where(F.col("quality") == "good").select(*TYPED_LOG_COLUMNS)


# --- aggregates -------------------------------------------------------------------------------


def _coded_stream(spark, source, max_files_per_trigger=None) -> DataFrame:
    rows = file_stream(spark, source, ACTION_LOG_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    return prepare_action_log(rows)


def daily_pv_uv_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Page views and visitors per date, over timestamped rows.

    The stream keeps no state: each micro-batch stores its page views per date as an increment,
    and its distinct (date, user) rows. A read sums the first and counts the distinct users of
    the second, so rows that arrive arbitrarily late still count.
    """
    coded = _coded_stream(spark, source, max_files_per_trigger).where(F.col("epoch_s").isNotNull())
    views, visits = _views(spark, root), _visitors(spark, root)

    def batch(df, batch_id):
        views.write(df.groupBy("date").agg(F.count(F.lit(1)).alias("pv")), batch_id)
        visits.write(df.select("date", "user_id").distinct(), batch_id)

    return start_stream(coded.writeStream.foreachBatch(batch), f"{root}/checkpoint", available_now)


def _views(spark: SparkSession, root: str) -> IncrementLog:
    return IncrementLog(spark, f"{root}/pv", ["date"], ["pv"], "date date, pv bigint")


def _visitors(spark: SparkSession, root: str) -> IncrementLog:
    return IncrementLog(spark, f"{root}/visits", ["date", "user_id"], [], "date date, user_id bigint")


def read_daily_pv_uv(spark: SparkSession, root: str) -> DataFrame:
    pv = _views(spark, root).read()
    uv = _visitors(spark, root).read().groupBy("date").agg(F.count(F.lit(1)).alias("uv"))
    return pv.join(uv, "date").select("date", "pv", "uv").orderBy("date")


def stream_daily_pv_uv(spark, data_dir):
    root = run_folder(spark, "stream_daily_pv_uv")
    run_to_end(daily_pv_uv_stream(spark, table_path(data_dir, "user_actions"), root))
    return read_daily_pv_uv(spark, root)


def hourly_behavior_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Events per one-hour event-time window and behaviour code. Each micro-batch's counts
    are written as an increment, so late rows add to their window whenever they arrive and
    the stream keeps no state."""
    coded = _coded_stream(spark, source, max_files_per_trigger).where(F.col("epoch_s").isNotNull())
    increments = _hourly_counts(spark, root)

    def batch(df, batch_id):
        counts = df.groupBy(F.window(F.timestamp_seconds("epoch_s"), "1 hour"), "behavior_type").agg(
            F.count(F.lit(1)).alias("events")
        ).select(F.col("window.start").alias("window_start"), "behavior_type", "events")
        increments.write(counts, batch_id)

    return start_stream(coded.writeStream.foreachBatch(batch), f"{root}/checkpoint", available_now)


def _hourly_counts(spark: SparkSession, root: str) -> IncrementLog:
    schema = "window_start timestamp, behavior_type int, events bigint"
    return IncrementLog(spark, f"{root}/result", ["window_start", "behavior_type"], ["events"], schema)


def read_hourly_behavior_counts(spark: SparkSession, root: str) -> DataFrame:
    return _hourly_counts(spark, root).read().orderBy("window_start", "behavior_type")


def stream_hourly_behavior_counts(spark, data_dir):
    root = run_folder(spark, "stream_hourly_behavior")
    run_to_end(hourly_behavior_stream(spark, table_path(data_dir, "user_actions"), root))
    return read_hourly_behavior_counts(spark, root)


USER_ACTIVITY_COLUMNS = ["user_id", "last_click", "last_favourite", "last_cart", "last_buy", "last_seen", "events"]


def user_latest_activity_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Per user: latest time per behaviour, latest time of any event and the event count.
    The running aggregate lives in the state store; each batch upserts the users it changed
    into a keyed table."""
    coded = _coded_stream(spark, source, max_files_per_trigger)
    b, e = F.col("behavior_type"), F.col("epoch_s")
    agg = coded.groupBy("user_id").agg(
        F.max(F.when(b == CLICK, e)).alias("last_click"),
        F.max(F.when(b == FAVOURITE, e)).alias("last_favourite"),
        F.max(F.when(b == CART, e)).alias("last_cart"),
        F.max(F.when(b == BUY, e)).alias("last_buy"),
        F.max(e).alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
    )
    table = KeyedDeltaTable(spark, f"{root}/users", ["user_id"])

    def batch(df, batch_id):
        table.fold(USER_ACTIVITY_COLUMNS, batch_id)
        table.upsert(df, batch_id)

    writer = agg.writeStream.outputMode("update").foreachBatch(batch)
    return start_stream(writer, f"{root}/checkpoint", available_now)


def read_user_latest_activity(spark: SparkSession, root: str) -> DataFrame:
    return KeyedDeltaTable(spark, f"{root}/users", ["user_id"]).read(USER_ACTIVITY_COLUMNS)


def stream_user_latest_activity(spark, data_dir):
    root = run_folder(spark, "stream_user_activity")
    run_to_end(user_latest_activity_stream(spark, table_path(data_dir, "user_actions"), root))
    return read_user_latest_activity(spark, root)
