"""Ingest, conversion and data-quality jobs over the raw tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import approx as A
from basketflow.functions.codes import hour_text_parts
from basketflow.operators.prepare import dedupe_item_catalog
from basketflow.operators.quality import action_log_quality_report, catalog_coverage
from basketflow.plans.inputs import coded_actions, hourly_log
from basketflow.sources.tables import load_table
from basketflow.sources.text import parse_log_lines
from basketflow.sources.writers import convert_table, read_columnar, write_bucketed, write_columnar
from basketflow.workspace import run_folder

TYPED_LOG_COLUMNS = ["user_id", "item_id", "behavior_type", "user_geohash", "item_category", "date", "hour"]


class BadLineError(ValueError):
    """Raised in fail-fast mode for the first line that does not parse."""


def landing_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parsed log lines tagged ``quality`` = 'good' or 'quarantine'; quarantined rows keep
    their text in ``line`` and good rows carry the typed columns."""
    parsed = parse_log_lines(lines, line_col)
    good = F.col("good")
    return parsed.select(
        *[F.when(good, F.col(c)).alias(c) for c in TYPED_LOG_COLUMNS],
        F.when(~good, F.col("line")).alias("line"),
        F.when(good, F.lit("good")).otherwise(F.lit("quarantine")).alias("quality"),
    )


def ingest_log_lines(spark: SparkSession, lines: DataFrame, dest: str, fail_fast: bool = False) -> DataFrame:
    """Parses raw hourly-log lines and stores them at ``dest``, replacing what was there.

    Good rows and quarantined lines are written in one pass into one table partitioned by
    ``quality``: the typed log is ``dest/quality=good`` and the quarantine, with each bad
    line's text, is ``dest/quality=quarantine``. With ``fail_fast`` the job raises on the
    first bad line before writing anything.
    """
    rows = landing_rows(lines)
    if fail_fast:
        bad = rows.where(F.col("quality") == "quarantine").select("line").limit(1).collect()
        if bad:
            raise BadLineError(f"malformed log line: {bad[0]['line']!r}")
    write_columnar(rows, dest, partition_by=["quality"])
    return typed_log(spark, dest)


#: Declared, since a table without rows has no files to tell its columns.
STORED_LOG = (
    "user_id long, item_id long, behavior_type int, user_geohash string, item_category long, date date, hour int, "
    "line string, quality string"
)


def typed_log(spark: SparkSession, dest: str) -> DataFrame:
    return read_columnar(spark, dest, schema=STORED_LOG).where(F.col("quality") == "good").select(*TYPED_LOG_COLUMNS)


def quarantine(spark: SparkSession, dest: str) -> DataFrame:
    return read_columnar(spark, dest, schema=STORED_LOG).where(F.col("quality") == "quarantine").select("line")


def ingest_behavior_log(spark, data_dir, fail_fast: bool = False):
    """Raw tab-separated lines to the stored typed log, bad lines quarantined."""
    lines = load_table(spark, data_dir, "log_lines")
    return ingest_log_lines(spark, lines, run_folder(spark, "typed_log"), fail_fast)


def ingest_item_catalog(spark, data_dir):
    """The catalog reduced to one row per item (smallest category), stored as one file."""
    dest = run_folder(spark, "item_catalog")
    write_columnar(dedupe_item_catalog(load_table(spark, data_dir, "item_catalog")), dest, files=1)
    return read_columnar(spark, dest)


def parse_event_time_job(spark, data_dir):
    return hourly_log(spark, data_dir)


def convert_log_to_columnar(spark, data_dir):
    """Copies the hourly log into a new compressed ORC table; fails if it exists."""
    dest = run_folder(spark, "behavior_log_orc")
    return convert_table(spark, load_table(spark, data_dir, "behavior_log"), dest, fmt="orc")


def bucket_behavior_log(spark, data_dir, buckets: int = 4):
    """Stores the hourly log as a named external table partitioned by event date and
    bucketed by user; returns the table."""
    raw = load_table(spark, data_dir, "behavior_log")
    dated = raw.withColumn("date", hour_text_parts(F.col("time"))[0])
    name = f"behavior_log_bucketed_{uuid.uuid4().hex[:12]}"
    write_bucketed(dated, name, run_folder(spark, name), buckets=buckets)
    return spark.table(name).select(
        "user_id", "item_id", "behavior_type", "user_geohash", "item_category", "time", "date"
    )


def action_log_quality_report_job(spark, data_dir):
    return action_log_quality_report(load_table(spark, data_dir, "user_actions"))


def catalog_coverage_job(spark, data_dir):
    return catalog_coverage(load_table(spark, data_dir, "user_actions"), load_table(spark, data_dir, "item_catalog"))


def approx_daily_uv_job(spark, data_dir):
    return A.approx_daily_uv(coded_actions(spark, data_dir))


def approx_hourly_uv_job(spark, data_dir):
    return A.approx_hourly_uv(hourly_log(spark, data_dir))


def approx_top_items_job(spark, data_dir):
    return A.top_items(load_table(spark, data_dir, "user_actions"), 100)


def user_activity_quantiles_job(spark, data_dir):
    return A.user_activity_quantiles(coded_actions(spark, data_dir))
