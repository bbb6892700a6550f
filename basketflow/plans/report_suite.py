"""The traffic and purchase report job over the hourly log.

Reports are headed CSV files under one folder. Chained reports read their input back from
the stored file with a declared schema, so each can be rerun on its own from the stored
upstream report: behaviour-by-hour feeds behaviour totals, and user-day behaviour feeds
user-day purchases, which feeds daily purchases, the buyer ranking and repeat purchasers.
Small reports are written as one file; per-user reports stay split across tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import reports as R
from basketflow.plans.inputs import hourly_log
from basketflow.sources.writers import read_columnar, read_report_csv, write_columnar, write_report_csv
from basketflow.workspace import run_folder

SALE_DAY = "2014-12-12"
LAST_DAY = "2014-12-18"

# Declared schemas of the stored reports.
REPORT_SCHEMAS = {
    "daily_pv": "date date, pv bigint",
    "daily_uv": "date date, uv bigint",
    "hourly_pv": "hour int, pv bigint",
    "hourly_uv": "hour int, uv bigint",
    "distinct_on_day": "items bigint, users bigint",
    "behavior_hourly_pv": "behavior_type int, hour int, pv bigint",
    "behavior_totals": "behavior_type int, count bigint",
    "behavior_totals_on_day": "behavior_type int, clicks bigint",
    "user_daily_behavior": "date date, user_id bigint, behavior_type int, count bigint",
    "user_daily_buys": "date date, user_id bigint, buys bigint",
    "daily_buys": "date date, buys bigint",
    "user_buy_ranking": "user_id bigint, buys bigint",
    "repurchase_same_day": "user_id bigint, date date, count bigint",
    "repurchase_multi_day": "user_id bigint, count bigint",
}

# Sort order of each report when read back ("-" marks a descending key).
REPORT_ORDER = {
    "daily_pv": ["date"],
    "daily_uv": ["date"],
    "hourly_pv": ["hour"],
    "hourly_uv": ["hour"],
    "distinct_on_day": [],
    "behavior_hourly_pv": ["behavior_type", "hour"],
    "behavior_totals": ["behavior_type"],
    "behavior_totals_on_day": ["behavior_type"],
    "user_daily_behavior": ["user_id", "date", "behavior_type"],
    "user_daily_buys": ["user_id", "date"],
    "daily_buys": ["date"],
    "user_buy_ranking": ["-buys", "user_id"],
    "repurchase_same_day": ["user_id", "date"],
    "repurchase_multi_day": ["user_id"],
}

# Reports that grow with the number of users are written by many tasks.
SPLIT_REPORTS = {"user_daily_behavior", "user_buy_ranking"}


class ReportSuite:
    """Writes and reads the reports of one hourly log under ``root``."""

    def __init__(self, spark: SparkSession, log: DataFrame, root: str,
                 sale_day: str | dt.date = SALE_DAY, last_day: str | dt.date = LAST_DAY):
        self.spark = spark
        self.log = log
        self.root = root.rstrip("/")
        self.sale_day = sale_day
        self.last_day = last_day
        self._stored: set[str] = set()
        self._activity: DataFrame | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @staticmethod
    def order(name: str) -> list:
        return [F.desc(c[1:]) if c.startswith("-") else F.col(c) for c in REPORT_ORDER[name]]

    def read(self, name: str) -> DataFrame:
        df = read_report_csv(self.spark, self.path(name), REPORT_SCHEMAS[name])
        order = self.order(name)
        return df.orderBy(*order) if order else df

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        write_report_csv(df, self.path(name), single_file=name not in SPLIT_REPORTS, order=self.order(name))
        self._stored.add(name)
        return self.read(name)

    def _input(self, name: str) -> DataFrame:
        """A stored upstream report, building it first when this run has not."""
        if name not in self._stored:
            self.run(name)
        return read_report_csv(self.spark, self.path(name), REPORT_SCHEMAS[name])

    def run(self, name: str) -> DataFrame:
        log, events = (self._activity, "events") if self._activity else (self.log, None)
        builders = {
            "daily_pv": lambda: R.daily_pv(log, events),
            "daily_uv": lambda: R.daily_uv(log),
            "hourly_pv": lambda: R.hourly_pv(log, events),
            "hourly_uv": lambda: R.hourly_uv(log),
            "distinct_on_day": lambda: R.distinct_on_day(self.log, self.last_day),
            "behavior_hourly_pv": lambda: R.behavior_hourly_pv(log, events),
            "behavior_totals": lambda: R.behavior_totals(self._input("behavior_hourly_pv")),
            "behavior_totals_on_day": lambda: R.behavior_totals_on_day(log, self.sale_day, events),
            "user_daily_behavior": lambda: R.user_daily_behavior(log, events),
            "user_daily_buys": lambda: R.user_daily_buys(self._input("user_daily_behavior")),
            "daily_buys": lambda: R.daily_buys(self._input("user_daily_buys")),
            "user_buy_ranking": lambda: R.user_buy_ranking(self._input("user_daily_buys")),
            "repurchase_same_day": lambda: R.repurchase(self._input("user_daily_buys"), mode="same_day"),
            "repurchase_multi_day": lambda: R.repurchase(self._input("user_daily_buys"), mode="multi_day"),
        }
        return self._write(name, builders[name]())

    def run_all(self) -> DataFrame:
        """Every report; returns one row per report with its row count and folder.

        The log is read twice: once for the counts that most reports are made from, which are
        stored, and once for the items of the last day.
        """
        write_columnar(R.activity(self.log), self.path("activity"))
        self._activity = read_columnar(self.spark, self.path("activity"))
        rows = []
        for name in REPORT_SCHEMAS:
            if name not in self._stored:
                self.run(name)
            rows.append((name, self.read(name).count(), self.path(name)))
        return self.spark.createDataFrame(rows, "report string, rows bigint, path string")


def _single(spark: SparkSession, data_dir: str, name: str, day: str | None = None) -> DataFrame:
    suite = ReportSuite(spark, hourly_log(spark, data_dir, day), run_folder(spark, name))
    return suite.run(name)


def behavior_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all reports over the hourly log; one summary row per stored report."""
    suite = ReportSuite(spark, hourly_log(spark, data_dir), run_folder(spark, "reports"))
    return suite.run_all()


def daily_pv_report(spark, data_dir):
    return _single(spark, data_dir, "daily_pv")


def daily_uv_report(spark, data_dir):
    return _single(spark, data_dir, "daily_uv")


def hourly_pv_report(spark, data_dir):
    return _single(spark, data_dir, "hourly_pv")


def hourly_uv_report(spark, data_dir):
    return _single(spark, data_dir, "hourly_uv")


def distinct_on_day_report(spark, data_dir):
    return _single(spark, data_dir, "distinct_on_day", LAST_DAY)


def behavior_hourly_pv_report(spark, data_dir):
    return _single(spark, data_dir, "behavior_hourly_pv")


def behavior_totals_report(spark, data_dir):
    return _single(spark, data_dir, "behavior_totals")


def behavior_totals_on_day_report(spark, data_dir):
    return _single(spark, data_dir, "behavior_totals_on_day", SALE_DAY)


def user_daily_behavior_report(spark, data_dir):
    return _single(spark, data_dir, "user_daily_behavior")


def user_daily_buys_report(spark, data_dir):
    return _single(spark, data_dir, "user_daily_buys")


def daily_buys_report(spark, data_dir):
    return _single(spark, data_dir, "daily_buys")


def user_buy_ranking_report(spark, data_dir):
    return _single(spark, data_dir, "user_buy_ranking")


def repurchase_same_day_report(spark, data_dir):
    return _single(spark, data_dir, "repurchase_same_day")


def repurchase_multi_day_report(spark, data_dir):
    return _single(spark, data_dir, "repurchase_multi_day")


# Reports that are computed on demand rather than stored.

def conversion_rates_report(spark, data_dir):
    return R.conversion_rates(hourly_log(spark, data_dir))


def daily_conversion_rates_report(spark, data_dir):
    return R.daily_conversion_rates(hourly_log(spark, data_dir))


def hourly_conversion_report(spark, data_dir):
    return R.hourly_conversion(hourly_log(spark, data_dir))


def top_items_by_buys_daily_report(spark, data_dir):
    return R.top_items_by_buys_daily(hourly_log(spark, data_dir))


def top_categories_by_buys_report(spark, data_dir):
    return R.top_categories_by_buys(hourly_log(spark, data_dir))


def new_vs_returning_daily_uv_report(spark, data_dir):
    return R.new_vs_returning_daily_uv(hourly_log(spark, data_dir))


def daily_funnel_report(spark, data_dir):
    return R.daily_funnel(hourly_log(spark, data_dir))


def item_repurchase_interval_report(spark, data_dir):
    return R.item_repurchase_interval(hourly_log(spark, data_dir))


def user_retention_daily_report(spark, data_dir):
    return R.user_retention_daily(hourly_log(spark, data_dir))
