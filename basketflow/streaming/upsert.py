"""A running (user, item) behaviour-count table merged one date at a time.

Each merged date is stored as its own partition of per-pair counts, so a merge costs one
day of data rather than a rewrite of the whole table; a date already merged is skipped.
Reading sums the merged dates per pair. ``compact`` folds the merged dates into a snapshot
that records which dates it covers, after which reads combine the snapshot with the dates
merged since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators.spread import tasks_for
from basketflow.plans.inputs import coded_actions
from basketflow.schema import BUY, CART, CLICK, FAVOURITE
from basketflow.sources.writers import is_complete, mark_complete, write_columnar
from basketflow.workspace import run_folder

COUNT_NAMES = [(CLICK, "clicks"), (FAVOURITE, "favourites"), (CART, "carts"), (BUY, "buys")]
DAY_COLUMNS = f"user_id long, item_id long, {' long, '.join(name for _, name in COUNT_NAMES)} long, date date"


class PairCountTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _day_partitions(self) -> set[dt.date]:
        p, fs = self._fs(f"{self.root}/days")
        if not fs.exists(p):
            return set()
        names = [st.getPath().getName() for st in fs.listStatus(p)]
        return {dt.date.fromisoformat(n.split("=", 1)[1]) for n in names if n.startswith("date=")}

    def _snapshot(self) -> str | None:
        p, fs = self._fs(f"{self.root}/snapshots")
        if not fs.exists(p):
            return None
        names = sorted(st.getPath().getName() for st in fs.listStatus(p))
        done = [n for n in names if is_complete(self.spark, f"{self.root}/snapshots/{n}")]
        return f"{self.root}/snapshots/{done[-1]}" if done else None

    def merged_dates(self) -> set[dt.date]:
        dates = self._day_partitions()
        snap = self._snapshot()
        if snap:
            dates |= {r[0] for r in self.spark.read.parquet(f"{snap}/dates").collect()}
        return dates

    def merge_dates(self, coded: DataFrame, dates: list[dt.date] | None = None) -> None:
        """Merges the given dates (all timestamped dates when None) of the coded log; dates
        already merged are skipped, and each new date lands in its own partition."""
        rows = coded.where(F.col("epoch_s").isNotNull())
        done = self.merged_dates()
        if dates is not None:
            rows = rows.where(F.col("date").isin([d for d in dates if d not in done]))
        elif done:
            rows = rows.where(~F.col("date").isin(sorted(done)))
        day_counts = rows.groupBy("date", "user_id", "item_id").agg(
            *[F.count_if(F.col("behavior_type") == k).alias(n) for k, n in COUNT_NAMES]
        )
        # One file per date, or a few for a large one, instead of one per task and date.
        (day_counts.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(f"{self.root}/days"))

    def merge_date(self, coded: DataFrame, date: dt.date | str) -> None:
        d = date if isinstance(date, dt.date) else dt.date.fromisoformat(date)
        self.merge_dates(coded, [d])

    @staticmethod
    def _totals(rows: DataFrame) -> DataFrame:
        dealt = rows.repartition(tasks_for(rows), "user_id", "item_id")
        return dealt.groupBy("user_id", "item_id").agg(
            *[F.sum(n).cast("long").alias(n) for _, n in COUNT_NAMES], F.max("date").alias("last_date")
        )

    def read(self) -> DataFrame:
        days = self.spark.read.schema(DAY_COLUMNS).parquet(f"{self.root}/days")
        snap = self._snapshot()
        if snap is None:
            return self._totals(days)
        covered = self.spark.read.parquet(f"{snap}/dates")
        if self._day_partitions() <= {r[0] for r in covered.collect()}:
            return self.spark.read.parquet(f"{snap}/pairs")
        newer = days.join(covered, "date", "left_anti")
        folded = self.spark.read.parquet(f"{snap}/pairs").withColumnRenamed("last_date", "date")
        return self._totals(folded.unionByName(newer))

    def compact(self) -> None:
        """Stores the current totals and the dates they cover as a new snapshot."""
        dates = sorted(self.merged_dates())
        if not dates:
            return
        path = f"{self.root}/snapshots/upto={len(dates):08d}-{dates[-1].isoformat()}"
        write_columnar(self.read(), f"{path}/pairs")
        write_columnar(self.spark.createDataFrame([(d,) for d in dates], "date date"), f"{path}/dates", files=1)
        mark_complete(self.spark, path)


def upsert_pair_counts_daily(spark, data_dir):
    """Merges every date of the action log into a new running pair table.

    The merged dates are folded at the end, so that the stored table has one row per pair."""
    table = PairCountTable(spark, run_folder(spark, "pair_counts"))
    table.merge_dates(coded_actions(spark, data_dir))
    table.compact()
    return table.read()
