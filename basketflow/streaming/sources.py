"""File stream sources and batch-idempotent result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.operators.spread import tasks_for
from basketflow.sources.writers import COMPLETE_MARKER, is_complete, mark_complete, read_columnar, write_columnar

#: Batches after which stored changes are folded into one table.
FOLD_AFTER = 20


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def file_stream(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the files arriving in folder ``path`` (or a glob pattern).

    The file source watches folders and patterns; a single-file table is watched through a
    pattern that matches exactly that file.
    """
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


class KeyedDeltaTable:
    """A keyed table upserted per micro-batch.

    Each batch writes the full current rows of the keys it changed into
    ``deltas/batch=<id>`` (a replay overwrites that folder). A read keeps, per key, the row
    of the newest batch. ``compact`` folds everything up to the newest batch into
    ``snapshots/upto=<id>``; later reads take that snapshot plus only the newer deltas,
    which partition pruning on ``batch`` skips straight to. Writes cost the changed keys only.

    A read deals the rows to tasks by the keys ``dealt_by`` (all keys, if not given).
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], dealt_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.dealt_by = dealt_by or keys

    def exists(self) -> bool:
        return _exists(self.spark, f"{self.root}/deltas")

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        write_columnar(changed, f"{self.root}/deltas/batch={batch_id:012d}")

    def fold(self, columns: list[str], batch_id: int) -> None:
        """Compacts the batches before ``batch_id``, once every FOLD_AFTER batches, so that reads stay short
        however long a stream runs. Those batches are final: only the last one can be repeated."""
        if batch_id and batch_id % FOLD_AFTER == 0:
            self.compact(columns, before=batch_id)

    def _latest_snapshot(self, before: int | None = None) -> int | None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/snapshots")
        fs = folder.getFileSystem(conf)
        if not fs.exists(folder):
            return None
        done = [
            int(st.getPath().getName().split("=", 1)[1])
            for st in fs.listStatus(folder)
            if st.getPath().getName().startswith("upto=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), COMPLETE_MARKER))
        ]
        return max((upto for upto in done if before is None or upto < before), default=None)

    def _versions(self, columns: list[str], before: int | None) -> DataFrame:
        values = [c for c in columns if c not in self.keys]
        deltas = read_columnar(self.spark, f"{self.root}/deltas")
        if before is not None:
            deltas = deltas.where(F.col("batch") < before)
        upto = self._latest_snapshot(before)
        if upto is None:
            return deltas.select(*self.keys, *values, F.col("batch").cast("long"))
        snap = read_columnar(self.spark, f"{self.root}/snapshots/upto={upto:012d}")
        newer = deltas.where(F.col("batch") > F.lit(upto))
        return snap.select(*self.keys, *values, F.lit(upto).cast("long").alias("batch")).unionByName(
            newer.select(*self.keys, *values, F.col("batch").cast("long"))
        )

    def read(self, columns: list[str], before: int | None = None) -> DataFrame:
        """The table as of the newest batch, or as it was before batch ``before``."""
        values = [c for c in columns if c not in self.keys]
        newest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch"))
        versions = self._versions(columns, before)
        return versions.repartition(tasks_for(versions), *self.dealt_by).groupBy(*self.keys).agg(newest.alias("_row")).select(
            *self.keys, *[F.col(f"_row.{c}").alias(c) for c in values]
        )

    def tasks(self, before: int | None = None) -> int:
        """How many tasks a read deals the rows to."""
        return tasks_for(self._versions(self.keys, before))

    def compact(self, columns: list[str], before: int | None = None) -> None:
        """Stores the table as a snapshot covering every batch written so far, or those before ``before``."""
        deltas = read_columnar(self.spark, f"{self.root}/deltas")
        if before is not None:
            deltas = deltas.where(F.col("batch") < before)
        upto = deltas.agg(F.max("batch")).first()[0]
        if upto is None:
            return
        path = f"{self.root}/snapshots/upto={int(upto):012d}"
        if is_complete(self.spark, path):  # stored before a restart
            return
        write_columnar(self.read(columns, before), path)
        mark_complete(self.spark, path)


class IncrementLog(KeyedDeltaTable):
    """Additive counts per key, stored as one increment per micro-batch and added up on read.

    Counting this way needs no streaming state, and late rows simply add to their key in the batch
    they arrive in. Without counts, the log holds the distinct keys.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], counts: list[str], schema: str):
        super().__init__(spark, root, keys)
        self.counts = counts
        self.schema = schema

    def write(self, increments: DataFrame, batch_id: int) -> None:
        self.fold([*self.keys, *self.counts], batch_id)
        self.upsert(increments, batch_id)

    def read(self, columns: list[str] | None = None, before: int | None = None) -> DataFrame:
        """The sums of all batches, or of those before batch ``before``."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        rows = self._versions([*self.keys, *self.counts], before).drop("batch")
        if not self.counts:
            return rows.distinct()
        return rows.groupBy(*self.keys).agg(*[F.sum(c).cast("long").alias(c) for c in self.counts])
