"""Sinks: columnar tables, date-partitioned and bucketed tables, and headed text reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_columnar(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    files: int | None = None,
    partition_by: list[str] | None = None,
    compression: str = "snappy",
) -> None:
    """Writes a compressed ORC or Parquet table.

    ``files`` caps the number of output files (1 for small dimension tables). The cap is a
    ``repartition``: its shuffle boundary keeps the work that produces the rows parallel and
    only the final write runs in ``files`` tasks. Without it Spark writes one file per task.
    ``mode='errorifexists'`` fails when ``path`` already exists and leaves it untouched.
    """
    out = df.repartition(files) if files else df
    writer = out.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)


COMPLETE_MARKER = "_COMPLETE"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def mark_complete(spark: SparkSession, path: str, source: str = "") -> None:
    """Leaves a marker in folder ``path`` once a table there is fully written; it notes the
    ``source`` the table was built from. Readers skip files whose names start with an underscore."""
    p, fs = _fs_path(spark, f"{path.rstrip('/')}/{COMPLETE_MARKER}")
    marker = fs.create(p, True)
    marker.writeUTF(source)
    marker.close()


def is_complete(spark: SparkSession, path: str, source: str = "") -> bool:
    """Whether ``path`` holds a fully written table that was built from ``source``."""
    p, fs = _fs_path(spark, f"{path.rstrip('/')}/{COMPLETE_MARKER}")
    if not fs.exists(p):
        return False
    marker = fs.open(p)
    try:
        return marker.readUTF() == source
    finally:
        marker.close()


def last_change(spark: SparkSession, path: str) -> str:
    """When a file or folder last changed, and its size; a table written anew differs in one of them."""
    p, fs = _fs_path(spark, path)
    status = fs.getFileStatus(p)
    return f"{status.getModificationTime()} {status.getLen()}"


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The folders in folder ``path``; none if it doesn't exist."""
    p, fs = _fs_path(spark, path)
    return sorted(str(s.getPath()) for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def read_columnar(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | str | None = None
) -> DataFrame:
    """Scans an ORC or Parquet table, discovering its partition folders.

    Without a ``schema``, the types of partition columns are guessed from the folder names."""
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema else reader).load(path)


def convert_table(spark: SparkSession, src: DataFrame, dst: str, fmt: str = "orc") -> DataFrame:
    """Copies a table into a new compressed columnar table; fails if ``dst`` exists."""
    write_columnar(src, dst, fmt=fmt, mode="errorifexists")
    return read_columnar(spark, dst, fmt)


def write_csv(df: DataFrame, path: str) -> None:
    """Writes headed CSV that keeps every text value: NULL as an empty field, empty text as ""."""
    quoted = df.write.option("header", True).option("escape", '"')
    quoted.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Reads headed CSV with every column as text, unchanged.

    Quoted values may hold line breaks, so one task reads a whole file: keep files at the size
    of a partition.
    """
    # The reader turns an unquoted empty field into this marker, and the marker into NULL. As it
    # is drawn anew for each read, no value can equal it.
    marker = uuid.uuid4().hex
    quoted = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    return quoted.option("lineSep", "\n").option("nullValue", marker).option("emptyValue", "").csv(path)


def csv_to_columnar(spark: SparkSession, src: str, orc: str, parquet: str) -> DataFrame:
    """Converts a headed CSV folder to an ORC and a Parquet table, all columns text.

    Fails before it writes anything if either destination exists. Returns the ORC table.
    """
    for dst in (orc, parquet):
        p, fs = _fs_path(spark, dst)
        if fs.exists(p):
            raise FileExistsError(dst)
    rows = read_csv_text(spark, src)
    write_columnar(rows, parquet, fmt="parquet", mode="errorifexists")
    return convert_table(spark, rows, orc, fmt="orc")


def write_partitioned(df: DataFrame, path: str, column: str = "date", fmt: str = "parquet") -> None:
    """Writes one folder per value of ``column``; NULL values get a folder of their own.

    Rows are first rebalanced on ``column``: adaptive execution gathers each value's rows
    into few tasks and splits a value too big for one task, so every folder gets a few
    right-sized files instead of one small file per task and value.
    """
    write_columnar(df.hint("rebalance", column), path, fmt=fmt, partition_by=[column])


def write_bucketed(
    df: DataFrame,
    table: str,
    path: str,
    buckets: int = 4,
    bucket_column: str = "user_id",
    partition_column: str = "date",
    fmt: str = "parquet",
) -> None:
    """Registers ``table`` over the external folder ``path``, partitioned by
    ``partition_column`` and bucketed by ``bucket_column``, so joins and aggregations on the
    bucket column can skip the shuffle.

    Rows are first rebalanced on partition and bucket, so that each bucket gets one file, or a
    few where it is too big for one task, instead of one file per task.
    """
    bucket = F.pmod(F.hash(bucket_column), F.lit(buckets))
    (
        df.withColumn("_bucket", bucket)
        .hint("rebalance", partition_column, "_bucket")
        .drop("_bucket")
        .write.mode("overwrite")
        .format(fmt)
        .partitionBy(partition_column)
        .bucketBy(buckets, bucket_column)
        .option("path", path)
        .saveAsTable(table)
    )


def write_report_csv(df: DataFrame, path: str, single_file: bool = True, order: list | None = None) -> None:
    """Overwrites a headed CSV report sorted by ``order``.

    A single-file report is gathered by ``repartition(1)``: the shuffle boundary keeps the
    work that produces the report parallel, and only the final sort and write run in one
    task. A split report is range-sorted in parallel, one ordered file per task.
    """
    if single_file:
        out = df.repartition(1)
        if order:
            out = out.sortWithinPartitions(*order)
    else:
        out = df.orderBy(*order) if order else df
    out.write.mode("overwrite").option("header", True).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Reads a stored headed CSV report against a declared schema."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
