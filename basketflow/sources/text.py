"""Delimited text sources: the hourly event log and the item catalog as tab-separated text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.functions.codes import hour_text_parts
from basketflow.schema import BEHAVIOR_LOG_SCHEMA, ITEM_CATALOG_SCHEMA


def read_behavior_log(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Reads headerless six-field tab-separated hourly events (plain or compressed text).

    ``mode`` is the CSV reader's parse mode: FAILFAST raises on a malformed line, PERMISSIVE
    turns bad fields into NULL, DROPMALFORMED skips the line. An empty geohash becomes NULL.
    Quotes are ordinary characters.
    """
    return (
        spark.read.schema(BEHAVIOR_LOG_SCHEMA)
        .option("sep", "\t")
        .option("quote", "")
        .option("mode", mode)
        .option("emptyValue", None)
        .csv(path)
    )


def write_item_catalog(items: DataFrame, path: str, quarantine: str) -> None:
    """Writes the item catalog as headerless tab-separated text, NULL as an empty field.

    The format has no quotes. Items whose geohash holds a tab or a line break don't fit it and
    are stored in the table ``quarantine`` instead.
    """
    unfit = F.coalesce(F.col("item_geohash").rlike(r"[\t\r\n]"), F.lit(False))
    fields = [F.coalesce(F.col(c.name).cast("string"), F.lit("")) for c in ITEM_CATALOG_SCHEMA]
    items.where(~unfit).select(F.concat_ws("\t", *fields)).write.text(path)
    items.where(unfit).write.parquet(quarantine)


def read_item_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Reads the headerless tab-separated item catalog (item_id, item_geohash, item_category).

    An empty field is NULL, and any other geohash is kept as it is. The read fails on a line
    without exactly three fields or with an id that isn't an integer.
    """
    fields = F.split("value", "\t", -1)
    item, geohash, category = (F.get(fields, F.lit(i)) for i in range(3))

    def fits(number: Column) -> Column:
        return (number == "") | (number.rlike(r"^-?[0-9]+\z") & number.try_cast("long").isNotNull())

    good = (F.size(fields) == 3) & fits(item) & fits(category)
    bad = F.raise_error(F.concat(F.lit("malformed catalog line: "), F.col("value")))
    lines = spark.read.text(path).withColumn("value", F.when(good, F.col("value")).otherwise(bad))
    return lines.select(
        item.try_cast("long").alias("item_id"),
        F.nullif(geohash, F.lit("")).alias("item_geohash"),
        category.try_cast("long").alias("item_category"),
    )


def read_typed_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t", mode: str = "FAILFAST"
) -> DataFrame:
    """Reads delimited text against a declared schema, converting numeric fields."""
    return spark.read.schema(schema).option("sep", sep).option("quote", "").option("mode", mode).csv(path)


_UNSIGNED = r"^[0-9]+\z"


def parse_log_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parses raw hourly-log text lines into typed fields plus a ``good`` flag.

    One trailing carriage return is dropped and blank lines (empty or white space only) are
    removed. A line is good when it has exactly six tab-separated fields, fields one, two,
    three and five are unsigned base-10 integers that fit their type, and the time field,
    stripped of surrounding spaces, is 'yyyy-MM-dd HH' on a real date with hour 00-23.
    Output: user_id, item_id, behavior_type, user_geohash, item_category, date, hour, good,
    line (the text without the carriage return).
    """
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    df = lines.select(text.alias("line")).where(~F.col("line").rlike(r"^\s*\z"))
    parts = F.split(F.col("line"), "\t", -1)
    df = df.withColumn("_f", parts)

    def field(i: int) -> Column:
        return F.get(F.col("_f"), i)

    def integer(i: int, type_name: str) -> Column:
        f = field(i)
        return F.when(f.rlike(_UNSIGNED), f.try_cast(type_name))

    date, hour, _ = hour_text_parts(field(5), strip="spaces")
    typed = df.select(
        integer(0, "bigint").alias("user_id"),
        integer(1, "bigint").alias("item_id"),
        integer(2, "int").alias("behavior_type"),
        F.when(F.size("_f") == 6, F.nullif(field(3), F.lit(""))).alias("user_geohash"),
        integer(4, "bigint").alias("item_category"),
        date.alias("date"),
        hour.alias("hour"),
        (F.size("_f") == 6).alias("_six"),
        F.col("line"),
    )
    good = (
        F.col("_six")
        & F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("behavior_type").isNotNull()
        & F.col("item_category").isNotNull()
        & F.col("date").isNotNull()
    )
    return typed.withColumn("good", F.coalesce(good, F.lit(False))).drop("_six")
