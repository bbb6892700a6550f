"""Readers and writers: text round trips, partition pruning, bucketing and time zones."""

import itertools
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketflow.functions.codes import hour_text_parts
from basketflow.operators.prepare import prepare_action_log
from basketflow.sources.tables import load_table
from basketflow.sources.text import read_behavior_log, read_item_catalog, read_typed_delimited, write_item_catalog
from basketflow.sources.writers import (
    csv_to_columnar,
    read_columnar,
    read_report_csv,
    write_bucketed,
    write_csv,
    write_partitioned,
    write_report_csv,
)


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="sources-"), name)


def test_behavior_log_text_round_trip(spark, sf001):
    log = load_table(spark, sf001, "behavior_log").where(F.col("time").isNotNull())
    path = _fresh("tsv")
    (log.write.option("sep", "\t").option("emptyValue", "").option("quote", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = read_behavior_log(spark, path, mode="PERMISSIVE")
    expected = log.withColumn("user_geohash", F.nullif(F.col("user_geohash"), F.lit("")))
    assert back.count() == log.count()
    assert back.exceptAll(expected).count() == 0


def test_short_line_fails_a_full_read(spark):
    path = _fresh("short")
    os.makedirs(path)
    with open(os.path.join(path, "part.tsv"), "w") as f:
        f.write("1\t10\t1\tabc\t100\t2014-12-12 09\n1\t10\t4\n")
    with pytest.raises(Exception):
        read_behavior_log(spark, path).collect()
    # Rows must be read in full: a bare count() parses no columns and would keep the line.
    assert len(read_behavior_log(spark, path, mode="DROPMALFORMED").collect()) == 1


def test_catalog_and_typed_text(spark):
    path = _fresh("catalog")
    os.makedirs(path)
    with open(os.path.join(path, "c.tsv"), "w") as f:
        f.write("20\t\t201\n20\tabc\t200\n")
    rows = sorted(read_item_catalog(spark, path).collect(), key=lambda r: r.item_category)
    assert [(r.item_id, r.item_category) for r in rows] == [(20, 200), (20, 201)]
    typed = _fresh("typed")
    os.makedirs(typed)
    with open(os.path.join(typed, "t.tsv"), "w") as f:
        f.write("ada\t36\tUK\n")  # a made-up person for the test
    r = read_typed_delimited(spark, typed, "name string, age int, country string").first()
    assert (r.name, r.age, r.country) == ("ada", 36, "UK")


def test_csv_to_columnar_and_report_round_trip(spark):
    df = spark.createDataFrame([("2014-12-12", 3), (None, 1)], "date string, pv bigint").select(
        F.col("date").cast("date"), "pv"
    )
    report = _fresh("report")
    write_report_csv(df, report, single_file=True, order=["date"])
    assert len([p for p in os.listdir(report) if p.endswith(".csv")]) == 1
    back = read_report_csv(spark, report, "date date, pv bigint")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert csv_to_columnar(spark, report, _fresh("orc"), _fresh("parquet")).count() == 2


ODD_TEXTS = [None, "", " ", " a ", ",", '"', '""', 'a"b,c', "\\", '\\"', "a\\", "\t", "a\nb", "a\r\nb", "\r", "\n", "#x", "\u2028é\U0001f600", "null", "\x00", "x"]


def test_csv_conversion_keeps_every_text(spark):
    rows = [(i, text, other) for i, (text, other) in enumerate(itertools.product(ODD_TEXTS, ODD_TEXTS))]
    src, orc, parquet = _fresh("csv"), _fresh("orc"), _fresh("parquet")
    write_csv(spark.createDataFrame(rows, "id long, a string, b string"), src)
    expected = sorted((str(i), a, b) for i, a, b in rows)
    assert sorted(map(tuple, csv_to_columnar(spark, src, orc, parquet).collect()), key=lambda r: r[0]) == expected
    assert sorted(map(tuple, spark.read.parquet(parquet).collect()), key=lambda r: r[0]) == expected
    unused = _fresh("orc")
    with pytest.raises(FileExistsError):
        csv_to_columnar(spark, src, unused, parquet)
    assert not os.path.exists(unused)


def test_catalog_text_round_trip(spark):
    rows = [(i, text, -i) for i, text in enumerate(ODD_TEXTS)] + [(None, "x", None)]
    path, rejected = _fresh("catalog"), _fresh("rejected")
    write_item_catalog(spark.createDataFrame(rows, "item_id long, item_geohash string, item_category long"), path, rejected)
    unfit = [r for r in rows if set(r[1] or "") & set("\t\r\n")]
    assert sorted(map(tuple, spark.read.parquet(rejected).collect())) == unfit
    got = {tuple(r) for r in read_item_catalog(spark, path).collect()}
    assert got == {(i, text or None, c) for i, text, c in rows if (i, text, c) not in unfit}


@pytest.mark.parametrize("line", ["1\tx", "1\tx\t2\t3", "a\tx\t2", "1\tx\t2.5", "99999999999999999999\tx\t2", ""])
def test_catalog_read_fails_on_a_bad_line(spark, tmp_path, line):
    (tmp_path / "catalog.tsv").write_text(f"1\tx\t2\n{line}\n")
    with pytest.raises(Exception, match="malformed catalog line"):
        read_item_catalog(spark, str(tmp_path)).collect()


def test_bucketed_write_makes_few_files(spark):
    rows = spark.range(0, 4000, 1, 16).selectExpr("id % 97 as user_id", "date_add(date'2020-01-01', cast(id % 3 as int)) as date")
    path = _fresh("bucketed")
    write_bucketed(rows, "few_files_" + os.path.basename(os.path.dirname(path)).replace("-", "_"), path)
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(path) for f in files) <= 3 * 4


def test_partitioned_log_prunes_by_date(spark, sf001):
    coded = prepare_action_log(load_table(spark, sf001, "user_actions"))
    path = _fresh("coded")
    write_partitioned(coded, path)
    stored = read_columnar(spark, path)
    one_day = stored.where(F.col("date") == F.lit("2017-12-01").cast("date"))
    text = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in text
    assert one_day.count() == coded.where(F.col("date") == F.lit("2017-12-01").cast("date")).count()
    assert stored.where(F.col("date").isNull()).count() == coded.where(F.col("date").isNull()).count()


def test_bucketed_table_aggregates_by_user_without_a_shuffle(spark, sf001):
    log = load_table(spark, sf001, "behavior_log").withColumn("date", hour_text_parts(F.col("time"))[0])
    name = "bucketed_" + os.path.basename(tempfile.mkdtemp(prefix="t")).replace("-", "_")
    write_bucketed(log, name, _fresh("bucketed"))
    grouped = spark.table(name).groupBy("user_id").count()
    text = grouped._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(user_id" not in text
    assert grouped.agg(F.sum("count")).first()[0] == log.count()


def test_action_dates_follow_the_requested_time_zone(spark):
    rows = spark.createDataFrame([(1, 2, 3, "pv", 1512086400)], "user_id long, item_id long, item_category long, behavior_type string, timestamp long")
    utc = prepare_action_log(rows).first()
    shanghai = prepare_action_log(rows, tz="Asia/Shanghai").first()
    assert (str(utc.date), utc.hour) == ("2017-12-01", 0)
    assert (str(shanghai.date), shanghai.hour) == ("2017-12-01", 8)
