"""Ingest rules, sinks and the resumable feature store."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketflow.plans import feature_jobs as FJ
from basketflow.plans.ingest import BadLineError, ingest_log_lines, landing_rows, quarantine
from basketflow.plans.inputs import coded_actions
from basketflow.sources.feature_store import FeatureStore
from basketflow.sources.tables import load_table
from basketflow.sources.writers import convert_table

# Made-up raw log lines for the test, one per parsing rule.
LINES = [
    "1\t10\t1\tabc\t100\t2014-12-12 09",        # good
    "1\t10\t4\t\t100\t2014-12-12 23\r",         # good: carriage return dropped, empty geohash is NULL
    "2\t20\t3\tg\t200\t 2014-12-01 00 ",        # good: spaces around the time
    "1\t10\t4",                                 # three fields
    "1\t10\t4\tg\t100\t2014-12-12 09\textra",   # seven fields
    "1\tNaN\t1\tg\t100\t2014-12-12 09",         # item id not a number
    "1\t10\tbuy\tg\t100\t2014-12-12 09",        # behaviour as text
    "1\t10\t1\tg\t100\t2014-12-12",             # no hour
    "1\t10\t1\tg\t100\t2014-12-12 9",           # one-digit hour
    "1\t10\t1\tg\t100\t2014-02-30 10",          # no such date
    "-1\t10\t1\tg\t100\t2014-12-12 10",         # signed number
    "99999999999999999999\t10\t1\tg\t100\t2014-12-12 10",  # does not fit bigint
    "",                                         # blank
    "   ",                                      # blank
]


def test_line_rules(spark):
    rows = landing_rows(spark.createDataFrame([(x,) for x in LINES], "line string")).collect()
    good = [r for r in rows if r["quality"] == "good"]
    bad = [r for r in rows if r["quality"] == "quarantine"]
    assert len(good) == 3 and len(bad) == 9 and len(rows) == 12
    assert {(r["user_id"], r["hour"], r["user_geohash"]) for r in good} == {(1, 9, "abc"), (1, 23, None), (2, 0, "g")}
    assert all(r["line"] for r in bad)


def test_fail_fast_raises_before_writing(spark):
    dest = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "log")
    with pytest.raises(BadLineError):
        ingest_log_lines(spark, spark.createDataFrame([(x,) for x in LINES], "line string"), dest, fail_fast=True)
    assert not os.path.exists(dest)


def test_good_plus_quarantined_equals_non_blank(spark, sf001):
    lines = load_table(spark, sf001, "log_lines")
    dest = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "log")
    good = ingest_log_lines(spark, lines, dest).count()
    bad = quarantine(spark, dest).count()
    non_blank = lines.where(~F.regexp_replace("line", r"\r\z", "").rlike(r"^\s*$")).count()
    assert good + bad == non_blank


def test_conversion_refuses_an_existing_destination(spark, sf001):
    dest = os.path.join(tempfile.mkdtemp(prefix="convert-"), "orc")
    log = load_table(spark, sf001, "behavior_log")
    assert convert_table(spark, log, dest).count() == log.count()
    before = sorted(os.listdir(dest))
    with pytest.raises(Exception):
        convert_table(spark, log, dest)
    assert sorted(os.listdir(dest)) == before


def test_feature_store_resumes(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-")
    log, catalog = coded_actions(spark, sf001), load_table(spark, sf001, "item_catalog")
    store = FJ.build_feature_store(spark, log, catalog, FJ.TARGET_DAY, root, only=["f1", "f2"])
    assert store.is_complete("f1") and not store.is_complete("f13")
    os.remove(os.path.join(root, "f2", "_COMPLETE"))   # as if a stop interrupted f2
    built = dict(FeatureStore(spark, root, source=store.source).build(FJ.feature_tables(store, log, catalog, FJ.TARGET_DAY)))
    assert built["f1"] is False and built["f2"] is True and built["f18"] is True
    again = dict(FeatureStore(spark, root, source=store.source).build(FJ.feature_tables(store, log, catalog, FJ.TARGET_DAY)))
    assert not any(again.values())
    assert store.load("f2").count() == store.load("f1").count()
