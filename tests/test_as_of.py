"""Features as of many days against those of each day on its own."""

import datetime as dt
import random

import pytest

from basketflow.operators.as_of import daily_facts, features_as_of, labels_of_days, totals_as_of
from basketflow.operators.matrix import feature_matrix
from basketflow.plans.feature_jobs import feature_matrix_by_day
from basketflow.plans.inputs import coded_actions
from tests.compare import assert_same_rows
from tests.test_plans import plan

FIRST = dt.date(2017, 12, 1)
CODED = "user_id long, item_id long, item_category long, behavior_type int, epoch_s long, date date"


@pytest.fixture(scope="module")
def small_log(spark):
    """Rows made up for the test: NULL categories and dates, unknown behaviour, repeats, ties of time."""
    draw = random.Random(4)
    rows = []
    for _ in range(400):
        day = draw.randrange(6)
        epoch_s = 1512086400 + day * 86400 + draw.randrange(3)
        rows.append((draw.randrange(5), draw.randrange(6), draw.choice([None, 1, 2]), draw.randrange(5), epoch_s, FIRST + dt.timedelta(days=day)))
    rows += rows[:20] + [(1, 1, 1, 4, None, None)]
    return spark.createDataFrame(rows, CODED)


def test_each_day_equals_its_own_matrix(small_log):
    days = [FIRST + dt.timedelta(days=k) for k in (0, 2, 3, 5)]
    facts = daily_facts(small_log)
    found = features_as_of(facts, labels_of_days(facts, days)).toPandas()
    assert set(found["date"]) == set(days)
    for day in days:
        assert_same_rows(found[found["date"] == day].drop(columns="date"), feature_matrix(small_log, day).toPandas())


def test_later_rows_change_nothing(spark, small_log):
    day = FIRST + dt.timedelta(days=3)
    examples = spark.createDataFrame([(day, u, i, None) for u in range(7) for i in range(7)], "date date, user_id long, item_id long, label int")
    before = features_as_of(daily_facts(small_log.where(small_log.date < day)), examples).toPandas()
    assert len(before) == 49
    assert_same_rows(features_as_of(daily_facts(small_log), examples).toPandas(), before)


def test_totals_by_hand(spark, small_log):
    asked = [(None, FIRST), (1, FIRST + dt.timedelta(days=2)), (1, FIRST + dt.timedelta(days=90)), (None, FIRST + dt.timedelta(days=1)), (8, FIRST)]
    found = totals_as_of(daily_facts(small_log), spark.createDataFrame(asked * 2, "item_category long, date date"), ["item_category"])
    rows = [r for r in small_log.collect() if r.date]
    expected = set()
    for category, day in asked:
        own = [r for r in rows if r.item_category == category and r.date < day]
        if own:
            clicks = [r.epoch_s for r in own if r.behavior_type == 1]
            expected.add((category, day, len(clicks), max(clicks, default=None)))
    assert {tuple(r) for r in found.select("item_category", "date", "n1", "t1").collect()} == expected
    assert found.count() == len(expected)


def test_facts_of_pairs_are_shuffled_once(spark, small_log, tmp_path):
    daily_facts(small_log).write.parquet(f"{tmp_path}/facts")
    facts = spark.read.parquet(f"{tmp_path}/facts")
    found = plan(totals_as_of(facts, facts.select("user_id", "item_id", "date"), ["user_id", "item_id"]))
    # One for the distinct questions, one for the running totals.
    assert found.count("Exchange hashpartitioning") == 2


def test_job_equals_the_matrix_of_each_day(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        found = feature_matrix_by_day(spark, folder, "2017-12-01", "2017-12-02").toPandas()
        for day in (FIRST, dt.date(2017, 12, 2)):
            own = feature_matrix(coded_actions(spark, folder), day).toPandas()
            assert_same_rows(found[found["date"] == day].drop(columns="date"), own)
