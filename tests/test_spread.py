"""The log is dealt to more tasks as it grows, however few bytes its rows take."""

import pytest

from basketflow.operators import cleaning, quality, sessions, spread
from basketflow.plans import inputs
from basketflow.streaming.upsert import PairCountTable
from basketflow.streaming.visits import VisitTable
from tests.test_plans import plan

JOBS = {
    "clean log": lambda log, coded, folder: cleaning.count_valid_rows(log, "2017-11-25", "2017-12-03"),
    "quality report": lambda log, coded, folder: quality.action_log_quality_report(log),
    "visits": lambda log, coded, folder: sessions.user_sessions(coded),
}


@pytest.fixture
def log(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id % 7 user_id", "id item_id", "1L item_category", "'pv' behavior_type", "1511900000 + id timestamp")
    rows.write.parquet(f"{tmp_path}/user_actions.parquet")
    return spark.read.parquet(f"{tmp_path}/user_actions.parquet")


@pytest.mark.parametrize("job", JOBS)
def test_tasks_follow_the_rows(spark, log, tmp_path, monkeypatch, job):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 30)
    found = JOBS[job](log, inputs.coded_actions(spark, str(tmp_path)), tmp_path)
    assert ", 34), REPARTITION_BY_NUM" in plan(found)


def test_tasks_follow_the_rows_of_pair_counts(spark, log, tmp_path, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 30)
    table = PairCountTable(spark, f"{tmp_path}/pairs")
    table.merge_dates(inputs.coded_actions(spark, str(tmp_path)))
    assert ", 34), REPARTITION_BY_NUM" in plan(table.read())
    assert table.read().count() == 1000


def test_tasks_follow_the_rows_of_stored_visits(spark, log, tmp_path, monkeypatch):
    """Also where one visit holds most rows. An unknown user has visits too."""
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 30)
    coded = inputs.coded_actions(spark, str(tmp_path)).selectExpr("nullif(user_id, 3) user_id", "* except (user_id)")
    table = VisitTable(spark, f"{tmp_path}/visits")
    for number in (0, 1):
        table.update(coded.where(f"item_id % 2 = {number}"), number)
    found = table.read()
    assert plan(found).count("REPARTITION_BY_NUM") == 2 and "ENSURE_REQUIREMENTS" not in plan(found)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, sessions.user_sessions(coded).collect()), key=str)
    assert found.count() == 7
