"""The clean action log and the visits against reference SQL, and their laws on small made-up rows."""

import pytest

from basketflow.operators.sessions import user_sessions
from basketflow.plans import activity_jobs as AJ
from basketflow.plans import activity_sql as SQL
from basketflow.sources.tables import load_table
from tests.compare import assert_same_rows, duck

CASES = [(AJ.clean_action_log, SQL.CLEAN_ACTION_LOG_SQL), (AJ.user_sessions_job, SQL.USER_SESSIONS_SQL)]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001).toPandas(), duck(sql, sf001))


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir).toPandas(), duck(sql, odd_dir))


def test_every_row_is_clean_or_quarantined(spark, sf001, tmp_path):
    actions = load_table(spark, sf001, "user_actions")
    actions = actions.unionByName(actions.limit(1).selectExpr("*", "explode(sequence(1, 25000)) as n").drop("n"))
    clean, quarantine = AJ.store_clean_log(spark, actions, str(tmp_path / "first"))
    assert clean.count() + quarantine.count() == actions.count()
    again, none = AJ.store_clean_log(spark, clean, str(tmp_path / "second"))
    assert again.count() == clean.count() and none.count() == 0


def test_first_reason_that_applies(spark, tmp_path):
    day = 1511568000  # 2017-11-25 00:00 UTC
    rows = [
        (1, 1, None, "PV", None), (2, 1, None, "PV", day - 1), (3, 1, None, "pv ", day), (4, 1, None, "pv", day),
        (5, 1, 1, "pv", day + 9 * 86400), (6, 1, 1, "buy", day + 9 * 86400 - 1), (6, 1, 1, "buy", day + 9 * 86400 - 1),
        (7, 1, 1, None, day),
    ]
    actions = spark.createDataFrame(
        rows, "user_id long, item_id long, item_category long, behavior_type string, timestamp long"
    )
    clean, quarantine = AJ.store_clean_log(spark, actions, str(tmp_path))
    assert [r.user_id for r in clean.collect()] == [6]
    assert {r.user_id: r.reason for r in quarantine.collect()} == {
        1: "null_timestamp", 2: "time_outside_span", 3: "unknown_behavior", 4: "null_category",
        5: "time_outside_span", 6: "repeated_row", 7: "unknown_behavior",
    }


def test_visits_cross_hours_and_midnight(spark):
    # Exactly the gap doesn't split a visit; one second more does.
    times = [86400 - 1800, 86400, 86400 + 1800, 86400 + 3601, 86400 + 5401, 86400 + 5401, 86400 + 9000, -5]
    log = spark.createDataFrame([(1, 1, 1, t) for t in times], "user_id long, item_id long, behavior_type int, epoch_s long")
    got = {(r.session_start, r.session_end, r.events) for r in user_sessions(log).collect()}
    assert got == {(-5, -5, 1), (84600, 88200, 3), (90001, 91801, 3), (95400, 95400, 1)}
