"""Streams fed in several arrivals with restarts in between: the final stored results must
equal the batch computation over all rows, with nothing lost or counted twice."""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from basketflow.operators.prepare import prepare_action_log
from basketflow.operators.sessions import user_sessions
from basketflow.plans.ingest import landing_rows, quarantine, typed_log
from basketflow.sources.tables import load_table
from basketflow.streaming import jobs as ST
from basketflow.streaming import sources, visits
from basketflow.streaming.upsert import PairCountTable, upsert_pair_counts_daily
from basketflow.workspace import storage_root


def _arrivals(df, parts=3):
    """Splits ``df`` into ``parts`` disjoint arrivals (repeated rows stay together)."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    return [df.where(bucket == i) for i in range(parts)]


def _feed_and_restart(spark, table, start):
    """Appends each arrival to a fresh source folder and (re)starts the stream after each,
    then once more with nothing new."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    for part in _arrivals(table):
        part.write.mode("append").parquet(src)
        for q in start(src):
            ST.run_to_end(q)
    for q in start(src):
        ST.run_to_end(q)


def _same(a, b):
    """Equal as multisets of rows (NULL equal to NULL)."""
    b = b.toDF(*a.columns)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def actions(spark, sf001):
    return load_table(spark, sf001, "user_actions")


def test_ingest_actions_survives_restarts(spark, actions):
    root = tempfile.mkdtemp(prefix="stream-")
    _feed_and_restart(spark, actions, lambda src: [ST.ingest_actions_stream(
        spark, src, f"{root}/log", f"{root}/ckpt", max_files_per_trigger=2)])
    got = spark.read.parquet(f"{root}/log").select(*ST.CODED_COLUMNS)
    _same(got, prepare_action_log(actions).select(*ST.CODED_COLUMNS))


def test_ingest_lines_survives_restarts(spark, sf001):
    lines = load_table(spark, sf001, "log_lines")
    root = tempfile.mkdtemp(prefix="stream-")
    _feed_and_restart(spark, lines, lambda src: [ST.ingest_lines_stream(spark, src, f"{root}/log", f"{root}/ckpt")])
    batch = landing_rows(lines)
    _same(typed_log(spark, f"{root}/log"), batch.where("quality = 'good'").select(*typed_log(spark, f"{root}/log").columns))
    _same(quarantine(spark, f"{root}/log"), batch.where("quality = 'quarantine'").select("line"))


def test_daily_pv_uv_survives_restarts(spark, actions, monkeypatch):
    monkeypatch.setattr(sources, "FOLD_AFTER", 2)
    root = tempfile.mkdtemp(prefix="stream-")
    _feed_and_restart(spark, actions, lambda src: [ST.daily_pv_uv_stream(spark, src, root, max_files_per_trigger=4)])
    assert glob.glob(f"{root}/visits/snapshots/*")
    coded = prepare_action_log(actions).where("epoch_s IS NOT NULL")
    expected = coded.groupBy("date").agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv"))
    _same(ST.read_daily_pv_uv(spark, root), expected.select("date", "pv", "uv"))


@pytest.mark.parametrize("fold_after", [2, 20])
def test_hourly_counts_and_user_activity_survive_restarts(spark, actions, monkeypatch, fold_after):
    monkeypatch.setattr(sources, "FOLD_AFTER", fold_after)
    root = tempfile.mkdtemp(prefix="stream-")
    _feed_and_restart(spark, actions, lambda src: [
        ST.hourly_behavior_stream(spark, src, f"{root}/hourly"),
        ST.user_latest_activity_stream(spark, src, f"{root}/users"),
    ])
    coded = prepare_action_log(actions)
    timed = coded.where("epoch_s IS NOT NULL")
    hourly = ST.read_hourly_behavior_counts(spark, f"{root}/hourly")
    expected_hourly = timed.groupBy(
        F.window(F.timestamp_seconds("epoch_s"), "1 hour").start.alias("window_start"), "behavior_type"
    ).agg(F.count(F.lit(1)).alias("events"))
    _same(hourly, expected_hourly)
    users = ST.read_user_latest_activity(spark, f"{root}/users")
    b, e = F.col("behavior_type"), F.col("epoch_s")
    expected = coded.groupBy("user_id").agg(
        *[F.max(F.when(b == k, e)) for k in (1, 2, 3, 4)], F.max(e), F.count(F.lit(1))
    )
    _same(users, expected)
    table = ST.KeyedDeltaTable(spark, f"{root}/users/users", ["user_id"])
    table.compact(ST.USER_ACTIVITY_COLUMNS)
    _same(table.read(ST.USER_ACTIVITY_COLUMNS), expected)


def test_a_batch_repeated_after_folding_counts_once(spark, monkeypatch):
    """A stream that stopped after it had folded the earlier batches folds and writes again."""
    monkeypatch.setattr(sources, "FOLD_AFTER", 2)
    log = sources.IncrementLog(spark, tempfile.mkdtemp(prefix="increments-"), ["k"], ["n"], "k long, n long")
    assert log.read().collect() == []
    for number in (0, 1, 2, 2, 3, 4, 4):
        log.write(spark.createDataFrame([(1, 10**number), (None, 1)], "k long, n long"), number)
    assert sorted(map(tuple, log.read().collect()), key=str) == [(1, 11111), (None, 5)]


def test_pair_merge_is_idempotent_and_order_free(spark, actions):
    coded = prepare_action_log(actions)
    dates = sorted(r[0] for r in coded.where("epoch_s IS NOT NULL").select("date").distinct().collect())
    forward = PairCountTable(spark, tempfile.mkdtemp(prefix="pairs-"))
    for d in dates[:5]:
        forward.merge_date(coded, d)
    forward.merge_dates(coded, dates[5:])
    forward.merge_date(coded, dates[0])
    backward = PairCountTable(spark, tempfile.mkdtemp(prefix="pairs-"))
    backward.merge_dates(coded, list(reversed(dates)))
    _same(forward.read(), backward.read())
    assert forward.read().count() == coded.where("epoch_s IS NOT NULL").select("user_id", "item_id").distinct().count()


def test_pair_table_compaction_keeps_totals(spark, actions):
    coded = prepare_action_log(actions)
    dates = sorted(r[0] for r in coded.where("epoch_s IS NOT NULL").select("date").distinct().collect())
    full = PairCountTable(spark, tempfile.mkdtemp(prefix="pairs-"))
    full.merge_dates(coded)
    table = PairCountTable(spark, tempfile.mkdtemp(prefix="pairs-"))
    half = len(dates) // 2
    table.merge_dates(coded, dates[:half])
    table.compact()
    table.merge_dates(coded, dates[half - 3:])      # overlaps dates already in the snapshot
    table.merge_date(coded, dates[0])
    _same(table.read(), full.read())
    table.compact()
    _same(table.read(), full.read())


def test_late_visits_count(spark, actions):
    """Rows of one day that arrive in two batches, the second long after younger rows."""
    root, src = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="stream-src-")
    for part in (actions.where("user_id % 3 > 0"), actions.where("user_id % 3 = 0 or item_id % 2 = 0")):
        part.write.mode("append").parquet(src)
        ST.run_to_end(ST.daily_pv_uv_stream(spark, src, root))
    coded = prepare_action_log(spark.read.parquet(src)).where("epoch_s is not null")
    expected = coded.groupBy("date").agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv"))
    _same(ST.read_daily_pv_uv(spark, root), expected.select("date", "pv", "uv"))


def test_stored_pair_table_has_one_row_per_pair(spark, sf001):
    upsert_pair_counts_daily(spark, sf001)
    (snapshot,) = glob.glob(f"{storage_root(spark)}/basketflow/pair_counts-*/snapshots/*/pairs")[-1:]
    stored = spark.read.parquet(snapshot)
    assert stored.count() == stored.select("user_id", "item_id").distinct().count() > 0


def test_visits_follow_late_rows_restarts_and_repeated_batches(spark, actions, monkeypatch):
    monkeypatch.setattr(sources, "FOLD_AFTER", 2)
    expected = user_sessions(prepare_action_log(actions))
    root = tempfile.mkdtemp(prefix="stream-")
    _feed_and_restart(spark, actions, lambda src: [visits.user_sessions_stream(spark, src, root, max_files_per_trigger=4)])
    _same(visits.VisitTable(spark, f"{root}/visits").read(), expected)

    # Batches by hash, each given twice, as after a stop before the stream noted that it was done.
    table = visits.VisitTable(spark, tempfile.mkdtemp(prefix="visits-"))
    for number, part in enumerate(_arrivals(actions)):
        for _ in range(2):
            table.update(prepare_action_log(part).where("epoch_s is not null"), number)
    _same(table.read(), expected)


def test_a_late_row_joins_two_visits(spark):
    table = visits.VisitTable(spark, tempfile.mkdtemp(prefix="visits-"))
    schema = "user_id long, item_id long, behavior_type int, epoch_s long"
    batches = [[(1, 7, 1, 0), (1, 7, 4, 3000), (1, 8, 1, 9000)], [(2, 7, 1, 5)], [(1, 9, 3, 1500)], [(1, 9, 3, -1800)]]
    for number, rows in enumerate(batches):
        table.update(spark.createDataFrame(rows, schema), number)
    assert sorted(map(tuple, table.read().collect())) == [
        (1, -1800, 3000, 4, 2, 1, 0, 2, 1), (1, 9000, 9000, 1, 1, 1, 0, 0, 0), (2, 5, 5, 1, 1, 1, 0, 0, 0),
    ]
