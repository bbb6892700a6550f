"""Values at the edges of what the jobs accept: line ends, quotes, placeholders, tiny variances."""

import datetime as dt
import random

import pytest

from basketflow.functions.codes import hour_text_parts
from basketflow.operators.evaluation import feature_correlation, threshold_metrics
from basketflow.operators.reports import item_repurchase_interval, user_retention_daily
from basketflow.sources.feature_store import FeatureStore
from basketflow.sources.text import parse_log_lines, read_behavior_log

GOOD = ["1", "2", "1", "g", "7", "2014-12-12 10"]


@pytest.mark.parametrize("end", ["\r", "\n", "\u0085", "\u2028"])
def test_fields_with_line_ends_are_bad(spark, end):
    lines = ["\t".join(GOOD)]
    lines += ["\t".join([*GOOD[:k], GOOD[k] + end, *GOOD[k + 1 :]]) for k in (0, 1, 2, 4)]
    lines.append("\t".join(GOOD) + "\r" + end)
    parsed = parse_log_lines(spark.createDataFrame([(line,) for line in lines], "line string"))
    assert [r.good for r in parsed.collect()] == [True] + [False] * 5


def test_event_times_with_unicode_line_ends_are_invalid(spark):
    times = spark.createDataFrame([("2014-12-12 10",), ("2014-12-12 10\u0085",), ("2014-12-12 10\u2028",)], "time string")
    assert [r.d is not None for r in times.select(hour_text_parts("time")[0].alias("d")).collect()] == [True, False, False]


def test_quotes_are_ordinary_characters(spark, tmp_path):
    (tmp_path / "log.tsv").write_text("\t".join([*GOOD[:3], '"g', *GOOD[4:]]) + "\n" + "\t".join(GOOD) + "\n")
    assert [r.user_geohash for r in read_behavior_log(spark, str(tmp_path)).collect()] == ['"g', "g"]


def test_thresholds_are_exact_for_many_scores(spark):
    rng = random.Random(1)
    rows = [(round(rng.random(), 3), int(rng.random() < 0.3)) for _ in range(4000)]
    table = threshold_metrics(spark.createDataFrame(rows, "score double, label int"), "score")
    assert "SinglePartition" not in table.drop("f1")._jdf.queryExecution().executedPlan().toString().split("Window")[-1]
    found = table.collect()
    assert [r.threshold for r in found] == sorted({s for s, _ in rows}, reverse=True)
    positives = sum(label for _, label in rows)
    for row in found[::50]:
        taken = [label for score, label in rows if score >= row.threshold]
        assert (row.precision, row.recall) == pytest.approx((sum(taken) / len(taken), sum(taken) / positives))


def test_correlation_of_large_constants_and_tiny_variances(spark):
    rows = [(1511452.8, 3 + 1e-7 * k, float(k)) for k in range(50)]
    found = feature_correlation(spark, spark.createDataFrame(rows, "c double, tiny double, k double"), ["c", "tiny", "k"])
    assert {(r.column_a, r.column_b): r.pearson and round(r.pearson, 4) for r in found.collect()} == {
        ("c", "tiny"): None, ("c", "k"): None, ("tiny", "k"): 1.0,
    }


def test_unknown_dates_and_days_after_the_log_do_not_count(spark):
    day = dt.date(2014, 12, 1)
    log = spark.createDataFrame(
        [(u, 5, 4, d) for u, d in [(1, dt.date(1970, 1, 1)), (1, day), (1, day + dt.timedelta(1)), (2, day + dt.timedelta(1))]],
        "user_id long, item_id long, behavior_type int, date date",
    )
    found = [(r.first_date, r.users, r.day1_users, r.day1_share, r.day3_users) for r in user_retention_daily(log).collect()]
    assert found == [(day, 1, 1, 1.0, None), (day + dt.timedelta(1), 1, None, None, None)]
    assert [(r.repeats, r.mean_days) for r in item_repurchase_interval(log).collect()] == [(1, 1.0)]


def test_tables_of_another_source_are_rebuilt(spark, tmp_path):
    for source, count, built in (("a", 3, True), ("a", 4, False), ("b", 5, True)):
        store = FeatureStore(spark, str(tmp_path), source=source)
        assert store.build({"t": lambda: spark.range(count)}) == [("t", built)]
        assert store.load("t").count() == (3 if source == "a" else 5)
