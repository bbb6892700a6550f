"""Physical-plan properties that matter at scale: filters and columns reach the scan, the
matrix needs four joins and no Cartesian product, no Python runs per row, and top-k
reports limit rows per task before their shuffle."""

import re

import pytest

from basketflow.operators import features as FT
from basketflow.operators import reports as R
from basketflow.operators.matrix import feature_matrix
from basketflow.operators.prepare import dedupe_item_catalog, history_slice
from basketflow.plans.inputs import coded_actions, hourly_log
from basketflow.sources.tables import load_table

DAY = "2017-12-02"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_slow_paths(text: str) -> None:
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in text, node


def test_history_bound_and_columns_reach_the_scan(spark, sf001):
    df = FT.user_block(FT.event_facts(history_slice(coded_actions(spark, sf001, until=DAY), DAY)))
    text = plan(df)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(timestamp,\d+\)", text)
    read = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "item_id" not in read and "item_category" not in read


def test_matrix_joins_each_block_once(spark, sf001):
    log = coded_actions(spark, sf001, until="2017-12-03")
    base = FT.fact_base(history_slice(log, DAY))
    text = plan(feature_matrix(log, DAY, base=base))
    joins = re.findall(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)", text)
    assert len(joins) == 4
    assert_no_slow_paths(text)


def test_group_relative_features_use_no_collected_lists(spark, sf001):
    facts = FT.event_facts(history_slice(coded_actions(spark, sf001, until=DAY), DAY))
    catalog = dedupe_item_catalog(load_table(spark, sf001, "item_catalog"))
    for df in (FT.pair_sibling_recency_gap(facts, catalog), FT.pair_category_share(facts, catalog)):
        text = plan(df)
        assert "collect_list" not in text and "collect_set" not in text
        assert_no_slow_paths(text)


def test_top_items_limit_rows_per_task_before_the_shuffle(spark, sf001):
    text = plan(R.top_items_by_buys_daily(hourly_log(spark, sf001)))
    assert "WindowGroupLimit" in text
    assert_no_slow_paths(text)


@pytest.mark.parametrize("report", [R.daily_uv, R.hourly_pv, R.user_daily_behavior, R.new_vs_returning_daily_uv])
def test_reports_stay_in_the_jvm(spark, sf001, report):
    assert_no_slow_paths(plan(report(hourly_log(spark, sf001))))


def test_category_affinity_limits_rows_per_user_before_the_shuffle(spark, sf001):
    hist = history_slice(coded_actions(spark, sf001, until=DAY), DAY)
    text = plan(FT.user_category_affinity(hist))
    assert "WindowGroupLimit" in text
    assert_no_slow_paths(text)
