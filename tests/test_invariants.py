"""Laws the results must obey on the generated tables, whatever the exact values."""

import pytest
from pyspark.sql import functions as F

from basketflow.operators import features as FT
from basketflow.operators import reports as R
from basketflow.operators.matrix import feature_matrix
from basketflow.operators.prepare import dedupe_item_catalog, history_slice, purchase_labels
from basketflow.plans.inputs import coded_actions, hourly_log
from basketflow.schema import F12, F13, F17, F18
from basketflow.sources.tables import load_table

DAY = "2017-12-02"


@pytest.fixture(scope="module")
def log(spark, sf001):
    return coded_actions(spark, sf001)


@pytest.fixture(scope="module")
def facts(log):
    return FT.event_facts(history_slice(log, DAY))


def test_page_views_sum_to_rows_and_bound_visitors(spark, sf001):
    hourly = hourly_log(spark, sf001)
    pv = R.daily_pv(hourly)
    assert pv.agg(F.sum("pv")).first()[0] == hourly.count()
    joined = pv.join(R.daily_uv(hourly), pv["date"].eqNullSafe(R.daily_uv(hourly)["date"]))
    assert joined.where(F.col("uv") > F.col("pv")).count() == 0


def test_shares_sum_to_one_per_group(spark, sf001, facts):
    catalog = dedupe_item_catalog(load_table(spark, sf001, "item_catalog"))
    share = FT.pair_category_share(facts, catalog)
    sums = share.groupBy("user_id", "item_category").agg(*[F.sum(c).alias(c) for c in F12])
    for c in F12:
        assert sums.where(F.col(c).isNotNull() & (F.abs(F.col(c) - 1) > 1e-9)).count() == 0
    cat_share = FT.item_category_share(FT.item_category_block(facts), FT.category_block(facts))
    sums = cat_share.groupBy("item_category").agg(*[F.sum(c).alias(c) for c in F18])
    for c in F18:
        assert sums.where(F.col(c).isNotNull() & (F.abs(F.col(c) - 1) > 1e-9)).count() == 0


def test_cross_features_laws(facts):
    cross = FT.cross_features(FT.pair_block(facts), FT.user_block(facts), FT.item_stats(FT.item_category_block(facts)))
    for c in F13:
        assert cross.where(F.col(c) > 0).count() == 0
    sums = cross.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in F17])
    for c in F17:
        assert sums.where(F.col(c).isNotNull() & (F.abs(F.col(c) - 1) > 1e-9)).count() == 0


def test_pair_newest_event_sets_at_most_one_time(facts):
    from basketflow.schema import F8

    p = FT.pair_block(facts)
    set_count = sum(F.col(c).isNotNull().cast("int") for c in F8)
    assert p.where(set_count > 1).count() == 0


def test_matrix_has_one_row_per_label(log):
    assert feature_matrix(log, DAY).count() == purchase_labels(log, DAY).count()


def test_rows_on_or_after_the_target_day_change_no_feature(spark, log):
    later = log.where(F.col("date") >= F.lit(DAY).cast("date"))
    moved = later.withColumn("behavior_type", (F.col("behavior_type") + 1) % 5).withColumn("user_id", F.col("user_id") + 1)
    changed = log.where(~(F.col("date") >= F.lit(DAY).cast("date")) | F.col("date").isNull()).unionByName(moved)
    for block in (FT.user_block, FT.pair_block, FT.category_block, FT.item_category_block):
        a = block(FT.event_facts(history_slice(log, DAY)))
        b = block(FT.event_facts(history_slice(changed, DAY)))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
