"""Jobs over tables without rows return none, or NULLs where there is always a row."""

import pytest

from basketflow.plans import ingest, purchase_jobs, training
from basketflow.streaming import upsert

JOBS = [
    ingest.ingest_behavior_log,
    upsert.upsert_pair_counts_daily,
    training.scale_model_features_job,
    purchase_jobs.items_bought_together,
    purchase_jobs.bought_instead,
    purchase_jobs.item_purchase_funnel,
    purchase_jobs.repurchase_survival,
    purchase_jobs.visitor_overlap,
    purchase_jobs.conversion_rate_intervals,
    purchase_jobs.backtest_next_day_purchases,
    purchase_jobs.recommend_items,
]


@pytest.fixture(scope="module")
def empty_dir(spark, sf001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("user_actions", "behavior_log", "log_lines", "item_catalog"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_rows(spark, sf001, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_correlations_without_rows_are_unknown(spark, empty_dir):
    found = training.feature_correlation_job(spark, empty_dir).collect()
    assert found and all(row.pearson is None for row in found)
