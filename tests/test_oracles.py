"""Each job against an independent DuckDB formulation of the same result, on the sf0.01
tables and on the odd-data tables (NULLs, repeated rows, repeated keys)."""

import pytest

from basketflow.plans import feature_jobs as FJ
from basketflow.plans import features_sql as FS
from basketflow.plans import ingest as IN
from basketflow.plans import ingest_sql as IS
from basketflow.plans import report_suite as RS
from basketflow.plans import reports_sql as RQ
from basketflow.plans import training as TR
from basketflow.streaming import jobs as ST
from basketflow.streaming import streaming_sql as SS
from basketflow.streaming import upsert as UP
from tests.compare import assert_same_rows, duck

CASES = [
    ("daily_pv", RS.daily_pv_report, RQ.DAILY_PV_SQL),
    ("daily_uv", RS.daily_uv_report, RQ.DAILY_UV_SQL),
    ("hourly_pv", RS.hourly_pv_report, RQ.HOURLY_PV_SQL),
    ("hourly_uv", RS.hourly_uv_report, RQ.HOURLY_UV_SQL),
    ("distinct_on_day", RS.distinct_on_day_report, RQ.DISTINCT_ON_DAY_SQL),
    ("behavior_hourly_pv", RS.behavior_hourly_pv_report, RQ.BEHAVIOR_HOURLY_PV_SQL),
    ("behavior_totals", RS.behavior_totals_report, RQ.BEHAVIOR_TOTALS_SQL),
    ("behavior_totals_on_day", RS.behavior_totals_on_day_report, RQ.BEHAVIOR_TOTALS_ON_DAY_SQL),
    ("user_daily_behavior", RS.user_daily_behavior_report, RQ.USER_DAILY_BEHAVIOR_SQL),
    ("user_daily_buys", RS.user_daily_buys_report, RQ.USER_DAILY_BUYS_SQL),
    ("daily_buys", RS.daily_buys_report, RQ.DAILY_BUYS_SQL),
    ("user_buy_ranking", RS.user_buy_ranking_report, RQ.USER_BUY_RANKING_SQL),
    ("repurchase_same_day", RS.repurchase_same_day_report, RQ.REPURCHASE_SAME_DAY_SQL),
    ("repurchase_multi_day", RS.repurchase_multi_day_report, RQ.REPURCHASE_MULTI_DAY_SQL),
    ("conversion_rates", RS.conversion_rates_report, RQ.CONVERSION_RATES_SQL),
    ("daily_conversion_rates", RS.daily_conversion_rates_report, RQ.DAILY_CONVERSION_RATES_SQL),
    ("hourly_conversion", RS.hourly_conversion_report, RQ.HOURLY_CONVERSION_SQL),
    ("top_items_by_buys_daily", RS.top_items_by_buys_daily_report, RQ.TOP_ITEMS_BY_BUYS_DAILY_SQL),
    ("top_categories_by_buys", RS.top_categories_by_buys_report, RQ.TOP_CATEGORIES_BY_BUYS_SQL),
    ("new_vs_returning_daily_uv", RS.new_vs_returning_daily_uv_report, RQ.NEW_VS_RETURNING_DAILY_UV_SQL),
    ("daily_funnel", RS.daily_funnel_report, RQ.DAILY_FUNNEL_SQL),
    ("user_retention_daily", RS.user_retention_daily_report, RQ.USER_RETENTION_DAILY_SQL),
    ("parse_event_time", IN.parse_event_time_job, RQ.PARSE_EVENT_TIME_SQL),
    ("prepare_action_log", FJ.prepare_action_log_job, FS.PREPARE_ACTION_LOG_SQL),
    ("build_purchase_labels", FJ.build_purchase_labels_job, FS.BUILD_PURCHASE_LABELS_SQL),
    ("user_feature_job", FJ.user_feature_job, FS.USER_FEATURE_JOB_SQL),
    ("item_feature_job", FJ.item_feature_job, FS.ITEM_FEATURE_JOB_SQL),
    ("pair_feature_job", FJ.pair_feature_job, FS.PAIR_FEATURE_JOB_SQL),
    ("category_feature_job", FJ.category_feature_job, FS.CATEGORY_FEATURE_JOB_SQL),
    ("pair_category_share_job", FJ.pair_category_share_job, FS.PAIR_CATEGORY_SHARE_JOB_SQL),
    ("cross_feature_job", FJ.cross_feature_job, FS.CROSS_FEATURE_JOB_SQL),
    ("item_category_share", FJ.item_category_share_job, FS.ITEM_CATEGORY_SHARE_SQL),
    ("user_conversion", FJ.user_conversion_job, FS.USER_CONVERSION_SQL),
    ("user_daily_stats", FJ.user_daily_stats_job, FS.USER_DAILY_STATS_SQL),
    ("item_daily_stats", FJ.item_daily_stats_job, FS.ITEM_DAILY_STATS_SQL),
    ("pair_latest_per_behavior", FJ.pair_latest_per_behavior_job, FS.PAIR_LATEST_PER_BEHAVIOR_SQL),
    ("pair_sibling_recency_gap", FJ.pair_sibling_recency_gap_job, FS.PAIR_SIBLING_RECENCY_GAP_SQL),
    ("user_category_affinity", FJ.user_category_affinity_job, FS.USER_CATEGORY_AFFINITY_SQL),
    ("select_model_features", TR.select_model_features_job, FS.SELECT_MODEL_FEATURES_SQL),
    ("scale_model_features", TR.scale_model_features_job, FS.SCALE_MODEL_FEATURES_SQL),
    ("label_balance", FJ.label_balance_job, FS.LABEL_BALANCE_SQL),
    ("threshold_metrics", TR.threshold_metrics_job, FS.THRESHOLD_METRICS_SQL),
    ("ingest_behavior_log", IN.ingest_behavior_log, IS.INGEST_BEHAVIOR_LOG_SQL),
    ("ingest_item_catalog", IN.ingest_item_catalog, IS.INGEST_ITEM_CATALOG_SQL),
    ("convert_log_to_columnar", IN.convert_log_to_columnar, IS.CONVERT_LOG_TO_COLUMNAR_SQL),
    ("bucket_behavior_log", IN.bucket_behavior_log, IS.BUCKET_BEHAVIOR_LOG_SQL),
    ("action_log_quality_report", IN.action_log_quality_report_job, IS.ACTION_LOG_QUALITY_REPORT_SQL),
    ("catalog_coverage", IN.catalog_coverage_job, IS.CATALOG_COVERAGE_SQL),
    ("approx_top_items", IN.approx_top_items_job, IS.APPROX_TOP_ITEMS_SQL),
    ("stream_ingest_action_log", ST.stream_ingest_action_log, FS.PREPARE_ACTION_LOG_SQL),
    ("stream_ingest_log_lines", ST.stream_ingest_log_lines, IS.INGEST_BEHAVIOR_LOG_SQL),
    ("stream_daily_pv_uv", ST.stream_daily_pv_uv, SS.STREAM_DAILY_PV_UV_SQL),
    ("stream_hourly_behavior_counts", ST.stream_hourly_behavior_counts, SS.STREAM_HOURLY_BEHAVIOR_COUNTS_SQL),
    ("stream_user_latest_activity", ST.stream_user_latest_activity, SS.STREAM_USER_LATEST_ACTIVITY_SQL),
    ("upsert_pair_counts_daily", UP.upsert_pair_counts_daily, SS.UPSERT_PAIR_COUNTS_DAILY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001).toPandas(), duck(sql, sf001))


ODD_CASES = [c for c in CASES if not c[0].startswith("stream_")]


@pytest.mark.parametrize("name,job,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir).toPandas(), duck(sql, odd_dir))


def test_repurchase_interval_against_reference_sql(spark, sf001):
    got = RS.item_repurchase_interval_report(spark, sf001).toPandas()
    assert_same_rows(got, duck(RQ.ITEM_REPURCHASE_INTERVAL_SQL, sf001))
