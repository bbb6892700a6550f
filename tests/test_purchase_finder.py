"""The purchase finder on held-out pairs."""

from basketflow.operators.evaluation import classification_metrics
from basketflow.plans.feature_jobs import build_feature_matrix
from basketflow.plans.training import train_purchase_finder_job
from tests.compare import sf_dir


def test_finds_more_buyers_than_the_cart_rule(spark):
    data_dir = sf_dir("sf0.1")
    scored = train_purchase_finder_job(spark, data_dir)
    matrix = build_feature_matrix(spark, data_dir).select("user_id", "item_id", "ui2_cart_cnt")
    rule = scored.join(matrix, ["user_id", "item_id"]).selectExpr("label", "double(ui2_cart_cnt > 0) as prediction")
    assert rule.count() == scored.count()
    assert classification_metrics(scored).first().f1 > classification_metrics(rule).first().f1 > 0
    hits, misses = (scored.where(f"prediction = {p}").selectExpr("min(probability)", "max(probability)").first() for p in (1, 0))
    assert hits[0] > misses[1]


def test_runs_on_odd_rows(spark, odd_dir):
    assert train_purchase_finder_job(spark, odd_dir).where("probability between 0 and 1").count() > 0
