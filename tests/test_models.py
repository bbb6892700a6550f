"""Models, sampling and metrics: learning a planted signal, repeatable sampling and
splitting, the scaler and PCA against NumPy, and threshold metrics on a known input."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from basketflow.operators import evaluation as EV
from basketflow.operators import models as M

FEATURES = [f"x{i}" for i in range(12)]


@pytest.fixture(scope="module")
def planted(spark):
    """2000 synthetic rows: three features carry the label, one is constant, eight are noise."""
    df = spark.range(2000).select(
        F.col("id").alias("user_id"), (F.col("id") * 7).alias("item_id"), (F.col("id") % 2).cast("double").alias("label")
    )
    cols = {
        "x0": 10 * F.col("label") + F.col("user_id") % 3,
        "x1": 10 * F.col("label") + F.col("user_id") % 5,
        "x2": 10 * F.col("label") + F.col("user_id") % 7,
        "x3": F.lit(1.0),
    }
    for i in range(8):
        cols[f"x{4 + i}"] = F.pmod(F.xxhash64("user_id", F.lit(i)), F.lit(100))
    return df.withColumns({k: v.cast("double") for k, v in cols.items()})


@pytest.mark.parametrize("make", [
    lambda: M.logistic_pipeline(FEATURES),
    lambda: M.logistic_pca_pipeline(FEATURES),
    lambda: M.random_forest_pipeline(FEATURES),
    lambda: M.gbt_pipeline(FEATURES),
], ids=["logistic", "logistic_pca", "random_forest", "gbt"])
def test_classifiers_learn_a_planted_signal(planted, make, tmp_path):
    split = M.train_test_split(planted)
    model, scored = M.fit_and_score(make(), split)
    metrics = EV.classification_metrics(scored).first()
    assert metrics["f1"] > 0.95
    model.write().overwrite().save(str(tmp_path / "m"))
    again = M.score(PipelineModel.load(str(tmp_path / "m")), split.where("part = 'test'").drop("part"))
    assert sorted(scored.collect()) == sorted(again.collect())


def test_sampling_and_split_do_not_depend_on_partitioning(planted):
    a = M.train_test_split(M.downsample_negatives(planted, 0.3))
    b = M.train_test_split(M.downsample_negatives(planted.repartition(13), 0.3))
    key = ["user_id", "item_id", "part"]
    assert sorted(a.select(*key).collect()) == sorted(b.select(*key).collect())


def test_sampling_keeps_positives_and_about_the_fraction_of_negatives(planted):
    kept = M.downsample_negatives(planted, 0.07)
    n0 = planted.where("label = 0").count()
    k = kept.where("label = 0").count()
    assert kept.where("label = 1").count() == planted.where("label = 1").count()
    assert abs(k - 0.07 * n0) <= 4 * np.sqrt(0.0651 * n0) + 1


def test_split_is_independent_of_the_sample(planted):
    sampled = M.train_test_split(M.downsample_negatives(planted, 0.5))
    n = sampled.count()
    t = sampled.where("part = 'train'").count()
    assert abs(t - 0.7 * n) <= 4 * np.sqrt(0.21 * n) + 1


def test_scaler_and_pca_match_numpy(planted):
    scaled = M.scale_features(planted.select("user_id", "item_id", "label", *FEATURES), FEATURES)
    x = np.array(planted.select(*FEATURES).orderBy(F.monotonically_increasing_id()).collect(), dtype=float)
    sd = x.std(axis=0, ddof=1)
    expected = np.where(sd > 0, x / np.where(sd > 0, sd, 1), 0.0)
    got = np.array(scaled.select(*FEATURES).collect(), dtype=float)
    assert np.allclose(np.sort(got, axis=0), np.sort(expected, axis=0))
    proj = M.pca_project(scaled, FEATURES)
    pcs = np.array(proj.select("pc1", "pc2", "pc3", "pc4").collect(), dtype=float)
    cov = np.cov(expected, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:4]]
    ref = expected @ top
    for j in range(4):
        a, b = np.sort(pcs[:, j]), np.sort(ref[:, j])
        assert np.allclose(a, b, atol=1e-6) or np.allclose(a, np.sort(-ref[:, j]), atol=1e-6)
    assert pcs[:, 0].var() >= pcs[:, 1:].var(axis=0).max()


def test_threshold_metrics_on_a_known_input(spark):
    scored = spark.createDataFrame(
        [(1.0, 1), (1.0, 1), (1.0, 0), (0.0, 1), (0.0, 1), (0.0, 0), (0.0, 0), (0.0, 0)], "prediction double, label int"
    )
    got = {r["threshold"]: r for r in EV.threshold_metrics(scored).collect()}
    assert round(got[1.0]["precision"], 6) == 0.666667 and got[1.0]["recall"] == 0.5
    assert round(got[1.0]["f1"], 6) == 0.571429
    assert got[0.0]["precision"] == 0.5 and got[0.0]["recall"] == 1.0 and round(got[0.0]["f1"], 6) == 0.666667


def test_classification_metrics_are_zero_when_nothing_is_predicted(spark):
    scored = spark.createDataFrame([(0.0, 1), (0.0, 0)], "prediction double, label int")
    m = EV.classification_metrics(scored).first()
    assert (m["precision"], m["recall"], m["f1"], m["test_rows"]) == (0.0, 0.0, 0.0, 2)


def test_profile_and_correlation_against_pandas(spark, planted):
    pdf = planted.select(*FEATURES).toPandas()
    prof = {r["column"]: r for r in EV.profile_columns(planted, FEATURES).collect()}
    for c in FEATURES:
        assert prof[c]["count"] == 2000 and prof[c]["nulls"] == 0
        assert np.isclose(prof[c]["mean"], pdf[c].mean())
        n = len(pdf)
        ranks = np.sort(pdf[c].to_numpy())
        lo, hi = np.searchsorted(ranks, prof[c]["median"], "left"), np.searchsorted(ranks, prof[c]["median"], "right")
        assert lo <= 0.5 * n + 0.01 * n and hi >= 0.5 * n - 0.01 * n
    corr = {(r["column_a"], r["column_b"]): r["pearson"] for r in EV.feature_correlation(spark, planted, FEATURES).collect()}
    assert len(corr) == 66
    assert corr[("x0", "x3")] is None
    assert np.isclose(corr[("x0", "x1")], pdf["x0"].corr(pdf["x1"]))


def test_feature_positions_name_the_model_features():
    from basketflow.schema import F8, MATRIX_FEATURES, MODEL_FEATURES

    names = [c for c in MATRIX_FEATURES if c not in set(F8)]
    assert len(names) == 69
    positions = (3, 4, 5, 7, 8, 10, 11, 14, 23, 43, 44, 56)
    assert [names[i] for i in positions] == MODEL_FEATURES
