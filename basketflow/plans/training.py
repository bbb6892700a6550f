"""Model jobs over the stored training matrix: rebalancing, splitting, feature scaling and
projection, the four purchase classifiers, their comparison, evaluation reports and the
scoring of requested pairs for the day after the log ends.

All jobs over the same log share one stored matrix. Fitted pipelines are saved under the
session's shared storage folder; the scoring job loads the saved logistic pipeline (training
it first when none is stored yet).
"""

from __future__ import annotations

import hashlib
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import evaluation as EV
from basketflow.operators import models as M
from basketflow.operators.matrix import feature_matrix
from basketflow.plans.feature_jobs import SCORING_DAY, shared_matrix, stored_base, stored_under
from basketflow.plans.inputs import coded_actions
from basketflow.schema import MATRIX_FEATURES, MODEL_FEATURES
from basketflow.sources.tables import load_table
from basketflow.sources.writers import read_columnar, write_columnar, write_report_csv
from basketflow.workspace import run_folder, storage_root

NEGATIVE_FRACTION = 0.07
TRAIN_FRACTION = 0.7


def models_folder(spark: SparkSession, data_dir: str) -> str:
    """Stable folder for the pipelines fitted on the tables of ``data_dir``."""
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", data_dir.rstrip("/").rsplit("/", 1)[-1])
    digest = hashlib.sha1(data_dir.encode()).hexdigest()[:8]
    return f"{storage_root(spark)}/basketflow/models/{tag}-{digest}"


# --- data preparation -------------------------------------------------------------------------


def downsample_negatives_job(spark, data_dir, fraction: float = NEGATIVE_FRACTION):
    return M.downsample_negatives(shared_matrix(spark, data_dir), fraction).select("user_id", "item_id", "label")


def train_test_split_job(spark, data_dir):
    sampled = M.downsample_negatives(shared_matrix(spark, data_dir), NEGATIVE_FRACTION)
    return M.train_test_split(sampled.select("user_id", "item_id", "label"), TRAIN_FRACTION)


def select_model_features_job(spark, data_dir):
    return M.select_model_features(shared_matrix(spark, data_dir))


def scale_model_features_job(spark, data_dir):
    return M.scale_features(M.select_model_features(shared_matrix(spark, data_dir)))


def pca_project_job(spark, data_dir):
    scaled = M.scale_features(M.select_model_features(shared_matrix(spark, data_dir)))
    return M.pca_project(scaled, MODEL_FEATURES).select("user_id", "item_id", "pc1", "pc2", "pc3", "pc4")


# --- classifiers ----------------------------------------------------------------------------

MODEL_SPECS = {
    # name: (pipeline factory, its features, rebalance negatives first?)
    "logistic": (M.logistic_pipeline, MODEL_FEATURES, True),
    "logistic_pca": (M.logistic_pca_pipeline, MODEL_FEATURES, True),
    "random_forest": (M.random_forest_pipeline, MATRIX_FEATURES, False),
    "gbt": (M.gbt_pipeline, MATRIX_FEATURES, False),
    "logistic_full_matrix": (M.logistic_full_pipeline, MATRIX_FEATURES, False),
}


def train_and_score(spark: SparkSession, matrix: DataFrame, name: str, model_path: str, out: str) -> DataFrame:
    """Fits model ``name`` on the training part of ``matrix``, saves it to ``model_path``,
    stores the test-row predictions and the metrics report under ``out``, and returns the
    stored predictions."""
    make, features, rebalance = MODEL_SPECS[name]
    matrix = matrix.select("user_id", "item_id", "label", *features)
    rows = M.downsample_negatives(matrix, NEGATIVE_FRACTION) if rebalance else matrix
    split = M.train_test_split(rows, TRAIN_FRACTION)
    train = split.where(F.col("part") == "train").drop("part").persist()
    try:
        model = make(features).fit(train)
    finally:
        train.unpersist()
    model.write().overwrite().save(model_path)
    test = split.where(F.col("part") == "test").drop("part")
    write_columnar(M.score(model, test), f"{out}/predictions")
    predictions = read_columnar(spark, f"{out}/predictions")
    write_report_csv(EV.classification_metrics(predictions), f"{out}/metrics")
    return predictions


def _train_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    out = run_folder(spark, f"train_{name}")
    matrix = shared_matrix(spark, data_dir)
    return train_and_score(spark, matrix, name, f"{models_folder(spark, data_dir)}/{name}", out)


def train_logistic_job(spark, data_dir):
    return _train_job(spark, data_dir, "logistic")


def train_logistic_pca_job(spark, data_dir):
    return _train_job(spark, data_dir, "logistic_pca")


def train_random_forest_job(spark, data_dir):
    return _train_job(spark, data_dir, "random_forest")


def train_gbt_job(spark, data_dir):
    return _train_job(spark, data_dir, "gbt")


def train_logistic_full_matrix_job(spark, data_dir):
    return _train_job(spark, data_dir, "logistic_full_matrix")


TUNING_SALT = "threshold-tuning"


def train_purchase_finder_job(spark, data_dir):
    """Finds buyers among the pairs of the target day, and returns the scores of held-out pairs.

    Four fifths of the training pairs fit the forest. The others choose the threshold with the
    highest F1, as scores of pairs that the forest has seen would be too good. The model, the
    threshold and a report that sets the result beside the rule "was in the cart" are stored.
    """
    out = run_folder(spark, "purchase_finder")
    split = M.train_test_split(shared_matrix(spark, data_dir), TRAIN_FRACTION)
    train, test = (split.where(F.col("part") == part).drop("part") for part in ("train", "test"))
    parts = M.train_test_split(train, 0.8, salt=TUNING_SALT)
    model = M.purchase_finder_pipeline().fit(M.weigh_classes(parts.where("part = 'train'").drop("part")))
    model.write().overwrite().save(f"{models_folder(spark, data_dir)}/purchase_finder")

    tuned = EV.threshold_metrics(M.score(model, parts.where("part = 'test'")), "probability")
    best = tuned.where("threshold is not null and f1 is not null").orderBy(F.desc("f1"), F.desc("threshold")).first()
    threshold = best["threshold"] if best else 0.5
    chosen = spark.createDataFrame([(threshold,)], "threshold double")
    write_columnar(chosen, f"{models_folder(spark, data_dir)}/purchase_finder_threshold", files=1)

    scored = M.score(model, test, keys=("user_id", "item_id", "label", "ui2_cart_cnt"), threshold=threshold)
    write_columnar(scored, f"{out}/scores")
    scored = read_columnar(spark, f"{out}/scores")
    cart_rule = scored.withColumn("prediction", (F.col("ui2_cart_cnt") > 0).cast("double"))
    report = [
        EV.classification_metrics(rows).select(F.lit(name).alias("model"), "*")
        for name, rows in (("purchase_finder", scored), ("cart_rule", cart_rule))
    ]
    write_report_csv(report[0].unionByName(report[1]), f"{out}/metrics")
    return scored.drop("ui2_cart_cnt")


COMPARED_MODELS = ("logistic", "logistic_pca", "random_forest", "gbt")


def compare_models_job(spark, data_dir, parallelism: int = 4):
    """Precision, recall and F1 of the four classifiers on their own test rows.

    The four pipelines are fitted from ``parallelism`` driver threads at once, as MLlib's
    tuning tools do, so small fits share the cluster instead of queueing.
    """
    out = run_folder(spark, "compare_models")
    matrix = shared_matrix(spark, data_dir)
    models = models_folder(spark, data_dir)

    def fit(name):
        return train_and_score(spark, matrix, name, f"{models}/{name}", f"{out}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        predictions = list(pool.map(fit, COMPARED_MODELS))
    frames = [
        EV.classification_metrics(preds).select(F.lit(name).alias("model"), "*")
        for name, preds in zip(COMPARED_MODELS, predictions)
    ]
    table = frames[0]
    for f in frames[1:]:
        table = table.unionByName(f)
    write_report_csv(table, f"{out}/comparison")
    return spark.read.schema("model string, precision double, recall double, f1 double, test_rows bigint") \
        .option("header", True).csv(f"{out}/comparison")


def score_candidate_pairs_job(spark, data_dir, day: str = SCORING_DAY):
    """Scores the requested pairs for purchase on ``day`` with the saved logistic pipeline,
    features built from all history before ``day``; stores and returns the scores."""
    model_path = f"{models_folder(spark, data_dir)}/logistic"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{model_path}/metadata")
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        train_logistic_job(spark, data_dir)
    model = PipelineModel.load(model_path)
    out = run_folder(spark, "candidate_scores")
    log = coded_actions(spark, data_dir, until=day)
    base = stored_base(spark, log, day, f"{out}/base")
    pairs = load_table(spark, data_dir, "candidate_pairs")
    matrix = feature_matrix(log, day, pairs=pairs, base=base, keep=stored_under(out))
    write_columnar(M.score(model, matrix, keys=("user_id", "item_id")), f"{out}/scores")
    return read_columnar(spark, f"{out}/scores")


# --- evaluation and profiling ---------------------------------------------------------------


def threshold_metrics_job(spark, data_dir):
    """Threshold table of a rule-based score: 1 for pairs carted in history, else 0."""
    matrix = shared_matrix(spark, data_dir)
    scored = matrix.select("label", (F.col("ui2_cart_cnt") > 0).cast("double").alias("score"))
    return EV.threshold_metrics(scored, "score")


def profile_columns_job(spark, data_dir):
    return EV.profile_columns(shared_matrix(spark, data_dir), MATRIX_FEATURES)


def feature_correlation_job(spark, data_dir):
    return EV.feature_correlation(spark, shared_matrix(spark, data_dir), MATRIX_FEATURES)


def select_features_chisq_job(spark, data_dir):
    return EV.select_features_chisq(spark, shared_matrix(spark, data_dir), MATRIX_FEATURES, k=12)

