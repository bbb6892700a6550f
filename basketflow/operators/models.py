"""Sampling, splitting, feature preparation and the purchase classifiers (MLlib pipelines).

Sampling and splitting draw from a hash of (user_id, item_id) with different salts, so the
rows kept and their part do not depend on partitioning, and the two draws are independent
of each other and of the label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.hashing import unit_hash
from basketflow.schema import F8, MATRIX_FEATURES, MODEL_FEATURES

SAMPLE_SALT = "negative-sample"
SPLIT_SALT = "train-test-split"
MODEL_SEED = 1234


def downsample_negatives(matrix: DataFrame, fraction: float = 0.07, salt: str = SAMPLE_SALT) -> DataFrame:
    """All label-1 rows plus each label-0 row kept with probability ``fraction``."""
    keep = (F.col("label") == 1) | (unit_hash(salt, "user_id", "item_id") < F.lit(fraction))
    return matrix.where(keep)


def train_test_split(df: DataFrame, train_fraction: float = 0.7, salt: str = SPLIT_SALT) -> DataFrame:
    """Adds ``part`` = 'train' (probability ``train_fraction``) or 'test' to every row."""
    u = unit_hash(salt, "user_id", "item_id")
    return df.withColumn("part", F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def select_model_features(matrix: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Keys, label and the named model features, values unchanged."""
    return matrix.select("user_id", "item_id", "label", *features)


def assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def unscaled_std_scaler(input_col: str = "features", output_col: str = "scaled") -> StandardScaler:
    """Divides by the sample deviation without centring; a constant column becomes 0."""
    return StandardScaler(inputCol=input_col, outputCol=output_col, withStd=True, withMean=False)


def scale_features(df: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Each feature divided by its sample deviation over all rows of ``df`` (0 when the
    deviation is 0 or undefined); other columns are kept. A table without rows stays empty."""
    if df.isEmpty():
        return df.withColumns({c: F.col(c).cast("double") for c in features})
    assembled = assembler(features).transform(df)
    model = unscaled_std_scaler().fit(assembled)
    arr = vector_to_array(F.col("scaled"))
    others = [c for c in df.columns if c not in set(features)]
    return model.transform(assembled).select(*others, *[arr[i].alias(c) for i, c in enumerate(features)])


def pca_project(df: DataFrame, features: list[str], k: int = 4, prefix: str = "pc") -> DataFrame:
    """Projects the (already scaled) ``features`` on the top ``k`` principal components of
    their sample covariance, without centring the rows."""
    assembled = assembler(features).transform(df)
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(assembled)
    arr = vector_to_array(F.col("pcs"))
    others = [c for c in df.columns if c not in set(features)]
    return model.transform(assembled).select(*others, *[arr[i].alias(f"{prefix}{i + 1}") for i in range(k)])


def logistic(max_iter: int = 10, reg_param: float = 0.3, elastic_net: float = 0.8, features_col="features") -> LogisticRegression:
    return LogisticRegression(
        featuresCol=features_col, labelCol="label", maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net
    )


def logistic_pipeline(features: list[str] = MODEL_FEATURES, **params) -> Pipeline:
    """Assembler, unscaled deviation scaler and elastic-net logistic regression."""
    return Pipeline(stages=[assembler(features), unscaled_std_scaler(), logistic(features_col="scaled", **params)])


def logistic_pca_pipeline(features: list[str] = MODEL_FEATURES, k: int = 4, **params) -> Pipeline:
    """The logistic pipeline with a PCA projection on the top ``k`` components before the
    classifier."""
    return Pipeline(
        stages=[
            assembler(features),
            unscaled_std_scaler(),
            PCA(k=k, inputCol="scaled", outputCol="pcs"),
            logistic(features_col="pcs", **params),
        ]
    )


def logistic_full_pipeline(features: list[str] = MATRIX_FEATURES, **params) -> Pipeline:
    """Logistic regression on unscaled features."""
    return Pipeline(stages=[assembler(features), logistic(**params)])


def random_forest_pipeline(features: list[str] = MATRIX_FEATURES, num_trees: int = 10, max_depth: int = 5,
                           seed: int = MODEL_SEED) -> Pipeline:
    return Pipeline(
        stages=[
            assembler(features),
            RandomForestClassifier(labelCol="label", numTrees=num_trees, maxDepth=max_depth, seed=seed),
        ]
    )


def gbt_pipeline(features: list[str] = MATRIX_FEATURES, max_iter: int = 10, min_info_gain: float = 0.2,
                 seed: int = MODEL_SEED) -> Pipeline:
    """Boosted trees with logistic loss."""
    return Pipeline(
        stages=[
            assembler(features),
            GBTClassifier(
                labelCol="label", maxIter=max_iter, minInfoGain=min_info_gain,
                featureSubsetStrategy="auto", lossType="logistic", seed=seed,
            ),
        ]
    )


def purchase_finder_pipeline(features: list[str] = MATRIX_FEATURES, num_trees: int = 60, max_depth: int = 7,
                             seed: int = MODEL_SEED) -> Pipeline:
    """A forest that weighs buyers (column ``weight``) as much as the many other pairs."""
    forest = RandomForestClassifier(
        labelCol="label", weightCol="weight", numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=10,
        subsamplingRate=0.8, seed=seed,
    )
    return Pipeline(stages=[assembler(features), forest])


def weigh_classes(rows: DataFrame) -> DataFrame:
    """Adds ``weight``, with which both labels have the same total."""
    n = rows.agg(F.count_if(F.col("label") == 1).alias("pos"), F.count(F.lit(1)).alias("all")).first()
    rare = (n["all"] - n["pos"]) / max(n["pos"], 1)
    return rows.withColumn("weight", F.when(F.col("label") == 1, F.lit(float(rare))).otherwise(F.lit(1.0)))


def score(model: PipelineModel, df: DataFrame, keys=("user_id", "item_id", "label"), threshold: float = 0.5) -> DataFrame:
    """Batch inference: probability of label 1 and a 0/1 prediction (1 when the probability
    is at least ``threshold``)."""
    p1 = vector_to_array(F.col("probability"))[1]
    out = model.transform(df).select(*keys, p1.alias("probability"))
    return out.withColumn("prediction", (F.col("probability") >= F.lit(threshold)).cast("double"))


def fit_and_score(pipeline: Pipeline, split: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fits on the 'train' rows of ``split`` and scores its 'test' rows."""
    train = split.where(F.col("part") == "train").drop("part")
    test = split.where(F.col("part") == "test").drop("part")
    model = pipeline.fit(train)
    return model, score(model, test)
