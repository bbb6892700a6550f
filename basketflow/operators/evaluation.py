"""Model metrics and matrix profiling: precision, recall and F1 per threshold and per model,
column profiles, feature correlations and chi-square feature selection."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.stat import ChiSquareTest, Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.codes import ratio
from basketflow.workspace import storage_root

#: Ranges that the distinct scores are cut into for running sums.
SCORE_RANGES = 200


def _f1(p, r):
    return F.when((p == 0) & (r == 0), F.lit(0.0)).otherwise(F.lit(2.0) * p * r / (p + r))


def threshold_metrics(scored: DataFrame, score_col: str = "prediction", label_col: str = "label") -> DataFrame:
    """Precision, recall and F1 when every row scoring at least ``t`` is predicted positive,
    for each distinct score ``t``.

    Rows are first counted per distinct score (a map-side aggregate). The scores are cut into
    SCORE_RANGES ranges of about equal size; running sums run inside each range and start from
    the totals of the ranges above it, so no task sees all scores. A NULL score comes last.
    """
    storage_root(scored.sparkSession)  # sets the folder for the checkpoint
    per_score = (
        scored.groupBy(F.col(score_col).cast("double").alias("threshold"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label_col) == 1).alias("pos"))
        .checkpoint()
    )
    shares = [k / SCORE_RANGES for k in range(1, SCORE_RANGES)]
    cuts = sorted(set(per_score.approxQuantile("threshold", shares, 0.25 / SCORE_RANGES)))
    above = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut > F.col("threshold")))
    ranged = per_score.withColumn(
        "range", F.when(F.col("threshold").isNull(), len(cuts) + 1).otherwise(above if cuts else 0)
    )
    totals = {r["range"]: r for r in ranged.groupBy("range").agg(F.sum("n").alias("n"), F.sum("pos").alias("pos")).collect()}
    starts, n, pos = [], 0, 0
    for k in sorted(totals):
        starts.append((k, n, pos))
        n, pos = n + totals[k]["n"], pos + totals[k]["pos"]
    before = scored.sparkSession.createDataFrame(starts, "range int, n_before long, pos_before long")
    running = Window.partitionBy("range").orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(before), "range").select(
        "threshold",
        (F.sum("n").over(running) + F.col("n_before")).alias("predicted"),
        (F.sum("pos").over(running) + F.col("pos_before")).alias("tp"),
        F.lit(pos).alias("positives"),
    )
    p = ratio("tp", "predicted")
    r = ratio("tp", "positives")
    return out.select("threshold", p.alias("precision"), r.alias("recall")).withColumn(
        "f1", _f1(F.col("precision"), F.col("recall"))
    ).orderBy(F.desc("threshold"))


def classification_metrics(scored: DataFrame, prediction_col: str = "prediction", label_col: str = "label") -> DataFrame:
    """One row: precision, recall, F1 (0 where undefined) and the number of scored rows."""
    pred, lab = F.col(prediction_col) == 1, F.col(label_col) == 1
    counts = scored.agg(
        F.count_if(pred & lab).alias("tp"), F.count_if(pred).alias("pp"), F.count_if(lab).alias("p"),
        F.count(F.lit(1)).alias("test_rows"),
    )
    p = F.coalesce(ratio("tp", "pp"), F.lit(0.0))
    r = F.coalesce(ratio("tp", "p"), F.lit(0.0))
    return counts.select(p.alias("precision"), r.alias("recall"), "test_rows").select(
        "precision", "recall", _f1(F.col("precision"), F.col("recall")).alias("f1"), "test_rows"
    )


def profile_columns(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Per column: non-NULL count, NULL count, min, max, mean, sample deviation and
    approximate quartiles (rank error about 1/``accuracy`` of the rows).

    The wide frame is unpivoted to (column, value) and aggregated per column, so each task
    combines partial aggregates of all columns before a shuffle of one small row per column.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], columns, "column", "value"
    )
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    agg = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        q.alias("_q"),
    )
    return agg.select(
        "column", "count", "nulls", "min", "max", "mean", "stddev",
        F.get("_q", 0).alias("q1"), F.get("_q", 1).alias("median"), F.get("_q", 2).alias("q3"),
    )


def feature_correlation(spark: SparkSession, df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every unordered pair of ``columns`` (NULL for a constant column, or without rows).

    Columns are first centred and scaled by their range, so that neither large values nor tiny
    variances lose precision. MLlib then computes the correlation matrix with one distributed
    pass over the assembled vectors; only the ``len(columns)``-squared matrix reaches the driver.
    """
    df = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    ends = df.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)]).first()
    low, high = ({c: ends[f"{end}_{c}"] for c in columns} for end in ("min", "max"))
    constant = {c for c in columns if low[c] == high[c] or low[c] is None}
    df = df.select(
        *[
            ((F.col(c) - F.lit(low[c])) / F.lit(high[c] - low[c]) if c not in constant else F.lit(0.0)).alias(c)
            for c in columns
        ]
    )
    vec = VectorAssembler(inputCols=list(columns), outputCol="_v", handleInvalid="keep").transform(
        df.select(*[F.col(c).cast("double") for c in columns])
    )
    unknown = len(constant) == len(columns)  # also if there are no rows
    m = np.full((len(columns),) * 2, np.nan) if unknown else Correlation.corr(vec, "_v", "pearson").head()[0].toArray()
    rows = []
    for a in range(len(columns)):
        for b in range(a + 1, len(columns)):
            v = float(m[a, b])
            unknown = np.isnan(v) or constant & {columns[a], columns[b]}
            rows.append((columns[a], columns[b], None if unknown else max(-1.0, min(1.0, v))))
    return spark.createDataFrame(rows, "column_a string, column_b string, pearson double")


def select_features_chisq(spark: SparkSession, df: DataFrame, columns: list[str], k: int = 12,
                          buckets: int = 10, label_col: str = "label") -> DataFrame:
    """Ranks ``columns`` by a chi-square independence test between each column, binned into
    at most ``buckets`` quantile bins, and the label; returns the top ``k`` (smallest
    p-value, then largest statistic)."""
    binned_cols = [f"_b{i}" for i in range(len(columns))]
    disc = QuantileDiscretizer(inputCols=list(columns), outputCols=binned_cols, numBuckets=buckets,
                               handleInvalid="keep", relativeError=0.001)
    base = df.select(*[F.col(c).cast("double") for c in columns], F.col(label_col).cast("double").alias("label"))
    binned = disc.fit(base).transform(base)
    vec = VectorAssembler(inputCols=binned_cols, outputCol="_v").transform(binned)
    res = ChiSquareTest.test(vec, "_v", "label").head()
    p_values, stats, dofs = res.pValues.toArray(), res.statistics.toArray(), list(res.degreesOfFreedom)
    order = sorted(range(len(columns)), key=lambda i: (p_values[i], -stats[i], i))[:k]
    rows = [(r + 1, columns[i], float(p_values[i]), float(stats[i]), int(dofs[i])) for r, i in enumerate(order)]
    return spark.createDataFrame(rows, "rank int, feature string, p_value double, statistic double, degrees_of_freedom int")
