"""Predicting the next day's purchases from earlier days, and checking such predictions."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.hashing import unit_hash
from basketflow.operators.prepare import as_date, history_slice
from basketflow.schema import BUY, CART, CLICK, FAVOURITE

CODES = {"clicks": CLICK, "favourites": FAVOURITE, "carts": CART, "buys": BUY}
#: What the model knows of a pair: its own numbers, and those of its user and its item.
FEATURES = [
    *CODES, "days", *[f"{name}_age" for name in CODES],
    *[f"{side}_{name}" for side in ("user", "item") for name in CODES], "user_pairs", "item_pairs",
]
#: Hours that stand for "never"; longer ago than any row that counts as recent.
NEVER = 10_000.0


def pair_history(log: DataFrame, day: str | dt.date) -> DataFrame:
    """Every user and item with a row before ``day``: counts and hours since the latest row of each behaviour.

    The numbers of the user and of the item are rolled up from the pairs, so the log is aggregated once.
    """
    midnight = F.unix_date(as_date(day)).cast("long") * 86400
    behavior, age = F.col("behavior_type"), (midnight - F.col("epoch_s")) / 3600
    pairs = history_slice(log, day).groupBy("user_id", "item_id").agg(
        *[F.count_if(behavior == code).alias(name) for name, code in CODES.items()],
        *[F.coalesce(F.min(F.when(behavior == code, age)), F.lit(NEVER)).alias(f"{name}_age") for name, code in CODES.items()],
        ((F.max("epoch_s") - F.min("epoch_s")) / 86400).alias("days"),
    )
    for side in ("user", "item"):
        sums = [F.sum(name).alias(f"{side}_{name}") for name in CODES]
        totals = pairs.groupBy(f"{side}_id").agg(*sums, F.count("*").alias(f"{side}_pairs"))
        pairs = pairs.join(totals, f"{side}_id")
    return pairs


def bought_on(log: DataFrame, day: str | dt.date) -> DataFrame:
    """The users and items with a purchase on ``day``."""
    bought = log.where((F.col("date") == as_date(day)) & (F.col("behavior_type") == BUY))
    return bought.select("user_id", "item_id").distinct()


def with_outcome(pairs: DataFrame, bought: DataFrame) -> DataFrame:
    """Adds ``bought``: 1 for the pairs in that table, else 0."""
    found = bought.withColumn("bought", F.lit(1))
    return pairs.join(found, ["user_id", "item_id"], "left").fillna(0, ["bought"])


def fit_next_day(labelled: DataFrame, others: int = 200_000, seed: int = 7) -> PipelineModel | None:
    """Boosted trees on pairs with their outcome; None if nothing was bought.

    Purchases are rare. All of them are used, with about ``others`` of the other pairs, picked by a hash
    of their key and weighted so that probabilities stay those of the whole table.
    """
    counts = {row["bought"]: row["count"] for row in labelled.groupBy("bought").count().collect()}
    if not counts.get(1):
        return None
    share = min(1.0, others / max(1, counts.get(0, 0)))
    rows = labelled.where((F.col("bought") == 1) | (unit_hash("next-day", "user_id", "item_id") < share))
    rows = rows.select(*FEATURES, "bought", F.when(F.col("bought") == 1, 1.0).otherwise(1 / share).alias("weight"))
    trees = GBTClassifier(labelCol="bought", weightCol="weight", maxDepth=4, maxIter=20, stepSize=0.2, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(rows)


def next_day_probability(pairs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Adds ``probability``; without a model it is 0."""
    if model is None:
        return pairs.withColumn("probability", F.lit(0.0))
    return model.transform(pairs).withColumn("probability", vector_to_array("probability")[1])


def purchases_found(scored: DataFrame) -> DataFrame:
    """One row: purchases among the highest scores, next to those among the pairs that were in the cart.

    As many of the highest scores are taken as there are carted pairs. Scores are counted in 100,000
    steps, so the table that is ranked is small; the pairs of the last step count in part.

    Returns purchases, carted, found_by_score, found_in_cart long.
    """
    in_cart = F.col("carts") > 0
    steps = scored.groupBy(F.floor(F.col("probability") * 100_000).alias("step")).agg(
        F.count("*").alias("pairs"),
        F.sum("bought").alias("bought"),
        F.count_if(in_cart).alias("carted"),
        F.count_if(in_cart & (F.col("bought") == 1)).alias("in_cart"),
    )
    everything = Window.partitionBy(F.lit(1))
    falling = everything.orderBy(F.desc("step"))
    ranked = steps.select(
        "*", F.sum("carted").over(everything).alias("room"), (F.sum("pairs").over(falling) - F.col("pairs")).alias("above")
    )
    taken = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col("room") - F.col("above")) / F.col("pairs")))
    return ranked.agg(
        F.sum("bought").alias("purchases"),
        F.sum("carted").alias("carted"),
        F.round(F.sum(taken * F.col("bought"))).cast("long").alias("found_by_score"),
        F.sum("in_cart").alias("found_in_cart"),
    )
