"""Jobs on how users come to buy: items bought together or instead, ordered paths, repeat purchases,
how certain the daily rates are, and how well tomorrow's purchases can be told from the days before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import affinity, backtest, estimates, paths, recommend
from basketflow.operators.prepare import dedupe_item_catalog
from basketflow.plans.inputs import coded_actions, hourly_log, next_day
from basketflow.plans.training import models_folder
from basketflow.sources.tables import load_table
from basketflow.sources.writers import read_columnar, write_columnar, write_report_csv
from basketflow.workspace import run_folder

FIRST_LOG_DAY, LAST_LOG_DAY = "2014-11-18", "2014-12-18"


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For 'also bought' lists: the ten other items that most buyers of an item bought too."""
    return affinity.bought_together(load_table(spark, data_dir, "behavior_log"))


def bought_instead(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items of its category that most viewers of an item bought instead."""
    catalog = dedupe_item_catalog(load_table(spark, data_dir, "item_catalog"))
    return affinity.bought_instead(coded_actions(spark, data_dir), catalog)


def item_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the users who clicked, carted and bought it in that order, and the median time it took."""
    return paths.purchase_funnel(coded_actions(spark, data_dir))


def repurchase_survival(
    spark: SparkSession, data_dir: str, first_day: str | dt.date = FIRST_LOG_DAY, last_day: str | dt.date = LAST_LOG_DAY
) -> DataFrame:
    """Per category, how long buyers wait before they buy from it again."""
    return paths.repurchase_survival(hourly_log(spark, data_dir), first_day, last_day)


def visitor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors of all ranges of dates, and common visitors of all pairs, from stored daily summaries."""
    summaries = f"{run_folder(spark, 'visitors')}/summaries"
    write_columnar(estimates.visitor_summaries(hourly_log(spark, data_dir)), summaries, fmt="parquet")
    return estimates.visitor_overlap(read_columnar(spark, summaries, fmt="parquet"))


def conversion_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily buy-per-click rates with their 95 % intervals."""
    return estimates.conversion_rate_intervals(hourly_log(spark, data_dir))


def _scored_history(spark: SparkSession, known: DataFrame, day: dt.date, out: str, save_as: str) -> DataFrame:
    """Every pair known before ``day`` with the probability of a purchase on that day.

    The model learns how the day before followed from the days before it. It is saved as ``save_as``.
    """
    learned_on = day - dt.timedelta(days=1)
    examples = backtest.with_outcome(backtest.pair_history(known, learned_on), backtest.bought_on(known, learned_on))
    write_columnar(examples, f"{out}/examples")
    model = backtest.fit_next_day(read_columnar(spark, f"{out}/examples"))
    if model:
        model.write().overwrite().save(save_as)
    return backtest.next_day_probability(backtest.pair_history(known, day), model)


def backtest_next_day_purchases(spark: SparkSession, data_dir: str, day: str | dt.date = "2017-12-03") -> DataFrame:
    """Scores every known pair for a purchase on ``day`` and holds the scores against that day's purchases.

    Nothing dated ``day`` or later reaches the model. The model, the scores and a report of the purchases
    that the highest scores find are stored.
    """
    day, out = _date(day), run_folder(spark, "backtest")
    known = coded_actions(spark, data_dir, until=day)
    scored = _scored_history(spark, known, day, out, f"{models_folder(spark, data_dir)}/next_day")
    bought = backtest.bought_on(coded_actions(spark, data_dir, since=day, until=next_day(day)), day)
    columns = ("user_id", "item_id", "bought", "probability", "carts")
    write_columnar(backtest.with_outcome(scored, bought).select(*columns), f"{out}/scores")
    scores = read_columnar(spark, f"{out}/scores")
    write_report_csv(backtest.purchases_found(scores), f"{out}/report")
    return scores.drop("carts")


def recommend_items(spark: SparkSession, data_dir: str, day: str | dt.date = "2017-12-02", top: int = 10) -> DataFrame:
    """Ten suggestions for every user known before ``day``.

    They are stored, with a report of how many were bought on ``day`` or the next day, next to those of
    a list of the most bought items.
    """
    day, out = _date(day), run_folder(spark, "recommendations")
    known = coded_actions(spark, data_dir, until=day)
    scored = _scored_history(spark, known, day, out, f"{out}/model").select("user_id", "item_id", "buys", "probability")
    write_columnar(scored, f"{out}/scores")
    scored = read_columnar(spark, f"{out}/scores")
    write_columnar(recommend.recommend_items(scored, known, top), f"{out}/suggestions")
    suggested = read_columnar(spark, f"{out}/suggestions")

    # With every pair either bought or left out, only the list of the most bought items remains.
    users = scored.groupBy("user_id").agg(F.lit(None).cast("long").alias("item_id"), F.lit(1).alias("buys"), F.lit(0.0).alias("probability"))
    popular = recommend.recommend_items(scored.where("buys > 0").unionByName(users), known, top)
    later = coded_actions(spark, data_dir, since=day, until=next_day(next_day(day)))
    bought = backtest.bought_on(later, day).union(backtest.bought_on(later, next_day(day))).distinct()
    found = [recommend.hits(rows, bought).select(F.lit(name).alias("list"), "hits") for name, rows in (("suggested", suggested), ("popular", popular))]
    write_report_csv(found[0].unionByName(found[1]), f"{out}/report")
    return suggested


def _date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
