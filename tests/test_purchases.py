"""Jobs on how users come to buy, on rows made up for the tests and on the stored tables."""

import datetime as dt
import itertools
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.operators import affinity, backtest, estimates, paths, recommend
from basketflow.plans import purchase_jobs, purchase_sql
from tests.compare import assert_same_rows, duck

CODED = "user_id long, item_id long, behavior_type int, epoch_s long, date date"
DAY = dt.date(2017, 12, 2)
EXACT = {
    "items_bought_together": purchase_sql.ITEMS_BOUGHT_TOGETHER_SQL,
    "bought_instead": purchase_sql.BOUGHT_INSTEAD_SQL,
    "item_purchase_funnel": purchase_sql.ITEM_PURCHASE_FUNNEL_SQL,
    "repurchase_survival": purchase_sql.REPURCHASE_SURVIVAL_SQL,
}


@pytest.mark.parametrize("job", EXACT)
def test_jobs_match_their_sql(spark, sf001, odd_dir, job):
    for folder in (sf001, odd_dir):
        assert_same_rows(getattr(purchase_jobs, job)(spark, folder).toPandas(), duck(EXACT[job], folder))


@pytest.mark.parametrize("block", [3, 256])
def test_items_bought_together_with_a_very_active_user(spark, block):
    """One user bought 5,000 items (60 where blocks are tiny); all pairs are counted by hand."""
    draw = random.Random(1)
    wide = 5000 if block > 3 else 60
    bought = {(0, item) for item in range(wide)} | {(user, draw.randrange(80)) for user in range(1, 60) for _ in range(6)}
    baskets, buyers = defaultdict(set), Counter(item for _, item in bought)
    for user, item in bought:
        baskets[user].add(item)
    pairs = Counter(p for items in baskets.values() for p in itertools.permutations([i for i in items if buyers[i] > 1], 2))
    expected = set()
    for item in buyers:
        best = sorted((-n, other) for (own, other), n in pairs.items() if own == item and n > 1)[:10]
        expected |= {(item, rank, other, -n, -n / buyers[item]) for rank, (n, other) in enumerate(best, 1)}
    log = spark.createDataFrame([(*p, 4) for p in bought for _ in range(2)] + [(5, 1, 1)], "user_id long, item_id long, behavior_type int")
    assert {tuple(r) for r in affinity.bought_together(log, block=block).collect()} == expected


def test_most_pairs_of_one_buyer_are_not_listed(spark):
    """A user bought so many items that listing all pairs takes many minutes."""
    wide = spark.range(100_000).select(F.lit(0).cast("long").alias("user_id"), F.col("id").alias("item_id"))
    others = wide.select((F.col("item_id") + 1 - F.col("item_id") % 2).alias("user_id"), "item_id")
    began = time.monotonic()
    found = affinity.bought_together(wide.union(others).withColumn("behavior_type", F.lit(4)))
    assert found.where("buyers = 2 and share = 1 and abs(item_id - other_item_id) = 1").count() == found.count() == 100_000
    assert time.monotonic() - began < 60


def test_most_switches_of_one_viewer_are_not_listed(spark):
    """A user saw and bought so many items that listing all pairs takes many minutes."""
    wide = spark.range(100_000).select(F.lit(0).cast("long").alias("user_id"), F.col("id").alias("item_id"))
    others = wide.select((F.col("item_id") + 1 - F.col("item_id") % 2).alias("user_id"), "item_id")
    began = time.monotonic()
    log = wide.union(others).withColumn("behavior_type", F.when(F.col("item_id") % 2 == 0, 1).otherwise(4))
    catalog = wide.select("item_id", F.lit(1).cast("long").alias("item_category"))
    found = affinity.bought_instead(log.withColumn("epoch_s", F.lit(5).cast("long")), catalog)
    assert found.where("users = 2 and share = 1 and other_item_id = item_id + 1").count() == found.count() == 50_000
    assert time.monotonic() - began < 60


@pytest.mark.parametrize("block", [1, 256])
@pytest.mark.parametrize("least", [1, 2, 3])
def test_items_bought_instead_with_very_active_users(spark, block, least):
    """With tiny blocks, the busiest users are counted apart; all switches are counted by hand."""
    draw = random.Random(6)
    log = [(u, draw.randrange(40), draw.choice([1, 1, 4]), draw.randrange(9)) for u in range(14) for _ in range(8 + 50 * (u < 10))]
    viewed, bought = defaultdict(set), defaultdict(set)
    for user, item, code, at in log:
        (viewed if code == 1 else bought)[user, item].add(at)
    left = {key: min(times) for key, times in viewed.items() if key not in bought}
    viewers = Counter(item for _, item in left)
    switches = Counter((a, b) for (u, a), t in left.items() for (v, b), times in bought.items() if u == v and a % 2 == b % 2 and max(times) >= t)
    expected = set()
    for item in viewers:
        best = sorted((-n, other) for (own, other), n in switches.items() if own == item and n >= least)[:10]
        expected |= {(item, rank, other, -n, -n / viewers[item]) for rank, (n, other) in enumerate(best, 1)}
    rows = spark.createDataFrame(log, "user_id long, item_id long, behavior_type int, epoch_s long")
    catalog = spark.range(40).select(F.col("id").alias("item_id"), (F.col("id") % 2).alias("item_category"))
    assert {tuple(r) for r in affinity.bought_instead(rows, catalog, least_users=least, block=block).collect()} == expected


def test_order_of_steps_counts(spark):
    steps = {1: [(1, 5), (3, 5), (4, 5)], 2: [(3, 1), (1, 2), (4, 3)], 3: [(1, 9), (3, 4), (3, 11), (4, 10), (4, 15)], 4: [(4, 1)]}
    rows = [(user, 7, code, time, None) for user, own in steps.items() for code, time in own] + [(9, 7, 1, None, None)]
    found = paths.purchase_funnel(spark.createDataFrame(rows, CODED)).collect()
    assert [tuple(r) for r in found] == [(7, 3, 2, 2, 3.0)]


def test_visitor_overlap_is_close_to_exact(spark):
    """30,000 visitors a day, a third of whom come back the next day: more than a summary holds."""
    days = [DAY + dt.timedelta(days=k) for k in range(4)]
    log = spark.range(30_000).select(F.explode(F.lit(list(range(4)))).alias("day"), "id")
    log = log.select((F.col("id") + F.col("day") * 20_000).alias("user_id"), F.date_add(F.lit(DAY), F.col("day")).alias("date"))
    log = log.unionByName(log.limit(500)).unionByName(log.limit(5).withColumn("date", F.lit(None).cast("date")))
    found = {(r.first_date, r.last_date): (r.visitors, r.common) for r in estimates.visitor_overlap(estimates.visitor_summaries(log)).collect()}
    assert len(found) == 10
    for (first, last), (visitors, common) in found.items():
        apart = days.index(last) - days.index(first)
        exact = 30_000 + 20_000 * apart
        assert abs(visitors / exact - 1) < 0.05
        shared = max(0, 30_000 - 20_000 * apart)
        assert abs(common - shared) <= 0.05 * (60_000 - shared)


def test_rate_intervals_hold_the_rates_of_redrawn_users(spark):
    draw = np.random.default_rng(4)
    clicks, rate = draw.geometric(0.1, 400), draw.beta(1, 20, 400)
    buys = draw.binomial(clicks, rate)
    rows = [(u, code, DAY) for u in range(400) for code, n in ((1, clicks[u]), (4, buys[u])) for _ in range(n)]
    log = spark.createDataFrame([*rows, (1, 4, None)], "user_id int, behavior_type int, date date")
    found = {r.date: r for r in estimates.conversion_rate_intervals(log).collect()}
    day, unclicked = found[DAY], found[None]
    assert (day.clicks, day.buys) == (clicks.sum(), buys.sum()) and day.buy_click_rate == buys.sum() / clicks.sum()
    assert (unclicked.buys, unclicked.buy_click_rate, unclicked.low) == (1, None, None)
    redrawn = draw.integers(0, 400, (20_000, 400))
    rates = buys[redrawn].sum(1) / clicks[redrawn].sum(1)
    assert 0.01 < (rates <= day.low).mean() < 0.05 and 0.01 < (rates >= day.high).mean() < 0.05
    again = {r.date: r for r in estimates.conversion_rate_intervals(log.repartition(7)).collect()}
    assert again == found


@pytest.fixture(scope="module")
def habits(spark):
    """Users who buy the next day what they put in the cart, half of the time; all else is noise."""
    draw, rows = random.Random(8), []
    for user, day in itertools.product(range(150), range(5)):
        start = (DAY - dt.date(1970, 1, 1)).days + day - 4
        for _ in range(4):
            item, code = draw.randrange(300), draw.choice([1, 1, 1, 3])
            rows.append((user, item, code, start * 86400 + draw.randrange(86400), dt.date(1970, 1, 1) + dt.timedelta(days=start)))
            if code == 3 and draw.random() < 0.5:
                rows.append((user, item, 4, (start + 1) * 86400 + 5, dt.date(1970, 1, 1) + dt.timedelta(days=start + 1)))
    return spark.createDataFrame(rows, CODED)


def test_next_day_model_learns_the_habit(habits):
    before = DAY - dt.timedelta(days=1)
    model = backtest.fit_next_day(backtest.with_outcome(backtest.pair_history(habits, before), backtest.bought_on(habits, before)))
    scored = backtest.next_day_probability(backtest.pair_history(habits, DAY), model)
    report = backtest.purchases_found(backtest.with_outcome(scored, backtest.bought_on(habits, DAY))).first()
    # Here every purchase comes from the cart, so no score can find more than that rule does.
    assert report.purchases == report.found_in_cart > 40 and report.found_by_score >= 0.95 * report.purchases
    nothing = backtest.fit_next_day(backtest.with_outcome(backtest.pair_history(habits, DAY), habits.limit(0).select("user_id", "item_id")))
    assert nothing is None


def test_suggestions_are_new_items_by_probability_and_then_popularity(spark):
    draw = random.Random(9)
    rows = {(draw.randrange(30), int(draw.paretovariate(0.7)) % 25): draw.choice([0, 0, 1]) for _ in range(260)}
    rows |= {(77, item): 1 for item in range(24)}  # bought all but one item
    chance = {pair: draw.random() for pair in rows}
    scored = spark.createDataFrame([(*p, b, chance[p]) for p, b in rows.items()], "user_id long, item_id long, buys long, probability double")
    log = scored.select("user_id", "item_id", F.when(F.col("buys") > 0, 4).otherwise(1).alias("behavior_type"))
    items = {item for _, item in rows}
    buyers = Counter(item for (_, item), bought in rows.items() if bought)
    by_buyers = sorted(items, key=lambda i: (-buyers[i], i))
    expected = set()
    for user in {u for u, _ in rows}:
        own = sorted((-chance[u, i], i) for (u, i), bought in rows.items() if u == user and not bought)[:10]
        own = [i for _, i in own]
        rest = [i for i in by_buyers if i not in own and not rows.get((user, i))]
        expected |= {(user, rank, item) for rank, item in enumerate((own + rest)[:10], 1)}
    found = recommend.recommend_items(scored, log).collect()
    assert {(r.user_id, r.rank, r.item_id) for r in found} == expected
    for user in {u for u, _ in rows}:
        scores = [r.score for r in sorted(found, key=lambda r: r.rank) if r.user_id == user]
        assert scores == sorted(scores, reverse=True)
