"""A hand-built log whose expected feature values were worked out by hand.

It covers cases the generated tables rarely hit: two events in the same second, an item
logged under two categories, an uncatalogued item, an unknown behaviour, a user and item
first seen on the target day, and a same-day repeat purchase. Target day 2017-12-02.
"""

import datetime as dt

import pytest

from basketflow.operators import features as FT
from basketflow.operators import reports as R
from basketflow.operators.matrix import feature_matrix
from basketflow.operators.prepare import dedupe_item_catalog, history_slice, purchase_labels
from basketflow.schema import F1, F2, F3, F5, F6, F7, F8, F9, F10, F12, F13, F14, F15, F16, F17, F18, MODEL_FEATURES
from tests.compare import rows

S = 1511452800
N = None
DAY = "2017-12-02"

EVENTS = [
    # user, item, category, code, epoch_s
    (1, 10, 100, 1, 1512003600),
    (1, 10, 100, 1, 1512007200),
    (1, 10, 100, 2, 1512010800),
    (1, 10, 100, 4, 1512090000),
    (1, 11, 100, 1, 1512093600),
    (1, 11, 100, 3, 1512093600),
    (2, 10, 100, 1, 1512003600),
    (2, 20, 200, 4, 1512090000),
    (2, 20, 200, 4, 1512093600),
    (2, 20, 201, 1, 1512097200),
    (3, 30, 300, 0, 1512090000),
    (1, 11, 100, 4, 1512176400),
    (1, 10, 100, 1, 1512176400),
    (2, 20, 200, 1, 1512180000),
    (4, 40, 400, 4, 1512180000),
]
CATALOG = [(10, "", 100), (11, None, 100), (20, "x", 201), (20, "y", 200), (40, "", 400)]


@pytest.fixture(scope="module")
def log(spark):
    data = [
        (u, i, c, b, e, dt.datetime.fromtimestamp(e, dt.timezone.utc).date(), (e % 86400) // 3600)
        for u, i, c, b, e in EVENTS
    ]
    return spark.createDataFrame(
        data, "user_id bigint, item_id bigint, item_category bigint, behavior_type int, epoch_s bigint, date date, hour int"
    )


@pytest.fixture(scope="module")
def facts(log):
    return FT.event_facts(history_slice(log, DAY))


@pytest.fixture(scope="module")
def catalog(spark):
    return dedupe_item_catalog(spark.createDataFrame(CATALOG, "item_id bigint, item_geohash string, item_category bigint"))


def got(df, cols, keys):
    return sorted(rows(df.select(*keys, *cols).toPandas()), key=lambda r: tuple(r[: len(keys)]))


def approx(expected):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in expected]


def close(actual):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in actual]


def test_labels(log):
    assert got(purchase_labels(log, DAY), ["label"], ["user_id", "item_id"]) == [(1, 10, 0), (1, 11, 1), (2, 20, 0), (4, 40, 1)]


def test_daily_reports(log):
    assert got(R.daily_pv(log), ["pv"], ["date"]) == [("2017-11-30", 4), ("2017-12-01", 7), ("2017-12-02", 4)]
    assert got(R.daily_uv(log), ["uv"], ["date"]) == [("2017-11-30", 2), ("2017-12-01", 3), ("2017-12-02", 3)]
    assert got(R.hourly_uv(log), ["uv"], ["hour"]) == [(1, 3), (2, 3), (3, 2)]


def test_repurchase(log):
    buys = R.user_daily_buys(R.user_daily_behavior(log))
    assert got(R.repurchase(buys, mode="same_day"), ["date", "count"], ["user_id"]) == [(2, "2017-12-01", 2)]
    assert got(R.repurchase(buys, mode="multi_day"), ["count"], ["user_id"]) == [(1, 2)]


def test_user_tables(facts):
    u = FT.user_block(facts)
    assert got(u, F1, ["user_id"]) == [
        (1, 1512093600, 1512010800, 1512093600, 1512090000),
        (2, 1512097200, S, S, 1512093600),
        (3, S, S, S, S),
    ]
    assert got(u, F2, ["user_id"]) == [(1, 3, 1, 1, 1), (2, 2, N, N, 2), (3, N, N, N, N)]
    assert got(u, F3, ["user_id"]) == [(1, 3.0, 3.0, 3.0), (2, N, N, 1.0), (3, N, N, N)]


def test_item_tables(facts):
    ic = FT.item_category_block(facts)
    assert got(ic, F5, ["item_id", "item_category"]) == [
        (10, 100, 3, 1, 0, 1), (11, 100, 1, 0, 1, 0), (20, 200, 0, 0, 0, 2), (20, 201, 1, 0, 0, 0), (30, 300, 0, 0, 0, 0),
    ]
    assert close(got(ic, F6, ["item_id", "item_category"])) == approx([
        (10, 100, 1 / 3, 1.0, N), (11, 100, 0.0, N, 0.0), (20, 200, N, N, N), (20, 201, 0.0, N, N), (30, 300, N, N, N),
    ])
    assert close(got(FT.item_stats(ic), F7, ["item_id"])) == approx([
        (10, 3.0, N, 1.0, N, 0.0, N, 1.0, N),
        (11, 1.0, N, 0.0, N, 1.0, N, 0.0, N),
        (20, 0.5, 0.707107, 0.0, 0.0, 0.0, 0.0, 1.0, 1.414214),
        (30, 0.0, N, 0.0, N, 0.0, N, 0.0, N),
    ])


def test_pair_tables(facts):
    p = FT.pair_block(facts)
    assert got(p, F8, ["user_id", "item_id"]) == [
        (1, 10, N, N, N, 1512090000), (1, 11, N, N, 1512093600, N), (2, 10, 1512003600, N, N, N),
        (2, 20, 1512097200, N, N, N), (3, 30, N, N, N, N),
    ]
    assert got(p, F9, ["user_id", "item_id"]) == [
        (1, 10, 2, 1, N, 1), (1, 11, 1, N, 1, N), (2, 10, 1, N, N, N), (2, 20, 1, N, N, 2), (3, 30, N, N, N, N),
    ]


def test_category_and_share_tables(facts, catalog):
    c = FT.category_block(facts)
    assert got(c, F10, ["item_category"]) == [(100, 4, 1, 1, 1), (200, N, N, N, 2), (201, 1, N, N, N), (300, N, N, N, N)]
    assert close(got(FT.pair_category_share(facts, catalog), F12, ["user_id", "item_id", "item_category"])) == approx([
        (1, 10, 100, 2 / 3, 1.0, N, 1.0), (1, 11, 100, 1 / 3, N, 1.0, N), (2, 10, 100, 1.0, N, N, N), (2, 20, 200, 1.0, N, N, 1.0),
    ])
    assert got(FT.item_category_share(FT.item_category_block(facts), c), F18, ["item_id", "item_category"]) == [
        (10, 100, 0.75, 1.0, 0.0, 1.0), (11, 100, 0.25, 0.0, 1.0, 0.0), (20, 200, N, N, N, 1.0), (20, 201, 1.0, N, N, N),
        (30, 300, N, N, N, N),
    ]


def test_cross_tables(facts):
    cross = FT.cross_features(FT.pair_block(facts), FT.user_block(facts), FT.item_stats(FT.item_category_block(facts)))
    keys = ["user_id", "item_id"]
    assert got(cross, F13, keys) == [
        (1, 10, N, N, N, 0), (1, 11, N, N, 0, N), (2, 10, -93600, N, N, N), (2, 20, 0, N, N, N), (3, 30, N, N, N, N),
    ]
    assert got(cross, F14, keys) == [
        (1, 10, N, N, N, 0), (1, 11, N, N, 3600, N), (2, 10, -90000, N, N, N), (2, 20, 3600, N, N, N), (3, 30, N, N, N, N),
    ]
    assert got(cross, F15, keys) == [
        (1, 10, -1.0, 0.0, N, 0.0), (1, 11, -2.0, N, 0.0, N), (2, 10, -1.0, N, N, N), (2, 20, -1.0, N, N, 0.0), (3, 30, N, N, N, N),
    ]
    assert got(cross, F16, keys) == [
        (1, 10, -1.0, 0.0, N, 0.0), (1, 11, 0.0, N, 0.0, N), (2, 10, -2.0, N, N, N), (2, 20, 0.5, N, N, 1.0), (3, 30, N, N, N, N),
    ]
    assert close(got(cross, F17, keys)) == approx([
        (1, 10, 2 / 3, 1.0, N, 1.0), (1, 11, 1 / 3, N, 1.0, N), (2, 10, 0.5, N, N, N), (2, 20, 0.5, N, N, 1.0), (3, 30, N, N, N, N),
    ])


def test_matrix_has_one_row_per_label_and_model_features(log):
    m = feature_matrix(log, DAY)
    assert m.count() == 4
    assert close(got(m, ["label", *MODEL_FEATURES], ["user_id", "item_id"])) == approx([
        (1, 10, 0.0, 1512090.0, 3.0, 1.0, 1.0, 3.0, 3.0, 3.0, 1.0, 1 / 3, 4.0, 4.0, 0.0),
        (1, 11, 1.0, 1512090.0, 3.0, 1.0, 1.0, 3.0, 3.0, 3.0, 1.0, 0.0, 4.0, 4.0, 0.0),
        (2, 20, 0.0, 1512093.6, 2.0, 0.0, 2.0, 0.0, 1.0, 2.0, 2.0, 0.0, 0.0, 0.0, 0.0),
        (4, 40, 1.0, *([0.0] * 12)),
    ])
    assert got(m, ["item_category"], ["user_id", "item_id"])[-1] == (4, 40, N)


def test_sibling_gap_handles_ties_and_lone_items(facts, catalog):
    gaps = got(FT.pair_sibling_recency_gap(facts, catalog), ["gap_click", "gap_purchase"], ["user_id", "item_id"])
    # user 1 clicked item 11 at 1512093600 and item 10 last at 1512007200; only item 10 was bought.
    assert gaps == [(1, 10, 1512007200 - 1512093600, N), (1, 11, 1512093600 - 1512007200, N), (2, 10, N, N), (2, 20, N, N)]
