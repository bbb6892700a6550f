"""Random small logs (with ties, repeated rows, NULL categories and unknown codes) against
plain-Python versions of the tie-sensitive pair features."""

import random
from collections import defaultdict

import pytest

from basketflow.operators import features as FT
from basketflow.operators.prepare import dedupe_item_catalog

T0 = 1512000000


def random_log(seed: int):
    rng = random.Random(seed)
    rows = []
    for _ in range(rng.randint(1, 60)):
        user, item = rng.randint(1, 4), rng.randint(10, 16)
        category = None if rng.random() < 0.1 else 100 + item % 3
        code = rng.choice([0, 1, 1, 2, 3, 4])
        epoch = T0 + 3600 * rng.randint(0, 6)          # coarse times make ties common
        rows.append((user, item, category, code, epoch))
        if rng.random() < 0.1:
            rows.append(rows[-1])                       # repeated row
    catalog = [(i, None, 100 + i % 2) for i in range(10, 16)]   # item 16 is uncatalogued
    return rows, catalog


def expected_pairs(rows):
    newest, counts = {}, defaultdict(lambda: [0, 0, 0, 0])
    for u, i, _, b, e in rows:
        key = (u, i)
        newest[key] = max(newest.get(key, (e, b)), (e, b))
        if b:
            counts[key][b - 1] += 1
    out = {}
    for key, (e, b) in newest.items():
        times = [e if b == k else None for k in (1, 2, 3, 4)]
        out[key] = tuple(times) + tuple(c or None for c in counts[key])
    return out


def expected_gaps(rows, catalog):
    cat = {}
    for i, _, c in catalog:
        cat[i] = min(c, cat.get(i, c))
    latest = defaultdict(lambda: [None] * 4)
    for u, i, _, b, e in rows:
        if i in cat and b:
            cur = latest[(u, i)][b - 1]
            latest[(u, i)][b - 1] = e if cur is None else max(cur, e)
        elif i in cat:
            latest[(u, i)]
    out = {}
    for (u, i), times in latest.items():
        gaps = []
        for k in range(4):
            others = [t[k] for (u2, i2), t in latest.items() if u2 == u and i2 != i and cat[i2] == cat[i] and t[k] is not None]
            gaps.append(None if times[k] is None or not others else times[k] - max(others))
        out[(u, i)] = (cat[i], *gaps)
    return out


@pytest.mark.parametrize("seed", range(8))
def test_pair_features_and_sibling_gaps(spark, seed):
    rows, catalog = random_log(seed)
    log = spark.createDataFrame(rows, "user_id long, item_id long, item_category long, behavior_type int, epoch_s long")
    facts = FT.event_facts(log)
    got = {(r[0], r[1]): tuple(r[2:]) for r in FT.pair_block(facts).collect()}
    assert got == expected_pairs(rows)
    cat_df = dedupe_item_catalog(spark.createDataFrame(catalog, "item_id long, item_geohash string, item_category long"))
    gaps = {(r[0], r[1]): tuple(r[2:]) for r in FT.pair_sibling_recency_gap(facts, cat_df).collect()}
    assert gaps == expected_gaps(rows, catalog)
