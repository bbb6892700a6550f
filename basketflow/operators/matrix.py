"""The labelled training matrix: one row per labelled (user, item) pair with 73 features.

Plan: history is aggregated once per (user, item, category) (``fact_base``); from that the
pair, user and item blocks are rolled up, and the category block is folded into the item
block, because each item contributes a single category to the matrix (its smallest
history category). The labels are then left-joined to three blocks, keyed by pair, user
and item, and the ratio and cross features are plain projections. This replaces a chain
of seventeen joins with three, and joins each block on exactly its own key, so no item
listed under several categories multiplies the label rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.codes import ratio
from basketflow.operators.features import (
    Keep,
    as_is,
    category_block,
    cross_expressions,
    fact_base,
    item_category_block,
    pair_block,
    user_block,
)
from basketflow.operators.prepare import history_slice, purchase_labels
from basketflow.schema import (
    F5,
    F6,
    F7,
    F10,
    F11,
    F18,
    ITEM_WORDS,
    MATRIX_FEATURES,
    MISSING_TIME_SENTINEL,
    RESCALED_TIME_COLUMNS,
)


def item_block(base: DataFrame, categories: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per item: f7 statistics over its category rows, plus the f5, f6, f10, f11 and f18
    values of its smallest category (a NULL category only when the item has no other).

    The facts of whole categories are those of ``base``, unless it holds some items only and
    ``categories`` are given."""
    item_cats = item_category_block(base, by)
    cats = category_block(base if categories is None else categories, by)
    rows = item_cats.join(cats, [*by, "item_category"], "left").withColumns(
        {n: ratio(i, c) for i, c, n in zip(F5, F10, F18)}
    )
    carried = ["item_category", *F5, *F6, *F10, *F11, *F18]
    pick = F.min(F.struct(F.col("item_category").isNull().alias("_null_category"), *[F.col(c) for c in carried]))
    stats = []
    for w, c in zip(ITEM_WORDS, F5):
        stats += [F.avg(c).alias(f"avg_{w}_cnt"), F.stddev_samp(c).alias(f"std_{w}_cnt")]
    out = rows.groupBy(*by, "item_id").agg(pick.alias("_pick"), *stats)
    return out.select(*by, "item_id", *[F.col(f"_pick.{c}").alias(c) for c in carried], *F7)


def _filled(e):
    """A feature as a double with NULL and NaN replaced by 0."""
    return F.coalesce(F.nanvl(e.cast("double"), F.lit(0.0)), F.lit(0.0))


def assemble_matrix(
    labels: DataFrame,
    base: DataFrame,
    sentinel: int = MISSING_TIME_SENTINEL,
    divisor: float = 1000.0,
    keep: Keep = as_is,
) -> DataFrame:
    """Left-joins the pair, user and item blocks of ``base`` to ``labels`` (user_id,
    item_id, label) and derives the 73 features. ``keep(df, name)`` may store the user and item
    blocks and return the stored tables: only joins with those can be split for a dominant user
    or item."""
    users = keep(user_block(base, sentinel), "users")
    items = keep(item_block(base), "items")
    return join_blocks(labels, pair_block(base), users, items, divisor)


def join_blocks(
    labels: DataFrame, pairs: DataFrame, users: DataFrame, items: DataFrame, divisor: float = 1000.0, by: Sequence[str] = ()
) -> DataFrame:
    """The matrix rows of ``labels`` from the blocks of their pairs, users and items, all joined on ``by`` too."""
    joined = (
        labels.join(pairs, [*by, "user_id", "item_id"], "left")
        .join(users, [*by, "user_id"], "left")
        .join(items, [*by, "item_id"], "left")
    )
    # One projection derives the cross features (from times still in seconds), rescales
    # the latest-time columns, and casts and fills every feature.
    cross = cross_expressions()
    rescaled = set(RESCALED_TIME_COLUMNS)
    features = []
    for c in MATRIX_FEATURES:
        e = cross.get(c, F.col(c))
        if c in rescaled:
            e = e / F.lit(float(divisor))
        features.append(_filled(e).alias(c))
    return joined.select(
        *by,
        F.col("user_id").cast("long"),
        F.col("item_id").cast("long"),
        F.col("item_category").cast("long"),
        F.col("label").cast("double"),
        *features,
    )


def feature_matrix(
    log: DataFrame,
    day: str | dt.date,
    pairs: DataFrame | None = None,
    sentinel: int = MISSING_TIME_SENTINEL,
    divisor: float = 1000.0,
    base: DataFrame | None = None,
    keep: Keep = as_is,
) -> DataFrame:
    """The 77-column matrix for target ``day`` over the coded action log.

    Rows are the pairs active on ``day`` with their purchase label, or, when ``pairs`` is
    given, those distinct pairs with a NULL label (for scoring a future day). Features come
    from history before ``day``; pass a stored ``base`` (``fact_base`` of that history) to
    reuse one aggregation across several matrices or jobs, and ``keep`` as in ``assemble_matrix``.
    """
    if base is None:
        base = fact_base(history_slice(log, day))
    if pairs is None:
        labels = purchase_labels(log, day)
    else:
        labels = pairs.select("user_id", "item_id").distinct().withColumn("label", F.lit(None).cast("int"))
    return assemble_matrix(labels, base, sentinel, divisor, keep)


def label_balance(matrix: DataFrame) -> DataFrame:
    """Rows per label class."""
    return matrix.groupBy("label").agg(F.count(F.lit(1)).alias("count")).orderBy("label")
