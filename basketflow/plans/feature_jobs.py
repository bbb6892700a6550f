"""Feature, label and matrix jobs over the epoch-second action log.

The jobs store their tables in a ``FeatureStore`` under the session's shared storage
folder. History is aggregated once per (user, item, category) into a stored base table;
every feature table is a roll-up or projection of that base or of other stored tables, so
a stopped build resumes from what is already stored and no job rescans the raw log more
than once.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators import features as FT
from basketflow.operators.as_of import daily_facts, features_as_of, labels_of_days
from basketflow.operators.matrix import feature_matrix, label_balance
from basketflow.operators.prepare import dedupe_item_catalog, history_slice, purchase_labels
from basketflow.plans.inputs import coded_actions, next_day
from basketflow.schema import (
    CODED_ACTIONS_SCHEMA,
    F1,
    F2,
    F3,
    F4,
    F5,
    F6,
    F7,
    F8,
    F9,
    F10,
    F11,
    F13,
    F14,
    F15,
    F16,
    F17,
    ITEM_WORDS,
)
from basketflow.sources.feature_store import FeatureStore
from basketflow.sources.tables import load_table, table_path
from basketflow.sources.writers import (
    folders_in,
    is_complete,
    last_change,
    mark_complete,
    read_columnar,
    write_columnar,
    write_partitioned,
)
from basketflow.workspace import run_folder, storage_root

TARGET_DAY = "2017-12-02"
SCORING_DAY = "2017-12-04"


def feature_tables(store: FeatureStore, log: DataFrame, catalog: DataFrame, day: str | dt.date,
                   shared_base: bool = True) -> dict:
    """Builders of the stored tables, in dependency order.

    ``base`` is history aggregated once per (user, item, category). The combined blocks
    ``users``, ``item_cats``, ``pairs``, ``categories`` and ``cross`` are rolled up from it
    once each; the eighteen feature tables f1 to f18 are projections of those blocks (f12
    and f18 are computed directly). Every builder reads its inputs back from the store, so
    a rerun rebuilds only what is missing. With ``shared_base=False`` (a job that needs a
    single block) the block is rolled up straight from the history rows instead.
    """
    L = store.load
    keep = stored_under(f"{store.root}/inputs-{uuid.uuid4().hex[:8]}")

    def facts():
        return L("base") if shared_base else FT.event_facts(history_slice(log, day))

    def item_cats():
        ic = FT.item_category_block(facts())
        return ic.join(FT.item_stats(ic), "item_id", "left").select("item_id", "item_category", *F5, *F6, *F7)

    def cross():
        items = L("item_cats").select("item_id", *[f"avg_{w}_cnt" for w in ITEM_WORDS]).dropDuplicates(["item_id"])
        return FT.cross_features(L("pairs"), L("users"), keep(items, "cross_items"))

    return {
        "base": lambda: FT.fact_base(history_slice(log, day)),
        "users": lambda: FT.user_block(facts()),
        "item_cats": item_cats,
        "pairs": lambda: FT.pair_block(facts()),
        "categories": lambda: FT.category_block(facts()),
        "cross": cross,
        "f1": lambda: L("users").select("user_id", *F1),
        "f2": lambda: L("users").select("user_id", *F2),
        "f3": lambda: L("users").select("user_id", *F3),
        "f4": lambda: L("users").select("user_id", *F4),
        "f5": lambda: L("item_cats").select("item_id", "item_category", *F5),
        "f6": lambda: L("item_cats").select("item_id", "item_category", *F6),
        "f7": lambda: L("item_cats").select("item_id", *F7).dropDuplicates(["item_id"]),
        "f8": lambda: L("pairs").select("user_id", "item_id", *F8),
        "f9": lambda: L("pairs").select("user_id", "item_id", *F9),
        "f10": lambda: L("categories").select("item_category", *F10),
        "f11": lambda: L("categories").select("item_category", *F11),
        "f12": lambda: FT.pair_category_share(facts(), dedupe_item_catalog(catalog), keep),
        "f13": lambda: L("cross").select("user_id", "item_id", *F13),
        "f14": lambda: L("cross").select("user_id", "item_id", *F14),
        "f15": lambda: L("cross").select("user_id", "item_id", *F15),
        "f16": lambda: L("cross").select("user_id", "item_id", *F16),
        "f17": lambda: L("cross").select("user_id", "item_id", *F17),
        "f18": lambda: FT.item_category_share(L("item_cats"), L("categories")),
    }


def build_feature_store(
    spark: SparkSession, log: DataFrame, catalog: DataFrame, day: str | dt.date, root: str,
    only: list[str] | None = None,
) -> FeatureStore:
    """Stores the feature tables (all, or ``only`` these and what they need) under ``root``;
    tables already stored complete for the same day and input files are kept."""
    files = "\n".join(sorted({*log.inputFiles(), *catalog.inputFiles()}))
    store = FeatureStore(spark, root, source=f"{day} {hashlib.sha256(files.encode()).hexdigest()}")
    needed = None if only is None else set(only) | _with_dependencies(only)
    blocks = {"users", "item_cats", "pairs", "categories", "f12"}
    shared = needed is None or len(blocks & needed) > 1
    builders = feature_tables(store, log, catalog, day, shared_base=shared)
    if needed is not None:
        needed |= {"base"} if shared else set()
        builders = {k: v for k, v in builders.items() if k in needed}
    store.build(builders, depends=_DEPENDS_WITH_BASE)
    return store


# Stored inputs of each table besides ``base``.
_DEPENDS = {
    **{f"f{i}": ["users"] for i in (1, 2, 3, 4)},
    **{f"f{i}": ["item_cats"] for i in (5, 6, 7)},
    **{f"f{i}": ["pairs"] for i in (8, 9)},
    **{f"f{i}": ["categories"] for i in (10, 11)},
    **{f"f{i}": ["cross"] for i in (13, 14, 15, 16, 17)},
    "f18": ["item_cats", "categories"],
    "cross": ["pairs", "users", "item_cats"],
}


# The same, with every block built from the shared history aggregate.
_DEPENDS_WITH_BASE = {
    **_DEPENDS,
    **{b: ["base"] for b in ("users", "item_cats", "pairs", "categories", "f12")},
}


def _with_dependencies(names: list[str]) -> set[str]:
    out: set[str] = set()
    todo = list(names)
    while todo:
        for d in _DEPENDS.get(todo.pop(), []):
            if d not in out:
                out.add(d)
                todo.append(d)
    return out


# --- jobs ----------------------------------------------------------------------------------


def _store_for(spark: SparkSession, data_dir: str, job: str, only: list[str], day=TARGET_DAY) -> FeatureStore:
    log = coded_actions(spark, data_dir, until=day)
    catalog = load_table(spark, data_dir, "item_catalog")
    return build_feature_store(spark, log, catalog, day, run_folder(spark, job), only=only)


def feature_store_build(spark: SparkSession, data_dir: str, root: str | None = None,
                        day: str | dt.date = TARGET_DAY) -> DataFrame:
    """Builds and stores all eighteen feature tables; one row per table with its row count.
    Rerunning with the same ``root`` skips tables already stored."""
    log = coded_actions(spark, data_dir, until=day)
    catalog = load_table(spark, data_dir, "item_catalog")
    store = build_feature_store(spark, log, catalog, day, root or run_folder(spark, "feature_store"))
    rows = [(f"f{i}", store.load(f"f{i}").count()) for i in range(1, 19)]
    return spark.createDataFrame(rows, "table string, rows bigint")


def user_feature_job(spark, data_dir):
    """Stores tables f1 to f4 separately; returns the stored user block they are cut from
    (all four side by side, one row per user)."""
    s = _store_for(spark, data_dir, "user_features", ["f1", "f2", "f3", "f4"])
    return s.load("users").select("user_id", *F1, *F2, *F3, *F4)


def item_feature_job(spark, data_dir):
    """Stores f5 and f6 (item-category grain) and f7 (item grain); returns the stored block
    they are cut from, one row per (item, category) with the item's f7 values repeated."""
    s = _store_for(spark, data_dir, "item_features", ["f5", "f6", "f7"])
    return s.load("item_cats").select("item_id", "item_category", *F5, *F6, *F7)


def pair_feature_job(spark, data_dir):
    """Stores tables f8 and f9; returns the stored pair block they are cut from."""
    s = _store_for(spark, data_dir, "pair_features", ["f8", "f9"])
    return s.load("pairs").select("user_id", "item_id", *F8, *F9)


def category_feature_job(spark, data_dir):
    """Stores tables f10 and f11; returns the stored category block they are cut from (the
    NULL category included)."""
    s = _store_for(spark, data_dir, "category_features", ["f10", "f11"])
    return s.load("categories").select("item_category", *F10, *F11)


def pair_category_share_job(spark, data_dir):
    """Table f12."""
    return _store_for(spark, data_dir, "pair_category_share", ["f12"]).load("f12")


def cross_feature_job(spark, data_dir):
    """Stores tables f13 to f17 separately; returns the stored cross block they are cut from."""
    s = _store_for(spark, data_dir, "cross_features", ["f13", "f14", "f15", "f16", "f17"])
    return s.load("cross").select("user_id", "item_id", *F13, *F14, *F15, *F16, *F17)


def item_category_share_job(spark, data_dir):
    """Table f18."""
    return _store_for(spark, data_dir, "item_category_share", ["f18"]).load("f18")


def _history_facts(spark, data_dir, day):
    return FT.event_facts(history_slice(coded_actions(spark, data_dir, until=day), day))


def _window_log(spark, data_dir, day, days=28):
    d = dt.date.fromisoformat(str(day))
    return coded_actions(spark, data_dir, since=d - dt.timedelta(days=days), until=d)


def user_conversion_job(spark, data_dir, day=TARGET_DAY):
    return FT.user_conversion(_history_facts(spark, data_dir, day))


def user_daily_stats_job(spark, data_dir, day=TARGET_DAY):
    return FT.user_daily_stats(_window_log(spark, data_dir, day), day)


def item_daily_stats_job(spark, data_dir, day=TARGET_DAY):
    return FT.item_daily_stats(_window_log(spark, data_dir, day), day)


def pair_latest_per_behavior_job(spark, data_dir, day=TARGET_DAY):
    return FT.pair_latest_per_behavior(_history_facts(spark, data_dir, day))


def user_category_affinity_job(spark, data_dir, day=TARGET_DAY):
    """Each user's top three history categories by purchases, then cart additions."""
    return FT.user_category_affinity(history_slice(coded_actions(spark, data_dir, until=day), day))


def pair_sibling_recency_gap_job(spark, data_dir, day=TARGET_DAY):
    facts = _history_facts(spark, data_dir, day)
    catalog = dedupe_item_catalog(load_table(spark, data_dir, "item_catalog"))
    return FT.pair_sibling_recency_gap(facts, catalog, stored_under(run_folder(spark, "sibling_gap")))


def prepare_action_log_job(spark, data_dir, tz: str = "UTC"):
    """Stores the coded action log partitioned by date (NULL dates in their own folder)."""
    path = run_folder(spark, "coded_actions")
    write_partitioned(coded_actions(spark, data_dir, tz), path, "date")
    return read_columnar(spark, path, schema=CODED_ACTIONS_SCHEMA).select(
        "user_id", "item_id", "item_category", "behavior_type", "epoch_s", "date", "hour"
    )


def build_purchase_labels_job(spark, data_dir, day=TARGET_DAY):
    """Stores the label table of target ``day``."""
    path = run_folder(spark, "labels")
    write_columnar(purchase_labels(coded_actions(spark, data_dir, since=day, until=next_day(day)), day), path)
    return read_columnar(spark, path)


def stored_under(root: str) -> FT.Keep:
    """A ``keep`` that stores each table it gets in a folder below ``root`` and reads it back."""

    def keep(df: DataFrame, name: str) -> DataFrame:
        write_columnar(df, f"{root}/{name}", mode="errorifexists")
        return read_columnar(df.sparkSession, f"{root}/{name}", schema=df.schema)

    return keep


def stored_base(spark: SparkSession, log: DataFrame, day, path: str) -> DataFrame:
    """Writes the history aggregate of target ``day`` to ``path`` and reads it back, so the
    feature blocks are rolled up from one stored table instead of separate scans of the log
    (and a lost executor recomputes from the table, not from the log)."""
    write_columnar(FT.fact_base(history_slice(log, day)), path)
    return read_columnar(spark, path)


def stored_matrix(spark: SparkSession, data_dir: str, day=TARGET_DAY, root: str | None = None) -> DataFrame:
    """Builds the training matrix of target ``day`` and stores it; returns the stored table."""
    root = root or run_folder(spark, "matrix")
    log = coded_actions(spark, data_dir, until=next_day(day))
    base = stored_base(spark, log, day, f"{root}/base")
    write_columnar(feature_matrix(log, day, base=base, keep=stored_under(root)), f"{root}/matrix")
    return read_columnar(spark, f"{root}/matrix")


def shared_matrix(spark: SparkSession, data_dir: str, day=TARGET_DAY) -> DataFrame:
    """The stored training matrix of target ``day``, built only if there is none of the present log.

    Jobs that start at once may each build one; every one has a folder of its own.
    """
    files = "\n".join(sorted(load_table(spark, data_dir, "user_actions").inputFiles()))
    source = f"{day} {last_change(spark, table_path(data_dir, 'user_actions'))} {hashlib.sha256(files.encode()).hexdigest()}"
    root = f"{storage_root(spark)}/basketflow/matrices/{hashlib.sha256(source.encode()).hexdigest()[:16]}"
    for folder in folders_in(spark, root):
        if is_complete(spark, folder, source):
            return read_columnar(spark, f"{folder}/matrix")
    folder = f"{root}/{uuid.uuid4().hex}"
    matrix = stored_matrix(spark, data_dir, day, folder)
    mark_complete(spark, folder, source)
    return matrix


def build_feature_matrix(spark, data_dir):
    """The labelled 77-column training matrix for the default target day."""
    return stored_matrix(spark, data_dir)


def feature_matrix_by_day(
    spark: SparkSession, data_dir: str, first_day: str | dt.date = "2017-11-29", last_day: str | dt.date = TARGET_DAY
) -> DataFrame:
    """The training matrices of all days from ``first_day`` to ``last_day``, with their date.

    Models that must hold on any day learn from several. The log is read and aggregated once,
    however many days there are; each row knows only what happened before its date.
    """
    root, first, last = run_folder(spark, "matrix_by_day"), _as_day(first_day), _as_day(last_day)
    keep = stored_under(root)
    facts = keep(daily_facts(coded_actions(spark, data_dir, until=next_day(last))), "facts")
    days = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
    examples = keep(labels_of_days(facts, days), "examples")
    return keep(features_as_of(history_slice(facts, last), examples, keep=keep), "matrix")


def _as_day(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def label_balance_job(spark, data_dir):
    return label_balance(shared_matrix(spark, data_dir))
