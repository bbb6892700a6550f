"""Bounded labelled samples, models fitted on them, and scores whose cut-off is fixed."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm import textscan

Model = TypeVar("Model")

#: A document counts as positive from this score on.
CUT_OFF = 0.3
#: Thresholds are sought between ranges of logits: so many to a unit, up to the widest logit.
RANGES, WIDEST = 256, 100.0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Whole texts with their label: up to ``per_class`` documents each of label 0 and 1, chosen by hash.

    ``docs`` needs doc_id and text, ``labels`` doc_id and the label. NULL labels and ids don't
    count; a document labelled more than once takes its largest label. Columns: label, text, lang
    (NULL where ``docs`` has none) and order.
    """
    known = _known(labels, label).join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    order = F.xxhash64(F.lit(3), "doc_id"), "doc_id"
    chosen = [known.where(F.col("label") == k).orderBy(*order).limit(per_class) for k in (0, 1)]
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    # At most 2 * per_class rows go to every task, so the texts stay where they are.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"))
    # Of several texts under one id, the least counts, so that every run learns the same.
    texts = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").groupBy("doc_id", "label")
    return texts.agg(F.min(F.struct("text", "lang")).alias("least")).select("label", "least.*", order[0].alias("order"))


def _known(labels: DataFrame, label: str) -> DataFrame:
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    return known.groupBy("doc_id").agg(F.max(label).alias("label"))


def fitted(sample: DataFrame, fit: Callable[[pa.Table], Model]) -> Model:
    """``fit`` of a bounded sample, sorted by its column ``order``, worked out in one task.

    The driver only gets the model, and a lost executor's task is run again elsewhere.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := list(batches):
            model = pickle.dumps(fit(pa.Table.from_batches(rows)))
            yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])

    found = sample.repartition(1).sortWithinPartitions("order", "text").mapInArrow(run, "model binary").first()
    return pickle.loads(found.model) if found else fit(sample.limit(0).toArrow())


def label_counts(docs: DataFrame, labels: DataFrame, label: str, logits: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """How the logits of all labelled documents are spread: counts by group, range of logits and label.

    ``logits`` gives each text's logit and the number of its group. Texts stay in their tasks; only
    ids and logits are joined to the labels. ``labels`` are read as in `labelled_sample`. Columns:
    group, least and most (logit in the range), zeros and ones; ordered by group and range.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in textscan.slices(batch.column("text")):
                values, groups = logits(texts)
                ids = batch.column("doc_id").slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(values, pa.float64()), pa.array(groups, pa.int32())], ["doc_id", "logit", "group"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, logit double, group int")
    place = F.floor(F.greatest(F.lit(-WIDEST), F.least(F.lit(WIDEST), F.col("logit"))) * RANGES)
    return (
        scored.join(_known(labels, label), "doc_id")
        .groupBy("group", place.alias("place"))
        .agg(
            F.min("logit").alias("least"),
            F.max("logit").alias("most"),
            F.count_if(F.col("label") == 0).alias("zeros"),
            F.count_if(F.col("label") == 1).alias("ones"),
        )
        .orderBy("group", "place")
        .toArrow()
    )


def cut_between(counts: pa.Table) -> float:
    """The logit that best parts label 1 from label 0 (by F1), in the middle of its gap.

    ``counts`` are those of `label_counts`; several groups are taken together.
    """
    order = np.argsort(counts["least"].to_numpy(), kind="stable")
    least, most, zeros, ones = (counts[name].to_numpy()[order] for name in ("least", "most", "zeros", "ones"))
    # F1 if everything from range k on is taken as 1.
    hits = ones[::-1].cumsum()[::-1]
    f1 = 2 * hits / (ones.sum() + hits + zeros[::-1].cumsum()[::-1])
    k = int(np.argmax(f1))
    # Ranges of several groups can overlap; a cut never lies above the range that it lets in.
    return float(least[k] - 1 if k == 0 else min(least[k], (most[k - 1] + least[k]) / 2))


def score_from(logits: np.ndarray, cut: np.ndarray | float) -> np.ndarray:
    """Scores from 0 to 1 that reach CUT_OFF where the logit reaches ``cut``."""
    return 1 / (1 + np.exp(-np.clip(logits - cut + np.log(CUT_OFF / (1 - CUT_OFF)), -500, 500)))
