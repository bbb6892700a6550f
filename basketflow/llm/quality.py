"""Quality scores by positive-unlabelled learning."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm import textscan
from basketflow.llm.learning import CUT_OFF, cut_between, fitted, label_counts, labelled_sample, score_from

#: Labelled documents of each class, and unlabelled ones, that the classifier is fitted on, at most.
SAMPLE_PER_CLASS = 3000
UNLABELLED = 6000
HIDDEN, STEPS = 24, 600


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    offset: float
    threshold: float


def fit_quality(
    docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, unlabelled: int = UNLABELLED
) -> QualityModel:
    """Fits the classifier: ``docs`` (doc_id, text), ``labels`` (doc_id, quality).

    Trusted positives are documents of quality 1; the rest of the web is seen as unlabelled text.
    The class prior is the share of quality 1 among the labelled documents. A small network
    minimises the non-negative unbiased risk: positives pay for looking bad, unlabelled text for
    looking good beyond what its hidden positives explain, and that second part never falls
    below 0. The samples of trusted and unlabelled text are chosen by hash and bounded by the
    parameters. All labelled documents of both classes place the threshold. Without trusted positives, every text scores 0.
    """
    counts = dict(labels.where("quality in (0, 1)").groupBy("quality").count().collect())
    prior = min(0.98, max(0.02, counts.get(1, 0) / max(1, sum(counts.values()))))
    sample = labelled_sample(docs, labels, "quality", per_class).drop("lang")
    rest = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.pmod(F.xxhash64(F.lit(9), "doc_id"), F.lit(1 << 40)).alias("order"))
    share = min(1.0, unlabelled / max(1, docs.count()))
    web = rest.where(F.col("order") < int(share * (1 << 40))).orderBy("order").limit(2 * unlabelled)
    both = sample.unionByName(web.withColumn("label", F.lit(None).cast("int")))
    model = fitted(both, lambda rows: _fit(rows, prior))
    if np.isfinite(model.threshold) and counts.get(0):
        spread = label_counts(docs, labels, "quality", lambda texts: (_logits(model, describe(texts)), np.zeros(len(texts), int)))
        if sum(spread["zeros"].to_pylist()):
            model.threshold = cut_between(spread)
    return model


def _fit(rows: pa.Table, prior: float) -> QualityModel:
    """``rows`` without a label are the unlabelled text."""
    sample, web = rows.filter(pc.is_valid(rows["label"])), rows.filter(pc.is_null(rows["label"]))
    truth = sample["label"].to_numpy()
    known, mixed = _described(sample["text"]), _described(web["text"])
    every = np.concatenate([known, mixed])
    model = QualityModel(
        every.mean(0) if len(every) else np.zeros(every.shape[1]), np.ones(1), np.zeros((1, 1)), np.zeros(1), np.zeros(1), 0.0, np.inf
    )
    if not (truth == 1).any() or not len(web):
        model.inner = np.zeros((every.shape[1], 1))
        return model
    model.scale = every.std(0) + 1e-3
    _descend(model, _scaled(model, known[truth == 1]), _scaled(model, mixed), prior)
    # For labels of one class only.
    model.threshold = float(np.quantile(_logits(model, mixed), 1 - prior))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` (with a text column) with score double (0 to 1, higher is better) and predicted int.

    The whole text is described: shares of letters, digits and each punctuation mark, word
    lengths, repeated words and lines. ``score`` reaches 0.3 at the threshold, and ``predicted``
    is 1 from there on. NULL texts score as empty ones. Columns of those names are replaced.
    """
    docs = docs.select(*[c for c in docs.columns if c not in ("score", "predicted")], F.lit(0.0).alias("score"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in textscan.slices(batch.column("text")):
                score = score_from(_logits(model, describe(texts)), model.threshold)
                rows = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(score)], batch.schema.names)

    scored = docs.mapInArrow(run, docs.schema)
    return scored.withColumn("predicted", (F.col("score") >= CUT_OFF).cast("int"))


#: Classes of bytes whose shares describe a text: each ASCII mark, and letters, digits, white space as groups.
_CLASS = np.zeros(256, np.int64)
for _byte in range(256):
    _char = chr(_byte) if _byte < 128 else "é"
    _CLASS[_byte] = (
        0 if _char.islower() else 1 if _char.isupper() else 2 if _char.isdigit() else 3 if _char == "\n" else 4 if _char.isspace() else 5 + _byte % 128
    )
_CLASS = np.unique(_CLASS, return_inverse=True)[1]
_CLASSES = int(_CLASS.max()) + 1


def describe(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text."""
    data, rows = textscan.utf8(texts)
    words, at = textscan.hash_words(texts, textscan.SPACED)
    bare, bare_at = textscan.hash_words(texts, textscan.ALPHANUMERIC)
    described = np.zeros((len(texts), _CLASSES + 7))
    for k in range(len(texts)):
        size, own, letters = rows[k + 1] - rows[k], words[at[k] : at[k + 1]], bare[bare_at[k] : bare_at[k + 1]]
        if not size:
            continue
        described[k, :_CLASSES] = np.sqrt(np.bincount(_CLASS[data[rows[k] : rows[k + 1]]], minlength=_CLASSES) / size)
        n = max(1, len(letters))
        described[k, _CLASSES:] = (
            np.log1p(size) / 10,
            size / max(1, len(own)) / 10,
            len(own) / n,
            np.count_nonzero(letters[1:] == letters[:-1]) / n,
            np.count_nonzero(letters[4:] == letters[:-4]) / n,
            len(np.unique(letters)) / n,
            np.log1p(n) * len(np.unique(letters)) / n / 10,
        )
    return described


def _described(texts: pa.ChunkedArray) -> np.ndarray:
    parts = [describe(t) for _, t in textscan.slices(texts.combine_chunks())]
    return np.concatenate([np.zeros((0, _CLASSES + 7)), *parts])


def _scaled(model: QualityModel, described: np.ndarray) -> np.ndarray:
    return np.clip((described - model.centre) / model.scale, -8, 8)


def _logits(model: QualityModel, described: np.ndarray) -> np.ndarray:
    return np.tanh(_scaled(model, described) @ model.inner + model.inner_bias) @ model.outer + model.offset


def _descend(model: QualityModel, good: np.ndarray, mixed: np.ndarray, prior: float) -> None:
    """Minimises the non-negative unbiased risk with the sigmoid loss, by Adam on all rows."""
    rng = np.random.default_rng(11)
    size = good.shape[1]
    params = [rng.normal(0, size**-0.5, (size, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.2, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    x = np.concatenate([good, mixed])
    for step in range(1, STEPS + 1):
        inner = np.tanh(x @ params[0] + params[1])
        chance = 1 / (1 + np.exp(-np.clip(inner @ params[2] + params[3], -50, 50)))
        p, u = chance[: len(good)], chance[len(good) :]
        steep = chance * (1 - chance)
        slope = np.zeros(len(x))
        hidden = u.mean() - prior * p.mean()  # risk of the unlabelled text as negative, less its positives
        if hidden >= 0:
            slope[: len(good)] = -2 * prior / len(good)
            slope[len(good) :] = 1 / len(mixed)
        else:  # the estimate has run below what a risk can be: step back from it
            slope[: len(good)] = prior / len(good)
            slope[len(good) :] = -1 / len(mixed)
        slope *= steep
        back = slope[:, None] * params[2] * (1 - inner * inner)
        grads = [x.T @ back, back.sum(0), inner.T @ slope, np.array([slope.sum()])]
        for k, g in enumerate(grads):
            g = g + 1e-4 * params[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            params[k] -= 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    model.inner, model.inner_bias, model.outer, model.offset = *params[:3], float(params[3][0])
