"""Toxicity scores by a convolutional text classifier, trained in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm import textscan
from basketflow.llm.learning import CUT_OFF, cut_between, fitted, label_counts, labelled_sample, score_from

#: Labelled documents of each class that the classifier is fitted on, at most.
SAMPLE_PER_CLASS = 2000
BUCKETS, DIMENSIONS = 1 << 16, 8
WIDTHS, FILTERS = (1, 2, 3), 8
#: Besides its own, a word has the embeddings of its first so many bytes: inflected forms share them.
PREFIXES = (3, 4, 5, 6)
#: Words of a long text that the filters pass over at a time.
BLOCK = 1 << 16
#: The common threshold counts for a language's own as so many labelled documents of either class do.
COMMON_WEIGHT = 20


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # buckets x dimensions
    filters: dict[int, np.ndarray]  # by width: width x dimensions x filters
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    threshold: float = 0.0
    #: Letter frequencies by which a text's language is told, and that language's threshold.
    letters: np.ndarray = field(default_factory=lambda: np.zeros((0, 256)))
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(0))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, epochs: int = 5) -> ToxicityModel:
    """Fits the classifier on labelled documents: ``docs`` (doc_id, text, lang), ``labels`` (doc_id, toxic).

    The sample holds ``per_class`` whole documents of each class at most. Embeddings start from how
    strongly a word or prefix speaks for toxic documents; all weights are then trained by gradient
    descent. Each language gets the threshold that parts its own documents best, counted over all
    labelled ones, so that it fits how common toxic documents are. Without examples of both
    classes, every text scores 0.
    """
    model = fitted(labelled_sample(docs, labels, "toxic", per_class), lambda sample: _fit(sample, epochs))
    if np.isinf(model.threshold):
        return model
    counts = label_counts(docs, labels, "toxic", lambda texts: (_logits(model, *_features(texts)), _language(model, texts)))
    model.threshold = cut_between(counts)
    model.thresholds = np.full(len(model.letters), model.threshold)
    for k in range(len(model.letters)):
        own = counts.filter(pc.equal(counts["group"], k))
        # The fewer examples a language has, the more the common threshold counts for it.
        examples = min(sum(own["zeros"].to_pylist()), sum(own["ones"].to_pylist()))
        if examples:
            share = examples / (examples + COMMON_WEIGHT)
            model.thresholds[k] = share * cut_between(own) + (1 - share) * model.threshold
    return model


def _fit(sample: pa.Table, epochs: int) -> ToxicityModel:
    """All but the thresholds; the common one stays infinite if a class has no examples."""
    truth = sample["label"].to_numpy()
    rng = np.random.default_rng(5)
    count = len(WIDTHS) * FILTERS
    model = ToxicityModel(
        rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)),
        {w: rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)) for w in WIDTHS},
        np.zeros(count),
        rng.normal(0, 0.1, count),
        0.0,
        threshold=np.inf,
    )
    if len(set(truth.tolist())) < 2:
        return model
    texts = sample["text"].combine_chunks()
    parts = [_features(t) for _, t in textscan.slices(texts)]
    ids = [words[a:b] for words, rows in parts for a, b in zip(rows, rows[1:])]
    model.embeddings[:, 0] = _evidence(ids, truth)
    for w in WIDTHS:
        model.filters[w][:, 0, 0] += 1 / w
    model.weights[::FILTERS] = 1
    model.offset = -2.0
    _descend(model, ids, truth, epochs, rng)
    model.threshold = 0.0
    profiles = np.concatenate([_letter_shares(t) for _, t in textscan.slices(texts)])
    langs = np.array([x or "" for x in sample["lang"].to_pylist()])
    own = [lang for lang in sorted(set(langs.tolist()) - {""})]
    if own:
        model.letters = np.stack([profiles[langs == lang].mean(0) for lang in own])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (with a text column) with score double and predicted int.

    The whole text is read: filters over one to three neighbouring words, each at its highest
    value. ``score`` runs from 0 to 1 and reaches 0.3 at the threshold of the language that the
    text's letters resemble most; ``predicted`` is 1 from there on. NULL and empty texts score as
    texts without any evidence do. Columns of those names are replaced.
    """
    docs = docs.select(*[c for c in docs.columns if c not in ("score", "predicted")], F.lit(0.0).alias("score"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in textscan.slices(batch.column("text")):
                cut = np.append(model.thresholds, model.threshold)[_language(model, texts)]
                score = score_from(_logits(model, *_features(texts)), cut)
                rows = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(score)], batch.schema.names)

    scored = docs.mapInArrow(run, docs.schema)
    return scored.withColumn("predicted", (F.col("score") >= CUT_OFF).cast("int"))


def _language(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """The number of the language that each text's letters resemble most; -1 if none."""
    if not len(model.letters):
        return np.full(len(texts), -1)
    likeness = np.sqrt(_letter_shares(texts)) @ np.sqrt(model.letters).T
    return np.where(likeness.any(1), likeness.argmax(1), -1)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The embedding buckets of each word and its prefixes, and each row's offset in the words."""
    hashes, rows = textscan.hash_words(texts, textscan.ALPHANUMERIC, PREFIXES)
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int32), rows


def _letter_shares(texts: pa.Array) -> np.ndarray:
    """How often each byte of a letter occurs, as shares of each text."""
    data, rows = textscan.utf8(texts)
    shares = np.zeros((len(texts), 256))
    for k, (a, b) in enumerate(zip(rows, rows[1:])):
        for at in range(a, b, textscan.SLICE_BYTES):
            shares[k] += np.bincount(data[at : min(b, at + textscan.SLICE_BYTES)], minlength=256)
    shares[:, :64] = 0
    return shares / np.maximum(1, shares.sum(1, keepdims=True))


def _evidence(ids: list[np.ndarray], truth: np.ndarray) -> np.ndarray:
    """By how much, at least, each bucket's words raise the log-odds of a toxic document, scaled to about 1."""
    there = np.full((2, BUCKETS), 0.5)
    for words, label in zip(ids, truth):
        there[label, np.unique(words)] += 1
    sizes = np.bincount(truth, minlength=2)[:, None]
    odds = np.log(there / (sizes + 1 - there))
    doubt = np.sqrt((1 / there).sum(0))
    return np.clip((odds[1] - odds[0] - 2 * doubt) / 4, 0, 1.5)


def _embedded(model: ToxicityModel, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word vectors, with empty places after each row so that no filter reaches into the next; row offsets."""
    gap = max(WIDTHS)
    places = np.arange(len(words)) + gap * np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    vectors = np.zeros((len(words) + gap * (len(rows) - 1), DIMENSIONS), model.embeddings.dtype)
    total = model.embeddings[words[:, 0]]
    for k in range(1, words.shape[1]):
        total += model.embeddings[words[:, k]]
    vectors[places] = total
    return vectors, rows + gap * np.arange(len(rows))


def _convolved(model: ToxicityModel, vectors: np.ndarray) -> np.ndarray:
    """Every filter's value at every place."""
    values = []
    for w in WIDTHS:
        value = vectors @ model.filters[w][0]
        for k in range(1, w):
            value[:-k] += vectors[k:] @ model.filters[w][k]
        values.append(value)
    return np.concatenate(values, 1)


def _logits(model: ToxicityModel, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.maximum(_highest(model, words, rows) + model.bias, 0) @ model.weights + model.offset


def _highest(model: ToxicityModel, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Every filter's highest value in each row. A long text, which has a slice of its own, goes in blocks."""
    if len(rows) > 2 or len(words) <= BLOCK:
        vectors, starts = _embedded(model, words, rows)
        return np.maximum.reduceat(_convolved(model, vectors), starts[:-1], axis=0)
    found = []
    for at in range(0, len(words), BLOCK):
        # Filters that start in this block reach into the next one.
        some = words[at : at + BLOCK + max(WIDTHS) - 1]
        values = _convolved(model, _embedded(model, some, np.array([0, len(some)]))[0])
        found.append((values[:BLOCK] if at + BLOCK < len(words) else values).max(0))
    return np.max(found, 0)[None]


def _descend(model: ToxicityModel, ids: list, truth: np.ndarray, epochs: int, rng: np.random.Generator) -> None:
    """Trains all weights by Adagrad on the logistic loss, both classes counting alike."""
    balance = len(truth) / (2 * np.bincount(truth, minlength=2))
    params = [model.embeddings, *model.filters.values(), model.bias, model.weights]
    seen = [np.full_like(p, 0.1) for p in params]
    for _ in range(epochs):
        order = rng.permutation(len(ids))
        for some in np.array_split(order, max(1, len(order) // 32)):
            words = np.concatenate([ids[i] for i in some])
            rows = np.cumsum([0, *(len(ids[i]) for i in some)])
            vectors, starts = _embedded(model, words, rows)
            values = _convolved(model, vectors)
            at = np.stack([a + values[a:b].argmax(0) for a, b in zip(starts, starts[1:])])
            highest = np.take_along_axis(values, at, 0) + model.bias
            active = np.maximum(highest, 0)
            chance = 1 / (1 + np.exp(-(active @ model.weights + model.offset)))
            slope = (chance - truth[some]) * balance[truth[some]] / len(some)
            back = slope[:, None] * model.weights * (highest > 0)
            grads = [np.zeros_like(p) for p in params]
            grads[-1], grads[-2] = slope @ active, back.sum(0)
            to_word = np.full(len(vectors), -1)
            gap = max(WIDTHS)
            to_word[np.arange(len(words)) + gap * np.repeat(np.arange(len(some)), np.diff(rows))] = np.arange(len(words))
            for n, w in enumerate(WIDTHS):
                own = slice(n * FILTERS, (n + 1) * FILTERS)
                for k in range(w):
                    place = np.minimum(at[:, own] + k, len(vectors) - 1)
                    grads[1 + n][k] = np.einsum("bf,bfd->df", back[:, own], vectors[place])
                    step = back[:, own, None] * model.filters[w][k].T
                    word = to_word[place]
                    for column in range(words.shape[1]):
                        np.add.at(grads[0], words[word[word >= 0], column], step[word >= 0])
            for p, g, s in zip(params, grads, seen):
                s += g * g
                p -= 0.05 * g / np.sqrt(s)
            model.offset -= 0.05 * float(slope.sum())
