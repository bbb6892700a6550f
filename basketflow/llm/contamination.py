"""Benchmark passages in documents, found by winnowing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm import textscan
from basketflow.llm.components import stored
from basketflow.workspace import run_folder

#: Words of the benchmark that one scan of the documents looks for. A larger benchmark takes
#: several scans, so what tasks hold stays bounded.
WORDS_PER_SCAN = 2_000_000


@dataclass
class Fingerprints:
    """What a scan looks for: a part of the benchmark's windows and their winnowed k-grams."""

    window: int
    gram: int
    #: Distinct fingerprints, sorted.
    grams: np.ndarray
    #: By window length in words: sorted window hashes, and the number of the item of each.
    windows: dict[int, tuple[np.ndarray, np.ndarray]]
    items: pa.Array


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """Which words of every row of ``docs`` (doc_id, text) lie in passages of ``benchmark`` (item_id, text).

    A passage is ``window`` consecutive words of an item (ASCII letters, digits and characters
    beyond ASCII, lower-cased from A to Z); an item of fewer words, but not none, is one passage.

    Winnowing keeps, of the hashes of all ``gram``-word runs, the least in each window of
    ``window - gram + 1`` runs. Equal passages have the same least hash, so a document and an item
    that share a passage share a fingerprint. Documents with a shared fingerprint have their hits
    extended: every passage around them is looked up, and its words count as hit.

    Returns the columns of ``docs`` and n_words long, n_hit long (words inside shared passages),
    items (array of the item_ids with shared passages, each once) and hit_spans (array of start
    and end, in words, of each stretch of hit words). NULL texts have no words and NULL items no
    passages; an empty benchmark marks nothing. Items without an id count as hits but are not
    listed. Columns of ``docs`` with those names are replaced.
    """
    if not 0 < gram <= window:
        raise ValueError("gram must be between 1 and window")
    spark = docs.sparkSession
    item = benchmark.schema["item_id"].dataType.simpleString()
    docs = docs.select(
        *[c for c in docs.columns if c not in ("n_words", "n_hit", "items", "hit_spans")],
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(f"array<{item}>").alias("items"),
        F.array().cast("array<struct<start:long,end:long>>").alias("hit_spans"),
    )
    items, count = _parts(benchmark)
    if count > 1:
        folder = run_folder(spark, "contamination")
        items = stored(items, f"{folder}/items")
    for number in range(count):
        if number:
            docs = stored(docs, f"{folder}/scan-{number}")
        # Only this part of the benchmark is in memory, and only until its scan is set up.
        wanted = _fingerprints(items.where(F.col("part") == number).drop("part").toArrow(), window, gram)
        docs = docs.mapInArrow(_scanner(wanted), docs.schema)
        del wanted
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return docs.withColumn("n_hit", hit)


def _parts(benchmark: DataFrame) -> tuple[DataFrame, int]:
    """The distinct items with the number of their part, and how many parts of about WORDS_PER_SCAN words there are."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text") / 4), F.lit(0))).first()[0]
    count = max(1, round(size / WORDS_PER_SCAN + 0.5))
    return items.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(count))), count


def _fingerprints(part: pa.Table, window: int, gram: int) -> Fingerprints:
    texts = part["text"].combine_chunks()
    hashed = [textscan.hash_words(t, textscan.ALPHANUMERIC) for _, t in textscan.slices(texts)]
    counts = np.concatenate([np.zeros(0, np.int64), *(np.diff(rows) for _, rows in hashed)])
    words = np.concatenate([np.zeros(0, np.uint64), *(w for w, _ in hashed)])
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    windows, grams = {}, [np.zeros(0, np.uint64)]
    for length in np.unique(np.minimum(counts[counts > 0], window)).tolist():
        own = np.flatnonzero((counts == length) | ((counts > length) & (length == window)))
        some = np.concatenate([words[rows[k] : rows[k + 1]] for k in own])
        some_rows = np.concatenate([[0], np.cumsum(counts[own])])
        runs, offsets = textscan.hash_ngrams(some, some_rows, length)
        order = np.argsort(runs, kind="stable")
        windows[length] = runs[order], np.repeat(own, np.diff(offsets))[order]
        short = min(gram, length)
        least = winnow(*textscan.hash_ngrams(some, some_rows, short), length - short + 1)
        grams.append(least)
    return Fingerprints(window, gram, np.unique(np.concatenate(grams)), windows, part["item_id"].combine_chunks())


def winnow(runs: np.ndarray, rows: np.ndarray, width: int) -> np.ndarray:
    """The distinct least hashes of all windows of ``width`` runs that lie in one row."""
    if len(runs) < width:
        return runs[:0]
    least = np.lib.stride_tricks.sliding_window_view(runs, width).min(1)
    inside = np.arange(len(least)) + width <= np.repeat(rows[1:], np.diff(rows))[: len(least)]
    return np.unique(least[inside])


def _scanner(wanted: Fingerprints):
    """mapInArrow function that adds the hits of one part of the benchmark."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = sorted(wanted.windows)
        grams = sorted({min(wanted.gram, length) for length in lengths})
        # One bit for each 24-bit prefix rules out nearly all words' runs before the exact search.
        known = np.zeros(1 << 24, bool)
        known[wanted.grams >> np.uint64(40)] = True
        for batch in batches:
            for at, texts in textscan.slices(batch.column("text")):
                rows_in = batch.slice(at, len(texts))
                words, rows = textscan.hash_words(texts, textscan.ALPHANUMERIC)
                suspects = np.zeros(len(texts), bool)
                for gram in grams:
                    runs, offsets = textscan.hash_ngrams(words, rows, gram)
                    maybe = np.flatnonzero(known[runs >> np.uint64(40)])
                    maybe = maybe[_member(runs[maybe], wanted.grams)]
                    suspects[np.searchsorted(offsets, maybe, "right") - 1] = True
                spans, items = rows_in["hit_spans"].to_pylist(), rows_in["items"].to_pylist()
                for k in np.flatnonzero(suspects):
                    own = words[rows[k] : rows[k + 1]]
                    hit = np.zeros(len(own) + 1, np.int8)
                    for span in spans[k]:
                        hit[span["start"] : span["end"]] = 1
                    numbers = _extend(own, hit, wanted)
                    names = wanted.items.take(pa.array(numbers)).to_pylist()
                    items[k] = list(dict.fromkeys([*items[k], *(n for n in names if n is not None)]))
                    edges = np.flatnonzero(np.diff(hit, prepend=0))
                    spans[k] = [{"start": a, "end": b} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
                new = {
                    "n_words": pa.array(np.diff(rows)),
                    "hit_spans": pa.array(spans, batch.schema.field("hit_spans").type),
                    "items": pa.array(items, batch.schema.field("items").type),
                }
                yield pa.RecordBatch.from_arrays(
                    [new.get(name, rows_in.column(i)) for i, name in enumerate(batch.schema.names)], batch.schema.names
                )

    return run


def _extend(words: np.ndarray, hit: np.ndarray, wanted: Fingerprints) -> np.ndarray:
    """Marks the words of every shared passage of one document; returns the numbers of their items."""
    found = [np.zeros(0, np.int64)]
    for length, (hashes, numbers) in wanted.windows.items():
        if len(words) < length:
            continue
        runs = textscan.hash_ngrams(words, np.array([0, len(words)]), length)[0]
        first = np.searchsorted(hashes, runs)
        last = np.searchsorted(hashes, runs, "right")
        shared = np.flatnonzero(last > first)
        for k in range(length):
            hit[shared + k] = 1
        bounds = np.unique(np.stack([first[shared], last[shared]]), axis=1)
        found += [numbers[a:b] for a, b in bounds.T]
    return np.unique(np.concatenate(found))


def _member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which ``values`` occur in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values
