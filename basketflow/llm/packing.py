"""Packing documents into fixed-length training sequences by dynamic programming."""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from basketflow.llm import textscan
from basketflow.llm.tokens import encoding

#: Ids that are planned together; the plan's last, unfinished sequence passes on to the next part.
PLANNED_TOKENS = 1 << 18
#: Costs of a cut, in padding ids: after a document, after a sentence, inside a sentence.
AFTER_DOCUMENT, AFTER_SENTENCE, INSIDE_SENTENCE = 0, 1, 4

PIECES = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
)


def pack(docs: DataFrame, vocabulary: str, window: int = 1024, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Packs every row of ``docs`` (doc_id, text) into sequences of at most ``window`` ids.

    A document is its text's ids under the ``tokenizer.json`` vocabulary and then ``end_id``.
    Documents keep their order in each input partition. Where sequences end is chosen by dynamic
    programming over the possible cuts (document ends, sentence ends, and places inside long
    sentences): the plan has the least sum of padding and cutting costs, and a monotone queue
    finds each cut's best predecessor in constant time. What is left at a partition's end is
    dealt to sequences whose lengths are powers of two, which need no padding.

    Returns one row per piece: doc_id, start long (the document's ids before it), length long,
    ids_crc32 long (of its ids as little-endian unsigned 32-bit numbers), doc_tokens long,
    sequence_id long, offset long (in the sequence, gapless from 0), ids array<int> (NULL
    unless ``with_ids``). NULL and empty texts are the end id alone. Repeated rows are packed
    as often as they come.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(vocabulary)
        ends = _sentence_ends(encoder.by_pattern)
        context = TaskContext.get()
        sequence = (context.partitionId() if context else 0) << 33
        held = _Held()
        for batch in batches:
            for at, texts in textscan.slices(batch.column("text")):
                names = batch.column("doc_id").slice(at, len(texts))
                for k, text in enumerate(texts.to_pylist()):
                    held.add(names[k : k + 1], np.append(encoder.encode(text), np.uint32(end_id)))
                    if held.size >= PLANNED_TOKENS:
                        cuts = _plan(*held.cuts(ends, window), window)
                        yield held.take(cuts[:-1], sequence, with_ids)
                        sequence += len(cuts) - 1
        cuts = _plan(*held.cuts(ends, window), window) if held.size else [0]
        rest = held.size - (cuts[-2] if len(cuts) > 1 else 0)
        cuts = cuts[:-1] + [held.size - (rest & ((1 << k) - 1)) for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
        if held.size:
            yield held.take(cuts, sequence, with_ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {PIECES}")


def _sentence_ends(encoder) -> np.ndarray:
    """Which ids end a sentence: those whose text holds a line end or ends with . ! or ?"""
    ends = np.zeros(encoder.n_vocab, bool)
    for token in encoder.token_byte_values():
        if b"\n" in token or token.endswith((b".", b"!", b"?")):
            ends[encoder.encode_single_token(token)] = True
    return ends


def _plan(cuts: np.ndarray, costs: np.ndarray, window: int) -> list[int]:
    """The cheapest chain of cuts from 0 to the last one, no further than ``window`` apart.

    The best cost up to cut j is costs[j] plus the minimum, over cuts i in reach, of the cost up
    to i plus the padding window - (cuts[j] - cuts[i]). The queue holds the candidates for i in
    rising order of cost[i] + cuts[i].
    """
    places, extra = cuts.tolist(), costs.tolist()
    before = [0] * len(places)
    queue = deque([(0, 0, 0)])  # value, place, number
    for j in range(1, len(places)):
        place = places[j]
        while place - queue[0][1] > window:
            queue.popleft()
        value, _, before[j] = queue[0]
        value += window + extra[j]  # cost up to j, plus its place
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, j))
    chain, j = [], len(places) - 1
    while j:
        chain.append(places[j])
        j = before[j]
    return chain[::-1]


class _Held:
    """The ids that wait for their sequence, with the documents they belong to."""

    def __init__(self):
        self.size = 0
        self._ids: list[np.ndarray] = []
        self._names: list[pa.Array] = []
        self._starts: list[int] = []
        self._totals: list[int] = []

    def add(self, name: pa.Array, ids: np.ndarray) -> None:
        self._names.append(name)
        self._ids.append(ids)
        self._starts.append(0)
        self._totals.append(len(ids))
        self.size += len(ids)

    def cuts(self, sentence_ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
        """All places for cuts, from 0 to the end, and what each costs."""
        ids = np.concatenate(self._ids)
        ends = np.cumsum([len(x) for x in self._ids])
        cost = np.full(len(ids) + 1, -1, np.int8)
        cost[1:][sentence_ends[ids]] = AFTER_SENTENCE
        cost[ends] = AFTER_DOCUMENT
        # Inside sentences: where a sequence that began at an end is full, and at regular places.
        natural = np.flatnonzero(cost >= 0)
        inside = np.concatenate([natural + window, np.arange(window // 8, len(ids), window // 8)])
        inside = inside[inside < len(ids)]
        cost[inside[cost[inside] < 0]] = INSIDE_SENTENCE
        cost[[0, len(ids)]] = AFTER_DOCUMENT
        places = np.flatnonzero(cost >= 0)
        return places, cost[places]

    def take(self, cuts: list[int], sequence: int, with_ids: bool) -> pa.RecordBatch:
        """The pieces up to the last cut, as rows; the ids behind it stay."""
        ends = np.cumsum([len(x) for x in self._ids])
        begins = ends - [len(x) for x in self._ids]
        last = cuts[-1] if cuts else 0
        edges = np.unique(np.concatenate([[0], begins, cuts]).astype(np.int64))
        edges = np.append(edges[edges < last], last) if last else edges[:0]
        froms, tos = edges[:-1], edges[1:]
        doc = np.searchsorted(ends, froms, "right")
        number = np.searchsorted(cuts, froms, "right")
        window_starts = np.concatenate([[0], cuts]).astype(np.int64)[number]
        ids = np.concatenate(self._ids)
        parts = [ids[a:b] for a, b in zip(froms, tos)]
        lengths = tos - froms
        names = pa.concat_arrays(self._names)
        rows = pa.RecordBatch.from_arrays(
            [
                names.take(pa.array(doc)),
                pa.array(froms - begins[doc] + np.array(self._starts, np.int64)[doc]),
                pa.array(lengths),
                pa.array([zlib.crc32(part.astype("<u4")) for part in parts], pa.int64()),
                pa.array(np.array(self._totals, np.int64)[doc]),
                pa.array(sequence + number),
                pa.array(froms - window_starts),
                pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), ids[:last].astype(np.int32)
                )
                if with_ids
                else pa.nulls(len(parts), pa.list_(pa.int32())),
            ],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"],
        )
        k = int(np.searchsorted(ends, last, "right"))
        used = last - int(begins[k]) if k < len(ends) else 0
        self._names, self._totals = self._names[k:], self._totals[k:]
        self._starts, self._ids = self._starts[k:], self._ids[k:]
        if used:
            self._starts[0] += used
            self._ids[0] = self._ids[0][used:]
        self.size -= last
        return rows
