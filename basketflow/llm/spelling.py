"""Grouping spelling variants of a corpus's words around their most frequent form."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm import textscan
from basketflow.llm.components import stored
from basketflow.workspace import run_folder

#: Words are longest runs of these letters, once A-Z is lower-cased.
WORD = re.compile("[a-zÀ-ÿ]+")
#: Distinct words whose counts a task holds before it passes them on, and neighbour keys made at a time.
HELD_WORDS, HELD_KEYS = 500_000, 1 << 20
#: Longer words aren't copied beside each of their neighbours.
LONG_WORD = 50


def word_counts(docs: DataFrame) -> DataFrame:
    """word, n long: how often each word comes in all texts of ``docs`` (text); NULL has no words."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def table() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for _, texts in textscan.slices(batch.column("text")):
                for text in pc.ascii_lower(texts).to_pylist():
                    counts.update(WORD.findall(text))
                if len(counts) >= HELD_WORDS:
                    yield table()
                    counts.clear()
        yield table()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def spelling_variants(
    docs: DataFrame, letters: int = 6, occurrences: int = 5, factor: int = 5, symbols: int | None = None
) -> DataFrame:
    """Groups the words of ``docs`` (text) that are one edit apart around the most frequent spelling.

    Considers words of at least ``letters`` letters that come at least ``occurrences`` times. Two are
    near if one inserted, deleted or replaced letter makes them equal. A word's form is its near word
    with the most occurrences (ties: the first in code-point order), if that has ``factor`` times as
    many as the word itself. Its root is where the chain of forms ends.

    To find near words, letters are hashed to a few symbols, which makes words of few distinct
    neighbours. Every word is joined by all one-edit neighbours of its reduced form to the reduced
    forms of the others, and the words themselves are compared. More ``symbols`` mean more neighbours
    but fewer chance hits; by default their number grows slowly with the vocabulary. It changes no result.

    Returns word, form (or NULL), root string, n, n_near, form_n long.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "spelling")
    words = word_counts(docs).where((F.col("n") >= occurrences) & (F.length("word") >= letters))
    words = stored(words, f"{folder}/words")
    total, most = words.agg(F.count("*"), F.max("n")).first()
    near = near_words(words, symbols or max(4, round(total**0.12)))
    # The least of (-n, word) is the most frequent near word, and the first of those.
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), F.col("other"))).alias("best")
    )
    formed = words.join(best, "word", "left").select("word", "n", "n_near", "best.other", (-F.col("best.col1")).alias("other_n"))
    follows = F.col("other_n") >= factor * F.col("n")
    formed = stored(
        formed.select(
            "word",
            F.when(follows, F.col("other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(follows, F.col("other_n")).alias("form_n"),
        ),
        f"{folder}/forms",
    )

    # Each step of a chain multiplies the occurrences, which bounds its length; each turn doubles the steps.
    links, steps, longest = formed.where("form is not null").select("word", F.col("form").alias("root")), 1, 1
    while factor**longest * occurrences <= (most or 0):
        longest += 1
    while steps < longest:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        links, steps = stored(links, f"{folder}/roots-{steps}"), 2 * steps
    return formed.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def near_words(words: DataFrame, symbols: int) -> DataFrame:
    """word, other, other_n: all pairs of ``words`` (word, n) that are one edit apart, in both directions."""
    reduced = _keys(words, symbols)
    own = reduced.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("own").alias("key"))
    # Spark can't foresee how many neighbours a word has: unless told to merge, it may take their
    # whole list for a small table and send it to every executor.
    own = own.hint("merge")
    is_long, name, one_edit = F.length("word") > LONG_WORD, F.xxhash64("word"), F.levenshtein("word", "other", 1) == 1
    near = reduced.where(~is_long).select("word", F.explode("near").alias("key")).join(own, "key").where(one_edit)
    long = reduced.where(is_long).select(name.alias("name"), F.explode("near").alias("key")).join(own, "key")
    long = long.join(words.where(is_long).select("word", name.alias("name")), "name").where(one_edit)
    return near.unionByName(long.drop("name")).drop("key")


def _keys(words: DataFrame, symbols: int) -> DataFrame:
    """Adds the hash of each word's reduced form (own) and of all its neighbours (near array<long>)."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word").to_pylist()
            lengths = np.array([len(text) for text in texts], np.int64)
            for length in np.unique(lengths):
                same = np.flatnonzero(lengths == length)
                size = max(1, HELD_KEYS // (2 * symbols * int(length) + symbols))
                for at in range(0, len(same), size):
                    rows = same[at : at + size]
                    letters = np.frombuffer("".join(texts[k] for k in rows).encode("utf-32-le"), np.uint32)
                    own, near, counts = _neighbours(_reduce(letters, symbols).reshape(len(rows), -1), symbols)
                    taken = batch.take(pa.array(rows))
                    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                    lists = pa.ListArray.from_arrays(ends, near.view(np.int64))
                    yield pa.record_batch(
                        [taken.column("word"), taken.column("n"), pa.array(own.view(np.int64)), lists],
                        ["word", "n", "own", "near"],
                    )

    return words.select("word", "n").mapInArrow(keys, "word string, n long, own long, near array<long>")


def _reduce(letters: np.ndarray, symbols: int) -> np.ndarray:
    """Symbols from 1 on, as 64-bit numbers."""
    return textscan.mix(letters.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(symbols) + np.uint64(1)


def _neighbours(words: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words of equal length, of all words at most one edit away, and how many each has.

    ``words`` holds a row of symbols for each word. A word's hash is a polynomial in its symbols, so
    that of a neighbour follows from the sums before and behind the edit. Edits that lead to the same
    word are made once: a symbol is deleted only at the end of a run, and inserted only where it
    doesn't follow itself.
    """
    n, length = words.shape
    base = np.uint64(0xD1342543DE82EF95)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(length, base)]))
    before = np.concatenate([np.zeros((n, 1), np.uint64), np.cumsum(words * powers[:length], 1)], 1)
    whole = before[:, -1:]
    deleted = before[:, :-1] + (whole - before[:, 1:]) * inverse
    found, valid = [whole, deleted], [np.ones((n, 1), bool), np.ones((n, length), bool)]
    valid[1][:, :-1] = words[:, :-1] != words[:, 1:]
    opened = before + (whole - before) * base  # a gap before each symbol, and at the end
    for symbol in range(1, symbols + 1):
        symbol = np.uint64(symbol)
        found += [whole + (symbol - words) * powers[:length], opened + symbol * powers]
        valid += [words != symbol, np.concatenate([np.ones((n, 1), bool), words != symbol], 1)]
    keys, valid = textscan.mix(np.concatenate(found, 1)), np.concatenate(valid, 1)
    return keys[:, 0].copy(), keys[valid], valid.sum(1)
