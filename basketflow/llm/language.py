"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm import textscan

#: N-grams of a profile, and the distance of one that a profile lacks.
PROFILE = 400
LONGEST = 3
#: Distinct n-grams that a task counts before it passes the counts on.
HELD_NGRAMS = 1_000_000
#: Letters of a long text whose n-grams are counted at a time.
BLOCK = 1 << 20
UNKNOWN = "und"


@dataclass
class Profiles:
    languages: list[str]
    #: Distinct n-grams of all profiles, sorted, and the rank of each in each language.
    ngrams: np.ndarray
    ranks: np.ndarray


def language_profiles(docs: DataFrame) -> Profiles:
    """The most frequent n-grams of each language over all rows of ``docs`` (text, lang).

    Counts cover every row with a text and a language; tasks add them up before anything is
    shuffled. Only the PROFILE first n-grams of each language reach the driver.
    """
    counts = docs.where("text is not null and lang is not null").select("text", "lang").mapInArrow(
        _count_ngrams, "lang string, ngram long, n long"
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = (
        counts.groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= PROFILE)
        .select("lang", "ngram", "rank")
        .toArrow()
    )
    languages = sorted(set(top["lang"].to_pylist()))
    ngrams, place = np.unique(top["ngram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), PROFILE, np.float32)
    number = {name: k for k, name in enumerate(languages)}
    ranks[place, [number[name] for name in top["lang"].to_pylist()]] = top["rank"].to_numpy() - 1
    return Profiles(languages, ngrams, ranks)


def identify_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` (with a text column) with lang_pred string and score double.

    The n-grams of the whole text (1 to 3 letters, word edges included) are ranked by frequency,
    equal ones sharing their mean rank. A language's out-of-place distance sums how far each of the
    first PROFILE n-grams stands from its place in the language's profile; the nearest language
    wins, the alphabetically first on ties. ``score`` is 1 for a text that ranks as the profile does
    and 0 for one that shares no n-gram with it. Texts that are NULL or have no letter, and all
    texts if there are no profiles, are 'und' with score 0.
    """
    docs = docs.select(
        *[c for c in docs.columns if c not in ("lang_pred", "score")],
        F.lit("").alias("lang_pred"),
        F.lit(0.0).alias("score"),
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in textscan.slices(batch.column("text")):
                found = [_nearest(letters, profiles) for letters in _letters(texts)]
                rows = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-2], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                    batch.schema.names,
                )

    return docs.mapInArrow(run, docs.schema)


def _nearest(letters: np.ndarray, profiles: Profiles) -> tuple[str, float]:
    if not len(letters) or not profiles.languages:
        return UNKNOWN, 0.0
    ngrams, counts = _counted([letters])
    order = np.argsort(-counts, kind="stable")[:PROFILE]
    ngrams, counts = ngrams[order], counts[order]
    edges = np.flatnonzero(np.diff(counts, prepend=-1, append=-1))
    rank = np.repeat((edges[:-1] + edges[1:] - 1) / 2, np.diff(edges))
    place = np.minimum(np.searchsorted(profiles.ngrams, ngrams), len(profiles.ngrams) - 1)
    there = profiles.ngrams[place] == ngrams
    ranks = profiles.ranks[place[there]]
    distance = np.where(ranks < PROFILE, np.abs(ranks - rank[there, None]), PROFILE).sum(0)
    distance = distance + PROFILE * np.count_nonzero(~there)
    best = int(np.argmin(distance))
    return profiles.languages[best], float(1 - distance[best] / (PROFILE * len(ngrams)))


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def passed_on(lang: str) -> pa.RecordBatch:
        ngrams, counts = held.pop(lang)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(ngrams), pa.string()), pa.array(ngrams), pa.array(counts)], ["lang", "ngram", "n"]
        )

    for batch in batches:
        for at, texts in textscan.slices(batch.column("text")):
            langs = batch.column("lang").slice(at, len(texts)).to_pylist()
            own: dict[str, list[np.ndarray]] = {}
            for lang, letters in zip(langs, _letters(texts)):
                if len(letters):
                    own.setdefault(lang, []).append(letters)
            for lang, parts in own.items():
                counted = _counted(parts)
                held[lang] = _added(held[lang], counted) if lang in held else counted
            if sum(len(n) for n, _ in held.values()) > HELD_NGRAMS:
                yield from [passed_on(lang) for lang in list(held)]
    yield from [passed_on(lang) for lang in list(held)]


def _counted(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of the letters of some texts, sorted, and how often each occurs.

    Short texts are counted together, long ones in blocks.
    """
    short = [_ngrams(letters) for letters in texts if len(letters) <= BLOCK]
    found = np.unique(np.concatenate(short), return_counts=True) if short else None
    for letters in texts:
        for at in range(0, len(letters), BLOCK) if len(letters) > BLOCK else ():
            block = _ngrams(letters[at : at + BLOCK + LONGEST - 1], BLOCK)
            counted = np.unique(block, return_counts=True)
            found = _added(found, counted) if found else counted
    return found


def _added(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two counts of n-grams in one."""
    ngrams, place = np.unique(np.concatenate([one[0], other[0]]), return_inverse=True)
    return ngrams, np.bincount(place, np.concatenate([one[1], other[1]])).astype(np.int64)


@lru_cache
def _letter_table() -> np.ndarray:
    """For each code point: its lower-case letter, or 1 if it isn't a letter."""
    table = np.ones(0x110000, np.int32)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    letters = "".join(regex.findall(r"\p{L}+", every))
    table[np.frombuffer(letters.encode("utf-32-le"), np.uint32)] = [ord(c.lower()[0]) for c in letters]
    return table


def _letters(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's letters in lower case, with a 1 at the edges of words; nothing if it has no letter."""
    data, rows = textscan.utf8(texts)
    mapped = _mapped(data)
    if len(rows) == 2:
        begins = np.array([0, len(mapped)])
    else:
        begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[rows]
    for a, b in zip(begins.tolist(), begins[1:].tolist()):
        own = np.ones(b - a + 2, np.int32)
        own[1:-1] = mapped[a:b]
        keep = own > 1
        keep[1:] |= keep[:-1].copy()
        first = int(np.argmax(keep)) if keep.any() else len(keep)
        keep[max(0, first - 1)] = first < len(keep)
        yield own[keep] if first < len(keep) else own[:0]


def _mapped(data: np.ndarray) -> np.ndarray:
    """The lower-case letter, or 1, for each character of UTF-8 bytes."""
    parts, at = [np.empty(0, np.int32)], 0
    while at < len(data):
        end = at + textscan.SLICE_BYTES
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        points = data[at:end].tobytes().decode("utf-8").encode("utf-32-le")
        parts.append(_letter_table()[np.frombuffer(points, np.uint32)])
        at = end
    return np.concatenate(parts)


def _ngrams(letters: np.ndarray, starts: int | None = None) -> np.ndarray:
    """All n-grams of up to LONGEST letters as numbers of 21 bits a letter, but for lone word edges.

    With ``starts``, only those that start at one of the first so many places.
    """
    letters = letters.astype(np.int64)
    parts, grams = [letters[:starts][letters[:starts] > 1]], letters
    for n in range(2, LONGEST + 1):
        grams = (grams[:-1] << 21) | letters[n - 1 :]
        inside = np.ones(len(grams), bool)
        for k in range(1, n - 1):
            inside &= letters[k : k + len(grams)] > 1
        parts.append(grams[:starts][inside[:starts]])
    return np.concatenate(parts)
