"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. One scan turns every text into its set of word shingles, and keeps only the set's size, its
   fingerprint and a MinHash signature. Documents with equal sets become one class, so exact
   copies are never compared.
2. The signature's bands are bucket keys. Inside each bucket, signatures are compared in batches
   of hashes; after each batch, a pair is dropped once the posterior probability that its
   similarity reaches the threshold falls below the miss probability.
3. Survivors form candidate groups. The texts of only these classes are read again, and their
   full shingle sets compared: links rest on exact similarities alone.

Buckets and candidate groups of any size are cut into blocks (``grouped.in_blocks``), results
are links to one member per block rather than all pairs, and connected components join them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm import grouped, textscan
from basketflow.llm.components import connected_components, stored
from basketflow.workspace import run_folder

HASHES = 128
#: Hashes that are compared before each look at the posterior.
BATCH = 32
BUCKET_BLOCK = 1024
GROUP_BLOCK_SHINGLES = 1 << 20


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = 1e-4
) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its near-duplicate component.

    Two documents are linked when their sets of distinct ``shingle_words``-word shingles (ASCII
    lower case, words parted by white space) have a Jaccard similarity of ``percent`` / 100 or
    more. ``miss`` bounds the chance that banding, and each look at the posterior, overlooks a
    pair right at the threshold.

    Returns doc_id, n_shingles long, component_id (smallest doc_id reachable by links, itself
    included), kept boolean (doc_id = component_id), component long (a key of the component, NULL
    without shingles) and text_key long (xxhash64 of the text). A text of fewer words has one shingle, the whole sequence. NULL
    texts and texts without words have no shingles and link with nothing. Repeated doc_ids are
    separate documents; NULL ids count only where a group has no other. Other columns are left
    aside.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-duplicates")
    bands, rows = banding(percent / 100, miss)
    docs = docs.select("doc_id", "text")
    described = stored(
        docs.withColumn("text_key", F.xxhash64("text")).mapInArrow(
            _describer(shingle_words, bands, rows),
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, n_shingles long, "
            "set_a long, set_b long, keys array<long>",
        ),
        f"{folder}/described",
    )
    same = ["set_a", "set_b", "n_shingles"]
    classes = stored(
        described.where("n_shingles > 0")
        .groupBy(same)
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("one"), F.first("keys").alias("keys"))
        .select(*same, "one.doc_id", "one.text_key", "keys", F.monotonically_increasing_id().alias("node")),
        f"{folder}/classes",
    )
    alike = _alike_signatures(classes, percent / 100, miss, rows)
    candidates = connected_components(spark, alike, f"{folder}/candidates")
    linked = _linked_sets(docs, classes, stored(candidates, f"{folder}/candidate-groups"), shingle_words, percent)
    roots = connected_components(spark, linked, f"{folder}/components")
    members = stored(classes.select("node", "doc_id", *same).join(roots, "node"), f"{folder}/members")
    least = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    # Classes without links are components of their own.
    labels = classes.select("node", *same, "doc_id").join(
        members.join(least, "root").select("node", "root", "component_id"), "node", "left"
    ).select(*same, F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("root", "node").alias("component"))
    wordless = F.col("n_shingles") == 0
    return (
        described.select("doc_id", "text_key", *same)
        .join(labels, same, "left")
        .withColumn("component_id", F.when(wordless, F.col("doc_id")).otherwise(F.col("component_id")))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", "kept", "component", "text_key")
    )


@lru_cache
def banding(threshold: float, miss: float) -> tuple[int, int]:
    """(bands, rows) of the longest bands that miss a pair at the threshold with probability ``miss`` at most."""
    fit = [r for r in range(1, 8) if (1 - threshold**r) ** (HASHES // r) <= miss]
    rows = max(fit, default=1)
    return HASHES // rows, rows


@lru_cache
def least_matches(threshold: float, miss: float, hashes: int) -> list[int]:
    """For each look, how many equal hashes a pair needs to stay.

    With a uniform prior, the similarity after m matches in n hashes is Beta(m + 1, n - m + 1)
    distributed; it reaches t with the probability that n + 1 draws at t succeed m times at most.
    """
    needs = []
    for n in range(BATCH, hashes + 1, BATCH):
        below, m = 0.0, 0
        while True:
            below += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if below >= miss:
                break
            m += 1
        needs.append(m)
    return needs


def _describer(shingle_words: int, bands: int, rows: int):
    """mapInArrow function: size, fingerprint and banded signature of each text's shingle set."""
    rng = np.random.default_rng(20_240_601)
    flip = rng.integers(0, 1 << 32, bands * rows, np.uint64).astype(np.uint32)
    scale = rng.integers(0, 1 << 31, bands * rows, np.uint64).astype(np.uint32) * np.uint32(2) + np.uint32(1)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in textscan.slices(batch.column("text")):
                sets, offsets = shingle_sets(texts, shingle_words)
                sizes = np.diff(offsets)
                full = sizes > 0
                starts = offsets[:-1][full]
                prints = np.zeros((2, len(sizes)), np.uint64)
                keys = np.zeros((len(sizes), bands), np.int64)
                if len(starts):
                    prints[0, full] = np.add.reduceat(sets, starts)
                    prints[1, full] = np.add.reduceat(textscan.mix(sets), starts)
                    short = (sets >> np.uint64(32)).astype(np.uint32)
                    least = np.stack([np.minimum.reduceat((short ^ f) * s, starts) for f, s in zip(flip, scale)], 1)
                    # One well-mixed byte of each minimum; a band's bytes make up its key.
                    octets = ((least * np.uint32(0x85EBCA6B)) >> np.uint32(24)).reshape(-1, bands, rows)
                    keys[full] = (octets.astype(np.int64) << (8 * np.arange(rows))).sum(2)
                kept = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [
                        kept.column("doc_id"),
                        kept.column("text_key"),
                        pa.array(sizes),
                        pa.array(prints[0].view(np.int64)),
                        pa.array(prints[1].view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * bands, keys.ravel()),
                    ],
                    ["doc_id", "text_key", "n_shingles", "set_a", "set_b", "keys"],
                )

    return describe


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, and each row's offset in them."""
    runs, rows = textscan.hash_ngrams(*textscan.hash_words(texts, textscan.SPACED), shingle_words)
    sets = [np.unique(runs[a:b]) for a, b in zip(rows, rows[1:])]
    return np.concatenate([runs[:0], *sets]), np.cumsum([0, *map(len, sets)])


def _alike_signatures(classes: DataFrame, threshold: float, miss: float, rows: int) -> DataFrame:
    """Links (a, b) that join all classes whose signatures survive the posterior's looks."""
    banded = classes.select("node", F.posexplode("keys").alias("band", "key"))
    buckets = (
        banded.groupBy("band", "key")
        .agg(F.count("*").alias("size"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who"))
        .where("size > 1")
        # Bands that put the same classes together need one look only.
        .groupBy("size", "who")
        .agg(F.min(F.struct("band", "key")).alias("bucket"))
        .select("bucket.*", F.ceil(F.col("size") / BUCKET_BLOCK).alias("blocks"))
    )
    members = banded.join(buckets, ["band", "key"]).join(classes.select("node", "keys"), "node")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def survivors(cell: pa.Table) -> pa.Table:
            nodes = cell["node"].to_numpy()
            keys = cell["keys"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
            octets = np.ascontiguousarray(keys).view(np.uint8).reshape(len(nodes), -1, 8)[:, :, :rows]
            octets = octets.reshape(len(nodes), -1)
            needs = least_matches(threshold, miss, octets.shape[1])

            def linked(i: int, others: np.ndarray) -> np.ndarray:
                left, same = np.arange(len(others)), 0
                for look, need in enumerate(needs):
                    part = slice(look * BATCH, (look + 1) * BATCH)
                    same = same + (octets[others[left], part] == octets[i, part]).sum(1)
                    left, same = left[same >= need], same[same >= need]
                found = np.zeros(len(others), bool)
                found[left] = True
                return found

            return grouped.stars(nodes, grouped.reach(len(nodes), linked))

        yield from grouped.gathered(map(survivors, grouped.cells(batches)))

    dealt = grouped.in_blocks(members, ["band", "key"], "node", "blocks").select("cell", "node", "keys")
    return dealt.mapInArrow(compare, "a long, b long")


def _linked_sets(
    docs: DataFrame, classes: DataFrame, candidates: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Links (a, b) that join all classes of a candidate group whose full sets are similar enough."""
    wanted = candidates.join(classes.select("node", "doc_id", "text_key", "n_shingles"), "node")
    blocks = wanted.groupBy("root").agg(
        F.ceil(F.sum("n_shingles") / GROUP_BLOCK_SHINGLES).cast("long").alias("blocks")
    )
    wanted = wanted.join(blocks, "root").select("root", "node", "blocks", F.col("doc_id").alias("id"), "text_key")
    texts = docs.withColumn("key", F.xxhash64("text")).join(
        wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("text_key"))
    )

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(cell: pa.Table) -> pa.Table:
            nodes, first = np.unique(cell["node"].to_numpy(), return_index=True)
            cell = cell.take(first)
            parts = [shingle_sets(t, shingle_words) for _, t in textscan.slices(cell["text"].combine_chunks())]
            sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
            sets = np.concatenate([s for s, _ in parts])
            starts = np.concatenate([[0], np.cumsum(sizes)])
            _, numbers = np.unique(sets, return_inverse=True)
            mark = np.zeros(int(numbers.max()) + 1, bool)

            def linked(i: int, others: np.ndarray) -> np.ndarray:
                own = numbers[starts[i] : starts[i + 1]]
                mark[own] = True
                # Sizes alone rule out many: the intersection is at most the smaller set.
                small, large = np.minimum(sizes[i], sizes[others]), np.maximum(sizes[i], sizes[others])
                fit = np.flatnonzero(100 * small >= percent * large)
                found = np.zeros(len(others), bool)
                if len(fit):
                    at = others[fit]
                    ends = np.cumsum(sizes[at])
                    where = np.repeat(starts[at] - ends + sizes[at], sizes[at]) + np.arange(ends[-1])
                    shared = np.add.reduceat(mark[numbers[where]], ends - sizes[at], dtype=np.int64)
                    found[fit] = 100 * shared >= percent * (sizes[i] + sizes[at] - shared)
                mark[own] = False
                return found

            return grouped.stars(nodes, grouped.reach(len(nodes), linked))

        yield from grouped.gathered(map(links, grouped.cells(batches)))

    dealt = grouped.in_blocks(texts, ["root"], "node", "blocks").select("cell", "node", "text")
    return dealt.mapInArrow(verify, "a long, b long")
