"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosines."""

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

#: Width of a projection's quantisation step, for vectors of length 1.
WIDTH = 2.0
BUCKET_BLOCK = 1024


def near_vectors(vectors: DataFrame, cosine: float = 0.95, miss: float = 1e-3) -> DataFrame:
    """Every row of ``vectors`` (vec_id, embedding) with its links and component.

    Two vectors are linked when their cosine, in double precision, is ``cosine`` or more.
    Equal vectors form one class. Each class is normalised and hashed into several tables; a
    table's key is a series of random Gaussian projections, cut into steps of WIDTH. Classes that
    share a key in some table are compared exactly. The number of projections follows the number
    of classes, so that unrelated vectors rarely meet; the number of tables follows from
    ``miss``, the chance that a pair right at the threshold meets in none.

    Returns vec_id, n_links long (other rows linked directly, copies included), component_id
    (smallest vec_id reachable, itself included), kept boolean (vec_id = component_id). Vectors
    that are NULL, empty or zero, or hold NULL or non-finite components, link with nothing; nor do
    vectors of different lengths. Repeated vec_ids are separate vectors.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "near-vectors")
    usable = (
        F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).select(
        "vec_id",
        "embedding",
        F.coalesce(usable, F.lit(False)).alias("usable"),
        F.xxhash64("embedding").alias("hash_a"),
        F.xxhash64(F.lit("second"), "embedding").alias("hash_b"),
    )
    same = ["hash_a", "hash_b"]
    classes = stored(
        vectors.where("usable")
        .groupBy(same)
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("node", F.monotonically_increasing_id()),
        f"{folder}/classes",
    )
    projections, tables = table_sizes(max(2, classes.count()), cosine, miss)
    banded = classes.select("node", "embedding").mapInArrow(
        _hasher(projections, tables), "node long, table int, key long"
    )
    banded = stored(banded, f"{folder}/keys")
    buckets = (
        banded.groupBy("table", "key")
        .agg(F.count("*").alias("size"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who"))
        .where("size > 1")
        # Of tables that put the same classes together, the first one compares them.
        .groupBy("size", "who")
        .agg(F.min(F.struct("table", "key")).alias("bucket"))
        .select("bucket.*", F.ceil(F.col("size") / BUCKET_BLOCK).alias("blocks"))
    )
    members = banded.join(buckets, ["table", "key"]).join(classes.select("node", "copies", "embedding"), "node")
    dealt = grouped.in_blocks(members, ["table", "key"], "node", "blocks")
    compared = stored(
        dealt.select("cell", "part", "table", "node", "copies", "embedding").mapInArrow(
            _comparer(projections, tables, cosine), "a long, b long, links long"
        ),
        f"{folder}/compared",
    )
    counts = compared.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others"))
    roots = connected_components(spark, compared.select("a", "b"), f"{folder}/components")
    members = stored(classes.select("node", "vec_id").join(roots, "node"), f"{folder}/members")
    least = members.groupBy("root").agg(F.min("vec_id").alias("component"))
    labels = (
        classes.select(*same, "node", "vec_id", "copies")
        .join(counts, "node", "left")
        .join(members.join(least, "root").select("node", "component"), "node", "left")
        .select(
            *same,
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "vec_id").alias("component"),
        )
    )
    return (
        vectors.select("vec_id", "usable", *same)
        .join(labels, same, "left")
        .select(
            "vec_id",
            F.when(F.col("usable"), F.col("links")).otherwise(F.lit(0)).cast("long").alias("n_links"),
            F.when(F.col("usable"), F.col("component")).otherwise(F.col("vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def table_sizes(count: int, cosine: float, miss: float) -> tuple[int, int]:
    """(projections of a key, tables) for ``count`` vectors."""

    def same_step(distance: float) -> float:
        # Chance that one projection puts two vectors at this distance into the same step.
        r = WIDTH / distance
        tail = 0.5 * math.erfc(r / math.sqrt(2))
        return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))

    near, far = same_step(max(1e-6, math.sqrt(2 - 2 * cosine))), same_step(math.sqrt(2))
    projections = max(1, math.ceil(math.log(count) / -math.log(far)))
    return projections, max(1, math.ceil(math.log(miss) / math.log1p(-(near**projections))))


@lru_cache(maxsize=4)
def _directions(dimensions: int, projections: int, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng([dimensions, projections, tables])
    count = projections * tables
    odd = rng.integers(0, 1 << 62, count, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    return rng.standard_normal((dimensions, count)), rng.uniform(0, WIDTH, count), odd


def _normalised(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _keys(vectors: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """The key of each normalised vector in each table."""
    directions, shift, odd = _directions(vectors.shape[1], projections, tables)
    steps = np.floor((vectors @ directions + shift) / WIDTH).astype(np.int64).view(np.uint64)
    keys = (steps * odd).reshape(len(vectors), tables, projections).sum(2)
    return textscan.mix(keys + np.uint64(vectors.shape[1])).view(np.int64)


def _hasher(projections: int, tables: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                for some in np.array_split(own, len(own) // 1000 + 1):
                    part = batch.take(pa.array(some))
                    vectors = part["embedding"].flatten().to_numpy().reshape(len(some), length)
                    keys = _keys(_normalised(vectors), projections, tables)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(part["node"].to_numpy(), tables)),
                            pa.array(np.tile(np.arange(tables, dtype=np.int32), len(some))),
                            pa.array(keys.ravel()),
                        ],
                        ["node", "table", "key"],
                    )

    return run


def _comparer(projections: int, tables: int, cosine: float):
    """mapInArrow function over cells: each linked vector, one it links to indirectly, and its new links."""

    def compare(cell: pa.Table) -> pa.Table:
        nodes, copies, part = (cell[c].to_numpy() for c in ("node", "copies", "part"))
        vectors = _normalised(cell["embedding"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1))
        linked = vectors @ vectors.T >= cosine
        np.fill_diagonal(linked, False)
        # Pairs inside one part meet in that part's own cell.
        if (part != part[0]).any():
            linked &= part[:, None] != part
        some = np.flatnonzero(linked.any(1))
        if not len(some):
            return pa.table({"a": nodes[:0], "b": nodes[:0], "links": nodes[:0]})
        linked, nodes, copies = linked[np.ix_(some, some)], nodes[some], copies[some]
        root = grouped.reach(len(some), lambda i, others: linked[i, others])
        # A pair counts in the first table whose key it shares.
        keys = _keys(vectors[some], projections, tables)
        for earlier in range(cell["table"][0].as_py()):
            linked &= keys[:, earlier, None] != keys[:, earlier]
        return pa.table({"a": nodes, "b": nodes[root], "links": linked @ copies})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from grouped.gathered(map(compare, grouped.cells(batches)))

    return run
