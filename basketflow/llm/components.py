"""Connected components of a link table, and the stored intermediate tables they need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet and reads it back: later steps survive lost executors without recomputing it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of ``links`` (a long, b long): the smallest node it reaches.

    Alternates two contractions until nothing changes: every node passes its larger neighbours
    to its smallest one, then its smaller ones. Each is an aggregate and a join. The aggregates are
    stored before they are joined, since only then can Spark deal the links of one node to several
    tasks. The number of turns grows with the logarithm of the longest path. Every turn is stored in
    ``folder``. Self-links and repeated links are harmless.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        f"{folder}/links-0",
    )
    before, turn = _fingerprint(edges), 0
    while True:
        turn += 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        least = stored(least, f"{folder}/least-{turn}")
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = stored(larger, f"{folder}/larger-{turn}")
        smallest = stored(larger.groupBy("u").agg(F.min("v").alias("m")), f"{folder}/smallest-{turn}")
        smaller = larger.join(smallest, "u")
        edges = stored(
            smaller.select("u", F.col("m").alias("v"))
            .unionByName(smaller.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct(),
            f"{folder}/links-{turn}",
        )
        state = _fingerprint(edges)
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
