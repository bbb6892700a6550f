"""Comparing the members of groups inside tasks, with groups of any size cut into blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(members: DataFrame, group: list[str], key: str, blocks: str) -> DataFrame:
    """Deals the members of every group to cells in which all pairs of members meet.

    A group is cut into ``blocks`` (a column) parts by a hash of ``key``; each cell holds one part
    or two, so its size is bounded however large the group is. Adds ``part`` and ``cell``, a hash
    of the group and the cell's parts, and sorts by it: a cell lies in one partition without gaps.
    """
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col(blocks) - 1, F.lit(0)).cast("long")))
    dealt = members.withColumn("part", F.pmod(F.xxhash64(F.lit(7), key), F.col(blocks))).withColumn("_other", other)
    cell = F.xxhash64(*group, F.least("part", "_other"), F.greatest("part", "_other"))
    return dealt.withColumn("cell", cell).drop("_other").repartition("cell").sortWithinPartitions("cell")


def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``cell`` of a stream that is sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        if held and held[-1].column("cell")[0].as_py() != ids[0]:
            yield pa.Table.from_batches(held)
            held = []
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if k:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def segments(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Cuts a stream that is sorted by ``column`` where its value changes, NULL being a value.

    Yields whether a new value begins, and rows of one value. The rows of a value can come in
    several parts, so that none has to be held.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        kinds = values.dictionary_encode(null_encoding="encode").indices.to_numpy()
        cuts = [0, *(np.flatnonzero(kinds[1:] != kinds[:-1]) + 1).tolist(), len(kinds)]
        for a, b in zip(cuts, cuts[1:]):
            yield bool(a) or last is None or values[0].as_py() != last[0], batch.slice(a, b - a)
        last = (values[len(values) - 1].as_py(),)


def reach(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Component numbers of ``n`` members; ``linked(i, others)`` says which of ``others`` link to i.

    Walks breadth-first and compares a member only with those not reached yet.
    """
    root = np.full(n, -1)
    rest = np.arange(n)
    while len(rest):
        start, rest = int(rest[0]), rest[1:]
        root[start] = start
        queue = [start]
        while queue and len(rest):
            found = linked(queue.pop(), rest)
            root[rest[found]] = start
            queue.extend(rest[found].tolist())
            rest = rest[~found]
    return root


def stars(nodes: np.ndarray, root: np.ndarray) -> pa.Table:
    """A link from each member to its component's first member."""
    away = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"a": nodes[away], "b": nodes[root[away]]})


def gathered(tables: Iterable[pa.Table], rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Joins small tables into record batches of about ``rows`` rows."""
    held: list[pa.Table] = []
    for table in tables:
        if table.num_rows:
            held.append(table)
        if sum(t.num_rows for t in held) >= rows:
            yield from pa.concat_tables(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.concat_tables(held).combine_chunks().to_batches()
