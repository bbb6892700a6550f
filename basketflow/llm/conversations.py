"""Repairing the structure of conversations by the cheapest sequence of edits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.grouped import segments

#: What may be wrong with a turn; the first that holds counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Initials of the roles that conversations consist of; other roles can't stay as they are.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
#: What the last kept turn was: none yet, or one of the roles above.
NOTHING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: The role that has to follow, for a turn that is inserted or given a new role.
NEXT = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
#: Costs of the edits; a truncated turn that isn't deleted costs something on top.
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Turns that are searched together. The search of one block knows what the rest will cost.
BLOCK = 48
_LEGAL = np.zeros((4, 4), bool)
_LEGAL[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True
_SPACE = r"\x20\x09-\x0D"


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The faults of every conversation in ``turns`` (conv_id, turn, role, text), and its cheapest repair.

    Turns are taken in order, NULL numbers first; those of the same number are ordered by role and
    a digest of their text. NULL roles and texts count as one space. A turn is blank (no character
    but white space), a duplicate (role and text came earlier), truncated (its last character that
    isn't white space is none of . ! ?) or sound. The repaired roles are a system turn or none, and
    then pairs of user and assistant; a conversation may also end up empty. Edits, by their letters:
    D deletes a turn (blank and duplicate ones must go), I inserts an empty one, K keeps one, R gives
    it the other role. Of the cheapest plans, the first in ASCII order is taken.

    Returns conv_id, gaps long (missing numbers between the first and the last turn), blank,
    duplicate, truncated, illegal long (neighbouring turns whose roles may not follow each other),
    cost long, audit string (the letters). Turns without a conversation id belong together. Extra
    columns are left out. Only a code for each turn is shuffled, and a task holds one byte for each
    turn of a conversation, as the audit does.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *_filled())
    earlier = Window.partitionBy("conv_id", "mark").orderBy(F.col("turn").asc_nulls_first())
    coded = rows.select("conv_id", "turn", "role", _mark(), _initial().alias("initial"), _own_fault().alias("fault"))
    coded = coded.withColumn("seen", F.row_number().over(earlier) > 1)
    fault = F.when(F.col("seen") & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    ordered = (
        coded.withColumn("code", (F.col("initial") * 4 + fault).cast("byte"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "mark", "seen")
        .select("conv_id", "turn", "code")
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return ordered.mapInArrow(_plans, f"conv_id {kind}, {counts}, audit string")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that are left when ``plans`` of :func:`plan_repairs` are carried out on ``turns``.

    Returns conv_id, position long (from 0), role, text. Inserted turns have an empty text. The rows
    of a conversation lie in one partition, in order. Texts stream through; none are held.
    """
    order = F.struct(F.lit(1).alias("part"), F.col("turn").cast("long").alias("turn"), F.col("role"), _mark())
    rows = turns.select("conv_id", "turn", *_filled()).select("conv_id", order.alias("at"), "role", "text")
    first = F.struct(F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit(b"").alias("mark"))
    edits = plans.select("conv_id", first.alias("at"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    ordered = (
        rows.unionByName(edits)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "at.part", F.col("at.turn").asc_nulls_first(), "at.role", "at.mark")
        .select("conv_id", "role", "text")
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_carried_out, f"conv_id {kind}, position long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of each conversation's ``role:text`` lines, joined by line ends.

    Takes the rows as :func:`repaired_turns` returns them: a conversation without gaps and in order.
    """

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        for new, rows in segments(batches, "conv_id"):
            if new and digest:
                yield pa.record_batch([name, pa.array([digest.hexdigest()])], ["conv_id", "sha256"])
            if new:
                name, digest, gap = rows.column("conv_id").slice(0, 1), hashlib.sha256(), ""
            for role, text in zip(rows.column("role").to_pylist(), rows.column("text").to_pylist()):
                digest.update(f"{gap}{role}:{text}".encode())
                gap = "\n"
        if digest:
            yield pa.record_batch([name, pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "role", "text").mapInArrow(digests, f"conv_id {kind}, sha256 string")


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the best repair of a conversation, given as one code per turn.

    Long conversations are searched in blocks from the last to the first. Each block's search knows
    what the turns behind it will cost after each role, so the parts fit together to the best plan.
    """
    future = [0, 2 * INSERT_COST, INSERT_COST, 0]  # after the last turn, only insertions are left
    blocks = []
    for start in range((len(codes) - 1) // BLOCK * BLOCK, -1, -BLOCK) if codes else ():
        entries = range(4) if start else [NOTHING]
        found = [_search(codes[start : start + BLOCK], entry, future) for entry in entries]
        future = [cost for cost, _, _ in found]
        blocks.append(found)
    state, parts = NOTHING, []
    for found in reversed(blocks):
        _, letters, state = found[state]
        parts.append(letters)
    return future[NOTHING], "".join(parts) + ("", "II", "I", "")[state]


def _search(codes: bytes, entry: int, future: list[int]) -> tuple[int, str, int]:
    """Iterative-deepening A*: cost to the end of the conversation, letters of this block, last state.

    Depth-first, with the edits in ASCII order, under a bound that rises to the least cost not yet
    ruled out. ``least`` keeps that cost for every state whose search failed, so that no state is
    entered again with too small a budget. The first path that ends within the bound is the answer.
    """
    n = len(codes)
    rest = [min(future)] * (n + 1)
    for i in range(n - 1, -1, -1):
        rest[i] = rest[i + 1] + (0, DELETE_COST, DELETE_COST, TRUNCATED_COST)[codes[i] & 3]
    least = {(n, state): cost for state, cost in enumerate(future)}

    def edits(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        initial, fault = codes[i] >> 2, codes[i] & 3
        yield "D", DELETE_COST, i + 1, state
        yield "I", INSERT_COST, i, NEXT[state]
        if fault in (BLANK, DUPLICATE):
            return
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if initial + 1 == NEXT[state] or (initial == SYSTEM and state == NOTHING):
            yield "K", extra, i + 1, initial + 1
        yield "R", REROLE_COST + extra, i + 1, NEXT[state]

    bound = least.get((0, entry), rest[0])
    while True:
        path = [(edits(0, entry), 0, entry, bound, "")]
        lows = [1 << 60]
        while path:
            moves, i, state, budget, _ = path[-1]
            for letter, cost, row, after in moves:
                need = cost + least.get((row, after), rest[row])
                if need > budget:
                    lows[-1] = min(lows[-1], need)
                elif row == n:
                    return bound, "".join(step[4] for step in path[1:]) + letter, after
                else:
                    path.append((edits(row, after), row, after, budget - cost, letter))
                    lows.append(1 << 60)
                    break
            else:
                least[i, state] = low = lows.pop()
                path.pop()
                if path:  # what the failed step costs at least
                    lows[-1] = min(lows[-1], low + path[-1][3] - budget)
        bound = least[0, entry]


def _plans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    names: list[pa.Array] = []
    codes, first, last, distinct = bytearray(), None, None, 0

    def finished() -> dict:
        array = np.frombuffer(bytes(codes), np.uint8)
        roles, faults = array >> 2, np.bincount(array & 3, minlength=4)
        cost, audit = cheapest_edits(bytes(codes))
        return {
            "gaps": 0 if first is None else last - first + 1 - distinct,
            "blank": int(faults[BLANK]),
            "duplicate": int(faults[DUPLICATE]),
            "truncated": int(faults[TRUNCATED]),
            "illegal": int((~_LEGAL[roles[:-1], roles[1:]]).sum()),
            "cost": cost,
            "audit": audit,
        }

    def batch() -> pa.RecordBatch:
        table = pa.RecordBatch.from_pandas(pd.DataFrame(held), preserve_index=False)
        return pa.record_batch([pa.concat_arrays(names), *table.columns], ["conv_id", *table.schema.names])

    for new, rows in segments(batches, "conv_id"):
        if new:
            if codes:
                held.append(finished())
            if len(held) >= 2000:
                yield batch()
                held, names = [], []
            names.append(rows.column("conv_id").slice(0, 1))
            codes, first, last, distinct = bytearray(), None, None, 0
        codes += rows.column("code").to_numpy().astype(np.uint8).tobytes()
        turns = rows.column("turn").drop_null().to_numpy()
        if len(turns):
            distinct += int((turns[1:] != turns[:-1]).sum()) + (last != turns[0])
            first, last = int(turns[0]) if first is None else first, int(turns[-1])
    if codes:
        held.append(finished())
        yield batch()


def _carried_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies the edits in the first row of each conversation to the turns that follow it."""
    names = ("", "", "user", "assistant")
    audit, at, position, state = "", 0, 0, NOTHING

    for new, rows in segments(batches, "conv_id"):
        roles, texts = rows.column("role").to_pylist(), rows.column("text").to_pylist()
        out: list[tuple[str, str]] = []
        start = 0
        if new:
            audit, at, position, state, start = texts[0], 0, 0, NOTHING, 1
        for k in range(start, len(texts) + 1):
            # Insertions come before the turn they stand at, or after the last one.
            while at < len(audit) and audit[at] == "I" and (k < len(texts) or not audit[at:].strip("I")):
                state = NEXT[state]
                out.append((names[state], ""))
                at += 1
            if k == len(texts):
                break
            if audit[at] == "K":
                state = AFTER_SYSTEM if roles[k][:1] == "s" else NEXT[state]
                out.append((roles[k], texts[k]))
            elif audit[at] == "R":
                state = NEXT[state]
                out.append((names[state], texts[k]))
            at += 1
        if out:
            name = rows.column("conv_id").slice(0, 1).take(pa.array(np.zeros(len(out), np.int64)))
            columns = [pa.array(column, pa.string()) for column in zip(*out)]
            yield pa.record_batch(
                [name, pa.array(np.arange(position, position + len(out))), *columns],
                ["conv_id", "position", "role", "text"],
            )
            position += len(out)


def _filled() -> list[Column]:
    return [F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]


def _mark() -> Column:
    """Tells turns of different role or text apart."""
    return F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)).alias("mark")


def _initial() -> Column:
    letter = F.substring("role", 1, 1)
    known = F.when(letter == "s", SYSTEM).when(letter == "u", USER).when(letter == "a", ASSISTANT)
    return known.otherwise(OTHER)


def _own_fault() -> Column:
    """BLANK, TRUNCATED or SOUND."""
    whole = F.col("text").rlike(rf"[.!?][{_SPACE}]*\z")
    return F.when(~F.col("text").rlike(f"[^{_SPACE}]"), BLANK).when(whole, SOUND).otherwise(TRUNCATED)
