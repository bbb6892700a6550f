"""Repair of conversations. All turns are made up for these tests."""

import hashlib
import random

import pytest

from basketflow.llm import conversations
from basketflow.llm.conversations import cheapest_edits, conversation_digests, plan_repairs, repaired_turns
from basketflow.llm.jobs import conversation_repairs

SCHEMA = "conv_id long, turn long, role string, text string"


def plainly(codes):
    """Cheapest edits by trying all plans, turn by turn, keeping the best for each last role."""
    best = {"": (0, "")}  # last kept initial -> (cost, letters)
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}

    def keep_best(table, state, plan):
        table[state] = min(table.get(state, plan), plan)

    def with_insertions(table):
        for _ in range(3):
            for state, (cost, letters) in list(table.items()):
                keep_best(table, follow[state], (cost + 3, letters + "I"))

    for code in codes:
        with_insertions(best)
        initial, fault, after = "sua?"[code >> 2], code & 3, {}
        for state, (cost, letters) in best.items():
            keep_best(after, state, (cost + 4, letters + "D"))
            if fault in (1, 2):
                continue
            extra = 3 if fault == 3 else 0
            if initial == follow[state] or (initial == "s" and state == ""):
                keep_best(after, initial, (cost + extra, letters + "K"))
            keep_best(after, follow[state], (cost + 3 + extra, letters + "R"))
        best = after
    with_insertions(best)
    return min(best[state] for state in ("", "a") if state in best)


@pytest.mark.parametrize("block", [1, 3, 48])
def test_edits_are_the_cheapest_and_first(block, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", block)
    draw = random.Random(5)
    for _ in range(1000):
        codes = bytes(draw.choice([4, 4, 8, 8, 0, 12, 5, 10, 7, 11]) for _ in range(draw.randrange(14)))
        assert cheapest_edits(codes) == plainly(codes), codes


def test_long_conversations_are_searched_in_linear_time():
    draw = random.Random(6)
    codes = bytes(draw.choice([4, 8, 4, 8, 0, 5, 7, 11]) for _ in range(5000))
    assert cheapest_edits(codes) == plainly(codes)


def test_repair(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 1, "user", "One?"), (2, 4, "assistant", "Two"), (2, 9, "tool", "Three."),
        (3, 0, "user", " \n"), (3, None, None, None),
        (None, 7, "user", "Who?"), (None, 8, "assistant", "Me."),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as code", "2 as audit").repartition(5)
    found = {r.conv_id: r[1:] for r in conversation_repairs(turns).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hi!", "assistant:Hello.")),
        # The repeated question and the answer without an end go, the tool's turn becomes the answer.
        2: (6, 0, 1, 1, 2, 11, "KDDR", digest("user:One?", "assistant:Three.")),
        3: (0, 2, 0, 0, 1, 8, "DD", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Who?", "assistant:Me.")),
    }


def test_repaired_turns_follow_the_plan(spark):
    """Carried out on random conversations, plans leave well-formed ones, in small and large batches."""
    draw = random.Random(7)
    texts = ["Yes.", "No!", "Well", "", "Why?", "So it is."]
    rows = [
        (c, draw.choice([None, *range(40)]), draw.choice(["user", "assistant", "system", "bot", ""]), draw.choice(texts))
        for c in range(60) for _ in range(draw.randrange(30))
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = plan_repairs(turns)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        repaired = repaired_turns(turns, plans).collect()
        digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired_turns(turns, plans)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for plan in plans.collect():
        own = sorted((r.position, r.role, r.text) for r in repaired if r.conv_id == plan.conv_id)
        assert [p for p, _, _ in own] == list(range(len(own))) and len(own) == len(plan.audit) - plan.audit.count("D")
        roles = [role for _, role, _ in own]
        assert roles[: len(roles) % 2] in ([], ["system"])
        assert roles[len(roles) % 2 :] == ["user", "assistant"] * (len(roles) // 2)
        lines = "\n".join(f"{role}:{text}" for _, role, text in own)
        assert digests.get(plan.conv_id, hashlib.sha256().hexdigest()) == hashlib.sha256(lines.encode()).hexdigest()


def test_no_conversations(spark):
    assert conversation_repairs(spark.createDataFrame([], SCHEMA)).collect() == []
