"""Spelling variants, against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from basketflow.llm import spelling
from basketflow.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k:] == b[k + 1 :] or a[k + 1 :] == b[k + 1 :] and len(a) == len(b)


def plainly(texts):
    counts = Counter(w for text in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(others, key=lambda o: (-counts[o], o)) for w, others in near.items() if others}
    form = {w: o for w, o in best.items() if counts[o] >= 5 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.fixture(scope="module")
def texts():
    """Invented words of few letters, some frequent, with rare variants; and odd texts."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abÉéß", k=draw.randint(5, 9))) for _ in range(60)]
    for word in words[:40]:
        k = draw.randrange(len(word))
        words += [word[:k] + word[k + 1 :], word[:k] + "b" + word[k:], word[:k] + "z" + word[k + 1 :]]
    weights = [draw.choice([1, 5, 30, 200]) for _ in words]
    rows = [" ".join(draw.choices(words, weights, k=400)) for _ in range(60)]
    chain = " ".join(["colour"] * 5 + ["colours"] * 25 + ["coloursx"] * 125 + ["coloursxy"] * 625)
    return [*rows, rows[0].upper(), chain, None, "", " - 1 \n", "naïve,NAÏVES;naïves!" * 5, ("x" * 30_000 + " ") * 6, "y" * 2_000_000]


@pytest.mark.parametrize(("symbols", "held"), [(None, 1 << 20), (2, 50), (9, 1000)])
def test_variants_match_all_pairs(spark, texts, symbols, held, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_KEYS", held)
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "n long, text string, word string")
    found = spelling_variants(docs.repartition(5), symbols=symbols)
    assert {tuple(r) for r in found.collect()} == plainly(texts)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_neighbour_keys_are_distinct_and_complete():
    import numpy as np

    word = [1, 1, 2, 3, 3]
    own, near, counts = spelling._neighbours(np.array([word], np.uint64), 3)
    lists = [word[:k] + x + word[k + 1 :] for k in range(5) for x in ([], [1], [2], [3])]
    lists += [word[:k] + [x] + word[k:] for k in range(6) for x in (1, 2, 3)]
    distinct = {tuple(x) for x in lists}
    assert counts.tolist() == [len(distinct)] and len(set(near.tolist())) == len(distinct)
    for other in distinct:
        assert spelling._neighbours(np.array([other], np.uint64), 3)[0][0] in near
    assert own[0] in near


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("short",)], "text string")).collect() == []


def test_lists_of_neighbours_are_not_broadcast(spark, tmp_path, capsys):
    spark.createDataFrame([("colour", 9), ("colours", 5)], "word string, n long").write.parquet(f"{tmp_path}/words")
    pairs = spelling.near_words(spark.read.parquet(f"{tmp_path}/words"), 4)
    pairs.explain()
    # Only the full names of long words, which are few, are small enough for that.
    neighbours = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "key" in line]
    assert neighbours and all("SortMergeJoin" in line for line in neighbours)
    assert {tuple(r) for r in pairs.collect()} == {("colour", "colours", 5), ("colours", "colour", 9)}
