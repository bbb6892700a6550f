"""Operators on document tables, against plain Python on small rows that hold odd cases."""

import os
import random
import re
import textwrap
import zlib
from collections import Counter
from importlib import resources

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from basketflow.llm import contamination, grouped, near_duplicates, packing
from basketflow.llm.contamination import mark_contaminated
from basketflow.llm.licenses import known_licenses, scan_licenses
from basketflow.llm.near_duplicates import near_duplicates as find_near_duplicates
from basketflow.llm.packing import pack
from basketflow.llm.tokens import count_tokens, read_vocabulary

SCHEMA = "doc_id long, text string, node string, kept int"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def corpus():
    """Invented texts: originals, copies with a few changed words, exact copies and odd rows."""
    rng = random.Random(4)
    words = [f"w{k}" for k in range(400)]
    rows, number = [], 10
    for _ in range(8):
        base = [rng.choice(words) for _ in range(rng.randint(40, 90))]
        for _ in range(12):
            text = list(base)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((number, rng.choice(["{}", "{}\n", " {}"]).format(" ".join(text))))
            number += 1
    rows += [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "ONE"), (6, "two words"), (7, "é <|endoftext|> ü!\n\n x")]
    return rows + [rows[0], (10, "another text under a known id"), (None, "a text without an id"), (8, "long " * 9000)]


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize(("n", "percent", "block"), [(3, 85, 1024), (5, 80, 1024), (3, 85, 4)])
def test_near_duplicates_match_all_pairs(spark, corpus, monkeypatch, n, percent, block):
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", block)
    monkeypatch.setattr(near_duplicates, "GROUP_BLOCK_SHINGLES", 100 * block)
    rows = corpus[:-4] + corpus[-1:]
    sets = [shingles(t, n) for _, t in rows]
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            same = len(sets[a] & sets[b])
            if same and 100 * same >= percent * (len(sets[a]) + len(sets[b]) - same):
                root[find(a)] = find(b)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        least[find(k)] = min(doc_id, least.get(find(k), doc_id))
    expected = sorted((i, len(sets[k]), least[find(k)], i == least[find(k)]) for k, (i, _) in enumerate(rows))
    found = find_near_duplicates(docs_of(spark, rows), n, percent).select("doc_id", "n_shingles", "component_id", "kept")
    assert sorted(map(tuple, found.collect())) == expected


def test_near_duplicates_take_rows_without_ids_and_empty_tables(spark, corpus):
    assert find_near_duplicates(docs_of(spark, corpus)).count() == len(corpus)
    assert find_near_duplicates(docs_of(spark, [])).count() == 0


def test_every_pair_of_a_group_meets_in_a_cell(spark):
    members = spark.range(60).selectExpr("id as node", "id % 2 as g", "if(id % 2 = 0, 1, 4) as blocks")
    cells = {}
    for row in grouped.in_blocks(members, ["g"], "node", "blocks").collect():
        cells.setdefault(row.cell, set()).add(row.node)
    for a in range(60):
        for b in range(a % 2, a, 2):
            assert any({a, b} <= cell for cell in cells.values())


def test_token_counts_match_the_tokenizer(spark, corpus, vocabulary_path):
    tokenizer = Tokenizer.from_file(vocabulary_path)
    expected = [
        (i, len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False).ids), n > 30)
        for i, t in corpus
    ]
    found = count_tokens(docs_of(spark, corpus), read_vocabulary(vocabulary_path), limit=30)
    assert Counter(map(tuple, found.collect())) == Counter(expected)


@pytest.mark.parametrize("planned", [1 << 18, 300])
def test_packed_pieces_give_back_every_document(spark, corpus, vocabulary_path, monkeypatch, planned):
    monkeypatch.setattr(packing, "PLANNED_TOKENS", planned)
    tokenizer = Tokenizer.from_file(vocabulary_path)
    pieces = pack(docs_of(spark, corpus).coalesce(2), read_vocabulary(vocabulary_path), window=64).collect()
    expected = Counter((i, *tokenizer.encode(t or "", add_special_tokens=False).ids, 0) for i, t in corpus)
    found, held = Counter(), []
    for piece in pieces:  # the pieces of a document follow each other
        held += piece.ids
        assert zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece.ids)) == piece.ids_crc32
        assert piece.length == len(piece.ids) and piece.start + piece.length == len(held)
        if len(held) == piece.doc_tokens:
            found[(piece.doc_id, *held)] += 1
            held = []
    assert found == expected
    sequences = {}
    for piece in pieces:
        assert piece.offset == sequences.get(piece.sequence_id, 0)
        sequences[piece.sequence_id] = piece.offset + piece.length
    assert max(sequences.values()) <= 64
    padding = sum(64 - n for n in sequences.values() if n & (n - 1))
    assert padding < 0.1 * sum(sequences.values())
    assert pack(docs_of(spark, []), read_vocabulary(vocabulary_path)).count() == 0


@pytest.mark.parametrize("words_per_scan", [2_000_000, 20])
def test_benchmark_hits_match_plain_search(spark, corpus, monkeypatch, words_per_scan):
    monkeypatch.setattr(contamination, "WORDS_PER_SCAN", words_per_scan)
    spaced = [t.split() for _, t in corpus[:90:9]]
    items = [(k, " ".join(words[5:25]).upper() + ".") for k, words in enumerate(spaced)]
    items += [(50, "two, WORDS"), (51, ""), (52, None), (53, items[0][1]), (None, "long long long"), (54, "never seen here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def split(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    expected = []
    for doc_id, text in corpus:
        words, hit, names = split(text), set(), set()
        for item_id, item in items:
            own = split(item)
            n = min(10, len(own))
            windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if own else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    names.add(item_id)
        expected.append((doc_id, len(words), len(hit), tuple(sorted(names - {None}))))
    marked = mark_contaminated(docs_of(spark, corpus), benchmark)
    found = [(r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in marked.collect()]
    assert Counter(found) == Counter(expected)
    assert mark_contaminated(docs_of(spark, corpus), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_one_part_of_the_benchmark_is_fetched_for_each_scan(spark, corpus, monkeypatch):
    monkeypatch.setattr(contamination, "WORDS_PER_SCAN", 20)
    benchmark = spark.createDataFrame(corpus[:12], "item_id long, text string")
    steps, kind = [], type(benchmark)
    fetch, prepare = kind.toArrow, contamination._fingerprints
    monkeypatch.setattr(kind, "toArrow", lambda table: steps.append("fetch") or fetch(table))
    monkeypatch.setattr(contamination, "_fingerprints", lambda *given: steps.append("scan") or prepare(*given))
    mark_contaminated(docs_of(spark, corpus[:3]), benchmark)
    assert len(steps) > 2 and steps == ["fetch", "scan"] * (len(steps) // 2)


def test_short_benchmark_items_drop_no_documents(spark, tmp_path):
    ten = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, "Yes"), (2, ten)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = docs_of(spark, [(1, "Yes, it is."), (2, f"Count: {ten}."), (3, None)])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()) == [1, 3]


def test_license_texts_and_notices(spark):
    mine = spark.createDataFrame(
        [("Own-1", "Own Licence, version 1\nCopyright 2020 Someone\n\nDo as you like.")], "license_id string, text string"
    )
    rows = [
        (1, "(c) 2024 A. Nother\nOWN LICENSE - Version 1:\n  do as you   like"),
        (2, "Prose.\nReleased under the MIT Licence\nmore\n* All rights reserved *"),
        (3, "Prose about the MIT License."),
        (4, None),
        (5, ""),
        (2, "Licensed under CC BY-NC 4.0."),
    ]
    found = scan_licenses(docs_of(spark, rows), mine.unionByName(known_licenses(spark))).collect()
    assert Counter((r.doc_id, r.license_id, tuple(r.notices)) for r in found) == Counter(
        [
            (1, "Own-1", ()),
            (2, None, ("LicenseRef-all-rights-reserved", "MIT")),
            (3, None, ()),
            (4, None, ()),
            (5, None, ()),
            (2, "CC-BY-NC-4.0", ("CC-BY-NC-4.0",)),
        ]
    )


def test_whole_licenses_are_found_in_other_spellings(spark):
    texts = resources.files("basketflow.llm").joinpath("license_texts")
    full = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in texts.iterdir()}
    # The holders are made up for the test.
    bsd = full["BSD-3-Clause"].replace("the copyright holder nor", "Nobody Inc. nor").replace("THE COPYRIGHT HOLDERS AND", "NOBODY INC. AND")
    rows = [
        ("MIT", "The MIT Licence (MIT)\n\nCopyright © 2031 A. Nobody\n\n" + full["MIT"].replace("sublicense", "sub-licence")),
        ("MIT", "Copyright 2031 A. Nobody. " + " ".join(full["MIT"].split())),
        ("ISC", "/* (c)2031, A. Nobody\n * " + full["ISC"].replace("and/or", "and").replace("\n", "\n * ") + "/"),
        ("BSD-3-Clause", "Copyright (c) 2031, Nobody Inc.\nAll rights reserved.\n\n" + textwrap.fill(bsd, 50)),
        ("BSD-2-Clause", re.sub(r"(?m)^\d\.", "*", full["BSD-2-Clause"])),
        ("Apache-2.0", full["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2031 A. Nobody")),
        ("Apache-2.0", textwrap.fill(full["Apache-2.0"].split("END OF TERMS")[0], 60).replace("http:", "https:")),
        (None, full["MIT"] + "\nAnd one more condition."),
        (None, full["BSD-3-Clause"].split("THIS SOFTWARE")[0]),
        *full.items(),
    ]
    docs = docs_of(spark, [(k, text) for k, (_, text) in enumerate(rows)])
    found = {r.doc_id: r.license_id for r in scan_licenses(docs, known_licenses(spark)).collect()}
    assert [found[k] for k in range(len(rows))] == [name for name, _ in rows]
