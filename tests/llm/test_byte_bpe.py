"""Encoding and decoding with rank files and vocabularies, against the libraries that define them."""

import os
import random

import pytest
from tokenizers import Tokenizer

from basketflow.llm import byte_bpe
from basketflow.llm.byte_bpe import codec, decode_ids, encode_texts, read_ranks
from basketflow.llm.packing import pack
from basketflow.llm.tokens import count_tokens, encoding, read_vocabulary

FOLDER = os.environ["TOKENIZER_DIR"]
#: White space, letters, signs and one long word, each longer than the library's splitting can take or a part is.
LONG = ["é " + " " * 2_000_000 + "x", "\n" * 1_000_000, "ab" * 500_000, "a  b\n" * 100_000, "!?" * 300_000 + "  end"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("part", [1, 4, 30])
def test_parts_give_the_ids_of_the_whole(ranks, part, monkeypatch):
    own = codec(ranks)
    draw = random.Random(part)
    signs = ["a", "Bc", "é", "日本", "🙂", "'s", "'", " ", "  ", "\n", "\t", " ", "　", "\x1c", "7", "½", ".", "--"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(60))) for _ in range(3000)]
    expected = [own.by_pattern.encode_ordinary(text) for text in texts]
    monkeypatch.setattr(byte_bpe, "PART", part)
    for text, ids in zip(texts, expected):
        assert own.encode(text).tolist() == ids, text


def test_documents_come_back_from_their_ids(spark, ranks):
    texts = [None, "", " \n", "Ein Fuß, 2½ ft — 日本 <|endoftext|>", "same", "same", *LONG]
    rows = [(k % 9, text, "clash") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = decode_ids(encode_texts(docs, ranks), ranks).collect()
    assert sorted((r.doc_id, bytes(r.decoded)) for r in found) == sorted((k, (t or "").encode()) for k, t, _ in rows)
    library = codec(ranks).by_pattern
    for row in found:
        if len(row.decoded) < 1000:
            assert row.ids == library.encode_ordinary(bytes(row.decoded).decode())
    assert decode_ids(encode_texts(docs.limit(0), ranks), ranks).collect() == []


def test_cut_ids_decode_to_cut_characters(spark, ranks):
    ids = codec(ranks).encode("🙂🙃").tolist()
    rows = spark.createDataFrame([(1, ids[:1]), (2, ids[1:]), (3, None)], "doc_id long, ids array<int>")
    found = {r.doc_id: r.decoded for r in decode_ids(rows, ranks).collect()}
    assert bytes(found[1] + found[2]) == "🙂🙃".encode() and found[3] is None


def test_long_texts_count_and_pack_as_in_the_tokenizer(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    vocabulary, tokenizer = read_vocabulary(path), Tokenizer.from_file(path)
    texts = [*LONG, LONG[0] + "<|endoftext|>" + LONG[1]]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [encoding(vocabulary).encode(text).tolist() for text in texts] == expected
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, vocabulary).collect()} == dict(enumerate(map(len, expected)))
    pieces = pack(docs, vocabulary, with_ids=False).groupBy("doc_id").sum("length").collect()
    assert dict(map(tuple, pieces)) == {k: len(ids) + 1 for k, ids in enumerate(expected)}
