"""Byte-level BPE encoding of whole texts, and token counts from distinct pre-tokens."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from basketflow.llm import textscan
from basketflow.llm.byte_bpe import PRE_TOKEN, Codec

#: Distinct pre-tokens whose counts a task keeps, and their greatest length; others are counted anew each time.
KEPT_PRE_TOKENS, KEPT_LENGTH = 500_000, 100
LONG_TEXT = 1 << 20


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file; tasks get it from the driver, so executors need no copy."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(vocabulary: str) -> Codec:
    """An encoder with the ids of a byte-level BPE ``tokenizer.json``, its added tokens included."""
    described = json.loads(vocabulary)
    if described["pre_tokenizer"]["type"] != "ByteLevel" or described["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError("only byte-level BPE vocabularies without a prefix space are supported")
    # Such files write each byte as one printable character: those that are printable in
    # Latin-1 as themselves, the others in order from code point 256 on.
    shown = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    byte_of = {chr(b): b for b in shown}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    ranks = {
        bytes(byte_of[c] for c in token): rank
        for token, rank in described["model"]["vocab"].items()
        if token not in special
    }
    return Codec(ranks, special)


class _PieceCounts(dict):
    """Pre-token -> number of ids, worked out when first asked for."""

    def __init__(self, encoder: Codec):
        super().__init__()
        self._encoder = encoder

    def __missing__(self, pre_token: str) -> int:
        count = self._encoder.size(pre_token)
        if len(self) < KEPT_PRE_TOKENS and len(pre_token) <= KEPT_LENGTH:
            self[pre_token] = count
        return count


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Token counts of every row of ``docs`` (doc_id, text) under a ``tokenizer.json`` vocabulary.

    BPE never merges across pre-tokens, so a text's count is the sum over its pre-tokens. Each
    task encodes a distinct pre-token once and joins the counts to the pre-tokens of its
    documents; no ids are kept and nothing is shuffled. Begin, end and added special tokens are
    not counted, but a special string inside a text is one token.

    Returns doc_id, n_bytes long (UTF-8), n_tokens long, over_limit boolean (n_tokens > limit).
    NULL texts count as empty. Rows are independent: repeated ids and ties need no rule.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(vocabulary)
        counts, pre_tokens = _PieceCounts(encoder), regex.compile(PRE_TOKEN)

        def tokens(text: str) -> int:
            total, at = 0, 0
            if encoder.special:
                for found in encoder.special.finditer(text):
                    total, at, before = total + 1, found.end(), text[at : found.start()]
                    total += sum(map(counts.__getitem__, pre_tokens.findall(before)))
                text = text[at:] if at else text
            if len(text) > LONG_TEXT:
                return total + sum(counts[found.group()] for found in pre_tokens.finditer(text))
            return total + sum(map(counts.__getitem__, pre_tokens.findall(text)))

        for batch in batches:
            for at, texts in textscan.slices(batch.column("text")):
                n_tokens = np.fromiter(map(tokens, texts.to_pylist()), np.int64, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(texts)),
                        pa.array(np.diff(textscan.utf8(texts)[1])),
                        pa.array(n_tokens),
                        pa.array(n_tokens > limit),
                    ],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean"
    )
