"""Byte-level BPE with the tiktoken library: texts of any length to ids, and ids back to bytes."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from basketflow.llm import textscan

#: How vocabularies of this family cut a text into pre-tokens, which are merged one by one.
PRE_TOKEN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer texts are cut into parts of about so many characters.
PART = 1 << 18
_WHITE = regex.compile(r"\p{White_Space}*+")
_LAST_WORD_END = regex.compile(r"(?r)\P{White_Space}\p{White_Space}")
_WORD_END = regex.compile(r"\P{White_Space}\p{White_Space}")


class Codec:
    """Encodes and decodes whole texts by a table of ranks.

    The library's own splitting fails on white space of about half a million characters, and holds
    everything at once. Long texts are therefore cut first, where a word ends and white space begins:
    no pre-token reaches across such a place, whatever surrounds it. White space that is too long for
    the splitting is one pre-token (but for its last character, if a word follows) and is merged as it is.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None):
        special = special or {}
        self.by_pattern = tiktoken.Encoding("texts", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=special)
        self._whole = tiktoken.Encoding("pre-tokens", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; special strings inside it become their own ids."""
        if len(text) <= PART:
            return self.by_pattern.encode_to_numpy(text, allowed_special="all")
        ids, at = [], 0
        for found in self.special.finditer(text) if self.special else ():
            ids += [*self._parts(text[at : found.start()]), self.by_pattern.encode_to_numpy(found[0], allowed_special="all")]
            at = found.end()
        ids += self._parts(text[at:])
        return np.concatenate(ids)

    def merge(self, pre_token: str) -> np.ndarray:
        """The ids of one pre-token of any length."""
        return self._whole.encode_to_numpy(pre_token)

    def size(self, pre_token: str) -> int:
        """The number of ids of one pre-token of any length."""
        return len(self._whole.encode_ordinary(pre_token))

    def _parts(self, text: str) -> Iterator[np.ndarray]:
        at = 0
        while at < len(text):
            white = _WHITE.match(text, at).end()
            if white - at > PART:
                end = white if white == len(text) else white - 1
                yield self.merge(text[at:end])
            else:
                cut = _LAST_WORD_END.search(text, white, max(white, at + PART)) or _WORD_END.search(text, white)
                end = cut.start() + 1 if cut and len(text) - at > PART else len(text)
                yield self.by_pattern.encode_to_numpy(text[at:end])
            at = end


def read_ranks(path: str) -> bytes:
    """The content of a rank file; tasks get it from the driver, so executors need no copy."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> Codec:
    """A codec for a rank file: a line for each token, its bytes in base 64 and its rank."""
    return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """The ids of every row of ``docs`` (doc_id, text), without special tokens.

    Returns doc_id, ids array<int>. NULL texts count as empty and have no ids. Rows are independent:
    repeated ids need no rule. Extra columns are left out.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for batch in batches:
            for at, texts in textscan.slices(batch.column("text")):
                ids = [own.encode(text) for text in texts.to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))
                yield pa.record_batch([batch.column("doc_id").slice(at, len(texts)), lists], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds the bytes that each row's ``ids`` stand for, as ``decoded``.

    They need not be valid UTF-8, since a cut sequence can begin or end inside a character. NULL ids
    give NULL. Takes and returns doc_id and ids; extra columns are left out.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks).by_pattern
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                texts = [None if ids is None else own.decode_bytes(ids) for ids in rows.column("ids").to_pylist()]
                yield pa.record_batch([*rows.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, decoded binary")
