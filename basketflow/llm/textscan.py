"""Vectorised word hashing over Arrow string columns.

The operators that compare or classify documents by their words share this scan. It works on
the UTF-8 bytes of a whole slice of rows at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

#: Byte values with A-Z lower-cased, plus one so that every byte counts in the hash.
_VALUE = np.array([(b + 32 if 65 <= b <= 90 else b) + 1 for b in range(256)], np.uint64)


def byte_class(outside: str) -> np.ndarray:
    """Lookup table of the bytes that belong to words: all but the ASCII characters in ``outside``."""
    table = np.ones(256, bool)
    table[np.frombuffer(outside.encode("ascii"), np.uint8)] = False
    return table


#: Words parted by ASCII white space.
SPACED = byte_class(" \t\n\v\f\r")
#: Words of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_class("".join(chr(b) for b in range(128) if not chr(b).isalnum()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) slices of about ``size`` bytes, one row at least; NULL becomes ''."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = utf8(texts)[1]
    row, n = 0, len(texts)
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, texts.slice(row, min(end, n) - row)
        row = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large_string array without NULLs, and each row's offset in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def hash_words(
    texts: pa.Array, inside: np.ndarray, prefixes: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (A-Z lower-cased), and each row's offset in them.

    With ``prefixes``, a word has a row of hashes: its own, and those of its first so many bytes.

    A word is a longest run of bytes for which ``inside`` holds. Very long rows are worked off
    in pieces that end between two words, so memory stays bounded.
    """
    data, rows = utf8(texts)
    hashes, begins = [np.empty((0, 1 + len(prefixes)), np.uint64)], [np.empty(0, np.int64)]
    at = 0
    while at < len(data):
        end = _between_words(data, rows, inside, at + 2 * SLICE_BYTES)
        part = data[at:end]
        power, inverse = _power_tables(len(part))
        word = inside[part]
        first = word.copy()
        first[1:] &= ~word[:-1]
        cuts = rows[np.searchsorted(rows, at) : np.searchsorted(rows, end)] - at
        first[cuts] = word[cuts]
        last = word.copy()
        last[:-1] &= first[1:] | ~word[1:]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        terms = _VALUE[part] * power[: len(part)]
        sums = np.cumsum(terms)
        ends = [last, *(np.minimum(last, first + n - 1) for n in prefixes)]
        hashes.append(np.stack([mix((sums[end] - sums[first] + terms[first]) * inverse[first]) for end in ends], 1))
        begins.append(first + at)
        at = end
    found = np.concatenate(hashes)
    return found if prefixes else found[:, 0], np.searchsorted(np.concatenate(begins), rows)


def hash_ngrams(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``n`` words, in order, and each row's offset in them.

    A row of fewer words, but not none, has one run: the whole row.
    """
    counts = np.diff(rows)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    starts = np.repeat(rows[:-1] - offsets[:-1], runs) + np.arange(offsets[-1])
    lengths = np.repeat(np.minimum(counts, n), runs)
    h = lengths.astype(np.uint64)
    for k in range(n):
        there = lengths > k
        if there.all():
            h = h * np.uint64(_BASE) + words[starts + k]
        else:
            h[there] = h[there] * np.uint64(_BASE) + words[starts[there] + k]
    return mix(h), offsets


def _between_words(data: np.ndarray, rows: np.ndarray, inside: np.ndarray, at: int) -> int:
    """The first position from ``at`` on where no word continues."""
    if at >= len(data):
        return len(data)
    limit = int(rows[np.searchsorted(rows, at)])
    while at < limit:
        gaps = np.flatnonzero(~inside[data[at : min(at + 4096, limit)]])
        if len(gaps):
            return at + int(gaps[0])
        at += 4096
    return limit


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base, and their inverses modulo 2^64, for ``n`` positions at least."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table))
        _powers = tables[0], tables[1]
    return _powers
