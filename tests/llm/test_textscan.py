import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketflow.llm import textscan

TEXTS = st.lists(st.one_of(st.none(), st.text("aB1 \n\té.,_", max_size=40)), min_size=1, max_size=8)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_equal_words_and_runs_have_equal_hashes(texts, n):
    for inside, pattern in ((textscan.SPACED, rb"[^ \t\n\v\f\r]+"), (textscan.ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+")):
        known = {}
        for at, part in textscan.slices(pa.array(texts, pa.string()), 16):
            words, rows = textscan.hash_words(part, inside)
            runs, offsets = textscan.hash_ngrams(words, rows, n)
            for k, text in enumerate(part.to_pylist()):
                assert text == (texts[at + k] or "")
                expected = re.findall(pattern, text.encode().lower())
                own = words[rows[k] : rows[k + 1]]
                assert len(own) == len(expected)
                size = min(n, len(expected))
                grams = [tuple(expected[i : i + size]) for i in range(len(expected) - size + 1)] if expected else []
                found = runs[offsets[k] : offsets[k + 1]]
                assert len(found) == len(grams)
                for key, value in [*zip(expected, own), *((g, v) for g, v in zip(grams, found))]:
                    assert known.setdefault(key, value) == value
        assert len(set(map(int, known.values()))) == len(known)


def test_long_rows_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(textscan, "SLICE_BYTES", 8)
    text = "some words " * 20 + "x" * 50 + " end"
    words, rows = textscan.hash_words(pa.array([text, "end"], pa.large_string()), textscan.SPACED)
    assert rows.tolist() == [0, 42, 43]
    assert len(np.unique(words)) == 4 and words[41] == words[42]
