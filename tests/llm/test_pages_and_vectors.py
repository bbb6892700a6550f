import numpy as np
import pytest

from basketflow.llm import near_vectors
from basketflow.llm.html_text import extract_text, main_text

LONG = "A paragraph that goes on for quite a while, as the text of an article does."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("<html><body></body></html>", ""),
        (f"<nav><a href='/'>Home</a></nav><article><h1>T &amp; T</h1><p>{LONG}<p>End.</article><footer>Late</footer>",
         f"T & T\n{LONG}\nEnd."),
        (f"<div class='menu'><li>One</li></div><div><h2>Title</h2><p>{LONG}</p><p>{LONG}</p></div><div id=comments><p>{LONG}</p></div>",
         f"Title\n{LONG}\n{LONG}"),
        (f"<main><p>{LONG}</p><aside>Aside</aside><script>var a='</p>';</script><p>x\n  <b>y</b>&nbsp;z</main>", f"{LONG}\nx y z"),
        ("<article>short</article>", "short"),
        (f"<!-- <p>no</p> --><p>{LONG}</p><form><p>{LONG}</p></form><div style='display:none'>{LONG}</div>", LONG),
        (f"<div><h1>A title</h1><div class=ad>Buy</div><p>{LONG * 40}</p><div class=share>Share</div><p>The end.</p></div>",
         f"A title\n{LONG * 40}\nThe end."),
        (f"<article><h1><a href='/t'>T</a></h1><div class=ad>Buy</div><p>{LONG * 40}</p><p><a href='/s'>Source</a></p></article>",
         f"T\n{LONG * 40}\nSource"),
        (f"<ul><li><a href='/'>Home</a></li></ul><h2><a name=top>Top</h2><div>{LONG}</div><div>{LONG}</div><p>See <a href='/x'>x</a></p>",
         f"Top\n{LONG}\n{LONG}\nSee x"),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


def test_every_page_has_a_row(spark):
    pages = spark.createDataFrame([(1, "u", None, 1), (1, "u", "<p>a", 2), (None, None, "b", 3)], "page_id long, url string, html string, text int")
    assert sorted((r.text, r.n_chars) for r in extract_text(pages).collect()) == [("", 0), ("a", 1), ("b", 1)]
    assert extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1024, 8])
def test_near_vectors_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BUCKET_BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [(c + rng.normal(size=16) * 0.12 * rng.random()).tolist() for c in centres for _ in range(12)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[5]]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 0.0]]
    rows = [(k, v, 1) for k, v in enumerate(vectors + odd)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int"), miss=1e-6)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    reach = linked.copy()
    for _ in range(8):
        reach = reach @ reach
    expected = [(k, int(linked[k].sum()) - 1, int(np.argmax(reach[k]))) for k in range(len(vectors))]
    expected += [(len(vectors) + k, 0, len(vectors) + k) for k in range(len(odd))]
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == expected
