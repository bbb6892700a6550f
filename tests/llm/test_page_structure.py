"""Main texts of pages with unusual markup. All pages are made up for these tests."""

import time

import pytest

from basketflow.llm import html_text
from basketflow.llm.html_text import main_text

LONG = "The council met on Monday to speak about the bridge, which has been closed since the flood in spring."
LINKS = "<ul>" + "<li><a href=/x>Some other page</a></li>" * 12 + "</ul>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f'<article><p>{LONG}</p><h2 id="related-work">Related work</h2><p>{LONG}</article>', f"{LONG}\nRelated work\n{LONG}"),
        (f'<article><h2 id="search-methods">Search</h2><p>{LONG}</article>', f"Search\n{LONG}"),
        (f'<article><p>In <a title="The hidden city">this page</a> we see.</p><p>{LONG}</article>', f"In this page we see.\n{LONG}"),
        (f"<body><form action=/><div>{LINKS}</div><h1>Bridge</h1><p>{LONG}</p><p>End.</p></form>", f"Bridge\n{LONG}\nEnd."),
        (f'<article><p class="ad">Buy now<p>{LONG}</article>', LONG),
        (f'<article><p>{LONG}</article><article class="comment"><p>{LONG} I like it.</article>', LONG),
        (f'<article><ul><li>One<li class="share">Share<li>Two</ul><p>{LONG}</article>', f"One\nTwo\n{LONG}"),
        (f"<article><p>{LONG} <span class=ad>Buy <b>now</b></span> It&apos;s open.</p></article>", f"{LONG} It's open."),
        (f"<div hidden><p>{LONG}</div><p>{LONG} <b>Bold</p>", f"{LONG} Bold"),
        ("<article></article><p>Short", "Short"),
        ("", ""),
        ("<nav>Menu</nav>", ""),
    ],
)
def test_structure(page, text):
    assert main_text(page) == text


TEASERS = f"<main><h3><a href=/a>Next story</a></h3><p>Soon.</p></main><article><h1>Bridge</h1><p>{LONG * 5}</p><p>End.</p></article>"
OPEN = f"<div>Home</div>{LINKS}<div>{LONG}</div><div>{LONG}</div><div>Imprint</div>{LINKS}"


def test_surges_and_dives_find_the_text(monkeypatch):
    """Short lines around the text go because the block lengths dive, not because of their tags."""
    assert main_text(TEASERS) == f"Bridge\n{LONG * 5}\nEnd."
    page = OPEN.replace("<div>Home</div>", "<div>Home</div>" + LINKS)
    assert main_text(page).startswith(LONG) and "Home" not in main_text(page)
    monkeypatch.setattr(html_text, "_passages", lambda lengths: lengths < 0)
    assert main_text(TEASERS) != f"Bridge\n{LONG * 5}\nEnd." and main_text(page) == ""


@pytest.mark.parametrize(
    "part", ["<a ", '<li class="share">x', '<div class="ad">', '<a "', "<script ", "<ul><li><div>", "<!-", "<b><p>", "<span class=ad>x", "</div><p>"]
)
def test_time_grows_in_line_with_the_page(part):
    """The pages have half a megabyte; if time grew with the square of their size, each would take minutes."""
    start = time.process_time()
    main_text(part * (500_000 // len(part)))
    assert time.process_time() - start < 20
