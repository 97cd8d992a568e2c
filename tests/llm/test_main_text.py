"""Article text of small pages."""

from __future__ import annotations

import pytest

from shoplens.llm import main_text as main_text_module
from shoplens.llm.main_text import extract_main_text, main_text

PAGES = {
    "boilerplate around an article":
        ("<html><head><title>T</title><style>p{}</style></head><body class='has-sidebar'><header><h1>Site</h1></header>"
         "<nav><ul><li><a href='/'>Home</a></ul></nav><div id=cookie-notice>We use cookies, really.</div>"
         "<article><h1>Heading</h1><p>One &lt;b&gt;,\n two &amp; <b>three</b>.<p>Four<br>five.</article>"
         "<div class='comments'><p>I like this, very much, and say so at length.</p></div>"
         "<script>var t='</p>';</script><footer>&copy; us</footer></body></html>",
         "Heading\nOne <b>, two & three.\nFour five."),
    "no article element":
        ("<body><div class=menu><a href=a>A</a></div><div><p>A first paragraph, with some text.</p><p>Short.</p>"
         "<ul><li>x<li>y</ul></div><form><p>Your name, please.</p></form></body>",
         "A first paragraph, with some text.\nShort.\nx\ny"),
    "plain text": ("just &quot;text&quot;", 'just "text"'),
    "unclosed tags and quotes": ("<p>a <i>b<p title=\"x>c</p>d", None),
    "comment never closed": ("<p>seen</p><!-- hidden <p>x</p>", "seen"),
    "a name that only sounds like boilerplate":
        ("<body><article><p>The firm did well, they say, all year.</p><div class='share-price'>12.50, up 3 %</div>"
         "<div class='share-buttons'>Share this</div><p>More of it, and so on.</p></article></body>",
         "The firm did well, they say, all year.\n12.50, up 3 %\nMore of it, and so on."),
    "no telling tags or names":
        ("<div><div><a href=a>One</a> <a href=b>Two</a></div><div><span><a href=c>Three</a></span></div><table><tr><td>"
         "<p>A long first paragraph, with some text; and more.</p><p>Then, a second one follows it.</p></td></tr></table>"
         "<div>All rights kept</div></div>",
         "A long first paragraph, with some text; and more.\nThen, a second one follows it."),
    "empty": ("", ""),
    "only boilerplate": ("<nav>a</nav><footer>b</footer>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_page(name):
    html, expected = PAGES[name]
    text = main_text(html)
    assert text == expected or expected is None


def test_ratios_choose_the_text(monkeypatch):
    """With all paths alike, pages keep their menus and footers."""
    html, expected = PAGES["boilerplate around an article"]
    monkeypatch.setattr(main_text_module, "path_values", lambda blocks: {b.tag_path: 1.0 for b in blocks})
    text = main_text(html)
    assert text != expected and "Home" in text and "us" in text


def test_whole_table(spark):
    rows = [(1, "u", None), (2, None, "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", "<p>" + "long, text. " * 20_000 + "</p>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = sorted((r.page_id, r.url or "", len(r.text)) for r in extract_main_text(pages).collect())
    assert got == [(1, "u", 0), (2, "", 1), (2, "", 1), (3, "u", 239_999)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_stays_linear_on_hostile_markup():
    for piece in ("<a '", "<", "<p", "<!--", '<x y="'):
        main_text(piece * 20_000)
