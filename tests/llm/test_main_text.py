"""Main text of made-up pages, from plain articles to broken markup."""

from __future__ import annotations

import pytest

from podium.llm import main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p {{}}</style></head><body class="home with-sidebar">
<header><a href="/">Site name</a></header><div class="cookie-notice"><p>This long text about cookies is one that nobody reads to its end.</p></div>
<nav><ul><li><a>Home</a><li><a>News</a></ul></nav>
<{0}><h1>The  title</h1><p>First words with a <a href='a>b'>link</a> &amp; more&#33;<div class="ad"><p>Buy now, for a very good price!</p></div>
<p>Second&nbsp;line<br>goes on.</p><script>var x = "</p>";</script><ul><li>one item</li><li>two</li></ul><!-- <p>not this</p> --><p>End.</p></{0}>
<aside><p>Other stories that you may like to read as well</p></aside>
<section id="comments"><article class="comment"><p>{1}</p></article></section>
<form><label>Your mail</label><button>Send</button></form><footer>&copy; Site</footer></body></html>"""
TEXT = "The title\nFirst words with a link & more!\nSecond line goes on.\none item\ntwo\nEnd."


@pytest.fixture(scope="module")
def weights():
    pages = [
        f"<body><ul><li><a>Menu {k}</a></li></ul><article><h1>Title {k}</h1>{'<p>Some words of a text.</p>' * k}</article><table><tr><td>{'cell ' * k}</td></tr></table></body>"
        for k in range(1, 12)
    ]
    return main_text.learned(pages)


@pytest.mark.parametrize("holder", ["article", "main", "div", 'div class="post has-sidebar"'])
def test_article_without_its_surroundings(weights, holder):
    page = PAGE.format(holder, "A comment that is longer than the whole article. " * 20)
    assert main_text.main_text(page, weights) == TEXT


def test_learned_weights_tell_tables_from_text(weights):
    assert max(weights.values()) < 0
    assert weights["td"] < weights["p"]
    page = "<table><tr><td>left cell</td></tr></table><div><p>Text of some words.</p><p>And more of it.</p></div><table><tr><td>right cell</td></tr></table>"
    assert main_text.main_text(page, weights) == "Text of some words.\nAnd more of it."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""), ("  \n ", ""), ("plain text", "plain text"), ("<p>not <b>closed", "not closed"), ("a < b &amp c", "a < b & c"),
        ("<script>only code", ""), ("<!-- open", ""), ('<p title="open>text', "text"), ("<P>UPPER</P><BR/>case", "UPPER\ncase"),
        ("<nav>menu<p>words</p>", ""), ("<p class=notice>old<p>new text", "new text"),
    ],
)
def test_odd_markup(page, text):
    assert main_text.main_text(page, {}) == text


def test_every_row_gets_a_text(spark):
    schema = "page_id long, url string, html string, text int"
    rows = [(1, "u", PAGE.format("article", "x"), 1), (1, "u", PAGE.format("article", "x"), 1), (2, None, None, None), (3, "v", "<p>" + "word " * 300_000, 0)]
    pages = spark.createDataFrame(rows, schema)
    got = sorted((r["page_id"], r["text"][:40], len(r["text"])) for r in main_text.extract(pages, main_text.fit(pages)).collect())
    assert got == [(1, TEXT[:40], len(TEXT))] * 2 + [(2, "", 0), (3, ("word " * 8), 1_499_999)]
    assert main_text.extract(pages.limit(0), main_text.fit(pages.limit(0))).count() == 0
