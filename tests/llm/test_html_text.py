"""Extraction of articles from pages that were made up for these tests."""

from __future__ import annotations

import html
import re

import pytest

from tillwise.llm import tables
from tillwise.llm.html_text import extract_text, main_text

AROUND = """<!DOCTYPE html><html><head><title>No &amp; no</title><style>p{{}}</style><script>var t="</p><p>no, no, no.";</script></head>
<body class="has-sidebar"><header><h1>My site.</h1></header><nav><ul><li><a href="/">Home</a><li>Away</ul></nav>
<div class="cookie-notice">We use cookies, as everyone does. Is that all right, or not?</div>{}<aside><p>About me, in one sentence.</p></aside>
<section id="comments"><article class="comment"><p>A reader writes, at length, that this is wrong.</p></article></section>
<form>Your name: <input><p>Subscribe, now, to everything!</p></form><footer>&copy; me, 2024.</footer></body></html>"""

ARTICLE = """<h1>The <i>title</i></h1><p>First&nbsp;&lt;b&gt;, <b>bold
  text.<p>Second<!-- <p>no --> one, with a <a title="a > b" href=x>link</a>.<br>Same block.</p>
<div class=ad>Buy, buy, buy.</div><ul><li>one<li>two</ul><script>no()</script><button>Share</button>"""
TEXT = "The title\nFirst <b>, bold text.\nSecond one, with a link. Same block.\none\ntwo"


@pytest.mark.parametrize("around", ["<article>{}</article>", "<main>{}</main>", "<div class='post'>{}</div>", "<article><header>{}</header></article>",
                                    "<main><div>Menu</div><article>{}</article></main>", "{}", "<div><div class='no-sidebar'>{}</div></div>"])
def test_only_the_article_is_kept(around):
    assert main_text(AROUND.format(around.format(ARTICLE))) == TEXT


def test_short_articles_and_pages_without_any():
    assert main_text(AROUND.format("<article><p>Ti.</p></article>")) == "Ti."
    assert main_text(AROUND.format("")) == ""
    assert main_text("<article><p>cut off</p><p>in the mid") == "cut off\nin the mid"
    assert main_text("<article>a<script>never closed <p>b</p>") == "a"
    assert main_text("<table><tr><td>a, b and c.<td>d, e and f.</table>") == "a, b and c.\nd, e and f."
    assert [main_text(x) for x in (None, "", " ", "<", "a < b &amp c", "<p", "<!-- x")] == ["", "", "", "<", "a < b & c", "", ""]


def test_menus_without_names_are_left_out():
    links = "".join(f"<li><a href='/{i}'>Section {i}, and more</a></li>" for i in range(9))
    assert main_text(f"<body><div><ul>{links}</ul></div><div><h2>News</h2><p>Much was said, and done.</p></div></body>") == "News\nMuch was said, and done."


def test_parts_inside_a_good_one_are_kept():
    inner = "<div class='a'><div class='b'>Short</div></div>"
    assert main_text(f"<div><p>Long text, with much in it.</p>{inner}</div><section>Odd</section>") == "Long text, with much in it.\nShort"


def test_long_and_nested_pages():
    assert main_text("<div>" * 100_000 + "deep, deep text." + "</p></div>" * 100_000) == "deep, deep text."
    assert main_text("<article>" + "<p>text, again" * 200_000) == "\n".join(["text, again"] * 200_000)


def test_all_pages_give_what_their_article_element_holds(spark, sf001, odd):
    for folder in (sf001, odd):
        pages = tables.read(spark, folder, "pages")
        found = extract_text(pages)
        expected = []
        for page in pages.collect():
            article = re.search("<article>(.*)</article>", page.html or "", re.S)
            blocks = re.split("</?(?:p|h1)>|<br>", article[1]) if article else []
            blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks]
            text = "\n".join(filter(None, blocks))
            expected.append((page.page_id, page.url, text, len(text)))
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    rows = spark.createDataFrame([(None, None, None, "x"), (1, "u", "<p>a</p>", "y"), (1, "u", "<p>a</p>", "y")], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_text(rows).collect()), key=str) == [(1, "u", "a", 1), (1, "u", "a", 1), (None, None, "", 0)]
    assert extract_text(rows.limit(0)).collect() == []
