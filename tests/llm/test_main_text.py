"""Main text of web pages: some made up for the tests, and the given ones against a plain reading of their articles."""

import re
import time
from html import unescape

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stagelens.llm.main_text import extract, main_text

LONG = "A sentence of the article that is long enough to count, with commas, and more words. " * 3


def test_page_furniture_is_left_out():
    page = f"""<html><head><title>T</title><style>p {{}}</style><script>var a = "<p>no</p>";</script></head><body>
      <header><h1>Site name</h1></header><nav><ul><li><a href=/>Home</a></ul></nav>
      <div class="cookie-notice"><p>{LONG}</p></div><aside><p>{LONG}</p></aside>
      <div id=content><h2>Title &amp; more</h2><p>{LONG}<p>Second,&#10; <b>bold</b><br>line <a href=x>link</a>
      <form><p>Your name</p></form><div class=ad>Buy, now</div><ul><li>One<li>Two</ul></div>
      <section class="comments"><p>{LONG}</p></section><footer><p>&copy; all, of, us</p></footer></body></html>"""
    assert extract(page).split("\n\n") == ["Title & more", LONG.strip(), "Second, bold line link", "One", "Two"]


def test_the_container_with_the_text_wins_and_keeps_its_siblings():
    links = "".join(f"<p><a href={i}>{LONG}</a></p>" for i in range(9))
    page = f"<body><div><div>{links}</div><div><p>{LONG}</p><p>{LONG}</p></div><p>After, all.</p></div></body>"
    assert extract(page) == "\n\n".join([LONG.strip()] * 2 + ["After, all."])


def test_odd_pages():
    assert extract(None) == extract("") == extract("<script>x") == extract("<p> &nbsp; </p>") == ""
    assert extract("plain text") == "plain text"
    assert extract("<article><p>cut &am") == "cut &am"
    assert extract("<article>" + "<p>x" * 20_000).count("x") == 20_000
    assert extract("<div>" * 5_000 + "deep").endswith("deep")


def test_left_out_elements_end_without_an_end_tag():
    page = f"""<body><p class="notice">No<p>{LONG}</p><ul><li class="ad">No<li>One</ul><nav><div><p>No</nav>
      <div><span class="ad">No</div><p>{LONG}</p></body>"""
    assert extract(page).split("\n\n") == [LONG.strip(), "One", LONG.strip()]


def test_a_story_outside_the_teaser_marked_as_article_wins():
    story = f"<div><div><h2>Story</h2><p>{LONG}</p><p>{LONG}</p></div></div>"
    teaser = "<div><article><p>Another story, in short.</p></article></div>"
    for page in (story + teaser, teaser + story):
        assert extract(f"<body>{page}</body>").split("\n\n") == ["Story", LONG.strip(), LONG.strip()]
    page = f"<body><div><p>{LONG}</p></div><article><h1>Story</h1><div><div><p>{LONG}</p></div></div><p>End.</p></article></body>"
    assert extract(page).endswith(f"Story\n\n{LONG.strip()}\n\nEnd.")


def test_short_sections_stay_with_a_long_one():
    for inner in (LONG, f"<div><p>{LONG}</p><p>{LONG}</p></div>"):
        page = f"""<body><div><section><h2>Long</h2><p>{inner}</section><section><h2>Short</h2><p>Few words.</section>
          <div><a href=x>{LONG}</a></div></div></body>"""
        assert extract(page).split("\n\n")[-3:] == [LONG.strip(), "Short", "Few words."]


@pytest.mark.parametrize(
    "around",
    ['<div class="content with-sidebar">', '<div class="site no-sidebar">', '<div id="page" class="sidebar-right">', "<form>"],
)
def test_an_article_stays_whatever_its_wrapper_is_called(around):
    tag = around[1:].split()[0].rstrip(">")
    inner = f"""<h1>Title</h1><p>{LONG}</p><section id="related-work"><p>Other work.</p></section>
      <div id="side-effects"><p>Headache, at times.</p></div><div class="related-posts"><p>No</p></div>"""
    want = ["Title", LONG.strip(), "Other work.", "Headache, at times."]
    assert extract(f"<body><nav>Menu</nav>{around}<article>{inner}</article></{tag}></body>").split("\n\n") == want
    assert extract(f"<body>{around}{inner}</{tag}</body>").split("\n\n") == want


def test_comments_go_even_where_they_outweigh_the_article():
    comments = f"<div class=comment><p>{LONG}</p></div>" * 50
    assert extract(f"<body><h1>Title</h1><p>{LONG}</p><div id=comments>{comments}</div></body>") == f"Title\n\n{LONG.strip()}"


@pytest.mark.parametrize("page", ["<div>" * 20_000, "<div><p>x, y" * 10_000, "<b>" * 20_000 + "</i>" * 20_000, "<ul><li>" * 10_000])
def test_deeply_nested_pages_take_no_longer(page):
    started = time.perf_counter()
    assert extract(page + "the deepest text").endswith("the deepest text")
    assert time.perf_counter() - started < 5


def article_by_hand(html):
    """The blocks of the page's only article, which holds nothing but text."""
    inner = re.search(r"(?s)<article>(.*)</article>", html)[1]
    texts = re.split(r"</?(?:p|h\d)\b[^>]*>", inner)
    texts = [" ".join(unescape(re.sub(r"<[^>]*>", "", re.sub("<br>", " ", text))).split()) for text in texts]
    return "\n\n".join(filter(None, texts))


def test_given_pages_equal_a_plain_reading(data_dir):
    pages = pq.read_table(data_dir / "sf0.01" / "pages.parquet")["html"].to_pylist()
    assert pages and all(extract(page) == article_by_hand(page) for page in pages)


def test_column(spark):
    pages = spark.createDataFrame([(1, "<article><p>é</p></article>"), (2, None)], "text int, html string")
    assert {r.text: r.t for r in pages.select("text", main_text(F.col("html")).alias("t")).collect()} == {1: "é", 2: ""}
