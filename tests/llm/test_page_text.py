"""Main-text extraction on held-out invented pages, odd markup and real-looking rows."""

import html
import re

import pytest

from eventlens.llm.page_layouts import Layout
from eventlens.llm.page_text import extract_main_text, extract_texts, train_trees
from eventlens.llm.page_tree import parse
from eventlens.sources.tables import read_table


@pytest.fixture(scope="module")
def trees(spark):
    return train_trees(spark)


def test_held_out_pages(trees):
    pages = [Layout(10_000 + k).page() for k in range(300)]
    found = extract_texts([page for page, _ in pages], trees)
    bare = [Layout(20_000 + k).bare_page() for k in range(300)]
    assert sum(text == expected for text, (_, expected) in zip(extract_texts([page for page, _ in bare], trees), bare)) > 0.9 * 300
    right = total = guessed = 0
    for text, (_, expected) in zip(found, pages):
        a, b = set(text.split("\n")), set(expected.split("\n"))
        right, total, guessed = right + len(a & b), total + len(b), guessed + len(a)
    assert right / total > 0.95 and right / guessed > 0.95


def test_articles_of_the_pages_table(spark, small_dir, trees):
    pages = read_table(spark, small_dir, "pages")
    for r in extract_main_text(pages, trees).collect():
        article = re.search(r"<article>(.*?)</article>", r.html, re.S)[1]
        blocks = re.split(r"</?(?:p|h1)>", article)
        plain = [" ".join(html.unescape(re.sub("<[^>]*>", " " if "<br>" in b else "", b)).split()) for b in blocks]
        assert r.text == "\n".join(b for b in plain if b)


def test_text_outside_blocks_and_missing_tags(trees):
    pages = ["Intro text<p>More</p>", "<html><head><title>x</title><article><p>Hello there</p></article>",
             "<head><meta charset=utf-8><script>a('<div>')</script><p>One</p>two", "<p>Before</p><select><option><p>After</p>",
             "<head><style>p {}</style></head><body>Only text here</body>"]
    assert extract_texts(pages, trees) == ["Intro text\nMore", "Hello there", "One\ntwo", "Before\nAfter", "Only text here"]


def test_odd_markup(spark, trees):
    assert [t for n in parse("a<b>b</b> &amp; &eacute;<p>c<br>d<p>e < f</div><!-- x --><i") for _, t in n.pieces] == [
        "ab & é", "c d", "e < f", "<i"]
    rows = [(1, None, "x"), (2, "", "x"), (3, "<" * 3000, "x"), (4, "<div>" * 3000, "x"), (5, '<p class="' * 500, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extract_main_text(pages, trees, keep=["page_id"]).collect()}
    assert found[1] == found[2] == found[4] == "" and len(found) == 5
    assert extract_main_text(pages.limit(0), trees).count() == 0
