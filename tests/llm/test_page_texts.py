"""Main texts of made-up web pages whose markup is awkward in ways that real pages are."""

from __future__ import annotations

import pytest

from cafebooks.llm.html_wrappers import main_text, page_texts

SCHEMA = "page_id bigint, url string, html string, text string, host string, n_chars string"


def texts(spark, pages: list[tuple]) -> dict:
    rows = [(i, url, page, "x", "y", "z") for i, url, page in pages]
    return {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, SCHEMA)).collect()}


@pytest.mark.parametrize("page, text", [
    # End tags of paragraphs and list items may be left out.
    ('<article><p class="promo">Buy<p>Real text one<p>Real text two</article>', "Real text one\nReal text two"),
    ('<article><ul><li class="social">Share<li>One<li>Two<ul><li>Deep</ul></ul>Rest</article>', "One\nTwo\nDeep\nRest"),
    ("<article><table><tr><td>a<td>b<tr><td>c</table><dl><dt>t<dd>d</dl></article>", "a b\nc\nt\nd"),
    ("<title>T</title><p>No head or body <b>bold<p>next</b> one", "No head or body bold\nnext one"),
    # Only names that say nothing else put an element beside the text.
    ('<article><section class="related-work">A</section><div class="search-algorithms">B</div><div class="comment-list">C</div>'
     '<div class="ad-300x250 left">D</div><div id="site-footer">E</div></article>', "A\nB"),
    # The header of an article is part of it, the page's is not.
    ("<header>Site</header><article><header><h1>Head</h1></header>Body</article>", "Head\nBody"),
    ("<header>Site</header><div><p>Body</div>", "Body"),
    ('<form id="all"><article>In a form <input></article></form>', "In a form"),
    ("<p>Before</p><article></article>", ""),
    ("<aside><article>Teaser</article></aside><main><h1>A</h1>B</main>", "A\nB"),
    ('<div>x</div><div role="main">Text</div><div>y</div>', "Text"),
    ("<article>a &lt;b&gt; &amp;amp;&nbsp; c<!-- no --><script>if (a < b) '</p>'</script>d</article>", "a <b> &amp; cd"),
    ("", ""), ("just text", "just text"), ("<div", "<div"),
])
def test_text_of_single_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("pages", [2, 9, 30])
def test_template_goes_however_many_pages_a_host_has(spark, pages):
    page = ('<body><div class="tagline">Best site ever</div><div class="c"><div class="x2"><ul><li>Home<li>Shop</ul>Call us</div>'
            "<h2>News</h2><p>Story %d, which is a good deal longer than all that is around it.<ul><li>Same list</ul><p>End %d.</div>"
            '<div class="about">About us</div>')
    got = texts(spark, [(i, "https://a.example/", page % (i, i)) for i in range(pages)])
    assert got == {i: f"News\nStory {i}, which is a good deal longer than all that is around it.\nSame list\nEnd {i}."
                   for i in range(pages)}


def test_ids_of_single_pages_keep_no_text_apart(spark):
    page = '<div>Our tagline</div><article id="post-%d" class="post-%d entry"><p>Post %s</p></article><section>About us</section>'
    teasers = '<article class="teaser">Read on</article>'
    pages = [(i, "https://a.example/", page % (i, i, "long " * i + str(i)) + teasers * 3) for i in range(1, 7)]
    assert texts(spark, pages) == {i: f"Post {'long ' * i}{i}" for i in range(1, 7)}


def test_copies_and_empty_tables(spark):
    story = '<body><div class="a-%s"><div>Told once</div><p>%s</p></div>'
    pages = [(1, "https://a.example/", story % ("x", "One")), (1, "https://a.example/", story % ("x", "One")),
             (2, "https://a.example/", story % ("y", "Two")), (3, "https://a.example/", None), (None, None, "<p>No url")]
    assert texts(spark, pages) == {1: "Told once\nOne", 2: "Told once\nTwo", 3: "", None: "No url"}
    assert page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).count() == 5
    empty = page_texts(spark.createDataFrame([], SCHEMA))
    assert empty.columns == ["page_id", "url", "text", "n_chars"] and empty.count() == 0
