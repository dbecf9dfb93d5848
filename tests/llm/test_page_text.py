"""Main text of pages: blocks, decoding, held-out layouts and odd markup.  All pages here are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re
import time
from html import unescape

import numpy as np
import pytest

from orderlens.llm.page_blocks import leaf_blocks
from orderlens.llm.page_layouts import labelled_page
from orderlens.llm.page_text import (
    PLACEHOLDERS,
    Extractor,
    extract_main_text,
    fit,
    labelled_blocks,
    path_features,
    surroundings,
    text_features,
    train,
)

NEWS = """<!doctype html><html><head><title>T</title></head><body class="home">
<div id="cookie-bar">We use cookies to improve your experience. Accept them all, please.</div>
<header class="site-header"><a href="/">My Site</a><p>The best site in the world.</p></header>
<nav><ul><li><a href="/">Home</a></li><li>About us</li></ul></nav>
<div class="article"><h1>Big title &mdash; news</h1><p>First <b>bold</b>text and
 <a href="#">a link</a>.</p><div class="advertisement">Buy our things now, they are cheap and good!</div>
<p>Second&nbsp;paragraph.<ul><li>Item one<li>Item two</ul><p>Last &lt;one&gt; &amp; done
<form action=/s><label>Search</label><input name=q><button>Go</button></form></div>
<section class="comments"><h3>2 comments</h3><div class="comment"><p>I think this article is really great, thanks for it.</p></div>
</section><aside>Read more about us.</aside><footer><p>Copyright 2020 Company. All rights reserved.</p></footer>
<script>var a="<p>x</p>";</script></body></html>"""


@pytest.fixture(scope="module")
def extractor(spark):
    pages = spark.createDataFrame([(1, "u", NEWS)], "page_id bigint, url string, html string")
    return Extractor(train(pages))


def test_article_without_its_surroundings(extractor):
    expected = "Big title — news First boldtext and a link. Second paragraph. Item one Item two Last <one> & done"
    assert extractor.text(NEWS) == expected


def test_held_out_pages(extractor):
    draw = random.Random(99)
    right = total = 0
    for _ in range(300):
        page = labelled_blocks(labelled_page(draw, PLACEHOLDERS))
        found = extractor.labels([b for b, _ in page])
        right += sum(f == main for f, (_, main) in zip(found, page))
        total += len(page)
    assert right / total > 0.98


def test_decoding_finds_the_best_labels(extractor):
    """Viterbi's labels score as high as the best of all labellings."""
    draw = random.Random(5)
    weights, moves = extractor.field
    for _ in range(30):
        blocks = [b for b, _ in labelled_blocks(labelled_page(draw, PLACEHOLDERS))][:9]
        scores = [
            sum(weights.get(f, 0.0) for f in (*path_features(b.path), *text_features(b), around))
            for b, around in zip(blocks, surroundings(blocks))
        ]

        def value(labels) -> float:
            return sum(s for s, m in zip(scores, labels) if m) + sum(moves[int(a), int(b)] for a, b in zip(labels, labels[1:]))

        best = max(map(value, itertools.product([False, True], repeat=len(blocks))))
        assert value(extractor.labels(blocks)) == pytest.approx(best)


def test_training_separates_two_kinds_of_blocks():
    pages = [[(b, "x" in b.text) for b in leaf_blocks("<p>x one.</p><div class=ad>y</div>")]] * 50
    field = fit(pages)
    assert Extractor(field).labels([b for b, _ in pages[0]]) == [True, False] and np.isfinite(field.moves).all()


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("", []),
        ("plain &amp; simple", ["plain & simple"]),
        ("a<br>b <i>c</i>d<p>e<p>f", ["a b cd", "e", "f"]),
        ("<p title='a > b'>x</p><!-- <p>no</p> -->y", ["x", "y"]),
        ("<p>cut off <a hre", ["cut off"]),
        ("<p>x<!-- open", ["x"]),
        ("<script>if (a<b) '<p>'</script>x<style>p{}", ["x"]),
        ("</div></p>x</table>", ["x"]),
        ("<head><meta charset=u><title>t</title></head><header>h</header>", ["h"]),
        ("1 < 2 and 3 > 2", ["1 < 2 and 3 > 2"]),
    ],
)
def test_blocks_of_odd_markup(html, texts):
    assert [b.text for b in leaf_blocks(html)] == texts


@pytest.mark.parametrize("part", ["<div>", '<a b="', "<script>", "<!--", "<", "<p>x", "&amp", "</div>", "<li>"])
def test_hostile_pages_take_linear_time(part):
    start = time.perf_counter()
    leaf_blocks(part * 50_000)
    assert time.perf_counter() - start < 10


def test_table_pages_give_their_whole_article(spark, sf0001):
    pages = spark.read.parquet(os.path.join(sf0001, "pages.parquet"))
    html = {r.page_id: r.html for r in pages.collect()}
    found = extract_main_text(pages).collect()
    assert len(found) == len(html)
    for row in found:
        article = re.search(r"<article>(.*?)(</article>|\Z)", html[row.page_id], re.DOTALL)[1]
        spaced = re.sub(r"</?(p|h1|br)\b[^>]*>", " ", article)
        assert row.text == " ".join(unescape(re.sub(r"<[^>]*>", "", spaced)).split()) and row.n_chars == len(row.text)


def test_odd_rows(spark):
    rows = [(None, None, None, "e"), (1, "u", "", "e"), (1, "u", "", "e"), (2, None, "<p>Some text, long enough.</p>" * 20_000, "e")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string, text string")).collect()
    assert sorted((r.page_id or 0, r.n_chars) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 24 * 20_000 - 1)]
    assert extract_main_text(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
