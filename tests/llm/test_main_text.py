"""Main text of pages: messages equal a sum over all states, and new page designs are read right."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from roadflow.llm import main_text as mt
from roadflow.llm.page_layouts import labelled_pages


@pytest.fixture(scope="module")
def model():
    return mt.train_page_model(labelled_pages())


def test_messages_equal_a_sum_over_all_states():
    trees = mt.forest(["<div>a<p>b</div>", "<p>c"])
    rng = np.random.default_rng(2)
    scores, edge = rng.normal(size=(len(trees.parent), 3)), rng.normal(size=(2, 3, 3))
    want, pairs, total = np.zeros_like(scores), np.zeros((2, 3, 3)), 0.0
    for states in itertools.product(range(3), repeat=len(scores)):
        weight = np.exp(sum(scores[i, s] + (edge[int(trees.leaf[i]), states[trees.parent[i]], s] if trees.parent[i] >= 0 else 0)
                            for i, s in enumerate(states)))
        total += weight
        for i, s in enumerate(states):
            want[i, s] += weight
            if trees.parent[i] >= 0:
                pairs[int(trees.leaf[i]), states[trees.parent[i]], s] += weight
    found, found_pairs = mt.sum_product(trees, scores, edge)
    np.testing.assert_allclose(found, want / total)
    np.testing.assert_allclose(found_pairs, pairs / total)


def test_text_of_unseen_designs(model):
    pages = labelled_pages(200, seed=77)
    trees = mt.forest(pages)
    main = (mt.labelled_states(trees) == mt.MAIN)[trees.leaf]
    found = mt.sum_product(trees, mt._node_scores(trees, model), model.edge)[0][trees.leaf, mt.MAIN] >= 0.5
    assert (main == found).mean() > 0.97


# An invented page.
PAGE = """<!DOCTYPE html><html><head><title>Title</title><script>var a = "<p>no</p>";</script></head><body class="home">
<header><a href="/">The Gazette</a></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">Sport</a></ul></nav>
<div class="cookie-notice">We use cookies. <button>Accept</button></div>
<article><h1>Bridge&nbsp;opens</h1><p>The new   bridge &amp; its
 two <b>to</b>wers opened on Monday.<p>Traffic runs<br>again.<div class="share"><a href="#">Share this</a></div>
<section class="comments"><h3>Comments</h3><p>What a fine bridge that is, said the reader at length.</p></section></article>
<aside><h3>Most read</h3><ul><li><a href="/c">Another story</a></li></ul></aside>
<form><label>Your email</label><input name=e></form><footer>&copy; 2020 The Gazette</footer></body></html>"""


ARTICLE = "Bridge opens\n\nThe new bridge & its two towers opened on Monday.\n\nTraffic runs again."


def test_article_without_what_surrounds_it(model):
    assert mt.main_texts([PAGE], model) == [ARTICLE]


@pytest.mark.parametrize("html", ["<!-- never closed <p>x</p>", "<script>x", "", "<div " * 2000, "<p title='" * 500, "</p></div>",
                                  "<![CDATA[x]]>", "<" * 3000])
def test_broken_pages_are_read(model, html):
    mt.main_texts([html], model)


def test_deep_and_long_pages(model):
    deep = "<div>" * 3000 + "x" + "</div>" * 3000
    text = " ".join(["word"] * 200_000)
    assert mt.main_texts([deep, f"<article><p>{text}</p></article>"], model)[1] == text


def test_odd_rows(spark, model):
    rows = [(1, PAGE, "a"), (1, PAGE, "a"), (None, None, None), (2, "", "b")]
    found = mt.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"), model).collect()
    assert [(r["page_id"], r["text"]) for r in found] == [(1, ARTICLE), (1, ARTICLE), (None, ""), (2, "")]
    empty = spark.createDataFrame([], "page_id long, html string")
    assert mt.extract_main_text(empty, model).columns == ["page_id", "html", "text"]
    assert mt.extract_main_text(empty, model).count() == 0
