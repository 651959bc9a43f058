import itertools
import random

import numpy as np

from estatelake.llm.article_text import Field, extract_articles, fit_pages, leaf_blocks


def page(rng):
    # Pages made up for the test.
    text = lambda: " ".join(rng.choice(["stone", "river", "old", "mill"]) for _ in range(rng.randrange(2, 20))) + "."
    article = [text() for _ in range(rng.randrange(1, 6))]
    menu = "".join(f"<li><a href='/'>{rng.choice(['Home', 'News', 'Shop'])}</a>" for _ in range(4))
    html = (f"<head><title>{article[0]}</title></head><body><nav><ul>{menu}</ul></nav><div class=ad>{text()[:-1]}</div>"
            f"<article>{''.join(f'<p>{x}' for x in article)}</article><footer>&copy; {text()}</footer>")
    return html, article


def test_held_out_pages(spark):
    rng = random.Random(8)
    pages = [page(rng) for _ in range(120)]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, html string, truth array<string>")
    field = fit_pages(frame.where("page_id < 60"), article_column="truth")
    out = extract_articles(frame.where("page_id >= 60"), field).collect()
    assert sum(r.article == " ".join(r.truth) for r in out) >= 59


def test_block_that_begins_with_a_line_break():
    texts, features = leaf_blocks("<nav class=menu>Home</nav><article><br>Old mill.</article>")
    assert texts == ["Home", "Old mill."]
    assert "in article" in features[1] and "in nav" not in features[1]


def test_decoding_equals_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(40):
        scores, steps = rng.normal(size=7), rng.normal(size=(2, 2))
        field = Field({str(i): s for i, s in enumerate(scores)}, steps)
        value = lambda y: scores @ y + sum(steps[a, b] for a, b in zip(y, y[1:]))
        best = max(itertools.product([0, 1], repeat=7), key=value)
        assert field.decode([[str(i)] for i in range(7)]) == [bool(y) for y in best]


def test_blocks_and_odd_pages(spark):
    assert leaf_blocks("<p>a&amp;<b>b</b>\n c<br>d<p>e<script>var x='</p>'</script>")[0] == ["a&b c d", "e"]
    assert leaf_blocks("<div>" * 3000 + "deep" + "<b>" * 3000)[0] == ["deep"]
    field = Field({"in p": 1.0}, np.zeros((2, 2)))
    frame = spark.createDataFrame([(1, None), (2, ""), (3, "<p>x"), (3, "<p>x")], "page_id long, html string")
    assert [r.article for r in extract_articles(frame, field).collect()] == ["", "", "x", "x"]


def test_open_paragraph_ends_however_deep():
    deep = "<b><i><u><em><strong><span><small>"
    _, features = leaf_blocks(f"<body><p class=notice>{deep}one<div>two</div><table><tr><td><p>three<p>four</table>")
    assert ["named notice" in own for own in features] == [True, False, False, False]
    texts, features = leaf_blocks("<p>a<table><tr><td><p>b</td></tr></table>")
    assert texts == ["a", "b"] and "in td" in features[1]
