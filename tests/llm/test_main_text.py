"""Page trees, message passing against sums over all states, and the text of pages laid out in other ways."""

import itertools

import numpy as np
import pytest

from payrisk.llm import main_text
from payrisk.llm.page_trees import FEATURES, parse_page

SCHEMA = "page_id long, html string, text int"


def blocks(page):
    return [text for text in parse_page(page).texts if text]


def test_blocks_are_decoded_and_follow_the_markup():
    assert blocks("a &amp; b<p>one\n <b>two</b>three<br>four<p>fi&shy;ve&nbsp;&nbsp;six</p> tail<!-- <p>no --><hr>x &lt;p&gt; < 3") == [
        "a & b", "one twothree four", "fi\xadve six", "tail", "x <p> < 3"]
    assert blocks("<script>var a='<p>no</p>';</script><STYLE>p{}</style><title>no</title><ul><li>a<li>b</ul>c<p title='>'>d<a hre") == [
        "a", "b", "c", "d"]
    assert blocks(None) == blocks("") == blocks("<!-- open <p>a") == blocks("<script>a") == []
    assert blocks("<div><b>x</div>y</b>z</p>") == ["x", "yz"]
    assert len(blocks("<div>" * 3000 + "deep")) == 1
    assert len(blocks("<p a=\"" * 20_000 + "<!--" * 20_000)) <= 1


def test_marginals_equal_sums_over_all_states():
    random = np.random.default_rng(2)
    parents = [[-1, 0, 0, 1, 1, 2, 4], [-1, 0, 1]]
    features = [random.normal(size=(len(p), len(FEATURES))) for p in parents]
    model = main_text.ContentModel(random.normal(size=len(FEATURES)), random.normal(size=(2, 2)))
    chances, joint = model.marginals(main_text.Forest.of(parents, features))
    offset = 0
    for tree, rows in zip(parents, features, strict=True):
        total, content, pairs = 0.0, np.zeros(len(tree)), np.zeros((len(tree), 2, 2))
        for states in itertools.product((0, 1), repeat=len(tree)):
            weight = np.exp(sum(s * (row @ model.weights) for s, row in zip(states, rows, strict=True))
                            + sum(model.pairs[states[p], s] for p, s in zip(tree, states, strict=True) if p >= 0))
            total += weight
            content += weight * np.array(states)
            for node, parent in enumerate(tree):
                if parent >= 0:
                    pairs[node, states[parent], states[node]] += weight
        assert chances[offset:offset + len(tree)] == pytest.approx(content / total)
        assert joint[offset + 1:offset + len(tree)] == pytest.approx(pairs[1:] / total)
        offset += len(tree)


def prose(random, words):
    return " ".join("".join(random.choice(["la", "mo", "ri", "te", "su"], 3)) for _ in range(words)).capitalize() + "."


def made_up_page(random, layout):
    """Invented pages: the article's blocks, and the same surroundings under the names that ``layout`` gives them."""
    article = [prose(random, int(random.integers(1, 60))) for _ in range(random.integers(1, 7))]
    around = [prose(random, int(random.integers(2, 15))) for _ in layout["around"]]
    parts = [layout["open"], f"<h1>{article[0]}</h1>", *(f"<p>{text}" for text in article[1:]), layout["close"]]
    for place, ((start, end), text) in enumerate(zip(layout["around"], around, strict=True)):
        parts.insert([0, len(parts), max(2, len(parts) - 1)][place % 3], f"{start}{text}{end}")
    return f"<html><head><title>{article[0]}</title></head><body>{''.join(parts)}</body></html>", "\n\n".join(article)


SEEN = {"open": "<article>", "close": "</article>", "around": [
    ("<nav><ul><li><a href='/'>", "</a></ul></nav>"), ("<footer>", "</footer>"), ("<div class=ad>", "</div>")]}
UNSEEN = [
    {"open": "<div class='story-body'>", "close": "</div>", "around": [
        ("<div id=topMenu><a href=/>", "</a></div>"), ("<section id='comments'><h3>Replies</h3><article class=comment><p>", "</p></article></section>"),
        ("<aside><p>", "</p></aside>")]},
    {"open": "<div>", "close": "</div>", "around": [
        ("<header><p>", "</p></header>"), ("<form action=/><p>", "</p><button>Go</button></form>"), ("<div class='cookie-notice'>", "</div>"),
        ("<div role=navigation><ul><li>", "</ul></div>"), ("<div class='site-footer'><p>", "</div>"), ("<div class=adBox>", "</div>")]},
    {"open": "<main><div>", "close": "</div></main>", "around": []}]


def test_text_of_layouts_not_learned_from(spark):
    random = np.random.default_rng(4)
    seen = [made_up_page(random, SEEN) for _ in range(120)]
    model = main_text.fit_main_text(spark.createDataFrame(seen, "html string, text string"))
    pages = [made_up_page(random, layout) for layout in [SEEN, *UNSEEN] for _ in range(25)]
    rows = [(i, page, 7) for i, (page, _) in enumerate(pages)] + [(-1, None, 7), (-2, "", 7), (-3, "<nav>Home</nav>", 7), (-1, None, 7)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, SCHEMA), model)
    assert got.columns == ["page_id", "html", "text"]
    texts = {row.page_id: row.text for row in got.collect()}
    assert got.count() == len(rows) and texts[-1] == texts[-2] == texts[-3] == ""
    assert {i: texts[i] for i in range(len(pages))} == {i: text for i, (_, text) in enumerate(pages)}


def test_pages_that_mark_their_article_label_themselves(spark):
    page = "<nav>a</nav><article><h1>b</h1><div class=ads>c</div><p>d</article><p>e"
    frame = spark.createDataFrame([(1, page, 0), (2, "<p>x", 0), (3, None, 0)], SCHEMA)
    assert [tuple(r) for r in main_text.marked_articles(frame).collect()] == [(page, "b\n\nd")]


def test_without_labelled_pages_the_surroundings_still_go(spark):
    none = spark.createDataFrame([], "html string, text string")
    model = main_text.fit_main_text(none)
    rows = spark.createDataFrame([(1, "<nav>a</nav><p>b</p>", 0)], SCHEMA)
    assert main_text.extract_main_text(rows, model).first().text == "b"
    assert main_text.extract_main_text(rows.limit(0), model).count() == 0
