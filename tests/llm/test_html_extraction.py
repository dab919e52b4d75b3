"""Tests for HTML main-text extraction. All pages are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.helpers import frame
from tests.llm.corpus import prose, random_words, write_corpus
from tests.llm.gradients import assert_gradients, log_loss
from tidegauge.llm.bilstm import BiLstm
from tidegauge.llm.html_blocks import extract_text_blocks
from tidegauge.llm.html_examples import LayoutSampler
from tidegauge.llm.html_extraction import (
    extract_block_features,
    extract_main_texts,
    fit_block_labeller,
)
from tidegauge.llm.queries import main_texts

LAYOUTS = [
    """<header><h1>{short}</h1><nav>{menu}</nav></header><main><article>{article}</article>
       <section id="comments"><h2>{short}</h2><article><p>{long}</p></article></section></main>
       <footer>{long}</footer>""",
    """<div id="cookieNotice"><p>{long}</p></div><div class="top-menu">{menu}</div><div class="wrap has-sidebar">
       <div class="post-body">{article}</div><div class="sidebar"><p>{long}</p>{menu}</div></div>
       <div class="comment"><p>{long}</p></div><div id="footer">{short}</div>""",
    """<article>{article}<div class="ad-box">{long}</div><aside><p>{long}</p></aside>
       <form><label>{short}</label><input></form><div class="comments"><p>{long}</p></div></article>""",
    """<div class="x1">{menu}</div><div class="x2">{article}</div><div class="x3">{menu}© {short}</div>""",
    """<table><tr><td class="nav">{menu}<td id="content">{article}<tr><td class="footer">{short}</table>""",
    """<nav>{menu}</nav><div role="main">{article}</div><div role="complementary">{long}</div>""",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_block_labeller(frame(spark, "html string", []))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n\tword<br>next<p>b", ["a bold word next", "b"]),
        ("<p>&lt;p&gt; &amp;amp; &#233;&eacute;&nbsp;&am</p>", ["<p> &amp; éé &am"]),
        (
            '<title>t</title><style>p{}</style>a<script>x="</p>"</script>b<!-- <p>c</p> -->',
            ["ab"],
        ),
        ("<div>a<p>b</p>c</div></div></span>d", ["a", "b", "c", "d"]),
        (
            '<head><title>t</title><p hidden>a<p style="display: none">b<p title="x>y">c',
            ["c"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table><![odd]>e<hr>f",
            ["a", "b", "c", "d", "e", "f"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("", []),
    ],
    ids=range(8),
)
def test_blocks_contain_visible_text(html, blocks):
    assert [block.text for block in extract_text_blocks(html)] == blocks


def test_unclosed_tags_do_not_extend_element_path():
    *_, last_block = extract_text_blocks(
        '<article class="mainStory"><p><b>one<br><p><b>two<p><a href="/">link</a> too'
    )
    path = [(element.tag, element.names) for element in last_block.element.path()]
    assert (
        path == [("p", ()), ("article", ("main", "story")), ("", ())]
        and last_block.link_share == 0.5
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    sequences = [rng.normal(size=(length, 5)) for length in (3, 7, 1, 7)]
    labels = [rng.random(len(sequence)) < 0.5 for sequence in sequences]
    initial_model = BiLstm.fit(sequences, labels, units=4, steps=1)
    targets = np.concatenate(labels)
    model64 = BiLstm(
        {
            name: values.astype(np.float64)
            for name, values in initial_model.weights.items()
        }
    )
    grads = model64.gradients(sequences, targets)
    assert_gradients(
        model64.weights,
        grads,
        lambda: log_loss(np.hstack(model64.probabilities(sequences)), targets),
    )


def test_bilstm_learns_long_range_dependencies_in_both_directions():
    sequences = [
        np.float32([[first, 0], *[[0, 0]] * 8, [0, last]])
        for first in (-1, 1)
        for last in (-1, 1)
    ]
    labels = [[sequence.sum() == 2] * 10 for sequence in sequences]
    result = BiLstm.fit(sequences, labels, units=6, steps=150).probabilities(sequences)
    assert [(probabilities > 0.5).tolist() for probabilities in result] == labels


def test_block_labeller_generalizes_to_unseen_layouts(model):
    sampler = LayoutSampler(random_words(random.Random(0), 3000, "south"), seed=99)
    pages, labels = zip(*(sampler.example() for _ in range(200)))
    predictions = (
        np.concatenate(
            model.probabilities([extract_block_features(blocks) for blocks in pages])
        )
        >= 0.5
    )
    assert (predictions == np.concatenate(labels)).mean() >= 0.98


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_handwritten_layouts(model, layout):
    rng, pages, articles = random.Random(1), [], []
    for _ in range(30):
        title, *paragraphs = (
            prose(rng, 5),
            prose(rng, 40),
            *(prose(rng, rng.choice([1, 9, 90])) for _ in range(4)),
        )
        article = f"<h1>{title}</h1>" + "".join(
            f"<p>{paragraph}</p>" for paragraph in paragraphs
        )
        menu = (
            "<ul>"
            + "".join(f'<li><a href="/">{word}</a>' for word in random_words(rng, 5))
            + "</ul>"
        )
        pages.append(
            layout.format(
                article=article, menu=menu, short=prose(rng, 3), long=prose(rng, 50)
            ).encode()
        )
        articles.append(" ".join([title, *paragraphs]))
    assert extract_main_texts(model, pages) == articles


def test_main_texts_extracts_full_text_and_handles_edge_cases(spark, tmp_path):
    rng = random.Random(2)
    articles = [
        [prose(rng, rng.randint(1, 30), "east") for _ in range(count)]
        for count in (1, 2, 9, 6000)
    ]
    menu = '<a href="/">home</a>'
    pages = [
        (
            page_id,
            "u",
            LAYOUTS[0].format(
                article="<p>" + "<p>".join(texts),
                menu=menu,
                short="a b",
                long=prose(rng, 30),
            ),
        )
        for page_id, texts in enumerate(articles)
    ]
    edge_cases = [
        (None, None, None),
        (8, "u", ""),
        (9, "u", f"<nav>{menu}</nav><script>x</script>"),
    ]
    expected = [
        (page_id, "u", " ".join(texts), len(" ".join(texts)))
        for page_id, texts in enumerate(articles)
    ]
    result = main_texts(
        spark, write_corpus(tmp_path, pages=[*pages, pages[0], *edge_cases])
    )
    assert_rows_equal(
        result, [*expected, expected[0], *((*row[:2], "", 0) for row in edge_cases)]
    )
