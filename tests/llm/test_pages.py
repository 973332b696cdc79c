"""Tests for main-text extraction. The inline HTML pages are synthetic and excluded from the training data."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.linalg import Vectors

from tallyhouse.llm.pages.dom import DomForest
from tallyhouse.llm.pages.extraction import (
    NodeScorer,
    select_optimal_nodes,
    extract_main_text,
)
from tallyhouse.llm.pages.features import node_features
from tallyhouse.llm.pages.layouts import MAIN_MARK, SyntheticLayout
from tallyhouse.llm.pages.training import train_extractor
from tallyhouse.llm.queries import page_texts
from tests.llm.support import with_extra_columns
from tests.support import make_df, collect_rows

TITLE = "The river returns"
FIRST_PARAGRAPH = (
    "After three dry summers, the river has come back to the valley, and with it the herons. "
    * 3
)
FIRST_PARAGRAPH += "Nobody had hoped."
SECOND_PARAGRAPH = "Farmers are wary."
THIRD_PARAGRAPH = (
    "The council will meet in May to decide whether the old mill may draw water again, as it once did. "
    * 2
)
THIRD_PARAGRAPH += "Then we know."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul>'
COOKIE_NOTICE = "We use cookies to improve your experience. By going on, you agree to that, and to our terms."
COMMENT_TEXT = (
    "I grew up by that river, and I can tell you that it was never as full as people now claim. "
    * 3
)
COMMENT = f'<div class="comment"><span>ann</span><p>{COMMENT_TEXT}</p></div>'
REPLY = f'<div class="k3"><div><a href="/u">bob</a> 3 May</div><p>{COMMENT_TEXT}</p><a href="#">Reply</a></div>'
UNSEEN_LAYOUTS = {
    "semantic": f"""<header><h1>Daily Valley</h1><nav>{MENU}</nav></header>
        <div class="cookie-banner"><p>{COOKIE_NOTICE}</p></div>
        <main><article><h1>{TITLE}</h1>{BODY}</article>
        <section id="comments"><h2>Comments</h2>{COMMENT * 5}</section></main>
        <aside><h3>About us</h3><p>{COMMENT_TEXT}</p></aside><footer><p>All rights reserved.</p></footer>""",
    "named divisions": f"""<div id="top">{MENU}</div><div id="wrap"><div class="sidebar"><p>{COMMENT_TEXT}</p></div>
        <div class="postBody"><h1>{TITLE}</h1>{BODY}</div><div class="comments">{COMMENT * 3}</div></div>
        <div id="footer">{COOKIE_NOTICE}</div>""",
    "meaningless names": f"""<div class="x1">{MENU}</div><div class="x2"><div class="q7"><h1>{TITLE}</h1>{BODY}</div>
        <div class="k2"><h3>3 replies</h3>{REPLY * 3}</div></div><div class="z9">&copy; Daily Valley. {COOKIE_NOTICE}</div>""",
    "table": f"""<table><tr><td colspan=2>{MENU}<tr><td>{MENU}<td><h1>{TITLE}</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br><br>{THIRD_PARAGRAPH}
        <tr><td>&copy; Daily Valley</table>""",
    "insets": f"""<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<div class="ad-slot">{COOKIE_NOTICE}</div><p>{SECOND_PARAGRAPH}<aside>{MENU}</aside>
        <form><p>Sign up for our letter.</p><input><button>Go</button></form>
        <p style="display: none">Unseen</p><p>{THIRD_PARAGRAPH}
        <div class="share">{MENU}</div><div id="comments">{COMMENT * 2}</div></article>""",
    "all in a form": f"""<form><div class="page has-sidebar"><div class="menu">{MENU}</div>
        <div class="content"><h1>{TITLE}</h1>{BODY}</div></div></form>""",
    "bare": f"<h1>{TITLE}</h1>{BODY}",
}


@pytest.fixture(scope="module")
def model(spark, sample, tmp_path_factory) -> str:
    model_path = str(tmp_path_factory.mktemp("pages") / "model")
    train_extractor(spark.read.parquet(f"{sample}/pages.parquet"), model_path)
    return model_path


@pytest.fixture(scope="module")
def extract(spark, model):
    def extract_texts(pages: list[str | None]) -> list[str]:
        extracted_df = extract_main_text(
            make_df(spark, "page_id long, html string", enumerate(pages)), scorer
        )
        return [text for _, text in collect_rows(extracted_df, "page_id", "text")]

    scorer = NodeScorer.load(spark, model)
    return extract_texts


@pytest.mark.parametrize(
    "page, runs",
    [
        ("<p>a <b>b</b>c<br>d\n e&nbsp;f<p>g", ["a bc d e f", "g"]),
        ("<P>&lt;i&gt; &amp;amp; &#x1F642; &eacute &am</P>", ["<i> &amp; 🙂 é &am"]),
        (
            "<title>t</title><script>'</p>'</SCRIPT ><style>p{}</style><!-- <p>x --><?x?>a",
            ["a"],
        ),
        (
            '<div title="a > b" x=it\'s>1 < 2</div></span></div>3<p class="cut',
            ["1 < 2", "3"],
        ),
        ("﻿<ul><li>a<li>b</ul><svg/>c<script>never closed", ["a", "b", "c"]),
    ],
)
def test_parses_text_runs(page, runs):
    assert [text for text in DomForest([page]).texts if text] == runs


def test_implicitly_closes_elements_without_end_tags():
    forest = DomForest(["<ul><li><p>a<li>b</ul><p>c<div>d</div>"])
    assert [
        (tag, forest.tags[parent])
        for tag, parent in zip(forest.tags, forest.parents)
        if "#" not in tag
    ] == [
        *[
            ("ul", "#root"),
            ("li", "ul"),
            ("p", "li"),
            ("li", "ul"),
            ("p", "#root"),
            ("div", "#root"),
        ]
    ]


@pytest.mark.parametrize("seed", range(5))
def test_node_selection_matches_brute_force_optimum(seed):
    forest = DomForest(["<div><p>a</p><div><p>b<p>c</div></div>d", "e"])
    scores = np.random.default_rng(seed).normal(size=len(forest.tags))
    masks = (np.array(mask, bool) for mask in np.ndindex((2,) * len(scores)))
    best_mask = max(
        (mask for mask in masks if (mask <= mask[forest.parents]).all()), key=scores.dot
    )
    assert select_optimal_nodes(forest, scores).tolist() == best_mask.tolist()


def test_scores_match_saved_model(spark, model):
    features = np.array(
        list(node_features(DomForest([UNSEEN_LAYOUTS["insets"]])).values()), np.float32
    )
    saved_model = GBTClassificationModel.load(model)
    expected = [
        saved_model.predictRaw(Vectors.dense(node.tolist()))[1] for node in features.T
    ]
    assert NodeScorer.load(spark, model).margins(features) == pytest.approx(expected)


def test_extracts_main_text_from_unseen_layouts(extract):
    extracted = dict(zip(UNSEEN_LAYOUTS, extract(list(UNSEEN_LAYOUTS.values()))))
    assert extracted == dict.fromkeys(
        UNSEEN_LAYOUTS,
        f"{TITLE} {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {THIRD_PARAGRAPH}",
    )


def test_held_out_precision_and_recall(spark, model):
    forest = DomForest(
        SyntheticLayout(
            (FIRST_PARAGRAPH + THIRD_PARAGRAPH + COMMENT_TEXT).split(), seed
        ).html()
        for seed in range(500)
    )
    features = node_features(forest)
    scores = NodeScorer.load(spark, model).margins(
        np.array(list(features.values()), np.float32)
    )
    is_selected = select_optimal_nodes(forest, scores * (features["runs"] > 0))
    is_main = np.array(
        [MAIN_MARK in forest.attributes[parent] for parent in forest.parents]
    )
    true_positive_chars = forest.chars[is_selected & is_main].sum()
    assert true_positive_chars > 0.97 * forest.chars[is_selected].sum()
    assert true_positive_chars > 0.97 * forest.chars[is_main].sum()


def test_extracts_article_text_from_sample_pages(spark, data_dir, model):
    def get_article_text(page: str) -> str:
        markup = re.search(r"<article>(.*?)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", markup)).split())

    pages = (
        pq.read_table(data_dir / "sf0.1" / "pages.parquet")
        .sort_by("page_id")
        .to_pylist()
    )
    expected = [
        (
            page["page_id"],
            page["url"],
            get_article_text(page["html"]),
            len(get_article_text(page["html"])),
        )
        for page in pages
    ]
    assert collect_rows(page_texts(spark, str(data_dir / "sf0.1"), model)) == expected


def test_handles_empty_long_and_deeply_nested_pages(extract):
    long_page = f"<article><h1>{TITLE}</h1>{f'<p>{FIRST_PARAGRAPH}' * 10_000}"
    nested_page = "<div>" * 20_000 + UNSEEN_LAYOUTS["bare"]
    texts = extract(
        [None, "", "<html></html>", f"<nav>{MENU}</nav>", long_page, nested_page]
    )
    assert texts == [
        "",
        "",
        "",
        "",
        " ".join([TITLE, *[FIRST_PARAGRAPH] * 10_000]),
        f"{TITLE} {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {THIRD_PARAGRAPH}",
    ]


def test_handles_duplicate_rows_and_column_name_collisions(spark, model):
    rows = [(None, None, f"<article><p>{FIRST_PARAGRAPH}</article>")] * 2
    pages_df = with_extra_columns(
        make_df(spark, "page_id long, url string, html string", rows),
        "text n_chars features",
    )
    extracted_df = extract_main_text(pages_df, NodeScorer.load(spark, model))
    assert (
        collect_rows(extracted_df, "page_id", "text", "n_chars", "features")
        == [(None, FIRST_PARAGRAPH, len(FIRST_PARAGRAPH), "features")] * 2
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(None,), ("word " * 500_000 + "x" * 1_000_000,)]],
    ids=["empty", "odd"],
)
def test_training_handles_tables_without_usable_examples(spark, target, rows):
    pages_df = make_df(spark, "html string", rows)
    train_extractor(pages_df, target, layouts=20, trees=2, depth=2)
    assert extract_main_text(
        pages_df, NodeScorer.load(spark, target)
    ).toArrow().num_rows == len(rows)
