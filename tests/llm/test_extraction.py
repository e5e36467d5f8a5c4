import re
from html import unescape

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from onemark.llm import queries
from onemark.llm.decision_tree import Split, fit_tree, predict
from onemark.llm.extraction import extract_main_text, train_extractor
from onemark.llm.html_blocks import extract_text_blocks
from onemark.llm.sample_pages import generate_labelled_pages
from tests.llm import brute_force
from tests.llm.tables import (
    colliding_columns_preserved,
    prose,
    table,
    with_colliding_columns,
)

PAGES_SCHEMA = "page_id long, html string"
FIRST = prose(21, 60)
LAST = prose(22, 45)
OTHER = prose(23, 25)


@pytest.fixture(scope="module")
def tree(spark):
    return train_extractor(generate_labelled_pages(spark))


def run_extraction(spark, tree, pages):
    rows = extract_main_text(
        table(spark, enumerate(pages), PAGES_SCHEMA), tree
    ).collect()
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in sorted(rows)]


def article(middle="", end="", head="<h1>Title</h1>", name=""):
    return f'<article class="{name}">{head}<p>{FIRST}</p>{middle}<p>{LAST}</p>{end}</article>'


def test_blocks_include_features_of_adjacent_blocks(spark):
    page = '<p>one two<div><a href="/">link</a> text</div>three<br>four <b>fi</b>ve'
    blocks = (
        table(spark, [(1, page)], PAGES_SCHEMA)
        .select(extract_text_blocks("html"))
        .first()[0]
    )
    assert [block[:7] for block in blocks] == [
        ("one two", 2, 0, 0, 0, 2, 0.5),
        ("link text", 2, 0.5, 2, 0, 3, 0),
        ("three four five", 3, 0, 2, 0.5, 0, 0),
    ]


def test_fit_tree_splits_at_class_boundary():
    features = pd.DataFrame({"noise": [1, 2, 1, 2], "words": [1, 3, 9, 20]})
    assert fit_tree(features, np.arange(4) > 1, 3, 1) == Split("words", 6, False, True)
    assert fit_tree(features[:0], np.zeros(0, bool), 3, 1) is False


def test_extracts_only_article_text(spark, tree):
    # Synthetic page, including a synthetic user comment.
    page = f"""<html><head><title>Tab</title><script>write("<p>no</p>")</script></head><body>
        <div id="cookieNotice">{prose(1, 40)}</div>
        <header><h1>Site</h1><nav><a href=/>Home</a></nav>
        </header><main><article><h1>Fish &amp; chips</h1><p>Caf&eacute;\n\t&#x1F600;&nbsp;one<br>two
        <p class="ad">{prose(2, 30)}<p>{prose(3, 50)}<!-- note --><span hidden>no</span>
        <ul><li>Cod<li>Salt</ul><form><label>{prose(4, 20)}</label></form>
        <section class="comments"><p>{prose(5, 80)}</p></section></article>
        <aside><p>{prose(6, 60)}</p></aside></main><footer>{prose(7, 30)}</footer>"""
    expected = f"Fish & chips Café 😀 one two {prose(3, 50)} Cod Salt"
    assert run_extraction(spark, tree, [page]) == [expected]


def test_preserves_article_text_with_boilerplate_like_markup(spark, tree):
    full_text = f"Title {FIRST} {LAST}"
    expected = {
        f'<div class="content-sidebar-wrap">{article()}<aside>{OTHER}</aside></div>': full_text,
        f'<div class="container right-sidebar">{article()}<p class="sidebar">{OTHER}</div>': full_text,
        article(name="post topic-social-media"): full_text,
        article(
            end=f'<section id="related-work"><p>{OTHER}</section>'
        ): f"{full_text} {OTHER}",
        article(
            end=f'<section id="discussion"><p>{OTHER}</section>'
        ): f"{full_text} {OTHER}",
        article(
            head=f"<header><h1>Title</h1><p>{OTHER}</header>"
        ): f"Title {OTHER} {FIRST} {LAST}",
        article(
            '<pre>x <span class="comment">y</span></pre>'
        ): f"Title {FIRST} x y {LAST}",
    }
    assert run_extraction(spark, tree, list(expected)) == list(expected.values())


def test_removes_ads_and_comments_even_inline_or_with_unknown_classes(spark, tree):
    pages = [
        article('<p><span class="ad">Buy now</span>'),
        article(f'<div class="werbung">{prose(1, 9)}</div>'),
        article(end=f'<div class="kommentare"><p>{prose(2, 20)}<p>{prose(3, 7)}</div>'),
        f'{article()}<div id="comments"><article class="comment">{prose(4, 300)}</article></div>',
    ]
    assert run_extraction(spark, tree, pages) == [f"Title {FIRST} {LAST}"] * len(pages)


def test_uses_word_counts_and_adjacent_blocks_inside_article_tag(spark, tree):
    links = "<ul>" + '<li><a href="/">Another page to read</a>' * 3 + "</ul>"
    headings = [article(end=f"<h3>More</h3>{body}") for body in (f"<p>{OTHER}", links)]
    headers = [
        article(head=f"<header><h1>Title</h1><p>{line}</header>")
        for line in (OTHER, "May")
    ]
    assert run_extraction(spark, tree, headings + headers) == [
        *[f"Title {FIRST} {LAST} More {OTHER}", f"Title {FIRST} {LAST}"],
        *[f"Title {OTHER} {FIRST} {LAST}", f"Title {FIRST} {LAST}"],
    ]


def test_blocks_and_predictions_match_brute_force(spark, tree):
    pages = generate_labelled_pages(spark, seed=1).where(
        ~F.col("html").contains("<span")
    )
    for page in extract_main_text(
        pages.withColumn("blocks", extract_text_blocks("html")), tree
    ).collect():
        assert [block[:7] for block in page.blocks] == brute_force.text_blocks(
            page.html
        )
        main_texts = [
            block.text
            for block in page.blocks
            if brute_force.classify_block(tree, block)
        ]
        assert page.text == " ".join(main_texts)


def test_uses_word_counts_and_link_density_without_semantic_markup(spark, tree):
    links = "<div>" + '<div><a href="/">Another page</a></div>' * 5 + "</div>"
    paragraphs = [prose(10, 45), prose(11, 6), prose(12, 70)]
    page = (
        f"{links}<div><p>{'<p>'.join(paragraphs)}</div>{links}<div>{prose(13, 5)}</div>"
    )
    assert run_extraction(spark, tree, [page]) == [" ".join(paragraphs)]


def test_classifier_accuracy_on_held_out_layouts(spark):
    pages, results = generate_labelled_pages(spark), []
    for layouts in (["blog", "portal"], ["news", "handbook"], ["community", "minimal"]):
        held_out = F.col("layout").isin(layouts)
        tree = train_extractor(pages.where(~held_out))
        blocks = pages.where(held_out).withColumn("blocks", extract_text_blocks("html"))
        blocks = blocks.withColumn("block", F.explode("blocks"))
        label = F.array_contains("main_blocks", F.col("block.text"))
        results += blocks.select(
            "marked_up", predict(tree, F.col("block")) == label
        ).collect()
    assert (
        np.mean([is_correct for marked_up, is_correct in results if marked_up]) >= 0.95
    )
    assert (
        np.mean([is_correct for marked_up, is_correct in results if not marked_up])
        >= 0.85
    )


def test_handles_edge_cases_and_column_collisions(spark, tree):
    long_text = prose(1, 50_000)
    expected = {
        None: "",
        "": "",
        "<nav>Only a menu</nav>": "",
        "</p></div><article><b><p>Never closed": "Never closed",
        f"<article><![if odd]>a <![?]>&#{'9' * 5000}; b</article>": "a \ufffd b",
        "<article>" + "<div>" * 5000 + long_text: long_text,
    }
    assert (
        run_extraction(spark, tree, list(expected) * 2) == list(expected.values()) * 2
    )
    assert run_extraction(spark, tree, []) == []
    pages = table(spark, [(None, "<article>Text</article>")], PAGES_SCHEMA)
    pages = with_colliding_columns(pages, "text", "n_chars")
    rows = extract_main_text(pages, tree).collect()
    assert (rows[0].text, rows[0].n_chars) == (
        "Text",
        4,
    ) and colliding_columns_preserved(rows)


def test_extracts_article_text_from_sample_corpus(spark, corpus):
    expected = {}
    for page in pq.read_table(f"{corpus}/pages.parquet").to_pylist():
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected[page["page_id"]] = " ".join(
            unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
    rows = queries.main_texts(spark, corpus).collect()
    assert {row.page_id: row.text for row in rows} == expected
