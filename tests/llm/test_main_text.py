"""Tests for main text extraction on pages outside the decision tree's training set. All pages are synthetic."""

import html
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmatlas.llm.decision_tree import DecisionTree
from firmatlas.llm.html_blocks import extract_text_blocks
from firmatlas.llm.jobs import page_texts
from firmatlas.llm.main_text import (
    MAIN_TEXT_MARKER,
    MAX_DEPTH,
    extract_main_text,
    fit_block_tree,
    build_labelled_blocks,
    load_labelled_pages,
    extract_page_text,
)
from tests.helpers import assert_same_rows, sample_tables_dir
from tests.llm.helpers import make_df, random_text, read_sample_rows

PARAGRAPHS = [
    "A headline",
    random_text(40, 1),
    "No.",
    f"{random_text(5, 2)} a link",
    "Subheading",
]
PARAGRAPHS += [random_text(25, 3), "End."]
ARTICLE_HTML = (
    "<h1>{}</h1><p>{}</p><p>{}<p>{}<h2>{}</h2><ul><li>{}</ul><p>{}</p>".format(
        *PARAGRAPHS
    )
)
ARTICLE_HTML = ARTICLE_HTML.replace("a link", "<a href=/x>a link</a>")
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/b>Weather and travel</a></ul>"
COMMENTS_HTML = "".join(
    f"<div><a href=/u>someone</a><p>{random_text(60, seed)}</p></div>"
    for seed in (4, 5)
)
BOILERPLATE_TEXT = random_text(25, 6)
LAYOUTS = {
    "elements": f"<header>{BOILERPLATE_TEXT}</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{BOILERPLATE_TEXT}<footer>{BOILERPLATE_TEXT}",
    "names": f"<div id=header>{BOILERPLATE_TEXT}</div><div class=postBody>{ARTICLE_HTML}</div><div id=comments>{COMMENTS_HTML}</div>",
    "roles": f"<div role=navigation>{MENU_HTML}</div><div role=main>{ARTICLE_HTML}</div><div role=contentinfo>{BOILERPLATE_TEXT}</div>",
    "no hints": f"<div>{MENU_HTML}</div><div>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div><div>{BOILERPLATE_TEXT}</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{BOILERPLATE_TEXT}</table>",
    "flat": f"{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}",
    "interrupted": f"<article>{ARTICLE_HTML}<div class=ad>{BOILERPLATE_TEXT}</div><form>{BOILERPLATE_TEXT}</form><ol class=comments>{COMMENTS_HTML}</ol>",
    "wrapped": f"<form><div class=sidebar-layout><main>{ARTICLE_HTML}</main><div class=sidebar>{BOILERPLATE_TEXT}</div></div></form>",
    "comments in main": f"<main><article>{ARTICLE_HTML}</article><section>{COMMENTS_HTML}</section></main>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(build_labelled_blocks(spark, load_labelled_pages()))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(tree, layout):
    assert extract_page_text(LAYOUTS[layout], tree).split("\n\n") == PARAGRAPHS


def test_leave_one_page_out_accuracy_meets_threshold():
    pages = [
        [
            (features, text.startswith(MAIN_TEXT_MARKER))
            for text, features in extract_text_blocks(page)
        ]
        for page in load_labelled_pages()
    ]
    is_correct = []
    for held_out_page in pages:
        train_features, train_labels = zip(
            *(block for page in pages if page is not held_out_page for block in page),
            strict=True,
        )
        tree = DecisionTree.fit(
            np.array(train_features), np.array(train_labels), MAX_DEPTH
        )
        is_correct += [
            tree.decide(features) == label for features, label in held_out_page
        ]
    assert np.mean(is_correct) >= 0.92


def test_job_extracts_article_from_every_sample_page(spark):
    def extract_article_text(page):
        blocks = re.split(
            r"</?(?:h1|p)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    result = page_texts(spark, sample_tables_dir("sf0.1"))
    assert result.dtypes == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    expected_texts = [
        (page_id, url, extract_article_text(page))
        for page_id, url, page in read_sample_rows("pages", "sf0.1")
    ]
    assert_same_rows(result, [(*row, len(row[2])) for row in expected_texts])


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<P>a&nbsp;\n b<BR>c<i>d</i> &lt;p&gt; &#233;&#x1F600; &amp;amp; &no</P>",
            ["a b cd <p> é😀 &amp; &no"],
        ),
        (
            "a<script>'</p></scripts>'</script >b<style>p{}</style><!-- <p>c --><title>d</title>",
            ["ab"],
        ),
        ("<p title='a > b' data-x=it's>1 < 2 <3<![CDATA[x]]><?php ?>", ["1 < 2 <3"]),
        ("<div>a<div>b</div>c</div></div></b>d<hr>e", list("abcde")),
        (
            "<p hidden>a<p style='display: none'>b<p>c<svg/>d<svg><text>e</text></svg><button>f</button>",
            ["cd"],
        ),
        ("a<!-- never closed <p>b", ["a"]),
        (f"a&#{'9' * 5000};&#{'0' * 5000}98;", ["a\ufffdb"]),
    ],
    ids=[
        "references",
        "raw text",
        "angle brackets",
        "nesting",
        "unseen",
        "open comment",
        "long numbers",
    ],
)
def test_extracts_blocks_from_malformed_html(page, expected):
    assert [text for text, _ in extract_text_blocks(page)] == expected


@pytest.mark.parametrize(
    "piece",
    ["<div>a", "<a href='", "<a b=c ", "<", "<b></i>", "<script", "&", "<li><p>a"],
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    extract_text_blocks(piece * 30_000)
    assert time.process_time() - start_time < 10


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a~href> </a> <li> <h1> <main> </div> <div> < > ' = x ~ &#32; <!-- -->".split()
        )
    )
)
def test_arbitrary_html_yields_whitespace_normalized_blocks(fragments):
    for text, features in extract_text_blocks("".join(fragments).replace("~", " ")):
        assert text == " ".join(text.split()) != "" and 0 <= features.link_density <= 1


def test_handles_edge_case_rows_and_empty_input(spark, tree):
    long_text = random_text(200_000, seed=7)
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (2, "v", MENU_HTML),
        (3, "w", f"\ufeff<p>{long_text}"),
    ]
    expected = [(*row[:2], "") for row in rows[:4]] + [(3, "w", long_text)]
    assert_same_rows(extract_main_text(make_df(spark, rows, "pages"), tree), expected)
    assert extract_main_text(make_df(spark, [], "pages"), tree).isEmpty()


def test_keeps_all_blocks_without_training_labels(spark):
    assert (
        extract_page_text(MENU_HTML, fit_block_tree(build_labelled_blocks(spark, [])))
        == "Home\n\nWeather and travel"
    )
