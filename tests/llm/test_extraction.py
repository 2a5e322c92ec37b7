"""Tests for min-cut labelling against brute force and main text extraction from synthetic pages."""

from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from riskloom.llm.min_cut import label_by_min_cut
from tests.llm.support import table

FIRST_PARAGRAPH = "The ferry left at dawn, and nobody on the quay had expected it to come back before the winter storms."
SECOND_PARAGRAPH = "It returned on Friday with its cargo intact, a new mast and a crew that would not say where they had been."
READER_COMMENT = "I have lived here for forty years, and I must say that this is the strangest thing I have ever read about."
BODY_HTML = (
    f"<h1>Ferry &amp; crew</h1><p>{FIRST_PARAGRAPH}<p>Why?</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Ferry & crew\n{FIRST_PARAGRAPH}\nWhy?\n{SECOND_PARAGRAPH}"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Another story, number {i}</a>' for i in range(5))
    + "</ul>"
)
PAGES = {
    "semantic": f"<title>T</title><header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{BODY_HTML}</article>"
    f"<section><article><p>{READER_COMMENT}</p></article></section></main><aside><p>{READER_COMMENT}</aside><footer>Imprint.</footer>",
    "named": f'<body class="has-sidebar"><div id="cookieBar"><p>{READER_COMMENT}</div><div class="post-content">{BODY_HTML}</div>'
    f'<div class="comments">{f"<div class=content><p>{READER_COMMENT}</p></div>" * 9}</div>',
    "unnamed": f"<div>{LINKS_HTML}</div><div><div>{BODY_HTML}</div><div><p>{READER_COMMENT}</p></div></div><div>Imprint.</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{BODY_HTML}<tr><td>All rights reserved.</table>",
    "bare": f"<div><div>Local news.</div><div><h1>Ferry &amp; crew</h1>{FIRST_PARAGRAPH}<br>Why?<br><br>{SECOND_PARAGRAPH}</div></div>",
    "wrapped": f'<form><div class="layout-sidebar">{BODY_HTML}</div></form><form><p>Sign up today.</p></form>',
    "interrupted": f"<article><header><h1>Ferry &#38; <i>cr</i>ew</h1><p>By a reporter</p></header><p>{FIRST_PARAGRAPH}</p>"
    f'<div class="ad">Buy now.</div><script>w("<p>x</p>")</script><p title="a>b"> Why?\n</p><!-- <p>old</p> -->'
    f"<p hidden>Secret.</p><p>{SECOND_PARAGRAPH}</p>{LINKS_HTML}</article>",
    "topic as id": f'<article><h1>Ferry &amp; crew</h1><p>{FIRST_PARAGRAPH}</p><section id="side-effects"><h2>Why?</h2></section>'
    f'<div id="legal-background"><p>{SECOND_PARAGRAPH}</p></div></article>',
    "topic as the article's id": f'<h1>Ferry &amp; crew</h1><article id="binary-search"><p>{FIRST_PARAGRAPH}<p>Why?<p>{SECOND_PARAGRAPH}',
    "lead in the header": f"<article><header><h1>Ferry &amp; crew</h1><p>{FIRST_PARAGRAPH}</header><p>Why?<p>{SECOND_PARAGRAPH}</article>",
    "inline advert": f'<article><h1>Ferry <span class="ad">BUY NOW</span> &amp; crew</h1><p>{FIRST_PARAGRAPH}'
    f'<p><span class="comment">Why</span>?</p><div class="ad-leaderboard">{READER_COMMENT}</div><p>{SECOND_PARAGRAPH}</article>',
    "unnamed comments": f"<main>{BODY_HTML}<div>3 Comments</div>{f'<div>{READER_COMMENT}</div>' * 3}</main>",
}


@given(st.lists(st.integers(-9, 9), min_size=2, max_size=7), st.data())
def test_min_cut_returns_minimum_cost_labelling(scores, data):
    node = st.integers(0, len(scores) - 1)
    edges = data.draw(st.lists(st.tuples(node, node, st.integers(0, 8)), max_size=12))

    def cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(scores, labels, strict=True)
            if label != (score > 0)
        )
        return unary_cost + sum(
            weight for u, v, weight in edges if labels[u] != labels[v]
        ), sum(labels)

    assert cost(label_by_min_cut(scores, edges)) == min(
        map(cost, product([False, True], repeat=len(scores)))
    )


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(PAGES[layout]) == ARTICLE_TEXT


def test_drops_isolated_link_but_keeps_link_between_paragraphs():
    link = '<p><a href="/map">map</a></p>'
    assert extract_page_text(f"<article>{link}</article>") == ""
    assert (
        extract_page_text(
            f"<article><p>{FIRST_PARAGRAPH}</p>{link}<p>{SECOND_PARAGRAPH}</p></article>"
        )
        == f"{FIRST_PARAGRAPH}\nmap\n{SECOND_PARAGRAPH}"
    )


def test_min_cut_overrides_ambiguous_class_name():
    note = '<p class="side-effects">Nausea</p>'
    assert extract_page_text(f"<article>{note}</article>") == ""
    assert (
        extract_page_text(
            f"<article><p>{FIRST_PARAGRAPH}</p>{note}<p>{SECOND_PARAGRAPH}</p></article>"
        )
        == f"{FIRST_PARAGRAPH}\nNausea\n{SECOND_PARAGRAPH}"
    )


def test_leading_comment_count_and_article_heading_do_not_start_comment_section():
    page = f"<article><h1>Ferry</h1><p>3 comments</p><p>{FIRST_PARAGRAPH}</p><h2>Comments</h2><p>{SECOND_PARAGRAPH}</p></article>"
    assert extract_page_text(page).endswith(
        f"{FIRST_PARAGRAPH}\nComments\n{SECOND_PARAGRAPH}"
    )


@given(
    st.lists(
        st.sampled_from(
            [*'<>"9x ', "</", "<p>", "</p>", "<a href=", "<!--", "<script>", "&#"]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract_page_text("".join(fragments)), str)


def test_extracts_full_text_with_trained_classifier(spark):
    long_page = "<article>" + "<div>" * 3000 + f"<p>{FIRST_PARAGRAPH}" * 5000
    html_pages = [
        *PAGES.values(),
        None,
        "",
        f"<nav>{LINKS_HTML}</nav>",
        "just 1 < 2 words",
        long_page,
    ]
    rows = [(i, None, html, "clash") for i, html in enumerate(html_pages)]
    pages = table(
        spark, [*rows, rows[0]], "page_id long, url string, html string, text string"
    )
    texts = [
        row.text
        for row in sorted(
            extract_main_text(pages).collect(), key=lambda row: row.page_id
        )
    ]
    assert texts == [ARTICLE_TEXT] * (len(PAGES) + 1) + [
        "",
        "",
        "",
        "just 1 < 2 words",
        "\n".join([FIRST_PARAGRAPH] * 5000),
    ]
    assert (
        fit_block_classifier(pages)
        != fit_block_classifier(pages.limit(0))
        == list(PRIOR_WEIGHTS)
    )
    assert extract_main_text(pages.limit(0)).count() == 0
