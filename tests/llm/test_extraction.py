"""Tests for HTML main text extraction. All inline pages are synthetic."""

import html
import re

import pytest

from tests.llm.corpus import row_multiset, get_physical_plan, create_stored_df
from tripmart.llm import queries
from tripmart.llm.extraction import (
    BlockRules,
    BlockLabel,
    classify_block,
    extract_main_text,
    extract_page_text,
)
from tripmart.llm.html_blocks import split_blocks
from tripmart.sources.inputs import table

PROSE = (
    "The river rose in the night, and it was at the door of the mill by morning. " * 3
).strip()
OTHER_PROSE = (
    "A miller who is short of sleep has to be forgiven for all that he says. " * 3
).strip()
KEYWORDS = "cheap flights hotels tickets deals offers coupons vouchers bargains discounts sales"
MENU = "<ul><li><a href='/'>Home</a><li><a href=/news/>News</a></ul>"


@pytest.mark.parametrize(
    ("page", "label"),
    [
        (f"<div>{PROSE}</div>", BlockLabel.CONTENT),
        (f"<div>{PROSE[:90]}</div>", BlockLabel.LIKELY),
        ("<div>Yes.</div>", BlockLabel.UNCLEAR),
        (f"<div>{KEYWORDS}</div>", BlockLabel.BOILERPLATE),
        (f"<div><a href='x'>{PROSE}</a></div>", BlockLabel.BOILERPLATE),
    ],
)
def test_classifies_blocks_by_length_link_density_and_stop_words(page, label):
    assert [classify_block(block, BlockRules()) for block in split_blocks(page)] == [
        label
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"<div>{PROSE}</div><div>Yes.</div><div>{OTHER_PROSE}</div>",
            [PROSE, "Yes.", OTHER_PROSE],
        ),
        (f"<div>{PROSE}</div>{MENU}<div>Yes.</div>{MENU}", [PROSE]),
        (
            f"<div>{MENU}<div>Log in</div></div><div><h1>Flood</h1><p>{PROSE}<p>The end.</div>"
            f"<div><h3>More</h3>{MENU}</div><div>{KEYWORDS}</div><div>&copy; Mill</div>",
            ["Flood", PROSE, "The end."],
        ),
    ],
)
def test_short_blocks_inherit_label_of_nearest_classified_neighbour(page, blocks):
    assert extract_page_text(page).split("\n\n") == blocks


def test_removes_boilerplate_elements_even_if_they_contain_prose():
    page = f"""<html><head><title>T</title><style>p {{}}</style></head><body class="has-sidebar">
        <header><h1>Site</h1></header><div id="cookieNotice"><p>{OTHER_PROSE}</p></div>
        <main><article><header><h1>Flood</h1></header><p>{PROSE}</p><div class="ad">{OTHER_PROSE}</div>
        <script>var a = "</p><p>";</script><!-- <p>no</p> --><p>{KEYWORDS}</p><p hidden>no</p>
        <form><p>{OTHER_PROSE}</p></form><div><h3>Related</h3>{MENU}</div>
        <section class="reader-comments"><article><p>{OTHER_PROSE}</p></article></section></article>
        <div><p>{OTHER_PROSE}</p></div></main><aside>{OTHER_PROSE}</aside><footer>{OTHER_PROSE}</footer>"""
    assert extract_page_text(page).split("\n\n") == ["Flood", PROSE, KEYWORDS]


def test_drops_unlabelled_comments_but_keeps_body_separated_from_lead():
    article = f"<div><h1>Flood</h1><p>{PROSE}<p>{PROSE}</div>"
    assert extract_page_text(f"{article}<div><p>{OTHER_PROSE}</div>").split("\n\n") == [
        "Flood",
        PROSE,
        PROSE,
    ]
    assert (
        extract_page_text(article + f"<div><p>{OTHER_PROSE}</div>" * 3).count(
            OTHER_PROSE
        )
        == 3
    )


def test_headline_identifies_main_content_when_page_has_no_prose():
    page = f"<div>{MENU}</div><div><h1>Offers</h1><p>{KEYWORDS}<p>Now.</div><div>&copy; Mill</div>"
    assert extract_page_text(page).split("\n\n") == ["Offers", KEYWORDS, "Now."]


def test_extracts_content_from_page_wrapped_in_form():
    page = f"<form><nav>{MENU}</nav><h1>Flood</h1><p>{PROSE}</form>"
    assert extract_page_text(page) == f"Flood\n\n{PROSE}"


def test_handles_html_entities_inline_markup_and_whitespace():
    page = "<ARTICLE><P title='a > b'> x &lt; y&#33;\n<b>bo</B>ld 1 < 2<br>on"
    page += "<br> <br>&amp;amp; caf&eacute;"
    assert extract_page_text(page) == "x < y! bold 1 < 2 on\n\n&amp; café"


@pytest.mark.parametrize(
    "junk", ["<", "<a ", "<div>", "</p>", "<!--", '<a b="', "<b>", "&#"]
)
def test_pathological_markup_parses_in_linear_time(junk):
    assert (
        extract_page_text(f"<article><p>{PROSE}</p></article>" + junk * 50_000) == PROSE
    )


def test_handles_edge_case_rows_and_extra_columns(spark):
    page = f"<p>{PROSE}"
    long_page = f"<p>{PROSE}" * 6000
    pages = [
        (None, None, "x"),
        (1, "", "x"),
        (2, page, None),
        (2, page, None),
        (3, long_page, "x"),
    ]
    extracted = extract_main_text(
        create_stored_df(spark, pages, "page_id long, html string, text string")
    )
    expected = [
        (None, ""),
        (1, ""),
        (2, PROSE),
        (2, PROSE),
        (3, "\n\n".join([PROSE] * 6000)),
    ]
    assert row_multiset(extracted) == row_multiset(expected)
    assert "Exchange" not in get_physical_plan(extracted)
    assert extract_main_text(create_stored_df(spark, [], "html string")).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    rows_by_page_id = {
        row.page_id: row for row in queries.page_main_text(spark, sample_dir).collect()
    }
    for page in table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        assert rows_by_page_id[page.page_id][1:] == (page.url, text, len(text))
