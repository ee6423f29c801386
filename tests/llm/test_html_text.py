"""Tests for extracting the main text from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import sorted_rows, read_table_rows
from tests.llm.corpora import with_conflicting_columns
from winnowry.llm import queries
from winnowry.llm.html_text import extract_main_text, main_text

FIRST_PARAGRAPH = (
    "The ferry left at dawn, as it always did, and nobody on the quay waved."
)
SECOND_PARAGRAPH = (
    "By noon the fog had lifted, and the island, low and green, came into view."
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENTS_HTML = (
    "<p>" + "Well, I, for one, disagree, strongly, with all of this. " * 9 + "</p>"
)
MENU_HTML = "".join(
    f'<li><a href="/{n}">Section number {n}, with more</a>' for n in range(9)
)

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside>{COMMENTS_HTML}</aside><footer>{COMMENTS_HTML}</footer>",
    "class names": f'<div id="topNav">Home</div><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="cookie-notice">{COMMENTS_HTML}</div><div id=sidebar>{COMMENTS_HTML}</div>',
    "no names": f"<div><ul>{MENU_HTML}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>All rights kept",
    "long comments": f'<div>{ARTICLE_HTML}</div><section id="comments">'
    f"<article>{COMMENTS_HTML}</article></section>",
    "unnamed extras": f"<div class=k1>We use cookies, as most do.</div><div class=k2><p>{FIRST_PARAGRAPH}</p>"
    f"<div class=k3><p><a href=x>Buy this, now</a></div><p>{SECOND_PARAGRAPH}</div>"
    f"<div class=k4>{'<div><a href=u>Sam</a><p>Nice one, thanks for writing it.</div>' * 6}</div>",
    "sibling parts": f'<div><div>{FIRST_PARAGRAPH}</div><div class="ad">Buy</div><div>{SECOND_PARAGRAPH}</div></div>',
    "nested parts": f"<div><section><div><p>{FIRST_PARAGRAPH}</div></section><section><div><p>{SECOND_PARAGRAPH}</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
    "wrapping form": f"<form><div class='has-sidebar'><main>{ARTICLE_HTML}</main></div></form>",
    "inside the article": f"<article><p>{FIRST_PARAGRAPH}<form>Your name, please<input></form><ul>{MENU_HTML}</ul>"
    f"<p hidden>No</p><p style='DISPLAY: none'>No<p>{SECOND_PARAGRAPH}"
    "<div class=share>Pass it on</div></article>",
    "scripts": f"<title>No</title><script>a='</p><!--'</script><P title='a>b'>{FIRST_PARAGRAPH}<!-- <p>No -->"
    f"<style>p>a{{}}</STYLE><svg><path d='M1'/><text>No</text></svg><p><b>{SECOND_PARAGRAPH}<script>cut off",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}")
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just text", "just text"),
        ("<p>un<b>bro</b>ken \n\t line<br>next</p>", "unbroken line next"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x41; 1 < 2 &nosuch;",
            "<b> &amp; éA 1 < 2 &nosuch;",
        ),
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A �"),
        (
            "<nav>Home</nav><div class='ad'>Buy, buy, buy</div><footer>Imprint</footer>",
            "",
        ),
        (
            f"<article><h1>Hi</h1><div>{ARTICLE_HTML}</div><ul><li>a<li>b</ul><p><a href=x>See</a>",
            f"Hi {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} a b See",
        ),
        (
            f"<article><p>{FIRST_PARAGRAPH}</article><article><p>{FIRST_PARAGRAPH.upper()}</article>",
            FIRST_PARAGRAPH,
        ),
    ],
)
def test_extracts_text_from_small_pages(page, text):
    assert main_text(page) == text


def test_handles_deeply_nested_long_and_malformed_pages():
    assert main_text("<div><span>" * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert main_text(f"<p>{FIRST_PARAGRAPH}" * 20_000) == " ".join(
        [FIRST_PARAGRAPH] * 20_000
    )
    assert main_text(FIRST_PARAGRAPH + "<a b='" * 50_000) == FIRST_PARAGRAPH


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(re.findall(r"<[^<>]*>|.", "".join(LAYOUTS.values())))))
def test_normalizes_whitespace_for_random_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_preserves_columns_for_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, ARTICLE_HTML), (None, ARTICLE_HTML)]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "Text"
    )
    expected = [(None, f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}")] * 2 + [
        (1, ""),
        (2, ""),
    ]
    assert sorted_rows(extract_main_text(pages), "page_id", "text") == expected
    assert extract_main_text(pages.limit(0)).collect() == []


def test_query_returns_article_text_for_each_page(spark, medium_dir):
    expected = []
    for page in read_table_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted_rows(queries.page_texts(spark, medium_dir)) == sorted(expected)
