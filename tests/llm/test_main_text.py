"""Tests for main-text extraction on synthetic page layouts and the sample data."""

from __future__ import annotations

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from careledger.llm.html_tree import Page
from careledger.llm.main_text import extract_main_text, main_text, compute_element_stats
from careledger.llm.queries import page_texts
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import read_sample_rows

FIRST_PARAGRAPH = "The river rose all night, and by morning the lower fields had turned into a wide grey lake."
SECOND_PARAGRAPH = "Nobody in the village could remember a spring like it, although several claimed they could."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"Flood {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = (
    f"<p>Great post, and here is what I have to say about it: {SECOND_PARAGRAPH} {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</p>"
    * 3
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article><header>
        <h1>Flood</h1><p>By nobody</p></header>{ARTICLE_HTML}<footer>Filed under water</footer></article>
        <section id="comments"><article>{COMMENTS_HTML}</article></section></main>
        <aside>{COMMENTS_HTML}</aside>""",
    "named divs": f"""<div class="cookieNotice">{COMMENTS_HTML}</div><div class="page has-sidebar">
        <div class="post"><h1>Flood</h1><div class="body">{ARTICLE_HTML}<div class="ad-slot">Buy</div>
        </div><div class="user-comments">{COMMENTS_HTML}</div></div></div><div id="footer">{FIRST_PARAGRAPH}</div>""",
    "no names at all": f"""<div>{NAV_LINKS_HTML}</div><div><h1>Flood</h1>{ARTICLE_HTML}<div>{NAV_LINKS_HTML}</div></div>
        <div>Made in 1999. <a href="/a">Imprint</a> <a href="/b">Terms</a></div>""",
    "meaningless names": f"""<div class="x1">We would like to store things on your device.</div>
        <div class="x2"><div class="x3">{NAV_LINKS_HTML}</div>
        <div class="x4"><h1>Flood</h1>{ARTICLE_HTML}</div></div>""",
    "unnamed comments": f"""<div>{FIRST_PARAGRAPH}</div><div>{NAV_LINKS_HTML}</div><div><h1>Flood</h1>{ARTICLE_HTML}</div>
        <div><h3>Readers</h3>{f'<div><a href="/u">Someone</a><p>{SECOND_PARAGRAPH} {FIRST_PARAGRAPH}</p></div>' * 6}</div>
        <div>{SECOND_PARAGRAPH}</div>""",
    "lines as divs": f"""<div>{NAV_LINKS_HTML}</div><div><h1>Flood</h1>
        <div><div>{FIRST_PARAGRAPH}</div><div>Yes.</div><div>{SECOND_PARAGRAPH}</div></div></div><div>Made in 1999.</div>""",
    "an article beside longer text": f"<div>{COMMENTS_HTML * 9}</div><article><h1>Flood</h1>{ARTICLE_HTML}",
    "layout table": f"""<table><tr><td>{NAV_LINKS_HTML}<td><h1>Flood</h1>{FIRST_PARAGRAPH}<br>Yes.<br>{SECOND_PARAGRAPH}
        <tr><td><a href="/">Home</a></table>""",
    "split by an advert": f"""<div>{NAV_LINKS_HTML}</div><div><div class="part"><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>
        </div><div class="z"><a href="/buy">Buy boots</a></div>
        <div class="part"><p>Yes.<p>{SECOND_PARAGRAPH}</div></div>""",
    "sections": f"""<div><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</section><section><p>Yes.</section>
        <section><p>{SECOND_PARAGRAPH}</section></div>""",
    "mostly a list": f"""<div><h1>Flood</h1><ul><li>{FIRST_PARAGRAPH}<li>Yes.<li>{SECOND_PARAGRAPH}</ul></div>
        <div>{NAV_LINKS_HTML}</div>""",
    "unclosed tags": f"""<nav>{NAV_LINKS_HTML}<article><h1>Flood</h1><p><b>{FIRST_PARAGRAPH}<br><p>Yes.<P><i>{SECOND_PARAGRAPH}
        </article>""",
    "a form around all": f"<form><div><h1>Flood</h1>{ARTICLE_HTML}<form>Mail <input></form></div></form>",
    "hidden text": f"""<title>No</title><style>p{{}}</style><script>a="</p><p>no"</script>
        <!-- <p>no --><h1 title="a > b">Flood</h1>{ARTICLE_HTML}<p hidden>no<p style="display: none">no""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>") == TEXT
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#xE9;&eacute;&nbsp; &amp;lt; &what;",
            "a&b <p> ééé &lt; &what;",
        ),
        ("<p> in<b>si</b>de\n\t a\u2003block </p><p>1 < 2</p>", "inside a block 1 < 2"),
        (
            f'<div><p>{FIRST_PARAGRAPH}<p><a href="/x">Only a link</a></div>',
            f"{FIRST_PARAGRAPH} Only a link",
        ),
        (
            f"<nav>{NAV_LINKS_HTML}</nav><article><p>Hi.</article><footer>{FIRST_PARAGRAPH}</footer>",
            "Hi.",
        ),
        ("<p>&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "\ufffdA"),
        ("no markup", "no markup"),
        (f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        ("<p>cut off <a href='", "cut off"),
    ],
    ids=lambda value: value[:20],
)
def test_handles_html_entities_whitespace_and_minimal_pages(page, text):
    assert main_text(page) == text


def test_text_density_matches_published_formula():
    page = Page('<div><p>twelve chars<a href="/">link</a></p><p>abcd</p></div>')
    _, div, linked_paragraph, _, plain_paragraph = (
        stats for stats in compute_element_stats(page, set()).values()
    )
    log_base = math.log(20 / 16 * 4 + 4 / 20 * 20 + math.e)
    assert div.density == pytest.approx(20 / 3 * math.log(20 / 4 * 3 / 1, log_base))
    assert div.density_sum == pytest.approx(
        linked_paragraph.density + plain_paragraph.density
    )


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <tr> <a href> </a> <b> <nav> <article> </article> "
            '<h1> <header> <script> <!-- <![x <br/> <svg/> < > =" & &# word \n'.split(
                " "
            )
        )
    )
)
def test_malformed_html_yields_normalized_whitespace(fragments):
    text = main_text(" ".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    pages = [
        (1, None),
        (2, ""),
        (3, "<div>" * 20_000 + "deep"),
        (None, ARTICLE_HTML * 5_000),
        (2, ""),
    ]
    pages_df = make_df(spark, pages, "page_id long, html string").withColumn(
        "TEXT", F.lit(7)
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == ["page_id", "html", "text"]
    long_text = " ".join([f"{FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"] * 5_000)
    expected = [(None, long_text), (1, ""), (2, ""), (2, ""), (3, "deep")]
    assert collect_sorted_rows(extracted_df, "page_id", "text") == expected


def test_page_texts_matches_reference_on_sample_data(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(page_texts(spark, sample_dir)) == sorted(expected)
