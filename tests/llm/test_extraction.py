"""Tests for main text extraction from synthetic HTML pages."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footwatch.llm import queries
from footwatch.llm.extraction import LineBlockExtractor, extract_main_text
from tests.llm.corpora import Writer, with_clashing_columns

A, B, C = (Writer(seed).prose(6) for seed in range(3))
NAV_MENU = "".join(f'<a href="/{n}">Section {n}</a> | ' for n in range(30))
COOKIE_NOTICE = "We use small files to remember your visit, and by reading on you agree to all of them."
main_text = LineBlockExtractor().main_text

PAGES = {
    "semantic": f"<header>{COOKIE_NOTICE}</header><nav>{NAV_MENU}</nav><main><article><header><h1>Title</h1>"
    f"</header><p>{A}<aside>{C}</aside><p>{B}<footer>{COOKIE_NOTICE}</footer></article>"
    f'<section id="comments"><article>{C}</article></section></main><form>{COOKIE_NOTICE}</form>',
    "named": f'<body class="has-sidebar"><div class="cookie-notice">{COOKIE_NOTICE}</div><div id="post">'
    f'<h2 id="search">Title</h2><p>{A}</p><div class="ad">{C}</div><p>{B}</p></div>'
    f'<div class="sidebar">{C}</div><ol class="comment-list"><li>{C}<li>{C}</ol>',
    "unnamed": f'<div class="x1">{NAV_MENU}</div><div class="x2">{COOKIE_NOTICE}</div><div class="x3">'
    f'<h1>Title</h1><div>{A}</div><div>{B}</div></div><div class="x4">© Someone</div>',
    "unnamed comments": f'<div class="x1"><h1>Title</h1></div><div class="x2"><p>{A}<p>{B}</div>'
    f'<div class="x3">{f"<div><p>{C}</p></div>" * 4}</div>',
    "table": f'<table><tr><td class="l">{NAV_MENU}<td class="m"><b>Title</b><br>{A}<br><br>{B}'
    '<td class="r">Weather: fine</table>',
    "hidden": f'<title>{C}</title><script>if (a<b) x="</p>{C}"</script><style>{C}</style>'
    f'<!-- <p>{C}</p> --><H1 title="a>b">Ti<i>tle</i></H1><p hidden>{C}<p>{A}'
    f'<p style="display: none">{C}</p><svg/><p>{B}<script>{C}',
    "teasers and replies": f'<main><div class="x1">{COOKIE_NOTICE}</div><article><h1>Title</h1><p>{A}<p>{B}'
    f'<article>{C}</article></article><article class="x2">{COOKIE_NOTICE}</article></main>',
    "wrapped in a form": f"<form>{COOKIE_NOTICE}<article><h1>Title</h1><p>{A}<p>{B}</article></form>",
    "unmarked in a form": f"<form><div>{NAV_MENU}</div><div id=x1><h1>Title</h1><p>{A}<p>{B}</div>"
    f"<label>{COOKIE_NOTICE}</label><footer>{COOKIE_NOTICE}</footer></form>",
    "wrapper named for its layout": f'<div class="page sidebar-left"><div class="sidebar">{C}</div>'
    f'<div><h1>Title</h1><p>{A}<p>{B}</div><div class="comments">{C * 4}</div></div>',
    "article named for its state": f'<article class="comments-open"><h1>Title</h1><p>{A}<p>{B}',
    "camel case": f'<div class="hasSidebar"><div class="cookieBanner">{COOKIE_NOTICE}</div><h1>Title</h1>'
    f'<p>{A}<div class="adSlot">{C}</div><p>{B}<div id="sideBar">{C}</div>'
    f'<div id="userComments">{C}</div></div>',
    "two headers": f'<div class="site-header"><h1>Site</h1>{COOKIE_NOTICE}</div><div class="post">'
    f'<div class="post-header"><h1>Title</h1></div><p>{A}<p>{B}</div>',
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert main_text(PAGES[layout]) == f"Title {A} {B}"


def test_boilerplate_only_page_returns_empty_text():
    page = f'<header><h1>Site</h1>{COOKIE_NOTICE}</header><div class="comments"><p>{A}<p>{B}</div>'
    assert main_text(page) == ""


def test_preserves_comments_in_code_blocks():
    page = f'<p>{A}<pre>x = 1 <span class="token comment"># one</span></pre>'
    assert main_text(page) == f"{A} x = 1 # one"


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<p> a &amp;lt; \n\t b&#x21; 1 < 2 &eacute;</p><p>&lt;p&gt;</p>"
    assert main_text(page) == "a &lt; b! 1 < 2 é <p>"


def test_surge_threshold_controls_which_blocks_are_extracted():
    page = f'<div class="a">{A}</div><div class="b">Stray</div><div class="a">{B[:60]}x</div>'
    assert LineBlockExtractor(surge_chars=80).main_text(page) == A
    assert LineBlockExtractor(surge_chars=40).main_text(page) == f"{A} {B[:60]}x"


@pytest.mark.parametrize(
    "unit", ["<div>", "<a ", "<!--", '<a b="', "</x>", "<", "&#1", "9"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    main_text("&#" + unit * 50_000)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <nav> <a href=x> </div> <article> < > & x".split())
    )
)
def test_normalizes_whitespace_for_malformed_html(fragments):
    text = main_text(" ".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_empty_long_and_duplicate_pages(spark):
    rows = [(1, None), (2, ""), (3, f"<nav>{A}</nav>"), (None, "😀"), (None, "😀")]
    rows.append((4, f"<p>{A}" * 5000))
    schema = "page_id long, html string, text string"
    pages = spark.createDataFrame([(*row, "old") for row in rows], schema)
    actual = (
        extract_main_text(with_clashing_columns(pages))
        .select("text", "n_chars")
        .collect()
    )
    assert actual == [
        (text, len(text)) for text in ["", "", "", "😀", "😀", " ".join([A] * 5000)]
    ]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_query_extracts_articles_from_sample_pages(spark, data_dir):
    folder = str(data_dir / "sf0.01")

    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = queries.read_table(spark, folder, "pages").collect()
    actual = queries.page_texts(spark, folder).select("page_id", "text").collect()
    assert dict(actual) == {page.page_id: extract_article(page.html) for page in pages}
