"""Tests for main-text extraction from HTML. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from advertide.llm.extraction import extract_main_text, with_main_text
from advertide.llm.queries import page_main_text
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    prose,
    table,
    with_conflicting_columns,
)

ONE, TWO, THREE = (prose(70, seed) for seed in range(3))
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>Yes.</p><p>{THREE}</p>"
ARTICLE = f"Title\n{ONE}\n{TWO}\nYes.\n{THREE}"
NAV_LINKS_HTML = (
    "<ul>" + "<li><a href='/x'>A section of the site</a></li>" * 12 + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div class=c{n}><b>Reader</b><p>{prose(30, -n)}</p></div>" for n in range(20)
)
TAG_SOUP_TOKENS = "<p> </p> <li> <td> </div> <div> <h1> <a </a> > & x . <main>".split()

LAYOUTS = {
    "named": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{BODY}
        <div class="shareBar">Share this, please.</div></article><section id="comments">
        <article><p>{prose(900, 7)}</p></article></section></main><aside><p>{ONE}</p></aside>
        <form><p>Sign up.</p></form><footer>{TWO}</footer>""",
    "nameless": f"""<div class=a>{NAV_LINKS_HTML}</div><div class=b>We store data, sorry.</div>
        <div class=c>{BODY}<div class=d>Buy now</div></div><div class=e>{COMMENTS_HTML}</div>
        <div class=f><p>All rights reserved.</p></div>""",
    "bare divisions": f"""<div>{NAV_LINKS_HTML}</div><div><h3>About</h3><p>A site, no more.</p></div>
        <div>{BODY}</div><div><p>All rights reserved.</p></div><p>Last changed today.</p>""",
    "table": f"""<table><tr><td colspan=2>A site, no more.<tr><td>{NAV_LINKS_HTML}<td>Title<br>{ONE}<br><br>
        {TWO}<br>Yes.<br>{THREE}<td><h3>Offers</h3><p>Buy now.<tr><td>All rights reserved.""",
    "a division per paragraph": f"""<div id=top>A site.</div><div id=text><h1>Title</h1>
        <div>{ONE}</div><div>{TWO}</div><div>Yes.</div><div>{THREE}</div></div>""",
    "generated names": f"<h1>Title</h1><div class=x7ad3><p>{ONE}<p>{TWO}<p>Yes.<p>{THREE}",
    "wrapped in a form": f"<form><div class='menu'>Home</div><div>{BODY}</div></form>",
    "misleading wrapper": f"<div class='sidebar-layout'><main class='has-ads'>{BODY}</main></div>",
    "title in a header": f"""<article><header><h1>Title</h1><p class=byline>By A. B.</p></header>
        <div><p>{ONE}<p>{TWO}</div><div class=x><p>Yes.<p>{THREE}</div>{NAV_LINKS_HTML}</article>""",
    "unseen parts": f"""<title>a<b</title><style>p{{}}</style><script>x="</p><p>Text."</script>
        <article><!-- <p>Old.</p> -->{BODY}<p hidden>No.</p><p style="display: none">No.</p>
        <button>Go</button><svg><text>1</text></svg><noscript>Off.</noscript></article>""",
    "teasers": f"<div>{'<article><h3>More</h3><p>Read on.</p></article>' * 9}</div><article>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == ARTICLE


def test_keeps_short_headings_lists_and_tables_next_to_prose():
    page = f"<div><p>{ONE}<h2>Parts</h2><ul><li>a<li>b</ul><table><tr><td>1<td>2<tr><td>3</table>"
    assert extract_main_text(page).split("\n") == [
        ONE,
        "Parts",
        "a",
        "b",
        "1",
        "2",
        "3",
    ]


def test_handles_entities_whitespace_and_inline_markup():
    page = """<P title="a>b"> caf&eacute;&nbsp;&amp;lt;\n <i>te</i>a &#x41;&#66; 1 < 2,
        <a href=x>see</a>.<br>Next.</P>"""
    assert extract_main_text(page) == "café &lt; tea AB 1 < 2, see.\nNext."


def test_prefers_one_word_article_over_longer_boilerplate():
    assert (
        extract_main_text(
            f"<div class=ad>{ONE}</div><article><p>Hi</article><footer>{TWO}"
        )
        == "Hi"
    )


@pytest.mark.parametrize(
    "start", ["<div>", "<span>", "<a ", '<a b="', "<!--", "&#1", "</b>", "1"]
)
def test_pathological_markup_does_not_hang(start):
    assert extract_main_text("<p>" + ONE + "</p>&#" + start * 50_000) is not None


@settings(deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(TAG_SOUP_TOKENS)))
def test_tag_soup_yields_trimmed_nonempty_lines(tokens):
    assert all(
        line == line.strip() != ""
        for line in extract_main_text(" ".join(tokens)).splitlines()
    )


def test_handles_edge_case_rows(spark):
    long_page = f"<p>{ONE}</p>" * 3000
    rows = [
        (1, None),
        (2, ""),
        (None, BODY),
        (None, BODY),
        (4, NAV_LINKS_HTML),
        (5, long_page),
    ]
    pages_df = with_conflicting_columns(table(spark, rows, "page_id long, html string"))
    result = with_main_text(pages_df).collect()
    assert [row.text for row in result] == [
        "",
        "",
        ARTICLE,
        ARTICLE,
        "",
        "\n".join([ONE] * 3000),
    ]
    assert_conflicting_columns_preserved(result)
    assert with_main_text(pages_df.limit(0)).isEmpty()


def test_removes_boilerplate_from_sample_pages(spark, sample_dir):
    pages = page_main_text(spark, sample_dir).collect()
    assert pages and all(0 < len(page.text) == page.n_chars for page in pages)
    assert not any("©" in page.text or "track(" in page.text for page in pages)
