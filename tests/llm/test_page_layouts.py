"""Tests for layouts with missing or misleading class names and IDs. All pages are synthetic."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm.extraction import extract_page_text
from starsift.llm.page_blocks import Page
from tests.llm.test_extraction import (
    LINKS,
    ONE,
    OTHER,
    REMARK,
    ARTICLE_HTML,
    THREE,
    TWO,
)

BODY = ARTICLE_HTML.removeprefix("<h1>Title</h1>")
LINES = ["Title", ONE, "Yes.", TWO, THREE]
TAGLINE = "All the news of the valley."
REPLY = f"<span>Ann</span><p>{REMARK}</p><a href=#>Reply</a>"
TEASERS = f"<article class=post><h2><a href=/x>More</a></h2><p>{OTHER}</article>" * 5


def make_comment_thread(tag: str, num_comments: int = 4) -> str:
    return f"<{tag}>{REPLY}</{tag}>" * num_comments


BOILERPLATE = {
    "captioned comments": f"<section><h2>Comments</h2><p>{REMARK}<p>{REMARK}</section>",
    "counted comments": f"<h3>4 comments</h3>{make_comment_thread('div')}",
    "comments as articles": f"<section>{make_comment_thread('article', 20)}</section>",
    "comments as a list": f"<ol>{make_comment_thread('li')}</ol>",
    "comments without links": f"<div class=k><b>Ann</b><p>{REMARK}</div>" * 3,
    "teasers": TEASERS,
    "labelled links": f"<div><h3>Elsewhere</h3>{LINKS}</div>",
    "captioned links": f"<h3>Related articles</h3>{LINKS}",
    "captioned advert": f"<div><span>Advertisement</span><p>{TAGLINE}</div>",
    "sign-up box": f"<div><p>{TAGLINE}</p><input type=email><button>Go</button></div>",
    "box around a form": f"<div><h3>Write</h3><p>{TAGLINE}</p><form><input type=email></form></div>",
    "hidden from readers": f'<div aria-hidden="true">{OTHER}</div>',
}
PAGE_LAYOUTS = {
    "site name": f"<div><h1>Site</h1><p>{TAGLINE}</p>{LINKS}</div><div><h2>Title</h2>{BODY}</div>",
    "two headlines": f"<div><h1>Site</h1><p>{OTHER}</div><div>{ARTICLE_HTML}</div>",
    "headline by title": f"""<title>Title - X</title><div class=a><h2>Title</h2>{BODY}</div>
        <div class=b>{f"<p>{REMARK}" * 9}</div>""",
    "like columns": f"<div class=c>{LINKS}</div><div class=c>{ARTICLE_HTML}</div><div class=c>{OTHER}",
    "like teasers": f"<main><article class=post>{ARTICLE_HTML}</article>{TEASERS}</main>",
    "misleading name": f'{LINKS}<article class="post comments-open">{ARTICLE_HTML}</article>',
    "misleading wrapper": f'<div class="sidebar-left">{LINKS}<article><h2>Title</h2>{BODY}',
    "wrapper beside comments": f"""<div class="sidebar-right"><article>{ARTICLE_HTML}</article></div>
        <div id=comments>{make_comment_thread("div", 20)}</div>""",
    "unclosed header": f"<header>{LINKS}<main>{ARTICLE_HTML}</main>",
    "unclosed anchor": f"<div><a name=top>{ARTICLE_HTML}</div>",
    "stray end tag": f"<article><h1>Title</h1>{ONE}</p>Yes.<p>{TWO}<p>{THREE}",
    "header of a text": f"<header>{LINKS}</header><div><header><h1>Title</h1></header>{BODY}</div>",
    "notice within main": f"<main><div>We use cookies. <button>OK</button></div>{ARTICLE_HTML}</main>",
    "only divisions": f"{LINKS}<div><div>{'</div><div>'.join(LINES)}</div></div><div>{TAGLINE}</div>",
    "unnamed sections": f"""{LINKS}<div><h1>Title</h1><div><p>{ONE}<p>Yes.</div>
        <div class=ad>{OTHER}</div><div><p>{TWO}<p>{THREE}</div></div><div>{TAGLINE}</div>""",
}
CONTENT_FRAGMENTS = {
    "sections": f"<section><h2>Part</h2><p>{OTHER}</section>" * 3,
    "sections with sources": f"<section><h2>Part</h2><p>{OTHER}<p><a href=/x>Source</section>"
    * 2,
    "nested lists": f"<ul>{'<li>Item<ul><li>One<li>Two</ul>' * 3}</ul>",
    "steps": f"{f'<div class=step><b>Step</b><p>{OTHER}</div>' * 3}<p>Done.",
    "table": f"<table>{f'<tr><td>Name<td>{TAGLINE}' * 3}</table>",
    "code with a button": "<div><pre>x = 1</pre><button>Copy</button></div>",
    "verses": "<div class=verse>The wind is up<br>The sea is grey</div>" * 3,
    "licence": "<p>Copyright 2020 Ann. All rights reserved.",
}


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize("name", BOILERPLATE)
def test_removes_unmarked_boilerplate_inside_article(name, tag):
    assert (
        extract_page_text(
            f"{LINKS}<{tag}>{ARTICLE_HTML}{BOILERPLATE[name]}</{tag}>"
        ).split("\n")
        == LINES
    )


@pytest.mark.parametrize("name", PAGE_LAYOUTS)
def test_extracts_article_from_misleading_layout(name):
    assert extract_page_text(PAGE_LAYOUTS[name]).split("\n") == LINES


@pytest.mark.parametrize("name", CONTENT_FRAGMENTS)
def test_preserves_content_that_resembles_boilerplate(name):
    page = f"<article>{ARTICLE_HTML}{CONTENT_FRAGMENTS[name]}</article>"
    extracted_lines = [
        line for line in extract_page_text(page).split("\n") if line != "Source"
    ]
    assert extracted_lines == [
        block.text for block in Page(page).blocks if not block.is_link
    ]


@pytest.mark.parametrize(
    "story, expected",
    [
        (
            f"<div><h1>Title</h1><p>{TAGLINE} {TAGLINE}</div>",
            f"Title\n{TAGLINE} {TAGLINE}",
        ),
        ("<article><h1>Title</h1><p>Yes.</article>", "Title\nYes."),
        ("<article><h1>Title</h1></article>", "Title"),
        ("<article></article>", ""),
    ],
)
def test_prefers_short_article_over_longer_sidebar(story, expected):
    assert (
        extract_page_text(f"{story}<div class=b><p>{OTHER}<p>{REMARK}</div>")
        == expected
    )


_TAGS = "a article aside button div form h1 header li main nav p section title".split()


@given(
    st.lists(
        st.sampled_from(
            [
                TAGLINE,
                "Ann",
                *(f"<{slash}{tag}>" for tag in _TAGS for slash in ("", "/")),
            ]
        )
    )
)
def test_output_is_subsequence_of_page_blocks_for_arbitrary_html(parts):
    page = "".join(parts)
    remaining = (block.text for block in Page(page).blocks)
    assert all(line in remaining for line in extract_page_text(page).splitlines())


@pytest.mark.parametrize(
    "part", ["<article><h1>a</h1>b.", f"<div>{REPLY}</div>", "<div>a<input>"]
)
def test_deeply_nested_and_long_pages_are_processed_in_linear_time(part):
    start_time = time.process_time()
    extract_page_text(ARTICLE_HTML + part * 10_000)
    assert time.process_time() - start_time < 10
