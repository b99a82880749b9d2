"""Tests for main text extraction. All inline pages are synthetic."""

import html
import re
import time
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm import jobs
from starsift.llm.extraction import (
    WEIGHTS,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from starsift.llm.min_cut import find_min_cut
from starsift.sources.tables import create_local_df
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_same_rows, read_table_rows

ONE, TWO, THREE, OTHER, REMARK = (
    " ".join(prose(seed, 50).split()) for seed in range(5)
)
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p><p>{THREE}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS}</header><main><article>{ARTICLE_HTML}<footer>{OTHER}
        </footer></article><section id=comments><article><p>{REMARK * 9}</article></section></main>
        <aside><p>{OTHER}</aside><footer>{OTHER}</footer>""",
    "class names": f"""<body class="has-sidebar"><div class="cookieBanner">{OTHER}</div>
        <div class="content-sidebar-wrap"><div class="post">{ARTICLE_HTML}<div class="share-bar">Tell</div>
        </div><div id="sidebar"><div class="content"><p>{OTHER}</div></div></div>""",
    "meaningless names": f"""<div class="x1">{LINKS}</div><div class="x2">We use cookies.</div>
        <div class="x3"><div class="x4">{ARTICLE_HTML}</div><div class="x5"><h3>About</h3><p>{OTHER}</div>
        </div><div class="x6">{f'<div class="x7"><b>Ann</b><p>{REMARK}</div>' * 6}</div>
        <div class="x8">&copy; Site</div>""",
    "headline apart, long remarks": f"""<body><h1>Title</h1><div class=a>{ARTICLE_HTML[14:]}</div>
        <div class=b>{f"<div><p>{REMARK}</div>" * 9}</div><div class=c>{OTHER}</div>""",
    "unnamed rest of main": f"""<main><div class=post><h1>Title</h1><p>{ONE}<div class=post-text>
        <p>Yes.<p>{TWO}<p>{THREE}</div></div><div><p>{REMARK}<p>{REMARK}</div></main>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>Title</h1>{ONE}<br><br>Yes.<br>{TWO}<br/>{THREE}
        <td>{LINKS}<tr><td>Copyright Site</table>""",
    "page in a form": f"<form><div>{LINKS}</div><div>{ARTICLE_HTML}</div><button>Send</button></form>",
    "interruptions": f"""<article><header><h1>Title</h1></header><p>{ONE}<div class=ad>{OTHER}</div>
        <p>Yes.<span class="sponsored">Buy</span><div class=ad>{OTHER}</div><p>{TWO}</p>{LINKS}
        <p hidden>{OTHER}<p>{THREE}<form><label>Mail</label><textarea><p>x</textarea></form>""",
    "split into sections": f"""<div>{LINKS}</div><div><div><h1>Title</h1></div><div>
        <div class=s><p>{ONE}<p>Yes.</div><div class=s><p>{TWO}<p>{THREE}</div></div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == [
        "Title",
        ONE,
        "Yes.",
        TWO,
        THREE,
    ]


def test_link_block_is_dropped_alone_but_kept_between_content_blocks():
    link = '<p><a href="/x">the source</a></p>'
    assert extract_page_text(f"<article>{link}</article>") == ""
    assert (
        extract_page_text(f"<article><p>{ONE}</p>{link}<p>{TWO}")
        == f"{ONE}\nthe source\n{TWO}"
    )


def test_strips_markup_decodes_entities_and_normalises_whitespace():
    page = """<title>T</title><STYLE>p{}</STYLE><script>let a = "</p><p>no";</script><article>
        <p title="a > b"> 1 &lt; 2 &amp;amp;\n\tun<b>bro</b>ken&nbsp; &#x1F600;<!--<p>x--> 3 < 4"""
    assert extract_page_text(page) == "1 < 2 &amp; unbroken 😀 3 < 4"


@pytest.mark.parametrize(
    "junk", ["<", "<a ", "<!--", "<div>", "</b>", '<a b="', "<script>", "1"]
)
def test_malformed_html_is_processed_in_linear_time(junk):
    start_time = time.process_time()
    assert extract_page_text(f"<article><p>{ONE}</p><p>&#" + junk * 100_000).startswith(
        ONE
    )
    assert time.process_time() - start_time < 10


@given(
    st.lists(st.integers(-9, 9), min_size=6, max_size=6),
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 7)), max_size=12
    ),
)
def test_min_cut_finds_minimum_cost_labelling(terminals, edges):
    def compute_cost(labels) -> int:
        unary_cost = sum(
            abs(t)
            for t, label in zip(terminals, labels, strict=True)
            if label != (t > 0)
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )

    assert compute_cost(find_min_cut(terminals, edges)) == min(
        map(compute_cost, product([False, True], repeat=6))
    )


def test_fitted_weights_generalise_to_held_out_pages(spark):
    def make_link_list_page(seed: int) -> tuple[str, str]:
        titles = [prose(10 * seed + n, 9) for n in range(4)]
        entries = "".join(f'<li><a href="/x">{title}</a>' for title in titles)
        return f"<div>{LINKS}</div><article><p>{ONE}<ul>{entries}", "\n".join(
            [ONE, *titles]
        )

    rows = [*map(make_link_list_page, range(30)), (None, ""), (LINKS, None)]
    train_df = create_local_df(spark, rows, "html string, text string")
    page, text = make_link_list_page(99)
    assert (
        extract_page_text(page)
        != text
        == extract_page_text(page, fit_weights(train_df))
    )
    assert fit_weights(train_df.filter("html IS NULL")) == WEIGHTS


def test_extract_main_text_handles_edge_cases(spark):
    long_html = f"<article>{f'<p>{ONE}' * 3000}"
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", LINKS),
        (4, "u", ONE),
        (4, "u", ONE),
    ]
    schema = "page_id long, url string, html string"
    pages_df = with_conflicting_columns(
        create_local_df(spark, [*rows, (5, "u", long_html)], schema)
    )
    expected = [(1, None, ""), (None, "u", ""), (3, "u", ""), *rows[3:]]
    expected.append((5, "u", "\n".join([ONE] * 3000)))
    assert_same_rows(
        extract_main_text(pages_df), [(*row, len(row[2])) for row in expected]
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extract_pages_job_returns_article_text_for_every_page(spark, data_dir):
    def build_expected_row(page: dict) -> tuple:
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", inner_html)
        )
        text = "\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    pages = read_table_rows(data_dir, "pages")
    assert_same_rows(
        jobs.extract_pages(spark, data_dir), map(build_expected_row, pages)
    )
