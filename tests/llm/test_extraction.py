"""Tests for main text extraction. The pages and reader comments here are synthetic."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm.extraction import main_text, with_main_text
from ledgerspark.llm.queries import page_texts
from ledgerspark.llm.tables import read_table
from tests.llm.corpus import make_partitioned_df, with_conflicting_columns
from tests.support import collect_sorted_rows

PAGES = pa.schema({"page_id": pa.int64(), "html": pa.string()})
FIRST_PARAGRAPH = "The river rose overnight, flooding the lower meadows, and by morning the old bridge was closed to all traffic."
SECOND_PARAGRAPH = "Engineers, who came at noon, found the piers sound, though the railings will need a good week of repairs."
COMMENT_TEXT = (
    "Well, I said so, years ago, and nobody, not one of them, would listen to me, as usual, of course. "
    * 5
)
LINKS = "".join(
    f"<a href='/{n}'>Another story, well worth reading, number {n}</a> "
    for n in range(9)
)


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{LINKS}</nav>",
        f"<div>{LINKS}</div>",
        f"<header><h1>Site</h1><p>{COMMENT_TEXT}</p></header>",
        f"<footer><p>{COMMENT_TEXT}</footer>",
        f"<aside><p>{COMMENT_TEXT}</p></aside>",
        f"<div id='rightSidebar'><p>{COMMENT_TEXT}</p></div>",
        f"<div class='cookie-notice'>{COMMENT_TEXT}</div>",
        f"<div class='box ad'>{COMMENT_TEXT}</div>",
        f"<section id='comments'><article><p>{COMMENT_TEXT}</p></article></section>",
        f"<div class='comments'><article><p>{COMMENT_TEXT * 9}</p></article></div>",
        f"<form><p>{COMMENT_TEXT}</p><input name=q><button>Go</button></form>",
        f"<div style='display: none'><p>{COMMENT_TEXT}</p></div><p hidden>{COMMENT_TEXT}</p>",
        f"<script>write('</p>{COMMENT_TEXT}')</script><style>p {{}}</style><!-- <p>{COMMENT_TEXT}</p> -->",
    ],
)
@pytest.mark.parametrize("container", ["article", "div"])
def test_removes_boilerplate_at_any_position(furniture, container):
    body = f"{furniture}<{container}><h2>Flood</h2><p>{FIRST_PARAGRAPH}</p>{furniture}<p>{SECOND_PARAGRAPH}</p></{container}>{furniture}"
    assert (
        main_text(f"<html><head><title>News</title></head><body>{body}</body></html>")
        == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            f"<div>Site name</div><div><p>{FIRST_PARAGRAPH}</p></div><div><p>{SECOND_PARAGRAPH}</p></div><div>All rights</div>",
            f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
        ),
        (
            f"<h1>Flood</h1><div><p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}</div><p>{SECOND_PARAGRAPH}",
            f"Flood {FIRST_PARAGRAPH} {FIRST_PARAGRAPH} {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
        ),
        (
            f"<article><section><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</section><section><p>End.</section></article>",
            f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH} End.",
        ),
        (
            f"<form><div class='page-sidebar'><main><p>{FIRST_PARAGRAPH}</p></main></div></form>",
            FIRST_PARAGRAPH,
        ),
        (
            f"<body class='menu'><div class='has-sidebar'><p>{FIRST_PARAGRAPH}</p></div></body>",
            FIRST_PARAGRAPH,
        ),
        (
            f"<table><tr><td>{LINKS}<td>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}</table>",
            f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
        ),
        (
            f"<article><p>{FIRST_PARAGRAPH}<ul><li>a<li>b</ul><table><tr><td>c<td>d</table><p><a>e</a></article>",
            f"{FIRST_PARAGRAPH} a b c d e",
        ),
        (
            "<p> caf&eacute;\n&amp;&#32;t<b>e</b>a &lt;p&gt; &#x1F600;<span class=ad>buy</span></p>",
            "café & tea <p> 😀",
        ),
        ("<p><b>unclosed<br><p>still read</i></p></div>", "unclosed still read"),
        ("just words, 1 < 2", "just words, 1 < 2"),
        (f"<nav>{LINKS}</nav><footer>{COMMENT_TEXT}</footer>", ""),
        ("<div>" * 20_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (
            f"<div class='layout-sidebar'><article><p>{FIRST_PARAGRAPH}</p></article><div class='sidebar'>More</div></div>",
            FIRST_PARAGRAPH,
        ),
        (
            f"<article><h2 id='related-work'>Work</h2><p>{FIRST_PARAGRAPH}<pre><i class=comment># x</i></pre>",
            f"Work {FIRST_PARAGRAPH} # x",
        ),
    ],
    ids=range(14),
)
def test_extracts_top_scoring_container_and_siblings(page, text):
    assert main_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <td> <tr> <nav> <![x <! < &# w <b/>".split()
        )
    )
)
@settings(deadline=None)
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, f"<p>{FIRST_PARAGRAPH}" * 20_000),
        (4, "<p>😀"),
        (4, "<p>😀"),
        (None, "<p>x"),
    ]
    pages = with_conflicting_columns(
        make_partitioned_df(spark, rows, PAGES), "text", "n_chars"
    )
    assert collect_sorted_rows(
        with_main_text(pages), "page_id", "right(text, 2)", "n_chars"
    ) == [
        (None, "x", 1),
        (1, "", 0),
        (2, "", 0),
        (3, "c.", 20_000 * (len(FIRST_PARAGRAPH) + 1) - 1),
        *[(4, "😀", 1)] * 2,
    ]
    assert with_main_text(make_partitioned_df(spark, [], PAGES)).isEmpty()


def test_query_extracts_article_text_from_sample_pages(spark, data_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    folder = data_dir / "sf0.01"
    pages = collect_sorted_rows(read_table(spark, folder, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(page_texts(spark, str(folder))) == expected
