"""Tests for main text extraction from HTML pages. All sites and content are synthetic."""

import html
import random
import re
from functools import cache

import pytest

from kerbflow.llm import queries
from kerbflow.llm.alignment import find_lcs_positions
from kerbflow.llm.html_lines import PageRegion, extract_lines
from kerbflow.llm.main_text import extract_main_text
from tests.compare import row_multiset, collect_by_key
from tests.llm.corpus import (
    conflicting_columns_preserved,
    read_sample_column,
    with_conflicting_columns,
)
from tests.rows import make_df
from tests.settings import configured


def make_pages(spark, pairs):
    return make_df(
        spark, "url string, html string", [{"url": u, "html": h} for u, h in pairs]
    )


def make_non_semantic_page(section, *paragraphs):
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    lines = [
        f"Welcome to {section}",
        "Sign in",
        *paragraphs,
        f"More {section}",
        "Sign in",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def test_alignment_is_longest_common_subsequence():
    @cache
    def compute_lcs_length(left, right):
        if not left or not right:
            return 0
        if left[0] == right[0]:
            return 1 + compute_lcs_length(left[1:], right[1:])
        return max(
            compute_lcs_length(left[1:], right), compute_lcs_length(left, right[1:])
        )

    rng = random.Random(1)
    for _ in range(500):
        left, right = (rng.choices(range(5), k=rng.randrange(14)) for _ in range(2))
        positions, remaining = find_lcs_positions(left, right), iter(right)
        assert positions == sorted(set(positions)) and all(
            left[i] in remaining for i in positions
        )
        assert len(positions) == compute_lcs_length(tuple(left), tuple(right))


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<title>t</title><p>a <b>b</b>c\n d<br>e<p>f", ["a bc d", "e", "f"]),
        ("<script>x='</p>'</script><style>p{}</style><!-- <p>no -->yes", ["yes"]),
        (
            "<p title='a>b'>&lt;p&gt; &amp;amp; &#233;&#x1F642; 1 < 2",
            ["<p> &amp; é🙂 1 < 2"],
        ),
        ("</div><P>kept</P><div class='x", ["kept"]),
        ("a<script>never closed<p>b", ["a"]),
        ("<div class=ad><div>x</div>y</div><div class='read shadow'>z</div>", ["z"]),
        (
            "<nav>m</nav><form>f</form><p hidden>h<p>a <a href=#>link</a><li><a>entry</a>",
            ["a link"],
        ),
        (
            "<body class=sidebar><div class=has-sidebar>a</div><form><main>b</main></form>",
            ["a", "b"],
        ),
        (
            "<header>site</header><article><header><h1>title</h1></header></article>",
            ["title"],
        ),
        (
            "<div id=header>x</div><h1 class=post-header>a</h1><ul id=commentList>y",
            ["a"],
        ),
        ("<p style='display: none'>x<form><div role=main>a", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=lambda value: value[:25] if isinstance(value, str) else "",
)
def test_extracts_content_lines_from_markup(markup, expected):
    assert [
        line.text for line in extract_lines(markup) if line.zone != PageRegion.FURNITURE
    ] == expected


@pytest.mark.parametrize("partitions", [1, 23])
def test_page_diffing_alone_detects_section_templates(spark, partitions):
    rows, expected = [], {}
    for host, section in (
        ("a.test", "news"),
        ("a.test", "sport"),
        ("b.test", "cooking"),
    ):
        for number in range(8):
            story = [
                f"{section} story {number}",
                "Sign in" if number == 3 else f"{section} end {number}",
            ]
            url = f"{('http', 'https')[number % 2]}://{host}/{section}/{number}#top"
            rows.append((url, make_non_semantic_page(section, *story)))
            expected[url] = " ".join(story)
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, settings):
        result_df = extract_main_text(make_pages(spark, rows), trust_markup=False)
        assert collect_by_key(result_df, "url", "text") == expected


def test_distinguishes_templates_interleaved_by_url_path(spark):
    rows = [
        (
            f"http://a.test/{n:02}",
            f"<a>Menu {n % 5}</a><div>Story {n}</div><div>End {n % 5}</div>",
        )
        for n in range(20)
    ]
    result_df = extract_main_text(make_pages(spark, rows), trust_markup=False)
    assert row_multiset(result_df, "text", "n_shared_lines") == {
        (f"Story {n}", 2): 1 for n in range(20)
    }


def test_preserves_article_text_across_duplicates_and_revisions(spark):
    rows = [
        (
            f"http://a.test/1?ref={n}",
            make_non_semantic_page("news", "One", "Two") + f"<!-- {n} -->",
        )
        for n in range(2)
    ]
    rows += [
        ("http://a.test/0", make_non_semantic_page("news", "Zero")),
        ("http://a.test/2", make_non_semantic_page("news", "Two")),
    ]
    rows += [
        ("http://b.test/", f"<article><p>A long story<p>v{n}</article>")
        for n in range(5)
    ]
    texts = row_multiset(extract_main_text(make_pages(spark, rows)), "text")
    assert texts == {"One Two": 2, "Zero": 1, "Two": 1} | {
        f"A long story v{n}": 1 for n in range(5)
    }


def test_unrelated_comparison_page_takes_precedence_over_revisions(spark):
    story = "A story that is told at some length."
    rows = [
        (f"http://a.test/1?v={n}", make_non_semantic_page("news", story, f"{n} views"))
        for n in range(3)
    ]
    result_df = extract_main_text(
        make_pages(
            spark,
            [*rows, ("http://a.test/2", make_non_semantic_page("news", story[::-1]))],
        )
    )
    assert set(row_multiset(result_df, "text")) == {
        story[::-1],
        *(f"{story} {n} views" for n in range(3)),
    }


def test_article_element_drops_only_lines_shared_by_all_comparison_pages(spark):
    def make_page(number):
        story = f"<h1>Story {number}</h1><p>Told at length, part {number}."
        story += "<p>Yes." * (number % 2)
        comments = f"<section id=comments><article>Reader {number}</article></section>"
        return f"<div>Teaser {number}</div><article>{story}<p>Print this</p>{comments}</article>"

    result_df = extract_main_text(
        make_pages(spark, [(f"http://a.test/{n}", make_page(n)) for n in range(6)])
    )
    expected = [
        f"Story {n} Told at length, part {n}.{' Yes.' * (n % 2)}" for n in range(6)
    ]
    assert sorted(row_multiset(result_df, "text")) == expected


def test_handles_edge_case_rows(spark):
    long_page_lines = [f"line {number}" for number in range(60_000)]
    rows = [
        (None, "<p>a<p>b"),
        (None, "<p>a<p>c"),
        ("", None),
        ("::", ""),
        ("http://a.test", "<nav>x"),
    ]
    rows += [("http://b.test/x", "<div>".join(long_page_lines))] * 2
    pages_df = with_conflicting_columns(
        make_pages(spark, rows), "text", "host", "partners", "path"
    )
    results = extract_main_text(pages_df).collect()
    assert conflicting_columns_preserved(results)
    assert sorted(row.text for row in results) == [
        "",
        "",
        "",
        "a b",
        "a c",
        *[" ".join(long_page_lines)] * 2,
    ]
    assert extract_main_text(make_pages(spark, [])).collect() == []


def test_main_text_query_returns_article_for_every_page(spark, samples):
    def extract_article(markup):
        inner_html = (markup or "").partition("<article>")[2].partition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>?", " ", inner_html)).split())
        return text, len(text)

    result_df = queries.page_main_texts(spark, str(samples / "sf0.01"))
    html_by_id = read_sample_column(samples, "pages", "page_id", "html")
    assert collect_by_key(result_df, "page_id", "text", "n_chars") == {
        page_id: extract_article(markup) for page_id, markup in html_by_id.items()
    }
