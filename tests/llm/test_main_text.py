"""Tests for main text extraction from web pages. All pages defined here are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from framewise.llm import queries
from framewise.llm.main_text import extract_main_text, suffix_array
from framewise.llm.markup import Page
from framewise.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from tests.building import frame
from tests.comparing import assert_rows_equal, physical_plan, recorded_plans
from tests.llm.corpus import prose, with_conflicting_columns


def extract_texts(spark, pages, **options):
    pages = with_conflicting_columns(frame(spark, pages, CORPUS_SCHEMAS["pages"]))
    return extract_main_text(pages, **options).select("page_id", "text")


def to_html_paragraphs(blocks: list[str]) -> str:
    return "".join(f"<p>{block}</p>" for block in blocks)


def make_non_semantic_page(blocks: list[str], page_number: int) -> str:
    """Build a page without semantic markup, using one of two alternating teasers."""
    return (
        f"<div class=a>{prose(12, 'top')}</div><div class=b>{to_html_paragraphs(blocks)}<p>Share this</div>"
        f"<div class=c>{prose(30, page_number % 2)}</div>"
        f"<div class=d>Page {page_number} of us. {prose(20, 'end')}</div>"
    )


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 9))
def test_suffix_array_sorts_and_groups_by_prefix(tokens, depth):
    suffixes, intervals = suffix_array(np.array(tokens, np.int32), depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in suffixes]
    assert sorted(suffixes) == list(range(len(tokens))) and prefixes == sorted(prefixes)
    assert (
        len(set(zip(prefixes, intervals))) == len(set(prefixes)) == len(set(intervals))
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <b> </b> <li> <nav> </nav> < > <a x=' &# <!-- w".split()
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    page = Page("".join(fragments))
    assert all(block.start < block.stop <= len(page.tokens) for block in page.blocks)


def test_detects_boilerplate_by_repetition_in_every_host_shard(spark):
    articles = [[prose(25, (n, part)) for part in range(3)] for n in range(90)]
    articles[1][1] = articles[2][0]
    articles[3] = articles[4]
    pages = [
        (n, f"https://Big.example/{n}", make_non_semantic_page(a, n))
        for n, a in enumerate(articles)
    ]
    # Text that is boilerplate on one host can be main content on another.
    pages.append(
        (99, "https://other.example/", f"<div class=a>{prose(12, 'top')}</div>")
    )
    expected = [*enumerate(map("\n\n".join, articles)), (99, prose(12, "top"))]
    assert_rows_equal(extract_texts(spark, pages), expected)
    assert_rows_equal(extract_texts(spark, pages, shard_bytes=40_000), expected)


def test_removes_boilerplate_inside_articles_but_keeps_article_revisions(spark):
    notice = prose(10, "notice")
    story = [prose(30, n) for n in range(3)]
    news = {n: [prose(30, ("news", n))] for n in range(8)}
    wiki = {n: [*story, f"Version {n}"] for n in range(10, 18)}
    pages = [
        (n, "//news.example", f"<article>{to_html_paragraphs([*b, notice])}")
        for n, b in news.items()
    ]
    pages += [
        (n, "//wiki.example", f"<article>{to_html_paragraphs(b)}")
        for n, b in wiki.items()
    ]
    assert_rows_equal(
        extract_texts(spark, pages),
        [(n, "\n\n".join(b)) for n, b in (news | wiki).items()],
    )


@pytest.mark.parametrize("shard_bytes", [1, 6000])
def test_result_is_independent_of_shard_size(spark, shard_bytes):
    teaser = prose(15, "teaser")
    notice = prose(10, "notice")
    story = prose(60, "story")

    def make_page(seed: int, aside: str) -> str:
        return f"<div class=b>{to_html_paragraphs([prose(40, seed)])}</div><div class=c>{aside}</div>"

    # Two pages share a teaser. Thirty are duplicates, so their aside does not count as repeated.
    large_host_pages = [make_page(n, teaser if n < 2 else "") for n in range(40)]
    large_host_pages += [
        f"<nav>{prose(9, n % 4)}</nav>{make_page(40, notice)}" for n in range(30)
    ]
    hosts = {
        "big": large_host_pages,
        "news": [
            f"<article>{to_html_paragraphs([prose(4 + 9 * n, n), notice])}"
            for n in range(12)
        ],
        "wiki": [
            f"<article>{to_html_paragraphs([story, f'Version {n}'])}" for n in range(12)
        ],
        "odd": [None, "", "Bare text"],
    }
    sources = [
        (f"//{host}.example", source) for host in hosts for source in hosts[host]
    ]
    pages = frame(
        spark, [(n, *row) for n, row in enumerate(sources)], CORPUS_SCHEMAS["pages"]
    )
    baseline = sorted(extract_main_text(pages).collect())
    assert [row.text for row in baseline[:2]] == [prose(40, 0), prose(40, 1)]
    assert baseline[40].text == f"{prose(40, 40)}\n\n{notice}"
    assert (
        sorted(extract_main_text(pages, shard_bytes=shard_bytes).collect()) == baseline
    )


def test_large_host_is_counted_in_ranges_without_shuffling_pages(scattered):
    articles = [[prose(25, (n, part)) for part in range(3)] for n in range(60)]
    pages = [
        (n, "//big.example", make_non_semantic_page(article, n))
        for n, article in enumerate(articles)
    ]
    with recorded_plans() as plans:
        result = extract_texts(scattered, pages, shard_bytes=10_000)
        assert_rows_equal(result, list(enumerate(map("\n\n".join, articles))))
    count_plans = [plan for plan in plans[scattered] if "_sum_bucket" in plan]
    assert len(count_plans) > 1 and "hashpartitioning(shard" not in "".join(count_plans)
    assert all(
        "Bucketed: true" in plan for plan in [*count_plans, physical_plan(result)]
    )
    assert physical_plan(result).count("hashpartitioning(shard") == 1


def test_handles_malformed_markup_and_edge_case_rows(spark):
    page = """<!DOCTYPE html><title>Tab</title><style>p{}</style><script>w("</p>x")</script>
        <body class="has-sidebar"><header>Site</header><nav><a href="/?a>b">Home</a></nav>
        <article><header><h1>A &amp;lt; B</h1><p>By someone</header><!-- <p>note -->
        <p class=ad>Buy<P><b>Un<i>closed</i>   bold,<br>caf&eacute; &#x263A; 1 < 2
        <button>Go</button>
        <ul><li>One<li><a href=#>Two</a></ul><div hidden>Secret</div><form>Sign up</form>
        <section id="user-comments"><article><p>First!</p></article></section>
        </article><div>More</div><footer>Small print"""
    article = "A &lt; B\n\nUnclosed bold, café ☺ 1 < 2\n\nOne\n\nTwo"
    long_article = [prose(20, n) for n in range(5000)]
    pages = [
        (1, "http://one.example", page),
        (1, "http://one.example", page),
        (None, None, "Bare text"),
        (2, "not a url", None),
        (3, "", "<nav>Only a menu</nav>"),
        (4, "http://long.example", "<b>" * 5000 + to_html_paragraphs(long_article)),
    ]
    expected = [(1, article), (1, article), (None, "Bare text"), (2, ""), (3, "")]
    assert_rows_equal(
        extract_texts(spark, pages), [*expected, (4, "\n\n".join(long_article))]
    )


def test_extracts_articles_from_sample_pages(spark, data_root):
    data_dir, expected = str(data_root / "sf0.1"), []
    for page_id, url, source in read_corpus_table(spark, data_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(
        queries.html_extraction(spark, data_dir).drop("repeated_share"), expected
    )
