"""Tests for parser failures and overlapping category pagination chains."""

import json
import random
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import upper

from shelfsift.functions.html import (
    HtmlDocument,
    PageField,
    SnippetExtractor,
    extract_snippets,
    with_page_fields,
)
from shelfsift.operators import walks
from shelfsift.plans.whole_runs import complete_run
from shelfsift.settings import MAX_GROUP_ROWS
from shelfsift.sources.tables import create_local_df
from shelfsift.workspace import materialize
from tests.awkward import START, pager_markup, run, make_site, write_tables
from tests.model.world import column
from tests.reading import listing, read_parquet_rows, get_published_path, rows_of

PARSER_BEHAVIORS = ["good", "raise", "exit", "mistype", "late", "good"]
EXPECTED_OUTCOMES = ["ok", *["parse_error"] * 4, "ok"]


def obedient_parser(source, url, html):
    """Simulate the parser behavior named by the first word of a synthetic page."""
    behavior = re.match(r"\w+", html)[0]
    yield {
        "quote_raw": f"{source} of {url}",
        "author_raw": 7 if behavior == "mistype" else "Bo",
        "source_url": url,
    }
    if behavior == "exit":
        raise SystemExit(1)
    if behavior in ("raise", "late"):
        raise KeyError("made-up \ud800")


@pytest.fixture
def input_dir(tmp_path):
    def make_capture(site_id, page, behavior, is_last):
        metadata = {
            "run_id": 1,
            "site_id": site_id,
            "url": f"https://s{site_id}.test/page/{page}/",
            "status": 200,
        }
        html = behavior + pager_markup(not is_last and f"/page/{page + 1}/")
        return metadata | {
            "capture_id": 10 * site_id + page,
            "fetched_at": START,
            "html": html,
        }

    captures = [
        make_capture(1, page, behavior, page == len(PARSER_BEHAVIORS))
        for page, behavior in enumerate(PARSER_BEHAVIORS, 1)
    ]
    captures += [make_capture(2, 1, "good", True), make_capture(2, 9, "raise", True)]
    sites = [make_site(site_id, "quotes", "/page/1/") for site_id in (1, 2)]
    return write_tables(
        tmp_path, crawl_runs=[run(1), run(2)], sites=sites, page_captures=captures
    )


def make_selective_parser(*behaviors):
    """Return a parser that accepts only synthetic pages with these behaviors and fails on others, even valid ones."""
    return lambda source, url, html: [
        {"quote_raw": behaviors[behaviors.index(re.match(r"\w+", html)[0])]}
    ]


def test_parse_failure_blocks_site_state_and_leaves_checkpoint_incomplete(
    spark, input_dir
):
    summary = (
        complete_run(spark, input_dir, input_dir, parser=obedient_parser)
        .filter("run_id = 1")
        .first()
    )
    assert (
        summary.final_count,
        summary.had_failures,
        summary.failed_pages,
        summary.sites_published,
    ) == (3, True, 0, 1)
    published_dir = get_published_path(spark, input_dir, "complete_run/datasets")
    assert sorted(
        column(read_parquet_rows(published_dir / "unparsed_pages"), "capture_id")
    ) == [12, 13, 14, 15]
    checkpoints = read_parquet_rows(published_dir / "checkpoint_files.parquet")
    assert {
        row["site_id"]: json.loads(row["body"])["complete"] for row in checkpoints
    } == {1: False, 2: True}


def failing_cut(page):
    return page.html and str(1 // 0)


def test_extractor_errors_are_surfaced_and_next_url_uses_fallback(spark, monkeypatch):
    extractor = SnippetExtractor("next_link", failing_cut, "string", "")
    schema = "capture_id long, run_id long, site_id long, url string, fetched_at timestamp, status int, html string"
    captures_df = create_local_df(spark, schema, [(1, 1, 1, "a", START, 200, "<p>")])
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        with_page_fields(
            captures_df, link=PageField(extractor, extractor.column)
        ).collect()
    monkeypatch.setattr(
        "shelfsift.functions.page_fields.next_url",
        lambda: PageField(extractor, extractor.column),
    )
    page = walks.try_parse_linked_pages(captures_df, upper).first()
    assert (page.next_url, page.error.partition(":")[0]) == ("A", "ZeroDivisionError")


def test_snippet_batches_are_limited_by_byte_size():
    large_extractor = SnippetExtractor(
        "wordy", lambda page: page.html * 3_000_000, "string", ""
    )
    arrow_type = pa.struct(
        {"wordy": pa.string(), "errors": pa.map_(pa.string(), pa.string())}
    )
    batches = extract_snippets(
        ((HtmlDocument("x"), [True]) for _ in range(10)),
        [large_extractor],
        arrow_type,
        guarded=True,
    )
    assert list(map(len, batches)) == [3, 3, 3, 1]


def category_steps(session, crawls):
    """Traverse the category chains and return the steps and pages DataFrames.

    ``crawls`` holds, for each site, its sidebar URLs and a mapping of page URL to (next URL, book URLs).
    """
    rows = [
        (
            1,
            site_id,
            url,
            *page,
            (
                [(f"c{n}", link) for n, link in enumerate(links, 1)]
                if url == "home"
                else []
            ),
        )
        for site_id, (links, pages) in enumerate(crawls)
        for url, page in {**pages, "home": (None, [])}.items()
    ]
    arrays_ddl = "book_urls array<string>, category_links array<struct<category string, category_url string>>"
    pages = create_local_df(
        session,
        f"run_id long, site_id long, url string, next_url string, {arrays_ddl}",
        rows,
    )
    home_pages = pages.filter("url = 'home'").selectExpr(
        "run_id", "site_id", "'books' AS source", "url AS start_url"
    )
    return (
        materialize(
            walks.walk(pages, categories=walks.category_starts(home_pages, pages))
        ),
        pages,
    )


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_book_categories_handles_random_merging_and_cyclic_chains(request, session):
    rng = random.Random(5)
    crawls = []
    links_by_book = defaultdict(set)
    for site_id in range(40):
        urls = [str(n) for n in range(rng.choice([2, 8, 20]))]
        pages = {
            url: (
                rng.choice([*urls, "gone", None]),
                rng.choices([*"abcdefgh", None], k=2),
            )
            for url in urls
        }
        crawls.append((rng.choices([*urls, "gone"], k=8), pages))
        for link_no, url in enumerate(crawls[-1][0], 1):
            for _ in urls:
                url, books = pages.get(url, (None, []))
                for book in filter(None, books):
                    links_by_book[site_id, book].add(link_no)
    actual = walks.book_categories(
        *category_steps(request.getfixturevalue(session), crawls)
    ).collect()
    expected = [
        (1, *key, f"c{max(links)}", len(links)) for key, links in links_by_book.items()
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    "max_group_rows", [100_000, 500], ids=["in one task", "by doubling"]
)
def test_step_count_is_linear_in_links_plus_pages(spark, max_group_rows):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, max_group_rows)
    chain = {
        str(n): (str(n + 1) if n < 999 else None, [f"book {n}"]) for n in range(1000)
    }
    entry_pages = {f"to {n}": (str(n), []) for n in reversed(range(1000))}
    steps, pages = category_steps(session, [(list(entry_pages), chain | entry_pages)])
    assert steps.count() < 3000
    actual = {
        row.book_url: (row.category, row.link_count)
        for row in walks.book_categories(steps, pages).collect()
    }
    assert actual == {f"book {n}": ("c1000", n + 1) for n in range(1000)}
