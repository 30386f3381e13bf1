"""Tests for the live crawl (with an in-memory web client) and the database load (with an embedded database).

All sites and passwords are fake.
"""

from collections import Counter
from dataclasses import dataclass, field
from itertools import pairwise

import duckdb
import pytest

from shelfsift.plans import outside
from shelfsift.sources.database import Database, redact_passwords
from shelfsift.sources.web import WebClient
from shelfsift.workspace import materialize
from tests.awkward import (
    START,
    book_markup,
    pager_markup,
    quote_markup,
    run,
    sidebar_markup,
    make_site,
    write_tables,
)
from tests.model import runs
from tests.model.compare import assert_same_rows
from tests.model.world import World, column, order_by, select_fields
from tests.reading import rows_of

# Responses for each URL in request order; the last one repeats. Unlisted URLs return 404.
WEB_RESPONSES = {
    "https://s1.test/robots.txt": ["User-agent: *\nDisallow: /b/2"],
    "https://s1.test/": [
        sidebar_markup(Poetry="/c/1")
        + book_markup("A", "/b/1")
        + pager_markup("catalogue/page-2.html")
    ],
    "https://s1.test/catalogue/page-2.html": [500],
    "https://s1.test/catalogue/page-3.html": [
        503,
        book_markup("B", "/b/2") + pager_markup("/"),
    ],
    "https://s1.test/c/1": [book_markup("A", "/b/1") + pager_markup("2")],
    "https://s1.test/c/2": [
        book_markup("B", "/b/2") + pager_markup("file:///etc/hostname")
    ],
    "https://s1.test/b/1": ["<div id=product_description></div><p>About A</p>"],
    "https://s2.test/page/4/": [quote_markup("Past the breaker", "Bo")],
}


@dataclass(frozen=True)
class InMemoryWeb(WebClient):
    clock: list = field(default_factory=lambda: [START.timestamp()])
    asked: Counter = field(default_factory=Counter)

    def get(self, url):
        self.asked[url] += 1
        response = WEB_RESPONSES.get(url, [404])[: self.asked[url]][-1]
        return (200, response) if isinstance(response, str) else (response, None)

    def now(self):
        return self.clock[0]

    def wait_until(self, timestamp):
        self.clock[0] = max(self.clock[0], timestamp)


class NoRequestsWeb(InMemoryWeb):
    def get(self, url):
        raise AssertionError(f"{url} was requested again")


@pytest.fixture(scope="module")
def crawled(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("live"),
        crawl_runs=[run(1)],
        sites=[make_site(1, "books"), make_site(2, "quotes")],
    )
    return data_dir, rows_of(
        outside.live_site_crawl(spark, data_dir, data_dir, client=InMemoryWeb())
    )


def test_live_crawl_retries_infers_next_page_and_respects_robots_and_circuit_breaker(
    crawled,
):
    fetched_once = ["/robots.txt", "/", "/c/1", "/c/2", "/b/1"]
    book_attempts = dict.fromkeys(fetched_once, 1) | {
        "/catalogue/page-2.html": 4,
        "/catalogue/page-3.html": 2,
    }
    expected = {
        f"https://s1.test{path}": attempts for path, attempts in book_attempts.items()
    }
    expected |= {
        f"https://s2.test{path}": 1
        for path in ("/robots.txt", "/", "/page/2/", "/page/3/")
    }
    assert Counter(column(crawled[1], "url")) == expected
    assert len(set(column(crawled[1], "attempt_id"))) == len(crawled[1])


def test_retries_respect_crawl_delay_then_back_off(crawled):
    request_times = sorted(
        row["requested_at"] for row in crawled[1] if row["status"] == 500
    )
    assert [
        (after - before).total_seconds() for before, after in pairwise(request_times)
    ] == [0.5, 2, 4]


def test_rerunning_crawl_makes_no_requests(spark, crawled):
    data_dir, fetch_log = crawled
    assert_same_rows(
        rows_of(
            outside.live_site_crawl(spark, data_dir, data_dir, client=NoRequestsWeb())
        ),
        fetch_log,
    )


def test_database_upsert_is_atomic_per_run(
    spark, awkward_tables, database_url, tmp_path
):
    input_dir = write_tables(
        tmp_path, **awkward_tables | {"crawl_runs": [run(1), run(2), run(4)]}
    )
    outcomes = order_by(
        rows_of(outside.external_database_upsert(spark, input_dir, database_url)),
        "run_id",
    )
    expected = {}
    fields = "run_id status inserted updated"
    assert [select_fields(row, fields) for row in outcomes] == [
        select_fields(row, fields) for row in runs.loads(World(input_dir), expected)
    ]
    assert_same_rows(
        rows_of(spark.read.jdbc(database_url, "records")), expected.values()
    )


def test_database_upsert_does_not_truncate_long_text(spark, database_url, tmp_path):
    quote = {
        "run_id": 1,
        "collected_at": START,
        "quote_raw": "x" * 40_000,
        "author_raw": "Bo",
        "source_url": "http://s",
    }
    input_dir = write_tables(tmp_path, crawl_runs=[run(1)], raw_quotes=[quote])
    (outcome,) = rows_of(
        outside.external_database_upsert(spark, input_dir, database_url)
    )
    assert outcome["status"] == "success"
    stored_df = materialize(spark.read.jdbc(database_url, "records"))
    assert Database(spark, database_url).upsert(stored_df.union(stored_df)) == (0, 1)
    assert column(
        rows_of(spark.read.jdbc(database_url, "records")), "name_or_title"
    ) == [quote["quote_raw"]]


def test_postgresql_upsert_overwrites_all_columns_except_first_seen_at(spark):
    """Run the statements on DuckDB, which supports the same dialect. The duplicate staging row simulates a task retry."""
    database = Database(spark, "jdbc:postgresql://db.test/shop")
    connection = duckdb.connect()
    template = "('k', 'books', '{}', {}, 1, 2, NULL, NULL, 'u', NULL, NULL, NULL, NULL, '{day}', '{day}')"
    old = template.format("Old", "'Poetry'", day="2025-01-01")
    new = template.format("New", "NULL", day="2025-02-02")
    setup_statements = [
        f"INSERT INTO records VALUES {old}",
        "CREATE TABLE staged AS FROM records LIMIT 0",
        f"INSERT INTO staged VALUES {new}, {new}",
    ]
    for sql in (
        *database.creating_statements(),
        *setup_statements,
        *database.merging_statements("staged"),
    ):
        connection.execute(sql)
    result = connection.execute(
        "SELECT name_or_title, category, month(first_seen_at), month(last_seen_at) FROM records"
    )
    assert result.fetchall() == [("New", None, 1, 2)]


def test_failed_load_redacts_passwords(spark, tmp_path):
    url = "jdbc:unknown://app:made-up-1@db.test/shop?password=made-up-2&ssl=true"
    assert (
        redact_passwords(url, url)
        == "jdbc:unknown://app:***@db.test/shop?password=***&ssl=true"
    )
    (outcome,) = rows_of(
        outside.external_database_upsert(
            spark, write_tables(tmp_path, crawl_runs=[run(1)]), url
        )
    )
    assert outcome["status"] == "failed"
    assert "made-up" not in outcome["error"]
