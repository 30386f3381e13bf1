"""Operator tests on small inputs with hand-computed expected results."""

from datetime import timedelta

import pyarrow as pa
import pytest

from shelfsift.functions.text import fingerprint
from shelfsift.operators import fetches, incremental, politeness, profiling, reports
from shelfsift.operators.duplicates import mark_duplicates
from shelfsift.operators.kinds import QUOTE_SOURCE
from shelfsift.operators.validation import reasons
from shelfsift.sources.exports import write_report
from tests.awkward import START, arrow_schema, run
from tests.reading import read_json_lines

VALID_RECORD = {
    "name_or_title": "Salt",
    "source_url": "https://s.test/1",
    "scraped_at": "any text will do",
}
BOOK = VALID_RECORD | {
    "source": "books",
    "category": "Poetry",
    "price": 0.0,
    "rating": 5,
}
QUOTE = VALID_RECORD | {"source": "quotes", "author": "Bo"}


@pytest.fixture(scope="module")
def table(spark):
    def create_df(name, rows):
        id_column = arrow_schema(name).names[0]
        rows_with_ids = [
            {id_column: row_id} | row for row_id, row in enumerate(rows, 1)
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(rows_with_ids, arrow_schema(name))
        )

    return create_df


def collect_tuples(df, *columns):
    return [tuple(row) for row in df.select(*columns or df.columns).collect()]


def attempt(page_num, status, offset_seconds=0):
    request = {
        "run_id": 1,
        "site_id": 1,
        "host": "s.test",
        "url": f"/{page_num}",
        "purpose": "listing",
    }
    return request | {
        "page_num": page_num,
        "status": status,
        "requested_at": START + timedelta(seconds=offset_seconds),
    }


def test_each_validation_rule_reports_its_rejection_reason(table):
    cases = [
        (BOOK, []),
        (BOOK | {"price": float("nan")}, []),
        (BOOK | {"source": "Books", "price": None}, ["invalid_source"]),
        (BOOK | {"name_or_title": "\xa0"}, ["missing_name_or_title"]),
        (BOOK | {"source_url": "HTTP://s.test"}, ["invalid_source_url"]),
        (BOOK | {"scraped_at": ""}, ["invalid_scraped_at"]),
        (
            BOOK | {"price": -0.01, "rating": 6, "category": " "},
            ["invalid_price", "invalid_rating", "missing_category"],
        ),
        (QUOTE, []),
        (
            QUOTE | {"author": None, "author_url": ""},
            ["missing_author", "invalid_author_url"],
        ),
    ]
    assert collect_tuples(
        table("imported_records", [row for row, _ in cases]), reasons()
    ) == [(codes,) for _, codes in cases]


def test_malformed_url_reports_only_cleaning_error(table):
    quote = {
        "collected_at": START,
        "quote_raw": "“Hm”",
        "source_url": "https://s.test/page/2/",
    }
    checked_df = QUOTE_SOURCE.check(
        table(
            "raw_quotes",
            [quote | {"author_url": url} for url in ("../../bo", "//[bad")],
        )
    )
    assert collect_tuples(checked_df, "author_url", "reasons") == [
        ("https://s.test/bo", ["missing_author"]),
        (None, ["cleaning_error"]),
    ]


def test_deduplication_keeps_first_occurrence_and_distinguishes_quote_authors(table):
    books = [
        BOOK | {"name_or_title": title}
        for title in ("It's Salt!", "???", " ITS  salt", "!!!")
    ]
    records_df = table(
        "imported_records", [*books, QUOTE, QUOTE | {"author": "Cy"}]
    ).withColumn("fingerprint", fingerprint())
    marked_df = mark_duplicates(records_df, "row_id").orderBy("row_id")
    assert collect_tuples(marked_df, "kept_row_id", "occurrence") == [
        (1, 1),
        (2, 1),
        (1, 2),
        (2, 2),
        (5, 1),
        (6, 1),
    ]


def test_profiling_computes_book_statistics(table):
    book_values = [
        (1.0, 2, "Verse"),
        (4.0, 2, "Art"),
        (4.25, 5, " Verse"),
        (9.5, 0, ""),
    ]
    books_df = table(
        "imported_records",
        [
            BOOK | dict(zip(("price", "rating", "category"), row, strict=True))
            for row in book_values
        ],
    )
    assert collect_tuples(profiling.compute_price_stats(books_df)) == [
        (4, 4, 1.0, 9.5, 4.69, 4.12)
    ]
    assert collect_tuples(profiling.count_books_per_rating(books_df)) == [
        (1, 0),
        (2, 2),
        (3, 0),
        (4, 0),
        (5, 1),
    ]
    assert sorted(collect_tuples(profiling.find_top_values(books_df))) == [
        ("category", 1, "Verse", 2, 2),
        ("category", 2, "Art", 1, 2),
    ]
    assert ("category", 4, 1, 25.0) in collect_tuples(
        profiling.count_empty_values(books_df)
    )


def test_profiling_handles_empty_input(table):
    empty_df = table("imported_records", [])
    assert collect_tuples(profiling.compute_price_stats(empty_df)) == [
        (0, 0, None, None, None, None)
    ]
    assert (
        collect_tuples(
            profiling.count_empty_values(empty_df),
            "total_records",
            "null_count",
            "null_pct",
        )
        == [(0, 0, 0.0)] * 12
    )


def test_request_ends_at_first_non_retryable_status_or_attempt_limit(table):
    statuses = {1: [503, 200], 2: [500] * 4 + [200], 3: [404, 200], 4: [None]}
    log_df = table(
        "fetch_log",
        [attempt(page, status) for page in statuses for status in statuses[page]],
    )
    outcomes_df = fetches.request_outcomes(
        log_df, table("crawl_runs", [run(1)])
    ).orderBy("url")
    expected = [
        (2, 0, "ok"),
        (4, 1, "exhausted"),
        (1, 1, "refused"),
        (1, 0, "abandoned"),
    ]
    assert (
        collect_tuples(outcomes_df, "attempts", "extra_attempts", "outcome") == expected
    )


def test_circuit_breaker_trips_on_third_consecutive_failure(table):
    log_df = table(
        "fetch_log",
        [attempt(page, 200 if page in (3, 7) else 404) for page in range(1, 8)],
    )
    result_df = fetches.apply_circuit_breaker(log_df, table("crawl_runs", [])).orderBy(
        "page_num"
    )
    assert collect_tuples(result_df, "streak", "kept") == [
        (1, True),
        (2, True),
        (0, True),
        (1, True),
        (2, True),
        (3, True),
        (0, False),
    ]


def test_request_slots_respect_crawl_delay(table):
    log_df = table(
        "fetch_log",
        [attempt(1, 200, offset_seconds) for offset_seconds in (0, 0, 0.25, 9)],
    )
    slots_df = politeness.schedule_request_slots(
        log_df, table("crawl_runs", [run(1, delay_ms=1000)])
    ).orderBy("attempt_id")
    assert collect_tuples(slots_df, "wait_us") == [
        (0,),
        (1_000_000,),
        (1_750_000,),
        (0,),
    ]


def test_interrupted_and_capped_runs_do_not_advance_baseline(table):
    runs_df = table(
        "crawl_runs",
        [run(1), run(2, ended_at=None), run(3, max_pages=9), run(4), run(5)],
    )
    assert collect_tuples(
        incremental.build_run_schedule(runs_df), "baseline_run_id"
    ) == [(None,), (1,), (1,), (1,), (4,)]


def test_report_writes_one_line_per_failed_page(spark, table, tmp_path):
    columns = (
        "1L AS run_id",
        "if(id < 2, 'quotes', 'books') AS source",
        "string(id) AS url",
    )
    failed_df = spark.range(5000).selectExpr(*columns)
    write_report(
        reports.with_failed_pages(table("crawl_runs", [run(1)]), failed_df),
        str(tmp_path),
        failed_urls=failed_df,
    )
    (summary,) = read_json_lines(tmp_path / "run_id=1/section=summary")
    assert summary["failed_pages_per_source"] == {
        "books": 4998,
        "quotes": 2,
        "unknown": 0,
    }
    assert sorted(
        int(page["url"])
        for page in read_json_lines(tmp_path / "run_id=1/section=failed_urls")
    ) == [*range(5000)]
