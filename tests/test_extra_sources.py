"""Tests for caller-defined sources in scheduled runs: options, state, loads, outages and late-arriving rows."""

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import lit

from shelfsift.errors import SPARK_ERRORS
from shelfsift.plans.whole_runs import delivered_backlog, delivered_run
from shelfsift.sources.registry import RecordSource
from shelfsift.sources.tables import create_local_df
from tests.awkward import run, write_tables
from tests.model.world import get_values, order_by
from tests.reading import rows_of
from tests.test_late_rows import ScheduledJobStub
from tests.test_scheduling import read_exports, read_record_table

# Synthetic films as (run ID, page number, title). Run 3 requests only books, and run 9 does not exist.
FILMS = [
    (1, 1, "Dawn"),
    (1, 2, "Noon"),
    (1, 2, "noon!"),
    (1, 3, None),
    (2, 1, "Noon"),
    (2, 1, "Dusk"),
]
FILMS += [
    (3, 1, "Unasked"),
    (4, 1, "Early"),
    (4, None, "Loose"),
    (4, 2, "Cut off"),
    (9, 1, "Stray"),
]


def make_films_source(records):
    def clean(raw_df):
        constants = {
            "source_url": "https://films.test/",
            "scraped_at": "2025-03-01T00:00:00+00:00",
            "description": "Plot",
        }
        return raw_df.withColumns(
            {name: lit(value) for name, value in constants.items()}
        )

    schema = "run_id int, page_num int, name_or_title string"
    return RecordSource(
        "films", lambda spark, _: create_local_df(spark, schema, records), clean
    )


def test_extra_source_is_processed_end_to_end_after_outage(spark, tmp_path):
    all_runs = [
        run(1),
        run(2, sources="films", with_details=False),
        run(3, sources="books"),
        run(4, max_pages=1),
    ]
    input_dir = write_tables(tmp_path, crawl_runs=all_runs)
    output_dir = f"{tmp_path}/out"

    def run_job(source, columns):
        summaries = rows_of(
            delivered_run(spark, input_dir, output_dir, extra_sources=[source])
        )
        return [get_values(row, columns) for row in order_by(summaries, "run_id")]

    failing_source = RecordSource(
        "films", lambda session, directory: session.read.parquet(f"{directory}/missing")
    )
    assert run_job(failing_source, "status") == [
        ("partial",),
        ("partial",),
        ("success",),
        ("disabled",),
    ]
    assert run_job(
        make_films_source(FILMS),
        "collected rejected final_count new_records no_longer_present status inserted",
    ) == [
        (4, 1, 2, 2, 0, "success", 2),
        (2, 0, 2, 1, 1, "success", 1),
        (0, 0, 0, 0, 2, "success", 0),
        (2, 0, 2, 0, 0, "disabled", None),
    ]
    stored = {
        row["name_or_title"]: row
        for row in read_record_table(spark, output_dir, "delivered_run")
    }
    assert {title: row["description"] for title, row in stored.items()} == {
        "Dawn": "Plot",
        "Noon": None,
        "Dusk": None,
    }
    _, state = read_exports(spark, output_dir, "delivered_run")
    assert state == {
        (failing_source.own_site, stored[title]["fingerprint"])
        for title in ("Noon", "Dusk")
    }


def test_detects_late_rows_in_extra_source_but_ignores_outage_or_absence(
    spark, tmp_path
):
    def poll(source):
        return scheduled_job.look(tables=(), sources=[source])

    scheduled_job = ScheduledJobStub(spark, tmp_path)
    assert poll(make_films_source(FILMS)) == (["waiting"] * 4, [1, 2, 3, 4])
    scheduled_job.finish(1, 2, 3, 4)
    assert poll(RecordSource("films", lambda *_: 1 // 0)) == (["unchanged"] * 4, [])
    assert scheduled_job.look() == (["unchanged"] * 4, [])
    assert poll(make_films_source([*FILMS, (3, 1, "Late")])) == (
        ["unchanged", "unchanged", "grown", "unchanged"],
        [3, 4],
    )


def test_backlog_reprocesses_runs_after_late_rows_in_extra_source(spark, tmp_path):
    input_dir = write_tables(tmp_path, crawl_runs=[run(1), run(2)])
    output_dir = f"{tmp_path}/out"
    initial_rows = [(1, 1, "Dawn"), (2, 1, "Noon")]
    delivered_run(
        spark,
        input_dir,
        output_dir,
        catch_up=True,
        extra_sources=[make_films_source(initial_rows)],
    )
    updated_sources = [make_films_source([*initial_rows, (1, 2, "Noon")])]
    summaries = rows_of(
        delivered_backlog(
            spark, input_dir, output_dir, catch_up=True, extra_sources=updated_sources
        )
    )
    counts = [
        get_values(row, "final_count new_records inserted updated")
        for row in order_by(summaries, "run_id")
    ]
    assert counts == [(2, 2, 2, 0), (1, 0, 0, 1)]
    stored = read_record_table(spark, output_dir, "delivered_run")
    assert [row["first_seen_at"] for row in stored] == [run(1)["started_at"]] * 2


def test_unrequested_source_is_not_read(spark):
    unrequested_source = RecordSource(
        "films", lambda *_: pytest.fail("The source was read")
    ).as_asked_by([])
    assert unrequested_source.check(unrequested_source.read(spark, "nowhere")).isEmpty()


def test_null_run_id_fails_source_instead_of_dropping_record(spark):
    requested_source = make_films_source([(None, 1, "Dawn")]).as_asked_by(
        [Row(**run(1))]
    )
    with pytest.raises(SPARK_ERRORS, match="has no run_id"):
        requested_source.check(requested_source.read(spark, "nowhere")).collect()
