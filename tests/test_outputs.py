"""Tests for the output files that the jobs publish for the edge-case and sample tables."""

import json
from collections import Counter

import pytest

from shelfsift.operators.sketches import SeenFilter
from shelfsift.schemas import CANONICAL_COLUMNS
from shelfsift.sources.state import write_state
from tests.model import pages, records, runs, values
from tests.model.compare import assert_same_rows
from tests.model.world import column, group_by, order_by, select_fields
from tests.reading import (
    read_csv_lines,
    read_json_lines,
    listing,
    read_parquet_rows,
    read_report,
)


def to_csv_rows_without_price(rows):
    return [
        [
            ("" if row[name] is None else str(row[name]))
            for name in CANONICAL_COLUMNS
            if name != "price"
        ]
        for row in rows
    ]


def without_price(lines):
    return [
        [
            cell
            for name, cell in zip(CANONICAL_COLUMNS, line, strict=True)
            if name != "price"
        ]
        for line in lines
    ]


def ids(rows):
    return Counter((row["source"], row["record_id"]) for row in rows)


@pytest.mark.parametrize(
    ("job", "part", "order"),
    [
        ("final_dataset", "dataset", "ordinal"),
        ("crawl_to_dataset", "dataset", "source site_id page_num pos"),
        ("resumed_run", "dataset", "source site_id ordinal"),
        ("new_records_export", "new_records", "ordinal"),
    ],
)
def test_csv_output_is_partitioned_by_run_in_crawl_order(awkward, job, part, order):
    for (run_id,), rows in group_by(
        order_by(awkward.rows(job), order), "run_id"
    ).items():
        headers, lines = read_csv_lines(awkward.files(job) / part / f"run_id={run_id}")
        assert all(header == CANONICAL_COLUMNS for header in headers)
        assert without_price(lines) == to_csv_rows_without_price(rows)
        assert [float(line[3]) if line[3] else None for line in lines] == column(
            rows, "price"
        )


def test_run_without_new_records_writes_header_only(awkward):
    assert read_csv_lines(
        awkward.files("new_records_export") / "new_records" / "run_id=3"
    ) == ([CANONICAL_COLUMNS], [])


def test_every_raw_row_is_final_duplicate_or_rejected(awkward):
    output_dir = awkward.files("final_dataset")
    rejected = read_parquet_rows(output_dir / "rejected")
    assert ids(
        awkward.rows("final_dataset")
        + read_parquet_rows(output_dir / "duplicates")
        + rejected
    ) == ids(awkward.world.checked)
    assert all(row["reasons"] and row["scraped"] for row in rejected)
    assert json.loads((output_dir / "status.json").read_text()) == {
        "succeeded": True,
        "failed_sources": {},
    }


def test_partial_dataset_is_published_with_run_options(awkward):
    report = read_report(awkward.files("partial_run_dataset") / "report", 2)
    assert report["settings"] == select_fields(
        awkward.world.runs[2], "sources max_pages with_details delay_ms retries"
    )
    assert report["incomplete"]


def test_summary_report_includes_sources_failures_changes_and_quality(awkward):
    world = awkward.world
    output_dir = awkward.files("run_summary_report")
    report = read_report(output_dir / "report", 5)
    assert report["end_time"] is None
    for source, section in report["per_source"].items():
        rows = group_by(world.checked, "run_id source")[5, source]
        reason_counts = Counter(reason for row in rows for reason in row["reasons"])
        assert section == records.compute_record_counts(rows) | {
            "rejected_by_reason": reason_counts
        }
    failed_urls = [
        url
        for row in awkward.rows("failed_pages_report")
        if row["run_id"] == 5
        for url in row["failed_urls"]
    ]
    assert sorted(
        column(listing(output_dir / "report", 5, "failed_urls"), "url")
    ) == sorted(failed_urls)
    assert sum(report["failed_pages_per_source"].values()) == len(failed_urls)
    assert column(read_parquet_rows(output_dir / "failed_pages"), "run_id").count(
        5
    ) == len(failed_urls)
    assert report["incremental"]["baseline_run_id"] == 4
    assert report["data_quality"] == read_report(
        awkward.files("quality_report") / "quality", 5
    )


def test_run_without_records_reports_zero_counts(awkward):
    report = read_report(awkward.files("run_summary_report") / "report", 3)
    assert not report["succeeded"]
    assert report["data_quality"]["null_counts"]["price"] == {
        "null": 0,
        "null_pct": 0.0,
    }
    assert report["data_quality"]["books"] == {
        "count": 0,
        "price": None,
        "rating_distribution": dict.fromkeys("12345", 0),
        "categories_total": 0,
        "top_categories": [],
    }


@pytest.mark.parametrize("job", ["complete_run", "delivered_run"])
def test_end_to_end_run_publishes_all_outputs(awkward, job):
    output_dir = awkward.files(job, "datasets")
    expected_outputs = {
        "dataset",
        "rejected",
        "duplicates",
        "failed_pages",
        "new_records",
        "status.json",
    }
    assert expected_outputs <= {path.name for path in output_dir.iterdir()}
    sections = {
        "per_source",
        "totals",
        "settings",
        "use_state",
        "use_store",
        "incremental",
        "data_quality",
        "load",
    }
    for summary in awkward.rows(job):
        report_dir = awkward.files(job, "reports") / "report"
        run_id = summary["run_id"]
        assert sections <= read_report(report_dir, run_id).keys()
        assert (
            len(listing(report_dir, run_id, "failed_urls")) == summary["failed_pages"]
        )
        assert (
            len(read_csv_lines(output_dir / "new_records" / f"run_id={run_id}")[1])
            == summary["new_records"]
        )
    assert read_json_lines(awkward.files(job, "states") / "state")


def test_complete_run_updates_state_and_reports_resumed_crawls_and_disallowed_pages(
    sample,
):
    assert sum(column(sample.rows("complete_run"), "sites_published")) > 0
    report_dir = sample.files("complete_run", "reports") / "report"
    failed = [
        page
        for run_id in sample.world.runs
        for page in listing(report_dir, run_id, "failed_urls")
    ]
    assert {(page["outcome"], page["rule_no"] is None) for page in failed} == {
        ("disallowed", False),
        ("no_page", True),
    }
    resumed_by_run = {
        run_id: listing(report_dir, run_id, "resumed_crawls")
        for run_id in sample.world.runs
    }
    assert any(resumed_by_run.values())
    for run_id, crawls in resumed_by_run.items():
        counts = {
            "resumed_crawls": len(crawls),
            "resumed_records": sum(column(crawls, "saved_records")),
        }
        assert read_report(report_dir, run_id)["checkpoint"] == {
            "enabled": True,
            **counts,
        }


def test_backfill_writes_quarantined_rows(awkward):
    quarantined = read_parquet_rows(
        awkward.files("backfill_failed_loads", "repairs") / "set_aside"
    )
    assert [(row["name_or_title"], row["reasons"]) for row in quarantined] == [
        ("Dear", ["price_does_not_fit"])
    ]


def test_large_state_is_split_and_records_part_count(spark, tmp_path):
    write_state(
        spark.range(25).selectExpr("1L AS site_id", "string(id) AS fingerprint"),
        f"{tmp_path}/s",
        part_size=10,
    )
    documents = order_by(read_json_lines(tmp_path / "s"), "part")
    parts = [(row["part"], row["parts"], len(row["fingerprints"])) for row in documents]
    assert parts == [(0, 3, 10), (1, 3, 10), (2, 3, 5)]


def test_scrape_jobs_list_urls_of_missing_pages(awkward):
    failed = [
        read_parquet_rows(awkward.files(f"scrape_{source}_source") / "failed_pages")
        for source in ("books", "quotes")
    ]
    assert_same_rows(failed[0] + failed[1], pages.missing_pages(awkward.world))
    assert set(column(failed[0], "purpose")) == {"listing", "category", "detail"}


def test_site_states_are_sorted_json_documents(awkward):
    documents = order_by(
        read_json_lines(awkward.files("gated_state_publish") / "state"), "part"
    )
    assert set(column(documents, "version")) == {1}
    written = {
        site_id: sum(column(parts, "fingerprints"), [])
        for (site_id,), parts in group_by(documents, "site_id").items()
    }
    assert written == {
        site_id: sorted(state)
        for site_id, state in runs.compute_site_states(awkward.world)[1].items()
    }


def test_exported_state_matches_last_complete_run(awkward):
    documents = read_json_lines(awkward.files("new_records_export") / "state")
    assert sorted(sum(column(documents, "fingerprints"), [])) == sorted(
        awkward.world.final_of(7)
    )


def test_unique_and_duplicate_records_are_written_separately_in_order(awkward):
    for output_name, is_duplicate in (("unique", False), ("duplicates", True)):
        written = read_parquet_rows(awkward.files("dedupe_records") / output_name)
        expected = [
            row["row_id"]
            for row in awkward.rows("dedupe_records")
            if row["is_duplicate"] == is_duplicate
        ]
        assert column(written, "row_id") == sorted(expected)
        assert set(CANONICAL_COLUMNS) <= written[0].keys()


def test_valid_and_rejected_records_are_written_separately(awkward):
    written = read_parquet_rows(awkward.files("validate_records") / "records")
    actual = [
        select_fields(row, "row_id reasons", valid=row["verdict"] == "valid")
        for row in written
    ]
    assert_same_rows(actual, awkward.rows("validate_records"))


def test_unparseable_quotes_are_quarantined(awkward):
    expected = [
        row["record_id"] for row in awkward.world.checked if row["cleaning_error"]
    ]
    assert sorted(
        column(
            read_parquet_rows(awkward.files("clean_quotes") / "unreadable"), "record_id"
        )
    ) == sorted(expected)


def test_import_reports_counts_and_writes_rejected_rows(awkward):
    output_dir = awkward.files("import_into_store")
    assert read_json_lines(output_dir / "report") == [
        Counter(column(awkward.rows("import_into_store"), "action"))
    ]
    reasons = {
        reason
        for row in read_parquet_rows(output_dir / "rejected")
        for reason in row["reasons"]
    }
    assert {"invalid_source", "price_does_not_fit"} <= reasons


def test_failed_load_is_reported_and_dataset_is_retained(awkward):
    assert (
        read_report(awkward.files("store_load_report", "loads") / "report", 4)["status"]
        == "failed"
    )
    _, lines = read_csv_lines(
        awkward.files("store_load_report", "datasets") / "dataset" / "run_id=4"
    )
    assert len(lines) == len(awkward.world.final_of(4))


def test_exported_fetch_log_masks_url_passwords(awkward):
    urls = column(
        read_parquet_rows(awkward.files("mask_credentials") / "fetch_log.parquet"),
        "url",
    )
    assert urls == [values.mask_password(url)[0] for url in urls]


def test_work_list_is_grouped_by_host(awkward):
    written = read_parquet_rows(awkward.files("refetch_plan") / "work_list")
    assert written == order_by(written, "host start_offset_ms")


def test_saved_filter_is_much_smaller_than_raw_fingerprints(sample):
    filter_dir = sample.files("approx_seen_filter") / "filter"
    fingerprints = set(column(sample.world.state, "fingerprint"))
    assert (
        sum(path.stat().st_size for path in filter_dir.glob("*.parquet"))
        < sum(map(len, fingerprints)) / 8
    )
    probe_df = sample.spark.createDataFrame(
        [(key,) for key in fingerprints], "fingerprint string"
    )
    assert (
        SeenFilter.load(sample.spark, str(filter_dir))
        .check(probe_df)
        .filter("NOT maybe_seen")
        .isEmpty()
    )


@pytest.mark.parametrize("job", ["predict_missing_category", "suggest_quote_tags"])
def test_model_is_saved_with_holdout_metrics(sample, job):
    (evaluation,) = read_json_lines(sample.files(job) / "evaluation")
    assert evaluation["hit_rate"] > evaluation["baseline_hit_rate"] > 0
    assert read_parquet_rows(sample.files(job) / "model")
