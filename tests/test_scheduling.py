"""Tests for repeated pipeline invocations: with new runs, during a source outage and after recovery."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfsift.plans.store import load_lacking_sources
from shelfsift.plans.whole_runs import complete_run, delivered_backlog, delivered_run
from shelfsift.schemas import CANONICAL_TYPES, to_ddl
from shelfsift.sources.cursor import Cursor, Progress
from shelfsift.sources.record_store import RecordStore
from shelfsift.sources.tables import create_local_df
from shelfsift.sources.versions import get_latest_run_paths
from tests.awkward import START, arrow_schema, write_tables
from tests.model import runs
from tests.model.compare import assert_job_is_right, assert_same_rows
from tests.model.world import column, order_by
from tests.reading import (
    read_csv_lines,
    read_json_lines,
    get_published_path,
    read_report,
    rows_of,
)


def read_record_table(spark, output_dir, job):
    return rows_of(RecordStore(spark, f"{output_dir}/{job}/records").read())


def read_exports(spark, output_dir, job):
    """Read the latest published dataset and new records for each run, and the per-site state."""
    export_paths = {
        export: get_latest_run_paths(spark, str(output_dir), f"{job}/datasets", export)
        for export in ("dataset", "new_records")
    }
    exported_rows = {
        (export, run_id): read_csv_lines(Path(run_path.removeprefix("file:")))[1]
        for export, run_paths in export_paths.items()
        for run_id, run_path in run_paths.items()
    }
    documents = read_json_lines(
        get_published_path(spark, output_dir, f"{job}/states") / "state"
    )
    return exported_rows, {
        (document["site_id"], key)
        for document in documents
        for key in document["fingerprints"]
    }


def assert_matches_baseline(spark, awkward, job, summaries, output_dir):
    assert_job_is_right(job, awkward.world, summaries)
    awkward.rows(job)
    assert read_exports(spark, output_dir, job) == read_exports(
        spark, awkward.output_dir, job
    )
    assert_same_rows(
        read_record_table(spark, output_dir, job),
        read_record_table(spark, awkward.output_dir, job),
    )


def corrupt_rows_up_to(last_run_id, tables, folder):
    """Move runs up to and including `last_run_id` to a separate Parquet file with corrupt data but a valid footer."""
    for name in ("raw_books", "raw_quotes", "fetch_log"):
        table = pa.Table.from_pylist(tables[name], arrow_schema(name))
        (folder / f"{name}.parquet").unlink()
        (folder / f"{name}.parquet").mkdir()
        old_path, new_path = (
            folder / f"{name}.parquet" / f"{stem}.parquet" for stem in ("old", "new")
        )
        pq.write_table(
            table.filter([row["run_id"] <= last_run_id for row in tables[name]]),
            old_path,
        )
        pq.write_table(
            table.filter([row["run_id"] > last_run_id for row in tables[name]]),
            new_path,
        )
        content = old_path.read_bytes()
        footer_size = pq.read_metadata(old_path).serialized_size + 8
        old_path.write_bytes(
            content[:4]
            + b"\xff" * (len(content) - footer_size - 4)
            + content[-footer_size:]
        )


def in_two_calls(spark, tables, folder):
    early_runs = order_by(tables["crawl_runs"], "run_id")[:2]
    delivered_run(
        spark,
        write_tables(folder, **tables | {"crawl_runs": early_runs}),
        f"{folder}/out",
    )
    files_before = {
        path: path.read_bytes() for path in folder.glob("out/**/*") if path.is_file()
    }
    corrupt_rows_up_to(
        early_runs[-1]["run_id"], tables, Path(write_tables(folder, **tables))
    )
    state_dir = str(
        get_published_path(spark, f"{folder}/out", "delivered_run/states") / "state"
    )
    return (
        folder,
        files_before,
        rows_of(
            delivered_run(spark, str(folder), f"{folder}/out", state_dir=state_dir)
        ),
    )


def through_an_outage(spark, tables, folder):
    input_dir = write_tables(folder, **tables)
    (folder / "raw_books.parquet").write_text("deliberately not Parquet")
    outage_summaries = rows_of(delivered_run(spark, input_dir, f"{folder}/out"))
    outage_records = read_record_table(spark, f"{folder}/out", "delivered_run")
    return (
        folder,
        outage_summaries,
        outage_records,
        rows_of(delivered_run(spark, write_tables(folder, **tables), f"{folder}/out")),
    )


def source_by_source(spark, tables, folder):
    load_results = []
    for unavailable_sources in (["books"], ["quotes"], []):
        input_dir = write_tables(folder, **tables)
        for source in unavailable_sources:
            (folder / f"raw_{source}.parquet").write_text("deliberately not Parquet")
        load_results.append(
            (
                unavailable_sources,
                rows_of(load_lacking_sources(spark, input_dir, f"{folder}/out")),
            )
        )
    return folder, load_results


@pytest.fixture(scope="module")
def scenarios(spark, splitting_spark, pool, awkward, awkward_tables, tmp_path_factory):
    awkward.start(["delivered_run", "complete_run"])
    sessions = {
        in_two_calls: spark,
        through_an_outage: spark,
        source_by_source: splitting_spark,
    }
    return {
        scenario: pool.submit(
            scenario,
            session,
            awkward_tables,
            tmp_path_factory.mktemp(scenario.__name__),
        )
        for scenario, session in sessions.items()
    }


def test_complete_run_matches_baseline_after_source_recovers(
    spark, awkward, scenarios, tmp_path, monkeypatch
):
    def failing_category_starts(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch:
        awkward.rows("complete_run")
        patch.setattr(
            "shelfsift.operators.walks.category_starts", failing_category_starts
        )
        outage_summaries = rows_of(
            complete_run(spark, awkward.input_dir, str(tmp_path))
        )
    assert "partial" in column(outage_summaries, "status")
    recovery_summaries = rows_of(complete_run(spark, awkward.input_dir, str(tmp_path)))
    assert_matches_baseline(
        spark, awkward, "complete_run", recovery_summaries, tmp_path
    )


def test_rerun_reads_only_new_runs_and_preserves_existing_files(
    spark, awkward, scenarios
):
    folder, files_before, summaries = scenarios[in_two_calls].result()
    assert_matches_baseline(spark, awkward, "delivered_run", summaries, folder / "out")
    assert all(path.read_bytes() == content for path, content in files_before.items())
    report_paths = get_latest_run_paths(
        spark, f"{folder}/out", "delivered_run/reports", "report"
    )
    assert [
        run_id for run_id, path in sorted(report_paths.items()) if "v000001" in path
    ] == [1, 2]


def test_rerun_without_new_runs_writes_nothing(spark, scenarios):
    folder, _, summaries = scenarios[in_two_calls].result()
    paths_before = set(folder.glob("out/**/*"))
    assert_same_rows(
        rows_of(delivered_run(spark, str(folder), f"{folder}/out")), summaries
    )
    assert set(folder.glob("out/**/*")) == paths_before


def test_cursor_resumes_from_copied_state_and_rewinds_on_redo(
    spark, scenarios, tmp_path
):
    folder, _, summaries = scenarios[in_two_calls].result()
    copied_state_dir = str(
        shutil.copytree(
            get_published_path(spark, folder / "out", "delivered_run/states") / "state",
            tmp_path / "state",
        )
    )
    assert Progress(spark, f"{tmp_path}/progress").cursor(copied_state_dir) == Cursor(
        max(column(summaries, "run_id")), copied_state_dir
    )
    progress = Progress(spark, f"{folder}/out/delivered_run/progress")
    assert progress.cursor(redo_from=2) == Cursor()
    assert progress.cursor(redo_from=5) == Cursor(
        2, f"file:{folder}/out/delivered_run/states/v000001/state"
    )


def test_delivered_run_matches_baseline_after_source_recovers(
    spark, awkward, scenarios
):
    folder, outage_summaries, outage_records, recovery_summaries = scenarios[
        through_an_outage
    ].result()
    assert "partial" in column(outage_summaries, "status") and all(
        column(outage_summaries, "had_failures")
    )
    assert_same_rows(
        outage_records,
        runs.table_after_whole_runs(runs.apply_run_options(awkward.world, ["quotes"])),
    )
    assert_matches_baseline(
        spark, awkward, "delivered_run", recovery_summaries, folder / "out"
    )
    assert (
        read_report(
            get_published_path(spark, folder / "out", "delivered_run/reports")
            / "report",
            1,
        )["failed_sources"]
        == {}
    )


def test_missing_sources_are_loaded_after_recovery(spark, awkward, scenarios):
    folder, load_results = scenarios[source_by_source].result()
    expected_store = {
        row["fingerprint"]: row for row in awkward.world.table("stored_records")
    }
    loaded = set()
    for unavailable_sources, rows in load_results:
        assert_same_rows(
            rows,
            runs.source_loads(
                awkward.world, expected_store, loaded, unavailable_sources
            ),
        )
    assert_same_rows(
        read_record_table(spark, folder / "out", "load_lacking_sources"),
        expected_store.values(),
    )
    first_report = read_json_lines(
        folder / "out/load_lacking_sources/loads/v000001/report/run_id=1"
    )
    assert {line["source"]: bool(line["error"]) for line in first_report} == {
        "books": True,
        "quotes": False,
    }


def test_rejected_run_rolls_back_partial_load_even_after_rebucketing(
    splitting_spark, tmp_path
):
    spark = splitting_spark

    def load_records(records, unreadable):
        rows = [
            (run_id, key, source, None, None, price, *[None] * 8)
            for run_id, key, source, price in records
        ]
        final_df = create_local_df(
            spark, f"run_id bigint, fingerprint string, {to_ddl(CANONICAL_TYPES)}", rows
        )
        runs_df = create_local_df(
            spark, "run_id bigint, started_at timestamp", [(1, START), (2, START)]
        )
        outcomes_df = RecordStore(spark, str(tmp_path)).load(
            final_df, runs_df, unreadable=unreadable
        )
        return [
            tuple(row)
            for row in outcomes_df.select(
                "status", "inserted", "stored_rows", "is_settled"
            ).collect()
        ]

    quotes = [
        (1, "early", "quotes", None),
        *((2, f"quote {n}", "quotes", None) for n in range(5000)),
    ]
    assert load_records(quotes, ["books"]) == [
        ("partial", 1, 1, False),
        ("partial", 5000, 5001, False),
    ]
    assert len({path.read_text() for path in tmp_path.glob("*/_BUCKETS")}) == 2
    assert RecordStore(spark, str(tmp_path)).read().count() == 5001
    books = [(1, "dear", "books", 1e9), (2, "cheap", "books", 1.0)]
    for _ in range(2):
        assert load_records(quotes + books, []) == [
            ("failed", None, 0, True),
            ("success", 5001, 5001, True),
        ]
    keys = column(rows_of(RecordStore(spark, str(tmp_path)).read()), "fingerprint")
    assert sorted(keys) == sorted(
        key for run_id, key, *_ in quotes + books if run_id == 2
    )


def test_empty_backlog_returns_no_rows(spark, tmp_path):
    assert delivered_backlog(spark, write_tables(tmp_path)).isEmpty()
