"""Tests that late-arriving rows for completed runs are detected and that reprocessing matches an on-time load."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfsift.plans.whole_runs import delivered_run, reopen_late_runs
from shelfsift.schemas import CANONICAL_TYPES, to_ddl
from shelfsift.settings import MAX_FILES_PER_BATCH
from shelfsift.sources.arrivals import ArrivalTracker
from shelfsift.sources.cursor import Cursor, Progress
from shelfsift.sources.record_store import RecordStore
from shelfsift.sources.tables import (
    FILE_IDENTITY_COLUMNS,
    list_files,
    create_local_df,
    read_unseen_files,
)
from shelfsift.workspace import materialize
from tests.awkward import START, arrow_schema, run, write_tables
from tests.model import runs
from tests.model.compare import assert_same_rows
from tests.model.world import World, column
from tests.reading import rows_of
from tests.test_scheduling import assert_matches_baseline, read_record_table


def write_raw_books_file(folder, name, records):
    """Write one ``raw_books`` Parquet file from ``(run_id, record_id)`` pairs."""
    path = folder / "raw_books.parquet" / f"{name}.parquet"
    path.parent.mkdir(exist_ok=True)
    rows = [{"run_id": run_id, "record_id": record_id} for run_id, record_id in records]
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema("raw_books")), path)
    return path


def corrupt_file(path):
    """Corrupt a file so that rereading it fails, preserving its size and timestamps."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


class ScheduledJobStub:
    """Scheduled job stub that tracks progress and arrivals for four runs without processing them."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.progress = Progress(spark, f"{folder}/progress")
        all_runs = pa.Table.from_pylist(
            [run(run_id) for run_id in (1, 2, 3, 4)], arrow_schema("crawl_runs")
        )
        pq.write_table(all_runs, folder / "crawl_runs.parquet")

    def finish(self, *last_run_ids):
        for run_id in last_run_ids:
            self.progress.record(
                Cursor(run_id),
                create_local_df(self.spark, "run_id bigint", [(run_id,)]),
            )

    def look(self, tables=("raw_books",), sources=()):
        tracker = ArrivalTracker(
            self.spark, f"{self.folder}/arrivals", tables, self.progress, sources
        )
        rows = rows_of(tracker.reopen(str(self.folder)).orderBy("run_id"))
        return column(rows, "status"), [row["run_id"] for row in rows if row["is_due"]]


def with_late_rows(spark, tables, folder):
    """Run the job with a third of the rows withheld, then again with all rows.

    Rows whose price makes the record table reject their run are never withheld.
    """
    world = World(write_tables(folder, **tables))
    over_limit_ids = {
        row["record_id"]
        for row in world.valid
        if (row["price"] or 0) >= runs.PRICE_LIMIT
    }
    id_columns = {
        "raw_books": "record_id",
        "raw_quotes": "record_id",
        "fetch_log": "attempt_id",
    }
    on_time = {
        name: [
            row for row in tables[name] if row[key] % 3 or row[key] in over_limit_ids
        ]
        for name, key in id_columns.items()
    }
    before = rows_of(
        delivered_run(
            spark,
            write_tables(folder, **tables | on_time),
            f"{folder}/out",
            catch_up=True,
        )
    )
    return (
        folder,
        before,
        rows_of(
            delivered_run(
                spark, write_tables(folder, **tables), f"{folder}/out", catch_up=True
            )
        ),
    )


@pytest.fixture(scope="module", autouse=True)
def caught_up(spark, pool, awkward, awkward_tables, tmp_path_factory):
    awkward.start(["delivered_run"])
    return pool.submit(
        with_late_rows, spark, awkward_tables, tmp_path_factory.mktemp("late")
    )


def test_reads_only_new_files_and_rewinds_cursor_before_batch_with_late_rows(
    spark, tmp_path
):
    job = ScheduledJobStub(spark, tmp_path)
    first_file = write_raw_books_file(tmp_path, "first", [(1, 1), (2, 2), (9, 3)])
    assert job.look() == (["waiting"] * 4, [1, 2, 3, 4])
    job.finish(1, 3)
    corrupt_file(first_file)
    write_raw_books_file(tmp_path, "second", [(3, 4), (4, 5)])
    assert job.look() == (["unchanged", "unchanged", "grown", "waiting"], [2, 3, 4])
    assert Progress(spark, f"{tmp_path}/progress").cursor() == Cursor(1)


def test_compaction_outage_and_lost_rows_do_not_reopen_run(spark, tmp_path):
    job = ScheduledJobStub(spark, tmp_path)
    first_file = write_raw_books_file(
        tmp_path, "first", [(1, 1), (2, 2), (2, 3), (3, 4)]
    )
    job.finish(1, 2, 3, 4)
    assert job.look() == (["unchanged"] * 4, [])
    first_file.write_text("deliberately not Parquet")
    assert job.look() == (["unchanged"] * 4, [])
    write_raw_books_file(tmp_path, "first", [(2, 2), (2, 7)])
    write_raw_books_file(tmp_path, "second", [(3, 4), (1, 1), (1, 5), (4, 6)])
    assert job.look() == (["grown", "lost_rows", "unchanged", "grown"], [4])


def test_rewind_skips_cursors_superseded_by_reprocessing(spark, tmp_path):
    job = ScheduledJobStub(spark, tmp_path)
    job.finish(2, 4)
    assert job.progress.rewind(1) == Cursor()
    job.finish(4)
    assert job.progress.rewind(3) == Cursor()


def test_reloading_run_overwrites_its_own_rows_but_not_later_runs(spark, tmp_path):
    def load(records, start_times):
        rows = [
            (run_id, key, "books", None, None, price, *[None] * 8)
            for run_id, key, price in records
        ]
        final_df = create_local_df(
            spark, f"run_id bigint, fingerprint string, {to_ddl(CANONICAL_TYPES)}", rows
        )
        runs_df = create_local_df(
            spark, "run_id bigint, started_at timestamp", list(start_times.items())
        )
        outcomes_df = RecordStore(spark, str(tmp_path)).load(
            final_df, runs_df, again=True
        )
        return [
            tuple(row)
            for row in outcomes_df.select(
                "status", "inserted", "updated", "stored_rows"
            ).collect()
        ]

    def read_stored_rows():
        stored_df = (
            RecordStore(spark, str(tmp_path))
            .read()
            .select("fingerprint", "price", "first_seen_at")
        )
        return sorted(tuple(row.values()) for row in rows_of(stored_df))

    start_times = {1: START, 2: run(2)["started_at"]}
    second_run = [(2, "both", 2.0)]
    assert load([(1, "own", 1.0), *second_run], start_times) == [
        ("success", 1, 0, 1),
        ("success", 1, 0, 2),
    ]
    assert load([(1, "own", 0.5), (1, "both", 9.0), *second_run], start_times) == [
        ("success", 2, 0, 2),
        ("success", 0, 1, 2),
    ]
    assert read_stored_rows() == [("both", 2, START), ("own", 0.5, START)]
    outcomes = load([(1, "own", 7.0), (1, "dear", 1e9), *second_run], start_times)
    assert outcomes == [("failed", None, None, 0), ("success", 1, 0, 1)]
    assert read_stored_rows() == [("both", 2, start_times[2])]


def test_selects_new_files_with_join_when_over_batch_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(MAX_FILES_PER_BATCH, "1")
    for mtime, name in enumerate(["old", "new", "known", "newer"], 1):
        os.utime(write_raw_books_file(tmp_path, name, [(1, mtime)]), (mtime, mtime))
    seen_df = materialize(
        list_files(session, str(tmp_path), "raw_books")
        .filter("file NOT LIKE '%/new%'")
        .select(FILE_IDENTITY_COLUMNS)
    )
    corrupt_file(tmp_path / "raw_books.parquet" / "old.parquet")
    assert sorted(
        column(
            rows_of(read_unseen_files(session, str(tmp_path), "raw_books", seen_df)),
            "record_id",
        )
    ) == [2, 4]


def test_catch_up_matches_on_time_load(spark, awkward, caught_up):
    folder, before, after = caught_up.result()
    assert sum(column(before, "final_count")) < sum(column(after, "final_count"))
    assert_matches_baseline(spark, awkward, "delivered_run", after, folder / "out")
    expected = runs.table_after_whole_runs(runs.apply_run_options(awkward.world))
    assert_same_rows(
        read_record_table(spark, folder / "out", "delivered_run"), expected
    )
    assert set(
        column(rows_of(reopen_late_runs(spark, str(folder), f"{folder}/out")), "status")
    ) == {"unchanged"}
