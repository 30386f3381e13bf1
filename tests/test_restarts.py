"""Tests for idempotent reruns, restart recovery and failure handling."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from shelfsift.cli import JOBS
from shelfsift.functions.html import with_page_fields
from shelfsift.plans import (
    changes,
    datasets,
    enrichment,
    estimates,
    profiles,
    records,
    store,
)
from shelfsift.schemas import STORED_COLUMNS
from shelfsift.sources.exports import read_csv
from shelfsift.sources.record_store import RecordStore
from shelfsift.sources.state import read_state
from shelfsift.sources.versions import ChangeTable, publish
from tests.awkward import arrow_schema, run, write_tables
from tests.model.compare import assert_job_is_right, assert_same_rows
from tests.model.values import sha256
from tests.model.world import column, filter_by_source, select_fields
from tests.reading import read_json_lines, get_published_path, rows_of

# Streaming jobs whose output does not depend on arrival order.
STREAMING_JOBS = [
    name
    for name in JOBS
    if name.startswith("stream_") and name != "stream_slot_reservations"
]
INPUT_TABLES = ("raw_books", "raw_quotes", "fetch_log", "page_captures")


def test_interrupted_write_keeps_previous_version_published(spark, tmp_path):
    with publish(spark, str(tmp_path), "job") as first_dir:
        spark.range(1).write.json(f"{first_dir}/rows")
    with pytest.raises(KeyboardInterrupt), publish(
        spark, str(tmp_path), "job"
    ) as second_dir:
        spark.range(2).write.json(f"{second_dir}/rows")
        raise KeyboardInterrupt
    assert read_json_lines(get_published_path(spark, tmp_path, "job") / "rows") == [
        {"id": 0}
    ]
    with publish(spark, str(tmp_path), "job") as third_dir:
        spark.range(3).write.json(f"{third_dir}/rows")
    assert (
        len(read_json_lines(get_published_path(spark, tmp_path, "job") / "rows")) == 3
    )


def test_change_table_commits_each_label_once_and_compacts_periodically(
    spark, tmp_path
):
    def open_table():
        return ChangeTable(
            spark,
            str(tmp_path),
            "id bigint",
            lambda df: df.agg(F.sum("id").alias("id")),
            merge_every=2,
        )

    for n in (1, 2, 2, 4, 8, 1, 16):
        open_table().commit(spark.range(n, n + 1, numPartitions=1), f"add-{n}")
    assert len(open_table().read().inputFiles()) == 3
    with pytest.raises(PySparkException):
        open_table().commit(
            spark.range(1).select(raise_error("lost").cast("bigint").alias("id")),
            "add-32",
        )
    assert rows_of(open_table().read()) == [{"id": 31}]


def test_rerun_replaces_quarantine_output(awkward):
    first_rows = awkward.rows("quarantine_rejects")
    assert_same_rows(
        rows_of(
            records.quarantine_rejects(
                awkward.spark, awkward.input_dir, awkward.output_dir
            )
        ),
        first_rows,
    )


def test_unreadable_source_is_reported_and_does_not_block_other_source(
    spark, awkward, awkward_tables, tmp_path
):
    input_dir = write_tables(tmp_path, **awkward_tables)
    (tmp_path / "raw_books.parquet").write_text("deliberately not Parquet")
    rows = rows_of(datasets.final_dataset(spark, input_dir, input_dir))
    assert sorted(column(rows, "record_id")) == sorted(
        column(filter_by_source(awkward.world.final, "quotes"), "record_id")
    )
    status = json.loads(
        (
            get_published_path(spark, tmp_path, "final_dataset") / "status.json"
        ).read_text()
    )
    assert status["succeeded"]
    assert list(status["failed_sources"]) == ["books"]


@pytest.fixture
def poisoned(monkeypatch):
    """Return a function that makes parsing fail for page captures matching a condition."""

    def inject_parse_failure(condition):
        def failing_with_page_fields(pages, **fields):
            html = when(condition, raise_error("made-up failure")).otherwise(
                col("html")
            )
            return with_page_fields(pages.withColumn("html", html), **fields)

        monkeypatch.setattr(
            "shelfsift.operators.pages.with_page_fields", failing_with_page_fields
        )

    return inject_parse_failure


def test_parse_failure_does_not_block_other_source(spark, awkward, poisoned, tmp_path):
    expected = filter_by_source(awkward.rows("crawl_to_dataset"), "books")
    poisoned(col("site_id").isin(2, 4, 6))
    assert_same_rows(
        rows_of(datasets.crawl_to_dataset(spark, awkward.input_dir, str(tmp_path))),
        expected,
    )
    status = json.loads(
        (
            get_published_path(spark, tmp_path, "crawl_to_dataset") / "status.json"
        ).read_text()
    )
    assert list(status["failed_sources"]) == ["quotes"]


def test_write_error_leaves_later_runs_pending_until_retry(
    spark, awkward, tmp_path, monkeypatch
):
    original_commit = ChangeTable.commit

    def failing_commit(table, changes, label, note=""):
        failing_df = changes.withColumn(
            "author", raise_error("made-up write error").cast("string")
        )
        return original_commit(
            table, failing_df if label == "run-2" else changes, label, note
        )

    with monkeypatch.context() as patch:
        patch.setattr(ChangeTable, "commit", failing_commit)
        report_df = store.store_load_report(
            spark, awkward.input_dir, str(tmp_path)
        ).orderBy("run_id")
    assert column(rows_of(report_df), "status") == [
        "success",
        "failed",
        "pending",
        "failed",
        *["pending"] * 3,
    ]
    report_df = store.store_load_report(spark, awkward.input_dir, str(tmp_path))
    assert_job_is_right("store_load_report", awkward.world, rows_of(report_df))
    table = RecordStore(spark, f"{tmp_path}/store_load_report/records")
    assert_job_is_right("upsert_record_store", awkward.world, rows_of(table.read()))


def test_backfill_is_idempotent_and_changes_only_affected_rows(spark, awkward):
    backfilled = {
        row["fingerprint"]: select_fields(row, " ".join(STORED_COLUMNS))
        for row in awkward.rows("backfill_failed_loads")
    }
    store_dir = f"{awkward.output_dir}/backfill_failed_loads/records"
    assert store.backfill_failed_loads(
        spark, awkward.input_dir, store_dir=store_dir, failed_runs=[4]
    ).isEmpty()
    expected = {
        row["fingerprint"]: row for row in awkward.rows("upsert_record_store")
    } | backfilled
    assert_same_rows(rows_of(RecordStore(spark, store_dir).read()), expected.values())


def test_upsert_resumes_from_unapplied_runs(spark, awkward, awkward_tables, tmp_path):
    early_input_dir = write_tables(
        tmp_path, **awkward_tables | {"crawl_runs": awkward_tables["crawl_runs"][:2]}
    )
    store.upsert_record_store(spark, early_input_dir, str(tmp_path))
    for _ in range(2):
        rows = rows_of(
            store.upsert_record_store(spark, awkward.input_dir, str(tmp_path))
        )
        assert_job_is_right("upsert_record_store", awkward.world, rows)
    assert len(list(tmp_path.glob("upsert_record_store/records/*-run-1"))) == 1


def test_load_reports_count_previously_loaded_rows(
    spark, awkward, awkward_tables, tmp_path_factory
):
    output_dir = str(tmp_path_factory.mktemp("store"))
    report_rows = []
    for runs in (awkward_tables["crawl_runs"][:2], awkward_tables["crawl_runs"][2:]):
        input_dir = write_tables(
            tmp_path_factory.mktemp("runs"), **awkward_tables | {"crawl_runs": runs}
        )
        report_rows += rows_of(store.store_load_report(spark, input_dir, output_dir))
    assert_job_is_right("store_load_report", awkward.world, report_rows)


def test_rekey_record_store_is_idempotent(awkward):
    assert store.rekey_record_store(
        awkward.spark, str(awkward.files("rekey_record_store"))
    ).isEmpty()


def test_exported_state_is_baseline_for_next_invocation(
    spark, awkward, awkward_tables, tmp_path
):
    input_dir = write_tables(
        tmp_path, **awkward_tables | {"crawl_runs": [run(7)], "state_files": []}
    )
    (counts,) = rows_of(
        changes.incremental_counts(
            spark, input_dir, str(awkward.files("new_records_export") / "state")
        )
    )
    assert (counts["new_records"], counts["no_longer_present"]) == (0, 0)
    assert counts["unchanged_records"] == len(awkward.world.final_of(7))


def test_saved_summaries_cover_runs_missing_from_input(
    spark, awkward, awkward_tables, tmp_path
):
    state_dir = str(awkward.files("approx_distinct_counts"))
    later_input_dir = write_tables(
        tmp_path,
        raw_books=[row | {"run_id": 20} for row in awkward_tables["raw_books"]],
    )
    rows = rows_of(
        estimates.approx_distinct_counts(spark, later_input_dir, state_dir=state_dir)
    )
    assert_same_rows(
        [row for row in rows if row["run_id"] < 20],
        awkward.rows("approx_distinct_counts"),
    )
    assert 20 in column(rows, "run_id")


@pytest.mark.parametrize("job", ["approx_distinct_counts", "approx_incremental_counts"])
def test_saved_summaries_incorporate_late_arriving_rows(
    spark, awkward, awkward_tables, job, tmp_path
):
    def write_input_file(table_name, file_name, row_slice):
        (tmp_path / f"{table_name}.parquet").mkdir(exist_ok=True)
        table = pa.Table.from_pylist(
            awkward_tables[table_name][row_slice], arrow_schema(table_name)
        )
        pq.write_table(table, tmp_path / f"{table_name}.parquet" / file_name)

    write_input_file("raw_books", "early.parquet", slice(300))
    write_input_file("raw_quotes", "growing.parquet", slice(200))
    JOBS[job](spark, str(tmp_path), str(tmp_path))
    write_input_file("raw_books", "late.parquet", slice(300, None))
    write_input_file("raw_quotes", "growing.parquet", slice(None))
    rows = rows_of(
        JOBS[job](
            spark,
            str(tmp_path),
            state_dir=str(get_published_path(spark, tmp_path, job)),
        )
    )
    assert_job_is_right(job, awkward.world, rows)


def test_saved_model_predicts_categories_for_fully_unlabelled_input(
    spark, awkward, awkward_tables, tmp_path
):
    state_dir = str(awkward.files("predict_missing_category"))
    unlabelled_dir = write_tables(
        tmp_path,
        raw_books=[row | {"category_raw": None} for row in awkward_tables["raw_books"]],
    )
    rows = rows_of(
        enrichment.predict_missing_category(spark, unlabelled_dir, state_dir=state_dir)
    )
    assert_same_rows(
        rows,
        [row | {"category": None} for row in awkward.rows("predict_missing_category")],
    )


def test_missing_state_reads_as_empty(spark, tmp_path):
    assert read_state(spark, str(tmp_path)).isEmpty()
    assert read_state(spark, str(tmp_path), f"{tmp_path}/state").isEmpty()


def test_resumed_run_can_be_resumed_again(spark, sample):
    resumed_df = datasets.resumed_run(
        spark, sample.input_dir, checkpoints_dir=str(sample.files("resumed_run"))
    )
    first_keys = {
        (row["run_id"], row["fingerprint"]) for row in sample.rows("resumed_run")
    }
    assert first_keys <= set(
        map(tuple, resumed_df.select("run_id", "fingerprint").collect())
    )


def test_rejects_dataset_with_unexpected_columns(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/imported_records.parquet")
    with pytest.raises(ValueError, match="Expected the columns"):
        profiles.dataset_verification(spark, str(tmp_path))


def test_rejects_csv_with_unexpected_header(spark, tmp_path):
    (tmp_path / "part.csv").write_text("a,b,c,d,e,f,g,h,i,j,k,l\n,,,,,,,,,,,\n")
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).collect()


def deliver_in_parts(spark, job, tables, folder):
    """Stream half of the rows, simulate a crash before the checkpoint commit, then restart with the rest.

    Return the output after the batch replay and after a further restart with no new input.
    """

    def write_batch(batch_index):
        for name in INPUT_TABLES:
            (folder / f"{name}.parquet").mkdir(exist_ok=True)
            table = pa.Table.from_pylist(
                tables[name][batch_index::2], arrow_schema(name)
            )
            pq.write_table(table, folder / f"{name}.parquet" / f"{batch_index}.parquet")

    def run_stream():
        return JOBS[job](spark, str(folder), str(folder))

    for name in ("state_files", "stored_records"):
        pq.write_table(
            pa.Table.from_pylist(tables[name], arrow_schema(name)),
            folder / f"{name}.parquet",
        )
    write_batch(0)
    run_stream()
    for commit_file in (folder / job / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    write_batch(1)
    after_replay = rows_of(run_stream())
    # Corrupt the processed files so that any attempt to reread them fails.
    for processed_file in folder.glob("*.parquet/*.parquet"):
        processed_file.write_text("spoiled")
    return after_replay, rows_of(run_stream())


@pytest.fixture(scope="module")
def restarted_streams(spark, pool, awkward_tables, tmp_path_factory):
    return {
        job: pool.submit(
            deliver_in_parts, spark, job, awkward_tables, tmp_path_factory.mktemp(job)
        )
        for job in STREAMING_JOBS
    }


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_output_is_correct_after_batch_replay_and_restart(
    restarted_streams, awkward, job
):
    after_replay, after_idle_restart = restarted_streams[job].result()
    assert_job_is_right(job, awkward.world, after_replay)
    assert_same_rows(after_idle_restart, after_replay)
