"""Tests for streaming jobs with bounded state, across batches, replays and restarts."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from shelfsift.streaming.ledgers import (
    Ledger,
    stream_first_sightings,
    stream_slot_reservations,
)
from tests.awkward import START, arrow_schema
from tests.model import requests
from tests.model.compare import assert_same_rows
from tests.model.values import CANONICAL
from tests.model.world import column, order_by, select_fields
from tests.reading import read_parquet_rows, rows_of


def append_rows(input_dir, name, rows):
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, arrow_schema(name)),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def test_slot_reservations_match_reference_across_batches_and_restart(
    awkward, awkward_tables, tmp_path
):
    attempts = order_by(awkward.world.attempts, "attempt_id")
    third = len(attempts) // 3
    job_dir = tmp_path / "stream_slot_reservations"
    # The last batch replays the first and includes one late request that arrives long after those with higher IDs.
    batches = [
        attempts[1:third],
        attempts[third : 2 * third],
        attempts[:third] + attempts[2 * third :],
    ]
    append_rows(tmp_path, "crawl_runs", awkward_tables["crawl_runs"])
    for batch_id, batch in enumerate(batches):
        append_rows(tmp_path, "fetch_log", batch[::-1] + batch[:5])
        slots = rows_of(
            stream_slot_reservations(awkward.spark, str(tmp_path), str(tmp_path))
        )
        assert_same_rows(
            slots,
            requests.reserve_request_slots(
                awkward.world, sum(batches[: batch_id + 1], [])
            ),
        )
        if batch_id == 0:
            (tmp_path / "fetch_log.parquet" / "0.parquet").write_text(
                "deliberately spoiled"
            )
        if batch_id == 1:
            # Simulate a crash between the batch's two commits.
            for marker in (
                *job_dir.glob("checkpoint/commits/*1*"),
                *job_dir.glob("hosts/*-batch-1/_COMMITTED"),
            ):
                marker.unlink()


def test_each_input_row_is_written_to_exactly_one_table(awkward):
    awkward.rows("stream_run_dedup")
    records, duplicates, rejected = (
        read_parquet_rows(f"{awkward.output_dir}/stream_run_dedup/{name}")
        for name in ("records", "duplicates", "rejected")
    )
    fields = f"run_id fingerprint record_id {CANONICAL}"
    assert_same_rows(
        *(
            [select_fields(row, fields) for row in rows]
            for rows in (records + duplicates, awkward.world.valid)
        )
    )
    invalid = [row for row in awkward.world.checked if row["reasons"]]
    assert_same_rows(
        *(
            [select_fields(row, "source record_id reasons") for row in rows]
            for rows in (rejected, invalid)
        )
    )


def test_ledger_prunes_commits_by_key_range(spark, tmp_path):
    def make_keys_df(*run_ids):
        return spark.createDataFrame(
            [(run_id, "same") for run_id in run_ids], "run_id long, key string"
        ).coalesce(1)

    def open_ledger():
        return Ledger(
            spark, str(tmp_path), "run_id long, key string", ["run_id", "key"]
        )

    for batch_id, run_ids in enumerate([[1], [], [2, 4], [7]]):
        open_ledger().commit(make_keys_df(*run_ids), f"batch-{batch_id}")
    assert len(open_ledger().within(3, 6).inputFiles()) == 1
    assert column(rows_of(open_ledger().unseen(make_keys_df(1, 3, 4))), "run_id") == [3]


def test_state_stays_bounded_and_late_rows_are_emitted_once(spark, tmp_path):
    def make_quotes(run_id, numbers, days):
        metadata = {
            "run_id": run_id,
            "site_id": 1,
            "page_num": 1,
            "collected_at": START + timedelta(days=days),
        }
        text = {"author_raw": "Bo", "source_url": "https://s1.test/"}
        return [
            metadata
            | text
            | {"record_id": 1000 * run_id + n, "pos": n, "quote_raw": f"Saying {n}"}
            for n in numbers
        ]

    late_rows = make_quotes(3, [0, 99], days=10)
    state_sizes = []
    for batch in (
        make_quotes(1, range(20), 0),
        make_quotes(2, range(15, 35), 20),
        make_quotes(4, range(35, 53), 30) + late_rows,
    ):
        append_rows(tmp_path, "raw_quotes", batch)
        emitted = rows_of(
            stream_first_sightings(
                spark, str(tmp_path), str(tmp_path), memory="1 millisecond"
            )
        )
        state_sizes.append(
            spark.read.format("statestore")
            .load(f"{tmp_path}/stream_first_sightings/checkpoint")
            .count()
        )
    assert max(state_sizes) == 20
    assert sorted(column(emitted, "record_id")) == [
        *range(1000, 1020),
        *range(2020, 2035),
        3099,
        *range(4035, 4053),
    ]
