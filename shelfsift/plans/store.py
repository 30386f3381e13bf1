"""Jobs that load and maintain the persistent record table."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, size, unix_micros, when

from shelfsift.functions.binding import with_computed_columns
from shelfsift.functions.text import fingerprint
from shelfsift.operators import storing
from shelfsift.operators.duplicates import DEDUP_KEY, keep_first
from shelfsift.operators.ordering import first_per_group
from shelfsift.operators.skew import join_runs
from shelfsift.operators.validation import is_valid, reasons
from shelfsift.plans.harvest import ingest_deliveries
from shelfsift.plans.inputs import (
    read_final_records,
    read_numbered_records,
    read_valid_records,
)
from shelfsift.schemas import CANONICAL_COLUMNS, STORED_COLUMNS
from shelfsift.settings import RunOptions, get_sources_by_run
from shelfsift.sources.exports import write_csv_per_run, write_json, write_json_per_run
from shelfsift.sources.record_store import RecordStore
from shelfsift.sources.tables import read_if_present, read_table
from shelfsift.sources.versions import publish
from shelfsift.workspace import (
    exists,
    get_job_folder,
    materialize,
    run_concurrently,
    stage,
    write_table,
)

# Import timestamp used when the caller gives none. It is fixed so that repeating an import produces the same table.
DEFAULT_IMPORT_TIME = datetime(2025, 4, 14, tzinfo=timezone.utc)


def _open_store(spark: SparkSession, input_dir: str, folder: str) -> RecordStore:
    return RecordStore(
        spark,
        f"{folder}/records",
        initial=read_if_present(spark, input_dir, "stored_records"),
    )


def _open_existing_store(spark: SparkSession, store_dir: str) -> RecordStore:
    if not exists(spark, store_dir):
        raise ValueError(f"There is no record table at {store_dir}")
    return RecordStore(spark, store_dir)


def upsert_record_store(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each run's dataset into the record table in run order, and return the table.

    An existing record is overwritten except for ``first_seen_at``. A run with a price that does not fit the schema
    is rejected entirely, and later runs still load. After any other error, they are deferred to the next call.

    The table is stored in ``records`` and initialised from ``stored_records``. A later call with the same
    ``output_dir`` resumes with the pending runs. ``loads`` reports which runs failed and why.
    """
    folder = get_job_folder(spark, output_dir, "upsert_record_store")
    store = _open_store(spark, input_dir, folder)
    load_results = store.load(
        read_final_records(spark, input_dir),
        store.pending(read_table(spark, input_dir, "crawl_runs")),
    )
    with publish(spark, folder, "loads") as loads_dir:
        write_json(load_results, f"{loads_dir}/report")
    return store.read()


def store_load_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each run's dataset into the record table, and return the load result or failure reason per run.

    The CSV ``datasets`` are published first, so they remain valid even if a load fails.
    """
    folder = get_job_folder(spark, output_dir, "store_load_report")
    final_records = read_numbered_records(spark, input_dir)
    with publish(spark, folder, "datasets") as datasets_dir:
        write_csv_per_run(final_records, f"{datasets_dir}/dataset")
    store = _open_store(spark, input_dir, folder)
    load_results = store.load(final_records, read_table(spark, input_dir, "crawl_runs"))
    with publish(spark, folder, "loads") as loads_dir:
        write_json_per_run(load_results, f"{loads_dir}/report")
    return load_results.drop("is_settled")


def load_lacking_sources(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Load each run's missing sources into the record table, skipping any that are currently unreadable.

    Safe to call repeatedly with the same ``output_dir``: while one source is down the other is loaded, and once it
    recovers the runs are completed. The records match ``partial_run_dataset``. Rows of an already loaded (run, source)
    pair are not read again. Each call's load is atomic per run; if it fails, earlier loads are preserved and the
    next call retries.

    Returns a row per run and source, as in ``RecordStore.load_sources``. The report in ``loads`` adds each ``error``.
    """
    folder = get_job_folder(spark, output_dir, "load_lacking_sources")
    store = _open_store(spark, input_dir, folder)
    runs = options.apply(read_table(spark, input_dir, "crawl_runs"))
    sources_by_run = get_sources_by_run(runs)
    ingest_result = ingest_deliveries(
        spark, input_dir, runs, store.lacking(sources_by_run)
    )
    load_results = store.load_sources(
        keep_first(ingest_result.checked.filter(is_valid())),
        runs,
        sources_by_run,
        ingest_result.failed_sources,
    )
    for source, error in ingest_result.failed_sources.items():
        is_unreadable = (col("source") == source) & (col("status") == "unreadable")
        load_results = load_results.withColumn(
            "error", when(is_unreadable, error).otherwise(col("error"))
        )
    with publish(spark, folder, "loads") as loads_dir:
        write_json_per_run(load_results, f"{loads_dir}/report")
    return load_results.drop("error")


def backfill_failed_loads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    failed_runs: Sequence[int] | None = None,
) -> DataFrame:
    """Backfill the schema-compatible records of failed loads as if loaded in run order, and return the changed rows.

    Values from later runs are preserved; ``action`` is 'inserted', 'updated' or 'backdated'. The job is idempotent.

    ``store_dir`` is the ``records`` folder of an existing table; if omitted, one is built as in
    ``upsert_record_store``. ``failed_runs`` defaults to all runs missing from the table. Records that violate its
    schema are published as ``set_aside``, with their reasons.
    """
    folder = get_job_folder(spark, output_dir, "backfill_failed_loads")
    runs = read_table(spark, input_dir, "crawl_runs")
    final_records = read_final_records(spark, input_dir).select(
        *DEDUP_KEY, *CANONICAL_COLUMNS
    )
    if store_dir is None:
        store = _open_store(spark, input_dir, folder)
        final_records = stage(final_records)
        store.load(final_records, runs)
    else:
        store = _open_existing_store(spark, store_dir)
    backfill_runs = (
        store.pending(runs)
        if failed_runs is None
        else runs.filter(col("run_id").isin(list(failed_runs)))
    )
    backfill_records = stage(
        join_runs(final_records, backfill_runs, "left_semi").withColumn(
            "reasons", storing.schema_violations()
        )
    )
    with publish(spark, folder, "repairs") as repairs_dir:
        write_table(backfill_records.filter(~is_valid()), f"{repairs_dir}/set_aside")
    return store.backfill(backfill_records.filter(is_valid()), runs)


def withdraw_runs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    bad_runs: Sequence[int] | None = None,
) -> DataFrame:
    """Roll back bad runs from the record table, and return the changed rows.

    The rollback is atomic and idempotent, and leaves the table as if the runs had never been loaded. A record seen
    only in those runs is 'removed', one last seen in them is 'reverted' to its previous values, and one that was only
    first seen in them is 'postdated'. Once its input is fixed, a withdrawn run can be loaded like a new one.

    ``store_dir`` is the ``records`` folder of an existing table, and requires ``bad_runs``. If it is omitted, a table
    is built as in ``upsert_record_store``, and ``bad_runs`` defaults to the last loaded run. The changed rows are
    published as ``withdrawals``.
    """
    folder = get_job_folder(spark, output_dir, "withdraw_runs")
    if store_dir is None:
        store = _open_store(spark, input_dir, folder)
        store.load(
            read_final_records(spark, input_dir),
            store.pending(read_table(spark, input_dir, "crawl_runs")),
        )
    elif bad_runs is None:
        raise ValueError("Name the bad_runs to withdraw from an existing table")
    else:
        store = _open_existing_store(spark, store_dir)
    changed_rows = store.withdraw(
        store.loaded_runs[-1:] if bad_runs is None else bad_runs
    )
    with publish(spark, folder, "withdrawals") as withdrawals_dir:
        return write_table(changed_rows, f"{withdrawals_dir}/changed")


def import_into_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    imported_at: datetime = DEFAULT_IMPORT_TIME,
) -> DataFrame:
    """Upsert the imported records into the record table, and return it with the action taken on each row.

    Only valid records that fit the table's schema are imported. They are not cleaned, and are deduplicated by
    fingerprint, keeping the lowest ``row_id``.

    Publishes the merged ``stored_records.parquet``, the ``rejected`` rows with their reasons, and a
    ``report``.
    """
    imported = read_table(spark, input_dir, "imported_records").withColumn(
        "fingerprint", fingerprint()
    )
    validated = storing.with_schema_violations(
        with_computed_columns(imported, reasons=reasons())
    )
    incoming = storing.to_table_schema(
        first_per_group(validated.filter(is_valid()), ["fingerprint"], ["row_id"]),
        lit(imported_at),
    )
    merged = storing.upsert(
        read_if_present(spark, input_dir, "stored_records"), incoming
    )
    with publish(spark, output_dir, "import_into_store") as folder:
        table, _ = run_concurrently(
            spark,
            lambda: write_table(merged, f"{folder}/stored_records.parquet"),
            lambda: write_table(validated.filter(~is_valid()), f"{folder}/rejected"),
        )
        action_counts = [
            count_if(col("action") == action).alias(action)
            for action in ("inserted", "updated", "kept")
        ]
        write_json(table.agg(*action_counts), f"{folder}/report")
    return table


def stale_stored_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the stored records that no run delivered, with their age in days, as candidates for removal.

    ``url_still_listed`` suggests that a book was only renamed.
    """
    latest_start_us = (
        read_table(spark, input_dir, "crawl_runs")
        .agg(F.max(unix_micros("started_at")))
        .first()[0]
    )
    return storing.find_stale_rows(
        read_table(spark, input_dir, "stored_records"),
        read_valid_records(spark, input_dir),
        latest_start_us,
    )


def rekey_record_store(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate outdated record keys to the current fingerprint, keeping the most recently seen row on a collision.

    Returns the rekeyed rows, and publishes the full table as ``stored_records.parquet``.
    """
    table = materialize(storing.rekey(read_table(spark, input_dir, "stored_records")))
    with publish(spark, output_dir, "rekey_record_store") as folder:
        table.select(STORED_COLUMNS).write.parquet(f"{folder}/stored_records.parquet")
    return table.filter(size("old_keys") > 0)
