"""Streaming jobs that look up historical keys in their own output tables to keep streaming state bounded."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp

from shelfsift.operators.duplicates import DEDUP_KEY, keep_first
from shelfsift.operators.politeness import (
    RESERVATION_SCHEMA,
    RUN_HOST_KEY,
    last_reservations,
    reserve_slots,
)
from shelfsift.operators.skew import filter_by_keys
from shelfsift.operators.validation import is_valid, with_evidence
from shelfsift.plans.inputs import stream_validated_records
from shelfsift.schemas import LISTED_RECORD_COLUMNS, get_schema_ddl
from shelfsift.sources.buckets import BucketedTable
from shelfsift.sources.state import read_state
from shelfsift.sources.tables import read_if_present, stream_table
from shelfsift.sources.versions import ChangeTable, Version
from shelfsift.streaming.ingest import ANNOUNCED
from shelfsift.streaming.sinks import for_each_batch, table_like, thinned
from shelfsift.workspace import (
    create_file,
    get_job_folder,
    materialize,
    read_file,
    run_concurrently,
    write_table,
)

_SPAN = "_SPAN"


class Ledger(ChangeTable):
    """An append-only table with unique keys. The first key column is numeric and mostly increasing.

    Each commit stores that column's min and max, so lookups skip commits that cannot contain the requested keys.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self._keys, self._spans = list(keys), {}

    def within(self, least: int, greatest: int) -> DataFrame:
        """Return the rows whose first key column is between ``least`` and ``greatest``, inclusive."""
        for version in set(self.versions) - self._spans.keys():
            self._spans[version] = json.loads(
                read_file(self.spark, f"{version.path}/{_SPAN}")
            )
        key_ranges = (
            (version, *key_range)
            for version, key_range in self._spans.items()
            if key_range
        )
        overlapping_versions = [
            version
            for version, low, high in key_ranges
            if low <= greatest and least <= high
        ]
        return self.rows_of(sorted(overlapping_versions)).filter(
            col(self._keys[0]).between(least, greatest)
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table yet. ``df`` must be materialized."""
        if not (key_range := self._span_of(df)) or not self.versions:
            return df
        existing_keys = filter_by_keys(
            self.within(*key_range).select(self._keys), df, self._keys
        )
        return df.join(existing_keys, self._keys, "left_anti").select(df.columns)

    def _span_of(self, df: DataFrame) -> list[int]:
        min_key, max_key = df.agg(F.min(self._keys[0]), F.max(self._keys[0])).first()
        return [] if min_key is None else [min_key, max_key]

    def _save(self, df: DataFrame, version: Version) -> None:
        create_file(
            self.spark,
            f"{version.path}/{_SPAN}",
            json.dumps(self._span_of(write_table(df, version.path))),
        )


def stream_run_dedup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate valid records by run and fingerprint, keeping the first to arrive.

    Each row is written once to ``records``, ``duplicates`` or ``rejected``, however late it arrives. Crawl order
    breaks ties within a batch. The stream is stateless: each batch looks up its keys in the commits of ``records``
    that cover its runs. Returns the deduplicated records with their ``duplicates`` count.
    """
    folder = get_job_folder(spark, output_dir, "stream_run_dedup")
    validated_df = with_evidence(stream_validated_records(spark, input_dir))
    projected_df = validated_df.select(LISTED_RECORD_COLUMNS)
    records = Ledger(
        spark, f"{folder}/records", get_schema_ddl(projected_df), DEDUP_KEY
    )
    duplicates = table_like(projected_df, f"{folder}/duplicates")
    rejected = table_like(validated_df, f"{folder}/rejected")

    def deduplicate_and_commit(valid_df: DataFrame, label: str) -> None:
        # On replay, commit returns the rows originally written for the batch, which keeps both tables consistent.
        committed_df = records.commit(
            records.unseen(materialize(keep_first(valid_df))), label
        )
        duplicates.commit(valid_df.exceptAll(committed_df), label)

    def route_batch(batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            spark,
            lambda: deduplicate_and_commit(
                batch_df.filter(is_valid()).select(LISTED_RECORD_COLUMNS), label
            ),
            lambda: rejected.commit(
                batch_df.filter(~is_valid()).hint("rebalance"), label
            ),
        )

    for_each_batch(validated_df, folder, route_batch)
    duplicate_counts = (
        duplicates.read().groupBy(DEDUP_KEY).agg(count("*").alias("duplicates"))
    )
    output_df = records.read().select(
        *DEDUP_KEY, "source", "site_id", "record_id", "name_or_title"
    )
    return output_df.join(duplicate_counts, DEDUP_KEY, "left").fillna(0, ["duplicates"])


def stream_first_sightings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    memory: str = "14 days",
) -> DataFrame:
    """Emit each valid fingerprint once, like ``stream_new_fingerprints``, but with bounded state.

    The state store retains a fingerprint for about twice ``memory`` after arrival and drops duplicates in that period.
    Remaining rows are anti-joined against ``records``, which is seeded from the saved state and bucketed by
    fingerprint. The watermark uses arrival time, so no row is dropped as late data.
    """
    folder = get_job_folder(spark, output_dir, "stream_first_sightings")
    valid_df = (
        stream_validated_records(spark, input_dir).filter(is_valid()).select(ANNOUNCED)
    )
    records = BucketedTable(
        spark,
        f"{folder}/records",
        get_schema_ddl(valid_df),
        "fingerprint",
        merge=lambda df: df,
    )
    if not records.versions:
        saved_fingerprints = materialize(
            read_state(spark, input_dir, state_dir).select("fingerprint").distinct()
        )
        records.commit(
            records.read().unionByName(saved_fingerprints, allowMissingColumns=True),
            "initial",
        )

    def append_new_records(batch_df: DataFrame, label: str) -> None:
        if batch_size := batch_df.count():
            records.make_room(records.changes().count() + batch_size)
            existing_keys = records.changes().select("fingerprint").hint("merge")
            records.commit(
                records.dealt_alike(batch_df.select(ANNOUNCED)).join(
                    existing_keys, "fingerprint", "left_anti"
                ),
                label,
            )

    timestamped_df = thinned(valid_df, ["fingerprint"]).withColumn(
        "arrived_at", current_timestamp()
    )
    deduped_df = timestamped_df.withWatermark(
        "arrived_at", memory
    ).dropDuplicatesWithinWatermark(["fingerprint"])
    for_each_batch(deduped_df, folder, append_new_records)
    return records.read().filter(col("run_id").isNotNull())


def stream_slot_reservations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reserve the earliest start time for each request that respects its run's per-host delay.

    Requests are scheduled in arrival order, and by ``attempt_id`` within a batch. Slots are immutable and duplicate
    requests are ignored. Slots are appended to ``reservations``, and ``hosts`` stores the latest slot per host.
    State lives in a table because Spark's keyed state would send all of a hot host's rows in a batch to one task.
    """
    folder = get_job_folder(spark, output_dir, "stream_slot_reservations")
    requests = stream_table(spark, input_dir, "fetch_log").select(
        "attempt_id", *RUN_HOST_KEY, "requested_at"
    )
    reservations = Ledger(
        spark, f"{folder}/reservations", RESERVATION_SCHEMA, ["attempt_id"]
    )
    hosts = ChangeTable(
        spark,
        f"{folder}/hosts",
        get_schema_ddl(last_reservations(reservations.read())),
        last_reservations,
    )

    def schedule_batch(batch_df: DataFrame, label: str) -> None:
        pending_requests = materialize(
            reservations.unseen(materialize(batch_df.distinct()))
        )
        previous_slots = hosts.read(
            lambda df: filter_by_keys(df, pending_requests, RUN_HOST_KEY)
        )
        slots = reserve_slots(
            pending_requests,
            previous_slots,
            read_if_present(spark, input_dir, "crawl_runs"),
        )
        hosts.commit(last_reservations(reservations.commit(slots, label)), label)

    for_each_batch(requests, folder, schedule_batch)
    return reservations.read()
