"""The persistent record table, into which each run's dataset is upserted by fingerprint.

Each load is a single commit that writes only its own records, with metadata listing its run and sources. A later call
can therefore tell what is missing after a source outage. There are two ways to load during an outage:

- ``load`` keeps each run atomic. Data loaded during the outage is a *draft*: it is visible to readers, and once the
  source recovers it is replaced by the full run, or removed if that run is rejected. The outage has no lasting effect.
- ``load_sources`` permanently loads the available sources and adds the rest later. Nothing is processed twice.

A run whose dataset has grown can be reloaded with ``again``. Its new values overwrite its own earlier ones, but not
those of a later run. If it now violates the schema, it is rejected as usual and ``withdraw`` rolls back its earlier
loads. A reload writes only new or changed records, since the run's earlier commits remain active.
"""

import json
import logging
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    map_from_arrays,
    max_by,
    sha2,
    size,
    struct,
    to_json,
    try_element_at,
    unhex,
    unix_micros,
    when,
)

from shelfsift.errors import SPARK_ERRORS, headline
from shelfsift.operators.skew import filter_by_keys, join_runs
from shelfsift.operators.storing import (
    to_table_schema,
    merge_loads,
    schema_violations,
    diff_after_upsert,
    diff_after_rollback,
)
from shelfsift.schemas import (
    SOURCE_NAMES,
    STORED_COLUMNS,
    STORED_TYPES,
    TABLES,
    VERSION_COLUMN,
)
from shelfsift.sources.buckets import BucketedTable
from shelfsift.sources.tables import create_empty_df, create_local_df
from shelfsift.sources.versions import MERGED
from shelfsift.workspace import ZSTD_WRITE_OPTIONS, materialize, stage

log = logging.getLogger(__name__)

LOAD_SCHEMA = (
    "run_id bigint, status string, offered bigint, inserted bigint, updated bigint, stored_rows bigint, error string, "
    "is_settled boolean"
)
SOURCE_LOAD_SCHEMA = "run_id bigint, source string, status string, inserted bigint, updated bigint, stored_rows bigint, error string"

_INITIAL_LABEL = "initial"
_RUN_LABEL_PREFIX = "run-"
_COLUMNS = [*STORED_COLUMNS, "first_run", "last_run"]
_SCHEMA = f"{TABLES['stored_records']}, first_run bigint, last_run bigint, draft string"

# Up to this many runs, each commit rescans the materialized records. Beyond that, they are staged partitioned by run.
_MAX_RESCANS = 6

# Between two loads of the same run, the later commit wins. Within a compacted version, that is the draft.
_merge_commits = partial(merge_loads, ties=(VERSION_COLUMN, "draft"))


@dataclass
class LoadMetadata:
    """Metadata for one commit: the ``sources`` loaded for a run and the labels of the loads it ``replaces``.

    ``missing`` lists the run's sources that are still not loaded after the commit. Counts are per source.
    """

    run_id: int
    sources: list[str]
    missing: list[str]
    is_draft: bool = False
    replaces: list[str] = field(default_factory=list)
    offered: dict[str, int] = field(default_factory=dict)
    inserted: dict[str, int] = field(default_factory=dict)
    rows_before: int = 0

    @property
    def rows_after(self) -> int:
        """The table's row count after the load."""
        return self.rows_before + sum(self.inserted.values())


@dataclass
class _LoadAttempt:
    """One attempt to load a run. ``is_refused`` marks a non-retryable rejection; other errors may be transient."""

    load: LoadMetadata
    is_loaded: bool = False
    is_refused: bool = False
    error: str | None = None


class RecordStore:
    """A record table that tracks each row's first and last run, so its contents do not depend on load order.

    Rows are bucketed by fingerprint. A load shuffles only its own records and scans only the table's keys.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ) -> None:
        """Open the table at ``path``. If it is missing, the first write or ``read`` creates it from ``initial``."""
        self._table = BucketedTable(
            spark, path, _SCHEMA, "fingerprint", self._compacted
        )
        self._nothing = create_empty_df(spark, _SCHEMA)
        self._initial = (
            self._nothing
            if initial is None
            else self._nothing.unionByName(initial, True)
        )
        self._loads: dict[str, LoadMetadata] = {}
        self._withdrawn_at: dict[int, int] = {}
        for version in self._table.versions:
            if version.label.startswith(_RUN_LABEL_PREFIX):
                self._remember(
                    version.label,
                    LoadMetadata(**json.loads(self._table.note_of(version))),
                )
            elif version.label == MERGED and (metadata := self._table.note_of(version)):
                self._forget(json.loads(metadata)["withdrawn_runs"], version.number)

    @property
    def loaded_runs(self) -> list[int]:
        """The sorted IDs of runs with at least one source loaded, either as a draft or permanently."""
        return sorted({load.run_id for load in self._loads.values()})

    def read(self) -> DataFrame:
        """Return one row per fingerprint, as of the latest commit."""
        return _merge_commits(self._in_force(self._created().changes())).select(
            STORED_COLUMNS
        )

    def pending(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the runs that have not been fully applied."""
        applied_run_ids = [
            load.run_id
            for load in self._loads.values()
            if not load.missing and not load.is_draft
        ]
        return df.filter(~col("run_id").isin(applied_run_ids))

    def lacking(
        self, sources_by_run: Mapping[int, Sequence[str]]
    ) -> dict[int, list[str]]:
        """Return each run's requested sources that are not yet permanently loaded."""
        return {
            run_id: self._planned(run_id, sources, (), False).sources
            for run_id, sources in sources_by_run.items()
        }

    def load(
        self,
        final_df: DataFrame,
        runs_df: DataFrame,
        disabled_run_ids: Collection[int] = (),
        sources_by_run: Mapping[int, Sequence[str]] | None = None,
        unreadable: Collection[str] = (),
        again: bool = False,
        is_materialized: bool = False,
    ) -> DataFrame:
        """Atomically upsert each unapplied run's records from ``final_df``, in order, and return a status row per run.

        A run with a price that violates the schema is marked 'failed' and skipped. Any other error fails the run and
        leaves later runs 'pending', so the next call resumes there. Runs in ``disabled_run_ids`` are only reported.

        A run is 'partial' if any of its sources in ``sources_by_run`` (all by default) is ``unreadable``. That run and
        all later ones are loaded as drafts. ``is_settled`` is true if a retry could not change the run's outcome.

        With ``again``, applied runs are reloaded and counted as if loaded for the first time. A run that is now
        rejected is rolled back; otherwise it retains every record it has permanently loaded.

        Set ``is_materialized`` if ``final_df`` is already materialized, to skip staging when only a few runs are loaded.
        """
        run_ids = sorted(row["run_id"] for row in runs_df.select("run_id").collect())
        attempts, is_draft = {}, False
        for run_id in (run_id for run_id in run_ids if run_id not in disabled_run_ids):
            sources = SOURCE_NAMES if sources_by_run is None else sources_by_run[run_id]
            is_draft = is_draft or bool(
                self._planned(run_id, sources, unreadable, False, again).missing
            )
            attempts[run_id] = _LoadAttempt(
                self._planned(run_id, sources, unreadable, is_draft, again)
            )
        total_rows = self._take_turns(
            final_df, runs_df, list(attempts.values()), again, is_materialized
        )

        def build_status_row(run_id: int) -> tuple:
            later_row_counts = (
                load.rows_before
                for load in self._loads.values()
                if load.run_id > run_id
            )
            attempt = attempts.get(run_id)
            run_loads = list(self._loads_of(run_id).values())
            row_count = min(later_row_counts, default=total_rows)
            if attempt is None:
                return run_id, "disabled", 0, None, None, row_count, None, True
            if attempt.load.sources and not attempt.is_loaded:
                status = "failed" if attempt.error else "pending"
                is_settled = attempt.is_refused and not attempt.load.is_draft
                return (
                    run_id,
                    status,
                    sum(attempt.load.offered.values()),
                    None,
                    None,
                    row_count,
                    attempt.error,
                    is_settled,
                )
            incoming_count = sum(sum(load.offered.values()) for load in run_loads)
            inserted_count = sum(sum(load.inserted.values()) for load in run_loads)
            status = "partial" if attempt.load.missing else "success"
            row_count = run_loads[-1].rows_after if run_loads else row_count
            return (
                run_id,
                status,
                incoming_count,
                inserted_count,
                incoming_count - inserted_count,
                row_count,
                None,
                not attempt.load.is_draft,
            )

        return create_local_df(
            final_df.sparkSession, LOAD_SCHEMA, list(map(build_status_row, run_ids))
        )

    def load_sources(
        self,
        final_df: DataFrame,
        runs_df: DataFrame,
        sources_by_run: Mapping[int, Sequence[str]],
        unreadable: Collection[str] = (),
    ) -> DataFrame:
        """For each run, atomically upsert the requested sources that are readable and not yet permanently loaded.

        Returns one row per run and requested source, with status 'already_loaded', 'unreadable', 'failed', 'loaded', or
        'pending' if an earlier load hit a transient error. ``stored_rows`` is the row count after the run's attempt.
        """
        attempts = [
            _LoadAttempt(
                self._planned(run_id, sources_by_run[run_id], unreadable, False)
            )
            for run_id in sorted(sources_by_run)
        ]
        self._take_turns(final_df, runs_df, attempts)

        def get_source_result(attempt: _LoadAttempt, source: str) -> tuple:
            load = attempt.load
            row_count = load.rows_after if attempt.is_loaded else load.rows_before
            if source not in load.sources:
                return (
                    "unreadable" if source in load.missing else "already_loaded",
                    None,
                    None,
                    row_count,
                    None,
                )
            if not attempt.is_loaded:
                return (
                    "failed" if attempt.error else "pending",
                    None,
                    None,
                    row_count,
                    attempt.error,
                )
            return (
                "loaded",
                load.inserted[source],
                load.offered[source] - load.inserted[source],
                row_count,
                None,
            )

        status_rows = [
            (attempt.load.run_id, name, *get_source_result(attempt, name))
            for attempt in attempts
            for name in sources_by_run[attempt.load.run_id]
        ]
        return create_local_df(final_df.sparkSession, SOURCE_LOAD_SCHEMA, status_rows)

    def backfill(self, final_df: DataFrame, runs_df: DataFrame) -> DataFrame:
        """Backfill schema-valid records that their runs missed, in a single commit. Returns the changed rows."""
        # Commit the rows unmerged so that each run can still be rolled back.
        late_df = materialize(_to_store_rows(final_df, runs_df).select(_COLUMNS))
        affected_df = filter_by_keys(
            self._in_force(self._created().changes()), late_df, ["fingerprint"]
        )
        before_df = materialize(_merge_commits(affected_df))
        combined_df = before_df.withColumn("is_late", lit(False)).unionByName(
            late_df.withColumn("is_late", lit(True))
        )
        changed_df = materialize(
            diff_after_upsert(before_df, merge_loads(combined_df, ties=["is_late"]))
        )
        if not changed_df.isEmpty():
            self._table.commit(
                _with_draft_label(late_df, None), f"repair-{len(self._table.versions)}"
            )
        return changed_df

    def withdraw(self, run_ids: Collection[int]) -> DataFrame:
        """Roll back all loads and backfills of the given runs in a single commit.

        Merged rows do not retain overwritten values, so the table is rebuilt from the other runs' commits, which
        reads and shuffles all of them once. The runs become ``pending`` again and can be reloaded.
        Returns the result of ``diff_after_rollback``.
        """
        before_df = self.read()
        history_df = self._table.history()
        rollback_versions = self._withdrawn_at | dict.fromkeys(
            run_ids, self._table.versions[-1].number
        )
        affected_df = self._in_force(
            _exclude_withdrawn_rows(history_df, self._withdrawn_at)
        ).filter(col("last_run").isin(*run_ids))
        if set(run_ids).isdisjoint(self.loaded_runs) and affected_df.isEmpty():
            return diff_after_rollback(self._nothing, self._nothing)
        metadata = json.dumps({"withdrawn_runs": sorted(run_ids)})
        self._table.write_merged(
            self._compacted(_exclude_withdrawn_rows(history_df, rollback_versions)),
            metadata,
        )
        self._forget(run_ids, self._table.versions[-1].number)
        return diff_after_rollback(before_df, self.read())

    def first_holders(
        self,
        incoming_df: DataFrame,
        excluded_drafts: Collection[str] = (),
        anew: Collection[int] = (),
    ) -> DataFrame:
        """Return the ``count`` of fingerprints first introduced by each ``run_id`` and ``source`` in ``incoming_df``.

        Fingerprints already in the table, ignoring ``excluded_drafts``, are counted under null keys. Those loaded only
        by the runs in ``anew`` can be counted as new again.
        """
        incoming_keys_df = incoming_df.select(
            "fingerprint", struct("run_id", "source").alias("holder")
        )
        stored_df = self._initial
        if self._table.versions:
            stored_df = self._in_force(self._table.changes(), excluded_drafts)
            incoming_keys_df = self._table.dealt_alike(incoming_keys_df)
        is_known = ~col("first_run").isin(*anew).eqNullSafe(True) if anew else lit(True)
        known_df = stored_df.groupBy("fingerprint").agg(
            F.max(when(is_known, True)).alias("known")
        )
        first_seen_df = incoming_keys_df.groupBy("fingerprint").agg(
            F.min("holder").alias("holder")
        )
        origins_df = known_df.join(first_seen_df, "fingerprint", "full").select(
            when(isnull("known"), col("holder"))
        )
        return (
            origins_df.toDF("holder").groupBy("holder.run_id", "holder.source").count()
        )

    def _planned(
        self,
        run_id: int,
        requested_sources: Sequence[str],
        unreadable: Collection[str],
        is_draft: bool,
        again: bool = False,
    ) -> LoadMetadata:
        """Plan the load for a run. A draft adds to the run's existing drafts; a permanent load replaces them.

        With ``again``, it also replaces every earlier load whose sources are all readable.
        """

        def is_replaced(load: LoadMetadata) -> bool:
            return (load.is_draft and not is_draft) or (
                again and set(load.sources).isdisjoint(unreadable)
            )

        run_loads = self._loads_of(run_id)
        replaced_labels = [
            label for label, load in run_loads.items() if is_replaced(load)
        ]
        loaded = {
            source
            for label, load in run_loads.items()
            if label not in replaced_labels
            for source in load.sources
        }
        unloaded = [source for source in requested_sources if source not in loaded]
        missing = [source for source in unloaded if source in unreadable]
        return LoadMetadata(
            run_id,
            [source for source in unloaded if source not in missing],
            missing,
            is_draft,
            replaced_labels,
        )

    def _take_turns(
        self,
        final_df: DataFrame,
        runs_df: DataFrame,
        attempts: list[_LoadAttempt],
        again: bool = False,
        is_materialized: bool = False,
    ) -> int:
        """Compute counts for all loads at once, commit them in order, and return the table's final row count."""
        pending = {
            attempt.load.run_id: attempt for attempt in attempts if attempt.load.sources
        }
        is_pending = matches_run_sources(
            {run_id: attempt.load.sources for run_id, attempt in pending.items()}
        )
        incoming_df = _to_store_rows(final_df.filter(is_pending), runs_df)
        if not is_materialized or len(pending) > _MAX_RESCANS:
            incoming_df = stage(incoming_df, "run_id", **ZSTD_WRITE_OPTIONS)
        incoming_counts = Counter()
        violation_counts = Counter()
        for row in (
            incoming_df.groupBy("run_id", "source")
            .agg(F.count("*"), count_if("is_misfit"))
            .collect()
        ):
            incoming_counts[row[:2]] = row[2]
            violation_counts[row["run_id"]] += row[3]
        if pending:
            self._table.expect(incoming_counts.total())
            self._created()
        for run_id, count in (+violation_counts).items():
            pending[run_id].is_refused = True
            pending[run_id].error = (
                f"{count} of its records have a price or rating that the record table cannot hold"
            )
        is_interrupted = again and not self._withdraw_refused(
            [pending[run_id] for run_id in +violation_counts]
        )
        valid_df = incoming_df.filter(~col("run_id").isin(*+violation_counts))
        replaced_labels = [
            label for attempt in pending.values() for label in attempt.load.replaces
        ]
        first_seen_counts_df = self.first_holders(
            valid_df, replaced_labels, anew=pending.keys() if again else ()
        )
        first_seen_counts = Counter(
            {row[:2]: row["count"] for row in first_seen_counts_df.collect()}
        )
        row_count = first_seen_counts[None, None]
        for attempt in attempts:
            load = attempt.load
            load.rows_before = row_count
            load.offered, load.inserted = (
                {source: counts[load.run_id, source] for source in load.sources}
                for counts in (incoming_counts, first_seen_counts)
            )
            if load.sources and not is_interrupted:
                try:
                    self._commit(attempt, incoming_df)
                except SPARK_ERRORS as error:
                    attempt.error, attempt.is_refused, is_interrupted = (
                        headline(error),
                        False,
                        True,
                    )
            if attempt.error:
                log.error("Run %s was not loaded: %s", load.run_id, attempt.error)
            row_count = load.rows_after if attempt.is_loaded else row_count
        return row_count

    def _withdraw_refused(self, rejected_attempts: list[_LoadAttempt]) -> bool:
        """Roll back the rejected runs' permanent loads. On error, mark their attempts retryable and return False."""
        permanent_run_ids = {
            load.run_id for load in self._loads.values() if not load.is_draft
        }
        attempts = {
            attempt.load.run_id: attempt
            for attempt in rejected_attempts
            if attempt.load.run_id in permanent_run_ids
        }
        try:
            if attempts:
                self.withdraw(list(attempts))
        except SPARK_ERRORS as error:
            for attempt in attempts.values():
                attempt.error, attempt.is_refused = headline(error), False
            return False
        for attempt in attempts.values():
            attempt.load.replaces = []
        return True

    def _commit(self, attempt: _LoadAttempt, incoming_df: DataFrame) -> None:
        """Commit an attempt's load. If it was rejected, commit only the removal of the run's drafts."""
        load, run_df = attempt.load, incoming_df.filter(
            col("run_id") == attempt.load.run_id
        )
        if attempt.is_refused:
            if not load.replaces:
                return
            load, run_df = (
                replace(load, sources=[], offered={}, inserted={}),
                self._nothing,
            )
        label = f"{_RUN_LABEL_PREFIX}{load.run_id}"
        if self._table.labelled(label):
            label = f"{label}.{len(self._table.versions)}"
        self._table.make_room(load.rows_after)
        if not load.is_draft and any(
            not self._loads[replaced_label].is_draft for replaced_label in load.replaces
        ):
            run_df = self._changed(run_df, load.run_id)
        self._table.commit(
            _with_draft_label(run_df, label if load.is_draft else None),
            label,
            json.dumps(asdict(load)),
        )
        self._remember(label, load)
        attempt.is_loaded = not attempt.is_refused

    def _changed(self, df: DataFrame, run_id: int) -> DataFrame:
        """Return the rows that are new or changed since the run last loaded them permanently. Compares only digests."""
        committed_df = self._table.changes().filter(
            (col("last_run") == run_id) & isnull("draft")
        )
        stored_digests_df = committed_df.groupBy("fingerprint").agg(
            max_by(_digest(), VERSION_COLUMN).alias("held")
        )
        incoming_digests_df = self._table.dealt_alike(
            df.select("fingerprint", _digest().alias("offered"))
        )
        changed_df = incoming_digests_df.join(
            stored_digests_df, "fingerprint", "left"
        ).filter(~col("offered").eqNullSafe(col("held")))
        return filter_by_keys(df, changed_df, ["fingerprint"])

    def _remember(self, label: str, load: LoadMetadata) -> None:
        self._loads = {
            prior_label: prior_load
            for prior_label, prior_load in self._loads.items()
            if prior_label not in load.replaces
        }
        if load.sources:
            self._loads[label] = load

    def _forget(self, run_ids: Collection[int], version: int) -> None:
        self._loads = {
            label: load
            for label, load in self._loads.items()
            if load.run_id not in run_ids
        }
        self._withdrawn_at |= dict.fromkeys(run_ids, version)

    def _loads_of(self, run_id: int) -> dict[str, LoadMetadata]:
        return {
            label: load for label, load in self._loads.items() if load.run_id == run_id
        }

    def _in_force(
        self, changes_df: DataFrame, excluded_drafts: Collection[str] = ()
    ) -> DataFrame:
        active_drafts = [
            label
            for label, load in self._loads.items()
            if load.is_draft and label not in excluded_drafts
        ]
        return changes_df.filter(
            col("draft").isNull() | col("draft").isin(active_drafts)
        )

    def _compacted(self, changes_df: DataFrame) -> DataFrame:
        # Keep each draft separate so that it can still be removed.
        return _merge_commits(self._in_force(changes_df), "draft")

    def _created(self) -> BucketedTable:
        if not self._table.versions:
            self._table.commit(self._initial, _INITIAL_LABEL)
        return self._table


def matches_run_sources(sources_by_run: Mapping[int, Sequence[str]]) -> Column:
    """Build a predicate that is true if a record's source is listed for its run."""
    predicate = lit(False)
    for name in sorted({name for names in sources_by_run.values() for name in names}):
        predicate |= (col("source") == name) & col("run_id").isin(
            [run_id for run_id in sources_by_run if name in sources_by_run[run_id]]
        )
    return predicate


def _exclude_withdrawn_rows(
    history_df: DataFrame, rollback_versions: Mapping[int, int]
) -> DataFrame:
    """Drop the rows that each rolled-back run committed at or before its rollback version."""
    run_ids, versions = (
        lit(list(values)).cast("array<bigint>")
        for values in (rollback_versions, rollback_versions.values())
    )
    rollback_version = try_element_at(map_from_arrays(run_ids, versions), "last_run")
    return history_df.filter(col(VERSION_COLUMN) > coalesce(rollback_version, lit(0)))


def _digest() -> Column:
    """Hash a row's values with SHA-256. Timestamps use epoch microseconds, as JSON would truncate to milliseconds."""
    values = (
        unix_micros(name) if STORED_TYPES.get(name) == "timestamp" else col(name)
        for name in _COLUMNS
        if name != "fingerprint"
    )
    return unhex(sha2(to_json(array(*(value.cast("string") for value in values))), 256))


def _with_draft_label(df: DataFrame, label: str | None) -> DataFrame:
    return df.select(*_COLUMNS, lit(label).cast("string").alias("draft"))


def _to_store_rows(final_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    joined_df = join_runs(final_df, runs_df.select("run_id", "started_at")).withColumn(
        "is_misfit", size(schema_violations()) > 0
    )
    lineage_columns = {"first_run": col("run_id"), "last_run": col("run_id")}
    return (
        to_table_schema(joined_df, col("started_at"))
        .withColumns(lineage_columns)
        .select(*_COLUMNS, "is_misfit", "run_id")
    )
