"""Scheduled end-to-end jobs that write the dataset, new records, record table, report and state, in that order.

Each step is committed before the next begins, under the job's folder: ``datasets`` (as in ``final_dataset``, with
``new_records/run_id=N``), the ``records`` table, ``reports`` and ``states``. The table is therefore never ahead of the
files, nor the state ahead of the new records. A failed load is recorded in the report and does not abort the job.

Each site has its own state, which is replaced only by a crawl with no failed pages and no page cap. A record is new if
it was in no site's state before its run. ``use_state`` and ``use_store`` enable state tracking and the table load; by
default both are disabled for runs with a page cap.

Processing is incremental: a call handles only the runs after the last finished one, which ``progress`` records along
with its state. It neither reads earlier runs' rows nor modifies their files; ``sources.versions.get_latest_run_paths``
locates each run's files. If a source is unreadable or a load fails with a potentially transient error, the call
publishes its partial output but does not mark its runs as finished. The next call retries them, with the same result
as if nothing had failed. A trial call, whose own arguments disable both steps, marks no run as finished either.

- ``max_runs`` limits the number of runs per call.
- ``redo_from`` rewinds to the call that processed that run and reprocesses from there. If rows were only added, the
  files, reports, state and record table end up as if they had arrived on time, even if one makes its run's load fail.
  If rows were deleted, first roll the run back from the table with ``withdraw_runs``.
- ``catch_up`` first finds finished runs with late-arriving rows, as ``reopen_late_runs`` does, and reprocesses them.
- ``state_dir`` is a published ``state`` folder to resume from instead, such as one from another output folder.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shelfsift.operators import incremental, reports
from shelfsift.operators.duplicates import DEDUP_KEY
from shelfsift.operators.incremental import CHANGE_COUNT_COLUMNS
from shelfsift.operators.kinds import union_all
from shelfsift.operators.parsers import PageParser, sources_with_parser
from shelfsift.operators.profiling import build_quality_profiles
from shelfsift.operators.validation import is_valid
from shelfsift.plans.harvest import (
    CheckpointConfig,
    IngestResult,
    ingest_deliveries,
    ingest_from_checkpoints,
)
from shelfsift.plans.inputs import read_failed_pages
from shelfsift.schemas import CRAWL_KEY
from shelfsift.settings import RunOptions, is_capped, get_sources_by_run
from shelfsift.sources.arrivals import ArrivalTracker
from shelfsift.sources.cursor import Cursor, Progress
from shelfsift.sources.database import load_into_database
from shelfsift.sources.exports import (
    write_json_per_run,
    write_new_records,
    write_report,
)
from shelfsift.sources.holdings import reconcile_output_counts
from shelfsift.sources.partner import partner_source
from shelfsift.sources.record_store import RecordStore
from shelfsift.sources.registry import RecordSource
from shelfsift.sources.state import read_state, write_state
from shelfsift.sources.tables import filter_by_runs, read_if_present, read_table
from shelfsift.sources.versions import publish
from shelfsift.workspace import (
    ZSTD_WRITE_OPTIONS,
    get_job_folder,
    materialize,
    qualify_path,
    run_concurrently,
    stage,
)

# Tables that can receive late-arriving rows after a run has ended, by scheduled job.
_TRACKED_TABLES_BY_JOB = {
    "delivered_run": ("raw_books", "raw_quotes", "fetch_log"),
    "complete_run": ("page_captures",),
}


@dataclass(frozen=True)
class _PendingRuns:
    """The ``runs`` to process in one call (with the step flags as columns), their IDs, and the starting cursor."""

    runs: DataFrame
    run_ids: list[int]
    after: Cursor


@dataclass(frozen=True)
class _RunContext:
    """The paths and arguments of one call, and the report columns to place first in its summary."""

    spark: SparkSession
    input_dir: str
    folder: str
    options: RunOptions
    switches: dict[str, bool | None]
    database_url: str | None
    shown_first: tuple[str, ...] = ()
    extra_sources: Sequence[RecordSource] = ()

    def go_on(
        self,
        ingest: Callable[[_PendingRuns], IngestResult],
        state_dir: str | None,
        max_runs: int | None,
        redo_from: int | None,
        catch_up: bool,
    ) -> DataFrame:
        """Process the pending runs and return the summaries of all runs so far; a trial call returns only its own."""
        if catch_up and state_dir:
            raise ValueError(
                "catch_up goes back to the job's own states, so it cannot go on from a state_dir"
            )
        if max_runs is not None and max_runs < 1:
            raise ValueError(f"max_runs must be at least 1, not {max_runs}")
        flag_columns = {
            name: ~is_capped() if value is None else lit(value)
            for name, value in self.switches.items()
        }
        runs = self.options.apply(
            read_table(self.spark, self.input_dir, "crawl_runs")
        ).withColumns(flag_columns)
        is_trial = not any(
            self.options.max_pages is None if enabled is None else enabled
            for enabled in self.switches.values()
        )
        if catch_up and not is_trial:
            _create_arrival_tracker(self.spark, self.folder, self.extra_sources).reopen(
                self.input_dir
            )
        progress = _progress(self.spark, self.folder)
        if redo_from is not None and not is_trial:
            progress.rewind(redo_from)
        cursor = progress.cursor(
            state_dir and qualify_path(self.spark, state_dir), redo_from
        )
        run_ids = sorted(filter(cursor.is_before, get_sources_by_run(runs)))[:max_runs]
        if (
            not run_ids
            and not is_trial
            and (summaries := progress.summaries()) is not None
        ):
            return summaries
        pending = _PendingRuns(filter_by_runs(runs, run_ids), run_ids, cursor)
        run_reports, cursor = self._finish(pending, ingest(pending))
        change_columns = [
            f"incremental.{name}" for name in ("sites_published", *CHANGE_COUNT_COLUMNS)
        ]
        load_columns = [
            f"load.{name}" for name in ("status", "inserted", "updated", "stored_rows")
        ]
        summary_columns = [
            "run_id",
            *self.shown_first,
            "totals.*",
            "failed_pages",
            "had_failures",
            *change_columns,
            *load_columns,
            "succeeded",
        ]
        return (
            run_reports.select(summary_columns)
            if is_trial
            else progress.record(cursor, run_reports.select(summary_columns))
        )

    def _finish(
        self, pending: _PendingRuns, ingest_result: IngestResult
    ) -> tuple[DataFrame, Cursor]:
        """Run all steps after ingestion, and return the run reports and the cursor for the next call."""
        spark, runs = self.spark, pending.runs
        run_flags = runs.select("run_id", "use_state", "use_store").collect()
        stateful_run_ids = [run["run_id"] for run in run_flags if run["use_state"]]
        uses_state = col("run_id").isin(stateful_run_ids)
        with publish(spark, self.folder, "datasets") as folder:
            saved_state = read_state(
                spark, self.input_dir, pending.after.state_dir
            ).filter(lit(bool(stateful_run_ids)))
            outputs, state = run_concurrently(
                spark,
                lambda: ingest_result.write_records(folder, runs),
                lambda: stage(saved_state, **ZSTD_WRITE_OPTIONS),
            )
            error_listings = (
                outputs.listings.get(name)
                for name in (reports.FAILED_URLS, reports.UNPARSED_PAGES)
            )
            crawls_with_errors = union_all(
                pages.select(CRAWL_KEY) for pages in error_listings if pages is not None
            )
            final_records = outputs.final.filter(uses_state)
            schedule = materialize(
                incremental.build_site_schedule(
                    ingest_result.crawls.filter(uses_state), crawls_with_errors, runs
                )
            )
            valid_records = union_all(
                [final_records, outputs.duplicates.filter(uses_state)]
            )
            flagged_fingerprints = incremental.flag_known_fingerprints(
                valid_records, state, schedule, stateful_run_ids
            )
            change_bitmaps = stage(
                incremental.build_change_bitmaps(flagged_fingerprints)
            )
            new_records = incremental.filter_new_records(final_records, change_bitmaps)
            write_new_records(
                new_records, f"{folder}/new_records", stateful_run_ids, is_sorted=True
            )
        change_summary = incremental.summarize_changes(change_bitmaps, schedule, runs)
        reports_with_changes = reports.with_section(
            outputs.reports, "incremental", change_summary
        )
        disabled = [run["run_id"] for run in run_flags if not run["use_store"]]
        load_results, reports_with_profiles = run_concurrently(
            spark,
            lambda: self._load(outputs.final, runs, disabled, ingest_result),
            lambda: materialize(
                reports_with_changes.join(
                    build_quality_profiles(outputs.final, runs), "run_id"
                )
            ),
        )
        run_reports = materialize(
            reports.with_section(reports_with_profiles, "load", load_results)
        )
        with publish(spark, self.folder, "reports") as folder:
            write_report(run_reports, f"{folder}/report", **outputs.listings)
        can_advance_cursor = (
            bool(pending.run_ids)
            and not ingest_result.failed_sources
            and load_results.filter(~col("is_settled")).isEmpty()
        )
        cursor = (
            replace(pending.after, last_run=pending.run_ids[-1])
            if can_advance_cursor
            else pending.after
        )
        if stateful_run_ids:
            with publish(spark, self.folder, "states") as folder:
                state_dir = qualify_path(spark, f"{folder}/state")
                current_records = ingest_result.checked.filter(is_valid() & uses_state)
                write_state(
                    incremental.get_latest_site_states(
                        current_records, state, schedule
                    ),
                    state_dir,
                )
                cursor = (
                    replace(cursor, state_dir=state_dir)
                    if can_advance_cursor
                    else cursor
                )
                cursor.save(spark, state_dir)
        return run_reports, cursor

    def _load(
        self,
        final_records: DataFrame,
        runs: DataFrame,
        disabled: list[int],
        ingest_result: IngestResult,
    ) -> DataFrame:
        sources_by_run = get_sources_by_run(runs, ingest_result.sources)
        failed_sources = list(ingest_result.failed_sources)
        if self.database_url:
            has_failed_source = col("run_id").isin(
                [
                    run_id
                    for run_id in sources_by_run
                    if set(sources_by_run[run_id]) & set(failed_sources)
                ]
            )
            status = when(
                has_failed_source & (col("status") == "success"), "partial"
            ).otherwise(col("status"))
            load_results = load_into_database(
                final_records, runs, self.database_url, disabled
            )
            return load_results.withColumns(
                {"status": status, "stored_rows": lit(None).cast("bigint")}
            )
        initial_records = read_if_present(self.spark, self.input_dir, "stored_records")
        store = RecordStore(self.spark, f"{self.folder}/records", initial_records)
        return store.load(
            final_records,
            runs,
            disabled,
            sources_by_run,
            failed_sources,
            again=True,
            is_materialized=True,
        )


def _get_scheduled_job_folder(
    spark: SparkSession, output_dir: str | None, scheduled_job: str
) -> str:
    if scheduled_job not in _TRACKED_TABLES_BY_JOB:
        raise ValueError(
            f"scheduled_job must be one of {list(_TRACKED_TABLES_BY_JOB)}, not {scheduled_job!r}"
        )
    return get_job_folder(spark, output_dir, scheduled_job)


def _progress(spark: SparkSession, folder: str) -> Progress:
    return Progress(spark, f"{folder}/progress")


def _create_arrival_tracker(
    spark: SparkSession, folder: str, extra_sources: Sequence[RecordSource]
) -> ArrivalTracker:
    tables = _TRACKED_TABLES_BY_JOB[folder.rpartition("/")[2]]
    return ArrivalTracker(
        spark, f"{folder}/arrivals", tables, _progress(spark, folder), extra_sources
    )


def reopen_late_runs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scheduled_job: str = "delivered_run",
    extra_sources: Sequence[RecordSource] = (),
) -> DataFrame:
    """Find finished runs with late-arriving rows, and mark them as pending for the scheduled job's next call.

    Only files added since the last check are read. Returns, per run and tracked table, the ``status`` as in
    ``ArrivalTracker.reopen``, ``rows_handled``, ``rows_now``, and whether the run is pending (``is_due``).
    ``extra_sources`` are read in full and reported as tables named ``source:NAME``.
    """
    return _create_arrival_tracker(
        spark,
        _get_scheduled_job_folder(spark, output_dir, scheduled_job),
        extra_sources,
    ).reopen(input_dir)


def delivered_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: RunOptions = RunOptions(),
    use_state: bool | None = None,
    use_store: bool | None = None,
    state_dir: str | None = None,
    database_url: str | None = None,
    max_runs: int | None = None,
    redo_from: int | None = None,
    catch_up: bool = False,
    extra_sources: Sequence[RecordSource] = (),
) -> DataFrame:
    """Run the full pipeline on the raw records each pending run requested, taking failed pages from the fetch log.

    If ``database_url`` is set, records are loaded into that database instead of ``records``. Returns one summary row
    per run, including runs from earlier calls.

    ``extra_sources`` go through every step, including outage handling, in runs that request 'both' or their name.
    ``catch_up`` also detects their late-arriving rows, so adding a source reprocesses finished runs it has rows for.
    """

    def ingest(pending: _PendingRuns) -> IngestResult:
        ingest_result, failed_pages = run_concurrently(
            spark,
            lambda: ingest_deliveries(
                spark, input_dir, pending.runs, extra_sources=extra_sources
            ),
            lambda: read_failed_pages(spark, input_dir, pending.run_ids),
        )
        return replace(ingest_result, failed_pages=failed_pages)

    folder = get_job_folder(spark, output_dir, "delivered_run")
    step_flags = {"use_state": use_state, "use_store": use_store}
    context = _RunContext(
        spark,
        input_dir,
        folder,
        options,
        step_flags,
        database_url,
        extra_sources=extra_sources,
    )
    return context.go_on(ingest, state_dir, max_runs, redo_from, catch_up)


def partner_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_id: int = 1,
    catch_up: bool = False,
) -> DataFrame:
    """Call ``delivered_run`` with the partner feed as a third source for one run, writing to that job's folder.

    With ``catch_up``, the feed may arrive or gain rows after that run has finished.
    """
    return delivered_run(
        spark,
        input_dir,
        output_dir,
        catch_up=catch_up,
        extra_sources=[partner_source(run_id)],
    )


def delivered_backlog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: RunOptions = RunOptions(),
    max_runs: int = 4,
    catch_up: bool = False,
    extra_sources: Sequence[RecordSource] = (),
) -> DataFrame:
    """Process all pending runs of ``delivered_run`` in batches of ``max_runs``, writing to that job's folder.

    The outputs match those of a single call, but an interruption loses only one batch. Processing stops early at a
    batch that does not finish, for example when a source is down.
    """
    output_dir = output_dir or get_job_folder(spark, None, "delivered_backlog")
    folder = get_job_folder(spark, output_dir, "delivered_run")
    if catch_up:
        reopen_late_runs(spark, input_dir, output_dir, extra_sources=extra_sources)
    while True:
        previous_cursor = _progress(spark, folder).cursor()
        summaries = delivered_run(
            spark,
            input_dir,
            output_dir,
            options,
            max_runs=max_runs,
            extra_sources=extra_sources,
        )
        if _progress(spark, folder).cursor() == previous_cursor:
            return summaries


def complete_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: RunOptions = RunOptions(),
    use_state: bool | None = None,
    use_store: bool | None = None,
    state_dir: str | None = None,
    database_url: str | None = None,
    obey_robots: bool = True,
    resume: bool = True,
    save_checkpoints: bool = True,
    checkpoints_dir: str | None = None,
    parser: PageParser | None = None,
    max_runs: int | None = None,
    redo_from: int | None = None,
    catch_up: bool = False,
) -> DataFrame:
    """Run the full pipeline on each pending run's captured HTML, resuming from page checkpoints and obeying robots.txt.

    The records match ``resumed_run``, excluding the pages that ``robots_bound_crawl`` finds disallowed. The report
    lists the resumed crawls, the unparsed pages, and each failed page with the rule that blocked it, if any. If
    ``database_url`` is set, records are loaded into that database instead of ``records``. Returns one summary row per
    run, including runs from earlier calls.
    """

    def ingest(pending: _PendingRuns) -> IngestResult:
        resume_from = (checkpoints_dir or input_dir) if resume else None
        checkpoint_config = CheckpointConfig(
            resume_from, save_checkpoints, pending.after.later_runs()
        )
        return ingest_from_checkpoints(
            spark,
            input_dir,
            pending.runs,
            sources_with_parser(parser),
            checkpoint_config,
            obey_robots,
        )

    folder = get_job_folder(spark, output_dir, "complete_run")
    step_flags = {"use_state": use_state, "use_store": use_store}
    timing_columns = ("start_time", "end_time", "duration_seconds")
    context = _RunContext(
        spark, input_dir, folder, options, step_flags, database_url, timing_columns
    )
    return context.go_on(ingest, state_dir, max_runs, redo_from, catch_up)


def audit_finished_runs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scheduled_dir: str | None = None,
    scheduled_job: str = "delivered_run",
    from_run: int | None = None,
) -> DataFrame:
    """Reconcile the record counts in a scheduled job's output files with the counts it reported for each run.

    The job never revisits a finished run, so it would not detect a file that is later lost or corrupted. This audit
    counts each run's dataset, new records, rejected rows and duplicates, for all runs or starting at ``from_run``,
    without reading raw rows. If ``reconciles`` is false for a run, pass it as ``redo_from`` to rewrite its files.

    ``scheduled_dir`` is the job's ``output_dir``; if omitted, the job runs first. Returns the rows of
    ``reconcile_output_counts``, and publishes them in ``audits`` as one ``report`` per run.
    """
    folder = get_job_folder(spark, output_dir, "audit_finished_runs")
    audited_dir = _get_scheduled_job_folder(
        spark, scheduled_dir or folder, scheduled_job
    )
    if scheduled_dir is None:
        (complete_run if scheduled_job == "complete_run" else delivered_run)(
            spark, input_dir, folder
        )
    if (summaries := _progress(spark, audited_dir).summaries()) is None:
        raise ValueError(f"{scheduled_job} has published no run in {scheduled_dir}")
    selected_summaries = (
        summaries if from_run is None else summaries.filter(col("run_id") >= from_run)
    )
    reconciliation = materialize(
        reconcile_output_counts(audited_dir, selected_summaries)
    )
    with publish(spark, folder, "audits") as audits_dir:
        write_json_per_run(reconciliation, f"{audits_dir}/report")
    return reconciliation
