"""Audit and reconciliation jobs that track what happened to each run's raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    collect_list,
    lit,
    map_from_entries,
    sort_array,
    struct,
)

from shelfsift.operators import accounting, reports, tracing
from shelfsift.operators.duplicates import (
    DEDUP_KEY,
    keep_first,
    summarize_duplicate_groups,
)
from shelfsift.operators.incremental import count_changes, build_run_schedule
from shelfsift.operators.kinds import SOURCES, union_all
from shelfsift.operators.profiling import prepare_for_profiling, build_quality_profiles
from shelfsift.operators.validation import is_valid
from shelfsift.plans.inputs import (
    validate_each_source,
    read_validated_records,
    read_all_raw_records,
    read_failed_pages,
    read_raw_records,
    read_valid_records,
)
from shelfsift.schemas import CANONICAL_COLUMNS, LISTED_RECORD_COLUMNS, SOURCE_NAMES
from shelfsift.sources.exports import (
    write_json_per_run,
    write_report,
    read_exported_records,
    read_exported_run_sources,
)
from shelfsift.sources.state import read_state
from shelfsift.sources.tables import read_table
from shelfsift.sources.versions import publish
from shelfsift.workspace import materialize, run_concurrently, stage, write_table


def source_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each run's book, quote and total counts: every collected row is rejected, a duplicate or final."""
    return accounting.flatten_reconciliation(
        accounting.reconcile_runs(read_validated_records(spark, input_dir))
    )


def audit_output_folder(
    spark: SparkSession, input_dir: str, audited_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the actual record counts in a directory published by ``final_dataset`` against the raw rows.

    For each run, per source and in 'total', returns the number of rows ``collected``, written as rejected, duplicate
    and final, and ``unaccounted`` for. The audit does not rely on the directory's own report or modify its files.
    Publishes a ``report`` per run, in which ``reconciles`` is true only if all of the run's counts reconcile.
    """
    written = {
        "rejected_written": read_exported_run_sources(
            spark, f"{audited_dir}/rejected", is_csv=False
        ),
        "duplicates_written": read_exported_run_sources(
            spark, f"{audited_dir}/duplicates", is_csv=False
        ),
        "final_written": read_exported_run_sources(
            spark, f"{audited_dir}/dataset", is_csv=True
        ),
    }
    reconciliation = materialize(
        accounting.reconcile_outputs(
            read_all_raw_records(spark, input_dir), SOURCE_NAMES, **written
        )
    )
    source_entry = struct(
        "source", struct(*reconciliation.drop("run_id", "source").columns)
    )
    run_reports = reconciliation.groupBy("run_id").agg(
        lit(audited_dir).alias("folder"),
        map_from_entries(sort_array(collect_list(source_entry))).alias("counts"),
        bool_and("reconciles").alias("reconciles"),
    )
    with publish(spark, output_dir, "audit_output_folder") as publish_dir:
        write_json_per_run(run_reports, f"{publish_dir}/report")
    return reconciliation


def trace_output_faults(
    spark: SparkSession, input_dir: str, audited_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Identify every lost, altered or surplus record in a directory published by ``final_dataset``.

    Unlike ``audit_output_folder``, this cleans the raw rows again and compares the canonical columns, so it also
    detects discrepancies that cancel out in the counts. Row order is ignored and the audited files are not modified.
    Returns the result of ``count_output_discrepancies``, which is empty if the output is correct. Publishes that
    result as ``faults``, and a ``report`` of totals for each run with discrepancies.
    """
    outputs = (tracing.DATASET, tracing.DUPLICATES, tracing.REJECTED)
    written = {
        name: read_exported_records(
            spark, f"{audited_dir}/{name}", name == tracing.DATASET
        )
        for name in outputs
    }
    with publish(spark, output_dir, "trace_output_faults") as publish_dir:
        discrepancies = write_table(
            tracing.count_output_discrepancies(
                read_validated_records(spark, input_dir), **written
            ),
            f"{publish_dir}/faults",
        )
        totals = discrepancies.groupBy("run_id").agg(
            *(F.sum(name).alias(name) for name in tracing.DISCREPANCY_TYPES)
        )
        write_json_per_run(
            totals.withColumn("folder", lit(audited_dir)), f"{publish_dir}/report"
        )
    return discrepancies


def rejection_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which validation rules reject the most rows, per run and source.

    A row is counted under each of its reasons; ``only_reason`` counts the rows rejected by that rule
    alone.
    """
    return accounting.count_rejection_reasons(read_validated_records(spark, input_dir))


def cleaning_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the effect of cleaning on each field, per run, to detect data loss caused by a cleaner.

    A value is ``missing`` if it was null in the input, ``lost`` if cleaning made it null, and otherwise ``kept``.
    """
    return union_all(
        accounting.count_field_changes(
            source.clean(read_raw_records(spark, input_dir, source)), source
        )
        for source in SOURCES
    )


def site_quality_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each site's delivery in a run with its previous delivery to detect a broken collector.

    A site is flagged when its rejection rate rises to 25%, or when its row count drops by more than
    half.
    """
    return accounting.detect_delivery_drift(read_validated_records(spark, input_dir))


def duplicate_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each duplicate group to find distinct items that share a fingerprint.

    Many spellings or URLs, or a wide price range, suggest a false match.
    """
    return summarize_duplicate_groups(read_valid_records(spark, input_dir))


def run_summary_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Summarize every run in ``crawl_runs`` from its delivered records, its fetch log and the saved state.

    A run ``had_failures`` if a page failed or it had a page limit, and ``succeeded`` if any record remains.

    Publishes ``report/run_id=N``: a nested JSON document that also includes the settings, per-source counts and
    quality profile, plus a JSON line per failed URL. Failed URLs are also written to the ``failed_pages`` table.
    """
    runs = read_table(spark, input_dir, "crawl_runs")
    state = read_state(spark, input_dir, state_dir)

    def validate_and_deduplicate() -> tuple[DataFrame, DataFrame, dict[str, str]]:
        validated, failures = validate_each_source(
            spark,
            lambda source: read_raw_records(spark, input_dir, source),
            lambda df: prepare_for_profiling(df).select(
                *LISTED_RECORD_COLUMNS, "reasons"
            ),
        )
        return (
            validated,
            stage(
                keep_first(validated.filter(is_valid())).select(
                    *DEDUP_KEY, *CANONICAL_COLUMNS
                )
            ),
            failures,
        )

    with publish(spark, output_dir, "run_summary_report") as publish_dir:
        (validated, deduplicated, failed_sources), failed_pages = run_concurrently(
            spark,
            validate_and_deduplicate,
            lambda: write_table(
                read_failed_pages(spark, input_dir), f"{publish_dir}/failed_pages"
            ),
        )
        run_reports = materialize(
            accounting.reconcile_runs(validated, runs)
            .transform(reports.with_failed_pages, failed_pages)
            .transform(reports.with_times_and_settings)
            .transform(
                reports.with_changes,
                count_changes(deduplicated, state, build_run_schedule(runs)),
            )
            .join(build_quality_profiles(deduplicated, runs), "run_id")
            .transform(reports.with_outcome, failed_sources)
        )
        write_report(
            run_reports, f"{publish_dir}/report", **{reports.FAILED_URLS: failed_pages}
        )
    return reports.summarize_reports(run_reports)
