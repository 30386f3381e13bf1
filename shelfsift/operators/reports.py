"""Build the sections of a run's JSON report by adding columns to a DataFrame with one row per run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    lit,
    struct,
    unix_micros,
    when,
)

from shelfsift.functions.numbers import round_binary
from shelfsift.functions.timestamps import iso_text
from shelfsift.operators.incremental import CHANGE_COUNT_COLUMNS
from shelfsift.schemas import SOURCE_NAMES
from shelfsift.settings import is_capped

SETTING_COLUMNS = ["sources", "max_pages", "with_details", "delay_ms", "retries"]

# Lists that grow with the data are written as separate JSON Lines sections in the run's report directory.
FAILED_URLS = "failed_urls"
RESUMED_CRAWLS = "resumed_crawls"
UNPARSED_PAGES = "unparsed_pages"

_UNKNOWN_SOURCE = "unknown"


def with_times_and_settings(reports: DataFrame) -> DataFrame:
    """Convert the ``crawl_runs`` columns to the report's timestamps, duration and ``settings`` struct."""
    seconds = (unix_micros("ended_at") - unix_micros("started_at")) / 1e6
    return reports.withColumns(
        {
            "start_time": iso_text(col("started_at")),
            "end_time": iso_text(col("ended_at")),
            "duration_seconds": round_binary(seconds, 2),
            "settings": struct(*SETTING_COLUMNS),
        }
    ).drop("started_at", "ended_at", *SETTING_COLUMNS)


def with_failed_pages(reports: DataFrame, failed: DataFrame) -> DataFrame:
    """Add total and per-source counts of ``failed`` pages, and the ``had_failures`` flag."""
    source = when(col("source").isin(*SOURCE_NAMES), col("source")).otherwise(
        _UNKNOWN_SOURCE
    )
    counts = {
        name: count_if(source == name).alias(f"failed_{name}")
        for name in (*SOURCE_NAMES, _UNKNOWN_SOURCE)
    }
    per_source = {name: coalesce(f"failed_{name}", lit(0)) for name in counts}
    total = sum(per_source.values())
    return reports.join(
        failed.groupBy("run_id").agg(*counts.values()), "run_id", "left"
    ).select(
        *reports.columns,
        total.alias("failed_pages"),
        struct(*(count.alias(name) for name, count in per_source.items())).alias(
            "failed_pages_per_source"
        ),
        ((total > 0) | is_capped()).alias("had_failures"),
    )


def with_unparsed_pages(reports: DataFrame, unparsed: DataFrame) -> DataFrame:
    """Add the count of pages that failed to parse, and set the existing ``had_failures`` flag if there are any."""
    counts = unparsed.groupBy("run_id").agg(F.count("*").alias(UNPARSED_PAGES))
    joined = reports.join(counts, "run_id", "left").fillna(0, [UNPARSED_PAGES])
    return joined.withColumn(
        "had_failures", col("had_failures") | (col(UNPARSED_PAGES) > 0)
    )


def with_checkpoint(reports: DataFrame, resumed: DataFrame, enabled: bool) -> DataFrame:
    """Add the ``checkpoint`` section: whether checkpoints are saved, and counts of resumed crawls and records."""
    counts = resumed.groupBy("run_id").agg(
        F.count("*").alias(RESUMED_CRAWLS), F.sum("saved_records").alias("records")
    )
    section = struct(
        lit(enabled).alias("enabled"),
        RESUMED_CRAWLS,
        col("records").alias("resumed_records"),
    )
    joined = reports.join(counts, "run_id", "left").fillna(
        0, [RESUMED_CRAWLS, "records"]
    )
    return joined.select(*reports.columns, section.alias("checkpoint"))


def with_section(reports: DataFrame, name: str, section: DataFrame) -> DataFrame:
    """Join ``section`` on ``run_id``, nesting its other columns in a struct called ``name``."""
    return reports.join(
        section.select("run_id", struct(*section.drop("run_id").columns).alias(name)),
        "run_id",
    )


def with_changes(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the output of ``count_changes`` as the ``incremental`` section, flagging whether a baseline existed."""
    has_baseline = col("baseline_run_id").isNotNull() | (
        col("unchanged_records") + col("no_longer_present") > 0
    )
    return with_section(
        reports,
        "incremental",
        changes.withColumn("previous_run_available", has_baseline),
    )


def with_outcome(reports: DataFrame, failed_sources: Mapping[str, str]) -> DataFrame:
    """Add the unreadable sources with their errors, and ``succeeded``, which is true if any final records remain."""
    entries = [lit(text) for failure in failed_sources.items() for text in failure]
    errors = create_map(*entries).cast("map<string,string>")
    outcome = {"failed_sources": errors, "succeeded": col("totals.final_count") > 0}
    return reports.withColumns(
        {**outcome, "had_failures": lit(True)} if failed_sources else outcome
    )


def summarize_reports(reports: DataFrame) -> DataFrame:
    """Flatten full reports to one row of key metrics per run."""
    time_cols = ["start_time", "end_time", "duration_seconds"]
    change_cols = [f"incremental.{name}" for name in CHANGE_COUNT_COLUMNS]
    return reports.select(
        "run_id",
        *time_cols,
        "totals.*",
        "failed_pages",
        "had_failures",
        *change_cols,
        "succeeded",
    )
