"""Streaming jobs that monitor running crawls from the fetch log."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, window

from shelfsift.operators.fetches import TOO_MANY_REQUESTS, is_listing_page, is_success
from shelfsift.operators.kinds import SOURCES, union_all
from shelfsift.operators.progress import (
    ALERT_SCHEMA,
    PROGRESS_SCHEMA,
    breaker_alerts,
    crawl_progress,
)
from shelfsift.operators.skew import filter_by_keys
from shelfsift.schemas import CRAWL_KEY, CRAWL_PAGE_KEY
from shelfsift.sources.tables import create_empty_df, stream_table
from shelfsift.streaming.sinks import for_each_batch, table_like
from shelfsift.workspace import get_job_folder, materialize

# Alert when a host reaches both the failure count and failure rate thresholds within a window.
ALERT_FAILURE_COUNT = 3
ALERT_FAILURE_RATE = 0.25
WINDOW = "10 minutes"


def stream_failure_rates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate attempts and failures per host into ten-minute ``windows``, setting ``alert`` on high failure rates."""
    folder = get_job_folder(spark, output_dir, "stream_failure_rates")
    fetch_log = stream_table(spark, input_dir, "fetch_log")
    failure_count = count_if(~is_success(col("status")))
    failure_rate = failure_count / count("*")
    attempts = fetch_log.select(
        "attempt_id", "host", "requested_at", "status", "elapsed_ms"
    ).dropDuplicates(["attempt_id"])
    metrics = attempts.groupBy(
        "host", window("requested_at", WINDOW)["start"].alias("window_start")
    ).agg(
        count("*").alias("attempts"),
        failure_count.alias("failures"),
        count_if(col("status") == TOO_MANY_REQUESTS).alias("throttled"),
        failure_rate.alias("failure_share"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
        (
            (failure_count >= ALERT_FAILURE_COUNT)
            & (failure_rate >= ALERT_FAILURE_RATE)
        ).alias("alert"),
    )
    windows = table_like(metrics, f"{folder}/windows", ["host", "window_start"])
    for_each_batch(metrics, folder, windows.commit)
    return windows.read()


def _maintain_crawl_summaries(
    page_statuses: DataFrame,
    folder: str,
    table_name: str,
    summarize: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Upsert each batch into ``pages`` and recompute the summaries of the affected crawls in ``table_name``."""
    pages = table_like(page_statuses, f"{folder}/pages", CRAWL_PAGE_KEY)
    summaries = table_like(
        create_empty_df(page_statuses.sparkSession, schema),
        f"{folder}/{table_name}",
        CRAWL_KEY,
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        # Sort by run so that file statistics let the scan skip unaffected runs.
        pages.commit(batch_df.sortWithinPartitions(CRAWL_KEY), label)
        is_affected = col("run_id").isin(
            [row["run_id"] for row in batch_df.select("run_id").distinct().collect()]
        )
        affected_pages = pages.read(
            lambda df: filter_by_keys(df.filter(is_affected), batch_df, CRAWL_KEY)
        )
        summaries.commit(summarize(materialize(affected_pages)), label)

    for_each_batch(page_statuses, folder, upsert_batch)
    return summaries.read()


def stream_breaker_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain circuit breaker alerts for crawls where every attempt on three consecutive listing pages failed.

    In the ``alerts`` table, a newer row with a null ``tripped_page`` clears the crawl's alert.
    """
    folder = get_job_folder(spark, output_dir, "stream_breaker_alerts")
    listings = stream_table(spark, input_dir, "fetch_log").filter(is_listing_page())
    pages = listings.groupBy(CRAWL_PAGE_KEY).agg(
        bool_and(~is_success(col("status"))).alias("down")
    )
    alerts = _maintain_crawl_summaries(
        pages, folder, "alerts", breaker_alerts, ALERT_SCHEMA
    )
    return alerts.filter(col("tripped_page").isNotNull())


def stream_crawl_progress(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each crawl's ``progress``. ``resume_page`` is the first page not yet both fetched and delivered."""
    folder = get_job_folder(spark, output_dir, "stream_crawl_progress")
    fetches = stream_table(spark, input_dir, "fetch_log").filter(
        is_listing_page() & is_success(col("status"))
    )
    deliveries = [
        stream_table(spark, input_dir, source.raw_table) for source in SOURCES
    ]
    # Union and aggregate to match fetches with deliveries however late either arrives, using one state row per page.
    pages = (
        union_all([fetches, *deliveries])
        .groupBy(CRAWL_PAGE_KEY)
        .agg(
            bool_or(col("attempt_id").isNotNull()).alias("fetched"),
            bool_or(col("record_id").isNotNull()).alias("delivered"),
        )
    )
    return _maintain_crawl_summaries(
        pages, folder, "progress", crawl_progress, PROGRESS_SCHEMA
    )
