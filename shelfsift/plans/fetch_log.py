"""Jobs that use the fetch log and robots.txt files to audit crawler behaviour and plan refetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from shelfsift.functions.urls import has_password, mask_password
from shelfsift.operators import fetches, politeness
from shelfsift.operators.robots import apply_rules, get_applicable_rules
from shelfsift.plans.inputs import read_all_raw_records, read_request_outcomes
from shelfsift.sources.tables import read_table
from shelfsift.sources.versions import publish
from shelfsift.workspace import write_table


def _read_log_and_runs(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, input_dir, "fetch_log"), read_table(
        spark, input_dir, "crawl_runs"
    )


def fetch_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the outcome of each logged request: 'ok', 'refused', 'exhausted' or 'abandoned'.

    A request covers all attempts for one URL in one crawl. It is refused if it got a non-retryable response,
    exhausted if it reached the run's retry limit, and abandoned if the crawler stopped before that limit.
    """
    return read_request_outcomes(spark, input_dir).drop(*fetches.ATTEMPT_ORDER)


def retry_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag retries that violated the backoff, followed a terminal response, or exceeded the run's retry limit.

    The first retry may be immediate; after that, the backoff starts at 2 seconds and doubles, up to 120 seconds.
    """
    return fetches.audit_retries(*_read_log_and_runs(spark, input_dir))


def failed_pages_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each logged crawl's failed URLs, ordered by first attempt and excluding robots.txt files."""
    return fetches.summarize_crawl_failures(
        read_request_outcomes(spark, input_dir),
        read_table(spark, input_dir, "crawl_runs"),
    )


def circuit_breaker_cut(spark: SparkSession, input_dir: str) -> DataFrame:
    """Simulate a circuit breaker that stops each logged crawl after three consecutive failed listing pages.

    Requests after the one that ``tripped`` the breaker have ``kept`` set to false.
    """
    return fetches.apply_circuit_breaker(*_read_log_and_runs(spark, input_dir))


def request_slot_schedule(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute when each logged attempt could have started if the run's per-host delay had been enforced."""
    return politeness.schedule_request_slots(*_read_log_and_runs(spark, input_dir))


def politeness_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure request load and crawl delay violations per run and host."""
    return politeness.compute_host_load(*_read_log_and_runs(spark, input_dir))


def robots_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the allow and disallow rules in each site's robots.txt that apply to this crawler, in file order."""
    return get_applicable_rules(read_table(spark, input_dir, "robots_files"))


def robots_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each logged URL against its site's robots.txt rules. The first matching rule applies."""
    fetch_log = read_table(spark, input_dir, "fetch_log")
    urls = fetch_log.groupBy("site_id", "url").agg(
        count_distinct("attempt_id").alias("attempts")
    )
    return apply_rules(urls, robots_rules(spark, input_dir), sized_by=fetch_log)


def mask_credentials(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a ``fetch_log.parquet`` that is safe to pass on, with ``***`` for each password in an address."""
    url = col("url")
    fetch_log = read_table(spark, input_dir, "fetch_log").withColumns(
        {"url": mask_password(url), "had_password": has_password(url)}
    )
    with publish(spark, output_dir, "mask_credentials") as folder:
        masked_df = write_table(fetch_log.distinct(), f"{folder}/fetch_log.parquet")
    return masked_df.select("attempt_id", url.alias("masked_url"), "had_password")


def page_delivery_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the fetch log with the delivered records and return the mismatched listing pages.

    The ``problem`` is 'no_records', 'not_logged', 'not_fetched' or 'read_twice'.
    """
    return fetches.find_delivery_gaps(
        read_request_outcomes(spark, input_dir), read_all_raw_records(spark, input_dir)
    )


def refetch_plan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Schedule retryable URLs for refetching, 500 ms apart per host.

    A URL is retryable if robots.txt allows it and its latest request was exhausted or abandoned.

    Publishes the ``work_list``, sorted by host and start offset.
    """
    plan = politeness.schedule_retries(
        *_read_log_and_runs(spark, input_dir), robots_rules(spark, input_dir)
    )
    with publish(spark, output_dir, "refetch_plan") as folder:
        return write_table(
            plan.orderBy("host", "start_offset_ms"), f"{folder}/work_list"
        )
