"""Evaluate the fetch log against the retry policy: request outcomes, failed pages and the circuit breaker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    min_by,
    sort_array,
    struct,
    unix_micros,
    when,
)

from shelfsift.operators.kinds import union_all
from shelfsift.operators.ordering import OrderedGroups
from shelfsift.operators.skew import filter_by_keys, join_runs
from shelfsift.operators.walks import CIRCUIT_BREAKER_THRESHOLD, LISTING, ROBOTS
from shelfsift.schemas import CRAWL_KEY, CRAWL_PAGE_KEY, CRAWL_URL_KEY
from shelfsift.settings import is_capped

# Retry policy: retryable HTTP statuses, default retry count and maximum backoff.
RETRY_STATUSES = (429, 500, 502, 503, 504)
DEFAULT_RETRIES = 3
MAX_BACKOFF_SECONDS = 120

TOO_MANY_REQUESTS = 429
ATTEMPT_ORDER = ["requested_at", "attempt_id"]


def is_retryable(status: Column) -> Column:
    """Return whether an attempt got no response or a transient error status."""
    return status.isNull() | status.isin(*RETRY_STATUSES)


def is_success(status: Column) -> Column:
    """Return whether an attempt succeeded; never null."""
    return status.isNotNull() & (status < 400)


def is_listing_page() -> Column:
    """Return whether an attempt or request is for a numbered listing page."""
    return (col("purpose") == LISTING) & col("page_num").isNotNull()


def has_failed() -> Column:
    """Return whether a request from ``request_outcomes`` failed."""
    return col("outcome") != "ok"


def _number_attempts(log: DataFrame, *columns: str) -> OrderedGroups:
    attempts = log.select(*CRAWL_URL_KEY, *ATTEMPT_ORDER, "status", *columns).distinct()
    return OrderedGroups.of(
        attempts, CRAWL_URL_KEY, ATTEMPT_ORDER, sized_by=log
    ).numbered("attempt_no")


def _with_attempt_limit(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    retries = when(col("retries") >= 0, col("retries").cast("bigint")).otherwise(
        DEFAULT_RETRIES
    )
    return join_runs(attempts, runs.select("run_id", "retries"), "left").withColumn(
        "attempt_limit", retries + 1
    )


def filter_requests_with_failures(log: DataFrame) -> DataFrame:
    """Return all attempts for requests with at least one failed attempt.

    Requests are matched by hash, so collisions may include a few requests without failures, also with all attempts.
    """
    keyed = log.withColumn("_key", F.hash(*CRAWL_URL_KEY))
    return filter_by_keys(
        keyed, keyed.filter(~is_success(col("status"))), ["_key"]
    ).drop("_key")


def request_outcomes(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one outcome per crawl and URL, from its first non-retryable response or last attempt within the limit."""
    attempts = _with_attempt_limit(
        _number_attempts(log, "host", "purpose", "page_num").rows, runs
    )
    attempt_no = col("attempt_no")
    status = col("status")
    eligible_attempt = when(
        attempt_no <= col("attempt_limit"), struct(attempt_no, status, "attempt_limit")
    )
    requests = attempts.groupBy(CRAWL_URL_KEY).agg(
        min_by(struct("host", "purpose", "page_num", *ATTEMPT_ORDER), attempt_no).alias(
            "first"
        ),
        coalesce(
            F.min(when(~is_retryable(status), eligible_attempt)),
            F.max(eligible_attempt),
        ).alias("deciding"),
        count("*").alias("logged"),
    )
    final_status = col("deciding.status")
    attempts_made = col("deciding.attempt_no")
    outcome = (
        when(is_success(final_status), "ok")
        .when(~is_retryable(final_status), "refused")
        .when(attempts_made == col("deciding.attempt_limit"), "exhausted")
        .otherwise("abandoned")
    )
    return requests.select(
        *CRAWL_URL_KEY,
        "first.*",
        attempts_made.cast("int").alias("attempts"),
        final_status.alias("final_status"),
        (col("logged") - attempts_made).cast("int").alias("extra_attempts"),
        outcome.alias("outcome"),
    )


def audit_retries(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Check whether each retry was necessary, within the attempt limit, and made after the required backoff."""
    ordered = _number_attempts(log, "elapsed_ms").previous(
        "before", ["requested_at", "elapsed_ms", "status"]
    )
    attempt_no = col("attempt_no")
    previous_end_us = (
        unix_micros("before.requested_at")
        + coalesce("before.elapsed_ms", lit(0)).cast("bigint") * 1000
    )
    waited_us = unix_micros("requested_at") - previous_end_us
    backoff = (
        when(attempt_no == 2, 0)
        .otherwise(least(F.pow(lit(2), attempt_no - 2), lit(MAX_BACKOFF_SECONDS)))
        .cast("int")
    )
    return _with_attempt_limit(ordered.rows.filter(attempt_no > 1), runs).select(
        "attempt_id",
        attempt_no.cast("int").alias("attempt_no"),
        waited_us.alias("waited_us"),
        backoff.alias("backoff_seconds"),
        (waited_us < backoff * 1_000_000).alias("too_soon"),
        (~is_retryable(col("before.status"))).alias("needless"),
        (attempt_no > col("attempt_limit")).alias("over_limit"),
    )


def is_failed_page() -> Column:
    """Return whether a request counts as a failed page. Failed robots.txt requests are excluded."""
    return has_failed() & (col("purpose") != ROBOTS)


def summarize_crawl_failures(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each crawl's failed URLs, ordered by first attempt, and whether the crawl is incomplete."""
    failed_request = when(is_failed_page(), struct(*ATTEMPT_ORDER, "url"))
    crawls = requests.groupBy(CRAWL_KEY).agg(
        count_if(col("purpose") != ROBOTS).alias("requests"),
        count(failed_request).alias("failed_count"),
        sort_array(collect_list(failed_request))["url"].alias("failed_urls"),
    )
    with_limits = join_runs(crawls, runs, "left")
    return with_limits.select(
        *crawls.columns, ((col("failed_count") > 0) | is_capped()).alias("had_failures")
    )


def apply_circuit_breaker(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each listing request with its failure ``streak`` and whether the circuit breaker would have allowed it."""
    requests = request_outcomes(log, runs).filter(is_listing_page())
    listings = requests.select(*CRAWL_URL_KEY, "page_num", has_failed().alias("failed"))
    consecutive_failures = col("place") - col("last_ok")
    reaches_threshold = consecutive_failures == CIRCUIT_BREAKER_THRESHOLD
    in_page_order = (
        OrderedGroups.of(
            listings,
            CRAWL_KEY,
            ["page_num", "url"],
            sized_by=log.filter(is_listing_page()),
        )
        .numbered("place")
        .running_max("last_ok", when(col("failed"), 0).otherwise(col("place")))
        .running_sum("triples", reaches_threshold.cast("int"))
    )
    tripped = reaches_threshold & (col("triples") == 1)
    return in_page_order.rows.select(
        *CRAWL_URL_KEY,
        "page_num",
        "failed",
        consecutive_failures.alias("streak"),
        tripped.alias("tripped"),
        (tripped | (col("triples") == 0)).alias("kept"),
    )


def find_delivery_gaps(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Find listing pages where the fetch log and delivered ``records`` (with ``source`` and ``record_id``) disagree."""
    position_counts = records.groupBy(*CRAWL_PAGE_KEY, "pos").agg(
        count_distinct("source", "record_id").alias("readings")
    )
    logged_pages = requests.filter(is_listing_page()).select(
        *CRAWL_PAGE_KEY, (~has_failed()).alias("ok"), lit(0).alias("readings")
    )
    pages = (
        union_all([position_counts, logged_pages])
        .groupBy(CRAWL_PAGE_KEY)
        .agg(
            bool_or("ok").alias("fetched"),
            F.sum("readings").alias("records"),
            count("pos").alias("positions"),
        )
    )
    fetched = col("fetched")
    record_count = col("records")
    problem = (
        when(record_count == 0, when(fetched, "no_records"))
        .when(fetched.isNull(), "not_logged")
        .when(~fetched, "not_fetched")
        .when(record_count > col("positions"), "read_twice")
    )
    return pages.select(
        *CRAWL_PAGE_KEY, problem.alias("problem"), "records", "positions"
    ).dropna(subset="problem")
