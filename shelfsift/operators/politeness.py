"""Per-host rate limiting: schedule requests and measure compliance with the crawl delay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from shelfsift.operators.fetches import (
    ATTEMPT_ORDER,
    TOO_MANY_REQUESTS,
    has_failed,
    request_outcomes,
)
from shelfsift.operators.ordering import OrderedGroups
from shelfsift.operators.robots import apply_rules
from shelfsift.operators.skew import join_runs
from shelfsift.operators.statistics import median, with_middle_values
from shelfsift.operators.walks import ROBOTS
from shelfsift.workspace import materialize

DEFAULT_DELAY_MS = 500

RUN_HOST_KEY = ["run_id", "host"]
RESERVATION_SCHEMA = "attempt_id bigint, run_id bigint, host string, slot_no bigint, slot_at timestamp, wait_us bigint"
_MINUTE_US = 60_000_000


def _with_delay(df: DataFrame, runs: DataFrame) -> DataFrame:
    delay_us = (
        greatest(coalesce("delay_ms", lit(DEFAULT_DELAY_MS)), lit(0)).cast("bigint")
        * 1000
    )
    return join_runs(df, runs.select("run_id", "delay_ms"), "left").withColumn(
        "delay_us", delay_us
    )


def schedule_request_slots(fetch_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each attempt's earliest start time that respects its run's delay between requests to a host.

    The recurrence ``slot[n] = max(requested[n], slot[n - 1] + delay)`` unrolls to ``n * delay`` plus the running
    maximum of ``requested[k] - k * delay``, which can be computed in parallel across a busy host's slices.
    """
    attempts = _with_delay(
        fetch_log.select(*RUN_HOST_KEY, *ATTEMPT_ORDER).distinct(), runs
    )
    requested_us = unix_micros("requested_at")
    offset_us = col("place") * col("delay_us")
    queues = OrderedGroups.of(
        attempts, RUN_HOST_KEY, ATTEMPT_ORDER, sized_by=fetch_log
    ).numbered("place")
    slot_us = col("origin_us") + offset_us
    return queues.running_max("origin_us", requested_us - offset_us).rows.select(
        "attempt_id",
        *RUN_HOST_KEY,
        timestamp_micros(slot_us).alias("slot_at"),
        (slot_us - requested_us).alias("wait_us"),
    )


def reserve_slots(
    pending: DataFrame, last_reserved: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return a ``RESERVATION_SCHEMA`` row per pending attempt, scheduled in ID order after ``last_reservations``.

    Uses the same recurrence as ``schedule_request_slots``. A host's last reservation goes first in its queue
    and accounts for all earlier ones.
    """
    queue_heads = last_reserved.select(
        *RUN_HOST_KEY,
        col("slot_at").alias("requested_at"),
        col("slot_no").alias("places"),
    )
    queued = pending.withColumn("places", lit(1)).unionByName(
        queue_heads, allowMissingColumns=True
    )
    queues = OrderedGroups.of(
        _with_delay(queued, runs), RUN_HOST_KEY, ["attempt_id"], sized_by=pending
    )
    requested_us = unix_micros("requested_at")
    offset_us = col("slot_no") * col("delay_us")
    scheduled = (
        queues.running_sum("slot_no", col("places"))
        .running_max("origin_us", requested_us - offset_us)
        .rows
    )
    slot_us = when(col("delay_us") > 0, col("origin_us") + offset_us).otherwise(
        requested_us
    )
    slot_cols = timestamp_micros(slot_us).alias("slot_at"), (
        slot_us - requested_us
    ).alias("wait_us")
    return scheduled.filter(col("attempt_id").isNotNull()).select(
        "attempt_id", *RUN_HOST_KEY, "slot_no", *slot_cols
    )


def last_reservations(reservations: DataFrame) -> DataFrame:
    """Return the ``slot_no`` and ``slot_at`` of the latest reservation per run and host."""
    last_slot_cols = F.max("slot_no").alias("slot_no"), max_by(
        "slot_at", "slot_no"
    ).alias("slot_at")
    return reservations.groupBy(RUN_HOST_KEY).agg(*last_slot_cols)


def compute_host_load(fetch_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute attempts, throttled responses, delay violations, peak rate and median latency per run and host."""
    attempts = materialize(
        fetch_log.select(
            *RUN_HOST_KEY, *ATTEMPT_ORDER, "status", "elapsed_ms"
        ).distinct()
    )
    # An attempt enters the sliding window when it starts (edge 0) and leaves it a minute later (edge 1).
    events = attempts.withColumn("edge", explode(array(lit(0), lit(1))))
    is_start = col("edge") == 0
    event_counts = events.groupBy(
        *RUN_HOST_KEY,
        (unix_micros("requested_at") + col("edge") * _MINUTE_US).alias("at_us"),
    ).agg(
        count_if(is_start).alias("entering"),
        count_if(~is_start).alias("leaving"),
        count_if(is_start & (col("status") == TOO_MANY_REQUESTS)).alias("throttled"),
    )
    start_count = col("entering")
    timeline = (
        OrderedGroups.of(event_counts, RUN_HOST_KEY, ["at_us"], sized_by=attempts)
        .running_sum("in_minute", start_count - col("leaving"))
        .earlier_max("previous_start_us", when(start_count > 0, col("at_us")))
    )
    gap_us = when(start_count > 0, col("at_us") - col("previous_start_us"))
    simultaneous_violations = when(
        (start_count > 1) & (col("delay_us") > 0), start_count - 1
    ).otherwise(0)
    host_load = (
        _with_delay(timeline.rows, runs)
        .groupBy(RUN_HOST_KEY)
        .agg(
            F.sum(start_count).alias("attempts"),
            F.sum("throttled").alias("throttled"),
            (count_if(gap_us < col("delay_us")) + F.sum(simultaneous_violations)).alias(
                "too_close"
            ),
            F.min(when(start_count > 1, 0).otherwise(gap_us)).alias("min_gap_us"),
            F.max("in_minute").alias("peak_per_minute"),
        )
    )
    latency_counts = attempts.groupBy(
        *RUN_HOST_KEY, col("elapsed_ms").alias("value")
    ).count()
    medians = (
        with_middle_values(latency_counts, RUN_HOST_KEY, attempts)
        .groupBy(RUN_HOST_KEY)
        .agg(median().alias("median_elapsed_ms"))
    )
    return host_load.join(medians, RUN_HOST_KEY)


def schedule_retries(
    fetch_log: DataFrame, runs: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the allowed URLs whose latest request had a transient failure, each with a per-host start offset."""
    latest_requests = (
        request_outcomes(fetch_log, runs)
        .groupBy("site_id", "url")
        .agg(
            max_by(
                struct("run_id", "host", "final_status", "purpose", "outcome"), "run_id"
            ).alias("latest"),
            count_if(has_failed()).alias("failed_runs"),
        )
    )
    is_retryable = col("latest.outcome").isin("exhausted", "abandoned") & (
        col("latest.purpose") != ROBOTS
    )
    candidates = latest_requests.filter(is_retryable).select(
        "site_id",
        "url",
        "latest.run_id",
        "latest.host",
        "latest.final_status",
        "failed_runs",
    )
    allowed = materialize(
        apply_rules(candidates, rules, sized_by=fetch_log)
        .filter("allowed")
        .select(candidates.columns)
    )
    queued = (
        OrderedGroups.of(allowed, ["host"], ["site_id", "url"]).numbered("place").rows
    )
    return queued.select(
        *candidates.columns,
        ((col("place") - 1) * DEFAULT_DELAY_MS).alias("start_offset_ms"),
    )
