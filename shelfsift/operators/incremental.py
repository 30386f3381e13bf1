"""Change detection: compare each run's fingerprints with a baseline to find new, unchanged and removed records.

A *schedule* maps each ``run_id`` to its ``baseline_run_id``; a null baseline refers to the initial state
saved before any of the runs. This allows all runs to be compared at once rather than sequentially.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    bool_or,
    broadcast,
    col,
    count_if,
    first,
    inline,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from shelfsift.functions.bits import bit_in_block, block_index
from shelfsift.functions.text import pack_fingerprint
from shelfsift.operators.duplicates import DEDUP_KEY, keep_first
from shelfsift.operators.kinds import union_all
from shelfsift.operators.skew import (
    broadcast_if_small,
    fits_broadcast,
    join_runs,
    lookup_join,
    salted_join,
)
from shelfsift.operators.validation import is_valid, matching_rule_names
from shelfsift.schemas import CANONICAL_COLUMNS, CRAWL_KEY, CRAWL_ORDER
from shelfsift.settings import is_capped
from shelfsift.workspace import materialize

CHANGE_COUNT_COLUMNS = ["new_records", "unchanged_records", "no_longer_present"]

# Each run compared in a pass takes one bit of an int bitmask.
_RUNS_PER_PASS = 30


def _with_baselines(runs: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Add ``baseline_run_id``, the latest earlier ``published`` run. The window holds one row per run."""
    prior_runs = (
        Window.partitionBy(*scope)
        .orderBy("run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return runs.withColumn(
        "baseline_run_id", F.max(when(col("published"), col("run_id"))).over(prior_runs)
    )


def build_run_schedule(runs: DataFrame) -> DataFrame:
    """Build the schedule for a state shared by all sites. A run overwrites it if it ended and had no page cap."""
    is_published = col("ended_at").isNotNull() & ~is_capped()
    return _with_baselines(
        runs.select("run_id", is_published.alias("published")), scope=()
    )


def build_site_schedule(
    crawls: DataFrame, failed_pages: DataFrame, runs: DataFrame
) -> DataFrame:
    """Build the schedule for per-site state. A crawl overwrites it if no page failed and its run had no page cap."""
    failed_crawls = (
        failed_pages.select(CRAWL_KEY).distinct().withColumn("failed", lit(True))
    )
    flagged_crawls = join_runs(
        crawls.select(CRAWL_KEY).join(failed_crawls, CRAWL_KEY, "left"), runs, "left"
    )
    is_published = col("failed").isNull() & ~is_capped()
    return _with_baselines(
        flagged_crawls.select(*CRAWL_KEY, is_published.alias("published")),
        scope=["site_id"],
    )


def _expand_current_and_baseline(
    records: DataFrame, schedule: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Emit each record once as ``is_current`` for its own run, and once per run that uses it as a baseline."""

    def build_role(run_id_col: str, is_current: bool) -> Column:
        # Wrap the join key in a struct so that the initial state's null run_id still matches.
        return struct(
            struct(col(run_id_col).alias("run_id")).alias("holder"),
            lit(is_current).alias("is_current"),
        )

    both_roles = array(
        build_role("run_id", is_current=True),
        build_role("baseline_run_id", is_current=False),
    )
    roles = schedule.select(*scope, "run_id", "baseline_run_id", inline(both_roles))
    keyed_records = records.withColumn("holder", struct("run_id")).drop("run_id")
    if scope:
        return salted_join(keyed_records, roles, [*scope, "holder"]).drop("holder")
    return keyed_records.join(broadcast_if_small(roles), "holder").drop("holder")


def count_changes(
    current: DataFrame, state: DataFrame, schedule: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Count new, unchanged and removed fingerprints for each row of the schedule."""
    fingerprints = union_all(
        [current.select(*scope, *DEDUP_KEY), state.select(*scope, "fingerprint")]
    )
    presence = (
        _expand_current_and_baseline(fingerprints, schedule, scope)
        .groupBy(*scope, *DEDUP_KEY)
        .agg(
            bool_or("is_current").alias("now"),
            bool_or(~col("is_current")).alias("before"),
        )
    )
    in_current = col("now")
    in_baseline = col("before")
    counts = presence.groupBy("run_id", *scope).agg(
        count_if(~in_baseline).alias("new_records"),
        count_if(in_current & in_baseline).alias("unchanged_records"),
        count_if(~in_current).alias("no_longer_present"),
    )
    schedule_counts = schedule.join(counts, ["run_id", *scope], "left").fillna(
        0, CHANGE_COUNT_COLUMNS
    )
    return schedule_counts.select(
        "run_id", *scope, "baseline_run_id", *CHANGE_COUNT_COLUMNS, "published"
    )


def new_records(final: DataFrame, state: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the final records of scheduled runs whose fingerprint is not in the run's baseline."""
    fingerprints = union_all([final.select(DEDUP_KEY), state.select("fingerprint")])
    baseline = _expand_current_and_baseline(fingerprints, schedule).filter(
        ~col("is_current")
    )
    return join_runs(final, schedule, "left_semi").join(
        baseline, DEDUP_KEY, "left_anti"
    )


def find_removed_records(
    validated: DataFrame, state: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Return the baseline fingerprints missing from each run, with a ``cause`` of 'rejected' or 'absent'."""
    detail_cols = ["source", "name_or_title", "source_url"]
    cleaned = validated.filter(~col("cleaning_error")).withColumn(
        "is_rejected", ~is_valid()
    )
    deduplicated = keep_first(cleaned, ["is_rejected", *CRAWL_ORDER]).select(
        *DEDUP_KEY, "is_rejected", *detail_cols
    )
    records = union_all(
        [deduplicated, state.select("fingerprint", lit(False).alias("is_rejected"))]
    )
    is_current = col("is_current")
    is_rejected = col("is_rejected")
    presence = (
        _expand_current_and_baseline(records, schedule)
        .groupBy(*DEDUP_KEY, "baseline_run_id")
        .agg(
            F.max(when(~is_current & ~is_rejected, struct(*detail_cols))).alias(
                "before"
            ),
            F.max(when(is_current, is_rejected)).alias("rejected_now"),
        )
    )
    cause = when(col("rejected_now"), "rejected").when(
        col("rejected_now").isNull(), "absent"
    )
    removed = presence.filter(col("before").isNotNull() & cause.isNotNull())
    return removed.select(
        *DEDUP_KEY, "baseline_run_id", "before.*", cause.alias("cause")
    )


def get_latest_site_states(
    current: DataFrame, state: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Return each site's fingerprints after all its crawls, plus a null fingerprint so empty states still appear."""
    latest_runs = schedule.groupBy("site_id").agg(
        F.max(when(col("published"), col("run_id"))).alias("run_id")
    )
    saved_state = state.select("site_id", "fingerprint", lit(True).alias("is_saved"))
    fingerprints = union_all([current.select(*CRAWL_KEY, "fingerprint"), saved_state])
    fingerprints = lookup_join(
        fingerprints,
        latest_runs.withColumnRenamed("run_id", "holder"),
        ["site_id"],
        "left",
    )
    is_latest = when(col("is_saved"), isnull("holder")).otherwise(
        col("run_id") == col("holder")
    )
    return union_all([fingerprints.filter(is_latest), latest_runs]).select(
        "site_id", "fingerprint"
    )


def flag_known_fingerprints(
    current: DataFrame, state: DataFrame, schedule: DataFrame, run_ids: Sequence[int]
) -> DataFrame:
    """For each run, return a row per fingerprint in the run or in any site's state at its start (``is_known``).

    ``current`` holds the runs' valid records, with ``ordinal`` set on the final ones. In the result, ``ordinal``
    replaces the fingerprint and is null if the run lacks it. Each pass shuffles a key once, regardless of how many
    runs its state applies to.

    A site's state applies after the run that published it, up to and including the next run that publishes.
    """
    fingerprints = union_all([current, state]).select(
        *CRAWL_KEY, "fingerprint", "ordinal"
    )
    empty_result = fingerprints.select(
        "run_id", "ordinal", lit(False).alias("is_known")
    ).limit(0)
    batches = batched(sorted(set(run_ids)), _RUNS_PER_PASS)
    return union_all(
        [
            empty_result,
            *(
                _build_membership_bitmaps(fingerprints, schedule, batch)
                for batch in batches
            ),
        ]
    )


def _build_membership_bitmaps(
    fingerprints: DataFrame, schedule: DataFrame, run_ids: Sequence[int]
) -> DataFrame:
    """Aggregate each fingerprint across sites into one row with an ordinal and a bit per run, then explode by run."""
    row_run_id = col("run_id")
    positions = range(len(run_ids))
    baseline_ids = array(
        *(F.max(when(row_run_id < run_id, row_run_id)) for run_id in run_ids)
    )
    site_baselines = (
        schedule.filter("published")
        .groupBy("site_id")
        .agg(baseline_ids.alias("holders"))
    )
    bitmask = sum(
        when(col("holders")[pos].eqNullSafe(row_run_id), 1 << pos).otherwise(0)
        for pos in positions
    )
    flagged = lookup_join(fingerprints, site_baselines, ["site_id"], "left").withColumn(
        "known_in", bitmask
    )
    ordinals = array(
        *(F.max(when(row_run_id == run_id, col("ordinal"))) for run_id in run_ids)
    )
    bitmaps = (
        flagged.filter((col("known_in") != 0) | row_run_id.isin(*run_ids))
        .groupBy(pack_fingerprint("fingerprint"))
        .agg(bit_or("known_in").alias("known_in"), ordinals.alias("ordinals"))
    )
    membership = bitmaps.select(
        "known_in", posexplode("ordinals").alias("place", "ordinal")
    ).select(
        lit(list(run_ids)).cast("array<bigint>")[col("place")].alias("run_id"),
        "ordinal",
        (bit_get("known_in", "place") == 1).alias("is_known"),
    )
    return membership.filter(col("is_known") | col("ordinal").isNotNull())


def build_change_bitmaps(membership: DataFrame) -> DataFrame:
    """Aggregate ``flag_known_fingerprints`` by run and ``block`` into change counts and a bitmap of new ordinals."""
    is_known = col("is_known")
    is_present = col("ordinal").isNotNull()
    return membership.groupBy(
        "run_id", when(~is_known, block_index("ordinal")).alias("block")
    ).agg(
        bit_or(when(~is_known, bit_in_block("ordinal"))).alias("bits"),
        count_if(~is_known).alias("new_records"),
        count_if(is_known & is_present).alias("unchanged_records"),
        count_if(~is_present).alias("no_longer_present"),
    )


def filter_new_records(final: DataFrame, change_bitmaps: DataFrame) -> DataFrame:
    """Filter the sorted ``final`` records to those flagged as new, preserving their order.

    ``change_bitmaps`` is the materialized output of ``build_change_bitmaps``. Records are shuffled only if the
    bitmaps, at one bit per record, are too large to broadcast.
    """
    bitmaps = change_bitmaps.filter(col("block").isNotNull()).select(
        "run_id", "block", "bits"
    )

    def filter_by_bitmap(lookup: DataFrame) -> DataFrame:
        joined = final.withColumn("block", block_index("ordinal")).join(
            lookup, ["run_id", "block"]
        )
        return joined.filter(
            col("bits").bitwiseAND(bit_in_block("ordinal")) != 0
        ).select(final.columns)

    if fits_broadcast(bitmaps):
        return filter_by_bitmap(broadcast(bitmaps))
    return materialize(filter_by_bitmap(bitmaps).orderBy("run_id", "ordinal"))


def summarize_changes(
    change_bitmaps: DataFrame, schedule: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each run's published site count and its final records' change counts from ``build_change_bitmaps``."""
    change_counts = change_bitmaps.groupBy("run_id").agg(
        *(F.sum(name).alias(name) for name in CHANGE_COUNT_COLUMNS)
    )
    site_counts = schedule.groupBy("run_id").agg(
        count_if("published").alias("sites_published")
    )
    return (
        runs.select("run_id")
        .join(site_counts, "run_id", "left")
        .join(change_counts, "run_id", "left")
        .fillna(0)
    )


def diff_consecutive_runs(final: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the records added, removed or changed between consecutive runs, ignoring ``scraped_at``."""
    compare_cols = [name for name in CANONICAL_COLUMNS if name != "scraped_at"]
    schedule = runs.select(
        "run_id", lag("run_id").over(Window.orderBy("run_id")).alias("baseline_run_id")
    ).dropna()
    versions = _expand_current_and_baseline(
        final.select(*DEDUP_KEY, struct(*compare_cols).alias("record")), schedule
    )
    pairs = versions.groupBy(
        *DEDUP_KEY, col("baseline_run_id").alias("previous_run_id")
    ).agg(
        first(when(col("is_current"), col("record")), ignorenulls=True).alias("new"),
        first(when(~col("is_current"), col("record")), ignorenulls=True).alias("old"),
    )
    new, old = col("new"), col("old")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_cols = matching_rule_names(
        {name: ~new[name].eqNullSafe(old[name]) for name in compare_cols}
    )
    return pairs.filter(~new.eqNullSafe(old)).select(
        *DEDUP_KEY,
        "previous_run_id",
        change_type.alias("change"),
        when(change_type == "changed", changed_cols)
        .otherwise(array())
        .alias("changed_columns"),
    )


def find_records_with_new_key(valid: DataFrame, key: Column) -> DataFrame:
    """Return valid records whose ``key`` was not in their source's previous run. ``key`` must not be null."""
    records = materialize(
        valid.select(
            "source", "record_id", "run_id", key.alias("record_key"), "name_or_title"
        )
    )
    source_runs = records.select("source", "run_id").distinct()
    run_window = Window.partitionBy("source").orderBy("run_id")
    next_runs = source_runs.withColumn("next_run_id", lead("run_id").over(run_window))
    # Safe to broadcast: one row per source and run, regardless of the record count.
    previous_keys = records.join(
        broadcast(next_runs.dropna()), ["source", "run_id"]
    ).select("source", col("next_run_id").alias("run_id"), "record_key")
    return (
        salted_join(
            records, previous_keys.distinct(), previous_keys.columns, "left_anti"
        )
        .select(records.columns)
        .distinct()
    )
