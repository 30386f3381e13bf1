"""Change detection jobs that compare runs with the saved state and with each other.

The first run in ``crawl_runs`` is compared with the ``state_files`` table, where a missing or corrupt
state is treated as empty. If the input contains only the runs since a previous call, pass the ``state``
directory published by that call as ``state_dir``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfsift.functions.text import key_form
from shelfsift.operators import history, incremental
from shelfsift.operators.fetches import is_failed_page
from shelfsift.operators.kinds import BOOK_SOURCE
from shelfsift.operators.validation import is_valid
from shelfsift.plans.inputs import (
    read_validated_records,
    read_final_records,
    read_request_outcomes,
    read_numbered_records,
    read_valid_records,
)
from shelfsift.schemas import BOOKS, CRAWL_KEY
from shelfsift.sources.exports import write_new_records
from shelfsift.sources.state import parse_state_fingerprints, read_state, write_state
from shelfsift.sources.tables import read_table
from shelfsift.sources.versions import publish
from shelfsift.workspace import materialize, write_table


def _read_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "crawl_runs")


def read_state_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct fingerprints in each state file. Files with malformed JSON produce no rows."""
    return parse_state_fingerprints(read_table(spark, input_dir, "state_files")).select(
        "file_id", "fingerprint", "site_id"
    )


def incremental_counts(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count each run's new, unchanged and removed fingerprints relative to the last published state.

    A run publishes its state if it finished and had no page limit. Changed values do not make a record new.
    """
    schedule = incremental.build_run_schedule(_read_runs(spark, input_dir))
    return incremental.count_changes(
        read_valid_records(spark, input_dir),
        read_state(spark, input_dir, state_dir),
        schedule,
    )


def new_records_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Export the final records that were not in the state before their run, and update the state.

    Interrupted or page-limited runs do not update the state, so records they missed are not reported as new later.

    Publishes ``new_records/run_id=N`` as CSV together with ``state``, so the state never gets ahead of the
    export.
    """
    final_df = read_numbered_records(spark, input_dir)
    state = read_state(spark, input_dir, state_dir)
    schedule = incremental.build_run_schedule(_read_runs(spark, input_dir))
    published_by_run = dict(schedule.select("run_id", "published").collect())
    with publish(spark, output_dir, "new_records_export") as folder:
        new_df = write_new_records(
            incremental.new_records(final_df, state, schedule),
            f"{folder}/new_records",
            published_by_run,
        )
        if any(published_by_run.values()):
            state = final_df.filter(
                col("run_id") == max(filter(published_by_run.get, published_by_run))
            ).select(state.columns)
        write_state(state, f"{folder}/state")
    return new_df


def vanished_records(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return records in the last published state but missing from a run, with the ``cause``: 'rejected' or 'absent'."""
    schedule = incremental.build_run_schedule(_read_runs(spark, input_dir))
    return incremental.find_removed_records(
        read_validated_records(spark, input_dir),
        read_state(spark, input_dir, state_dir),
        schedule,
    )


def gated_state_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Track fingerprint state per site, updating it only after a crawl with no failures and no page limit.

    Returns each crawl's change counts and publishes the latest ``state`` of every site.
    """
    state = materialize(read_state(spark, input_dir, state_dir))
    valid_fingerprint = when(is_valid(), col("fingerprint")).alias("fingerprint")
    crawl_fingerprints = materialize(
        read_validated_records(spark, input_dir)
        .select(*CRAWL_KEY, valid_fingerprint)
        .distinct()
    )
    crawls = crawl_fingerprints.select(CRAWL_KEY).distinct()
    current_df = crawl_fingerprints.dropna()
    failed_pages = read_request_outcomes(spark, input_dir).filter(is_failed_page())
    schedule = materialize(
        incremental.build_site_schedule(
            crawls, failed_pages, _read_runs(spark, input_dir)
        )
    )
    with publish(spark, output_dir, "gated_state_publish") as folder:
        write_state(
            incremental.get_latest_site_states(current_df, state, schedule),
            f"{folder}/state",
        )
    return incremental.count_changes(current_df, state, schedule, scope=["site_id"])


def new_records_by_key(
    spark: SparkSession, input_dir: str, key: Column | None = None
) -> DataFrame:
    """Return valid records that are new since their source's previous run, matching on ``key`` instead of fingerprint.

    ``key`` is an expression over the canonical columns. It defaults to a book's URL or a quote's normalized text.
    """
    if key is None:
        key = when(col("source") == BOOKS, col("source_url")).otherwise(
            key_form(col("name_or_title"))
        )
    return incremental.find_records_with_new_key(
        read_valid_records(spark, input_dir), key
    )


def compare_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the records added, removed or changed between consecutive runs' datasets, with the changed columns."""
    return incremental.diff_consecutive_runs(
        read_final_records(spark, input_dir), _read_runs(spark, input_dir)
    )


def price_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return price changes per shop and book, relative to the last run in which the shop listed the book."""
    return history.detect_price_changes(
        history.get_offers(read_valid_records(spark, input_dir, [BOOK_SOURCE]))
    )


def stock_movements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return changes in each shop's reported stock levels: 'up', 'down', 'sold_out' or 'back_in_stock'."""
    return history.detect_stock_changes(
        history.get_offers(read_valid_records(spark, input_dir, [BOOK_SOURCE]))
    )


def record_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build SCD Type 2 record versions from the runs' datasets and publish them as the ``history`` table.

    A version is closed when category, price, rating, tags or availability change, or when the record is
    missing from a run.
    """
    with publish(spark, output_dir, "record_history") as folder:
        return write_table(
            history.versions(
                read_final_records(spark, input_dir), _read_runs(spark, input_dir)
            ),
            f"{folder}/history",
        )


def record_lifetimes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute cohort retention across runs to measure listing churn. Cohorts are defined by first-seen run."""
    return history.compute_cohort_retention(
        read_valid_records(spark, input_dir), _read_runs(spark, input_dir)
    )
