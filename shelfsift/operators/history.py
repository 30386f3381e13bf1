"""Track record changes across runs. Every window partition in this module has at most one row per run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    lag,
    lead,
    max_by,
    min_by,
    posexplode,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from shelfsift.functions.numbers import parse_stock
from shelfsift.operators.ordering import first_per_group
from shelfsift.operators.skew import join_runs
from shelfsift.schemas import CRAWL_ORDER

OFFER_KEY = ["site_id", "fingerprint", "run_id"]

# A change in any of these columns creates a new version of a record.
VERSIONED_COLUMNS = ["category", "price", "rating", "tags", "availability"]


def get_offers(valid_books: DataFrame) -> DataFrame:
    """Return the first listing of each book for each site and run."""
    return first_per_group(valid_books, OFFER_KEY, CRAWL_ORDER)


def _detect_changes(offers: DataFrame, column: str) -> DataFrame:
    """Return offers whose ``column`` differs from the site's previous offer, with ``old_`` and ``new_`` columns."""
    offer_window = Window.partitionBy("site_id", "fingerprint").orderBy("run_id")
    with_previous = offers.withColumns(
        {
            "previous_run_id": lag("run_id").over(offer_window),
            f"old_{column}": lag(column).over(offer_window),
        }
    )
    return with_previous.filter(col(f"old_{column}") != col(column)).withColumnRenamed(
        column, f"new_{column}"
    )


def detect_price_changes(offers: DataFrame) -> DataFrame:
    """Return one row per price change for each site and book."""
    change_pct = try_divide(100 * (col("new_price") - col("old_price")), "old_price")
    return _detect_changes(offers, "price").select(
        *OFFER_KEY,
        "previous_run_id",
        "name_or_title",
        "old_price",
        "new_price",
        change_pct.alias("change_pct"),
    )


def detect_stock_changes(offers: DataFrame) -> DataFrame:
    """Return one row per stock change for each site and book, skipping offers with an unknown stock level."""
    with_stock = offers.withColumn("stock", parse_stock(col("availability"))).dropna(
        subset="stock"
    )
    old, new = col("old_stock"), col("new_stock")
    movement = (
        when(new == 0, "sold_out")
        .when(old == 0, "back_in_stock")
        .when(new > old, "up")
        .otherwise("down")
    )
    return _detect_changes(with_stock, "stock").select(
        *OFFER_KEY, "previous_run_id", old, new, movement.alias("movement")
    )


def _build_run_calendar(runs: DataFrame) -> DataFrame:
    run_window = Window.orderBy("run_id")
    return runs.select(
        "run_id",
        "started_at",
        row_number().over(run_window).alias("run_no"),
        count("*").over(Window.partitionBy()).alias("run_count"),
        lead("started_at").over(run_window).alias("next_started_at"),
    )


def versions(final_records: DataFrame, runs: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per span of consecutive runs in which a record was present and unchanged."""
    record_window = Window.partitionBy("fingerprint").orderBy("run_no")
    values = struct(*VERSIONED_COLUMNS)
    is_same_version = (lag("run_no").over(record_window) == col("run_no") - 1) & (
        lag(values).over(record_window) == values
    )
    return (
        join_runs(final_records, _build_run_calendar(runs))
        .withColumn("opens", when(is_same_version, 0).otherwise(1))
        .withColumn("version", F.sum("opens").over(record_window).cast("int"))
        .groupBy("fingerprint", "version", *VERSIONED_COLUMNS)
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            min_by("started_at", "run_id").alias("valid_from"),
            max_by("next_started_at", "run_id").alias("valid_to"),
        )
    )


def compute_cohort_retention(valid: DataFrame, runs: DataFrame) -> DataFrame:
    """Group records into cohorts by source and first run, and count those present and reappearing in each later run."""
    calendar = _build_run_calendar(runs)
    record_window = Window.partitionBy("fingerprint").orderBy("run_no")
    occurrences = (
        join_runs(valid.select("source", "fingerprint", "run_id").distinct(), calendar)
        .withColumn("first_run_id", first("run_id").over(record_window))
        .withColumn("is_back", lag("run_no").over(record_window) < col("run_no") - 1)
    )
    cohort_key = ["source", "first_run_id"]
    cohort_counts = occurrences.groupBy(*cohort_key, "run_no", "run_count").agg(
        count("*").alias("present"), count_if("is_back").alias("returned")
    )
    # Fill gaps by expanding each row over the following runs in which the cohort has no records.
    cohort_window = Window.partitionBy(*cohort_key).orderBy("run_no")
    spans = cohort_counts.withColumns(
        {
            "cohort_size": first("present").over(cohort_window),
            "last_no": coalesce(lead("run_no").over(cohort_window) - 1, "run_count"),
        }
    )
    filled = spans.select(
        *cohort_key,
        "cohort_size",
        "present",
        "returned",
        posexplode(sequence("run_no", "last_no")).alias("distance", "run_no"),
    )
    counts = {
        name: when(col("distance") == 0, col(name)).otherwise(0)
        for name in ("present", "returned")
    }
    return (
        filled.withColumns(counts)
        .join(calendar, "run_no")
        .select(
            *cohort_key,
            "run_id",
            "cohort_size",
            *counts,
            (col("present") / col("cohort_size")).alias("present_share"),
        )
    )
