"""A current snapshot of all sites' records, as one dataset that tolerates a failed or partial latest run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, desc

from shelfsift.operators.fetches import is_failed_page
from shelfsift.operators.incremental import build_site_schedule
from shelfsift.operators.kinds import SOURCES, union_all
from shelfsift.operators.ordering import first_per_group, number_rows
from shelfsift.operators.skew import make_lookup_joiner
from shelfsift.operators.validation import is_valid
from shelfsift.plans.inputs import (
    read_all_raw_records,
    read_request_outcomes,
    read_raw_records,
)
from shelfsift.schemas import (
    CANONICAL_COLUMNS,
    CRAWL_KEY,
    CRAWL_ORDER,
    LISTED_RECORD_COLUMNS,
)
from shelfsift.sources.exports import write_csv, write_json
from shelfsift.sources.tables import filter_by_runs, read_table
from shelfsift.sources.versions import publish
from shelfsift.workspace import materialize, run_concurrently, stage


def current_catalogue(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each site's latest complete crawl into one dataset, so that an incomplete run does not drop records.

    A crawl is complete if no page failed and its run had no page limit. A site with no complete crawl falls back to
    its latest crawl, with ``complete`` set to false. Valid records are deduplicated by fingerprint, keeping the first
    in crawl order, and ``site_count`` is the number of sites that list each one. Only the selected crawls are cleaned.

    Publishes the ``catalogue`` as CSV in crawl order, and a ``report`` with a JSON line for each site's crawl.
    """
    crawls = read_all_raw_records(spark, input_dir).select(CRAWL_KEY).distinct()
    failed_pages = read_request_outcomes(spark, input_dir).filter(is_failed_page())
    schedule = build_site_schedule(
        crawls, failed_pages, read_table(spark, input_dir, "crawl_runs")
    )
    crawl_status = schedule.select(*CRAWL_KEY, col("published").alias("complete"))
    selected_crawls = materialize(
        first_per_group(crawl_status, ["site_id"], [desc("complete"), desc("run_id")])
    )
    join_selected = make_lookup_joiner(selected_crawls, CRAWL_KEY)
    run_ids = [
        row["run_id"] for row in selected_crawls.select("run_id").distinct().collect()
    ]
    validated = union_all(
        source.check(
            join_selected(
                filter_by_runs(read_raw_records(spark, input_dir, source), run_ids),
                "inner",
            )
        )
        for source in SOURCES
    )
    valid = stage(
        validated.filter(is_valid()).select(*LISTED_RECORD_COLUMNS, "complete")
    )
    site_counts = valid.groupBy("fingerprint").agg(
        count_distinct("site_id").alias("site_count")
    )
    deduplicated = first_per_group(valid, ["fingerprint"], CRAWL_ORDER)
    catalogue = number_rows(deduplicated.join(site_counts, "fingerprint"), CRAWL_ORDER)
    with publish(spark, output_dir, "current_catalogue") as publish_dir:
        run_concurrently(
            spark,
            lambda: write_csv(
                catalogue.sortWithinPartitions("ordinal"), f"{publish_dir}/catalogue"
            ),
            lambda: write_json(selected_crawls, f"{publish_dir}/report"),
        )
    return catalogue.select(
        "fingerprint",
        *CRAWL_KEY,
        "record_id",
        *CANONICAL_COLUMNS,
        "complete",
        "site_count",
    )
