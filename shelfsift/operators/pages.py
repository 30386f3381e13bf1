"""Extract pages and records from captures. HTML is parsed first, so only the extracted fields are shuffled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lag,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
)

from shelfsift.functions import page_fields, urls
from shelfsift.functions.html import PARSE_ERRORS, PageField, with_page_fields
from shelfsift.operators.kinds import SOURCES
from shelfsift.operators.ordering import first_per_group
from shelfsift.schemas import BOOKS, CRAWL_KEY, CRAWL_URL_KEY, QUOTES

# Fields that depend on a site's markup, and the missing-value rate that signals a redesign.
MONITORED_FIELDS = {
    BOOKS: ("title", "source_url", "price_raw", "rating_raw", "availability_raw"),
    QUOTES: ("quote_raw", "author_raw", "author_url"),
}
DRIFT_THRESHOLD = 0.25


def read_captures(
    captures: DataFrame, guarded: bool = False, **fields: PageField
) -> DataFrame:
    """Return the usable captures, with their HTML replaced by ``fields`` extracted by ``with_page_fields``."""
    usable = captures.filter((col("status") < 400) & col("html").isNotNull())
    field_cols = [*fields, PARSE_ERRORS] if guarded else fields
    return with_page_fields(usable, guarded=guarded, **fields).select(
        "capture_id", *CRAWL_URL_KEY, "fetched_at", *field_cols
    )


def get_latest_pages(
    captures: DataFrame, guarded: bool = False, **fields: PageField
) -> DataFrame:
    """Return the latest usable capture per crawl and URL, parsed as in ``read_captures``."""
    latest_first = [desc("fetched_at"), desc("capture_id")]
    return first_per_group(
        read_captures(captures, guarded, **fields), CRAWL_URL_KEY, latest_first
    )


def explode_items(
    pages: DataFrame, items_col: str, position_col: str = "pos"
) -> DataFrame:
    """Explode the ``items_col`` array into one row per struct, with its fields and 1-based position."""
    other_cols = [name for name in pages.columns if name != items_col]
    exploded = pages.select(*other_cols, posexplode(items_col).alias("_index", "_item"))
    return exploded.select(
        *other_cols, (col("_index") + 1).alias(position_col), "_item.*"
    )


def explode_capture_items(
    captures: DataFrame, items: PageField, position_col: str = "pos"
) -> DataFrame:
    """Return one row per item in each usable capture, deduplicating redelivered captures."""
    capture_items = (
        read_captures(captures, items=items)
        .select("capture_id", "items")
        .filter(size("items") > 0)
    )
    return explode_items(capture_items.distinct(), "items", position_col)


def compute_link_coverage(captures: DataFrame) -> DataFrame:
    """Count inbound links per crawl and target URL, and flag whether the target was captured."""
    pages = get_latest_pages(captures, targets=page_fields.link_targets())
    # Prepend each page's own URL at position 0, so the same aggregation also finds the captured URLs.
    page_urls = pages.select(
        *CRAWL_KEY, "capture_id", posexplode(array_prepend("targets", col("url")))
    )
    is_link, url = col("pos") > 0, col("col")
    target_url = when(is_link, urls.lower_scheme(url)).otherwise(url)
    per_page = (
        page_urls.filter(urls.is_http_url(url))
        .groupBy(*CRAWL_KEY, "capture_id", target_url.alias("target_url"))
        .agg(count_if(is_link).alias("links"), bool_or(~is_link).alias("captured"))
    )
    per_target = per_page.groupBy(*CRAWL_KEY, "target_url").agg(
        F.sum("links").alias("links"),
        count_if(col("links") > 0).alias("linking_pages"),
        bool_or("captured").alias("captured"),
    )
    return per_target.filter(col("links") > 0)


def detect_field_drift(captures: DataFrame) -> DataFrame:
    """Compute each monitored field's missing-value rate per crawl, and flag drift from the site's previous crawl."""
    parsed = read_captures(
        captures, **{source.name: source.extract() for source in SOURCES}
    )
    field_counts = [
        struct(
            lit(field).alias("field"),
            size(source).alias("records"),
            (size(source) - size(array_compact(f"{source}.{field}"))).alias("missing"),
        )
        for source, fields in MONITORED_FIELDS.items()
        for field in fields
    ]
    pages = parsed.groupBy(CRAWL_URL_KEY).agg(
        max_by(array(*field_counts), struct("fetched_at", "capture_id")).alias(
            "tallies"
        )
    )
    run_window = Window.partitionBy("site_id", "field").orderBy("run_id")
    crawl_stats = (
        pages.select(*CRAWL_KEY, inline("tallies"))
        .filter(col("records") > 0)
        .groupBy(*CRAWL_KEY, "field")
        .agg(F.sum("records").alias("records"), F.sum("missing").alias("missing"))
        .withColumn("missing_share", col("missing") / col("records"))
        .withColumn("previous_share", lag("missing_share").over(run_window))
    )
    has_drifted = (col("missing_share") >= DRIFT_THRESHOLD) & (
        col("previous_share") < DRIFT_THRESHOLD
    )
    return crawl_stats.withColumn("drifted", coalesce(has_drifted, lit(False)))
