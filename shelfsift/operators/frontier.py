"""Build the crawl *frontier*: the URLs that a live crawl requests next, across all sites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from shelfsift.functions import page_fields, urls
from shelfsift.functions.html import with_page_fields
from shelfsift.operators.fetches import is_success
from shelfsift.operators.kinds import by_source, union_all
from shelfsift.operators.walks import (
    CIRCUIT_BREAKER_THRESHOLD,
    CATEGORY,
    DETAIL,
    LISTING,
    ROBOTS,
)
from shelfsift.schemas import BOOKS, CRAWL_KEY, CRAWL_URL_KEY

FRONTIER_SCHEMA = "run_id bigint, site_id bigint, source string, purpose string, url string, page_num int, failures int"
REQUEST_KEY = [*CRAWL_URL_KEY, "purpose"]


def _to_frontier(
    df: DataFrame,
    purpose: str,
    url: Column,
    page_num: Column | int | None = None,
    failures: Column | int = 0,
) -> DataFrame:
    return df.select(
        *CRAWL_KEY,
        "source",
        lit(purpose).alias("purpose"),
        url.alias("url"),
        lit(page_num).cast("int").alias("page_num"),
        lit(failures).alias("failures"),
    )


def robots_frontier(crawls: DataFrame) -> DataFrame:
    """Return a frontier with each site's robots.txt URL."""
    return _to_frontier(
        crawls, ROBOTS, urls.resolve(col("start_url"), lit("/robots.txt"))
    )


def initial_frontier(crawls: DataFrame) -> DataFrame:
    """Return a frontier with each site's first listing page."""
    return _to_frontier(crawls, LISTING, col("start_url"), page_num=1)


def next_frontier(
    frontier: DataFrame, attempts: DataFrame, with_details: bool
) -> DataFrame:
    """Build the next frontier from fetch attempts: next pages (guessed if a listing failed), categories and details."""
    fields = {
        "next_url": page_fields.next_url(),
        "category_urls": page_fields.category_links().then(
            lambda links: links["category_url"]
        ),
        "book_urls": page_fields.book_urls(),
    }
    parsed_pages = with_page_fields(
        attempts.filter(is_success(col("status"))), **fields
    )
    outlinks = parsed_pages.select(*REQUEST_KEY, lit(True).alias("ok"), *fields)
    visits = frontier.join(outlinks, REQUEST_KEY, "left").fillna({"ok": False})
    listings = visits.filter(col("purpose") == LISTING)
    ok = col("ok")
    book_listings = listings.filter(col("source") == BOOKS)
    next_url = when(ok, col("next_url")).otherwise(
        by_source(lambda source: source.guess_next(col("url")))
    )
    candidates = [
        _to_frontier(
            listings,
            LISTING,
            next_url,
            col("page_num") + 1,
            when(ok, 0).otherwise(col("failures") + 1),
        ),
        _to_frontier(
            book_listings.filter(col("page_num") == 1),
            CATEGORY,
            explode("category_urls"),
        ),
        _to_frontier(
            visits.filter(col("purpose") == CATEGORY), CATEGORY, col("next_url")
        ),
        _to_frontier(
            book_listings.filter(lit(with_details)), DETAIL, explode("book_urls")
        ),
    ]
    return (
        union_all(candidates)
        .filter(col("url").isNotNull() & (col("failures") < CIRCUIT_BREAKER_THRESHOLD))
        .distinct()
    )
