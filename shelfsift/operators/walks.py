"""Crawler-style traversal of captured sites: listing pagination, which continues past failures, and category pages."""

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    element_at,
    explode,
    get,
    inline,
    isnull,
    lit,
    map_contains_key,
    map_values,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    when,
)

from shelfsift.functions import page_fields
from shelfsift.functions.binding import let
from shelfsift.functions.html import PARSE_ERRORS, PageField
from shelfsift.operators.chains import follow_chains
from shelfsift.operators.confluences import count_links, with_link_ranges
from shelfsift.operators.kinds import BOOK_SOURCE, Source, by_source, union_all
from shelfsift.operators.pages import get_latest_pages, explode_items
from shelfsift.operators.skew import join_runs, make_lookup_joiner, salted_join
from shelfsift.schemas import BOOKS, CRAWL_KEY, CRAWL_URL_KEY, SOURCE_NAMES
from shelfsift.settings import within_page_limit
from shelfsift.workspace import materialize, stage

# A listing walk stops after this many consecutive failed pages; a category walk stops at its first failure.
CIRCUIT_BREAKER_THRESHOLD = 3

LISTING = "listing"
CATEGORY = "category"
DETAIL = "detail"
ROBOTS = "robots"

UNPARSED_PAGE_SCHEMA = "run_id bigint, site_id bigint, url string, source string, purpose string, capture_id bigint, error string"


def get_captured_crawls(
    captures: DataFrame, sites: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the crawls in ``captures`` that have a known run and source, with their site and run settings."""
    known_sites = sites.filter(col("source").isin(*SOURCE_NAMES)).select(
        "site_id", "source", "start_url"
    )
    options = runs.select(
        "run_id", "started_at", "sources", "max_pages", "with_details"
    )
    return materialize(
        join_runs(
            captures.select(CRAWL_KEY).distinct().join(known_sites, "site_id"), options
        )
    )


def parse_linked_pages(captures: DataFrame, **fields: PageField) -> DataFrame:
    """Parse each page's ``next_url`` and ``fields`` once and stage the result. A walk reads only the link columns."""
    return stage(get_latest_pages(captures, next_url=page_fields.next_url(), **fields))


def try_parse_linked_pages(
    captures: DataFrame, guess_next: Callable[[Column], Column], **fields: PageField
) -> DataFrame:
    """Parse pages like ``parse_linked_pages``, but record a parser failure in the page's ``error`` column.

    A field that fails to parse gets the value it would have on an empty page. If the next link fails to parse,
    ``next_url`` falls back to ``guess_next``.
    """
    link_field = page_fields.next_url()
    errors = col(PARSE_ERRORS)
    has_link_error = map_contains_key(errors, link_field.snippets.name)
    next_url = link_field.then(
        lambda url: when(has_link_error, guess_next(col("url"))).otherwise(url)
    )
    pages = get_latest_pages(captures, guarded=True, next_url=next_url, **fields)
    return stage(
        pages.withColumn("error", get(map_values(errors), 0)).drop(PARSE_ERRORS)
    )


def listing_starts(crawls: DataFrame) -> DataFrame:
    """Seed one listing walk per row at its ``start_url``, which is page 1 unless ``first_page`` is provided."""
    walk_columns = {"purpose": lit(LISTING), "patience": lit(CIRCUIT_BREAKER_THRESHOLD)}
    if "first_page" not in crawls.columns:
        walk_columns["first_page"] = lit(1)
    return (
        crawls.drop("started_at", "sources", "with_details")
        .withColumnRenamed("start_url", "url")
        .withColumns(walk_columns)
    )


def category_starts(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Seed one category walk per distinct URL in the sidebar of a catalogue's start page.

    The category name comes from the last link to that URL. Where pagination chains merge, only the walk from the
    last link continues.
    """
    start_pages = crawls.filter(col("source") == BOOKS).select(
        *CRAWL_KEY, "source", col("start_url").alias("url")
    )
    sidebars = pages.filter(size("category_links") > 0).select(
        *CRAWL_URL_KEY, "category_links"
    )
    links = explode_items(
        start_pages.join(sidebars, CRAWL_URL_KEY), "category_links", "link_no"
    )
    starts = links.groupBy(*CRAWL_KEY, "source", col("category_url").alias("url")).agg(
        F.max("link_no").alias("link_no"),
        max_by("category", "link_no").alias("category"),
        count("*").alias("link_count"),
    )
    return starts.withColumns(
        {"purpose": lit(CATEGORY), "patience": lit(1), "precedence": col("link_no")}
    )


def guess_by_source(url: Column) -> Column:
    """Infer the URL of the page after ``url`` from the pagination pattern of the row's ``source``."""
    return by_source(lambda source: source.guess_next(url))


@cache
def _fallback_links() -> Column:
    """Build the inferred links to follow if ``url`` and subsequent pages fail, up to the circuit breaker threshold."""

    def append_next_url(urls: Column, _: Column) -> Column:
        return array_append(urls, let(element_at(urls, -1), guess_by_source))

    def to_links(urls: Column) -> Column:
        return transform(
            attempts,
            lambda n: struct(urls[n - 1].alias("url"), urls[n].alias("next_url")),
        )

    attempts = sequence(lit(1), lit(CIRCUIT_BREAKER_THRESHOLD))
    return aggregate(attempts, array("url"), append_next_url, to_links)


def walk(
    pages: DataFrame,
    listings: DataFrame | None = None,
    categories: DataFrame | None = None,
) -> DataFrame:
    """Return the steps of listing and category walks (see ``follow_chains``).

    Listing walks continue past failed pages by inferring the next URL.
    """
    if listings is None:
        return follow_chains(pages, categories)
    links = pages.filter(col("next_url").isNotNull()).select(
        *CRAWL_KEY, col("next_url").alias("url")
    )
    missing_urls = (
        links.union(listings.select(CRAWL_URL_KEY))
        .distinct()
        .join(pages, CRAWL_URL_KEY, "left_anti")
    )
    failures = salted_join(
        missing_urls,
        listings.select("site_id", "source").distinct(),
        ["site_id"],
        sized_by=pages,
    )
    starts = listings if categories is None else union_all([listings, categories])
    return follow_chains(
        pages, starts, failures.select(*CRAWL_KEY, inline(_fallback_links()))
    )


def listing_steps(steps: DataFrame) -> DataFrame:
    """Return the listing walk steps within the run's page limit, numbered by ``page_num``."""
    numbered = steps.withColumn("page_num", try_add("first_page", col("step") - 1))
    return numbered.filter(
        (col("purpose") == LISTING) & within_page_limit(col("page_num"))
    )


def book_categories(steps: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the last category that lists each ``book_url`` and the number of links leading to it, per crawl.

    ``steps`` must be materialized, and ``pages`` must have a ``book_urls`` array column.
    """
    books = _group_category_books(
        with_link_ranges(steps.filter(col("purpose") == CATEGORY)), pages
    )
    # A crawl has at most two distinct ranges per link.
    return books.agg(
        _last_category(), count_links(collect_set("links")).alias("link_count")
    )


def _group_category_books(visits: DataFrame, pages: DataFrame) -> GroupedData:
    pages_with_books = pages.filter(size("book_urls") > 0).select(
        *CRAWL_URL_KEY, "book_urls"
    )
    books = visits.join(pages_with_books, CRAWL_URL_KEY).withColumn(
        "book_url", explode("book_urls")
    )
    return books.filter(col("book_url").isNotNull()).groupBy(*CRAWL_KEY, "book_url")


def _last_category() -> Column:
    return max_by("category", "link_no").alias("category")


def walk_outcomes(crawls: DataFrame, steps: DataFrame, pages: DataFrame) -> DataFrame:
    """Summarize each listing walk, including its stop reason and failed URLs.

    ``pages`` must have a record count column named after each source.
    """
    steps_with_counts = listing_steps(steps).join(
        pages.select(*CRAWL_URL_KEY, *SOURCE_NAMES), CRAWL_URL_KEY, "left"
    )
    ok = col("ok")
    record_count = by_source(lambda source: col(source.name))
    walk_stats = steps_with_counts.groupBy(CRAWL_KEY).agg(
        count("*").alias("steps"),
        count_if(ok).alias("pages_ok"),
        sort_array(collect_list(when(~ok, struct("page_num", "url"))))["url"].alias(
            "failed_urls"
        ),
        F.sum(record_count).alias("records"),
        count_if(record_count == 0).alias("empty_pages"),
        bool_or(ok & col("next_url").isNull()).alias("reached_end"),
        F.max(when(ok, col("page_num"))).alias("last_ok"),
    )
    stop_reason = (
        when(col("reached_end"), "end")
        .when(col("steps") - col("last_ok") >= CIRCUIT_BREAKER_THRESHOLD, "breaker")
        .when(~within_page_limit(col("steps") + 1), "page_cap")
        .otherwise("cycle")
    )
    return (
        crawls.join(walk_stats, CRAWL_KEY, "left")
        .fillna(0, ["steps", "pages_ok", "records", "empty_pages", "last_ok"])
        .withColumns(
            {
                "failed_urls": coalesce("failed_urls", array()),
                "stop_reason": stop_reason,
            }
        )
        .withColumn(
            "had_failures",
            (col("pages_ok") < col("steps")) | (col("stop_reason") == "page_cap"),
        )
        .select(
            *CRAWL_KEY,
            "steps",
            "pages_ok",
            "failed_urls",
            "records",
            "empty_pages",
            "stop_reason",
            "had_failures",
        )
    )


class Scrape:
    """Extracts one source's raw records from the given materialized crawls, using each run's options.

    Only captures from those crawls are parsed. Sidebars are parsed only on start pages, and descriptions only when
    requested. If a parser fails on a page, it yields no data for that page, which is reported in ``unparsed_pages``.
    """

    def __init__(
        self,
        captures: DataFrame,
        crawls: DataFrame,
        source: Source,
        listings: DataFrame | None = None,
    ) -> None:
        self._source = source
        self._crawls = crawls.filter(col("source") == source.name)
        fields = {source.name: source.extract()}
        if source is BOOK_SOURCE:
            fields["category_links"] = page_fields.category_links().only_if(
                F.hash("url") == col("start_hash")
            )
            fields["description"] = page_fields.description().only_if(
                col("with_details")
            )
        crawl_lookup = self._crawls.select(
            *CRAWL_KEY, "with_details", F.hash("start_url").alias("start_hash")
        )
        self._pages = try_parse_linked_pages(
            make_lookup_joiner(crawl_lookup, CRAWL_KEY)(captures, "inner"),
            source.guess_next,
            **fields,
        )
        categories = (
            category_starts(self._crawls, self._pages)
            if source is BOOK_SOURCE
            else None
        )
        listings = listing_starts(self._crawls) if listings is None else listings
        self._steps = materialize(walk(self._pages, listings, categories))

    def records(self) -> DataFrame:
        """Return one row per record on a visited listing page.

        Books are enriched with their category and, if requested, their description.
        """
        records = self._listed
        if self._source is BOOK_SOURCE:
            records = salted_join(
                records,
                self._book_facts(),
                [*CRAWL_KEY, "source_url"],
                "left",
                self._listed_at_most,
            )
            with_details = col("run_id").isin(self._runs_with_details)
            records = records.withColumns(
                {
                    "category_raw": coalesce("category", "category_raw"),
                    "description_raw": when(with_details, col("description")).otherwise(
                        col("description_raw")
                    ),
                }
            )
        return records.select(
            *CRAWL_KEY,
            "page_num",
            "pos",
            "record_id",
            "fetched_at",
            *self._source.fields.values(),
        )

    def visits(self) -> DataFrame:
        """Return each crawl's listing, category and requested detail URLs, and whether a page was found (``ok``).

        Listing pages also have a ``page_num`` and, if found, a ``records`` count.
        """
        record_counts = self._pages.select(
            *CRAWL_URL_KEY, size(self._source.name).cast("bigint").alias("records")
        )
        return (
            self._addresses(self._steps)
            .join(record_counts, CRAWL_URL_KEY, "left")
            .select(
                *CRAWL_URL_KEY,
                "source",
                "purpose",
                "page_num",
                col("records").isNotNull().alias("ok"),
                when(col("purpose") == LISTING, col("records")).alias("records"),
            )
        )

    def missing_pages(self) -> DataFrame:
        """Return the ``visits`` for which no page was found."""
        urls = self._addresses(self._steps.filter(~col("ok"))).drop("page_num")
        return (
            urls.join(self._pages, CRAWL_URL_KEY, "left_anti")
            if self._source is BOOK_SOURCE
            else urls
        )

    def unparsed_pages(self) -> DataFrame:
        """Return the ``visits`` whose page had a parse error, with the columns of ``UNPARSED_PAGE_SCHEMA``."""
        failed = self._pages.filter(col("error").isNotNull()).select(
            *CRAWL_URL_KEY, "capture_id", "error"
        )
        if failed.isEmpty():
            return failed.sparkSession.createDataFrame([], UNPARSED_PAGE_SCHEMA).limit(
                0
            )
        return (
            self._addresses(self._steps)
            .select(*CRAWL_URL_KEY, "source", "purpose")
            .join(failed, CRAWL_URL_KEY)
        )

    def _addresses(self, steps: DataFrame) -> DataFrame:
        urls = listing_steps(steps).select(*CRAWL_URL_KEY, "purpose", "page_num")
        if self._source is BOOK_SOURCE:
            books = self._listed.filter(
                col("run_id").isin(self._runs_with_details)
                & col("source_url").isNotNull()
            )
            details = books.select(*CRAWL_KEY, "source_url", lit(DETAIL))
            categories = steps.filter(col("purpose") == CATEGORY).select(
                *CRAWL_URL_KEY, "purpose"
            )
            urls = union_all([urls, categories.union(details).distinct()])
        return urls.withColumn("source", lit(self._source.name))

    @cached_property
    def _runs_with_details(self) -> list[int]:
        return [
            row["run_id"]
            for row in self._crawls.filter("with_details")
            .select("run_id")
            .distinct()
            .collect()
        ]

    @cached_property
    def _listed(self) -> DataFrame:
        name = self._source.name
        pages = self._pages.filter(size(name) > 0).select(
            *CRAWL_URL_KEY, "fetched_at", name
        )
        records = explode_items(
            listing_steps(self._steps)
            .select(*CRAWL_URL_KEY, "page_num")
            .join(pages, CRAWL_URL_KEY),
            name,
        )
        missing_columns = set(self._source.fields.values()) - set(records.columns)
        dtypes = {"record_id": "bigint", **dict.fromkeys(missing_columns, "string")}
        return records.withColumns(
            {field: lit(None).cast(dtype) for field, dtype in dtypes.items()}
        )

    @property
    def _listed_at_most(self) -> DataFrame:
        """A superset of the listed records that is cheap to count."""
        return explode_items(self._pages, self._source.name)

    def _book_facts(self) -> DataFrame:
        """Return the category and description for each crawl and book URL."""
        visits = self._steps.filter((col("purpose") == CATEGORY) & isnull("joins"))
        pages = self._pages.withColumn("book_urls", col(f"{BOOKS}.source_url"))
        categories = _group_category_books(visits, pages).agg(_last_category())
        descriptions = self._pages.filter(col("description").isNotNull()).select(
            *CRAWL_URL_KEY, "description"
        )
        attributes = union_all(
            [categories.withColumnRenamed("book_url", "url"), descriptions]
        )
        return attributes.groupBy(*CRAWL_KEY, col("url").alias("source_url")).agg(
            F.max("category").alias("category"),
            F.max("description").alias("description"),
        )
