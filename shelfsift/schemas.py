"""Schemas of the input tables and the canonical record."""

from pyspark.sql import DataFrame

BOOKS = "books"
QUOTES = "quotes"
SOURCE_NAMES = (BOOKS, QUOTES)

# Canonical record schema, in the order of the dataset's CSV header.
CANONICAL_TYPES = {
    "source": "string",
    "name_or_title": "string",
    "category": "string",
    "price": "double",
    "rating": "int",
    "author": "string",
    "tags": "string",
    "source_url": "string",
    "scraped_at": "string",
    "description": "string",
    "availability": "string",
    "author_url": "string",
}
CANONICAL_COLUMNS = list(CANONICAL_TYPES)

# Schema of the persistent record table.
STORED_TYPES = {
    "fingerprint": "string",
    **CANONICAL_TYPES,
    "price": "decimal(10,2)",
    "rating": "smallint",
    "scraped_at": "timestamp",
    "first_seen_at": "timestamp",
    "last_seen_at": "timestamp",
}
STORED_COLUMNS = list(STORED_TYPES)

# Identifies the table version in which a row was written.
VERSION_COLUMN = "table_version"

RATINGS = (1, 2, 3, 4, 5)

# A crawl is one site in one run; a page or request is one URL in a crawl.
CRAWL_KEY = ["run_id", "site_id"]
CRAWL_URL_KEY = [*CRAWL_KEY, "url"]
CRAWL_PAGE_KEY = [*CRAWL_KEY, "page_num"]

# Sort order by crawl position. Deduplication keeps the first record in this order.
CRAWL_ORDER = ["source", "site_id", "page_num", "pos", "record_id"]

# A canonical record with its identifiers and crawl position.
LISTED_RECORD_TYPES = {
    "run_id": "bigint",
    "fingerprint": "string",
    "site_id": "bigint",
    "page_num": "int",
    "pos": "int",
    "record_id": "bigint",
    **CANONICAL_TYPES,
}
LISTED_RECORD_COLUMNS = list(LISTED_RECORD_TYPES)

# Columns retained for cleaned rows from any source, in addition to their scraped fields.
CLEANED_TYPES = {
    **LISTED_RECORD_TYPES,
    "collected_at": "timestamp",
    "cleaning_error": "boolean",
}

# Dataset sort order: crawl order, with sources in their listed order. ``row_no`` breaks ties between copies of a row.
DATASET_ORDER = ["source_no", *CRAWL_ORDER[1:], "row_no"]


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def get_schema_ddl(df: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string, with every column nullable."""
    return to_ddl(dict(df.dtypes))


_RAW_METADATA_SCHEMA = "record_id bigint, run_id bigint, site_id bigint, page_num int, pos int, collected_at timestamp"

TABLES = {
    "crawl_runs": (
        "run_id bigint, started_at timestamp, ended_at timestamp, sources string, max_pages int, "
        "with_details boolean, delay_ms int, retries int"
    ),
    "sites": "site_id bigint, source string, scraper_name string, start_url string",
    "raw_books": (
        f"{_RAW_METADATA_SCHEMA}, title string, source_url string, price_raw string, rating_raw string, "
        "availability_raw string, category_raw string, description_raw string"
    ),
    "raw_quotes": (
        f"{_RAW_METADATA_SCHEMA}, quote_raw string, author_raw string, tags_raw array<string>, author_url string, "
        "source_url string"
    ),
    "fetch_log": (
        "attempt_id bigint, run_id bigint, site_id bigint, host string, url string, purpose string, "
        "page_num int, requested_at timestamp, status int, elapsed_ms int"
    ),
    "page_captures": (
        "capture_id bigint, run_id bigint, site_id bigint, host string, url string, fetched_at timestamp, "
        "status int, html string"
    ),
    "robots_files": "site_id bigint, status int, body string",
    "checkpoint_files": "checkpoint_id bigint, run_id bigint, site_id bigint, body string",
    "checkpoint_records": "checkpoint_id bigint, run_id bigint, site_id bigint, ordinal bigint, record string",
    "state_files": "file_id bigint, site_id bigint, body string",
    "imported_records": f"row_id bigint, {to_ddl(CANONICAL_TYPES)}",
    "stored_records": to_ddl(STORED_TYPES),
}
