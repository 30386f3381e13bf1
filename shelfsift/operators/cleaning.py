"""Cleaning raw records of either source into the twelve canonical columns.

A cleaner keeps every row and every column. The scraped fields stay as ``raw_<canonical name>``, and
``cleaning_error`` marks rows whose addresses cannot be read at all.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
)

from shelfsift.functions import urls
from shelfsift.functions.binding import let, with_computed_columns
from shelfsift.functions.numbers import parse_price, parse_rating, round_to_cents
from shelfsift.functions.text import TAG_SEPARATOR, join_tags, tidy, unquote
from shelfsift.functions.timestamps import iso_text
from shelfsift.schemas import BOOKS, CANONICAL_TYPES, QUOTES, RATINGS

# The scraped field that each canonical column comes from.
BOOK_FIELDS = {
    "name_or_title": "title",
    "source_url": "source_url",
    "price": "price_raw",
    "rating": "rating_raw",
    "availability": "availability_raw",
    "category": "category_raw",
    "description": "description_raw",
}
QUOTE_FIELDS = {
    "name_or_title": "quote_raw",
    "author": "author_raw",
    "tags": "tags_raw",
    "author_url": "author_url",
    "source_url": "source_url",
}


def raw_value(field: str) -> Column:
    """The uncleaned value of a canonical column, on a row that a cleaner returned."""
    return col(f"raw_{field}")


@cache
def _clean_field(field: str, text_cleaner: Callable[[Column], Column] = tidy) -> Column:
    cleaners = {
        "price": parse_price,
        "rating": parse_rating,
        "tags": join_tags,
        "source_url": lambda url: when(urls.is_simple_url(url), url).otherwise(
            urls.normalize(tidy(url))
        ),
    }
    return cleaners.get(field, text_cleaner)(raw_value(field))


@cache
def _resolve_linked_urls() -> Column:
    def result(page: Column, link: Column, unreadable: Column) -> Column:
        return struct(
            page.alias("source_url"),
            link.alias("author_url"),
            unreadable.alias("cleaning_error"),
        )

    def work_out(tidied: Column) -> Column:
        page, link = tidied[0], tidied[1]
        unreadable = (
            page.isNotNull()
            & link.isNotNull()
            & (urls.is_malformed(page) | urls.is_malformed(link))
        )
        absolute = (
            when(unreadable, None)
            .when(urls.has_scheme(page), urls.resolve(page, link))
            .otherwise(link)
        )
        return result(urls.normalize(page), let(absolute, urls.normalize), unreadable)

    page = raw_value("source_url")
    link = raw_value("author_url")
    needs_nothing = urls.is_simple_url(page) & (
        link.isNull() | urls.is_simple_url(link)
    )
    worked_out = let(transform(array(page, link), tidy), work_out)
    return when(needs_nothing, result(page, link, lit(False))).otherwise(worked_out)


def _with_linked_urls(rows: DataFrame) -> DataFrame:
    """Clean the address of a page together with the author link on it, which may be relative."""
    return rows.select("*", inline(array(_resolve_linked_urls())))


def _rename_raw_fields(raw: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Rename the scraped fields. One that was not scraped, like the category on a listing page, is null."""
    present = raw.columns
    if absent := {
        column: lit(None).cast("string")
        for column in fields.values()
        if column not in present
    }:
        raw = raw.withColumns(absent)
    return raw.withColumnsRenamed(
        {column: f"raw_{field}" for field, column in fields.items()}
    )


@cache
def _typed_null(field: str) -> Column:
    return lit(None).cast(CANONICAL_TYPES[field])


@cache
def _scraped_at() -> Column:
    return iso_text(col("collected_at"))


def _add_remaining_columns(
    rows: DataFrame, source: str, fields: dict[str, str], **further: Column
) -> DataFrame:
    """Add the canonical columns that validation does not read; a job that ignores them skips their work."""
    present = rows.columns
    rest = {
        name: _clean_field(name) if name in fields else _typed_null(name)
        for name in CANONICAL_TYPES
        if name not in present
    }
    return rows.withColumns(
        {**rest, "source": lit(source), "scraped_at": _scraped_at(), **further}
    )


def clean_book_rows(raw: DataFrame) -> DataFrame:
    """Clean rows that have ``collected_at`` and the scraped fields of a book."""
    rows = _rename_raw_fields(raw, BOOK_FIELDS)
    # In three steps, because the JVM does not compile a generated method that does all of it.
    for fields in (("price",), ("rating", "source_url"), ("name_or_title", "category")):
        rows = with_computed_columns(
            rows, **{field: _clean_field(field) for field in fields}
        )
    return _add_remaining_columns(rows, BOOKS, BOOK_FIELDS, cleaning_error=lit(False))


def clean_quote_rows(raw: DataFrame) -> DataFrame:
    """Clean rows that have ``collected_at`` and the scraped fields of a quote."""
    rows = _with_linked_urls(_rename_raw_fields(raw, QUOTE_FIELDS))
    rows = with_computed_columns(
        rows,
        name_or_title=_clean_field("name_or_title", unquote),
        author=_clean_field("author"),
    )
    return _add_remaining_columns(rows, QUOTES, QUOTE_FIELDS)


def clean_urls(rows: DataFrame) -> DataFrame:
    """Clean only ``source_url`` and, if the rows have one, ``author_url``."""
    return _with_linked_urls(
        _rename_raw_fields(
            rows, {field: field for field in ("source_url", "author_url")}
        )
    )


def reclean_rows(records: DataFrame) -> DataFrame:
    """Clean rows that already have the canonical columns and types, as other collectors hand them over."""
    name = col("name_or_title")
    rating = col("rating")
    return clean_urls(records).withColumns(
        {
            **{
                field: tidy(col(field))
                for field in ("category", "author", "description", "availability")
            },
            "name_or_title": when(col("source") == QUOTES, unquote(name)).otherwise(
                tidy(name)
            ),
            "price": round_to_cents(col("price")),
            "rating": when(rating.isin(*RATINGS), rating),
            "tags": join_tags(split("tags", TAG_SEPARATOR)),
        }
    )
