"""Source definitions for the crawled site types. A new type needs a ``Source`` and its validation rules."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from shelfsift.functions import page_fields, urls
from shelfsift.functions.html import PageField
from shelfsift.operators.cleaning import (
    BOOK_FIELDS,
    QUOTE_FIELDS,
    clean_book_rows,
    clean_quote_rows,
)
from shelfsift.operators.validation import validate_cleaned
from shelfsift.schemas import BOOKS, QUOTES


@dataclass(frozen=True)
class Source:
    """Configuration and processing functions specific to one site type."""

    name: str
    raw_table: str
    fields: Mapping[str, str]
    extract: Callable[[], PageField]
    guess_next: Callable[[Column], Column]
    clean: Callable[[DataFrame], DataFrame]

    def check(self, raw_df: DataFrame) -> DataFrame:
        """Clean, validate and fingerprint raw rows without dropping any."""
        return validate_cleaned(self.clean(raw_df))


BOOK_SOURCE = Source(
    name=BOOKS,
    raw_table="raw_books",
    fields=BOOK_FIELDS,
    extract=page_fields.books,
    guess_next=urls.guess_next_book_page,
    clean=clean_book_rows,
)
QUOTE_SOURCE = Source(
    name=QUOTES,
    raw_table="raw_quotes",
    fields=QUOTE_FIELDS,
    extract=page_fields.quotes,
    guess_next=urls.guess_next_quote_page,
    clean=clean_quote_rows,
)
SOURCES = (BOOK_SOURCE, QUOTE_SOURCE)


def by_source(build_expr: Callable[[Source], Column]) -> Column:
    """Return the ``build_expr`` expression for each row's ``source``, or null for an unknown source."""
    return coalesce(
        *(when(col("source") == source.name, build_expr(source)) for source in SOURCES)
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)
