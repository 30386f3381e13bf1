"""Validation rules for canonical records and dataset-level release checks."""

from collections.abc import Mapping
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from shelfsift.functions.text import fingerprint, is_blank, is_untrimmed
from shelfsift.functions.timestamps import parse_iso
from shelfsift.schemas import BOOKS, CANONICAL_TYPES, QUOTES, RATINGS, SOURCE_NAMES

CLEANING_ERROR = "cleaning_error"

# The first character produced when a UTF-8 pound sign or no-break space is decoded as Latin-1.
MOJIBAKE_MARK = "Â"


def _has_http_scheme(url: Column) -> Column:
    return url.startswith("https://") | url.startswith("http://")


@cache
def rules() -> dict[str, Column]:
    """Map each reason code, in reporting order, to a condition that is true when a record violates the rule."""
    source = col("source")
    price = col("price")
    rating = col("rating")
    is_book = source == BOOKS
    is_quote = source == QUOTES
    return {
        "invalid_source": source.isNull() | ~source.isin(*SOURCE_NAMES),
        "missing_name_or_title": is_blank(col("name_or_title")),
        "invalid_source_url": col("source_url").isNull()
        | ~_has_http_scheme(col("source_url")),
        "invalid_scraped_at": coalesce("scraped_at", lit("")) == "",
        "invalid_price": is_book & (price.isNull() | (price < 0)),
        "invalid_rating": is_book & (rating.isNull() | ~rating.isin(*RATINGS)),
        "missing_category": is_book & is_blank(col("category")),
        "missing_author": is_quote & is_blank(col("author")),
        "invalid_author_url": is_quote & ~_has_http_scheme(col("author_url")),
    }


def matching_rule_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the conditions that are true for a row, in the given order."""
    return array_remove(
        array(
            lit(""),
            *(
                when(condition, name).otherwise("")
                for name, condition in conditions.items()
            ),
        ),
        "",
    )


@cache
def reasons() -> Column:
    """Return all rejection reasons for a canonical record, or an empty array if it is valid."""
    return matching_rule_names(rules())


def is_valid() -> Column:
    """Return a condition that is true when a row's ``reasons`` array is empty."""
    return size("reasons") == 0


def common_rules() -> dict[str, Column]:
    """Return the subset of ``rules`` that applies to every source."""
    return {
        name: rules()[name]
        for name in (
            "missing_name_or_title",
            "invalid_source_url",
            "invalid_scraped_at",
        )
    }


def cleaned_row_rules() -> dict[str, Column]:
    """Return the ``rules`` for cleaned books and quotes, which still have a ``collected_at`` column."""
    # Check the timestamp directly so that jobs that do not output scraped_at can skip formatting it.
    return rules() | {"invalid_scraped_at": col("collected_at").isNull()}


def rejection_reasons(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the rules a cleaned row violates. A cleaning error is reported as the only reason."""
    return when(col("cleaning_error"), array(lit(CLEANING_ERROR))).otherwise(
        matching_rule_names(conditions)
    )


@cache
def _default_rejection_reasons() -> Column:
    return rejection_reasons(cleaned_row_rules())


def validate_cleaned(cleaned: DataFrame) -> DataFrame:
    """Add ``reasons`` and ``fingerprint`` to cleaned books or quotes."""
    return cleaned.withColumns(
        {"reasons": _default_rejection_reasons(), "fingerprint": fingerprint()}
    )


def with_evidence(checked: DataFrame) -> DataFrame:
    """Replace the ``raw_*`` columns with a ``scraped`` struct that is populated only for rejected rows."""
    raw_columns = [name for name in checked.columns if name.startswith("raw_")]
    if not raw_columns:
        return checked
    return checked.withColumn("scraped", when(~is_valid(), struct(*raw_columns))).drop(
        *raw_columns
    )


def require_canonical_columns(records: DataFrame) -> None:
    """Raise ``ValueError`` unless all twelve canonical columns are present, in order and with the expected types."""
    actual_dtypes = [
        (name, dtype) for name, dtype in records.dtypes if name in CANONICAL_TYPES
    ]
    if actual_dtypes != list(CANONICAL_TYPES.items()):
        raise ValueError(
            f"Expected the columns {list(CANONICAL_TYPES.items())}, found {actual_dtypes}"
        )


def run_release_checks(records: DataFrame, id_column: str) -> DataFrame:
    """Return one row per check, with the number of violating records and their minimum ID."""
    require_canonical_columns(records)
    string_columns = [
        col(name) for name, dtype in CANONICAL_TYPES.items() if dtype == "string"
    ]
    checks = {
        "bad_price": rules()["invalid_price"],
        "bad_rating": rules()["invalid_rating"],
        "missing_category": rules()["missing_category"],
        "missing_author": rules()["missing_author"],
        "mojibake": reduce(
            or_, (column.contains(MOJIBAKE_MARK) for column in string_columns)
        ),
        "untrimmed": reduce(or_, map(is_untrimmed, string_columns)),
        "bad_timestamp": parse_iso(col("scraped_at")).isNull(),
    }
    flagged = records.select(
        id_column, *(condition.alias(name) for name, condition in checks.items())
    )
    results = [
        struct(
            lit(name).alias("check_name"),
            count_if(name).alias("violations"),
            F.min(when(col(name), col(id_column))).alias(f"first_{id_column}"),
        )
        for name in checks
    ]
    summary = flagged.agg(array(*results).alias("results"))
    return summary.select(inline("results")).withColumn(
        "passed", col("violations") == 0
    )
