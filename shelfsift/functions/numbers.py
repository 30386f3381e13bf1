"""Parsing of prices, ratings and stock counts from scraped text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    find_in_set,
    format_number,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_substr,
    replace,
    rint,
    sequence,
    when,
)

# Number words for ratings of one to five stars.
RATING_WORDS = ("one", "two", "three", "four", "five")

_INFINITY = float("inf")


def is_finite(number: Column) -> Column:
    """Check that a double is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < _INFINITY


def round_binary(number: Column, scale: int) -> Column:
    """Round the exact binary value of a double, ties to even, so that 2.675 gives 2.67.

    ``round`` and ``bround`` start from the shortest decimal representation and would give 2.68.
    """
    rounded = replace(format_number(number, scale), lit(",")).cast("double")
    return when(F.abs(number) < 2.0**52, rounded).otherwise(number)


def round_to_cents(price: Column) -> Column:
    """Round to two decimal places with ``round_binary``, with a fast path for prices already in whole cents."""
    return when(rint(price * 100) / 100 == price, price).otherwise(
        round_binary(price, 2)
    )


def parse_first_amount(text: Column) -> Column:
    """Parse the first unsigned decimal number in the text, ignoring commas. Return null if there are no digits."""
    return regexp_substr(replace(text, lit(",")), lit(r"[0-9]+(?:\.[0-9]+)?")).cast(
        "double"
    )


def parse_price(text: Column) -> Column:
    """Parse the first amount in the text and round it to cents."""
    # Fast path: most values end with their only amount, already in whole cents, so no search or rounding is needed.
    simple_price_pattern = r"\A[^0-9]*+([0-9]{1,12}+\.[0-9][0-9])\z"
    simple_price = regexp_extract(text, simple_price_pattern, 1).cast("double")
    return when(text.rlike(simple_price_pattern), simple_price).otherwise(
        round_binary(parse_first_amount(text), 2)
    )


def parse_rating(text: Column) -> Column:
    """Return a rating of 1 to 5 from the first whole-word match of ``RATING_WORDS``, or null if there is none."""
    word = regexp_extract(
        text, f"(?:\\A|[^A-Za-z])((?i:{'|'.join(RATING_WORDS)}))(?![A-Za-z])", 1
    )
    position = find_in_set(lower(word), lit(",".join(RATING_WORDS)))
    return get(sequence(lit(1), lit(len(RATING_WORDS))), position - 1)


def parse_stock(availability: Column) -> Column:
    """Parse the stock count from availability text: 0 if out of stock, otherwise null if no count is given."""
    stock_count = regexp_extract(
        availability, r"(?i)\(([0-9]{1,9}) available\)", 1
    ).try_cast("int")
    return when(availability.rlike("(?i)out of stock"), 0).otherwise(stock_count)
