"""The dataset's time stamp form, 2025-03-03T20:15:00+00:00, whatever the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    replace,
    substring,
    timestamp_add,
    unix_micros,
    when,
)

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\+00:00\z"
)


def iso_text(instant: Column) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC, truncated to seconds."""
    utc_timestamp = timestamp_add(
        "MICROSECOND", unix_micros(instant), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    truncated = substring(utc_timestamp.cast("string"), 1, 19)
    return concat(replace(truncated, lit(" "), lit("T")), lit("+00:00"))


def parse_iso(text: Column) -> Column:
    """Parse a timestamp in the dataset's exact format; return null for other formats and invalid dates."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
