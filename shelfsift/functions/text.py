"""Column expressions for cleaning scraped text and building the match keys that identify records."""

from functools import cache
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    substr,
    substring,
    transform,
    trim,
    unhex,
    when,
)

from shelfsift.schemas import QUOTES

# Unicode whitespace other than the ASCII space, including no-break spaces and U+001C to U+001F.
_OTHER_WHITESPACE = (
    r"\t-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
)
_SPACE = f"[ {_OTHER_WHITESPACE}]"

# Straight, curly and angle quotation marks.
QUOTATION_MARKS = "\"'“”‘’«»"

TAG_SEPARATOR = ";"

_DIGEST_BYTES = 32


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace into a single space and trim both ends."""
    # Fast path: most strings are already normalized, and one anchored match is much cheaper than a regex search.
    is_normalized = text.rlike(
        rf"\A(?>[ -~]*)(?:[^{_OTHER_WHITESPACE}](?>[ -~]*))*+\z"
    ) & ~text.contains("  ")
    return trim(
        when(is_normalized, text).otherwise(regexp_replace(text, f"{_SPACE}+", " "))
    )


def tidy(text: Column) -> Column:
    """Normalize whitespace; return null if the result is empty."""
    return null_if_empty(normalize_whitespace(text))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, preserving internal whitespace."""
    return regexp_extract(text, rf"(?s)\A{_SPACE}*+(.*[^ {_OTHER_WHITESPACE}])", 1)


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only whitespace."""
    return text.isNull() | text.rlike(rf"\A{_SPACE}*+\z")


def is_untrimmed(text: Column) -> Column:
    """Check whether a string has leading or trailing whitespace."""
    return concat(substring(text, 1, 1), substring(text, -1, 1)).rlike(_SPACE)


def unquote(text: Column) -> Column:
    """Normalize whitespace and strip surrounding quotation marks; return null if the result is empty."""
    return null_if_empty(trim(btrim(normalize_whitespace(text), lit(QUOTATION_MARKS))))


def join_tags(items: Column) -> Column:
    """Normalize, lowercase, deduplicate and sort tags into a delimited string; return null if there are none."""
    tags = transform(
        items, lambda item: coalesce(lower(normalize_whitespace(item)), lit(""))
    )
    return null_if_empty(
        array_join(sort_array(array_distinct(array_remove(tags, ""))), TAG_SEPARATOR)
    )


def split_tags(tags: Column) -> Column:
    """Split a delimited string into trimmed, non-empty tags. Duplicates are kept; null yields an empty array."""
    tag_char = f"[^{TAG_SEPARATOR} {_OTHER_WHITESPACE}]"
    tag_pattern = f"{tag_char}(?:[^{TAG_SEPARATOR}]*{tag_char})?"
    return regexp_extract_all(coalesce(tags, lit("")), lit(tag_pattern), 0)


def key_form(text: Column) -> Column:
    """Normalize a string to lowercase letters, numbers, underscores and single spaces. The result is never null."""
    allowed = rf"\G((?:(?>[{ascii_lowercase} ]+)|[\p{{L}}\p{{N}}_])*+)"
    disallowed = r"[^ \p{L}\p{N}_]++"
    # Remove a punctuation-only word together with one adjacent space to avoid leaving a double space.
    cleaned = regexp_replace(
        lower(normalize_whitespace(text)),
        f"{allowed}(?:(?<= ){disallowed} |{disallowed})",
        "$1",
    )
    return coalesce(trim(cleaned), lit(""))


def match_key() -> Column:
    """Build the key that identifies a row from its canonical columns. The author is included only for quotes."""
    source = col("source")
    author = col("author")
    name = col("name_or_title")
    return concat_ws(
        "|", key_form(source), when(source == QUOTES, key_form(author)), key_form(name)
    )


@cache
def fingerprint() -> Column:
    """Return the SHA-256 hash of the match key as 64 hex digits."""
    # Make the column non-nullable; otherwise each join on it would recompute the hash for a null check.
    return coalesce(sha2(match_key(), 256), lit(""))


@cache
def fingerprint_of(*columns: str) -> Column:
    """Compute a hash like ``fingerprint``, using the given columns as the match key."""
    key = concat_ws("|", *(key_form(col(name).cast("string")) for name in columns))
    return coalesce(sha2(key, 256), lit(""))


def pack_fingerprint(key_col: str) -> Column:
    """Encode hex fingerprints as binary to halve their shuffle size. Other strings follow a 33-byte zero prefix."""
    may_be_digest = (octet_length(key_col) == 2 * _DIGEST_BYTES) & (
        lower(key_col) == col(key_col)
    )
    fallback = concat(lit(bytes(_DIGEST_BYTES + 1)), col(key_col).cast("binary"))
    return coalesce(when(may_be_digest, unhex(key_col)), fallback)


def unpack_fingerprint(key_col: str) -> Column:
    """Restore the original strings encoded by ``pack_fingerprint``."""
    fallback = substr(key_col, lit(_DIGEST_BYTES + 2)).cast("string")
    return when(length(key_col) == _DIGEST_BYTES, lower(F.hex(key_col))).otherwise(
        fallback
    )
