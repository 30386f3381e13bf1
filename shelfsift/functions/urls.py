"""Column expressions for URL resolution (RFC 3986), normalization, next-page inference and password masking."""

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    substring,
    translate,
    url_decode,
    when,
)

from shelfsift.functions.binding import let

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*+:"
_ORIGIN = f"^(?:{_SCHEME})?+(?://[^/?#]*+)?+"
_HTTP_PREFIX = "^(?i:https?)://(?=[^/?#])"
_UNBALANCED_BRACKET_AUTHORITY = r"(?=[^/?#]*[\[\]])(?:[^/?#\[]*+|[^/?#\]]*+)(?![^/?#])"
_CREDENTIALS = rf"(?s)^({_SCHEME}//[^/?#:]*+:)[^/?#]*@(\[[^/?#\]]*\]|[^/?#:]*)(.*)"


def _extract_prefix(url: Column, pattern: str) -> Column:
    return regexp_extract(url, pattern, 0)


def _apply_segment(kept: Column, segment: Column) -> Column:
    parent = regexp_extract(kept, "(?s)^(.*)/", 1)
    return (
        when(segment == "/..", parent)
        .when(segment == "/.", kept)
        .otherwise(concat(kept, segment))
    )


def _remove_dot_segments(url: Column) -> Column:
    path = regexp_extract(url, _ORIGIN + r"(?:\.\.?(?:/|(?![^?#])))*+([^?#]*)", 1)
    segments = regexp_extract_all(
        regexp_replace(path, r"/\.\.?\z", "$0/"), lit("/[^/]*|[^/]+"), 0
    )
    normalized_url = concat(
        _extract_prefix(url, _ORIGIN),
        aggregate(segments, lit(""), _apply_segment),
        regexp_extract(url, "(?s)[?#].*", 0),
    )
    return when(
        url.contains("/.") | url.contains(":.") | url.startswith("."), normalized_url
    ).otherwise(url)


def resolve(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL; return null if either is null."""

    def make_absolute(link: Column) -> Column:
        base_with_path = regexp_replace(base, f"^(?:{_SCHEME})?+//[^/?#]*+(?!/)", "$0/")
        base_prefix = (
            when(has_scheme(link), substring(base, 1, 0))
            .when(link.startswith("//"), _extract_prefix(base, f"^{_SCHEME}"))
            .when(link.startswith("/"), _extract_prefix(base, _ORIGIN))
            .otherwise(_extract_prefix(base_with_path, _ORIGIN + "(?:[^?#]*/)?"))
        )
        return (
            when(link.startswith("?"), concat(_extract_prefix(base, "^[^?#]*"), link))
            .when(
                link.rlike("^(?![^#])"), concat(_extract_prefix(base, "^[^#]*"), link)
            )
            .otherwise(let(concat(base_prefix, link), _remove_dot_segments))
        )

    return let(link, make_absolute)


def has_scheme(url: Column) -> Column:
    """Check whether a URL is absolute, i.e. starts with a scheme."""
    return url.rlike(f"^{_SCHEME}")


def has_authority(url: Column) -> Column:
    """Check whether a URL has ``//`` before its path."""
    return url.rlike(f"^(?:{_SCHEME})?+//")


def is_http_url(url: Column) -> Column:
    """Check whether a URL has an HTTP(S) scheme (case-insensitive) and an authority."""
    return url.rlike(_HTTP_PREFIX)


def is_simple_url(url: Column) -> Column:
    """Check for a plain HTTP(S) URL that whitespace cleanup, resolution and normalization all leave unchanged."""
    return url.rlike(
        rf"\Ahttps?://(?!/)(?>[{ascii_letters}{digits}/._~%:-]+)\z"
    ) & ~url.contains("/.")


def is_malformed(url: Column) -> Column:
    """Check whether a URL's authority contains ``[`` without ``]``, or vice versa."""
    return url.rlike(f"^(?:{_SCHEME})?+//{_UNBALANCED_BRACKET_AUTHORITY}")


def lower_scheme(url: Column) -> Column:
    """Lowercase the scheme of an HTTP(S) URL."""
    return regexp_replace(
        regexp_replace(url, "^(?!https)(?i:https):", "https:"),
        "^(?!http)(?i:http):",
        "http:",
    )


def normalize(url: Column) -> Column:
    """Lowercase the scheme and drop an empty query or fragment; return null for malformed or non-HTTP(S) URLs."""
    valid_url = regexp_substr(
        url, lit(f"(?s){_HTTP_PREFIX}(?!{_UNBALANCED_BRACKET_AUTHORITY}).*")
    )
    components_pattern = r"(?s)^([^?#]*+)(?=.)(?:(\?[^#]+)|\??)(?:(#.+)|#?)"
    return lower_scheme(regexp_replace(valid_url, components_pattern, "$1$2$3"))


def extract_host(url: Column) -> Column:
    """Extract the lowercased host of a URL, without userinfo or port."""
    return lower(
        regexp_extract(url, rf"^{_SCHEME}//(?:[^/?#]*@)?(\[[^/?#\]]*\]|[^/?#:]*)", 1)
    )


def request_target(url: Column) -> Column:
    """Return the part of a URL after the authority, or ``/`` if it is empty."""
    return regexp_replace(regexp_replace(url, _ORIGIN, ""), r"\A\z", "/")


def percent_decode(text: Column) -> Column:
    """Decode percent-escapes, preserving plus signs and any percent sign that does not start a valid escape."""
    escaped = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def has_password(url: Column) -> Column:
    """Check whether a URL's userinfo contains a password, even an empty one."""
    return url.rlike(_CREDENTIALS)


def mask_password(url: Column) -> Column:
    """Replace the password with ``***`` and lowercase the host. URLs without a password are unchanged."""
    prefix, host, suffix = (
        regexp_extract(url, _CREDENTIALS, group) for group in (1, 2, 3)
    )
    return when(
        has_password(url), concat(prefix, lit("***@"), lower(host), suffix)
    ).otherwise(url)


def _increment_digit_string(number: Column) -> Column:
    """Increment a digit string without casting it, since a number in a URL may overflow any numeric type."""
    padded = concat(lit("0"), number)
    carry_pattern = r"[0-8]9*+\z"
    incremented_suffix = translate(
        regexp_extract(padded, carry_pattern, 0), "0123456789", "1234567890"
    )
    return concat(
        regexp_extract(padded, f"^0*([0-9]*?){carry_pattern}", 1), incremented_suffix
    )


def guess_next_book_page(url: Column) -> Column:
    """Infer the likely URL of the next catalogue page when the current page could not be read."""
    page_pattern = r"page-([0-9]+)\.html\z"
    next_page = _increment_digit_string(regexp_extract(url, page_pattern, 1))
    return (
        when(
            url.rlike(page_pattern),
            concat(regexp_replace(url, page_pattern, "page-"), next_page, lit(".html")),
        )
        .when(
            url.endswith("index.html"),
            regexp_replace(url, r"index\.html\z", "page-2.html"),
        )
        .otherwise(resolve(url, lit("catalogue/page-2.html")))
    )


def guess_next_quote_page(url: Column) -> Column:
    """Infer the likely URL of the next quote list page when the current page could not be read."""
    page_pattern = "/page/([0-9]+)"
    next_page = when(
        url.rlike(page_pattern),
        _increment_digit_string(regexp_extract(url, page_pattern, 1)),
    ).otherwise("2")
    return concat(_extract_prefix(url, _ORIGIN), lit("/page/"), next_page, lit("/"))
