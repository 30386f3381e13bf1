"""Plain Python reference implementations of the scalar cleaning and validation rules."""

import hashlib
import math
import re
import unicodedata
from datetime import datetime

CANONICAL = "source name_or_title category price rating author tags source_url scraped_at description availability author_url"

# The five URL components, from appendix B of RFC 3986.
URL_PARTS = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


def tidy(text):
    return re.sub(r"\s+", " ", text or "").strip() or None


def unquote(text):
    return tidy((tidy(text) or "").strip("\"'“”‘’«»"))


def key_form(text):
    key_chars = (
        c
        for c in (text or "").lower()
        if unicodedata.category(c)[0] in "LN" or c == "_" or c.isspace()
    )
    return tidy("".join(key_chars)) or ""


def match_key(row):
    fields = (
        ["source", "author", "name_or_title"]
        if row["source"] == "quotes"
        else ["source", "name_or_title"]
    )
    return "|".join(key_form(row[field]) for field in fields)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fingerprint(row):
    return sha256(match_key(row))


def parse_price(text):
    amounts = re.findall(r"[0-9]+(?:\.[0-9]+)?", (text or "").replace(",", ""))
    return round(float(amounts[0]), 2) if amounts else None


def parse_rating(text):
    rating_words = ["one", "two", "three", "four", "five"]
    tokens = (token.lower() for token in re.findall("[A-Za-z]+", text or ""))
    return next(
        (rating_words.index(token) + 1 for token in tokens if token in rating_words),
        None,
    )


def join_tags(tags):
    return (
        ";".join(sorted({tidy(tag).lower() for tag in tags or [] if tidy(tag)})) or None
    )


def tag_items(tags):
    return [tag.strip() for tag in (tags or "").split(";") if tag.strip()]


def to_iso(timestamp):
    return timestamp and timestamp.isoformat(timespec="seconds")


def from_iso(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+00:00", text or "", re.ASCII):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def is_finite(number):
    return number is not None and math.isfinite(number)


def remove_dot_segments(path):
    """Remove "." and ".." segments from a path (RFC 3986, section 5.2.4)."""
    output = []
    while path:
        if path.startswith(("../", "./")):
            path = path.split("/", 1)[1]
        elif path in (".", ".."):
            path = ""
        else:
            segment = re.match("/?[^/]*", path).group()
            path = path[len(segment) :]
            if segment not in ("/.", "/.."):
                output.append(segment)
                continue
            path = path or "/"
            if segment == "/..":
                del output[-1:]
    return "".join(output)


def resolve(base_url, link):
    """Resolve a link against a base URL (RFC 3986, section 5.2.2)."""
    base_scheme, base_host, base_path, base_query, _ = URL_PARTS.fullmatch(
        base_url
    ).groups("")
    scheme, host, path, query, fragment = URL_PARTS.fullmatch(link).groups("")
    if scheme or host:
        return (
            (scheme or base_scheme)
            + host
            + remove_dot_segments(path)
            + query
            + fragment
        )
    if not path:
        return base_scheme + base_host + base_path + (query or base_query) + fragment
    if not path.startswith("/"):
        path = (
            "/"
            if base_host and not base_path
            else base_path[: base_path.rfind("/") + 1]
        ) + path
    return base_scheme + base_host + remove_dot_segments(path) + query + fragment


def is_malformed(url):
    host = URL_PARTS.fullmatch(url).group(2) or ""
    return ("[" in host) != ("]" in host)


def normalize(url):
    scheme, host, path, query, fragment = URL_PARTS.fullmatch(url or "").groups("")
    if scheme.lower() not in ("http:", "https:") or len(host) <= 2 or is_malformed(url):
        return None
    return (
        scheme.lower()
        + host
        + path
        + "".join(part for part in (query, fragment) if len(part) > 1)
    )


def clean_urls(page_url, link):
    page_url, link = tidy(page_url), tidy(link)
    error = bool(page_url and link and (is_malformed(page_url) or is_malformed(link)))
    if page_url and link and URL_PARTS.fullmatch(page_url).group(1):
        link = resolve(page_url, link)
    return {
        "source_url": normalize(page_url),
        "author_url": None if error else normalize(link),
        "cleaning_error": error,
    }


def guess_next(source, url):
    if source == "quotes":
        page_numbers = re.findall("/page/([0-9]+)", url) or ["1"]
        return resolve(url, f"/page/{int(page_numbers[0]) + 1}/")
    suffix_match = re.search(r"(?:page-([0-9]+)|index)\.html\Z", url)
    if suffix_match:
        return f"{url[: suffix_match.start()]}page-{int(suffix_match.group(1) or 1) + 1}.html"
    return resolve(url, "catalogue/page-2.html")


def mask_password(url):
    scheme, host, *rest = URL_PARTS.fullmatch(url).groups("")
    userinfo, _, host = host[2:].rpartition("@")
    if not scheme or ":" not in userinfo:
        return url, False
    hostname = re.match(r"\[[^\]]*\]|[^:]*", host).group()
    return (
        f"{scheme}//{userinfo.split(':')[0]}:***@{hostname.lower()}{host[len(hostname) :]}{''.join(rest)}",
        True,
    )


def get_rejection_reasons(row):
    schemes = ("http://", "https://")
    is_book = row["source"] == "books"
    is_quote = row["source"] == "quotes"
    checks = {
        "invalid_source": not (is_book or is_quote),
        "missing_name_or_title": not tidy(row["name_or_title"]),
        "invalid_source_url": not (row["source_url"] or "").startswith(schemes),
        "invalid_scraped_at": not row["scraped_at"],
        "invalid_price": is_book and (row["price"] is None or row["price"] < 0),
        "invalid_rating": is_book and row["rating"] not in range(1, 6),
        "missing_category": is_book and not tidy(row["category"]),
        "missing_author": is_quote and not tidy(row["author"]),
        "invalid_author_url": is_quote
        and row["author_url"] is not None
        and not row["author_url"].startswith(schemes),
    }
    return [code for code, failed in checks.items() if failed]
