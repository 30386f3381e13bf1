"""CSS selectors and field extractors for book catalogue and quote list pages.

Each field is passed to ``html.with_page_fields`` and reads the page's ``url`` column. The expressions are large, so
each is built once and cached.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    get,
    regexp_replace,
    size,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from shelfsift.functions import urls
from shelfsift.functions.binding import let
from shelfsift.functions.entities import decode_entities
from shelfsift.functions.html import HtmlDocument, PageField, SnippetExtractor
from shelfsift.functions.text import normalize_whitespace, strip

NEXT_LINK = ("li.next", "a")

# Selectors for book catalogue pages.
BOOK = "article.product_pod"
BOOK_LINK = ("h3", "a")
BOOK_PRICE = "p.price_color"
BOOK_RATING = "p.star-rating"
BOOK_AVAILABILITY = "p.availability"
CATEGORY_LINK = ("div.side_categories", "ul", "li", "ul", "li", "a")
DESCRIPTION_ID = "product_description"

# Selectors for quote list pages.
QUOTE = "div.quote"
QUOTE_TEXT = "span.text"
QUOTE_AUTHOR = "small.author"
QUOTE_TAGS, QUOTE_TAG = "div.tags", "a.tag"
AUTHOR_PATH = "/author/"


def _extract_books(page: HtmlDocument) -> list[tuple]:
    matches = [
        page.children(*BOOK_LINK),
        *map(page.find, (BOOK_PRICE, BOOK_RATING, BOOK_AVAILABILITY)),
    ]
    book_elements = (
        [page.first(candidates, block) for candidates in matches]
        for block in page.find(BOOK)
    )
    return [
        (
            page.attribute(link, "title"),
            page.attribute(link, "href"),
            page.text(price),
            page.attribute(rating, "class"),
            page.text(availability),
        )
        for link, price, rating, availability in book_elements
    ]


def _extract_quotes(page: HtmlDocument) -> list[tuple]:
    texts = page.find(QUOTE_TEXT)
    authors = page.find(QUOTE_AUTHOR)
    container_by_tag = page.descendants(page.find(QUOTE_TAGS), QUOTE_TAG)
    tags = list(container_by_tag)
    # HTML entities are decoded later, so an encoded href may still turn out to be an author URL.
    href_prefixes = {
        link: (page.attribute(link, "href") or "")[: len(AUTHOR_PATH)]
        for link in page.find("a")
    }
    author_links = [
        link for link, prefix in href_prefixes.items() if prefix == AUTHOR_PATH
    ]
    encoded_links = [link for link, prefix in href_prefixes.items() if "&" in prefix]

    def get_candidate_hrefs(block: int) -> list[str]:
        links = filter(
            None, [page.first(author_links, block), *page.inside(block, encoded_links)]
        )
        return [page.attribute(link, "href") for link in sorted(links)]

    return [
        (
            page.text(page.first(texts, block)),
            page.text(page.first(authors, block)),
            [
                page.text(tag)
                for tag in page.inside(block, tags)
                if container_by_tag[tag] > block
            ],
            get_candidate_hrefs(block),
        )
        for block in page.find(QUOTE)
    ]


def _extract_next_link(page: HtmlDocument) -> str | None:
    return page.attribute(page.first(page.children(*NEXT_LINK)), "href")


def _extract_category_links(page: HtmlDocument) -> list[tuple]:
    matches = [0]
    for selector in CATEGORY_LINK:
        matches = list(page.descendants(matches, selector))
    return [(page.text(link), page.attribute(link, "href")) for link in matches]


def _extract_description(page: HtmlDocument) -> tuple:
    headings = page.with_id(DESCRIPTION_ID)
    return bool(headings), page.text(page.first(page.next_siblings(headings, "p")))


def _extract_links(page: HtmlDocument) -> list[str | None]:
    return [page.attribute(link, "href") for link in page.find("a")]


def _get_selector_class(selector: str) -> str:
    return selector.partition(".")[2]


_BOOK_SNIPPETS_SCHEMA = "array<struct<title string, href string, price string, rating string, stock string>>"
_QUOTE_SNIPPETS_SCHEMA = (
    "array<struct<text string, author string, tags array<string>, hrefs array<string>>>"
)
_LINK_SNIPPETS_SCHEMA = "array<struct<text string, href string>>"

_BOOKS = SnippetExtractor(
    "books", _extract_books, _BOOK_SNIPPETS_SCHEMA, _get_selector_class(BOOK)
)
_QUOTES = SnippetExtractor(
    "quotes", _extract_quotes, _QUOTE_SNIPPETS_SCHEMA, _get_selector_class(QUOTE)
)
_NEXT_LINK = SnippetExtractor(
    "next_link", _extract_next_link, "string", _get_selector_class(NEXT_LINK[0])
)
_CATEGORY_LINKS = SnippetExtractor(
    "category_links",
    _extract_category_links,
    _LINK_SNIPPETS_SCHEMA,
    _get_selector_class(CATEGORY_LINK[0]),
)
_DESCRIPTION = SnippetExtractor(
    "description",
    _extract_description,
    "struct<has_heading boolean, text string>",
    DESCRIPTION_ID,
)
_LINKS = SnippetExtractor("links", _extract_links, "array<string>", "<")


def _decode_attribute(attribute: Column) -> Column:
    return decode_entities(attribute, in_attribute=True)


def _decode_href(href: Column) -> Column:
    """Decode an href and resolve it against the page URL; return null if it is missing or empty."""
    return let(
        _decode_attribute(href),
        lambda value: when(value != "", urls.resolve(col("url"), value)),
    )


def _decode_book(cut: Column) -> Column:
    return struct(
        _decode_attribute(cut["title"]).alias("title"),
        _decode_href(cut["href"]).alias("source_url"),
        decode_entities(cut["price"]).alias("price_raw"),
        trim(regexp_replace(_decode_attribute(cut["rating"]), r"\s+", " ")).alias(
            "rating_raw"
        ),
        decode_entities(cut["stock"]).alias("availability_raw"),
    )


def _decode_quote(cut: Column) -> Column:
    author_href = get(
        F.filter(
            transform(cut["hrefs"], _decode_attribute),
            lambda href: href.startswith(AUTHOR_PATH),
        ),
        0,
    )
    return struct(
        decode_entities(cut["text"]).alias("quote_raw"),
        decode_entities(cut["author"]).alias("author_raw"),
        transform(cut["tags"], lambda tag: decode_entities(tag)).alias("tags_raw"),
        urls.resolve(col("url"), author_href).alias("author_url"),
        col("url").alias("source_url"),
    )


@cache
def books() -> PageField:
    """Extract the page's raw book records in document order."""
    return PageField(_BOOKS, transform(_BOOKS.column, _decode_book))


@cache
def book_urls() -> PageField:
    """Extract only the detail page URL of each book, or null for a book without one."""
    return PageField(_BOOKS, transform(_BOOKS.column["href"], _decode_href))


@cache
def quotes() -> PageField:
    """Extract the page's raw quote records in document order."""
    return PageField(_QUOTES, transform(_QUOTES.column, _decode_quote))


def count_records(records: PageField) -> PageField:
    """Count the records that the given field extracts from the page."""
    return PageField(records.snippets, size(records.snippets.column))


@cache
def next_url() -> PageField:
    """Extract the URL of the next page, or null on the last page."""
    return PageField(_NEXT_LINK, _decode_href(_NEXT_LINK.column))


@cache
def category_links() -> PageField:
    """Extract the name and URL of each sidebar category, excluding the top-level "all books" entry."""

    def decode_category(cut: Column) -> Column:
        name = normalize_whitespace(decode_entities(cut["text"]))
        return struct(
            name.alias("category"), _decode_href(cut["href"]).alias("category_url")
        )

    links = transform(_CATEGORY_LINKS.column, decode_category)
    return PageField(
        _CATEGORY_LINKS, F.filter(links, lambda link: link["category_url"].isNotNull())
    )


def has_description_heading() -> PageField:
    """Check whether the page is a book detail page with a description section."""
    return PageField(_DESCRIPTION, _DESCRIPTION.column["has_heading"])


@cache
def description() -> PageField:
    """Extract the text of the paragraph right after the description heading, or null if there is none."""
    return PageField(_DESCRIPTION, decode_entities(_DESCRIPTION.column["text"]))


@cache
def link_targets() -> PageField:
    """Extract the absolute URL, without its fragment, of every link that has an href."""

    def resolve_target(href: Column) -> Column:
        return substring_index(urls.resolve(col("url"), strip(href)), "#", 1)

    return PageField(
        _LINKS,
        transform(
            transform(array_compact(_LINKS.column), _decode_attribute), resolve_target
        ),
    )
