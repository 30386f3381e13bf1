"""Alternatives to the built-in page parser. A parser failure affects only the page being parsed."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace

from shelfsift.functions.html import HtmlDocument, PageField, SnippetExtractor
from shelfsift.operators.kinds import SOURCES, Source
from shelfsift.schemas import BOOKS, QUOTES

# Takes a source name, page URL and HTML; returns records, each with any subset of a listing's scraped fields.
PageParser = Callable[[str, str, str], Iterable[Mapping[str, object]]]

_LISTING_SCHEMAS = {
    BOOKS: "title string, source_url string, price_raw string, rating_raw string, availability_raw string",
    QUOTES: "quote_raw string, author_raw string, tags_raw array<string>, author_url string, source_url string",
}

# The field that at least one record on a valid page must have, and its index in a record's snippets.
_REQUIRED_FIELDS = {BOOKS: ("price", 2), QUOTES: ("author", 1)}


class LayoutError(ValueError):
    """Raised when a page has records in markup that the parser does not recognise."""


def sources_with_parser(parser: PageParser | None) -> tuple[Source, ...]:
    """Return the sources configured to run ``parser`` on the executors, or the built-in sources if it is None."""

    def with_parser(source: Source) -> Source:
        name = source.name

        def parse_page(page: HtmlDocument) -> list[dict]:
            return (
                []
                if page.url is None
                else list(map(dict, parser(name, page.url, page.html)))
            )

        extractor = SnippetExtractor(
            name, parse_page, f"array<struct<{_LISTING_SCHEMAS[name]}>>", hint=""
        )
        return replace(source, extract=lambda: PageField(extractor, extractor.column))

    return SOURCES if parser is None else tuple(map(with_parser, SOURCES))


def sources_with_strict_parser() -> tuple[Source, ...]:
    """Return the sources with a parser that fails if all books on a page lack a price, or all quotes an author.

    This indicates a site redesign. The built-in parser would emit these records, only for each to be rejected.
    """

    def with_strict_parser(source: Source) -> Source:
        field, (required_field, field_index) = (
            source.extract(),
            _REQUIRED_FIELDS[source.name],
        )
        parse_lenient = field.snippets.cut

        def parse_page(page: HtmlDocument) -> list[tuple]:
            records = parse_lenient(page)
            if records and all(record[field_index] is None for record in records):
                raise LayoutError(
                    f"no {required_field} in any of the page's {len(records)} records"
                )
            return records

        return replace(
            source,
            extract=lambda: replace(
                field, snippets=replace(field.snippets, cut=parse_page)
            ),
        )

    return tuple(map(with_strict_parser, SOURCES))
