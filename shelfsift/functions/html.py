"""HTML snippet extraction: a single Arrow UDF finds element boundaries, and Spark expressions do the rest."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import or_
from typing import Tuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, contains, lit, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfsift.functions.binding import with_computed_columns
from shelfsift.functions.markup import Element, parse_html
from shelfsift.workspace import limit_arrow_batch_size, ship_library

_CLASS = re.compile(r"\S+", re.ASCII)

# Column in which ``with_page_fields`` optionally reports which extractors failed, and why.
PARSE_ERRORS = "parse_errors"

_BATCH_BYTES = 8 << 20

# Each page's snippets are buffered as separate Arrow arrays, which use far more memory than their payload.
_BATCH_PAGES = 256


class HtmlDocument:
    """An HTML page whose elements are indexed in document order. Selectors are ``name`` or ``name.class``."""

    def __init__(self, html: str, url: str | None = None) -> None:
        self.html, self.url = html, url

    @cached_property
    def _outline(self) -> tuple[list[Element], list[str]]:
        return parse_html(self.html)

    @cached_property
    def _elements(self) -> list[Element]:
        return self._outline[0]

    @cached_property
    def _by_name(self) -> dict[str, list[int]]:
        indices_by_name = {}
        for index, element in enumerate(self._elements):
            indices_by_name.setdefault(element.name, []).append(index)
        return indices_by_name

    def find(self, selector: str) -> list[int]:
        """Return all elements that match the selector."""
        name, _, class_name = selector.partition(".")
        tag_matches = self._by_name.get(name, [])
        if not class_name:
            return tag_matches
        candidates = (
            index
            for index in tag_matches
            if class_name in self._elements[index].attributes
        )
        return [
            index
            for index in candidates
            if class_name in _CLASS.findall(self.attribute(index, "class") or "")
        ]

    def with_id(self, element_id: str) -> list[int]:
        """Return all elements with the given id."""
        candidates = (
            index
            for index, element in enumerate(self._elements)
            if element_id in element.attributes
        )
        return [
            index for index in candidates if self.attribute(index, "id") == element_id
        ]

    def children(self, parent: str, child: str) -> list[int]:
        """Return matching direct children, like the CSS selector ``parent > child``."""
        parents = set(self.find(parent))
        return [
            index
            for index in self.find(child)
            if self._elements[index].parent in parents
        ]

    def descendants(self, ancestors: list[int], selector: str) -> dict[int, int]:
        """Map each matching descendant of ``ancestors`` to the nearest of those ancestors."""
        nearest_ancestors = {}
        stack = []
        pending = ancestors[::-1]
        for index in self.find(selector):
            while pending and pending[-1] < index:
                stack.append(pending.pop())
            while stack and self._elements[stack[-1]].stop <= index:
                stack.pop()
            if stack:
                nearest_ancestors[index] = stack[-1]
        return nearest_ancestors

    def next_siblings(self, indices: list[int], name: str) -> list[int]:
        """Return matching adjacent siblings, like the CSS selector ``x + name``."""
        sibling_keys = {
            (self._elements[index].stop, self._elements[index].parent)
            for index in indices
        }
        return [
            index
            for index in self.find(name)
            if (index, self._elements[index].parent) in sibling_keys
        ]

    def inside(self, ancestor: int, matches: list[int]) -> list[int]:
        """Return the matches that are descendants of ``ancestor``."""
        return matches[
            bisect_right(matches, ancestor) : bisect_left(
                matches, self._elements[ancestor].stop
            )
        ]

    def first(self, matches: list[int], ancestor: int = 0) -> int | None:
        """Return the first match inside ``ancestor``, which defaults to the document root."""
        pos = bisect_right(matches, ancestor)
        return (
            matches[pos]
            if pos < len(matches) and matches[pos] < self._elements[ancestor].stop
            else None
        )

    def attribute(self, index: int | None, name: str) -> str | None:
        """Return an attribute's undecoded value: None if it or the element is missing, empty if it has no value."""
        return None if index is None else self._elements[index].attribute(name)

    def text(self, index: int | None) -> str | None:
        """Return an element's text content, undecoded and untrimmed."""
        if index is None:
            return None
        return "".join(
            self._outline[1][
                self._elements[index].text_start : self._elements[index].text_stop
            ]
        )


@dataclass(frozen=True)
class SnippetExtractor:
    """Extracts snippets of Spark type ``kind`` with ``cut``. Pages without the substring ``hint`` count as empty."""

    name: str
    cut: Callable[[HtmlDocument], object]
    kind: str
    hint: str

    @property
    def column(self) -> Column:
        """The column of extracted snippets, for use in a ``PageField`` expression."""
        return col("snippets")[self.name]


@dataclass(frozen=True, eq=False)
class PageField:
    """A ``value`` computed from ``snippets`` and a page's other columns."""

    snippets: SnippetExtractor
    value: Column
    condition: Column | None = None

    def then(self, transform: Callable[[Column], Column]) -> "PageField":
        """Return a copy with ``transform`` applied to its value."""
        return replace(self, value=transform(self.value))

    def only_if(self, condition: Column) -> "PageField":
        """Return a copy that treats a page as empty unless ``condition`` holds, which avoids parsing it."""
        return replace(self, condition=condition)


def extract_snippets(
    pages: Iterator[tuple[HtmlDocument, list[bool]]],
    extractors: list[SnippetExtractor],
    arrow_type: pa.StructType,
    guarded: bool,
) -> Iterator[pa.StructArray]:
    """Run the extractors enabled by each page's flags, and yield the snippets and errors in small batches."""
    *types, errors_type = (field.type for field in arrow_type)
    defaults = [
        pa.array([extractor.cut(HtmlDocument(""))], data_type)
        for extractor, data_type in zip(extractors, types, strict=True)
    ]
    no_errors = pa.array([[]], errors_type)

    def extract_page(page: HtmlDocument, flags: list[bool]) -> list[pa.Array]:
        values, errors = list(defaults), []
        for index in (index for index, enabled in enumerate(flags) if enabled):
            try:
                values[index] = pa.array([extractors[index].cut(page)], types[index])
            except (Exception, SystemExit) as error:
                if not guarded:
                    raise
                errors.append(
                    (
                        extractors[index].name,
                        f"{type(error).__name__}: {error}".encode(
                            errors="replace"
                        ).decode(),
                    )
                )
        return [*values, pa.array([errors], errors_type) if errors else no_errors]

    def build_batch(rows: list[list[pa.Array]]) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            list(map(pa.concat_arrays, zip(*rows, strict=True))),
            fields=list(arrow_type),
        )

    rows, buffered_bytes = [], 0
    for page, flags in pages:
        rows.append(extract_page(page, flags))
        buffered_bytes += sum(array.get_total_buffer_size() for array in rows[-1])
        if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_PAGES:
            yield build_batch(rows)
            rows, buffered_bytes = [], 0
    if rows:
        yield build_batch(rows)


def with_page_fields(
    pages: DataFrame, guarded: bool = False, **fields: PageField
) -> DataFrame:
    """Replace ``html`` with the extracted fields. Each page is sent to Python once, and only if it may contain a field.

    An extractor that raises or returns the wrong type fails the job unless ``guarded`` is set. In that case it falls
    back to its result for an empty page, other extractors are unaffected, and the ``PARSE_ERRORS`` map holds the error.
    """
    extractor_conditions = {}
    for field in fields.values():
        condition = contains("html", lit(field.snippets.hint))
        condition = (
            condition if field.condition is None else field.condition & condition
        )
        extractor_conditions[field.snippets] = (
            extractor_conditions[field.snippets] | condition
            if field.snippets in extractor_conditions
            else condition
        )
    extractors = list(extractor_conditions)
    data_types = {
        **{extractor.name: extractor.kind for extractor in extractors},
        PARSE_ERRORS: "map<string, string>",
    }
    schema = StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in data_types.items())
    )
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def extract_udf(
        batches: Iterator[Tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for html_batch, urls, conditions in batches:
            documents = (
                HtmlDocument(html.as_py(), url)
                for html, url in zip(html_batch, urls.to_pylist(), strict=True)
            )
            yield from extract_snippets(
                zip(documents, conditions.to_pylist(), strict=True),
                extractors,
                arrow_type,
                guarded,
            )

    ship_library(pages.sparkSession)
    limit_arrow_batch_size(pages.sparkSession)
    html_to_parse = when(
        reduce(or_, extractor_conditions.values(), lit(False)), col("html")
    )
    parsed_df = pages.withColumn(
        "snippets",
        extract_udf(html_to_parse, "url", F.array(*extractor_conditions.values())),
    ).drop("html")
    parsed_df = (
        parsed_df.withColumn(PARSE_ERRORS, col("snippets")[PARSE_ERRORS])
        if guarded
        else parsed_df
    )
    return with_computed_columns(
        parsed_df, **{name: field.value for name, field in fields.items()}
    ).drop("snippets")
