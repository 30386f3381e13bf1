"""Tests for the memory a Python worker retains after parsing pages."""

import tracemalloc

from shelfsift.functions.html import HtmlDocument


def test_long_attributes_are_read_in_full_but_not_retained_across_pages():
    tracemalloc.start()
    try:
        for page_index in range(100):
            # Synthetic inline image.
            data_uri = f"data:image/png;base64,{page_index}{'A' * 100_000}"
            page = HtmlDocument(f'<a href="{data_uri}">cover</a>')
            assert page.attribute(page.first(page.find("a")), "href") == data_uri
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 2_000_000
