"""Tests for column functions, using fixed cases and random inputs checked against the Python reference model.

All malformed strings and passwords here are synthetic test data.
"""

import random
import re
from datetime import datetime, timezone
from urllib.parse import unquote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfsift.functions import documents, numbers, text, timestamps, urls
from tests.model import values
from tests.reading import assert_column_results, evaluate_column_function


def random_texts(tokens, count=2000, max_tokens=8):
    rng = random.Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def test_tidy_collapses_whitespace_and_converts_blanks_to_null(spark):
    cases = {
        "  Spaced   out \t text \n": "Spaced out text",
        "No\xa0break": "No break",
        "": None,
        "  ": None,
        None: None,
    }
    assert_column_results(spark, text.tidy, cases)


def test_unquote_stops_at_first_non_quote_character(spark):
    cases = {
        "  “ Trimmed ”  ": "Trimmed",
        '«"It\'s"»': "It's",
        "“ 'inner' ”": "'inner'",
        "„low“": "„low",
        '""': None,
    }
    assert_column_results(spark, text.unquote, cases)


def test_key_form_ignores_case_punctuation_and_combining_marks(spark):
    cases = {
        "Hello, World!": "hello world",
        " Don't  - panic…": "dont panic",
        "e\u0301é ²_": "eé ²_",
        "?!": "",
        None: "",
    }
    assert_column_results(spark, text.key_form, cases)


@pytest.mark.parametrize(
    ("function", "rule"),
    [
        (text.tidy, values.tidy),
        (text.unquote, values.unquote),
        (text.key_form, values.key_form),
        (text.strip, str.strip),
        (text.split_tags, values.tag_items),
        (text.is_blank, lambda value: not value.strip()),
        (text.is_untrimmed, lambda value: value != value.strip()),
    ],
)
def test_text_functions_match_reference_on_random_strings(spark, function, rule):
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    tokens = [
        *whitespace,
        *" " * 15,
        *"aZ9_;;-'\"“»Σİß½\u0301\u180e\u200b\ufeff\x00\U0001f4da\U00010400" * 2,
    ]
    assert_column_results(
        spark, function, {value: rule(value) for value in random_texts(tokens)}
    )


def test_long_strings_are_not_truncated(spark):
    long_text = "Wörd, and - more\xa0" * 100_000 + "END"
    for function, rule in (
        (text.tidy, values.tidy),
        (text.key_form, values.key_form),
        (text.strip, str.strip),
    ):
        assert evaluate_column_function(spark, function, [long_text]) == [
            rule(long_text)
        ]


def test_tags_are_lowercased_deduplicated_and_sorted_by_code_point(spark):
    tag_lists = [
        ["World", "deep", "World", " change ", None],
        ["\U0001f4da", "Ａ"],
        ["b;a"],
        ["", " "],
        [],
        None,
    ]
    expected = ["change;deep;world", "ａ;\U0001f4da", "b;a", None, None, None]
    assert (
        evaluate_column_function(spark, text.join_tags, tag_lists, "array<string>")
        == expected
    )


def test_parse_price_extracts_first_amount(spark):
    cases = {
        "Â£51.77": 51.77,
        "1,250.50": 1250.5,
        "-5": 5.0,
        ".50": 50.0,
        "2.675": 2.67,
        "9" * 400: float("inf"),
    }
    assert_column_results(
        spark, numbers.parse_price, cases | dict.fromkeys(["Free", "٣", "", None])
    )


def test_parse_rating_extracts_first_standalone_number_word(spark):
    cases = {
        "star-rating One": 1,
        "FIVE": 5,
        "standalone is-three": 3,
        "Four_of_Five": 4,
    }
    assert_column_results(
        spark,
        numbers.parse_rating,
        cases | dict.fromkeys(["Zero", "star-rating 4", "", None]),
    )


@pytest.mark.parametrize("places", [1, 2])
def test_rounding_near_ties_uses_binary_value(spark, places):
    cases = {
        n / 1000 + offset: round(n / 1000 + offset, places)
        for n in range(-2000, 9000, 5)
        for offset in (0, 1e9)
    }
    assert_column_results(
        spark, lambda number: numbers.round_binary(number, places), cases, "double"
    )


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(allow_nan=False), min_size=100, max_size=300))
def test_rounding_matches_python_for_arbitrary_doubles(spark, doubles):
    rounded = evaluate_column_function(
        spark, lambda number: numbers.round_binary(number, 2), doubles, "double"
    )
    assert rounded == [round(double, 2) for double in doubles]


def test_timestamps_use_utc_regardless_of_session_time_zone(splitting_spark):
    instants = [
        datetime(2025, month, day, 1, 30, 0, 999999, timezone.utc)
        for month, day in ((3, 30), (10, 26))
    ]
    assert_column_results(
        splitting_spark,
        timestamps.iso_text,
        {instant: values.to_iso(instant) for instant in instants},
        "timestamp",
    )
    iso_strings = [
        f"{day}T01:30:00+00:00"
        for day in (
            "2025-03-30",
            "2024-02-29",
            "2025-02-29",
            "0000-01-01",
            "2025-13-01",
        )
    ]
    iso_strings += [
        "2025-03-30T01:30:60+00:00",
        "2025-03-30T01:30:00Z",
        "2025-03-30T01:30:00+00:00\n",
        None,
    ]
    assert_column_results(
        splitting_spark,
        timestamps.parse_iso,
        {value: values.from_iso(value) for value in iso_strings},
    )


def test_resolve_matches_rfc_3986_examples(spark):
    examples = {
        "g:h": "g:h",
        "./g": "http://a/b/c/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "http:g": "http:g",
        None: None,
    }
    assert_column_results(
        spark,
        urls.resolve,
        {("http://a/b/c/d;p?q", link): target for link, target in examples.items()},
    )


def test_resolve_matches_reference_on_random_links(spark):
    bases = [
        "http://a",
        "http://a?q",
        "https://a/b/../c/d?q/r#f",
        "https:///x/y",
        "mailto:a/b",
    ]
    links = random_texts(["/", "/", ".", "..", "a", "?", "#", "x:"], count=800)
    assert_column_results(
        spark,
        urls.resolve,
        {(base, link): values.resolve(base, link) for base in bases for link in links},
    )


@pytest.mark.parametrize(
    ("function", "rule"),
    [
        (urls.normalize, values.normalize),
        (urls.is_malformed, values.is_malformed),
        (urls.mask_password, lambda url: values.mask_password(url)[0]),
        (
            lambda url: urls.mask_password(urls.mask_password(url)),
            lambda url: values.mask_password(url)[0],
        ),
        (urls.percent_decode, unquote),
    ],
)
def test_url_functions_match_reference_on_random_urls(spark, function, rule):
    suffixes = random_texts([*"Hx/?#[]::@@+%", "%41", "%c3%a9"], count=600)
    input_urls = [
        prefix + suffix
        for prefix in ("http://", "HTTPs://", "ftp://", "//", "")
        for suffix in suffixes
    ]
    assert_column_results(spark, function, {url: rule(url) for url in input_urls})


@pytest.mark.parametrize(
    ("source", "guess"),
    [("books", urls.guess_next_book_page), ("quotes", urls.guess_next_quote_page)],
)
def test_next_page_guess_increments_any_page_number(spark, source, guess):
    templates = [
        "",
        "/",
        "/a/index.html",
        "/a/page-N.html",
        "/page-N.html?x",
        "/page/N/",
        "/a/page/N/page/1",
    ]
    page_nums = ["0", "1", "9", "009", "199", "1090", "9" * 50]
    input_urls = [
        re.sub("N", page_num, f"https://s.test{template}")
        for template in templates
        for page_num in page_nums
    ]
    assert_column_results(
        spark, guess, {url: values.guess_next(source, url) for url in input_urls}
    )


def test_extract_string_list_keeps_strings_and_integers_or_returns_null_if_invalid(
    spark,
):
    valid_cases = {
        ' ["a", "", "true", "1.5", "q\\"\\u00e9\\\\", 7, -0, -12, 1.0, 1e3, true, null, ["x"], {"k": "y"}]\n': [
            *["a", "", "true", "1.5", 'q"é\\'],
            *["7", "0", "-12"],
        ],
        f"[{10**50}]": [str(10**50)],
        '{"other": {"k": ["x"]}, "k": ["old"], "k": ["new"]}': ["new"],
        "[]": [],
    }
    invalid = [
        '["a"',
        '["a',
        '["a",]',
        "['a']",
        '["a"] x',
        '["a"],["b"]',
        '["a", nope, "b"]',
        '["a" "b"]',
        "[01]",
    ]
    invalid += [
        '{"k": ["a"], "z": }',
        '{"k": ["a"]',
        '{"k": "[]"}',
        '{"k": {}}',
        '{"K": ["a"]}',
        '"a"',
        "7",
        "",
        None,
    ]
    assert_column_results(
        spark,
        lambda body: documents.extract_string_list(body, "k"),
        valid_cases | dict.fromkeys(invalid),
    )
