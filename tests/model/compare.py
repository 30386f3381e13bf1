"""Assertions that compare job output with the brute-force reference implementation."""

from collections import Counter

from tests.model import bounds, pages, records, requests, runs

# The message text is not compared, but must be present if and only if a load or parse failed.
FREE_TEXT_COLUMN = "error"


def _to_comparable(value):
    if isinstance(value, float):
        return f"{value + 0.0:.12g}"
    return tuple(value) if isinstance(value, list) else value


def _to_multiset(rows):
    return Counter(
        tuple(
            (name, _to_comparable(row[name]))
            for name in sorted(row)
            if name != FREE_TEXT_COLUMN
        )
        for row in rows
    )


def assert_same_rows(actual, expected):
    """Compare two lists of dictionaries, ignoring row order and rounding floats to 12 significant digits."""
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    unexpected = sorted(actual - expected, key=str)
    missing = sorted(expected - actual, key=str)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:2]}\n{len(missing)} missing: {missing[:2]}"


def assert_job_is_right(job_name, world, rows):
    """Validate a job's output for the tables in ``world`` against its invariants or reference implementation."""
    if hasattr(bounds, job_name):
        getattr(bounds, job_name)(world, rows)
        return
    (reference_fn,) = {
        getattr(module, job_name)
        for module in (pages, records, requests, runs)
        if hasattr(module, job_name)
    }
    assert_same_rows(rows, reference_fn(world))
    for row in (row for row in rows if FREE_TEXT_COLUMN in row):
        assert bool(row[FREE_TEXT_COLUMN]) == (
            row.get("status") == "failed" or row.get("outcome") == "parse_error"
        )
