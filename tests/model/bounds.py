"""Invariant checks for non-deterministic jobs: approximate aggregates, ML predictions and streaming deduplication."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

from tests.model.values import tag_items
from tests.model.world import (
    get_values,
    column,
    first_row_per_group,
    group_by,
    filter_by_source,
    order_by,
    sort_by_count,
)


def _non_empty_values(rows, field):
    if field == "tag":
        return [tag for row in rows for tag in tag_items(row["tags"])]
    return list(filter(None, column(rows, field)))


def _index_by_key(rows, names):
    rows_by_key = {get_values(row, names): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def approx_distinct_counts(world, rows):
    actual = _index_by_key(rows, "run_id field")
    for field in ("fingerprint", "source_url", "category", "author", "tag"):
        cumulative = set()
        for (run_id,), records in group_by(world.valid, "run_id").items():
            if values := _non_empty_values(records, field):
                cumulative.update(values)
                row = actual.pop((run_id, field))
                assert row["occurrences"] == len(values)
                for name, exact in (
                    ("distinct_estimate", len(set(values))),
                    ("cumulative_estimate", len(cumulative)),
                ):
                    assert abs(row[name] - exact) <= max(2, 0.05 * exact)
    assert not actual


def approx_incremental_counts(world, rows):
    actual = _index_by_key(rows, "old_run_id new_run_id")
    fingerprints_by_run = {
        run_id: set(column(records, "fingerprint"))
        for (run_id,), records in group_by(world.valid, "run_id").items()
    }
    assert set(actual) == set(combinations(fingerprints_by_run, 2))
    for (old_run, new_run), row in actual.items():
        old = fingerprints_by_run[old_run]
        new = fingerprints_by_run[new_run]
        for name, exact in (
            ("new", new - old),
            ("unchanged", new & old),
            ("gone", old - new),
        ):
            assert row[f"{name}_estimate"] >= 0
            assert abs(row[f"{name}_estimate"] - len(exact)) <= max(
                2, 0.03 * len(old | new)
            )


def approx_price_quantiles(world, rows):
    actual = group_by(order_by(rows, "percent"), "category")
    books = group_by(filter_by_source(world.valid, "books"), "category")
    assert actual.keys() == books.keys()
    for category, quantiles in actual.items():
        prices = sorted(column(books[category], "price"))
        assert column(quantiles, "percent") == [5, 25, 50, 75, 95]
        assert column(quantiles, "price") == sorted(column(quantiles, "price"))
        for row in quantiles:
            min_rank = bisect_left(prices, row["price"]) + 1
            max_rank = bisect_right(prices, row["price"])
            target_rank = len(prices) * row["percent"] / 100
            tolerance = len(prices) / 100 + 1
            assert row["books"] == len(prices)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def approx_frequent_values(world, rows):
    actual = _index_by_key(rows, "field value")
    for field in ("fingerprint", "author", "tag"):
        counts = Counter(_non_empty_values(world.valid, field))
        total = counts.total()
        for value, count in counts.items():
            if row := actual.pop((field, value), None):
                assert row["total"] == total
                assert abs(row["estimate"] - count) <= total / 400 <= count
            else:
                assert count < total / 200
    assert not actual


def approx_seen_filter(world, rows):
    known_fingerprints = set(column(world.state, "fingerprint"))
    assert set(_index_by_key(rows, "fingerprint source")) == {
        get_values(row, "fingerprint source") for row in world.valid
    }
    assert all(
        row["maybe_seen"] for row in rows if row["fingerprint"] in known_fingerprints
    )
    false_positive_flags = [
        row["maybe_seen"]
        for row in rows
        if row["fingerprint"] not in known_fingerprints
    ]
    assert sum(false_positive_flags) <= max(5, len(false_positive_flags) / 100)


def stream_new_fingerprints(world, rows):
    output_columns = "fingerprint source record_id run_id name_or_title"
    new_fingerprints = set(column(world.valid, "fingerprint")) - set(
        column(world.state, "fingerprint")
    )
    assert sorted(column(rows, "fingerprint")) == sorted(new_fingerprints)
    assert {get_values(row, output_columns) for row in rows} <= {
        get_values(row, output_columns) for row in world.valid
    }


stream_first_sightings = stream_new_fingerprints


def stream_run_dedup(world, rows):
    output_columns = "run_id fingerprint source site_id record_id name_or_title"
    expected = [
        (*key, len(records) - 1)
        for key, records in group_by(world.valid, "run_id fingerprint").items()
    ]
    assert sorted(
        get_values(row, "run_id fingerprint duplicates") for row in rows
    ) == sorted(expected)
    assert {get_values(row, output_columns) for row in rows} <= {
        get_values(row, output_columns) for row in world.valid
    }


def _check_examples(world, rows, source, label):
    eligible_rows = [
        row
        for row in filter_by_source(world.checked, source)
        if row["name_or_title"] and not row["cleaning_error"]
    ]
    expected = {
        (row["fingerprint"], row[label], row["fingerprint"][0] in "012")
        for row in first_row_per_group(eligible_rows, "fingerprint")
    }
    assert set(_index_by_key(rows, f"fingerprint {label} held_out")) == expected


def predict_missing_category(world, rows):
    _check_examples(world, rows, "books", "category")
    train_counts = Counter(
        row["category"] for row in rows if row["category"] and not row["held_out"]
    )
    assert set(column(rows, "predicted_category")) <= (set(train_counts) or {None})
    test_set = [row for row in rows if row["held_out"] and row["category"]]
    if len(test_set) >= 150:
        correct_count = sum(
            row["predicted_category"] == row["category"] for row in test_set
        )
        assert correct_count >= 2 * column(test_set, "category").count(
            sort_by_count(train_counts)[0][0]
        )


def suggest_quote_tags(world, rows):
    _check_examples(world, rows, "quotes", "tags")
    train_counts = Counter(
        tag
        for row in rows
        if not row["held_out"]
        for tag in set(tag_items(row["tags"]))
    )
    for row in rows:
        assert (
            len(row["suggested_tags"])
            == len(set(row["suggested_tags"]) & set(train_counts))
            == min(3, len(train_counts))
        )
    test_set = [
        (set(tag_items(row["tags"])), row["suggested_tags"])
        for row in rows
        if row["held_out"] and tag_items(row["tags"])
    ]
    if len(test_set) >= 50:
        baseline_tags = [tag for tag, _ in sort_by_count(train_counts)[:3]]
        assert sum(
            not true_tags.isdisjoint(suggested_tags)
            for true_tags, suggested_tags in test_set
        ) > sum(not true_tags.isdisjoint(baseline_tags) for true_tags, _ in test_set)
