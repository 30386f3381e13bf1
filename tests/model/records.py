"""Reference models for the record cleaning, validation, reconciliation and profiling jobs."""

import statistics
from collections import Counter
from itertools import combinations

from tests.model import values
from tests.model.values import CANONICAL, tag_items
from tests.model.world import (
    get_values,
    column,
    build_dataset,
    first_row_per_group,
    group_by,
    filter_by_source,
    select_fields,
    sort_by_count,
)

RAW_FIELDS = {
    "books": {"name_or_title": "title", "source_url": "source_url"}
    | {
        name: f"{name}_raw"
        for name in ("category", "price", "rating", "description", "availability")
    },
    "quotes": {"name_or_title": "quote_raw", "author": "author_raw", "tags": "tags_raw"}
    | {name: name for name in ("source_url", "author_url")},
}


def clean_books(world):
    return [
        select_fields(row, f"record_id {CANONICAL}")
        for row in filter_by_source(world.checked, "books")
    ]


def clean_quotes(world):
    return [
        select_fields(row, f"record_id {CANONICAL}")
        for row in filter_by_source(world.checked, "quotes")
        if not row["cleaning_error"]
    ]


def normalize_urls(world):
    return [
        select_fields(row, "source record_id source_url author_url cleaning_error")
        for row in world.checked
    ]


def reclean_imported_records(world):
    for row in world.imported:
        texts = {
            name: values.tidy(row[name])
            for name in ("category", "author", "description", "availability")
        }
        yield row | texts | values.clean_urls(row["source_url"], row["author_url"]) | {
            "name_or_title": (
                values.unquote if row["source"] == "quotes" else values.tidy
            )(row["name_or_title"]),
            "price": row["price"] and round(row["price"], 2),
            "rating": row["rating"] if row["rating"] in range(1, 6) else None,
            "tags": values.join_tags((row["tags"] or "").split(";")),
        }


def validate_records(world):
    return [
        select_fields(
            row,
            "row_id",
            valid=not values.get_rejection_reasons(row),
            reasons=values.get_rejection_reasons(row),
        )
        for row in world.imported
    ]


def quarantine_rejects(world):
    for row in world.checked:
        if row["reasons"]:
            name = row["raw"][RAW_FIELDS[row["source"]]["name_or_title"]]
            yield select_fields(
                row,
                "source record_id run_id site_id page_num pos reasons",
                name_raw=name,
            )


def rejection_reasons(world):
    for rows in group_by(quarantine_rejects(world), "run_id source").values():
        reason_lists = column(rows, "reasons")
        for reason, count in Counter(
            reason for reasons in reason_lists for reason in reasons
        ).items():
            counts = {
                "records": count,
                "only_reason": reason_lists.count([reason]),
                "rejected": len(rows),
            }
            yield select_fields(rows[0], "run_id source", reason=reason, **counts)


def fingerprint_records(world):
    return [
        select_fields(
            row,
            "row_id",
            match_key=values.match_key(row),
            fingerprint=values.fingerprint(row),
        )
        for row in world.imported
    ]


def dedupe_records(world):
    for rows in group_by(fingerprint_records(world), "fingerprint").values():
        group = {"kept_row_id": rows[0]["row_id"], "copies": len(rows)}
        for occurrence, row in enumerate(rows, 1):
            yield select_fields(
                row,
                "row_id fingerprint",
                occurrence=occurrence,
                is_duplicate=occurrence > 1,
                **group,
            )


def csv_round_trip(world):
    return [
        {name: None if row[name] == "" else row[name] for name in CANONICAL.split()}
        for row in world.imported
    ]


def final_dataset(world):
    return [
        select_fields(row, f"run_id fingerprint site_id record_id ordinal {CANONICAL}")
        for row in world.final
    ]


def partial_run_dataset(world):
    for run_id, run in world.runs.items():
        selected_rows = [
            row if run["with_details"] else row | {"description": None}
            for row in world.checked
            if row["run_id"] == run_id and run["sources"] in (row["source"], "both")
            if run["max_pages"] is None or row["page_num"] <= run["max_pages"]
        ]
        for row in build_dataset(selected_rows):
            yield select_fields(
                row,
                f"run_id fingerprint site_id page_num record_id {CANONICAL}",
                incomplete=world.is_capped(run_id),
            )


def validate_partner_records(world):
    def is_valid(row):
        violations = {
            "missing_name_or_title",
            "invalid_source_url",
            "invalid_scraped_at",
        } & set(values.get_rejection_reasons(row))
        return (
            not violations
            and not row["cleaning_error"]
            and (row["price"] is None or 0 <= row["price"] < float("inf"))
        )

    def to_partner_record(row):
        key = "|".join(
            map(
                values.key_form,
                ("partner", *get_values(row, "category author name_or_title")),
            )
        )
        return row | {
            "source": "partner",
            "run_id": 1,
            "record_id": row["row_id"],
            "fingerprint": values.sha256(key),
        }

    rows = reclean_imported_records(world)
    return [
        to_partner_record(row) | {"reasons": [] if is_valid(row) else ["invalid"]}
        for row in rows
    ]


def custom_source_dataset(world):
    partner_rows = first_row_per_group(
        [row for row in validate_partner_records(world) if not row["reasons"]],
        "fingerprint",
    )
    numbered_rows = [
        row | {"ordinal": ordinal}
        for ordinal, row in enumerate(partner_rows, len(world.final_of(1)) + 1)
    ]
    return [
        select_fields(row, f"run_id fingerprint record_id ordinal {CANONICAL}")
        for row in world.final + numbered_rows
    ]


def compute_record_counts(rows):
    valid_fingerprints = [row["fingerprint"] for row in rows if not row["reasons"]]
    return {
        "collected": len(rows),
        "cleaned": column(rows, "cleaning_error").count(False),
        "rejected": len(rows) - len(valid_fingerprints),
        "duplicates_removed": len(valid_fingerprints) - len(set(valid_fingerprints)),
        "final_count": len(set(valid_fingerprints)),
        "reconciles": True,
    }


def source_reconciliation(world):
    for (run_id,), rows in group_by(world.checked, "run_id").items():
        for source in ("books", "quotes", "total"):
            yield {
                "run_id": run_id,
                "source": source,
                **compute_record_counts(
                    rows if source == "total" else filter_by_source(rows, source)
                ),
            }


def stream_source_counters(world):
    for rows in group_by(world.checked, "run_id site_id source").values():
        counts = select_fields(
            compute_record_counts(rows),
            "collected cleaned rejected",
            valid=column(rows, "reasons").count([]),
        )
        yield select_fields(
            rows[0],
            "run_id site_id source",
            last_collected_at=max(column(rows, "collected_at")),
            **counts,
        )


def cleaning_impact(world):
    cleaned_rows = [row for row in world.checked if not row["cleaning_error"]]
    for (run_id, source), rows in group_by(cleaned_rows, "run_id source").items():
        for field, raw_field in RAW_FIELDS[source].items():
            pairs = [
                (row["raw"][raw_field], row[field])
                for row in rows
                if row["raw"][raw_field] is not None
            ]
            changed = [before != after for before, after in pairs if after is not None]
            counts = {
                "missing": len(rows) - len(pairs),
                "lost": len(pairs) - len(changed),
                "kept": len(changed),
            }
            rewritten = None if field in ("price", "rating", "tags") else sum(changed)
            yield {
                "run_id": run_id,
                "source": source,
                "field": field,
                "rewritten": rewritten,
                **counts,
            }


def site_quality_drift(world):
    previous_by_site = {}
    for (run_id, site_id), rows in group_by(world.checked, "run_id site_id").items():
        counts = select_fields(compute_record_counts(rows), "collected rejected")
        reject_share = counts["rejected"] / len(rows)
        previous_count, previous_share = previous_by_site.get(site_id, (None, None))
        previous_by_site[site_id] = len(rows), reject_share
        reasons = sort_by_count(
            Counter(reason for row in rows for reason in row["reasons"])
        )
        yield counts | {
            "run_id": run_id,
            "site_id": site_id,
            "reject_share": reject_share,
            "top_reason": reasons[0][0] if reasons else None,
            "previous_collected": previous_count,
            "previous_share": previous_share,
            "rejects_jumped": previous_count is not None
            and previous_share < 0.25 <= reject_share,
            "volume_dropped": previous_count is not None
            and len(rows) < previous_count / 2,
        }


def duplicate_conflicts(world):
    distinct_count_fields = {
        "site_count": "site_id",
        "url_count": "source_url",
        "spelling_count": "name_or_title",
    }
    for rows in group_by(world.valid, "run_id fingerprint").values():
        if len(rows) > 1:
            prices = set(column(rows, "price")) - {None}
            stats = {
                name: len(set(column(rows, field)))
                for name, field in distinct_count_fields.items()
            }
            stats.update(
                copies=len(rows),
                min_price=min(prices, default=None),
                max_price=max(prices, default=None),
            )
            yield select_fields(
                rows[0],
                "run_id fingerprint source name_or_title",
                kept_record_id=rows[0]["record_id"],
                **stats,
            )


def _profile_nulls(rows):
    for name in CANONICAL.split():
        null_count = sum(value in (None, "") for value in column(rows, name))
        null_pct = round(null_count / max(len(rows), 1) * 100, 1)
        yield {
            "column_name": name,
            "total_records": len(rows),
            "null_count": null_count,
            "null_pct": null_pct,
        }


def _compute_price_stats(prices):
    aggregations = {
        "min": min,
        "max": max,
        "mean": statistics.mean,
        "median": statistics.median,
    }
    return {
        f"{name}_price": aggregate(prices) if prices else None
        for name, aggregate in aggregations.items()
    }


def _summarize_book_prices(rows):
    books = filter_by_source(rows, "books")
    prices = list(filter(values.is_finite, column(books, "price")))
    rounded_stats = {
        name: value and round(value, 2)
        for name, value in _compute_price_stats(prices).items()
    }
    return {"books": len(books), "priced": len(prices), **rounded_stats}


def _count_ratings(rows):
    return [
        {
            "rating": rating,
            "books": column(filter_by_source(rows, "books"), "rating").count(rating),
        }
        for rating in range(1, 6)
    ]


def _value_counts(rows):
    quotes = filter_by_source(rows, "quotes")
    values_by_field = {
        "category": column(filter_by_source(rows, "books"), "category"),
        "author": column(quotes, "author"),
        "tag": [tag for row in quotes for tag in tag_items(row["tags"])],
    }
    return {
        field: Counter(text.strip() for text in texts if values.tidy(text))
        for field, texts in values_by_field.items()
    }


def null_profile(world):
    return _profile_nulls(world.imported)


def price_statistics(world):
    return [_summarize_book_prices(world.imported)]


def rating_distribution(world):
    return _count_ratings(world.imported)


def top_values(world):
    for field, counts in _value_counts(world.imported).items():
        for rank, (value, count) in enumerate(sort_by_count(counts)[:10], 1):
            yield {
                "field": field,
                "rank": rank,
                "value": value,
                "occurrences": count,
                "distinct_values": len(counts),
            }


def _compute_quality_metrics(rows):
    yield "records", "total", len(rows), None
    for source in RAW_FIELDS:
        yield "records", source, len(filter_by_source(rows, source)), None
    for null_stats in _profile_nulls(rows):
        for metric in ("null_count", "null_pct"):
            yield metric, null_stats["column_name"], null_stats[metric], None
    for name, stat in _summarize_book_prices(rows).items():
        if name.endswith("_price") and stat is not None:
            yield "price", name.removesuffix("_price"), stat, None
    for bucket in _count_ratings(rows):
        yield "rating", str(bucket["rating"]), bucket["books"], None
    for field, counts in _value_counts(rows).items():
        yield "distinct", field, len(counts), None
        for rank, (value, count) in enumerate(sort_by_count(counts)[:10], 1):
            yield f"top_{field}", value, count, rank


def quality_report(world):
    for (run_id,), rows in group_by(world.final, "run_id").items():
        for metric, item, value, rank in _compute_quality_metrics(rows):
            yield {
                "run_id": run_id,
                "metric": metric,
                "item": item,
                "value": float(value),
                "rank": rank,
            }


def category_profile(world):
    for books in group_by(filter_by_source(world.final, "books"), "run_id").values():
        for rank, (category, count) in enumerate(
            sort_by_count(Counter(column(books, "category"))), 1
        ):
            rows = [row for row in books if row["category"] == category]
            stats = _compute_price_stats(column(rows, "price")) | {
                "mean_rating": statistics.fmean(column(rows, "rating"))
            }
            yield select_fields(
                rows[0],
                "run_id category",
                books=count,
                share=count / len(books),
                rank=rank,
                **stats,
            )


def author_profile(world):
    for rows in group_by(
        filter_by_source(world.final, "quotes"), "run_id author"
    ).values():
        tag_sets = [set(tag_items(row["tags"])) for row in rows]
        tag_counts = sort_by_count(Counter(tag for tags in tag_sets for tag in tags))
        top_tag, top_count = tag_counts[0] if tag_counts else (None, 0)
        counts = {
            "quotes": len(rows),
            "untagged": tag_sets.count(set()),
            "distinct_tags": len(tag_counts),
        }
        yield select_fields(
            rows[0],
            "run_id author",
            top_tag=top_tag,
            top_tag_quotes=top_count,
            **counts,
        )


def tag_pairs(world):
    tags_by_quote = {
        row["fingerprint"]: sorted(set(tag_items(row["tags"])))
        for row in filter_by_source(world.final, "quotes")
    }
    tag_counts = Counter(tag for tags in tags_by_quote.values() for tag in tags)
    for (a, b), pair_count in Counter(
        pair for tags in tags_by_quote.values() for pair in combinations(tags, 2)
    ).items():
        if pair_count >= 2:
            jaccard = pair_count / (tag_counts[a] + tag_counts[b] - pair_count)
            yield {
                "tag_a": a,
                "tag_b": b,
                "together": pair_count,
                "quotes_a": tag_counts[a],
                "quotes_b": tag_counts[b],
                "jaccard": jaccard,
            }


def stream_top_tags(world):
    for (run_id,), rows in group_by(world.valid, "run_id").items():
        tag_quote_pairs = {
            (tag, row["fingerprint"]) for row in rows for tag in tag_items(row["tags"])
        }
        for rank, (tag, count) in enumerate(
            sort_by_count(Counter(tag for tag, _ in tag_quote_pairs))[:10], 1
        ):
            yield {"run_id": run_id, "rank": rank, "tag": tag, "quotes": count}


def _find_connected_components(rows, node, link):
    """Yield groups of rows transitively connected by a shared ``node`` value or non-null ``link`` value."""
    by_node = group_by(rows, node)
    by_link = group_by(rows, link)
    visited = set()
    by_link.pop((None,), None)
    for start in by_node:
        component, stack = [], [start]
        while stack:
            if (key := stack.pop()) not in visited:
                visited.add(key)
                component += by_node[key]
                stack += [
                    get_values(neighbor, node)
                    for row in by_node[key]
                    for neighbor in by_link.pop(get_values(row, link), [])
                ]
        if component:
            yield component


def book_identity_groups(world):
    for rows in _find_connected_components(
        filter_by_source(world.valid, "books"), "fingerprint", "source_url"
    ):
        members = set(column(rows, "fingerprint"))
        urls = set(column(rows, "source_url"))
        for member in members:
            yield {
                "fingerprint": member,
                "group_id": min(members),
                "group_size": len(members),
                "group_urls": len(urls),
            }


def author_identity_groups(world):
    quotes = [
        row | {"key": values.key_form(row["author"])}
        for row in first_row_per_group(
            filter_by_source(world.valid, "quotes"), "record_id"
        )
    ]
    for rows in _find_connected_components(quotes, "key", "author_url"):
        keys = set(column(rows, "key"))
        main_name = sort_by_count(Counter(column(rows, "author")))[0][0]
        for key in keys:
            yield {
                "author_key": key,
                "group_key": min(keys),
                "spellings": len(keys),
                "records": len(rows),
                "main_name": main_name,
            }


def dataset_verification(world):
    def has_rejection_reason(reason):
        return lambda row: reason in values.get_rejection_reasons(row)

    def any_string_matches(predicate):
        return lambda row: any(
            isinstance(value, str) and predicate(value) for value in row.values()
        )

    checks = {
        "bad_price": has_rejection_reason("invalid_price"),
        "bad_rating": has_rejection_reason("invalid_rating"),
        "missing_category": has_rejection_reason("missing_category"),
        "missing_author": has_rejection_reason("missing_author"),
        "mojibake": any_string_matches(lambda text: "Â" in text),
        "untrimmed": any_string_matches(lambda text: text != text.strip()),
        "bad_timestamp": lambda row: not values.from_iso(row["scraped_at"]),
    }
    for name, predicate in checks.items():
        ids = column(filter(predicate, world.imported), "row_id")
        yield {
            "check_name": name,
            "violations": len(ids),
            "first_row_id": min(ids, default=None),
            "passed": not ids,
        }
