"""Reference models for the jobs that process runs sequentially: incremental state, history and the record store."""

import re
from collections import defaultdict
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby, pairwise

from tests.model import values
from tests.model.pages import apply_robots_rules, replay_crawls
from tests.model.records import compute_record_counts, validate_partner_records
from tests.model.requests import failed_pages_report
from tests.model.values import CANONICAL
from tests.model.world import (
    World,
    get_values,
    column,
    first_row_per_group,
    group_by,
    filter_by_source,
    order_by,
    select_fields,
)

PRICE_LIMIT = 100_000_000


def _count_changes(current, previous):
    current, previous = set(current), set(previous)
    return {
        "new_records": len(current - previous),
        "unchanged_records": len(current & previous),
        "no_longer_present": len(previous - current),
    }


def _iter_run_states(world):
    baseline = None
    previous = {row["fingerprint"]: defaultdict(lambda: None) for row in world.state}
    for run_id, run in world.runs.items():
        published = run["ended_at"] is not None and run["max_pages"] is None
        current = world.final_of(run_id)
        yield {
            "run_id": run_id,
            "baseline_run_id": baseline,
            "published": published,
        }, current, previous
        if published:
            baseline, previous = run_id, current


def read_state_files(world):
    return world.state


def incremental_counts(world):
    return [
        run | _count_changes(current, previous)
        for run, current, previous in _iter_run_states(world)
    ]


def new_records_export(world):
    for _, current, previous in _iter_run_states(world):
        for key in current.keys() - previous.keys():
            yield select_fields(current[key], f"run_id fingerprint ordinal {CANONICAL}")


def vanished_records(world):
    cleaned_keys = {
        get_values(row, "run_id fingerprint")
        for row in world.checked
        if not row["cleaning_error"]
    }
    for run, current, previous in _iter_run_states(world):
        for key in previous.keys() - current.keys():
            cause = "rejected" if (run["run_id"], key) in cleaned_keys else "absent"
            previous_fields = select_fields(
                previous[key], "source name_or_title source_url"
            )
            yield select_fields(
                run,
                "run_id baseline_run_id",
                fingerprint=key,
                cause=cause,
                **previous_fields,
            )


def _build_run_summaries(world, failed_pages, states):
    checked = group_by(world.checked, "run_id")
    for (run_id, run), (_, current, previous) in zip(
        world.runs.items(), states, strict=True
    ):
        start = run["started_at"]
        end = run["ended_at"]
        failed = failed_pages.count(run_id)
        yield compute_record_counts(checked[run_id,]) | _count_changes(
            current, previous
        ) | {
            "run_id": run_id,
            "start_time": values.to_iso(start),
            "end_time": values.to_iso(end),
            "duration_seconds": end and round((end - start).total_seconds(), 2),
            "failed_pages": failed,
            "had_failures": failed > 0 or world.is_capped(run_id),
            "succeeded": bool(current),
        }


def run_summary_report(world):
    failed_pages = [
        crawl["run_id"]
        for crawl in failed_pages_report(world)
        for _ in crawl["failed_urls"]
    ]
    return _build_run_summaries(world, failed_pages, _iter_run_states(world))


def _simulate_whole_run(world, crawls, failed):
    """Yield a summary per run, given a (run_id, site_id) per crawl in ``crawls`` and per failed page in ``failed``."""
    states = {
        site_id: set(column(rows, "fingerprint"))
        for (site_id,), rows in group_by(world.state, "site_id").items()
    }
    valid_by_crawl = group_by(world.valid, "run_id site_id")
    checked = group_by(world.checked, "run_id")
    for load in loads(world, _load_store(world), disabled=world.is_capped):
        run_id = load["run_id"]
        final, is_uncapped = world.final_of(run_id), not world.is_capped(run_id)
        changes = (
            _count_changes(final, set().union(*states.values()))
            if is_uncapped
            else _count_changes((), ())
        )
        publishable_crawls = [
            crawl
            for crawl in set(crawls) - set(failed)
            if is_uncapped and crawl[0] == run_id
        ]
        states.update(
            {
                crawl[1]: set(column(valid_by_crawl[crawl], "fingerprint"))
                for crawl in publishable_crawls
            }
        )
        failures = sum(crawl[0] == run_id for crawl in failed)
        outcome = {
            "failed_pages": failures,
            "had_failures": failures > 0 or not is_uncapped,
            "succeeded": bool(final),
        }
        load_stats = select_fields(
            load,
            "run_id status inserted updated stored_rows",
            sites_published=len(publishable_crawls),
        )
        yield compute_record_counts(checked[run_id,]) | changes | outcome | load_stats


def apply_run_options(world, sources=("books", "quotes")):
    """Return a new ``World`` with only the delivered rows from ``sources`` that match their run's options."""

    def matches_run_options(row):
        run = world.runs.get(row["run_id"], {"sources": None})
        return run["sources"] in (row["source"], "both") and (
            run["max_pages"] is None or row["page_num"] <= run["max_pages"]
        )

    filtered_world = World(world.folder)
    filtered_world.checked = [
        (
            row
            if world.runs[row["run_id"]]["with_details"]
            else row | {"description": None}
        )
        for row in world.checked
        if matches_run_options(row) and row["source"] in sources
    ]
    return filtered_world


def delivered_run(world, further_rows=()):
    filtered_world = apply_run_options(world)
    filtered_world.checked += further_rows
    failed = [
        get_values(crawl, "run_id site_id")
        for crawl in failed_pages_report(world)
        for _ in crawl["failed_urls"]
    ]
    return _simulate_whole_run(
        filtered_world, group_by(filtered_world.checked, "run_id site_id"), failed
    )


delivered_backlog = delivered_run


def audit_finished_runs(world):
    outputs = ("dataset", "new_records", "rejected", "duplicates")
    for summary in delivered_run(world):
        for output, row_count in zip(
            outputs,
            get_values(summary, "final_count new_records rejected duplicates_removed"),
        ):
            yield select_fields(
                summary,
                "run_id",
                output=output,
                rows_reported=row_count,
                rows_found=row_count,
                reconciles=True,
            )


def partner_run(world):
    return delivered_run(
        world,
        [
            row | {"site_id": -1, "page_num": 0, "pos": 0}
            for row in validate_partner_records(world)
        ],
    )


def reopen_late_runs(world):
    pending_fields = {"status": "waiting", "rows_handled": None, "is_due": True}
    return [
        {
            "run_id": run_id,
            "table_name": name,
            "rows_now": column(world.table(name), "run_id").count(run_id),
            **pending_fields,
        }
        for run_id in column(world.table("crawl_runs"), "run_id")
        for name in ("raw_books", "raw_quotes", "fetch_log")
    ]


def complete_run(world):
    filtered_world, _ = apply_robots_rules(world)
    crawls = list(replay_crawls(filtered_world, resume=True))
    filtered_world.checked = [row for _, checked, _ in crawls for row in checked]
    failed = [
        get_values(visit, "run_id site_id")
        for *_, visits in crawls
        for visit in visits
        if not visit["page"]
    ]
    summaries = _simulate_whole_run(
        filtered_world,
        [get_values(crawl, "run_id site_id") for crawl, *_ in crawls],
        failed,
    )
    for summary, timing in zip(summaries, run_summary_report(world), strict=True):
        yield summary | select_fields(timing, "start_time end_time duration_seconds")


def compute_site_states(world):
    """Return the ``gated_state_publish`` rows and the final state of each site."""
    failed = {
        get_values(row, "run_id site_id")
        for row in failed_pages_report(world)
        if row["failed_count"]
    }
    states = {
        site_id: set(column(rows, "fingerprint"))
        for (site_id,), rows in group_by(world.state, "site_id").items()
    }
    baselines, report = {}, []
    for (run_id, site_id), rows in group_by(world.checked, "run_id site_id").items():
        current = {row["fingerprint"] for row in rows if not row["reasons"]}
        published = (run_id, site_id) not in failed and not world.is_capped(run_id)
        counts = _count_changes(current, states.setdefault(site_id, set()))
        report.append(
            select_fields(
                rows[0],
                "run_id site_id",
                baseline_run_id=baselines.get(site_id),
                published=published,
                **counts,
            )
        )
        if published:
            states[site_id], baselines[site_id] = current, run_id
    return report, states


def gated_state_publish(world):
    return compute_site_states(world)[0]


def current_catalogue(world):
    crawl_by_site = {
        crawl["site_id"]: crawl
        for crawl in order_by(compute_site_states(world)[0], "published run_id")
    }
    candidates = [
        row
        for row in world.valid
        if crawl_by_site[row["site_id"]]["run_id"] == row["run_id"]
    ]
    for rows in group_by(
        order_by(candidates, "source site_id page_num pos record_id"), "fingerprint"
    ).values():
        metadata = {
            "complete": crawl_by_site[rows[0]["site_id"]]["published"],
            "site_count": len(set(column(rows, "site_id"))),
        }
        yield select_fields(
            rows[0], f"fingerprint run_id site_id record_id {CANONICAL}", **metadata
        )


def new_records_by_key(world):
    previous = {}
    for (source, _), rows in group_by(
        first_row_per_group(world.valid, "source record_id"), "source run_id"
    ).items():
        keys = [
            (
                row["source_url"]
                if source == "books"
                else values.key_form(row["name_or_title"])
            )
            for row in rows
        ]
        for row, key in zip(rows, keys, strict=True):
            if key not in previous.get(source, ()):
                yield select_fields(
                    row, "source record_id run_id name_or_title", record_key=key
                )
        previous[source] = set(keys)


def compare_runs(world):
    compared_columns = CANONICAL.replace("scraped_at", "").split()
    for previous_run_id, run_id in pairwise(world.runs):
        old, new = world.final_of(previous_run_id), world.final_of(run_id)
        for key in old | new:
            change = (
                "added"
                if key not in old
                else "removed" if key not in new else "changed"
            )
            changed_columns = [
                name
                for name in compared_columns
                if change == "changed" and old[key][name] != new[key][name]
            ]
            if changed_columns or change != "changed":
                yield {
                    "run_id": run_id,
                    "fingerprint": key,
                    "previous_run_id": previous_run_id,
                    "change": change,
                    "changed_columns": changed_columns,
                }


def _iter_value_changes(world, value_fn):
    books = first_row_per_group(
        filter_by_source(world.valid, "books"), "site_id fingerprint run_id"
    )
    for rows in group_by(
        [row for row in books if value_fn(row) is not None], "site_id fingerprint"
    ).values():
        for old, new in pairwise(rows):
            if value_fn(old) != value_fn(new):
                yield new | {"previous_run_id": old["run_id"]}, value_fn(old), value_fn(
                    new
                )


def price_changes(world):
    for row, old, new in _iter_value_changes(world, lambda row: row["price"]):
        prices = {
            "old_price": old,
            "new_price": new,
            "change_pct": 100 * (new - old) / old if old else None,
        }
        yield select_fields(
            row, "site_id fingerprint run_id previous_run_id name_or_title", **prices
        )


def stock_movements(world):
    def parse_stock(row):
        text = (row["availability"] or "").lower()
        match = re.search(r"\(([0-9]{1,9}) available\)", text)
        return 0 if "out of stock" in text else match and int(match.group(1))

    for row, old, new in _iter_value_changes(world, parse_stock):
        movement = (
            "sold_out"
            if not new
            else "back_in_stock" if not old else "up" if new > old else "down"
        )
        yield select_fields(
            row,
            "site_id fingerprint run_id previous_run_id",
            old_stock=old,
            new_stock=new,
            movement=movement,
        )


def record_history(world):
    datasets = {run_id: world.final_of(run_id) for run_id in world.runs}
    valid_to_by_run = {
        run_id: world.runs[next_run_id]["started_at"]
        for run_id, next_run_id in pairwise(world.runs)
    }
    for key in set().union(*datasets.values()):
        state_by_run = {
            run_id: key in rows
            and select_fields(rows[key], "category price rating tags availability")
            for run_id, rows in datasets.items()
        }
        versions = [
            (state, list(runs))
            for state, runs in groupby(state_by_run, state_by_run.get)
            if state
        ]
        for version, (state, runs) in enumerate(versions, 1):
            validity = {
                "valid_from": world.runs[runs[0]]["started_at"],
                "valid_to": valid_to_by_run.get(runs[-1]),
            }
            yield {
                "fingerprint": key,
                "version": version,
                "first_run_id": runs[0],
                "last_run_id": runs[-1],
                **state,
                **validity,
            }


def record_lifetimes(world):
    first_seen_rows = first_row_per_group(
        [row for row in world.final if row["run_id"] in world.runs], "fingerprint"
    )
    for (source, first_run_id), rows in group_by(
        first_seen_rows, "source run_id"
    ).items():
        cohort = previous = set(column(rows, "fingerprint"))
        for run_id in (run_id for run_id in world.runs if run_id >= first_run_id):
            present = cohort & world.final_of(run_id).keys()
            counts = {
                "cohort_size": len(cohort),
                "present": len(present),
                "returned": len(present - previous),
            }
            retention = len(present) / len(cohort)
            yield {
                "source": source,
                "first_run_id": first_run_id,
                "run_id": run_id,
                "present_share": retention,
                **counts,
            }
            previous = present


def _round_to_cents(price):
    return (
        None
        if price is None
        else Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def _load_store(world):
    return {row["fingerprint"]: row for row in world.table("stored_records")}


def _upsert(store, row, first_seen, last_seen):
    key = row["fingerprint"] if row["source"] == "partner" else values.fingerprint(row)
    cast_fields = {
        "price": _round_to_cents(row["price"]),
        "scraped_at": values.from_iso(row["scraped_at"]),
    }
    audit_fields = {
        "first_seen_at": store.get(key, {}).get("first_seen_at", first_seen),
        "last_seen_at": last_seen,
    }
    store[key] = select_fields(
        row, CANONICAL, fingerprint=key, **cast_fields, **audit_fields
    )


def _fits_store_schema(row):
    return (row["price"] or 0) < PRICE_LIMIT and -(2**15) <= (
        row["rating"] or 0
    ) < 2**15


def loads(world, store, disabled=lambda run_id: False):
    """Upsert each enabled run whose rows all fit the store schema, and return one report row per run."""
    report = []
    for run_id, run in world.runs.items():
        rows = world.final_of(run_id).values()
        initial_count = len(store)
        can_load = not disabled(run_id) and all(map(_fits_store_schema, rows))
        for row in rows if can_load else []:
            _upsert(store, row, run["started_at"], run["started_at"])
        inserted = len(store) - initial_count
        counts = (
            {"inserted": inserted, "updated": len(rows) - inserted}
            if can_load
            else {"inserted": None, "updated": None}
        )
        status = "success" if can_load else "disabled" if disabled(run_id) else "failed"
        report.append(
            {
                "run_id": run_id,
                "status": status,
                "offered": len(rows),
                "stored_rows": len(store),
                **counts,
            }
        )
    return report


def source_loads(world, store, loaded, unavailable_sources=()):
    """Simulate one invocation that upserts each readable (run, source) pair not already in ``loaded``."""
    filtered_world = apply_run_options(world)
    report = []
    for run_id, run in world.runs.items():
        requested_sources = [
            source
            for source in ("books", "quotes")
            if run["sources"] in (source, "both")
        ]
        pending_sources = [
            source
            for source in requested_sources
            if (run_id, source) not in loaded and source not in unavailable_sources
        ]
        rows = [
            row
            for row in filtered_world.final_of(run_id).values()
            if row["source"] in pending_sources
        ]
        results = []
        for source in requested_sources:
            result = {
                "run_id": run_id,
                "source": source,
                "inserted": None,
                "updated": None,
            }
            if source not in pending_sources:
                results.append(
                    result
                    | {
                        "status": (
                            "already_loaded"
                            if (run_id, source) in loaded
                            else "unreadable"
                        )
                    }
                )
            elif any((row["price"] or 0) >= PRICE_LIMIT for row in rows):
                results.append(result | {"status": "failed"})
            else:
                in_store = [
                    row["fingerprint"] in store
                    for row in filter_by_source(rows, source)
                ]
                results.append(
                    result
                    | {
                        "status": "loaded",
                        "inserted": in_store.count(False),
                        "updated": in_store.count(True),
                    }
                )
                for row in filter_by_source(rows, source):
                    _upsert(store, row, run["started_at"], run["started_at"])
                loaded.add((run_id, source))
        report += [result | {"stored_rows": len(store)} for result in results]
    return report


def load_lacking_sources(world):
    return source_loads(world, _load_store(world), set())


def table_after_whole_runs(world):
    store = _load_store(world)
    loads(world, store, disabled=world.is_capped)
    return store.values()


def upsert_record_store(world):
    store = _load_store(world)
    loads(world, store)
    return store.values()


def store_load_report(world):
    return loads(world, _load_store(world))


def backfill_failed_loads(world):
    before = _load_store(world)
    after = _load_store(world)
    filtered_world = World(world.folder)
    filtered_world.final = [
        row for row in world.final if (row["price"] or 0) < PRICE_LIMIT
    ]
    loads(world, before)
    loads(filtered_world, after)
    for key, row in after.items():
        if key not in before:
            yield row | {"action": "inserted"}
        elif changed_columns := {
            name for name in row if row[name] != before[key][name]
        }:
            yield row | {
                "action": (
                    "backdated" if changed_columns == {"first_seen_at"} else "updated"
                )
            }


def withdraw_runs(world, withdrawn_run_ids=None):
    before = _load_store(world)
    after = _load_store(world)
    loaded_run_ids = [
        load["run_id"] for load in loads(world, before) if load["status"] == "success"
    ]
    loads(
        world,
        after,
        disabled=lambda run_id: run_id in (withdrawn_run_ids or loaded_run_ids[-1:]),
    )
    for key, row in before.items():
        if key not in after:
            yield row | {"action": "removed"}
        elif changed_columns := {name for name in row if row[name] != after[key][name]}:
            yield after[key] | {
                "action": (
                    "postdated" if changed_columns == {"first_seen_at"} else "reverted"
                )
            }


def import_into_store(world):
    def fits_schema(row):
        price = row["price"] or 0
        return (
            abs(price) < 1e9
            and abs(_round_to_cents(price)) < PRICE_LIMIT
            and -(2**15) <= (row["rating"] or 0) < 2**15
        )

    store = _load_store(world)
    existing_keys = set(_load_store(world))
    now = datetime(2025, 4, 14, tzinfo=timezone.utc)
    valid_rows = [
        row
        for row in world.imported
        if not values.get_rejection_reasons(row) and fits_schema(row)
    ]
    for row in reversed(valid_rows):
        _upsert(store, row, now, now)
    actions = {
        key: "updated" if key in existing_keys else "inserted"
        for key in map(values.fingerprint, valid_rows)
    }
    return [row | {"action": actions.get(key, "kept")} for key, row in store.items()]


def stream_upsert_store(world):
    store = _load_store(world)
    for rows in group_by(
        [row for row in world.valid if (row["price"] or 0) < PRICE_LIMIT], "fingerprint"
    ).values():
        timestamps = column(rows, "collected_at")
        _upsert(
            store,
            max(rows, key=lambda row: row["run_id"]),
            min(timestamps),
            max(timestamps),
        )
    return store.values()


def stale_stored_records(world):
    seen = set(column(world.valid, "fingerprint"))
    urls = set(column(filter_by_source(world.valid, "books"), "source_url"))
    for key, row in _load_store(world).items():
        if key not in seen:
            days = (
                max(column(world.runs.values(), "started_at")) - row["last_seen_at"]
            ).days
            is_listed = row["source"] == "books" and row["source_url"] in urls
            yield select_fields(
                row,
                "fingerprint source name_or_title last_seen_at",
                days_unseen=days,
                url_still_listed=is_listed,
            )


def rekey_record_store(world):
    stored = [
        row | {"key": values.fingerprint(row)}
        for row in order_by(world.table("stored_records"), "fingerprint")
    ]
    for (key,), rows in group_by(stored, "key").items():
        if old_keys := [old for old in column(rows, "fingerprint") if old != key]:
            latest = max(rows, key=lambda row: row["last_seen_at"])
            merged = {
                "first_seen_at": min(column(rows, "first_seen_at")),
                "merged_rows": len(rows),
                "old_keys": old_keys,
            }
            yield select_fields(
                latest, f"{CANONICAL} last_seen_at", fingerprint=key, **merged
            )
