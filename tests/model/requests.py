"""Reference models for the fetch log and robots.txt jobs."""

import re
import statistics
from bisect import bisect_left
from datetime import timedelta
from itertools import count, pairwise
from urllib.parse import unquote

from tests.model import values
from tests.model.world import (
    RETRYABLE_STATUSES,
    get_values,
    column,
    first_row_per_group,
    group_by,
    is_listing,
    is_success,
    order_by,
    select_fields,
)

MICROSECOND = timedelta(microseconds=1)


def fetch_outcomes(world):
    return world.requests


def retry_audit(world):
    for attempts in group_by(world.attempts, "run_id site_id url").values():
        for attempt_no, (previous, row) in enumerate(pairwise(attempts), 2):
            waited_us = (
                row["requested_at"] - previous["requested_at"]
            ) // MICROSECOND - (previous["elapsed_ms"] or 0) * 1000
            backoff_seconds = 0 if attempt_no == 2 else min(2 ** (attempt_no - 2), 120)
            flags = {
                "too_soon": waited_us < backoff_seconds * 1_000_000,
                "needless": previous["status"] not in RETRYABLE_STATUSES,
                "over_limit": attempt_no > world.attempt_limit(row["run_id"]),
            }
            yield select_fields(
                row,
                "attempt_id",
                attempt_no=attempt_no,
                waited_us=waited_us,
                backoff_seconds=backoff_seconds,
                **flags,
            )


def failed_pages_report(world):
    for (run_id, _), rows in group_by(world.requests, "run_id site_id").items():
        pages = [row for row in rows if row["purpose"] != "robots"]
        failed_urls = [row["url"] for row in pages if row["outcome"] != "ok"]
        counts = {
            "requests": len(pages),
            "failed_count": len(failed_urls),
            "failed_urls": failed_urls,
        }
        yield select_fields(
            rows[0],
            "run_id site_id",
            had_failures=bool(failed_urls) or world.is_capped(run_id),
            **counts,
        )


def circuit_breaker_cut(world):
    for rows in group_by(
        order_by(filter(is_listing, world.requests), "page_num url"), "run_id site_id"
    ).values():
        failure_streak, circuit_closed = 0, True
        for row in rows:
            failure_streak = 0 if row["outcome"] == "ok" else failure_streak + 1
            tripped = circuit_closed and failure_streak == 3
            yield select_fields(
                row,
                "run_id site_id url page_num",
                failed=failure_streak > 0,
                streak=failure_streak,
                tripped=tripped,
                kept=circuit_closed,
            )
            circuit_closed = circuit_closed and not tripped


def request_slot_schedule(world):
    for (run_id, _), rows in group_by(world.attempts, "run_id host").items():
        next_slot = rows[0]["requested_at"]
        for row in rows:
            slot = max(next_slot, row["requested_at"])
            next_slot = slot + world.delay_us(run_id) * MICROSECOND
            yield select_fields(
                row,
                "attempt_id run_id host",
                slot_at=slot,
                wait_us=(slot - row["requested_at"]) // MICROSECOND,
            )


def reserve_request_slots(world, attempts):
    for (run_id, _), rows in group_by(
        first_row_per_group(attempts, "attempt_id"), "run_id host"
    ).items():
        next_slot = rows[0]["requested_at"]
        for slot_no, row in enumerate(rows, 1):
            slot = (
                max(next_slot, row["requested_at"])
                if world.delay_us(run_id) > 0
                else row["requested_at"]
            )
            next_slot = slot + world.delay_us(run_id) * MICROSECOND
            wait_us = (slot - row["requested_at"]) // MICROSECOND
            yield select_fields(
                row,
                "attempt_id run_id host",
                slot_no=slot_no,
                slot_at=slot,
                wait_us=wait_us,
            )


def stream_slot_reservations(world):
    return reserve_request_slots(world, order_by(world.attempts, "attempt_id"))


def politeness_audit(world):
    for (run_id, host), rows in group_by(world.attempts, "run_id host").items():
        timestamps = column(rows, "requested_at")
        gaps = [
            (after - before) // MICROSECOND for before, after in pairwise(timestamps)
        ]
        latencies = [
            float(latency)
            for latency in column(rows, "elapsed_ms")
            if latency is not None
        ]
        yield {
            "run_id": run_id,
            "host": host,
            "attempts": len(rows),
            "throttled": column(rows, "status").count(429),
            "too_close": sum(gap < world.delay_us(run_id) for gap in gaps),
            "min_gap_us": min(gaps, default=None),
            "peak_per_minute": max(
                bisect_left(timestamps, start + timedelta(minutes=1)) - i
                for i, start in enumerate(timestamps)
            ),
            "median_elapsed_ms": statistics.median(latencies) if latencies else None,
        }


def _parse_robots_groups(body):
    """Yield (user agents, directives) per group by encoding lines as agent (a) or directive (d) and matching a+d+."""
    line_types = {"user-agent": "a"} | dict.fromkeys(
        ("allow", "disallow", "crawl-delay", "request-rate"), "d"
    )
    lines = []
    for line in re.split("\r\n|\r|\n", body):
        field, colon, value = (
            part.strip() for part in line.split("#")[0].partition(":")
        )
        if not line or (colon and field.lower() in line_types):
            lines.append((field.lower(), value))
    for group in re.finditer(
        "(a+)(d+)", "".join(line_types.get(field, " ") for field, _ in lines)
    ):
        yield [value for _, value in lines[slice(*group.span(1))]], lines[
            slice(*group.span(2))
        ]


def robots_rules(world):
    for file in world.table("robots_files"):
        groups = (
            list(_parse_robots_groups(file["body"] or ""))
            if file["status"] == 200
            else []
        )
        agent_groups = [
            lines
            for agents, lines in groups
            if "*" not in agents and any(a.lower() in "listingbot" for a in agents)
        ]
        wildcard_groups = [lines for agents, lines in groups if "*" in agents]
        rules = [
            line
            for lines in (agent_groups + wildcard_groups)[:1]
            for line in lines
            if line[0].endswith("allow")
        ]
        for rule_no, (field, path) in enumerate(rules, 1):
            yield select_fields(
                file,
                "site_id",
                rule_no=rule_no,
                path=path,
                allows=field == "allow" or not path,
            )


def match_robots_rule(rules, url):
    target = unquote(url[values.URL_PARTS.fullmatch(url).start(3) :] or "/")
    matching = (
        rule
        for rule in rules
        if rule["path"] == "*" or target.startswith(unquote(rule["path"]))
    )
    return next(matching, {"allows": True, "rule_no": None})


def robots_filter(world):
    rules = group_by(robots_rules(world), "site_id")
    for (site_id, url), rows in group_by(world.attempts, "site_id url").items():
        rule = match_robots_rule(rules[site_id,], url)
        yield select_fields(
            rule,
            "rule_no",
            site_id=site_id,
            url=url,
            attempts=len(rows),
            allowed=rule["allows"],
        )


def mask_credentials(world):
    for row in world.attempts:
        masked_url, had_password = values.mask_password(row["url"])
        yield select_fields(
            row, "attempt_id", masked_url=masked_url, had_password=had_password
        )


def page_delivery_gaps(world):
    page_key_fields = "run_id site_id page_num"
    logged = group_by(filter(is_listing, world.requests), page_key_fields)
    delivered = group_by(
        first_row_per_group(world.checked, "source record_id"), page_key_fields
    )
    for key in logged | delivered:
        fetched = "ok" in column(logged[key], "outcome")
        rows = delivered[key]
        positions = len(set(column(rows, "pos")))
        problems = {
            "no_records": fetched and not rows,
            "not_logged": rows and not logged[key],
            "not_fetched": rows and not fetched,
            "read_twice": len(rows) > positions,
        }
        if problem := next(filter(problems.get, problems), None):
            yield select_fields(
                (rows or logged[key])[0],
                page_key_fields,
                problem=problem,
                records=len(rows),
                positions=positions,
            )


def refetch_plan(world):
    allowed = {
        get_values(row, "site_id url") for row in robots_filter(world) if row["allowed"]
    }
    retry_requests = [
        rows[-1]
        | {"failed_runs": sum(outcome != "ok" for outcome in column(rows, "outcome"))}
        for key, rows in group_by(
            order_by(world.requests, "site_id url run_id"), "site_id url"
        ).items()
        if key in allowed
        and rows[-1]["outcome"] in ("exhausted", "abandoned")
        and rows[-1]["purpose"] != "robots"
    ]
    for rows in group_by(retry_requests, "host").values():
        for index, row in enumerate(rows):
            yield select_fields(
                row,
                "site_id url run_id host final_status failed_runs",
                start_offset_ms=500 * index,
            )


def stream_failure_rates(world):
    def get_window_start(timestamp):
        return timestamp.replace(
            minute=timestamp.minute // 10 * 10, second=0, microsecond=0
        )

    attempts = [
        row | {"window_start": get_window_start(row["requested_at"])}
        for row in world.attempts
    ]
    for rows in group_by(attempts, "host window_start").values():
        failures = sum(not is_success(row) for row in rows)
        yield select_fields(rows[0], "host window_start") | {
            "attempts": len(rows),
            "failures": failures,
            "throttled": column(rows, "status").count(429),
            "failure_share": failures / len(rows),
            "max_elapsed_ms": max(
                set(column(rows, "elapsed_ms")) - {None}, default=None
            ),
            "alert": failures >= 3 and failures / len(rows) >= 0.25,
        }


def stream_breaker_alerts(world):
    for rows in group_by(filter(is_listing, world.attempts), "run_id site_id").values():
        attempted_pages = set(column(rows, "page_num"))
        failed_pages = attempted_pages - set(
            column(filter(is_success, rows), "page_num")
        )
        if trip_pages := [
            page for page in failed_pages if {page - 1, page - 2} <= failed_pages
        ]:
            pages_after = sum(page > min(trip_pages) for page in attempted_pages)
            yield select_fields(
                rows[0],
                "run_id site_id",
                tripped_page=min(trip_pages),
                pages_down=len(failed_pages),
                pages_after=pages_after,
            )


def stream_crawl_progress(world):
    fetches = group_by(
        filter(is_success, filter(is_listing, world.attempts)), "run_id site_id"
    )
    deliveries = group_by(world.checked, "run_id site_id")
    for run_id, site_id in fetches | deliveries:
        fetched, delivered = (
            set(column(rows[run_id, site_id], "page_num"))
            for rows in (fetches, deliveries)
        )
        finished = fetched & delivered
        counts = {
            "pages_fetched": len(fetched),
            "pages_delivered": len(delivered),
            "pages_finished": len(finished),
        }
        resume_page = next(page for page in count(1) if page not in finished)
        yield {
            "run_id": run_id,
            "site_id": site_id,
            "resume_page": resume_page,
            **counts,
        }
