"""Reference implementations of the jobs that process captured pages."""

import re
from collections import Counter

from tests.model.requests import match_robots_rule, robots_rules
from tests.model.values import CANONICAL, guess_next, sha256
from tests.model.world import (
    World,
    get_values,
    check,
    column,
    build_dataset,
    first_row_per_group,
    group_by,
    order_by,
    parse_json_or_none,
    select_fields,
)

MONITORED_FIELDS = {
    "books": "title source_url price_raw rating_raw availability_raw",
    "quotes": "quote_raw author_raw author_url",
}
SCRAPED_FIELDS = {
    "books": f"{MONITORED_FIELDS['books']} category_raw description_raw",
    "quotes": f"{MONITORED_FIELDS['quotes']} tags_raw source_url",
}


def _extract_items(world, name, position):
    return [
        {"capture_id": capture["capture_id"], position: ordinal, **item}
        for capture in world.captures
        for ordinal, item in enumerate(capture[name], 1)
    ]


def extract_books(world):
    return _extract_items(world, "books", "pos")


def extract_quotes(world):
    return _extract_items(world, "quotes", "pos")


def extract_category_links(world):
    return _extract_items(world, "category_links", "link_no")


def extract_descriptions(world):
    return [
        select_fields(row, "capture_id url description_raw")
        for row in world.captures
        if row["has_heading"]
    ]


def extract_next_links(world):
    return [
        select_fields(page, "run_id site_id url capture_id next_url")
        for page in world.pages.values()
    ]


def resolve_page_links(world):
    links = [
        select_fields(
            page,
            "run_id site_id url",
            target_url=re.sub("^[^:]*", lambda scheme: scheme.group().lower(), target),
        )
        for page in world.pages.values()
        for target in page["targets"]
        if re.match("(?i)https?://[^/?#]", target)
    ]
    return [
        select_fields(
            rows[0],
            "run_id site_id target_url",
            links=len(rows),
            captured=key in world.pages,
        )
        | {"linking_pages": len(set(column(rows, "url")))}
        for key, rows in group_by(links, "run_id site_id target_url").items()
    ]


def selector_drift(world):
    field_values = [
        select_fields(page, "run_id site_id", field=field, value=record[field])
        for page in world.pages.values()
        for source, fields in MONITORED_FIELDS.items()
        for record in page[source]
        for field in fields.split()
    ]
    null_rates = {}
    for (run_id, site_id, field), rows in sorted(
        group_by(field_values, "run_id site_id field").items()
    ):
        null_count = column(rows, "value").count(None)
        previous_rate = null_rates.get((site_id, field))
        null_rate = null_count / len(rows)
        null_rates[site_id, field] = null_rate
        metrics = {
            "records": len(rows),
            "missing": null_count,
            "missing_share": null_rate,
            "previous_share": previous_rate,
        }
        drifted = previous_rate is not None and previous_rate < 0.25 <= null_rate
        yield {
            "run_id": run_id,
            "site_id": site_id,
            "field": field,
            "drifted": drifted,
            **metrics,
        }


def _crawls(world, extra_rows=()):
    for crawl in first_row_per_group(
        [*world.table("page_captures"), *extra_rows], "run_id site_id"
    ):
        run = world.runs.get(crawl["run_id"])
        site = world.sites.get(crawl["site_id"])
        if run and site and site["source"] in MONITORED_FIELDS:
            yield {**run, **site}


def _get_page(world, crawl, url):
    return world.pages.get((crawl["run_id"], crawl["site_id"], url))


def _follow_pagination(world, crawl, url, first_page=1):
    """Follow listing pagination from ``url`` and return the steps taken and the stop reason."""
    steps = []
    while True:
        if url is None:
            return steps, "end"
        if column(steps[-3:], "ok") == [False] * 3:
            return steps, "breaker"
        if (
            crawl.get("max_pages") is not None
            and first_page + len(steps) > crawl["max_pages"]
        ):
            return steps, "page_cap"
        if url in column(steps, "url"):
            return steps, "cycle"
        page = _get_page(world, crawl, url)
        steps.append(
            select_fields(
                crawl,
                "run_id site_id",
                page_num=first_page + len(steps),
                url=url,
                ok=bool(page),
                page=page,
            )
        )
        url = page["next_url"] if page else guess_next(crawl["source"], url)


def page_walk(world):
    for crawl in _crawls(world):
        for step in _follow_pagination(world, crawl, crawl["start_url"])[0]:
            yield select_fields(step, "run_id site_id page_num url ok")


def crawl_completeness(world):
    for crawl in _crawls(world):
        steps, reason = _follow_pagination(world, crawl, crawl["start_url"])
        page_sizes = [
            len(step["page"][crawl["source"]]) for step in steps if step["ok"]
        ]
        failed_urls = [step["url"] for step in steps if not step["ok"]]
        counts = {
            "steps": len(steps),
            "pages_ok": len(page_sizes),
            "records": sum(page_sizes),
            "empty_pages": page_sizes.count(0),
        }
        incomplete = bool(failed_urls) or reason == "page_cap"
        yield select_fields(
            crawl,
            "run_id site_id",
            failed_urls=failed_urls,
            stop_reason=reason,
            had_failures=incomplete,
            **counts,
        )


def quarantine_bad_pages(world, strict=True):
    for crawl in _crawls(world):
        steps, reason = _follow_pagination(world, crawl, crawl["start_url"])
        rows = []
        for step in steps:
            records = step["page"][crawl["source"]] if step["ok"] else []
            required_field = "price_raw" if crawl["source"] == "books" else "author_raw"
            parse_failed = strict and set(column(records, required_field)) == {None}
            outcome = (
                "parse_error" if parse_failed else "ok" if step["ok"] else "no_page"
            )
            page = {
                "capture_id": step["page"] and step["page"]["capture_id"],
                "records": 0 if parse_failed else len(records),
            }
            rows.append(
                select_fields(
                    step, "run_id site_id page_num url", outcome=outcome, **page
                )
            )
        had_failures = reason == "page_cap" or any(
            row["outcome"] != "ok" for row in rows
        )
        yield from (row | {"had_failures": had_failures} for row in rows)


def replay_quarantine(world):
    for original, replayed in zip(
        quarantine_bad_pages(world),
        quarantine_bad_pages(world, strict=False),
        strict=True,
    ):
        yield replayed | {"recovered": original["outcome"] == "parse_error"}


def _traverse_categories(world, crawl):
    """Yield the category, visited pages and the URL where pagination stopped for each sidebar link."""
    home_page = _get_page(world, crawl, crawl["start_url"])
    for link in (
        home_page["category_links"] if home_page and crawl["source"] == "books" else []
    ):
        url, visited = link["category_url"], {}
        while url not in visited and (page := _get_page(world, crawl, url)):
            visited[url], url = page, page["next_url"]
        yield link["category"], visited.values(), url


def category_map(world):
    for crawl in _crawls(world):
        category_by_url, link_counts = {}, Counter()
        for category, pages, _ in _traverse_categories(world, crawl):
            book_urls = {
                book["source_url"] for page in pages for book in page["books"]
            } - {None}
            category_by_url.update(dict.fromkeys(book_urls, category))
            link_counts.update(book_urls)
        for url, name in category_by_url.items():
            yield select_fields(
                crawl,
                "run_id site_id",
                book_url=url,
                category=name,
                link_count=link_counts[url],
            )


def _scrape_records(world, source):
    for crawl in _crawls(world):
        if crawl["source"] == source and crawl["sources"] in (source, "both"):
            for step in _follow_pagination(world, crawl, crawl["start_url"])[0]:
                for pos, record in enumerate(
                    step["page"][source] if step["ok"] else [], 1
                ):
                    yield select_fields(
                        step,
                        "run_id site_id page_num",
                        pos=pos,
                        fetched_at=step["page"]["fetched_at"],
                        **record,
                    )


def scrape_quotes_source(world):
    return _scrape_records(world, "quotes")


def scrape_books_source(world):
    categories = {
        get_values(row, "run_id site_id book_url"): row["category"]
        for row in category_map(world)
    }
    for book in _scrape_records(world, "books"):
        key = get_values(book, "run_id site_id source_url")
        detail_page = (
            world.pages.get(key, {})
            if world.runs[book["run_id"]]["with_details"]
            else {}
        )
        yield {
            **book,
            "category_raw": categories.get(key),
            "description_raw": detail_page.get("description_raw"),
        }


def missing_pages(world):
    expected_pages = [
        select_fields(
            book,
            "run_id site_id",
            url=book["source_url"],
            source="books",
            purpose="detail",
        )
        for book in _scrape_records(world, "books")
        if world.runs[book["run_id"]]["with_details"]
    ]
    for crawl in _crawls(world):
        if crawl["sources"] in (crawl["source"], "both"):
            urls = {
                "listing": column(
                    _follow_pagination(world, crawl, crawl["start_url"])[0], "url"
                ),
                "category": [url for _, _, url in _traverse_categories(world, crawl)],
            }
            expected_pages += [
                select_fields(crawl, "run_id site_id source", url=url, purpose=purpose)
                for purpose in urls
                for url in urls[purpose]
            ]
    missing = [
        row
        for row in expected_pages
        if row["url"] and not _get_page(world, row, row["url"])
    ]
    return first_row_per_group(missing, "run_id site_id url purpose")


def validate_captured_records(world):
    scraped = {
        "books": scrape_books_source(world),
        "quotes": scrape_quotes_source(world),
    }
    return [
        check(source, raw | {"collected_at": raw["fetched_at"], "record_id": 0})
        for source in scraped
        for raw in scraped[source]
    ]


def crawl_to_dataset(world):
    dataset = build_dataset(validate_captured_records(world))
    return [
        select_fields(row, f"run_id fingerprint site_id page_num pos {CANONICAL}")
        for row in dataset
    ]


def _checkpoints(world):
    for file in world.table("checkpoint_files"):
        if site := world.sites.get(file["site_id"]):
            name = (
                "-".join(re.split("[^A-Za-z0-9_-]+", site["scraper_name"]))
                .strip("-")
                .lower()
            )
            expected = select_fields(
                site,
                "scraper_name start_url",
                slug=f"{name}-{sha256(site['start_url'])[:12]}",
                version=1,
            )
            body, state = parse_json_or_none(file["body"]), "unreadable"
            if isinstance(body, dict):
                state = "complete" if body.get("complete") is True else "open"
                record_count = (
                    len(body["records"])
                    if isinstance(body.get("records"), list)
                    else None
                )
                expected.update({"count": record_count} if "count" in body else {})
                if record_count is None or any(
                    body.get(k) != v or type(body[k]) is bool
                    for k, v in expected.items()
                ):
                    state = "mismatch"
            content = body if state in ("open", "complete") else {}
            typed_fields = {
                field: (
                    content[field]
                    if type(content.get(field)) is expected_type
                    else None
                )
                for field, expected_type in {
                    "records": list,
                    "next_url": str,
                    "next_page": int,
                }.items()
            }
            yield {
                **file,
                **site,
                **typed_fields,
                "file_name": f"{expected['slug']}.pages.json",
                "state": state,
            }


def checkpoint_audit(world):
    for row in _checkpoints(world):
        record_count = None if row["records"] is None else len(row["records"])
        yield select_fields(
            row,
            "checkpoint_id file_name state next_url next_page",
            saved_records=record_count,
        )


def resume_crawl(world):
    fields_by_source = {
        "books": ("title", "price_raw"),
        "quotes": ("quote_raw", "author_raw"),
    }
    for crawl in _checkpoints(world):
        if crawl["source"] not in fields_by_source:
            continue
        records = [
            (None, record if isinstance(record, dict) else {})
            for record in crawl["records"] or []
        ]
        steps = (
            []
            if crawl["state"] == "complete"
            else _follow_pagination(
                world, crawl, crawl["next_url"] or crawl["start_url"]
            )[0]
        )
        for page_num, step in enumerate(
            steps, 1 if crawl["next_page"] is None else crawl["next_page"]
        ):
            records += [
                (page_num, record)
                for record in (step["page"][crawl["source"]] if step["ok"] else [])
            ]
        for ordinal, (page_num, record) in enumerate(records, 1):
            name, detail = map(record.get, fields_by_source[crawl["source"]])
            fields = {
                "name_raw": name,
                "detail_raw": detail,
                "source_url": record.get("source_url"),
            }
            yield select_fields(
                crawl, "checkpoint_id", ordinal=ordinal, page_num=page_num, **fields
            )


def _get_string_field(record, name):
    value = record.get(name) if isinstance(record, dict) else None
    if name == "tags_raw":
        return (
            value
            if isinstance(value, list)
            and all(isinstance(tag, str | None) for tag in value)
            else None
        )
    return value if isinstance(value, str) else None


def replay_crawls(world, resume):
    """Yield each crawl whose source is enabled for its run, with its scraped records and visited URLs."""
    checkpoint_files = world.table("checkpoint_files") if resume else []
    sorted_checkpoints = order_by(
        _checkpoints(world) if resume else [], "checkpoint_id"
    )
    latest_checkpoints = {
        get_values(row, "run_id site_id"): row for row in sorted_checkpoints
    }
    categories = {
        get_values(row, "run_id site_id book_url"): row["category"]
        for row in category_map(world)
    }
    for crawl in _crawls(world, checkpoint_files):
        source, checkpoint = crawl["source"], latest_checkpoints.get(
            get_values(crawl, "run_id site_id"), {}
        )
        if crawl["sources"] not in (source, "both"):
            continue
        first_page = (
            1 if checkpoint.get("next_page") is None else checkpoint["next_page"]
        )
        first_url = (
            None
            if checkpoint.get("state") == "complete"
            else checkpoint.get("next_url") or crawl["start_url"]
        )
        steps = _follow_pagination(world, crawl, first_url, first_page)[0]
        records = [
            {
                name: _get_string_field(record, name)
                for name in SCRAPED_FIELDS[source].split()
            }
            | {"collected_at": crawl["started_at"]}
            for record in checkpoint.get("records") or []
        ]
        for step in filter(lambda step: step["ok"], steps):
            page_metadata = {
                "shown_page": step["page_num"],
                "collected_at": step["page"]["fetched_at"],
            }
            records += [record | page_metadata for record in step["page"][source]]
        visits = {("listing", step["url"]): step["page_num"] for step in steps}
        for _, category_pages, stop_url in _traverse_categories(world, crawl):
            visits |= {
                ("category", url): None
                for url in [*column(category_pages, "url"), stop_url]
                if url
            }
        for ordinal, record in enumerate(records, 1):
            record.update(
                select_fields(crawl, "run_id site_id"),
                record_id=ordinal,
                page_num=0,
                pos=0,
            )
            key = get_values(record, "run_id site_id source_url")
            record["category_raw"] = categories.get(key, record.get("category_raw"))
            if source == "books" and crawl["with_details"]:
                record["description_raw"] = world.pages.get(key, {}).get(
                    "description_raw"
                )
                visits |= (
                    {}
                    if record["source_url"] is None
                    else {("detail", record["source_url"]): None}
                )
        visit_rows = [
            select_fields(
                crawl,
                "run_id site_id",
                purpose=purpose,
                url=url,
                page_num=page_num,
                page=_get_page(world, crawl, url),
            )
            for (purpose, url), page_num in visits.items()
        ]
        yield crawl, [check(source, record) for record in records], visit_rows


def resumed_run(world):
    dataset = build_dataset(
        [
            row
            for _, checked_rows, _ in replay_crawls(world, resume=True)
            for row in checked_rows
        ]
    )
    output_columns = f"run_id fingerprint site_id {CANONICAL}"
    return [
        select_fields(
            row,
            output_columns,
            ordinal=row["record_id"],
            page_num=row.get("shown_page"),
        )
        for row in dataset
    ]


def apply_robots_rules(world):
    """Return a ``World`` without pages disallowed by robots.txt, and a function to look up a URL's blocking rule."""
    rules_by_site = group_by(robots_rules(world), "site_id")

    def find_disallow_rule(row):
        rule = match_robots_rule(rules_by_site[row["site_id"],], row["url"])
        return (
            rule["rule_no"]
            if re.match("([A-Za-z][A-Za-z0-9+.-]*:)?//", row["url"])
            and not rule["allows"]
            else None
        )

    filtered_world = World(world.folder)
    filtered_world.pages = {
        key: page for key, page in world.pages.items() if not find_disallow_rule(page)
    }
    return filtered_world, find_disallow_rule


def robots_bound_crawl(world):
    filtered_world, find_disallow_rule = apply_robots_rules(world)
    for crawl, _, visits in replay_crawls(filtered_world, resume=False):
        for visit in visits:
            outcome = (
                "disallowed"
                if find_disallow_rule(visit)
                else "ok" if visit["page"] else "no_page"
            )
            record_count = (
                len(visit["page"][crawl["source"]])
                if visit["page"] and visit["purpose"] == "listing"
                else None
            )
            result = {
                "outcome": outcome,
                "rule_no": find_disallow_rule(visit),
                "records": record_count,
            }
            yield select_fields(visit, "run_id site_id purpose url page_num", **result)


def stream_page_ingest(world):
    output_columns = "source fingerprint name_or_title price rating author tags source_url scraped_at availability author_url"
    for capture in order_by(world.captures, "capture_id"):
        for source in MONITORED_FIELDS:
            for pos, raw in enumerate(capture[source], 1):
                row = check(source, {**raw, "collected_at": capture["fetched_at"]})
                if not row["cleaning_error"]:
                    yield select_fields(
                        row, output_columns, capture_id=capture["capture_id"], pos=pos
                    )
