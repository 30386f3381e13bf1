"""Reference model: input tables as lists of dictionaries, plus derived datasets shared by several jobs."""

import json
from collections import defaultdict
from functools import cached_property

import pyarrow.parquet as pq

from tests.model import markup, values
from tests.model.values import CANONICAL

CRAWL_ORDER = "run_id source site_id page_num pos record_id"
RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)


def get_values(row, names):
    return tuple(row[name] for name in names.split())


def select_fields(row, names, **extra_fields):
    return {**{name: row[name] for name in names.split()}, **extra_fields}


def order_by(rows, names):
    return sorted(rows, key=lambda row: get_values(row, names))


def group_by(rows, names):
    groups = defaultdict(list)
    for row in rows:
        groups[get_values(row, names)].append(row)
    return groups


def first_row_per_group(rows, names):
    return [group[0] for group in group_by(rows, names).values()]


def column(rows, name):
    return [row[name] for row in rows]


def sort_by_count(counts):
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))


def parse_json_or_none(body):
    try:
        return json.loads(body or "")
    except ValueError:
        return None


def check(source, raw):
    """Add canonical columns, rejection reasons and a fingerprint to a raw row, keeping the original under 'raw'."""
    row = {
        **raw,
        **dict.fromkeys(CANONICAL.split()),
        "raw": raw,
        "cleaning_error": False,
    }
    row.update(source=source, scraped_at=values.to_iso(raw["collected_at"]))
    if source == "books":
        row.update(
            {
                name: values.tidy(raw.get(f"{name}_raw"))
                for name in ("category", "description", "availability")
            }
        )
        row.update(
            name_or_title=values.tidy(raw["title"]),
            source_url=values.normalize(values.tidy(raw["source_url"])),
        )
        row.update(
            price=values.parse_price(raw["price_raw"]),
            rating=values.parse_rating(raw["rating_raw"]),
        )
    else:
        row.update(
            name_or_title=values.unquote(raw["quote_raw"]),
            author=values.tidy(raw["author_raw"]),
        )
        row.update(
            values.clean_urls(raw["source_url"], raw["author_url"]),
            tags=values.join_tags(raw["tags_raw"]),
        )
    reasons = (
        ["cleaning_error"]
        if row["cleaning_error"]
        else values.get_rejection_reasons(row)
    )
    return {**row, "reasons": reasons, "fingerprint": values.fingerprint(row)}


def build_dataset(checked_rows):
    valid_rows = order_by(
        [row for row in checked_rows if not row["reasons"]], CRAWL_ORDER
    )
    run_groups = group_by(
        first_row_per_group(valid_rows, "run_id fingerprint"), "run_id"
    ).values()
    return [
        {**row, "ordinal": ordinal}
        for rows in run_groups
        for ordinal, row in enumerate(rows, 1)
    ]


class World:
    def __init__(self, input_dir):
        self.folder = input_dir

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def runs(self):
        return {
            run["run_id"]: run for run in order_by(self.table("crawl_runs"), "run_id")
        }

    @cached_property
    def sites(self):
        return {site["site_id"]: site for site in self.table("sites")}

    @cached_property
    def imported(self):
        return order_by(self.table("imported_records"), "row_id")

    @cached_property
    def checked(self):
        rows = [
            check(source, raw)
            for source in ("books", "quotes")
            for raw in self.table(f"raw_{source}")
        ]
        return order_by(rows, CRAWL_ORDER)

    @cached_property
    def valid(self):
        return [row for row in self.checked if not row["reasons"]]

    @cached_property
    def final(self):
        return build_dataset(self.checked)

    def final_of(self, run_id):
        return {
            row["fingerprint"]: row for row in self.final if row["run_id"] == run_id
        }

    def is_capped(self, run_id):
        return self.runs.get(run_id, {}).get("max_pages") is not None

    @cached_property
    def state(self):
        rows = []
        for file in self.table("state_files"):
            document = parse_json_or_none(file["body"])
            entries = (
                document.get("fingerprints") if isinstance(document, dict) else document
            )
            hashes = (
                {str(entry) for entry in entries if type(entry) in (str, int)}
                if isinstance(entries, list)
                else ()
            )
            rows += [
                select_fields(file, "file_id site_id", fingerprint=entry)
                for entry in hashes
            ]
        return rows

    @cached_property
    def captures(self):
        usable = [
            row
            for row in self.table("page_captures")
            if row["html"] is not None and is_success(row)
        ]
        return [
            {**row, **markup.parse_page(row["html"], row["url"])}
            for row in first_row_per_group(usable, "capture_id")
        ]

    @cached_property
    def pages(self):
        return {
            get_values(row, "run_id site_id url"): row
            for row in order_by(self.captures, "fetched_at capture_id")
        }

    @cached_property
    def attempts(self):
        return order_by(
            first_row_per_group(self.table("fetch_log"), "attempt_id"),
            "requested_at attempt_id",
        )

    def attempt_limit(self, run_id):
        retries = self.runs.get(run_id, {}).get("retries", -1)
        return retries + 1 if retries >= 0 else 4

    def delay_us(self, run_id):
        return self.runs.get(run_id, {}).get("delay_ms", 500) * 1000

    @cached_property
    def requests(self):
        rows = []
        for attempts in group_by(self.attempts, "run_id site_id url").values():
            max_attempts = self.attempt_limit(attempts[0]["run_id"])
            statuses = column(attempts[:max_attempts], "status")
            count = next(
                (
                    n
                    for n, status in enumerate(statuses, 1)
                    if status not in RETRYABLE_STATUSES
                ),
                len(statuses),
            )
            status = statuses[count - 1]
            if status in RETRYABLE_STATUSES:
                outcome = "exhausted" if count == max_attempts else "abandoned"
            else:
                outcome = "ok" if status < 400 else "refused"
            result = {
                "attempts": count,
                "final_status": status,
                "extra_attempts": len(attempts) - count,
                "outcome": outcome,
            }
            rows.append(
                select_fields(
                    attempts[0], "run_id site_id url host purpose page_num", **result
                )
            )
        return rows


def is_success(row):
    return row["status"] is not None and row["status"] < 400


def is_listing(row):
    return row["purpose"] == "listing" and row["page_num"] is not None


def filter_by_source(rows, source):
    return [row for row in rows if row["source"] == source]
