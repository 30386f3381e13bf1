"""Small edge-case tables: nulls, duplicates, ties, unknown runs and sites, and hot keys with a third of the rows.

All text, URLs and passwords are synthetic test data, and many values are deliberately malformed.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from shelfsift.schemas import TABLES
from tests.model import values

START = datetime(2025, 3, 29, 23, 55, tzinfo=timezone.utc)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "decimal(10,2)": pa.decimal128(10, 2),
}

RUN_IDS = [1, 1, 2, 2, 4, 5, 7, 8, 9]
BLANKS = [None, "", " \xa0\n"]
NAMES = [
    "Same",
    "same!",
    " SAME\u2003",
    "???",
    "!!!",
    "Cafe\u0301 ½",
    "Café ½",
    "ΟΔΟΣ İ",
    "“ 'Inner' ”",
    '"a,\r\nb\\"',
]
PRICES = [
    "£2.675",
    "Â£1,250.505",
    "-5",
    ".50",
    "0",
    "Free",
    "£0.125",
    "£10.01",
    "£10.02",
    "٣",
    "was 3 now 2",
]
RATINGS = [
    "star-rating One",
    "FIVE",
    "x Two_of_Five",
    "standalone is-three",
    "star-rating Zero",
]
STOCKS = [
    "In stock (3 available)",
    "(12 AVAILABLE)",
    "Out of\xa0stock",
    "In stock",
    "(1234567890 available)",
]
CATEGORIES = ["Poetry", "poetry", " Poetry\t", "Ünï", "\U0001f4da", "\uff21"]
AUTHORS = ["Ann Lee", "ANN LEE", "Lee, Ann", "A. Lee", "Bo", "...", "Cy\u3000Ro"]
TAGS = [
    "life",
    "Life ",
    "love",
    "a; b",
    ";",
    "",
    None,
    "Ünï",
    "\U0001f4da",
    "\uff21",
    "x\x1fy",
]
URLS = [
    *[
        "HTTP://Shop.test/a?#",
        "https://shop.test/a/../b?q#f",
        " https://shop.test\n",
        "http://[::1]:8/x",
        "/only/path",
    ],
    *[
        "http://[bad/x",
        "//shop.test/a",
        "https:///a",
        "javascript:open()",
        "ftp://shop.test/a",
        "http://x]/",
    ],
]
LINKS = [
    "/author/ann",
    "/author/bo",
    "../../author/ann",
    "./../x/../author/cy",
    "?who=1",
    "#top",
    "a//b/..",
]
TIMESTAMPS = [
    "2025-03-03T20:15:00+00:00",
    "2025-02-30T00:00:00+00:00",
    "2025-03-03T24:00:00+00:00",
    "2025-03-03",
    "soon",
]
ROBOTS = [
    "User-agent: *\nDisallow: /p/1\nAllow: /p/\nDisallow: /\n",
    "Disallow: /\rUser-agent: *\rDisallow: /\r\rUSER-AGENT : Bot # us\r"
    "Crawl-delay: 1\ruser-agent: listing\rDisallow: *",
    "User-agent: listingbot\n\nDisallow: /\nUser-agent: x\n \n# note\nUser-agent: *\n"
    "Sitemap: y\nDisallow: /%70/2\nDisallow:",
    "User-agent: *\r\nUser-agent: listingbot\r\nDisallow: /a+b%zz\r\nDisallow\r\nAllow: /p/3 # c\r\nDisallow: *",
]


def arrow_schema(name):
    return pa.schema(
        [
            (field, ARROW_TYPES[dtype])
            for field, dtype in map(str.split, TABLES[name].split(", "))
        ]
    )


def write_tables(folder, **tables):
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), arrow_schema(name)),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def run(run_id, **options):
    started_at = START + timedelta(days=run_id)
    defaults = {
        "sources": "both",
        "max_pages": None,
        "with_details": True,
        "delay_ms": 500,
        "retries": 3,
    }
    return (
        {
            "run_id": run_id,
            "started_at": started_at,
            "ended_at": started_at + timedelta(seconds=2.675),
        }
        | defaults
        | options
    )


def make_site(site_id, source, path="/"):
    start_url = f"https://s{site_id}.test{path}"
    return {
        "site_id": site_id,
        "source": source,
        "scraper_name": "-_Läser (v2)",
        "start_url": start_url,
    }


def book_markup(title, href, price="£5.00", stars="Two"):
    return (
        f'<article class="product_pod"><p class="star-rating {stars}"></p>'
        f'<h3><a href="{href}" title="{title}">…</a></h3>'
        f'<div><p class="price_color">{price}</p><p class="instock availability">In stock</p></div></article>'
    )


def quote_markup(text, author, tags=()):
    links = "".join(f"<a class=tag href=/tag/>{tag}</a>" for tag in tags)
    return (
        f"<DIV class='quote'><span class='text'>“{text}”</span><span>by <small class='author'>{author}</small>"
        f"<a href='/author/{author}'>more</a></span><div class='tags'>{links}</div></DIV>"
    )


def pager_markup(href):
    return (
        f'<ul class="pager"><li class="next"><a href="{href}">next</a></li></ul>'
        if href
        else ""
    )


def sidebar_markup(**categories):
    items = "".join(
        f'<li><a href="{href}">\n {name} </a></li>' for name, href in categories.items()
    )
    return f'<div class="side_categories"><ul><li><a href="/">All</a><ul>{items}</ul></li></ul></div>'


class EdgeCaseTableBuilder:
    """Generates the edge-case tables deterministically from a random seed."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.sites = [
            make_site(
                n, "books" if n % 2 else "quotes", "/index.html" if n == 3 else "/"
            )
            for n in range(1, 7)
        ]
        self.sites.append(make_site(7, "films"))

    def tables(self):
        imported = [
            self.imported(row_id) for row_id in self.random.sample(range(500), 150)
        ]
        return {
            "crawl_runs": [
                run(1),
                run(2, max_pages=3, with_details=False, delay_ms=0, retries=-1),
                run(3),
                run(4, sources="books", delay_ms=-5, retries=0),
                run(5, sources="Both", ended_at=None, delay_ms=7000),
                run(7, retries=2**31 - 1),
                run(8, max_pages=0),
            ],
            "sites": self.sites,
            "raw_books": self.delivered(
                [self.raw_book(n) for n in range(400)] + self.renamed_books()
            ),
            "raw_quotes": self.delivered([self.raw_quote(n) for n in range(300)]),
            "fetch_log": self.delivered(
                [self.attempt(n) for n in self.random.sample(range(9000), 700)]
            ),
            "page_captures": self.delivered(
                [row | {"capture_id": n} for n, row in enumerate(self.captures())]
            ),
            "robots_files": [
                {
                    "site_id": n,
                    "status": 404 if n == 5 else 200,
                    "body": None if n == 6 else ROBOTS[(n - 1) % 4],
                }
                for n in range(1, 7)
            ],
            "checkpoint_files": [self.checkpoint(n) for n in range(60)],
            "state_files": self.state_files(imported),
            "imported_records": imported,
            "stored_records": list(
                {
                    row["fingerprint"]: row for row in map(self.stored, imported[:60])
                }.values()
            ),
        }

    def any(self, *pools):
        return self.random.choice([value for pool in pools for value in pool])

    def mostly(self, default, *pools):
        return default if self.random.random() < 0.85 else self.any(*pools)

    def often(self, hot_value, other_value):
        return hot_value if self.random.random() < 0.4 else other_value

    def time(self):
        return START + timedelta(
            seconds=self.any([0, 0.25, 0.999999, 60, 60.25], range(0, 1500, 7))
        )

    def name(self):
        return self.often(
            self.any(NAMES[:3]),
            self.mostly(f"Title {self.any(range(25))}", NAMES, BLANKS),
        )

    def delivered(self, rows):
        rows = rows + self.random.sample(rows, len(rows) // 10) + [rows[0]] * 20
        return self.random.sample(rows, len(rows))

    def place(self, record_id):
        crawl_key = {
            "run_id": self.any(RUN_IDS),
            "site_id": self.often(1, self.any(range(2, 9))),
        }
        return crawl_key | {
            "record_id": record_id,
            "page_num": self.any(range(5)),
            "pos": self.any(range(1, 4)),
            "collected_at": self.time(),
        }

    def raw_book(self, record_id):
        return self.place(record_id) | {
            "title": self.name(),
            "source_url": self.mostly(
                f"https://shop.test/{self.any(range(900))}", URLS, BLANKS
            ),
            "price_raw": self.mostly(self.any(PRICES), BLANKS),
            "rating_raw": self.mostly(self.any(RATINGS[:4]), RATINGS, BLANKS),
            "availability_raw": self.any(STOCKS, BLANKS),
            "category_raw": self.mostly(
                self.often("Poetry", self.any(CATEGORIES)), BLANKS
            ),
            "description_raw": self.any(NAMES, BLANKS),
        }

    def renamed_books(self):
        """Build a long chain of title and URL changes, plus a book whose price overflows the storage type."""
        valid_fields = {
            "run_id": 4,
            "rating_raw": "One",
            "category_raw": "Chain",
            "price_raw": "1",
        }
        chain = [
            self.raw_book(1000 + n)
            | valid_fields
            | {
                "title": f"Link {n // 2}",
                "source_url": f"https://c.test/{(n + 1) // 2}",
            }
            for n in range(60)
        ]
        return [
            *chain,
            chain[0]
            | {"record_id": 2000, "title": "Dear", "price_raw": "Ref. 100000000"},
        ]

    def raw_quote(self, record_id):
        return self.place(record_id) | {
            "quote_raw": self.name(),
            "author_raw": self.mostly(
                self.often(AUTHORS[0], self.any(AUTHORS)), BLANKS
            ),
            "tags_raw": self.mostly(
                self.random.choices(TAGS, k=self.any(range(6))),
                [None, list("abcdefghijklm")],
            ),
            "author_url": self.often(self.any(LINKS, URLS, BLANKS), None),
            "source_url": self.mostly(
                f"https://q{self.any(range(40))}.test/page/2/?x", URLS, BLANKS
            ),
        }

    def attempt(self, attempt_id):
        page = self.any(range(1, 9))
        origin = self.mostly(
            "https://s.test",
            [
                "http://u:p@w:x@S.Test:80",
                "http://:@[::A]:1",
                "http://u@S.test",
                "u:p@x",
            ],
        )
        request = {
            "run_id": self.any(RUN_IDS),
            "site_id": self.often(1, self.any(range(2, 9))),
            "page_num": self.mostly(page, [None, 2]),
        }
        request["url"] = origin + self.mostly(
            f"/p/{page}", ["", "?a:b@c", "/a+b%zz", "/%70/1", "/%ff"]
        )
        return self.often(
            {"run_id": 1, "site_id": 1, "url": "https://s.test/hot", "page_num": 9},
            request,
        ) | {
            "attempt_id": attempt_id,
            "host": self.often("big.test", self.any(["a.test", "A.test", "b.test"])),
            "purpose": self.mostly("listing", ["robots", "detail", "Listing"]),
            "requested_at": self.time(),
            "status": self.any([200, 304, 404, 429, 500, 501, 503, 503, None]),
            "elapsed_ms": self.mostly(self.any(range(0, 900, 45)), [None, 2**31 - 1]),
        }

    def listing(self, source, next_href):
        if source == "quotes":
            blocks = [
                quote_markup(
                    f"Said {self.any(range(9))}", self.any("AB"), self.any([[], "xy"])
                )
                for _ in range(3)
            ]
        else:
            blocks = [
                book_markup(f"Book {n}", self.mostly(f"/b/{n}", [""]))
                for n in self.random.choices(range(8), k=3)
            ]
            blocks.insert(
                0,
                sidebar_markup(
                    One="/c/1", Two="/c/2", Gone="/c/9", Nowhere="", Again="/c/1"
                ),
            )
        return "".join(blocks[: self.mostly(4, [0, 1])]) + pager_markup(next_href)

    def site_pages(self, site):
        paths = [site["start_url"]] + [
            f"/page/{n}/" if site["source"] == "quotes" else f"/catalogue/page-{n}.html"
            for n in range(2, 21 if site["site_id"] <= 2 else 5)
        ]
        for path, next_path in zip(paths, [*paths[1:], None], strict=True):
            yield path, self.listing(
                site["source"],
                self.mostly(next_path, [next_path] * 20, paths, ["/lost"]),
            )
        if site["source"] == "books":
            for n in range(1, 5):
                yield f"/c/{n}", self.listing(
                    "books", self.any(["3", "4", "1", "9", None])
                )
                yield f"/b/{n}", f"<div id=product_description></div>{self.any(['', '<hr>'])}<p> About {n}</p>"

    def captures(self):
        for run_id in sorted(set(RUN_IDS)):
            for site in [*self.sites, make_site(8, "books")]:
                for path, html in self.site_pages(site):
                    page = {
                        "run_id": run_id,
                        "site_id": site["site_id"],
                        "host": "s.test",
                    }
                    page["url"] = values.resolve(site["start_url"], path)
                    for content in self.mostly(
                        [html], [[], [None], [html, html[: len(html) // 2]]]
                    ):
                        status = self.mostly(200, [302, 404, None])
                        yield page | {
                            "fetched_at": self.often(START, self.time()),
                            "status": status,
                            "html": content,
                        }

    def checkpoint(self, checkpoint_id):
        site = self.any(self.sites, [make_site(8, "books")])
        records = [
            {"title": "Old", "price_raw": None, "quote_raw": "Öld", "source_url": "/x"},
            {},
            7,
        ][: self.any(range(4))]
        body = {
            "version": self.mostly(1, [1.0, 2, "1", True]),
            "slug": self.mostly(
                f"_l-ser-v2-{values.sha256(site['start_url'])[:12]}", ["other", None]
            ),
            "scraper_name": site["scraper_name"],
            "start_url": site["start_url"],
            "next_url": self.any(
                [values.guess_next(site["source"], site["start_url"])] * 3,
                [None, "", 5],
            ),
            "next_page": self.any([2, 2, 0, None, "2", 2.5]),
            "complete": self.mostly(False, [True, True, "true", 1]),
            "had_failures": self.mostly(False, [True]),
            "records": self.mostly(records, [records, {}, "[]", None]),
        } | self.mostly(
            {"count": len(records)}, [{}, {}, {"count": None}, {"count": 9}]
        )
        text = json.dumps(body, indent=1)
        text = self.mostly(
            text, [text[:-9], f"{text} x", f"[{text}]", "null", "{}", None, ""]
        )
        return {
            "checkpoint_id": checkpoint_id,
            "run_id": self.any(RUN_IDS, [3]),
            "site_id": site["site_id"],
            "body": text,
        }

    def state_files(self, records):
        fingerprints = [values.fingerprint(row) for row in records]
        bodies = [
            json.dumps({"version": 2, "fingerprints": fingerprints[:40]}),
            json.dumps(
                [
                    *fingerprints[30:50],
                    7,
                    "7",
                    -12,
                    10**25,
                    1.0,
                    1e3,
                    True,
                    None,
                    [fingerprints[51]],
                    {"a": 1},
                    "",
                ]
            ),
            json.dumps(fingerprints[60:70]),
            json.dumps({"fingerprints": json.dumps(fingerprints[:2])}),
            json.dumps(fingerprints)[:-1],
            *['["a"] x', '["a"],["b"]', "['a']", '"a"', "{}", "[]", "", None],
        ]
        return [
            {"file_id": n, "site_id": [1, 1, 2, 99][n % 4], "body": body}
            for n, body in enumerate(bodies)
        ]

    def imported(self, row_id):
        edge_case_prices = [
            None,
            float("nan"),
            float("inf"),
            -3.0,
            0.0,
            5e-324,
            1e300,
            99999999.995,
            99999999.99,
        ]
        return {
            "row_id": row_id,
            "source": self.mostly(
                self.any(["books", "quotes"]), ["Books", "quotes ", "films"], BLANKS
            ),
            "name_or_title": self.name(),
            "category": self.mostly(self.any(CATEGORIES), BLANKS),
            "price": self.mostly(
                self.any([2.675, 0.125, 10.01, 10.02, 1.005, 1 / 3]), edge_case_prices
            ),
            "rating": self.mostly(self.any(range(1, 6)), [None, 0, 6, 40000]),
            "author": self.mostly(self.any(AUTHORS), BLANKS),
            "tags": self.any(
                ["b;a;b", " Life ; ;love\xa0", ";", "NULL", ";".join("abcdefghijklm")],
                BLANKS,
            ),
            "source_url": self.mostly("https://shop.test/1", URLS, BLANKS),
            "scraped_at": self.mostly(TIMESTAMPS[0], TIMESTAMPS, BLANKS),
            "description": self.any(NAMES, BLANKS, ["Â£5", "#\r", "\\"]),
            "availability": self.any(STOCKS, BLANKS),
            "author_url": self.mostly(None, LINKS, URLS, BLANKS),
        }

    def stored(self, record):
        required_fields = {
            name: record[name] or "books"
            for name in ("source", "name_or_title", "source_url")
        }
        row = (
            record
            | required_fields
            | {
                "price": Decimal("1.50"),
                "rating": 3,
                "scraped_at": self.mostly(START, [None]),
            }
        )
        timestamps = {
            "first_seen_at": self.time(),
            "last_seen_at": START + timedelta(days=self.any([-3.5, 0, 20.5])),
        }
        return (
            row
            | timestamps
            | {
                "fingerprint": self.often(
                    f"old-{record['row_id']}", values.fingerprint(row)
                )
            }
        )
