"""Fetch URLs over HTTP from within Spark tasks."""

import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from itertools import count
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from shelfsift import __version__
from shelfsift.functions.urls import extract_host, is_http_url
from shelfsift.operators.fetches import MAX_BACKOFF_SECONDS, RETRY_STATUSES
from shelfsift.operators.robots import AGENT_NAME

ATTEMPT_TYPES = {
    "attempt_no": "int",
    "requested_at": "timestamp",
    "status": "int",
    "elapsed_ms": "int",
    "html": "string",
}

# URL characters that are not percent-encoded.
_URL_SAFE = "%/:?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class WebClient:
    """The HTTP client and clock used by tasks. Subclass it to fetch through a proxy or from an archive."""

    timeout_seconds: float = 10.0

    def get(self, url: str) -> tuple[int | None, str | None]:
        """Fetch a URL and return its HTTP status and UTF-8 body. The status is None if there was no response."""
        try:
            request = Request(
                quote(url, safe=_URL_SAFE),
                headers={"User-Agent": f"{AGENT_NAME}/{__version__}"},
            )
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException, ValueError):
            return None, None

    def now(self) -> float:
        """Return the current Unix time in seconds."""
        return time.time()

    def wait_until(self, timestamp: float) -> None:
        """Block until ``now`` reaches ``timestamp``."""
        time.sleep(max(0.0, timestamp - self.now()))


def fetch_with_rate_limit(
    urls_df: DataFrame, client: WebClient, delay_ms: int, max_retries: int
) -> DataFrame:
    """Fetch each row's ``url`` if it is HTTP(S). Returns one row per attempt, with ``host`` and ``ATTEMPT_TYPES``.

    Hosts are processed in parallel. All URLs for a host stream through a single task, because its
    requests must be ``delay_ms`` apart regardless of the number of executors.
    """
    null_columns = {
        name: lit(None).cast(dtype) for name, dtype in ATTEMPT_TYPES.items()
    }
    requests_df = urls_df.where(is_http_url(col("url"))).withColumns(
        {"host": extract_host(col("url")), **null_columns}
    )
    arrow_schema = to_arrow_schema(requests_df.schema)

    def fetch_host(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Delay the first request too, since a previous call may have just sent one to this host.
        started_at = client.now()
        for row in (row for batch in batches for row in batch.to_pylist()):
            for attempt_no in count(1):
                backoff = (
                    min(2 ** (attempt_no - 2), MAX_BACKOFF_SECONDS)
                    if attempt_no > 2
                    else 0
                )
                client.wait_until(
                    max(started_at + delay_ms / 1000, client.now() + backoff)
                )
                started_at = client.now()
                status, body = client.get(row["url"])
                attempt = {
                    "attempt_no": attempt_no,
                    "requested_at": datetime.fromtimestamp(started_at, timezone.utc),
                    "status": status,
                    "elapsed_ms": int((client.now() - started_at) * 1000),
                    "html": body,
                }
                yield pa.RecordBatch.from_pylist([row | attempt], arrow_schema)
                if status not in (None, *RETRY_STATUSES) or attempt_no > max_retries:
                    break

    return requests_df.groupBy("host").applyInArrow(fetch_host, requests_df.schema)
