"""HTTP client that fetches pages of the market listing on the executors."""

import json
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime
from http import HTTPStatus
from http.client import HTTPException
from itertools import count
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from capstrata import schemas

# Request USD quotes in descending order of volume, with their 24-hour price change.
LISTING_PARAMS = {
    "vs_currency": "usd",
    "order": "volume_desc",
    "price_change_percentage": "24h",
}

# Transient client errors. Others, such as an invalid API key or URL, are not retried.
_RETRYABLE_CLIENT_ERRORS = (
    HTTPStatus.REQUEST_TIMEOUT,
    HTTPStatus.TOO_EARLY,
    HTTPStatus.TOO_MANY_REQUESTS,
)

_ATTEMPT_SCHEMA = "ds date, page bigint, attempt int, fetched_at timestamp, http_status int, body string"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ApiResponse(NamedTuple):
    """An HTTP response with its Retry-After delay in seconds."""

    status: int | None
    body: str | None
    retry_after: float = 0.0


def http_get(url: str, timeout: float) -> ApiResponse:
    """Send a GET request and return the response, whatever its status. Raises only if no response is received."""
    try:
        response = urlopen(
            Request(url, headers={"Accept": "application/json"}), timeout=timeout
        )
    except HTTPError as http_error:
        response = http_error
    with response:
        retry_after = (response.headers or {}).get("Retry-After", "")
        body = response.read().decode("utf-8", "replace")
        return ApiResponse(
            response.status or HTTPStatus.OK,
            body,
            float(retry_after) if retry_after.isdecimal() else 0.0,
        )


def _page_length(status: int | None, body: str | None) -> int | None:
    """Return the page's element count, or ``None`` unless the response is a 200 with a valid JSON array."""
    try:
        elements = json.loads(body, parse_int=str) if status == HTTPStatus.OK else None
    except ValueError:
        return None
    return len(elements) if isinstance(elements, list) else None


@dataclass(frozen=True)
class MarketService:
    """Market API client with connection and retry settings.

    The live API returns only current market data, regardless of the run date; an archive URL can
    include the run date with a ``{ds}`` placeholder. ``connections`` limits concurrent requests to
    respect rate limits. Retries use exponential backoff, doubling from ``retry_delay`` seconds; a
    longer Retry-After delay is respected up to ``max_retry_after``.
    """

    url: str
    per_page: int = 50
    timeout: float = 30.0
    retries: int = 2
    retry_delay: float = 5.0
    connections: int = 4
    max_retry_after: float = 300.0
    transport: Callable[[str, float], tuple] = http_get

    def page_url(self, ds: date, page: int) -> str:
        """Build the URL for one page of a run's listing."""
        base_url = self.url.replace("{ds}", ds.isoformat())
        query = urlencode({**LISTING_PARAMS, "per_page": self.per_page, "page": page})
        return f"{base_url}{'&' if '?' in base_url else '?'}{query}"

    def attempts(self, ds: date, page: int) -> Iterator[dict]:
        """Request a page until it is valid, a non-retryable error occurs or retries run out; yield every attempt."""
        for attempt in count(1):
            try:
                status, body, retry_after = ApiResponse(
                    *self.transport(self.page_url(ds, page), self.timeout)
                )
            except (OSError, HTTPException):
                status, body, retry_after = ApiResponse(None, None)
            yield {
                "ds": ds,
                "page": page,
                "attempt": attempt,
                "fetched_at": datetime.now(UTC),
                "http_status": status,
                "body": body,
            }
            is_non_retryable = (
                status in range(400, 500) and status not in _RETRYABLE_CLIENT_ERRORS
            )
            if (
                is_non_retryable
                or attempt > self.retries
                or _page_length(status, body) is not None
            ):
                return
            time.sleep(
                max(
                    self.retry_delay * 2 ** (attempt - 1),
                    min(retry_after, self.max_retry_after),
                )
            )

    def fetch(self, ds: date, page: int, stride: int | None) -> Iterator[list[dict]]:
        """Yield the attempts for ``page``. With a ``stride``, paginate in steps of that size until a page is not full."""
        while True:
            attempts = list(self.attempts(ds, page))
            yield attempts
            if (
                not stride
                or (
                    _page_length(attempts[-1]["http_status"], attempts[-1]["body"]) or 0
                )
                < self.per_page
            ):
                return
            page += stride


def build_page_requests(
    runs: DataFrame, pages: int | None, connections: int
) -> DataFrame:
    """Build (ds, page, stride) requests for pages 1 to ``pages`` of each run, or for all pages if there is no limit.

    The page count is not known in advance, so without a limit each connection fetches every n-th page.
    """
    first_pages = sequence(lit(1).cast("bigint"), lit(pages or connections))
    stride = lit(None if pages else connections).cast("int")
    return runs.select("ds", explode(first_pages).alias("page"), stride.alias("stride"))


def fetch_pages(requests_df: DataFrame, service: MarketService) -> DataFrame:
    """Execute the requests from ``build_page_requests`` and return one log row per attempt, including failures.

    Every action on the result calls the API again, so write it to storage before using it.
    """
    arrow_schema = pa.schema(
        {
            "ds": pa.date32(),
            "page": pa.int64(),
            "attempt": pa.int32(),
            "fetched_at": pa.timestamp("us", "UTC"),
            "http_status": pa.int32(),
            "body": pa.string(),
        }
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                yield from (
                    pa.RecordBatch.from_pylist(attempts, arrow_schema)
                    for attempts in service.fetch(**request)
                )

    partition_id = pmod("page", lit(service.connections)).cast("int")
    partitioned_df = requests_df.select("ds", "page", "stride").repartitionById(
        service.connections, partition_id
    )
    attempts_df = partitioned_df.mapInArrow(fetch_partition, _ATTEMPT_SCHEMA)
    response_id = xxhash64("ds", "page", "attempt", "fetched_at")
    return schemas.conform_to_schema(
        attempts_df.withColumn("response_id", response_id), schemas.RESPONSE
    )
