"""Execute request rows against the HTTP API from the executors.

Requests are spread over ``partitions`` tasks with ``mapInPandas``; each
task gets ``rate / partitions`` requests per second of the shared budget
and paces itself. A 429 waits ``Retry-After`` seconds (1 when absent) and
retries until another answer comes; 401 and 403 fail the job; any other
failure comes back as a row, so its key stays pending. The transport and
the clock are parameters: production passes an HTTP client, tests pass a
fake. The token travels inside the function closure, never in a column.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

RESPONSE_SCHEMA = "route string, key string, url string, status bigint, body string, attempts int, waited_seconds double"

Transport = Callable[[str, dict, float], tuple[int, dict, str]]


class AuthorisationError(RuntimeError):
    """The API refused the token (401 or 403)."""


def _ship_by_value() -> None:
    """Executors run the fetch loop without needing this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def urllib_transport(url: str, headers: dict, timeout: float) -> tuple[int, dict, str]:
    """A plain HTTP GET returning (status, headers, body)."""
    import urllib.error
    import urllib.request

    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, dict(response.headers), response.read().decode("utf-8")
    except urllib.error.HTTPError as error:
        return error.code, dict(error.headers or {}), error.read().decode("utf-8", "replace")


def _retry_after(headers: dict) -> float:
    value = {k.lower(): v for k, v in (headers or {}).items()}.get("retry-after")
    try:
        return float(int(value))
    except (TypeError, ValueError):
        return 1.0


def fetch_responses(requests: DataFrame, token: str, transport: Transport = urllib_transport,
                    rate_per_second: float = 0.8, partitions: int = 1, timeout: float = 10.0,
                    sleep: Callable[[float], None] = time.sleep,
                    header_name: str = "X-API-Token") -> DataFrame:
    """One response row per (route, key, url) request row."""
    if not token:
        raise AuthorisationError("an API token is required")
    interval = partitions / rate_per_second if rate_per_second > 0 else 0.0
    _ship_by_value()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        headers = {header_name: token}
        for batch in batches:
            out = []
            for route, key, url in zip(batch["route"], batch["key"], batch["url"]):
                waited, attempts, status, body = 0.0, 0, None, None
                while True:
                    attempts += 1
                    status, response_headers, body = transport(url, headers, timeout)
                    if status in (401, 403):
                        raise AuthorisationError(f"request refused with status {status}")
                    if status != 429:
                        break
                    pause = _retry_after(response_headers)
                    waited += pause
                    sleep(pause)
                if interval:
                    sleep(interval)
                out.append((route, key, url, status, body, attempts, waited))
            yield pd.DataFrame(out, columns=["route", "key", "url", "status", "body", "attempts", "waited_seconds"])

    return requests.select("route", "key", "url").repartition(partitions).mapInPandas(run, RESPONSE_SCHEMA)
