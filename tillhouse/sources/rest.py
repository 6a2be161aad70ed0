"""Send requests to a rate-limited web service from the executors."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from typing import Any, Protocol
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The status code (None if no response was received) and the body.
Response = tuple[int | None, str | None]

OK = 200
TOO_MANY_REQUESTS = 429


class Service(Protocol):
    """Interface for a service client. Implementations are pickled and sent to the executors."""

    def address(self, requests: DataFrame) -> DataFrame:
        """Add a `target` column with the value that `get` needs to fetch each row's `request_path`."""

    def get(self, target: Any, headers: Mapping[str, str]) -> Response:
        """Send a single request, without retries."""


@dataclass(frozen=True)
class HttpService:
    """Client for an HTTP service at a base URL."""

    base_url: str
    timeout_seconds: float = 30.0

    def address(self, requests: DataFrame) -> DataFrame:
        """Add each request's URL as `target`."""
        return requests.withColumn(
            "target", F.concat(F.lit(self.base_url.rstrip("/")), "request_path")
        )

    def get(self, target: str, headers: Mapping[str, str]) -> Response:
        """Send one GET request. Headers may contain an API key, so they are not forwarded on redirects."""
        request = Request(target)
        for name, value in headers.items():
            request.add_unredirected_header(name, value)
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as exc:
            return exc.code, exc.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class RequestPolicy:
    """Rate limit and retry settings. The rate limit applies across all connections and includes retries."""

    requests_per_second: float = 10.0
    connections: int = 4
    attempts: int = 4
    backoff_seconds: float = 0.5


def should_retry(status: int | None) -> bool:
    """Return whether the failure may be transient: no response, throttling or a server error."""
    return status is None or status == TOO_MANY_REQUESTS or 500 <= status <= 599


class RateLimitedConnection:
    """A connection throttled to one task's share of the rate limit."""

    def __init__(self, send: Callable[[Any], Response], policy: RequestPolicy):
        self._send = send
        self._policy = policy
        self._interval = policy.connections / policy.requests_per_second
        self._next_turn = 0.0

    def request(self, target: Any) -> tuple[int, int | None, str | None]:
        """Send a request, retrying with exponential backoff. Return the attempt count and the last status and body."""
        for attempt in range(1, self._policy.attempts + 1):
            self._wait(
                self._policy.backoff_seconds * 2 ** (attempt - 2)
                if attempt > 1
                else 0.0
            )
            status, body = self._send(target)
            if not should_retry(status):
                break
        return attempt, status, body

    def _wait(self, at_least: float) -> None:
        delay = max(at_least, self._next_turn - time.monotonic())
        if delay > 0:
            time.sleep(delay)
        self._next_turn = time.monotonic() + self._interval


def fetch(
    requests: DataFrame,
    service: Service,
    headers: Mapping[str, str],
    policy: RequestPolicy,
) -> DataFrame:
    """Request each row's `request_path`, adding `attempts` and the last `status_code` and `body`.

    Every action on the result sends the requests again, so write it to a table before using it.
    """
    input_columns = requests.columns
    response_schema = StructType.fromDDL("attempts int, status_code int, body string")

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = RateLimitedConnection(
            lambda target: service.get(target, headers), policy
        )
        response_type = pa.struct(
            {"attempts": pa.int32(), "status_code": pa.int32(), "body": pa.string()}
        )
        for batch in batches:
            responses = pa.array(
                [connection.request(target) for target in batch["target"].to_pylist()],
                response_type,
            )
            names = [*input_columns, *(field.name for field in response_type)]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(input_columns).columns, *responses.flatten()], names
            )

    partitioned_df = service.address(requests).repartition(policy.connections)
    return partitioned_df.mapInArrow(
        fetch_partition, StructType([*requests.schema, *response_schema])
    )
