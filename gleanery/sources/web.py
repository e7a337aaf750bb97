"""Distributed HTTP fetching: one request per DataFrame row, sent from the executors."""

import email.utils
import http.client
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import StructType

from gleanery.operators.columns import with_column_computed_once
from gleanery.workspace import checkpointed, materialize_and_count

PARAMS_COLUMN = "params"
_RESPONSE_SCHEMA = "fetched_at timestamp, status int, body string"
# Timeouts (no status), throttling and server errors may all be transient.
_RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)
# Caps the output batch size so that a task never buffers many response bodies.
_MAX_RESPONSES_IN_MEMORY = 256


class Request(NamedTuple):
    """The headers and query parameters sent to an endpoint."""

    headers: Mapping[str, str]
    params: Mapping[str, str]


class Response(NamedTuple):
    """An endpoint's response. Status and body are None if the endpoint was unreachable."""

    status: int | None
    body: str | None
    retry_after_seconds: float = 0.0


@dataclass(frozen=True)
class FetchPolicy:
    """Header, rate limit, parallelism and retry settings for a source.

    Attributes:
        headers: sent with every request.
        rate_limit: maximum requests per second across all tasks, including retries.
        tasks: minimum number of tasks; defaults to one per cluster core.
        task_requests: maximum requests per task, which bounds how many a task retry resends.
        tries: maximum attempts per request on transient failures.
        backoff_seconds: delay before the first retry, doubled for each later one.
            A longer `Retry-After` from the server takes precedence.
    """

    headers: Mapping[str, str] = field(
        default_factory=lambda: {"Accept": "application/json"}
    )
    rate_limit: float | None = None
    tasks: int | None = None
    tries: int = 1
    backoff_seconds: float = 1.0
    task_requests: int = 1000

    def __post_init__(self):
        if self.tries < 1 or (self.rate_limit is not None and self.rate_limit <= 0):
            raise ValueError("tries and rate_limit must be positive")


def parse_headers(lines: Iterable[str]) -> dict[str, str]:
    """Parse `Name: value` lines and merge them over the default headers."""
    parsed = (line.partition(":") for line in lines)
    return {
        **FetchPolicy().headers,
        **{name: value.strip() for name, _, value in parsed},
    }


class Source(ABC):
    """Base class for sources that return responses for a DataFrame of requests."""

    @abstractmethod
    def answer(self, requests: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Add `fetched_at`, `status` and `body` columns for the request in each row's `params`."""


class Endpoint(Source):
    """A source that handles one request at a time. It is serialized to the executors."""

    @abstractmethod
    def send(self, request: Request) -> Response:
        """Send one request. Failures are returned as a `Response` rather than raised."""

    def answer(self, requests: DataFrame, policy: FetchPolicy) -> DataFrame:
        num_cores = requests.sparkSession.sparkContext.defaultParallelism
        requests, num_requests = materialize_and_count(checkpointed, requests)
        num_tasks = max(
            policy.tasks or num_cores, math.ceil(num_requests / policy.task_requests)
        )

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sender = _RateLimitedSender(
                self, policy, min(num_tasks, num_cores), TaskContext.get().partitionId()
            )
            for batch in batches:
                for offset in range(0, len(batch), _MAX_RESPONSES_IN_MEMORY):
                    yield sender.with_answers(
                        batch.slice(offset, _MAX_RESPONSES_IN_MEMORY)
                    )

        schema = StructType([*requests.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)])
        return requests.repartition(num_tasks).mapInArrow(fetch_partition, schema)


class _ConnectionPool(urllib.request.BaseHandler):
    """Reuses one keep-alive connection per host. Proxied requests fall through to `urllib`."""

    handler_order = 400

    def __init__(self):
        self._connections: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def http_open(self, request: urllib.request.Request):
        if request.host != urllib.parse.urlsplit(request.full_url).netloc:
            return None
        pooled = self._connections.pop((request.type, request.host), None)
        connection_classes = {
            "http": http.client.HTTPConnection,
            "https": http.client.HTTPSConnection,
        }
        connection = pooled or connection_classes[request.type](
            request.host, timeout=request.timeout
        )
        try:
            connection.request(
                "GET", request.selector, headers=dict(request.header_items())
            )
            response = connection.getresponse()
        except (OSError, http.client.HTTPException) as exc:
            connection.close()
            # A server may close an idle connection at any time, so retry on a new one.
            if pooled and not isinstance(exc, TimeoutError):
                return self.http_open(request)
            raise
        self._connections[request.type, request.host] = connection
        response.url, response.msg = request.full_url, response.reason
        return response

    https_open = http_open


def _parse_retry_after(retry_after: str) -> float:
    """Parse a `Retry-After` header (seconds or an HTTP date) into a delay in seconds."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    retry_at = email.utils.parsedate_tz(retry_after)
    return max(email.utils.mktime_tz(retry_at) - time.time(), 0.0) if retry_at else 0.0


@dataclass(frozen=True)
class HttpSource(Endpoint):
    """A live HTTP endpoint queried with GET requests."""

    url: str
    timeout_seconds: float = 30.0

    def send(self, request: Request) -> Response:
        query = urllib.parse.urlencode(
            {k: v for k, v in request.params.items() if v is not None}
        )
        url = (
            f"{self.url}{'&' if '?' in self.url else '?'}{query}" if query else self.url
        )
        try:
            with self.open(
                urllib.request.Request(url, headers=dict(request.headers))
            ) as response:
                charset = response.headers.get_content_charset("utf-8")
                body = response.read().decode(charset, errors="replace")
                retry_after = _parse_retry_after(
                    response.headers.get("Retry-After", "")
                )
                return Response(response.status, body, retry_after)
        except (OSError, LookupError, http.client.HTTPException):
            return Response(None, None)

    @cached_property
    def _opener(self) -> urllib.request.OpenerDirector:
        return urllib.request.build_opener(_ConnectionPool())

    def open(self, request: urllib.request.Request):
        """Return the response regardless of status. Override to add a proxy or request signing."""
        try:
            return self._opener.open(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as error_response:
            return error_response


class _RateLimitedSender:
    """Sends one task's requests within its share of the rate limit."""

    def __init__(
        self,
        endpoint: Endpoint,
        policy: FetchPolicy,
        concurrency: int,
        partition_id: int,
    ):
        self._endpoint, self._policy = endpoint, policy
        slot_seconds = 1 / policy.rate_limit if policy.rate_limit else 0.0
        self._interval = slot_seconds * concurrency
        # Stagger tasks by one time slot to avoid an initial burst of requests.
        self._next_turn = time.monotonic() + slot_seconds * min(
            partition_id + 1, concurrency
        )

    def with_answers(self, requests: pa.RecordBatch) -> pa.RecordBatch:
        timestamps, responses = zip(
            *map(self._send, requests[PARAMS_COLUMN].to_pylist())
        )
        statuses, bodies, _ = zip(*responses)
        return (
            requests.append_column(
                "fetched_at", pa.array(timestamps, pa.timestamp("us", "UTC"))
            )
            .append_column("status", pa.array(statuses, pa.int32()))
            .append_column("body", pa.array(bodies, pa.string()))
        )

    def _send(self, params: list[tuple[str, str]]) -> tuple[int, Response]:
        request = Request(self._policy.headers, dict(params))
        backoff = 0.0
        for attempt in range(self._policy.tries):
            delay = max(self._next_turn - time.monotonic(), backoff)
            if delay > 0:
                time.sleep(delay)
            self._next_turn = time.monotonic() + self._interval
            sent_micros = time.time_ns() // 1000
            response = self._endpoint.send(request)
            if response.status not in _RETRYABLE_STATUSES:
                break
            backoff = max(
                self._policy.backoff_seconds * 2**attempt, response.retry_after_seconds
            )
        return sent_micros, response


def fetch(
    df: DataFrame,
    source: Source,
    params: Mapping[str, Column],
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Send one request per row and add `params`, `fetched_at`, `status` and `body` columns.

    Rows for failed requests are kept. Every action on the result resends the requests, so
    materialize it once and have downstream steps read the stored copy.
    """
    map_args = [
        arg
        for name, value in params.items()
        for arg in (lit(name), value.cast("string"))
    ]
    requests = with_column_computed_once(
        df, PARAMS_COLUMN, create_map(*map_args).cast("map<string,string>")
    )
    return source.answer(requests, policy)


def fetch_once(
    spark: SparkSession,
    source: Source,
    params: Mapping[str, str] | None = None,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Return the response to a single request as a one-row DataFrame."""
    literal_params = {name: lit(value) for name, value in (params or {}).items()}
    request_df = spark.range(1, numPartitions=1).toDF("response_id")
    return fetch(request_df, source, literal_params, replace(policy, tasks=1))
