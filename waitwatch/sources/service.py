"""Fetch responses from the web service on the executors.

A *fetcher* is any picklable ``fetch(url, headers) -> bytes | str``. It signals failure by raising or
by returning ``None``. It is called concurrently from multiple threads and retried on failure (see ``pacing``).
"""

from __future__ import annotations

import datetime
import re
import sys
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from waitwatch.operators.joins import lookup_join
from waitwatch.schemas import FETCHES_SCHEMA
from waitwatch.sources.pacing import RateLimiter, RetryPolicy

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCHED = "fetched"
FAILED = "failed"
NO_URL = "no_url"
TIMEOUT_SECONDS = 30
# Maximum number of response bodies a task buffers before yielding a batch.
RESPONSES_PER_BATCH = 256
_HOST_PATTERN = re.compile(r"(?:[^:/?#]*://(?:[^/?#]*@)?(\[[^]]*]|[^:/?#]*))?")

Fetcher = Callable[..., bytes | str | None]


def http_get(url: str, headers: Mapping[str, str]) -> bytes:
    """Fetch over HTTP(S), verifying certificates. URLs come from captured traffic, so other schemes are rejected."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError("not an HTTP address")
    request = urllib.request.Request(url, headers=dict(headers))
    with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
        return response.read()


def replay(
    url: str, headers: Mapping[str, str], recorded: bytes | None
) -> bytes | None:
    """Return a recorded response without using the network. Its context is ``plans.capture.get_replay_responses``."""
    return recorded


@dataclass(frozen=True)
class ServiceConfig:
    """Connection settings for the web service.

    ``referer`` is sent with every request, as the service only responds to calls from its own page.
    ``connections`` is the maximum number of concurrent requests; the default is one per core.
    ``context`` has at most one row per ``api_url``. Its other columns are passed to the fetcher as keyword
    arguments. It is joined to the requests, so it can be any size.

    ``rate`` limits requests per second per host across all tasks, including retries. Options are fetched and
    persisted in batches of ``options_per_connection`` per connection, so an interruption loses at most one batch.
    """

    referer: str
    fetcher: Fetcher = http_get
    connections: int | None = None
    context: DataFrame | None = None
    retry: RetryPolicy = RetryPolicy()
    rate: float | None = None
    options_per_connection: int = 500

    def __post_init__(self) -> None:
        if self.rate is not None and self.rate <= 0:
            raise ValueError("the rate must be positive")

    @classmethod
    def recorded(
        cls, referer: str, responses_df: DataFrame, connections: int | None = None
    ) -> ServiceConfig:
        """Build a config that replays ``plans.capture.get_replay_responses``. It is deterministic, so retries are off."""
        return cls(
            referer,
            replay,
            connections,
            responses_df,
            RetryPolicy(attempts=1),
            options_per_connection=100_000,
        )

    def requests(self, options_df: DataFrame) -> DataFrame:
        """Left join ``context``, if set, to the options on ``api_url``."""
        return (
            options_df
            if self.context is None
            else lookup_join(options_df, self.context, ["api_url"], "left")
        )

    def threads_per_task(self, spark: SparkSession) -> list[int]:
        """Return each task's thread count, spreading the connections evenly over the tasks that can run concurrently."""
        cores = spark.sparkContext.defaultParallelism
        connections = self.connections or cores
        return [
            len(range(task_index, connections, cores))
            for task_index in range(min(connections, cores))
        ]

    def wave_size(self, spark: SparkSession) -> int:
        return sum(self.threads_per_task(spark)) * self.options_per_connection


def host_of(url: str) -> str:
    """Return a URL's lowercase host without user info or port, or an empty string if the URL is malformed."""
    return (_HOST_PATTERN.match(url)[1] or "").lower()


def _fetch_one(
    fetcher: Fetcher,
    rate_limiter: RateLimiter,
    url: str | None,
    headers: Mapping[str, str],
    context: Mapping,
) -> dict:
    """Fetch one URL. Errors are recorded on the row so that one failed option does not fail the others."""
    if url is None:
        return {"status": NO_URL, "attempts": 0}

    def send_request() -> str:
        response = fetcher(url, dict(headers), **context)
        if response is None:
            raise ConnectionError("no answer")
        return (response.encode() if isinstance(response, str) else response).decode()

    result = rate_limiter.call(host_of(url), send_request)
    if (error := result.error) is not None:
        return {
            "status": FAILED,
            "error": f"{type(error).__name__}: {error}",
            "attempts": result.attempts,
        }
    return {"status": FETCHED, "body": result.answer, "attempts": result.attempts}


def fetch_responses(
    requests_df: DataFrame, run_date: datetime.date, service: ServiceConfig
) -> DataFrame:
    """Fetch each request and return one ``FETCHES_SCHEMA`` row for it.

    ``requests_df`` comes from ``ServiceConfig.requests`` and must have ``seq``, ``option_id`` and ``api_url``.
    A body that is not valid UTF-8 counts as a failed fetch. Requests are partitioned by ``option_id``, so a host that
    serves most of them does not cause skew. Every evaluation of the result repeats the requests, as does a task
    retry, so write it to storage before using it.
    """
    fetcher = service.fetcher
    retry = service.retry
    rate = service.rate
    headers = {"Referer": service.referer}
    schema = to_arrow_schema(FETCHES_SCHEMA)
    thread_counts = service.threads_per_task(requests_df.sparkSession)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_index = TaskContext.get().partitionId()
        rate_limiter = RateLimiter(retry, rate, task_index, len(thread_counts))

        def fetch_row(seq: int, option_id: int, api_url: str | None, **context) -> dict:
            result = _fetch_one(fetcher, rate_limiter, api_url, headers, context)
            now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
            return {
                "seq": seq,
                "option_id": option_id,
                "rundate": run_date,
                "fetched_at": now,
                **result,
            }

        with ThreadPoolExecutor(thread_counts[task_index]) as pool:
            for batch in batches:
                for start in range(0, len(batch), RESPONSES_PER_BATCH):
                    chunk = batch.slice(start, RESPONSES_PER_BATCH).to_pylist()
                    yield pa.RecordBatch.from_pylist(
                        list(pool.map(lambda request: fetch_row(**request), chunk)),
                        schema,
                    )

    return requests_df.repartition(len(thread_counts), "option_id").mapInArrow(
        fetch_batches, FETCHES_SCHEMA
    )
