"""Test retries and rate limiting. Hosts and failures are simulated, so no port is opened."""

from __future__ import annotations

import ssl
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from http.client import InvalidURL
from urllib.error import HTTPError, URLError

import numpy as np
import pytest

from tests.rows import MAY_1, option, write
from waitwatch.jobs.collect import ingest_payloads
from waitwatch.schemas import OPTIONS_SCHEMA
from waitwatch.sources.pacing import RateLimiter, RetryPolicy
from waitwatch.sources.service import ServiceConfig, host_of


class FakeClock:
    """A clock that advances only when ``sleep`` is called."""

    def __init__(self):
        self.now = 1000.0

    def pacer(self, retry=RetryPolicy(), *limiter_args):
        return RateLimiter(
            retry, *limiter_args, clock=lambda: self.now, sleep=self.sleep
        )

    def sleep(self, seconds):
        self.now += seconds

    def tries(self, limiter, host, *errors):
        """Return the attempt timestamps of a request that raises each of ``errors`` in turn before succeeding."""
        attempt_times = []

        def request():
            attempt_times.append(self.now)
            if len(attempt_times) <= len(errors):
                raise errors[len(attempt_times) - 1]

        assert limiter.call(host, request).attempts == len(attempt_times)
        return attempt_times


def status(code, **headers):
    return HTTPError("https://a.example/", code, "made up", headers, None)


def test_backoff_doubles_up_to_the_maximum():
    clock = FakeClock()
    delays = np.diff(
        clock.tries(
            clock.pacer(RetryPolicy(6, first_wait=1, longest_wait=6)),
            "a",
            *[TimeoutError()] * 9,
        )
    )
    assert all(
        max_delay / 2 <= delay <= max_delay
        for delay, max_delay in zip(delays, [1, 2, 4, 6, 6], strict=True)
    )


@pytest.mark.parametrize(
    ("error", "tries"),
    [
        *(
            (error, 1)
            for error in (
                status(404),
                ValueError(),
                InvalidURL(),
                URLError(ssl.SSLCertVerificationError()),
            )
        ),
        *(
            (error, 2)
            for error in (
                status(429),
                status(503),
                OSError(),
                URLError(ConnectionRefusedError()),
            )
        ),
    ],
)
def test_only_transient_errors_are_retried(error, tries):
    clock = FakeClock()
    assert len(clock.tries(clock.pacer(), "a", error)) == tries


def test_retry_after_delays_only_the_throttled_host():
    clock = FakeClock()
    limiter = clock.pacer(RetryPolicy(attempts=1))
    (throttled_at,) = clock.tries(limiter, "a", status(429, **{"Retry-After": "20"}))
    assert (clock.tries(limiter, "b"), clock.tries(limiter, "a")) == (
        [throttled_at],
        [throttled_at + 20],
    )


@pytest.mark.parametrize(
    ("headers", "pause"),
    [
        ({"Retry-After": "Thu, 01 Jan 1970 00:17:00 GMT"}, 20),
        (
            {
                "Retry-After": "Wed, 01 May 2024 12:00:30 GMT",
                "Date": "Wed, 01 May 2024 12:00:00 GMT",
            },
            30,
        ),
        ({"Retry-After": "Wed, 01 May 2024 12:00:30 GMT"}, RetryPolicy().longest_wait),
        ({"Retry-After": "Thu, 01 Jan 1970 00:00:01 GMT"}, 0),
        ({"Retry-After": "Thu, 01 Jan 99999 00:00:01 GMT"}, 0),
        ({"Retry-After": "soon"}, 0),
    ],
)
def test_retry_after_accepts_http_date(headers, pause):
    clock = FakeClock()
    limiter = clock.pacer(RetryPolicy(attempts=1))
    (throttled_at,) = clock.tries(limiter, "a", status(503, **headers))
    assert clock.tries(limiter, "a") == [throttled_at + pause]


def test_queued_request_honors_new_retry_after():
    clock = FakeClock()
    throttled = threading.Event()
    waiting = threading.Event()

    def sleep(seconds):
        waiting.set()
        assert throttled.wait(10)
        clock.sleep(seconds)

    limiter = RateLimiter(
        RetryPolicy(attempts=1), rate=1, clock=lambda: clock.now, sleep=sleep
    )
    with ThreadPoolExecutor(1) as pool:
        futures = []

        def throttled_request():
            futures.append(pool.submit(clock.tries, limiter, "a"))
            assert waiting.wait(10)
            raise status(429, **{"Retry-After": "20"})

        limiter.call("a", throttled_request)
        throttled.set()
        assert futures[0].result() == [1020.0]


def test_retries_are_disabled_during_an_outage_until_the_host_recovers():
    clock, errors = FakeClock(), [OSError()] * 3
    limiter = clock.pacer(RetryPolicy(outage_after=2))
    requests = [("a", *errors)] * 3 + [("b", *errors), ("a",), ("a", *errors)]
    assert [len(clock.tries(limiter, *request)) for request in requests] == [
        3,
        3,
        1,
        3,
        1,
        3,
    ]


def test_tasks_share_host_rate_limit_exactly_without_coordination():
    attempt_times = []
    for task_index in range(3):
        clock = FakeClock()
        limiter = clock.pacer(RetryPolicy(first_wait=0), 4, task_index, 3)
        attempt_times += [
            timestamp
            for _ in range(5)
            for timestamp in clock.tries(limiter, "a", OSError())
        ]
    assert np.diff(sorted(attempt_times)) == pytest.approx([0.25] * 29)


def test_host_of_normalizes_url_variants():
    urls = [
        "HTTPS://A.example/x",
        "http://me:pw@a.example:80?q=b@c",
        "http://[::1]:80/",
        "no url",
        "http://[",
    ]
    assert list(map(host_of, urls)) == ["a.example", "a.example", "[::1]", "", "["]


def test_ingest_retries_failed_fetches_within_per_host_rate_limit(spark, tmp_path):
    def fetch(url, headers):
        with open(tmp_path / f"{url[8:].replace('/', '-')}.calls", "a+") as call_log:
            print(time.time(), file=call_log)
            call_log.seek(0)
            attempt = len(call_log.readlines())
        if attempt == 1:
            raise TimeoutError("made up")
        return "answer" if attempt == 3 and not url.endswith("/0") else None

    options = [option(i, f"https://{'ab'[i % 2]}/{i}") for i in range(16)]
    service = ServiceConfig(
        "https://a/", fetch, connections=6, retry=RetryPolicy(first_wait=0.01), rate=20
    )
    catalog = write(tmp_path / "catalog", OPTIONS_SCHEMA, options)
    rows = (
        ingest_payloads(spark, MAY_1, service, catalog, str(tmp_path / "responses"))
        .orderBy("option_id")
        .collect()
    )
    assert [(row.body, row.attempts) for row in rows] == [
        (None, 3),
        *[("answer", 3)] * 15,
    ]
    for host in "ab":
        call_times = [
            float(line)
            for file in tmp_path.glob(f"{host}-*.calls")
            for line in file.read_text().split()
        ]
        assert len(call_times) == 24 and np.ptp(call_times) > 20 / service.rate
