"""Asking a web service politely and persistently: a rate limit per host, and retries that back off."""

from __future__ import annotations

import email.utils
import http.client
import math
import random
import sys
import threading
import time
import urllib.error
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import cloudpickle

# The code below travels with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Request timeout, too early and too many requests: the client errors that a later try can get past.
RETRYABLE_CLIENT_ERRORS = (408, 425, 429)


@dataclass(frozen=True)
class RetryPolicy:
    """A request gets up to ``attempts`` tries. The wait between them doubles from ``first_wait`` to ``longest_wait``.

    Once ``outage_after`` requests in a row have used up their tries on a host, the host counts as down, and each
    further request tries just once until one succeeds. An outage then costs no waits for most of a large catalog.
    """

    attempts: int = 3
    first_wait: float = 0.5
    longest_wait: float = 60.0
    outage_after: int = 10

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("a request needs at least one attempt")

    def wait(self, failures: int) -> float:
        """Seconds to wait. Up to half is taken off at random, so that requests that failed together drift apart."""
        return min(
            self.first_wait * 2 ** (failures - 1), self.longest_wait
        ) * random.uniform(0.5, 1)


@dataclass(frozen=True)
class RequestResult:
    """What the last of some ``attempts`` gave: an ``answer`` or an ``error``."""

    attempts: int
    answer: object = None
    error: Exception | None = None


def is_retryable(error: Exception) -> bool:
    """Whether trying again can help. It cannot with a bad address, certificate or answer, or a refused request."""
    if isinstance(error, urllib.error.HTTPError):
        return error.code >= 500 or error.code in RETRYABLE_CLIENT_ERRORS
    cause = error.reason if isinstance(error, urllib.error.URLError) else error
    return not isinstance(cause, ValueError | http.client.InvalidURL)


def _parse_http_date(http_date: str) -> float | None:
    try:
        parts = email.utils.parsedate_tz(http_date)
        return None if parts is None else email.utils.mktime_tz(parts)
    except (ValueError, OverflowError):
        return None


def _parse_retry_after(error: Exception, now: float) -> float:
    """The seconds for which the server's ``Retry-After`` header asks to be left alone.

    A date is held against the server's own ``Date`` where there is one, since the two clocks may differ.
    """
    headers = (error.headers or {}) if isinstance(error, urllib.error.HTTPError) else {}
    asked = headers.get("Retry-After", "").strip()
    if asked.isdecimal():
        return float(asked)
    until = _parse_http_date(asked)
    return (
        0.0
        if until is None
        else max(until - (_parse_http_date(headers.get("Date", "")) or now), 0.0)
    )


class RateLimiter:
    """Times the requests of one of several tasks, for all of that task's threads.

    Tasks cannot talk to each other, so they share a host by the clock: time is cut into ``rate`` slots a second,
    which the tasks own in turn, and every try waits for a slot of its task. So all tasks together keep to the rate,
    also across waves and when a lost task is run again. Without a ``rate``, only failures cause waits.
    """

    def __init__(
        self,
        retry: RetryPolicy,
        rate: float | None = None,
        task: int = 0,
        tasks: int = 1,
        clock: Callable[[], float] = time.time,
        sleep: Callable[[float], None] = time.sleep,
    ):
        self._retry = retry
        self._clock = clock
        self._sleep = sleep
        self._phase, self._period = (task / rate, tasks / rate) if rate else (0.0, 0.0)
        self._lock = threading.Lock()
        self._free_at: dict[str, float] = {}
        self._paused_until: dict[str, float] = {}
        self._given_up: Counter[str] = Counter()

    def call(self, host: str, request: Callable[[], object]) -> RequestResult:
        """Try ``request`` until it returns or trying again is pointless. Whatever it raises becomes the outcome."""
        attempts = 0
        while True:
            attempts += 1
            self._wait_turn(host)
            try:
                answer = request()
            except Exception as error:
                if not self._goes_on(host, error, attempts):
                    return RequestResult(attempts, error=error)
                self._sleep(self._retry.wait(attempts))
            else:
                with self._lock:
                    self._given_up[host] = 0
                return RequestResult(attempts, answer)

    def _wait_turn(self, host: str) -> None:
        """Wait for a slot, and for a later one if meanwhile the host has asked another thread for a pause."""
        while True:
            with self._lock:
                now = self._clock()
                start = max(
                    now, self._free_at.get(host, now), self._paused_until.get(host, now)
                )
                paused_until = self._paused_until.get(host)
                if self._period:
                    start = self._phase + self._period * math.ceil(
                        (start - self._phase) / self._period
                    )
                self._free_at[host] = start + self._period / 2
            if start > now:
                self._sleep(start - now)
            if self._paused_until.get(host) == paused_until:
                return

    def _goes_on(self, host: str, error: Exception, attempts: int) -> bool:
        """Note a failure, and tell whether its request gets another try."""
        if not is_retryable(error):
            return False
        with self._lock:
            now = self._clock()
            if pause := min(_parse_retry_after(error, now), self._retry.longest_wait):
                self._paused_until[host] = max(
                    self._paused_until.get(host, now), now + pause
                )
            goes_on = (
                attempts < self._retry.attempts
                and self._given_up[host] < self._retry.outage_after
            )
            self._given_up[host] += not goes_on
        return goes_on
