"""Parsing and formatting of source date formats, and ``timestamp_ntz`` arithmetic.

Results are independent of the session's time zone, locale and time parser policy.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    find_in_set,
    floor,
    hour,
    lit,
    make_dt_interval,
    regexp_extract,
    substring_index,
    translate,
    trunc,
    when,
)

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_SHORT_MONTH_NAMES = tuple(name[:3] for name in MONTH_NAMES)
_YEAR = "((?!0000)[0-9]{4})"
_DAY = "([0-9]{1,2})"
_CLOCK = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ISO_DATE = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"
_ISO_TIMESTAMP = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}[T ]{_CLOCK}(?:\.[0-9]{{1,9}})?\z"
_LONG_DATE = rf"\A([A-Za-z]+) {_DAY}, {_YEAR}\z"
_ORDER_DATE = rf"\A(?:{'|'.join(WEEKDAYS)}) +([A-Za-z]+) +{_DAY} +{_CLOCK} +{_YEAR}\z"


def _parse_named_month_date(
    text: Column, pattern: str, month_names: tuple[str, ...]
) -> Column:
    """Parse a date from the three capture groups of ``pattern``: month name, day and year."""
    month_name, day, year = (
        regexp_extract(text, pattern, group) for group in (1, 2, 3)
    )
    month = find_in_set(month_name, lit(",".join(month_names)))
    return concat_ws("-", year, month.cast("string"), day).try_cast("date")


def parse_published_date(text: Column) -> Column:
    """Parse a date formatted as ``2024-03-05`` or ``March 5, 2024``. Invalid input returns null."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date")).otherwise(
        _parse_named_month_date(text, _LONG_DATE, MONTH_NAMES)
    )


def order_date(text: Column) -> Column:
    """A real date written as ``Sun Apr  7 00:00:00 2024``. The weekday need not fit the date."""
    return _parse_named_month_date(text, _ORDER_DATE, _SHORT_MONTH_NAMES)


def format_iso_date(date: Column | str) -> Column:
    """Format a date as an ISO 8601 string."""
    return date_format(date, "yyyy-MM-dd")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as an ISO 8601 string, truncated to seconds."""
    return translate(substring_index(timestamp.cast("string"), ".", 1), " ", "T")


def parse_iso_timestamp(text: Column) -> Column:
    """A real time written as ``2024-02-02T09:30:00``, perhaps with a space or with fractions; anything else is null."""
    return when(text.rlike(_ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))


def timestamp_ntz_literal(timestamp: datetime.datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that preserves the wall-clock time of ``timestamp``."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_start(date: Column | str) -> Column:
    return trunc(date, "month")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference between two timestamps in seconds, as a decimal."""
    return (end - start).cast("decimal(20,6)")


def time_bucket(timestamp: Column, interval: datetime.timedelta) -> Column:
    """Return the index of the time bucket of width ``interval`` that contains ``timestamp``."""
    seconds = (timestamp - timestamp_ntz_literal(datetime.datetime.min)).cast("long")
    return floor(seconds / interval.total_seconds())
