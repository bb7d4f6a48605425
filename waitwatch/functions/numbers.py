"""Numeric helpers for untrusted input. Invalid values become null instead of failing the job."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, shiftright, size, when

# ASCII digits with at most one decimal point. Anchor with `\z`, since `$` would allow a trailing newline.
UNSIGNED_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"


def is_finite(number: Column | str) -> Column:
    """Return false for NaN and positive or negative infinity. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    return when(is_finite(number), number)


def parse_fixed_width_int(value: Column, width: int) -> Column:
    """Parse ``value`` as an int if it has exactly ``width`` ASCII digits; otherwise return null."""
    text = value.cast("string")
    return when(text.rlike(rf"\A[0-9]{{{width}}}\z"), text.try_cast("int"))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign, returning a double to avoid integer overflow."""
    return when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast("double"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional minus sign. Exponents, whitespace and non-numeric text return null."""
    return when(text.rlike(rf"\A-?{UNSIGNED_DECIMAL}\z"), text.try_cast("double"))


def median_of_sorted(values: Column) -> Column:
    """Return the median of an array sorted in ascending order, averaging the middle two if its length is even."""
    length = size(values)
    lower = get(values, shiftright(length - 1, 1))
    upper = get(values, shiftright(length, 1))
    return lower / 2 + upper / 2
