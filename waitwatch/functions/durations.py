"""Tokenization of published durations and conversion to months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl, split, translate, when

from waitwatch.functions.numbers import UNSIGNED_DECIMAL

# Unit names as returned by the service, and their fixed conversion factors.
MONTHS, WEEKS, DAYS = "Months", "Weeks", "Days"
DAYS_PER_WEEK = 7.0
DAYS_PER_MONTH = 30.0


def is_convertible_unit(unit: Column) -> Column:
    """Return whether ``unit`` is converted to months. Requires an exact match and never returns null."""
    return coalesce(unit.isin(WEEKS, DAYS), lit(False))


def to_months(amount: Column, unit: Column) -> Column:
    """Convert weeks and days to months, leaving amounts in other units unchanged.

    Fractional weeks and days are truncated toward zero before the conversion.
    """
    truncated = nanvl(amount - amount % 1, amount)
    return (
        when(unit == WEEKS, truncated * DAYS_PER_WEEK / DAYS_PER_MONTH)
        .when(unit == DAYS, truncated / DAYS_PER_MONTH)
        .otherwise(amount)
    )


def converted_unit(unit: Column) -> Column:
    """Return the unit of the ``to_months`` result."""
    return when(is_convertible_unit(unit), MONTHS).otherwise(unit)


def tokenize_duration(text: Column | str) -> Column:
    """Split on spaces and newlines. Consecutive, leading and trailing delimiters produce empty tokens."""
    return split(translate(text, "\n", " "), " ")


def is_numeric_token(token: Column) -> Column:
    """Return whether ``token`` is ASCII digits with at most one decimal point and no sign or exponent."""
    return token.rlike(rf"\A{UNSIGNED_DECIMAL}\z")
