"""Column expressions for the impact score and the up/down trend flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when

from waitwatch.functions.numbers import finite_or_null

POINTS_FOR_VERDICT = 3


def impact_score(
    weight: Column | str = "norm_scale", event_count: Column | str = "events_count"
) -> Column:
    """Return a month's mean event weight as a percentage, or null if there are no events or it is not finite."""
    return finite_or_null(try_divide(weight, event_count) * 100)


def verdict(previous: Column, current: Column) -> Column:
    """Return 1 if the value increased or stayed the same, and 0 if it decreased or either input is null."""
    return when(current >= previous, 1).otherwise(0)
