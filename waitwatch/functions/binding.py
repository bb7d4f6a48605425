"""Let bindings for reusing an intermediate value within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A Python variable holds an expression, not its result, so Spark would otherwise repeat an expensive
    parse in every branch that references it.
    """
    return get(transform(array(value), lambda x: func(x)), 0)
