"""Estimate each office's slowdown factor, controlling for the mix of categories it handles.

The logarithm ``y`` of each series' latest time is fitted as a category effect ``a`` plus an office effect ``b``
by minimizing the sum over series of ``(y - a - b)^2 + penalty * b^2``. At the minimum, ``a`` is the
category's mean of ``y - b``, which leaves one equation per office::

    (1 + penalty) * b = the mean, over its series, of (excess + the category's mean of b)

where a series' ``excess`` is its ``y`` minus the category's mean of ``y``. The averaging operator has eigenvalues
between 0 and 1, so those of the system lie between ``penalty`` and ``1 + penalty`` for any data. Chebyshev
iteration requires only these bounds. Each step takes two joins and two aggregations and roughly halves the error.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    log,
    monotonically_increasing_id,
    when,
)

from waitwatch.operators.joins import lookup_join
from waitwatch.operators.keyed import union_by_name
from waitwatch.plans.points import get_latest_points
from waitwatch.schemas import CATEGORY_KEY, SERIES_KEY
from waitwatch.storage import pin, stage

STEPS_PER_CHECK = 3
MAX_STEPS = 1000
_STATE_COLUMNS = ("b", "move")


def chebyshev_weights(penalty: float) -> Iterator[tuple[float, float]]:
    """Yield ``(momentum, gain)`` for each step: the weights of the previous update and of the residual."""
    center, radius = penalty + 0.5, 0.5
    ratio = radius / center
    yield 0.0, 1 / center
    while True:
        prev_ratio = ratio
        ratio = 1 / (2 * center / radius - ratio)
        yield ratio * prev_ratio, 2 * ratio / radius


def _chebyshev_step(
    edges: DataFrame, state: DataFrame, penalty: float, momentum: float, gain: float
) -> DataFrame:
    """Run one iteration: average ``b`` by category and then by office, and update ``b`` from its residual.

    The merge hints prevent broadcast joins, which would send every office and category through the driver at each step.
    """
    avg_cols = (avg(name).alias(name) for name in _STATE_COLUMNS)
    category_means = (
        lookup_join(edges, state.hint("merge"), ["office"])
        .groupBy("category")
        .agg(*avg_cols)
    )
    b, prev_update = (
        F.max(when(col("excess").isNull(), col(name))) for name in _STATE_COLUMNS
    )
    residual = avg(col("excess") + col("b")) - (1 + penalty) * b
    update = momentum * prev_update + gain * residual
    next_state_cols = (
        (b + update).alias("b"),
        update.alias("move"),
        residual.alias("residual"),
    )
    return (
        lookup_join(edges, category_means.hint("merge"), ["category"])
        .groupBy("office")
        .agg(*next_state_cols)
    )


def compute_slowdown_factors(
    observations: DataFrame, penalty: float = 0.1, tolerance: float = 1e-9
) -> DataFrame:
    """Return each office's count of series with a positive latest time and its slowdown ``factor`` (above 1 is slow).

    The relative error of each factor is at most ``tolerance``.
    """
    positive_points = get_latest_points(observations).filter(col("time_val") > 0)
    series = pin(
        positive_points.select(
            *SERIES_KEY,
            log("time_val").alias("y"),
            monotonically_increasing_id().alias("id"),
        )
    )

    # Use the smallest series id as a surrogate key for each category and office, to avoid shuffling labels at each step.
    categories = series.groupBy(*CATEGORY_KEY).agg(
        F.min("id").alias("category"), avg("y").alias("mean")
    )
    offices = series.groupBy("office_key").agg(
        F.min("id").alias("office"), count("*").alias("series_count")
    )
    keyed_series = lookup_join(
        lookup_join(series, categories, CATEGORY_KEY), offices, ["office_key"]
    )
    series_edges = keyed_series.select(
        "category", "office", (col("y") - col("mean")).alias("excess")
    )

    # Give each office its own dummy category, with a null excess, that carries its state through unchanged.
    # Each step then references the previous one only once, so several steps fit in one query plan.
    edges = stage(
        union_by_name(
            series_edges,
            offices.select((-1 - col("office")).alias("category"), "office"),
        )
    )

    state = (
        edges.select("office")
        .distinct()
        .withColumns(dict.fromkeys(_STATE_COLUMNS, lit(0.0)))
    )
    for step, weights in enumerate(islice(chebyshev_weights(penalty), MAX_STEPS), 1):
        state = _chebyshev_step(edges, state, penalty, *weights)
        if step % STEPS_PER_CHECK == 0:
            state = pin(state)
            # Averaging never amplifies an error, so errors are bounded by the largest residual divided by the penalty.
            if state.filter(F.abs("residual") > penalty * tolerance).isEmpty():
                return offices.join(state, "office").select(
                    "office_key", "series_count", exp("b").alias("factor")
                )
    raise ArithmeticError(
        f"the fit did not reach a tolerance of {tolerance} in {MAX_STEPS} steps"
    )
