"""Forecast a series' processing time several weeks ahead with a damped trend.

The forecast is the current level plus a fraction of the change over the last horizon. That fraction, the
damping factor, is chosen to minimize the absolute error in a backtest over all earlier weeks.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from waitwatch.functions.numbers import finite_or_null
from waitwatch.plans.points import get_daily_points
from waitwatch.schemas import SERIES_KEY
from waitwatch.storage import pin

log = logging.getLogger(__name__)

DAMPING_GRID = [step / 8 for step in range(9)]
DEFAULT_DAMPING = 0.5
SPIKE_FACTOR = 3


def compute_weekly_levels(observations: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Return, per series, a ``levels`` map from weeks before ``cutoff`` to level, and the ``last_val`` of week 0.

    A week's level is its last point, or the weekly median if that point is an outlier relative to the median.
    """
    points = get_daily_points(observations.filter(col("rundate") <= cutoff))
    last_val = max_by("time_val", "rundate")
    median = F.median("time_val")
    level = when(
        last_val.between(median / SPIKE_FACTOR, median * SPIKE_FACTOR), last_val
    ).otherwise(median)
    week = floor(datediff(lit(cutoff), "rundate") / 7).cast("int").alias("week")
    weekly = points.groupBy(*SERIES_KEY, week).agg(
        level.alias("level"), last_val.alias("last_val")
    )
    return weekly.groupBy(*SERIES_KEY).agg(
        map_from_entries(collect_list(struct("week", "level"))).alias("levels"),
        F.max(when(col("week") == 0, col("last_val"))).alias("last_val"),
    )


def _level(week: Column) -> Column:
    return try_element_at("levels", week)


def _damped_forecast(origin: Column, horizon: int, damping: Column) -> Column:
    """Compute the forecast as of week ``origin``. Changes beyond doubling or halving are clipped before damping."""
    level = _level(origin)
    previous_level = _level(origin + horizon)
    max_change = least(F.abs(level), F.abs(previous_level))
    change = greatest(
        -max_change, least(max_change, zeroifnull(level - previous_level))
    )
    return greatest(lit(0.0), coalesce(finite_or_null(level + damping * change), level))


def fit_damping(levels: DataFrame, horizon: int) -> float:
    """Return the ``DAMPING_GRID`` value with the lowest error over all forecasts whose outcome is known by the cutoff."""
    origin = col("origin")
    damping = col("damping")
    backtests = (
        levels.withColumn("origin", explode(map_keys("levels")))
        .filter(_level(origin - horizon).isNotNull())
        .withColumn("damping", explode(lit(DAMPING_GRID)))
    )
    total_abs_error = F.sum(
        F.abs(_damped_forecast(origin, horizon, damping) - _level(origin - horizon))
    )
    error_by_damping = dict(
        backtests.groupBy(damping).agg(total_abs_error.cast("float")).collect()
    )
    log.info("back-test error by damping: %s", sorted(error_by_damping.items()))
    return min(
        DAMPING_GRID,
        key=lambda candidate: (
            error_by_damping.get(candidate, 0),
            abs(candidate - DEFAULT_DAMPING),
        ),
    )


def forecast(
    observations: DataFrame, cutoff: datetime.date, horizon_weeks: int = 4
) -> DataFrame:
    """Forecast ``horizon_weeks`` ahead for each series with a point in the week ending at ``cutoff``.

    Rows after the cutoff never affect a forecast. ``actual_val`` is the point on the target date, if there is one.
    """
    levels = pin(compute_weekly_levels(observations, cutoff))
    forecast_val = _damped_forecast(
        lit(0), horizon_weeks, lit(fit_damping(levels, horizon_weeks))
    )
    actuals = get_daily_points(
        observations.filter(
            col("rundate") == cutoff + datetime.timedelta(weeks=horizon_weeks)
        )
    )
    return (
        levels.filter(col("last_val").isNotNull())
        .join(actuals, SERIES_KEY, "left")
        .select(
            *SERIES_KEY,
            "last_val",
            col("time_val").alias("actual_val"),
            forecast_val.alias("forecast_val"),
        )
    )
