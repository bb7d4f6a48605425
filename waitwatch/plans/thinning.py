"""Downsample time series for plotting using line simplification."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    collect_list,
    date_from_unix_date,
    inline,
    sort_array,
    struct,
    unix_date,
)

from waitwatch.schemas import SERIES_KEY

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Published times have half-month steps, so many points lie exactly on the tolerance. This margin lets them be dropped.
_EPSILON = 5e-10


def select_points_to_keep(
    days: np.ndarray, values: np.ndarray, lengths: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of the points to keep in concatenated series of the given ``lengths``.

    The loop is vectorized across series, advancing each by one point per iteration. Each kept point is the farthest
    reachable from the previous one (the anchor), so none is redundant. Every point visited narrows the range of
    allowed slopes from the anchor; once that range is empty, no later point is reachable.
    """
    tolerance = tolerance + _EPSILON
    ends = np.cumsum(lengths)
    keep_mask = np.zeros(len(days), bool)
    keep_mask[ends - lengths] = True
    anchor = (ends - lengths)[lengths > 1]
    last = ends[lengths > 1] - 1
    index = anchor
    farthest = anchor
    min_slope = np.full(len(anchor), -np.inf)
    max_slope = np.full(len(anchor), np.inf)
    while len(anchor):
        index = index + 1
        dx = days[index] - days[anchor]
        dy = values[index] - values[anchor]
        farthest = np.where(
            (min_slope <= dy / dx) & (dy / dx <= max_slope), index, farthest
        )
        min_slope = np.maximum(min_slope, (dy - tolerance) / dx)
        max_slope = np.minimum(max_slope, (dy + tolerance) / dx)

        segment_done = (min_slope > max_slope) | (index == last)
        keep_mask[farthest[segment_done]] = True
        anchor[segment_done] = index[segment_done] = farthest[segment_done]
        min_slope[segment_done], max_slope[segment_done] = -np.inf, np.inf
        active, state = anchor < last, (
            anchor,
            last,
            index,
            farthest,
            min_slope,
            max_slope,
        )
        anchor, last, index, farthest, min_slope, max_slope = (
            array[active] for array in state
        )
    return keep_mask


def downsample_series(points: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Downsample each series so that linear interpolation is within ``tolerance`` months of every dropped point."""

    @arrow_udf("array<boolean>")
    def compute_keep_mask(days: pa.Array, values: pa.Array) -> pa.Array:
        lengths = days.value_lengths().to_numpy()
        keep_mask = select_points_to_keep(
            days.flatten().to_numpy(), values.flatten().to_numpy(), lengths, tolerance
        )
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), keep_mask)

    point = struct(unix_date("rundate").alias("day"), "time_val")
    series = points.groupBy(*SERIES_KEY).agg(
        sort_array(collect_list(point)).alias("points")
    )
    with_mask = series.withColumn(
        "kept", compute_keep_mask("points.day", "points.time_val")
    )
    downsampled = with_mask.select(
        *SERIES_KEY, inline(arrays_zip("points", "kept"))
    ).filter("kept")
    return downsampled.select(
        *SERIES_KEY,
        date_from_unix_date("points.day").alias("rundate"),
        "points.time_val",
    )
