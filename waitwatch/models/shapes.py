"""Cluster series by the shape of their history, independent of scale."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count_if,
    floor,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from waitwatch.functions.dates import month_start
from waitwatch.operators.ordered import with_row_numbers
from waitwatch.plans.points import get_daily_points
from waitwatch.schemas import SERIES_KEY
from waitwatch.storage import pin

Centroids = list[list[float]]

# Clustering has converged once at most this fraction of the profiles is closer to another cluster's centroid.
REASSIGNMENT_TOLERANCE = 0.01
_EPSILON = 1e-18


def build_profiles(
    observations: DataFrame, months: Sequence[datetime.date]
) -> DataFrame:
    """Return monthly medians divided by their mean, for each series with a positive median in all ``months``."""
    month = month_start("rundate")
    points = get_daily_points(
        observations.filter((col("rundate") >= min(months)) & month.isin(*months))
    )
    complete_series = (
        points.groupBy(*SERIES_KEY, month.alias("month"))
        .agg(F.median("time_val").alias("median"))
        .filter(col("median") > 0)
        .groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_list(struct("month", "median")))["median"].alias(
                "medians"
            )
        )
        .filter(size("medians") == len(months))
        .withColumn(
            "mean",
            aggregate(
                "medians", lit(0.0), lambda acc, median: acc + median / len(months)
            ),
        )
    )
    return complete_series.select(
        *SERIES_KEY,
        transform("medians", lambda median: median / col("mean")).alias("profile"),
    )


def _squared_distances(centroids: Centroids) -> Column:
    """Compute the squared Euclidean distance from ``profile`` to each centroid."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(
        from_json(lit(str(centroids)), "array<array<double>>"), squared_distance
    )


def _nearest_centroid(distances: Column) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _mean_profile(length: int) -> Column:
    return array(*(avg(get("profile", index)) for index in range(length))).alias("mean")


def _compute_cluster_stats(
    profiles: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> tuple[dict[int, list[float]], int]:
    """Return the mean of each non-empty cluster and the number of profiles reassigned since ``prev_centroids``."""
    with_distances = profiles.withColumns(
        {
            "now": _squared_distances(centroids),
            "before": _squared_distances(prev_centroids),
        }
    )
    distances = col("now")
    is_reassigned = (
        get(distances, _nearest_centroid(col("before"))) - array_min(distances)
        > _EPSILON
    )
    stats = (
        with_distances.groupBy(_nearest_centroid(distances))
        .agg(_mean_profile(len(centroids[0])), count_if(is_reassigned))
        .collect()
    )
    return {index: mean for index, mean, _ in stats}, sum(
        num_reassigned for _, _, num_reassigned in stats
    )


def _find_farthest_profile(
    profiles: DataFrame, centroids: Centroids
) -> list[float] | None:
    """Return the profile farthest from its nearest centroid, or None if every profile coincides with a centroid."""
    distance = array_min(_squared_distances(centroids))
    (farthest,) = (
        profiles.filter(distance > _EPSILON)
        .agg(F.max(struct(distance, "profile"))["profile"])
        .first()
    )
    return farthest


def _settle(
    profiles: DataFrame, centroids: Centroids, max_reassigned: float
) -> Centroids:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters with the profile farthest from any centroid."""
    prev_centroids = None
    while True:
        means, num_reassigned = _compute_cluster_stats(
            profiles, centroids, prev_centroids or centroids
        )
        empty_index = next(
            (index for index in range(len(centroids)) if index not in means), None
        )
        if empty_index is not None and (
            seed := _find_farthest_profile(profiles, centroids)
        ):
            prev_centroids, centroids = None, [
                *centroids[:empty_index],
                seed,
                *centroids[empty_index + 1 :],
            ]
        elif prev_centroids and num_reassigned <= max_reassigned:
            return prev_centroids
        else:
            prev_centroids, centroids = centroids, [
                means.get(index, centroid) for index, centroid in enumerate(centroids)
            ]


def run_kmeans(profiles: DataFrame, length: int, num_clusters: int = 4) -> DataFrame:
    """Run k-means on ``profile`` vectors of the given ``length`` and add a ``cluster_id`` column.

    Centroids are initialized from equal-sized buckets ordered from falling to rising trend, not at random. The
    result is therefore deterministic, is never worse than those buckets, and tends to number clusters in that order.
    """
    trend = get("profile", length - 1) - get("profile", 0)
    ranked = with_row_numbers(
        profiles.withColumn("rise", trend), ["rise", *profiles.columns], "rank", first=0
    )
    centroids = []
    if count := ranked.count():
        bucket_means = ranked.groupBy(floor(col("rank") * num_clusters / count)).agg(
            _mean_profile(length)
        )
        centroids = _settle(
            ranked,
            [mean for _, mean in sorted(bucket_means.collect())],
            REASSIGNMENT_TOLERANCE * count,
        )
    return ranked.select(
        *profiles.columns,
        _nearest_centroid(_squared_distances(centroids)).alias("cluster_id"),
    )


def cluster_series_by_shape(
    observations: DataFrame, months: Sequence[datetime.date], num_clusters: int = 4
) -> DataFrame:
    """Return each series' profile from ``build_profiles`` with its ``cluster_id``."""
    return run_kmeans(
        pin(build_profiles(observations, months)), len(months), num_clusters
    )
