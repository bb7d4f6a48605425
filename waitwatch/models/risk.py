"""Estimate the probability that an option's next observation is a reject.

Rejects come in streaks, and some options nearly always fail. Each day's feature vector (``situation``)
therefore holds the outcomes of the series' last few recorded days and its bucketed failure rate to date.
Its risk is the reject rate of the training rows with the same features.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lag,
    zeroifnull,
)

from waitwatch.operators.joins import lookup_join
from waitwatch.plans.collect import is_reject
from waitwatch.plans.points import series_window, aggregate_by_series_day
from waitwatch.schemas import SERIES_KEY
from waitwatch.storage import pin

RECENT_DAYS = 3
FAILURE_RATE_THRESHOLDS = [0.1, 0.4, 0.95]
# Pseudo-count that smooths each feature vector's reject rate toward the overall rate.
PRIOR_ROWS = 2


def build_risk_features(observations: DataFrame) -> DataFrame:
    """Return ``rows`` and ``rejects`` counts per series and day, with ``situation`` features from earlier days only."""
    outcomes = observations.select(
        *SERIES_KEY, "rundate", is_reject().alias("is_reject")
    )
    daily_counts = aggregate_by_series_day(
        outcomes, count("*").alias("rows"), count_if("is_reject").alias("rejects")
    )
    failed = (2 * col("rejects") >= col("rows")).cast("int")
    failure_rate = avg(failed).over(
        series_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    lagged_failures = (
        lag(failed, offset).over(series_window())
        for offset in range(1, RECENT_DAYS + 1)
    )
    rate_bucket = sum(
        (col("share") > threshold).cast("int") for threshold in FAILURE_RATE_THRESHOLDS
    )
    features = daily_counts.withColumns(
        {"share": failure_rate, "recent": array(*lagged_failures)}
    )
    return features.select(
        *daily_counts.columns, array_append("recent", rate_bucket).alias("situation")
    )


def compute_risk_scores(observations: DataFrame, first_day: datetime.date) -> DataFrame:
    """Train on rows before ``first_day`` and return the ``risk`` and actual outcome of every row from that day on."""
    is_training = col("rundate") < first_day
    features = pin(build_risk_features(observations))
    count_aggs = (F.sum("rows").alias("seen"), F.sum("rejects").alias("failed"))
    training_counts = features.filter(is_training).groupBy("situation").agg(*count_aggs)
    base_rate = (
        observations.filter(is_training)
        .select((count_if(is_reject()) + 1) / (count("*") + 2))
        .scalar()
    )
    risk = (zeroifnull("failed") + PRIOR_ROWS * base_rate) / (
        zeroifnull("seen") + PRIOR_ROWS
    )
    # Safe to broadcast: three states per recent day (ok, failed, missing) and five buckets give under 150 rows.
    scored_days = (
        features.filter(~is_training)
        .join(broadcast(training_counts), "situation", "left")
        .withColumn("risk", risk)
    )
    scored_observations = lookup_join(
        observations.filter(~is_training), scored_days, ["rundate", *SERIES_KEY]
    )
    return scored_observations.select(
        "id", "rundate", is_reject().alias("rejected"), "risk"
    )
