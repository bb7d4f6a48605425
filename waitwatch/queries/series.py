"""Time series analyses of the stored processing times."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from waitwatch.plans import comparisons, lineage, series, thinning
from waitwatch.plans.points import get_daily_points, max_run_date
from waitwatch.sources.datasets import read_dataset

MOVERS_PERIOD = (datetime.date(2024, 3, 31), datetime.date(2024, 4, 30))


def _load_daily_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_daily_points(read_dataset(spark, data_dir, "observations"))


def latest_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest processing time of each series and its value before the last change."""
    observations = read_dataset(spark, data_dir, "observations")
    return series.summarize_current_values(
        get_daily_points(observations), today=max_run_date(observations)
    )


def value_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which a published processing time was unchanged."""
    return series.value_periods(_load_daily_points(spark, data_dir))


def filled_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily values for each series, forward-filling gaps of up to a week."""
    observations = read_dataset(spark, data_dir, "observations")
    return series.forward_fill_days(
        get_daily_points(observations), today=max_run_date(observations)
    )


def rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point with the mean and range of its series over a trailing 30-day window."""
    return series.compute_rolling_stats(_load_daily_points(spark, data_dir))


def duration_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each series by whether its processing time increased in its latest month."""
    return series.classify_monthly_trends(read_dataset(spark, data_dir, "observations"))


def series_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series' processing time."""
    return series.fit_linear_trends(_load_daily_points(spark, data_dir))


def duration_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated outliers, such as those caused by a misplaced decimal point."""
    return series.detect_spikes(_load_daily_points(spark, data_dir))


def series_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series for plotting, with an error tolerance of 0.25 months."""
    return thinning.downsample_series(_load_daily_points(spark, data_dir))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly statistics at the series, category, form and overall levels."""
    return comparisons.monthly_rollup(_load_daily_points(spark, data_dir))


def office_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the offices within each category from fastest to slowest."""
    return comparisons.office_ranking(read_dataset(spark, data_dir, "observations"))


def top_movers(
    spark: SparkSession,
    data_dir: str,
    period: tuple[datetime.date, datetime.date] = MOVERS_PERIOD,
) -> DataFrame:
    """Return the 20 series whose processing time rose most over the period, and the 20 where it fell most."""
    return comparisons.top_movers(
        read_dataset(spark, data_dir, "observations"), *period
    )


def duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper quantiles of each form's processing times."""
    return comparisons.compute_duration_quantiles(
        read_dataset(spark, data_dir, "observations")
    )


def option_id_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that each option id mapped to over time."""
    return lineage.option_id_history(read_dataset(spark, data_dir, "observations"))


def series_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each series to its current office label, so that series split by a rename can be merged."""
    return lineage.resolve_rename_chains(read_dataset(spark, data_dir, "observations"))


def office_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group offices that are comparable because they handle the same categories."""
    return lineage.find_office_peer_groups(
        read_dataset(spark, data_dir, "form_options")
    )
