"""Minimum covariance determinant (MCD) estimates for any number of groups at once, in pure Spark SQL.

The MCD is the mean and covariance of the subset of a group's points, of a given fraction, whose covariance has the
smallest determinant. It is found with the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): refit
to the points nearest to the previous fit, which never increases the determinant.

Points have a ``cohort`` and coordinates ``x0, x1, ...``, scaled so that one unit is the minimum assumed spread:
the identity is added to every covariance, so a coordinate that is constant within a group cannot make it singular.
A fit is a row with means ``m<i>``, covariances ``c<i>_<j>`` and their Cholesky factor ``l<i>_<j>``.

Cohorts are hierarchical. Each is identified by a path, such as ``[]``, ``[language]`` or ``[language, source]``, and its
estimate is shrunk toward its parent's, as with a normal-inverse-Wishart prior. The same formula covers every cohort
size: a large cohort is dominated by its own estimate, while a single point is scored against its parent cohort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    inline,
    least,
    lit,
    log1p,
    mean,
    median,
    size,
    struct,
)

from waitwatch.operators.joins import lookup_join
from waitwatch.operators.keyed import top_per_key, union_by_name
from waitwatch.storage import interim_tables, stage

# Points are ranked by log-distance bins at this resolution, so a cohort is aggregated in parallel and never sorted.
BINS_PER_LOG_UNIT = 32
# A fit has converged once a step reduces its log-determinant by less than this.
CONVERGENCE_TOLERANCE = 0.02
# The raw estimate is refitted to the points within this chi-square quantile, to regain statistical efficiency.
REWEIGHT_QUANTILE = 0.975
# Prior weight of the parent cohort, as a number of points. It is higher for covariances, which need more data.
PRIOR_MEAN_POINTS = 3
PRIOR_COVARIANCE_POINTS = 30


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Evaluate the chi-square CDF using the power series of the incomplete gamma function."""
    shape = degrees_of_freedom / 2
    half_value = value / 2
    return sum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in range(1000)
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees_of_freedom) < probability
            else (low, middle)
        )
    return high


def _lower_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dimensions) for j in range(i + 1)]


def squared_mahalanobis(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of a point from the fit in the same row."""
    whitened: list[str] = []
    for i in range(dimensions):
        substitution_terms = "".join(
            f" - l{i}_{j} * {solved}" for j, solved in enumerate(whitened)
        )
        whitened.append(f"((x{i} - m{i}{substitution_terms}) / l{i}_{i})")
    return expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def _moment_expressions(dimensions: int) -> dict[str, str]:
    """Return the SQL expressions to sum over points for a mean and covariance, keyed by output column name."""
    first_moments = {f"s{i}": f"x{i}" for i in range(dimensions)}
    return {
        "n": "1",
        **first_moments,
        **{f"s{i}_{j}": f"x{i} * x{j}" for i, j in _lower_triangle_indices(dimensions)},
    }


def _estimate_from_moments(
    moments_df: DataFrame, dimensions: int, fraction: float
) -> DataFrame:
    """Estimate means and covariances from the moments of the nearest ``fraction`` of points, corrected for trimming."""
    consistency_factor = fraction / chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )
    means_df = moments_df.selectExpr(
        "*", *(f"s{i} / n AS m{i}" for i in range(dimensions))
    )
    covariances = (
        f"{consistency_factor}D * (s{i}_{j} / n - m{i} * m{j}) AS c{i}_{j}"
        for i, j in _lower_triangle_indices(dimensions)
    )
    return means_df.selectExpr("*", *covariances).drop(
        *(name for name in _moment_expressions(dimensions) if name != "n")
    )


def _with_cholesky(fits_df: DataFrame, dimensions: int) -> DataFrame:
    """Add the Cholesky factor and ``log_determinant`` of each covariance, regularized by adding the identity."""
    for j in range(dimensions):
        residuals = {
            i: f"c{i}_{j}" + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            for i in range(j, dimensions)
        }
        pivot = f"sqrt(1 + {residuals.pop(j)})"
        fits_df = fits_df.selectExpr(
            "*",
            f"{pivot} AS l{j}_{j}",
            *(f"({residuals[i]}) / {pivot} AS l{i}_{j}" for i in residuals),
        )
    return fits_df.withColumn(
        "log_determinant",
        expr(" + ".join(f"2 * ln(l{i}_{i})" for i in range(dimensions))),
    )


def _shrink_estimates(
    estimates_df: DataFrame, dimensions: int, depth: int
) -> DataFrame:
    """Return fits with each estimate shrunk toward its parent's. A cohort with no points inherits its parent's fit."""
    prior_weights = {f"m{i}": PRIOR_MEAN_POINTS for i in range(dimensions)}
    prior_weights |= {
        f"c{i}_{j}": PRIOR_COVARIANCE_POINTS
        for i, j in _lower_triangle_indices(dimensions)
    }
    weighted_averages = [
        f"coalesce((n * {name} + {weight} * around.{name}) / (n + {weight}), around.{name}) AS {name}"
        for name, weight in prior_weights.items()
    ]
    levels = [estimates_df.filter(size("cohort") == 0).select("cohort", *prior_weights)]
    for parent_depth in range(depth):
        parents_df = levels[-1].select(
            col("cohort").alias("parent"), struct(*prior_weights).alias("around")
        )
        children_df = estimates_df.filter(
            size("cohort") == parent_depth + 1
        ).withColumn("parent", F.slice("cohort", 1, parent_depth))
        levels.append(
            lookup_join(children_df, parents_df, ["parent"]).selectExpr(
                "cohort", *weighted_averages
            )
        )
    return _with_cholesky(union_by_name(*levels), dimensions)


def _initial_fits(points_df: DataFrame, dimensions: int) -> DataFrame:
    """Return two initial fits per cohort with identity covariance, centred on its median and on its mean."""
    centres = [
        struct(
            lit(name).alias("start"),
            *(agg_func(f"x{i}").alias(f"m{i}") for i in range(dimensions)),
        )
        for name, agg_func in (("median", median), ("mean", mean))
    ]
    cohorts_df = points_df.groupBy("cohort").agg(array(*centres).alias("centres"))
    zero_cols = [
        lit(0.0).alias(name)
        for name in (
            "n",
            *(f"c{i}_{j}" for i, j in _lower_triangle_indices(dimensions)),
        )
    ]
    fits_df = _with_cholesky(
        cohorts_df.select("cohort", inline("centres"), *zero_cols), dimensions
    )
    return fits_df.withColumns(
        {"log_determinant": lit(math.inf), "settled": lit(False)}
    )


def _concentration_step(
    points_df: DataFrame, fits_df: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Run one C-step. The distance bin that straddles the ``support`` cutoff is weighted proportionally."""
    moments = _moment_expressions(dimensions)
    group_keys = ["cohort", "start", "previous"]
    distance_bin = floor(
        log1p(squared_mahalanobis(dimensions)) * BINS_PER_LOG_UNIT
    ).alias("ring")
    joined_df = lookup_join(
        points_df, fits_df.withColumnRenamed("log_determinant", "previous"), ["cohort"]
    )
    bins_df = joined_df.groupBy(*group_keys, distance_bin).agg(
        *(expr(f"sum({term}) AS {name}") for name, term in moments.items())
    )

    distance_window = Window.partitionBy("cohort", "start").orderBy("ring")
    cohort_size = F.sum("n").over(
        distance_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    remaining_support = support * cohort_size - (
        F.sum("n").over(distance_window) - col("n")
    )
    support_bins_df = bins_df.withColumn(
        "weight", least(remaining_support / col("n"), lit(1.0))
    ).filter("weight > 0")
    moments_df = support_bins_df.groupBy(*group_keys).agg(
        *(expr(f"sum(weight * {name}) AS {name}") for name in moments)
    )
    has_converged = col("log_determinant") > col("previous") - CONVERGENCE_TOLERANCE
    refitted_df = _with_cholesky(
        _estimate_from_moments(moments_df, dimensions, support), dimensions
    )
    return refitted_df.withColumn("settled", has_converged).drop("previous")


def fit_mcd(
    points_df: DataFrame, dimensions: int, support: float, depth: int = 0
) -> DataFrame:
    """Compute the reweighted MCD fit of every cohort. Every step uses all points, with no subsampling.

    Cohort paths have up to ``depth`` labels, and each point must also be listed under all ancestors of its cohort.

    Up to ``1 - support`` of a cohort may be outliers. Round the coordinates to a binary fraction first: the
    sums are then exact in any order, and the median only needs memory for the distinct values.
    """
    if not 0.5 <= support < 1:
        raise ValueError("the support must be at least 0.5 and below 1")
    with interim_tables(points_df.sparkSession) as materialize:
        points_df = materialize(points_df)
        fits_df = materialize(_initial_fits(points_df, dimensions))
        while not (unconverged_df := fits_df.filter("NOT settled")).isEmpty():
            fits_df = materialize(
                union_by_name(
                    fits_df.filter("settled"),
                    _concentration_step(points_df, unconverged_df, dimensions, support),
                )
            )

        best_fits_df = materialize(
            top_per_key(
                fits_df, ["cohort"], [F.round("log_determinant", 9), "start"], 1, "rank"
            )
        )
        is_inlier = squared_mahalanobis(dimensions) <= chi_square_quantile(
            REWEIGHT_QUANTILE, dimensions
        )
        flagged_df = lookup_join(
            points_df,
            materialize(_shrink_estimates(best_fits_df, dimensions, depth)),
            ["cohort"],
        ).withColumn("regular", is_inlier)
        inlier_sums = [
            expr(f"sum({term}) FILTER (WHERE regular) AS {name}")
            for name, term in _moment_expressions(dimensions).items()
        ]
        refitted_df = materialize(
            _estimate_from_moments(
                flagged_df.groupBy("cohort").agg(*inlier_sums),
                dimensions,
                REWEIGHT_QUANTILE,
            )
        )
        return stage(_shrink_estimates(refitted_df, dimensions, depth))
