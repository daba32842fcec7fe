"""Statistics for tuning rule thresholds per pickup zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, percentile_approx

from tripledger.execution import materialize
from tripledger.functions.times import duration_seconds
from tripledger.operators.keys import lookup, union_all

# The sketch's rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 5_000
OUTLIER_STDDEVS = 3

# A fare's offset from the minimum retained fare in its zone.
_SHIFTED_FARE = "(CAST({fare} AS decimal(20, 0)) - least)"

# For n fares, `spread` is n^2 * variance. It is an exact integer as long as it fits in 38 digits, so
# a fare at exactly three standard deviations is retained. Larger values fall back to doubles.
_SCALED_DEVIATION = f"try_subtract(try_multiply(kept_count, {_SHIFTED_FARE}), rises)"
_IS_OUTLIER = f"""coalesce(try_multiply({_SCALED_DEVIATION}, {_SCALED_DEVIATION}) > try_multiply({OUTLIER_STDDEVS**2}, spread),
                           abs(double({_SHIFTED_FARE}) - double(rises) / kept_count) > {OUTLIER_STDDEVS} * stddev_cents)"""


def compute_zone_quantiles(trips: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 of fare, distance and duration per pickup zone."""
    measures = ["fare_cents", "distance_milli_miles", "duration_seconds"]
    quantiles = percentile_approx("value", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        trips.withColumn("duration_seconds", duration_seconds())
        .unpivot("pickup_zone_id", measures, "measure_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("pickup_zone_id", "measure_name")
        .agg(count("*").alias("value_count"), quantiles.alias("q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p95", "q[2] AS p99")
    )


def compute_clipped_fare_thresholds(trips: DataFrame) -> DataFrame:
    """Compute each zone's mean fare plus three standard deviations, after sigma clipping to convergence.

    Trips are first aggregated into a histogram of distinct fares. Each iteration is one distributed
    pass over the histogram, restricted to zones that still have outliers.
    """
    zone_key = ["pickup_zone_id"]
    histogram = materialize(
        trips.filter("fare_cents IS NOT NULL").groupBy(*zone_key, "fare_cents").count()
    )
    has_outliers = expr(
        " OR ".join(_IS_OUTLIER.format(fare=bound) for bound in ("least", "greatest"))
    )
    inliers, converged_dfs = histogram, []
    while True:
        moments = materialize(
            _compute_moments(inliers).withColumn("drops", has_outliers)
        )
        converged_dfs.append(
            moments.filter("NOT drops").withColumn("rounds", lit(len(converged_dfs)))
        )
        unconverged = moments.filter("drops")
        if unconverged.isEmpty():
            break
        is_inlier = f"fare_cents BETWEEN least AND greatest AND NOT {_IS_OUTLIER.format(fare='fare_cents')}"
        inliers = (
            lookup(histogram, unconverged, zone_key, "inner")
            .filter(is_inlier)
            .select(*histogram.columns)
        )
    fare_counts = histogram.groupBy(*zone_key).agg(F.sum("count").alias("fare_count"))
    return fare_counts.join(union_all(converged_dfs), zone_key).selectExpr(
        *fare_counts.columns,
        "kept_count",
        "rounds",
        "mean_cents",
        "stddev_cents",
        f"mean_cents + {OUTLIER_STDDEVS} * stddev_cents AS threshold_cents",
    )


def _compute_moments(histogram: DataFrame) -> DataFrame:
    """Compute per-zone fare moments, subtracting the zone minimum to keep sums small and numerically stable."""
    min_fares = histogram.groupBy("pickup_zone_id").agg(
        F.min("fare_cents").alias("least")
    )
    scaled_variance = "try_multiply(kept_count, squares) - try_multiply(rises, rises)"
    return (
        lookup(histogram, min_fares, ["pickup_zone_id"])
        .withColumn("rise", expr(_SHIFTED_FARE.format(fare="fare_cents")))
        .groupBy("pickup_zone_id", "least")
        .agg(
            expr("max(fare_cents) AS greatest"),
            expr("sum(count) AS kept_count"),
            expr("sum(count * rise) AS rises"),
            expr("try_sum(try_multiply(count * rise, rise)) AS squares"),
            expr("sum(count * pow(rise, 2)) AS rough_squares"),
        )
        .withColumn(
            "spread",
            expr(f"if(kept_count * rough_squares < 1e37, {scaled_variance}, NULL)"),
        )
        .selectExpr(
            "*",
            "double(kept_count * CAST(least AS decimal(20, 0)) + rises) / kept_count AS mean_cents",
            "sqrt(coalesce(double(spread), kept_count * rough_squares - pow(rises, 2))) / kept_count AS stddev_cents",
        )
    )
