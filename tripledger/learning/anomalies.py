"""Unsupervised multivariate anomaly detection for trips.

A trip is modeled as a chain of features, each conditioned on earlier ones: dropoff zone given
pickup zone, distance given route, fare given distance and duration. The model is a frequency
table, so fitting is an aggregation and scoring is a join. A trip's score is the sum of each
feature's surprisal, in bits, relative to that feature's mean. A $60 fare is normal for 15 miles
but scores high for one mile, which no single-column threshold can express.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log2, signum

from tripledger.execution import materialize
from tripledger.functions.times import duration_seconds, local_hour
from tripledger.model import SOURCE_TIME_ZONE, TRIPS
from tripledger.operators.keys import lookup, adaptive_lookup

BINS_PER_DOUBLING = 2
CELL_KEY = ("fact", "context", "value")


class Feature(NamedTuple):
    name: str
    value: str
    given: tuple[str, ...]


FEATURES = (
    Feature("route", "dropoff_zone_id", ("pickup_zone_id",)),
    Feature("hour", "hour", ("pickup_zone_id",)),
    Feature("distance", "distance_bin", ("pickup_zone_id", "dropoff_zone_id")),
    Feature("duration", "duration_bin", ("distance_bin",)),
    Feature("fare", "fare_bin", ("distance_bin", "duration_bin")),
)


def _log_bin(value: Column, unit: int) -> Column:
    """Assign a value to a logarithmic bin, symmetric around zero."""
    magnitude = F.abs(value.cast("double")) / unit
    return (signum(value) * ceil(BINS_PER_DOUBLING * log2(1 + magnitude))).cast(
        "bigint"
    )


def _extract_features(trips: DataFrame) -> DataFrame:
    """Return one row per trip and feature. Context and value are hashed, so null is treated as a category."""
    binned_trips = trips.withColumns(
        {
            "hour": local_hour("pickup_at", SOURCE_TIME_ZONE),
            "distance_bin": _log_bin(col("distance_milli_miles"), unit=250),
            "duration_bin": _log_bin(duration_seconds(), unit=60),
            "fare_bin": _log_bin(col("fare_cents"), unit=100),
        }
    )
    stack_args = ", ".join(
        f"'{feature.name}', xxhash64({', '.join(feature.given)}), xxhash64({feature.value})"
        for feature in FEATURES
    )
    return binned_trips.selectExpr(
        *TRIPS.key, f"stack({len(FEATURES)}, {stack_args}) AS (fact, context, value)"
    )


def fit(trips: DataFrame) -> DataFrame:
    """Fit the model by counting trips per feature, context and value."""
    return materialize(_extract_features(trips).groupBy(*CELL_KEY).count())


def _with_surprisal(features: DataFrame, model: DataFrame, in_model: bool) -> DataFrame:
    """Add each feature's surprisal as a `bits` column.

    Witten-Bell smoothing interpolates a context's counts with the marginal frequencies, which get more
    weight the more distinct values the context has. An unseen destination therefore has low surprisal,
    while an unseen fare has high surprisal.
    """
    count_keys = {
        "in_context": CELL_KEY,
        "in_all": ["fact", "value"],
        "context_size": ["fact", "context"],
        "model_size": ["fact"],
    }
    counts = F.expr(f"struct(sum(count) - {int(in_model)} AS trips, count(*) AS kinds)")
    for name, key in count_keys.items():
        features = lookup(features, model.groupBy(*key).agg(counts.alias(name)), key)
    marginal_prob = (
        "(coalesce(in_all.trips, 0) + 1) / (coalesce(model_size.trips, 0) + 2)"
    )
    smoothed_prob = f"""(coalesce(in_context.trips, 0) + context_size.kinds * {marginal_prob})
                / (context_size.trips + context_size.kinds)"""
    return features.withColumn(
        "bits", F.expr(f"-log2(coalesce({smoothed_prob}, {marginal_prob}))")
    ).drop(*count_keys)


def score(trips: DataFrame, model: DataFrame, in_model: bool = False) -> DataFrame:
    """Return each trip's `anomaly_score`, its `main_factor` and the per-feature contributions.

    Set `in_model` if the model was fitted on these trips. Scoring then uses leave-one-out counts,
    so that an outlier cannot lower its own score.
    """
    # Compute surprisal per distinct cell so that the trips need only one join.
    cells = _with_surprisal(model, model, in_model=True)
    mean_surprisal = cells.groupBy("fact").agg(
        F.expr("sum(count * bits) / sum(count) AS usual_bits")
    )
    if not in_model:
        cells = _with_surprisal(fit(trips), model, in_model=False)
    contributions = {
        f"{feature.name}_bits": f"max(if(fact = '{feature.name}', bits - usual_bits, 0))"
        for feature in FEATURES
    }
    factor_structs = ", ".join(
        f"struct({f.name}_bits AS bits, '{f.name}' AS fact)" for f in FEATURES
    )
    return (
        adaptive_lookup(
            _extract_features(trips),
            materialize(lookup(cells, mean_surprisal, ["fact"])),
            CELL_KEY,
        )
        .groupBy(*TRIPS.key)
        .agg(*(F.expr(expr).alias(name) for name, expr in contributions.items()))
        .withColumn("anomaly_score", F.expr(" + ".join(contributions)))
        .withColumn(
            "main_factor",
            F.expr(f"if(anomaly_score > 0, greatest({factor_structs}).fact, NULL)"),
        )
        .select(*TRIPS.key, "anomaly_score", "main_factor", *contributions)
    )
