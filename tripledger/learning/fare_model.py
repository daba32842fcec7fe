"""Linear regression of fare on distance and duration, to detect overcharges that fixed thresholds miss."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, covar_pop, lit

from tripledger.functions.times import duration_seconds
from tripledger.model import TRIPS, Table
from tripledger.sources.store import Store

# Trips beyond these limits are handled by the threshold rules and excluded from training. The
# distance and duration limits also apply to scoring; the fare limit does not.
MAX_DISTANCE_MILLI_MILES = 50_000
MAX_DURATION_SECONDS = 10_800
MAX_TRAINING_FARE_CENTS = 10_000
OVERCHARGE_FACTOR = 2

FARE_MODEL = Table(
    "fare_model",
    key=(),
    columns={
        "base_cents": "double",
        "per_milli_mile": "double",
        "per_second": "double",
    },
)


@dataclass(frozen=True)
class FareModel:
    base_cents: float
    per_milli_mile: float
    per_second: float

    def save(self, store: Store) -> None:
        model_df = store.spark.range(1).withColumns(
            {k: lit(v) for k, v in asdict(self).items()}
        )
        store.latest().commit({FARE_MODEL: model_df}, replace=[FARE_MODEL])

    @classmethod
    def load(cls, store: Store) -> FareModel | None:
        row = store.latest().read(FARE_MODEL).first()
        return cls(**row.asDict()) if row else None


def _filter_scorable_trips(trips: DataFrame) -> DataFrame:
    return trips.withColumn("duration", duration_seconds()).filter(
        f"""fare_cents IS NOT NULL AND distance_milli_miles BETWEEN 1 AND {MAX_DISTANCE_MILLI_MILES}
            AND duration BETWEEN 1 AND {MAX_DURATION_SECONDS}"""
    )


def fit(trips: DataFrame) -> FareModel | None:
    """Fit ordinary least squares from single-pass means and covariances, or return None without training rows."""
    features = ("distance_milli_miles", "duration")
    training_df = _filter_scorable_trips(trips).filter(
        col("fare_cents").between(1, MAX_TRAINING_FARE_CENTS)
    )
    mean_fare, feature_means, fare_cov, feature_cov = training_df.select(
        avg("fare_cents"),
        array(*map(avg, features)),
        array(*(covar_pop(name, "fare_cents") for name in features)),
        array(*(array(*(covar_pop(a, b) for b in features)) for a in features)),
    ).first()
    if mean_fare is None:
        return None
    # The minimum-norm solution also handles constant or collinear features.
    coefficients = np.linalg.lstsq(
        np.array(feature_cov), np.array(fare_cov), rcond=1e-12
    )[0]
    return FareModel(
        float(mean_fare - coefficients @ feature_means), *coefficients.tolist()
    )


def score(trips: DataFrame, model: FareModel | None) -> DataFrame:
    """Return each scorable trip's expected fare and overcharge flag, or no rows if `model` is None."""
    if model is None:
        return score(trips.limit(0), FareModel(0.0, 0.0, 0.0))
    expected_fare = (
        model.base_cents
        + model.per_milli_mile * col("distance_milli_miles")
        + model.per_second * col("duration")
    )
    return _filter_scorable_trips(trips).select(
        *TRIPS.key,
        "fare_cents",
        expected_fare.alias("expected_fare_cents"),
        (col("fare_cents") > OVERCHARGE_FACTOR * expected_fare).alias("overcharged"),
    )
