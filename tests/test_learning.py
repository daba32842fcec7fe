from bisect import bisect_left, bisect_right
from datetime import UTC, datetime, timedelta
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, lit

from tests.samples import at, digest, trip
from tests.support import records, collect_sorted_tuples
from tripledger.learning import anomalies, clusters, fare_model, forecast, thresholds
from tripledger.model import TRIPS, ZONES
from tripledger.operators import overlap
from tripledger.plans import mobility, operations, operations_sql
from tripledger.plans.shared_sql import DURATION
from tripledger.sources.tables import create_literal_table, read_table, read_tables

JANUARY = datetime(2024, 1, 1, tzinfo=UTC)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, duck):
    exact = sorted(duck.sql(operations_sql.EXACT_DISTINCT_KEYS_SQL).fetchall())
    actual = collect_sorted_tuples(operations.approx_distinct_events(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for approx_row, exact_row in zip(actual, exact):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, duck
):
    measures_sql = f"""UNPIVOT (SELECT pickup_zone_id, fare_cents, distance_milli_miles,
                                   {DURATION} AS duration_seconds FROM trip_events)
                   ON COLUMNS(* EXCLUDE pickup_zone_id)"""
    exact = duck.sql(
        f"SELECT pickup_zone_id, name, list_sort(list(value)) FROM ({measures_sql}) GROUP BY ALL"
    )
    actual = collect_sorted_tuples(mobility.approx_threshold_quantiles(spark, data_dir))
    for (*key, values), row in zip(sorted(exact.fetchall()), actual, strict=True):
        assert row[:3] == (*key, len(values))
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.001 * len(values) + 1
            )


def test_sigma_clipping_is_exact_and_handles_extreme_fares(spark):
    fares_by_zone = {
        1: [700],
        2: [100] * 9 + [113, None],
        3: [-10, 10] * 10 + [1000, 10**6, -(10**12)],
        4: [-9 * 10**18, 9 * 10**18],
        5: [9 * 10**18 + 100] * 18 + [9 * 10**18 + 113] * 2 + [-9 * 10**18],
    }
    trips = [
        trip((zone, index), pickup_zone_id=zone, fare_cents=fare)
        for zone, fares in fares_by_zone.items()
        for index, fare in enumerate(fares)
    ]
    clipped = thresholds.compute_clipped_fare_thresholds(
        create_literal_table(spark, TRIPS, trips)
    )
    single_fare, at_three_sigma, multi_pass, high_variance, low_variance = (
        collect_sorted_tuples(clipped)
    )
    assert single_fare == (1, 1, 1, 0, 700, 0, 700)
    assert at_three_sigma == pytest.approx((2, 10, 10, 0, 101.3, 3.9, 113))
    assert multi_pass == (3, 23, 20, 3, 0, 10, 30)
    assert high_variance == pytest.approx((4, 2, 2, 0, 0, 9e18, 27e18))
    assert low_variance == pytest.approx((5, 21, 20, 1, 9e18, 3.9, 9e18))


def make_metered_trip(event, miles, minutes, **overrides):
    defaults = {
        "distance_milli_miles": 1000 * miles,
        "dropoff_at": at(minutes=15 + minutes),
        "fare_cents": 300 + 250 * miles + 30 * minutes,
    }
    return trip(event, **{**defaults, **overrides})


def test_saved_fare_model_scores_new_trips(spark, store):
    assert fare_model.FareModel.load(store) is None
    training = [
        make_metered_trip((miles, minutes), miles, minutes)
        for miles in range(1, 6)
        for minutes in (3, 10, 25)
    ]
    fare_model.fit(create_literal_table(spark, TRIPS, training)).save(store)
    new_trips = create_literal_table(
        spark,
        TRIPS,
        [
            make_metered_trip("fair", 9, 40),
            make_metered_trip("dear", 1, 5, fare_cents=1500),
        ],
    )
    scored = fare_model.score(new_trips, fare_model.FareModel.load(store))
    assert collect_sorted_tuples(scored, "overcharged", "expected_fare_cents") == [
        (False, pytest.approx(3750)),
        (True, pytest.approx(700)),
    ]


@pytest.mark.parametrize(
    "lengths", [[], [2], [1, 2, 3]], ids=["none", "single", "collinear"]
)
def test_fare_model_handles_degenerate_training_sets(spark, lengths):
    trips = create_literal_table(
        spark, TRIPS, [make_metered_trip(miles, miles, 7 * miles) for miles in lengths]
    )
    scored = collect_sorted_tuples(
        fare_model.score(trips, fare_model.fit(trips)),
        "fare_cents",
        "expected_fare_cents",
    )
    assert len(scored) == len(lengths)
    assert all(predicted == pytest.approx(fare) for fare, predicted in scored)


def forecast_errors(trips, zones):
    """Return the holdout week's sum of squared errors for the model and the zone and zone-hour mean baselines."""
    result = forecast.forecast_hourly_trips(trips, zones, JANUARY, 24, 7).toArrow()
    result = result.sort_by(
        [("pickup_zone_id", "ascending"), ("pickup_hour_utc", "ascending")]
    )
    zone_ids = result["pickup_zone_id"].unique().to_pylist()
    counts = np.zeros((len(zone_ids), 31, 24))
    for zone, pickup in collect_sorted_tuples(trips, "pickup_zone_id", "pickup_at"):
        if zone in zone_ids and 0 <= (pickup - JANUARY).days < 31:
            counts[zone_ids.index(zone), (pickup - JANUARY).days, pickup.hour] += 1
    history, actual = counts[:, :24], counts[:, 24:]
    assert result["actual_trips"].to_pylist() == actual.ravel().tolist()
    predicted = result["predicted_trips"].to_numpy().reshape(actual.shape)
    assert (predicted >= 0).all()
    baselines = [
        history.mean(axis=(1, 2), keepdims=True),
        history.mean(axis=1, keepdims=True),
    ]
    return [
        ((prediction - actual) ** 2).sum() for prediction in (predicted, *baselines)
    ]


def test_forecast_is_no_worse_than_baselines_on_sparse_zones(spark, data_dir):
    model_error, *baseline_errors = forecast_errors(
        *read_tables(spark, data_dir, TRIPS, ZONES)
    )
    assert model_error <= min(baseline_errors)


def test_forecast_does_not_fit_duplicates_or_spikes_as_seasonality(spark, data_dir):
    trips, zones = read_tables(spark, data_dir, TRIPS, ZONES)
    with_duplicates = trips.withColumn("copy", explode(lit(list(range(10)))))
    with_spike = trips.union(
        create_literal_table(spark, TRIPS, [trip("parade")] * 2000)
    )
    for df in (with_duplicates, with_spike):
        model_error, *baseline_errors = forecast_errors(df, zones)
        assert model_error <= 1.05 * min(baseline_errors)


def test_forecast_captures_per_zone_seasonality_in_busy_zones(spark, zones):
    rng = np.random.default_rng(6)
    trips = [
        trip("e", pickup_zone_id=zone, pickup_at=JANUARY + timedelta(hours=hour))
        for zone, peak_hour in ((1, 8), (2, 20))
        for hour in range(31 * 24)
        for _ in range(rng.poisson(30 if hour % 24 == peak_hour else 1))
    ]
    model_error, *baseline_errors = forecast_errors(
        create_literal_table(spark, TRIPS, trips), zones.limit(3)
    )
    assert model_error <= 1.05 * min(baseline_errors)


def test_future_trips_do_not_leak_into_forecast(spark, data_dir):
    trips, zones = read_tables(spark, data_dir, TRIPS, ZONES)
    training = trips.where(
        col("pickup_at").between(JANUARY, JANUARY + timedelta(days=24, seconds=-1e-6))
    )
    full_data_forecast, training_only_forecast = (
        collect_sorted_tuples(
            forecast.forecast_hourly_trips(df, zones, JANUARY, 24, 7).drop(
                "actual_trips"
            )
        )
        for df in (trips, training)
    )
    assert full_data_forecast == training_only_forecast


def test_each_zone_is_assigned_to_nearest_centroid(spark, data_dir, duck):
    assignments = records(
        mobility.zone_profile_clusters(spark, data_dir), "pickup_zone_id"
    )
    hours_by_zone = duck.sql(
        """SELECT list(hour(timezone('America/New_York', pickup_at))) FROM trip_events
           GROUP BY pickup_zone_id HAVING count(*) >= 20 ORDER BY pickup_zone_id"""
    ).fetchall()
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for (hours,) in hours_by_zone]
    )
    labels = np.array([row["cluster_id"] for row in assignments])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    assert [row["peak_hour"] for row in assignments] == profiles.argmax(axis=1).tolist()
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances.argmin(axis=1).tolist() == labels.tolist()
    assert [row["centre_distance"] for row in assignments] == pytest.approx(
        distances.min(axis=1)
    )


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    trips = [
        trip(zone, pickup_zone_id=zone, pickup_at=at(hours=zone % 2))
        for zone in range(1, 6)
    ]
    trips_df = create_literal_table(spark, TRIPS, trips)
    assignments = clusters.cluster_zones(trips_df, min_trips=1)
    assert collect_sorted_tuples(assignments, "pickup_zone_id", "cluster_id") == [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 1),
        (5, 0),
    ]
    assert clusters.cluster_zones(trips_df, min_trips=2).isEmpty()


def test_tripled_fares_raise_anomaly_scores_on_holdout_trips(spark, data_dir):
    trips = read_table(spark, data_dir, TRIPS)
    model = anomalies.fit(trips.where("event_id >= '4'"))
    holdout = trips.where("event_id < '4' AND fare_cents BETWEEN 500 AND 3000")
    inflated = holdout.withColumn("fare_cents", 3 * col("fare_cents"))
    normal_scores, inflated_scores = (
        anomalies.score(df, model).toPandas() for df in (holdout, inflated)
    )
    outranks = (
        inflated_scores["anomaly_score"].to_numpy()[:, None]
        > normal_scores["anomaly_score"].to_numpy()
    )
    assert outranks.mean() > 0.9
    assert (inflated_scores["main_factor"] == "fare").mean() > 0.75


def test_outlier_in_training_set_gets_highest_anomaly_score(spark):
    normal_trips = [
        trip(index, dropoff_zone_id=None if index % 2 else 20) for index in range(50)
    ]
    trips = create_literal_table(
        spark, TRIPS, [*normal_trips, trip("odd", fare_cents=-(2**63))]
    )
    scores = records(
        anomalies.score(trips, anomalies.fit(trips), in_model=True), "anomaly_score"
    )
    assert (
        len(scores) == 51
        and np.isfinite([row["anomaly_score"] for row in scores]).all()
    )
    assert (scores[-1]["event_id"], scores[-1]["main_factor"]) == (
        digest("odd"),
        "fare",
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = Random(7)
    chain = rng.sample(range(1, 200), 199)
    node_pairs = [
        *zip(chain, chain[1:]),
        *((900, spoke) for spoke in range(500, 600)),
        (700, 701),
        (701, 700),
    ]
    edges = pa.Table.from_pylist(
        [{"high": max(pair), "low": min(pair)} for pair in node_pairs]
    )
    assert dict(
        collect_sorted_tuples(
            overlap.find_connected_components(spark.createDataFrame(edges))
        )
    ) == {
        **dict.fromkeys(range(2, 200), 1),
        **dict.fromkeys([*range(501, 600), 900], 500),
        701: 700,
    }
