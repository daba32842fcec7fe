import base64
import uuid
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, struct, timestamp_seconds, when
from pyspark.sql.pandas.types import from_arrow_schema

from tests.samples import CHECKSUM, digest
from tests.support import settings
from tripledger.functions import amounts, cursors, display, identity, times


@pytest.fixture(autouse=True)
def foreign_session(spark):
    """Set an unusual session time zone and disable ANSI mode; the functions must not depend on either."""
    overrides = {
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.sql.ansi.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def apply(spark):
    def apply_to_values(column_fn, values):
        table = pa.table({"place": range(len(values)), "value": list(values)})
        df = spark.createDataFrame(
            table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        )
        results = df.repartition(2).select(
            "place", column_fn(col("value")).alias("result")
        )
        return results.toArrow().sort_by("place")["result"].to_pylist()

    return apply_to_values


def test_event_id_ignores_checksum_case_and_rejects_invalid_inputs(apply):
    checksums = [CHECKSUM, CHECKSUM.upper(), "short", "x" * 64]
    expected = digest(f"nyc-yellow:v1:{CHECKSUM}:42")
    actual = apply(lambda checksum: identity.try_event_id(checksum, lit(42)), checksums)
    assert actual == [expected, expected, None, None]
    assert apply(
        lambda row_number: identity.try_event_id(lit(CHECKSUM), row_number), [-1]
    ) == [None]
    with pytest.raises(Exception, match="an event id needs"):
        apply(lambda checksum: identity.event_id(checksum, lit(42)), checksums)


def test_alert_id_matches_known_hash(apply):
    actual = apply(
        lambda event_id: identity.alert_id(event_id, lit("high_fare"), lit(1)),
        ["evt123"],
    )
    assert actual == [
        "9b156e785c3c21e87782494b7f9b5ff83c541ab2bf3cad442e194b8d1f1863f3"
    ]


def test_digest_is_exactly_64_lower_case_hex_digits(apply):
    invalid = [
        CHECKSUM.upper(),
        CHECKSUM + "\n",
        CHECKSUM[1:],
        "é" * 64,
        "é" * 32,
        "",
        None,
    ]
    assert apply(identity.is_digest, [CHECKSUM, *invalid]) == [True] + [False] * len(
        invalid
    )


def test_derived_uuids_are_valid_and_distinct(apply):
    actual = apply(lambda name: identity.derive_uuid("run", name), ["a", "b", "a"])
    assert actual[0] == actual[2] != actual[1]
    assert all(
        str(uuid.UUID(text)) == text and uuid.UUID(text).version == 8 for text in actual
    )


def test_fixed_point_double_rounds_shortest_decimal_representation(apply):
    rng = Random(1)
    ties = [
        (10 * rng.randrange(10**exponent) + 5) / 10_000
        for exponent in range(1, 14)
        for _ in range(300)
    ]
    random_values = [
        rng.uniform(0, 10**exponent) for exponent in range(-4, 16) for _ in range(100)
    ]
    values = [sign * value for value in ties + random_values for sign in (1, -1)]
    expected = [
        int((Decimal(repr(value)) * 1000).to_integral(ROUND_HALF_UP))
        for value in values
    ]
    assert apply(lambda value: amounts.fixed_point_double(value, 3), values) == expected
    invalid = [float("nan"), float("inf"), -float("inf"), 1e30, 9.3e15, None]
    assert set(apply(lambda value: amounts.fixed_point_double(value, 3), invalid)) == {
        None
    }


def test_fixed_point_text_parses_amounts(apply):
    expected_cents = {
        "-1.005": -101,
        "18.494999999999997": 1849,
        "0.00499999999999999999999999999999999999999999": 0,
        " +8.5 ": 850,
        ".75": 75,
        "19.": 1900,
        "2.5E-1": 25,
        "0e99": 0,
        "1e-999999999999": 0,
        "92233720368547758.07": 2**63 - 1,
        "-92233720368547758.08": -(2**63),
    }
    invalid = [
        "92233720368547758.075",
        "1e999999999",
        "",
        ".",
        "1d",
        "\t1",
        "1\n",
        "١",
        "0x1p3",
        "NaN",
    ]
    actual = apply(
        lambda text: amounts.fixed_point_text(text, 2), [*expected_cents, *invalid]
    )
    assert actual == [*expected_cents.values(), *[None] * len(invalid)]


def test_exact_sum_raises_on_overflow_without_ansi_mode(spark):
    with pytest.raises(Exception, match="exceeds 64 bits"):
        spark.range(2).select(amounts.exact_sum(lit(2**62))).collect()


def test_exact_sum_avoids_intermediate_overflow_in_any_order(spark):
    for numbers in ([2**63 - 1, 5, -10], [-10, 5, 2**63 - 1]):
        df = spark.tvf.explode(lit(numbers))
        assert df.select(amounts.exact_sum("col")).first()[0] == 2**63 - 6


def test_parse_rfc3339_applies_utc_offsets_under_24_hours(apply):
    texts = [
        "2024-01-08T19:00:00.1234569+19:00",
        "2024-01-07T00:01:00.123456-23:59",
        "2024-01-08T00:00:00+24:00",
    ]
    midnight = datetime(2024, 1, 8, 0, 0, 0, 123_456, tzinfo=UTC)
    assert apply(times.parse_rfc3339, texts) == [midnight, midnight, None]


def test_localize_matches_zoneinfo_around_offset_transitions(apply):
    zone = ZoneInfo("America/New_York")
    days = [
        (2024, 3, 10),
        (2024, 11, 3),
        (2024, 10, 6),
        (2005, 4, 3),
        (2041, 11, 3),
        (1883, 11, 18),
    ]
    local_times = [
        datetime(*day) + timedelta(minutes=minute, microseconds=offset_micros)
        for day in days
        for minute in range(0, 800, 2)
        for offset_micros in (-1, 0)
    ]

    def localize_with_zoneinfo(local_time):
        instants = {
            local_time.replace(tzinfo=zone, fold=fold).astimezone(UTC)
            for fold in (0, 1)
        }
        valid = [
            instant
            for instant in instants
            if instant.astimezone(zone).replace(tzinfo=None) == local_time
        ]
        return {
            "at": valid[0] if len(valid) == 1 else None,
            "gap": not valid,
            "twice": len(valid) == 2,
        }

    def localize_with_spark(local_time):
        instant, is_nonexistent, is_ambiguous = times.localize(
            times.utc_ntz_to_timestamp(local_time), zone.key
        )
        valid_instant = when(~is_nonexistent & ~is_ambiguous, instant)
        return struct(
            valid_instant.alias("at"),
            is_nonexistent.alias("gap"),
            is_ambiguous.alias("twice"),
        )

    assert apply(localize_with_spark, local_times) == [
        localize_with_zoneinfo(local_time) for local_time in local_times
    ]


def test_hours_and_durations_round_down_before_epoch(apply):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    assert apply(times.hour_start, [timestamp]) == [
        datetime(1969, 12, 31, 23, tzinfo=UTC)
    ]
    epoch = timestamp_seconds(lit(0))
    assert apply(lambda end: times.duration_seconds(epoch, end), [timestamp]) == [-1]


def test_rfc3339_round_trips_and_rejects_invalid_input(apply):
    texts = [
        "2024-01-08T13:00:00Z",
        "2024-10-06T02:15:10.25Z",
        "1969-12-31T23:59:59.000001Z",
    ]
    assert (
        apply(lambda text: times.format_rfc3339(times.parse_rfc3339(text)), texts)
        == texts
    )
    parsed_with_offset = apply(times.parse_rfc3339, ["2024-01-08T08:00:00-05:30"])
    assert parsed_with_offset == [datetime(2024, 1, 8, 13, 30, tzinfo=UTC)]
    invalid = [
        "2024-01-08T13:00:00",
        "2024-01-08 13:00:00Z",
        "2024-02-30T00:00:00Z",
        "2024-01-08",
        "",
    ]
    assert set(apply(times.parse_rfc3339, invalid)) == {None}


def test_cursors_round_trip_any_key(apply):
    timestamp = datetime(2025, 2, 3, 10, 3, 55, 230_000, tzinfo=UTC)
    keys = ["", "a|b", "zähler ???>>>", "k" * 200]
    encoded = apply(lambda key: cursors.encode_cursor(lit(timestamp), key), keys)
    payloads = [f"2025-02-03T10:03:55.23Z|{key}".encode() for key in keys]
    assert encoded == [
        base64.urlsafe_b64encode(payload).decode().rstrip("=") for payload in payloads
    ]
    assert apply(cursors.decode_cursor, encoded) == [
        {"at": timestamp, "key": key} for key in keys
    ]


def test_malformed_cursors_decode_to_null(apply):
    payloads = [b"no separator", b"soon|key", b"2025-02-03T10:03:55Z", b"\xff\xfe|"]
    malformed = [
        "%%",
        "a",
        *(
            base64.urlsafe_b64encode(payload).decode().rstrip("=")
            for payload in payloads
        ),
    ]
    assert apply(cursors.decode_cursor, malformed) == [None] * len(malformed)


def test_size_labels(apply):
    labels = {
        -5: "-5 B",
        1023: "1023 B",
        1152: "1.13 KB",
        10_239: "10.00 KB",
        10_496: "10.3 KB",
        1024**2 - 1: "1024.0 KB",
        1024**2: "1.00 MB",
        5 * 1024**4: "5120.0 GB",
    }
    assert apply(display.size_label, labels) == list(labels.values())
