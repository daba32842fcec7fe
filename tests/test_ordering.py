from bisect import bisect_left
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from tests.support import settings, collect_sorted_tuples
from tripledger.operators import ordering


@pytest.fixture(autouse=True)
def many_blocks(spark):
    """Prevent AQE from coalescing these small inputs into a single range partition."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def rows(spark):
    rng = Random(2)
    sort_keys = rng.sample(range(-200_000, 200_000), 600)
    columns = {
        "team": rng.choices(["hot", "hot", "hot", "a", "b", None], k=len(sort_keys)),
        "place": sort_keys,
        "value": rng.choices([None, -3, 0, 5, 40], k=len(sort_keys)),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_window_functions(rows, descending):
    order_by = [desc("place")] if descending else ["place"]
    block = None if descending else ordering.integer_blocks("place")
    value_col = col("value")
    actual_df = ordering.running(
        rows,
        ["team"],
        order_by,
        block,
        before=ordering.sum_before(value_col),
        record=ordering.max_before(value_col),
        total=ordering.group_sum(value_col),
        peak=ordering.group_max(value_col),
    )
    team_window = Window.partitionBy("team")
    preceding_window = team_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = rows.select(
        "*",
        zeroifnull(F.sum(value_col).over(preceding_window)),
        F.max(value_col).over(preceding_window),
        F.sum(value_col).over(team_window),
        F.max(value_col).over(team_window),
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


def test_probe_position_counts_items_with_strictly_smaller_keys(spark):
    item_keys = list(range(0, 500, 5))
    items_df = spark.createDataFrame(
        pa.table({"team": ["a"] * len(item_keys), "key": item_keys})
    )
    probe_keys = [-1, 0, 7, 250, 250, 495, 999]
    probes_df = spark.createDataFrame(
        pa.table({"team": ["a"] * len(probe_keys) + ["b"], "key": [*probe_keys, 3]})
    )
    item_positions_df, probe_positions_df = ordering.compute_probe_positions(
        items_df, probes_df, ["team"], ["key"]
    )
    assert collect_sorted_tuples(item_positions_df, "position", "key") == list(
        enumerate(item_keys)
    )
    assert collect_sorted_tuples(probe_positions_df) == [
        *(("a", key, bisect_left(item_keys, key)) for key in probe_keys),
        ("b", 3, 0),
    ]


def test_percentiles_select_by_index_without_interpolation(spark):
    values_by_team = {
        "one": [7.5],
        "twenty": [float(n) for n in range(20)],
        "ties": [1.0] * 96 + [2.0] * 4,
    }
    rows = [
        {"team": team, "value": value}
        for team, values in values_by_team.items()
        for value in values
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    assert collect_sorted_tuples(
        ordering.compute_percentiles(df, ["team"], "value", [50, 95, 99])
    ) == [
        ("one", 7.5, 7.5, 7.5),
        ("ties", 1.0, 1.0, 2.0),
        ("twenty", 10.0, 19.0, 19.0),
    ]
