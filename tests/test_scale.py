"""Scalability tests that use small inputs to check skew handling, join strategies and scan pruning."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests.samples import at, dataset, log_records, make_rule, run, trip_envelope
from tests.support import settings, collect_sorted_tuples
from tripledger import execution
from tripledger.api.ledgers import Ledgers
from tripledger.errors import InvalidArgument
from tripledger.jobs import ingest, lineage, totals
from tripledger.model import DATASETS, OUTCOMES, RAW_EVENTS, RULES, RUNS, TRIPS
from tripledger.operators import envelope, keys, log_admin, ordering, rules
from tripledger.operators.dashboard import TimeRange
from tripledger.plans import alerting, intake, operations, reading
from tripledger.sources import store as store_module
from tripledger.sources.tables import create_literal_table, read_table

# Make Spark plan kilobyte-sized inputs as it would gigabyte-sized ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}
ROWS = 900_000


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(ROWS, numPartitions=16).withColumn(
            "key", expr("if(id % 3 = 0, 0, id % 1000)")
        )


def largest_task_share(df, required_column):
    """Return the fraction of rows in the largest partition.

    The count references `id` and `required_column` so that Spark does not prune every column.
    """
    sizes_df = df.groupBy(spark_partition_id()).agg(
        expr(f"count_if(id + {required_column} >= 0) AS size")
    )
    max_rows, total_rows = sizes_df.select(F.max("size"), F.sum("size")).first()
    assert total_rows == ROWS
    return max_rows / total_rows


def get_query_plan(df, capsys):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        df.explain()
    return capsys.readouterr().out


def test_lookup_splits_hot_key_unlike_plain_join(skewed):
    min_ids_df = skewed.groupBy("key").agg(F.min("id").alias("first"))
    assert largest_task_share(skewed.join(min_ids_df, "key"), "first") > 1 / 3
    assert largest_task_share(keys.lookup(skewed, min_ids_df, ["key"]), "first") < 0.1


def test_adaptive_lookup_salts_hot_key_when_too_large_to_broadcast(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 0)
    lookup_df = spark.range(1000).selectExpr("int(id) AS key", "id AS name")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            largest_task_share(keys.lookup(skewed, lookup_df, ["key"], "inner"), "name")
            > 1 / 3
        )
        assert (
            largest_task_share(
                keys.adaptive_lookup(skewed, lookup_df, ["key"], "inner"), "name"
            )
            < 0.1
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookup_matches_unsalted_lookup(spark, how):
    left_df = spark.range(300, numPartitions=2).selectExpr(
        "id DIV 2 AS salt",
        "if(id % 3 = 0, 1, nullif(id % 40, 0)) AS key",
        "map(1, id) AS extra",
    )
    right_df = spark.range(40, numPartitions=1).selectExpr(
        "nullif(id % 30, 0) AS key", "id AS count"
    )
    salted_df, unsalted_df = (
        join(left_df, right_df, ["key"], how)
        for join in (keys.salted_lookup, keys.lookup)
    )
    assert salted_df.dtypes == unsalted_df.dtypes
    assert collect_sorted_tuples(salted_df.drop("extra")) == collect_sorted_tuples(
        unsalted_df.drop("extra")
    )
    assert keys.salted_lookup(left_df.limit(0), right_df, ["key"], how).isEmpty()


@pytest.mark.parametrize("by_value", [True, False])
def test_ranking_distributes_skewed_group_across_partitions(skewed, by_value):
    ranked_df = ordering.with_position(
        skewed, ["key"], ["id"], ordering.integer_blocks("id") if by_value else None
    )
    assert largest_task_share(ranked_df, "position") < 0.15


def test_first_per_key_applies_group_limit_before_shuffle(skewed, capsys):
    pre_shuffle_plan = get_query_plan(
        keys.first_per_key(skewed, ["key"], ["id"]), capsys
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_prefilter_pushes_small_batch_keys_down_to_ledger_scan(spark, data_dir, capsys):
    trips_df = read_table(spark, data_dir, TRIPS)
    batch_df = execution.checkpoint(trips_df.orderBy("event_id").limit(5))
    filtered_df = keys.prefilter_by_batch_keys(trips_df, batch_df, TRIPS.key)
    plan = get_query_plan(filtered_df, capsys)
    assert "In(dataset_id" in plan and "Exchange hashpartitioning" not in plan
    assert filtered_df.count() == 5


def test_prefilter_matches_large_batch_without_broadcast(
    spark, data_dir, monkeypatch, capsys
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_HASHES", 3)
    trips_df = read_table(spark, data_dir, TRIPS)
    batch_df = execution.checkpoint(trips_df.orderBy("event_id").limit(5))
    filtered_df = keys.prefilter_by_batch_keys(trips_df, batch_df, TRIPS.key)
    assert "Broadcast" not in get_query_plan(filtered_df, capsys)
    assert batch_df.exceptAll(filtered_df).isEmpty()


@pytest.mark.parametrize("fits", [True, False])
def test_adaptive_lookup_broadcasts_only_within_size_limit(
    skewed, monkeypatch, capsys, fits
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 32_000 if fits else 31_999)
    joined_df = keys.adaptive_lookup(
        skewed, skewed.groupBy("key").agg(F.min("id").alias("first")), ["key"]
    )
    assert ("Broadcast" in get_query_plan(joined_df, capsys)) == fits
    assert largest_task_share(joined_df, "first") < 0.1


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_evaluates_each_rule_once_per_trip_without_skew(
    spark, skewed, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", broadcast_bytes)
    trip_exprs = "id AS fare_cents", "id AS distance_milli_miles"
    trip_exprs += "timestamp(0) AS pickup_at", "timestamp(id) AS dropoff_at"
    rules_df = create_literal_table(
        spark,
        RULES,
        [make_rule(kind.name, kind=kind.name) for kind in rules.RULE_KINDS],
    )
    evaluated_df = rules.evaluate_rules(
        skewed.filter("id % 3 = 0").selectExpr("id", *trip_exprs),
        rules.with_thresholds(rules_df),
    )
    assert largest_task_share(evaluated_df, "threshold") < 0.15


def test_counts_records_from_many_offsets_without_join(spark, skewed, capsys):
    partition_exprs = "'t' AS topic", "0L AS partition_id"
    records_df = skewed.selectExpr(*partition_exprs, "id AS offset_id", "2 AS size")
    start_offsets_df = spark.range(0, ROWS + 1, 100).selectExpr(
        *partition_exprs, "id AS offset_id"
    )
    counts_df = log_admin.count_records_from_offsets(records_df, start_offsets_df)
    assert "Join" not in get_query_plan(counts_df, capsys)
    assert collect_sorted_tuples(counts_df, "offset_id", "records", "bytes") == [
        (n, ROWS - n, 2 * (ROWS - n)) for n in range(0, ROWS + 1, 100)
    ]


def test_single_dataset_operations_scan_small_fraction_of_store(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "SMALL_TABLE_BYTES", 100_000)
    dataset_ids = [f"{i:08d}-0000-0000-0000-000000000000" for i in range(200)]
    ledger_df = spark.range(600_000).selectExpr(
        f"format_string('%08d{dataset_ids[0][8:]}', id % 200) AS dataset_id",
        "dataset_id AS run_id",
        "sha2(string(id), 256) AS event_id",
        "'ACCEPTED' AS outcome",
        "NULL AS reason_code",
        *(
            f"abs(hash(id, '{name}')) AS {name}"
            for name, dtype in TRIPS.columns.items()
            if dtype != "string"
        ),
        "ingested_at AS recorded_at",
    )
    catalog = {
        DATASETS: create_literal_table(
            spark, DATASETS, list(map(dataset, dataset_ids))
        ),
        RUNS: create_literal_table(
            spark,
            RUNS,
            [run(dataset_id, dataset_id=dataset_id) for dataset_id in dataset_ids],
        ),
    }
    store.latest().commit({TRIPS: ledger_df, OUTCOMES: ledger_df, **catalog})
    table_bytes = {
        name: sum(folders.values())
        for name, folders in totals.rebuild_totals(store).folders.items()
    }

    def measure_bytes_read(action):
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
                "file"
            )
        )
        bytes_before = statistics.getLong("bytesRead")
        # Disable vectored reads because Hadoop does not count them in bytesRead.
        with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
            action()
        return statistics.getLong("bytesRead") - bytes_before

    batch_df = create_literal_table(
        spark,
        RAW_EVENTS,
        log_records([trip_envelope(7, DatasetID=dataset_ids[7], RunID=dataset_ids[7])]),
    )
    assert (
        measure_bytes_read(
            lambda: store.latest().read(TRIPS).selectExpr("max(hash(*))").first()
        )
        > 0.9 * table_bytes[TRIPS.name]
    )
    assert measure_bytes_read(
        lambda: ingest.apply_records(store, batch_df)
    ) < 0.1 * sum(table_bytes.values())
    assert measure_bytes_read(
        lambda: lineage.trace_run(store.latest(), dataset_ids[7]).collect()
    ) < 0.1 * sum(table_bytes.values())
    assert (
        measure_bytes_read(
            lambda: Ledgers(store).zone_hourly(
                dataset_ids[7], TimeRange(at(), at(days=300))
            )
        )
        < 0.1 * table_bytes["hourly_zone_stats"]
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir, capsys):
    plan = get_query_plan(intake.load_source_events(spark, data_dir), capsys)
    assert "fare_amount" in plan and "meter_note" not in plan
    plan = get_query_plan(reading.dashboard_summary(spark, data_dir), capsys)
    assert "GreaterThanOrEqual(pickup_at" in plan and "event_id" not in plan


def test_filters_do_not_duplicate_payload_parsing(spark, data_dir, capsys):
    records_df = read_table(spark, data_dir, RAW_EVENTS)
    filtered_plan = get_query_plan(envelope.decode_valid_trips(records_df), capsys)
    unfiltered_plan = get_query_plan(envelope.decode(records_df), capsys)
    assert filtered_plan.count("from_json(") == unfiltered_plan.count("from_json(") > 0


@pytest.mark.parametrize(
    "query",
    [
        alerting.rule_backtest,
        operations.log_retention_expiry,
        reading.range_totals_requests,
    ],
)
def test_queries_avoid_nested_loop_and_cross_joins(spark, data_dir, capsys, query):
    plan = get_query_plan(query(spark, data_dir), capsys)
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan


def test_work_dirs_use_shared_storage_and_require_it_on_cluster(spark, monkeypatch):
    shared_dir = spark.conf.get(execution.SHARED_FOLDER_SETTING)
    assert execution.new_work_dir(spark, "test").startswith(f"{shared_dir}/")

    monkeypatch.setattr(
        execution, "SHARED_FOLDER_SETTING", "spark.setting.that.is.unset"
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(InvalidArgument, match="shared storage"):
        execution.new_work_dir(spark, "test")
