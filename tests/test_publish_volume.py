from pyspark.sql.functions import lit

from tests.support import records
from tests.volumes import measure_shuffle_bytes, source_rows
from tripledger.operators import normalize
from tripledger.sources.event_log import EventLog


def test_publish_orders_equal_keys_without_shuffling_records(spark, zones, tmp_path):
    events_df = normalize.normalize(source_rows(spark, 4000), zones).withColumn(
        "dataset_id", lit("d")
    )
    two_runs_df = events_df.selectExpr("*", "explode(array(2, 1)) AS turn").selectExpr(
        "*", "'run-' || turn AS run_id"
    )
    log = EventLog(spark, str(tmp_path / "log"))
    assert (
        measure_shuffle_bytes(spark, lambda: log.publish(two_runs_df, ["turn"]))
        < 10 * 8000
    )

    published_records = records(log.read(), "partition_id", "offset_id")
    assert len(published_records) == 8000
    next_offsets, seen_keys = {}, set()
    for record in published_records:
        assert record["offset_id"] == next_offsets.get(record["partition_id"], 0)
        assert (b"run-2" in record["payload"]) == (record["message_key"] in seen_keys)
        next_offsets[record["partition_id"]] = record["offset_id"] + 1
        seen_keys.add(record["message_key"])
