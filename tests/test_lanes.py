from pyspark.sql.functions import broadcast

from tests.support import settings, collect_sorted_tuples
from tests.volumes import measure_shuffle_bytes, source_rows
from tripledger.jobs import replay
from tripledger.model import OUTCOMES
from tripledger.operators import lanes, normalize


def test_bucketing_splits_large_dataset_and_preserves_ids(spark, zones, monkeypatch):
    monkeypatch.setattr(lanes, "LANE_ROWS", 100)
    id_expr = "CASE source_row_number WHEN 1 THEN NULL WHEN 2 THEN upper(event_id) WHEN 3 THEN 'x' ELSE event_id END"
    events = normalize.normalize(source_rows(spark, 2000, files=1), zones).selectExpr(
        "'d' AS dataset_id",
        f"{id_expr} AS event_id",
        "source_sha256",
        "nullif(source_row_number, 4) source_row_number",
    )
    bucketed = lanes.EventBucketing.measure(events).deal(events)
    assert collect_sorted_tuples(bucketed, *events.columns) == collect_sorted_tuples(
        events
    )
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                bucketed.groupBy(lanes.BUCKET_COLUMN).count()
            )
        )
        <= 100
    )


def test_resumed_delivery_shuffles_events_once(spark, store, zones):
    source = source_rows(spark, 12_000)
    events = normalize.normalize(source, broadcast(zones))
    file_runs = replay.start_runs(store, replay.describe_source_files(source))
    replay.commit_events(store, events.filter("source_row_number < 1000"), file_runs)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            0
            < measure_shuffle_bytes(
                spark, lambda: replay.commit_events(store, events, file_runs)
            )
            < 100 * 12_000
        )
    assert collect_sorted_tuples(
        store.latest().read(OUTCOMES).groupBy("outcome").count()
    ) == [("ACCEPTED", 12_000)]
