from tests.support import settings, collect_sorted_tuples
from tests.volumes import measure_shuffle_bytes, source_rows
from tripledger.jobs import ingest, replay
from tripledger.model import OUTCOMES
from tripledger.operators import normalize
from tripledger.sources.event_log import EventLog


def test_log_record_batch_is_shuffled_once(spark, store, zones, tmp_path):
    source = source_rows(spark, 8000)
    log = EventLog(spark, str(tmp_path / "log"))
    file_runs = replay.start_runs(store, replay.describe_source_files(source))
    log.publish(replay.join_file_runs(normalize.normalize(source, zones), file_runs))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            0
            < measure_shuffle_bytes(
                spark, lambda: ingest.apply_records(store, log.read())
            )
            < 100 * 8000
        )
    assert collect_sorted_tuples(
        store.latest().read(OUTCOMES).groupBy("outcome").count()
    ) == [("ACCEPTED", 8000)]
