import json

import pytest

from tests.samples import digest, make_sample_trips, source_values, write_trip_file
from tests.support import collect_sorted_tuples
from tripledger import cli
from tripledger.model import ALERTS, HOURLY_TOTALS, TRIPS
from tripledger.sources.store import Store

ZONE_CSV = "LocationID,Borough,Zone,service_zone\n" + "".join(
    f"{zone},,,\n" for zone in range(1, 21)
)


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a CLI runner that expands `@name` to a path under `tmp_path` and parses the JSON Lines output."""
    write_trip_file(
        tmp_path / "in" / "trips.parquet",
        [*make_sample_trips(), source_values(fare_amount="150")],
    )
    (tmp_path / "zones.csv").write_text(ZONE_CSV)

    def run_cli(line, status=0):
        line = line.replace(
            "SOURCE",
            f"--files @in --zones @zones.csv --zones-sha256 {digest(ZONE_CSV)}",
        )
        assert (
            cli.main([arg.replace("@", f"{tmp_path}/") for arg in line.split()])
            == status
        )
        return [
            json.loads(output_line)
            for output_line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


def test_direct_replay_then_backup_and_restore(spark, command, tmp_path):
    [inspect_report] = command("inspect SOURCE")
    assert list(inspect_report) == sorted(inspect_report)
    assert inspect_report["rejection_counts"] == {
        "INVALID_DISTANCE": 5,
        "INVALID_PICKUP_ZONE": 5,
    }
    [report] = command("replay SOURCE --store @core")
    assert (report["state"], report["accepted_count"], report["trip_count"]) == (
        "COMPLETED",
        91,
        91,
    )

    assert len(command("backup --store @core --backup @backup")) == 8
    command("restore --backup @backup --target @copy")
    command("rebuild-totals --store @copy")
    command("rewind --store @copy --to 2020-01-01T00:00:00Z --target @past")
    live, restored, rewound = (
        Store(spark, str(tmp_path / name)).latest() for name in ("core", "copy", "past")
    )
    assert collect_sorted_tuples(restored.read(HOURLY_TOTALS)) == collect_sorted_tuples(
        live.read(HOURLY_TOTALS)
    )
    assert rewound.read(TRIPS).isEmpty()


def test_replay_via_event_log(spark, command, tmp_path):
    def poll_lag_and_state():
        [lag_report], [report] = command("lag --store @core --log @log"), command(
            complete_command
        )
        return lag_report["total_lag"], report["state"]

    complete_command = "complete --files @in --store @core"
    command("publish SOURCE --store @core --log @log")
    assert poll_lag_and_state() == (101, "RUNNING")
    command("consume-analytics --store @core --log @log")
    assert poll_lag_and_state() == (0, "COMPLETED")
    command("consume-alerts --store @alerts --log @log")
    alerts = Store(spark, str(tmp_path / "alerts")).latest().read(ALERTS)
    assert collect_sorted_tuples(alerts, "rule_id") == [("high_fare",)]
    assert command("dead-letters --store @core --log @log") == []


def test_audit_and_lineage_after_sweep(command):
    [report] = command("sweep SOURCE --store @core")
    assert (report["result"], report["trip_count"]) == ("CREATED", 91)
    assert [
        check["violations"]
        for check in command("audit --store @core --violations @found")
    ] == [0] * 4
    assert len(command("lineage --store @core")) == 101


def test_query_prints_all_result_rows(command, data_dir, duck):
    [(alert_count,)] = duck.sql("SELECT count(*) FROM alerts").fetchall()
    assert (
        len(command(f"query alert_pages --data {data_dir}")) >= 4 * alert_count > 1000
    )


def test_named_query_writes_output_and_errors_set_exit_status(
    spark, command, data_dir, tmp_path
):
    command(f"query rule_catalog --data {data_dir} --output @report")
    assert spark.read.json(str(tmp_path / "report")).count() == 16
    command(f"query nothing --data {data_dir}", status=1)
    command(f"query rule_catalog --data {data_dir} --keep @nothing", status=1)
    command("inspect --files @in --zones @zones.csv", status=1)
    write_trip_file(tmp_path / "other.parquet", [{"trip_distance": 1.0}])
    command("complete --files @other.parquet --store @core", status=1)


def test_query_resumes_from_persisted_tables(command, data_dir):
    seed_command = f"query rule_seed_defaults --data {data_dir} --keep @rules"
    first = command(seed_command)
    second = command(seed_command)
    assert len(first) == len(second)
    assert any(rule["is_new"] for rule in first) and not any(
        rule["is_new"] for rule in second
    )
