"""Replay taxi-trip files into exactly-once ledgers, raise alerts and report on both."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from tripledger import plans
from tripledger.errors import InvalidArgument, TripLedgerError, UnusableSource
from tripledger.jobs import (
    admin,
    audit,
    intake,
    landing,
    lineage,
    recovery,
    replay,
    totals,
    triage,
)
from tripledger.model import ALERTS_GROUP, ANALYTICS_GROUP, CONSUMER_OFFSETS
from tripledger.operators import lag, log_admin
from tripledger.session import build_session
from tripledger.sources.event_log import EventLog
from tripledger.sources.kafka import KafkaLog
from tripledger.sources.reports import write_report
from tripledger.sources.store import Store
from tripledger.sources.trip_files import TripFiles
from tripledger.sources.zone_lookup import load_zone_lookup
from tripledger.streaming.alerting import AlertConsumer
from tripledger.streaming.analytics import AnalyticsConsumer
from tripledger.streaming.consumer import Consumer
from tripledger.streaming.resume import filter_from_offsets

KAFKA_SCHEME = "kafka://"

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def get_named_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `plans` that take `spark` and `data_dir`, keyed by name."""
    named_plans = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_plan_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_plan_signature
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                named_plans[name] = function
    return named_plans


def _open_trip_files(spark: SparkSession, args: Namespace) -> TripFiles:
    files = TripFiles.scan(spark, args.files)
    for invalid_file in files.manifest.filter(
        "missing_columns IS NOT NULL"
    ).toLocalIterator():
        print(
            f"skipping {invalid_file.file_name}: it lacks {invalid_file.missing_columns}",
            file=sys.stderr,
        )
    if files.supported().isEmpty():
        raise UnusableSource(f"there is no usable trip file under {args.files}")
    return files


def _zones(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.zones.endswith(".csv"):
        return spark.read.parquet(args.zones)
    if not args.zones_sha256:
        raise InvalidArgument("a CSV zone lookup must be pinned with --zones-sha256")
    return load_zone_lookup(spark, args.zones, args.zones_sha256).zones()


def _open_log(spark: SparkSession, args: Namespace) -> EventLog | KafkaLog:
    if args.log.startswith(KAFKA_SCHEME):
        return KafkaLog(spark, *args.log.removeprefix(KAFKA_SCHEME).split("/", 1))
    return EventLog(spark, args.log)


def _inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report what a replay of each trip file would accept and reject."""
    return intake.inspect(TripFiles.scan(spark, args.files), _zones(spark, args))


def _replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay trip files straight into a store."""
    files = _open_trip_files(spark, args)
    return replay.run_report(
        replay.replay_files(Store(spark, args.store), files, _zones(spark, args))
    )


def _sweep(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay the files of a landing folder that no earlier sweep has taken."""
    return landing.sweep_report(
        landing.sweep(Store(spark, args.store), args.files, _zones(spark, args))
    )


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Open runs for trip files and publish their rows to the log."""
    files = _open_trip_files(spark, args)
    events = files.events(_zones(spark, args))
    file_runs = replay.start_runs(Store(spark, args.store), files.for_catalog())
    _open_log(spark, args).publish(
        replay.join_file_runs(events, file_runs), check=files.verify_unchanged
    )
    return file_runs


def _consume(
    consumer: Consumer, log: EventLog | KafkaLog, interval: str | None
) -> None:
    """Process the backlog in bounded batches, then keep streaming if a trigger `interval` is set."""
    if isinstance(log, EventLog):
        consumer.work_off(log)
    if isinstance(log, KafkaLog) or interval:
        offsets = (
            consumer.store.latest()
            .read(CONSUMER_OFFSETS)
            .filter(col("consumer_group") == consumer.name)
        )
        consumer.start(
            filter_from_offsets(log.stream(), offsets), interval
        ).awaitTermination()


def _consume_analytics(spark: SparkSession, args: Namespace) -> None:
    """Apply the log to the ledgers and hourly totals."""
    consumer = AnalyticsConsumer(
        Store(spark, args.store), args.group or ANALYTICS_GROUP
    )
    _consume(consumer, _open_log(spark, args), args.interval)


def _consume_alerts(spark: SparkSession, args: Namespace) -> None:
    """Check the log's trips against the rules, adding the default rules if they are missing."""
    consumer = AlertConsumer(Store(spark, args.store), args.group or ALERTS_GROUP)
    admin.seed_rules(consumer.store)
    _consume(consumer, _open_log(spark, args), args.interval)


def _complete(spark: SparkSession, args: Namespace) -> DataFrame:
    """Complete the open runs that have an outcome for every row of their trip file."""
    files = _open_trip_files(spark, args).for_catalog()
    return replay.run_report(replay.complete_files(Store(spark, args.store), files))


def _lag(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show how far a consumer group is behind the end of the log."""
    log = _open_log(spark, args)
    offsets = Store(spark, args.store).latest().read(CONSUMER_OFFSETS)
    samples = log_admin.sample_offsets(
        log.bounds(), offsets, args.group or ANALYTICS_GROUP
    )
    return lag.compute_poll_lag(samples, log.topic)


def _dead_letters(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a store's dead letters, newest first, with what the log holds at their positions."""
    return triage.sort_newest_first(
        triage.assess_dead_letter_impact(
            Store(spark, args.store).latest(), _open_log(spark, args).read()
        )
    )


def _lineage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Trace the events of one run, of one dataset, or of the whole store."""
    snapshot = Store(spark, args.store).latest()
    if args.run:
        return lineage.trace_run(snapshot, args.run)
    return (
        lineage.trace_dataset(snapshot, args.dataset)
        if args.dataset
        else lineage.trace(snapshot)
    )


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check a store's hourly totals, run counters, dead letters and alert outcomes."""
    return audit.audit_store(Store(spark, args.store).latest(), args.violations)


def _rebuild_totals(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the hourly totals from the trip ledger."""
    totals.rebuild_totals(Store(spark, args.store))


def _backup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a checksummed backup of a store."""
    backup = recovery.Backup(spark, args.backup)
    backup.write(Store(spark, args.store).latest())
    return backup.table_checksums()


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Verify a backup and restore it into a new store."""
    recovery.Backup(spark, args.backup).restore(Store(spark, args.target))


def _rewind(spark: SparkSession, args: Namespace) -> None:
    """Copy a store into a new one as it stood at some moment."""
    recovery.restore_to_time(
        Store(spark, args.store).latest(), args.to, Store(spark, args.target)
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made queries over a data folder."""
    named_plans = get_named_plans()
    if args.name not in named_plans:
        raise InvalidArgument(
            f"no query is called {args.name}; try {', '.join(sorted(named_plans))}"
        )
    query = named_plans[args.name]
    if not args.keep:
        return query(spark, args.data)
    if "output" not in inspect.signature(query).parameters:
        raise InvalidArgument(f"{args.name} writes nothing that could be kept")
    return query(spark, args.data, output=args.keep)


_OPTIONS = {
    "name": {"help": "the query's name"},
    "--data": {"required": True, "help": "folder with one <table>.parquet per table"},
    "--files": {"required": True, "help": "a Parquet trip file, or a folder of them"},
    "--zones": {"required": True, "help": "the zone lookup, as CSV or Parquet"},
    "--zones-sha256": {
        "action": "append",
        "help": "an accepted checksum of the CSV; repeatable",
    },
    "--store": {"required": True, "help": "the store's root folder"},
    "--target": {"required": True, "help": "root folder for the new store"},
    "--backup": {"required": True, "help": "the backup's root folder"},
    "--log": {
        "required": True,
        "help": f"a folder, or {KAFKA_SCHEME}HOST:PORT[/TOPIC]",
    },
    "--group": {"help": "the consumer group"},
    "--interval": {
        "help": "keep running, e.g. '10 seconds'; without it, stop at the log's end"
    },
    "--to": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "an ISO time with offset",
    },
    "--dataset": {"help": "a dataset's id"},
    "--run": {"help": "a run's id"},
    "--violations": {"required": True, "help": "a new folder for the violations found"},
    "--keep": {
        "help": "where the query puts the tables and reports that it writes on its way"
    },
    "--output": {
        "help": "write the result as JSON to this new folder instead of printing it"
    },
}
_SOURCE_OPTIONS = ("--files", "--zones", "--zones-sha256")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "inspect": (_inspect, [*_SOURCE_OPTIONS, "--output"]),
    "replay": (_replay, [*_SOURCE_OPTIONS, "--store", "--output"]),
    "sweep": (_sweep, [*_SOURCE_OPTIONS, "--store", "--output"]),
    "publish": (_publish, [*_SOURCE_OPTIONS, "--store", "--log", "--output"]),
    "consume-analytics": (
        _consume_analytics,
        ["--store", "--log", "--group", "--interval"],
    ),
    "consume-alerts": (_consume_alerts, ["--store", "--log", "--group", "--interval"]),
    "complete": (_complete, ["--files", "--store", "--output"]),
    "lag": (_lag, ["--store", "--log", "--group", "--output"]),
    "dead-letters": (_dead_letters, ["--store", "--log", "--output"]),
    "lineage": (_lineage, ["--store", "--dataset", "--run", "--output"]),
    "audit": (_audit, ["--store", "--violations", "--output"]),
    "rebuild-totals": (_rebuild_totals, ["--store"]),
    "backup": (_backup, ["--store", "--backup", "--output"]),
    "restore": (_restore, ["--backup", "--target"]),
    "rewind": (_rewind, ["--store", "--to", "--target"]),
    "query": (_query, ["name", "--data", "--keep", "--output"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _print_result(result: DataFrame) -> None:
    json_col = to_json(struct(*sorted(result.columns)), {"ignoreNullFields": "false"})
    for (line,) in result.select(json_col).toLocalIterator():
        print(line)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        result = args.command(build_session(), args)
    except TripLedgerError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        write_report(result, args.output)
    elif result is not None:
        _print_result(result)
    return 0
