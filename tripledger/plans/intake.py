"""Source trip file ingestion: normalization, data quality profiling, batching and sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from tripledger.execution import new_work_dir
from tripledger.model import QUARANTINE, SOURCE_TRIPS, TRIP_VALUE_COLUMNS, ZONES
from tripledger.operators import inspection, normalize
from tripledger.sources.reports import write_apart, write_report
from tripledger.sources.store import open_working_store
from tripledger.sources.tables import read_source_rows, read_table, stream_table
from tripledger.streaming.live_totals import ARRIVAL_TOTALS, SourceArrivalConsumer


def read_source_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_source_rows(spark, data_dir), read_table(spark, data_dir, ZONES)


def load_source_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the source rows and normalize each into a trip or rejection event."""
    source, zones = read_source_and_zones(spark, data_dir)
    return normalize.normalize(normalize.deduplicate_source_rows(source), zones)


def normalize_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each source row with its event id and either canonical values or a rejection reason.

    Also writes trips and rejections as separate outputs.
    """
    events = write_apart(
        load_source_events(spark, data_dir),
        "kind",
        output or new_work_dir(spark, "events"),
    )
    return events.select(
        "source_sha256",
        "event_id",
        "reason_code",
        "source_row_number",
        *TRIP_VALUE_COLUMNS,
    )


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rejected source rows with their reason code and error detail."""
    rejected = normalize.select_rejected_events(load_source_events(spark, data_dir))
    return (
        open_working_store(spark, root=output)
        .latest()
        .commit({QUARANTINE: rejected})
        .read(QUARANTINE)
    )


def inspect_source_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report per file how many rows a replay would accept and reject, with counts by rejection reason."""
    report = inspection.build_inspection_report(load_source_events(spark, data_dir))
    saved_report = write_report(report, output or new_work_dir(spark, "inspection"))
    return saved_report.withColumn("rejection_counts", to_json("rejection_counts"))


def source_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all validation errors by file and type, not just the first error in each row."""
    source, zones = read_source_and_zones(spark, data_dir)
    return inspection.build_quality_profile(
        normalize.deduplicate_source_rows(source), zones
    )


def plan_replay_batches(
    spark: SparkSession, data_dir: str, batch_size: int = inspection.MAX_BATCH_SIZE
) -> DataFrame:
    """Plan the replay of each file in batches of at most `batch_size` rows."""
    return inspection.build_delivery_batches(
        *read_source_and_zones(spark, data_dir), batch_size
    )


def write_source_samples(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (1_000, 10_000),
    output: str | None = None,
) -> DataFrame:
    """Write the first rows of each file as samples for test replays and return a summary."""
    samples = inspection.take_first_rows_per_file(
        read_source_rows(spark, data_dir), sizes
    )
    saved_samples = write_apart(
        samples, "slice_size", output or new_work_dir(spark, "slices")
    )
    return inspection.summarize_slices(saved_samples)


def stream_source_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update hourly zone totals across all files as source rows arrive."""
    consumer = SourceArrivalConsumer(
        open_working_store(spark, root=output), read_table(spark, data_dir, ZONES)
    )
    return consumer.drain(stream_table(spark, data_dir, SOURCE_TRIPS)).read(
        ARRIVAL_TOTALS
    )
