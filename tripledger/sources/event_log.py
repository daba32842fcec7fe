"""The event log as a folder on shared storage, for clusters without a message broker."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, lit, pmod, xxhash64

from tripledger.errors import InvalidArgument
from tripledger.execution import write_unsorted
from tripledger.filesystem import Folder
from tripledger.model import PARTITION_COLUMNS, RAW_EVENTS, TOPIC, Table
from tripledger.operators import envelope
from tripledger.operators.keys import adaptive_lookup, union_all
from tripledger.operators.log_admin import partition_bounds
from tripledger.operators.ordering import with_position_no_shuffle
from tripledger.sources.tables import empty_table

DEFAULT_PARTITIONS = 6
SEGMENT_RECORDS = 50_000_000

PARTITION_BOUNDS = Table(
    "partition_bounds",
    key=tuple(PARTITION_COLUMNS),
    columns={**PARTITION_COLUMNS, "first_offset": "bigint", "end_offset": "bigint"},
)


def _segment_name(number: int) -> str:
    return f"segments/{number:010d}"


class SegmentFolder:
    """An append-only directory of segments, each containing any number of Parquet files.

    Each segment is written to a staging path and then renamed into place, so streaming readers see
    complete segments in order. This requires a file system with atomic directory renames, such as HDFS.
    """

    def __init__(self, spark: SparkSession, root: str, table: Table):
        self.spark = spark
        self.table = table
        self._folder = Folder(spark, root)
        self._segments = self._folder.make("segments")
        self.root = self._folder.root

    def count_segments(self) -> int:
        return self._folder.count_numbered(_segment_name)

    def read(self) -> DataFrame:
        """Read all currently published segments as a batch DataFrame."""
        segment_names = map(_segment_name, range(self.count_segments()))
        if paths := list(map(self._folder.path, segment_names)):
            return self.spark.read.schema(self.table.schema).parquet(*paths)
        return empty_table(self.spark, self.table)

    def stream(self) -> DataFrame:
        """Stream from the first segment. Each micro-batch contains all segments added since the previous one."""
        return self.spark.readStream.schema(self.table.schema).parquet(
            self._segments, recursiveFileLookup=True
        )

    def backlog(
        self, start_segment: int, max_bytes: int
    ) -> Iterator[tuple[DataFrame, int]]:
        """Split the segments from `start_segment` onward into streams of at most `max_bytes`.

        A segment larger than `max_bytes` gets its own stream. Yields each stream with the next
        segment number. A consumer can read these streams, and then the full `stream`, using the
        same checkpoint. Spark's built-in batch limits apply per file, so they could end a
        micro-batch partway through a segment, whose files are unordered.
        """
        reader = self.spark.readStream.schema(self.table.schema)
        segment_count = self.count_segments()
        while start_segment < segment_count:
            end_segment = start_segment + 1
            total_bytes = self._folder.size_bytes(_segment_name(start_segment))
            while (
                end_segment < segment_count
                and (
                    total_bytes := total_bytes
                    + self._folder.size_bytes(_segment_name(end_segment))
                )
                <= max_bytes
            ):
                end_segment += 1
            segment_names = ",".join(
                map(_segment_name, range(start_segment, end_segment))
            )
            yield reader.parquet(
                self._folder.path(f"{{{segment_names}}}"), recursiveFileLookup=True
            ), end_segment
            start_segment = end_segment

    def stage(self, df: DataFrame, segment: Column) -> Iterator[str]:
        """Stage rows partitioned by `segment` and return the paths to `release` for segments 0, 1, and so on."""
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        segmented_df = df.select(*self.table.columns, segment.alias("segment"))
        write_unsorted(segmented_df, self._folder.path(staging_dir), ["segment"])
        return (f"{staging_dir}/segment={number}" for number in itertools.count())

    def release(self, staged_path: str) -> None:
        """Publish a staged segment as the latest segment. Do nothing if it has no rows."""
        if self._folder.exists(staged_path):
            self._folder.publish(staged_path, _segment_name(self.count_segments()))

    def append(self, df: DataFrame) -> None:
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        write_unsorted(df.select(*self.table.columns), self._folder.path(staging_dir))
        self.release(staging_dir)


class EventLog(SegmentFolder):
    """A partitioned log of keyed records with consecutive offsets. Supports one producer at a time.

    Each segment references a small table of cumulative offset bounds per partition, so neither
    publishing nor measuring consumer lag scans existing records.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        topic: str = TOPIC,
        partitions: int = DEFAULT_PARTITIONS,
        segment_records: int = SEGMENT_RECORDS,
    ):
        if not topic.strip() or not 1 <= partitions <= segment_records:
            raise InvalidArgument(
                "a log needs a topic, at least one partition, and room for each in a segment"
            )
        super().__init__(spark, root, RAW_EVENTS)
        self.topic = topic
        self.partitions = partitions
        self._segment_offsets = segment_records // partitions

    def bounds(self) -> DataFrame:
        """Return each partition's `first_offset` and `end_offset` (the next offset to be written)."""
        if not (segment_count := self.count_segments()):
            return empty_table(self.spark, PARTITION_BOUNDS)
        bounds_path = self._folder.read_text(
            f"{_segment_name(segment_count - 1)}/_bounds"
        )
        return self.spark.read.schema(PARTITION_BOUNDS.schema).parquet(
            self._folder.path(bounds_path)
        )

    def release(self, staged_path: str) -> None:
        if self._folder.exists(staged_path):
            segment_bounds = partition_bounds(
                self.spark.read.schema(self.table.schema).parquet(
                    self._folder.path(staged_path)
                )
            )
            bounds_aggs = expr("min(first_offset) AS first_offset"), expr(
                "max(end_offset) AS end_offset"
            )
            bounds_path = f"bounds/{uuid.uuid4().hex}"
            union_all([self.bounds(), segment_bounds]).groupBy(*PARTITION_COLUMNS).agg(
                *bounds_aggs
            ).write.parquet(self._folder.path(bounds_path))
            self._folder.publish_text(f"{staged_path}/_bounds", bounds_path)
        super().release(staged_path)

    def publish(
        self,
        events: DataFrame,
        order: Sequence[str] = (),
        check: Callable[[], None] | None = None,
    ) -> None:
        """Append events as envelopes keyed by event ID, in segments of consecutive offsets.

        Records with the same key go to the same partition, ordered by the `order` columns, which
        should have low cardinality (such as a run's `turn`). Input order is otherwise preserved, so
        records from the same source file compress well. `check` runs before any record becomes
        visible and can abort the entire publish by raising an exception.
        """
        partition_id = pmod(xxhash64("event_id"), lit(self.partitions))
        selected_columns = [
            name for name in events.columns if name in (*envelope.EVENT_COLUMNS, *order)
        ]
        events_with_partition = events.select(
            *selected_columns, partition_id.alias("partition_id")
        )
        events_with_position = with_position_no_shuffle(
            events_with_partition, ["partition_id"], order
        ).withColumn("topic", lit(self.topic))
        events_with_offset = adaptive_lookup(
            events_with_position, self.bounds(), PARTITION_COLUMNS
        ).withColumns(
            {
                "offset_id": expr("coalesce(end_offset, 0) + position"),
                "published_at": current_timestamp(),
            }
        )
        staged_paths = self.stage(
            envelope.encode(events_with_offset),
            expr(f"position DIV {self._segment_offsets}"),
        )
        if check:
            check()
        for staged_path in itertools.takewhile(self._folder.exists, staged_paths):
            self.release(staged_path)
