"""Kafka-backed event log. Requires Spark's `spark-sql-kafka` connector on the classpath."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripledger.model import TOPIC
from tripledger.operators import envelope
from tripledger.operators.log_admin import partition_bounds


def to_log_records(messages: DataFrame) -> DataFrame:
    """Map Kafka connector rows to the log record schema that consumers expect."""
    return messages.selectExpr(
        "topic",
        "bigint(partition) AS partition_id",
        "offset AS offset_id",
        "string(key) AS message_key",
        "value AS payload",
        "timestamp AS published_at",
    )


def to_kafka_messages(events: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Encode events as Kafka `key` and `value` columns.

    If `order_by` is given, a single task sends all messages for each key in that order.
    """
    if order_by:
        events = events.repartition("event_id").sortWithinPartitions(*order_by)
    return envelope.encode(events).selectExpr("message_key AS key", "payload AS value")


class KafkaLog:
    """A Kafka topic exposing the `EventLog` interface: `publish`, `read`, `bounds` and `stream`."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC):
        self.spark = spark
        self.topic = topic
        self._options = {"kafka.bootstrap.servers": bootstrap_servers}

    def publish(
        self,
        events: DataFrame,
        order_by: Sequence[str] = (),
        check: Callable[[], None] | None = None,
    ) -> None:
        if check:
            check()
        writer = (
            to_kafka_messages(events, order_by)
            .write.format("kafka")
            .option("kafka.acks", "all")
        )
        writer.save(topic=self.topic, **self._options)

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka")
        return to_log_records(reader.load(subscribe=self.topic, **self._options))

    def bounds(self) -> DataFrame:
        """Return the offset bounds of each partition.

        This scans the topic because the connector only exposes offsets alongside their records.
        """
        return partition_bounds(self.read())

    def stream(self, max_records_per_batch: int = 10_000_000) -> DataFrame:
        messages = self.spark.readStream.format("kafka").load(
            subscribe=self.topic,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=max_records_per_batch,
            **self._options,
        )
        return to_log_records(messages)
