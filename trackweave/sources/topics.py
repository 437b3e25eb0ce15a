"""The sensor message topic, backed by Kafka or by a folder that emulates it."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trackweave.operators.frames import repartition_and_sort, derive, to_named_columns
from trackweave.operators.ordered import with_preceding_aggregates
from trackweave.schemas import TABLE_SCHEMAS
from trackweave.sources.folders import ANY_FILE_AGE, Folder
from trackweave.sources.scratch import materialize
from trackweave.sources.versioned import VersionedTable

DEFAULT_TOPIC = "sensor-data"
MESSAGE_ID = ("partition_id", "msg_offset")

StartingOffsets = Literal["earliest", "latest"]

_KAFKA_SCHEME = "kafka://"
_LOG_APPEND_TIME = 1


def open_topic(source: str, name: str = DEFAULT_TOPIC) -> KafkaTopic | FolderTopic:
    """Open the topic at ``source``: either ``kafka://host:port[,host:port]`` or a folder path."""
    if source.startswith(_KAFKA_SCHEME):
        return KafkaTopic(source.removeprefix(_KAFKA_SCHEME), name)
    return FolderTopic(source, name)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str = DEFAULT_TOPIC
    batch_messages: int = 5_000_000

    def read_stream(
        self, spark: SparkSession, start: StartingOffsets, checkpoint: str
    ) -> DataFrame:
        """Stream the topic's messages. ``start`` is ignored once the query has a checkpoint."""
        reader = spark.readStream.format("kafka").options(**self.read_options(start))
        return from_kafka(reader.load())

    def read_options(self, start: StartingOffsets) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(self.batch_messages),
        }

    def publish(self, lines: DataFrame) -> None:
        """Publish log lines in order, keyed by ``log_id``. Task retries can produce duplicates."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        to_kafka(lines).write.format("kafka").options(**options).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Each partition's offsets increase across deliveries."""

    path: str
    name: str = DEFAULT_TOPIC
    partitions: int = 64

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        return self._messages(spark, spark.read)

    def read_stream(
        self, spark: SparkSession, start: StartingOffsets, checkpoint: str
    ) -> DataFrame:
        """Stream the topic's messages. A first ``latest`` start saves its offsets for restarts."""
        messages = self._messages(spark, spark.readStream.options(**ANY_FILE_AGE))
        start_offsets = VersionedTable(spark, f"{checkpoint}/start_offsets")
        if start == "latest" and set(Folder(spark, checkpoint).names()) <= {
            "start_offsets"
        }:
            start_offsets.replace(self._end_offsets(spark), label="first start")
        if not start_offsets.exists():
            return messages
        return (
            messages.join(start_offsets.read(), "partition_id", "left")
            .filter("last_offset IS NULL OR msg_offset > last_offset")
            .select(messages.columns)
        )

    def publish(self, lines: DataFrame) -> None:
        """Append log lines in order, keyed by ``log_id``, as one atomic delivery."""
        spark = lines.sparkSession
        # Each log gets a contiguous offset range, so the running total is over logs, not lines.
        line_counts = materialize(
            lines.groupBy("log_id").agg(*to_named_columns(n_lines="count(*)"))
        )
        log_offsets = with_preceding_aggregates(
            derive(
                line_counts, partition_id=f"pmod(xxhash64(log_id), {self.partitions})"
            ),
            ["partition_id"],
            ["log_id"],
            block="shiftright(log_id, 20)",
            total={"lines_before": "n_lines"},
        ).join(self._end_offsets(spark), "partition_id", "left")
        lines_with_offsets = lines.join(log_offsets, "log_id").withColumn(
            "topic", lit(self.name)
        )
        messages = lines_with_offsets.selectExpr(
            "binary(string(log_id)) AS msg_key",
            "binary(line) AS msg_value",
            "topic",
            "partition_id",
            "coalesce(last_offset + 1, 0) + lines_before + seq AS msg_offset",
            "current_timestamp() AS broker_ts",
            f"{_LOG_APPEND_TIME} AS ts_type",
        )
        Folder(spark, self.path).deliver(messages, uuid.uuid4().hex)

    def _messages(self, spark: SparkSession, reader) -> DataFrame:
        Folder(spark, self.path).create()
        reader = reader.schema(TABLE_SCHEMAS["sensor_messages"]).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.path).filter(col("topic") == self.name)

    def _end_offsets(self, spark: SparkSession) -> DataFrame:
        by_partition = self.read(spark).groupBy("partition_id")
        return by_partition.agg(*to_named_columns(last_offset="max(msg_offset)"))


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the ``sensor_messages`` schema."""
    return records.selectExpr(
        "key AS msg_key",
        "value AS msg_value",
        "topic",
        "bigint(partition) AS partition_id",
        "offset AS msg_offset",
        "timestamp AS broker_ts",
        "timestampType AS ts_type",
    )


def to_kafka(lines: DataFrame) -> DataFrame:
    """Convert lines to Kafka sink rows, partitioned by log as Kafka only orders per producer."""
    ordered = repartition_and_sort(lines, ["log_id"], ["seq"])
    return ordered.selectExpr("binary(string(log_id)) AS key", "binary(line) AS value")
