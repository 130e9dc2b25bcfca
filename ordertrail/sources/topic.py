"""The order topic, backed by Kafka or emulated with a folder of Parquet files.

Both backends use `schemas.MESSAGE_SCHEMA`, so every streaming job can run on either.
"""

import json
from contextlib import closing
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    encode,
    get,
    lit,
    pmod,
    xxhash64,
)

from ordertrail.folders import Folder
from ordertrail.operators.frames import count_by
from ordertrail.operators.ranking import first_per_key
from ordertrail.operators.sequence import number_rows
from ordertrail.schemas import INT, MESSAGE_SCHEMA, STRING
from ordertrail.session import run_concurrently, parquet_settings, configure_session
from ordertrail.sources.file_stream import read_parquet_stream
from ordertrail.sources.parquet import repartition_if_needed

DEFAULT_PARTITIONS = 3

# Offset comes first because sorting is fastest with a high-cardinality leading column.
POSITION_KEY = ["msg_offset", "msg_partition"]

_DATA_FILE_GLOB = "[^_.]*"


@dataclass(frozen=True)
class OutgoingMessages:
    """Messages to send, one per row, sorted by the `order` columns.

    Key and value are evaluated after sorting to avoid shuffling serialized JSON.
    """

    rows: DataFrame
    key: Column
    value: Column
    order: list[str]

    def routed(self, partitions: int) -> DataFrame:
        """Assign each row a `msg_partition` by hashing its key."""
        partition = pmod(xxhash64(self.key), lit(partitions)).cast(INT)
        return self.rows.withColumn("msg_partition", partition)


class Topic(Protocol):
    """Interface for reading from and writing to a topic."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self) -> DataFrame:
        """Stream from the earliest offset. Each micro-batch consumes all available messages."""

    def exists(self) -> bool:
        """Return whether the topic can be read."""

    def for_parsing(self, messages: DataFrame) -> DataFrame:
        """Ensure messages from `read` or `stream` have enough partitions to parse on all cores."""

    def send(self, messages: OutgoingMessages) -> int:
        """Append the messages and return the number sent."""


def open_topic(
    spark: SparkSession, location: str, partitions: int | None = None
) -> Topic:
    """The topic at `kafka://servers/name`, or `order_messages.parquet` in the given folder.

    Unless told how many `partitions` to send to, it uses all that a Kafka topic has, or three.
    """
    configure_session(spark)
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(spark, url.netloc, url.path.strip("/"), partitions)
    path = f"{location}/order_messages.parquet"
    return FolderTopic(spark, path, partitions or DEFAULT_PARTITIONS)


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. Message order is defined by columns, not file modification times."""

    spark: SparkSession
    path: str
    partitions: int = DEFAULT_PARTITIONS

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(self) -> DataFrame:
        return read_parquet_stream(self.spark, self.path, MESSAGE_SCHEMA)

    def exists(self) -> bool:
        return Folder(self.spark, self.path).has(".")

    def for_parsing(self, messages: DataFrame) -> DataFrame:
        return repartition_if_needed(messages, self.path)

    def send(self, messages: OutgoingMessages) -> int:
        routed = messages.routed(self.partitions)
        numbered = number_rows(routed, messages.order, "_position", per="msg_partition")
        offsets = self.next_offsets()
        base_offsets = lit(
            [offsets.get(partition, 0) for partition in range(self.partitions)]
        )
        message_cols = {
            "msg_key": messages.key,
            "msg_value": messages.value,
            "msg_offset": col("_position") + get(base_offsets, "msg_partition"),
            "appended_at": current_timestamp(),
        }
        sent_count, counts = run_concurrently(
            self.spark,
            lambda: self.append(numbered.withColumns(message_cols)),
            lambda: count_by(numbered, "msg_partition"),
        )
        self._save_offsets(
            offsets
            | {
                partition: offsets.get(partition, 0) + n
                for partition, n in counts.items()
            }
        )
        return sent_count

    def append(self, messages: DataFrame) -> int:
        """Append messages that already have a partition and offset, and return the count."""
        observed, observation = _observe_message_count(
            messages.select(MESSAGE_SCHEMA.names)
        )
        with parquet_settings(self.spark):
            observed.write.mode("append").parquet(self.path)
        return observation.get["messages"]

    def next_offsets(self) -> dict[int, int]:
        """Return the next offset for each partition.

        Messages are scanned only if files were added since the last send.
        """
        folder, offsets_file = self._offsets_note()
        if folder.has(offsets_file):
            return dict(json.loads(folder.read_text(offsets_file)))
        if not self.exists():
            return {}
        offsets = self.read().groupBy("msg_partition").agg(F.max("msg_offset") + 1)
        return dict(map(tuple, offsets.collect()))

    def _save_offsets(self, offsets: dict[int, int]) -> None:
        folder, offsets_file = self._offsets_note()
        if not folder.has(offsets_file):
            folder.publish_text(offsets_file, json.dumps(sorted(offsets.items())))

    def _offsets_note(self) -> tuple[Folder, str]:
        """Return the folder and name of the current offsets file.

        The topic is append-only, so the data file count shows whether saved offsets are still valid.
        """
        folder = Folder(self.spark, self.path)
        return folder, f"_offsets-after-{folder.count(_DATA_FILE_GLOB)}-files.json"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires spark-sql-kafka. `batch_size` is measured in messages."""

    spark: SparkSession
    servers: str
    name: str
    partitions: int | None = None

    def read_options(self, batch_size: int | None = None) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        return options | (
            {"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}
        )

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def stream(self, batch_size: int | None = None) -> DataFrame:
        records = self.spark.readStream.load(
            format="kafka", **self.read_options(batch_size)
        )
        return from_kafka_records(records)

    def exists(self) -> bool:
        return True

    def for_parsing(self, messages: DataFrame) -> DataFrame:
        return messages

    def send(self, messages: OutgoingMessages) -> int:
        partitions = self.partitions or self._partition_count()
        records, observation = _observe_message_count(
            to_kafka_records(messages, partitions)
        )
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        records.write.save(format="kafka", **options)
        return observation.get["messages"]

    def _partition_count(self) -> int:
        admin_client_cls = getattr(
            self.spark._jvm, "org.apache.kafka.clients.admin.AdminClient"
        )
        with closing(
            admin_client_cls.create({"bootstrap.servers": self.servers})
        ) as admin:
            topic_descriptions = admin.describeTopics([self.name]).allTopicNames().get()
            return len(topic_descriptions[self.name].partitions())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to `MESSAGE_SCHEMA`."""
    return records.select(
        col("key").cast(STRING).alias("msg_key"),
        col("value").cast(STRING).alias("msg_value"),
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("appended_at"),
    )


def to_kafka_records(messages: OutgoingMessages, partitions: int) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink.

    Kafka only preserves ordering per producer, so each topic partition is written by a single task
    and the topic's partition count determines the parallelism.
    """
    return (
        messages.routed(partitions)
        .repartitionById(partitions, "msg_partition")
        .sortWithinPartitions(*messages.order)
        .select(
            encode(messages.key, "UTF-8").alias("key"),
            encode(messages.value, "UTF-8").alias("value"),
            col("msg_partition").alias("partition"),
        )
    )


def once_per_position(messages: DataFrame) -> DataFrame:
    """Deduplicate by partition and offset. Redeliveries are identical, so any copy can be kept."""
    return first_per_key(messages, POSITION_KEY, ["appended_at"])


def _observe_message_count(messages: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return messages.observe(observation, count("*").alias("messages")), observation
