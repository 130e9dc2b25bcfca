"""A consumer that records its own progress metrics."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from ordertrail.folders import output_folder
from ordertrail.operators.frames import union_by_name
from ordertrail.schemas import DOUBLE, INT, LONG, POSITION_SCHEMA, build_schema
from ordertrail.sources.topic import Topic, open_topic
from ordertrail.stores.table import Table
from ordertrail.streaming.consumer import Consumer
from ordertrail.streaming.runner import StreamJob

# Number of batches to split the backlog into when no batch size is given.
DEFAULT_BATCHES = 3

TOPIC_OFFSETS_SCHEMA = build_schema(
    msg_partition=INT, first_offset=LONG, end_offset=LONG, waiting=LONG
)

PROGRESS_SCHEMA = build_schema(
    batch_id=LONG,
    msg_partition=INT,
    rows_read=LONG,
    rows_stored=LONG,
    rows_rejected=LONG,
    rows_repeated=LONG,
    last_offset=LONG,
    end_offset=LONG,
    offset_lag=LONG,
    batch_seconds=DOUBLE,
    rows_per_second=DOUBLE,
)


class MonitoredConsumer(Consumer):
    """Writes one row per batch and topic partition to the `consumer_progress` table.

    Each row read is stored, rejected as unparseable, or a duplicate of a stored row. Lag is the
    difference between the partition's end offset and the last offset read.
    """

    def __init__(self, spark: SparkSession, folder: str, topic: Topic):
        super().__init__(spark, folder, topic)
        self.progress = Table(
            spark,
            f"{folder}/consumer_progress",
            PROGRESS_SCHEMA,
            key=["batch_id", "msg_partition"],
        )
        if not self.progress.exists():
            self.progress.append(
                self.progress.read(), through=self.store.last_commit().load_no
            )
        self.ends = Table(spark, f"{folder}/topic_ends", TOPIC_OFFSETS_SCHEMA)

    def consume(self, batch_size: int | None = None) -> int:
        # A run only processes messages available at its start, so a single scan of the offsets
        # added since the last run gives the end offsets.
        offset_scan_job = StreamJob(
            self.store.spark, self.folder, "look_ahead/consumer"
        )
        offset_scan_job.drain_batches(
            self.topic.stream().select(POSITION_SCHEMA.names), self._extend_ends
        )
        backlog_size = self.ends.last_commit().notes.get("waiting") or 0
        return super().consume(batch_size or backlog_size // DEFAULT_BATCHES + 1)

    def _extend_ends(self, pending_offsets: DataFrame, _batch_id: int) -> None:
        offset_ranges = (
            union_by_name([pending_offsets, self.ends.read()])
            .groupBy("msg_partition")
            .agg(
                F.min(coalesce("msg_offset", "first_offset")).alias("first_offset"),
                F.max(coalesce("msg_offset", "end_offset")).alias("end_offset"),
                count("msg_offset").alias("waiting"),
            )
        )
        self.ends.replace(offset_ranges, waiting=F.sum("waiting"))

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Counting from the last recorded load also covers a batch stored just before a failure.
        last_recorded_load = self.progress.last_commit().notes["through"]
        start_time = time.monotonic()
        super().store_batch(batch_df, batch_id)
        elapsed_seconds = time.monotonic() - start_time
        metrics = self._figures(
            batch_df, self.store.read_loads(after=last_recorded_load)
        ).withColumns(
            {
                "batch_id": lit(batch_id),
                "batch_seconds": lit(elapsed_seconds),
                "rows_per_second": col("rows_read") / elapsed_seconds,
            }
        )
        self.progress.insert_absent(metrics, through=self.store.last_commit().load_no)

    def _figures(self, batch_df: DataFrame, written_df: DataFrame) -> DataFrame:
        offsets = batch_df.select("msg_partition", "msg_offset")
        prior_offsets = self.progress.read().select("msg_partition", "last_offset")
        current_offset = coalesce("last_offset", col("first_offset") - 1)
        return (
            union_by_name(
                [
                    offsets,
                    written_df.select("msg_partition", "is_readable"),
                    prior_offsets,
                    self.ends.read(),
                ]
            )
            .groupBy("msg_partition")
            .agg(
                count("msg_offset").alias("rows_read"),
                count_if("is_readable").alias("rows_stored"),
                count_if(~col("is_readable")).alias("rows_rejected"),
                (count("msg_offset") - count("is_readable")).alias("rows_repeated"),
                F.max(coalesce("last_offset", "msg_offset")).alias("last_offset"),
                F.min("first_offset").alias("first_offset"),
                F.max(coalesce("end_offset", "msg_offset")).alias("end_offset"),
            )
            .withColumn("offset_lag", col("end_offset") - current_offset)
        )


def stream_progress_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Consume the topic into the stream store and return per-batch counts, throughput and lag.

    A single batch would show no progress, so without a `batch_size` the backlog is split into
    `DEFAULT_BATCHES` batches.
    """
    consumer = MonitoredConsumer(
        spark, output_folder(spark, out_dir), open_topic(spark, data_dir)
    )
    consumer.consume(batch_size)
    return consumer.progress.read()
