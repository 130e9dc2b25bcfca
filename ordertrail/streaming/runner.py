"""Helpers for running a streaming job until all available input is processed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil, sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    lit,
    min_by,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from ordertrail.events.messages import parse_messages
from ordertrail.folders import output_folder
from ordertrail.operators.frames import materialized, union_by_name
from ordertrail.operators.sequence import number_rows
from ordertrail.schemas import ARRIVAL_ORDER, INT, LONG, build_schema
from ordertrail.session import parquet_settings, temporary_settings
from ordertrail.sources.file_stream import create_file_stream_reader
from ordertrail.sources.topic import KafkaTopic, Topic, open_topic
from ordertrail.stores.table import Commit, Table

# A `foreachBatch` callback: takes a micro-batch and its id.
BatchWriter = Callable[[DataFrame, int], object]

# A stream's state partition count is fixed by its first run.
STATE_PARTITIONS_CONF = "spark.ordertrail.statePartitions"

_MIN_STATE_PARTITIONS = 8
_POLL_SECONDS = 5


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that checkpoints its offsets and state in `folder` under its `name`.

    The checkpoint is committed after each batch is written, and the next run resumes from it. A
    batch that was written but not committed is replayed, so every writer must be idempotent.
    Without a `batch_size`, all available input is processed in one batch.
    """

    spark: SparkSession
    folder: str
    name: str
    batch_size: int | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, out_dir: str | None, name: str, batch_size: int | None
    ) -> "StreamJob":
        """Create a job that stores its tables in `out_dir`, or in scratch space if none is given."""
        return cls(spark, output_folder(spark, out_dir), name, batch_size)

    def messages(self, topic: Topic) -> DataFrame:
        """Stream the topic's messages in arrival order, at most `batch_size` per batch."""
        if isinstance(topic, KafkaTopic):
            return topic.stream(self.batch_size)
        return self.in_batches(topic.stream(), ARRIVAL_ORDER)

    def parsed(self, location: str) -> DataFrame:
        """Stream parsed messages from the topic at `location`."""
        topic = open_topic(self.spark, location)
        messages = self.messages(topic)
        return parse_messages(
            messages if self.batch_size else topic.for_parsing(messages)
        )

    def in_batches(self, file_stream: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Split a file stream into micro-batches of `batch_size` rows, ordered by `order_by`.

        File sources do not guarantee row order, so pending rows are first sorted and staged as a
        queue of batches. The batches are written sequentially with the same number of files each,
        and read back with `maxFilesPerTrigger` set to that number.
        """
        if not self.batch_size:
            return file_stream
        queue_dir = f"{self.folder}/batch_queues/{self.name}"
        # Larger batches get both more and larger files: one for a thousand rows, 32 for a million.
        files_per_batch = ceil(sqrt(self.batch_size) / 32)
        batch_col = call_function("div", col("_position"), lit(self.batch_size))
        partition_id = coalesce(col("_position") % files_per_batch, "_filler").cast(INT)

        def enqueue_batches(pending_df: DataFrame, run_id: int) -> None:
            numbered = number_rows(pending_df, order_by, "_position").withColumn(
                "batch", batch_col
            )
            # Pad every partition with a row, since Spark writes no file for an empty partition.
            padding_df = pending_df.sparkSession.range(
                files_per_batch, numPartitions=1
            ).toDF("_filler")
            with materialized(numbered, partition_by=["batch"]) as batches:
                for batch_index in range(ceil(batches.count() / self.batch_size)):
                    batch_df = union_by_name(
                        [batches.filter(col("batch") == batch_index), padding_df]
                    )
                    writer = batch_df.repartitionById(
                        files_per_batch, partition_id
                    ).write.mode("append")
                    with parquet_settings(pending_df.sparkSession):
                        writer.parquet(f"{queue_dir}/{run_id:010d}-{batch_index:010d}")

        replace(self, name=f"queues/{self.name}").drain_batches(
            file_stream, enqueue_batches
        )
        reader = create_file_stream_reader(self.spark).option(
            "maxFilesPerTrigger", files_per_batch
        )
        queued = reader.schema(
            build_schema(file_stream.schema, _position=LONG)
        ).parquet(f"{queue_dir}/*")
        return queued.filter(isnotnull("_position")).drop("_position")

    def drain(
        self, writer: DataStreamWriter, has_state: bool
    ) -> list[StreamingQueryProgress]:
        """Process all available input, then stop. Return Spark's progress report for each batch."""
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/_progress/{self.name}"
        )
        # A query copies the session's settings when it starts.
        with temporary_settings(
            self.spark, self._state_settings() if has_state else {}
        ):
            query = writer.trigger(availableNow=True).start()
        progress_by_batch = {}
        try:
            finished = False
            # Spark retains only recent progress reports, so collect them while the query runs.
            while not finished:
                finished = query.awaitTermination(_POLL_SECONDS)
                for progress in query.recentProgress:
                    progress_by_batch.setdefault(progress.batchId, progress)
        finally:
            query.stop()
        return list(progress_by_batch.values())

    def drain_batches(self, stream_df: DataFrame, write_batch: BatchWriter) -> None:
        """Drain a stateless stream, passing each micro-batch to `write_batch`."""
        self.drain(stream_df.writeStream.foreachBatch(write_batch), has_state=False)

    def drain_updates(self, aggregates: DataFrame, write_batch: BatchWriter) -> None:
        """Drain a streaming aggregation, passing each batch's updated groups to `write_batch`."""
        self.drain(
            aggregates.writeStream.foreachBatch(write_batch).outputMode("update"),
            has_state=True,
        )

    def _state_settings(self) -> dict[str, str]:
        """Return settings for one state partition per core, unless `STATE_PARTITIONS_CONF` is set.

        Spark defaults to the shuffle partition count, which is set high because batch jobs coalesce
        partitions. State partitions are never coalesced, and each is checkpointed after every batch.
        """
        default_partitions = max(
            self.spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS
        )
        partitions = self.spark.conf.get(STATE_PARTITIONS_CONF, str(default_partitions))
        return {"spark.sql.shuffle.partitions": partitions}


def deduplicate_stream_by_key(
    stream_df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit each key's first row, only in the batch where the key first appears.

    Use with `drain_updates`. Unlike `dropDuplicates`, this picks the row by `order_by` and
    pre-aggregates duplicates before the shuffle.
    """
    # In a streaming query, `current_timestamp` is constant within a micro-batch.
    grouped = stream_df.withColumn("_batch", current_timestamp()).groupBy(*key_cols)
    first_rows = grouped.agg(
        min_by(struct(*stream_df.columns), struct(*order_by)).alias("_first"),
        (F.min("_batch") == F.max("_batch")).alias("_is_new"),
    )
    return first_rows.filter("_is_new").select("_first.*")


def make_idempotent(table: Table, write_batch: Callable[..., Commit]) -> BatchWriter:
    """Make `write_batch` idempotent. It must record `batch_no` in its commit notes for `table`."""

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_commit().notes.get("batch_no") == batch_id:
            # Spark commits a batch's state only if all its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_no=batch_id)

    return write_if_uncommitted
