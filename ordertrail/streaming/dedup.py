"""Streaming event deduplication with bounded state."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from ordertrail.events.messages import has_valid_event_time
from ordertrail.streaming.runner import StreamJob

log = logging.getLogger(__name__)

_EVENT_KEY = ["event_id", "occurred_at"]

# Streaming `dropDuplicates` has no map-side aggregation, so events are first deduplicated within
# this many salt buckets. Late messages are dropped and counted before that step.
_NUM_BUCKETS = 256


def stream_dedup_bounded_lateness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int | None = None,
    lateness_hours: int = 24,
) -> DataFrame:
    """Deduplicate events by ID and event time and append them to `unique_events` as Parquet.

    State is retained for `lateness_hours` of event time. As a result, messages behind the
    watermark may be dropped even if they are not duplicates; the dropped count is logged.
    """
    job = StreamJob.open(spark, out_dir, "dedup", batch_size)
    path = f"{job.folder}/unique_events"
    deduped_df = (
        job.parsed(data_dir)
        # Filter before watermarking: one far-future timestamp would make all other events late.
        .filter(col("event_id").isNotNull() & has_valid_event_time())
        .select(*_EVENT_KEY, "event_type", "order_id", "order_value")
        .withColumn("lane", spark_partition_id() % _NUM_BUCKETS)
        .withWatermark("occurred_at", f"{lateness_hours} hours")
        .dropDuplicates([*_EVENT_KEY, "lane"])
        .dropDuplicates(_EVENT_KEY)
        .drop("lane")
    )
    progress_updates = job.drain(
        deduped_df.writeStream.format("parquet").option("path", path), has_state=True
    )
    state_operators = [
        op for progress in progress_updates for op in progress.stateOperators
    ]
    late_count = sum(op.numRowsDroppedByWatermark for op in state_operators)
    log.info("messages dropped as late: %d", late_count)
    return spark.read.schema(deduped_df.schema).parquet(path)
