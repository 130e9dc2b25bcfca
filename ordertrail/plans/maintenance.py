"""Store maintenance jobs: deduplication, small-file compaction and replay preparation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    struct,
    when,
    zeroifnull,
)

from ordertrail.folders import output_folder
from ordertrail.functions.text import non_empty
from ordertrail.operators.frames import materialize
from ordertrail.operators.ranking import first_per_key
from ordertrail.operators.sequence import number_rows
from ordertrail.schemas import LONG, STORED_EVENT_SCHEMA, build_schema
from ordertrail.stores.event_store import EventStore, read_stored_events
from ordertrail.stores.table import Table

log = logging.getLogger(__name__)


def compact_event_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an event store without the duplicates caused by retries and reloads.

    Duplicates share a source, type, order and review; their event IDs may differ. The first one
    stored is kept. Returns the new store's events, each with its original row count in `copies`.
    """
    has_business_key = col("event_type").isNotNull() & non_empty("payload.order_id")
    dedup_key = struct(
        "source",
        "event_type",
        "payload.order_id",
        "payload.review_id",
        when(~has_business_key, col("store_seq")).alias("one_of_a_kind"),
    )
    events = read_stored_events(spark, data_dir).withColumn("identity", dedup_key)

    store = EventStore(spark, output_folder(spark, out_dir))
    write_result = store.replace(
        first_per_key(events, ["identity"], ["store_seq"]).drop("identity")
    )

    duplicate_counts = materialize(
        events.groupBy("identity")
        .agg(F.min("store_seq").alias("store_seq"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("identity")
    )
    removed_count = duplicate_counts.agg(zeroifnull(F.sum(col("copies") - 1))).first()[
        0
    ]
    log.info("events kept: %d, copies removed: %d", write_result.rows, removed_count)
    return (
        store.read()
        .select(
            "store_seq",
            "event_id",
            "event_type",
            "source",
            "occurred_at",
            "payload.order_id",
        )
        .join(duplicate_counts, "store_seq", "left")
        .fillna({"copies": 1})
    )


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the current rows of any table written by a job."""
    return Table.open(spark, table_dir).read()


def compact_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compact a table built from many small streaming writes and return its rows.

    Directories left unreferenced are logged so they can be deleted once no reader needs them.
    For the event store use `compact_event_store`, which also restores its sorted layout.
    """
    table = Table.open(spark, table_dir)
    log.info(
        "rows rewritten: %d, unused: %s", table.compact().rows, table.unused_folders()
    )
    return table.read()


def replay_table(spark: SparkSession, folder: str) -> Table:
    """Return the `replay` table of full, ordered events. Its files cover consecutive positions."""
    schema = build_schema(
        build_schema(replay_position=LONG, batch_no=LONG), STORED_EVENT_SCHEMA
    )
    return Table(spark, f"{folder}/replay", schema)


def read_replay_batch(spark: SparkSession, folder: str, batch_no: int) -> DataFrame:
    """Read one replay batch in order. File statistics let the scan skip the other batches."""
    batch = replay_table(spark, folder).read().filter(col("batch_no") == batch_no)
    return batch.orderBy("replay_position")


def replay_event_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = 10_000,
) -> DataFrame:
    """Sort the stored events chronologically and split them into numbered batches.

    Writes the `replay` table and returns its index. Events with a null `occurred_at` are excluded.
    """
    events = read_stored_events(spark, data_dir)
    timestamped_events = events.filter(col("occurred_at").isNotNull())
    numbered_events = number_rows(
        timestamped_events, ["occurred_at", "store_seq"], "replay_position"
    )
    batch_no = call_function("div", col("replay_position"), lit(batch_size))

    replay = replay_table(spark, output_folder(spark, out_dir))
    written_count = replay.replace(
        numbered_events.withColumn("batch_no", batch_no)
    ).rows
    log.info(
        "events to replay: %d, without a time: %d",
        written_count,
        events.count() - written_count,
    )
    return replay.read().select(
        "replay_position",
        "batch_no",
        "store_seq",
        "event_id",
        "event_type",
        "occurred_at",
        col("payload.order_id").alias("msg_key"),
    )
