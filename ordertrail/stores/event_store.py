"""The event store: complete event records in Parquet, laid out for common query patterns.

| filter           | optimization                                         |
|------------------|------------------------------------------------------|
| type             | one partition per known event type                   |
| time             | one time range per file, sorted by day               |
| source and state | page statistics, enabled by sorting within each day  |
| order            | a Bloom filter on the order ID                       |

Each load is range-partitioned by month, so reads can skip most of its files. Months are split
further by order ID, which co-locates an order's events so that their shared payload compresses to
one copy regardless of the partition count. Compaction range-partitions by day, across loads.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_trunc,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    to_date,
    when,
)

from ordertrail.folders import Folder
from ordertrail.functions.times import timestamp_literal
from ordertrail.schemas import (
    EVENT_SCHEMA,
    EVENT_TYPES,
    STORED_EVENT_SCHEMA,
    STRING,
    build_schema,
)
from ordertrail.session import configure_session
from ordertrail.stores.table import Commit, Table

_DUMP_FILE = "stored_events.parquet"
_OTHER_TYPES = "other"
_TYPE_FOLDERS = [*EVENT_TYPES, _OTHER_TYPES]

_ORDER_ID_BLOOM_FILTER = {
    "parquet.bloom.filter.enabled#payload.order_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


@dataclass(frozen=True)
class EventFilter:
    """Filter criteria for reading events. Unset fields are ignored; `end` is exclusive."""

    event_type: str | None = None
    start: str | None = None
    end: str | None = None
    source: str | None = None
    state: str | None = None
    order_id: str | None = None

    def condition(self) -> Column:
        """Return the filter as a predicate that Spark can push down to the Parquet scan."""
        equality_filters = {
            "event_type": self.event_type,
            "source": self.source,
            "payload.customer_state": self.state,
            "payload.order_id": self.order_id,
        }
        condition = lit(True)
        for name, value in equality_filters.items():
            if value is not None:
                condition &= col(name) == value
        if self.start is not None:
            condition &= col("occurred_at") >= timestamp_literal(self.start)
        if self.end is not None:
            condition &= col("occurred_at") < timestamp_literal(self.end)
        return condition


class EventStore:
    """Reads and writes the `event_store` table in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(
            spark,
            f"{folder}/event_store",
            build_schema(STORED_EVENT_SCHEMA, type_folder=STRING),
            key=["event_id"],
            partition_by=["type_folder"],
            sort_by=[
                to_date("occurred_at").desc(),
                "source",
                "payload.customer_state",
                desc("occurred_at"),
            ],
            options=_ORDER_ID_BLOOM_FILTER,
        )

    @classmethod
    def for_adding(
        cls, spark: SparkSession, folder: str, history_dir: str | None = None
    ) -> "EventStore":
        """Open the store in `folder` for appending, backfilling existing events if it is new.

        A dump in `folder` takes precedence, since the new store would otherwise hide it from
        readers. The fallback is the store or dump in `history_dir`.
        """
        store = cls(spark, folder)
        for source_dir in filter(None, [folder, history_dir]):
            if not store.table.exists() and has_stored_events(spark, source_dir):
                store.replace(read_stored_events(spark, source_dir))
        return store

    def read(
        self, event_filter: EventFilter = EventFilter(), since: str | None = None
    ) -> DataFrame:
        """Read matching events, optionally only those loaded after the `since` bookmark."""
        events = self.table.appended_since(since)
        if event_filter.event_type is not None:
            events = events.filter(
                col("type_folder") == _type_folder(lit(event_filter.event_type))
            )
        return events.filter(event_filter.condition()).drop("type_folder")

    def append(self, events: DataFrame, **notes: object) -> Commit:
        """Append events, assigning `store_seq` values higher than any previously assigned."""
        prev_notes = self.table.last_commit().notes
        store_seq = (
            monotonically_increasing_id() + prev_notes.get("last_store_seq", 0) + 1
        )
        # Include the IDs so that a skewed month or order can be split across partitions.
        range_cols = [
            date_trunc("month", "occurred_at"),
            "payload.order_id",
            "event_id",
        ]
        partitioned_df = events.select(EVENT_SCHEMA.names).repartitionByRange(
            *range_cols
        )
        sequenced_df = _with_type_folder(partitioned_df).withColumn(
            "store_seq", store_seq
        )
        return self.table.append(
            sequenced_df, **notes, **_build_commit_metrics(prev_notes, kept=prev_notes)
        )

    def replace(self, stored_events: DataFrame) -> Commit:
        """Overwrite the store with events that already have a `store_seq`, sorted across files."""
        range_cols = ["type_folder", *self.table.sort_by, "store_seq"]
        partitioned_df = _with_type_folder(stored_events).repartitionByRange(
            *range_cols
        )
        return self.table.replace(
            partitioned_df,
            **_build_commit_metrics(self.table.last_commit().notes, kept={}),
        )

    def type_counts(self) -> dict[str, int]:
        """Return event counts for each known type and `other`, using only commit metadata."""
        notes = self.table.last_commit().notes
        return {name: notes[name] for name in _TYPE_FOLDERS if notes.get(name)}


def has_stored_events(spark: SparkSession, data_dir: str) -> bool:
    """Return whether `data_dir` contains an event store or a dump of one."""
    return EventStore(spark, data_dir).table.exists() or Folder(spark, data_dir).has(
        _DUMP_FILE
    )


def read_stored_events(
    spark: SparkSession, data_dir: str, event_filter: EventFilter = EventFilter()
) -> DataFrame:
    """Read the event store in `data_dir`, falling back to the `stored_events.parquet` dump."""
    store = EventStore(spark, data_dir)
    if store.table.exists():
        return store.read(event_filter)
    dump_df = (
        configure_session(spark)
        .read.schema(STORED_EVENT_SCHEMA)
        .parquet(f"{data_dir}/{_DUMP_FILE}")
    )
    return dump_df.filter(event_filter.condition())


def _build_commit_metrics(prev_notes: dict, kept: dict) -> dict[str, Column]:
    """Build metrics for the `store_seq` high-water mark and counts by type (written + `kept`)."""
    max_store_seq = greatest(
        F.max("store_seq"), lit(prev_notes.get("last_store_seq", 0))
    )
    return {"last_store_seq": max_store_seq} | {
        name: count_if(col("type_folder") == name) + kept.get(name, 0)
        for name in _TYPE_FOLDERS
    }


def _with_type_folder(events: DataFrame) -> DataFrame:
    return events.withColumn("type_folder", _type_folder(col("event_type")))


def _type_folder(event_type: Column) -> Column:
    # Unknown types share a partition to bound cardinality and avoid '' being read back as null.
    return when(event_type.isin(EVENT_TYPES), event_type).otherwise(_OTHER_TYPES)
