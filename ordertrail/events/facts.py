"""Definitions of the three fact tables: candidate rows, validation and deduplication."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer
from pyspark.sql.types import StructType

from ordertrail.events import rules
from ordertrail.functions.text import non_empty
from ordertrail.operators.ranking import first_per_key, drop_rare_duplicates
from ordertrail.schemas import (
    FCT_EVENTS_SCHEMA,
    FCT_ORDER_ITEMS_SCHEMA,
    FCT_REVIEWS_SCHEMA,
    INT,
    LINE_KEY,
    PLACED,
    REVIEWED,
)
from ordertrail.stores.event_store import (
    EventFilter,
    has_stored_events,
    read_stored_events,
)
from ordertrail.stores.table import Table


@dataclass(frozen=True)
class FactDefinition:
    """The definition of a fact table.

    `candidates` flattens stored events and sets `reason` on rejected rows. The first valid row per
    key, by `precedence`, is kept. `event_type` is set if only one type produces candidates.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    candidates: Callable[[DataFrame], DataFrame]
    precedence: tuple[str, ...] = ("store_seq",)
    event_type: str | None = None

    def rows(self, events: DataFrame) -> DataFrame:
        """Derive valid fact rows from stored events, deduplicated by key."""
        valid = rules.filter_valid(self.candidates(events))
        return first_per_key(valid, self.key, self.precedence).select(self.schema.names)

    def stored_rows(self, events: DataFrame) -> DataFrame:
        """Like `rows`, but for file-backed events. Only rows with duplicate keys are shuffled."""
        valid = rules.filter_valid(self.candidates(events))
        return drop_rare_duplicates(valid, self.key, self.precedence).select(
            self.schema.names
        )

    def table(self, spark: SparkSession, folder: str) -> Table:
        """Return a handle to this fact table under `folder`."""
        return Table(spark, f"{folder}/{self.name}", self.schema, self.key)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the synced table in `data_dir`, falling back to facts derived from stored events.

        If only a stream has written to the table, also include the rows the first sync would add.
        """
        table = self.table(spark, data_dir)
        commit = table.last_commit()
        if commit.notes.get("synced") or (
            commit.load_no and not has_stored_events(spark, data_dir)
        ):
            return table.read()
        derived = self.rows(
            read_stored_events(spark, data_dir, EventFilter(self.event_type))
        )
        return (
            table.read().unionByName(table.absent(derived))
            if commit.folders
            else derived
        )


def validate_order_events(flat_events: DataFrame) -> DataFrame:
    """Validate flattened order events from the store or the topic as `fct_events` candidates."""
    typed_events = flat_events.withColumn("item_count", col("item_count").try_cast(INT))
    return rules.with_rejection_reason(
        typed_events, rules.serving_rules() | _event_id_rules()
    )


def _event_id_rules() -> rules.Rules:
    return {"missing_event_id": col("event_id").isNull()}


def _event_candidates(events: DataFrame) -> DataFrame:
    return validate_order_events(
        rules.with_payload_fields(events.filter(~rules.is_review()))
    )


def _review_candidates(events: DataFrame) -> DataFrame:
    reviews = rules.with_payload_fields(events.filter(rules.is_review()))
    return rules.with_rejection_reason(
        reviews, rules.review_rules() | _event_id_rules()
    )


def _item_candidates(events: DataFrame) -> DataFrame:
    # Every event of an order repeats its item list, so only one event type is used.
    exploded_items = events.filter(col("event_type") == PLACED).select(
        "store_seq",
        "occurred_at",
        "payload.order_id",
        "payload.customer_state",
        posexplode_outer("payload.items").alias("list_index", "item"),
    )
    item_rules = {
        "order_without_items": col("list_index").isNull(),
        "missing_product_id": ~non_empty("product_id"),
        "missing_key": col("order_id").isNull() | col("order_item_id").isNull(),
    }
    return rules.with_rejection_reason(exploded_items.select("*", "item.*"), item_rules)


EVENT_FACTS = FactDefinition(
    "fct_events", FCT_EVENTS_SCHEMA, ("event_id",), _event_candidates
)

REVIEW_FACTS = FactDefinition(
    "fct_reviews",
    FCT_REVIEWS_SCHEMA,
    ("event_id",),
    _review_candidates,
    event_type=REVIEWED,
)

ITEM_FACTS = FactDefinition(
    "fct_order_items",
    FCT_ORDER_ITEMS_SCHEMA,
    tuple(LINE_KEY),
    _item_candidates,
    precedence=("store_seq", "list_index"),
    event_type=PLACED,
)

FACTS = (EVENT_FACTS, REVIEW_FACTS, ITEM_FACTS)
