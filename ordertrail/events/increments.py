"""Incremental loading: find the events in an export that are not yet in the event store.

Each export is a full snapshot of the shop's history, so a daily load contains few new events.
Lifecycle steps that are already stored are removed from the raw orders first, and only the
remaining orders are enriched.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ordertrail.events import envelopes
from ordertrail.events.envelopes import ORDER_FIELDS, REVIEW_FIELDS, stored_payload
from ordertrail.operators.frames import materialize, materialize_all
from ordertrail.operators.lookups import prefilter_by_keys
from ordertrail.schemas import (
    BATCH,
    EVENT_SCHEMA,
    EVENT_TYPE_BY_TIME_COLUMN,
    LIFECYCLE_TYPES,
    REVIEWED,
)
from ordertrail.stores.event_store import EventFilter, EventStore


@dataclass(frozen=True)
class NewEvents:
    """Orders with their payload and new lifecycle timestamps, plus new review events."""

    orders: DataFrame
    reviews: DataFrame

    @classmethod
    def find(
        cls,
        exports: Mapping[str, DataFrame],
        store: EventStore,
        changed_ids: DataFrame | None = None,
    ) -> "NewEvents":
        """Find exported events missing from the store. The review export is optional.

        If the store is known to be up to date except for some orders and their reviews, pass their
        `order_id` values as `changed_ids`. Other orders are then filtered out before any shuffle.
        """
        order_tables = {"shop_orders", "order_reviews"} & set(exports)
        exports = {
            **exports,
            **{
                name: _prefilter_changed_orders(changed_ids, exports[name])
                for name in order_tables
            },
        }
        return cls(
            _new_orders(exports, store, changed_ids),
            _new_reviews(exports, store, changed_ids),
        )

    def materialized(self) -> "NewEvents":
        """Materialize both DataFrames so that jobs reusing them do not recompute the joins."""
        return NewEvents(*materialize_all(self.orders, self.reviews))

    def rows(self) -> DataFrame:
        """Return the order and review events in the event store schema."""
        return (
            envelopes.order_events(self.orders)
            .select(EVENT_SCHEMA.names)
            .unionByName(self.reviews)
        )


def _prefilter_changed_orders(
    changed_ids: DataFrame | None, df: DataFrame, order_id_col: str = "order_id"
) -> DataFrame:
    """Prefilter to changed orders. A few false positives pass, the same ones for every table."""
    if changed_ids is None:
        return df
    keyed_df = df.withColumn("_order", coalesce(order_id_col, lit("")))
    changed_keys = changed_ids.select(coalesce("order_id", lit("")).alias("_order"))
    return prefilter_by_keys(keyed_df, changed_keys, ["_order"]).drop("_order")


def _new_orders(
    exports: Mapping[str, DataFrame], store: EventStore, changed_ids: DataFrame | None
) -> DataFrame:
    if not store.table.is_empty():
        stored_steps = (
            _prefilter_changed_orders(
                changed_ids, store.read(EventFilter(source=BATCH)), "payload.order_id"
            )
            .filter(col("event_type").isin(LIFECYCLE_TYPES))
            .select("payload.order_id", "event_type")
        )
        orders = materialize(
            envelopes.without_steps(exports["shop_orders"], stored_steps)
        )
        # Prefilter the lines without shuffling them. The later join drops the few false positives.
        lines = prefilter_by_keys(exports["order_items"], orders, ["order_id"])
        exports = {**exports, "shop_orders": orders, "order_items": lines}
    payload = stored_payload([*ORDER_FIELDS, "product_category"])
    return envelopes.orders_with_payload(exports, payload).select(
        "order_id", *EVENT_TYPE_BY_TIME_COLUMN, "payload"
    )


def _new_reviews(
    exports: Mapping[str, DataFrame], store: EventStore, changed_ids: DataFrame | None
) -> DataFrame:
    stored_reviews = store.read(EventFilter(REVIEWED)).select(EVENT_SCHEMA.names)
    if "order_reviews" not in exports:
        return stored_reviews.limit(0)
    reviews = envelopes.review_events(exports, stored_payload(REVIEW_FIELDS)).select(
        EVENT_SCHEMA.names
    )
    return reviews.join(
        _prefilter_changed_orders(changed_ids, stored_reviews, "payload.order_id"),
        "event_id",
        "left_anti",
    )
