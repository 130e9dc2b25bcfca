"""Convert orders and reviews into events.

Event ids are derived deterministically from the data. Reloading an export therefore produces
the same ids, which lets the stores deduplicate against existing events.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    current_timestamp,
    lit,
    md5,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
)

from ordertrail.events.enrichment import enrich_orders, with_customer_location
from ordertrail.functions.text import compact_key
from ordertrail.operators.frames import rows_of
from ordertrail.operators.sequence import repeat_rows
from ordertrail.schemas import (
    BATCH,
    ITEM_SCHEMA,
    EVENT_TYPE_BY_TIME_COLUMN,
    LIFECYCLE_TYPES,
    ORDER_DETAILS_SCHEMA,
    PAYLOAD_SCHEMA,
    REVIEWED,
)

ORDER_FIELDS = [*ORDER_DETAILS_SCHEMA.names, "item_count", "items"]
REVIEW_FIELDS = [
    "order_id",
    "customer_id",
    "customer_state",
    "review_score",
    "review_id",
]


def explode_lifecycle_steps(orders: DataFrame) -> DataFrame:
    """Explode orders to one row per completed step with `step_no`, `event_type`, `occurred_at`."""
    steps = rows_of(
        {"step_no": step_no, "event_type": event_type, "occurred_at": col(time_col)}
        for step_no, (time_col, event_type) in enumerate(
            EVENT_TYPE_BY_TIME_COLUMN.items(), start=1
        )
    )
    return orders.select("*", steps).filter(col("occurred_at").isNotNull())


def without_steps(orders: DataFrame, steps: DataFrame) -> DataFrame:
    """Null out timestamps of `steps` (`order_id`, `event_type`) and drop orders with none left."""
    # CSV reads an empty id as null, so coalesce to make sure that order still matches.
    join_key = compact_key(coalesce("order_id", lit("")))
    step_flags = steps.groupBy(join_key.alias("known_id")).agg(
        *[bool_or(col("event_type") == step).alias(step) for step in LIFECYCLE_TYPES]
    )
    remaining_timestamps = {
        time_col: when(~col(step).eqNullSafe(True), col(time_col))
        for time_col, step in EVENT_TYPE_BY_TIME_COLUMN.items()
    }
    return (
        orders.join(step_flags, join_key == col("known_id"), "left")
        .withColumns(remaining_timestamps)
        .dropna(how="all", subset=list(EVENT_TYPE_BY_TIME_COLUMN))
        .select(orders.columns)
    )


def orders_with_payload(exports: Mapping[str, DataFrame], payload: Column) -> DataFrame:
    """Enrich orders and add the `payload` shared by all events of an order."""
    orders = enrich_orders(exports, uses_items=True)
    orders_with_items = orders.withColumn("items", _document_items(col("items")))
    return orders_with_items.withColumn("payload", payload)


def order_events(orders: DataFrame, source: str = BATCH) -> DataFrame:
    """Build one event per order and completed step, with the order and envelope columns."""
    return explode_lifecycle_steps(orders).withColumns(
        envelope_columns(source, col("order_id"))
    )


def review_events(exports: Mapping[str, DataFrame], payload: Column) -> DataFrame:
    """Build one event per dated review row, with its customer, envelope columns and `payload`.

    Reviews have no unique key, so event ids combine a content hash and a duplicate sequence number.
    """
    content_cols = ["review_id", "order_id", "review_score"]
    review_counts = (
        exports["order_reviews"]
        .filter(col("review_creation_date").isNotNull())
        .groupBy(*content_cols, col("review_creation_date").alias("occurred_at"))
        .agg(count("*").alias("copies"))
    )
    unique_reviews = review_counts.filter("copies = 1").withColumnRenamed(
        "copies", "copy_no"
    )
    duplicate_reviews = repeat_rows(
        review_counts.filter("copies > 1"), "copies", "copy_no"
    )
    join_key = compact_key(col("order_id"))
    orders = exports["shop_orders"].select(join_key.alias("order_key"), "customer_id")
    order_customers = with_customer_location(orders, exports["shop_customers"]).drop(
        "customer_city"
    )
    content_hash = md5(
        to_json(struct(*content_cols, unix_micros("occurred_at").alias("time")))
    )
    return (
        unique_reviews.unionByName(duplicate_reviews)
        .join(order_customers, join_key == col("order_key"), "left")
        .drop("order_key")
        .withColumns({"event_type": lit(REVIEWED), "payload": payload})
        .withColumns(envelope_columns(BATCH, concat_ws("-", content_hash, "copy_no")))
    )


def stored_payload(columns: list[str]) -> Column:
    """Build the store's payload struct from `columns`, setting all other fields to null."""
    nulls = {
        field.name: lit(None).cast(field.dataType).alias(field.name)
        for field in PAYLOAD_SCHEMA
    }
    return struct(*[name if name in columns else null for name, null in nulls.items()])


def json_payload(columns: list[str]) -> Column:
    """Serialize `columns` as a JSON object, omitting null fields."""
    return to_json(struct(*columns))


def envelope_columns(source: str, entity_id: Column) -> Mapping[str, Column]:
    """Return the remaining envelope columns for a row that has `event_type` and `occurred_at`."""
    return {
        "event_id": concat_ws("-", lit(source), entity_id, "event_type"),
        "ingested_at": current_timestamp(),
        "source": lit(source),
    }


def _document_items(items: Column) -> Column:
    """Convert an order's sorted lines to the item array used in event documents.

    The item fact table keeps the first line per key. Lines with a null price are moved last so
    that deduplication keeps the cheapest priced line.
    """
    priced = F.filter(items, lambda item: item["price"].isNotNull())
    unpriced = F.filter(items, lambda item: item["price"].isNull())
    return transform(
        concat(priced, unpriced),
        lambda item: struct(*[item[name].alias(name) for name in ITEM_SCHEMA.names]),
    )
