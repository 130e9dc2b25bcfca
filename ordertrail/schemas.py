"""Schemas for all datasets the library reads and writes. All timestamps are UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the nullable `fields`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


PLACED = "order_placed"
APPROVED = "order_approved"
SHIPPED = "order_shipped"
DELIVERED = "order_delivered"
REVIEWED = "review_submitted"

PURCHASE_TIME = "order_purchase_timestamp"
APPROVAL_TIME = "order_approved_at"
SHIPPING_TIME = "order_delivered_carrier_date"
DELIVERY_TIME = "order_delivered_customer_date"

# Maps each order timestamp column to its event type, in lifecycle order.
EVENT_TYPE_BY_TIME_COLUMN = {
    PURCHASE_TIME: PLACED,
    APPROVAL_TIME: APPROVED,
    SHIPPING_TIME: SHIPPED,
    DELIVERY_TIME: DELIVERED,
}
LIFECYCLE_TYPES = list(EVENT_TYPE_BY_TIME_COLUMN.values())
EVENT_TYPES = [*LIFECYCLE_TYPES, REVIEWED]

BATCH = "batch"
STREAM = "stream"

EXPORT_SCHEMAS = {
    "shop_orders": build_schema(
        order_id=STRING,
        customer_id=STRING,
        order_status=STRING,
        **dict.fromkeys(EVENT_TYPE_BY_TIME_COLUMN, TIMESTAMP)
    ),
    "order_items": build_schema(
        order_id=STRING,
        order_item_id=INT,
        product_id=STRING,
        price=DOUBLE,
        freight_value=DOUBLE,
    ),
    "shop_customers": build_schema(
        customer_id=STRING, customer_state=STRING, customer_city=STRING
    ),
    "shop_products": build_schema(product_id=STRING, product_category_name=STRING),
    "order_reviews": build_schema(
        review_id=STRING,
        order_id=STRING,
        review_score=INT,
        review_comment=STRING,
        review_creation_date=TIMESTAMP,
    ),
}

# Composite key of an order line item.
LINE_KEY = ["order_id", "product_id", "order_item_id"]

DELIVERED_FILE_SCHEMA = build_schema(
    file_name=STRING, table_name=STRING, landed_at=TIMESTAMP, file_text=STRING
)

ITEM_SCHEMA = build_schema(
    product_id=STRING,
    category=STRING,
    price=DOUBLE,
    freight_value=DOUBLE,
    order_item_id=INT,
)

ENVELOPE_SCHEMA = build_schema(
    event_id=STRING,
    event_type=STRING,
    occurred_at=TIMESTAMP,
    ingested_at=TIMESTAMP,
    source=STRING,
)

ORDER_DETAILS_SCHEMA = build_schema(
    order_id=STRING,
    customer_id=STRING,
    customer_state=STRING,
    customer_city=STRING,
    order_status=STRING,
    order_value=DOUBLE,
    freight_value=DOUBLE,
)

# All event types share one payload schema; fields that do not apply to a type are null.
# `col4` is the legacy name of the review score, written by older loads.
PAYLOAD_SCHEMA = build_schema(
    ORDER_DETAILS_SCHEMA,
    item_count=LONG,
    items=ArrayType(ITEM_SCHEMA),
    product_category=STRING,
    review_id=STRING,
    review_score=INT,
    col4=INT,
)

EVENT_SCHEMA = build_schema(ENVELOPE_SCHEMA, payload=PAYLOAD_SCHEMA)

# `store_seq` is the insertion order: unique and monotonically increasing, but not consecutive.
STORED_EVENT_SCHEMA = build_schema(build_schema(store_seq=LONG), EVENT_SCHEMA)

POSITION_SCHEMA = build_schema(msg_partition=INT, msg_offset=LONG)
MESSAGE_SCHEMA = build_schema(
    build_schema(msg_key=STRING, msg_value=STRING),
    POSITION_SCHEMA,
    appended_at=TIMESTAMP,
)
MESSAGE_PAYLOAD_SCHEMA = build_schema(
    ORDER_DETAILS_SCHEMA, item_count=LONG, product_category=STRING
)
STREAM_EVENT_SCHEMA = build_schema(ENVELOPE_SCHEMA, MESSAGE_PAYLOAD_SCHEMA)
ARRIVAL_ORDER = ["appended_at", *POSITION_SCHEMA.names]

FCT_EVENTS_SCHEMA = build_schema(
    ENVELOPE_SCHEMA, ORDER_DETAILS_SCHEMA, item_count=INT, product_category=STRING
)

FCT_REVIEWS_SCHEMA = build_schema(
    event_id=STRING,
    occurred_at=TIMESTAMP,
    ingested_at=TIMESTAMP,
    order_id=STRING,
    customer_id=STRING,
    customer_state=STRING,
    review_score=INT,
)

FCT_ORDER_ITEMS_SCHEMA = build_schema(
    order_id=STRING,
    product_id=STRING,
    category=STRING,
    price=DOUBLE,
    freight_value=DOUBLE,
    order_item_id=INT,
    customer_state=STRING,
    occurred_at=TIMESTAMP,
)
