"""Serialize and parse topic messages, keyed by order id with the event as the JSON value."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json
from pyspark.sql.types import StructType

from ordertrail.events.envelopes import order_events, orders_with_payload
from ordertrail.functions import json_text
from ordertrail.operators.json_objects import with_parsed_json
from ordertrail.schemas import (
    ENVELOPE_SCHEMA,
    MESSAGE_PAYLOAD_SCHEMA,
    STREAM,
    STRING,
    build_schema,
)
from ordertrail.sources.exports import Exports
from ordertrail.sources.topic import OutgoingMessages, open_topic

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}

# Read fields as strings and cast them individually, so a bad value nulls only its own field.
RAW_ENVELOPE_SCHEMA = build_schema(
    **dict.fromkeys(ENVELOPE_SCHEMA.names, STRING),
    payload=build_schema(**dict.fromkeys(MESSAGE_PAYLOAD_SCHEMA.names, STRING)),
)


def order_messages(exports: Exports) -> OutgoingMessages:
    """Build one message per order and completed lifecycle step, ordered by event time."""
    events = order_events(
        orders_with_payload(exports, struct(*MESSAGE_PAYLOAD_SCHEMA.names)), STREAM
    )
    return to_messages(events)


def to_messages(events: DataFrame) -> OutgoingMessages:
    """Convert lifecycle events to messages, using `step_no` to break ties in event time."""
    return OutgoingMessages(
        events.select(*ENVELOPE_SCHEMA.names, "payload", "step_no"),
        key=col("payload.order_id"),
        value=to_json(struct(*ENVELOPE_SCHEMA.names, "payload"), _JSON_OPTIONS),
        order=["occurred_at", "step_no", "event_id"],
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add `is_readable` and typed envelope and payload fields. Supports streaming DataFrames.

    A message is readable if its value is a single complete JSON object. Fields are cast from their
    text regardless of JSON type: a quoted "-5" becomes the number -5, and a number or array in a
    string field becomes its JSON text. Missing, NaN or unparseable fields become null.
    """
    sanitized_json = json_text.replace_bare_nan(col("msg_value"), "null")
    event = col("_event")
    return with_parsed_json(
        messages, "_event", sanitized_json, RAW_ENVELOPE_SCHEMA
    ).select(
        *messages.columns,
        event.isNotNull().alias("is_readable"),
        *_typed_fields(event, ENVELOPE_SCHEMA),
        *_typed_fields(event["payload"], MESSAGE_PAYLOAD_SCHEMA),
    )


def read_parsed(spark: SparkSession, location: str) -> DataFrame:
    """Read and parse all messages currently in the topic at `location`."""
    topic = open_topic(spark, location)
    return parse_messages(topic.for_parsing(topic.read()))


def has_valid_event_time() -> Column:
    """Check that a parsed message's event time is non-null and no later than its append time."""
    return col("occurred_at") <= col("appended_at")


def _typed_fields(parent: Column, schema: StructType) -> list[Column]:
    return [
        json_text.read_field(parent[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
