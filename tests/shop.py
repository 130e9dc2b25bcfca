"""Row factories for the shop's tables. Rows are valid unless a test overrides the defaults."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordertrail.schemas import (
    DELIVERED_FILE_SCHEMA,
    ENVELOPE_SCHEMA,
    EXPORT_SCHEMAS,
    EVENT_TYPE_BY_TIME_COLUMN,
    MESSAGE_SCHEMA,
    PLACED,
    REVIEWED,
    STORED_EVENT_SCHEMA,
)

SCHEMAS = EXPORT_SCHEMAS | {
    "export_files": DELIVERED_FILE_SCHEMA,
    "stored_events": STORED_EVENT_SCHEMA,
    "order_messages": MESSAGE_SCHEMA,
}


def day(offset: float) -> datetime:
    """Return the timestamp `offset` days after Monday, 1 January 2024."""
    return datetime(2024, 1, 1) + timedelta(days=offset)


def order(
    order_id,
    customer_id="c1",
    times=(day(0), day(1), day(2), day(5)),
    status="delivered",
):
    base_fields = {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
    }
    return base_fields | dict(zip(EVENT_TYPE_BY_TIME_COLUMN, times))


def make_order_item(order_id, line_number=1, product_id="p1", price=10.0, freight=1.0):
    return _make_row("order_items", order_id, line_number, product_id, price, freight)


def make_customer(customer_id, state="AA", city="Alder"):
    return _make_row("shop_customers", customer_id, state, city)


def make_product(product_id, category="toys"):
    return _make_row("shop_products", product_id, category)


def make_review(review_id, order_id, score=5, created_at=day(6), comment=None):
    return _make_row("order_reviews", review_id, order_id, score, comment, created_at)


def make_export_file(file_name, table, *records, landed=day(370), line_end="\n"):
    header = ",".join(EXPORT_SCHEMAS[table].names) if table in EXPORT_SCHEMAS else "a,b"
    return _make_row(
        "export_files", file_name, table, landed, line_end.join([header, *records, ""])
    )


def item(line_number=1, product_id="p1", price=10.0, freight=1.0, category="toys"):
    return make_order_item(None, line_number, product_id, price, freight) | {
        "category": category
    }


def make_event(event_id, event_type=PLACED, **overrides):
    """Build an event, by default for order `o1`. Overrides set envelope or payload fields."""
    common_defaults = {
        "event_id": event_id,
        "event_type": event_type,
        "occurred_at": day(0),
        "ingested_at": day(30),
        "source": "batch",
        "order_id": "o1",
        "customer_id": "c1",
        "customer_state": "AA",
    }
    type_defaults = (
        {"review_score": 5} if event_type == REVIEWED else {"order_value": 10.0}
    )
    payload = common_defaults | type_defaults | overrides
    return {name: payload.pop(name) for name in ENVELOPE_SCHEMA.names} | {
        "payload": payload
    }


def make_stored_events(*events, first_seq=1):
    """Build event store rows, assigning increasing `store_seq` values in the given order."""
    return [
        row | {"store_seq": first_seq + 3 * index} for index, row in enumerate(events)
    ]


def make_event_json(event_id, event_type=PLACED, **overrides):
    """Build a JSON message value. A float NaN is written unquoted, matching the shop's producer."""
    return json.dumps(
        make_event(event_id, event_type, source="stream", **overrides), default=str
    )


def make_message(offset, value, appended_at=day(10), partition=0, key="o1"):
    return _make_row("order_messages", key, value, partition, offset, appended_at)


def write_rows(path: Path, schema: StructType, rows: list[dict]) -> None:
    """Write one Parquet file with timezone-naive timestamps, matching the shop's source files."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schema, timestamp_utc=False)), path
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def _make_row(table: str, *values) -> dict:
    return dict(zip(SCHEMAS[table].names, values, strict=True))
