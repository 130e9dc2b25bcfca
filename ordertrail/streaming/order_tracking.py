"""Per-order tracking that tolerates late, duplicate and out-of-order events.

Order state is a streaming min/max aggregation, so it is unaffected by arrival order or
duplicates. Each batch writes only the orders it updated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    timestamp_add,
    unix_micros,
    when,
)

from ordertrail.events.messages import has_valid_event_time
from ordertrail.functions.text import non_empty
from ordertrail.operators.frames import materialized, union_by_name
from ordertrail.schemas import (
    APPROVED,
    ARRIVAL_ORDER,
    DELIVERED,
    LIFECYCLE_TYPES,
    PLACED,
    SHIPPED,
    STRING,
    TIMESTAMP,
    build_schema,
)
from ordertrail.stores.table import Table
from ordertrail.streaming.runner import StreamJob

EVENT_TYPE_BY_STEP_COLUMN = {
    "placed_at": PLACED,
    "approved_at": APPROVED,
    "shipped_at": SHIPPED,
    "delivered_at": DELIVERED,
}

ORDER_STATE_SCHEMA = build_schema(
    order_id=STRING,
    stage=STRING,
    order_status=STRING,
    **dict.fromkeys(EVENT_TYPE_BY_STEP_COLUMN, TIMESTAMP),
    last_seen_at=TIMESTAMP,
)

SHIPMENT_SCHEMA = build_schema(
    order_id=STRING, approved_at=TIMESTAMP, due_at=TIMESTAMP, shipped_at=TIMESTAMP
)

WITHDRAWN = "withdrawn"


def stream_order_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Maintain `order_state`: each order's furthest stage, step timestamps and latest status."""
    job = StreamJob.open(spark, out_dir, "order_state", batch_size)
    table = Table(
        spark, f"{job.folder}/order_state", ORDER_STATE_SCHEMA, key=["order_id"]
    )
    stages = [
        when(isnotnull(ts_col), stage)
        for ts_col, stage in reversed(EVENT_TYPE_BY_STEP_COLUMN.items())
    ]
    orders = (
        job.parsed(data_dir)
        .filter(_is_valid_order_event(*LIFECYCLE_TYPES))
        .groupBy("order_id")
        .agg(
            *[
                _earliest_event_time(event_type).alias(ts_col)
                for ts_col, event_type in EVENT_TYPE_BY_STEP_COLUMN.items()
            ],
            max_by("order_status", struct(*ARRIVAL_ORDER)).alias("order_status"),
            F.max("appended_at").alias("last_seen_at"),
        )
        .withColumn("stage", coalesce(*stages))
    )
    job.drain_updates(orders, lambda batch_df, _batch_id: table.upsert(batch_df))
    return table.read()


class ShipmentMonitor:
    """Maintains `shipment_alerts`, plus `awaited_shipments` for unshipped orders not yet due.

    Tracking pending orders lets an alert fire even if no further message arrives for the order.
    Only orders approved within the allowed time are pending, so that table stays bounded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.alerts = Table(
            spark,
            f"{folder}/shipment_alerts",
            build_schema(SHIPMENT_SCHEMA, alert_state=STRING),
            key=["order_id"],
        )
        self.awaited = Table(spark, f"{folder}/awaited_shipments", SHIPMENT_SCHEMA)

    def current_alerts(self) -> DataFrame:
        """Return the alerts that have not been withdrawn."""
        return self.alerts.read().filter(col("alert_state") != WITHDRAWN)

    def update(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Advance the clock to the batch's latest arrival; raise, update and withdraw alerts."""
        # Materialize, since every further action on the batch would hit the state store again.
        with materialized(batch_df) as materialized_df:
            self._advance(materialized_df)

    def _advance(self, batch_df: DataFrame) -> None:
        previous_clock = lit(self.awaited.last_commit().notes.get("clock"))
        clock_micros = batch_df.agg(
            greatest(F.max(unix_micros("last_seen_at")), previous_clock)
        ).first()[0]
        if clock_micros is None:
            return
        updates = batch_df.dropna(subset=["order_id", "approved_at"]).select(
            SHIPMENT_SCHEMA.names
        )
        orders = union_by_name(
            [self.awaited.read().join(updates, "order_id", "left_anti"), updates]
        )

        is_unshipped = col("shipped_at").isNull()
        is_past_due = unix_micros("due_at") < clock_micros
        is_on_time = col("shipped_at") <= col("due_at")
        overdue = orders.filter(is_past_due & (is_unshipped | ~is_on_time))
        withdrawn = updates.filter(is_on_time).join(
            self.current_alerts().select("order_id"), "order_id"
        )
        alert_state = (
            when(is_unshipped, "open")
            .when(is_on_time, WITHDRAWN)
            .otherwise("shipped_late")
        )

        # Write alerts first, so an order is not removed from the pending set before its alert exists.
        self.alerts.upsert(
            union_by_name([overdue, withdrawn]).withColumn("alert_state", alert_state)
        )
        self.awaited.replace(
            orders.filter(is_unshipped & ~is_past_due), clock=clock_micros
        )


def stream_overdue_shipments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int | None = None,
    allowed_hours: int = 120,
) -> DataFrame:
    """Alert on orders not shipped within `allowed_hours` of approval; return the alerts.

    The current time is the latest arrival time of any message in the topic. A late message showing
    that the order shipped on time withdraws its alert.
    """
    job = StreamJob.open(spark, out_dir, "overdue_shipments", batch_size)
    monitor = ShipmentMonitor(spark, job.folder)
    # All other messages are grouped under a null order id and only advance the clock.
    order_id = when(
        _is_valid_order_event(APPROVED, SHIPPED, DELIVERED), col("order_id")
    )
    orders = (
        job.parsed(data_dir)
        .groupBy(order_id.alias("order_id"))
        .agg(
            _earliest_event_time(APPROVED).alias("approved_at"),
            _earliest_event_time(SHIPPED, DELIVERED).alias("shipped_at"),
            F.max("appended_at").alias("last_seen_at"),
        )
        .withColumn("due_at", timestamp_add("HOUR", lit(allowed_hours), "approved_at"))
    )
    job.drain_updates(orders, monitor.update)
    return monitor.current_alerts()


def _is_valid_order_event(*event_types: str) -> Column:
    return (
        col("event_type").isin(*event_types)
        & non_empty("order_id")
        & has_valid_event_time()
    )


def _earliest_event_time(*event_types: str) -> Column:
    return F.min(when(col("event_type").isin(*event_types), col("occurred_at")))
