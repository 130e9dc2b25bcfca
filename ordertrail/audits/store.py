"""Data quality checks for the event store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    size,
    struct,
    when,
)

from ordertrail.events.facts import FACTS, FactDefinition
from ordertrail.functions.money import array_total, to_cents
from ordertrail.operators.frames import rows_of, union_by_name
from ordertrail.schemas import BATCH, LONG, PLACED
from ordertrail.stores.event_store import EventFilter, read_stored_events


def audit_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placed orders in the batch layer whose totals do not match their line items."""
    item_count = size(array_compact("items.order_item_id")).cast(LONG)
    orders = (
        read_stored_events(spark, data_dir, EventFilter(PLACED, source=BATCH))
        .select("store_seq", "payload.*")
        .select(
            "store_seq",
            "order_id",
            "order_value",
            array_total(col("items.price")).alias("list_value"),
            "freight_value",
            array_total(col("items.freight_value")).alias("list_freight"),
            "item_count",
            when(size("items") > 0, item_count).alias("list_count"),
        )
    )
    stored_totals = struct(
        to_cents("order_value"), to_cents("freight_value"), "item_count"
    )
    computed_totals = struct(
        to_cents("list_value"), to_cents("list_freight"), "list_count"
    )
    return orders.filter(stored_totals != computed_totals)


def audit_fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events and items by sync outcome: fact, duplicate key or rejection reason.

    The result fully reconciles the row count of the store with that of each fact table.
    """
    return union_by_name(
        _count_candidates_by_reason(
            fact, read_stored_events(spark, data_dir, EventFilter(fact.event_type))
        )
        for fact in FACTS
    )


def _count_candidates_by_reason(fact: FactDefinition, events: DataFrame) -> DataFrame:
    reason = col("reason")
    outcomes = rows_of(
        [
            {"outcome": "fact", "row_count": col("keys")},
            {
                "outcome": coalesce(reason, lit("repeated_key")),
                "row_count": col("candidates") - col("keys"),
            },
        ]
    )
    return (
        fact.candidates(events)
        .groupBy(reason)
        .agg(
            count("*").alias("candidates"),
            count_distinct(when(reason.isNull(), struct(*fact.key))).alias("keys"),
        )
        .select(lit(fact.name).alias("fact_table"), outcomes)
        .filter(col("row_count") > 0)
    )
