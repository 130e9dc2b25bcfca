"""The end-to-end batch pipeline: exports, events, validation, event store, facts and metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ordertrail.defaults import NOW
from ordertrail.events.facts import EVENT_FACTS, ITEM_FACTS, REVIEW_FACTS
from ordertrail.events.increments import NewEvents
from ordertrail.folders import output_folder
from ordertrail.operators.frames import combine_aggregates
from ordertrail.plans.validation import validate_events
from ordertrail.reports.dashboard import order_metrics, revenue_metric
from ordertrail.session import run_concurrently
from ordertrail.sources.exports import Exports
from ordertrail.stores.event_store import EventStore
from ordertrail.stores.serving import ServingLayer

log = logging.getLogger(__name__)


def exports_to_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = NOW
) -> DataFrame:
    """Run every stage from the five exports to the fact tables and return the dashboard metrics.

    Invalid events go to `quarantine_events` and valid ones to the event store, from which the
    facts are synced. Each stage inserts only missing rows, so the job is idempotent.
    """
    folder = output_folder(spark, out_dir)
    exports = Exports(spark, data_dir)
    store = EventStore.for_adding(spark, folder)
    new_events, _ = run_concurrently(
        spark,
        lambda: NewEvents.find(exports, store).materialized(),
        exports.report_sizes,
    )
    validation = validate_events(
        new_events.rows(), f"{folder}/quarantine_events", as_of
    )
    log.info("events inserted: %d", store.append(validation.valid).rows)

    serving_layer = ServingLayer(spark, folder)
    serving_layer.catch_up(store)

    return combine_aggregates(
        serving_layer.read(EVENT_FACTS).agg(
            count("*").alias("order_events"), *order_metrics()
        ),
        serving_layer.read(REVIEW_FACTS).agg(count("*").alias("review_events")),
        serving_layer.read(ITEM_FACTS).agg(
            count("*").alias("item_rows"), revenue_metric()
        ),
    ).select(
        "order_events",
        "review_events",
        "item_rows",
        "total_orders",
        "total_states",
        "total_revenue",
        "avg_order_value",
    )
