"""Job registry. Each job takes a SparkSession and a data directory, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ordertrail.audits import exports as export_audits
from ordertrail.audits import store as store_audits
from ordertrail.audits import topic as topic_audits
from ordertrail.learning import forecast, order_models, recommendations, segments
from ordertrail.plans import (
    batch,
    documents,
    end_to_end,
    landing,
    layers,
    maintenance,
    recovery,
    recurring,
    serving,
    updates,
    validation,
)
from ordertrail.reports import (
    baskets,
    customers,
    dashboard,
    estimates,
    event_reads,
    lifecycle,
    products,
)
from ordertrail.streaming import (
    consumer,
    dedup,
    file_events,
    live_figures,
    monitor,
    order_tracking,
    producer,
    routing,
)

Job = Callable[..., DataFrame]

GROUPS: dict[str, list[Job]] = {
    "Batch layer": [
        batch.extract_enriched_orders,
        batch.transform_order_events,
        batch.transform_review_events,
        batch.transform_event_log,
        batch.load_event_store,
        validation.validate_order_events,
        validation.validate_review_events,
        validation.validation_report,
        validation.release_quarantined_events,
        end_to_end.exports_to_dashboard,
    ],
    "Delivered files": [
        recurring.deliveries_to_event_store,
        landing.land_export_files,
        landing.read_review_files,
        landing.infer_export_schemas,
        updates.merge_order_updates,
        updates.refresh_order_totals,
        file_events.stream_order_file_events,
    ],
    "Event store": [
        event_reads.order_timelines,
        event_reads.latest_events_per_type,
        event_reads.events_by_state_and_source,
        event_reads.events_in_time_range,
        maintenance.compact_event_store,
        maintenance.replay_event_store,
        recovery.rebuild_exports_from_events,
        documents.event_documents_json_round_trip,
        documents.write_documents_in_chunks,
    ],
    "Stream layer": [
        producer.publish_order_messages,
        consumer.consume_order_messages,
        consumer.exports_to_stream_store,
        monitor.stream_progress_monitor,
        routing.stream_fact_events,
        routing.stream_into_event_store,
        routing.stream_dead_letters,
        routing.stream_customer_enrichment,
        dedup.stream_dedup_bounded_lateness,
        live_figures.stream_hourly_event_counts,
        live_figures.stream_live_state_kpis,
        live_figures.stream_trending_categories,
        order_tracking.stream_order_state,
        order_tracking.stream_overdue_shipments,
    ],
    "Serving layer": [
        serving.sync_serving_layer,
        serving.sync_fact_events,
        serving.sync_fact_reviews,
        serving.sync_fact_order_items,
        serving.sync_facts_to_database,
        serving.reprocess_corrected_facts,
        layers.merge_batch_and_stream,
        layers.reconcile_batch_and_stream,
        layers.republish_lost_events,
    ],
    "Dashboard": [
        dashboard.dashboard_headline_kpis,
        dashboard.category_revenue_ranking,
        dashboard.weekly_orders_peak,
        dashboard.state_order_summary,
        dashboard.review_score_distribution,
        dashboard.dashboard_revenue_cube,
        estimates.approx_distinct_customers,
        estimates.approx_order_value_quantiles,
        estimates.approx_best_selling_products,
    ],
    "Reports": [
        lifecycle.order_funnel_by_month,
        lifecycle.stage_durations_by_state,
        lifecycle.daily_open_order_backlog,
        lifecycle.review_score_by_delivery_time,
        products.category_review_scores,
        products.top_products_per_category,
        products.daily_revenue_trend,
        customers.customer_cohort_retention,
        customers.customer_order_history,
        baskets.products_bought_together,
        baskets.product_bundle_groups,
    ],
    "Audits": [
        export_audits.profile_export_columns,
        export_audits.audit_references,
        export_audits.audit_lifecycle_times,
        export_audits.audit_item_key_conflicts,
        store_audits.audit_order_totals,
        store_audits.audit_fact_coverage,
        topic_audits.audit_topic_offsets,
        topic_audits.message_field_census,
        topic_audits.message_arrival_delay,
    ],
    "Models": [
        segments.customer_segments,
        order_models.predict_low_review,
        order_models.predict_delivery_days,
        forecast.forecast_weekly_orders,
        recommendations.recommend_products,
    ],
    "Tables": [maintenance.read_table, maintenance.compact_table],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in GROUPS.values() for job in jobs}
