"""Tests for the batch layer, from exports through the event store to the dashboard."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from ordertrail.defaults import CUTOFF_TIME
from ordertrail.definitions import sql_definition
from ordertrail.events.enrichment import enrich_orders
from ordertrail.events.envelopes import ORDER_FIELDS, REVIEW_FIELDS
from ordertrail.plans import batch
from ordertrail.plans.end_to_end import exports_to_dashboard
from ordertrail.plans.maintenance import read_table
from ordertrail.plans.validation import (
    ValidatedEvents,
    release_quarantined_events,
    validate_events,
)
from ordertrail.schemas import APPROVED, ITEM_SCHEMA, PLACED, REVIEWED
from ordertrail.sources.exports import Exports
from ordertrail.stores.event_store import EventStore, read_stored_events
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    column,
    collect_as_dict,
    rows,
)
from tests.shop import (
    make_customer,
    day,
    make_event,
    make_order_item,
    order,
    make_product,
    make_review,
    make_stored_events,
)


@pytest.fixture(scope="module")
def enriched(spark, odd_data):
    return {
        row["order_id"]: row for row in rows(enrich_orders(Exports(spark, odd_data)))
    }


@pytest.mark.parametrize(
    ("order_id", "expected"),
    [
        ("o1", {"order_value": 24.65, "item_count": 6, "customer_state": "AA"}),
        ("o1", {"product_category": "café"}),
        ("no_lines", {"items": None, "order_value": None, "item_count": None}),
        ("no_prices", {"order_value": None, "item_count": 2}),
        ("stranger", {"customer_state": None, "order_value": 10.0}),
        ("backwards", {"product_category": None, "item_count": 1}),
        ("refund", {"order_value": -20.1}),
    ],
)
def test_enrichment(enriched, order_id, expected):
    assert {name: enriched[order_id][name] for name in expected} == expected


def test_extract_job_logs_row_counts_schema_and_preview(spark, odd_data, job_log):
    batch.extract_enriched_orders(spark, odd_data)
    counts_log, schema_log, preview_log = job_log.messages
    assert "'shop_orders': 22" in counts_log
    assert "enriched orders: 22" in schema_log and "items: array" in schema_log
    assert preview_log.count("'order_id'") == 3


@pytest.mark.concurrent
def test_order_payloads_contain_order_fields_and_line_items(spark, odd_data, enriched):
    for event in rows(batch.transform_order_events(spark, odd_data)):
        payload, source_order = (
            json.loads(event["payload"]),
            enriched[event["order_id"]],
        )
        for name in set(ORDER_FIELDS) - {"items"}:
            assert payload.get(name) == source_order[name]
        items = [
            dict.fromkeys(ITEM_SCHEMA.names) | item for item in payload.get("items", [])
        ]
        assert_same_rows(items, source_order["items"] or [])


@pytest.mark.concurrent
def test_review_events_have_unique_deterministic_ids_and_named_fields(spark, odd_data):
    events = rows(batch.transform_review_events(spark, odd_data))
    rerun_ids = column(batch.transform_review_events(spark, odd_data), "event_id")
    assert sorted({event["event_id"] for event in events}) == rerun_ids
    for event in events:
        non_null_fields = {
            name: event[name] for name in REVIEW_FIELDS if event[name] is not None
        }
        assert json.loads(event["payload"]) == non_null_fields


@pytest.mark.concurrent
def test_event_store_load_is_idempotent(spark, odd_data, folder):
    batch.load_event_store(spark, odd_data, folder)
    events_df = batch.load_event_store(spark, odd_data, folder).select("*", "payload.*")
    is_review = events_df.event_type == REVIEWED
    assert_matches_sql(
        events_df.filter(~is_review), odd_data, sql_definition("order_events")
    )
    assert_matches_sql(
        events_df.filter(is_review), odd_data, sql_definition("transform_review_events")
    )
    assert len(collect_as_dict(events_df, "store_seq", "event_id")) == len(
        set(column(events_df, "event_id"))
    )


@pytest.mark.concurrent
def test_order_with_null_id_is_not_loaded_twice(spark, make_data, folder):
    data_dir = make_data(shop_orders=[order(None)])
    assert [
        batch.load_event_store(spark, data_dir, folder).count() for _ in range(2)
    ] == [4, 4]


@pytest.mark.concurrent
def test_incremental_load_appends_new_events_without_changing_existing(
    spark, make_data, folder
):
    old_export_dir = make_data(
        shop_orders=[order("o1", times=[day(0)], status="created")],
        order_items=[make_order_item("o1")],
        order_reviews=[make_review("r1", "o1")],
    )
    new_export_dir = make_data(
        shop_orders=[order("o1", times=[day(0.5), day(1)], status="approved")],
        order_items=[make_order_item("o1"), make_order_item("o1", 2)],
        order_reviews=[make_review("r1", "o1")] * 2,
    )
    initial_events = rows(
        batch.load_event_store(spark, old_export_dir, folder).orderBy("store_seq")
    )
    all_events = rows(
        batch.load_event_store(spark, new_export_dir, folder).orderBy("store_seq")
    )
    assert all_events[:2] == initial_events
    new_events = [
        (event["event_type"], event["payload"]["order_value"])
        for event in all_events[2:]
    ]
    assert sorted(new_events) == [(APPROVED, 20.0), (REVIEWED, None)]


@pytest.mark.concurrent
def test_validation_splits_events_into_valid_and_quarantined_without_data_loss(
    spark, odd_data, folder
):
    events_df = read_stored_events(spark, odd_data)
    result = validate_events(events_df, folder, CUTOFF_TIME)
    quarantined = rows(read_table(spark, folder))
    assert_same_rows(rows(result.valid) + quarantined, rows(events_df))
    assert (result.total, result.dropped) == (events_df.count(), len(quarantined))
    reasons = {row["event_id"]: row["reason"] for row in quarantined}
    assert reasons["too_late"] == "future_time" and "delivered" not in reasons
    assert reasons["v3"] == "missing_score" and "v2" not in reasons


@pytest.mark.concurrent
def test_percent_dropped_is_none_for_empty_input(spark, empty_data, folder):
    result = validate_events(read_stored_events(spark, empty_data), folder)
    assert (result.passed, result.percent_dropped) == (0, None)


@pytest.mark.concurrent
def test_pipeline_reprocesses_quarantined_order_after_correction(
    spark, make_data, folder
):
    def make_export(second_customer_id):
        return make_data(
            shop_orders=[order("o1"), order("o2", second_customer_id, [day(3)])],
            order_items=[make_order_item("o1"), make_order_item("o2", price=30.0)],
            shop_customers=[make_customer("c1")],
            shop_products=[make_product("p1")],
            order_reviews=[make_review("r1", "o1")],
        )

    def run_pipeline(data_dir):
        return tuple(exports_to_dashboard(spark, data_dir, folder).first())

    def read_quarantine_reasons():
        return collect_as_dict(
            read_table(spark, f"{folder}/quarantine_events"), "event_id", "reason"
        )

    assert run_pipeline(make_export(None)) == (4, 1, 1, 1, 1, 10.0, 10.0)
    assert read_quarantine_reasons() == {f"batch-o2-{PLACED}": "missing_customer_id"}
    corrected_dir = make_export("c1")
    assert (
        run_pipeline(corrected_dir)
        == run_pipeline(corrected_dir)
        == (5, 1, 2, 2, 1, 40.0, 20.0)
    )
    assert read_quarantine_reasons() == {}
    assert EventStore(spark, folder).read().count() == 6


@pytest.mark.concurrent
def test_future_dated_events_are_released_exactly_once_when_due(
    spark, make_data, folder
):
    now = datetime.now(UTC).replace(tzinfo=None)
    hour = timedelta(hours=1)
    events = (
        make_event("old"),
        make_event("due", occurred_at=now - hour),
        make_event("anonymous", customer_id=""),
    )
    data_dir = make_data(
        stored_events=make_stored_events(
            *events, make_event("ahead", occurred_at=now + hour)
        )
    )

    def run_release(**kwargs):
        revalidated_df = release_quarantined_events(spark, data_dir, folder, **kwargs)
        return collect_as_dict(revalidated_df, "event_id", "reason")

    quarantined = {"anonymous": "missing_customer_id", "ahead": "future_time"}
    assert [run_release(as_of="2024-07-01"), run_release(), run_release()] == [
        {},
        quarantined | {"due": None},
        quarantined,
    ]
    single_pass_result = validate_events(
        read_stored_events(spark, data_dir), f"{folder}/direct"
    )
    assert_same_rows(
        rows(ValidatedEvents(spark, folder).valid.read()),
        rows(single_pass_result.valid),
    )
    assert_same_rows(
        rows(ValidatedEvents(spark, folder).held.read()),
        rows(single_pass_result.rejected),
    )


def test_ids_with_same_binary_or_numeric_value_do_not_collide(spark, make_data):
    ids = ["6a" * 16, "6A" * 16, "j" * 16, "6a" * 16 + "\n", "0" * 32, ""]
    data_dir = make_data(
        shop_orders=list(map(order, ids)),
        order_items=[
            make_order_item(order_id, price=float(price))
            for price, order_id in enumerate(ids)
        ],
    )
    orders_df = enrich_orders(Exports(spark, data_dir), uses_items=True)
    assert collect_as_dict(orders_df, "order_value", "order_id") == dict(enumerate(ids))
