"""Tests for fact table corrections and for repeated, incremental and interrupted syncs."""

import pytest

from ordertrail.definitions import sql_definition
from ordertrail.events.facts import EVENT_FACTS, ITEM_FACTS
from ordertrail.plans import serving
from ordertrail.reports import dashboard
from ordertrail.schemas import REVIEWED
from ordertrail.stores.event_store import EventStore, read_stored_events
from ordertrail.stores.serving import ServingLayer, SyncOutcome
from ordertrail.streaming.routing import stream_fact_events
from tests.comparison import assert_matches_sql, column, collect_as_dict
from tests.shop import (
    make_event,
    make_event_json,
    item,
    make_message,
    make_stored_events,
)


@pytest.fixture(scope="module")
def events(spark, make_data):
    return lambda *rows: read_stored_events(
        spark, make_data(stored_events=make_stored_events(*rows))
    )


@pytest.fixture(scope="module")
def synced_dir(spark, odd_data, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("facts"))
    serving.sync_serving_layer(spark, odd_data, folder)
    return folder


@pytest.mark.concurrent
def test_sync_counts_skipped_rows_and_is_idempotent(spark, events, folder):
    events_df = events(
        make_event("e1", items=[item(1), item(1), item(None), item(2, None)]),
        make_event("e2", order_value=-1.0),
        make_event("v1", REVIEWED, review_score=6),
    )
    layer = ServingLayer(spark, folder)
    skipped_items = {
        "order_without_items": 1,
        "missing_product_id": 1,
        "missing_key": 1,
    }
    assert layer.sync(events_df) == {
        "fct_events": SyncOutcome(offered=1, skipped={"negative_value": 1}, inserted=1),
        "fct_reviews": SyncOutcome(
            offered=0, skipped={"score_out_of_range": 1}, inserted=0
        ),
        "fct_order_items": SyncOutcome(offered=2, skipped=skipped_items, inserted=1),
    }
    assert [outcome.inserted for outcome in layer.sync(events_df).values()] == [0, 0, 0]
    assert column(layer.unkeyed_items.read(), "list_index") == [2]


@pytest.mark.concurrent
def test_resumed_run_reports_insert_counts_of_completed_tables(spark, events, folder):
    events_df = events(make_event("e1", items=[item()]))
    ServingLayer(spark, folder).sync(events_df, [EVENT_FACTS], run_id="night")
    outcomes = ServingLayer(spark, folder).sync(events_df, run_id="night")
    assert [outcome.inserted for outcome in outcomes.values()] == [1, 0, 1]
    assert ServingLayer(spark, folder).read(EVENT_FACTS).count() == 1


@pytest.mark.concurrent
def test_catch_up_is_incremental_unless_store_was_rewritten(spark, events, folder):
    store = EventStore(spark, folder)
    layer = ServingLayer(spark, folder)

    def catch_up():
        outcome = layer.catch_up(store, [ITEM_FACTS])[ITEM_FACTS.name]
        return outcome.offered, outcome.inserted

    store.append(events(make_event("e1", items=[item(1), item(2), item(3)])))
    assert catch_up() == (3, 3)
    store.append(
        events(make_event("e2", items=[item(3, price=1.0), item(4, price=1.0)]))
    )
    assert catch_up() == (2, 1)
    assert catch_up() == (0, 0)
    store.replace(store.read())
    assert catch_up() == (5, 0)
    facts = serving.sync_fact_order_items(spark, folder, folder)
    assert collect_as_dict(facts, "order_item_id", "price") == {
        1: 10.0,
        2: 10.0,
        3: 10.0,
        4: 1.0,
    }


@pytest.mark.concurrent
def test_other_writers_do_not_hide_facts_or_trigger_rescan(
    spark, events, make_data, folder
):
    store = EventStore(spark, folder)
    layer = ServingLayer(spark, folder)
    store.append(events(make_event("e1"), make_event("e1", order_value=3.0)))

    def stream_event(event_id):
        topic = make_data(order_messages=[make_message(0, make_event_json(event_id))])
        stream_fact_events(spark, topic, folder)

    def sync_and_count_offered(run_id=None):
        return layer.catch_up(store, [EVENT_FACTS], run_id)[EVENT_FACTS.name].offered

    stream_event("m1")
    assert column(EVENT_FACTS.read(spark, folder), "event_id") == ["e1", "m1"]
    assert sync_and_count_offered("night") == 2
    stream_event("m2")
    serving.reprocess_corrected_facts(spark, folder, folder)
    assert [sync_and_count_offered("night"), sync_and_count_offered()] == [2, 0]


def test_correction_persists_across_syncs_and_is_idempotent(
    spark, odd_data, folder, job_log
):
    def run_and_get_e1_value(job):
        return collect_as_dict(job(spark, odd_data, folder), "event_id", "order_value")[
            "e1"
        ]

    assert run_and_get_e1_value(serving.sync_fact_events) == 40.5
    assert run_and_get_e1_value(serving.reprocess_corrected_facts) == 10.0
    assert run_and_get_e1_value(serving.sync_fact_events) == 10.0
    assert run_and_get_e1_value(serving.reprocess_corrected_facts) == 10.0
    assert job_log.messages[-1] == "fct_events: 0 rows inserted, 0 replaced"


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "report",
    [
        dashboard.dashboard_headline_kpis,
        dashboard.category_revenue_ranking,
        dashboard.weekly_orders_peak,
        dashboard.state_order_summary,
        dashboard.review_score_distribution,
        dashboard.dashboard_revenue_cube,
    ],
)
def test_reports_depend_only_on_fact_tables(spark, odd_data, synced_dir, report):
    assert_matches_sql(
        report(spark, synced_dir), odd_data, sql_definition(report.__name__)
    )


@pytest.mark.concurrent
def test_fact_tables_can_be_queried_in_sql(spark, synced_dir):
    ServingLayer(spark, synced_dir).register_views()
    scores = spark.sql("SELECT event_id, review_score FROM fct_reviews")
    assert collect_as_dict(scores, "event_id", "review_score") == {
        "v1": 2,
        "v2": 1,
        "v4": 4,
    }
