"""Tests for incrementally detecting new events without shuffling the full history."""

import pytest

from ordertrail.events import envelopes
from ordertrail.events.increments import NewEvents
from ordertrail.plans.recurring import deliveries_to_event_store
from ordertrail.schemas import PLACED, REVIEWED
from ordertrail.session import temporary_settings
from ordertrail.sources.exports import Exports
from ordertrail.stores.event_store import EventStore
from tests.comparison import column, collect_as_dict
from tests.shop import make_export_file, make_order_item, order, make_review


@pytest.fixture
def store(spark, make_data, folder):
    event_store = EventStore(spark, folder)
    exports = Exports(spark, make_data(shop_orders=[order("old")]))
    event_store.append(NewEvents.find(exports, event_store).rows())
    return event_store


def test_items_of_stored_orders_are_filtered_before_shuffle(
    spark, make_data, store, capsys
):
    items = [make_order_item("old"), make_order_item("new"), make_order_item("new", 2)]
    exports = Exports(
        spark, make_data(shop_orders=[order("old"), order("new")], order_items=items)
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        new_events = NewEvents.find(exports, store)
        new_events.orders.explain()
    (semi_join,) = [
        line for line in capsys.readouterr().out.splitlines() if "LeftSemi" in line
    ]
    assert "BroadcastHashJoin" in semi_join
    assert column(new_events.rows(), "payload.order_value") == [20.0] * 4


def test_only_orders_in_delivered_files_are_rechecked(spark, make_data, monkeypatch):
    files = [
        make_export_file(
            "a.csv", "shop_orders", "new,c1,created,2025-01-02 00:00:00,,,"
        ),
        make_export_file(
            "b.csv", "order_reviews", "r3,reviewed,4,,2025-01-03 00:00:00"
        ),
    ]
    data_dir = make_data(
        shop_orders=[order("quiet"), order("reviewed", "c2")],
        order_reviews=[make_review("r1", "quiet"), make_review("r2", "reviewed")],
        export_files=files,
    )
    compared_order_ids = set()
    original_without_steps = envelopes.without_steps

    def spy_without_steps(orders, steps):
        compared_order_ids.update(column(orders, "order_id"), column(steps, "order_id"))
        return original_without_steps(orders, steps)

    monkeypatch.setattr(envelopes, "without_steps", spy_without_steps)
    new_events = deliveries_to_event_store(spark, data_dir)
    assert collect_as_dict(new_events, "event_type", "customer_id") == {
        PLACED: "c1",
        REVIEWED: "c2",
    }
    assert compared_order_ids == {"new", "reviewed"}
