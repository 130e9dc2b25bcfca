"""Tests for loading fact tables from an event store that contains duplicates."""

from ordertrail.events.facts import EVENT_FACTS, ITEM_FACTS
from ordertrail.stores.event_store import EventStore, read_stored_events
from ordertrail.stores.serving import ServingLayer
from ordertrail.stores.table import Table
from tests.comparison import assert_same_rows, rows
from tests.shop import make_event, item, make_stored_events


def test_only_facts_with_duplicate_keys_are_shuffled(
    spark, make_data, folder, capsys, monkeypatch
):
    items = [item(1, price=5.0), item(1, price=7.0), item(2)]
    events = make_stored_events(
        make_event("e1", items=items), make_event("e2", order_id="o2", items=[item()])
    )
    store = EventStore(spark, folder)
    layer = ServingLayer(spark, folder)
    store.replace(read_stored_events(spark, make_data(stored_events=events)))
    original_append = Table.append

    def explain_and_append(table, facts, **kwargs):
        facts.explain()
        return original_append(table, facts, **kwargs)

    monkeypatch.setattr(Table, "append", explain_and_append)
    layer.catch_up(store, [EVENT_FACTS])
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan
    assert layer.catch_up(store, [ITEM_FACTS])[ITEM_FACTS.name].inserted == 3
    for fact in (EVENT_FACTS, ITEM_FACTS):
        assert_same_rows(rows(layer.read(fact)), rows(fact.rows(store.read())))
