"""Tests for ingesting and merging delivered files. The malformed records are synthetic."""

import os

import pytest

from ordertrail.definitions import sql_definition
from ordertrail.events.enrichment import order_totals
from ordertrail.plans.landing import LandingZone, land_export_files
from ordertrail.plans.maintenance import read_table
from ordertrail.plans.recurring import deliveries_to_event_store
from ordertrail.plans.updates import (
    merge_order_updates,
    merge_orders,
    refresh_order_totals,
)
from ordertrail.schemas import APPROVED, PLACED, REVIEWED
from ordertrail.sources.deliveries import parse_order_records, read_deliveries
from ordertrail.sources.exports import read_export
from ordertrail.streaming.file_events import stream_order_file_events
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    column,
    collect_as_dict,
    rows,
)
from tests.restarts import SimulatedCrash, crash, remove_last_batch_commit
from tests.shop import (
    SCHEMAS,
    make_customer,
    day,
    make_export_file,
    make_order_item,
    order,
    write_rows,
)


def write_export_file(directory, file_name, table, *records):
    (directory / file_name).write_text(
        make_export_file(file_name, table, *records)["file_text"]
    )


@pytest.mark.concurrent
def test_each_file_in_directory_is_ingested_once(spark, tmp_path_factory, folder):
    inbox = tmp_path_factory.mktemp("inbox")
    write_export_file(
        inbox, "order_items_1.csv", "order_items", "o1,1,p1,2.50,1", "o1,two,p1,2.50,1"
    )
    land_export_files(spark, str(inbox), folder)
    write_export_file(inbox, "order_items_2.csv", "order_items", "o2,1", "o3,1,p1,,")
    write_export_file(inbox, "notes.csv", "notes", "1,2")
    write_export_file(inbox, "50% of é+.csv", "notes")
    (inbox / "no bytes.csv").touch()
    ledger_df = land_export_files(spark, str(inbox), folder)

    expected_valid_counts = {
        "order_items_1.csv": 1,
        "order_items_2.csv": 1,
        "notes.csv": 0,
    }
    expected_valid_counts |= {"50% of é+.csv": 0, "no bytes.csv": 0}
    assert (
        collect_as_dict(ledger_df, "file_name", "good_records") == expected_valid_counts
    )
    landing_zone = LandingZone(spark, folder)
    items_df = landing_zone.tables["order_items"].read()
    assert collect_as_dict(items_df, "order_id", "price") == {"o1": 2.5, "o3": None}
    assert collect_as_dict(landing_zone.quarantine.read(), "record_text", "reason") == {
        "o1,two,p1,2.50,1": "bad_order_item_id",
        "o2,1": "field_count",
        "1,2": "unknown_table",
    }


def test_ingestion_recovers_from_crash_before_ledger_write(
    spark, odd_data, folder, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(LandingZone, "_tally", crash)
        land_export_files(spark, odd_data, folder)
    ledger_df = land_export_files(spark, odd_data, folder)
    assert_matches_sql(ledger_df, odd_data, sql_definition("land_export_files"))


@pytest.mark.concurrent
def test_order_merge_is_idempotent(spark, odd_data, folder):
    merge_order_updates(spark, odd_data, folder)
    merged_df = merge_order_updates(spark, odd_data, folder).drop("outcome")
    valid_updates_df = parse_order_records(read_deliveries(spark, odd_data)).filter(
        "reason is null"
    )
    remerged_df = merge_orders(merged_df, valid_updates_df)
    assert set(column(remerged_df, "outcome")) == {"unchanged"}
    assert_same_rows(rows(remerged_df), rows(merged_df))
    assert read_table(spark, f"{folder}/quarantine_order_updates").count() == 6


def test_incremental_totals_match_full_rebuild_after_rerun(
    spark, odd_data, folder, job_log
):
    refresh_order_totals(spark, odd_data, folder)
    refresh_order_totals(spark, odd_data, folder)
    assert job_log.messages == ["order totals changed: 3", "order totals changed: 0"]
    late_items_df = read_table(spark, f"{folder}/late_order_lines")
    assert collect_as_dict(late_items_df, "order_id", "price") == {
        "o1": 3.3,
        "new1": -3.0,
        "no_prices": None,
    }
    rebuilt_df = order_totals(
        read_export(spark, odd_data, "order_items").union(late_items_df)
    )
    assert_same_rows(
        rows(read_table(spark, f"{folder}/order_totals")), rows(rebuilt_df)
    )


@pytest.mark.concurrent
def test_file_stream_processes_new_files_regardless_of_mtime(
    spark, tmp_path_factory, folder
):
    inbox = tmp_path_factory.mktemp("inbox")
    write_rows(inbox / "shop_orders.parquet", SCHEMAS["shop_orders"], [])
    timestamp = "2025-01-02 03:04:05"
    write_export_file(
        inbox, "shop_orders_1.csv", "shop_orders", f"o1,c1,created,{timestamp},,,"
    )
    stream_order_file_events(spark, str(inbox), folder)
    remove_last_batch_commit(folder)

    write_export_file(
        inbox,
        "shop_orders_2.csv",
        "shop_orders",
        f"o1,c1,approved,{timestamp},{timestamp},,",
    )
    os.utime(inbox / "shop_orders_2.csv", (1e9, 1e9))
    events_df = stream_order_file_events(spark, str(inbox), folder)
    expected_source_files = {PLACED: "shop_orders_1.csv", APPROVED: "shop_orders_2.csv"}
    assert (
        collect_as_dict(events_df, "event_type", "file_name") == expected_source_files
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("batch_size", [1, 2, None])
def test_files_with_same_mtime_are_processed_in_name_order(
    spark, tmp_path, folder, batch_size
):
    inbox = tmp_path / "inbox"
    write_rows(inbox / "shop_orders.parquet", SCHEMAS["shop_orders"], [])
    for letter in "cadb":
        write_export_file(
            inbox,
            f"shop_orders_{letter}.csv",
            "shop_orders",
            f"o1,c1,created,{day(370)},,,",
        )
        os.utime(inbox / f"shop_orders_{letter}.csv", (1e9, 1e9))
    events_df = stream_order_file_events(spark, str(inbox), folder, batch_size)
    assert column(events_df, "file_name") == ["shop_orders_a.csv"]


@pytest.mark.concurrent
def test_late_item_is_not_double_counted_when_next_export_includes_it(
    spark, make_data, folder
):
    late_files = [
        make_export_file(
            "late.csv", "order_items", "o1,2,p1,5.00,1.00", "o3,1,p1,2.00,"
        )
    ]

    def refresh_totals(*items, files=()):
        refresh_order_totals(
            spark, make_data(order_items=items, export_files=files), folder
        )
        return sorted(map(tuple, read_table(spark, f"{folder}/order_totals").collect()))

    o1_totals = ("o1", 15.0, 2.0, 2)
    o3_totals = ("o3", 2.0, None, 1)
    assert refresh_totals(
        make_order_item("o1"), make_order_item("gone"), files=late_files
    ) == [("gone", 10.0, 1.0, 1), o1_totals, o3_totals]
    updated_items = [
        make_order_item("o1"),
        make_order_item("o1", 2, price=5.0),
        make_order_item("o2", price=7.0),
    ]
    assert (
        refresh_totals(*updated_items)
        == refresh_totals(*updated_items, files=late_files)
        == [o1_totals, ("o2", 7.0, 1.0, 1), o3_totals]
    )


@pytest.mark.concurrent
def test_deliveries_update_exports_event_store_and_facts_idempotently(
    spark, make_data, tmp_path, folder
):
    data_dir = make_data(
        shop_orders=[order("o1", times=[day(0)])],
        order_items=[make_order_item("o1")],
        shop_customers=[make_customer("c1")],
    )
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    write_export_file(
        inbox, "shop_orders_1.csv", "shop_orders", f"o1,c1,approved,{day(3)},{day(4)},,"
    )
    write_export_file(
        inbox,
        "order_items_1.csv",
        "order_items",
        "o1,1,p1,99.00,",
        "o1,2,p1,5.00,",
        ",3,p1,,",
    )
    write_export_file(inbox, "shop_customers_1.csv", "shop_customers", "c1,BB,Birch")
    write_export_file(
        inbox, "order_reviews_1.csv", "order_reviews", f"r1,o1,4,,{day(9)}"
    )

    for _ in range(2):
        new_events_df = deliveries_to_event_store(spark, data_dir, folder, str(inbox))
        assert collect_as_dict(new_events_df, "event_type", "order_value") == {
            APPROVED: 15.0,
            REVIEWED: None,
        }
        facts_df = read_table(spark, f"{folder}/fct_events")
        assert collect_as_dict(facts_df, "event_type", "customer_state") == {
            PLACED: "AA",
            APPROVED: "BB",
        }
        assert column(read_export(spark, folder, "order_items"), "price") == [5.0, 10.0]
        quarantined_df = read_table(spark, f"{folder}/quarantine_deliveries")
        assert collect_as_dict(quarantined_df, "file_name", "reason") == {
            "order_items_1.csv": "missing_key"
        }
