"""Tests for writing events and facts to external data stores."""

import json
import sqlite3
from contextlib import closing
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.functions import raise_error

from ordertrail.events.facts import FACTS, ITEM_FACTS
from ordertrail.plans import documents
from ordertrail.plans.serving import sync_facts_to_database
from ordertrail.schemas import REVIEWED, TIMESTAMP
from ordertrail.stores.documents import LoadTally, write_in_chunks
from ordertrail.stores.event_store import read_stored_events
from ordertrail.stores.relational import copy_to_database
from tests.comparison import assert_same_rows, collect_as_dict, rows


@pytest.mark.concurrent
def test_each_task_reuses_one_connection_and_closes_it(spark, tmp_path):
    class EvenIdSink:
        def __init__(self):
            self.chunks = []

        def insert_many(self, chunk):
            self.chunks.append(len(chunk))
            return sum(document["id"] % 2 == 0 for document in chunk)

        def close(self):
            (tmp_path / uuid4().hex).write_text(json.dumps(self.chunks))

    df_with_empty_partition = spark.range(75, numPartitions=3).filter("id < 50")
    load_stats = write_in_chunks(df_with_empty_partition, EvenIdSink, chunk_size=10)
    assert load_stats == LoadTally(offered=50, inserted=25, largest_chunk=10)
    assert [json.loads(path.read_text()) for path in tmp_path.iterdir()] == [
        [10, 10, 5]
    ] * 2


@pytest.mark.concurrent
def test_custom_sink_receives_every_event_as_nested_document(spark, odd_data):
    class ReviewOnlySink:
        def insert_many(self, chunk):
            return sum(document["event_type"] == REVIEWED for document in chunk)

        def close(self):
            pass

    counts_df = documents.write_documents_in_chunks(
        spark, odd_data, ReviewOnlySink, chunk_size=2
    )
    assert rows(counts_df) == [
        {"offered": 37, "inserted": 9, "refused": 28, "largest_chunk": 2}
    ]


@pytest.mark.concurrent
def test_restore_fails_on_corrupt_dump(spark, odd_data, folder):
    documents.dump_documents(read_stored_events(spark, odd_data), folder)
    # Add a deliberately truncated JSON record.
    (Path(folder) / "damaged.json").write_text('{"store_seq": 1, "event_')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        documents.restore_documents(spark, folder).collect()


def make_sqlite_connector(db_dir: Path):
    def connect():
        sqlite3.register_adapter(datetime, datetime.isoformat)
        connection = sqlite3.connect(db_dir / "facts.sqlite", timeout=60)
        connection.row_factory = sqlite3.Row
        return connection

    return connect


def select(connect, query: str) -> list[dict]:
    with closing(connect()) as connection:
        return [dict(row) for row in connection.execute(query)]


@pytest.mark.concurrent
def test_database_sync_inserts_all_facts_exactly_once(spark, odd_data, tmp_path):
    connect = make_sqlite_connector(tmp_path)
    runs = [
        sync_facts_to_database(spark, odd_data, connect, placeholder="?")
        for _ in range(2)
    ]
    initial_counts, rerun_counts = (
        collect_as_dict(run, "fact_table", "inserted") for run in runs
    )
    for fact in FACTS:
        timestamp_columns = [
            field.name for field in fact.schema if field.dataType == TIMESTAMP
        ]
        expected = [
            row
            | {
                name: row[name] and f"{row[name].isoformat()}+00:00"
                for name in timestamp_columns
            }
            for row in rows(fact.read(spark, odd_data))
        ]
        assert (initial_counts[fact.name], rerun_counts[fact.name]) == (
            len(expected),
            0,
        )
        assert_same_rows(select(connect, f"SELECT * FROM {fact.name}"), expected)


@pytest.mark.concurrent
def test_failed_copy_leaves_no_partial_writes(spark, odd_data, tmp_path):
    connect = make_sqlite_connector(tmp_path)
    facts_df = ITEM_FACTS.read(spark, odd_data)
    failing_df = facts_df.union(
        facts_df.withColumn("category", raise_error("disk full").cast("string"))
    )
    with pytest.raises(Exception, match="disk full"):
        copy_to_database(ITEM_FACTS, failing_df, connect, placeholder="?")
    assert select(connect, "SELECT * FROM fct_order_items") == []
    assert (
        len(select(connect, "SELECT name FROM sqlite_master WHERE type = 'table'")) == 1
    )
