"""Tests for atomic table loads, keyed writes and table maintenance."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, raise_error, when

from ordertrail.plans.maintenance import compact_table, read_table
from ordertrail.schemas import LONG, STRING, build_schema
from ordertrail.stores import table as tables
from ordertrail.stores.table import Table
from tests.comparison import column, collect_as_dict

SCHEMA = build_schema(id=LONG, label=STRING)


@pytest.fixture
def table(spark, folder):
    return Table(spark, folder, SCHEMA, key=["id"])


@pytest.fixture
def labelled(spark):
    def make_df(label, *ids):
        return spark.range(1, numPartitions=1).select(
            explode(lit(list(ids))).alias("id"), lit(label).cast(STRING).alias("label")
        )

    return make_df


def content(df):
    return collect_as_dict(df, "id", "label")


def test_new_table_is_empty_with_declared_schema(table):
    assert not table.exists()
    assert table.read().schema == SCHEMA
    assert table.append(table.read()).rows == 0
    assert table.exists() and table.is_empty()


def test_failed_append_commits_no_rows(spark, table, labelled):
    table.append(labelled("old", 1))
    label = when(col("id") == 99, raise_error("disk full")).otherwise("new")
    with pytest.raises(PySparkException, match="disk full"):
        table.append(spark.range(100, numPartitions=4).withColumn("label", label))
    table.append(labelled("next", 2))
    assert content(table.read()) == {1: "old", 2: "next"}


@pytest.mark.parametrize("insert", [Table.insert_absent, Table.insert_absent_batch])
def test_insert_skips_existing_keys(table, labelled, insert):
    assert insert(table, labelled("first", 1, 2)).rows == 2
    assert insert(table, labelled("second", 2, 3)).rows == 1
    assert insert(table, labelled("third", 2, 3)).rows == 0
    assert content(table.read()) == {1: "first", 2: "first", 3: "second"}


def test_read_returns_latest_upsert_before_and_after_compaction(
    table, labelled, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    table.append(labelled("a", 1, 2, 3))
    table.upsert(labelled("b", 2, 3))
    table.upsert(labelled(None, 3, 4))
    assert content(table.read()) == {1: "a", 2: "b", 3: None, 4: None}
    table.upsert(labelled("d", 4))
    assert content(table.read()) == {1: "a", 2: "b", 3: None, 4: "d"}
    assert len(table.last_commit().folders) == 2


def test_small_upserts_do_not_rewrite_large_table(spark, table, labelled, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    base = table.append(
        spark.range(5_000).selectExpr("id", "md5(string(id)) AS label")
    ).base
    for label, ids in {"b": (1, 2), "c": (2, 3), "d": (3,)}.items():
        table.upsert(labelled(label, *ids))
    assert content(table.read().filter("length(label) = 1")) == {1: "b", 2: "c", 3: "d"}
    assert table.read().count() == 5_000
    assert (table.last_commit().base, len(table.last_commit().upserts)) == (base, 2)


def test_differing_returns_new_and_changed_rows(table, labelled):
    table.append(labelled(None, 1, 2))
    incoming_df = labelled(None, 1, 3).union(labelled("changed", 2))
    assert column(table.differing(incoming_df), "id") == [2, 3]


def test_reader_snapshot_is_isolated_from_replace(table, labelled):
    table.append(labelled("old", 1))
    snapshot_df = table.read()
    table.replace(labelled("new", 2))
    assert (content(snapshot_df), content(table.read())) == ({1: "old"}, {2: "new"})


def test_commit_metadata_can_aggregate_written_rows(table, labelled):
    table.append(labelled("a", 4, 9), highest=F.max("id"), by="test")
    assert table.last_commit().notes == {"highest": 9, "by": "test"}


def test_commit_metadata_persists_across_writers(table, labelled):
    table.append(labelled("a", 1), through=7, by="first")
    table.upsert(labelled("b", 1), by="second")
    assert table.last_commit().notes == {"through": 7, "by": "second"}


def test_bookmark_is_valid_until_rows_are_replaced(spark, table, labelled, tmp_path):
    table.append(labelled("a", 1))
    bookmark = table.bookmark()
    table.append(labelled("b", 2))
    assert column(table.appended_since(bookmark), "id") == [2]
    table.compact()
    assert column(table.appended_since(bookmark), "id") == [2]
    other_table = Table(spark, str(tmp_path / "other"), SCHEMA)
    other_table.append(table.read())
    assert column(other_table.appended_since(bookmark), "id") == [1, 2]
    table.replace(table.read())
    assert column(table.appended_since(bookmark), "id") == [1, 2]


def test_auto_compaction_merges_only_small_loads(spark, table, labelled, monkeypatch):
    monkeypatch.setattr(tables, "LOADS_PER_MERGE", 3)
    monkeypatch.setattr(tables, "SMALL_LOAD_BYTES", 50_000)
    large_base = table.append(
        spark.range(-5_000, 0).selectExpr("id", "md5(string(id)) AS label")
    ).base
    load_no_by_id = {
        row_id: table.append(labelled("a", row_id)).load_no for row_id in range(7)
    }
    assert collect_as_dict(table.read_loads(after=1), "id", "load_no") == load_no_by_id
    assert (table.last_commit().base[:1], len(table.last_commit().base)) == (
        large_base,
        3,
    )


def test_compaction_preserves_rows_load_numbers_and_commit_metadata(
    spark, table, labelled
):
    table.append(labelled("a", 1))
    table.append(labelled("b", 2), through=7)
    assert content(compact_table(spark, table.path)) == {1: "a", 2: "b"}
    assert collect_as_dict(table.read_loads(), "id", "load_no") == {1: 1, 2: 2}
    assert column(table.read_loads(after=1), "id") == [2]
    assert table.last_commit().notes == {"through": 7}
    assert len(table.unused_folders()) == 2


def test_reading_missing_table_raises(spark, folder):
    with pytest.raises(FileNotFoundError):
        read_table(spark, folder)
