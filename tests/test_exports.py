"""Tests for reading CSV exports. The malformed records are synthetic."""

import random

import pytest

from ordertrail.schemas import EXPORT_SCHEMAS
from ordertrail.sources.exports import Exports, read_export, write_csv_export
from tests import odd_shop
from tests.comparison import assert_same_rows, column, collect_as_dict, rows


@pytest.mark.concurrent
@pytest.mark.parametrize("name", EXPORT_SCHEMAS)
def test_csv_round_trip_preserves_values_except_empty_strings(
    spark, odd_data, tmp_path, name
):
    write_csv_export(read_export(spark, odd_data, name), str(tmp_path), name)
    expected = [
        {
            field: None if row.get(field) == "" else row.get(field)
            for field in EXPORT_SCHEMAS[name].names
        }
        for row in odd_shop.TABLES[name]
    ]
    assert_same_rows(rows(read_export(spark, str(tmp_path), name)), expected)


def test_resolves_columns_by_name_and_ignores_extra_columns(spark, tmp_path):
    (tmp_path / "shop_products.csv").write_text(
        "grams,product_category_name,product_id\n9,toys,p1"
    )
    products = read_export(spark, str(tmp_path), "shop_products")
    assert rows(products) == [{"product_id": "p1", "product_category_name": "toys"}]


def test_accepts_partial_file_name_match_only_if_unambiguous(spark, tmp_path):
    text = "product_id,product_category_name\np1,toys\n"
    (tmp_path / "acme_products_may.csv").write_text(text)
    assert read_export(spark, str(tmp_path), "shop_products").count() == 1
    (tmp_path / "acme_products_june.csv").write_text(text)
    with pytest.raises(FileNotFoundError, match="june"):
        read_export(spark, str(tmp_path), "shop_products")


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "shop_products.csv").write_text("product_id\np1\n")
    with pytest.raises(ValueError, match="product_category_name"):
        read_export(spark, str(tmp_path), "shop_products")


def test_unparseable_value_becomes_null_and_record_is_kept(spark, tmp_path):
    header = ",".join(EXPORT_SCHEMAS["order_items"].names)
    (tmp_path / "order_items.csv").write_text(
        f"{header}\no1,1,p1,2.50,1\no2,1,p1,free,1\n"
    )
    tables = Exports(spark, str(tmp_path), ["order_items"])
    assert collect_as_dict(tables["order_items"], "order_id", "price") == {
        "o1": 2.5,
        "o2": None,
    }
    assert column(tables.malformed_records(), "record_text") == ["o2,1,p1,free,1"]
    assert tables.report_sizes() == {"order_items": 2}


@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_handles_mixed_line_endings_and_quoted_newlines(spark, tmp_path, header_end):
    records = 'p1,Alpha\r\np2,"two\nlines"\r\np3,"one, line"\np4,Gamma\r\n'
    text = f"product_id,product_category_name{header_end}{records}"
    (tmp_path / "shop_products.csv").write_bytes(text.encode())
    products = read_export(spark, str(tmp_path), "shop_products")
    categories = column(products, "product_category_name")
    assert categories == ["Alpha", "Gamma", "one, line", "two\nlines"]


def test_each_part_file_is_parsed_with_its_own_header(spark, tmp_path):
    export_dir = tmp_path / "shop_products.csv"
    export_dir.mkdir()
    (export_dir / "1.csv").write_text(
        "\ufeffproduct_id,product_category_name\np1,toys\n  \n"
    )
    (export_dir / "2.csv").write_text(
        '\n"product_category_name",,product_id\ntools,9,p2'
    )
    (export_dir / "3.csv").touch()
    products = read_export(spark, str(tmp_path), "shop_products")
    assert collect_as_dict(products, "product_id", "product_category_name") == {
        "p1": "toys",
        "p2": "tools",
    }


@pytest.mark.concurrent
@pytest.mark.parametrize("block_bytes", [64, 1_000, 10**8])
def test_parsed_rows_are_independent_of_input_split_size(spark, tmp_path, block_bytes):
    rng = random.Random(4)
    fragments = ['"', ",", "\n", "\r\n", "\r", " ", "é", "\\", "plain\n" * 30]
    names = {f"p{i}": "".join(rng.choices(fragments, k=i % 7)) for i in range(120)}
    records = [
        f'{key},"{name.replace(chr(34), 2 * chr(34))}"' for key, name in names.items()
    ]
    records.insert(60, 'stray,a 5" disk')
    lines = ["product_id,product_category_name", *records]
    text = "".join(line + rng.choice(["\n", "\r\n", "\n  \n"]) for line in lines)
    (tmp_path / "shop_products.csv").write_bytes(text.encode())

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    products = read_export(session, str(tmp_path), "shop_products")
    expected = {key: name or None for key, name in names.items()} | {
        "stray": 'a 5" disk'
    }
    assert collect_as_dict(products, "product_id", "product_category_name") == expected
