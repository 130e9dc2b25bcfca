"""Read and parse the incremental CSV files delivered between exports.

Deliveries consist of many small files, stored either in the table `export_files.parquet` (one row
per file) or in a folder of files named `<table>_<anything>.csv`. In both cases the files are
distributed across tasks and split into records on the executors.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    posexplode,
    regexp_extract,
    replace,
    size,
    url_decode,
    when,
)

from ordertrail.folders import Folder
from ordertrail.functions.csv_text import read_field, split_fields, split_records
from ordertrail.operators.frames import compute_once, union_by_name
from ordertrail.schemas import DELIVERED_FILE_SCHEMA, EXPORT_SCHEMAS, STRING
from ordertrail.session import configure_session
from ordertrail.sources.file_stream import (
    create_file_stream_reader,
    read_parquet_stream,
)
from ordertrail.sources.parquet import repartition_if_needed

# Sort columns that put records in arrival order.
DELIVERY_ORDER = ["landed_at", "file_name", "record_no"]

_FILE_TABLE = "export_files.parquet"


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the delivered files in `folder`, one row per file."""
    reader = configure_session(spark).read
    if Folder(spark, folder).has(_FILE_TABLE):
        path = f"{folder}/{_FILE_TABLE}"
        return repartition_if_needed(
            reader.schema(DELIVERED_FILE_SCHEMA).parquet(path), path
        )
    raw_files = reader.text(folder, wholetext=True, pathGlobFilter="*.csv")
    # Spark lists zero-byte files but returns no rows for them.
    file_names = [(unquote(uri.rpartition("/")[2]),) for uri in raw_files.inputFiles()]
    files = _to_file_rows(raw_files)
    empty_files = spark.createDataFrame(file_names, "file_name string").join(
        files, "file_name", "left_anti"
    )
    return _with_table_name(union_by_name([files, empty_files]))


def stream_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the delivered files in `folder` as a stream."""
    if Folder(spark, folder).has(_FILE_TABLE):
        path = f"{folder}/{_FILE_TABLE}"
        return repartition_if_needed(
            read_parquet_stream(spark, path, DELIVERED_FILE_SCHEMA), path
        )
    raw_files = create_file_stream_reader(spark).text(
        folder, wholetext=True, pathGlobFilter="*.csv"
    )
    return _with_table_name(_to_file_rows(raw_files))


def split_raw_records(files: DataFrame) -> DataFrame:
    """Return one row per non-header record, with 1-based `record_no`, `record_text` and `fields`."""
    records = files.select(
        "file_name",
        "table_name",
        "landed_at",
        posexplode(split_records(col("file_text"))).alias("record_no", "record_text"),
    ).filter(col("record_no") > 0)
    return compute_once(records, "fields", split_fields(col("record_text")))


def parse_typed_records(files: DataFrame, table: str) -> DataFrame:
    """Parse the records for `table` into typed columns, setting `reason` on malformed records."""
    records = split_raw_records(files.filter(col("table_name") == table))
    return with_typed_columns(records, table).withColumn(
        "reason", _malformed_reason_for_table(table)
    )


def with_typed_columns(records: DataFrame, table: str) -> DataFrame:
    """Add the typed columns of `table` to raw records.

    Unparseable values become null. If the field count is wrong, all typed columns are null.
    """
    typed_cols = [
        when(has_all_fields(table), read_field(get("fields", index), column.dataType))
        for index, column in enumerate(EXPORT_SCHEMAS[table])
    ]
    return records.withColumns(dict(zip(EXPORT_SCHEMAS[table].names, typed_cols)))


def has_all_fields(table: str) -> Column:
    """Check whether a raw record's field count matches the schema of `table`."""
    return size("fields") == len(EXPORT_SCHEMAS[table])


def malformed_record_reason() -> Column:
    """Return the reason a raw record of any table is malformed, or null if it is well-formed."""
    reason = when(~col("table_name").isin(list(EXPORT_SCHEMAS)), "unknown_table")
    for table in EXPORT_SCHEMAS:
        reason = reason.when(
            col("table_name") == table, _malformed_reason_for_table(table)
        )
    return reason


def parse_order_records(files: DataFrame) -> DataFrame:
    """Parse order records, setting `reason` on those that are malformed or have no order ID."""
    missing_id_reason = when(col("order_id").isNull(), "missing_order_id")
    return parse_typed_records(files, "shop_orders").withColumn(
        "reason", coalesce("reason", missing_id_reason)
    )


def _malformed_reason_for_table(table: str) -> Column:
    reason = when(~has_all_fields(table), "field_count")
    for index, column in enumerate(EXPORT_SCHEMAS[table]):
        if column.dataType != STRING:
            field = get("fields", index)
            is_unparseable = (
                field.isNotNull() & read_field(field, column.dataType).isNull()
            )
            reason = reason.when(is_unparseable, f"bad_{column.name}")
    return reason


def _to_file_rows(raw_files: DataFrame) -> DataFrame:
    files = raw_files.select(
        "_metadata.file_name", "_metadata.file_modification_time", "value"
    )
    return files.toDF("file_name", "landed_at", "file_text").withColumn(
        "file_name", url_decode(replace("file_name", lit("+"), lit("%2B")))
    )


def _with_table_name(files: DataFrame) -> DataFrame:
    table = regexp_extract("file_name", f"^({'|'.join(EXPORT_SCHEMAS)})[_.]", 1)
    return files.withColumn("table_name", table).select(DELIVERED_FILE_SCHEMA.names)
