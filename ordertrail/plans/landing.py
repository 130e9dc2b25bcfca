"""Ingest delivered CSV files into typed landing tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, replace, size, when

from ordertrail.folders import output_folder
from ordertrail.functions.csv_text import read_field
from ordertrail.functions.text import matches_pattern
from ordertrail.operators.frames import materialize, rows_of
from ordertrail.schemas import (
    EXPORT_SCHEMAS,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from ordertrail.session import map_concurrently
from ordertrail.sources import deliveries
from ordertrail.sources.deliveries import (
    split_raw_records,
    read_deliveries,
    parse_typed_records,
)
from ordertrail.stores.table import Table

log = logging.getLogger(__name__)

_QUARANTINE = "quarantine"

_RECORD_KEY_SCHEMA = build_schema(file_name=STRING, record_no=INT)

_LEDGER_SCHEMA = build_schema(
    file_name=STRING,
    table_name=STRING,
    record_count=LONG,
    good_records=LONG,
    bad_records=LONG,
)


def record_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of malformed CSV records, with their source, raw text and reason."""
    schema = build_schema(
        _RECORD_KEY_SCHEMA, table_name=STRING, record_text=STRING, reason=STRING
    )
    return Table(spark, path, schema, key=_RECORD_KEY_SCHEMA.names)


class LandingZone:
    """Five typed `landed_<name>` tables, `quarantine_records` and the `landed_files` ledger."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = {
            name: Table(
                spark,
                f"{folder}/landed_{name}",
                build_schema(schema, _RECORD_KEY_SCHEMA),
            )
            for name, schema in EXPORT_SCHEMAS.items()
        }
        self.quarantine = record_quarantine_table(spark, f"{folder}/quarantine_records")
        self.ledger = Table(
            spark, f"{folder}/landed_files", _LEDGER_SCHEMA, key=["file_name"]
        )

    def land(self, files: DataFrame) -> int:
        """Ingest the files not yet in the ledger and return their count.

        The ledger is written last. After an interrupted run, each table skips the files it has
        already loaded.
        """
        new_files = self.ledger.absent(files)
        is_valid = col("reason").isNull()
        routing_cols = {
            "destination": when(is_valid, col("table_name")).otherwise(_QUARANTINE),
            "record_text": when(~is_valid, col("record_text")),
        }
        # Parse the files once and partition by destination so each table reads only its records.
        validated = split_raw_records(new_files).withColumn(
            "reason", deliveries.malformed_record_reason()
        )
        records = materialize(
            validated.withColumns(routing_cols), partition_by=["destination"]
        )
        map_concurrently(
            self.spark, partial(self._add, records), [*self.tables, _QUARANTINE]
        )
        return self.ledger.append(self._tally(new_files, records)).rows

    def _add(self, records: DataFrame, destination: str) -> None:
        routed_records = records.filter(col("destination") == destination)
        if destination == _QUARANTINE:
            table = self.quarantine
            rows = routed_records.hint("rebalance")
        else:
            table = self.tables[destination]
            rows = deliveries.with_typed_columns(routed_records, destination)
        loaded_files = table.read().select("file_name").distinct()
        table.append(rows.join(loaded_files, "file_name", "left_anti"))

    @staticmethod
    def _tally(files: DataFrame, records: DataFrame) -> DataFrame:
        """Build one ledger row per file with its total, valid and malformed record counts."""
        counts = (
            records.groupBy("file_name")
            .agg(count("*").alias("record_count"), count("reason").alias("bad_records"))
            .withColumn("good_records", col("record_count") - col("bad_records"))
        )
        return (
            files.select("file_name", "table_name")
            .join(counts, "file_name", "left")
            .fillna(0)
        )


def land_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new files into typed tables and return every file's valid and malformed record counts.

    `data_dir` contains either `export_files.parquet` or the raw CSV files.
    """
    zone = LandingZone(spark, output_folder(spark, out_dir))
    log.info("files landed: %d", zone.land(read_deliveries(spark, data_dir)))
    return zone.ledger.read()


def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record in the delivered review files, with any parse error in `problem`.

    Line breaks in comments are preserved and normalized to LF. Unparseable scores and dates
    become null.
    """
    files = read_deliveries(spark, data_dir)
    normalized_files = files.withColumn(
        "file_text", replace("file_text", lit("\r\n"), lit("\n"))
    )
    problem_by_reason = {
        "bad_review_score": "bad_score",
        "bad_review_creation_date": "bad_time",
    }
    return (
        parse_typed_records(normalized_files, "order_reviews")
        .withColumnRenamed("reason", "problem")
        .replace(problem_by_reason, subset="problem")
        .select(
            *_RECORD_KEY_SCHEMA.names, *EXPORT_SCHEMAS["order_reviews"].names, "problem"
        )
    )


def infer_export_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each delivered column and count its values by type.

    Shows what schema inference would do: a single mismatched value makes a column a string.
    """
    value = col("value")
    value_type = (
        when(matches_pattern(value, r"-?\d+"), "integer")
        .when(matches_pattern(value, r"-?\d++\.\d+"), "decimal")
        .when(read_field(value, TIMESTAMP).isNotNull(), "time")
        .otherwise("other")
    )
    type_counts = (
        split_raw_records(read_deliveries(spark, data_dir))
        .select(
            "table_name",
            size("fields").alias("width"),
            posexplode("fields").alias("column_no", "value"),
        )
        .filter(value.isNotNull())
        .groupBy("table_name", "width", "column_no", value_type.alias("kind"))
        .count()
    )
    expected_columns = spark.range(1).select(
        rows_of(
            {
                "table_name": table,
                "width": len(schema),
                "column_no": index,
                "column_name": name,
            }
            for table, schema in EXPORT_SCHEMAS.items()
            for index, name in enumerate(schema.names)
        )
    )
    type_count_aggs = [
        F.sum(when(col("kind") == name, col("count"))).alias(f"{name}_values")
        for name in ("integer", "decimal", "time", "other")
    ]
    total = col("value_count")
    inferred_type = (
        when(total == 0, "string")
        .when(col("integer_values") == total, "bigint")
        .when(col("integer_values") + col("decimal_values") == total, "double")
        .when(col("time_values") == total, "timestamp")
        .otherwise("string")
    )
    return (
        expected_columns.join(type_counts, ["table_name", "width", "column_no"], "left")
        .groupBy("table_name", "column_name")
        .agg(F.sum("count").alias("value_count"), *type_count_aggs)
        .fillna(0)
        .withColumn("inferred_type", inferred_type)
    )
