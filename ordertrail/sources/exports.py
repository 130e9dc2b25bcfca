"""Read and write the shop's five exports, stored together in one folder.

Each export is `<name>.parquet`, `<name>.csv` or a saved table. Parquet and CSV exports may be a
single file or a folder of part files. A CSV export may also keep its longer original name, such as
`acme_orders_2025.csv`.
"""

import logging
from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_csv, inline, lit

from ordertrail.folders import Folder
from ordertrail.operators.frames import (
    count_each,
    materialize,
    create_empty_df,
    union_by_name,
)
from ordertrail.schemas import EXPORT_SCHEMAS, STRING, build_schema
from ordertrail.session import configure_session, map_concurrently
from ordertrail.sources.csv_files import read_records
from ordertrail.stores.table import Table

log = logging.getLogger(__name__)

ORDER_EXPORTS = ("shop_orders", "order_items", "shop_customers", "shop_products")

# RFC 4180: quotes are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_MALFORMED_COLUMN = "malformed_record"


class Exports(Mapping[str, DataFrame]):
    """Selected exports in `folder`, keyed by name.

    Files take precedence over saved tables unless `saved` is true.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        names: Collection[str] = tuple(EXPORT_SCHEMAS),
        saved: bool = False,
    ):
        self._tables = map_concurrently(
            spark, lambda name: _load_export(spark, folder, name, saved), names
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name].drop(_MALFORMED_COLUMN)

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def report_sizes(self) -> dict[str, int]:
        """Log and return the number of rows in each export."""
        row_counts = count_each(self._tables)
        log.info("rows read per export: %s", row_counts)
        return row_counts

    def malformed_records(self) -> DataFrame:
        """Return the raw text of CSV records with a wrong field count or an unparseable value."""
        return union_by_name(
            df.select(
                lit(name).alias("table_name"),
                col(_MALFORMED_COLUMN).alias("record_text"),
            )
            for name, df in self._tables.items()
        ).filter(col("record_text").isNotNull())


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one export with its declared schema."""
    return _load_export(spark, folder, name).drop(_MALFORMED_COLUMN)


def write_csv_export(
    df: DataFrame, folder: str, name: str, compression: str = "none"
) -> None:
    """Write a new CSV export that round-trips via `read_export`, except that '' becomes null."""
    writer = df.write.options(
        **CSV_DIALECT, timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(
        f"{folder}/{name}.csv", header=True, quoteAll=True, compression=compression
    )


def save_exports(tables: Mapping[str, DataFrame], folder: str) -> Exports:
    """Overwrite each named export table with its DataFrame, then read the tables back."""
    spark = next(iter(tables.values())).sparkSession

    def save_table(name: str) -> int:
        return _export_table(spark, folder, name).replace(tables[name]).rows

    log.info("rows written per export: %s", map_concurrently(spark, save_table, tables))
    return Exports(spark, folder, tables, saved=True)


def _export_table(spark: SparkSession, folder: str, name: str) -> Table:
    return Table(spark, f"{folder}/{name}", EXPORT_SCHEMAS[name])


def _load_export(
    spark: SparkSession, folder: str, name: str, saved: bool = False
) -> DataFrame:
    file_name = (
        name
        if saved
        else _resolve_file_name(Folder(configure_session(spark), folder), name)
    )
    if file_name.endswith(".csv"):
        # Jobs read an export several times, so materialize it to parse the CSV only once.
        return materialize(_parse_csv(spark, f"{folder}/{file_name}", name))
    if file_name == name:
        df = _export_table(spark, folder, name).read()
    else:
        df = spark.read.schema(EXPORT_SCHEMAS[name]).parquet(f"{folder}/{file_name}")
    return df.withColumn(_MALFORMED_COLUMN, lit(None).cast(STRING))


def _resolve_file_name(folder: Folder, name: str) -> str:
    for file_name in (f"{name}.csv", f"{name}.parquet"):
        if folder.has(file_name):
            return file_name
    matches = folder.names(f"*{name.removeprefix('shop_')}*.csv")
    if not matches and folder.has(f"{name}/_commits"):
        return name
    if len(matches) != 1:
        raise FileNotFoundError(
            f"{folder.uri()} needs one export of {name}, but has {matches}"
        )
    return matches[0]


def _parse_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Parse a CSV export using each file's header, allowing extra or reordered columns."""
    column_types = {column.name: column.dataType for column in EXPORT_SCHEMAS[name]}
    records, layouts = read_records(spark, path)
    parsed_dfs = [
        create_empty_df(
            spark, build_schema(EXPORT_SCHEMAS[name], **{_MALFORMED_COLUMN: STRING})
        )
    ]
    for layout, header in layouts.items():
        if missing := [column for column in column_types if column not in header]:
            raise ValueError(f"{path} lacks the columns {missing}")
        column_names = [f"_unused{index}" for index in range(len(header))]
        for column in column_types:
            column_names[header.index(column)] = column
        schema = build_schema(
            **{
                column: column_types.get(column, STRING)
                for column in [*column_names, _MALFORMED_COLUMN]
            }
        )
        options = CSV_DIALECT | {"columnNameOfCorruptRecord": _MALFORMED_COLUMN}
        fields = inline(array(from_csv("text", schema.toDDL(), options)))
        parsed_dfs.append(records.filter(col("layout") == layout).select(fields))
    return union_by_name(parsed_dfs).select(*column_types, _MALFORMED_COLUMN)
