"""Helpers for combining, counting, caching and materializing DataFrames."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from ordertrail.folders import Folder, create_scratch_folder, shared_root
from ordertrail.session import parquet_settings, map_concurrently


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    empty_df = spark.range(1).filter(lit(False))
    return empty_df.select(lit(None).cast(schema).alias("row")).select("row.*")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row aggregates into one row."""
    unioned = union_by_name(dfs)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def rows_of(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator that expands each row into one row per record of columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def compute_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, but it does not
    inline through a generator.
    """
    return rows.select("*", rows_of([{name: expr}]))


def count_by(rows: DataFrame, column: str) -> dict:
    """Return the row count for each value of a column with a small, fixed set of values."""
    return dict(map(tuple, rows.groupBy(column).count().collect()))


def count_each(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several DataFrames in a single job."""
    labels = union_by_name(
        df.select(lit(name).alias("frame")) for name, df in dfs.items()
    )
    return dict.fromkeys(dfs, 0) | count_by(labels, "frame")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, preserving its partitioning."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    Unlike `checkpoint`, this allows downstream column pruning and gives the planner accurate size
    statistics for choosing a join strategy.
    """
    return _write_and_read_back(
        rows, create_scratch_folder(rows.sparkSession), partition_by
    )


@contextmanager
def materialized(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit so they do not accumulate across batches."""
    with Folder.temporary(rows.sparkSession) as folder:
        yield _write_and_read_back(rows, folder, partition_by)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return list(map_concurrently(dfs[0].sparkSession, materialize, dfs).values())


def _write_and_read_back(
    rows: DataFrame, folder: str, partition_by: Sequence[str]
) -> DataFrame:
    spark, path = rows.sparkSession, f"{folder}/rows"
    with parquet_settings(spark):
        rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
