"""Repartition Parquet inputs that have too few splits to use the available cores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from ordertrail.folders import Folder

_ROW_GROUP_BYTES = 128 * 2**20

# Minimum input size that justifies the overhead of a separate task.
MIN_TASK_BYTES = 2**20


def repartition_if_needed(rows: DataFrame, path: str) -> DataFrame:
    """Repartition the rows read or streamed from `path` if most cores would otherwise be idle.

    Spark cannot split a row group, so a shuffle is worthwhile before expensive work such as
    parsing. Inputs with enough files, bytes or row groups for all cores are returned unchanged.
    """
    spark = rows.sparkSession
    num_files, total_bytes = Folder(spark, path).extent()
    num_tasks = min(
        spark.sparkContext.defaultParallelism, total_bytes // MIN_TASK_BYTES
    )
    if num_tasks <= 2 * max(num_files, total_bytes // _ROW_GROUP_BYTES):
        return rows
    partition_ids = (
        spark.read.schema(rows.schema).parquet(path).select(spark_partition_id())
    )
    return (
        rows
        if num_tasks <= 2 * partition_ids.distinct().count()
        else rows.repartition(num_tasks)
    )
