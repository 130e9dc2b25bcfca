"""Top-N selection and deduplication by key.

Spark plans a filter on `row_number` as a window group limit that also runs before the shuffle. Each
map task therefore emits only its local top rows, so no single task receives an entire large group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from ordertrail.operators.frames import materialize, union_by_name
from ordertrail.operators.lookups import split_by_keys

_SALT_BUCKETS = 256


def top_per_key(
    rows: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows for each key, numbered from 1 in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, key_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order."""
    return top_per_key(rows, key_cols, order, 1, "_rank").drop("_rank")


def drop_rare_duplicates(
    rows: DataFrame, key_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like `first_per_key`, for input that is cheap to rescan and has few duplicates.

    Key hashes are counted first, so full rows are shuffled only for potential duplicates.
    """
    hashed = rows.withColumn("_hash", xxhash64(*key_cols))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    if duplicate_hashes.isEmpty():
        return rows
    potential_duplicates, unique_rows = split_by_keys(
        hashed, duplicate_hashes, ["_hash"]
    )
    return union_by_name(
        [first_per_key(potential_duplicates, key_cols, order), unique_rows]
    ).drop("_hash")


def top_per_large_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Like `top_per_key`, optimized for a few large groups that each occur in every map task.

    Without salting, every task would send its `limit` rows to the same reducer. The top rows are
    therefore selected per salt bucket first, and only those are ranked across the whole group.
    """
    salted = rows.withColumn("_heat", spark_partition_id() % _SALT_BUCKETS)
    top_per_bucket = top_per_key(
        salted, [*group_cols, "_heat"], order, limit, rank_col
    ).drop("_heat", rank_col)
    return top_per_key(top_per_bucket, group_cols, order, limit, rank_col)
