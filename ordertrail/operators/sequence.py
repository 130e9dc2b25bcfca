"""Row numbers, lag values and running totals over sequences of any length.

A standard window sorts each sequence in one task. These operators instead split the rows into
evenly sized range partitions, process each independently, and carry a one-row summary across
partition boundaries. The partitions are checkpointed because their bounds are sampled and must not
change between reads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ordertrail.operators.frames import checkpoint, materialize

SHORT_SEQUENCE_ROWS = 1_000

_COPIES_PER_CHUNK = 10_000


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    position_col: str,
    per: str | None = None,
) -> DataFrame:
    """Assign consecutive zero-based row numbers by `order`. Output partitions follow that order.

    If `per` is given, rows are numbered separately for each of its values. It must name a non-null
    column with a small, fixed set of values.
    """
    partitioned = checkpoint(
        rows.withColumn("_lane", col(per) if per else lit(0))
        .repartitionByRange(*order)
        .sortWithinPartitions("_lane", *order)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # IDs are consecutive per partition and group (`_lane`), so an offset turns them into positions.
    # The number of offsets is bounded by partitions times groups, regardless of the row count.
    group_window = Window.partitionBy("_lane").orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = zeroifnull(F.sum(count("*")).over(preceding_window)) - F.min("_id")
    offsets = partitioned.groupBy("_range", "_lane").agg(offset.alias("_shift"))
    with_offsets = partitioned.join(broadcast(offsets), ["_range", "_lane"])
    return with_offsets.select(
        *rows.columns, (col("_id") + col("_shift")).alias(position_col)
    )


def in_sequence(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    *,
    previous: Sequence[str] = (),
    running: Sequence[str] = (),
) -> DataFrame:
    """Compute window columns over the ordered rows of each key.

    Adds `position` (from 1), `is_last` and a lag column `previous_<name>` for each column in
    `previous`. Each column in `running` gets `running_<name>`, the sum up to and including the row,
    and `total_<name>`, the sum over the whole sequence. The key and the running columns must not be
    null, and `order` must have no ties within a key.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(key, *order).withColumn("_range", spark_partition_id())
    )
    carryover = broadcast(
        _compute_segment_carryover(partitioned, key, order, previous, running)
    )
    segments = _compute_segment_windows(
        partitioned, [key, "_range"], order, previous, running
    )
    adjusted_cols = {
        "position": col("position") + zeroifnull("_rows_before"),
        "is_last": col("is_last") & isnull("_next_range"),
    }
    for name in previous:
        boundary_lag = when(col("position") == 1, col(f"_{name}_last"))
        adjusted_cols[f"previous_{name}"] = boundary_lag.otherwise(
            col(f"previous_{name}")
        )
    for name in running:
        adjusted_cols[f"running_{name}"] = col(f"running_{name}") + zeroifnull(
            f"_{name}_before"
        )
        adjusted_cols[f"total_{name}"] = coalesce(f"_{name}_total", f"total_{name}")
    with_carryover = segments.join(carryover, [key, "_range"], "left")
    return with_carryover.withColumns(adjusted_cols).select(
        *rows.columns, *adjusted_cols
    )


def in_short_sequence(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    *,
    previous: Sequence[str] = (),
    running: Sequence[str] = (),
    longest: int = SHORT_SEQUENCE_ROWS,
) -> DataFrame:
    """Like `in_sequence`, optimized for input that is cheap to rescan and has few long sequences.

    Only sequences of more than `longest` rows are range-partitioned. The rest need one shuffle.
    """
    hashed = rows.withColumn("_hash", xxhash64(key))
    hot_key_hashes = materialize(
        hashed.groupBy("_hash").count().filter(col("count") > longest)
    )
    if hot_key_hashes.isEmpty():
        return _compute_segment_windows(rows, [key], order, previous, running)
    short_sequences, long_sequences = (
        hashed.join(hot_key_hashes, "_hash", how).drop("_hash")
        for how in ("anti", "semi")
    )
    return _compute_segment_windows(
        short_sequences, [key], order, previous, running
    ).unionByName(
        in_sequence(long_sequences, key, order, previous=previous, running=running)
    )


def _compute_segment_windows(
    rows: DataFrame,
    segment_key: Sequence[str],
    order: Sequence[str],
    previous: Sequence[str],
    running: Sequence[str],
) -> DataFrame:
    """Compute the `in_sequence` columns, treating each segment as a complete sequence."""
    segment_window = Window.partitionBy(*segment_key)
    ordered_window = segment_window.orderBy(*order)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_cols = {
        "position": row_number().over(ordered_window).cast("long"),
        "is_last": lead(segment_key[0]).over(ordered_window).isNull(),
    }
    for name in previous:
        window_cols[f"previous_{name}"] = lag(name).over(ordered_window)
    for name in running:
        window_cols[f"running_{name}"] = F.sum(name).over(running_window)
        window_cols[f"total_{name}"] = F.sum(name).over(segment_window)
    return rows.withColumns(window_cols)


def _compute_segment_carryover(
    partitioned: DataFrame,
    key: str,
    order: Sequence[str],
    previous: Sequence[str],
    running: Sequence[str],
) -> DataFrame:
    """Compute per-segment offsets, lag values and totals for sequences that span partitions.

    Such a sequence always has the first key of some partition. Regardless of the row count, that
    bounds the keys by the number of partitions and the result by twice that, so both are broadcast.
    """
    first_keys = partitioned.groupBy("_range").agg(F.min(key).alias(key)).select(key)
    segment_summaries = (
        partitioned.join(broadcast(first_keys), key, "left_semi")
        .groupBy(key, "_range")
        .agg(
            count("*").alias("_rows"),
            *[F.sum(name).alias(f"_{name}_sum") for name in running],
            *[max_by(name, struct(*order)).alias(f"_{name}_last") for name in previous],
        )
    )
    key_window = Window.partitionBy(key)
    ordered_window = key_window.orderBy("_range")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    return segment_summaries.select(
        key,
        "_range",
        lead("_range").over(ordered_window).alias("_next_range"),
        F.sum("_rows").over(preceding_window).alias("_rows_before"),
        *[
            lag(f"_{name}_last").over(ordered_window).alias(f"_{name}_last")
            for name in previous
        ],
        *[
            F.sum(f"_{name}_sum").over(preceding_window).alias(f"_{name}_before")
            for name in running
        ],
        *[
            F.sum(f"_{name}_sum").over(key_window).alias(f"_{name}_total")
            for name in running
        ],
    )


def repeat_rows(rows: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times (at least once), numbered from 1 in `index_col`.

    Rows are exploded into chunks and repartitioned before the final explode, so a single row can
    expand to billions.
    """
    chunk_starts = sequence(lit(1), col(count_col), lit(_COPIES_PER_CHUNK))
    chunks = rows.withColumn("_start", explode(chunk_starts)).repartition(
        *rows.columns, "_start"
    )
    chunk_end = least(col("_start") + (_COPIES_PER_CHUNK - 1), col(count_col))
    return chunks.withColumn(index_col, explode(sequence("_start", chunk_end))).drop(
        "_start", count_col
    )
