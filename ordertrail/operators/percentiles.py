"""Exact percentiles for groups of any size.

Spark's built-in `percentile` holds a group's distinct values in one task's memory. This module
computes value frequencies instead and finds the target ranks from their cumulative counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ordertrail.operators.sequence import in_sequence


def exact_percentiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return the `count`, `mean` and requested percentiles of a non-null column for each group.

    Uses the nearest-rank method: percentile p is the smallest value that is greater than or equal
    to at least p percent of the group's values.
    """
    frequencies = rows.groupBy(struct(*group_cols).alias("_group"), value_col).count()
    cumulative = in_sequence(frequencies, "_group", [value_col], running=["count"])
    running_count = col("running_count")
    total_count = col("total_count")
    return (
        cumulative.groupBy("_group")
        .agg(
            F.sum("count").alias("count"),
            (F.sum(col(value_col) * col("count")) / F.sum("count")).alias("mean"),
            *[
                F.min(
                    when(
                        running_count * 100 >= total_count * percentile, col(value_col)
                    )
                ).alias(name)
                for name, percentile in percentiles.items()
            ],
        )
        .select("_group.*", "count", "mean", *percentiles)
    )
