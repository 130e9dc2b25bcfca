"""Weekly order forecasting.

Most states have too few orders to estimate their own trend, so one linear trend is fitted to all
historical weekly totals and allocated by state share. Both steps weight recent weeks more heavily.
The fit uses weighted medians (Theil-Sen style), making it robust to outliers such as sale weeks.
"""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from ordertrail.events.enrichment import read_orders_with_location
from ordertrail.functions.times import timestamp_literal, week_start
from ordertrail.operators.frames import checkpoint, rows_of
from ordertrail.schemas import INT, PURCHASE_TIME

HALF_LIFE_WEEKS = 26

# Weight of the zero-slope prior. About three months of history outweigh it.
_ZERO_TREND_PRIOR_WEIGHT = 80


def forecast_weekly_orders(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-11-04",
    weeks: int = 8,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return forecast and actual orders per state for `weeks` weeks from the week of `start`.

    The forecast is fitted on all earlier weeks and no others. A week's weight halves every
    `half_life_weeks`.
    """
    first_monday = week_start(timestamp_literal(start))
    week_offset = (datediff(week_start(PURCHASE_TIME), first_monday) / 7).cast(INT)
    weekly_counts = checkpoint(
        read_orders_with_location(spark, data_dir)
        .filter(col("customer_state").isNotNull() & (week_offset < weeks))
        .groupBy("customer_state", week_offset.alias("week"))
        .count()
    )
    week = col("week")
    totals = dict(
        map(tuple, weekly_counts.filter(week < 0).groupBy(week).sum("count").collect())
    )
    level, slope = fit_trend(totals, half_life_weeks)
    weighted_total = sum(
        orders * _decay_weight(offset, half_life_weeks)
        for offset, orders in totals.items()
    )

    state_stats = weekly_counts.groupBy("customer_state").agg(
        F.min(week).alias("first_week"),
        F.sum(
            when(week < 0, col("count") * _decay_weight(week, half_life_weeks))
        ).alias("weighted"),
        *[
            F.sum(when(week == offset, col("count")).otherwise(0)).alias(
                f"actual_{offset}"
            )
            for offset in range(weeks)
        ],
    )
    share = F.round(zeroifnull(try_divide("weighted", lit(weighted_total))), 12)
    forecast_rows = rows_of(
        {
            "week_start": date_add(first_monday, 7 * offset),
            "actual_orders": col(f"actual_{offset}"),
            "forecast_orders": share * max(level + slope * offset, 0.0),
        }
        for offset in range(weeks)
    )
    return state_stats.filter(col("first_week") < 0).select(
        "customer_state", forecast_rows
    )


def fit_trend(
    totals: dict[int, int], half_life: float = HALF_LIFE_WEEKS
) -> tuple[float, float]:
    """Fit the level at week 0 and the weekly slope to order counts keyed by negative week offset.

    Missing weeks after the first count as zero orders. Slopes are computed from each week to those
    1, 2, 4, ... weeks later, with longer lags weighted more heavily.
    """
    series = {week: totals.get(week, 0) for week in range(min(totals, default=-1), 0)}
    slopes = [
        (
            (series[week + 2**power] - orders) / 2**power,
            2**power * _decay_weight(week, half_life),
        )
        for week, orders in series.items()
        for power in range((-week - 1).bit_length())
    ]
    slope = _weighted_median([(0.0, _ZERO_TREND_PRIOR_WEIGHT), *slopes])
    levels = [
        (orders - slope * week, _decay_weight(week, half_life))
        for week, orders in series.items()
    ]
    return _weighted_median(levels), slope


def _decay_weight(week: int | Column, half_life: float) -> float | Column:
    return 2 ** (week / half_life)


def _weighted_median(pairs: Iterable[tuple[float, float]]) -> float:
    values, weights = zip(*pairs)
    return float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))
