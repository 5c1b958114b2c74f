"""Forecast next week's transaction volume per 30-minute window and detect volume drops."""

from datetime import UTC, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    pmod,
    unix_micros,
    when,
    zeroifnull,
)

from tillhouse.functions.times import DAY, WEEK, WINDOW, to_micros, window_start
from tillhouse.sources.datasets import read_table

# Flag windows below this fraction of their forecast, provided the forecast is large enough to rule out noise.
DROP_RATIO_THRESHOLD = 0.5
DROP_MIN_FORECAST = 5

_SLOTS_PER_WEEK = WEEK // WINDOW
# Age in weeks at which a week gets half the weight of the most recent one.
_HALF_WEIGHT_WEEKS = 13


def forecast_volume(transactions: DataFrame, start: datetime) -> DataFrame:
    """Return the ``forecast`` and last week's count for each 30-minute window in the week from ``start``.

    Uses all history before ``start``. Weeks are weighted by recency and by volume, so outliers caused by clock skew
    are not mistaken for low-volume weeks. Spark aggregates the history into weighted sums for the 336 weekly slots.
    """
    window_offset = floor(
        (unix_micros("event_time") - unix_micros(lit(start))) / to_micros(WINDOW)
    )
    history_df = transactions.filter(
        col("transaction_id").isNotNull() & (col("event_time") < start)
    )
    grouped = history_df.groupBy(
        (-1 - floor(window_offset / _SLOTS_PER_WEEK)).alias("age"),
        pmod(window_offset, _SLOTS_PER_WEEK).alias("slot"),
    )
    week_total = col("week_total")
    volume = col("count")
    weight = week_total / (1 + col("age") / _HALF_WEIGHT_WEEKS)
    # Prorate each week's weight across its slots so that it is counted only once.
    volume_share = volume / week_total
    sum_exprs = [
        when(col("age") == 0, volume).otherwise(0),
        weight * volume,
        weight * volume**2,
    ]
    slot_sums_df = (
        grouped.count()
        .withColumn("week_total", F.sum("count").over(Window.partitionBy("age")))
        .groupBy("slot")
        .agg(*map(F.sum, [*sum_exprs, weight * volume_share, weight**2 * volume_share]))
    )
    sums = np.zeros((5, _SLOTS_PER_WEEK))
    for slot, *values in slot_sums_df.collect():
        sums[:, slot] = values
    last_week, weighted_sums, weighted_squares, weights, squared_weights = sums.reshape(
        5, 7, DAY // WINDOW
    )

    forecast = np.zeros_like(last_week)
    if total_weight := weights.sum():
        forecast = seasonal_forecast(
            weighted_sums / total_weight,
            weighted_squares / total_weight,
            total_weight**2 / squared_weights.sum(),
        )
        forecast *= (
            _estimate_weekly_level(forecast.sum(), last_week.sum()) / forecast.sum()
        )
    window_starts = [start + slot * WINDOW for slot in range(_SLOTS_PER_WEEK)]
    rows = zip(
        window_starts,
        last_week.astype(int).ravel().tolist(),
        forecast.ravel().tolist(),
        strict=True,
    )
    schema = "window_start timestamp, last_week_count bigint, forecast double"
    return transactions.sparkSession.createDataFrame(list(rows), schema)


def seasonal_forecast(
    means: np.ndarray, mean_squares: np.ndarray, n_weeks: float
) -> np.ndarray:
    """Forecast next week's volume by day and slot from moments with an effective sample size of ``n_weeks``.

    The baseline is a weekday level times a shared intraday profile, which averages out most of the noise.
    Per-slot means are blended in to the extent that their deviation from the baseline exceeds sampling
    noise (James-Stein shrinkage).
    """
    baseline = np.outer(means.sum(axis=1), means.sum(axis=0)) / means.sum()
    baseline_mse = np.mean((means - baseline) ** 2)
    # Assume Poisson arrivals when there are too few weeks to estimate the variance.
    noise_variance = (
        np.mean(mean_squares - means**2) / (n_weeks - 1)
        if n_weeks >= 1.5
        else means.mean()
    )
    slot_weight = (
        1 - noise_variance / baseline_mse
        if baseline_mse > max(noise_variance, 0)
        else 0.0
    )
    return np.maximum(baseline + slot_weight * (means - baseline), 0.0)


def detect_volume_drops(transactions: DataFrame, start: datetime) -> DataFrame:
    """Return the ``volume``, forecast and ``is_drop`` flag for each 30-minute window in the week from ``start``."""
    week_df = transactions.filter(
        (col("event_time") >= start) & (col("event_time") < start + WEEK)
    )
    actuals_df = week_df.groupBy(window_start().alias("window_start")).agg(
        count("transaction_id").alias("volume")
    )
    volume = zeroifnull("volume")
    forecast = col("forecast")
    is_drop = (
        (forecast >= DROP_MIN_FORECAST) & (volume < DROP_RATIO_THRESHOLD * forecast)
    ).alias("is_drop")
    joined_df = forecast_volume(transactions, start).join(
        actuals_df, "window_start", "left"
    )
    return joined_df.select(
        "window_start", volume.alias("volume"), "last_week_count", forecast, is_drop
    )


def window_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 2, 19, tzinfo=UTC),
) -> DataFrame:
    """Forecast transactions per 30-minute window in the week from ``start``, for stream sizing and drop detection."""
    return forecast_volume(read_table(spark, data_dir, "raw_transactions"), start)


def window_volume_drops(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 2, 26, tzinfo=UTC),
) -> DataFrame:
    """Flag the 30-minute windows in the week from ``start`` whose transaction volume is far below forecast."""
    history_df, recent_df = (
        read_table(spark, data_dir, name)
        for name in ("raw_transactions", "recent_transactions")
    )
    return detect_volume_drops(history_df.unionByName(recent_df), start)


def _estimate_weekly_level(baseline_total: float, last_week_total: float) -> float:
    """Clip the baseline weekly volume to a band around last week's total. A smaller total loosens the bounds."""
    if not last_week_total:
        return baseline_total
    max_ratio = 1.1 + 50 / last_week_total
    return float(
        np.clip(
            baseline_total, last_week_total / max_ratio, last_week_total * max_ratio
        )
    )
