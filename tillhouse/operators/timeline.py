"""Skew-resistant temporal operators: as-of joins and validity periods.

A window partitioned only by key would sort all rows of a hot key in one task. These operators process each
key in one-minute buckets and then merge across buckets, so a task handles either one bucket of a key's rows
or at most two rows for each of its buckets.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lag,
    last,
    lead,
    max_by,
    timestamp_micros,
    when,
)

from tillhouse.functions.times import to_micros, period_number, shift_time

_TIME_BUCKET_SIZE = timedelta(minutes=1)


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add ``value_col`` and ``matched_time`` from the key's latest right row at or before each left row's time.

    Both sides need ``key`` and ``time_col``, and the right side also ``value_col``; none may be null. Timestamp ties
    resolve to the greatest value. Both added columns are null if there is no match within ``tolerance``.
    """
    candidates_df = (
        right_df.groupBy(key, time_col)
        .agg(F.max(value_col).alias(value_col))
        .withColumn("matched_time", col(time_col))
    )
    timeline_df = left_df.unionByName(
        candidates_df, allowMissingColumns=True
    ).withColumn("_block", period_number(time_col, _TIME_BUCKET_SIZE))
    is_left_row = col("matched_time").isNull()
    match_cols = (value_col, "matched_time")

    # Forward-fill the last earlier candidate into each bucket with left rows. Its time is null, so it sorts first.
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_start = timestamp_micros(col("_block") * to_micros(_TIME_BUCKET_SIZE))
    forward_filled_df = (
        timeline_df.groupBy(key, "_block")
        .agg(
            max_by(value_col, "matched_time").alias(value_col),
            F.max("matched_time").alias("matched_time"),
            bool_or(is_left_row).alias("_has_rows"),
        )
        .select(
            key,
            "_block",
            "_has_rows",
            *(
                last(name, True).over(preceding_window).alias(name)
                for name in match_cols
            )
        )
        .filter(
            col("_has_rows") & (shift_time("matched_time", tolerance) >= bucket_start)
        )
    )

    bucket_window = (
        Window.partitionBy(key, "_block")
        .orderBy(time_col, "_is_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_within_tolerance = shift_time("matched_time", tolerance) >= col(time_col)
    return (
        timeline_df.unionByName(forward_filled_df, allowMissingColumns=True)
        .withColumn("_is_row", is_left_row)
        .withColumns(
            {name: last(name, True).over(bucket_window) for name in match_cols}
        )
        .filter("_is_row")
        .select(
            *left_df.columns,
            *(when(is_within_tolerance, col(name)).alias(name) for name in match_cols)
        )
    )


def build_validity_periods(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Convert observations to SCD Type 2 periods: ``key``, ``valid_from``, ``valid_to`` and ``value_col``.

    A period starts whenever the value changes and ends when the next one starts; the last is open-ended.
    Timestamp ties resolve to the greatest value. All three input columns must be non-null.
    """
    bucket_window = Window.partitionBy(key, "_block").orderBy("valid_from")
    is_first_in_bucket = col("_before").isNull()
    is_last_in_bucket = col("valid_to").isNull()
    runs_df = (
        observations.groupBy(key, col(time_col).alias("valid_from"))
        .agg(F.max(value_col).alias(value_col))
        .withColumn("_block", period_number("valid_from", _TIME_BUCKET_SIZE))
        .withColumn("_before", lag(value_col).over(bucket_window))
        .filter(is_first_in_bucket | (col("_before") != col(value_col)))
        .withColumn("valid_to", lead("valid_from").over(bucket_window))
    )

    # A bucket's interior runs are already complete periods. Its first and last runs may span other buckets.
    key_window = Window.partitionBy(key).orderBy("valid_from")
    is_continuation = is_first_in_bucket & lag(value_col).over(key_window).eqNullSafe(
        col(value_col)
    )
    merged_runs_df = (
        runs_df.filter(is_first_in_bucket | is_last_in_bucket)
        .withColumns(
            {
                "_starts": ~is_continuation,
                "valid_to": coalesce("valid_to", lead("valid_from").over(key_window)),
            }
        )
        .withColumn("_period", count_if("_starts").over(key_window))
        .groupBy(key, "_period", value_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )
    columns = [key, "valid_from", "valid_to", value_col]
    return merged_runs_df.select(columns).union(
        runs_df.filter(~is_first_in_bucket & ~is_last_in_bucket).select(columns)
    )
