"""Replicate rows by a count column, deferring the explode until after the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, explode, least, lit, sequence

from tillhouse.session import estimate_task_slots

COPIES_PER_CHUNK = 10_000
# Adaptive query execution (AQE) sizes tasks before rows are replicated, so it underestimates by at most this factor.
SMALL_COPY_THRESHOLD = 16


def repeat_rows(
    df: DataFrame,
    count_col: str,
    partition_by: str,
    sort_by: str,
    piece: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Repeat each row ``count_col`` times (must be at least 1), laid out for a write partitioned by ``partition_by``.

    Rows are replicated after the shuffle, so the copies never cross the network. Low-count rows are rebalanced by
    partition. High-count rows are split into chunks of up to ``piece`` copies and repartitioned across a fixed
    number of tasks, which AQE cannot coalesce.
    """
    is_low_count = col(count_col) <= min(SMALL_COPY_THRESHOLD, piece)
    low_count_df = (
        df.filter(is_low_count)
        .hint("rebalance", partition_by)
        .sortWithinPartitions(sort_by)
    )
    chunk_offsets = sequence(
        lit(0).cast("bigint"), col(count_col) - 1, lit(piece).cast("bigint")
    )
    high_count_df = (
        df.filter(~is_low_count)
        .withColumn("_offset", explode(chunk_offsets))
        .repartition(estimate_task_slots(df.sparkSession), *df.columns, "_offset")
        .sortWithinPartitions(sort_by)
        .withColumn(count_col, least(col(count_col) - col("_offset"), lit(piece)))
        .drop("_offset")
    )
    explode_expr = explode(array_repeat(lit(True), col(count_col).cast("int")))
    return (
        low_count_df.unionByName(high_count_df)
        .withColumn("_copy", explode_expr)
        .drop(count_col, "_copy")
    )
