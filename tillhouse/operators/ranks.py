"""Exact ranks, percentiles and rank-based scores without sorting all rows in one task.

Rows are first aggregated into value counts. Distinct values are ranked within ranges, and only the per-range
counts are accumulated globally. The input is scanned more than once and should be materialized.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    expr,
    floor,
    lit,
    log1p,
    shiftright,
    signum,
    when,
)

from tillhouse.operators.lookup import lookup_join

# Values are ranked in ranges of 2**16 consecutive integers.
_RANGE_BITS = 16


def with_rank(df: DataFrame, output_col: str, measure: Column) -> DataFrame:
    """Add ``output_col`` with each row's 1-based rank by ``measure``, a non-null integer. Ties share a rank."""
    ranks_df = _count_lower_values(df, {output_col: measure}).select(
        col("value").alias("_value"), (col("lower") + 1).alias(output_col)
    )
    return lookup_join(
        df.withColumn("_value", measure.cast("bigint")), ranks_df, ["_value"]
    ).drop("_value")


def with_rank_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a score column from 1 to ``levels`` for each name in ``measures``, whose values must be non-null integers.

    The score is ``1 + floor(levels * lower / n)``, where ``lower`` of the ``n`` rows have a smaller value;
    ties get the same score. Only the lower bound of each score is collected, so the input rows
    are never shuffled.
    """
    score = expr(f"1 + {levels} * lower DIV n").alias("score")
    thresholds_df = (
        _count_lower_values(df, measures).groupBy("measure", score).agg(F.min("value"))
    )
    score_exprs = dict.fromkeys(measures, lit(1))
    for name, level, threshold in sorted(thresholds_df.collect()):
        score_exprs[name] = when(measures[name] >= threshold, level).otherwise(
            score_exprs[name]
        )
    return df.withColumns(score_exprs)


def exact_percentiles(
    counts_df: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the named ``percentiles`` per group of ``keys`` as the exact value at rank ``ceil(n * percent / 100)``.

    ``counts_df`` has a ``count`` for each group and distinct non-null ``value``. Values are bucketed into ranges about
    one percent wide, at most a few thousand per group, and only ranges that contain a target rank are sorted.
    """
    range_keys = [*keys, "range"]
    counts_df = counts_df.withColumn(
        "range", floor(signum("value") * log1p(F.abs("value")) * 100)
    )
    group_window = Window.partitionBy(*keys)
    target_ranks = [
        expr(f"(n * {percent} + 99) DIV 100 - below_range")
        for percent in percentiles.values()
    ]
    ranges_df = (
        counts_df.groupBy(*range_keys)
        .agg(F.sum("count").alias("size"))
        .withColumn(
            "below_range",
            F.sum("size").over(group_window.orderBy("range")) - col("size"),
        )
        .withColumn("n", F.sum("size").over(group_window))
        .select(
            *range_keys,
            array(
                *(when(rank.between(1, col("size")), rank) for rank in target_ranks)
            ).alias("places"),
        )
        .filter(exists("places", lambda rank: rank.isNotNull()))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*range_keys).orderBy("value")
    )
    values = (
        when(col("reached") >= col("places")[index], col("value"))
        for index in range(len(percentiles))
    )
    ranked_df = counts_df.join(ranges_df, range_keys).withColumn(
        "reached", cumulative_count
    )
    return ranked_df.groupBy(*keys).agg(
        *(
            F.min(value).alias(name)
            for name, value in zip(percentiles, values, strict=True)
        )
    )


def _count_lower_values(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """For each ``measure`` and distinct ``value``, count rows with a smaller value (``lower``) and all rows (``n``)."""
    histogram_df = (
        df.select(
            *(value.cast("bigint").alias(name) for name, value in measures.items())
        )
        .unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
        .withColumn("range", shiftright("value", _RANGE_BITS))
    )
    measure_window = Window.partitionBy("measure")
    ranges_df = (
        histogram_df.groupBy("measure", "range")
        .agg(F.sum("count").alias("size"))
        .select(
            "measure",
            "range",
            (F.sum("size").over(measure_window.orderBy("range")) - col("size")).alias(
                "below_range"
            ),
            F.sum("size").over(measure_window).alias("n"),
        )
    )
    range_window = Window.partitionBy("measure", "range").orderBy("value")
    return (
        histogram_df.withColumn(
            "below_in_range", F.sum("count").over(range_window) - col("count")
        )
        .join(ranges_df, ["measure", "range"])
        .select(
            "measure",
            "value",
            (col("below_range") + col("below_in_range")).alias("lower"),
            "n",
        )
    )
