"""Aggregate customer activity across all feeds.

The feeds are unioned and grouped rather than joined, which needs only one shuffle of partially aggregated
rows and avoids join fan-out.
"""

from collections.abc import Mapping
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from tillhouse.events import FEEDS, Feed
from tillhouse.plans import gold, silver
from tillhouse.plans.silver import CUSTOMER_WINDOW_KEY, alias_expressions
from tillhouse.sources.datasets import read_history

PRESENCE_COLUMNS = tuple(f"has_{feed.name}" for feed in FEEDS)


def union_feeds(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union all feeds, batch or streaming, adding a ``feed`` column and filling missing columns with nulls."""
    feed_dfs = [df.withColumn("feed", lit(feed.name)) for feed, df in bronze.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs)


def get_valid_records(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the unioned rows with a non-null customer and event time, keeping only the columns the measures need."""
    record_id_cols = [feed.record_id for feed in FEEDS]
    df = union_feeds(bronze).select(
        "feed", "customer_id", "event_time", "amount", *record_id_cols
    )
    return df.filter("customer_id IS NOT NULL AND event_time IS NOT NULL")


def build_measures() -> dict[str, Column]:
    """Build aggregate expressions for the total amount and per-feed record counts over the unioned feeds."""
    return {
        name: expr for feed in FEEDS for name, expr in silver.measures(feed).items()
    }


def build_presence_flags() -> dict[str, Column]:
    """Build one aggregate flag per feed that is true if the group contains any rows from that feed."""
    return {
        name: bool_or(col("feed") == feed.name)
        for name, feed in zip(PRESENCE_COLUMNS, FEEDS, strict=True)
    }


def is_in_all_feeds() -> Column:
    return reduce(and_, map(col, PRESENCE_COLUMNS))


def aggregate_customer_windows(records: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute measures, presence flags and ``extra_aggs`` per customer and 30-minute window of ``get_valid_records``."""
    return (
        silver.with_window_start(records)
        .groupBy(*CUSTOMER_WINDOW_KEY)
        .agg(*alias_expressions(build_measures() | build_presence_flags() | extra_aggs))
    )


def all_activity(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return every active customer window, with ``in_gold`` marking those that the gold join retains."""
    windows_df = aggregate_customer_windows(get_valid_records(bronze))
    return windows_df.select(
        *CUSTOMER_WINDOW_KEY,
        silver.window_end(),
        *gold.MEASURES,
        is_in_all_feeds().alias("in_gold"),
    )


def gold_all_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every active customer window, including those that gold drops because a feed is missing."""
    return all_activity(read_history(spark, data_dir))


UNION_FEEDS_SQL = """
SELECT *, 'transactions' AS feed FROM raw_transactions
UNION ALL BY NAME SELECT *, 'logs' AS feed FROM raw_logs
UNION ALL BY NAME SELECT *, 'posts' AS feed FROM raw_posts
"""
VALID_RECORDS_SQL = f"SELECT * FROM ({UNION_FEEDS_SQL}) WHERE customer_id IS NOT NULL AND event_time IS NOT NULL"
MEASURES_SQL = """
sum(amount) AS total_amount, count(transaction_id) AS transaction_count,
count(log_id) AS log_count, count(post_id) AS post_count
"""
ALL_ACTIVITY_SQL = f"""
SELECT customer_id, {silver.WINDOW_START_SQL} AS window_start,
       window_start + INTERVAL 30 MINUTE AS window_end, {MEASURES_SQL}, count(DISTINCT feed) = 3 AS in_gold
FROM ({VALID_RECORDS_SQL}) GROUP BY ALL
"""
