"""Incrementally update the silver tables from bronze.

Late-arriving rows are always counted, so no window is ever finalized and a streaming aggregation would keep
every group in its state store indefinitely. Instead, each micro-batch is aggregated independently and merged
into the stored aggregates of the affected date partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.events import LOGS, POSTS, TRANSACTIONS, Feed
from tillhouse.operators.upsert import upsert_aggregates
from tillhouse.plans.silver import (
    METADATA_COLUMNS,
    IS_CHANGED_COLUMN,
    SILVER_TRANSACTIONS_SQL,
    WINDOW_DATE_COLUMN,
    aggregate_changed_groups,
    measures,
)
from tillhouse.sources.datasets import read_table, stream_table
from tillhouse.storage.lakehouse import SILVER, Lakehouse
from tillhouse.storage.table import MicroBatch
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    await_streams,
    start_stream,
)


def start(
    lake: Lakehouse,
    feed: Feed,
    bronze_df: DataFrame,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that upserts a feed's bronze rows into its silver table, creating the table if needed."""
    # Spark cannot push column pruning through foreachBatch, so drop the large text columns here.
    required_columns = {
        "customer_id",
        *feed.attributes,
        feed.record_id,
        "amount",
        "event_time",
    }
    pruned_df = bronze_df.select(
        *(column for column in feed.columns if column in required_columns)
    )
    table = lake.table(SILVER, feed.name).create_if_absent(
        aggregate_changed_groups(pruned_df, feed).schema, WINDOW_DATE_COLUMN
    )
    agg_functions = dict.fromkeys(measures(feed), F.sum) | {IS_CHANGED_COLUMN: bool_or}

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        upsert_aggregates(
            table,
            aggregate_changed_groups(batch_df, feed),
            agg_functions,
            batch,
            reset={IS_CHANGED_COLUMN: lit(False)},
        )

    return start_stream(
        lake,
        f"{SILVER}_{feed.name}",
        pruned_df,
        upsert_batch,
        [table],
        schedule,
        rewrites=True,
    )


def stream_silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transactions into totals per customer and 30-minute window, and return the silver table."""
    return _upsert_and_read_silver(spark, data_dir, TRANSACTIONS)


def stream_silver_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream logs into counts per customer and 30-minute window, and return the silver table."""
    return _upsert_and_read_silver(spark, data_dir, LOGS)


def stream_silver_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts into counts per customer and 30-minute window, and return the silver table."""
    return _upsert_and_read_silver(spark, data_dir, POSTS)


def stream_silver_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream recent transactions into a silver table preloaded with historical data, and return the table."""
    lake = Lakehouse.scratch(spark)
    history_df = aggregate_changed_groups(
        read_table(spark, data_dir, "raw_transactions"), TRANSACTIONS
    )
    table = lake.store_once(SILVER, TRANSACTIONS.name, history_df, WINDOW_DATE_COLUMN)
    await_streams(
        start(lake, TRANSACTIONS, stream_table(spark, data_dir, "recent_transactions"))
    )
    return table.read().drop(*METADATA_COLUMNS)


def _upsert_and_read_silver(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    await_streams(start(lake, feed, stream_table(spark, data_dir, f"raw_{feed.name}")))
    return lake.table(SILVER, feed.name).read().drop(*METADATA_COLUMNS)


SILVER_WITH_NEXT_WEEK_SQL = f"""
WITH raw_transactions AS (FROM main.raw_transactions UNION ALL FROM recent_transactions) {SILVER_TRANSACTIONS_SQL}
"""
