"""The silver layer: each feed aggregated by customer, attributes and 30-minute window."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.events import Feed
from tillhouse.functions.times import WINDOW, shift_time, utc_date, window_start

# Windowed tables are partitioned by the UTC date of the window start.
WINDOW_DATE_COLUMN = "window_date"
# Whether the commit that wrote a stored group changed it, or only rewrote it as part of its date partition.
IS_CHANGED_COLUMN = "is_changed"
METADATA_COLUMNS = (WINDOW_DATE_COLUMN, IS_CHANGED_COLUMN)
CUSTOMER_WINDOW_KEY = ("customer_id", "window_start")


def get_group_columns(feed: Feed) -> list[str]:
    """Return the grouping key of a feed's silver table. All columns except ``window_start`` are nullable."""
    return ["customer_id", *feed.attributes, "window_start"]


def measures(feed: Feed) -> dict[str, Column]:
    """Return a feed's silver measures. All are sums or counts, so partial aggregates are additive."""
    amount_measure = (
        {"total_amount": F.sum("amount")} if "amount" in feed.columns else {}
    )
    return {**amount_measure, feed.count_column: count(feed.record_id)}


def alias_expressions(expressions: Mapping[str, Column]) -> list[Column]:
    return [expression.alias(name) for name, expression in expressions.items()]


def with_window_start(df: DataFrame) -> DataFrame:
    """Drop rows with a null event time and add the ``window_start`` of each row's 30-minute window."""
    return df.filter(col("event_time").isNotNull()).withColumn(
        "window_start", window_start()
    )


def window_end() -> Column:
    return shift_time("window_start", WINDOW).alias("window_end")


def window_date() -> Column:
    return utc_date("window_start").alias(WINDOW_DATE_COLUMN)


def aggregate(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Aggregate a feed's bronze rows into silver rows, without deduplicating them."""
    group_columns = get_group_columns(feed)
    aggregations = measures(feed)
    aggregated_df = (
        with_window_start(bronze_df)
        .groupBy(*group_columns)
        .agg(*alias_expressions(aggregations))
    )
    return aggregated_df.select(
        *group_columns, window_end(), *aggregations, window_date()
    )


def aggregate_changed_groups(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Aggregate bronze rows and flag every group as changed, ready to commit to the feed's silver table."""
    return aggregate(bronze_df, feed).withColumn(IS_CHANGED_COLUMN, lit(True))


def aggregate_all(bronze_by_feed: Mapping[Feed, DataFrame]) -> dict[Feed, DataFrame]:
    return {feed: aggregate(df, feed) for feed, df in bronze_by_feed.items()}


WINDOW_START_SQL = "time_bucket(INTERVAL 30 MINUTE, event_time)"
_WINDOW_SQL = f"{WINDOW_START_SQL} AS window_start, window_start + INTERVAL 30 MINUTE AS window_end"

SILVER_TRANSACTIONS_SQL = f"""
SELECT customer_id, customer_email, customer_first_name, customer_last_name, last_transaction_date,
       {_WINDOW_SQL}, sum(amount) AS total_amount, count(transaction_id) AS transaction_count
FROM raw_transactions WHERE event_time IS NOT NULL GROUP BY ALL
"""
SILVER_LOGS_SQL = f"""
SELECT customer_id, customer_email, log_date, {_WINDOW_SQL}, count(log_id) AS log_count
FROM raw_logs WHERE event_time IS NOT NULL GROUP BY ALL
"""
SILVER_POSTS_SQL = f"""
SELECT customer_id, customer_email, {_WINDOW_SQL}, count(post_id) AS post_count
FROM raw_posts WHERE event_time IS NOT NULL GROUP BY ALL
"""
