"""Per-customer streaming jobs: running totals, sessionization and purchase anomaly detection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lag, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.events import Feed
from tillhouse.functions.times import WINDOW, shift_time, utc_date
from tillhouse.functions.wire import DECODED_MESSAGES_SQL, decode
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.upsert import upsert_aggregates
from tillhouse.plans import activity, gold
from tillhouse.plans.silver import (
    CUSTOMER_WINDOW_KEY,
    WINDOW_DATE_COLUMN,
    alias_expressions,
    window_date,
    with_window_start,
)
from tillhouse.sources import bus
from tillhouse.sources.datasets import read_table, stream_history
from tillhouse.storage.buckets import BucketSpec
from tillhouse.storage.lakehouse import GOLD, SILVER, Lakehouse
from tillhouse.storage.table import MicroBatch
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    await_streams,
    start_stream,
)

CUSTOMER_TOTALS = (GOLD, "customer_totals")
SESSION_PARTS = (SILVER, "session_parts")
SPENDING_BASELINES = (SILVER, "spending_baselines")
SCORED_PURCHASES = (GOLD, "scored_purchases")

# Flag purchases above this multiple of the customer's mean, given at least this many historical purchases.
ANOMALY_MULTIPLIER = 3
MIN_HISTORY_COUNT = 5


def start_totals(
    lake: Lakehouse,
    history_df: DataFrame,
    messages_df: DataFrame,
    buckets: int | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain per-customer running totals over historical transactions and live bus messages.

    The history is loaded on the first run only, which also fixes the number of ``buckets``. The table is
    hash-partitioned by customer, and a micro-batch rewrites only the buckets that contain its customers.
    """
    bucket_spec = BucketSpec.of(lake.table(*CUSTOMER_TOTALS), buckets)

    def aggregate_totals(df: DataFrame, source: str, other_source: str) -> DataFrame:
        aggregations = {
            f"{source}_amount": coalesce(F.sum("amount"), lit(0.0)),
            f"{source}_count": count("transaction_id"),
            f"{other_source}_amount": lit(0.0),
            f"{other_source}_count": lit(0).cast("bigint"),
        }
        customer_key = col("customer_id").cast("bigint").alias("customer_id")
        totals_df = (
            df.filter(col("customer_id").isNotNull())
            .groupBy(customer_key)
            .agg(*alias_expressions(aggregations))
        )
        return totals_df.select(
            "customer_id",
            *sorted(aggregations),
            col(f"{source}_amount").alias("total_amount"),
            col(f"{source}_count").alias("transaction_count"),
            bucket_spec.holding("customer_id"),
        )

    initial_totals_df = aggregate_totals(history_df, "history", "live")
    table = lake.store_once(*CUSTOMER_TOTALS, initial_totals_df, bucket_spec.column)
    merge_functions = dict.fromkeys(
        initial_totals_df.drop("customer_id", bucket_spec.column).columns, F.sum
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        upsert_aggregates(
            table, aggregate_totals(batch_df, "live", "history"), merge_functions, batch
        )

    fields = ("customer_id", "transaction_id", "amount")
    events_df = decode(messages_df, fields).select(*fields)
    return start_stream(
        lake,
        "customer_totals",
        events_df,
        write_batch,
        [table],
        schedule,
        rewrites=True,
    )


def start_sessions(
    lake: Lakehouse,
    bronze: Mapping[Feed, DataFrame],
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the input to ``sessions``: first and last event time and totals per customer and 30-minute window.

    Events in one window always belong to the same session, so these partial aggregates are the only state needed,
    and a late event that merges two sessions is an ordinary upsert.
    """
    valid_df = activity.get_valid_records(bronze)
    bound_functions = {"session_start": F.min, "session_end": F.max}

    def aggregate_session_parts(df: DataFrame) -> DataFrame:
        aggregations = {
            name: agg_func("event_time") for name, agg_func in bound_functions.items()
        } | activity.build_measures()
        return (
            with_window_start(df)
            .groupBy(*CUSTOMER_WINDOW_KEY)
            .agg(*alias_expressions(aggregations))
            .select("*", window_date())
        )

    table = lake.table(*SESSION_PARTS).create_if_absent(
        aggregate_session_parts(valid_df).schema, WINDOW_DATE_COLUMN
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        upsert_aggregates(
            table,
            aggregate_session_parts(batch_df),
            bound_functions | dict.fromkeys(gold.MEASURES, F.sum),
            batch,
        )

    return start_stream(
        lake, "sessions", valid_df, write_batch, [table], schedule, rewrites=True
    )


def sessions(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates into customer sessions, split by inactivity gaps of more than 30 minutes.

    Each customer's window partition has at most 48 rows per day, regardless of event volume.
    """
    window_spec = Window.partitionBy("customer_id").orderBy("window_start")
    exceeds_gap = col("session_start") > shift_time(
        lag("session_end").over(window_spec), WINDOW
    )
    return (
        parts.withColumn("after_pause", exceeds_gap)
        .withColumn("session", count_if("after_pause").over(window_spec))
        .groupBy("customer_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in gold.MEASURES),
        )
        .drop("session")
    )


def start_scoring(
    lake: Lakehouse,
    history_df: DataFrame,
    messages_df: DataFrame,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each live purchase with the customer's historical mean amount and an ``unusual`` anomaly flag.

    Per-customer baselines are computed on the first run, so micro-batches don't rescan the history.
    """
    is_purchase = col("customer_id").isNotNull() & (col("amount") > 0)
    purchases_by_customer = history_df.filter(is_purchase).groupBy("customer_id")
    stats_df = purchases_by_customer.agg(
        count("*").alias("history_count"), avg("amount").alias("history_mean")
    )
    baselines_df = lake.store_once(*SPENDING_BASELINES, stats_df).read()
    events_df = decode(messages_df, ("customer_id", "amount")).select(
        "message_id", "customer_id", "amount", utc_date("enqueued_at").alias("bus_date")
    )

    def score_purchases(df: DataFrame) -> DataFrame:
        has_enough_history = col("history_count") >= MIN_HISTORY_COUNT
        return (
            lookup_join(df.filter(is_purchase), baselines_df, ["customer_id"])
            .fillna({"history_count": 0})
            .withColumn(
                "unusual",
                has_enough_history
                & (col("amount") > ANOMALY_MULTIPLIER * col("history_mean")),
            )
        )

    table = lake.table(*SCORED_PURCHASES).create_if_absent(
        score_purchases(events_df).schema, "bus_date"
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table.append(score_purchases(batch_df), batch)

    return start_stream(
        lake, "scored_purchases", events_df, write_batch, [table], schedule
    )


def stream_history_plus_live_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize customer totals from the history, update them from the bus and return the serving table."""
    lake = Lakehouse.scratch(spark)
    history_df = read_table(spark, data_dir, "raw_transactions")
    await_streams(
        start_totals(lake, history_df, bus.read_captured_messages(spark, data_dir))
    )
    table = lake.table(*CUSTOMER_TOTALS)
    return table.read().drop(BucketSpec.of(table).column)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream purchases, logs and posts and return customer activity by session instead of by fixed window."""
    lake = Lakehouse.scratch(spark)
    await_streams(start_sessions(lake, stream_history(spark, data_dir)))
    return sessions(lake.table(*SESSION_PARTS).read())


def stream_unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the bus stream against historical baselines and return every purchase, flagged if unusually large."""
    lake = Lakehouse.scratch(spark)
    history_df = read_table(spark, data_dir, "raw_transactions")
    await_streams(
        start_scoring(lake, history_df, bus.read_captured_messages(spark, data_dir))
    )
    return lake.table(*SCORED_PURCHASES).read().drop("bus_date")


CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, coalesce(sum(amount) FILTER (NOT live), 0) AS history_amount,
       count(transaction_id) FILTER (NOT live) AS history_count,
       coalesce(sum(amount) FILTER (live), 0) AS live_amount, count(transaction_id) FILTER (live) AS live_count,
       coalesce(sum(amount), 0) AS total_amount, count(transaction_id) AS transaction_count
FROM (SELECT customer_id, transaction_id, amount, false AS live FROM raw_transactions
      UNION ALL SELECT customer_id, transaction_id, amount, true FROM ({DECODED_MESSAGES_SQL}))
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
SESSIONS_SQL = f"""
WITH pauses AS (
    SELECT *, event_time > lag(event_time) OVER visits + INTERVAL 30 MINUTE AS after_pause
    FROM ({activity.VALID_RECORDS_SQL}) WINDOW visits AS (PARTITION BY customer_id ORDER BY event_time)),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY event_time) AS visit
    FROM pauses)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end, {activity.MEASURES_SQL}
FROM numbered GROUP BY customer_id, visit
"""
SCORED_PURCHASES_SQL = f"""
SELECT message_id, e.customer_id, amount, coalesce(n, 0) AS history_count, history_mean,
       coalesce(n >= 5 AND amount > 3 * history_mean, false) AS unusual
FROM ({DECODED_MESSAGES_SQL}) e
LEFT JOIN (SELECT customer_id, count(*) AS n, avg(amount) AS history_mean
           FROM raw_transactions WHERE amount > 0 GROUP BY customer_id) h ON h.customer_id = e.customer_id
WHERE e.customer_id IS NOT NULL AND amount > 0
"""
