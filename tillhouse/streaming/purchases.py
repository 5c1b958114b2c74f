"""Purchase streams: sliding-window revenue and purchases with no matching server log line."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.events import LOGS, TRANSACTIONS
from tillhouse.functions.times import period_start, shift_time, utc_date, utc_month
from tillhouse.functions.values import normalize_text
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.upsert import upsert_aggregates, upsert
from tillhouse.plans import activity, silver
from tillhouse.session import with_isolated_session
from tillhouse.sources.datasets import stream_table
from tillhouse.storage.lakehouse import GOLD, SILVER, Lakehouse
from tillhouse.storage.scratch import cached
from tillhouse.storage.table import MicroBatch, ChangeType, collect_partitions
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    await_streams,
    start_stream,
)

SLIDING_REVENUE = (GOLD, "sliding_revenue")
LOG_COVERAGE = (SILVER, "log_coverage")
UNLOGGED_TRANSACTIONS = (GOLD, "unlogged_transactions")

# Maximum time between a purchase and a subsequent log line for the same customer for the two to match.
MAX_LOG_DELAY = timedelta(minutes=10)

_PURCHASE_COLUMNS = ("customer_id", "transaction_id", "amount", "event_time")


def start_sliding_revenue(
    lake: Lakehouse,
    transactions: DataFrame,
    schedule: Schedule = AVAILABLE_NOW,
    state_partitions: int = 8,
) -> StreamingQuery:
    """Maintain revenue per transaction type in two-hour windows that slide every 30 minutes.

    This is a stateful aggregation without a watermark, so late rows are included. State grows by 48 rows per
    type and day regardless of transaction volume, so few ``state_partitions`` are needed. The partition count
    cannot change after the first run.
    """
    window = F.window("event_time", "2 hours", "30 minutes")
    measures = silver.measures(TRANSACTIONS)
    revenue = (
        transactions.groupBy(
            normalize_text("transaction_type").alias("transaction_type"), window
        )
        .agg(*silver.alias_expressions(measures))
        .selectExpr(
            "transaction_type",
            "window.start AS window_start",
            "window.end AS window_end",
            *measures,
        )
        .withColumn("window_month", utc_month("window_start"))
    )
    table = lake.table(*SLIDING_REVENUE).create_if_absent(
        revenue.schema, "window_month"
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        upsert(
            table,
            batch_df,
            ["transaction_type", "window_start"],
            batch,
            check_keys=False,
        )

    revenue = with_isolated_session(
        revenue, {"spark.sql.shuffle.partitions": state_partitions}
    )
    return start_stream(
        lake,
        "sliding_revenue",
        revenue,
        write_batch,
        [table],
        schedule,
        "update",
        rewrites=True,
    )


def start_unlogged(
    lake: Lakehouse,
    transactions: DataFrame,
    logs: DataFrame,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table of purchases not followed by a log line for the same customer within ``MAX_LOG_DELAY``.

    A purchase is removed when a matching line arrives, however late. Purchases are never joined to individual lines:
    logs are aggregated to two timestamps per customer and time slot, and each purchase looks up its own slot.
    """
    records = activity.union_feeds({TRANSACTIONS: transactions, LOGS: logs}).select(
        "feed", *_PURCHASE_COLUMNS
    )
    records = records.filter("customer_id IS NOT NULL AND event_time IS NOT NULL")
    coverage = lake.table(*LOG_COVERAGE).create_if_absent(
        _compute_log_coverage(records).schema, "event_date"
    )
    unlogged = lake.table(*UNLOGGED_TRANSACTIONS).create_if_absent(
        _select_purchases(records).schema, "event_date"
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            upsert_aggregates(
                coverage,
                _compute_log_coverage(batch_df),
                {"covered_until": F.max, "covered_from": F.min},
                batch,
            )
            incoming = _select_purchases(batch_df)
            days = {
                *collect_partitions(incoming, "event_date"),
                *coverage.snapshot().last_batch_partitions,
            }
            snapshot = unlogged.snapshot()
            folders = snapshot.folders_of(days)
            unmatched = _find_unlogged_purchases(
                unlogged.scan(snapshot, folders).unionByName(incoming),
                coverage.read(days),
            )
            unlogged.commit(
                snapshot, ChangeType.REWRITE, unmatched, replaces=folders, batch=batch
            )

    return start_stream(
        lake,
        "unlogged_transactions",
        records,
        write_batch,
        [coverage, unlogged],
        schedule,
        rewrites=True,
    )


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transactions and return revenue per type in two-hour windows that slide every 30 minutes."""
    lake = Lakehouse.scratch(spark)
    await_streams(
        start_sliding_revenue(lake, stream_table(spark, data_dir, "raw_transactions"))
    )
    return lake.table(*SLIDING_REVENUE).read().drop("window_month")


def stream_unlogged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transactions and logs, and return purchases with no matching log line in the next ten minutes."""
    lake = Lakehouse.scratch(spark)
    transactions = stream_table(spark, data_dir, "raw_transactions")
    await_streams(
        start_unlogged(lake, transactions, stream_table(spark, data_dir, "raw_logs"))
    )
    return lake.table(*UNLOGGED_TRANSACTIONS).read().drop("event_date")


def _select_purchases(records: DataFrame) -> DataFrame:
    purchases = records.filter(col("feed") == TRANSACTIONS.name)
    return purchases.select(
        *_PURCHASE_COLUMNS, utc_date("event_time").alias("event_date")
    )


def _compute_log_coverage(records: DataFrame) -> DataFrame:
    """Compute the intervals covered by log lines, per customer and time slot of length ``MAX_LOG_DELAY``.

    A line at time ``t`` covers its own slot up to ``t``, and the previous slot from ``t - MAX_LOG_DELAY`` to its end.
    """
    end = col("event_time")
    start = shift_time("event_time", -MAX_LOG_DELAY)
    null_time = lit(None).cast("timestamp")
    intervals = array(
        struct(end.alias("covered_until"), null_time.alias("covered_from")),
        struct(null_time.alias("covered_until"), start.alias("covered_from")),
    )
    return (
        records.filter(col("feed") == LOGS.name)
        .select("customer_id", inline(intervals))
        .groupBy(
            "customer_id",
            period_start(
                coalesce("covered_until", "covered_from"), MAX_LOG_DELAY
            ).alias("slot"),
        )
        .agg(
            F.max("covered_until").alias("covered_until"),
            F.min("covered_from").alias("covered_from"),
        )
        .withColumn("event_date", utc_date("slot"))
    )


def _find_unlogged_purchases(purchases: DataFrame, coverage: DataFrame) -> DataFrame:
    purchases_with_slot = purchases.withColumn(
        "slot", period_start("event_time", MAX_LOG_DELAY)
    )
    return (
        lookup_join(
            purchases_with_slot, coverage.drop("event_date"), ["customer_id", "slot"]
        )
        .filter(
            "(event_time <= covered_until OR event_time >= covered_from) IS NOT TRUE"
        )
        .select(purchases.columns)
    )


SLIDING_REVENUE_SQL = f"""
SELECT kind AS transaction_type, window_start, window_start + INTERVAL 2 HOUR AS window_end,
       sum(amount) AS total_amount, count(transaction_id) AS transaction_count
FROM (
    SELECT *, lower(trim(transaction_type, ' ')) AS kind,
           {silver.WINDOW_START_SQL} - to_minutes(unnest([0, 30, 60, 90])) AS window_start
    FROM raw_transactions WHERE event_time IS NOT NULL)
GROUP BY kind, window_start
"""
UNLOGGED_SQL = """
SELECT customer_id, transaction_id, amount, event_time FROM raw_transactions t
WHERE customer_id IS NOT NULL AND event_time IS NOT NULL AND NOT EXISTS (
    FROM raw_logs l WHERE l.customer_id = t.customer_id
    AND l.event_time BETWEEN t.event_time AND t.event_time + INTERVAL 10 MINUTE)
"""
