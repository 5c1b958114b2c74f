"""Data quality audits across layers: dropped records, join fan-out, late arrivals and duplicate keys."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.events import FEEDS, TRANSACTIONS, Feed
from tillhouse.functions.times import shift_time, window_start
from tillhouse.plans import activity, gold, silver
from tillhouse.plans.silver import (
    CUSTOMER_WINDOW_KEY,
    WINDOW_START_SQL,
    alias_expressions,
)
from tillhouse.sources.datasets import read_history, read_table

ALLOWED_LATENESS_MINUTES = (10, 60, 360, 1440)

_GROUP_COUNT_COLUMNS = {
    feed: feed.count_column.replace("count", "groups") for feed in FEEDS
}


def fanout(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the customer windows with multiple gold rows, with the true amount and the amount gold reports."""
    window_stats = _compute_window_stats(
        activity.union_feeds(bronze).filter(
            "customer_id IS NOT NULL AND event_time IS NOT NULL"
        )
    )
    return window_stats.select(
        *CUSTOMER_WINDOW_KEY,
        *_GROUP_COUNT_COLUMNS.values(),
        (col(_GROUP_COUNT_COLUMNS[TRANSACTIONS]) * _fanout_factor(TRANSACTIONS)).alias(
            "gold_rows"
        ),
        col("total_amount").alias("true_amount"),
        (col("total_amount") * _fanout_factor(TRANSACTIONS)).alias("gold_amount"),
    ).filter("gold_rows > 1")


def reconciliation(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """Reconcile counts per feed: ``bronze_count - no_time - no_customer - unmatched + fanout_extra = gold_count``."""
    has_event_time = col("window_start").isNotNull()
    has_join_keys = has_event_time & col("customer_id").isNotNull()

    def build_feed_counts(feed: Feed) -> Column:
        record_count = col(feed.count_column)
        fanout_factor = _fanout_factor(feed)
        count_exprs = {
            "bronze_count": record_count,
            "no_time": when(~has_event_time, record_count),
            "no_customer": when(has_event_time & ~has_join_keys, record_count),
            "unmatched": when(has_join_keys & (fanout_factor == 0), record_count),
            "fanout_extra": when(
                has_join_keys & (fanout_factor > 0), record_count * (fanout_factor - 1)
            ),
            "gold_count": when(has_join_keys, record_count * fanout_factor),
        }
        totals = {
            name: coalesce(F.sum(expr), lit(0)) for name, expr in count_exprs.items()
        }
        return struct(lit(feed.name).alias("feed"), *alias_expressions(totals))

    feed_counts = _compute_window_stats(activity.union_feeds(bronze)).agg(
        array(*map(build_feed_counts, FEEDS)).alias("feeds")
    )
    return feed_counts.select(inline("feeds"))


def lateness(
    bronze: Mapping[Feed, DataFrame],
    allowed_minutes: Sequence[int] = ALLOWED_LATENESS_MINUTES,
) -> DataFrame:
    """Count late-arriving rows and the customer windows they affect, per feed and lateness threshold."""
    thresholds = sorted(allowed_minutes)
    deadlines = [
        shift_time("event_time", timedelta(minutes=minutes)) for minutes in thresholds
    ]
    deadlines_missed = col("deadlines_missed")

    def profile_feed(feed: Feed, df: DataFrame) -> DataFrame:
        windowed_df = silver.with_window_start(df).withColumn(
            "deadlines_missed",
            sum((col("landed_at") > deadline).cast("int") for deadline in deadlines),
        )
        # On-time rows are aggregated into a single group, so only late rows are shuffled.
        window_counts = windowed_df.groupBy(
            *(
                when(deadlines_missed > 0, col(key)).alias(key)
                for key in CUSTOMER_WINDOW_KEY
            )
        ).agg(
            count("*").alias("rows"),
            array(
                *(
                    count_if(deadlines_missed > index)
                    for index in range(len(thresholds))
                )
            ).alias("late"),
        )
        threshold_stats = [
            struct(
                lit(feed.name).alias("feed"),
                lit(minutes).alias("allowed_minutes"),
                coalesce(F.sum("rows"), lit(0)).alias("timed_rows"),
                coalesce(F.sum(col("late")[index]), lit(0)).alias("late_rows"),
                count(when(col("late")[index] > 0, col("customer_id"))).alias(
                    "late_windows"
                ),
            )
            for index, minutes in enumerate(thresholds)
        ]
        return window_counts.agg(array(*threshold_stats).alias("choices")).select(
            inline("choices")
        )

    return reduce(
        DataFrame.union, [profile_feed(feed, df) for feed, df in bronze.items()]
    )


def find_id_collisions(transactions: DataFrame) -> DataFrame:
    """Find duplicate transaction ids and label them ``redelivered`` if the rows are identical, else ``collision``."""
    variants = (
        transactions.filter(col("transaction_id").isNotNull())
        .groupBy(*TRANSACTIONS.columns)
        .count()
    )
    return (
        variants.groupBy("transaction_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("variants"),
            count_distinct("customer_id").alias("customers"),
        )
        .filter("row_count > 1")
        .withColumn(
            "kind", when(col("variants") == 1, "redelivered").otherwise("collision")
        )
    )


def redeliveries(transactions: DataFrame) -> DataFrame:
    """Count duplicate rows (identical in all nine fields) and sum the amount they add, per business date.

    Silver does not deduplicate, so this measures how much its totals are overstated. Rows with a null transaction id
    are indistinguishable from a second purchase and are never counted as duplicates.
    """
    duplicate_count = when(col("transaction_id").isNull(), 0).otherwise(
        col("count") - 1
    )
    amount = col("amount").cast("double")
    return (
        transactions.groupBy(*TRANSACTIONS.columns)
        .count()
        .groupBy(TRANSACTIONS.business_date)
        .agg(
            F.sum("count").alias("delivered_rows"),
            F.sum(duplicate_count).alias("repeated_rows"),
            F.sum(amount * col("count")).alias("delivered_amount"),
            F.sum(amount * duplicate_count).alias("repeated_amount"),
        )
    )


def gold_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the windows where the gold join fans out, and the revenue overstated as a result."""
    return fanout(read_history(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and gold counts, accounting for every dropped or duplicated record."""
    return reconciliation(read_history(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each lateness threshold would drop, to help choose a watermark."""
    return lateness(read_history(spark, data_dir))


def transaction_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the transaction id as a merge key, distinguishing redeliveries from id collisions."""
    return find_id_collisions(read_table(spark, data_dir, "raw_transactions"))


def redelivered_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much of the reported revenue comes from redelivered rows, per business date."""
    return redeliveries(read_table(spark, data_dir, "raw_transactions"))


def _compute_window_stats(df: DataFrame) -> DataFrame:
    """Compute each feed's measures and silver group count per customer window, to size gold without a join."""
    attributes = dict.fromkeys(name for feed in FEEDS for name in feed.attributes)
    silver_groups = df.groupBy(
        "feed", "customer_id", window_start().alias("window_start"), *attributes
    ).agg(*alias_expressions(activity.build_measures()))
    return silver_groups.groupBy(*CUSTOMER_WINDOW_KEY).agg(
        *(
            count_if(col("feed") == feed.name).alias(name)
            for feed, name in _GROUP_COUNT_COLUMNS.items()
        ),
        *(F.sum(name).alias(name) for name in gold.MEASURES),
    )


def _fanout_factor(feed: Feed) -> Column:
    """Return the number of gold rows produced by each of a feed's silver groups in a window."""
    return prod(
        col(name)
        for other_feed, name in _GROUP_COUNT_COLUMNS.items()
        if other_feed != feed
    )


FANOUT_SQL = f"""
WITH t AS (SELECT customer_id, window_start, count(*) AS n, sum(total_amount) AS amount
           FROM ({silver.SILVER_TRANSACTIONS_SQL}) GROUP BY ALL),
l AS (SELECT customer_id, window_start, count(*) AS n FROM ({silver.SILVER_LOGS_SQL}) GROUP BY ALL),
p AS (SELECT customer_id, window_start, count(*) AS n FROM ({silver.SILVER_POSTS_SQL}) GROUP BY ALL),
g AS (SELECT customer_id, window_start, count(*) AS n, sum(total_amount) AS amount
      FROM ({gold.GOLD_WINDOWS_SQL}) GROUP BY ALL)
SELECT customer_id, window_start, t.n AS transaction_groups, l.n AS log_groups, p.n AS post_groups,
       g.n AS gold_rows, t.amount AS true_amount, g.amount AS gold_amount
FROM g JOIN t USING (customer_id, window_start) JOIN l USING (customer_id, window_start)
JOIN p USING (customer_id, window_start)
WHERE g.n > 1
"""
RECONCILIATION_SQL = f"""
WITH gold AS MATERIALIZED ({gold.GOLD_WINDOWS_SQL}),
kept AS (SELECT DISTINCT customer_id, window_start, true AS in_gold FROM gold)
""" + "UNION ALL".join(
    f"""
    SELECT '{feed.name}' AS feed, count(*) AS bronze_count, count(*) FILTER (event_time IS NULL) AS no_time,
           count(event_time) FILTER (customer_id IS NULL) AS no_customer,
           count(event_time) FILTER (customer_id IS NOT NULL AND in_gold IS NULL) AS unmatched,
           (SELECT coalesce(sum({feed.count_column}), 0)::BIGINT FROM gold) - count(in_gold) AS fanout_extra,
           (SELECT coalesce(sum({feed.count_column}), 0)::BIGINT FROM gold) AS gold_count
    FROM (SELECT *, {WINDOW_START_SQL} AS window_start FROM raw_{feed.name})
    LEFT JOIN kept USING (customer_id, window_start) WHERE {feed.record_id} IS NOT NULL
    """ for feed in FEEDS
)
LATENESS_SQL = "UNION ALL".join(f"""
    SELECT '{feed.name}' AS feed, {minutes} AS allowed_minutes, count(event_time) AS timed_rows,
           count(*) FILTER (late) AS late_rows,
           count(DISTINCT (customer_id, {WINDOW_START_SQL})) FILTER (late AND customer_id IS NOT NULL)
               AS late_windows
    FROM (SELECT *, landed_at > event_time + INTERVAL {minutes} MINUTE AS late FROM raw_{feed.name})
    """ for feed in FEEDS for minutes in ALLOWED_LATENESS_MINUTES)
ID_COLLISIONS_SQL = f"""
SELECT transaction_id, count(*) AS row_count, count(DISTINCT ({", ".join(TRANSACTIONS.columns)})) AS variants,
       count(DISTINCT customer_id) AS customers, if(variants = 1, 'redelivered', 'collision') AS kind
FROM raw_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
"""
REDELIVERIES_SQL = f"""
SELECT last_transaction_date, count(*) AS delivered_rows, count(*) FILTER (is_repeat) AS repeated_rows,
       sum(amount) AS delivered_amount, sum(amount::DOUBLE * is_repeat::INTEGER) AS repeated_amount
FROM (
    SELECT *, transaction_id IS NOT NULL
              AND row_number() OVER (PARTITION BY {", ".join(TRANSACTIONS.columns)}) > 1 AS is_repeat
    FROM raw_transactions)
GROUP BY last_transaction_date
"""
