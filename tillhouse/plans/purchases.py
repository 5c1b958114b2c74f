"""Purchase reports: revenue, top spenders, amount quantiles, log outcomes and post attribution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    lit,
    percentile_approx,
    regexp_extract,
    row_number,
    when,
)

from tillhouse.functions.times import DAY, utc_date
from tillhouse.functions.values import to_cents, normalize_text, has_status
from tillhouse.operators.timeline import asof_join
from tillhouse.sources.datasets import read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# Matches the transaction ID in a log line: plain decimal, without padding or a plus sign.
_TRANSACTION_ID_PATTERN = r"^txn=(0|-?[1-9][0-9]*) "


def revenue(transactions: DataFrame) -> DataFrame:
    """Roll up amount, transaction count and distinct customers by business date and type, by date, and overall.

    ``grain`` distinguishes a subtotal from a group whose date or type is null.
    """
    normalized_df = transactions.withColumn(
        "transaction_type", normalize_text("transaction_type")
    )
    grain = (
        when(grouping_id() == 0, "date_type")
        .when(grouping_id() == 1, "date")
        .otherwise("total")
    )
    rollup_df = normalized_df.rollup("last_transaction_date", "transaction_type").agg(
        grain.alias("grain"),
        F.sum("amount").alias("total_amount"),
        count("transaction_id").alias("transaction_count"),
        count_distinct("customer_id").alias("customers"),
    )
    # A rollup of empty input has no grand total row, so merge in one with zero counts.
    empty_total = transactions.sparkSession.sql(
        "SELECT 'total' AS grain, 0 AS transaction_count, 0 AS customers"
    )
    return (
        rollup_df.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", "last_transaction_date", "transaction_type")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_amount", "transaction_count", "customers")
            )
        )
    )


def get_top_spenders(transactions: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` customers by daily spend. Each task shuffles only its local top N per day for ranking."""
    daily_spend = (
        transactions.filter(
            "customer_id IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL"
        )
        .groupBy(utc_date("event_time").alias("event_date"), "customer_id")
        .agg(F.sum(to_cents()).alias("spend_cents"), count("*").alias("purchases"))
    )
    rank = row_number().over(
        Window.partitionBy("event_date").orderBy(desc("spend_cents"), "customer_id")
    )
    ranked_df = daily_spend.select(
        "event_date",
        rank.alias("spend_rank"),
        "customer_id",
        "spend_cents",
        "purchases",
    )
    return ranked_df.filter(col("spend_rank") <= places)


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Return the count and approximate median and upper percentiles of non-null amounts per transaction type."""
    estimates = percentile_approx(
        "amount", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        transactions.filter(col("amount").isNotNull())
        .groupBy(normalize_text("transaction_type").alias("transaction_type"))
        .agg(
            count("*").alias("amount_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def compute_log_outcomes(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    """Count the log lines that reference each customer transaction, with the most severe status as ``outcome``.

    The tables are unioned and aggregated rather than joined, so duplicates on either side cause no fan-out.
    """
    log_lines = logs.select(
        "customer_id",
        regexp_extract("log_message", _TRANSACTION_ID_PATTERN, 1)
        .try_cast("bigint")
        .alias("transaction_id"),
        "log_status",
        lit(True).alias("is_line"),
    )
    purchases = transactions.select(
        "customer_id", "transaction_id", lit(False).alias("is_line")
    ).dropna()
    outcome = (
        when(col("log_lines") == 0, "unlogged")
        .when(col("error_lines") > 0, "error")
        .when(col("warning_lines") > 0, "warning")
        .otherwise("ok")
    )
    return (
        log_lines.unionByName(purchases, allowMissingColumns=True)
        .groupBy("customer_id", "transaction_id")
        .agg(
            count_if("is_line").alias("log_lines"),
            count_if(has_status("ERROR")).alias("error_lines"),
            count_if(has_status("WARNING")).alias("warning_lines"),
            bool_or(~col("is_line")).alias("purchased"),
        )
        .filter("purchased")
        .drop("purchased")
        .withColumn("outcome", outcome)
    )


def attribute_posts_to_purchases(
    transactions: DataFrame, posts: DataFrame
) -> DataFrame:
    """As-of join each distinct post to its author's latest purchase in the 24 hours up to the post, if any."""
    distinct_posts = (
        posts.select("customer_id", "post_id", "event_time").dropna().distinct()
    )
    purchases = transactions.select(
        "customer_id", "transaction_id", "event_time"
    ).dropna()
    joined_df = asof_join(
        distinct_posts, purchases, "customer_id", "event_time", "transaction_id", DAY
    )
    return joined_df.select(
        "customer_id",
        "post_id",
        col("event_time").alias("post_time"),
        "transaction_id",
        col("matched_time").alias("purchase_time"),
        expr("(unix_micros(event_time) - unix_micros(matched_time)) DIV 1000000").alias(
            "lag_seconds"
        ),
    )


def revenue_by_date_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per business date and transaction type, with daily subtotals and a grand total."""
    return revenue(read_table(spark, data_dir, "raw_transactions"))


def top_customers_per_day(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the top customers by daily spend, net of refunds."""
    return get_top_spenders(read_table(spark, data_dir, "raw_transactions"), places)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the amount for each transaction type."""
    return estimate_amount_quantiles(read_table(spark, data_dir, "raw_transactions"))


def transaction_log_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match transactions to the log lines that reference them to find failed or unlogged transactions."""
    return compute_log_outcomes(
        read_table(spark, data_dir, "raw_transactions"),
        read_table(spark, data_dir, "raw_logs"),
    )


def post_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each post to its author's latest purchase within a 24-hour lookback, ignoring window boundaries."""
    transactions = read_table(spark, data_dir, "raw_transactions")
    return attribute_posts_to_purchases(
        transactions, read_table(spark, data_dir, "raw_posts")
    )


REVENUE_SQL = """
SELECT CASE grouping(last_transaction_date, kind) WHEN 0 THEN 'date_type' WHEN 1 THEN 'date' ELSE 'total' END
           AS grain,
       last_transaction_date, kind AS transaction_type, sum(amount) AS total_amount,
       count(transaction_id) AS transaction_count, count(DISTINCT customer_id) AS customers
FROM (SELECT *, lower(trim(transaction_type, ' ')) AS kind FROM raw_transactions)
GROUP BY ROLLUP (last_transaction_date, kind)
"""
TOP_SPENDERS_SQL = """
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY spend_cents DESC, customer_id)::INTEGER
           AS spend_rank,
       customer_id, spend_cents, purchases
FROM (
    SELECT event_time::DATE AS event_date, customer_id, count(*) AS purchases,
           sum(round(amount::DOUBLE * 100)::BIGINT)::BIGINT AS spend_cents
    FROM raw_transactions
    WHERE customer_id IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
QUALIFY spend_rank <= 10
"""
LOG_OUTCOMES_SQL = """
SELECT t.customer_id, transaction_id, count(log_message) AS log_lines,
       count(*) FILTER (upper(trim(log_status, ' ')) = 'ERROR') AS error_lines,
       count(*) FILTER (upper(trim(log_status, ' ')) = 'WARNING') AS warning_lines,
       CASE WHEN log_lines = 0 THEN 'unlogged' WHEN error_lines > 0 THEN 'error'
            WHEN warning_lines > 0 THEN 'warning' ELSE 'ok' END AS outcome
FROM (SELECT DISTINCT customer_id, transaction_id FROM raw_transactions) t
LEFT JOIN raw_logs l ON l.customer_id = t.customer_id
     AND left(log_message, strpos(log_message, ' ')) = 'txn=' || transaction_id || ' '
WHERE t.customer_id IS NOT NULL AND transaction_id IS NOT NULL GROUP BY t.customer_id, transaction_id
"""
POST_ATTRIBUTION_SQL = """
SELECT p.customer_id, post_id, p.event_time AS post_time, transaction_id, t.event_time AS purchase_time,
       (epoch_us(p.event_time) - epoch_us(t.event_time)) // 1000000 AS lag_seconds
FROM raw_posts p
LEFT JOIN raw_transactions t ON t.customer_id = p.customer_id AND t.transaction_id IS NOT NULL
     AND t.event_time BETWEEN p.event_time - INTERVAL 24 HOUR AND p.event_time
WHERE p.customer_id IS NOT NULL AND post_id IS NOT NULL AND p.event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY p.customer_id, post_id, p.event_time ORDER BY t.event_time DESC, transaction_id DESC) = 1
"""
