"""Server error analytics: error rates per 30-minute window, incidents from consecutive alerts and message patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    regexp_replace,
    sequence,
    session_window,
    substring_index,
    trim,
    upper,
    when,
    zeroifnull,
)

from tillhouse.functions.times import WINDOW, format_duration
from tillhouse.functions.values import has_status
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.silver import WINDOW_START_SQL, with_window_start
from tillhouse.sources.datasets import read_table
from tillhouse.storage.scratch import materialize

# A window triggers an alert when both its error count and its error rate reach these thresholds.
ALERT_ERROR_COUNT = 3
ALERT_ERROR_RATE = 0.25

LINE_COUNT_COLUMNS = ("log_lines", "error_lines", "warning_lines")


def count_log_lines(logs: DataFrame) -> DataFrame:
    """Compute ``LINE_COUNT_COLUMNS`` per 30-minute window and ``affected_customer`` (null for non-error lines)."""
    affected_customer = when(has_status("ERROR"), col("customer_id")).alias(
        "affected_customer"
    )
    return (
        with_window_start(logs)
        .groupBy("window_start", affected_customer)
        .agg(
            count("*").alias("log_lines"),
            count_if(has_status("ERROR")).alias("error_lines"),
            count_if(has_status("WARNING")).alias("warning_lines"),
        )
    )


def compute_error_rates(line_counts: DataFrame) -> DataFrame:
    """Compute each window's error rate, affected customer count and alert flag from ``count_log_lines`` output."""
    return (
        line_counts.groupBy("window_start")
        .agg(
            *(F.sum(name).alias(name) for name in LINE_COUNT_COLUMNS),
            (F.sum("error_lines") / F.sum("log_lines")).alias("error_share"),
            count("affected_customer").alias("affected_customers"),
        )
        .withColumn(
            "alert",
            (col("error_lines") >= ALERT_ERROR_COUNT)
            & (col("error_share") >= ALERT_ERROR_RATE),
        )
    )


def incidents(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Group consecutive alert windows into incidents, each with its time range, severity and purchases at risk.

    A purchase is at risk if its customer has an error line in the same 30-minute window. Refunds are excluded.
    """
    line_counts = materialize(count_log_lines(logs))
    # One row per 30-minute window, so the size scales with the time range rather than log volume.
    alerts = (
        compute_error_rates(line_counts)
        .filter("alert")
        .groupBy(session_window("window_start", format_duration(WINDOW)).alias("run"))
        .agg(
            F.max("window_start").alias("last_window"),
            F.max("error_share").alias("peak_error_share"),
        )
        .select(
            col("run.start").alias("incident_start"),
            col("run.end").alias("incident_end"),
            "peak_error_share",
            explode(sequence("run.start", "last_window", lit(WINDOW))).alias(
                "window_start"
            ),
        )
    )
    purchase_totals = (
        with_window_start(transactions.filter("customer_id IS NOT NULL AND amount > 0"))
        .groupBy("window_start", col("customer_id").alias("affected_customer"))
        .agg(count("*").alias("purchases"), F.sum("amount").alias("amount"))
    )
    incident_line_counts = lookup_join(line_counts, alerts, ["window_start"], "inner")
    return (
        lookup_join(
            incident_line_counts, purchase_totals, ["affected_customer", "window_start"]
        )
        .groupBy("incident_start", "incident_end", "peak_error_share")
        .agg(
            F.sum("error_lines").alias("error_lines"),
            count_distinct("affected_customer").alias("affected_customers"),
            zeroifnull(F.sum("purchases")).alias("purchases_at_risk"),
            zeroifnull(F.sum("amount")).alias("amount_at_risk"),
        )
    )


def summarize_message_patterns(logs: DataFrame) -> DataFrame:
    """Return line counts, customer counts and the first and last arrival times per status and message pattern.

    A pattern is a message's first line with digit sequences replaced by ``#``, so ids and stack traces do not
    create new patterns.
    """
    pattern = regexp_replace(substring_index("log_message", "\n", 1), "[0-9]+", "#")
    return (
        logs.filter(col("log_message").isNotNull())
        .groupBy(
            upper(trim("log_status")).alias("log_status"), pattern.alias("pattern")
        )
        .agg(
            count("*").alias("log_lines"),
            count_distinct("customer_id").alias("customers"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
        )
    )


def log_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the server log by message pattern: frequency, distinct customers and when first and last seen."""
    return summarize_message_patterns(read_table(spark, data_dir, "raw_logs"))


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive error alerts into incidents, with the affected customers and revenue at risk."""
    return incidents(
        read_table(spark, data_dir, "raw_logs"),
        read_table(spark, data_dir, "raw_transactions"),
    )


_LINES_SQL = f"""
SELECT customer_id, {WINDOW_START_SQL} AS window_start, upper(trim(log_status, ' ')) AS status
FROM raw_logs WHERE event_time IS NOT NULL
"""
ERROR_RATES_SQL = f"""
SELECT window_start, count(*) AS log_lines,
       count(*) FILTER (status = 'ERROR') AS error_lines, count(*) FILTER (status = 'WARNING') AS warning_lines,
       error_lines / log_lines AS error_share,
       count(DISTINCT customer_id) FILTER (status = 'ERROR') AS affected_customers,
       error_lines >= 3 AND 4 * error_lines >= log_lines AS alert
FROM ({_LINES_SQL}) GROUP BY window_start
"""
INCIDENTS_SQL = f"""
WITH alerts AS (
    SELECT *, window_start - to_minutes(30 * row_number() OVER (ORDER BY window_start)) AS run
    FROM ({ERROR_RATES_SQL}) WHERE alert),
hit AS (
    SELECT DISTINCT run, customer_id, window_start
    FROM ({_LINES_SQL}) JOIN alerts USING (window_start) WHERE status = 'ERROR'),
losses AS (
    SELECT run, count(DISTINCT hit.customer_id) AS affected_customers, count(amount) AS purchases_at_risk,
           coalesce(sum(amount), 0) AS amount_at_risk
    FROM hit LEFT JOIN raw_transactions t
      ON t.customer_id = hit.customer_id AND {WINDOW_START_SQL} = window_start AND amount > 0
    GROUP BY run),
runs AS (
    SELECT run, min(window_start) AS incident_start, max(window_start) + INTERVAL 30 MINUTE AS incident_end,
           max(error_share) AS peak_error_share, sum(error_lines)::BIGINT AS error_lines
    FROM alerts GROUP BY run)
SELECT * EXCLUDE (run) FROM runs JOIN losses USING (run)
"""
MESSAGE_PATTERNS_SQL = """
SELECT upper(trim(log_status, ' ')) AS log_status,
       regexp_replace(split_part(log_message, chr(10), 1), '[0-9]+', '#', 'g') AS pattern, count(*) AS log_lines,
       count(DISTINCT customer_id) AS customers, min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM raw_logs WHERE log_message IS NOT NULL GROUP BY 1, 2
"""
