"""Customer analytics: profiles, email history, identity resolution, RFM scores and retention."""

from collections.abc import Mapping
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
)

from tillhouse.events import Feed
from tillhouse.functions.times import utc_date, utc_monday
from tillhouse.functions.values import to_cents, normalize_text
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ranks import with_rank_scores
from tillhouse.operators.timeline import build_validity_periods
from tillhouse.plans import activity, gold
from tillhouse.plans.silver import alias_expressions
from tillhouse.sources.datasets import read_history, read_table
from tillhouse.storage.lakehouse import GOLD, Lakehouse
from tillhouse.storage.scratch import materialize

# Values that producers send when the email is missing. They do not identify a customer.
PLACEHOLDER_EMAILS = ("", "no-address@shop.invalid")

_PROFILE_STRING_COLUMNS = (
    "customer_email",
    "customer_first_name",
    "customer_last_name",
    "pseudonym",
)
# 2**14 registers give a standard error of 0.8% in 8 KB per day.
_SKETCH_PRECISION = 14


def profiles(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """Build one row per customer with true totals and the latest email, names and pseudonym, each chosen separately.

    Spark uses sort-based aggregation for strings, so rows are pre-aggregated by customer and profile values first.
    """

    def get_latest_value(name: str) -> Column:
        return F.max(when(col(name) != "", struct("last_seen", name)))[name].alias(name)

    time_bounds = {"first_seen": F.min("event_time"), "last_seen": F.max("event_time")}
    profile_variants = (
        _get_valid_rows(bronze)
        .groupBy("customer_id", *_PROFILE_STRING_COLUMNS)
        .agg(*alias_expressions(time_bounds | activity.build_measures()))
    )
    return profile_variants.groupBy("customer_id").agg(
        *map(get_latest_value, _PROFILE_STRING_COLUMNS),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(F.sum(name).alias(name) for name in gold.MEASURES),
    )


def build_email_history(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's email, ignoring differences in case and padding."""
    email_events = transactions.select(
        "customer_id",
        "event_time",
        normalize_text("customer_email").alias("customer_email"),
    )
    email_events = email_events.filter(
        "customer_id IS NOT NULL AND event_time IS NOT NULL AND customer_email <> ''"
    )
    periods = build_validity_periods(
        email_events, "customer_id", "event_time", "customer_email"
    )
    return periods.withColumn("is_current", col("valid_to").isNull())


def identity_clusters(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """Cluster customers transitively linked by shared emails, using the smallest customer id as the cluster id.

    Customers sharing an email are linked to the smallest id among them rather than pairwise, so an email shared by
    n customers produces n edges.
    """
    email = normalize_text("customer_email")
    customer_emails = materialize(
        activity.union_feeds(bronze)
        .filter(col("customer_id").isNotNull())
        .select("customer_id", "customer_email")
        .distinct()
        .select(
            "customer_id", when(~email.isin(*PLACEHOLDER_EMAILS), email).alias("email")
        )
    )
    valid_emails = customer_emails.filter(col("email").isNotNull())
    shared_emails = (
        valid_emails.groupBy("email")
        .agg(
            F.min("customer_id").alias("first_user"),
            F.max("customer_id").alias("last_user"),
        )
        .filter("first_user < last_user")
    )
    edges = lookup_join(valid_emails, shared_emails, ["email"], "inner").select(
        "customer_id", "first_user"
    )
    non_root_members = connected_components(edges).toDF("customer_id", "cluster_id")

    cluster_sizes = non_root_members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    cluster_members = lookup_join(
        non_root_members, cluster_sizes, ["cluster_id"]
    ).unionByName(cluster_sizes.withColumn("customer_id", col("cluster_id")))
    return (
        customer_emails.select("customer_id")
        .distinct()
        .join(cluster_members, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("cluster_id", "customer_id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def compute_rfm_scores(transactions: DataFrame, today: date) -> DataFrame:
    """Compute each buyer's recency, frequency and spend before ``today``, with quintile scores from 1 (worst) to 5."""
    purchases = transactions.filter(
        "customer_id IS NOT NULL AND amount IS NOT NULL"
    ).filter(col("event_time") < datetime.combine(today, time.min, UTC))
    rfm_metrics = purchases.groupBy("customer_id").agg(
        datediff(lit(today), utc_date(F.max("event_time"))).alias("recency_days"),
        count("*").alias("frequency"),
        F.sum(to_cents()).alias("spend_cents"),
    )
    rank_exprs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("frequency"),
        "spend_score": col("spend_cents"),
    }
    return with_rank_scores(materialize(rfm_metrics), rank_exprs, levels=5)


def cohort_retention(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute weekly retention for cohorts defined by each customer's first active week."""
    active_weeks = (
        _get_valid_rows(bronze)
        .select("customer_id", utc_monday("event_time").alias("week"))
        .distinct()
    )
    cohorts = active_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
    )
    return (
        cohorts.groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def active_customers(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """Estimate distinct customers per day and per trailing week. Only one HLL sketch per day is shuffled."""
    daily_sketches = (
        _get_valid_rows(bronze)
        .groupBy(utc_date("event_time").alias("day"))
        .agg(hll_sketch_agg("customer_id", _SKETCH_PRECISION).alias("sketch"))
    )
    is_same_day = col("day") == col("event_date")
    return (
        daily_sketches.withColumn(
            "event_date",
            explode(array(*(date_add("day", offset) for offset in range(7)))),
        )
        .groupBy("event_date")
        .agg(
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "daily_customers"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("weekly_customers"),
        )
        .filter(col("daily_customers").isNotNull())
    )


def customer_current_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the serving table of customer profiles."""
    profiles_df = profiles(read_history(spark, data_dir))
    return Lakehouse.scratch(spark).store(GOLD, "customer_profiles", profiles_df).read()


def customer_email_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity periods for the emails on each customer's transactions."""
    return build_email_history(read_table(spark, data_dir, "raw_transactions"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that share emails, directly or transitively."""
    return identity_clusters(read_history(spark, data_dir))


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, today: date = date(2024, 2, 26)
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend."""
    return compute_rfm_scores(read_table(spark, data_dir, "raw_transactions"), today)


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many customers in each weekly cohort are still active in each later week."""
    return cohort_retention(read_history(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct active customers per day and over the trailing seven days."""
    return active_customers(read_history(spark, data_dir))


def _get_valid_rows(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    return activity.union_feeds(bronze).filter(
        "customer_id IS NOT NULL AND event_time IS NOT NULL"
    )


_LATEST_PROFILE_VALUES_SQL = ", ".join(
    f"first({name} ORDER BY event_time DESC, {name} DESC) FILTER ({name} <> '') AS {name}"
    for name in _PROFILE_STRING_COLUMNS
)
PROFILES_SQL = f"""
SELECT customer_id, {_LATEST_PROFILE_VALUES_SQL}, min(event_time) AS first_seen, max(event_time) AS last_seen,
       {activity.MEASURES_SQL}
FROM ({activity.VALID_RECORDS_SQL}) GROUP BY customer_id
"""
EMAIL_HISTORY_SQL = """
WITH sightings AS (
    SELECT customer_id, event_time AS valid_from, max(lower(trim(customer_email, ' '))) AS customer_email
    FROM raw_transactions
    WHERE customer_id IS NOT NULL AND event_time IS NOT NULL AND trim(customer_email, ' ') <> '' GROUP BY ALL),
changes AS (
    SELECT * FROM sightings
    QUALIFY lag(customer_email) OVER (PARTITION BY customer_id ORDER BY valid_from)
        IS DISTINCT FROM customer_email)
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       customer_email, valid_to IS NULL AS is_current
FROM changes
"""
IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, lower(trim(customer_email, ' ')) AS email
    FROM ({activity.UNION_FEEDS_SQL}) WHERE customer_id IS NOT NULL),
hubs AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY email) AS hub
    FROM uses WHERE email NOT IN {PLACEHOLDER_EMAILS}),
links AS (SELECT DISTINCT unnest([customer_id, hub]) AS a, unnest([hub, customer_id]) AS b FROM hubs),
reach AS (
    SELECT customer_id, customer_id AS other FROM uses
    UNION SELECT customer_id, b FROM reach JOIN links ON a = other)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY customer_id
"""
RFM_SCORES_SQL = """
WITH buyers AS (
    SELECT customer_id, (DATE '2024-02-26' - max(event_time)::DATE)::INTEGER AS recency_days,
           count(*) AS frequency, sum(round(amount::DOUBLE * 100)::BIGINT)::BIGINT AS spend_cents
    FROM raw_transactions
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND event_time < TIMESTAMPTZ '2024-02-26 00:00:00+00'
    GROUP BY customer_id)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM buyers
"""
COHORT_RETENTION_SQL = f"""
WITH weeks AS (
    SELECT DISTINCT customer_id, date_trunc('week', event_time)::DATE AS week
    FROM ({activity.VALID_RECORDS_SQL})),
cohorts AS (
    SELECT customer_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY customer_id)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(*) AS active_customers,
       cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (customer_id) GROUP BY cohort_week, weeks_later, cohort_size
"""
EXACT_ACTIVE_CUSTOMERS_SQL = f"""
WITH days AS (SELECT DISTINCT customer_id, event_time::DATE AS day FROM ({activity.VALID_RECORDS_SQL}))
SELECT event_date, count(*) FILTER (day = event_date) AS daily_customers,
       count(DISTINCT customer_id) AS weekly_customers
FROM (SELECT DISTINCT day AS event_date FROM days) JOIN days ON day BETWEEN event_date - 6 AND event_date
GROUP BY event_date
"""
