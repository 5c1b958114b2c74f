"""Silver table history: versioning, point-in-time queries, stale partition detection and backfills."""

from datetime import UTC, date, datetime, time
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lead, max_by

from tillhouse.events import LOGS, POSTS, TRANSACTIONS, Feed
from tillhouse.functions.times import DAY, utc_date
from tillhouse.plans import silver
from tillhouse.plans.layers import store_silver
from tillhouse.plans.silver import WINDOW_START_SQL, alias_expressions
from tillhouse.sources.datasets import read_table
from tillhouse.storage.lakehouse import SILVER, Lakehouse
from tillhouse.storage.table import Table

_LANDED_DATE_COLUMN = "landed_date"


def build_versions(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Build one version of each silver group per distinct ``landed_at`` in its rows, with running totals.

    Rows are pre-aggregated by commit, so the window processes one row per commit regardless of group size.
    """
    keys = silver.get_group_columns(feed)
    measures = silver.measures(feed)
    commit_totals = (
        silver.with_window_start(bronze_df)
        .groupBy(*keys, "landed_at")
        .agg(*alias_expressions(measures))
    )
    version_window = Window.partitionBy(*keys).orderBy("landed_at")
    cumulative_window = version_window.rowsBetween(Window.unboundedPreceding, 0)
    return commit_totals.select(
        *keys,
        "landed_at",
        count("*").over(cumulative_window).alias("version_number"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in measures),
        lead("landed_at").over(version_window).isNull().alias("is_latest"),
    )


def write_versions(lake: Lakehouse, feed: Feed, bronze_df: DataFrame) -> Table:
    """Write a feed's versions as a change table, partitioned by landing date."""
    changes = build_versions(bronze_df, feed).withColumn(
        _LANDED_DATE_COLUMN, utc_date("landed_at")
    )
    return lake.store(SILVER, f"{feed.name}_changes", changes, _LANDED_DATE_COLUMN)


def get_versions_as_of(change_table: Table, feed: Feed, moment: datetime) -> DataFrame:
    """Return each group's latest version at or before ``moment``. Duplicate versions do not affect the result."""
    versions = change_table.read_days(date.min, moment.astimezone(UTC).date()).filter(
        col("landed_at") <= moment
    )
    return versions.groupBy(*silver.get_group_columns(feed)).agg(
        *(max_by(name, "landed_at").alias(name) for name in silver.measures(feed)),
        F.max("landed_at").alias("last_landed_at"),
        F.max("version_number").alias("version_count"),
    )


def find_stale_days(
    silver_df: DataFrame, feed: Feed, bronze_df: DataFrame
) -> DataFrame:
    """Reconcile stored silver rows against bronze and return the days that need a backfill.

    A group can be missing from silver, surplus (only in silver), or outdated (its count differs, or its amount is
    off by more than half a cent). Rows stored for the same group by multiple writers are summed.
    """
    keys = silver.get_group_columns(feed)
    measures = silver.measures(feed)
    combined_df = silver.with_window_start(bronze_df).unionByName(
        silver_df, allowMissingColumns=True
    )
    groups = combined_df.groupBy(*keys).agg(
        bool_or(col("event_time").isNotNull()).alias("expected"),
        bool_or(col("event_time").isNull()).alias("held"),
        reduce(
            and_,
            (_totals_match(measure, F.sum(name)) for name, measure in measures.items()),
        ).alias("agrees"),
    )
    in_bronze = col("expected")
    in_silver = col("held")
    conditions = {
        "expected_groups": in_bronze,
        "stored_groups": in_silver,
        "missing_groups": ~in_silver,
        "surplus_groups": ~in_bronze,
        "outdated_groups": in_bronze & in_silver & ~col("agrees"),
    }
    daily_counts = groups.groupBy(silver.window_date()).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return daily_counts.filter("missing_groups + surplus_groups + outdated_groups > 0")


def backfill(
    table: Table, feed: Feed, bronze_df: DataFrame, first_day: date, last_day: date
) -> set[str]:
    """Rebuild the silver partitions from ``first_day`` to ``last_day`` inclusive and return their dates.

    The partitions are overwritten in one commit, including those with no bronze rows. No other files are modified.
    """
    if last_day < first_day:
        raise ValueError(f"The last day {last_day} is before the first day {first_day}")
    start, end = (
        datetime.combine(day, time.min, UTC) for day in (first_day, last_day + DAY)
    )
    in_range_df = bronze_df.filter(
        (col("event_time") >= start) & (col("event_time") < end)
    )
    days = {
        (first_day + offset * DAY).isoformat() for offset in range((end - start).days)
    }
    table.overwrite(silver.aggregate_changed_groups(in_range_df, feed), days)
    return days


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the change feed of silver posts, with every version produced by the bronze commits."""
    change_table = write_versions(
        Lakehouse.scratch(spark), POSTS, read_table(spark, data_dir, "raw_posts")
    )
    return change_table.read().drop(_LANDED_DATE_COLUMN)


def silver_snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2024, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Write the versions of silver transactions and use them to reconstruct the table as of ``moment``."""
    transactions = read_table(spark, data_dir, "raw_transactions")
    return get_versions_as_of(
        write_versions(Lakehouse.scratch(spark), TRANSACTIONS, transactions),
        TRANSACTIONS,
        moment,
    )


def silver_backfill_overwrite(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 29),
    last_day: date = date(2024, 2, 4),
    stale_since: datetime = datetime(2024, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Write silver logs from rows landed before ``stale_since``, backfill a date range and return the table."""
    logs = read_table(spark, data_dir, "raw_logs")
    table = store_silver(
        Lakehouse.scratch(spark), LOGS, logs.filter(col("landed_at") < stale_since)
    )
    backfill(table, LOGS, logs, first_day, last_day)
    return table.read().drop(*silver.METADATA_COLUMNS)


def silver_stale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored silver transactions against bronze and list the days that need a backfill."""
    silver_df, bronze_df = (
        read_table(spark, data_dir, name)
        for name in ("stored_silver_transactions", "raw_transactions")
    )
    return find_stale_days(silver_df, TRANSACTIONS, bronze_df)


def _totals_match(expected: Column, actual: Column) -> Column:
    """Check whether two totals are both null or within half a cent of each other, to allow for rounding."""
    return coalesce(F.abs(expected - actual) <= 0.005, expected.eqNullSafe(actual))


POST_VERSIONS_SQL = f"""
WITH posts AS (SELECT *, {WINDOW_START_SQL} AS window_start FROM raw_posts WHERE event_time IS NOT NULL),
commits AS (SELECT DISTINCT customer_id, customer_email, window_start, landed_at FROM posts)
SELECT c.*, count(DISTINCT p.landed_at) FILTER (p.landed_at <= c.landed_at) AS version_number,
       count(p.post_id) FILTER (p.landed_at <= c.landed_at) AS post_count,
       bool_and(p.landed_at <= c.landed_at) AS is_latest
FROM commits c JOIN posts p
  ON p.customer_id IS NOT DISTINCT FROM c.customer_id
 AND p.customer_email IS NOT DISTINCT FROM c.customer_email AND p.window_start = c.window_start
GROUP BY ALL
"""
TRANSACTIONS_AS_OF_SQL = f"""
SELECT customer_id, customer_email, customer_first_name, customer_last_name, last_transaction_date,
       {WINDOW_START_SQL} AS window_start, sum(amount) AS total_amount,
       count(transaction_id) AS transaction_count, max(landed_at) AS last_landed_at,
       count(DISTINCT landed_at) AS version_count
FROM raw_transactions
WHERE event_time IS NOT NULL AND landed_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00' GROUP BY ALL
"""
BACKFILLED_LOGS_SQL = f"""
SELECT customer_id, customer_email, log_date, {WINDOW_START_SQL} AS window_start,
       window_start + INTERVAL 30 MINUTE AS window_end, count(log_id) AS log_count
FROM raw_logs
WHERE event_time IS NOT NULL AND (
    landed_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'
    OR event_time::DATE BETWEEN DATE '2024-01-29' AND DATE '2024-02-04')
GROUP BY ALL
"""
_GROUP_SQL = "(customer_id, customer_email, customer_first_name, customer_last_name, last_transaction_date)"
STALE_DAYS_SQL = f"""
WITH expected AS (SELECT {_GROUP_SQL} AS owner, * FROM ({silver.SILVER_TRANSACTIONS_SQL})),
held AS (
    SELECT {_GROUP_SQL} AS owner, window_start, sum(total_amount) AS amount, sum(transaction_count) AS n
    FROM stored_silver_transactions GROUP BY ALL)
SELECT coalesce(expected.window_start, held.window_start)::DATE AS window_date,
       count(transaction_count) AS expected_groups, count(n) AS stored_groups,
       count(*) - count(n) AS missing_groups, count(*) - count(transaction_count) AS surplus_groups,
       count(n + transaction_count) FILTER (n <> transaction_count OR abs(amount - total_amount) > 0.005
                                            OR (amount IS NULL) <> (total_amount IS NULL)) AS outdated_groups
FROM expected FULL JOIN held
  ON expected.owner IS NOT DISTINCT FROM held.owner AND expected.window_start = held.window_start
GROUP BY 1 HAVING missing_groups + surplus_groups + outdated_groups > 0
"""
