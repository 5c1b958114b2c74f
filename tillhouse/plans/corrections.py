"""Corrected and new transactions: audit a batch, upsert it by ``transaction_id`` and restate the totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.events import TRANSACTIONS
from tillhouse.functions.times import window_start
from tillhouse.operators.lookup import lookup_join, split_by_candidate_keys
from tillhouse.operators.upsert import merge_changes, get_latest_changes, with_bucket
from tillhouse.plans.silver import (
    CUSTOMER_WINDOW_KEY,
    WINDOW_START_SQL,
    with_window_start,
)
from tillhouse.sources.datasets import read_table
from tillhouse.sources.replay import split_by_arrival
from tillhouse.storage.buckets import BucketSpec
from tillhouse.storage.lakehouse import SILVER, Lakehouse
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import MicroBatch, Table, collect_partitions

CORRECTED_TRANSACTIONS = (SILVER, "corrected_transactions")
TARGET_COLUMNS = (*TRANSACTIONS.columns, "change_id")

_KEY_AND_ORDER = ("transaction_id", "change_id")


def initialize_merge_target(
    table: Table, transactions: DataFrame, num_buckets: int | None = None
) -> Table:
    """Load the initial transactions with a null ``change_id``, unless the table has already been written."""
    initial_df = transactions.withColumn("change_id", lit(None).cast("bigint"))
    if not create_if_absent(table, initial_df, num_buckets).is_written():
        table.overwrite(
            with_bucket(
                initial_df.select(*TARGET_COLUMNS),
                *_KEY_AND_ORDER,
                BucketSpec.of(table),
            )
        )
    return table


def create_if_absent(
    table: Table, updates: DataFrame, num_buckets: int | None = None
) -> Table:
    """Create the merge target for ``updates`` if it does not exist.

    Corrections can affect any date and can change a row's date, so the table is partitioned by transaction id bucket.
    Set ``num_buckets`` to a divisor of the shuffle partition count that gives a few gigabytes per bucket.
    """
    bucket_spec = BucketSpec.of(table, num_buckets)
    return table.create_if_absent(
        with_bucket(
            updates.select(*TARGET_COLUMNS), *_KEY_AND_ORDER, bucket_spec
        ).schema,
        bucket_spec.column,
    )


def merge(table: Table, updates: DataFrame, batch: MicroBatch | None = None) -> None:
    """Upsert a batch of changes, keeping the highest ``change_id`` per transaction regardless of arrival order.

    The table is created only if it is missing. A failed merge raises and leaves the table unchanged.
    """
    merge_changes(create_if_absent(table, updates), updates, *_KEY_AND_ORDER, batch)


def find_affected_windows(table: Table, updates: DataFrame) -> DataFrame:
    """Return the customer windows that could lose or gain rows when ``updates`` is merged."""
    bucket_spec = BucketSpec.of(table)
    buckets = collect_partitions(
        with_bucket(updates, *_KEY_AND_ORDER, bucket_spec), bucket_spec.column
    )
    candidates, _ = split_by_candidate_keys(
        table.read(buckets), updates, ["transaction_id"]
    )
    matched_df = candidates.join(updates, "transaction_id", "left_semi")
    return (
        with_window_start(
            matched_df.select(*TARGET_COLUMNS).union(updates.select(*TARGET_COLUMNS))
        )
        .select(*CUSTOMER_WINDOW_KEY)
        .distinct()
    )


def audit_change_batches(transactions: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the keys each change batch would update or insert, and those that are null or conflicting."""
    batch_keys = updates.groupBy("landed_at", "transaction_id").agg(
        count("*").alias("rows"), count_distinct("change_id").alias("changes")
    )
    new_keys = (
        updates.select("transaction_id", "landed_at")
        .unionByName(transactions.select("transaction_id"), allowMissingColumns=True)
        .filter(col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.min("landed_at").alias("landed_at"),
            bool_and(col("landed_at").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
    )
    has_key = col("transaction_id").isNotNull()
    return (
        lookup_join(batch_keys, new_keys, ["landed_at", "transaction_id"])
        .groupBy("landed_at")
        .agg(
            F.sum("rows").alias("delivered_rows"),
            F.sum("changes").alias("changes"),
            F.sum(when(has_key, 0).otherwise(col("changes"))).alias("null_key_changes"),
            count_if(has_key & col("is_new").isNull()).alias("matched_keys"),
            count("is_new").alias("new_keys"),
            count_if(has_key & (col("changes") > 1)).alias("conflicting_keys"),
        )
    )


def compute_restated_windows(transactions: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute totals before and after ``updates`` for each customer window that a changed row leaves or enters.

    The affected windows are found first, so every lookup and aggregation scales with the changes rather than
    the full history.
    """
    merge_key = ["transaction_id"]
    state_flags = ("before", "after")
    row_struct = struct(
        "customer_id", window_start().alias("window_start"), "amount", *merge_key
    )
    latest_changes = get_latest_changes(updates, *_KEY_AND_ORDER).select(
        *merge_key, row_struct.alias("new")
    )
    existing_df = transactions.select(*merge_key, row_struct.alias("old"))
    updated_df = lookup_join(
        existing_df.dropna(subset=merge_key), latest_changes, merge_key, "inner"
    )
    inserted_df = latest_changes.join(
        updated_df.select(merge_key).distinct(), merge_key, "left_anti"
    )
    changed_df = updated_df.unionByName(inserted_df, allowMissingColumns=True)

    # Pre-images count toward the "before" totals, post-images toward "after", and unchanged rows toward both.
    row_images = array(
        struct(
            col("old").alias("row"),
            lit(True).alias("before"),
            lit(False).alias("after"),
        ),
        struct(
            col("new").alias("row"),
            lit(False).alias("before"),
            lit(True).alias("after"),
        ),
    )
    changelog = materialize(
        changed_df.select(inline(row_images))
        .select("row.*", *state_flags)
        .dropna(subset=CUSTOMER_WINDOW_KEY)
    )
    affected_windows = changelog.select(*CUSTOMER_WINDOW_KEY).distinct()
    window_transactions = lookup_join(
        existing_df.select("old.*"), affected_windows, CUSTOMER_WINDOW_KEY, "left_semi"
    )
    unchanged_df = lookup_join(
        window_transactions,
        updates.select(merge_key).dropna().distinct(),
        merge_key,
        "left_anti",
    )
    return (
        changelog.unionByName(
            unchanged_df.withColumns(dict.fromkeys(state_flags, lit(True)))
        )
        .groupBy(*CUSTOMER_WINDOW_KEY)
        .agg(
            *(
                F.sum(when(col(flag), col("amount"))).alias(f"amount_{flag}")
                for flag in state_flags
            ),
            *(
                count(when(col(flag), col("transaction_id"))).alias(f"count_{flag}")
                for flag in state_flags
            ),
        )
    )


def merge_create_if_absent(
    spark: SparkSession, data_dir: str, batches: int = 4
) -> DataFrame:
    """Merge the corrections in ``batches``, creating the table on the first batch, and return its contents."""
    table = Lakehouse.scratch(spark).table(*CORRECTED_TRANSACTIONS)
    for updates in split_by_arrival(
        read_table(spark, data_dir, "transaction_updates"), "landed_at", batches
    ):
        merge(table, updates)
    return table.read().select("change_id", *TRANSACTIONS.columns)


def merge_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each batch of corrections before it is merged."""
    transactions = read_table(spark, data_dir, "raw_transactions")
    return audit_change_batches(
        transactions, read_table(spark, data_dir, "transaction_updates")
    )


def silver_restate_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the totals of every customer window affected by transaction corrections."""
    transactions = read_table(spark, data_dir, "raw_transactions")
    return compute_restated_windows(
        transactions, read_table(spark, data_dir, "transaction_updates")
    )


LATEST_CHANGES_SQL = """
SELECT DISTINCT * EXCLUDE (landed_at) FROM transaction_updates
QUALIFY transaction_id IS NULL OR change_id = max(change_id) OVER (PARTITION BY transaction_id)
"""
MERGED_TRANSACTIONS_SQL = f"""
WITH winners AS ({LATEST_CHANGES_SQL})
SELECT * EXCLUDE (landed_at) FROM raw_transactions ANTI JOIN winners USING (transaction_id)
UNION ALL BY NAME
SELECT w.* FROM winners w LEFT JOIN raw_transactions t ON t.transaction_id = w.transaction_id
"""
RESTATED_WINDOWS_SQL = f"""
WITH earlier AS (
    SELECT customer_id, {WINDOW_START_SQL} AS window_start, sum(amount) AS amount, count(transaction_id) AS n,
           bool_or(transaction_id IN (SELECT transaction_id FROM transaction_updates)) AS touched
    FROM raw_transactions GROUP BY ALL),
later AS (
    SELECT customer_id, {WINDOW_START_SQL} AS window_start, sum(amount) AS amount, count(transaction_id) AS n,
           count(change_id) > 0 AS touched
    FROM ({MERGED_TRANSACTIONS_SQL}) GROUP BY ALL)
SELECT customer_id, window_start, earlier.amount AS amount_before, later.amount AS amount_after,
       coalesce(earlier.n, 0) AS count_before, coalesce(later.n, 0) AS count_after
FROM earlier FULL JOIN later USING (customer_id, window_start)
WHERE customer_id IS NOT NULL AND window_start IS NOT NULL AND (earlier.touched OR later.touched)
"""
BATCH_AUDIT_SQL = """
WITH judged AS (
    SELECT *,
           EXISTS (FROM raw_transactions t WHERE t.transaction_id = u.transaction_id) OR EXISTS (
               FROM transaction_updates e
               WHERE e.transaction_id = u.transaction_id AND e.landed_at < u.landed_at) AS known,
           count(DISTINCT change_id) OVER (PARTITION BY landed_at, transaction_id) > 1 AS conflicting
    FROM transaction_updates u)
SELECT landed_at, count(*) AS delivered_rows, count(DISTINCT change_id) AS changes,
       count(DISTINCT change_id) FILTER (transaction_id IS NULL) AS null_key_changes,
       count(DISTINCT transaction_id) FILTER (known) AS matched_keys,
       count(DISTINCT transaction_id) FILTER (NOT known) AS new_keys,
       count(DISTINCT transaction_id) FILTER (conflicting) AS conflicting_keys
FROM judged GROUP BY landed_at
"""
