"""Upsert a stream of corrected and new transactions, and propagate the changes to silver and gold."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.events import TRANSACTIONS
from tillhouse.operators.lookup import lookup_join, split_by_candidate_keys
from tillhouse.plans import gold, layers, silver
from tillhouse.plans.corrections import (
    TARGET_COLUMNS,
    CORRECTED_TRANSACTIONS,
    MERGED_TRANSACTIONS_SQL,
    find_affected_windows,
    create_if_absent,
    merge,
    initialize_merge_target,
)
from tillhouse.sources.datasets import read_history, read_table, stream_table
from tillhouse.storage.lakehouse import BRONZE, GOLD, OPERATIONS, SILVER, Lakehouse
from tillhouse.storage.scratch import cached
from tillhouse.storage.table import MicroBatch, ChangeType, Table, collect_partitions
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    await_streams,
    start_stream,
)

CORRECTED_WINDOWS = (OPERATIONS, "corrected_windows")


def start(
    lake: Lakehouse, updates_df: DataFrame, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Merge each micro-batch in one atomic commit. A failed batch stops the stream and leaves the table unchanged."""
    changes_df = updates_df.select(*TARGET_COLUMNS)
    table = create_if_absent(lake.table(*CORRECTED_TRANSACTIONS), updates_df)
    return start_stream(
        lake,
        "corrections",
        changes_df,
        partial(merge, table),
        [table],
        schedule,
        rewrites=True,
    )


def start_correction_pipeline(
    lake: Lakehouse, updates_df: DataFrame, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Merge changes into bronze transactions, set up by ``initialize_merge_target``, and recompute silver and gold.

    Updating a row loses its original window, so the affected windows are persisted before the merge. A micro-batch
    replayed after a crash reuses them to update the tables that have not yet committed it.
    """
    bronze_table, silver_table = (
        lake.table(layer, TRANSACTIONS.name) for layer in (BRONZE, SILVER)
    )
    key_schema = (
        silver.with_window_start(updates_df).select(*silver.CUSTOMER_WINDOW_KEY).schema
    )
    windows_table = lake.table(*CORRECTED_WINDOWS).create_if_absent(key_schema)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            if not (base_snapshot := windows_table.snapshot()).holds(batch):
                affected_df = find_affected_windows(bronze_table, batch_df)
                windows_table.commit(
                    base_snapshot,
                    ChangeType.REWRITE,
                    affected_df,
                    replaces=base_snapshot.folders,
                    batch=batch,
                )
            merge(bronze_table, batch_df, batch)
        _recompute_silver_groups(
            silver_table, bronze_table.read(), windows_table.read(), batch
        )
        gold.refresh_windows(lake, windows_table.read(), batch)

    tables = [
        windows_table,
        bronze_table,
        silver_table,
        lake.table(GOLD, gold.ENRICHED),
    ]
    return start_stream(
        lake,
        "corrected_layers",
        updates_df.select(*TARGET_COLUMNS),
        write_batch,
        tables,
        schedule,
        rewrites=True,
    )


def stream_merge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transactions, merge the stream of corrections into them and return the table."""
    lake = Lakehouse.scratch(spark)
    table = initialize_merge_target(
        lake.table(*CORRECTED_TRANSACTIONS),
        read_table(spark, data_dir, "raw_transactions"),
    )
    await_streams(start(lake, stream_table(spark, data_dir, "transaction_updates")))
    return table.read().select(*TARGET_COLUMNS)


def lakehouse_apply_corrections(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load bronze, silver and gold, stream the corrections through all three and return the gold table.

    Tables are written under ``root``, by default a new scratch folder. Rerunning with the same root resumes the stream.
    """
    lake = Lakehouse(spark, root) if root else Lakehouse.scratch(spark)
    history = read_history(spark, data_dir)
    if not lake.table(*CORRECTED_WINDOWS).exists():
        initialize_merge_target(
            lake.table(BRONZE, TRANSACTIONS.name), history[TRANSACTIONS]
        )
        layers.set_up_lakehouse(lake, history)
    await_streams(
        start_correction_pipeline(
            lake, stream_table(spark, data_dir, "transaction_updates")
        )
    )
    enriched_df = lake.table(GOLD, gold.ENRICHED).read()
    return enriched_df.select(
        "customer_id", *gold.ATTRIBUTES, "window_start", *gold.MEASURES
    )


def _recompute_silver_groups(
    silver_table: Table,
    transactions_df: DataFrame,
    windows_df: DataFrame,
    batch: MicroBatch,
) -> None:
    """Recompute the silver aggregates for the given customer windows, dropping groups that no longer have rows.

    Only candidates from ``split_by_candidate_keys`` are shuffled. Other groups in the same date partitions are copied.
    """
    base_snapshot = silver_table.snapshot()
    if base_snapshot.holds(batch):
        return
    folders = base_snapshot.folders_of(
        collect_partitions(
            windows_df.select(silver.window_date()), silver.WINDOW_DATE_COLUMN
        )
    )
    candidate_rows_df, _ = split_by_candidate_keys(
        silver.with_window_start(transactions_df),
        windows_df,
        silver.CUSTOMER_WINDOW_KEY,
    )
    existing_df = silver_table.scan(base_snapshot, folders).withColumn(
        silver.IS_CHANGED_COLUMN, lit(False)
    )
    candidate_groups_df, passthrough_df = split_by_candidate_keys(
        existing_df, windows_df, silver.CUSTOMER_WINDOW_KEY
    )
    affected_df = lookup_join(
        candidate_rows_df, windows_df, silver.CUSTOMER_WINDOW_KEY, "left_semi"
    )
    unaffected_df = lookup_join(
        candidate_groups_df, windows_df, silver.CUSTOMER_WINDOW_KEY, "left_anti"
    )
    merged_df = (
        silver.aggregate_changed_groups(affected_df, TRANSACTIONS)
        .unionByName(unaffected_df)
        .hint("rebalance", silver.WINDOW_DATE_COLUMN)
    )
    silver_table.commit(
        base_snapshot,
        ChangeType.REWRITE,
        merged_df.unionByName(passthrough_df),
        replaces=folders,
        batch=batch,
        rebalance=False,
    )


CORRECTED_GOLD_SQL = f"""
WITH corrected AS MATERIALIZED ({MERGED_TRANSACTIONS_SQL.replace("raw_transactions", "main.raw_transactions")}),
raw_transactions AS (FROM corrected)
FROM ({gold.GOLD_WINDOWS_SQL})
"""
