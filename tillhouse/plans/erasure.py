"""Erase customers' personal data from bronze, silver and gold."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.values import normalize_text
from tillhouse.plans import activity, layers
from tillhouse.plans.customers import PLACEHOLDER_EMAILS
from tillhouse.session import run_concurrently
from tillhouse.sources.datasets import read_history
from tillhouse.storage import catalog
from tillhouse.storage.lakehouse import BRONZE, Lakehouse
from tillhouse.storage.scratch import cached
from tillhouse.storage.table import (
    ChangeType,
    PartitionFolder,
    Partition,
    Table,
    collect_partitions,
)


def erase(
    tables: Mapping[tuple[str, str], Table], customer_ids: Collection[int]
) -> DataFrame:
    """Delete the customers' rows and any anonymous rows matching their emails. Return row counts per table.

    Streams must be caught up and stopped. Only partitions with matching rows are rewritten. For each email, the
    customers' rows in one daily bronze partition are deleted last, so an interrupted run can be retried without
    persisting their emails elsewhere. No other partition is rewritten twice.

    Superseded files are deleted only if they were written through these same ``tables``. Files from earlier runs
    remain: erasure is complete once the storage system's own tools have expired the files in ``Table.superseded``.
    """
    bronze_tables = [table for (layer, _), table in tables.items() if layer == BRONZE]
    spark = bronze_tables[0].spark
    ids = list(customer_ids)

    def count_rows() -> list[int]:
        return run_concurrently(
            spark, lambda table: table.read().count(), tables.values()
        )

    initial_counts = count_rows()
    customer_emails = reduce(
        DataFrame.union,
        (
            table.read().select("customer_id", "customer_email")
            for table in bronze_tables
        ),
    )
    emails = customer_emails.filter(col("customer_id").isin(ids)).select(
        normalize_text("customer_email").alias("email")
    )
    with cached(
        emails.filter(~col("email").isin(*PLACEHOLDER_EMAILS)).distinct()
    ) as emails:
        deferred_partitions = dict(
            zip(
                bronze_tables,
                run_concurrently(
                    spark,
                    lambda table: _find_first_email_partitions(table, ids),
                    bronze_tables,
                ),
                strict=True,
            )
        )
        run_concurrently(
            spark,
            lambda table: _delete_customer_rows(
                table, ids, emails, deferred_partitions.get(table, ())
            ),
            tables.values(),
        )
        run_concurrently(
            spark,
            lambda table: _delete_customer_rows(table, ids, emails.limit(0)),
            bronze_tables,
        )
    for table in tables.values():
        catalog.register(table, whole_partitions=table not in bronze_tables)
        table.discard_own_superseded()

    counts = [
        (*table_key, before, before - after, after)
        for table_key, before, after in zip(
            tables, initial_counts, count_rows(), strict=True
        )
    ]
    schema = "layer string, table_name string, rows_before bigint, rows_erased bigint, rows_after bigint"
    return spark.createDataFrame(counts, schema)


def lakehouse_erase_customers(
    spark: SparkSession, data_dir: str, customer_ids: Collection[int] = (29, 100)
) -> DataFrame:
    """Write the seven tables, erase the given customers from the tables and their files, and report row counts."""
    return erase(
        layers.set_up_lakehouse(
            Lakehouse.scratch(spark), read_history(spark, data_dir)
        ),
        customer_ids,
    )


def _find_first_email_partitions(
    table: Table, customer_ids: list[int]
) -> set[Partition]:
    """Return the earliest partition in which the given customers use each of their emails."""
    partition_column = table.snapshot().partition_by
    customer_df = table.read().filter(col("customer_id").isin(customer_ids))
    return (
        collect_partitions(
            customer_df.groupBy(normalize_text("customer_email")).agg(
                F.min(partition_column).alias(partition_column)
            ),
            partition_column,
        )
        if partition_column
        else {None}
    )


def _delete_customer_rows(
    table: Table,
    customer_ids: list[int],
    emails: DataFrame,
    deferred_partitions: Collection[Partition] = (),
) -> None:
    """Delete the customers' rows outside ``deferred_partitions``, and all anonymous rows matching ``emails``.

    Only anonymous rows are shuffled. All other retained rows are copied directly to the new files.
    """
    snapshot = table.snapshot()
    customer_id = col("customer_id")
    partition_value = (
        col(snapshot.partition_by) if snapshot.partition_by else lit(None)
    ).cast("string")
    is_deferred = when(partition_value.isNull(), None in deferred_partitions).otherwise(
        partition_value.isin(*filter(None, deferred_partitions))
    )
    should_delete = customer_id.isin(customer_ids) & ~is_deferred

    def select_rows(
        folders: Collection[PartitionFolder], to_delete: bool
    ) -> tuple[DataFrame, DataFrame]:
        df = table.scan(snapshot, folders)
        join_type = "left_semi" if to_delete else "left_anti"
        anonymous_df = df.filter(customer_id.isNull()).join(
            emails, normalize_text("customer_email") == col("email"), join_type
        )
        return (
            df.filter(customer_id.isNotNull() & (should_delete == to_delete)),
            anonymous_df,
        )

    if affected_partitions := collect_partitions(
        DataFrame.union(*select_rows(snapshot.folders, to_delete=True)),
        snapshot.partition_by,
    ):
        folders = snapshot.folders_of(affected_partitions)
        identified_df, anonymous_df = select_rows(folders, to_delete=False)
        retained_df = identified_df.union(
            anonymous_df.hint("rebalance", *snapshot.partition_columns)
        )
        # Retained rows only move between files, so commit as a compaction to keep streams from reading them as new.
        table.commit(
            snapshot, ChangeType.COMPACT, retained_df, replaces=folders, rebalance=False
        )


ERASED_ROW_COUNTS_SQL = f"""
WITH emails AS (
    SELECT lower(trim(customer_email, ' ')) AS email FROM ({activity.UNION_FEEDS_SQL})
    WHERE customer_id IN (29, 100) AND email NOT IN {PLACEHOLDER_EMAILS})
""" + "UNION ALL".join(
    f"""
    SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS rows_before,
           count(*) FILTER (erased) AS rows_erased, rows_before - rows_erased AS rows_after
    FROM (
        SELECT coalesce(customer_id IN (29, 100), lower(trim(customer_email, ' ')) IN (FROM emails)) AS erased
        FROM ({table_sql}))
    """ for (layer, name), table_sql in layers.TABLE_CONTENTS_SQL.items()
)
