"""Gold layer: the three silver tables joined on customer and window.

Silver has a finer grain than the join key, since it also groups by email, names and dates. The join fans out to
every combination of the groups in a window, so sums over the enriched table count a group once per combination.
For correct sums, use ``tillhouse.plans.activity``, which has one row per customer and window.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from tillhouse.events import FEEDS, LOGS, POSTS, TRANSACTIONS, Feed
from tillhouse.operators.lookup import (
    measure_footprint,
    lookup_join,
    split_by_candidate_keys,
)
from tillhouse.operators.repeat import repeat_rows
from tillhouse.plans import silver
from tillhouse.plans.silver import CUSTOMER_WINDOW_KEY, WINDOW_DATE_COLUMN
from tillhouse.storage.lakehouse import GOLD, SILVER, Lakehouse
from tillhouse.storage.scratch import cached
from tillhouse.storage.table import (
    MicroBatch,
    ChangeType,
    Partition,
    Table,
    collect_partitions,
)

ENRICHED = "enriched"
ATTRIBUTES = TRANSACTIONS.attributes
MEASURES = ("total_amount", "transaction_count", "log_count", "post_count")
SERVING_COLUMNS = ("customer_id", *ATTRIBUTES, *MEASURES)


def enrich(silver_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Join the silver tables into gold rows, partitioned and sorted for writing.

    A log or post group contributes only its count, so groups with the same count in a window are joined as
    one row and expanded after the last shuffle. n records yield fewer than sqrt(2n) + 1 distinct counts,
    which keeps the join small even for a heavily skewed customer window.
    """
    log_post_counts = _group_by_record_count(silver_dfs[LOGS], LOGS).join(
        _group_by_record_count(silver_dfs[POSTS], POSTS), list(CUSTOMER_WINDOW_KEY)
    )
    purchases = silver_dfs[TRANSACTIONS].filter(col("customer_id").isNotNull())
    combinations = lookup_join(
        purchases, log_post_counts, CUSTOMER_WINDOW_KEY, "inner"
    ).select(
        *SERVING_COLUMNS,
        "window_start",
        silver.window_date(),
        (col("logs_groups") * col("posts_groups")).alias("copies"),
    )
    return repeat_rows(
        combinations, "copies", partition_by=WINDOW_DATE_COLUMN, sort_by="customer_id"
    )


def create_if_absent(lake: Lakehouse, silver_dfs: Mapping[Feed, DataFrame]) -> Table:
    """Return the gold table, creating it if needed with a schema derived from ``silver_dfs``."""
    table = lake.table(GOLD, ENRICHED)
    return (
        table
        if table.exists()
        else table.create_if_absent(enrich(silver_dfs).schema, WINDOW_DATE_COLUMN)
    )


def store(
    lake: Lakehouse,
    silver_dfs: Mapping[Feed, DataFrame],
    days: Collection[Partition] | None = None,
    batch: MicroBatch | None = None,
) -> Table:
    """Create or overwrite the gold table, or only the ``days`` partitions if ``silver_dfs`` cover just those days."""
    enriched_df = enrich(silver_dfs)
    table = lake.table(GOLD, ENRICHED).create_if_absent(
        enriched_df.schema, WINDOW_DATE_COLUMN
    )
    snapshot = table.snapshot()
    if not snapshot.holds(batch):
        table.commit(
            snapshot,
            ChangeType.REWRITE,
            enriched_df,
            replaces=snapshot.folders_of(days),
            batch=batch,
            rebalance=False,
        )
    return table


def refresh(
    lake: Lakehouse,
    days: Collection[Partition] | None = None,
    batch: MicroBatch | None = None,
) -> Table:
    """Recompute the gold partitions in ``days`` (all by default) from the current silver tables."""
    return store(
        lake,
        {feed: lake.table(SILVER, feed.name).read(days) for feed in FEEDS},
        days,
        batch,
    )


def refresh_windows(
    lake: Lakehouse, windows: DataFrame, batch: MicroBatch | None = None
) -> None:
    """Recompute the gold rows of the given customer windows from the current silver tables.

    If the windows are small enough to broadcast, only they are recomputed; otherwise all candidates selected by
    ``split_by_candidate_keys`` are. Other gold rows in the affected partitions are copied from file to file, so
    the expanded rows are never shuffled.
    """
    table = lake.table(GOLD, ENRICHED)
    join_keys = list(CUSTOMER_WINDOW_KEY)
    snapshot = table.snapshot()
    if snapshot.holds(batch):
        return
    windows = windows.filter(col("customer_id").isNotNull()).select(
        *join_keys, silver.window_date()
    )
    if not snapshot.folders:
        refresh(lake, collect_partitions(windows, WINDOW_DATE_COLUMN), batch)
        return
    with cached(windows.distinct()) as changed_windows:
        days, fits_broadcast = measure_footprint(changed_windows, WINDOW_DATE_COLUMN)
        changed_keys = changed_windows.select(join_keys)
        folders = snapshot.folders_of(days)

        def split_by_changed_keys(df: DataFrame) -> tuple[DataFrame, DataFrame]:
            if not fits_broadcast:
                return split_by_candidate_keys(df, changed_keys, join_keys)
            return df.join(broadcast(changed_keys), join_keys, "left_semi"), df.join(
                broadcast(changed_keys), join_keys, "left_anti"
            )

        silver_dfs = {
            feed: split_by_changed_keys(lake.table(SILVER, feed.name).read(days))[0]
            for feed in FEEDS
        }
        refreshed_df = enrich(silver_dfs).unionByName(
            split_by_changed_keys(table.scan(snapshot, folders))[1]
        )
        table.commit(
            snapshot,
            ChangeType.REWRITE,
            refreshed_df,
            replaces=folders,
            batch=batch,
            rebalance=False,
        )


def _group_by_record_count(silver_df: DataFrame, feed: Feed) -> DataFrame:
    return (
        silver_df.filter(col("customer_id").isNotNull())
        .groupBy(*CUSTOMER_WINDOW_KEY, feed.count_column)
        .agg(count("*").alias(f"{feed.name}_groups"))
    )


GOLD_WINDOWS_SQL = f"""
SELECT t.* EXCLUDE (window_end), l.log_count, p.post_count
FROM ({silver.SILVER_TRANSACTIONS_SQL}) t
JOIN ({silver.SILVER_LOGS_SQL}) l USING (customer_id, window_start)
JOIN ({silver.SILVER_POSTS_SQL}) p USING (customer_id, window_start)
"""
GOLD_SQL = f"SELECT * EXCLUDE (window_start) FROM ({GOLD_WINDOWS_SQL})"
