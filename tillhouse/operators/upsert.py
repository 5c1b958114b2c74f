"""Table upserts. Each is a single commit that rewrites only the affected partitions.

Passing ``batch`` makes the write idempotent: an already committed micro-batch is skipped.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from tillhouse.operators.lookup import (
    measure_footprint,
    lookup_join,
    split_by_candidate_keys,
)
from tillhouse.storage.buckets import BucketSpec
from tillhouse.storage.scratch import cached
from tillhouse.storage.table import MicroBatch, ChangeType, Table

# Distinguishes incoming rows from existing rows during a merge.
_IS_INCOMING_COLUMN = "_is_arriving"
_IDENTITY_COLUMNS = ["_identity", "_is_keyless"]


def upsert(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    batch: MicroBatch | None = None,
    *,
    check_keys: bool = True,
) -> None:
    """Replace existing rows that match ``source_df`` on ``keys`` (null-safe) and insert the unmatched source rows.

    The keys must determine the partition. Duplicate source keys raise an error; pass ``check_keys=False`` to
    skip that check when the source is already grouped by the keys.
    """
    if (
        check_keys
        and not source_df.groupBy(*keys).count().filter("count > 1").isEmpty()
    ):
        raise ValueError(
            f"Cannot upsert into {table.name}: several rows have the same {', '.join(keys)}"
        )

    value_cols = set(source_df.columns) - {*keys, table.snapshot().partition_by}
    upsert_aggregates(
        table,
        source_df,
        dict.fromkeys(
            sorted(value_cols), lambda name: max_by(name, _IS_INCOMING_COLUMN)
        ),
        batch,
    )


def upsert_aggregates(
    table: Table,
    source_df: DataFrame,
    measures: Mapping[str, Callable[[str], Column]],
    batch: MicroBatch | None,
    reset: Mapping[str, Column] | None = None,
) -> None:
    """Upsert partial aggregates, inserting new groups and merging the rest into their existing rows.

    ``measures`` maps each measure to its aggregate function, such as ``F.sum``; the other columns form the
    grouping key. The table holds the running state, so a stream needs no state store and can accept
    arbitrarily late data. ``reset`` overrides measure values in the existing rows before the merge.

    If the incoming keys are small enough to broadcast, unmatched existing rows are rewritten without a shuffle.
    Otherwise a single range repartition by partition and key hash serves both the aggregation and the write.
    """
    snapshot = table.snapshot()
    if snapshot.holds(batch):
        return
    if not snapshot.folders:
        table.commit(snapshot, ChangeType.REWRITE, source_df, batch=batch)
        return
    keys = [column for column in source_df.columns if column not in measures]

    def merge_aggregates(df: DataFrame) -> DataFrame:
        aggregates = struct(
            *(agg_func(name).alias(name) for name, agg_func in measures.items())
        )
        return (
            df.withColumn("_key_hash", F.hash(*keys))
            .repartitionByRange(*snapshot.partition_columns, "_key_hash")
            .groupBy(*keys, "_key_hash")
            .agg(aggregates.alias("_measures"))
            .select(*keys, "_measures.*")
        )

    with cached(source_df.withColumn(_IS_INCOMING_COLUMN, lit(True))) as incoming_df:
        footprint = measure_footprint(incoming_df.select(keys), snapshot.partition_by)
        folders = snapshot.folders_of(footprint.partitions)
        existing_df = table.scan(snapshot, folders).withColumns(
            {**(reset or {}), _IS_INCOMING_COLUMN: lit(False)}
        )
        if footprint.fits_broadcast:
            keys_df = broadcast(incoming_df.select(keys))
            matched_df, unmatched_df = (
                lookup_join(existing_df, keys_df, keys, how)
                for how in ("left_semi", "left_anti")
            )
            merged_df = merge_aggregates(
                matched_df.unionByName(incoming_df)
            ).unionByName(unmatched_df.drop(_IS_INCOMING_COLUMN))
        else:
            merged_df = merge_aggregates(existing_df.unionByName(incoming_df))
        table.commit(
            snapshot,
            ChangeType.REWRITE,
            merged_df,
            replaces=folders,
            batch=batch,
            rebalance=False,
        )


def get_latest_changes(changes: DataFrame, key: str, order: str) -> DataFrame:
    """Return the latest change per ``key`` by ``order``. Changes with a null key are deduplicated on ``order``."""
    dedup_window = Window.partitionBy(key, when(col(key).isNull(), col(order))).orderBy(
        desc(order)
    )
    return (
        changes.withColumn("_rank", row_number().over(dedup_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def with_bucket(
    df: DataFrame, key: str, order: str, bucket_spec: BucketSpec
) -> DataFrame:
    """Add the bucket partition column required by ``merge_changes``. It is null for rows that no change can match."""
    merge_key, is_null_key = _identity(df, key, order).values()
    return df.withColumn(
        bucket_spec.column,
        when(merge_key.isNotNull(), bucket_spec.holding(merge_key, is_null_key)),
    )


def merge_changes(
    table: Table,
    changes: DataFrame,
    key: str,
    order: str,
    batch: MicroBatch | None = None,
) -> None:
    """Merge full-row changes into a table partitioned by ``with_bucket``, in which ``key`` need not be unique.

    Each existing row is updated with the latest change for its key if that change is newer, and unmatched changes
    are inserted. Rows store the ``order`` of their last change (null if never changed), so late and duplicate
    changes are safe to apply.

    Buckets are pruned using only the changes, and are not shuffled if the changes are small enough to broadcast.
    Otherwise rows that pass the Bloom filter in ``split_by_candidate_keys`` are shuffled once, with hot keys split
    across tasks, and the rest are rewritten without a shuffle.
    """
    snapshot = table.snapshot()
    if snapshot.holds(batch):
        return
    columns = snapshot.schema.names
    latest_df = get_latest_changes(
        with_bucket(changes, key, order, BucketSpec.of(table)).select(columns),
        key,
        order,
    )
    if not snapshot.folders:
        table.commit(snapshot, ChangeType.REWRITE, latest_df, batch=batch)
        return

    with cached(latest_df.withColumns(_identity(latest_df, key, order))) as incoming_df:
        footprint = measure_footprint(incoming_df, snapshot.partition_by)
        folders = snapshot.folders_of(footprint.partitions)
        existing_df = table.scan(snapshot, folders).withColumns(
            _identity(latest_df, key, order)
        )
        existing_df, unmatched_df = (
            (existing_df, existing_df.limit(0))
            if footprint.fits_broadcast
            else split_by_candidate_keys(existing_df, incoming_df, _IDENTITY_COLUMNS)
        )
        change_order = col("_change")[order]
        newer_change = when(
            coalesce(col(order) < change_order, change_order.isNotNull()),
            col("_change"),
        )
        joined_df = existing_df.join(
            incoming_df.select(*_IDENTITY_COLUMNS, struct(*columns).alias("_change")),
            _IDENTITY_COLUMNS,
            "left",
        )
        joined_df = joined_df.select(
            newer_change.otherwise(struct(*columns)).alias("_row"),
            change_order.isNotNull().alias("_matched"),
        )
        with cached(joined_df.select("_row.*", "_matched")) as updated_df:
            matched_keys_df = (
                updated_df.filter("_matched")
                .withColumns(_identity(latest_df, key, order))
                .select(_IDENTITY_COLUMNS)
                .distinct()
            )
            inserts_df = incoming_df.join(
                matched_keys_df, _IDENTITY_COLUMNS, "left_anti"
            ).hint("rebalance", snapshot.partition_by)
            merged_df = (
                updated_df.select(columns)
                .union(inserts_df.select(columns))
                .union(unmatched_df.select(columns))
            )
            table.commit(
                snapshot,
                ChangeType.REWRITE,
                merged_df,
                replaces=folders,
                batch=batch,
                rebalance=False,
            )


def _identity(df: DataFrame, key: str, order: str) -> dict[str, Column]:
    """Build the merge key columns. A null key falls back to ``order``, so the change matches only its duplicates."""
    fallback_key = col(order).cast(df.schema[key].dataType)
    return dict(
        zip(
            _IDENTITY_COLUMNS,
            (coalesce(key, fallback_key), col(key).isNull()),
            strict=True,
        )
    )
