"""Compact the small files produced by appends into fewer, larger files."""

import math
from collections import defaultdict

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from tillhouse.storage.table import (
    ChangeType,
    PartitionFolder,
    Partition,
    Snapshot,
    Table,
)

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(
    table: Table, min_folders: int = 1, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact each partition that has small files from at least ``min_folders`` commits.

    A folder qualifies if its average file size is below half of ``target_bytes``; other folders are not
    read. Compaction is a single commit, so an interrupted run changes nothing and streams see no new rows.
    """
    snapshot = table.snapshot()
    small_file_folders: dict[Partition, list[PartitionFolder]] = defaultdict(list)
    for folder in snapshot.folders:
        if folder.total_bytes < folder.file_count * target_bytes / 2:
            small_file_folders[folder.partition].append(folder)

    target_counts = {}
    for partition, folders in small_file_folders.items():
        target_count = math.ceil(
            sum(folder.total_bytes for folder in folders) / target_bytes
        )
        if len(folders) >= min_folders and target_count < sum(
            folder.file_count for folder in folders
        ):
            target_counts[partition] = target_count
    if not target_counts:
        return

    folders_to_compact = [
        folder
        for partition in target_counts
        for folder in small_file_folders[partition]
    ]
    task_count = max(
        math.ceil(
            sum(folder.total_bytes for folder in folders_to_compact) / target_bytes
        ),
        table.spark.sparkContext.defaultParallelism,
    )
    # Hashing the file path and row index spreads even duplicate rows evenly and is deterministic on task retries.
    file_number = pmod(
        F.hash("_metadata.file_path", "_metadata.row_index"),
        _target_file_count_column(snapshot, target_counts),
    )
    compacted_df = (
        table.scan(snapshot, folders_to_compact)
        .withColumn("_file_number", file_number)
        .repartition(task_count, *snapshot.partition_columns, "_file_number")
        .drop("_file_number")
    )
    table.commit(
        snapshot,
        ChangeType.COMPACT,
        compacted_df,
        replaces=folders_to_compact,
        rebalance=False,
    )


def _target_file_count_column(
    snapshot: Snapshot, target_counts: dict[Partition, int]
) -> Column:
    """Return the target file count for each row's partition."""
    if snapshot.partition_by is None:
        return lit(target_counts[None])
    partition_column = col(snapshot.partition_by)
    count_expression = when(partition_column.isNull(), target_counts.get(None, 1))
    for partition, count in target_counts.items():
        if partition is not None and count > 1:
            count_expression = count_expression.when(
                partition_column == partition, count
            )
    return count_expression.otherwise(1)
