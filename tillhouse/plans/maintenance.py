"""Bronze table compaction, with a report to verify that file counts drop and rows are preserved."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, to_date

from tillhouse.events import LOGS, Feed
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.datasets import read_table
from tillhouse.sources.replay import split_by_arrival
from tillhouse.storage.compaction import compact
from tillhouse.storage.lakehouse import BRONZE, Lakehouse
from tillhouse.storage.table import Partition, Table


def compact_and_report(table: Table, feed: Feed) -> DataFrame:
    """Compact a bronze table. Per date, return current row and record counts, and file counts before and after."""
    files_before = _count_files_by_partition(table)
    compact(table)
    file_counts = [
        (day, files_before[day], files_after)
        for day, files_after in _count_files_by_partition(table).items()
    ]

    date_column = feed.business_date
    file_counts_df = table.spark.createDataFrame(
        file_counts, f"{date_column} string, files_before bigint, files_after bigint"
    )
    count_exprs = count("*").alias("row_count"), count(feed.record_id).alias(
        feed.count_column
    )
    return lookup_join(
        table.read().groupBy(date_column).agg(*count_exprs),
        file_counts_df.withColumn(date_column, to_date(date_column)),
        [date_column],
    )


def compact_bronze_partitions(
    spark: SparkSession, data_dir: str, num_appends: int = 4
) -> DataFrame:
    """Append the logs to a date-partitioned table in ``num_appends`` batches to simulate a stream, then compact it."""
    logs = read_table(spark, data_dir, "raw_logs")
    table = (
        Lakehouse.scratch(spark)
        .table(BRONZE, LOGS.name)
        .create_if_absent(logs.schema, LOGS.business_date)
    )
    for batch_df in split_by_arrival(logs, "landed_at", num_appends):
        table.append(batch_df)
    return compact_and_report(table, LOGS)


def _count_files_by_partition(table: Table) -> Counter[Partition]:
    counts: Counter[Partition] = Counter()
    for folder in table.snapshot().folders:
        counts[folder.partition] += folder.file_count
    return counts


LOGS_PER_DATE_SQL = "SELECT log_date, count(*) AS row_count, count(log_id) AS log_count FROM raw_logs GROUP BY ALL"
