"""Move old business-date partitions from bronze to archive tables partitioned by month."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, count_distinct, lit, trunc

from tillhouse.events import FEEDS, Feed
from tillhouse.plans.layers import store_bronze
from tillhouse.plans.serving import read_date_range
from tillhouse.session import run_concurrently
from tillhouse.sources.datasets import read_history
from tillhouse.storage import catalog
from tillhouse.storage.lakehouse import BRONZE, Lakehouse
from tillhouse.storage.table import VERSION_COLUMN

ARCHIVE = "archive"
_MONTH_COLUMN = "business_month"
_SOURCE_VERSION_COLUMN = "bronze_version"


def archive_dates(lake: Lakehouse, feed: Feed, first: date, last: date) -> None:
    """Move a feed's bronze rows for business dates ``first`` to ``last`` to its archive, scanning only those dates.

    Rows are copied, then deleted. Each archived row records the bronze version that wrote it, so a retry after an
    interrupted run skips rows already copied. The feed's stream must stay stopped until a run completes.
    """
    bronze = lake.table(BRONZE, feed.name)
    date_col = feed.business_date
    catalog.register(bronze)
    source_df = read_date_range(bronze, first, last).withColumnRenamed(
        VERSION_COLUMN, _SOURCE_VERSION_COLUMN
    )
    source_df = source_df.withColumn(_MONTH_COLUMN, trunc(date_col, "month"))
    archive = lake.table(ARCHIVE, feed.name).create_if_absent(
        source_df.schema, _MONTH_COLUMN
    )

    partition_dates = (
        folder.partition for folder in bronze.snapshot().folders if folder.partition
    )
    dates_to_archive = {
        date_str
        for date_str in partition_dates
        if first.isoformat() <= date_str <= last.isoformat()
    }
    if dates_to_archive:
        # One row per previously archived bronze folder in these months.
        archived_df = (
            archive.read({f"{date_str[:-2]}01" for date_str in dates_to_archive})
            .select(date_col, _SOURCE_VERSION_COLUMN)
            .distinct()
        )
        archive.append(
            source_df.join(
                broadcast(archived_df), [date_col, _SOURCE_VERSION_COLUMN], "left_anti"
            )
        )
    catalog.register(archive)
    if dates_to_archive:
        bronze.overwrite(bronze.read(partitions=()), dates_to_archive)
        catalog.register(bronze)


def summarize_by_month(lake: Lakehouse, feed: Feed, layer: str) -> DataFrame:
    """Count rows, record ids and distinct business dates per month in a feed's bronze or archive catalog table."""
    df = lake.spark.table(lake.table(layer, feed.name).name)
    label_cols = lit(feed.name).alias("feed"), lit(layer).alias("place")
    return df.groupBy(
        *label_cols, trunc(feed.business_date, "month").alias(_MONTH_COLUMN)
    ).agg(
        count("*").alias("row_count"),
        count(feed.record_id).alias("id_count"),
        count_distinct(feed.business_date).alias("date_count"),
    )


def bronze_archive_old_dates(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2019, 1, 1),
    last: date = date(2024, 1, 14),
) -> DataFrame:
    """Write bronze, archive business dates ``first`` to ``last`` and return monthly counts for both layers."""
    lake = Lakehouse.scratch(spark)
    history = read_history(spark, data_dir)

    def store_and_archive(feed: Feed) -> None:
        store_bronze(lake, feed, history[feed])
        archive_dates(lake, feed, first, last)

    run_concurrently(spark, store_and_archive, FEEDS)
    return reduce(
        DataFrame.union,
        (
            summarize_by_month(lake, feed, layer)
            for feed in FEEDS
            for layer in (BRONZE, ARCHIVE)
        ),
    )


ARCHIVE_SUMMARY_SQL = "UNION ALL".join(f"""
    SELECT '{feed.name}' AS feed,
           if({feed.business_date} BETWEEN '2019-01-01' AND '2024-01-14', 'archive', 'bronze') AS place,
           date_trunc('month', {feed.business_date})::DATE AS business_month, count(*) AS row_count,
           count({feed.record_id}) AS id_count, count(DISTINCT {feed.business_date}) AS date_count
    FROM raw_{feed.name} GROUP BY ALL
    """ for feed in FEEDS)
