"""Incrementally update the gold tables, including past windows changed by late-arriving data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.events import FEEDS, Feed
from tillhouse.operators.upsert import upsert_aggregates, upsert
from tillhouse.plans import activity, gold
from tillhouse.plans.silver import (
    IS_CHANGED_COLUMN,
    CUSTOMER_WINDOW_KEY,
    WINDOW_DATE_COLUMN,
    window_date,
    window_end,
)
from tillhouse.sources.datasets import stream_history
from tillhouse.storage.lakehouse import GOLD, SILVER, Lakehouse
from tillhouse.storage.table import MicroBatch
from tillhouse.streaming import silver
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    await_streams,
    start_stream,
)

ACTIVITY = (SILVER, "activity")
CONFORMED = (GOLD, "conformed")


def start_enriched(
    lake: Lakehouse, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Stream changes from the three silver tables and refresh the gold rows of each affected customer window.

    A stream-stream join would keep all rows in state and match stale versions of a group with new ones.
    Instead, the streams supply only the changed window keys, and gold joins the current rows for those keys.
    """
    silver_tables = {feed: lake.table(SILVER, feed.name) for feed in FEEDS}
    gold_table = gold.create_if_absent(
        lake,
        {feed: source.read(partitions=()) for feed, source in silver_tables.items()},
    )
    streams = (source.stream(with_rewrites=True) for source in silver_tables.values())
    changed_key_dfs = [
        df.filter(col(IS_CHANGED_COLUMN)).select(*CUSTOMER_WINDOW_KEY) for df in streams
    ]

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        gold.refresh_windows(lake, batch_df, batch)

    query_name = f"{GOLD}_{gold.ENRICHED}"
    return start_stream(
        lake,
        query_name,
        reduce(DataFrame.union, changed_key_dfs),
        write_batch,
        [gold_table],
        schedule,
        rewrites=True,
    )


def start_conformed(
    lake: Lakehouse,
    bronze: Mapping[Feed, DataFrame],
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a gold table with one row per customer window present in all three feeds, to avoid double counting.

    Windows still missing a feed are retained in the silver activity table, since that feed's first row may arrive late.
    """
    valid_df = activity.get_valid_records(bronze)
    merge_functions = dict.fromkeys(gold.MEASURES, F.sum) | dict.fromkeys(
        (*activity.PRESENCE_COLUMNS, "last_batch"), F.max
    )

    def aggregate_windows(df: DataFrame, batch_number: int) -> DataFrame:
        last_batch = lit(batch_number).cast("bigint").alias("last_batch")
        return activity.aggregate_customer_windows(df).select(
            "*", last_batch, window_date()
        )

    def select_complete_windows(df: DataFrame) -> DataFrame:
        columns = (
            *CUSTOMER_WINDOW_KEY,
            window_end(),
            *gold.MEASURES,
            WINDOW_DATE_COLUMN,
        )
        return df.filter(activity.is_in_all_feeds()).select(*columns)

    schema_df = aggregate_windows(valid_df, 0)
    activity_table = lake.table(*ACTIVITY).create_if_absent(
        schema_df.schema, WINDOW_DATE_COLUMN
    )
    conformed_table = lake.table(*CONFORMED).create_if_absent(
        select_complete_windows(schema_df).schema, WINDOW_DATE_COLUMN
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        upsert_aggregates(
            activity_table,
            aggregate_windows(batch_df, batch.number),
            merge_functions,
            batch,
        )
        affected_partitions_df = activity_table.read(
            activity_table.snapshot().last_batch_partitions
        )
        changed_df = affected_partitions_df.filter(col("last_batch") == batch.number)
        upsert(
            conformed_table,
            select_complete_windows(changed_df),
            CUSTOMER_WINDOW_KEY,
            batch,
            check_keys=False,
        )

    return start_stream(
        lake,
        "gold_conformed",
        valid_df,
        write_batch,
        [activity_table, conformed_table],
        schedule,
        rewrites=True,
    )


def stream_gold_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history through the three silver tables into gold, and return the gold table."""
    lake = Lakehouse.scratch(spark)
    await_streams(
        *(
            silver.start(lake, feed, df)
            for feed, df in stream_history(spark, data_dir).items()
        )
    )
    await_streams(start_enriched(lake))
    return lake.table(GOLD, gold.ENRICHED).read().select(*gold.SERVING_COLUMNS)


def stream_gold_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history into the gold table that has one row per customer and window, and return it."""
    lake = Lakehouse.scratch(spark)
    await_streams(start_conformed(lake, stream_history(spark, data_dir)))
    return lake.table(*CONFORMED).read().drop(WINDOW_DATE_COLUMN)


CONFORMED_SQL = (
    f"SELECT * EXCLUDE (in_gold) FROM ({activity.ALL_ACTIVITY_SQL}) WHERE in_gold"
)
