"""Bronze ingestion: write every decoded message, unfiltered, to each feed's append-only table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillhouse.events import FEEDS, LOGS, POSTS, TRANSACTIONS, Feed
from tillhouse.functions.wire import DECODED_MESSAGES_SQL, decode
from tillhouse.session import run_concurrently
from tillhouse.sources import bus
from tillhouse.storage.lakehouse import BRONZE, Lakehouse
from tillhouse.storage.scratch import cached
from tillhouse.storage.table import MicroBatch, Table
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    await_streams,
    start_stream,
)


def start(
    lake: Lakehouse,
    messages_df: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest messages into the bronze tables of ``feeds``, reading and decoding the bus once for all of them.

    A table backfilled from historical data keeps its column types, which may be wider than the message schema's.
    """
    columns = list(dict.fromkeys(column for feed in feeds for column in feed.columns))
    # In a stream, current_timestamp() is the checkpointed batch timestamp, so it is stable across replays.
    events_df = decode(messages_df, columns).select(
        *columns, current_timestamp().alias("landed_at")
    )
    tables = [
        lake.table(BRONZE, feed.name).create_if_absent(
            events_df.select(*feed.bronze_columns).schema, feed.business_date
        )
        for feed in feeds
    ]

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        def append_to_table(table: Table) -> None:
            table.append(batch_df.to(table.snapshot().schema), batch)

        if len(tables) == 1:
            append_to_table(*tables)
            return
        with cached(batch_df):
            # Materialize the cache first, so writers on different executors don't each decode the batch.
            batch_df.count()
            run_concurrently(lake.spark, append_to_table, tables)

    query_name = "_".join([BRONZE, *(feed.name for feed in feeds)])
    return start_stream(lake, query_name, events_df, write_batch, tables, schedule)


def stream_bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bus into bronze transactions, partitioned by transaction date, and return the table."""
    return _ingest_and_read_bronze(spark, data_dir, TRANSACTIONS)


def stream_bronze_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bus into bronze logs, partitioned by log date, and return the table."""
    return _ingest_and_read_bronze(spark, data_dir, LOGS)


def stream_bronze_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bus into bronze posts, partitioned by post date, and return the table."""
    return _ingest_and_read_bronze(spark, data_dir, POSTS)


def _ingest_and_read_bronze(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    await_streams(start(lake, bus.read_captured_messages(spark, data_dir), [feed]))
    return lake.table(BRONZE, feed.name).read().select(*feed.columns)


LANDED_TRANSACTIONS_SQL = (
    f"SELECT {', '.join(TRANSACTIONS.columns)} FROM ({DECODED_MESSAGES_SQL})"
)
LANDED_LOGS_SQL = f"SELECT {', '.join(LOGS.columns)} FROM ({DECODED_MESSAGES_SQL})"
LANDED_POSTS_SQL = f"SELECT {', '.join(POSTS.columns)} FROM ({DECODED_MESSAGES_SQL})"
