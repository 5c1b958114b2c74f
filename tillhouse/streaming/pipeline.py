"""End-to-end streaming pipeline from the bus through three bronze and three silver tables to gold."""

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import reduce
from itertools import islice

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.events import FEEDS, Feed
from tillhouse.functions.wire import DECODED_MESSAGES_SQL
from tillhouse.plans import history, serving
from tillhouse.plans.gold import ENRICHED, refresh
from tillhouse.plans.silver import (
    SILVER_LOGS_SQL,
    SILVER_POSTS_SQL,
    SILVER_TRANSACTIONS_SQL,
)
from tillhouse.session import run_concurrently
from tillhouse.sources import bus
from tillhouse.sources.datasets import read_table
from tillhouse.sources.replay import Replay
from tillhouse.storage import catalog
from tillhouse.storage.lakehouse import BRONZE, GOLD, SILVER, Lakehouse
from tillhouse.storage.table import MicroBatch
from tillhouse.streaming import bronze, gold, silver
from tillhouse.streaming.runner import AVAILABLE_NOW, Schedule, await_streams

_DRILL_STOP_MESSAGE = "Stopped on purpose by the recovery drill"


def start(
    lake: Lakehouse,
    messages: DataFrame,
    trigger_interval: str,
    shared_ingest: bool = True,
    after_batch: Callable[[MicroBatch], None] | None = None,
) -> list[StreamingQuery]:
    """Start all streams, each triggering every ``trigger_interval`` until it is stopped.

    With ``shared_ingest``, one stream decodes the bus for all bronze tables. Otherwise each table has its own stream
    that can fail or lag independently, at the cost of reading the bus three times. The setting is fixed by a
    lakehouse's first run.
    """
    layers = _start_layer_streams(
        lake, messages, Schedule(trigger_interval, after_batch), shared_ingest
    )
    return [query for layer_queries in layers for query in layer_queries]


def process_backlog(
    lake: Lakehouse,
    messages: DataFrame,
    shared_ingest: bool = True,
    after_batch: Callable[[MicroBatch], None] | None = None,
) -> list[StreamingQuery]:
    """Process the available bus messages through to gold, layer by layer, and return the completed queries."""
    completed_queries = []
    for layer_queries in _start_layer_streams(
        lake, messages, Schedule(after_batch=after_batch), shared_ingest
    ):
        await_streams(*layer_queries)
        completed_queries += layer_queries
    return completed_queries


def backfill(lake: Lakehouse, feed: Feed, first_day: date, last_day: date) -> None:
    """Rebuild a date range of a silver table from bronze, then refresh gold. The streams must be stopped.

    Silver catches up first; otherwise its stream would later double-count rows included in the backfill.
    """
    source = lake.table(BRONZE, feed.name)
    target = lake.table(SILVER, feed.name)
    await_streams(silver.start(lake, feed, source.stream()))
    days = history.backfill(target, feed, source.read(), first_day, last_day)
    for table in (target, refresh(lake, days)):
        catalog.register(table, whole_partitions=True)


def run_recovery_drill(lake: Lakehouse, messages: DataFrame) -> None:
    """Load stored messages into bronze and silver, injecting a failure halfway to exercise checkpoint recovery.

    Each stream fails after committing a micro-batch to its tables but before checkpointing it. On restart,
    Spark replays that micro-batch before reading the second half of the messages.
    """

    def inject_failure(batch: MicroBatch) -> None:
        raise InterruptedError(
            f"{_DRILL_STOP_MESSAGE} after micro-batch {batch.number}"
        )

    replay = Replay(
        messages.select("enqueued_at", "body"),
        "enqueued_at",
        slices=2,
        folder=lake.folder("replay"),
    )
    for _, schedule in zip(
        replay.deliveries(),
        (Schedule(after_batch=inject_failure), AVAILABLE_NOW),
        strict=True,
    ):
        for layer_queries in islice(
            _start_layer_streams(lake, replay.stream(), schedule, shared_ingest=True), 2
        ):
            run_concurrently(lake.spark, _await_end_or_drill_stop, layer_queries)


def count_stored_rows(lake: Lakehouse) -> DataFrame:
    """Return the row count of each bronze and silver table and the number of record IDs those rows represent."""

    def count_table(layer: str, feed: Feed) -> DataFrame:
        id_count = (
            count(feed.record_id)
            if layer == BRONZE
            else coalesce(F.sum(feed.count_column), lit(0))
        )
        labels = lit(layer).alias("layer"), lit(feed.name).alias("table_name")
        return (
            lake.table(layer, feed.name)
            .read()
            .agg(*labels, count("*").alias("row_count"), id_count.alias("id_count"))
        )

    tables = [(layer, feed) for layer in (BRONZE, SILVER) for feed in FEEDS]
    return reduce(
        DataFrame.union,
        run_concurrently(lake.spark, lambda table: count_table(*table), tables),
    )


def lakehouse_end_to_end(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Process bus messages through bronze, silver and gold, and return the customer rollup from the gold table.

    Tables are stored under ``root``, by default a new scratch folder. Rerunning with the same root resumes processing.
    """
    lake = Lakehouse(spark, root) if root else Lakehouse.scratch(spark)
    process_backlog(lake, bus.read_captured_messages(spark, data_dir))
    return serving.aggregate_by_customer(lake.table(GOLD, ENRICHED).read())


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart the bronze and silver streams, then return counts that show exactly-once processing."""
    lake = Lakehouse.scratch(spark)
    run_recovery_drill(lake, read_table(spark, data_dir, "bus_messages"))
    return count_stored_rows(lake)


def _start_layer_streams(
    lake: Lakehouse, messages: DataFrame, schedule: Schedule, shared_ingest: bool
) -> Iterator[list[StreamingQuery]]:
    """Lazily start the bronze, silver and gold streams, yielding one layer's queries at a time."""

    def start_bronze(feeds: Sequence[Feed]) -> StreamingQuery:
        return bronze.start(lake, messages, feeds, schedule)

    def start_silver(feed: Feed) -> StreamingQuery:
        return silver.start(
            lake, feed, lake.table(BRONZE, feed.name).stream(), schedule
        )

    yield run_concurrently(
        lake.spark,
        start_bronze,
        [FEEDS] if shared_ingest else [[feed] for feed in FEEDS],
    )
    yield run_concurrently(lake.spark, start_silver, FEEDS)
    yield [gold.start_enriched(lake, schedule)]


def _await_end_or_drill_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if _DRILL_STOP_MESSAGE not in str(error):
            raise


_BUS_AS_HISTORY_SQL = f"""
WITH events AS MATERIALIZED ({DECODED_MESSAGES_SQL}),
raw_transactions AS (FROM events), raw_logs AS (FROM events), raw_posts AS (FROM events)
"""
BUS_ROLLUP_SQL = _BUS_AS_HISTORY_SQL + serving.CUSTOMER_ROLLUP_SQL
STORED_COUNTS_SQL = _BUS_AS_HISTORY_SQL + "UNION ALL".join(
    f"""
    SELECT 'bronze' AS layer, '{feed.name}' AS table_name, count(*) AS row_count,
           count({feed.record_id}) AS id_count FROM events
    UNION ALL
    SELECT 'silver', '{feed.name}', count(*), coalesce(sum({feed.count_column}), 0)::BIGINT FROM ({silver_sql})
    """
    for feed, silver_sql in zip(
        FEEDS, (SILVER_TRANSACTIONS_SQL, SILVER_LOGS_SQL, SILVER_POSTS_SQL), strict=True
    )
)
