"""Start and await the streams that write lakehouse tables.

Spark delivers each micro-batch at least once. Each table records its last applied batch in the same commit as
the data, so replaying a batch after a restart is idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import run_concurrently
from tillhouse.storage import catalog
from tillhouse.storage.compaction import compact
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.table import MicroBatch, Table

# A stream compacts a partition once this many of its commits have written small files to it.
COMPACT_AFTER_COMMITS = 12


@dataclass(frozen=True)
class Schedule:
    """Trigger settings for a stream: run every ``interval`` (e.g. "5 minutes"), or once over all available data.

    ``after_batch`` is called after a micro-batch is committed to the tables but before it is checkpointed.
    """

    interval: str | None = None
    after_batch: Callable[[MicroBatch], None] | None = None


AVAILABLE_NOW = Schedule()


def start_stream(
    lake: Lakehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, MicroBatch], None],
    tables: Sequence[Table],
    schedule: Schedule = AVAILABLE_NOW,
    output_mode: str = "append",
    rewrites: bool = False,
) -> StreamingQuery:
    """Start or resume a stream that writes each micro-batch to ``tables`` using ``write_batch``.

    The tables are registered before the stream starts. After each micro-batch they are compacted as needed and
    their catalog entries are refreshed. Set ``rewrites`` if the stream only overwrites whole partitions, which
    allows simpler catalog entries.
    """
    spark = lake.spark

    def register_table(table: Table) -> None:
        catalog.register(table, whole_partitions=rewrites)

    def compact_and_register(table: Table) -> None:
        compact(table, min_folders=COMPACT_AFTER_COMMITS)
        register_table(table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        # Disable cache compression in the stream's own session: micro-batches are cached too briefly to benefit.
        batch_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", "false"
        )
        if all(table.snapshot().holds(batch) for table in tables):
            # The batch is already committed, but Spark only saves streaming state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch)
        if schedule.after_batch:
            schedule.after_batch(batch)
        run_concurrently(spark, compact_and_register, tables)

    run_concurrently(spark, register_table, tables)
    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.queryName(f"{lake.schema_prefix}{name}")
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=lake.folder("checkpoints", name))
    )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
