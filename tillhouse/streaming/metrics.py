"""Runtime metrics for the pipeline's streams: throughput, batch duration, backlog and state size."""

import threading
from collections import Counter
from collections.abc import Callable
from datetime import datetime, timedelta
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lag,
    lit,
    max_by,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from tillhouse.session import run_concurrently
from tillhouse.sources import bus
from tillhouse.sources.datasets import read_table
from tillhouse.storage.compaction import compact
from tillhouse.storage.lakehouse import BRONZE, GOLD, OPERATIONS, SILVER, Lakehouse
from tillhouse.storage.table import MicroBatch
from tillhouse.streaming import pipeline
from tillhouse.streaming.runner import COMPACT_AFTER_COMMITS

STREAM_PROGRESS = (OPERATIONS, "stream_progress")

_PROGRESS_COLUMNS = """
    committed_at timestamp, stream string, batch_id bigint, state_bytes bigint, sent_messages bigint,
    started_at timestamp, input_rows bigint, duration_ms bigint"""
_EVENT_TIMEOUT_SECONDS = 30


class _CommitMetrics(NamedTuple):
    committed_at: datetime
    stream: str
    batch_id: int
    state_bytes: int
    sent_messages: int | None


class ProgressRecorder(StreamingQueryListener):
    """Context manager that records metrics for every micro-batch of the streams that call ``after_batch``.

    Table sizes are captured at commit time, along with the total number of messages sent to the bus if ``count_sent``
    is provided. Spark reports the row count and duration asynchronously. ``save`` persists the completed records.
    """

    def __init__(self, lake: Lakehouse, count_sent: Callable[[], int] | None = None):
        self._lake, self._count_sent = lake, count_sent
        self._changed = threading.Condition()
        self._unreported: dict[MicroBatch, _CommitMetrics] = {}
        self._complete: list[tuple] = []

    def __enter__(self) -> Self:
        self._lake.spark.streams.addListener(self)
        return self

    def __exit__(self, *_: object) -> None:
        try:
            self.save()
        finally:
            self._lake.spark.streams.removeListener(self)

    def after_batch(self, batch: MicroBatch) -> None:
        lake = self._lake
        stream = lake.spark.streams.get(batch.stream_id).name.removeprefix(
            lake.schema_prefix
        )
        tables = [lake.table(*name) for name in _get_output_tables(stream)]
        state_bytes = sum(
            folder.total_bytes
            for table in tables
            for folder in table.snapshot().folders
        )
        sent_count = (
            self._count_sent()
            if self._count_sent and stream.startswith(BRONZE)
            else None
        )
        committed_at = max(table.changed_at() for table in tables)
        with self._changed:
            self._unreported[batch] = _CommitMetrics(
                committed_at, stream, batch.number, state_bytes, sent_count
            )

    def save(self) -> None:
        """Append metrics for the micro-batches committed so far to the progress table."""
        with self._changed:
            pending_batches = set(self._unreported)
            self._changed.wait_for(
                lambda: pending_batches.isdisjoint(self._unreported),
                _EVENT_TIMEOUT_SECONDS,
            )
            completed_batches, self._complete = self._complete, []
        progress_df = self._lake.spark.createDataFrame(
            completed_batches, _PROGRESS_COLUMNS
        )
        table = self._lake.table(*STREAM_PROGRESS).create_if_absent(progress_df.schema)
        if completed_batches:
            table.append(progress_df.hint("rebalance"))
            compact(table, min_folders=COMPACT_AFTER_COMMITS)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Do nothing: recording begins with the stream's first micro-batch."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        with self._changed:
            if commit_metrics := self._unreported.pop(
                MicroBatch(str(progress.id), progress.batchId), None
            ):
                # Treat a micro-batch as started once its input offsets are fixed, since it excludes later commits.
                setup_ms = sum(
                    progress.durationMs.get(step, 0)
                    for step in ("latestOffset", "walCommit", "getBatch")
                )
                started_at = datetime.fromisoformat(progress.timestamp) + timedelta(
                    milliseconds=setup_ms
                )
                self._complete.append(
                    (
                        *commit_metrics,
                        started_at,
                        progress.numInputRows,
                        progress.batchDuration,
                    )
                )
                self._changed.notify_all()

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """Discard the query's pending metrics. An interrupted micro-batch is recorded when it is replayed."""
        with self._changed:
            for batch in [
                batch for batch in self._unreported if batch.stream_id == str(event.id)
            ]:
                del self._unreported[batch]
            self._changed.notify_all()


def get_batch_history(lake: Lakehouse) -> DataFrame:
    """Return every recorded micro-batch with its table growth (``grown_bytes``) and backlog (``waiting_rows``).

    The backlog is the unread bus messages for bronze and the unread bronze rows for silver. For gold it is the records
    that silver ingested while the micro-batch ran.
    """
    batches = lake.table(*STREAM_PROGRESS).read()
    streams = [row.stream for row in batches.select("stream").distinct().collect()]
    consumers = array().cast("array<string>")
    for source in streams:
        if downstream := [
            stream for stream in streams if _is_upstream_of(source, stream)
        ]:
            consumers = when(col("stream") == source, lit(downstream)).otherwise(
                consumers
            )
    arrivals = batches.select(
        explode(consumers).alias("stream"),
        "committed_at",
        col("input_rows").alias("offered"),
    )
    starts = batches.select(
        "stream", col("started_at").alias("committed_at"), lit(True).alias("is_start")
    )

    running_window = Window.partitionBy("stream").orderBy("committed_at", "batch_id")
    events = batches.unionByName(arrivals, allowMissingColumns=True).unionByName(
        starts, allowMissingColumns=True
    )
    events = events.withColumn(
        "offered", zeroifnull(F.sum("offered").over(running_window))
    )
    produced = when(col("stream").startswith(BRONZE), col("sent_messages")).otherwise(
        col("offered")
    )
    consumed = when(
        col("stream").startswith(GOLD),
        F.max(when(col("is_start"), produced)).over(running_window),
    )
    backlog = produced - consumed.otherwise(F.sum("input_rows").over(running_window))
    return (
        # Clamp to zero because Spark double-counts the input of a retried task.
        events.withColumn("waiting_rows", when(backlog < 0, 0).otherwise(backlog))
        .filter("batch_id IS NOT NULL")
        .withColumn(
            "grown_bytes",
            col("state_bytes") - lag("state_bytes", default=0).over(running_window),
        )
        .drop("offered", "is_start")
    )


def build_stream_report(
    lake: Lakehouse, messages: DataFrame | None = None
) -> DataFrame:
    """Return one row of summary metrics per recorded stream.

    ``backlog_rows`` is the current backlog. ``peak_backlog_rows`` and ``mean_backlog_rows`` measure the backlog after
    each micro-batch, so they stay near 0 while a stream keeps up. Bronze's current backlog is null without
    ``messages``, a batch DataFrame of all messages sent to the bus. Streams store their state in their output tables:
    ``state_rows`` and ``state_bytes`` give the size of those tables and ``state_bytes_per_batch`` their growth rate.
    """
    batches = get_batch_history(lake)
    stream_metrics = batches.groupBy("stream").agg(
        count("*").alias("batches"),
        F.sum("input_rows").alias("input_rows"),
        F.max("input_rows").alias("max_batch_rows"),
        try_divide(F.sum("input_rows") * 1000, F.sum("duration_ms")).alias(
            "rows_per_second"
        ),
        avg("duration_ms").alias("mean_batch_ms"),
        F.max("duration_ms").alias("max_batch_ms"),
        F.max("started_at").alias("last_batch_at"),
        F.max("waiting_rows").alias("peak_backlog_rows"),
        avg("waiting_rows").alias("mean_backlog_rows"),
        max_by("state_bytes", "batch_id").alias("state_bytes"),
        avg("grown_bytes").alias("state_bytes_per_batch"),
    )
    positions = stream_metrics.select(
        "stream", "input_rows", unix_micros("last_batch_at")
    ).collect()
    rows_read = Counter({stream: row_count for stream, row_count, _ in positions})
    sent_count = None if messages is None else messages.count()

    def compute_backlog(stream: str, last_batch_micros: int) -> int | None:
        sources = [source for source in rows_read if _is_upstream_of(source, stream)]
        if stream.startswith(GOLD):
            pending = batches.filter(
                col("stream").isin(sources)
                & (unix_micros("committed_at") > last_batch_micros)
            )
            return pending.agg(zeroifnull(F.sum("input_rows"))).first()[0]
        produced = (
            sent_count
            if stream.startswith(BRONZE)
            else sum(rows_read[source] for source in sources)
        )
        return None if produced is None else max(produced - rows_read[stream], 0)

    def measure_stream(position: tuple[str, int, int]) -> tuple[str, int | None, int]:
        stream, _, last_batch_micros = position
        state_rows = sum(
            lake.table(*name).read().count() for name in _get_output_tables(stream)
        )
        return stream, compute_backlog(stream, last_batch_micros), state_rows

    row_counts = run_concurrently(lake.spark, measure_stream, positions)
    row_counts_df = lake.spark.createDataFrame(
        row_counts, "stream string, backlog_rows bigint, state_rows bigint"
    )
    return stream_metrics.join(row_counts_df, "stream")


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven pipeline streams concurrently, record every micro-batch, and report metrics while they run."""
    lake = Lakehouse.scratch(spark)
    messages = read_table(spark, data_dir, "bus_messages")
    with ProgressRecorder(lake, messages.count) as recorder:
        source = bus.read_captured_messages(spark, data_dir)
        queries = pipeline.start(
            lake,
            source,
            "1 second",
            shared_ingest=False,
            after_batch=recorder.after_batch,
        )
        try:
            for query in queries:
                query.processAllAvailable()
            recorder.save()
            return build_stream_report(lake, messages)
        finally:
            for query in queries:
                query.stop()


def _get_output_tables(stream: str) -> list[tuple[str, str]]:
    """Parse a pipeline stream's output tables from its name, ``<layer>_<table>[_<table>...]``."""
    layer, *table_names = stream.split("_")
    return [(layer, name) for name in table_names]


def _is_upstream_of(source: str, stream: str) -> bool:
    """Return whether ``stream`` reads a table that ``source`` writes."""
    layer, _, name = stream.partition("_")
    return (
        source.startswith(SILVER)
        if layer == GOLD
        else layer == SILVER and (BRONZE, name) in _get_output_tables(source)
    )
