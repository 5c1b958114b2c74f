"""Monitoring streams: error rates, heavy-hitter customers in the logs, and sequence gaps on the bus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    expr,
    length,
    lit,
    shiftright,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import utc_month
from tillhouse.operators.upsert import upsert_aggregates, upsert
from tillhouse.plans import errors
from tillhouse.plans.silver import WINDOW_DATE_COLUMN, window_date
from tillhouse.sources import bus
from tillhouse.sources.datasets import stream_table
from tillhouse.storage.lakehouse import OPERATIONS, Lakehouse
from tillhouse.storage.table import MicroBatch, ChangeType
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    await_streams,
    start_stream,
)

LOG_LINE_COUNTS = (OPERATIONS, "log_tallies")
ERROR_RATES = (OPERATIONS, "error_rates")
FREQUENT_CUSTOMERS = (OPERATIONS, "frequent_customers")
BUS_SEQUENCES = (OPERATIONS, "bus_sequences")

# The heavy-hitter threshold and the maximum undercount per customer, both as fractions of all log rows.
HEAVY_HITTER_THRESHOLD = 0.005
COUNT_ERROR_BOUND = 0.0005

_SEQUENCE_MEASURES = {
    "messages": F.sum,
    "first_sequence": F.min,
    "last_sequence": F.max,
    "last_enqueued_at": F.max,
    "body_bytes": F.sum,
}


def start_error_rates(
    lake: Lakehouse, logs: DataFrame, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the error rate, affected customer count and alert flag for each 30-minute window.

    Distinct counts are not additive across micro-batches, so log lines are counted per window and affected
    customer. Rates are then recomputed from those counts for the days that a micro-batch updates.
    """
    log_lines = logs.select("customer_id", "log_status", "event_time")
    counts = lake.table(*LOG_LINE_COUNTS).create_if_absent(
        _build_log_counts(log_lines).schema, WINDOW_DATE_COLUMN
    )
    rates = lake.table(*ERROR_RATES).create_if_absent(
        _build_error_rates(counts.read(())).schema, "window_month"
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        upsert_aggregates(
            counts,
            _build_log_counts(batch_df),
            dict.fromkeys(errors.LINE_COUNT_COLUMNS, F.sum),
            batch,
        )
        updated_counts = counts.read(counts.snapshot().last_batch_partitions)
        upsert(
            rates,
            _build_error_rates(updated_counts),
            ["window_start"],
            batch,
            check_keys=False,
        )

    return start_stream(
        lake,
        "error_rates",
        log_lines,
        write_batch,
        [counts, rates],
        schedule,
        rewrites=True,
    )


def start_frequent_customers(
    lake: Lakehouse, logs: DataFrame, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the frequency summary for ``heavy_customers`` using lossy counting (Manku and Motwani, 2002).

    After each micro-batch, customers whose count cannot exceed ``COUNT_ERROR_BOUND`` of all rows are pruned.
    A customer who reappears may be undercounted by that many rows, recorded as ``missed_rows``. The summary stays at
    a few thousand rows regardless of customer cardinality. A sentinel row with a null customer always holds the total.
    """
    customers = logs.select("customer_id").dropna()
    total_row_sql = (
        "SELECT bigint(NULL) AS customer_id, 0L AS counted_rows, 0L AS missed_rows"
    )
    schema_template = lake.spark.sql(f"{total_row_sql}, 0L AS total_rows")
    table = lake.table(*FREQUENT_CUSTOMERS).create_if_absent(schema_template.schema)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        snapshot = table.snapshot()
        existing = table.scan(snapshot, snapshot.folders)
        previous_total = (
            existing.agg(F.max("total_rows")).first()[0] if snapshot.folders else 0
        )
        total = previous_total + batch_df.count()
        incoming = batch_df.withColumns(
            {
                "counted_rows": lit(1),
                "missed_rows": lit(int(COUNT_ERROR_BOUND * previous_total)),
            }
        )
        summary = (
            existing.drop("total_rows")
            .unionByName(incoming)
            .groupBy("customer_id")
            .agg(
                F.sum("counted_rows").alias("counted_rows"),
                F.min("missed_rows").alias("missed_rows"),
            )
            .filter(
                col("counted_rows") + col("missed_rows")
                > int(COUNT_ERROR_BOUND * total)
            )
            .unionByName(lake.spark.sql(total_row_sql))
            .withColumn("total_rows", lit(total).cast("bigint"))
        )
        table.commit(
            snapshot,
            ChangeType.REWRITE,
            summary.repartition(1),
            replaces=snapshot.folders,
            batch=batch,
        )

    return start_stream(
        lake, "frequent_customers", customers, write_batch, [table], schedule
    )


def heavy_customers(summary: DataFrame) -> DataFrame:
    """Return all customers with at least ``HEAVY_HITTER_THRESHOLD`` of the rows.

    False positives are at most ``COUNT_ERROR_BOUND`` below the threshold.
    """
    is_heavy_hitter = col("counted_rows") >= (
        HEAVY_HITTER_THRESHOLD - COUNT_ERROR_BOUND
    ) * col("total_rows")
    heavy_hitters = summary.filter(col("customer_id").isNotNull() & is_heavy_hitter)
    return heavy_hitters.select(
        "customer_id", col("counted_rows").alias("estimated_rows"), "total_rows"
    )


def start_bus_sequences(
    lake: Lakehouse, messages: DataFrame, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Track received sequence numbers for ``partition_progress``, as one 64-bit bitmap per row."""
    bitmaps = messages.select(
        "bus_partition",
        shiftright("sequence_number", 6).alias("block"),
        expr("shiftleft(1L, int(sequence_number & 63))").alias("seen"),
        lit(1).cast("bigint").alias("messages"),
        col("sequence_number").alias("first_sequence"),
        col("sequence_number").alias("last_sequence"),
        col("enqueued_at").alias("last_enqueued_at"),
        coalesce(length("body"), lit(0)).cast("bigint").alias("body_bytes"),
    )
    table = lake.table(*BUS_SEQUENCES).create_if_absent(bitmaps.schema)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table.append(_aggregate_sequence_blocks(batch_df), batch)

    return start_stream(lake, "bus_sequences", bitmaps, write_batch, [table], schedule)


def partition_progress(sequences: DataFrame) -> DataFrame:
    """Return the message volume, read position and count of missing sequence numbers for each bus partition."""
    partition_stats = (
        _aggregate_sequence_blocks(sequences)
        .groupBy("bus_partition")
        .agg(
            F.sum(bit_count("seen")).alias("seen"),
            *(agg_fn(name).alias(name) for name, agg_fn in _SEQUENCE_MEASURES.items()),
        )
    )
    return partition_stats.selectExpr(
        "bus_partition",
        "messages",
        "first_sequence",
        "last_sequence",
        "last_sequence - first_sequence - (seen - 1) AS missing_sequences",
        "last_enqueued_at",
        "body_bytes",
    )


def stream_error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the server logs and return the error rate per 30-minute window, flagging high rates."""
    lake = Lakehouse.scratch(spark)
    await_streams(start_error_rates(lake, stream_table(spark, data_dir, "raw_logs")))
    return lake.table(*ERROR_RATES).read().drop("window_month")


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the server logs and return the heavy-hitter customers, which are hot keys in per-customer jobs."""
    lake = Lakehouse.scratch(spark)
    await_streams(
        start_frequent_customers(lake, stream_table(spark, data_dir, "raw_logs"))
    )
    return heavy_customers(lake.table(*FREQUENT_CUSTOMERS).read())


def bus_partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bus and report each partition's read position and missing message count."""
    lake = Lakehouse.scratch(spark)
    await_streams(
        start_bus_sequences(lake, bus.read_captured_messages(spark, data_dir))
    )
    return partition_progress(lake.table(*BUS_SEQUENCES).read())


def _build_log_counts(log_lines: DataFrame) -> DataFrame:
    return errors.count_log_lines(log_lines).select("*", window_date())


def _build_error_rates(log_counts: DataFrame) -> DataFrame:
    return errors.compute_error_rates(log_counts).withColumn(
        "window_month", utc_month("window_start")
    )


def _aggregate_sequence_blocks(bitmaps: DataFrame) -> DataFrame:
    measures = {"seen": bit_or, **_SEQUENCE_MEASURES}
    return bitmaps.groupBy("bus_partition", "block").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in measures.items())
    )


PARTITION_PROGRESS_SQL = """
SELECT bus_partition, count(*) AS messages, min(sequence_number) AS first_sequence,
       max(sequence_number) AS last_sequence,
       last_sequence - first_sequence + 1 - count(DISTINCT sequence_number) AS missing_sequences,
       max(enqueued_at) AS last_enqueued_at, coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes
FROM bus_messages GROUP BY bus_partition
"""
LOG_ROWS_PER_CUSTOMER_SQL = """
SELECT customer_id, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM raw_logs WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
