"""Message bus sources and file-based substitutes. Each returns a stream with a binary ``body`` column.

Backlogs are processed in micro-batches sized to the cluster, so each batch fits in the executors' caches
and an interruption loses little work. A source's own rate limit options override the default size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from tillhouse.session import estimate_task_slots
from tillhouse.sources.datasets import SCHEMAS, stream_files, table_path

# Micro-batch size limits per task slot.
_BATCH_BYTES_PER_TASK = 128 * 1024 * 1024
_BATCH_MESSAGES_PER_TASK = 1_000_000

# A Kafka message id stores the offset in this many low bits and the partition in the bits above.
_OFFSET_BITS = 48


def from_capture(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream bus messages captured as Parquet, including their envelopes."""
    return stream_files(
        spark, path, SCHEMAS["bus_messages"], **_with_batch_size(spark, options)
    )


def read_captured_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's captured bus messages."""
    return from_capture(spark, table_path(data_dir, "bus_messages"))


def from_json_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream a folder of files with one message per line. These messages have no envelope."""
    lines_df = stream_files(
        spark, path, "value string", "text", **_with_batch_size(spark, options)
    )
    return lines_df.select(col("value").cast("binary").alias("body"))


def from_kafka(spark: SparkSession, topic: str, **options: str) -> DataFrame:
    """Stream a topic from any Kafka-compatible bus. Requires Spark's Kafka connector.

    ``options`` specify the servers and credentials. Kafka partitions are split into more tasks than there are
    cores to handle skew: a high-volume customer's partition can hold much of a micro-batch.
    """
    defaults = {
        "startingOffsets": "earliest",
        "minPartitions": 2 * estimate_task_slots(spark),
        "maxOffsetsPerTrigger": _BATCH_MESSAGES_PER_TASK * estimate_task_slots(spark),
    }
    reader = spark.readStream.format("kafka").options(
        **{**defaults, **options, "subscribe": topic}
    )
    return normalize_kafka_records(reader.load())


def normalize_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka records to the captured message schema."""
    partition_bits = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
    return kafka_df.select(
        (partition_bits + col("offset")).alias("message_id"),
        col("partition").alias("bus_partition"),
        col("offset").alias("sequence_number"),
        col("timestamp").alias("enqueued_at"),
        col("key").cast("string").alias("partition_key"),
        col("value").alias("body"),
    )


def _with_batch_size(spark: SparkSession, options: dict[str, str]) -> dict[str, str]:
    if any(
        name.lower() in ("maxbytespertrigger", "maxfilespertrigger") for name in options
    ):
        return options
    return {
        "maxBytesPerTrigger": str(_BATCH_BYTES_PER_TASK * estimate_task_slots(spark)),
        **options,
    }


SOURCES = {"capture": from_capture, "json-lines": from_json_lines, "kafka": from_kafka}
