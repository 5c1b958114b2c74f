"""Speed layer: decode and preview bus messages, quarantine invalid ones, and remove duplicates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    length,
    lit,
    row_number,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.events import EVENT_COLUMNS, EVENT_FIELDS, FEEDS
from tillhouse.functions.times import utc_date
from tillhouse.functions.wire import DECODED_MESSAGES_SQL, decode
from tillhouse.plans.publishing import WIDE_EVENTS_SQL, publish_to_folder
from tillhouse.sources import bus
from tillhouse.sources.datasets import read_table
from tillhouse.sources.replay import split_by_arrival
from tillhouse.storage.lakehouse import BRONZE, OPERATIONS, Lakehouse
from tillhouse.storage.scratch import cached
from tillhouse.storage.table import MicroBatch, ChangeType, collect_partitions
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    await_streams,
    start_stream,
)

QUARANTINE = (BRONZE, "quarantine")
ACCEPTED_EVENTS = (BRONZE, "accepted_events")
UNIQUE_MESSAGES = (BRONZE, "unique_messages")
LIVE_PREVIEW = (OPERATIONS, "live_preview")

SUMMARY_FIELDS = ("customer_id", "transaction_id", "amount", "event_time")


def save_events(
    lake: Lakehouse, messages: DataFrame, *envelope_columns: str
) -> DataFrame:
    """Decode the available messages into the plain Parquet folder ``events`` and return its full contents.

    The ``envelope_columns`` are preserved. Subsequent calls resume from the checkpoint.
    """
    events = decode(messages).select(*envelope_columns, *EVENT_COLUMNS)
    output_path = lake.folder("events")
    writer = events.writeStream.format("parquet").trigger(availableNow=True)
    await_streams(
        writer.start(
            output_path, checkpointLocation=lake.folder("checkpoints", "events")
        )
    )
    return lake.spark.read.schema(events.schema).parquet(output_path)


def start_quarantine(
    lake: Lakehouse, messages: DataFrame, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Write valid messages as accepted events, and quarantine those that cannot reach gold with their raw bodies."""
    rejection_reason = (
        when(col("body").isNull() | (col("body_bytes") == 0), "empty")
        .when(~col("well_formed"), "malformed")
        .when(
            coalesce("customer_id", *(feed.record_id for feed in FEEDS)).isNull(),
            "no_ids",
        )
        .when(col("customer_id").isNull(), "no_customer")
        .when(col("event_time").isNull(), "no_time")
    )
    is_rejected = col("reason").isNotNull()
    classified_messages = (
        decode(messages.select("message_id", "enqueued_at", "body"))
        .withColumns(
            {
                "body_bytes": length("body").cast("bigint"),
                "bus_date": utc_date("enqueued_at"),
            }
        )
        .withColumn("reason", rejection_reason)
        .withColumn("body", when(is_rejected, col("body")))
    )

    def split_by_validity(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        envelope_columns = ("message_id", "enqueued_at", "bus_date")
        return (
            df.filter(is_rejected).select(
                *envelope_columns, "reason", "body_bytes", "body"
            ),
            df.filter(~is_rejected).select(
                *envelope_columns, *EVENT_COLUMNS, lit(False).alias("recovered")
            ),
        )

    tables = [
        lake.table(*name).create_if_absent(output_df.schema, "bus_date")
        for name, output_df in zip(
            (QUARANTINE, ACCEPTED_EVENTS),
            split_by_validity(classified_messages),
            strict=True,
        )
    ]

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            for table, output_df in zip(
                tables, split_by_validity(batch_df), strict=True
            ):
                table.append(output_df, batch)

    return start_stream(
        lake, "quarantine", classified_messages, write_batch, tables, schedule
    )


def start_deduplication(
    lake: Lakehouse, messages: DataFrame, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate messages by body into a table that can replace the bus as a streaming source.

    The message with the lowest ``(enqueued_at, message_id)`` is kept, regardless of micro-batch: a late-arriving
    earlier copy replaces the stored row without being re-emitted on the table's stream. Duplicates are detected by
    the SHA-256 of the body, with no time limit and no state other than the table. Identical bodies have identical
    event times, so each micro-batch is compared only with the digests in its own ``event_date`` partitions.
    """
    hashed_messages = (
        decode(messages.filter(col("body").isNotNull()), SUMMARY_FIELDS)
        .withColumns(
            {"digest": unhex(sha2("body", 256)), "event_date": utc_date("event_time")}
        )
        .drop("well_formed")
    )
    table = lake.table(*UNIQUE_MESSAGES).create_if_absent(
        hashed_messages.schema, "event_date"
    )
    sort_key = struct("enqueued_at", "message_id")
    arrival_rank = row_number().over(
        Window.partitionBy("digest").orderBy("enqueued_at", "message_id")
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        deduplicated = (
            batch_df.withColumn("arrival", arrival_rank)
            .filter("arrival = 1")
            .drop("arrival")
        )
        if not table.snapshot().folders:
            table.append(deduplicated, batch)
            return
        with cached(deduplicated):
            existing = table.read(
                collect_partitions(deduplicated, "event_date")
            ).select("digest", sort_key.alias("stored_place"))
            with cached(deduplicated.join(existing, "digest", "left")) as joined:
                updates = joined.filter(sort_key < col("stored_place")).drop(
                    "stored_place"
                )
                if days := collect_partitions(updates, "event_date"):
                    table.overwrite(
                        table.read(days)
                        .join(updates, "digest", "left_anti")
                        .unionByName(updates),
                        days,
                    )
                table.append(
                    joined.filter("stored_place IS NULL").drop("stored_place"), batch
                )

    return start_stream(
        lake, "unique_messages", hashed_messages, write_batch, [table], schedule
    )


def start_preview(
    lake: Lakehouse,
    messages: DataFrame,
    size: int = 100,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table of the latest ``size`` messages for ``preview``. Each task emits only its local top N."""
    envelopes = messages.select("message_id", "enqueued_at", "body")
    table = lake.table(*LIVE_PREVIEW).create_if_absent(envelopes.schema)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        snapshot = table.snapshot()
        candidates = table.scan(snapshot, snapshot.folders).unionByName(batch_df)
        latest_messages = candidates.orderBy(
            desc("enqueued_at"), desc("message_id")
        ).limit(size)
        table.commit(
            snapshot,
            ChangeType.REWRITE,
            latest_messages,
            replaces=snapshot.folders,
            batch=batch,
        )

    return start_stream(lake, "live_preview", envelopes, write_batch, [table], schedule)


def preview(newest: DataFrame) -> DataFrame:
    """Return the latest bus events, decoding only the messages retained for the preview."""
    return decode(newest).select("message_id", "enqueued_at", *EVENT_COLUMNS)


def stream_decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bus into flat, typed events: one row per message, even if its body is malformed."""
    return save_events(
        Lakehouse.scratch(spark),
        bus.read_captured_messages(spark, data_dir),
        "message_id",
    )


def stream_landing_files(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Publish the whole outbox to a landing folder in several ``deliveries``, ingesting after each."""
    lake = Lakehouse.scratch(spark)
    outbox = read_table(spark, data_dir, "outbox_records")
    landing_path = lake.folder("landing")
    for delivery in split_by_arrival(outbox, "record_id", deliveries):
        publish_to_folder(delivery, landing_path)
        events = save_events(lake, bus.from_json_lines(spark, landing_path))
    return events


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the bus stream and return the quarantined messages with their rejection reasons."""
    lake = Lakehouse.scratch(spark)
    await_streams(start_quarantine(lake, bus.read_captured_messages(spark, data_dir)))
    return lake.table(*QUARANTINE).read().select("message_id", "reason", "body_bytes")


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bus, remove duplicates caused by producer retries, and return the unique messages."""
    lake = Lakehouse.scratch(spark)
    await_streams(
        start_deduplication(lake, bus.read_captured_messages(spark, data_dir))
    )
    return (
        lake.table(*UNIQUE_MESSAGES)
        .read()
        .select("message_id", "enqueued_at", *SUMMARY_FIELDS)
    )


def stream_live_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bus into a live view of its latest 100 events and return the view."""
    lake = Lakehouse.scratch(spark)
    await_streams(start_preview(lake, bus.read_captured_messages(spark, data_dir)))
    return preview(lake.table(*LIVE_PREVIEW).read())


DECODED_EVENTS_SQL = (
    f"SELECT message_id, {', '.join(EVENT_COLUMNS)} FROM ({DECODED_MESSAGES_SQL})"
)
_CAST_FIELDS_SQL = ", ".join(
    f"TRY_CAST({f.name} AS {f.data_type}) AS {f.name}" for f in EVENT_FIELDS[:-1]
)
LANDED_EVENTS_SQL = f"SELECT {_CAST_FIELDS_SQL}, event_time FROM ({WIDE_EVENTS_SQL})"
QUARANTINE_SQL = f"""
SELECT message_id,
       CASE WHEN coalesce(octet_length(body), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN coalesce(customer_id, transaction_id, log_id, post_id) IS NULL THEN 'no_ids'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN event_time IS NULL THEN 'no_time' END AS reason,
       octet_length(body) AS body_bytes
FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""
UNIQUE_MESSAGES_SQL = f"""
SELECT message_id, enqueued_at, {", ".join(SUMMARY_FIELDS)}
FROM ({DECODED_MESSAGES_SQL}) WHERE body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY body ORDER BY enqueued_at, message_id) = 1
"""
LIVE_PREVIEW_SQL = f"""
SELECT message_id, enqueued_at, {", ".join(EVENT_COLUMNS)}
FROM ({DECODED_MESSAGES_SQL}) ORDER BY enqueued_at DESC, message_id DESC LIMIT 100
"""
