"""Producer side: convert outbox records into events and JSON messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from tillhouse.events import EVENT_COLUMNS
from tillhouse.functions.times import utc_date, utc_iso
from tillhouse.functions.wire import encode, merge_json_objects
from tillhouse.operators.records import get_field_groups, merge_struct_fields
from tillhouse.sources.datasets import read_table
from tillhouse.storage.scratch import new_scratch_path

# Struct columns of an outbox row. If field names collide, the later struct takes precedence.
RECORD_COLUMNS = ("purchase", "log_entry", "post")


def flatten_outbox(outbox: DataFrame) -> DataFrame:
    """Flatten each outbox row into one event with 17 fields, leaving the values unchanged."""
    fields = merge_struct_fields(outbox, RECORD_COLUMNS)
    return outbox.select(
        "record_id", *(fields[name].alias(name) for name in EVENT_COLUMNS)
    )


def messages(outbox: DataFrame) -> DataFrame:
    """Serialize each outbox row to a JSON ``body`` with its ``key_count``. A null struct adds no keys."""
    field_groups = get_field_groups(outbox, RECORD_COLUMNS)
    return outbox.select(
        "record_id",
        sum(
            when(is_present, len(fields)).otherwise(0)
            for is_present, fields in field_groups
        ).alias("key_count"),
        merge_json_objects(
            when(is_present, encode(fields)) for is_present, fields in field_groups
        ).alias("body"),
    )


def publish_to_folder(outbox: DataFrame, folder: str, **options: str) -> None:
    """Append outbox messages to a folder as JSON Lines files. ``options`` are passed to Spark's text writer."""
    messages(outbox).select("body").write.mode("append").options(**options).text(folder)


def publish_to_kafka(outbox: DataFrame, topic: str, **options: str) -> None:
    """Publish outbox messages to a topic. Requires Spark's Kafka connector and bootstrap servers in ``options``."""
    records = messages(outbox).select(col("body").alias("value"))
    records.write.format("kafka").options(**options, topic=topic).save()


SINKS = {"json-lines": publish_to_folder, "kafka": publish_to_kafka}

# The fixed prefix and suffix that producers add to a customer's name to form a pseudonym.
PSEUDONYM_AFFIXES = ("Lolo", "Umami85")


def derive_purchase_fields(outbox: DataFrame) -> DataFrame:
    """Derive event fields from each purchase. A derived field is null if any of its inputs is null."""
    purchases = outbox.filter(col("purchase").isNotNull()).select(
        "record_id", "purchase.*"
    )
    prefix, suffix = map(lit, PSEUDONYM_AFFIXES)
    return purchases.select(
        "record_id",
        F.round("amount", 2).alias("amount"),
        utc_iso("event_time").alias("event_iso"),
        utc_date("event_time").alias("event_date"),
        concat(lit("Processed transaction "), "transaction_id").alias("log_message"),
        concat(
            prefix, "customer_first_name", lit("_"), "customer_last_name", suffix
        ).alias("pseudonym"),
        col("last_transaction_date").alias("log_date"),
        col("last_transaction_date").alias("post_date"),
    )


def merge_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the purchase, log and post of each outbox row into one wide event."""
    return flatten_outbox(read_table(spark, data_dir, "outbox_records"))


def publish_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each outbox row to a folder as one line of JSON, and return the messages."""
    outbox = read_table(spark, data_dir, "outbox_records")
    publish_to_folder(outbox, new_scratch_path(spark, "messages"))
    return messages(outbox)


def derive_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the amount rounded to cents, ISO timestamp, log message, pseudonym and dates of each purchase."""
    return derive_purchase_fields(read_table(spark, data_dir, "outbox_records"))


WIDE_EVENTS_SQL = """
SELECT record_id, purchase.transaction_id, purchase.customer_id,
       if(post IS NULL, purchase.customer_email, post.customer_email) AS customer_email,
       purchase.customer_first_name, purchase.customer_last_name, purchase.amount,
       purchase.last_transaction_date, purchase.transaction_type,
       log_entry.log_id, log_entry.log_status, log_entry.log_message, log_entry.log_date,
       post.post_id, post.pseudonym, post.post_content, post.post_date, purchase.event_time
FROM outbox_records
"""
DERIVED_FIELDS_SQL = """
SELECT record_id, round(amount::DECIMAL(38, 10), 2)::DOUBLE AS amount,
       replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS event_iso,
       event_time::DATE AS event_date, 'Processed transaction ' || transaction_id AS log_message,
       'Lolo' || customer_first_name || '_' || customer_last_name || 'Umami85' AS pseudonym,
       last_transaction_date AS log_date, last_transaction_date AS post_date
FROM (SELECT record_id, purchase.* FROM outbox_records WHERE purchase IS NOT NULL)
"""
