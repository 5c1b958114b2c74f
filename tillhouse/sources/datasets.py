"""Input table schemas and readers. A dataset is a folder with one ``<name>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.events import FEEDS, Feed
from tillhouse.storage.files import FileStore, escape_glob

_TRANSACTION_FIELDS = """
    customer_id bigint, customer_email string, customer_first_name string, customer_last_name string,
    transaction_id bigint, amount {amount}, last_transaction_date date, transaction_type string,
    event_time timestamp"""
_STORED_TRANSACTION_SCHEMA = _TRANSACTION_FIELDS.format(amount="float")
_OUTBOX_PURCHASE_SCHEMA = _TRANSACTION_FIELDS.format(amount="double")

SCHEMAS = {
    "bus_messages": """
        message_id bigint, bus_partition int, sequence_number bigint, enqueued_at timestamp,
        partition_key string, body binary""",
    "raw_transactions": f"{_STORED_TRANSACTION_SCHEMA}, landed_at timestamp",
    "raw_logs": """
        customer_id bigint, customer_email string, log_id bigint, log_status string, log_message string,
        log_date date, event_time timestamp, landed_at timestamp""",
    "raw_posts": """
        customer_id bigint, customer_email string, pseudonym string, post_id bigint, post_content string,
        post_date date, transaction_type string, event_time timestamp, landed_at timestamp""",
    "transaction_updates": f"change_id bigint, {_STORED_TRANSACTION_SCHEMA}, landed_at timestamp",
    "outbox_records": f"""
        record_id bigint,
        purchase struct<{_OUTBOX_PURCHASE_SCHEMA}>,
        log_entry struct<log_id bigint, log_status string, log_message string, log_date date>,
        post struct<
            post_id bigint, customer_email string, post_content string, post_date date, pseudonym string>""",
    "labeled_posts": "label_id bigint, post_content string, sentiment string, held_out boolean",
    "stored_silver_transactions": """
        row_id bigint, customer_id bigint, customer_email string, customer_first_name string,
        customer_last_name string, last_transaction_date date, window_start timestamp, total_amount double,
        transaction_count bigint""",
    "recent_transactions": f"{_STORED_TRANSACTION_SCHEMA}, landed_at timestamp",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream an input table's existing files, then new files as they arrive.

    All pending files form one micro-batch. Files are not read in a meaningful order, so smaller batches would
    make an upsert repeatedly rewrite the same date partitions.
    """
    return stream_files(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


def read_history(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Read the bronze history of each feed."""
    return {feed: read_table(spark, data_dir, f"raw_{feed.name}") for feed in FEEDS}


def stream_history(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Stream the bronze history of each feed."""
    return {feed: stream_table(spark, data_dir, f"raw_{feed.name}") for feed in FEEDS}


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream a folder or a single file. ``options`` are passed to Spark's file source."""
    if FileStore(spark, path).root_is_file():
        # Spark requires a literal streaming path to be a folder, but a glob pattern may match a file.
        path = f"{escape_glob(path[:-1])}[{path[-1]}]"
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(path)
    )
