"""The serving layer: lookups, summaries and exports that read stored tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col

from tillhouse.events import POSTS, TRANSACTIONS, WIRE_KEYS
from tillhouse.functions.wire import to_json_line
from tillhouse.plans import gold, silver
from tillhouse.plans.layers import store_bronze, store_silver
from tillhouse.sources.datasets import read_history, read_table
from tillhouse.storage import catalog
from tillhouse.storage.lakehouse import BRONZE, Lakehouse
from tillhouse.storage.table import Table


def aggregate_by_customer(gold_df: DataFrame) -> DataFrame:
    """Return one row per customer with the maximum of each attribute and the sum of each measure."""
    return gold_df.groupBy("customer_id").agg(
        *(F.max(name).alias(name) for name in gold.ATTRIBUTES),
        *(F.sum(name).alias(name) for name in gold.MEASURES),
    )


def get_customer_example_values(gold_df: DataFrame) -> DataFrame:
    """Return one row per customer with an arbitrary value for each column, non-null where one exists."""
    columns = (*gold.ATTRIBUTES, *gold.MEASURES)
    return gold_df.groupBy("customer_id").agg(
        *(any_value(name, True).alias(name) for name in columns)
    )


def filter_by_customer(gold_df: DataFrame, customer_id: int) -> DataFrame:
    """Return one customer's gold rows. Files are sorted by customer, so the scan skips most of each file."""
    return gold_df.filter(col("customer_id") == customer_id).select(
        *gold.SERVING_COLUMNS
    )


def read_date_range(table: Table, first: date, last: date) -> DataFrame:
    """Read a catalog table from ``first`` to ``last`` inclusive, pruning all other partitions."""
    return table.spark.table(table.name).filter(
        col(table.snapshot().partition_by).between(first, last)
    )


def with_json_document(gold_df: DataFrame) -> DataFrame:
    """Add a ``document`` column with each gold row serialized as a JSON line, using the producers' key names."""
    document = to_json_line(
        {WIRE_KEYS.get(name, name): col(name) for name in gold.SERVING_COLUMNS}
    )
    return gold_df.select(*gold.SERVING_COLUMNS, document.alias("document"))


def export_documents(gold_df: DataFrame, output_path: str) -> None:
    """Write all gold rows to a new folder as JSON lines."""
    with_json_document(gold_df).select("document").write.text(output_path)


def serve_gold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the gold table, then read it through the catalog."""
    table = _build_gold_table(spark, data_dir)
    catalog.register(table, whole_partitions=True)
    return spark.table(table.name).select(*gold.SERVING_COLUMNS)


def serve_silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the silver transactions table, then read it through the catalog."""
    transactions_df = read_table(spark, data_dir, "raw_transactions")
    table = store_silver(Lakehouse.scratch(spark), TRANSACTIONS, transactions_df)
    catalog.register(table, whole_partitions=True)
    return spark.table(table.name).drop(*silver.METADATA_COLUMNS)


def serve_customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table and return one summary row per customer."""
    return aggregate_by_customer(_build_gold_table(spark, data_dir).read())


def serve_customer_any_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table and return example values for each customer as a data preview."""
    return get_customer_example_values(_build_gold_table(spark, data_dir).read())


def serve_gold_customer(
    spark: SparkSession, data_dir: str, customer_id: int = 29
) -> DataFrame:
    """Write the full gold table and return the rows for ``customer_id``."""
    return filter_by_customer(_build_gold_table(spark, data_dir).read(), customer_id)


def serve_gold_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table, export it as JSON lines and return each row with its document."""
    lake = Lakehouse.scratch(spark)
    gold_df = gold.store(
        lake, silver.aggregate_all(read_history(spark, data_dir))
    ).read()
    export_documents(gold_df, lake.folder("exports", gold.ENRICHED))
    return with_json_document(gold_df)


def serve_transactions_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 11, 14),
    last: date = date(2024, 1, 14),
) -> DataFrame:
    """Write and register bronze transactions partitioned by business date, then read ``first`` to ``last``."""
    table = store_bronze(
        Lakehouse.scratch(spark),
        TRANSACTIONS,
        read_table(spark, data_dir, "raw_transactions"),
    )
    catalog.register(table)
    return read_date_range(table, first, last).select(*TRANSACTIONS.columns)


def serve_bronze_posts(
    spark: SparkSession,
    data_dir: str,
    registered_at: datetime = datetime(2024, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Read a plain Parquet folder of posts through the catalog, including rows appended after registration."""
    lake = Lakehouse.scratch(spark)
    posts_df = read_table(spark, data_dir, "raw_posts")
    path = lake.folder(BRONZE, POSTS.name)
    table_name = f"{lake.schema(BRONZE)}.{POSTS.name}"
    before_registration = col("landed_at") < registered_at
    for batch_filter in (before_registration, ~before_registration):
        batch_df = (
            posts_df.filter(batch_filter)
            .select(*POSTS.columns)
            .hint("rebalance", POSTS.business_date)
        )
        batch_df.write.mode("append").partitionBy(POSTS.business_date).parquet(path)
        catalog.register_folder(
            spark, table_name, path, batch_df.schema, POSTS.business_date
        )
    return spark.table(table_name).select(*POSTS.columns)


def _build_gold_table(spark: SparkSession, data_dir: str) -> Table:
    return gold.store(
        Lakehouse.scratch(spark), silver.aggregate_all(read_history(spark, data_dir))
    )


CUSTOMER_ROLLUP_SQL = f"""
SELECT customer_id, max(customer_email) AS customer_email, max(customer_first_name) AS customer_first_name,
       max(customer_last_name) AS customer_last_name, max(last_transaction_date) AS last_transaction_date,
       sum(total_amount) AS total_amount, sum(transaction_count)::BIGINT AS transaction_count,
       sum(log_count)::BIGINT AS log_count, sum(post_count)::BIGINT AS post_count
FROM ({gold.GOLD_SQL}) GROUP BY customer_id
"""
GOLD_CUSTOMER_SQL = f"SELECT * FROM ({gold.GOLD_SQL}) WHERE customer_id = 29"
TRANSACTIONS_DATE_RANGE_SQL = """
SELECT * EXCLUDE (landed_at) FROM raw_transactions
WHERE last_transaction_date BETWEEN DATE '2023-11-14' AND DATE '2024-01-14'
"""
BRONZE_POSTS_SQL = "SELECT * EXCLUDE (landed_at) FROM raw_posts"
