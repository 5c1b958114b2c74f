"""Bootstrap a lakehouse from historical data and report on its catalog and storage."""

from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial, reduce
from itertools import chain
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    inline,
    lit,
    struct,
)

from tillhouse.events import FEEDS, Feed
from tillhouse.plans import gold, silver
from tillhouse.session import run_concurrently
from tillhouse.sources.datasets import read_history
from tillhouse.storage import catalog
from tillhouse.storage.lakehouse import BRONZE, GOLD, LAYERS, SILVER, Lakehouse
from tillhouse.storage.table import Table

PUBLISHED = "published"
MEDALLION_TABLES = (
    *((layer, feed.name) for layer in (BRONZE, SILVER) for feed in FEEDS),
    (GOLD, gold.ENRICHED),
)


def store_bronze(lake: Lakehouse, feed: Feed, rows: DataFrame) -> Table:
    """Create or replace a feed's bronze table, partitioned by its business date."""
    return lake.store(
        BRONZE, feed.name, rows.select(*feed.bronze_columns), feed.business_date
    )


def read_bronze(lake: Lakehouse) -> dict[Feed, DataFrame]:
    """Read each feed's bronze table. The result can be passed to any report that accepts historical data."""
    return {feed: lake.table(BRONZE, feed.name).read() for feed in FEEDS}


def store_silver(lake: Lakehouse, feed: Feed, rows: DataFrame) -> Table:
    """Create or replace a feed's silver table from bronze rows."""
    return lake.store(
        SILVER,
        feed.name,
        silver.aggregate_changed_groups(rows, feed),
        silver.WINDOW_DATE_COLUMN,
    )


def set_up_lakehouse(
    lake: Lakehouse, history: Mapping[Feed, DataFrame], with_gold: bool = True
) -> dict[tuple[str, str], Table]:
    """Create the layer schemas, then load, register and return the tables.

    Loaded tables are left unchanged, so a rerun only completes an interrupted run. The pipeline's streams can
    continue from this state. Raises ``ValueError`` if they have already run, since history must be loaded first.
    """
    for table in (lake.table(*name) for name in MEDALLION_TABLES):
        if table.exists() and table.snapshot().last_batch:
            raise ValueError(
                f"{table.name} is fed by a stream; load the history into a new lakehouse"
            )
    for layer in LAYERS:
        catalog.create_schema(lake.spark, lake.schema(layer), lake.folder(layer))
    if missing := {lake.schema(layer).lower() for layer in LAYERS} - set(
        catalog.list_schemas(lake.spark)
    ):
        raise RuntimeError(f"The catalog does not list the schemas {sorted(missing)}")

    def load_and_register(layer: str, name: str, load: Callable[[], Table]) -> Table:
        table = lake.table(layer, name)
        table = table if table.is_written() else load()
        catalog.register(table, whole_partitions=layer != BRONZE)
        return table

    def load_feeds(
        layer: str, store: Callable[[Lakehouse, Feed, DataFrame], Table]
    ) -> list[Table]:
        return run_concurrently(
            lake.spark,
            lambda f: load_and_register(
                layer, f.name, partial(store, lake, f, history[f])
            ),
            FEEDS,
        )

    def load_silver_and_gold() -> list[Table]:
        tables = load_feeds(SILVER, store_silver)
        return (
            [
                *tables,
                load_and_register(GOLD, gold.ENRICHED, partial(gold.refresh, lake)),
            ]
            if with_gold
            else tables
        )

    load_tasks = [partial(load_feeds, BRONZE, store_bronze), load_silver_and_gold]
    return dict(
        zip(
            MEDALLION_TABLES,
            chain(*run_concurrently(lake.spark, call, load_tasks)),
            strict=False,
        )
    )


def publish_views(lake: Lakehouse) -> dict[tuple[str, str], str]:
    """Create a view without metadata columns for each of the seven registered tables and return the view names."""
    view_columns = {(BRONZE, feed.name): feed.columns for feed in FEEDS}
    view_columns |= {
        (SILVER, f.name): (
            *silver.get_group_columns(f),
            "window_end",
            *silver.measures(f),
        )
        for f in FEEDS
    }
    view_columns[GOLD, gold.ENRICHED] = gold.SERVING_COLUMNS
    catalog.create_schema(lake.spark, lake.schema(PUBLISHED), lake.folder(PUBLISHED))
    views = {
        (layer, name): f"{lake.schema(PUBLISHED)}.{layer}_{name}"
        for layer, name in view_columns
    }
    for table, columns in view_columns.items():
        catalog.create_view(lake.spark, views[table], lake.table(*table).name, columns)
    return views


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return row, null and distinct counts per column. The distinct count is null for floating-point columns."""

    def build_column_stats(name: str, data_type: str) -> Column:
        distinct = (
            lit(None).cast("bigint")
            if data_type in ("float", "double")
            else count_distinct(name)
        )
        counts = {
            "row_count": count("*"),
            "null_count": count("*") - count(name),
            "distinct_count": distinct,
        }
        return struct(lit(name).alias("column_name"), *silver.alias_expressions(counts))

    return rows.agg(
        array(*(build_column_stats(*column) for column in rows.dtypes)).alias("columns")
    ).select(inline("columns"))


def list_catalog_entries(
    spark: SparkSession, entries: Iterable[catalog.CatalogEntry]
) -> DataFrame:
    """Return one row per catalog entry, with the row count from querying the table by name."""

    def summarize_entry(entry: catalog.CatalogEntry) -> tuple:
        row_count = spark.table(f"`{entry.schema_name}`.`{entry.table_name}`").count()
        return (
            entry.schema_name,
            entry.table_name,
            entry.is_external,
            row_count,
            entry.location,
        )

    schema = "schema_name string, table_name string, is_external boolean, row_count bigint, location string"
    return spark.createDataFrame(
        run_concurrently(spark, summarize_entry, entries), schema
    )


def list_storage_stats(tables: Mapping[str, Table]) -> DataFrame:
    """Return the row count, data file count and size in bytes of each table's current version, by ``table_name``."""

    def compute_table_stats(name: str, table: Table) -> DataFrame:
        file_metadata = table.read().select(
            "_metadata.file_path", "_metadata.file_size"
        )
        return (
            file_metadata.groupBy("file_path", "file_size")
            .count()
            .agg(
                lit(name).alias("table_name"),
                coalesce(F.sum("count"), lit(0)).alias("row_count"),
                count("*").alias("file_count"),
                coalesce(F.sum("file_size"), lit(0)).alias("total_bytes"),
            )
        )

    return reduce(
        DataFrame.union,
        [compute_table_stats(name, table) for name, table in tables.items()],
    )


def catalog_register_layers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Set up the bronze, silver and gold schemas with their seven tables, and list the tables.

    Tables are written under ``root``, by default a new scratch folder. A rerun with the same root reuses them.
    """
    set_up_lakehouse(
        _create_unprefixed_lakehouse(spark, root, LAYERS), read_history(spark, data_dir)
    )
    entries = [
        catalog.describe_table(spark, f"{layer}.{name}")
        for layer, name in MEDALLION_TABLES
    ]
    return list_catalog_entries(spark, entries).drop("is_external")


def catalog_find_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "transactions",
    root: str | None = None,
) -> DataFrame:
    """Set up bronze and silver, then search both schemas in the catalog for tables named ``table_name``."""
    set_up_lakehouse(
        _create_unprefixed_lakehouse(spark, root, (BRONZE, SILVER)),
        read_history(spark, data_dir),
        with_gold=False,
    )
    return list_catalog_entries(
        spark, catalog.find_tables(spark, table_name, [BRONZE, SILVER])
    )


def catalog_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven tables as SQL views without metadata columns, and profile each view's columns."""
    lake = Lakehouse.scratch(spark)
    set_up_lakehouse(lake, read_history(spark, data_dir))
    profiles = (
        profile_columns(spark.table(view)).select(
            lit(layer).alias("layer"), lit(name).alias("table_name"), "*"
        )
        for (layer, name), view in publish_views(lake).items()
    )
    return reduce(DataFrame.union, profiles)


def silver_storage_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three silver tables and list the row count, data file count and size in bytes of each."""
    lake = Lakehouse.scratch(spark)
    history = read_history(spark, data_dir)
    run_concurrently(spark, lambda feed: store_silver(lake, feed, history[feed]), FEEDS)
    return list_storage_stats(
        {feed.name: lake.table(SILVER, feed.name) for feed in FEEDS}
    )


def _create_unprefixed_lakehouse(
    spark: SparkSession, root: str | None, layers: Collection[str]
) -> Lakehouse:
    """Create a lakehouse with no schema prefix. Catalog names in ``layers`` are reclaimed only from a scratch lakehouse."""
    lake = Lakehouse(spark, root or Lakehouse.scratch(spark).root)
    tables = [
        lake.table(layer, name) for layer, name in MEDALLION_TABLES if layer in layers
    ]
    catalog.unregister_scratch_tables(spark, [table.name for table in tables])
    for layer in layers:
        catalog.relocate_scratch_schema(spark, layer, lake.folder(layer))
    return lake


_SILVER_SQL = (
    silver.SILVER_TRANSACTIONS_SQL,
    silver.SILVER_LOGS_SQL,
    silver.SILVER_POSTS_SQL,
)
_BRONZE_SQL = tuple(
    f"SELECT * EXCLUDE (landed_at) FROM raw_{feed.name}" for feed in FEEDS
)
TABLE_CONTENTS_SQL = dict(
    zip(MEDALLION_TABLES, (*_BRONZE_SQL, *_SILVER_SQL, gold.GOLD_SQL), strict=True)
)
COLUMN_PROFILES_SQL = "UNION ALL".join(f"""
    SELECT '{layer}' AS layer, '{name}' AS table_name, column_name, counts[1] AS row_count,
           counts[1] - counts[2] AS null_count, if(column_name LIKE '%amount', NULL, counts[3]) AS distinct_count
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM ({contents}))
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    """ for (layer, name), contents in TABLE_CONTENTS_SQL.items())
LAYER_ROW_COUNTS_SQL = f"""
SELECT 'bronze' AS schema_name, 'transactions' AS table_name, count(*) AS row_count FROM raw_transactions
UNION ALL SELECT 'bronze', 'logs', count(*) FROM raw_logs
UNION ALL SELECT 'bronze', 'posts', count(*) FROM raw_posts
UNION ALL SELECT 'silver', 'transactions', count(*) FROM ({silver.SILVER_TRANSACTIONS_SQL})
UNION ALL SELECT 'silver', 'logs', count(*) FROM ({silver.SILVER_LOGS_SQL})
UNION ALL SELECT 'silver', 'posts', count(*) FROM ({silver.SILVER_POSTS_SQL})
UNION ALL SELECT 'gold', 'enriched', count(*) FROM ({gold.GOLD_SQL})
"""
