"""Register external tables in Spark's catalog so SQL users can query the lakehouse by table name.

This module only changes catalog entries. The tables are external, so their data files are never modified.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.storage.files import FileStore
from tillhouse.storage.scratch import is_scratch_path
from tillhouse.storage.table import VERSION_COLUMN, Partition, Table, parse_partition

_REGISTERED_VERSION_PROPERTY = "registered_version"


class CatalogEntry(NamedTuple):
    """Catalog metadata for a table. Views have no location."""

    schema_name: str
    table_name: str
    is_external: bool
    location: str | None


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create a schema at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION {_quote_literal(location)}"
    )


def list_schemas(spark: SparkSession) -> list[str]:
    return [row[0] for row in spark.sql("SHOW SCHEMAS").collect()]


def describe_table(spark: SparkSession, name: str) -> CatalogEntry:
    """Return the catalog entry for a qualified ``schema.table`` name."""
    details = _get_table_details(spark, name)
    return CatalogEntry(
        details["Database"],
        details["Table"],
        details["Type"] == "EXTERNAL",
        details.get("Location"),
    )


def find_tables(
    spark: SparkSession, table_name: str, schemas: Iterable[str] | None = None
) -> list[CatalogEntry]:
    """Find tables named exactly ``table_name`` in ``schemas`` (all schemas by default)."""
    return [
        describe_table(spark, f"{schema}.{table_name}")
        for schema in (list_schemas(spark) if schemas is None else schemas)
        for row in spark.sql(f"SHOW TABLES IN {_quote_identifier(schema)}").collect()
        if row.tableName == table_name and not row.isTemporary
    ]


def register(table: Table, whole_partitions: bool = False) -> None:
    """Register a table if needed and sync its partition locations with the current snapshot.

    If commits replace ``whole_partitions``, each partition has one folder and is repointed in a single statement.
    Other tables expose an extra column, ``table_version``, holding the version that wrote the row, and new folders
    are added before old ones are dropped. In both cases, a partial failure never leaves a date partition missing.
    """
    spark = table.spark
    quoted_name = _quote_identifier(table.name)
    snapshot = table.snapshot()
    version_fields = (
        []
        if whole_partitions and snapshot.partition_by
        else [StructField(VERSION_COLUMN, LongType())]
    )
    partition_columns = [
        *snapshot.partition_columns,
        *(field.name for field in version_fields),
    ]
    details = _create_external_table(
        spark,
        table.name,
        table.path,
        StructType([*snapshot.schema, *version_fields]),
        partition_columns,
    )
    if details:
        partition_columns = [
            *snapshot.partition_columns,
            *details.keys() & {VERSION_COLUMN},
        ]
    version_match = re.search(
        rf"{_REGISTERED_VERSION_PROPERTY}=(\d+)", details.get("Table Properties", "")
    )
    registered_version = int(version_match[1]) if version_match else 0
    if registered_version == snapshot.version:
        return

    def format_spec(partition: Partition, version: int | str | None) -> str:
        values = {
            snapshot.partition_by: _quote_literal(partition),
            VERSION_COLUMN: version,
        }
        return f"PARTITION ({', '.join(f'{column} = {values[column]}' for column in partition_columns)})"

    partitions = (
        [
            row[0].split("/")
            for row in spark.sql(f"SHOW PARTITIONS {quoted_name}").collect()
        ]
        if details
        else []
    )
    registered_specs = {
        format_spec(parse_partition(levels[0]), parse_partition(levels[-1]))
        for levels in partitions
    }
    folder_by_spec = {
        format_spec(folder.partition, folder.version): folder
        for folder in snapshot.folders
    }
    if len(folder_by_spec) < len(snapshot.folders):
        raise ValueError(
            f"{table.name} is registered with whole partitions, but has been appended to"
        )
    locations = {
        spec: f"LOCATION {_quote_literal(f'{table.path}/{folder.path}')}"
        for spec, folder in folder_by_spec.items()
    }
    if add_clauses := [
        f"{spec} {location}"
        for spec, location in locations.items()
        if spec not in registered_specs
    ]:
        spark.sql(
            f"ALTER TABLE {quoted_name} ADD IF NOT EXISTS {' '.join(add_clauses)}"
        )
    for spec in registered_specs & folder_by_spec.keys():
        if folder_by_spec[spec].version > registered_version:
            spark.sql(f"ALTER TABLE {quoted_name} {spec} SET {locations[spec]}")
    if stale_specs := registered_specs - folder_by_spec.keys():
        spark.sql(f"ALTER TABLE {quoted_name} DROP IF EXISTS {', '.join(stale_specs)}")
    spark.sql(
        f"ALTER TABLE {quoted_name} SET TBLPROPERTIES ({_REGISTERED_VERSION_PROPERTY} = {snapshot.version})"
    )
    spark.catalog.refreshTable(quoted_name)


def create_view(
    spark: SparkSession, name: str, table_name: str, columns: Iterable[str]
) -> None:
    """Create or replace a view that selects ``columns`` from a registered table."""
    select_list = ", ".join(map(_quote_identifier, columns))
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(name)} AS SELECT {select_list} FROM {_quote_identifier(table_name)}"
    )


def register_folder(
    spark: SparkSession, name: str, path: str, schema: StructType, partition_by: str
) -> None:
    """Register a partitioned Parquet folder written by any tool as an external table. Call again after appends."""
    _create_external_table(
        spark, name, FileStore(spark, path).root, schema, [partition_by]
    )
    spark.catalog.recoverPartitions(_quote_identifier(name))
    spark.catalog.refreshTable(_quote_identifier(name))


def unregister_scratch_tables(spark: SparkSession, table_names: Iterable[str]) -> None:
    """Unregister any external tables in ``table_names`` left by an earlier scratch lakehouse."""
    for name in filter(
        lambda table_name: spark.catalog.tableExists(_quote_identifier(table_name)),
        table_names,
    ):
        entry = describe_table(spark, name)
        if entry.is_external and is_scratch_path(entry.location):
            spark.sql(f"DROP TABLE {_quote_identifier(name)}")


def relocate_scratch_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Update a schema's location if an earlier scratch lakehouse created it. Existing tables are not moved."""
    if schema in list_schemas(spark) and is_scratch_path(
        spark.catalog.getDatabase(schema).locationUri
    ):
        spark.sql(
            f"ALTER SCHEMA {_quote_identifier(schema)} SET LOCATION {_quote_literal(location)}"
        )


def _get_table_details(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's columns and properties."""
    return {
        row[0]: row[1]
        for row in spark.sql(f"DESCRIBE EXTENDED {_quote_identifier(name)}").collect()
    }


def _create_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: list[str],
) -> dict[str, str]:
    """Create an external table and return an empty dict, or validate the existing table and return its details."""
    if spark.catalog.tableExists(_quote_identifier(name)):
        details = _get_table_details(spark, name)
        if details["Type"] != "EXTERNAL" or unquote(details["Location"]) != unquote(
            path
        ):
            raise ValueError(
                f"{name} is in the catalog already, but not as the external table in {path}"
            )
        return details
    create_schema(spark, name.partition(".")[0], path.rpartition("/")[0])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_identifier(name)} ({schema.toNullable().toDDL()}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION {_quote_literal(path)}"
    )
    return {}


def _quote_identifier(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _quote_literal(text: str | None) -> str:
    return "NULL" if text is None else "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"
