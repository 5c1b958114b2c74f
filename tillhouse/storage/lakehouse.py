"""Lakehouse layout: table paths, checkpoint paths and catalog names."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.scratch import new_scratch_path
from tillhouse.storage.table import Table

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")
OPERATIONS = "operations"


@dataclass(frozen=True)
class Lakehouse:
    """Tables stored under ``<root>/<layer>/<name>``, with catalog names ``<schema_prefix><layer>.<name>``.

    The prefix lets several lakehouses share one catalog.
    """

    spark: SparkSession
    root: str
    schema_prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return a new lakehouse in the shared scratch folder, with a unique schema prefix."""
        root = new_scratch_path(spark, "lake")
        return cls(spark, root, schema_prefix=f"{root.rpartition('/')[2]}_")

    def schema(self, layer: str) -> str:
        return f"{self.schema_prefix}{layer}"

    def folder(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def table(self, layer: str, name: str) -> Table:
        return Table(
            self.spark, self.folder(layer, name), f"{self.schema(layer)}.{name}"
        )

    def store(
        self, layer: str, name: str, df: DataFrame, partition_by: str | None = None
    ) -> Table:
        """Create or overwrite a table with ``df``."""
        table = self.table(layer, name).create_if_absent(df.schema, partition_by)
        table.overwrite(df)
        return table

    def store_once(
        self, layer: str, name: str, df: DataFrame, partition_by: str | None = None
    ) -> Table:
        """Write ``df`` to a table unless the table was already written, for example before a stream restart."""
        table = self.table(layer, name)
        return (
            table if table.is_written() else self.store(layer, name, df, partition_by)
        )
