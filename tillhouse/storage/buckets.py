"""Hash bucket partitioning. The bucket count is persisted in the partition column's name."""

from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from tillhouse.storage.table import Table

DEFAULT_BUCKETS = 16
_BUCKET_COLUMN_PREFIX = "bucket_of_"


class BucketSpec(NamedTuple):
    number: int

    @classmethod
    def of(cls, table: Table, num_buckets: int | None = None) -> Self:
        """Return an existing table's bucket spec, or use ``num_buckets`` or the default for a new table.

        A mismatched bucket count is rejected because it would put the same key in two buckets.
        """
        if not table.exists():
            return cls(num_buckets or DEFAULT_BUCKETS)
        existing_count = int(
            table.snapshot().partition_by.removeprefix(_BUCKET_COLUMN_PREFIX)
        )
        if num_buckets not in (None, existing_count):
            raise ValueError(
                f"{table.name} has {existing_count} buckets, not {num_buckets}"
            )
        return cls(existing_count)

    @property
    def column(self) -> str:
        return f"{_BUCKET_COLUMN_PREFIX}{self.number}"

    def holding(self, *key_columns: Column | str) -> Column:
        """Return the key's bucket id. Shuffles use the same hash, so a join on the key co-locates a bucket's rows."""
        return pmod(F.hash(*key_columns), self.number).alias(self.column)
