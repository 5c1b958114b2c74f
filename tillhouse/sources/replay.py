"""Replay stored rows as a stream in their original arrival order."""

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    when,
)

from tillhouse.storage.files import FileStore, escape_glob

# Each task may write one file per slice. Above this many slices, a shuffle is cheaper than the extra files.
_MAX_FILES_PER_TASK = 8


def split_by_arrival(
    rows: DataFrame, arrival_column: str, slices: int
) -> list[DataFrame]:
    """Split rows into exactly ``slices`` DataFrames, oldest first, by a non-null timestamp or sequence number.

    Slices hold roughly equal numbers of distinct arrival values; trailing slices are empty only if there are too
    few values. Each slice is a range filter, which lets the scan skip files.
    """
    slice_dfs = []
    for boundary in _cuts(rows, arrival_column, slices):
        slice_dfs.append(rows.filter(col(arrival_column) <= boundary))
        rows = rows.filter(col(arrival_column) > boundary)
    return [*slice_dfs, rows, *[rows.limit(0)] * (slices - len(slice_dfs) - 1)]


class Replay:
    """Deliver stored rows to a stream one slice at a time, oldest first.

    Spark does not read files in a meaningful order. Use this class to process a backlog in jobs that depend on
    arrival order or need new input on their next start. The rows are staged in ``folder`` once;
    a later replay with the same folder resumes from the pending slices.
    """

    def __init__(self, rows: DataFrame, arrival_column: str, slices: int, folder: str):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._slices = slices
        self._files = FileStore(self._spark, folder)
        if not self._files.exists("waiting"):
            df = rows.withColumn(
                "slice",
                _count_boundaries_below(
                    col(arrival_column), _cuts(rows, arrival_column, slices)
                ),
            )
            if slices > _MAX_FILES_PER_TASK:
                df = df.hint("rebalance", "slice")
            staging_dir = f"copy-{uuid.uuid4().hex}"
            df.write.partitionBy("slice").parquet(f"{self._files.root}/{staging_dir}")
            self._files.rename(staging_dir, "waiting")

    def stream(self) -> DataFrame:
        """Return the stream of delivered rows."""
        return self._spark.readStream.schema(self._schema).parquet(
            f"{escape_glob(self._files.root)}/delivered-*"
        )

    def deliveries(self) -> Iterator[int]:
        """Deliver one slice per iteration and yield its index."""
        pending_slices = {
            int(name.removeprefix("slice="))
            for name in self._files.names("waiting/slice=*")
        }
        for slice_index in sorted(pending_slices.union(range(self._slices))):
            if slice_index in pending_slices:
                self._files.rename(
                    f"waiting/slice={slice_index}", f"delivered-{slice_index}"
                )
            yield slice_index


def _cuts(rows: DataFrame, arrival_column: str, slices: int) -> list[Column]:
    """Return ascending inclusive upper bounds for all but the last slice, from quantiles of distinct arrival values."""
    is_timestamp = dict(rows.dtypes)[arrival_column] == "timestamp"
    probabilities = [(index + 1) / slices for index in range(slices)]
    quantiles = percentile_approx(
        unix_micros(arrival_column) if is_timestamp else arrival_column,
        probabilities,
        1000 * slices,
    )
    upper_bounds = (
        rows.select(arrival_column).distinct().agg(quantiles).first()[0] or []
    )
    boundaries = [lit(upper_bound) for upper_bound in sorted(set(upper_bounds))[:-1]]
    return (
        [timestamp_micros(boundary) for boundary in boundaries]
        if is_timestamp
        else boundaries
    )


def _count_boundaries_below(
    value: Column, boundaries: list[Column], offset: int = 0
) -> Column:
    """Count the ascending ``boundaries`` strictly below ``value`` using binary search."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    upper_branch = _count_boundaries_below(
        value, boundaries[mid + 1 :], offset + mid + 1
    )
    return when(value > boundaries[mid], upper_branch).otherwise(
        _count_boundaries_below(value, boundaries[:mid], offset)
    )
