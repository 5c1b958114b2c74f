"""Vectorized text processing on Spark's Arrow batches, split into chunks of roughly 1-2 MB.

Task memory therefore scales with the larger of the chunk size and the longest text, not with the partition size.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.corpus import text_or_empty, with_struct_fields

CHUNK_BYTES = 3 << 19

Columns = Mapping[str, Any]


def annotate(
    df: DataFrame,
    compute_columns: Callable[[pa.Array], Columns],
    schema: str,
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_columns`` to the text. Only the text is sent to Python."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts, chunk_bytes):
                yield _to_record_batch(
                    compute_columns(texts[chunk]), arrow_schema
                ).to_struct_array()
            pa.default_memory_pool().release_unused()

    add_library_to_worker_path(df.sparkSession)
    # Mark the UDF nondeterministic, or Spark may inline it into a filter on its output and evaluate it twice.
    annotate_udf = arrow_udf(annotate_batches, spark_schema).asNondeterministic()
    return with_struct_fields(df, annotate_udf(text_or_empty(column)))


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's Arrow batches, producing any number of rows with the given ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(cols, arrow_schema) for cols in transform(batches)
        ),
        schema,
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that divide ``texts`` into chunks of roughly equal byte size.

    Individual texts are never split, so a chunk may exceed ``chunk_bytes`` by less than the size of its last text.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    total_bytes = int(sizes.sum())
    target_offsets = np.linspace(0, total_bytes, -(-total_bytes // chunk_bytes) + 1)
    split_points = np.unique(
        np.searchsorted(sizes_to_offsets(sizes), target_offsets)
    ).tolist()
    return [slice(start, end) for start, end in zip(split_points, split_points[1:])]


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the byte size of their ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], chunk_bytes)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 200_000
) -> Iterator[pa.RecordBatch]:
    """Regroup batches so that no key value spans two batches. The input must be sorted by the integer ``key``."""
    buffered, n_buffered_rows = [], 0
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if n_buffered_rows >= min_rows and (
            last_group_start := int(np.searchsorted(keys, keys[-1]))
        ):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
            n_buffered_rows = 0
            batch = batch[last_group_start:]
        buffered.append(batch)
        n_buffered_rows += len(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand the ranges defined by ``starts`` and ``sizes`` into one concatenated index array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def lists_by_row(values: Any, row_indices: np.ndarray, n_rows: int) -> pa.ListArray:
    """Group ``values`` into one list for each of ``n_rows`` rows. The input must be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library to the PYTHONPATH of local Python workers. On a cluster, distribute it with ``--py-files``."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
