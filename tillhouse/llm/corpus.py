"""Corpus table reader, plus column expressions and sampling helpers shared across operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)

from tillhouse.sources.datasets import table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def document_key() -> Column:
    """Build a non-null key from ``doc_id`` and a text hash to distinguish documents with null or duplicate IDs."""
    return concat_ws(
        ":", col("doc_id").cast("string"), F.hex(xxhash64(text_or_empty()))
    )


def held_out(n_folds: int) -> Column:
    """Flag about one in ``n_folds`` documents as held out by hashing ``doc_id``. Null IDs are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))


def sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` rows with the lowest key hashes, independent of file layout and partitioning.

    Prefiltering on a hash threshold leaves about twice that many rows to sort, regardless of the number of tasks.
    """
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return (
        df.filter(xxhash64(key) / 2.0**64 + 0.5 <= fraction)
        .orderBy(xxhash64(key), key)
        .limit(sample_size)
    )


def sample_rows(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` wide rows. Keys are sampled first to avoid sorting or shuffling the other rows."""
    sampled_keys = sample_by_hash(df.select(key), key, sample_size)
    return df.join(broadcast(sampled_keys), key, "left_semi").dropDuplicates([key])


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``, avoiding per-element evaluation in array functions."""
    return transform(array(value), func)[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting existing columns with the same names."""
    name = temp_column_name()
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"
