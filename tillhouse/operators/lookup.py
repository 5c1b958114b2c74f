"""Join utilities: a skew-resistant lookup join, a Bloom pre-filter and a broadcast size check."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tillhouse.storage.table import Partition

# Each Bloom filter word is stored as an 8-byte index and a 64-bit mask.
_WORD_BYTES = 16


class Footprint(NamedTuple):
    """The table partitions a DataFrame covers, and whether it fits within the session's broadcast threshold."""

    partitions: set[Partition]
    fits_broadcast: bool


def measure_footprint(df: DataFrame, partition_by: str | None) -> Footprint:
    """Compute the footprint in a single pass, collecting one size estimate per date or bucket partition."""
    partition = col(partition_by) if partition_by else lit(None)
    row_bytes = octet_length(struct("*").cast("string")) + 16 * len(df.columns)
    partition_bytes = dict(
        df.groupBy(partition.cast("string")).agg(F.sum(row_bytes)).collect()
    )
    return Footprint(
        set(partition_bytes), sum(partition_bytes.values()) <= _broadcast_limit(df)
    )


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` on ``keys`` and rows that cannot.

    The first result contains every null-safe match, plus all rows of any false-positive keys. The Bloom filter is
    sized by the session's broadcast threshold, so an oversized ``keys_df`` only raises the false-positive rate.
    """
    word_count = _broadcast_limit(df) // _WORD_BYTES
    if word_count < 1:
        return df, df.limit(0)
    word_index = pmod(xxhash64(*keys), lit(word_count))
    bit_positions = (
        shiftright(F.hash(*keys), shift).bitwiseAND(63) for shift in (14, 20, 26)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    # Align the key types, because equal numbers of different types hash differently.
    keys_df = keys_df.select(
        *(col(key).try_cast(df.schema[key].dataType).alias(key) for key in keys)
    )
    bloom_filter_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_marks"))
    )
    may_match = (word_index == col("_word")) & (
        col("_marks").bitwiseAND(bitmask) == bitmask
    )
    return df.join(bloom_filter_df, may_match, "left_semi"), df.join(
        bloom_filter_df, may_match, "left_anti"
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using null-safe equality. The lookup should have few rows per key.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution (AQE) splits hot
    keys across tasks, but only if both join inputs come directly from a shuffle and no other operator depends
    on the join's partitioning. A plain join to an aggregate does not qualify. A null-safe join always does,
    because it partitions by its own derived expressions.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def _broadcast_limit(df: DataFrame) -> int:
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold.lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)
