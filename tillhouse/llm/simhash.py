"""Near-duplicate detection using 64-bit SimHash fingerprints and deletion-variant signatures.

When two fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment differs by at most
one bit, so they share a signature: that segment with one bit masked out. Distinct fingerprints are self-joined on
these signatures and the candidate pairs are verified. The join runs over sorted buckets and emits only a spanning
forest of its matches, so a large group of near-duplicates produces a few edges per member rather than one per pair.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import (
    Columns,
    annotate,
    sizes_to_offsets,
    map_batches,
    expand_ranges,
    rebatch_by_key,
)
from tillhouse.llm.corpus import document_key, temp_column_name
from tillhouse.llm.words import WHITE_SPACE_LOWERCASE_TABLE, SPACE, Words, mix_bits
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import materialize

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a SimHash ``fingerprint``: a long whose bits are those set in over half of the text's XXH64 shingle hashes.

    Shingles are space-joined words with A-Z lowercased, including duplicates. A text shorter than ``shingle_words``
    is a single shingle, and a text without words has fingerprint 0.
    """
    return annotate(
        docs,
        lambda texts: _compute_fingerprints(texts, shingle_words),
        "fingerprint long",
        "text",
        1 << 20,
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, so all texts without words form
    one group. ``component_id`` is null if every id in the group is null.
    """
    groups = _groups(
        docs.select(col("doc_id").alias("name"), "text"), shingle_words, max_distance
    )
    return groups.toDF("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns.

    A row with a null id is kept only if every id in its group is null. Ties are broken by a hash of the text.
    """
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    sort_key = struct(
        isnull("doc_id").alias("nameless"), "doc_id", document_key().alias("key")
    )
    groups = _groups(
        docs.select(sort_key.alias("name"), "text"), shingle_words, max_distance
    )
    canonical_keys = groups.select(col("first_name.key").alias(key_col)).distinct()
    # Each task drops its exact duplicates before the shuffle, and the join reuses that shuffle.
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy("text"))
    deduped = (
        docs.withColumn(key_col, document_key())
        .withColumn(row_number_col, row_number)
        .filter(col(row_number_col) == 1)
    )
    return deduped.join(canonical_keys, key_col, "left_semi").drop(
        key_col, row_number_col
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, max_bucket_rows: int = 100_000
) -> DataFrame:
    """Return sparse edges between distinct fingerprints, with the same components as all pairs within ``max_distance``.

    A skewed signature, shared by more than ``max_bucket_rows`` fingerprints, is salted, and each pair of salts gets
    its own bucket. This keeps every bucket within the limit without losing any matches.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    segments = [
        bits.tolist() for bits in np.array_split(np.arange(64), max_distance // 2 + 1)
    ]
    signatures = array(
        *(_signature(bits, wildcard_bit) for bits in segments for wildcard_bit in bits)
    )
    index = fingerprints.select("fingerprint", explode(signatures).alias("signature"))
    index = lookup_join(
        index,
        _find_skewed_signatures(fingerprints, segments, max_bucket_rows),
        ["signature"],
    )

    num_salts = coalesce("parts", lit(1))
    salt = pmod(xxhash64("fingerprint"), num_salts)
    index = index.select("*", explode(sequence(lit(0), num_salts - 1)).alias("other"))
    bucket = xxhash64("signature", least(salt, "other"), greatest(salt, "other"))
    index = (
        index.select(bucket.alias("bucket"), "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )

    def verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "bucket"):
            yield _spanning_links(
                batch["bucket"].to_numpy(),
                batch["fingerprint"].to_numpy(),
                max_distance,
            )

    return map_batches(index, verify_candidates, "fingerprint long, linked long")


def _groups(texts: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Map ``(name, text)`` rows to ``name``, ``fingerprint`` and ``first_name``, the minimum ``name`` in the group."""
    fingerprinted = materialize(with_fingerprints(texts, shingle_words).drop("text"))
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("name").alias("name"))
    )
    roots = connected_components(link_fingerprints(nodes, max_distance)).toDF(
        "fingerprint", "root"
    )
    members = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = members.groupBy("root").agg(F.min("name").alias("first_name"))
    groups = lookup_join(members, representatives, ["root"]).select(
        "fingerprint", "first_name"
    )
    return lookup_join(fingerprinted, groups, ["fingerprint"])


def _mask(bits: list[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(1 << bit if bit < 63 else -(1 << bit) for bit in bits)


def _signature(bits: list[int], wildcard_bit: int) -> Column:
    mask = _mask([bit for bit in bits if bit != wildcard_bit])
    return xxhash64(
        lit(wildcard_bit), col("fingerprint").bitwiseAND(lit(mask).cast("long"))
    )


def _find_skewed_signatures(
    fingerprints: DataFrame, segments: list[list[int]], max_bucket_rows: int
) -> DataFrame:
    """Return each skewed ``signature`` and its salt count, ``parts``, estimated by counting its two segment values."""
    values = array(
        *(
            col("fingerprint").bitwiseAND(lit(_mask(bits)).cast("long"))
            for bits in segments
        )
    )
    grouped = fingerprints.select(
        posexplode(values).alias("segment", "fingerprint")
    ).groupBy("segment", "fingerprint")
    variants = array(
        *(
            array(*(_signature(bits, wildcard_bit) for wildcard_bit in bits))
            for bits in segments
        )
    )
    skewed = grouped.count().filter(2 * col("count") > max_bucket_rows)
    skewed = skewed.select(
        explode(variants[col("segment")]).alias("signature"), "count"
    )
    return materialize(
        skewed.groupBy("signature").agg(
            ceil(4 * F.max("count") / max_bucket_rows).alias("parts")
        )
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    words = Words.split(texts, WHITE_SPACE_LOWERCASE_TABLE)
    units = words.texts.units
    word_sizes = words.ends - words.starts
    normalized = np.insert(
        units.compress(units != SPACE), np.cumsum(word_sizes), SPACE
    ).tobytes()
    offsets = sizes_to_offsets(word_sizes + 1)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = expand_ranges(words.bounds[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    shingles = (
        normalized[start:end]
        for start, end in zip(offsets[starts].data, (offsets[ends] - 1).data)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    # Build a per-text histogram of each hash byte, then derive the counts of its eight bits.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return {"fingerprint": np.packbits(majority, bitorder="little").view("<i8")}


def _spanning_links(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Columns:
    """Verify candidate pairs in sorted buckets and link each fingerprint to the smallest in its component.

    A matching pair agrees on at least one of ``max_distance + 1`` interleaved bit sets. Only such pairs are compared.
    """
    same_bucket = buckets[1:] == buckets[:-1]
    is_candidate = np.append(same_bucket, False) | np.append(False, same_bucket)
    distinct, nodes = np.unique(fingerprints[is_candidate], return_inverse=True)
    buckets = buckets[is_candidate].view(np.uint64)
    values = distinct.view(np.uint64)
    roots = np.arange(len(distinct))
    for first_bit in range(max_distance + 1):
        mask = np.uint64(
            sum(1 << bit for bit in range(first_bit, 64, max_distance + 1))
        )
        keys = buckets ^ mix_bits(values[nodes] & mask)
        members = nodes
        max_steps = 16
        while len(keys):
            keys, members = _compare_within_keys(
                keys, members, values, roots, max_distance, max_steps
            )
            max_steps *= 4
    has_parent = roots != np.arange(len(roots))
    return {"fingerprint": distinct[has_parent], "linked": distinct[roots[has_parent]]}


def _compare_within_keys(
    keys: np.ndarray,
    members: np.ndarray,
    values: np.ndarray,
    roots: np.ndarray,
    max_distance: int,
    max_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each member with up to ``max_steps`` others sharing its key, and return the rows of unfinished keys.

    Matches are merged in ``roots``. Members already in the same tree are skipped, so a dense group is cheap once the
    first few steps have merged most of it.
    """
    order = np.lexsort((roots[members], keys))
    keys, members = keys[order], members[order]
    key_changes = keys[1:] != keys[:-1]
    key_ends = _run_ends(key_changes)
    left = np.arange(len(keys))
    right = _run_ends(key_changes | (np.diff(roots[members]) != 0))
    for _ in range(max_steps):
        if not (pending := right < key_ends[left]).any():
            return keys[:0], members[:0]
        left, right = left[pending], right[pending]
        is_match = (
            np.bitwise_count(values[members[left]] ^ values[members[right]])
            <= max_distance
        )
        _union_trees(roots, members[left[is_match]], members[right[is_match]])
        right += 1
    unfinished = np.isin(keys, keys[left])
    return keys[unfinished], members[unfinished]


def _run_ends(changes: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each element's run, given a mask of elements that differ from the next."""
    ends = np.flatnonzero(np.append(changes, True)) + 1
    return np.repeat(ends, np.diff(ends, prepend=0))


def _union_trees(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Add edges to a union-find forest in place, keeping every node pointing directly at its tree's smallest node."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed
