"""Score texts with term probability models whose vocabularies grow with the corpus.

A bounded number of the most frequent terms, which would be hot keys in a join, are broadcast and summed map-side.
All other terms are looked up with a shuffle join, so the sums are exact at any scale.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from tillhouse.llm.batches import (
    Columns,
    annotate,
    lists_by_row,
    map_batches,
    chunk_text_batches,
)
from tillhouse.llm.corpus import text_or_empty
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import materialize

_CHUNK_BYTES = 1 << 20
_COUNTS_PER_FLUSH = 600_000
_BROADCAST_TERM_BYTES = 32


class Terms(NamedTuple):
    """Dictionary-encoded terms. Text i has the terms ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``, at least one."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray


@dataclass(frozen=True)
class TermModel:
    """A tokenizer, ``cut``, and the ``table`` from ``count_terms`` with each term's ``log10_probability`` added."""

    cut: Callable[[pa.Array], Terms]
    table: DataFrame


def count_terms(
    docs: DataFrame,
    is_train: Column,
    tokenize: Callable[[pa.Array], Terms],
    term_type: str,
) -> DataFrame:
    """Count occurrences of each ``term`` in all documents (``uses``) and where ``is_train`` is true (``count``)."""

    def merge_counts(tables: list[pa.Table]) -> Columns:
        aggregations = [("uses", "sum"), ("count", "sum")]
        table = (
            pa.concat_tables(tables)
            .group_by("term", use_threads=False)
            .aggregate(aggregations)
        )
        return {
            name.removesuffix("_sum"): table[name].combine_chunks()
            for name in table.column_names
        }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
            ids, vocabulary, bounds = tokenize(chunk["text"])
            held_out = np.repeat(
                ~chunk["training"].to_numpy(zero_copy_only=False), np.diff(bounds)
            )
            total_counts = np.bincount(ids)
            train_counts = total_counts - np.bincount(
                ids[held_out], minlength=len(total_counts)
            )
            buffer.append(
                pa.table(
                    {"term": vocabulary, "uses": total_counts, "count": train_counts}
                )
            )
            if sum(map(len, buffer)) >= _COUNTS_PER_FLUSH:
                yield merge_counts(buffer)
                buffer = []
        if buffer:
            yield merge_counts(buffer)
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        text_or_empty().alias("text"), coalesce(is_train, lit(False)).alias("training")
    )
    counts = map_batches(
        texts, count_partition, f"term {term_type}, uses long, count long"
    )
    return materialize(
        counts.groupBy("term").agg(
            F.sum("uses").alias("uses"), F.sum("count").alias("count")
        )
    )


def score_texts(
    docs: DataFrame, models: Mapping[str, TermModel], max_broadcast_terms: int = 300_000
) -> DataFrame:
    """Return each row's ``doc_id`` and a struct of ``n_terms``, ``n_known`` and ``log10_probability`` per model name.

    The models must have been built on these documents. The texts are scanned once for all models. Up to
    ``max_broadcast_terms`` short terms per model are broadcast, at most 50 bytes each; the limit only affects speed.
    """
    top_terms = {
        name: _TopTerms(model, max_broadcast_terms) for name, model in models.items()
    }
    broadcast_terms = docs.sparkSession.sparkContext.broadcast(top_terms)
    schema = ", ".join(
        f"{name} struct<n_terms: long, n_known: long, log10_probability: double, "
        f"others: array<{model.table.schema['term'].dataType.simpleString()}>>"
        for name, model in models.items()
    )

    def score_top_terms(texts: pa.Array) -> Columns:
        return {
            name: terms.partial_sums(texts)
            for name, terms in broadcast_terms.value.items()
        }

    partial = annotate(
        docs.select("doc_id", "text"), score_top_terms, schema, "text", _CHUNK_BYTES
    )
    # Materialize so that the generated row ids are stable. They also distinguish duplicate rows.
    partial = materialize(
        partial.drop("text").withColumn("row", monotonically_increasing_id())
    )
    scores = partial
    for name, model in models.items():
        tail_terms = lookup_join(
            partial.select("row", explode(f"{name}.others").alias("term")),
            model.table,
            ["term"],
        )
        tail_aggs = [
            count_if(col("count") > 0).alias("more_known"),
            F.sum("log10_probability").alias("more_log"),
        ]
        totals = struct(
            col(f"{name}.n_terms"),
            (col(f"{name}.n_known") + zeroifnull("more_known")).alias("n_known"),
            (col(f"{name}.log10_probability") + zeroifnull("more_log")).alias(
                "log10_probability"
            ),
        )
        scores = scores.join(tail_terms.groupBy("row").agg(*tail_aggs), "row", "left")
        scores = scores.withColumn(name, totals).drop("more_known", "more_log")
    return scores.drop("row")


class _TopTerms:
    """A broadcastable lookup table of at most ``size`` of a model's most frequent terms."""

    def __init__(self, model: TermModel, size: int):
        short_terms = model.table.where(
            octet_length(col("term").cast("string")) <= _BROADCAST_TERM_BYTES
        )
        # Find the frequency cutoff from a histogram of a few hundred rows to avoid sorting the table.
        frequency_bin = floor(4 * log2("uses"))
        min_bin, running_total = None, 0
        for bin_id, n_terms in sorted(
            short_terms.groupBy(frequency_bin).count().collect(), reverse=True
        ):
            if (running_total := running_total + n_terms) > size:
                break
            min_bin = bin_id
        rows = (
            short_terms.where(frequency_bin >= lit(min_bin))
            .select("term", "count", "log10_probability")
            .toArrow()
        )
        self._cut = model.cut
        self._terms = rows["term"].combine_chunks()
        # The last entry is a sentinel for terms missing from the lookup table (index -1).
        self._known = np.append(rows["count"].to_numpy() > 0, False)
        self._logs = np.append(rows["log10_probability"].to_numpy(), 0)

    def partial_sums(self, texts: pa.Array) -> pa.StructArray:
        ids, vocabulary, bounds = self._cut(texts)
        lookup_indices = self._index.get_indexer(
            vocabulary.to_numpy(zero_copy_only=False)
        )
        ids = ids.astype(np.int64)
        tail_positions = np.flatnonzero((lookup_indices < 0)[ids])
        rows = np.searchsorted(bounds, tail_positions, "right") - 1
        sums = {
            "n_terms": np.diff(bounds),
            "n_known": np.add.reduceat(
                self._known[lookup_indices][ids], bounds[:-1], dtype=np.int64
            ),
            "log10_probability": np.add.reduceat(
                self._logs[lookup_indices][ids], bounds[:-1]
            ),
            "others": lists_by_row(
                vocabulary.take(ids[tail_positions]), rows, len(texts)
            ),
        }
        return pa.record_batch(sums).to_struct_array()

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._terms.to_numpy(zero_copy_only=False))
