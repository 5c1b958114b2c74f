"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision has a tree of contexts of 0 to ``depth`` preceding
bytes, in which every node averages its Krichevsky-Trofimov (KT) estimate with the product of its children.

These probabilities depend only on counts, not on observation order. Spark therefore counts n-grams (a full context
plus the next byte), and tasks weight whole subtrees, partitioned by the last two context bytes. Only the top two
levels, at most 65,535 nodes, are collected on the driver. Contexts are never hashed or pruned.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftright

from tillhouse.llm.batches import Columns, sizes_to_offsets, map_batches, rebatch_by_key
from tillhouse.llm.term_scores import TermModel, Terms, count_terms, score_texts
from tillhouse.llm.words import Texts
from tillhouse.storage.scratch import materialize

# Sentinel byte that never occurs in UTF-8. It marks the end of each text and left-pads the initial context.
BOUNDARY = 0xFF

_SUBTREE_DEPTH = 2


class _Level(NamedTuple):
    """Node statistics at one depth: bit counts, log weighted probability and posterior weight of the KT estimate."""

    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_weight: np.ndarray

    @classmethod
    def of(
        cls, zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray | None
    ) -> "_Level":
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_children is None:
            return cls(zeros, ones, log_kt, np.ones_like(log_kt))
        log_sum = np.logaddexp(log_kt, log_children)
        return cls(zeros, ones, log_sum - math.log(2), np.exp(log_kt - log_sum))

    def predict(
        self, nodes: np.ndarray, bits: np.ndarray, child_probability: np.ndarray | float
    ) -> np.ndarray:
        """Return the next-bit probability at each node, given the prediction of the child on the context path."""
        zeros = self.zeros[nodes]
        ones = self.ones[nodes]
        weight = self.own_weight[nodes]
        return (
            weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weight) * child_probability
        )


def context_tree_model(
    docs: DataFrame, is_training: Column, depth: int = 4
) -> TermModel:
    """Train on the documents where ``is_training`` is true and compute n-gram probabilities for all documents.

    With no training data, every bit has probability 0.5.
    """
    if not _SUBTREE_DEPTH <= depth <= 6:
        raise ValueError(f"depth must be from {_SUBTREE_DEPTH} to 6")
    extract_terms = partial(_extract_ngrams, depth=depth)
    subtree = shiftright("term", 8 * (depth - _SUBTREE_DEPTH)).bitwiseAND(0xFFFF)
    ngrams = count_terms(docs, is_training, extract_terms, "long").withColumn(
        "subtree", subtree
    )
    ngrams = ngrams.repartition("subtree").sortWithinPartitions("subtree")
    top_levels_bc = docs.sparkSession.sparkContext.broadcast(_top_levels(ngrams, depth))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        order1_level, order0_level = top_levels_bc.value
        for batch in rebatch_by_key(batches, "subtree"):
            log_prob = np.zeros(len(batch))
            for decision in _iter_bit_decisions(batch, depth):
                nodes = decision.parents[decision.nodes]
                probability = order1_level.predict(
                    nodes, decision.bits, decision.chance
                )
                log_prob += np.log10(
                    order0_level.predict(nodes & 0xFF, decision.bits, probability)
                )
            yield {
                "term": batch["term"],
                "uses": batch["uses"],
                "count": batch["count"],
                "log10_probability": log_prob,
            }

    scored_ngrams = map_batches(
        ngrams, predict, "term long, uses long, count long, log10_probability double"
    )
    return TermModel(extract_terms, materialize(scored_ngrams))


def bits_per_byte(score: Column) -> Column:
    """Convert a context-tree score from ``score_texts`` to bits per byte, including the end-of-text marker."""
    return -score.log10_probability * math.log2(10) / score.n_terms


def code_lengths(docs: DataFrame, is_training: Column, depth: int = 4) -> DataFrame:
    """Return ``doc_id``, ``log10_probability`` and ``bits_per_byte`` for each document.

    Null or empty text is scored on its end-of-text marker alone.
    """
    scores = score_texts(docs, {"tree": context_tree_model(docs, is_training, depth)})
    return scores.select(
        "doc_id",
        "tree.log10_probability",
        bits_per_byte(col("tree")).alias("bits_per_byte"),
    )


def _extract_ngrams(strings: pa.Array, depth: int) -> Terms:
    """Pack each byte and its context into a little-endian integer: oldest byte lowest, predicted byte highest."""
    texts = Texts.of(strings)
    padded = np.append(
        np.insert(texts.units, np.repeat(texts.bounds, depth), BOUNDARY),
        np.zeros(8, np.uint8),
    )
    windows = np.ndarray(len(padded) - 8 - depth, "<i8", padded, strides=(1,))
    # The first boundary byte after a text is its end-of-text marker. The rest only pad the next text's context.
    sizes = np.diff(texts.bounds) + 1
    run_lengths = np.column_stack([sizes, np.full_like(sizes, depth - 1)])
    is_valid = np.repeat(np.tile([True, False], len(sizes)), run_lengths.ravel())
    ngrams = pa.array(windows[is_valid] & (1 << 8 * depth + 8) - 1).dictionary_encode()
    return Terms(ngrams.indices.to_numpy(), ngrams.dictionary, sizes_to_offsets(sizes))


class _BitDecision(NamedTuple):
    """Predictions for one bit position of each n-gram, weighted from the leaves up to the subtree roots.

    ``bits``, ``chance`` (the bit's probability) and ``nodes`` (indices into ``roots``) have one entry per n-gram.
    ``parents`` holds each root's parent key: its last context byte times 256 plus the predicted byte's prefix bits.
    """

    bits: np.ndarray
    chance: np.ndarray
    nodes: np.ndarray
    roots: _Level
    parents: np.ndarray


def _iter_bit_decisions(batch: pa.RecordBatch, depth: int) -> Iterator[_BitDecision]:
    counts = batch["count"].to_numpy()
    symbols, contexts = np.divmod(batch["term"].to_numpy(), 1 << 8 * depth)
    for bit_index in reversed(range(8)):
        bits = symbols >> bit_index & 1
        prefix_bits = (256 | symbols) >> bit_index + 1
        keys, nodes = np.unique(contexts << 8 | prefix_bits, return_inverse=True)
        level = _Level.of(
            np.bincount(nodes, counts * (1 - bits)),
            np.bincount(nodes, counts * bits),
            None,
        )
        probability = level.predict(nodes, bits, 0.0)
        for _ in range(depth - _SUBTREE_DEPTH):
            keys, parents = np.unique(_without_oldest_byte(keys), return_inverse=True)
            level, nodes = (
                _Level.of(*(np.bincount(parents, sums) for sums in level[:3])),
                parents[nodes],
            )
            probability = level.predict(nodes, bits, probability)
        yield _BitDecision(bits, probability, nodes, level, _without_oldest_byte(keys))


def _without_oldest_byte(keys: np.ndarray) -> np.ndarray:
    return keys >> 16 << 8 | keys & 0xFF


def _top_levels(ngrams: DataFrame, depth: int) -> tuple[_Level, _Level]:
    """Compute the order-1 (one context byte) and order-0 (no context) tree levels as dense arrays."""

    def compute_root_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "subtree"):
            for decision in _iter_bit_decisions(batch, depth):
                yield {"node": decision.parents, **decision.roots._asdict()}

    schema = "node long, zeros double, ones double, log_weighted double"
    roots = map_batches(ngrams.filter("count > 0"), compute_root_stats, schema)
    nodes, *sums = (
        roots.groupBy("node").sum("zeros", "ones", "log_weighted").toArrow().columns
    )
    order1_level = _Level.of(
        *(np.bincount(nodes.to_numpy(), column.to_numpy(), 1 << 16) for column in sums)
    )
    return order1_level, _Level.of(
        *(sums.reshape(256, 256).sum(axis=0) for sums in order1_level[:3])
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values).dictionary_encode()
    return np.array([math.lgamma(value) for value in encoded.dictionary.to_pylist()])[
        encoded.indices.to_numpy()
    ]
