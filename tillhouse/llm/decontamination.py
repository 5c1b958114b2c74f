"""Detect benchmark contamination in training documents.

Each task builds a word-level FM-index over one shard of documents at a time, runs a backward search for every
benchmark window, locates the occurrences and merges them into spans to remove. No text is shuffled.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_union,
    col,
    concat,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    substr,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.batches import (
    Columns,
    annotate,
    lists_by_row,
    offsets_to_parent_indices,
    expand_ranges,
)
from tillhouse.llm.corpus import evaluate_once, temp_column_name, text_or_empty
from tillhouse.llm.fm_index import FMIndex
from tillhouse.llm.words import PUNCTUATION_LOWERCASE_TABLE, Words
from tillhouse.storage.scratch import materialize

_SPANS = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_END_OF_TEXT, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words``, the matched ``item_ids``, their merged ``spans`` and the matched word count ``n_hit``.

    Text is tokenized on ASCII whitespace, control characters and punctuation, with A-Z lowercased. An item in
    ``benchmark`` (``item_id``, ``text``) matches wherever ``window_words`` of its consecutive words occur, or all of
    its words if it is shorter. Each span holds half-open word and code point ranges. Items without words never match,
    rows that share an id count as one item, and items with a null id produce spans but are omitted from ``item_ids``.

    The benchmark's size is computed eagerly, and it is broadcast in blocks of about ``block_bytes``. Each block
    requires one pass over the documents.
    """
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    n_blocks = -(-total_bytes // block_bytes)
    blocks = [
        items.filter(pmod(xxhash64("item_id", "text"), n_blocks) == block)
        for block in range(n_blocks)
    ]
    schema = f"n_words long, item_ids array<{items.schema['item_id'].dataType.simpleString()}>, spans {_SPANS}"

    def search_block(df: DataFrame, block: DataFrame) -> DataFrame:
        windows = docs.sparkSession.sparkContext.broadcast(
            _Windows(block.toArrow(), window_words)
        )
        return annotate(
            df,
            lambda texts: _search_shard(texts, windows.value),
            schema,
            "text",
            shard_bytes,
        )

    def search_and_merge(result: DataFrame, block: DataFrame) -> DataFrame:
        previous_col = temp_column_name()
        result = search_block(
            materialize(result).withColumn(previous_col, struct("item_ids", "spans")),
            block,
        )
        merged_cols = {
            "item_ids": sort_array(array_union(col(previous_col).item_ids, "item_ids")),
            "spans": _merged(concat(col(previous_col).spans, "spans")),
        }
        return result.withColumns(merged_cols).drop(previous_col)

    result = reduce(search_and_merge, blocks[1:], search_block(docs, blocks[0]))
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end_word - span.first_word,
    )
    return result.withColumn("n_hit", n_hit)


def text_without_spans() -> Column:
    """Return the text with the spans from ``find_contamination`` removed."""
    starts = concat(array(lit(0).cast("long")), col("spans.end"))

    def remove_spans(text: Column) -> Column:
        ends = array_append(col("spans.start"), length(text).cast("long"))
        return array_join(
            zip_with(
                starts, ends, lambda start, end: substr(text, start + 1, end - start)
            ),
            "",
        )

    return evaluate_once(text_or_empty(), remove_spans)


class _Windows:
    """The distinct windows in a benchmark block, stored as ranges of its word ids and mapped to their items."""

    def __init__(self, items: pa.Table, window_words: int):
        items = items.sort_by("item_id")
        words = Words.split(items["text"].combine_chunks(), PUNCTUATION_LOWERCASE_TABLE)
        encoded_ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        self.item_ids = encoded_ids.dictionary
        self.vocabulary = words.vocabulary
        self.word_ids = words.ids

        lengths = np.diff(words.bounds)
        counts = np.maximum(lengths - window_words + 1, lengths > 0)
        starts = expand_ranges(words.bounds[:-1], counts)
        sizes = np.repeat(np.minimum(lengths, window_words), counts)
        ngrams = np.full((len(starts), window_words), -1, np.int32)
        for offset in range(window_words):
            ngrams[sizes > offset, offset] = self.word_ids[
                starts[sizes > offset] + offset
            ]
        _, first_indices, window_ids, self._n_uses = np.unique_all(
            ngrams.view(f"V{4 * window_words}").ravel()
        )
        self.starts = starts[first_indices]
        self.sizes = sizes[first_indices]
        self._items = np.repeat(encoded_ids.indices.to_numpy(), counts)[
            np.argsort(window_ids)
        ]
        self._first_use = np.cumsum(self._n_uses) - self._n_uses

    def items_by_row(
        self, rows: np.ndarray, window_ids: np.ndarray, n_rows: int
    ) -> pa.ListArray:
        """Return each row's sorted, distinct item ids, given the row and window of every occurrence."""
        rows, window_ids = _distinct_pairs(rows, window_ids)
        posting_indices = expand_ranges(
            self._first_use[window_ids], self._n_uses[window_ids]
        )
        rows, item_indices = _distinct_pairs(
            np.repeat(rows, self._n_uses[window_ids]), self._items[posting_indices]
        )
        ids = self.item_ids.take(item_indices)
        return lists_by_row(
            ids.drop_null(), rows[ids.is_valid().to_numpy(zero_copy_only=False)], n_rows
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _search_shard(texts: pa.Array, windows: _Windows) -> Columns:
    words = Words.split(texts, PUNCTUATION_LOWERCASE_TABLE)
    index = FMIndex(np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _END_OF_TEXT))
    symbols = (
        pc.index_in(windows.vocabulary, words.vocabulary)
        .fill_null(-_FIRST_WORD)
        .to_numpy()
        + _FIRST_WORD
    )
    first_rows, counts = index.search(
        symbols[windows.word_ids], windows.starts, windows.starts + windows.sizes
    )

    positions = index.locate(expand_ranges(first_rows, counts))
    window_ids = np.repeat(np.arange(len(counts)), counts)
    rows = offsets_to_parent_indices(words.bounds + np.arange(len(words.bounds)))[
        positions
    ]
    starts = positions - rows
    return {
        "n_words": np.diff(words.bounds),
        "item_ids": windows.items_by_row(rows, window_ids, len(texts)),
        "spans": _removal_spans(
            words, rows, starts, starts + windows.sizes[window_ids]
        ),
    }


def _removal_spans(
    words: Words, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent word ranges within each text."""
    order = np.argsort(starts)
    rows = rows[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(rows), bool)
    is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    fields = {
        "first_word": starts - words.bounds[rows],
        "end_word": ends - words.bounds[rows],
        "start": words.texts.character_offsets(words.starts[starts], rows),
        "end": words.texts.character_offsets(words.ends[ends - 1], rows),
    }
    return lists_by_row(
        pa.record_batch(fields).to_struct_array(), rows, len(words.texts)
    )


def _merged(spans: Column) -> Column:
    """Merge a text's overlapping or adjacent spans from different benchmark blocks."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField("end", greatest(last.end, span.end))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span.first_word <= last.end_word, merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(sort_array(spans), array().cast(_SPANS), merge_span)
