"""Heuristic quality filtering as a short-circuit rule cascade, using only built-in DataFrame functions.

Rules are profiled on a sample, then applied in descending order of rejections per second. Evaluation stops at the
first rule that rejects a document. Rule order affects the cost, but never whether a document is kept.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    evaluate_once,
    sample_rows,
    temp_column_name,
    text_or_empty,
)
from tillhouse.storage.scratch import cached

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_POSITION_BITS = 31
# Timing differences below this threshold are measurement noise.
_RESOLUTION_SECONDS = 0.005


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and runtime on the sample, excluding scan overhead."""

    name: str
    rejected_share: float
    seconds: float

    @property
    def rejections_per_second(self) -> float:
        return self.rejected_share / max(self.seconds, _RESOLUTION_SECONDS)


def metric_expressions(words: Column | None = None) -> dict[str, Column]:
    """Return column expressions for the ``METRICS`` of ``text``. All are 0 for null or empty text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by repeated word trigrams, including their first occurrence.
    """
    words = _words() if words is None else words
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": _count(_SYMBOL),
        "n_dup_lines": evaluate_once(
            _non_blank_lines(), lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": evaluate_once(words, _count_repeated_words),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def with_measures(docs: DataFrame) -> DataFrame:
    """Add all ``METRICS`` as columns, tokenizing each text only once."""
    words_col = temp_column_name()
    return (
        docs.withColumn(words_col, _words())
        .withColumns(metric_expressions(col(words_col)))
        .drop(words_col)
    )


def standard_rules(measured: bool = False) -> dict[str, Column]:
    """Return the rejection predicate for each rule, mostly based on Rae et al. (2021).

    If ``measured``, rules read precomputed metric columns. Otherwise each rule computes its metrics on demand.
    """
    metrics = (
        {name: col(name) for name in METRICS} if measured else metric_expressions()
    )
    n_words = metrics["n_words"]
    n_lines = size(_non_blank_lines())
    return {
        "few_words": n_words < 50,
        "repeated_phrases": 2 * metrics["n_repeat_words"] > n_words,
        "repeated_lines": metrics["n_dup_lines"] > greatest(lit(2), 0.3 * n_lines),
        "symbols": metrics["n_symbols"] > 0.1 * n_words,
        "odd_word_length": ~try_divide(metrics["word_chars"], n_words).between(3, 10),
        "shouting": _count(r"\p{Lu}{2,}") > 0.5 * n_words,
        "numbers": _count("[0-9]") > 0.5 * metrics["word_chars"],
        "bullet_lines": _count_lines(r"^\s*[-*•‣◦]\s") > 0.9 * n_lines,
        "cut_off_lines": _count_lines_ending("...", "…") > 0.3 * n_lines,
    }


def estimate_rules(
    sample: DataFrame, rules: Mapping[str, Column]
) -> list[RuleEstimate]:
    """Profile each rule on a small single-partition sample and return estimates by descending rejections per second.

    Ties are broken by shorter runtime, then by input order.
    """
    with cached(sample.coalesce(1)) as sample:

        def profile_rule(predicate: Column) -> tuple[float, float]:
            start_time = time.perf_counter()
            n_rejected, n_docs = sample.agg(count_if(predicate), count("text")).first()
            # Smooth the rate: a rule with no rejections in the sample may still reject rows in the full dataset.
            return (n_rejected + 0.5) / (n_docs + 1), time.perf_counter() - start_time

        sample.count()
        overhead = min(profile_rule(col("text").isNull())[1] for _ in range(2))
        profiles = {name: profile_rule(predicate) for name, predicate in rules.items()}
    estimates = [
        RuleEstimate(name, rate, max(seconds - overhead, 0))
        for name, (rate, seconds) in profiles.items()
    ]
    return sorted(
        estimates,
        key=lambda estimate: (-estimate.rejections_per_second, estimate.seconds),
    )


def apply_cascade(
    docs: DataFrame, rules: Mapping[str, Column], order: Sequence[str]
) -> DataFrame:
    """Add ``rejected_by`` (the first matching rule in ``order``) and ``kept``. A null predicate does not reject."""
    rejected_by = coalesce(
        *(when(rules[name], name) for name in order), lit(None).cast("string")
    )
    return docs.withColumn("rejected_by", rejected_by).withColumn(
        "kept", col("rejected_by").isNull()
    )


def evaluate_quality(
    docs: DataFrame, keep_measures: bool = False, sample_size: int = 1_000
) -> DataFrame:
    """Apply the standard rules, adding ``kept``, ``rejected_by`` and, if ``keep_measures``, the ``METRICS`` columns.

    Null or empty text fails the minimum word count. If several rules fail, ``rejected_by`` depends on the rule order,
    which is chosen by profiling ``sample_size`` documents.
    """
    rules = standard_rules(keep_measures)
    prepare = with_measures if keep_measures else lambda df: df
    sample = prepare(sample_rows(docs.select("doc_id", "text"), "doc_id", sample_size))
    return apply_cascade(
        prepare(docs),
        rules,
        [estimate.name for estimate in estimate_rules(sample, rules)],
    )


def _words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(_WORD), 0)


def _count(pattern: str) -> Column:
    return regexp_count(text_or_empty(), lit(pattern))


def _non_blank_lines() -> Column:
    return F.filter(split(text_or_empty(), "\n"), lambda line: line.rlike(_WORD))


def _count_lines(pattern: str) -> Column:
    return size(
        F.filter(split(text_or_empty(), "\n"), lambda line: line.rlike(pattern))
    )


def _count_lines_ending(*suffixes: str) -> Column:
    def has_suffix(line: Column) -> Column:
        return exists(lit(list(suffixes)), lambda suffix: rtrim(line).endswith(suffix))

    return size(F.filter(split(text_or_empty(), "\n"), has_suffix))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams. Sorting makes duplicates adjacent, in O(n log n) and without a shuffle.

    Trigrams are first sorted as packed (hash, position) longs. Only those with equal hashes are compared as strings.
    """

    def encode_trigram(word: Column, position: Column) -> Column:
        return (
            shiftleft(
                xxhash64(word, words[position + 1], words[position + 2]), _POSITION_BITS
            )
            + position
        )

    def decode_trigram(packed_key: Column) -> Column:
        position = packed_key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        trigram = concat_ws(
            " ", words[position], words[position + 1], words[position + 2]
        )
        return struct(trigram.alias("text"), position.alias("place"))

    packed_keys = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), encode_trigram
    )
    candidates = _filter_to_duplicates(
        packed_keys, lambda packed_key: shiftright(packed_key, _POSITION_BITS)
    )
    duplicates = _filter_to_duplicates(
        transform(candidates, decode_trigram), lambda trigram: trigram.text
    )
    positions = transform(
        duplicates, lambda trigram: sequence(trigram.place, trigram.place + 2)
    )
    return size(array_distinct(flatten(positions)))


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. ``key`` must be a prefix of the items' sort key."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i - 1))) | (
                key(item) == key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return evaluate_once(sort_array(items), filter_sorted)
