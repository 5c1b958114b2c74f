import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_text_rows,
    random_text,
    split_words,
)
from tillhouse.llm import reports
from tillhouse.llm.context_tree import BOUNDARY, code_lengths, context_tree_model
from tillhouse.llm.term_scores import score_texts
from tillhouse.llm.unigram import train_unigram_model


def iter_bit_contexts(text, depth):
    """Yield (preceding bits of the byte, context bytes with the most recent first, bit) for each bit of ``text``."""
    data = bytes([BOUNDARY] * depth) + (text or "").encode() + bytes([BOUNDARY])
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:bit_index], data[pos - depth : pos][::-1], bits[bit_index])
            for bit_index in range(8)
        )


def weighted_probability(events):
    """Compute the context-tree weighting (CTW) probability of (context, bit) pairs directly from the definition."""
    bit_counts = Counter()
    estimate = 1.0
    children = defaultdict(list)
    for context, bit in events:
        estimate *= (bit_counts[bit] + 0.5) / (bit_counts.total() + 1)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (estimate + math.prod(map(weighted_probability, children.values()))) / 2
        if children
        else estimate
    )


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_code_lengths_match_reference_ctw(documents, depth):
    train_texts = ["abracadabra abra", "cadabra é abra", ""]
    eval_texts = ["abrab", "unseen 漢\x00", None]
    trees = defaultdict(list)
    for prefix, *event in (
        bit_context
        for text in train_texts
        for bit_context in iter_bit_contexts(text, depth)
    ):
        trees[prefix].append(event)
    rows = (
        code_lengths(documents(train_texts + eval_texts), col("doc_id") < 3, depth)
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(rows, train_texts + eval_texts, strict=True):
        probs = [
            weighted_probability([*trees[prefix], event])
            / weighted_probability(trees[prefix])
            for prefix, *event in iter_bit_contexts(text, depth)
        ]
        assert row.log10_probability == pytest.approx(sum(map(math.log10, probs)))
        assert row.bits_per_byte == pytest.approx(
            -8 * sum(map(math.log2, probs)) / len(probs)
        )


def test_untrained_model_uses_eight_bits_per_byte(documents):
    rows = code_lengths(documents(["abc", None]), lit(None).cast("boolean")).collect()
    assert [row.bits_per_byte for row in rows] == pytest.approx([8, 8])


def test_scores_are_independent_of_broadcast_term_count(documents):
    docs = documents(
        [*EDGE_CASE_TEXTS, random_text(random.Random(0), 300)],
        ids=[None, 1, 1, *range(len(EDGE_CASE_TEXTS) - 2)],
    )
    is_train = col("doc_id") % 2 == 0
    models = {
        "words": train_unigram_model(docs, is_train)[0],
        "tree": context_tree_model(docs, is_train),
    }
    results = [
        score_texts(docs, models, size).select("words.*", "tree.*").collect()
        for size in (0, 20, 10**6)
    ]
    for rows in results:
        assert len(rows) == len(EDGE_CASE_TEXTS) + 1
        assert sum(sorted(rows), ()) == pytest.approx(sum(sorted(results[0]), ()))


def test_unigram_scores_match_reference_counts(spark, corpus):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng, 60).title() for _ in range(30))]
    tokenized = [[*split_words(ascii_lower(text)), None] for text in texts]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(texts))
    ]
    counts = Counter(
        token
        for tokens, skip in zip(tokenized, held_out, strict=True)
        if not skip
        for token in tokens
    )
    rows = (
        reports.language_model_scores(spark, corpus(documents=make_text_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.held_out for row in rows] == held_out
    for row, tokens in zip(rows, tokenized, strict=True):
        probs = [
            (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            for token in tokens
        ]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert (row.train_tokens, row.base_score) == (
            counts.total(),
            pytest.approx(sum(map(math.log10, probs))),
        )


def test_unseen_text_compresses_better_than_shuffled_text(documents):
    rng = random.Random(0)
    unseen = random_text(rng, 200)
    docs = documents(
        [random_text(rng, 30_000), unseen, "".join(rng.sample(unseen, len(unseen)))]
    )
    _, unseen_row, shuffled_row = (
        code_lengths(docs, col("doc_id") == 0).orderBy("doc_id").collect()
    )
    assert unseen_row.bits_per_byte < 2 < 6 < shuffled_row.bits_per_byte
