import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_text_rows,
    random_text,
    split_words,
)
from tillhouse.llm import reports
from tillhouse.llm.simhash import drop_near_duplicates, link_fingerprints


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % (1 << 64)).bit_count()


def random_nearby_fingerprints(rng, base, count, flip_counts):
    """Return distinct signed fingerprints generated by flipping random bits of ``base``."""
    values = {
        base ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice(flip_counts)))
        for _ in range(count)
    }
    return np.array(sorted(values), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(4, 100_000), (4, 16), (1, 100_000), (5, 100_000)]
)
def test_edges_produce_same_components_as_brute_force(spark, max_distance, bucket_rows):
    rng = random.Random(max_distance)
    values = random_nearby_fingerprints(rng, 0, 300, [2, 3, 4, 5])
    for _ in range(150):
        values += random_nearby_fingerprints(
            rng, rng.getrandbits(64), 4, [0, max_distance, max_distance + 1]
        )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, max_distance, bucket_rows).collect()
    close_pairs = [
        (a, b) for a in values for b in values if hamming_distance(a, b) <= max_distance
    ]
    assert reference_components(values, edges) == reference_components(
        values, close_pairs
    )


def test_dense_cluster_produces_few_edges_per_fingerprint(spark):
    values = random_nearby_fingerprints(random.Random(0), 0, 3_000, [2])
    edges = link_fingerprints(
        spark.createDataFrame([(value,) for value in values], "fingerprint long")
    )
    assert len(values) - 1 <= edges.count() < 10 * len(values)


def test_groups_match_all_pairs_comparison(spark, corpus):
    rng = random.Random(0)
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(5):
        words = random_text(rng, 300).split()
        for _ in range(12):
            words[rng.randrange(len(words))] = "Changed"
            texts.append(rng.choice(" \n").join(words))
    rng.shuffle(texts)
    fingerprints = [fingerprint(text) for text in texts]
    ids = range(len(texts))
    groups = reference_components(
        ids,
        [
            (a, b)
            for a in ids
            for b in ids
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
        ],
    )
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[group_id]) > 4
        for doc_id, group_id in groups.items()
    )
    rows = reports.simhash_groups(
        spark, corpus(documents=make_text_rows(texts))
    ).collect()
    assert sorted(rows) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id in ids
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(documents):
    texts = [
        "a b c d e",
        "A  B c d e",
        "a b c d e",
        "other",
        "same id",
        None,
        "",
        "nameless",
        "OTHER",
    ]
    docs = documents(
        texts, ids=[2, 5, 2, 3, 3, 7, 8, None, None], fingerprint=["own"] * 9
    )
    expected = [
        (2, "a b c d e"),
        (3, "other"),
        (3, "same id"),
        (7, None),
        (None, "nameless"),
    ]
    assert Counter(drop_near_duplicates(docs).collect()) == Counter(
        (*row, "own") for row in expected
    )


def test_deduplication_shuffles_texts_once(documents, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = (
        drop_near_duplicates(documents(["one", "two"]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.partition("LocalTableScan")[0].count("Exchange") == 1
