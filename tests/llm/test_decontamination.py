import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.batches import sizes_to_offsets
from tillhouse.llm.decontamination import find_contamination, text_without_spans
from tillhouse.llm.fm_index import FMIndex, suffix_array

SYMBOLS = st.lists(st.sampled_from([1, 1, 1, 2, 3, 70_000]), max_size=150)


@pytest.fixture
def items(spark):
    return lambda *rows: spark.createDataFrame(rows, "item_id long, text string")


@settings(deadline=None, database=None)
@given(SYMBOLS)
def test_suffix_array_matches_naive_sort(symbols):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None, database=None)
@given(
    SYMBOLS,
    st.lists(st.lists(st.integers(0, 4), min_size=1, max_size=4), min_size=1),
    st.integers(1, 9),
)
def test_fm_index_locates_all_occurrences(symbols, patterns, sample_rate):
    index = FMIndex(np.array(symbols), sample_rate)
    offsets = sizes_to_offsets([len(pattern) for pattern in patterns])
    match_ranges = index.search(np.concatenate(patterns), offsets[:-1], offsets[1:])
    for pattern, first, count in zip(patterns, *match_ranges, strict=True):
        expected = [
            start
            for start in range(len(symbols))
            if symbols[start : start + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_contaminated_spans_are_merged_and_removed(documents, items):
    edge_case_items = [(None, "nameless"), (3, None), (4, "?!"), (7, "two three four")]
    benchmark = items((7, "one two three four"), (10, "five"), *edge_case_items)
    texts = [
        "Été: ONE, two\nthree four five! Rest five.",
        "one two",
        "three four",
        "nameless é",
        None,
    ]
    result_df = find_contamination(
        documents(texts).coalesce(1), benchmark, window_words=3
    )
    assert result_df.select(
        "n_words", "n_hit", "item_ids", text_without_spans()
    ).collect() == [
        (8, 6, [7, 10], "Été: ! Rest ."),
        (2, 0, [], "one two"),
        (2, 0, [], "three four"),
        (2, 1, [], " é"),
        (0, 0, [], ""),
    ]


def test_results_are_independent_of_shard_and_block_size(documents, items):
    rng = random.Random(0)
    docs = documents(
        [" ".join(rng.choices("abcdé", k=rng.randrange(80))) for _ in range(30)]
    )
    benchmark = items(
        *(
            (item_id, " ".join(rng.choices("abcdé", k=rng.randint(3, 9))))
            for item_id in range(15)
        )
    )
    expected = sorted(find_contamination(docs, benchmark, window_words=4).collect())
    assert sum(row.n_hit for row in expected) > 100
    assert (
        sorted(
            find_contamination(
                docs, benchmark, 4, shard_bytes=100, block_bytes=150
            ).collect()
        )
        == expected
    )


def test_long_repetitive_text_yields_single_span(documents, items):
    row = find_contamination(
        documents(["la " * 100_000 + "end"]), items((1, "la " * 50))
    ).first()
    assert (row.item_ids, row.spans) == ([1], [(0, 100_000, 0, 299_999)])
