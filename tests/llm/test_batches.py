"""Tests for batching, splitting and sampling texts for vectorized processing."""

from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import ascii_lower, split_words
from tillhouse.llm.batches import annotate, chunk_slices, rebatch_by_key
from tillhouse.llm.corpus import sample_rows
from tillhouse.llm.words import WHITE_SPACE_LOWERCASE_TABLE, Texts, Words

TEXTS = st.lists(st.text("aB é\n\t\x00漢", max_size=12), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 30))
def test_chunks_cover_each_text_exactly_once(texts, chunk_bytes):
    array = pa.array(texts, pa.string())
    chunks = [
        array[chunk_slice].to_pylist()
        for chunk_slice in chunk_slices(array, chunk_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(
        sum(len(text.encode()) for text in chunk[:-1]) <= chunk_bytes
        for chunk in chunks
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_splitting_matches_regex_reference(texts):
    words = Words.split(
        pa.array(["sliced off", *texts])[1:], WHITE_SPACE_LOWERCASE_TABLE
    )
    all_words = [word.decode() for word in words.vocabulary.take(words.ids).to_pylist()]
    words_per_text = [
        all_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert words_per_text == [split_words(ascii_lower(text)) for text in texts]


def test_similar_words_have_no_hash_collisions():
    words = pa.array("".join(letters) for letters in product("aeinrst", repeat=7))
    assert len(set(Texts.of(words).hashes().tolist())) == len(words)


@pytest.mark.parametrize("min_rows", [1, 4, 100])
def test_rebatching_keeps_each_key_in_one_batch(min_rows):
    keys = [1, 1, 1, 1, 1, 1, 1, 2, 3, 3, 3, 4, 5, 5]
    batches = pa.table({"key": keys}).to_batches(max_chunksize=3)
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", min_rows)
    ]
    assert sum(rebatched, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == 5


def test_invalid_utf8_bytes_are_replaced(spark):
    # The invalid byte sequence is synthetic.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        annotate(invalid_df, lambda texts: {"seen": texts}, "seen string").first().seen
        == "a�b"
    )


def test_filter_on_udf_output_does_not_reevaluate_udf(documents):
    result_df = annotate(
        documents(["a", "b"]),
        lambda texts: {"one": texts, "two": texts},
        "one string, two string",
    )
    assert (
        result_df.filter("one = 'a'")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_sample_is_bounded_and_independent_of_partitioning(documents):
    docs = documents(["same"] * 60, ids=list(range(30)) * 2)
    samples = [
        sorted(sample_rows(df, "doc_id", 8).collect())
        for df in (docs, docs.repartition(7))
    ]
    assert samples[0] == samples[1]
    assert 0 < len(samples[0]) <= 8
