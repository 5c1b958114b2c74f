import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_TEXTS, sha256
from tillhouse.llm import bpe, reports
from tillhouse.llm.corpus import read_corpus


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.from_file()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_merging_in_rank_order(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    ranks = {}
    while len(vocab) < 25:
        pair = tuple(rng.choices(range(len(vocab)), k=2))
        if (merged := vocab[pair[0]] + vocab[pair[1]]) not in vocab and len(merged) < 7:
            ranks[pair] = len(vocab)
            vocab.append(merged)
    merges = bpe.Merges(
        {0: "a", 1: "b"}, [(*pair, token) for pair, token in ranks.items()]
    )
    for size in range(1, 60):
        tokens = rng.choices([0, 1], [3, 1], k=size)
        word = "".join(vocab[token] for token in tokens)
        while candidates := [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in ranks
        ]:
            token, pos = min(candidates)
            tokens[pos : pos + 2] = [token]
        assert merges.encode(word) == tokens


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text(max_size=6)
        | st.sampled_from(["<|endoftext|>", "<|ENDOFTEXT|>", "'S", "'ll", "Σ ", "̣"])
    )
)
def test_encode_and_decode_match_reference_tokenizer(tokenizer, library, parts):
    expected = library.encode("".join(parts), add_special_tokens=False).ids
    token_ids = tokenizer.encode(pa.array(["".join(parts)]))
    assert token_ids.to_pylist() == [expected]
    assert tokenizer.decode(token_ids).to_pylist() == [
        library.decode(expected, skip_special_tokens=False)
    ]


def test_very_long_word_is_encoded_without_truncation(tokenizer, library):
    word = "".join(random.Random(0).choices("aehnrst", k=200_000))
    assert tokenizer.encode(pa.array([word])).to_pylist() == [library.encode(word).ids]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.text("ab", min_size=1, max_size=4), unique=True), max_size=6),
    st.integers(0, 40),
)
def test_token_cache_returns_same_ids_at_any_capacity(chunks, max_bytes):
    cache = bpe.TokenCache(max_bytes)
    cache_misses = []

    def encode_code_points(strings):
        cache_misses[:] = strings.to_pylist()
        return pa.array(
            [list(map(ord, string)) for string in cache_misses], pa.list_(pa.int32())
        )

    for strings in chunks:
        token_ids = cache.token_ids(pa.array(strings, pa.string()), encode_code_points)
        assert token_ids.to_pylist() == [list(map(ord, string)) for string in strings]
        assert sum(map(len, set(strings) - set(cache_misses))) <= max_bytes


def test_encode_then_decode_matches_round_trip(documents, tokenizer, library):
    docs = documents(EDGE_CASE_TEXTS).coalesce(1)
    rows = bpe.round_trip(docs, tokenizer).collect()
    assert [row.token_ids for row in rows] == [
        library.encode(text or "").ids for text in EDGE_CASE_TEXTS
    ]
    assert bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect() == rows


def test_decode_skips_null_and_unknown_ids(tokenizer):
    assert tokenizer.decode(
        pa.array([None, [], [None, -1, 10**6, 0, 1]])
    ).to_pylist() == ["", "", '! "']


def test_unsupported_tokenizer_type_raises():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Tokenizer.from_file("byte_bpe_50k.json")


def test_digests_match_reference_tokenizer(spark, small_dir, library):
    for row in (
        reports.token_round_trips(spark, small_dir)
        .join(read_corpus(spark, small_dir), "doc_id")
        .collect()
    ):
        ids = library.encode(row.text, add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            sha256(" ".join(map(str, ids))),
        )
        assert row.decoded_sha256 == sha256(
            library.decode(ids, skip_special_tokens=False)
        )
