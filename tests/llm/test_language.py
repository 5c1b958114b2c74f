import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, random_text
from tillhouse.llm import reports
from tillhouse.llm.batches import sizes_to_offsets
from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.language import (
    MAX_LANGUAGES,
    viterbi_decode,
    identify_languages,
    train_language_profiles,
)


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(0)
    rows = [
        (random_text(rng, 400 - 50 * rank, language), language)
        for rank, language in enumerate(SYLLABLES)
    ]
    invalid_rows = [(None, "north"), ("no label", None), ("123", "digits")]
    return train_language_profiles(
        spark.createDataFrame(rows + invalid_rows, "text string, lang string")
    )


@pytest.mark.parametrize("penalty", [0.0, 0.7, 3.0])
def test_viterbi_path_score_matches_brute_force(penalty):
    offsets = sizes_to_offsets([3, 0, 6, 1, 6, 0])
    scores = np.random.default_rng(0).normal(size=(3, offsets[-1]))
    states = viterbi_decode(scores, offsets, penalty)

    def score_path(path, start):
        n_switches = sum(previous != current for previous, current in pairwise(path))
        return (
            sum(scores[state, word] for word, state in enumerate(path, start))
            - penalty * n_switches
        )

    for start, end in pairwise(offsets):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=end - start)
        )
        assert score_path(states[start:end], start) == pytest.approx(best_score)


def test_spans_split_at_language_and_script_changes(documents, profiles):
    rng = random.Random(1)
    parts = [
        (language, random_text(rng, size, language))
        for language, size in [("north", 20), ("south", 60), ("east", 1)]
    ]
    text = ". ".join(part for _, part in parts)
    row = identify_languages(documents([text]), profiles).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == parts
    assert row.lang_pred == "south"
    assert row.score == pytest.approx(len(parts[1][1].replace(" ", "")) / row.n_letters)


def test_single_foreign_word_does_not_create_span(documents, profiles):
    rng = random.Random(2)
    text = f"{random_text(rng, 30_000)} cióquelaña {random_text(rng, 10).upper()}"
    assert [
        tuple(span)
        for span in identify_languages(documents([text]), profiles).first().spans
    ] == [(0, len(text), "north")]


def test_only_texts_without_letters_are_undetermined(documents, profiles):
    assert sorted(profiles.languages) == sorted(SYLLABLES)
    for row in identify_languages(
        documents([*EDGE_CASE_TEXTS, "́"]), profiles
    ).collect():
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_unknown_script_falls_back_to_most_common_language_with_zero_score(
    documents, profiles
):
    row = identify_languages(documents(["ελληνικά γράμματα"]), profiles).first()
    assert (row.lang_pred, row.score, row.spans[0].lang) == (
        profiles.languages[0],
        0,
        "und",
    )


def test_too_many_distinct_language_labels_raises(spark):
    with pytest.raises(ValueError, match="different values"):
        train_language_profiles(
            spark.range(MAX_LANGUAGES + 1).selectExpr("'word' AS text", "id AS lang")
        )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = reports.document_languages(spark, medium_dir).join(
        read_corpus(spark, medium_dir), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
