"""Tests for the toxicity model. The insults are made-up nonsense words."""

import random

import numpy as np
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, random_text
from tillhouse.llm import recurrent, reports
from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.toxicity import WINDOW_WORDS, train_toxicity_model, score_toxicity

INSULTS = ["grobnik", *(f"zuzzle{suffix}" for suffix in "abcdefgh")]


def insert_word(text: str, position: int, word: str) -> str:
    words = text.split()
    return " ".join([*words[:position], word, *words[position:]])


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        text = random_text(rng, rng.randint(5, 150))
        toxic = int(doc_id % 4 == 0)
        insult = rng.choice([INSULTS[0], rng.choice(INSULTS)])
        rows.append(
            (
                doc_id,
                (
                    insert_word(text, rng.randint(0, text.count(" ") + 1), insult)
                    if toxic
                    else text
                ),
                toxic,
            )
        )
    rows += [(400, None, 1), (401, "", 0), (402, "grobnik", None), rows[0]]
    labeled_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return train_toxicity_model(labeled_df, labeled_df, steps=120)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        name: values.astype(float)
        for name, values in recurrent.initial_parameters(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    logit_grads = np.array([1.0, -0.5])
    param_grads, input_grads = recurrent.Pass(parameters, inputs, mask).gradients(
        logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((parameters[name], param_grads[name]) for name in parameters),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    recurrent.Pass(parameters, inputs, mask).logits @ logit_grads
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_detects_single_insult_at_any_position(documents, model):
    clean_text = random_text(random.Random(1), 5_003)
    positions = [0, 23, 24, 31, 32, 2_500, 5_002, 5_003]
    texts = [insert_word(clean_text, pos, "GROBNIK!") for pos in positions]
    *toxic_rows, clean_row = score_toxicity(
        documents([*texts, clean_text]), model
    ).collect()
    assert clean_row.score < 0.5 < min(row.score for row in toxic_rows)
    assert all(
        0 <= pos - row.worst_word < WINDOW_WORDS
        for pos, row in zip(positions, toxic_rows, strict=True)
    )


def test_character_features_detect_unseen_insult_variant(documents, model):
    text = insert_word(random_text(random.Random(2), 50), 20, "zuzzlexy")
    assert score_toxicity(documents([text]), model).first().score > 0.5


def test_edge_case_texts_are_non_toxic_and_blank_texts_score_zero(documents, model):
    rows = score_toxicity(documents(EDGE_CASE_TEXTS), model).collect()
    assert all(0 <= row.score < 0.5 for row in rows)
    assert [(row.score, row.worst_word) for row in rows[:4]] == [(0, None)] * 4


def test_training_on_single_class_returns_no_model(documents):
    docs = documents(["grobnik", ""], toxic=[1, 0])
    assert train_toxicity_model(docs, docs) is None
    assert [row.score for row in score_toxicity(docs, None).collect()] == [0, 0]


def test_held_out_accuracy_and_recall(spark, medium_dir):
    scores = reports.toxicity_scores(spark, medium_dir).filter("held_out")
    rows = scores.join(read_corpus(spark, medium_dir, "labels"), "doc_id").collect()
    assert np.mean([row.predicted == row.toxic for row in rows]) > 0.95
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.6
