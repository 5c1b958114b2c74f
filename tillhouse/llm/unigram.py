"""A smoothed unigram model, used as the baseline for language model scores."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log10, zeroifnull

from tillhouse.llm.term_scores import TermModel, Terms, count_terms
from tillhouse.llm.words import WHITE_SPACE_LOWERCASE_TABLE, Words


def train_unigram_model(
    docs: DataFrame, is_train: Column, smoothing: float = 0.1
) -> tuple[TermModel, int]:
    """Return a model of all tokens in ``docs``, fitted where ``is_train`` is true, and the training token count.

    A text's tokens are its words, with A-Z lowercased, plus an end-of-text token. Additive smoothing increases every
    count by ``smoothing``, and all unseen tokens share a single out-of-vocabulary pseudocount.
    """
    counts = count_terms(docs, is_train, _tokenize, "binary")
    n_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum("count")), count_if(col("count") > 0)
    ).first()
    probability = (col("count") + smoothing) / (n_tokens + smoothing * (vocab_size + 1))
    return (
        TermModel(
            _tokenize, counts.withColumn("log10_probability", log10(probability))
        ),
        n_tokens,
    )


def _tokenize(texts: pa.Array) -> Terms:
    """Split each text into words and append the empty string as its end-of-text token."""
    words = Words.split(texts, WHITE_SPACE_LOWERCASE_TABLE)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([b""], words.vocabulary.type)]
    )
    ids = np.insert(words.ids, words.bounds[1:], len(words.vocabulary))
    return Terms(ids, vocabulary, words.bounds + np.arange(len(words.bounds)))
