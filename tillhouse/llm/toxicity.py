"""Toxicity scoring using a bidirectional gated recurrent network with attention pooling.

The network scores sliding windows of words, and a text's score is the maximum over its windows. Each word has a
word-level and a character-level input. Both combine a learned embedding with a count-based feature, computed in Spark,
that measures how strongly the word or its prefix is associated with toxic texts. Labels are per text (multiple-instance
learning): training raises the top window score of a toxic text and lowers all window scores of a clean one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    greatest,
    lit,
    sequence,
    split,
    sqrt,
    transform,
    xxhash64,
)

from tillhouse.llm import recurrent
from tillhouse.llm.batches import (
    Columns,
    annotate,
    sizes_to_offsets,
    lists_by_row,
    map_batches,
    offsets_to_parent_indices,
    expand_ranges,
    chunk_text_batches,
)
from tillhouse.llm.corpus import (
    sample_by_hash,
    evaluate_once,
    sample_rows,
    text_or_empty,
)
from tillhouse.llm.words import PUNCTUATION_LOWERCASE_TABLE, Texts, Words, buckets
from tillhouse.storage.scratch import materialize

WINDOW_WORDS, WINDOW_STRIDE = 32, 24

_HIDDEN, _EMBEDDING, _EMBEDDING_BITS = 12, 4, 16
_STEM_BYTES = (4, 5, 6, 7)
_MAX_CUES = 200_000
_SUSPECT_WINDOWS = 2
_WINDOWS_PER_EXAMPLE = 4
_EXAMPLE_WORD_BYTES = 64
_EXAMPLES_PER_STEP = 64
_LEARNING_RATE = 0.02
_EMBEDDING_RATE = 0.1
# Input noise keeps the network from memorising individual training windows through small feature differences.
_INPUT_NOISE = 0.02
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class Cues:
    """The hashed words and stems most associated with toxicity, with their counts in clean and toxic texts."""

    hashes: pa.Array
    uses: np.ndarray
    toxic_share: float

    def evidence(
        self, vocabulary: pa.Array, leave_out_label: int | None = None
    ) -> np.ndarray:
        """Return a confidence-weighted toxicity association from 0 to 1 for each word and its highest-scoring stem.

        For a training text, pass its label as ``leave_out_label`` to use leave-one-out counts and avoid target leakage.
        """
        counts = np.maximum(self.uses - np.equal([0, 1], leave_out_label), 0)
        total = counts.sum(axis=1)
        prior = self.toxic_share
        rate = np.clip(counts[:, 1] / np.maximum(total, 1), prior, 1 - 1e-9)
        log_likelihood_ratio = total * (
            rate * np.log(rate / prior) + (1 - rate) * np.log((1 - rate) / (1 - prior))
        )
        strength = np.append(
            (rate - prior) / (1 - prior) * np.tanh(log_likelihood_ratio / 16), 0
        ).astype(np.float32)
        cues = _cue_hashes(vocabulary)
        scores = strength[
            pc.index_in(cues.ravel(), self.hashes).fill_null(-1).to_numpy()
        ].reshape(cues.shape)
        return np.column_stack([scores[0], scores[1:].max(axis=0)])


@dataclass(frozen=True)
class ToxicityModel:
    """The cues and weights needed for inference, at most 8 MB in total."""

    cues: Cues
    word_embedding: np.ndarray
    character_embedding: np.ndarray
    network: recurrent.Parameters


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    cue_docs_per_label: int = 20_000,
    fit_docs_per_label: int = 4_000,
    steps: int = 300,
) -> ToxicityModel | None:
    """Train on documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``). Return None if a class has no words.

    Spark counts cues in up to ``cue_docs_per_label`` full texts per label. The network is then fitted on up to
    ``fit_docs_per_label`` of them, using four windows each, so full texts are never collected to the driver. Null
    labels are ignored. Exact duplicates and most near-duplicates count once per label, since their rare words would
    otherwise all appear toxic.
    """

    def stratified_sample(sample_fn):
        return reduce(
            DataFrame.unionByName,
            (sample_fn(col("toxic") == label) for label in (0, 1)),
        )

    labels = labels.select("doc_id", col("toxic").cast("int")).filter("toxic IN (0, 1)")
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi").distinct()
    sampled = stratified_sample(
        lambda has_label: sample_by_hash(
            labels.filter(has_label), "doc_id", cue_docs_per_label
        )
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy(_min_hash(), "toxic").orderBy("doc_id", "text")
    )
    texts = materialize(
        texts.withColumn("copy", row_number).filter("copy = 1").drop("copy")
    )

    cues = _count_cues(texts)
    broadcast_cues = docs.sparkSession.sparkContext.broadcast(cues)
    train_df = stratified_sample(
        lambda has_label: sample_rows(
            texts.filter(has_label), "doc_id", fit_docs_per_label
        )
    )
    schema = "doc_id long, toxic int, windows array<binary>"
    examples = map_batches(
        train_df,
        lambda batches: _training_windows(batches, broadcast_cues.value),
        schema,
    )
    examples = examples.filter("size(windows) > 0").toArrow().sort_by("doc_id")
    return _fit(examples, cues, steps) if len(examples["toxic"].unique()) == 2 else None


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``score``, the maximum window probability, and ``worst_word``, the word offset of the first such window.

    Texts without words get a score of 0 and a null ``worst_word``, as do all texts when ``model`` is None.
    """
    if model is None:
        return docs.withColumns(
            {"score": lit(0.0), "worst_word": lit(None).cast("long")}
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs,
        lambda texts: _score(texts, broadcast_model.value),
        "score double, worst_word long",
    )


class _Windows:
    """Sliding windows over a batch of texts. Column w of ``word_ids`` holds window w, padded with -1."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.split(texts, PUNCTUATION_LOWERCASE_TABLE)
        lengths = np.diff(words.bounds)
        counts = np.maximum(-((WINDOW_WORDS - lengths) // WINDOW_STRIDE) + 1, 1) * (
            lengths > 0
        )
        self.bounds = sizes_to_offsets(counts)
        self.rows = offsets_to_parent_indices(self.bounds)
        # Shift the last window back to align with the end of the text.
        last_starts = np.maximum(lengths - WINDOW_WORDS, 0)[self.rows]
        self.starts = np.minimum(
            expand_ranges(np.zeros_like(counts), counts) * WINDOW_STRIDE, last_starts
        )
        positions = self.starts + np.arange(WINDOW_WORDS)[:, None]
        ids = words.ids.take(words.bounds[self.rows] + positions, mode="clip")
        self.word_ids = np.where(positions < lengths[self.rows], ids, -1)

    def ranked(self, scores: np.ndarray) -> np.ndarray:
        """Return window indices sorted by text, then by descending score."""
        return np.lexsort((-scores, self.rows))


class _EmbeddingIndices:
    """Embedding table indices for a vocabulary's words and their character trigrams."""

    def __init__(self, vocabulary: pa.Array):
        words = Texts.of(vocabulary)
        self._starts = words.bounds[:-1]
        self._sizes = np.diff(words.bounds)
        self._words = buckets(words.hashes(), _EMBEDDING_BITS)
        self._trigrams = buckets(next(words.gram_hashes([3])), _EMBEDDING_BITS)

    def vectors(self, model: ToxicityModel, cue_scores: np.ndarray) -> np.ndarray:
        """Return each word's input vector, followed by a row of zeros for padding."""
        trigram_sums = np.add.reduceat(
            model.character_embedding.take(self._trigrams, axis=0), self._starts
        )
        features = [
            model.word_embedding[self._words],
            trigram_sums / self._sizes[:, None],
            cue_scores,
        ]
        return np.pad(np.hstack(features, dtype=np.float32), ((0, 1), (0, 0)))

    def descend(self, model: ToxicityModel, updates: np.ndarray) -> None:
        """Apply a gradient descent step to the embeddings in place, given the update for each word's vector."""
        np.subtract.at(model.word_embedding, self._words, updates[:, :_EMBEDDING])
        trigram_updates = (
            updates[:, _EMBEDDING : 2 * _EMBEDDING] / self._sizes[:, None]
        ).astype(np.float32)
        np.subtract.at(
            model.character_embedding,
            self._trigrams,
            np.repeat(trigram_updates, self._sizes, axis=0),
        )


def _run_forward_pass(
    model: ToxicityModel, vectors: np.ndarray, word_ids: np.ndarray
) -> recurrent.Pass:
    return recurrent.Pass(
        model.network, vectors.take(word_ids, axis=0).transpose(0, 2, 1), word_ids >= 0
    )


def _score(texts: pa.Array, model: ToxicityModel) -> Columns:
    windows = _Windows(texts)
    vocabulary = windows.words.vocabulary
    vectors = _EmbeddingIndices(vocabulary).vectors(
        model, model.cues.evidence(vocabulary)
    )
    logits = np.empty(len(windows.rows))
    for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
        batch = slice(start, start + _WINDOW_BATCH_SIZE)
        logits[batch] = _run_forward_pass(
            model, vectors, windows.word_ids[:, batch]
        ).logits
    has_words = np.diff(windows.bounds) > 0
    top_windows = windows.ranked(logits)[windows.bounds[:-1][has_words]]
    scores = np.zeros(len(texts))
    starts = np.zeros(len(texts), np.int64)
    scores[has_words], starts[has_words] = (
        recurrent.sigmoid(logits[top_windows]),
        windows.starts[top_windows],
    )
    return {"score": scores, "worst_word": pa.array(starts, mask=~has_words)}


def _min_hash() -> Column:
    """Return the MinHash of a text's five-word shingles, which its near-duplicates are likely to share."""

    def min_shingle_hash(words: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(words) - 4, lit(1)))
        return array_min(
            transform(starts, lambda start: xxhash64(F.slice(words, start, 5)))
        )

    return evaluate_once(split("text", " "), min_shingle_hash)


def _cue_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Return one row of hashes for the full words and one row per stem length."""
    forms = [
        vocabulary,
        *(pc.binary_slice(vocabulary, 0, size) for size in _STEM_BYTES),
    ]
    return np.array(
        [Texts.of(form).hashes().view(np.int64) ^ i for i, form in enumerate(forms)]
    )


def _count_cues(texts: DataFrame) -> Cues:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_text_batches(batches):
            words = Words.split(chunk["text"], PUNCTUATION_LOWERCASE_TABLE)
            rows, ids = np.divmod(
                pc.unique(
                    offsets_to_parent_indices(words.bounds) << 32 | words.ids
                ).to_numpy(),
                1 << 32,
            )
            labels, hashes = chunk["toxic"].to_numpy()[rows], _cue_hashes(
                words.vocabulary
            )
            cues = pa.array(hashes.ravel()).dictionary_encode()
            by_word = {
                "clean": np.bincount(ids, 1 - labels),
                "toxic": np.bincount(ids, labels),
            }
            by_cue = {
                name: np.bincount(cues.indices, np.tile(freqs, len(hashes)))
                for name, freqs in by_word.items()
            }
            yield {
                "cue": cues.dictionary,
                **{name: freqs.astype(np.int64) for name, freqs in by_cue.items()},
            }

    counts = map_batches(texts, count_partition, "cue long, clean long, toxic long")
    counts = materialize(
        counts.groupBy("cue").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    clean_total, toxic_total = (
        1 + (total or 0) for total in counts.agg(F.sum("clean"), F.sum("toxic")).first()
    )
    prior = toxic_total / (clean_total + toxic_total)
    frequency = col("clean") + col("toxic")
    residual = (col("toxic") - prior * frequency) / sqrt(frequency)
    top = (
        counts.filter((col("toxic") > 1) & (residual > 0))
        .orderBy(residual.desc(), "cue")
        .limit(_MAX_CUES)
        .toArrow()
    )
    return Cues(
        top["cue"].combine_chunks(),
        np.column_stack([top["clean"], top["toxic"]]),
        prior,
    )


def _training_windows(
    batches: Iterator[pa.RecordBatch], cues: Cues
) -> Iterator[Columns]:
    """Yield each labelled text's top windows by cue score and an equal number of hash-sampled ones, as short texts.

    Without the sampled windows, the network would have no examples of ordinary text.
    """
    for chunk in chunk_text_batches(batches):
        for label in chunk["toxic"].unique().to_pylist():
            subset = chunk.filter(pc.equal(chunk["toxic"], label))
            windows = _Windows(subset["text"])
            vocabulary = windows.words.vocabulary
            cue_scores = np.append(cues.evidence(vocabulary, label).sum(axis=1), 0)
            ranks = np.arange(len(windows.rows)) - windows.bounds[windows.rows]
            priority = (
                Texts.of(vocabulary)
                .hashes()[windows.word_ids]
                .sum(axis=0)
                .astype(float)
            )
            priority[
                windows.ranked(cue_scores[windows.word_ids].max(axis=0))[
                    ranks < _SUSPECT_WINDOWS
                ]
            ] = np.inf
            selected = windows.ranked(priority)[ranks < _WINDOWS_PER_EXAMPLE]
            ids = windows.word_ids[:, selected].T
            words = (
                pc.binary_slice(vocabulary, 0, _EXAMPLE_WORD_BYTES)
                .cast(pa.binary())
                .take(ids[ids >= 0])
            )
            texts = pc.binary_join(
                lists_by_row(words, np.nonzero(ids >= 0)[0], len(selected)), b" "
            )
            window_lists = lists_by_row(texts, windows.rows[selected], len(subset))
            yield {
                "doc_id": subset["doc_id"],
                "toxic": subset["toxic"],
                "windows": window_lists,
            }


def _fit(examples: pa.Table, cues: Cues, steps: int) -> ToxicityModel:
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2, 1 << _EMBEDDING_BITS, _EMBEDDING), np.float32)
    model = ToxicityModel(
        cues,
        *embeddings,
        recurrent.initial_parameters(2 * _EMBEDDING + 2, _HIDDEN, rng),
    )

    # Leave-one-out cue scores depend on the text's label, so each label gets its own range of word ids.
    vocabularies, cue_scores, bags = [], [], []
    for label in (0, 1):
        window_lists = examples.filter(pc.equal(examples["toxic"], label))[
            "windows"
        ].combine_chunks()
        windows = _Windows(window_lists.flatten())
        sizes = window_lists.value_lengths().to_numpy()
        ids = np.where(
            windows.word_ids >= 0, windows.word_ids + sum(map(len, vocabularies)), -1
        )
        bags.append(
            ids.T[
                sizes_to_offsets(sizes)[:-1, None]
                + np.arange(_WINDOWS_PER_EXAMPLE) % sizes[:, None]
            ]
        )
        vocabularies.append(windows.words.vocabulary)
        cue_scores.append(cues.evidence(windows.words.vocabulary, label))
    vocabulary = pa.concat_arrays(vocabularies)
    cue_scores = np.vstack(cue_scores)

    optimizer = recurrent.Adam(model.network)
    labels = np.repeat([False, True], _EXAMPLES_PER_STEP // 2)[:, None]
    # Hard negatives are rare, so oversample clean texts whose most recent toxicity score was high.
    sampling_weights = np.full(len(bags[0]), 0.1)
    for lr_scale in np.linspace(1, 0, steps, endpoint=False).tolist():
        negatives = rng.choice(
            len(sampling_weights),
            len(labels) // 2,
            p=sampling_weights / sampling_weights.sum(),
        )
        batch = (
            np.concatenate([bags[0][negatives], rng.choice(bags[1], len(negatives))])
            .reshape(-1, WINDOW_WORDS)
            .T
        )
        unique_ids = np.unique(batch[batch >= 0])
        word_ids = np.where(batch >= 0, np.searchsorted(unique_ids, batch), -1)
        embedding_indices = _EmbeddingIndices(vocabulary.take(unique_ids))
        vectors = embedding_indices.vectors(model, cue_scores[unique_ids])
        vectors[:-1] += _INPUT_NOISE * rng.standard_normal(
            vectors[:-1].shape, np.float32
        )
        result = _run_forward_pass(model, vectors, word_ids)

        logits = result.logits.reshape(len(labels), -1)
        sampling_weights[negatives] = 0.02 + recurrent.sigmoid(
            logits[: len(negatives)].max(axis=1)
        )
        loss_mask = ~labels | (
            np.arange(_WINDOWS_PER_EXAMPLE) == logits.argmax(axis=1, keepdims=True)
        )
        grads, input_grads = result.gradients(
            (loss_mask * (recurrent.sigmoid(logits) - labels)).ravel() / len(labels)
        )
        optimizer.update(grads, _LEARNING_RATE * lr_scale)
        vector_grads = np.zeros_like(vectors)
        np.add.at(vector_grads, word_ids, input_grads.transpose(0, 2, 1))
        embedding_indices.descend(model, _EMBEDDING_RATE * lr_scale * vector_grads[:-1])
    return model
