"""Language identification for mixed-language text.

A word's script narrows its candidates to the languages written in that script. Each candidate is scored using
character n-grams, and Viterbi decoding with a language switch penalty labels the spans.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from tillhouse.llm.batches import (
    Columns,
    annotate,
    sizes_to_offsets,
    lists_by_row,
    map_batches,
    offsets_to_parent_indices,
    chunk_text_batches,
)
from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.words import Texts, Words, buckets

UNDETERMINED = "und"
MAX_LANGUAGES = 400

# The Unicode blocks of the major scripts. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_N_SCRIPTS = len(SCRIPT_RANGES) + 2
_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_GRAM_SIZES = (2, 3, 4)
_SMOOTHING = 0.02
# A language uses a script if at least this fraction of its words is written in it.
_MIN_SCRIPT_SHARE = 0.02
# Cap each word's penalty against a candidate language so that a single name or code cannot create a span.
_WORD_MARGIN = 6.0
_EXCLUDED_SCORE = -1e4

_RESULT_SCHEMA = "lang_pred string, score double, n_letters long, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's hashed feature log probabilities (256 KB) and scripts, by descending training data size."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray


def train_language_profiles(labelled: DataFrame) -> LanguageProfiles:
    """Train profiles from the ``text`` and ``lang`` columns. Rows with no language or no letters are ignored.

    Tasks emit feature counts rather than text. To bound the result size, more than ``MAX_LANGUAGES`` distinct labels
    raise a ``ValueError``.
    """
    labelled = labelled.filter("lang IS NOT NULL").select(
        text_or_empty().alias("text"), col("lang").cast("string")
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column has more than {MAX_LANGUAGES} different values"
        )
    totals = (
        map_batches(labelled, _count_features, "lang string, feature int, count long")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .agg(
            collect_list(struct("feature", "count")).alias("counts"),
            F.sum("count").alias("total"),
        )
        .toArrow()
        .sort_by([("total", "descending"), ("lang", "ascending")])
    )
    counts = np.zeros((totals.num_rows, _N_FEATURES + _N_SCRIPTS))
    for row, entries in zip(counts, totals["counts"]):
        row[entries.values.field("feature").to_numpy()] = entries.values.field(
            "count"
        ).to_numpy()
    features, scripts = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts, [_N_FEATURES])
    )
    smoothed = (1 - _SMOOTHING) * features + _SMOOTHING / _N_FEATURES
    return LanguageProfiles(
        totals["lang"].to_pylist(),
        np.log(smoothed).astype(np.float32),
        scripts >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``n_letters`` and ``spans`` (half-open code point ranges with language labels).

    ``lang_pred`` is the language whose spans contain the most letters, with ties broken by most training data.
    ``score`` is its share of the letters times its probability on those spans, or 0 for a script that no language
    uses. Texts without letters are labelled ``und`` with score 0, as is every text if ``profiles`` has no languages.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
    # Scale the chunk size to bound memory: each chunk holds one score per word and language.
    chunk_bytes = (32 << 20) // max(16, len(profiles.languages))
    return annotate(
        docs,
        lambda texts: _identify(texts, profiles_bc.value, switch_penalty),
        _RESULT_SCHEMA,
        "text",
        chunk_bytes,
    )


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the Viterbi state of each word, given ``scores[state, word]`` and the sequence offsets ``bounds``.

    All sequences are decoded together, sorted longest first, so the active ones at each step form a contiguous slice.
    """
    lengths = np.diff(bounds)
    rows = offsets_to_parent_indices(bounds)
    steps = np.arange(len(rows)) - bounds[rows]
    step_bounds = sizes_to_offsets(np.bincount(steps))
    packed_indices = (
        step_bounds[steps] + np.argsort(np.argsort(-lengths, kind="stable"))[rows]
    )
    relative_scores = np.empty_like(scores, order="C")
    relative_scores[:, packed_indices] = scores
    slices = list(zip(step_bounds[:-1].tolist(), step_bounds[1:].tolist()))

    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, end in slices:
        current = relative_scores[:, start:end]
        current += np.maximum(previous[:, : end - start], -switch_penalty)
        current -= np.maximum.reduce(current)
        previous = current

    states = relative_scores.argmax(axis=0)
    keep_state = relative_scores >= -switch_penalty
    positions = np.arange(len(rows))
    for (start, _), (next_start, next_end) in zip(slices[-2::-1], slices[::-1]):
        next_states = states[next_start:next_end]
        active = slice(start, start + len(next_states))
        np.copyto(
            states[active],
            next_states,
            where=keep_state[next_states, positions[active]],
        )
    return states[packed_indices]


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build code point lookup tables for script id (0 unless a letter or mark), letter flag and lowercase form."""
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = lower.tobytes().decode("utf-32-le", "surrogatepass")
    is_letter, is_mark = np.zeros((2, len(lower)), bool)
    for table, pattern in ((is_letter, r"\p{L}+"), (is_mark, r"\p{M}+")):
        for match in regex.finditer(pattern, characters):
            table[match.start() : match.end()] = True
    for upper in regex.findall(r"\p{Lu}", characters):
        lower[ord(upper)] = ord(upper.lower()[0])
    scripts = np.full(len(lower), _N_SCRIPTS - 1, np.uint8)
    for script, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            scripts[first : last + 1] = script
    return scripts * (is_letter | is_mark), is_letter, lower


class _ScriptWords(Words):
    """Text tokenized into same-script letter runs, with the script, letter count and features of each distinct word."""

    def __init__(self, strings: pa.Array):
        scripts, is_letter, lower = _character_tables()
        texts = Texts.of(strings).decoded()
        super().__init__(texts, scripts[texts.units])
        spellings = self.spellings
        spellings = Texts(lower[spellings.units], spellings.bounds)
        self.gram_bounds = spellings.bounds
        self.scripts = scripts[spellings.units[spellings.bounds[:-1]]]
        self.n_letters = np.add.reduceat(
            is_letter[spellings.units], spellings.bounds[:-1], dtype=np.int64
        )
        self.word_features = buckets(spellings.hashes(), _FEATURE_BITS)
        self.gram_features = [
            buckets(hashes, _FEATURE_BITS)
            for hashes in spellings.gram_hashes(_GRAM_SIZES)
        ]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = defaultdict(lambda: np.zeros(_N_FEATURES + _N_SCRIPTS, np.int64))
    for chunk in chunk_text_batches(batches):
        for language in chunk["lang"].unique().to_pylist():
            words = _ScriptWords(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            )
            word_counts = np.bincount(words.ids)
            np.add.at(
                counts[language],
                _N_FEATURES + words.scripts.astype(np.int64),
                word_counts,
            )
            np.add.at(counts[language], words.word_features, word_counts)
            for features in words.gram_features:
                np.add.at(
                    counts[language],
                    features,
                    np.repeat(word_counts, np.diff(words.gram_bounds)),
                )
    for language, feature_counts in counts.items():
        feature_ids = np.flatnonzero(feature_counts)
        yield {
            "lang": pa.repeat(language, len(feature_ids)),
            "feature": feature_ids,
            "count": feature_counts[feature_ids],
        }


def _word_scores(words: _ScriptWords, profiles: LanguageProfiles) -> np.ndarray:
    """Return log likelihoods by language and distinct word, relative to each word's best candidate."""
    scores = profiles.log_probabilities[:, words.word_features]
    for row, log_probs in zip(scores, profiles.log_probabilities):
        ngram_scores = sum(log_probs[features] for features in words.gram_features)
        row += np.add.reduceat(ngram_scores, words.gram_bounds[:-1]) / len(_GRAM_SIZES)
    is_candidate = profiles.uses_script[:, words.scripts]
    best_scores = scores.max(axis=0, where=is_candidate, initial=scores.min())
    relative_scores = np.where(
        is_candidate, np.maximum(scores - best_scores, -_WORD_MARGIN), _EXCLUDED_SCORE
    )
    return np.where(is_candidate.any(axis=0), relative_scores, 0)


def _identify(
    strings: pa.Array, profiles: LanguageProfiles, switch_penalty: float
) -> Columns:
    words = _ScriptWords(strings)
    n_texts = len(strings)
    n_languages = len(profiles.languages)
    ids = words.ids
    rows = offsets_to_parent_indices(words.bounds)
    n_letters = np.bincount(rows, words.n_letters[ids], n_texts).astype(np.int64)
    if not n_languages or not len(words):
        return {
            "lang_pred": [UNDETERMINED] * n_texts,
            "score": np.zeros(n_texts),
            "n_letters": n_letters,
            "spans": [[]] * n_texts,
        }
    scores = _word_scores(words, profiles).take(ids, axis=1)
    has_known_script = profiles.uses_script.any(axis=0)[words.scripts]
    states = np.where(
        has_known_script[ids],
        viterbi_decode(scores, words.bounds, switch_penalty),
        n_languages,
    )

    letter_counts = np.bincount(
        rows * (n_languages + 1) + states,
        words.n_letters[ids],
        n_texts * (n_languages + 1),
    )
    letter_counts = letter_counts.reshape(n_texts, -1)[:, :n_languages]
    predictions = letter_counts.argmax(axis=1)
    matches_prediction = states == predictions[rows]
    log_likelihoods = np.array(
        [np.bincount(rows, row * matches_prediction, n_texts) for row in scores]
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    confidence = likelihoods[predictions, np.arange(n_texts)] / likelihoods.sum(axis=0)

    labels = pa.array([*profiles.languages, UNDETERMINED])
    return {
        "lang_pred": labels.take(np.where(n_letters > 0, predictions, n_languages)),
        "score": confidence * letter_counts.max(axis=1) / np.maximum(n_letters, 1),
        "n_letters": n_letters,
        "spans": _build_spans(words, rows, states, labels),
    }


def _build_spans(
    words: Words, rows: np.ndarray, states: np.ndarray, labels: pa.Array
) -> pa.ListArray:
    first_words = np.flatnonzero(np.diff(rows * len(labels) + states, prepend=-1))
    last_words = np.append(first_words[1:], len(words)) - 1
    offsets = words.texts.bounds[rows[first_words]]
    fields = [
        words.starts[first_words] - offsets,
        words.ends[last_words] - offsets,
        labels.take(states[first_words]),
    ]
    return lists_by_row(
        pa.StructArray.from_arrays(fields, ["start", "end", "lang"]),
        rows[first_words],
        len(words.texts),
    )
