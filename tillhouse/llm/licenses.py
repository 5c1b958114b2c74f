"""Find licence notices anywhere in a text.

MinHash LSH over sliding windows of word shingles retrieves candidate templates with a similar window. The words
around each candidate window are then compared exactly with the template's shingles. No text is shuffled.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from tillhouse.llm.batches import Columns, annotate, lists_by_row, expand_ranges
from tillhouse.llm.license_notices import STANDARD_NOTICES
from tillhouse.llm.words import PUNCTUATION_LOWERCASE_TABLE, Words, buckets, mix_bits

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2
MAX_TEMPLATE_BYTES = 2 << 20

# Maps a template's minimum shingle count to its window size in shingles. Sizes must be powers of two.
_WINDOW_SIZES = {1: 1, 4: 4, 16: 8}
_FILTER_BITS = 20

_MATCHES_SCHEMA = "matches array<struct<license: string, containment: double, start: long, end: long>>"


class _Match(NamedTuple):
    first_word: int
    end_word: int
    license: str
    n_found: int
    n_shingles: int


def bands_needed(similarity: float, probability: float) -> int:
    """Return the minimum band count for two windows of Jaccard ``similarity`` to collide with ``probability``."""
    miss_probability = 1 - similarity**ROWS_PER_BAND
    return (
        math.ceil(math.log(1 - probability, miss_probability))
        if miss_probability
        else 1
    )


class TemplateIndex:
    """A MinHash LSH index over the shingle windows of licence templates.

    A passage matches if it contains at least ``min_containment`` of a template's shingles. This limits the number of
    missing shingles, which gives a lower bound on the similarity of the template's best window. The number of bands
    is chosen so that this window alone collides with ``collision_probability``.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = STANDARD_NOTICES,
        min_containment: float = 0.8,
        collision_probability: float = 0.9999,
    ):
        texts = pa.array([text for _, text in templates], pa.string())
        words = Words.split(texts, PUNCTUATION_LOWERCASE_TABLE)
        if (
            texts.nbytes > MAX_TEMPLATE_BYTES
            or np.diff(words.bounds).min(initial=SHINGLE_WORDS) < SHINGLE_WORDS
        ):
            raise ValueError(
                f"Templates need {SHINGLE_WORDS} words each and at most {MAX_TEMPLATE_BYTES} bytes in all"
            )
        if not templates or not 0.6 <= min_containment <= 1:
            raise ValueError(
                "There must be a template, and min_containment must be from 0.6 to 1"
            )
        self._licenses = [license for license, _ in templates]
        self._vocabulary = words.vocabulary
        shingles = self._shingles(words)
        sequences = [
            shingles[start : end - SHINGLE_WORDS + 1]
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
        self._lengths = np.array([len(sequence) for sequence in sequences])
        self._sets = [frozenset(sequence.tolist()) for sequence in sequences]
        self._needed = [
            math.ceil(round(min_containment * len(shingle_set), 9))
            for shingle_set in self._sets
        ]
        self._reach = (self._lengths / min_containment).astype(np.int64)

        sizes = np.array(
            [
                max(size for min_len, size in _WINDOW_SIZES.items() if n >= min_len)
                for n in self._lengths
            ]
        )
        max_missing = np.round(self._lengths * (1 - min_containment), 9) // (
            self._lengths // sizes
        )
        self.least_similarity = float(
            ((sizes - max_missing) / (sizes + max_missing)).min()
        )
        self.n_bands = bands_needed(self.least_similarity, collision_probability)
        seeds = np.arange(1, self.n_bands * ROWS_PER_BAND + 1, dtype=np.uint64).reshape(
            -1, ROWS_PER_BAND
        )
        self._factors = (mix_bits(seeds) >> np.uint64(32)).astype(np.uint32) | 1

        keys, template_ids = [], []
        for size, band in self._bands(shingles):
            ids_for_size = np.flatnonzero(sizes == size)
            n_windows = self._lengths[ids_for_size] - size + 1
            keys.append(band[expand_ranges(words.bounds[ids_for_size], n_windows)])
            template_ids.append(np.repeat(ids_for_size, n_windows).astype(np.uint64))
        self._keys, template_ids = np.unique(
            [np.concatenate(keys), np.concatenate(template_ids)], axis=1
        )
        self._owners = template_ids.astype(np.int32)
        self._may_be_key = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_key[buckets(self._keys, _FILTER_BITS)] = True

    def scan(self, texts: pa.Array) -> Columns:
        words = Words.split(texts, PUNCTUATION_LOWERCASE_TABLE)
        shingles = self._shingles(words)
        matches_by_row = [[] for _ in range(len(texts))]
        for row, template_id, start, end in self._candidate_regions(words, shingles):
            matches_by_row[row].extend(
                self._verify(template_id, shingles[start:end].tolist(), start)
            )
        matches = [
            match
            for row_matches in matches_by_row
            for match in _remove_overlaps(row_matches)
        ]
        starts, ends = (
            np.array([match[field] for match in matches], np.int64) for field in (0, 1)
        )
        rows = words.rows_at(starts)
        fields = {
            "license": pa.array([match.license for match in matches], pa.string()),
            "containment": np.array(
                [match.n_found / match.n_shingles for match in matches]
            ),
            "start": words.texts.character_offsets(words.starts[starts], rows),
            "end": words.texts.character_offsets(words.ends[ends - 1], rows),
        }
        return {
            "matches": lists_by_row(
                pa.record_batch(fields).to_struct_array(), rows, len(texts)
            )
        }

    def _shingles(self, words: Words) -> np.ndarray:
        """Bit-pack the shingle starting at each word into an integer. Out-of-vocabulary words share one id."""
        vocab_ids = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.uint64)
            + 1
        )
        word_ids = np.pad(vocab_ids[words.ids], (0, SHINGLE_WORDS))
        return sum(
            word_ids[offset : offset + len(words)] << 21 * offset
            for offset in range(SHINGLE_WORDS)
        )

    def _bands(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the LSH key at each shingle, per band and window size. Sliding minima are computed by doubling."""
        hashes = (mix_bits(shingles) >> 32).astype(np.uint32)
        for factors in self._factors:
            minhashes, width = hashes * factors[:, None], 1
            for size in _WINDOW_SIZES.values():
                while width < size:
                    minhashes = np.minimum(minhashes[:, :-width], minhashes[:, width:])
                    width = 2 * width
                yield size, minhashes[0].astype(np.uint64) << 32 | minhashes[1]

    def _candidate_regions(
        self, words: Words, shingles: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return the row, template id and surrounding shingle range for each cluster of colliding windows."""
        collisions = []
        for _, band in self._bands(shingles):
            positions = np.flatnonzero(self._may_be_key[buckets(band, _FILTER_BITS)])
            low, high = (
                np.searchsorted(self._keys, band[positions], side)
                for side in ("left", "right")
            )
            template_ids = self._owners[expand_ranges(low, high - low)].astype(np.int64)
            collisions.append(template_ids << 32 | np.repeat(positions, high - low))
        template_ids, positions = np.divmod(
            np.unique(np.concatenate(collisions)), 1 << 32
        )
        rows = words.rows_at(positions)
        max_len = self._reach[template_ids]
        starts = np.maximum(positions - max_len, words.bounds[rows])
        ends = np.minimum(
            positions + max_len + max(_WINDOW_SIZES.values()),
            words.bounds[rows + 1] - SHINGLE_WORDS + 1,
        )
        is_start = np.ones(len(positions), bool)
        is_start[1:] = (
            (template_ids[1:] != template_ids[:-1])
            | (rows[1:] != rows[:-1])
            | (starts[1:] > ends[:-1])
        )
        ends = np.maximum(ends[np.roll(is_start, -1)], starts[is_start])
        return zip(
            *(
                values.tolist()
                for values in (
                    rows[is_start],
                    template_ids[is_start],
                    starts[is_start],
                    ends,
                )
            )
        )

    def _verify(
        self, template_id: int, region: list[int], offset: int
    ) -> Iterator[_Match]:
        """Yield the spans in ``region`` that meet the containment threshold within the template's length limit."""
        expected = self._sets[template_id]
        min_hits = self._needed[template_id]
        max_len = int(self._reach[template_id])
        if len(expected.intersection(region)) < min_hits:
            return
        hits = [
            (pos, shingle)
            for pos, shingle in enumerate(region, offset)
            if shingle in expected
        ]
        counts, left = Counter(), 0
        for pos, shingle in hits:
            counts[shingle] += 1
            while pos - hits[left][0] >= max_len or counts[hits[left][1]] > 1:
                counts[hits[left][1]] -= 1
                if not counts[hits[left][1]]:
                    del counts[hits[left][1]]
                left += 1
            if len(counts) >= min_hits:
                yield _Match(
                    hits[left][0],
                    pos + SHINGLE_WORDS,
                    self._licenses[template_id],
                    len(counts),
                    len(expected),
                )


def scan_licenses(docs: DataFrame, index: TemplateIndex | None = None) -> DataFrame:
    """Add ``matches`` (in text order, with code point ranges) and their sorted, distinct ``licenses``.

    Matching ignores case, punctuation and line breaks. When matches overlap, the one with the highest score (matched
    minus missing shingles) is reported, with ties broken by licence name. Texts without a notice get empty arrays.
    """
    index_bc = docs.sparkSession.sparkContext.broadcast(index or TemplateIndex())
    scanned = annotate(
        docs, lambda texts: index_bc.value.scan(texts), _MATCHES_SCHEMA, "text", 1 << 18
    )
    return scanned.withColumn("licenses", sort_array(array_distinct("matches.license")))


def _remove_overlaps(matches: list[_Match]) -> list[_Match]:
    selected, covered_words = [], set()
    for match in sorted(
        matches, key=lambda match: (match.n_shingles - 2 * match.n_found, match.license)
    ):
        if covered_words.isdisjoint(
            word_range := range(match.first_word, match.end_word)
        ):
            covered_words.update(word_range)
            selected.append(match)
    return sorted(selected)
