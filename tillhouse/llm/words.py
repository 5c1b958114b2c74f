"""Vectorized tokenization. A chunk's texts and words are stored as flat arrays to avoid per-word Python overhead."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import offsets_to_parent_indices, expand_ranges
from tillhouse.llm.corpus import WHITE_SPACE

SPACE = ord(" ")
# SplitMix64 constants: the increment (2**64 divided by the golden ratio) and the two multipliers.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def _make_separator_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that maps separators to spaces."""
    separators = set(separators)
    return bytes(SPACE if byte in separators else byte for byte in range(256))


# Translation tables for tokenization. The last two lowercase A-Z; the last splits on all non-alphanumeric ASCII.
WHITE_SPACE_TABLE = _make_separator_table(WHITE_SPACE.encode())
WHITE_SPACE_LOWERCASE_TABLE = WHITE_SPACE_TABLE.lower()
PUNCTUATION_LOWERCASE_TABLE = _make_separator_table(
    byte for byte in range(128) if not chr(byte).isalnum()
).lower()


@dataclass(frozen=True)
class Texts:
    """Strings stored contiguously as bytes or code points. String i is ``units[bounds[i]:bounds[i + 1]]``."""

    units: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, dtype: type = np.uint8) -> "Texts":
        """Return a view of an Arrow string array, which must not contain nulls."""
        if not len(strings):
            return cls(np.zeros(0, dtype), np.zeros(1, np.int64))
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        units = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
        return cls(units, (bounds - bounds[0]) // units.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def decoded(self) -> "Texts":
        """Decode the UTF-8 strings into code points."""
        code_points = np.frombuffer(
            str(self.units.data, "utf-8").encode("utf-32-le"), np.uint32
        )
        return Texts(code_points, self._characters_before(self.bounds))

    def character_offsets(self, positions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Convert byte positions to code point offsets from the start of their strings."""
        return self._characters_before(positions) - self._characters_before(
            self.bounds[rows]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each string. Strings must be non-empty."""
        positions = expand_ranges(
            np.zeros(len(self), np.int64), np.diff(self.bounds)
        ).astype(np.uint64)
        return mix_bits(
            np.add.reduceat(
                mix_bits(positions << np.uint64(32) | self.units), self.bounds[:-1]
            )
        )

    def gram_hashes(self, sizes: Iterable[int]) -> Iterator[np.ndarray]:
        """Yield one n-gram hash per unit for each size. N-grams start one unit earlier; strings are space-padded."""
        sizes = set(sizes)
        positions = np.arange(len(self.units)) + offsets_to_parent_indices(
            self.bounds
        ) * max(sizes)
        padded = np.full(len(self.units) + len(self) * max(sizes), SPACE, np.uint32)
        padded[positions + 1] = self.units
        hashes = np.zeros(len(positions), np.uint64)
        for size in range(1, max(sizes) + 1):
            hashes = mix_bits(hashes + padded[positions + size - 1])
            if size in sizes:
                yield hashes

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.units & 0xC0 == 0x80)

    def _characters_before(self, positions: np.ndarray) -> np.ndarray:
        return positions - np.searchsorted(self._continuation_bytes, positions)


class Words:
    """Tokenized ``texts``, where a word is a maximal run of units with the same non-zero character class.

    Word j is ``texts.units[starts[j]:ends[j]]``, or equivalently ``vocabulary[ids[j]]``. Text i contains the words
    from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: Texts, char_classes: np.ndarray):
        is_boundary = np.ones(len(char_classes) + 1, bool)
        is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
        is_boundary[texts.bounds] = True
        self._cuts = np.flatnonzero(is_boundary)
        self._runs = np.flatnonzero(char_classes[self._cuts[:-1]])
        self.texts = texts
        self.starts, self.ends = self._cuts[self._runs], self._cuts[1:][self._runs]
        self.bounds = np.searchsorted(self.starts, texts.bounds)

    @classmethod
    def split(cls, strings: pa.Array, translation_table: bytes) -> "Words":
        """Apply a byte translation table, such as ``WHITE_SPACE_LOWERCASE_TABLE``, and split on spaces."""
        texts = Texts.of(strings)
        units = np.frombuffer(
            texts.units.tobytes().translate(translation_table), np.uint8
        )
        return cls(Texts(units, texts.bounds), units != SPACE)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def ids(self) -> np.ndarray:
        return self._dictionary.indices.to_numpy()

    @property
    def vocabulary(self) -> pa.Array:
        """The bytes of each distinct word."""
        return self._dictionary.dictionary

    @property
    def spellings(self) -> Texts:
        """The vocabulary as ``Texts``, with the same unit type as the input."""
        return Texts.of(self.vocabulary, self.texts.units.dtype.type)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    @cached_property
    def _dictionary(self) -> pa.DictionaryArray:
        units = self.texts.units
        buffers = [None, pa.py_buffer(self._cuts * units.itemsize), pa.py_buffer(units)]
        runs = pa.Array.from_buffers(pa.large_binary(), len(self._cuts) - 1, buffers)
        return runs.take(self._runs).dictionary_encode()


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with SplitMix64, which mixes well enough that even sums of hashes are unlikely to collide."""
    values = values + _GOLDEN
    for shift, multiplier in ((30, _FIRST_FACTOR), (27, _SECOND_FACTOR)):
        values ^= values >> shift
        values *= multiplier
    return values ^ values >> 31


def buckets(keys: np.ndarray, bits: int) -> np.ndarray:
    """Map uint64 keys to bucket indices in a table of ``2 ** bits`` entries using Fibonacci hashing."""
    return (keys * _GOLDEN >> 64 - bits).view(np.int64)
