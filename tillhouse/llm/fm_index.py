"""An FM-index (Ferragina and Manzini, 2000) over the words of one shard. All query methods are vectorized."""

import numpy as np

from tillhouse.llm.batches import sizes_to_offsets


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] & self._bit(positions) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        lower_bits = self._words[positions >> 6] & (self._bit(positions) - np.uint64(1))
        return self._ones_before[positions >> 6] + np.bitwise_count(lower_bits)

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, in the pointerless wavelet matrix layout."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range(max(1, (alphabet_size - 1).bit_length())):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        # Partitioning starts at the least significant bit, so the leaves end up sorted by symbol.
        self.smaller = sizes_to_offsets(np.bincount(symbols, minlength=alphabet_size))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for level, bits in enumerate(self._levels):
            positions = self._descend(bits, positions, symbols >> level & 1)
        return positions - self.smaller[symbols]

    def sorted_positions(self, positions: np.ndarray) -> np.ndarray:
        """Map each position to its index after a stable sort: its symbol's rank plus the count of smaller symbols."""
        for bits in self._levels:
            positions = self._descend(bits, positions, bits[positions])
        return positions

    @staticmethod
    def _descend(
        bits: BitVector, positions: np.ndarray, go_right: np.ndarray
    ) -> np.ndarray:
        ones = bits.rank(positions)
        return np.where(go_right, bits.zeros + ones, positions - ones)


class FMIndex:
    """A phrase search index over positive symbols that stores one in every ``sample_rate`` suffix positions."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(text)
        self._alphabet = int(text.max()) + 1
        self._preceding = WaveletTree(text[suffixes - 1], self._alphabet)
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index row and match count of each phrase ``symbols[start:end]``, using backward search."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active = np.flatnonzero(starts < ends)
        suffix_len = 1
        while len(active):
            next_symbols = symbols[ends[active] - suffix_len]
            in_alphabet = (next_symbols > 0) & (next_symbols < self._alphabet)
            high[active[~in_alphabet]] = low[active[~in_alphabet]]
            active = active[in_alphabet]
            next_symbols = next_symbols[in_alphabet]
            for bound in (low, high):
                bound[active] = self._preceding.smaller[
                    next_symbols
                ] + self._preceding.rank(next_symbols, bound[active])
            active = active[
                (low[active] < high[active])
                & (ends[active] - starts[active] > suffix_len)
            ]
            suffix_len += 1
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each index row by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_positions(rows[~is_sampled])
            steps = steps + 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only ties. ``text`` must end in a unique 0 sentinel."""
    size = len(text)
    bits_per_symbol = max(1, int(text.max()).bit_length())
    prefix_len = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= bits_per_symbol
        keys[: size - offset] |= text[offset:]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int32)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        keys = keys[order]
        sorted_suffixes = suffixes[tied][order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(tied * is_group_start[:-1])
        suffixes[tied], ranks[sorted_suffixes] = sorted_suffixes, group_ranks
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied = tied[still_tied]
        keys = (
            group_ranks[still_tied] * size
            + ranks[sorted_suffixes[still_tied] + prefix_len]
        )
        prefix_len *= 2
    return suffixes
