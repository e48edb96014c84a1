"""An FM-index over the token IDs of one text shard. All operations are vectorized across patterns or rows.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications". The level-wise wavelet tree layout
follows Claude and Navarro, "The Wavelet Matrix".
"""

from __future__ import annotations

import numpy as np

from mostrador.llm.words import counts_to_offsets, concat_ranges

SAMPLE_RATE = 16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. `text` must end with a zero terminator and contain no other zeros."""
    size = len(text)
    bits_per_symbol = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - shift] |= text[shift:]
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    # Each round doubles the prefix length and re-sorts only the suffixes that are still tied with a neighbour.
    tied_rows = np.arange(size)
    suffixes = np.arange(size)
    while True:
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = suffixes[key_order]
        order[tied_rows] = suffixes
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[suffixes] = np.maximum.accumulate(tied_rows * is_group_start)
        still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if not len(still_tied):
            return order
        tied_rows = tied_rows[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2


class BitVector:
    """A bit vector packed into 64-bit blocks, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._before = counts_to_offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - int(self._before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & low_bits_mask
        )

    def follow(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each position through a stable partition (zeros before ones), into the side selected by `bits`."""
        ones_before = self.rank(positions)
        return np.where(bits, self.zeros + ones_before, positions - ones_before)


class WaveletTree:
    """A symbol sequence stored as one bit vector per bit, least significant first, so the final order is sorted."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(max(int(symbols.max()).bit_length(), 1)):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, return the total count of smaller symbols plus its occurrences before the given position."""
        for level, bit_vector in enumerate(self._levels):
            positions = bit_vector.follow(positions, symbols >> level & 1)
        return positions

    def sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Return the `sorted_rank` of the symbol at each position (the LF mapping, when the sequence is a BWT)."""
        for bit_vector in self._levels:
            positions = bit_vector.follow(positions, bit_vector[positions])
        return positions


class FMIndex:
    """A full-text index over positive symbols, backed by the Burrows-Wheeler transform and a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and text position of every match, using backward search.

        Each row of `patterns` must consist of symbols from the text, right-padded with zeros.
        """
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self._size)
        active = np.arange(len(patterns))
        for column in reversed(range(patterns.shape[1])):
            rows = active[patterns[active, column] > 0]
            low[rows] = self._transform.sorted_rank(patterns[rows, column], low[rows])
            high[rows] = self._transform.sorted_rank(patterns[rows, column], high[rows])
            active = active[low[active] < high[active]]
        match_counts = high[active] - low[active]
        return np.repeat(active, match_counts), self._locate(
            concat_ranges(low[active], match_counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._transform.sorted_place(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
