"""Longest common extension (LCE) queries over a sequence, using a sparse suffix array.

A difference cover is a set of residues such that any two positions, advanced in lockstep, both land in the set within
one period (Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array Construction and Checking"). Only the
suffixes starting at those residues are sorted. A query compares symbols directly until it reaches a pair of sampled
positions, then adds the minimum longest common prefix (LCP) between their ranks, looked up in a sparse table.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


class DifferenceCover(NamedTuple):
    """A set of residues whose pairwise differences cover every value modulo `period`."""

    period: int
    residues: tuple[int, ...]

    def anchors(self) -> np.ndarray:
        """For each difference d, return a residue r such that (r + d) % period is also in the cover."""
        anchor_by_difference = {
            (other - residue) % self.period: residue
            for residue in self.residues
            for other in self.residues
        }
        if len(anchor_by_difference) < self.period:
            raise ValueError(f"{self.residues} is no difference cover of {self.period}")
        return np.array(
            [anchor_by_difference[difference] for difference in range(self.period)]
        )


# A perfect difference set: samples about a fifth of the positions, and any pair reaches samples within 30 steps.
DEFAULT_COVER = DifferenceCover(31, (0, 1, 3, 8, 12, 18))


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int32)


class LCEIndex:
    """An index for the longest common prefix of any two suffixes of `symbols`, which must be non-negative integers."""

    def __init__(self, symbols: np.ndarray, cover: DifferenceCover = DEFAULT_COVER):
        self._period = cover.period
        self._anchors = cover.anchors()
        self._is_residue = np.isin(np.arange(cover.period), cover.residues)
        # Pad with unique negative sentinels so that comparisons stop at the end of the sequence.
        self._symbols = np.concatenate(
            [symbols, -1 - np.arange(cover.period)], dtype=np.int32
        )
        self.samples = np.flatnonzero(np.resize(self._is_residue, len(symbols) + 1))
        prefix_ranks = self._prefix_names()
        self._ranks = prefix_ranks[-1]
        self._minima = self._sparse_table(self._neighbour_extensions(prefix_ranks))

    def _sample_numbers(self, positions: np.ndarray) -> np.ndarray:
        periods, residues = np.divmod(positions, self._period)
        return (
            periods * self._is_residue.sum() + np.cumsum(self._is_residue)[residues] - 1
        )

    def _prefix_names(self) -> list[np.ndarray]:
        """Rank the sampled suffixes by prefixes of 1, 2, 4, ... periods until all ranks are unique; return every level.

        Samples recur at every multiple of the period, so prefix doubling never needs an unsampled position.
        """
        blocks = sliding_window_view(self._symbols, self._period)[self.samples]
        prefix_ranks = [_dense_ranks(blocks.view(f"V{blocks[0].nbytes}").ravel())]
        while prefix_ranks[-1].max() + 1 < len(self.samples):
            shifted_ranks = np.roll(
                prefix_ranks[-1], -(self._is_residue.sum() << (len(prefix_ranks) - 1))
            )
            prefix_ranks.append(
                _dense_ranks(
                    prefix_ranks[-1].astype(np.int64) * len(self.samples)
                    + shifted_ranks
                )
            )
        return prefix_ranks

    def _neighbour_extensions(self, prefix_ranks: list[np.ndarray]) -> np.ndarray:
        """Build the LCP array: the common prefix length of each sampled suffix and its successor in sorted order."""
        sorted_samples = self.samples[np.argsort(self._ranks)]
        left = sorted_samples[:-1]
        right = sorted_samples[1:]
        lcp = np.zeros(len(sorted_samples) - 1, np.int64)
        for level, ranks in reversed(list(enumerate(prefix_ranks[:-1]))):
            is_equal = (
                ranks[self._sample_numbers(left + lcp)]
                == ranks[self._sample_numbers(right + lcp)]
            )
            lcp += is_equal * (self._period << level)
        return lcp + self._compare(
            left + lcp, right + lcp, np.full(len(left), self._period)
        )

    @staticmethod
    def _sparse_table(values: np.ndarray) -> np.ndarray:
        """Build a sparse table for range minimum queries, where entry [k, i] is the minimum of values[i : i + 2**k]."""
        table = np.tile(values.astype(np.int32), (max(len(values).bit_length(), 1), 1))
        for level in range(1, len(table)):
            half = 1 << (level - 1)
            np.minimum(
                table[level - 1, :-half],
                table[level - 1, half:],
                out=table[level, :-half],
            )
        return table

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length for each pair of positions by direct comparison, capped at `limits`."""
        lcp = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits)
        step = 0
        while len(active):
            active = active[
                self._symbols[left[active] + step]
                == self._symbols[right[active] + step]
            ]
            step += 1
            lcp[active] = step
            active = active[limits[active] > step]
        return lcp

    def extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of distinct positions in [0, len(symbols)]."""
        steps = (self._anchors[(right - left) % self._period] - left) % self._period
        lcp = self._compare(left, right, steps)
        unresolved = np.flatnonzero(lcp == steps)
        ranks = [
            self._ranks[self._sample_numbers(positions[unresolved] + steps[unresolved])]
            for positions in (left, right)
        ]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        lcp[unresolved] += np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )
        return lcp
