"""A compressed set of byte offsets with rank and select, based on Chambi et al., "Better Bitmap Performance with
Roaring Bitmaps".

Offsets are split into chunks of 65,536, and each chunk uses the smallest of three containers: a sorted array for
sparse offsets, such as line starts; run-length encoding for consecutive ones, such as the characters of mostly ASCII
text; and a bitmap otherwise. Queries are routed to a container using cumulative cardinalities and resolved within it.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from mostrador.llm.words import counts_to_offsets

CHUNK_SIZE = 1 << 16


class ArrayContainer:
    """Stores a chunk's members as a sorted array."""

    def __init__(self, mask: np.ndarray):
        self._members = np.flatnonzero(mask).astype(np.uint16)

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of members less than each offset."""
        return np.searchsorted(self._members, offsets)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank."""
        return self._members[ranks]


class RunContainer:
    """Stores the start of each run of consecutive members and the cumulative cardinality before it."""

    def __init__(self, mask: np.ndarray):
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        self._starts = edges[::2].astype(np.uint16)
        self._before = counts_to_offsets(edges[1::2] - edges[::2]).astype(np.int32)

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of members less than each offset."""
        run = np.maximum(np.searchsorted(self._starts, offsets, "right") - 1, 0)
        return np.clip(
            self._before[run] + offsets - self._starts[run], 0, self._before[run + 1]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank."""
        run = np.searchsorted(self._before, ranks, "right") - 1
        return self._starts[run] + ranks - self._before[run]


class BitmapContainer:
    """Stores one bit per offset in 64-bit words and the cumulative cardinality before each word."""

    def __init__(self, mask: np.ndarray):
        self._words = np.packbits(
            np.pad(mask, (0, CHUNK_SIZE - len(mask))), bitorder="little"
        ).reshape(-1, 8)
        self._before = counts_to_offsets(
            np.bitwise_count(self._words.view(np.uint64))
        ).astype(np.int32)

    def _bits(self, word_indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            self._words[word_indices], axis=1, bitorder="little"
        ).astype(bool)

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of members less than each offset."""
        word, bit = np.divmod(offsets, 64)
        return self._before[word] + (
            self._bits(word) & (np.arange(64) < bit[:, None])
        ).sum(axis=1)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank."""
        word = np.searchsorted(self._before, ranks, "right") - 1
        return 64 * word + (
            self._bits(word).cumsum(axis=1) > (ranks - self._before[word])[:, None]
        ).argmax(axis=1)


def _build_smallest_container(
    mask: np.ndarray, cardinality: int
) -> ArrayContainer | RunContainer | BitmapContainer:
    num_runs = np.count_nonzero(mask[1:] > mask[:-1]) + int(mask[0])
    sizes = {
        ArrayContainer: 2 * cardinality,
        RunContainer: 6 * num_runs,
        BitmapContainer: CHUNK_SIZE // 8 + CHUNK_SIZE // 16,
    }
    return min(sizes, key=sizes.get)(mask)


class BoundarySet:
    """A set of offsets built from `chunks`: consecutive boolean masks of length `CHUNK_SIZE`; the last may be shorter."""

    def __init__(self, chunks: Iterable[np.ndarray]):
        self.containers, keys, cardinalities = [], [], []
        for key, mask in enumerate(chunks):
            if cardinality := np.count_nonzero(mask):
                self.containers.append(_build_smallest_container(mask, cardinality))
                keys.append(key)
                cardinalities.append(cardinality)
        self._keys = np.array(keys, np.int64)
        self._before = counts_to_offsets(np.array(cardinalities, np.int64))

    def __len__(self) -> int:
        return int(self._before[-1])

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of members less than each offset."""
        keys, local_offsets = np.divmod(offsets, CHUNK_SIZE)
        ranks = self._before[np.searchsorted(self._keys, keys)]
        for index in np.flatnonzero(np.isin(self._keys, keys)):
            in_container = keys == self._keys[index]
            ranks[in_container] += self.containers[index].rank(
                local_offsets[in_container]
            )
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank. Ranks must be less than `len(self)`."""
        container_indices = np.searchsorted(self._before, ranks, "right") - 1
        offsets = self._keys[container_indices] * CHUNK_SIZE
        for index in np.unique(container_indices):
            in_container = container_indices == index
            offsets[in_container] += self.containers[index].select(
                ranks[in_container] - self._before[index]
            )
        return offsets
