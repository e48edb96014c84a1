"""Vectorized tokenization of text batches within a task, without creating a Python object per token."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = 0x20
SLICE_BYTES = 2 << 20


def build_translation_table(separators: bytes, lower: bool) -> bytes:
    """Build a translation table that maps `separators` to spaces and, if `lower` is set, lowercases ASCII letters."""
    table = bytes(range(256)).lower() if lower else bytes(range(256))
    return bytes(SPACE if byte in separators else byte for byte in table)


WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_WORD = bytes(byte for byte in range(128) if not bytes([byte]).isalnum())
CASE_SENSITIVE_TABLE = build_translation_table(WHITESPACE, lower=False)
LOWERCASE_TABLE = build_translation_table(WHITESPACE, lower=True)
ALPHANUMERIC_TABLE = build_translation_table(ASCII_NON_WORD, lower=True)


def to_binary_array(texts: pa.Array) -> pa.Array:
    """Cast the texts to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, with the total length as the last offset."""
    texts = to_binary_array(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive slices of whole texts, each at most `max_bytes` plus one text, to bound task memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, with the total as the last offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent spans. Ends are exclusive."""
    if not len(starts):
        return []
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.concatenate([[True], starts[1:] > max_ends[:-1]])
    return list(
        zip(
            starts[is_new_span].tolist(),
            max_ends[np.roll(is_new_span, -1)].tolist(),
            strict=True,
        )
    )


class TokenizedTexts:
    """The tokens of a batch of texts, indexed across the whole batch.

    `data` holds each token followed by one space, and token i starts at `offsets[i]`. Text t has `counts[t]` tokens,
    starting at index `first[t]`. The exclusive end offset of token i in its own text is `ends[i] - text_offsets[t]`.
    """

    def __init__(self, texts: pa.Array, table: bytes):
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        raw, self.text_offsets = flatten_bytes(
            pc.binary_join_element_wise(to_binary_array(texts), empty, space)
        )
        raw = np.frombuffer(raw.tobytes().translate(table), np.uint8)
        keep_mask = raw != SPACE
        self.ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        keep_mask[self.ends] = True
        self.data = raw[keep_mask]
        self.offsets = np.concatenate([[0], np.flatnonzero(self.data == SPACE) + 1])
        self.first = np.searchsorted(self.ends, self.text_offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.ends)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the tokens and return their ids and the vocabulary."""
        encoded = split_bytes(self.data, self.offsets).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Iterate over the space-joined tokens of each [start, end) token range."""
        slices = map(
            slice, self.offsets[starts].tolist(), (self.offsets[ends] - 1).tolist()
        )
        return map(self.data.tobytes().__getitem__, slices)

    def phrase_hashes(
        self, starts: np.ndarray, ends: np.ndarray, seed: int
    ) -> np.ndarray:
        """Return the XXH64 hash of the phrase in each [start, end) token range."""
        hashes = map(xxhash.xxh64_intdigest, self.phrases(starts, ends), repeat(seed))
        return np.fromiter(hashes, np.uint64, len(starts))
