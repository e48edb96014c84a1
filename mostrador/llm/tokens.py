"""Exact token counts for byte-level BPE tokenizers, with a fast path for single-token words.

A tokenizer first splits a text into pre-tokens, then merges the bytes of each. A pre-token in the vocabulary does not
necessarily encode to one token, since the result depends on the merge order. Every vocabulary string is therefore
encoded once up front. Those that encode to a single token are counted by lookup, and BPE runs only on the rest.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mostrador.llm.words import (
    SPACE,
    WHITESPACE,
    split_bytes,
    flatten_bytes,
    counts_to_offsets,
    iter_slices,
)

MAX_TOKENIZER_BYTES = 64 << 20
MAX_CACHED_CHUNKS = 300_000
MAX_CACHED_CHUNK_BYTES = 64
# Bytes that can start a whitespace character in UTF-8.
WHITE_SPACE_LEAD_BYTES = WHITESPACE + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token."""
    model = tokenizer.model
    return frozenset(
        piece
        for piece in tokenizer.get_vocab(with_added_tokens=False)
        if len(model.tokenize(piece)) == 1
    )


def _read_tokenizer_json(path: str) -> str:
    """Read the tokenizer file, validating that it is small enough to broadcast and supports exact counting."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    tokenizer_json = Path(path).read_text("utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["model"]["type"] != "BPE"
        or config["model"].get("dropout")
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class TokenCounter:
    """Per-task token counter that caches the counts of repeated chunks."""

    def __init__(self, tokenizer_json: str, single_token_strings: frozenset[str]):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._whole = single_token_strings
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._known: dict[bytes, int] = {}
        self._starts_word = ~np.isin(np.arange(256), list(WHITE_SPACE_LEAD_BYTES))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text. A special token counts as one, and each side of it is tokenized separately."""
        if not self._special:
            return self._count_plain(texts)
        segments = pc.split_pattern_regex(texts.fill_null(""), self._special)
        return (
            np.diff(
                counts_to_offsets(self._count_plain(segments.flatten()) + 1)[
                    segments.offsets.to_numpy()
                ]
            )
            - 1
        )

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        # A space before a non-whitespace character always starts a pre-token, so chunks split there are independent.
        data, text_offsets = flatten_bytes(texts)
        spaces = np.flatnonzero(data[:-1] == SPACE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[self._starts_word[data[spaces + 1]]]] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = split_bytes(data, boundaries).dictionary_encode()
        get_cached = self._known.get
        counts = np.array(
            [
                get_cached(chunk) or self._count_chunk(chunk)
                for chunk in chunks.dictionary.to_pylist()
            ],
            int,
        )
        return np.diff(
            counts_to_offsets(counts[chunks.indices.to_numpy()])[
                np.searchsorted(boundaries, text_offsets)
            ]
        )

    def _count_chunk(self, chunk: bytes) -> int:
        pre_tokens = self._split(chunk.decode(errors="replace"))
        count = sum(
            1 if pre_token in self._whole else len(self._merge(pre_token))
            for pre_token, _ in pre_tokens
        )
        if len(chunk) <= MAX_CACHED_CHUNK_BYTES:
            if len(self._known) >= MAX_CACHED_CHUNKS:
                self._known.clear()
            self._known[chunk] = count
        return count


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens` to `docs`: the token count of each text under a byte-level BPE `tokenizer.json`.

    Counts match the `tokenizers` library without BOS/EOS tokens, truncation or padding. Null and empty texts have zero
    tokens, long texts are counted in full, duplicate rows are each counted, and empty input returns no rows. The file
    is read only on the driver, and an unsupported tokenizer type raises `ValueError`. No shuffle is required.
    """
    tokenizer_json = _read_tokenizer_json(tokenizer_path)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, find_single_token_strings(Tokenizer.from_str(tokenizer_json)))
    )

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(*broadcast.value)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        counter.count(texts[row_slice])
                        for row_slice in iter_slices(texts)
                    ]
                ),
                pa.int64(),
            )

    return docs.withColumn("n_tokens", n_tokens("text"))
