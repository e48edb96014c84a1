"""Fill-in-the-middle (FIM) examples: split a text into prefix, middle and suffix, and move the middle to the end.

Based on Bavarian et al., "Efficient Training of Language Models to Fill in the Middle". Split points are sampled
uniformly from the boundaries of a unit, such as a code point or a line. Units vary in byte length, so each task
stores the boundaries in a `BoundarySet`: rank counts a text's units, and select maps the two sampled boundaries to
byte offsets. Only the counts and offsets are returned from Python; Spark handles the random draws, slicing and
concatenation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.boundary_set import CHUNK_SIZE, BoundarySet
from mostrador.llm.frames import temp_column_name, text_or_empty
from mostrador.llm.words import (
    WHITESPACE,
    split_bytes,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
)

_IS_SPACE = np.isin(np.arange(256), list(WHITESPACE))

# Predicates on (previous byte, current byte) that detect the start of a unit. Words include trailing whitespace.
UNITS: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "code_point": lambda _, byte: (byte & 0xC0) != 0x80,
    "word": lambda prev_byte, byte: _IS_SPACE[prev_byte] & ~_IS_SPACE[byte],
    "line": lambda prev_byte, _: prev_byte == ord("\n"),
}
# Segment order for each FIM format.
LAYOUTS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}


class Sentinels(NamedTuple):
    """The sentinel tokens that precede the prefix, suffix and middle segments."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def are_ambiguous(self) -> bool:
        """Return whether sentinels contain or can overlap one another, so adjacent text could form a false match."""
        overlaps = (
            left.endswith(right[:size])
            for left, right in product(self, self)
            for size in range(1, len(right))
        )
        return any(left in right for left, right in permutations(self, 2)) or any(
            overlaps
        )


def find_unit_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, unit: str
) -> BoundarySet:
    """Return the byte offsets in `data` where a unit or a text starts, plus the end offset of `data`."""

    def iter_boundary_masks() -> Iterator[np.ndarray]:
        for start in range(0, len(data) + 1, CHUNK_SIZE):
            mask = np.zeros(min(CHUNK_SIZE, len(data) + 1 - start), bool)
            first = max(start, 1)
            end = max(min(start + CHUNK_SIZE, len(data)), 1)
            mask[first - start : end - start] = UNITS[unit](
                data[first - 1 : end - 1], data[first:end]
            )
            mask[
                text_offsets[
                    slice(*np.searchsorted(text_offsets, [start, start + CHUNK_SIZE]))
                ]
                - start
            ] = True
            yield mask

    return BoundarySet(iter_boundary_masks())


def _choose_split_offsets(text: Column, draws: list[Column], unit: str) -> Column:
    """Return a struct of the unit count (`units`) and the sampled middle segment's byte offsets (`start`, `end`)."""

    @F.arrow_udf("units long, start int, end int")
    def compute_split_offsets(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        boundaries = find_unit_boundaries(data, text_offsets, unit)
        unit_offsets = boundaries.rank(text_offsets)
        unit_counts = np.diff(unit_offsets)
        split_indices = np.sort(
            [first_draws.to_numpy(), second_draws.to_numpy()] % (unit_counts + 1),
            axis=0,
        )
        split_offsets = (
            boundaries.select(unit_offsets[:-1] + split_indices) - text_offsets[:-1]
        )
        return pa.StructArray.from_arrays(
            [unit_counts, *split_offsets.astype(np.int32)], ["units", "start", "end"]
        )

    return compute_split_offsets(text, *draws)


def _split_into_contexts(docs: DataFrame, context_units: int, unit: str) -> DataFrame:
    """Explode each `text` into one or more chunks of up to `context_units` units, with the chunk index in `piece`."""

    @F.arrow_udf("array<string>")
    def split_into_chunks(texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        boundaries = find_unit_boundaries(data, text_offsets, unit)
        unit_offsets = boundaries.rank(text_offsets)
        chunk_counts = np.maximum(-(-np.diff(unit_offsets) // context_units), 1)
        chunk_starts = np.repeat(
            unit_offsets[:-1], chunk_counts
        ) + context_units * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunks = split_bytes(
            data, np.append(boundaries.select(chunk_starts), len(data))
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(chunk_counts).astype(np.int32),
            chunks.cast(pa.binary()).view(pa.string()),
        )

    index_col = temp_column_name()
    chunk_col = temp_column_name()
    docs = docs.select(
        "*", F.posexplode(split_into_chunks("text")).alias(index_col, chunk_col)
    )
    return docs.withColumns({"piece": F.col(index_col), "text": F.col(chunk_col)}).drop(
        index_col, chunk_col
    )


def _seeded_random_draws(seed: int, *extra_key_cols: str) -> list[Column]:
    """Derive four integers below 2**32 from the SHA-256 hash of the seed, `doc_id` and any extra key columns."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), doc_id, *extra_key_cols), 256)
    return [
        F.conv(F.substring(digest, start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    ]


def fill_in_middle(
    docs: DataFrame,
    percent: int = 90,
    suffix_first_percent: int = 50,
    unit: str = "code_point",
    seed: int = 0,
    sentinels: Sentinels = Sentinels(),
    context_units: int | None = None,
) -> DataFrame:
    """Add the FIM training text (`output`), its `form`, its segments and `n_units` to `docs` (`doc_id`, `text`).

    Each document has a `percent`% chance of being split at two `unit` boundaries (see `UNITS`) into `prefix`,
    `middle` and `suffix`, any of which may be empty. The `psm` format orders the segments as prefix, suffix, middle,
    each preceded by its sentinel. The `spm` format, used for `suffix_first_percent`% of the split documents, puts
    the suffix first. The remaining documents use the `plain` format, with the original text as output and null
    segments. Texts that are empty or contain a sentinel are always `plain`, and null is treated as empty.
    `restore_text` inverts every format.

    A model sees one context window at a time, so the segments of a longer text would not appear together. If
    `context_units` is set, each text is first split into rows of that many units (the last may be shorter), with a
    zero-based index in `piece`. Each chunk gets its own random draws, and the chunks concatenate to the full text.

    Draws depend only on `seed`, the ID and any chunk index, so results are consistent across reruns and duplicate
    rows, and all null IDs share the same draws. Empty input returns no rows. No shuffle is required, and the
    boundary index of a very long text takes at most a fifth of the text's size.
    """
    if unit not in UNITS:
        raise ValueError(f"The unit must be one of {', '.join(UNITS)}")
    if sentinels.are_ambiguous():
        raise ValueError("Sentinels must not contain or overlap each other")
    if context_units is not None and context_units < 1:
        raise ValueError("A context needs room for at least one unit")
    if context_units:
        docs = _split_into_contexts(docs, context_units, unit)
    text, (*split_draws, fim_draw, layout_draw) = text_or_empty(), (
        _seeded_random_draws(seed, "piece")
        if context_units
        else _seeded_random_draws(seed)
    )
    is_plain = (text == "") | (fim_draw % 100 >= percent)
    for sentinel in sentinels:
        is_plain |= text.contains(sentinel)
    form = (
        F.when(is_plain, "plain")
        .when(layout_draw % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    offsets_col = temp_column_name()
    docs = docs.withColumns(
        {
            offsets_col: _choose_split_offsets(F.col("text"), split_draws, unit),
            "form": form,
        }
    )

    start = F.col(offsets_col)["start"]
    end = F.col(offsets_col)["end"]
    text_bytes = text.cast("binary")
    spans = {
        "prefix": (F.lit(0), start),
        "middle": (start, end),
        "suffix": (end, F.length(text_bytes)),
    }
    segments = {
        name: F.when(
            F.col("form") != "plain",
            F.substring(text_bytes, span_start + 1, span_end - span_start).cast(
                "string"
            ),
        )
        for name, (span_start, span_end) in spans.items()
    }
    output = text
    for name, layout in LAYOUTS.items():
        output_exprs = (
            expr
            for segment in layout
            for expr in (F.lit(getattr(sentinels, segment)), F.col(segment))
        )
        output = F.when(F.col("form") == name, F.concat(*output_exprs)).otherwise(
            output
        )
    return (
        docs.withColumns({**segments, "n_units": F.col(offsets_col)["units"]})
        .withColumn("output", output)
        .drop(offsets_col)
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the exact original text from the `output` and `form` columns produced by `fill_in_middle`."""
    restored = output
    for name, layout in LAYOUTS.items():
        delimiters = [getattr(sentinels, segment) for segment in layout]
        heads = [
            *(F.substring_index(output, delimiter, 1) for delimiter in delimiters[1:]),
            output,
        ]
        segments = {
            segment: F.substring_index(head, delimiter, -1)
            for segment, head, delimiter in zip(layout, heads, delimiters, strict=True)
        }
        restored = F.when(
            form == name,
            F.concat(segments["prefix"], segments["middle"], segments["suffix"]),
        ).otherwise(restored)
    return restored
