"""Detect and collapse periodic runs (tandem repeats), where a text repeats the same phrase consecutively.

A run of period q matches itself at an offset of q words for most of its length, so sampling positions on a grid of
that spacing cannot miss it. The grid sizes over all periods form a harmonic sum: O(n log n) points for n words. At
each point, one forward and one backward longest common extension (LCE) query recover the whole run, if there is one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.frames import with_struct_fields
from mostrador.llm.lce import LCEIndex
from mostrador.llm.words import (
    CASE_SENSITIVE_TABLE,
    TokenizedTexts,
    split_bytes,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
    iter_slices,
)

GRID_POINTS = 1 << 17
RUN_FIELDS = ("start", "length", "period")
RESULT_SCHEMA = "n_words long, runs array<struct<start long, length long, period long>>, n_dropped long, collapsed_text string"


def _iter_grid_points(
    words: TokenizedTexts, min_length: int, min_repeats: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of grid points for all texts and periods, as (text index, word position, period, spacing)."""
    max_periods = np.where(words.counts >= min_length, words.counts // min_repeats, 0)
    text_idx = np.repeat(np.arange(len(max_periods)), max_periods)
    periods = concat_ranges(np.ones_like(max_periods), max_periods)
    spacings = np.maximum(min_length, min_repeats * periods) - periods
    offsets = counts_to_offsets((words.counts[text_idx] - periods) // spacings)
    for start in range(0, offsets[-1], GRID_POINTS):
        end = min(start + GRID_POINTS, offsets[-1])
        first, last = np.searchsorted(offsets, [start, end - 1], "right") - 1
        grid_idx = np.repeat(
            np.arange(first, last + 1),
            np.diff(np.clip(offsets[first : last + 2], start, end)),
        )
        positions = (np.arange(start, end) - offsets[grid_idx] + 1) * spacings[
            grid_idx
        ] - 1
        yield text_idx[grid_idx], positions, periods[grid_idx], spacings[grid_idx]


def _detect_runs(
    words: TokenizedTexts, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return all runs as a four-row array (text index, start, length, period), sorted by text, start and period."""
    token_ids, vocabulary = words.encoded()
    # Terminate each text with a unique sentinel so that all texts can share one index.
    symbols = np.insert(
        token_ids, words.first[1:], len(vocabulary) + np.arange(len(words.counts))
    )
    forward_lce = LCEIndex(symbols)
    backward_lce = LCEIndex(symbols[::-1])
    runs = np.empty((4, 0), np.int64)
    for text_idx, positions, periods, spacings in _iter_grid_points(
        words, min_length, min_repeats
    ):
        points = words.first[text_idx] + text_idx + positions
        right_ext = forward_lce.extensions(points, points + periods)
        hits = np.flatnonzero(right_ext)
        reversed_points = len(symbols) - points[hits]
        periods = periods[hits]
        spacings = spacings[hits]
        left_ext = backward_lce.extensions(reversed_points, reversed_points - periods)
        candidates = np.stack(
            [
                text_idx[hits],
                positions[hits] - left_ext,
                left_ext + right_ext[hits] + periods,
                periods,
            ]
        )
        # Emit a run only at its first grid point. Multiples of its period match it again later and are deduplicated.
        runs = np.concatenate(
            [
                runs,
                candidates[
                    :, (left_ext < spacings) & (left_ext + right_ext[hits] >= spacings)
                ],
            ],
            axis=1,
        )
        runs = runs[:, np.unique(runs[:3], axis=1, return_index=True)[1]]
    return runs[:, np.lexsort(runs[[3, 1, 0]])]


def _compute_keep_mask(words: TokenizedTexts, runs: np.ndarray) -> np.ndarray:
    """Return a per-word mask that is False for words inside any run after that run's first period."""
    text_idx, starts, lengths, periods = runs
    start_counts, end_counts = (
        np.bincount(words.first[text_idx] + starts + shift, minlength=len(words) + 1)
        for shift in (periods, lengths)
    )
    return np.cumsum(start_counts - end_counts)[:-1] == 0


def _join_kept_words(words: TokenizedTexts, keep_mask: np.ndarray) -> pa.Array:
    """Join the kept words of each text with spaces."""
    sizes = np.diff(words.offsets)
    text_offsets = counts_to_offsets(sizes * keep_mask)[words.first]
    has_words = np.diff(text_offsets) > 0
    data = np.delete(
        words.data[np.repeat(keep_mask, sizes)], text_offsets[1:][has_words] - 1
    )
    return split_bytes(data, text_offsets - counts_to_offsets(has_words))


def _collapse_preserving_layout(
    texts: pa.Array, words: TokenizedTexts, keep_mask: np.ndarray
) -> pa.Array:
    """Remove each dropped word and the whitespace before it. The first word of a text is never dropped."""
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(words.ends - words.owners(), prepend=0, append=len(data))
    removed_bytes = counts_to_offsets(sizes[:-1] * ~keep_mask)[words.first]
    return split_bytes(
        data[np.repeat(np.append(keep_mask, True), sizes)], offsets - removed_bytes
    )


def analyse_texts(
    texts: pa.Array, min_length: int, min_repeats: int, keep_layout: bool = False
) -> pa.StructArray:
    """Compute the `find_periodic_runs` output for one batch of texts within a task."""
    words = TokenizedTexts(texts, CASE_SENSITIVE_TABLE)
    runs = _detect_runs(words, min_length, min_repeats)
    run_offsets = counts_to_offsets(np.bincount(runs[0], minlength=len(texts))).astype(
        np.int32
    )
    keep_mask = _compute_keep_mask(words, runs)
    collapsed = (
        _collapse_preserving_layout(texts, words, keep_mask)
        if keep_layout
        else _join_kept_words(words, keep_mask)
    )
    results = {
        "n_words": words.counts,
        "runs": pa.ListArray.from_arrays(
            run_offsets, pa.StructArray.from_arrays(list(runs[1:]), RUN_FIELDS)
        ),
        "n_dropped": np.diff(counts_to_offsets(~keep_mask)[words.first]),
        "collapsed_text": collapsed.cast(pa.binary()).view(pa.string()),
    }
    return pa.StructArray.from_arrays(list(results.values()), list(results))


def find_periodic_runs(
    docs: DataFrame,
    min_length: int = 6,
    min_repeats: int = 4,
    keep_layout: bool = False,
) -> DataFrame:
    """Add the `runs` found in each `text`, and a `collapsed_text` that keeps only the first period of each run.

    Words are split on ASCII whitespace, compared case-sensitively and indexed from 0. A run is a maximal periodic span
    of at least `min_length` words and at least `min_repeats` times its smallest period. Runs have `start`, `length`
    and `period`, are sorted by start and then period, and may overlap or nest. The collapsed text joins the kept words
    with single spaces; `n_words` and `n_dropped` count total and dropped words. With `keep_layout`, only the dropped
    words and the whitespace before each are removed, which preserves paragraphs and indentation.

    Null, empty or blank text has no runs and no kept words; null becomes empty. Rows are processed independently, so
    duplicate rows get identical results and empty input returns no rows. There is no shuffle. Even a very long text is
    processed by a single task, in O(n log n) time and about 150 bytes per word, however repetitive it is.
    """
    if min_repeats < 2:
        raise ValueError("A run needs at least two repeats of its period")

    @F.arrow_udf(RESULT_SCHEMA)
    def periodic_runs(texts: pa.Array) -> pa.Array:
        chunks = iter_slices(texts, 1 << 19)
        return pa.concat_arrays(
            [
                analyse_texts(texts[chunk], min_length, min_repeats, keep_layout)
                for chunk in chunks
            ]
        )

    return with_struct_fields(docs, periodic_runs("text"))


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest length-to-period ratio, compared exactly: the first on ties, null if none."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)
