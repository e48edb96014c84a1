"""Remove passages that occur more than once in a corpus, using seed-and-extend matching.

1. Winnowing selects the phrase with the minimum hash in each window as its anchor, so identical windows have identical
   anchors while only about one position in twelve is selected. An anchor that occurs more than once is a seed.
2. Each seed is extracted with its segment: the words of all windows that selected it. Identical segments are grouped.
3. Each segment is joined with its anchor's pivot, the most frequent segment, and the match is extended left and right.
   Segments that diverge from the pivot may still match each other, so their unmatched windows are compared by
   digest. No other segment pairs are generated, even for a heavily skewed anchor.
4. Matches that reach the length threshold are merged into each document's maximal repeats.

A segment's windows are encoded as a bitmask: bit b is the window that starts b words before the anchor.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from mostrador.llm.frames import (
    left_join_as_struct,
    row_digest,
    materialize_and_cleanup,
    stored,
    with_struct_fields,
)
from mostrador.llm.words import (
    CASE_SENSITIVE_TABLE,
    TokenizedTexts,
    merge_spans,
    concat_ranges,
    iter_slices,
)
from mostrador.operators.joins import lookup_join

WINNOWING_SPAN = 24
SEGMENTS_SCHEMA = "doc binary, anchor long, variant binary, before int, words binary, own long, places array<int>"
MATCHES_SCHEMA = "variant binary, mask long, window binary"
REMOVAL_SCHEMA = "n_words long, n_removed long, removal_spans array<struct<start: long, end: long>>, kept_text binary"


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's hash, text index, word position, and segment start and end positions."""

    hashes: np.ndarray
    texts: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def winnow(words: TokenizedTexts, window: int) -> Anchors:
    """Select each window's anchor. Ties go to the leftmost hash, so the choice depends only on the window's words."""
    span = min(WINNOWING_SPAN, (2 * window + 2) // 3)
    phrase_starts = np.arange(max(len(words) - (window - span), 0))
    hashes = words.phrase_hashes(
        phrase_starts, phrase_starts + window - span + 1, seed=0
    )
    rolling_min = hashes >> 32 << 32 | phrase_starts.astype(np.uint64)
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    window_starts = concat_ranges(
        words.first[:-1], np.maximum(words.counts - window + 1, 0)
    )
    selected = (rolling_min[window_starts] & 0xFFFFFFFF).astype(np.int64)
    first_idx = np.flatnonzero(np.diff(selected, prepend=-1))
    last_idx = np.flatnonzero(np.diff(selected, append=-1))
    positions = selected[first_idx]
    text_ids = np.searchsorted(words.first, positions, "right") - 1
    return Anchors(
        hashes[positions].view(np.int64),
        text_ids,
        positions,
        window_starts[first_idx],
        window_starts[last_idx] + window,
    )


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            anchors = winnow(
                TokenizedTexts(batch["text"][row_slice], CASE_SENSITIVE_TABLE), window
            )
            offsets = np.searchsorted(
                anchors.texts, np.arange(row_slice.stop - row_slice.start + 1)
            ).astype(np.int32)
            anchor_lists = pa.ListArray.from_arrays(offsets, anchors.hashes)
            yield pa.record_batch(
                {"key": batch["key"][row_slice], "anchors": anchor_lists}
            )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield each seed's segment with its window bitmask (`own`) and all its positions in the document (`places`)."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], 1 << 20):
            words, docs = (
                TokenizedTexts(batch["text"][row_slice], CASE_SENSITIVE_TABLE),
                batch["doc"][row_slice].to_pylist(),
            )
            anchors = winnow(words, window)
            is_seed = np.isin(
                anchors.hashes, batch["seeds"][row_slice].flatten().to_numpy()
            )
            hashes, text_ids, positions, starts, ends = (
                column[is_seed] for column in anchors
            )
            positions_by_segment = defaultdict(list)
            masks = (2 << positions - starts) - (1 << positions + window - ends)
            seed_rows = np.column_stack(
                [
                    text_ids,
                    hashes,
                    positions - starts,
                    masks,
                    positions - words.first[text_ids],
                ]
            ).tolist()
            for (*key, position), segment in zip(
                seed_rows, words.phrases(starts, ends), strict=True
            ):
                positions_by_segment[*key, segment].append(position)
            rows = [
                (
                    docs[text_id],
                    anchor,
                    xxh3_128_digest(segment, offset),
                    offset,
                    segment,
                    mask,
                    segment_positions,
                )
                for (
                    text_id,
                    anchor,
                    offset,
                    mask,
                    segment,
                ), segment_positions in positions_by_segment.items()
            ]
            yield _batch(rows, schema)


def _common_prefix_length(left: list[bytes], right: list[bytes]) -> int:
    mismatches = (
        i for i, (a, b) in enumerate(zip(left, right, strict=False)) if a != b
    )
    return next(mismatches, min(len(left), len(right)))


def _extend_matches(
    batches: Iterator[pa.RecordBatch], window: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the mask of shared windows for both a segment and its pivot, plus digests of its unmatched windows."""
    for batch in batches:
        for start in range(0, len(batch), 2000):
            rows = []
            for pair in batch.slice(start, 2000).to_pylist():
                words, offset, pivot = (
                    pair["words"].split(b" "),
                    pair["before"],
                    pair["pivot"],
                )
                pivot_words = pivot["words"].split(b" ")
                pivot_offset = pivot["before"]
                left_length = _common_prefix_length(
                    words[:offset][::-1], pivot_words[:pivot_offset][::-1]
                )
                right_length = _common_prefix_length(
                    words[offset:], pivot_words[pivot_offset:]
                )
                matched = range(max(window - right_length, 0), left_length + 1)
                if mask := sum(1 << bit for bit in matched):
                    rows += [
                        (pair["variant"], mask, None),
                        (pivot["variant"], mask, None),
                    ]
                if pair["variants"] > 2:
                    unmatched = (
                        bit
                        for bit in range(offset + window - len(words), offset + 1)
                        if bit not in matched
                    )
                    for bit in unmatched:
                        digest = xxh3_128_digest(
                            b" ".join(words[offset - bit : offset - bit + window])
                        )
                        rows.append((pair["variant"], 1 << bit, digest))
            yield _batch(rows, schema)


def _map_in_arrow(df: DataFrame, func, ddl: str, window: int) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return df.mapInArrow(
        partial(func, window=window, schema=to_arrow_schema(schema)), schema
    )


def _build_seed_segments(docs: DataFrame, window: int) -> DataFrame:
    # A 64-bit join key is enough here: a collision only makes two documents share their candidate seeds.
    docs = docs.select(
        F.xxhash64("doc_id", "text").alias("key"), row_digest().alias("doc"), "text"
    )
    anchor_lists = docs.drop("doc").mapInArrow(
        partial(_extract_anchors, window=window), "key long, anchors array<long>"
    )
    anchors = stored(anchor_lists).select("key", F.explode("anchors").alias("anchor"))
    repeated_anchors = (
        anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    seeds = (
        lookup_join(anchors, repeated_anchors, "anchor")
        .groupBy("key")
        .agg(F.collect_set("anchor").alias("seeds"))
    )
    return stored(
        _map_in_arrow(
            lookup_join(docs, stored(seeds), "key"),
            _extract_segments,
            SEGMENTS_SCHEMA,
            window,
        )
    )


def _find_repeated_windows(stretches: DataFrame, window: int) -> DataFrame:
    """Return the `mask` of repeated windows for each distinct segment (`variant`) in `stretches` that has any."""
    variants = stored(
        stretches.groupBy("anchor", "variant").agg(
            F.sum(F.size("places")).alias("copies")
        )
    )
    pivots = variants.groupBy("anchor").agg(
        F.max(F.struct("copies", "variant"))["variant"].alias("variant"),
        F.count("*").alias("variants"),
    )
    pivots = stored(pivots.where("variants > 1"))
    candidates = lookup_join(stretches, pivots.select("anchor"), "anchor", "left_semi")
    candidates = stored(
        candidates.select("anchor", "variant", "before", "words").distinct()
    )
    pivots = pivots.join(candidates.drop("anchor"), "variant")
    pivots = pivots.select(
        "anchor", "variants", F.struct("variant", "before", "words").alias("pivot")
    )
    pairs = lookup_join(candidates, pivots, "anchor").where(
        F.col("variant") != F.col("pivot.variant")
    )
    matches = stored(_map_in_arrow(pairs, _extend_matches, MATCHES_SCHEMA, window))

    unmatched = matches.where("window IS NOT NULL")
    repeated_digests = (
        unmatched.groupBy("window").count().where("count > 1").select("window")
    )
    masks = (
        variants.where("copies > 1")
        .select("variant", F.lit(-1).cast("long").alias("mask"))
        .union(matches.where("window IS NULL").select("variant", "mask"))
        .union(
            lookup_join(unmatched, repeated_digests, "window").select("variant", "mask")
        )
    )
    return masks.groupBy("variant").agg(F.bit_or("mask").alias("mask"))


def _find_document_hits(docs: DataFrame, window: int) -> DataFrame:
    """Return `hits` for each `doc` with repeated windows: their anchor positions (`place`) and bitmasks (`mask`)."""
    segments = _build_seed_segments(docs, window)
    hits = lookup_join(
        segments,
        materialize_and_cleanup(partial(_find_repeated_windows, segments, window)),
        "variant",
    )
    hits = hits.select(
        "doc",
        F.explode("places").alias("place"),
        F.col("mask").bitwiseAND(F.col("own")).alias("mask"),
    )
    return hits.groupBy("doc").agg(
        F.collect_set(F.struct("place", "mask")).alias("hits")
    )


def _remove_matched_windows(
    texts: pa.Array, hits: pa.Array, window: int
) -> list[tuple]:
    """Remove the windows given by the (`place`, `mask`) hits and return one `REMOVAL_SCHEMA` row per text."""
    words = TokenizedTexts(texts, CASE_SENSITIVE_TABLE)
    flat_hits = hits.flatten()
    hit_idx, bits = np.nonzero(
        flat_hits.field("mask").to_numpy()[:, None] >> np.arange(WINNOWING_SPAN) & 1
    )
    starts = flat_hits.field("place").to_numpy()[hit_idx].astype(np.int64) - bits
    bounds = np.searchsorted(
        hit_idx, np.append(0, np.cumsum(hits.value_lengths().fill_null(0).to_numpy()))
    ).tolist()
    data, rows = words.data.tobytes(), []
    for i, (first, word_count) in enumerate(
        zip(words.first.tolist(), words.counts.tolist(), strict=False)
    ):
        window_starts = starts[bounds[i] : bounds[i + 1]]
        spans = merge_spans(window_starts, window_starts + window)
        offsets = words.offsets[
            [
                first,
                *(first + bound for span in spans for bound in span),
                first + word_count,
            ]
        ].tolist()
        kept_text = b"".join(
            data[start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        )
        rows.append(
            (
                word_count,
                sum(end - start for start, end in spans),
                spans,
                kept_text[:-1],
            )
        )
    return rows


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every repeated sequence of at least `window` words from `docs` (`doc_id`, `text`).

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the first and
    those within a single document, and repeats are detected on the original input. Adds `n_words`, `n_removed`,
    `removal_spans` (the maximal repeats, as zero-based word indices with exclusive ends) and `kept_text` (the
    remaining words joined by spaces).

    A null text has no words and gets an empty `kept_text`. IDs may be null or non-unique, and duplicate rows count as
    repeats like any other copy. Segments and windows are compared by their 128-bit digests. Long texts are not
    truncated, and empty input returns no rows. Of the intermediate results, only the match positions stay materialized.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    hits = materialize_and_cleanup(partial(_find_document_hits, docs, window))
    schema = StructType.fromDDL(REMOVAL_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def remove_repeats(texts: pa.Array, hits: pa.Array) -> pa.Array:
        chunks = (
            _remove_matched_windows(texts[row_slice], hits[row_slice], window)
            for row_slice in iter_slices(texts)
        )
        return pa.concat_arrays([pa.array(rows, arrow_type) for rows in chunks])

    docs, struct_col = left_join_as_struct(docs, {"doc": row_digest()}, hits)
    docs = with_struct_fields(
        docs, remove_repeats(F.col("text"), F.col(struct_col)["hits"])
    ).drop(struct_col)
    return docs.withColumn("kept_text", F.col("kept_text").cast("string"))
