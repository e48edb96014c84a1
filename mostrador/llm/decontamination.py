"""Benchmark decontamination: detect and remove passages that would leak test data into a training corpus.

Each task builds an FM-index per shard of its documents, runs a backward search for the benchmark's n-grams, and
merges the matches into removal spans. The corpus is never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from mostrador.llm.fm_index import FMIndex
from mostrador.llm.frames import (
    temp_column_name,
    stored,
    text_or_empty,
    with_struct_fields,
)
from mostrador.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    merge_spans,
    counts_to_offsets,
    concat_ranges,
    iter_slices,
)
from mostrador.operators.ranking import with_running_totals
from mostrador.operators.scratch import release

SHARD_BYTES = 2 << 20
BLOCK_BYTES = 2 << 20
BLOCKS_PER_PASS = 16
SEPARATOR = 1
SPANS_SCHEMA = "array<struct<start: long, end: long>>"
HITS_SCHEMA = (
    f"n_words long, spans {SPANS_SCHEMA}, item_ids array<string>, cut_text binary"
)


class BenchmarkPhrases(NamedTuple):
    """The distinct phrases (word n-grams) in one block of benchmark items, with an inverted index to the items.

    `numbers` holds the items' concatenated token IDs, which are 1-based indices into `vocabulary`. Short items are
    zero-padded to `window` tokens. Phrase p begins at `starts[p]` and occurs in the items
    `holders[first_holder[p] : first_holder[p + 1]]`.
    """

    window: int
    vocabulary: pa.Array
    numbers: np.ndarray
    starts: np.ndarray
    first_holder: np.ndarray
    holders: np.ndarray
    item_ids: list[str]

    def items_with(self, phrase_ids: np.ndarray) -> list[str]:
        """Return the IDs of the items that contain any of the given phrases."""
        unique_ids = np.unique(phrase_ids)
        starts = self.first_holder[unique_ids]
        ends = self.first_holder[unique_ids + 1]
        return [
            self.item_ids[item]
            for item in np.unique(self.holders[concat_ranges(starts, ends - starts)])
        ]


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the items in blocks of at most `block_bytes` plus one item, or one empty block if there are no items."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items_df = benchmark_df.select(
        item_id.alias("item_id"), text_or_empty().alias("text")
    )
    item_bytes = F.octet_length("item_id") + F.octet_length("text") + 1
    if (items_df.agg(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        yield items_df.toArrow()
        return
    blocks_df = with_running_totals(
        items_df.distinct(), [], ["item_id", "text"], {"reach": item_bytes}
    )
    blocks_df = stored(
        blocks_df.select(
            "item_id",
            "text",
            F.floor((F.col("reach") - item_bytes) / block_bytes).alias("block"),
        )
    )
    for row in blocks_df.select("block").distinct().collect():
        yield blocks_df.where(F.col("block") == row.block).toArrow()


def _build_benchmark_phrases(items: pa.Table, window: int) -> BenchmarkPhrases:
    tokens = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
    token_ids, vocabulary = tokens.encoded()
    item_offsets = counts_to_offsets(
        np.where(tokens.counts > 0, np.maximum(tokens.counts, window), 0)
    )
    padded_ids = np.zeros(item_offsets[-1] + window, np.int32)
    padded_ids[concat_ranges(item_offsets[:-1], tokens.counts)] = token_ids + 1
    phrase_counts = np.maximum(np.diff(item_offsets) - window + 1, 0)
    starts = concat_ranges(item_offsets[:-1], phrase_counts)
    item_indices = np.repeat(np.arange(len(items)), phrase_counts)
    _, first_indices, phrase_ids, occurrence_counts = np.unique(
        sliding_window_view(padded_ids, window)[starts],
        axis=0,
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    return BenchmarkPhrases(
        window,
        vocabulary,
        padded_ids,
        starts=starts[first_indices].astype(np.int32),
        first_holder=counts_to_offsets(occurrence_counts).astype(np.int32),
        holders=item_indices[np.argsort(phrase_ids.ravel())].astype(np.int32),
        item_ids=items["item_id"].to_pylist(),
    )


def _find_occurrences(
    index: FMIndex, vocabulary: pa.Array, phrases: BenchmarkPhrases
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the position, length and phrase ID of every match in the indexed text, sorted by position."""
    symbol_lookup = pc.add(
        pc.index_in(phrases.vocabulary, vocabulary), SEPARATOR + 1
    ).fill_null(-1)
    symbols = np.append(0, symbol_lookup.to_numpy()).astype(np.int32)[phrases.numbers]
    oov_prefix_sums = counts_to_offsets(symbols < 0)
    candidate_ids = np.flatnonzero(
        oov_prefix_sums[phrases.starts]
        == oov_prefix_sums[phrases.starts + phrases.window]
    )
    patterns = sliding_window_view(symbols, phrases.window)[
        phrases.starts[candidate_ids]
    ]
    pattern_indices, positions = index.search(patterns)
    order = np.argsort(positions)
    return (
        positions[order],
        np.count_nonzero(patterns, axis=1)[pattern_indices[order]],
        candidate_ids[pattern_indices[order]],
    )


def _remove_spans(
    text: bytes, spans: list[tuple[int, int]], tokens: TokenizedTexts, doc_index: int
) -> bytes:
    """Remove the word spans from `text`, document `doc_index` in `tokens`, leaving the surrounding bytes unchanged."""
    first_words, last_words = (np.array(spans) + tokens.first[doc_index] - [0, 1]).T
    starts = (
        tokens.ends[first_words]
        - (tokens.offsets[first_words + 1] - tokens.offsets[first_words] - 1)
        - tokens.text_offsets[doc_index]
    )
    ends = tokens.ends[last_words] - tokens.text_offsets[doc_index]
    return b"".join(
        text[start:end]
        for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
    )


def _find_shard_hits(
    texts: pa.Array,
    previous_spans: list[list[dict]],
    blocks: Sequence[BenchmarkPhrases],
) -> list[tuple]:
    """Return one `HITS_SCHEMA` row per text in a shard, merging `previous_spans` with the matches from all `blocks`."""
    tokens = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
    token_ids, vocabulary = tokens.encoded()
    index = FMIndex(np.insert(token_ids + SEPARATOR + 1, tokens.first[1:], SEPARATOR))
    text_starts = tokens.first + np.arange(len(tokens.first))
    spans = [
        [(span["start"], span["end"]) for span in doc_spans]
        for doc_spans in previous_spans
    ]
    item_ids = defaultdict(set)
    for phrases in blocks:
        positions, lengths, phrase_ids = _find_occurrences(index, vocabulary, phrases)
        match_offsets = np.searchsorted(positions, text_starts)
        for doc_index in np.flatnonzero(np.diff(match_offsets)).tolist():
            doc_slice = slice(match_offsets[doc_index], match_offsets[doc_index + 1])
            starts = positions[doc_slice] - text_starts[doc_index]
            spans[doc_index] += merge_spans(starts, starts + lengths[doc_slice])
            item_ids[doc_index].update(phrases.items_with(phrase_ids[doc_slice]))

    def build_row(doc_index: int, n_words: int) -> tuple:
        if not spans[doc_index]:
            return n_words, [], [], None
        merged_spans = merge_spans(*np.array(spans[doc_index]).T)
        text = texts[doc_index].as_buffer().to_pybytes()
        return (
            n_words,
            merged_spans,
            sorted(item_ids[doc_index]),
            _remove_spans(text, merged_spans, tokens, doc_index),
        )

    return [
        build_row(doc_index, n_words)
        for doc_index, n_words in enumerate(tokens.counts.tolist())
    ]


def _build_hits_column(
    broadcast_blocks: Broadcast, previous_spans_col: Column
) -> Column:
    schema = StructType.fromDDL(HITS_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def benchmark_hits(texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        shards = iter_slices(texts, SHARD_BYTES)
        shard_hits = (
            _find_shard_hits(
                texts[shard], previous_spans[shard].to_pylist(), broadcast_blocks.value
            )
            for shard in shards
        )
        return pa.array([row for rows in shard_hits for row in rows], arrow_type)

    return benchmark_hits(F.col("text"), previous_spans_col)


def _total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_pass: int = BLOCKS_PER_PASS,
) -> DataFrame:
    """Annotate `docs` with the passages that overlap the items in `benchmark_df` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A document word matches
    if it is part of an occurrence of `window` consecutive words from an item, or of an entire item that is shorter
    than `window`. The following columns are added:

    - `n_words`, `n_hit`, `contaminated`: the word count, the matched word count, and whether any word matched.
    - `removal_spans`: the maximal runs of matched words, as zero-based word indices with exclusive ends.
    - `item_ids`: the matched item IDs, as sorted, distinct strings. A null ID becomes the empty string.
    - `clean_text`: the text with the spans removed and no other changes.

    Null or empty text has no words, in both documents and items, and null text stays null. Duplicate rows get the
    same result, and empty input returns no rows. Even a very long text is indexed in full by a single task.

    The benchmark is split into blocks of `block_bytes`. Each pass over `docs` indexes every shard once and searches
    it for up to `blocks_per_pass` blocks, which bounds the broadcast size. Larger benchmarks require more passes.
    """
    if min(window, blocks_per_pass) < 1:
        raise ValueError(
            "A window needs at least one word, and a pass at least one block"
        )
    hits_col = temp_column_name()
    item_ids_col = temp_column_name()
    spans = F.array().cast(SPANS_SCHEMA)
    docs = docs.withColumn(item_ids_col, F.array().cast("array<string>"))
    blocks = (
        _build_benchmark_phrases(block, window)
        for block in _iter_benchmark_blocks(benchmark_df, block_bytes)
    )
    pass_input_df = docs
    while block_batch := list(islice(blocks, blocks_per_pass)):
        if docs is not pass_input_df:
            previous_df = pass_input_df
            pass_input_df = stored(docs)
            release(previous_df)
        docs = pass_input_df.withColumn(
            hits_col,
            _build_hits_column(
                docs.sparkSession.sparkContext.broadcast(block_batch), spans
            ),
        )
        docs = docs.withColumn(
            item_ids_col, F.array_union(item_ids_col, F.col(hits_col)["item_ids"])
        )
        spans = F.col(hits_col)["spans"]
    return with_struct_fields(
        docs,
        F.col(hits_col),
        n_words=lambda hits: hits["n_words"],
        n_hit=lambda hits: _total_span_length(hits["spans"]),
        contaminated=lambda hits: F.size(hits["spans"]) > 0,
        removal_spans=lambda hits: hits["spans"],
        item_ids=lambda _: F.array_sort(item_ids_col),
        clean_text=lambda hits: F.coalesce(
            hits["cut_text"].cast("string"), F.col("text")
        ),
    ).drop(hits_col, item_ids_col)
