"""A quality classifier that labels each line good or bad and scores a document by its fraction of good text.

The model is a linear-chain conditional random field (CRF). It uses only surface features of each line and its
neighbours, not their language or topic. A document's score is the length-weighted mean of its line marginals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm import crf
from mostrador.llm.frames import stored, with_struct_fields
from mostrador.llm.words import (
    CASE_SENSITIVE_TABLE,
    SPACE,
    TokenizedTexts,
    to_binary_array,
    split_bytes,
    counts_to_offsets,
    iter_slices,
)

# Byte classes whose frequencies are used as line features. Non-ASCII characters count as letters.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"'\"-",
    b"()[]{}<>",
    b"|/\\_=",
    b"#$%&*+@^`~",
)
SENTENCE_ENDS = b".!?\"'"
NON_BLANK_LINE_PATTERN = r"[^\x20\x09-\x0D][^\n]*+"
BLOCK_LINES = 1 << 15
DOCUMENTS_PER_CHAIN = 4
L2_PENALTY = 1.0


class QualityModel(NamedTuple):
    """CRF parameters: one weight per line feature (bias last), and the transition penalty between good and bad."""

    weights: tuple[float, ...]
    stickiness: float


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that already occurred earlier in the array."""
    duplicate_mask = np.ones(len(values), bool)
    duplicate_mask[np.unique(values, return_index=True)[1]] = False
    return duplicate_mask


def _compute_line_metrics(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of metrics for each line in `words`, and each line's size in bytes."""
    n_lines = len(words.counts)
    line_offsets = words.offsets[words.first]
    sizes = np.diff(line_offsets)
    word_counts = np.maximum(words.counts, 1)
    line_idx = words.owners()
    class_lookup = np.zeros(256, np.uint8)
    for class_id, members in enumerate(BYTE_CLASSES, 1):
        class_lookup[list(members)] = class_id
    class_ids = np.frombuffer(
        words.data.tobytes().translate(class_lookup.tobytes()), np.uint8
    )
    positions = np.flatnonzero(class_ids)
    bins = (
        (np.searchsorted(line_offsets, positions, "right") - 1) * len(BYTE_CLASSES)
        + class_ids[positions]
        - 1
    )
    byte_ratios = np.bincount(bins, minlength=n_lines * len(BYTE_CLASSES)).reshape(
        n_lines, len(BYTE_CLASSES)
    )
    byte_ratios = byte_ratios / np.maximum(sizes, 1)[:, None]

    token_ids, _ = words.encoded()
    word_sizes = np.diff(words.offsets) - 1
    repeats_previous = np.append(
        False, (token_ids[1:] == token_ids[:-1]) & (line_idx[1:] == line_idx[:-1])
    )[: len(token_ids)]
    word_flags = (
        _is_duplicate(line_idx * len(token_ids) + token_ids),
        repeats_previous,
        word_sizes <= 3,
        word_sizes > 20,
    )
    word_ratios = np.column_stack(
        [np.bincount(line_idx, flag, n_lines) / word_counts for flag in word_flags]
    )
    last_bytes = np.append(words.data, np.uint8(SPACE))[
        np.maximum(line_offsets[1:] - 2, 0)
    ]
    # Ratios are noisy on lines with few words, so also include them weighted by line length.
    length_weight = np.minimum(words.counts / 12, 1)[:, None]
    metrics = [
        np.sqrt(byte_ratios),
        np.sqrt(byte_ratios) * length_weight,
        word_ratios,
        word_ratios * length_weight,
        np.log1p(words.counts) / 4,
        np.log1p(sizes / word_counts),
        np.isin(last_bytes, list(SENTENCE_ENDS)),
    ]
    return np.column_stack(metrics), sizes


def _measure_non_blank_lines(
    texts: pa.Array, transform: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return the metrics, size, text index and duplicate flag of each non-blank line.

    Lines are processed in blocks, and only the result of applying `transform` to the metrics is retained.
    """
    lines = pc.split_pattern(to_binary_array(texts), b"\n")
    text_idx = pc.list_parent_indices(lines).to_numpy()
    lines = lines.flatten()
    blocks = []
    for start in range(0, len(lines), BLOCK_LINES):
        words = TokenizedTexts(lines[start : start + BLOCK_LINES], CASE_SENSITIVE_TABLE)
        (block_metrics, sizes), non_blank = _compute_line_metrics(
            words
        ), np.flatnonzero(words.counts)
        hashes = words.phrase_hashes(
            words.first[non_blank], words.first[non_blank + 1], 0
        ).view(np.int64)
        blocks.append(
            (
                transform(block_metrics[non_blank]),
                sizes[non_blank],
                text_idx[start + non_blank],
                hashes,
            )
        )
    metrics, sizes, text_idx, hashes = map(np.concatenate, zip(*blocks, strict=True))
    blocks.clear()
    return metrics, sizes, text_idx, _is_duplicate(hashes + text_idx)


def _build_neighbour_masks(text_idx: np.ndarray) -> dict[int, np.ndarray]:
    """Return masks of the lines that have a previous (1) or next (-1) line in their text, keyed by `np.roll` shift."""
    return {
        1: np.diff(text_idx, prepend=-1) == 0,
        -1: np.diff(text_idx, append=-1) == 0,
    }


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix of the non-blank lines, and the number of such lines in each text.

    Each row holds the line's metrics, those of the previous and next lines, flags for whether those exist, and a bias.
    """
    metrics, _, text_idx, duplicate_mask = _measure_non_blank_lines(texts, np.float32)
    metrics, neighbour_masks = np.column_stack(
        [metrics, duplicate_mask]
    ), _build_neighbour_masks(text_idx)
    context = (
        np.roll(metrics, shift, axis=0) * mask[:, None]
        for shift, mask in neighbour_masks.items()
    )
    features = np.column_stack(
        [metrics, *context, *neighbour_masks.values(), np.ones(len(metrics), bool)]
    )
    return features, np.bincount(text_idx, minlength=len(texts))


def _compute_emissions(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each line's emission score, size and text index.

    Emissions are the product of `weights` and the `extract_line_features` matrix, computed without materializing it.
    """
    metric_weights, (*neighbour_weights, bias) = (
        weights[:-3].reshape(3, -1),
        weights[-3:],
    )
    partial_scores, sizes, text_idx, duplicate_mask = _measure_non_blank_lines(
        texts, lambda metrics: np.einsum("lm,rm->lr", metrics, metric_weights[:, :-1])
    )
    np.add(
        partial_scores,
        metric_weights[:, -1],
        out=partial_scores,
        where=duplicate_mask[:, None],
    )
    emissions = partial_scores[:, 0] + bias
    for i, (shift, mask) in enumerate(_build_neighbour_masks(text_idx).items()):
        emissions += (
            np.roll(partial_scores[:, i + 1], shift) + neighbour_weights[i]
        ) * mask
    return emissions, sizes, text_idx


def score_texts(texts: pa.Array, model: QualityModel) -> pa.StructArray:
    """Compute the `score_quality` output for one batch of texts within a task."""
    emissions, sizes, text_idx = _compute_emissions(texts, np.array(model.weights))
    line_counts = np.bincount(text_idx, minlength=len(texts))
    marginals = crf.compute_marginals(emissions, line_counts, model.stickiness)
    good_bytes, total_bytes = (
        np.bincount(text_idx, values, len(texts))
        for values in (marginals * sizes, sizes)
    )
    line_scores = pa.ListArray.from_arrays(
        counts_to_offsets(line_counts).astype(np.int32), marginals.astype(np.float32)
    )
    return pa.StructArray.from_arrays(
        [pa.array(good_bytes / np.maximum(total_bytes, 1)), line_scores],
        ["score", "line_scores"],
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch["text"], 1 << 18):
            features, line_counts = extract_line_features(batch["text"][chunk])
            feature_bytes = features.view(np.uint8)
            packed = split_bytes(
                feature_bytes.ravel(),
                counts_to_offsets(line_counts) * feature_bytes.shape[1],
            )
            columns = {
                "lines": pa.array(line_counts, pa.int64()),
                "features": packed.cast(pa.binary()),
            }
            yield pa.record_batch(
                {
                    "draw": batch["draw"][chunk],
                    "label": batch["label"][chunk],
                    **columns,
                }
            )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 100_000,
    seed: int = 0,
) -> QualityModel:
    """Train the model on `labels` (`doc_id`, `label`: 1 good, 0 bad) and the corresponding document texts.

    Training uses a seeded sample of at most `max_documents` whole documents and `max_lines` lines in total. Each line
    inherits its document's label, and documents are concatenated in chains of four so that the CRF also sees label
    transitions. Null ids and labels are ignored. Conflicting labels for an id are resolved by majority vote, with ties
    counted as good. If there are no labelled lines, the model gives every line a probability of 0.5.
    """
    doc_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    ).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.avg("label") >= 0.5).cast("double").alias("label"))
    sample = doc_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
        max_documents
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    # Referencing the label prevents predicate pushdown below the join, so lines are counted only for the sample.
    line_counts = F.when(
        F.col("label").isNotNull(),
        F.regexp_count("text", F.lit(NON_BLANK_LINE_PATTERN)),
    )
    examples = examples.filter(line_counts.between(1, max_lines))
    examples = examples.select(
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"), "label", "text"
    )
    examples = stored(
        examples.mapInArrow(
            _featurize_batches, "draw long, label double, lines long, features binary"
        )
    )

    selected = (
        examples.select("draw", "lines").distinct().orderBy("draw").limit(max_documents)
    )
    selected = selected.withColumn(
        "reach", F.sum("lines").over(Window.orderBy("draw"))
    ).filter(F.col("reach") <= max_lines)
    table = (
        examples.join(F.broadcast(selected), "draw", "left_semi")
        .dropDuplicates(["draw"])
        .toArrow()
    )

    n_features = extract_line_features(pa.array([""]))[0].shape[1]
    if not len(table):
        return QualityModel((0.0,) * n_features, 0.0)
    order = np.argsort(table["draw"].to_numpy())
    line_counts, is_good = (
        table[column].to_numpy()[order] for column in ("lines", "label")
    )
    doc_features = (
        np.frombuffer(table["features"][row].as_buffer(), np.float32)
        for row in order.tolist()
    )
    features = np.concatenate(list(doc_features), dtype=float).reshape(-1, n_features)
    chain_lengths = np.add.reduceat(
        line_counts, np.arange(0, len(line_counts), DOCUMENTS_PER_CHAIN)
    )
    # Centre the features so training converges much faster, then fold the means back into the bias.
    means = np.append(features[:, :-1].mean(axis=0), 0)
    features -= means
    weights, transition_penalty = crf.fit(
        features, np.repeat(is_good, line_counts), chain_lengths, L2_PENALTY
    )
    weights[-1] -= weights @ means
    return QualityModel(tuple(weights.tolist()), transition_penalty)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, from 0 (bad) to 1 (good), and `line_scores`, the marginal probability of each non-blank line.

    Scores depend only on the full text, so identical texts and duplicate rows get the same score. Null, empty or blank
    text scores 0, and empty input returns no rows. There is no shuffle. A very long text uses about 150 bytes per line.
    """

    @F.arrow_udf("score double, line_scores array<float>")
    def quality(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_texts(texts[chunk], model) for chunk in iter_slices(texts, 1 << 20)]
        )

    return with_struct_fields(docs, quality("text"))
