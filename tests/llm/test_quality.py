"""Test CRF inference against exhaustive enumeration, and the quality classifier on held-out labels."""

from __future__ import annotations

import math
import tracemalloc
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mostrador.llm import crf, quality
from mostrador.llm.quality import (
    BYTE_CLASSES,
    SENTENCE_ENDS,
    QualityModel,
    fit_quality_model,
    score_quality,
    score_texts,
)
from mostrador.llm.queries import document_quality, is_held_out, with_quality_scores
from mostrador.operators.frames import create_local_df
from tests.llm.corpus import documents, random_text, with_edge_case_rows

LABEL_SCHEMA = "doc_id long, label int"
RANDOM_MODEL = QualityModel(
    tuple(np.random.default_rng(0).normal(size=87) / 2), stickiness=2.0
)


def good(seed: int) -> str:
    return "\n".join(
        f"{random_text(seed * 10 + line, 20).capitalize()}." for line in range(3)
    )


def junk(seed: int) -> str:
    # Synthetic, deliberately corrupted text.
    return "\n".join(
        "$$$ ".join(random_text(seed * 10 + line, 20).upper().split())
        for line in range(3)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, (junk, good)[doc_id % 3 > 0](doc_id)) for doc_id in range(90)] + [
        (90, None),
        (None, "x"),
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(91)] + [
        (None, 1),
        (5, None),
        (4, 1),
        (4, 0),
        (777, 0),
    ]
    return fit_quality_model(
        documents(spark, rows + rows[:3]), create_local_df(spark, labels, LABEL_SCHEMA)
    )


def reference_line_scores(text: str, model: QualityModel) -> list[float]:
    """Return each line's CRF marginal, computing features and messages one line at a time."""
    line_features, seen_lines = [], set()
    for words in filter(None, (line.split() for line in text.encode().split(b"\n"))):
        line, n_words = b" ".join(words), len(words)
        n_bytes, length_weight = len(line) + 1, min(n_words / 12, 1)
        byte_features = [
            math.sqrt(sum(byte in byte_class for byte in line) / n_bytes)
            for byte_class in BYTE_CLASSES
        ]
        word_counts = [
            n_words - len(set(words)),
            sum(prev == curr for prev, curr in pairwise(words)),
        ]
        word_counts += [
            sum(len(word) <= 3 for word in words),
            sum(len(word) > 20 for word in words),
        ]
        feature_groups = (byte_features, [count / n_words for count in word_counts])
        vector = [
            ratio * factor
            for ratios in feature_groups
            for factor in (1, length_weight)
            for ratio in ratios
        ]
        vector += [
            math.log1p(n_words) / 4,
            math.log1p(n_bytes / n_words),
            line[-1] in SENTENCE_ENDS,
            line in seen_lines,
        ]
        line_features.append(vector)
        seen_lines.add(line)
    padded = [[0] * 28, *line_features, [0] * 28]
    features = (
        [*current, *padded[i], *padded[i + 2], i > 0, i < len(line_features) - 1, 1]
        for i, current in enumerate(line_features)
    )
    factors = [np.array([1, math.exp(np.dot(row, model.weights))]) for row in features]

    def compute_messages(factors: list[np.ndarray]) -> list[np.ndarray]:
        messages = [np.ones(2)]
        for factor in factors[:-1]:
            belief = messages[-1] * factor
            messages.append(
                (belief + math.exp(-model.stickiness) * belief[::-1]) / belief.sum()
            )
        return messages

    beliefs = np.prod(
        [factors, compute_messages(factors), compute_messages(factors[::-1])[::-1]],
        axis=0,
    )
    return list(beliefs[:, 1] / beliefs.sum(axis=1))


def test_blockwise_scoring_matches_sequential_reference(monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_LINES", 100)
    lines = [
        (good, junk)[seed % 7 > 4](seed % 90) + "\n \n12 12 Ünï!" * (seed % 3 == 0)
        for seed in range(300)
    ]
    texts = ["\n".join(lines), "one", "\r\n".join(lines[:80]), "x" * 30 + "\nx  y\nx y"]
    for text, actual in zip(
        texts, score_texts(pa.array(texts), RANDOM_MODEL).to_pylist(), strict=True
    ):
        assert actual["line_scores"] == pytest.approx(
            reference_line_scores(text, RANDOM_MODEL), abs=1e-6
        )


def test_scores_one_million_lines_within_memory_limit():
    tracemalloc.start()
    (actual,) = score_texts(pa.array(["ab\n7!\n" * 500_000]), RANDOM_MODEL)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    scores = actual["line_scores"].values.to_numpy()
    expected = reference_line_scores("ab\n7!\n" * 200, RANDOM_MODEL)
    assert peak_bytes < 150e6 and len(scores) == 1_000_000
    assert [*scores[:200], *scores[-200:]] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("segment", [2, crf.SEGMENT])
def test_forward_backward_matches_enumeration(monkeypatch, segment):
    monkeypatch.setattr(crf, "SEGMENT", segment)
    lengths = np.array([3, 0, 1, 5, 0])
    switch_penalty = 1.3
    emissions = np.random.default_rng(0).normal(size=9) * 2
    marginals = []
    log_partition = 0.0
    expected_switches = 0.0
    for chain in np.split(emissions, np.cumsum(lengths)[:-1]):
        paths = list(product((0, 1), repeat=len(chain)))
        switches = np.array(
            [sum(prev != curr for prev, curr in pairwise(path)) for path in paths]
        )
        weights = np.exp(np.array(paths) @ chain - switch_penalty * switches)
        marginals += list(weights @ np.array(paths) / weights.sum())
        log_partition = log_partition + np.log(weights.sum())
        expected_switches = expected_switches + weights @ switches / weights.sum()
    actual = crf.forward_backward(emissions, lengths, switch_penalty)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1:], (log_partition, expected_switches)
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    text = f"{good(200)}\n\n{junk(201)}\n{good(202)}"
    row = score_quality(documents(spark, [(1, text)]), model).first()
    assert [score > 0.5 for score in row.line_scores] == [True] * 3 + [False] * 3 + [
        True
    ] * 3
    line_lengths = [len(line) + 1 for line in text.split("\n") if line]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=line_lengths), abs=1e-6
    )


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark, model):
    long_text = "\n".join(
        [good(seed) for seed in range(1000)] + [junk(seed) for seed in range(5000)]
    )
    rows = with_edge_case_rows([good(300), junk(301), long_text])
    actual = (
        score_quality(documents(spark, rows), model).select("text", "score").collect()
    )
    scores = {row.text: row.score for row in actual}
    assert len(actual) == len(rows) and all(
        0 <= row.score == scores[row.text] <= 1 for row in actual
    )
    assert (
        scores[good(300)] > 0.9 and scores[junk(301)] < 0.1 and scores[long_text] < 0.3
    )
    assert scores[None] == scores[""] == scores[" \t\r\n"] == 0


def test_score_is_one_half_without_training_labels(spark):
    docs = documents(spark, [(1, good(1))])
    assert (
        score_quality(
            docs, fit_quality_model(docs, create_local_df(spark, [], LABEL_SCHEMA))
        )
        .first()
        .score
        == 0.5
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions = document_quality(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    recalls = (
        predictions.filter("held_out")
        .groupBy("quality")
        .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    )
    assert len(recalls.collect()) == 2 and all(
        recall >= 0.9 for _, recall in recalls.collect()
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped = labels.withColumn(
        "quality",
        F.when(is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality")),
    )
    flipped.write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    before, after = (
        sorted(with_quality_scores(docs, data_dir).select("doc_id", "score").collect())
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert before == after
