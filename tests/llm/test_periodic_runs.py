"""Test longest common extension (LCE) queries and periodic run detection against brute force."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mostrador.llm import periodic_runs
from mostrador.llm.lce import DEFAULT_COVER, DifferenceCover, LCEIndex
from mostrador.llm.periodic_runs import (
    analyse_texts,
    find_periodic_runs,
    most_repeated_run,
)
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    random_text,
    split_words,
    with_edge_case_rows,
)

PHRASES = st.lists(
    st.tuples(
        st.lists(st.sampled_from(["a", "b", "é"]), max_size=7), st.integers(1, 12)
    ),
    max_size=5,
)
REPETITIVE_TEXTS = PHRASES.map(
    lambda phrases: " ".join(
        word for words, repeats in phrases for word in words * repeats
    )
)


def reference_periodic_runs(
    text: str | None, min_length: int = 6, min_repeats: int = 4
) -> tuple[list[tuple], str]:
    """Return the periodic runs and collapsed text by checking every period at every word position."""
    words, period_by_span = split_words(text), {}
    word_ids = np.unique(words, return_inverse=True)[1]
    for period in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        for start, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= period].tolist():
            period_by_span.setdefault((start, end + period - start), period)
    runs = [
        (*span, period)
        for span, period in period_by_span.items()
        if span[1] >= max(min_length, min_repeats * period)
    ]
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    collapsed = " ".join(word for pos, word in enumerate(words) if pos not in dropped)
    return sorted(runs, key=lambda run: (run[0], run[2])), collapsed


@pytest.mark.parametrize(
    "cover", [DifferenceCover(1, (0,)), DifferenceCover(7, (1, 2, 4)), DEFAULT_COVER]
)
@pytest.mark.parametrize("size", [1, 30, 31, 62, 200])
def test_lce_matches_brute_force_for_all_position_pairs(cover, size):
    rng = np.random.default_rng(size)
    for symbols in (
        np.zeros(size, int),
        rng.integers(2, size=size),
        np.arange(size) % 5 * (np.arange(size) != 151),
    ):
        expected = np.zeros((size + 1, size + 1), int)
        for pos in reversed(range(size)):
            expected[pos, :-1] = (symbols == symbols[pos]) * (expected[pos + 1, 1:] + 1)
        left, right = np.nonzero(~np.eye(size + 1, dtype=bool))
        assert (
            LCEIndex(symbols, cover).extensions(left, right) == expected[left, right]
        ).all()


def test_lce_index_samples_only_covered_suffixes_and_rejects_invalid_cover():
    assert len(LCEIndex(np.zeros(3099, int)).samples) == 600
    with pytest.raises(ValueError, match="no difference cover"):
        LCEIndex(np.zeros(9, int), DifferenceCover(7, (0, 1, 2)))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.none() | REPETITIVE_TEXTS, min_size=1, max_size=4),
    st.integers(0, 14),
    st.integers(2, 5),
)
def test_runs_match_brute_force(texts, min_length, min_repeats):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "GRID_POINTS", 37)
        actual = analyse_texts(
            pa.array(texts, pa.string()), min_length, min_repeats
        ).to_pylist()
    for text, row in zip(texts, actual, strict=True):
        runs, collapsed = reference_periodic_runs(text, min_length, min_repeats)
        assert (
            [tuple(run.values()) for run in row["runs"]],
            row["collapsed_text"],
        ) == (runs, collapsed)
        assert row["n_words"] - row["n_dropped"] == len(split_words(collapsed))


@settings(deadline=None, max_examples=100)
@given(
    st.lists(st.none() | REPETITIVE_TEXTS, min_size=1, max_size=4),
    st.randoms(use_true_random=True),
)
def test_keep_layout_removes_only_dropped_words_and_preceding_whitespace(texts, rng):
    texts = [
        text and re.sub(" ", lambda _: rng.choice([" ", "\n\n", "\t "]), f" {text} ")
        for text in texts
    ]
    actual = analyse_texts(pa.array(texts, pa.string()), 6, 4, keep_layout=True).field(
        "collapsed_text"
    )
    for text, collapsed in zip(texts, actual.to_pylist(), strict=True):
        runs, _ = reference_periodic_runs(text)
        dropped = {
            pos
            for start, length, period in runs
            for pos in range(start + period, start + length)
        }
        tokens = re.findall(r"\s*\S*", text or "")
        assert collapsed == "".join(
            token for pos, token in enumerate(tokens) if pos not in dropped
        )


def test_keep_layout_leaves_texts_without_runs_unchanged(spark):
    repetitive_text = "Title\n\n" + "  buy now\n" * 5 + "\nThe end\n"
    rows = with_edge_case_rows([repetitive_text])
    actual = find_periodic_runs(documents(spark, rows), keep_layout=True).select(
        "doc_id", "collapsed_text"
    )
    expected = (
        (
            doc_id,
            (
                "Title\n\n  buy now\n\nThe end\n"
                if text == repetitive_text
                else text or ""
            ),
        )
        for doc_id, text in rows
    )
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(expected)


def test_nested_and_overlapping_runs_thresholds_and_edge_cases(spark):
    nested = "x " + ("a " * 6 + "b\n") * 4
    overlapping = "a b " * 4 + "b " * 5
    rows = with_edge_case_rows(
        [
            nested,
            overlapping,
            "a " * 5,
            "a " * 5,
            "a b " * 3 + "a",
            "A a " * 3,
            random_text(1, 400, 3),
        ]
    )
    result_rows = find_periodic_runs(documents(spark, rows)).collect()
    actual = (
        (row.doc_id, row.text, list(map(tuple, row.runs)), row.collapsed_text)
        for row in result_rows
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*row, *reference_periodic_runs(row[1])) for row in rows
    )
    assert reference_periodic_runs(nested) == (
        [(1, 6, 1), (1, 28, 7), (8, 6, 1), (15, 6, 1), (22, 6, 1)],
        "x a b",
    )
    assert reference_periodic_runs(overlapping) == ([(0, 8, 2), (7, 6, 1)], "a b")


def test_long_texts_are_searched_without_truncation(spark):
    phrase = " ".join(f"w{i}" for i in range(50_000))
    body = " ".join(map(str, range(300_000)))
    rows = [(1, "ha " * 500_000), (2, f"{phrase} " * 4), (3, body + " no" * 6)]
    actual = find_periodic_runs(documents(spark, rows)).orderBy("doc_id").collect()
    assert [list(map(tuple, row.runs)) for row in actual] == [
        [(0, 500_000, 1)],
        [(0, 200_000, 50_000)],
        [(300_000, 6, 1)],
    ]
    assert [row.collapsed_text for row in actual] == ["ha", phrase, f"{body} no"]


def test_most_repeated_run_returns_first_run_with_highest_exact_exponent(spark):
    rows = [
        (1, "a b " * 6 + "c " * 6),
        (2, "a b c " * 6 + "a " + "d e " * 6 + "d"),
        (3, "none"),
    ]
    actual = find_periodic_runs(documents(spark, rows)).select(
        "doc_id", most_repeated_run(F.col("runs"))
    )
    assert dict(actual.collect()) == {1: (0, 12, 2), 2: (19, 13, 2), 3: None}
