"""Test seed-and-extend substring deduplication against a brute-force count of every window."""

from __future__ import annotations

from collections import Counter

import pytest

from mostrador.llm.substrings import remove_repeated_passages
from mostrador.operators.scratch import stored_steps
from mostrador.sources.storage import Location
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    random_text,
    split_words,
    with_edge_case_rows,
)


def reference_substring_removal(rows: list[tuple], window: int) -> list[tuple]:
    words_per_doc = [split_words(text) for _, text in rows]
    ngrams_per_doc = [
        [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    results = []
    for (doc_id, _), words, ngrams in zip(
        rows, words_per_doc, ngrams_per_doc, strict=True
    ):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), kept_text))
    return to_sorted_tuples(results)


def run_substring_removal(spark, rows: list[tuple], window: int) -> list[tuple]:
    result_df = remove_repeated_passages(documents(spark, rows), window)
    return to_sorted_tuples(
        result_df.select("doc_id", "n_words", "n_removed", "kept_text").collect()
    )


def test_matches_reference_on_injected_duplicates_and_edge_cases(spark):
    passage = random_text(1, 35)
    near_miss = random_text(2, 34)
    shared_text = random_text(3, 30)
    texts = [
        random_text(4, 80),
        f"{random_text(5, 50)} {passage} {random_text(6, 50)} {near_miss}",
        passage.replace(" ", " \n\t"),
        passage.upper(),
        f"{near_miss} {random_text(7, 40)}",
        f"{random_text(8, 40)} x {random_text(8, 40)}",
        "same " * 35,
        "again " * 36,
        "tick tock " * 100,
        f"{random_text(9, 400_000, vocabulary=4900)} {passage}",
        # These documents all share 30 words, but only some also share the left context, the right context or both.
        *(
            f"{random_text(100 + seed, 9)} {random_text(seed % 7, 3)} {shared_text} {random_text(50 + seed % 11, 3)} {random_text(200 + seed, 9)}"
            for seed in range(90)
        ),
    ]
    rows = with_edge_case_rows(texts)
    assert run_substring_removal(spark, rows, 35) == reference_substring_removal(
        rows, 35
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 4000), (4, 9), (13, 2)])
def test_matches_reference_when_anchors_have_many_variants(spark, window, vocabulary):
    rows = [(seed, random_text(seed, 20 + seed, vocabulary)) for seed in range(70)]
    assert run_substring_removal(spark, rows, window) == reference_substring_removal(
        rows, window
    )


def test_spans_are_maximal(spark):
    rows = [(1, "a b c d e x f g h"), (2, "a b c d"), (3, "c d e"), (4, "f g h")]
    first_doc = (
        remove_repeated_passages(documents(spark, rows), 3).filter("doc_id = 1").first()
    )
    assert [tuple(span) for span in first_doc.removal_spans] == [
        (0, 5),
        (6, 9),
    ] and first_doc.kept_text == "x"


def test_only_final_materialized_step_is_retained(spark):
    rows = [(1, random_text(1, 80)), (2, f"{random_text(2, 9)} {random_text(1, 80)}")]
    with stored_steps() as steps:
        result_df = remove_repeated_passages(documents(spark, rows), 35)
    retained_steps = [
        step
        for step in steps
        if any(Location(spark, file).exists() for file in step.inputFiles())
    ]
    assert len(steps) > 5 and retained_steps == steps[-1:]
    assert [row.n_removed for row in result_df.collect()] == [80, 80]
