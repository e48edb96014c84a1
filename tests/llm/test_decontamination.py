"""Test the FM-index and benchmark contamination detection against brute-force references."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mostrador.llm.decontamination import find_contamination
from mostrador.llm.fm_index import FMIndex, suffix_array
from mostrador.operators.frames import create_local_df
from tests.llm.corpus import (
    documents,
    lower_ascii,
    to_sorted_tuples,
    random_text,
    with_edge_case_rows,
)

ITEM_SCHEMA = "item_id long, text string"
SYMBOLS = st.lists(st.integers(1, 3), min_size=1, max_size=200) | st.lists(
    st.integers(1, 70_000), min_size=1
)


@settings(max_examples=200, deadline=None)
@given(SYMBOLS)
def test_suffix_array_is_sorted(symbols):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(max_examples=200, deadline=None)
@given(SYMBOLS, st.data())
def test_search_locates_every_occurrence(symbols, data):
    phrases = data.draw(
        st.lists(st.lists(st.sampled_from(symbols), min_size=1, max_size=4), min_size=1)
    )
    matches = FMIndex(np.array(symbols)).search(
        np.array([phrase + [0] * (4 - len(phrase)) for phrase in phrases])
    )
    assert sorted(zip(*matches, strict=True)) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]


def reference_contamination(text: str | None, items: list[tuple], window: int) -> tuple:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        width = min(window, len(item_words))
        ngrams = {
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if words[start : start + width] in ngrams
        ):
            hit_positions.update(range(start, start + width))
            matched_ids.add("" if item_id is None else str(item_id))
    return len(words), len(hit_positions), bool(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    ("block_bytes", "blocks_per_pass"),
    [(10_000, 1), (150, 16), (150, 2), (100, 1), (150, 1)],
)
def test_hits_match_brute_force_across_block_sizes(spark, block_bytes, blocks_per_pass):
    question = random_text(1, 25)
    other_question = random_text(2, 14)
    items = [
        (2, question),
        (10, question),
        (10, other_question),
        (3, "Cödé"),
        (4, None),
        (5, "?!"),
        (None, "c d e"),
        (2, question),
    ]
    texts = [
        f"{random_text(3, 30)}, {question.upper().replace(' ', ' - ')}! {other_question} {random_text(4, 9)}",
        " ".join(question.split()[3:13]),
        " ".join(question.split()[3:12]),
        " ".join(other_question.split()[:7]),
        " ".join(other_question.split()[7:]),
        f"{random_text(5, 500_000)} {other_question}",
        "c d e " * 300,
    ]
    rows = with_edge_case_rows(texts)
    benchmark_df = create_local_df(spark, items, ITEM_SCHEMA)
    result = find_contamination(
        documents(spark, rows), benchmark_df, 10, block_bytes, blocks_per_pass
    )
    result = result.select(
        "doc_id", "n_words", "n_hit", "contaminated", "item_ids"
    ).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (doc_id, *reference_contamination(text, items, 10)) for doc_id, text in rows
    )


def test_spans_are_merged_and_removed_from_original_text(spark):
    benchmark_df = create_local_df(
        spark,
        [(1, "one two three four"), (2, "four five six"), (3, "end")],
        ITEM_SCHEMA,
    )
    docs_df = documents(
        spark,
        [
            (1, "Ça: One, two; THREE four five six. Kept é (end)"),
            (2, "clean"),
            (3, None),
        ],
    )
    result = (
        find_contamination(docs_df, benchmark_df, window=3).orderBy("doc_id").collect()
    )
    assert [tuple(span) for span in result[0].removal_spans] == [(1, 7), (9, 10)]
    assert [row.clean_text for row in result] == ["Ça: . Kept é ()", "clean", None]


def test_empty_benchmark_produces_no_hits(spark):
    result_df = find_contamination(
        documents(spark, [(1, "a b"), (2, None)]),
        create_local_df(spark, [], ITEM_SCHEMA),
    )
    assert to_sorted_tuples(
        result_df.select("n_words", "n_hit", "item_ids").collect()
    ) == [(0, 0, []), (2, 0, [])]


def test_multiple_blocks_scan_documents_once(spark):
    benchmark_df = create_local_df(
        spark,
        [(item_id, random_text(item_id, 12)) for item_id in range(6)],
        ITEM_SCHEMA,
    )
    docs_df = documents(spark, [(1, f"{random_text(0, 12)} and {random_text(5, 12)}")])
    result_df = find_contamination(docs_df, benchmark_df, block_bytes=60)
    assert not result_df.inputFiles()
    assert tuple(result_df.select("n_hit", "item_ids").first()) == (24, ["0", "5"])
