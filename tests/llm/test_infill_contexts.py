"""Test context-sized fill-in-the-middle chunks against a reference split and an exact round trip."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from mostrador.llm.fill_in_middle import fill_in_middle, restore_text
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    to_sorted_tuples,
    random_text,
    with_edge_case_rows,
)

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}


def reference_chunks(
    text: str | None, unit: str, chunk_size: int
) -> list[tuple[int, int, str]]:
    """Return the index, unit count and text of each chunk."""
    units = re.findall(UNIT_PATTERNS[unit], text or "")
    chunks = [
        units[start : start + chunk_size] for start in range(0, len(units), chunk_size)
    ] or [[]]
    return [(index, len(chunk), "".join(chunk)) for index, chunk in enumerate(chunks)]


@pytest.mark.parametrize(
    ("unit", "size"), [("code_point", 1000), ("word", 50), ("line", 1)]
)
def test_chunks_fit_context_and_round_trip(spark, unit, size):
    rows = with_edge_case_rows(
        [
            "é😀" * size,
            f" {random_text(1, 30)} 文字\n" * 1000,
            "one <M> mark\nin two lines",
        ]
    )
    examples = fill_in_middle(documents(spark, rows), unit=unit, context_units=size)
    actual = examples.select(
        "doc_id", "piece", "n_units", restore_text(F.col("output"), F.col("form"))
    )
    expected = (
        (doc_id, *chunk)
        for doc_id, text in rows
        for chunk in reference_chunks(text, unit, size)
    )
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(expected)


def test_chunks_are_sampled_independently_and_preserve_extra_columns(spark):
    docs = documents(spark, [(1, "abcdefghij" * 2000)]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))
    )
    examples = fill_in_middle(docs, percent=50, context_units=10).collect()
    assert (
        len(examples) == 2000
        and 900 < sum(row.form == "plain" for row in examples) < 1100
    )
    assert {len(row.prefix) for row in examples if row.form != "plain"} == set(
        range(11)
    )
    assert all(examples[0][name] == "own" for name in CONFLICTING_COLUMNS)


def test_empty_input_returns_no_chunks_and_zero_context_raises(spark):
    assert fill_in_middle(documents(spark, []), context_units=5).collect() == []
    with pytest.raises(ValueError, match="at least one unit"):
        fill_in_middle(documents(spark, []), context_units=0)
