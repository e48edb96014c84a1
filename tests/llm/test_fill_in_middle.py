"""Test BoundarySet against NumPy, and fill-in-the-middle examples against string slicing and a round trip."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mostrador.llm.boundary_set import (
    CHUNK_SIZE,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from mostrador.llm.fill_in_middle import (
    Sentinels,
    fill_in_middle,
    restore_text,
    find_unit_boundaries,
)
from mostrador.llm.words import flatten_bytes
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    random_text,
    with_edge_case_rows,
)

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)^\s+|\S+\s*",
    "line": r"[^\n]*\n|[^\n]+",
}


def reference_fill_in_middle(
    doc_id: int | None, text: str | None, unit: str
) -> tuple[int, str, str]:
    """Return a document's expected unit count, form and output for seed 5 and the default percentages."""
    digest = hashlib.sha256(
        f"5:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *cut_hashes, fim_hash, form_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    units = re.findall(UNIT_PATTERNS[unit], text or "")
    if not text or re.search("<[PSM]>", text) or fim_hash % 100 >= 90:
        return len(units), "plain", text or ""
    low, high = sorted(cut_hash % (len(units) + 1) for cut_hash in cut_hashes)
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    if form_hash % 100 < 50:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rank_and_select_for_all_container_types():
    uniform = np.random.default_rng(0).random
    chunks = [uniform(CHUNK_SIZE) < density for density in (0.01, 0.5, 0, 0.999, 1)] + [
        np.arange(CHUNK_SIZE) > 9,
        uniform(50_000) < 0.4,
    ]
    mask = np.concatenate(chunks)
    boundaries = BoundarySet(chunks)
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        RunContainer,
        BitmapContainer,
    ]
    assert (
        list(map(type, boundaries.containers)) == expected_types
        and len(boundaries) == mask.sum()
    )
    assert (boundaries.select(np.arange(len(boundaries))) == np.flatnonzero(mask)).all()
    offsets = np.arange(9 * CHUNK_SIZE)
    assert (
        boundaries.rank(offsets) == np.searchsorted(np.flatnonzero(mask), offsets)
    ).all()


@pytest.mark.parametrize(
    ("text", "unit", "kind"),
    [
        ("plain ", "code_point", RunContainer),
        ("文字é", "code_point", BitmapContainer),
        ("x" * 70 + "\n", "line", ArrayContainer),
    ],
)
def test_container_type_depends_on_boundary_distribution(text, unit, kind):
    assert (
        type(
            find_unit_boundaries(
                *flatten_bytes(pa.array([text * 20_000])), unit
            ).containers[0]
        )
        is kind
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_examples_match_reference_and_round_trip(spark, unit):
    edge_cases = [
        "<",
        "<<P<S<M",
        ">P>S>M><",
        "😀e\u0301\r\n\n 字 \n",
        "a <M> b",
        "<P>",
        "x" * CHUNK_SIZE,
        "é" * (CHUNK_SIZE // 2),
    ]
    long_texts = [
        f"{random_text(1, 9)} 😀字\n" * 40_000,
        "字" * 100_000 + "a" * 200_000,
    ]
    rows = with_edge_case_rows(edge_cases * 12 + long_texts * 2)
    examples = fill_in_middle(documents(spark, rows), unit=unit, seed=5)
    actual = examples.select(
        "doc_id",
        restore_text(F.col("output"), F.col("form")),
        "n_units",
        "form",
        "output",
    )
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(
        (doc_id, text or "", *reference_fill_in_middle(doc_id, text, unit))
        for doc_id, text in rows
    )
    concat_checks = examples.selectExpr(
        "form", "prefix || middle || suffix = text"
    ).distinct()
    assert to_sorted_tuples(concat_checks.collect()) == [
        ("plain", None),
        ("psm", True),
        ("spm", True),
    ]


def test_custom_sentinels_and_percentages(spark):
    sentinels = Sentinels("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    docs = documents(spark, [(1, "a <P> b"), (2, "a <|fim_middle|> b")])
    examples = fill_in_middle(docs, 100, 100, sentinels=sentinels)
    is_restored = restore_text(F.col("output"), F.col("form"), sentinels) == F.col(
        "text"
    )
    assert to_sorted_tuples(
        examples.select("doc_id", "form", is_restored).collect()
    ) == [(1, "spm", True), (2, "plain", True)]
    for ambiguous in (
        Sentinels("##", "<S>", "<M>"),
        Sentinels("<P>", "<P>"),
        Sentinels(middle=""),
    ):
        with pytest.raises(ValueError, match="Sentinels"):
            fill_in_middle(docs, sentinels=ambiguous)
