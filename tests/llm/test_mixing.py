"""Test source mixing targets against hand-computed values, and sample sizes against those targets."""

from __future__ import annotations

import math
from collections import Counter
from itertools import cycle

import pytest

from mostrador.llm.mixing import (
    cyclic_weights,
    mix_sources,
    named_weights,
    repeat_rows,
    water_fill,
)
from mostrador.llm.queries import source_mix
from mostrador.operators.frames import create_local_df
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    random_text,
    split_words,
    with_edge_case_rows,
)

SOURCE_SCHEMA = "source string, source_size long, weight double"


@pytest.mark.parametrize(
    ("sources", "share", "targets"),
    [
        ([("a", 100, 1.0), ("b", 100, 3.0)], 1.0, [50, 150]),
        # Clamping source a pushes source b over its cap too, which requires a second redistribution.
        ([("a", 10, 2.0), ("b", 190, 1.0), ("c", 600, 1.0)], 1.5, [20, 380, 800]),
        ([("a", 10, 1.0), ("b", 20, 5.0)], 9.0, [20, 40]),
        (
            [("a", 0, 9.0), ("b", 50, 0.0), ("c", 50, None), ("d", 100, 1.0)],
            0.5,
            [0, 0, 0, 100],
        ),
    ],
)
def test_water_filling(spark, sources, share, targets):
    allocations = water_fill(
        create_local_df(spark, sources, SOURCE_SCHEMA), share, max_epochs=2
    ).orderBy("source")
    assert [row.target for row in allocations.collect()] == pytest.approx(targets)


def test_cyclic_weights_use_code_point_order_with_nulls_last(spark):
    sources = create_local_df(
        spark,
        [(name, 1) for name in ("😀", None, "a", "B", "￮")],
        "source string, source_size long",
    )
    weights = {
        row.source: row.weight for row in cyclic_weights((3, 1, 2))(sources).collect()
    }
    assert weights == {"B": 3, "a": 1, "￮": 2, "😀": 3, None: 1}


def test_sampling_approximates_source_targets_and_is_deterministic(spark):
    source_names = ["hot"] * 7 + ["warm", "warm", None]
    rows = [
        (doc_id, random_text(doc_id, 5 + doc_id * 7 % 90), source_names[doc_id % 10])
        for doc_id in range(600)
    ]
    rows += [
        (*row, "odd")
        for row in with_edge_case_rows([random_text(1, 30), random_text(2, 100_000)])
    ] + [(9999, None, "empty")]
    docs = documents(spark, rows)
    weight_fn = named_weights({"hot": 1, "warm": 0.3, "odd": 3}, default=5)
    mixed = mix_sources(docs, weight_fn, share=1.2).collect()

    assert len(mixed) == len(rows) and all(
        row.size == len(split_words(row.text)) for row in mixed
    )
    targets = {row.source: row.target for row in mixed}
    assert sum(targets.values()) == pytest.approx(1.2 * sum(row.size for row in mixed))
    for source in {row.source for row in mixed}:
        source_rows = [row for row in mixed if row.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        abs_error = abs(
            sum(row.size * row.repeats for row in source_rows) - source_rows[0].target
        )
        assert abs_error <= (
            max(row.size for row in source_rows) / 2 if source == "odd" else 3
        )
        repeats = {row.repeats for row in source_rows if row.size}
        assert repeats <= {0, 1} or repeats <= {1, 2}
    assert all(row.repeats == 0 for row in mixed if not row.size)

    rerun_df = mix_sources(docs.repartition(7), weight_fn, share=1.2)
    assert to_sorted_tuples(rerun_df.collect()) == to_sorted_tuples(mixed)
    assert to_sorted_tuples(
        mix_sources(docs, weight_fn, share=1.2, seed=1).collect()
    ) != to_sorted_tuples(mixed)
    copy_counts = Counter(
        row.doc_id for row in repeat_rows(rerun_df.filter("source = 'hot'")).collect()
    )
    assert copy_counts == Counter(
        {row.doc_id: row.repeats for row in mixed if row.source == "hot"}
    )


def test_report_matches_reference_water_filling(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = {
        row.doc_id: row
        for row in spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    }
    sizes, sampled_sizes = Counter(), Counter()
    for doc in docs.values():
        sizes[doc.source] += len(split_words(doc.text))
    active_weights, targets = (
        dict(zip(sorted(sizes), cycle((3, 1, 2)), strict=False)),
        {},
    )
    while active_weights:
        level = (1.5 * sizes.total() - sum(targets.values())) / sum(
            active_weights.values()
        )
        clamped = [
            source
            for source, weight in active_weights.items()
            if weight * level > 2 * sizes[source]
        ]
        targets |= {
            source: min(active_weights.pop(source) * level, 2 * sizes[source])
            for source in clamped or list(active_weights)
        }

    report = source_mix(spark, data_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(docs)
    for row in report:
        source, size = docs[row.doc_id].source, len(split_words(docs[row.doc_id].text))
        assert row[1:4] == (size, sizes[source], pytest.approx(targets[source]))
        assert row.taken in {
            size * round_fn(targets[source] / sizes[source])
            for round_fn in (math.floor, math.ceil)
        }
        sampled_sizes[source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
