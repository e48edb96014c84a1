"""Test SimHash fingerprints against a reference implementation and clusters against an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from mostrador.llm.queries import near_duplicates
from mostrador.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from mostrador.operators.frames import create_local_df
from tests.llm.corpus import (
    documents,
    lower_ascii,
    to_sorted_tuples,
    random_text,
    split_words,
    with_edge_case_rows,
)


def fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes: set[int], edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def near_groups(nodes: set[int], max_distance: int) -> dict[int, frozenset[int]]:
    return reference_components(
        nodes,
        (
            pair
            for pair in combinations(nodes, 2)
            if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
        ),
    )


def reference_simhash_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    clusters = near_groups({value for _, value in fingerprints}, 2)
    docs_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            simhash,
            min(
                (
                    other_id
                    for other_id, value in docs_with_id
                    if value in clusters[simhash]
                ),
                default=None,
            ),
        )
        for doc_id, simhash in fingerprints
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base_text = random_text(1, 900)
    variants = [f"{base_text} {random_text(seed, seed % 12)}" for seed in range(40)]
    return with_edge_case_rows(
        [
            random_text(2, 50),
            "A b",
            "a  B",
            base_text.upper(),
            *variants,
            "x y z " * 50,
            random_text(3, 60_000),
        ]
    )


def test_clusters_match_brute_force(spark, rows):
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    expected = reference_simhash_clusters(rows)
    assert len({value for _, value, component_id in expected if component_id == 3}) > 3
    assert to_sorted_tuples(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == to_sorted_tuples(expected)


def test_deduplication_keeps_one_row_per_cluster(spark, rows):
    clusters = near_groups({fingerprint(text) for _, text in rows}, 2)
    deduplicated = drop_near_duplicates(
        documents(spark, rows + rows[:2] * 50)
    ).collect()
    assert sorted(
        min(clusters[fingerprint(row.text)]) for row in deduplicated
    ) == sorted(map(min, set(clusters.values())))
    representatives = {
        row
        for row, (doc_id, _, component_id) in zip(
            rows, reference_simhash_clusters(rows), strict=True
        )
        if doc_id == component_id
    }
    assert {(row.doc_id, row.text) for row in deduplicated} <= representatives


@pytest.mark.parametrize(
    ("distance", "equal_blocks", "tile"),
    [(2, 2, 1024), (2, 2, 7), (3, 1, 50), (1, 3, 50), (0, 1, 50)],
)
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, distance, equal_blocks, tile
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(700):
        fingerprints.append(
            rng.choice(fingerprints[:2] + fingerprints[-40:])
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    nodes = {(value + 2**63) % 2**64 - 2**63 for value in fingerprints}
    fingerprints_df = create_local_df(
        spark, [(node,) for node in nodes], "fingerprint long"
    )
    assert reference_components(
        nodes,
        build_fingerprint_edges(
            fingerprints_df, distance, equal_blocks, tile
        ).collect(),
    ) == near_groups(nodes, distance)


def test_near_duplicates_on_sample_data(spark, sample_dir):
    docs = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_simhash_clusters(docs)
    ]
    assert to_sorted_tuples(
        near_duplicates(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)
