"""Test nearest-neighbour recall, scores and tie-breaking against brute-force search."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mostrador.llm import neighbours
from mostrador.llm.neighbours import nearest_neighbours
from mostrador.llm.queries import similar_embeddings
from mostrador.llm.stable_hashing import HashFamily, cheapest_family
from mostrador.operators.frames import create_local_df

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    candidate_ids = [vec_id for vec_id in vectors if vec_id != query_id]
    scores = (
        (np.array([vectors[vec_id] for vec_id in candidate_ids]) * vectors[query_id])
        .cumsum(axis=1)[:, -1]
        .tolist()
    )
    return sorted(
        zip(candidate_ids, scores, strict=True), key=lambda pair: (-pair[1], pair[0])
    )[:k]


def collect_neighbour_lists(neighbours_df) -> dict[int, list[tuple[int, float]]]:
    neighbour_lists = defaultdict(list)
    for row in neighbours_df.orderBy("query_id", "rank").collect():
        neighbour_lists[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbour_lists[row.query_id])
    return neighbour_lists


def assert_recall(
    neighbour_lists: dict, vectors: dict[int, list[float]], k: int
) -> None:
    assert set(neighbour_lists) == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    recalls = []
    for query_id, actual in neighbour_lists.items():
        exact = brute_force_knn(vectors, query_id, len(vectors))
        retrieved = set(actual)
        assert len(actual) == k and actual == [
            pair for pair in exact if pair in retrieved
        ]
        recalls.append(len(retrieved & set(exact[:k])) / k)
    assert np.mean(recalls) >= 0.9


def test_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = dict(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    assert_recall(
        collect_neighbour_lists(similar_embeddings(spark, data_dir)), vectors, 20
    )


def test_recall_with_varying_norms_and_duplicates_in_split_buckets(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(1500, 12)) * rng.lognormal(0, 0.5, (1500, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = create_local_df(spark, vectors.items(), VECTOR_SCHEMA)
    assert_recall(
        collect_neighbour_lists(
            nearest_neighbours(df.filter("vec_id % 20 = 0"), df, 10, part_rows=20)
        ),
        vectors,
        10,
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [2.0, 5.0],
        2: [2.0, -5.0],
        3: [-9.0, 0.5],
        20: [0.0, 1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (2, [1.0, 1.0]),
        (None, [3.0, 3.0]),
        *zip(range(40, 180, 20), invalid_vectors, strict=True),
    ]
    df = create_local_df(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "'x' AS score", "1 AS id", "2 AS vector"
    )
    neighbour_lists = collect_neighbour_lists(
        nearest_neighbours(df.filter("vec_id % 20 = 0"), df, 20)
    )
    assert neighbour_lists == {
        query_id: brute_force_knn(valid_vectors, query_id, 20) for query_id in (0, 20)
    }


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, None)]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = create_local_df(spark, rows, VECTOR_SCHEMA)
    actual = nearest_neighbours(df, df)
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert actual.collect() == []


def test_only_compares_vectors_of_same_dimension(spark):
    vectors_2d = {vec_id: [float(vec_id), 1.0] for vec_id in range(10)}
    vectors_3d = {vec_id: [1.0, 2.0, float(vec_id)] for vec_id in (20, 21, 22)}
    df = create_local_df(
        spark, [*vectors_2d.items(), *vectors_3d.items(), (40, [5.0])], VECTOR_SCHEMA
    )
    expected = {
        0: brute_force_knn(vectors_2d, 0, 4),
        20: brute_force_knn(vectors_3d, 20, 4),
    }
    for exact in (False, True):
        assert (
            collect_neighbour_lists(
                nearest_neighbours(df.filter("vec_id % 20 = 0"), df, 4, exact=exact)
            )
            == expected
        )


def test_lsh_computes_under_10_percent_of_dot_products_on_50k_clustered_vectors(
    spark, tmp_path, monkeypatch
):
    rng, families = np.random.default_rng(1), []
    matrix = rng.normal(size=(500, 64))[
        rng.integers(500, size=50_000)
    ] + 0.5 * rng.normal(size=(50_000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    pq.write_table(
        pa.table({"vec_id": range(len(matrix)), "embedding": list(matrix)}),
        tmp_path / "vectors.parquet",
    )
    df = spark.read.parquet(str(tmp_path / "vectors.parquet"))

    def spy_cheapest_family(*args) -> HashFamily:
        families.append(cheapest_family(*args))
        return families[-1]

    monkeypatch.setattr(neighbours, "cheapest_family", spy_cheapest_family)
    neighbour_lists = collect_neighbour_lists(
        nearest_neighbours(df.filter("vec_id % 20 = 0"), df, 20)
    )
    ground_truth = (
        np.argpartition(-(matrix @ matrix[query_id]), 21)[:21]
        for query_id in neighbour_lists
    )
    hits = sum(
        len(dict(actual).keys() & set(true_ids))
        for actual, true_ids in zip(neighbour_lists.values(), ground_truth, strict=True)
    )
    assert len(neighbour_lists) == 2500 and hits >= 0.9 * 20 * len(neighbour_lists)

    (family,) = families
    (probe_counts, probed_buckets), indexed_buckets = family.probed_buckets(
        matrix[::20]
    ), np.sort(family.buckets(matrix)[1])
    n_dot_products = (
        np.searchsorted(indexed_buckets, probed_buckets, "right")
        - np.searchsorted(indexed_buckets, probed_buckets)
    ).sum()
    assert probe_counts.mean() > 2 * len(
        family.offsets
    ) > 2 and n_dot_products < 0.1 * len(neighbour_lists) * len(matrix)
    assert probe_counts.mean() == pytest.approx(family.expected_probes(), rel=0.5)


def test_multi_probe_orders_buckets_by_boundary_distance():
    family = HashFamily(np.zeros((1, 2, 2)), np.array([[0.1, 0.7]]), 1.0, reach=0.495)

    def bucket_id(*slots: int) -> int:
        return family._replace(offsets=np.array([slots]) + 0.5).buckets(
            np.ones((1, 1))
        )[1][0]

    probed_buckets = family.probed_buckets(np.ones((1, 1)))[1].tolist()
    assert probed_buckets == [
        bucket_id(0, 0),
        bucket_id(-1, 0),
        bucket_id(0, 1),
        bucket_id(-1, 1),
        bucket_id(0, -1),
    ]
    assert (
        len(set(family._replace(reach=2.0).probed_buckets(np.ones((1, 1)))[1])) == 3**2
    )
