"""Approximate nearest neighbour search by inner product, using multi-probe p-stable LSH.

Each vector is hashed to one bucket per table, and each query probes the buckets most likely to contain its neighbours;
see `stable_hashing`. Spark joins queries to vectors by bucket, then candidates are scored exactly and merged across tables.

The best bucket width and probe depth depend on the data, so they are calibrated: ground-truth neighbours are computed
by brute force for a small sample of queries, and the search uses the cheapest parameters that reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm.frames import block_count, materialize_and_cleanup, stored
from mostrador.llm.stable_hashing import Calibration, HashFamily, cheapest_family
from mostrador.operators.frames import union_all
from mostrador.operators.joins import lookup_join
from mostrador.operators.ranking import top_k_per_group

ROWS_PER_PARTITION = 4096
# Approximate per-task limits: query and vector coordinates held in memory, and inner products computed.
TASK_COORDINATES, TASK_PRODUCTS = 1 << 23, 1 << 24
BLOCK_VALUES = 1 << 20
PAIRS_SCHEMA = "query_id long, vec_id long, score double"


class VectorBatch(NamedTuple):
    """A task-local batch of vectors: distinct ids in ascending order, and a matrix with one row per id."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> VectorBatch:
        """Build a batch from the `id` and `vector` columns. The input must be non-empty and sorted by id."""
        return cls(table["id"].to_numpy(), _to_matrix(table["vector"]))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)


def _rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


class TopKAccumulator:
    """Accumulates the top `k` index entries for each query within a task, excluding self-matches."""

    def __init__(self, queries: VectorBatch, entries: VectorBatch, k: int):
        self._queries = queries
        self._entries = entries
        self._k = k
        self._kinds = np.unique(
            entries.matrix.view(f"V{entries.matrix[0].nbytes}").ravel(),
            return_inverse=True,
        )[1]
        # Rounding in the matrix product varies by position, so near ties need a tolerance.
        self._slack = (
            1e-12
            * np.linalg.norm(queries.matrix, axis=1)
            * np.linalg.norm(entries.matrix, axis=1).max()
        )
        self._floors = np.full(len(queries.ids), np.finfo(float).min)
        self._found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._waiting = 0

    def offer(self, rows: np.ndarray, columns: np.ndarray) -> None:
        """Score the queries at `rows` against the entries at `columns`. Both are indices in ascending order."""
        # Among identical vectors only the first k + 1 can reach the top k, so skip scoring the rest.
        columns = columns[np.argsort(self._kinds[columns], kind="stable")]
        columns = columns[_rank_within_groups(self._kinds[columns]) <= self._k]
        entry_matrix = self._entries.matrix[columns].T
        block_size = max(1, BLOCK_VALUES // len(columns))
        for block in (
            rows[start : start + block_size]
            for start in range(0, len(rows), block_size)
        ):
            scores = self._queries.matrix[block] @ entry_matrix
            scores[self._queries.ids[block, None] == self._entries.ids[columns]] = (
                -np.inf
            )
            if len(columns) >= self._k:
                self._raise_floors(
                    block, np.partition(scores, -self._k, axis=1)[:, -self._k]
                )
            row_idx, col_idx = np.nonzero(scores >= self._floors[block, None])
            self._found.append(
                (block[row_idx], columns[col_idx], scores[row_idx, col_idx])
            )
            self._waiting += len(row_idx)
        if self._waiting > 2 * max(self._k * len(self._floors), len(self._found[0][0])):
            self._merge()

    def _raise_floors(self, rows: np.ndarray, kth_scores: np.ndarray) -> None:
        self._floors[rows] = np.maximum(
            self._floors[rows], kth_scores - self._slack[rows]
        )

    def _merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate pairs across hash tables, prune those that cannot reach the top k, and return the rest."""
        rows, columns, scores = map(np.concatenate, zip(*self._found, strict=True))
        keep_idx = np.unique(rows * len(self._kinds) + columns, return_index=True)[1]
        keep_idx = keep_idx[np.lexsort((-scores[keep_idx], rows[keep_idx]))]
        kth_idx = keep_idx[_rank_within_groups(rows[keep_idx]) == self._k - 1]
        self._raise_floors(rows[kth_idx], scores[kth_idx])
        keep_idx = keep_idx[scores[keep_idx] >= self._floors[rows[keep_idx]]]
        self._found, self._waiting = [
            (rows[keep_idx], columns[keep_idx], scores[keep_idx])
        ], 0
        return rows[keep_idx], columns[keep_idx]

    def reranked(self) -> pa.Table:
        """Return each query's top k as `PAIRS_SCHEMA` rows, rescored by summing products in coordinate order."""
        rows, columns = self._merge()
        scores = np.zeros(len(rows))
        for query_coords, entry_coords in zip(
            self._queries.matrix.T, self._entries.matrix.T, strict=True
        ):
            scores += query_coords.take(rows) * entry_coords.take(columns)
        order = np.lexsort((columns, -scores, rows))
        top_idx = order[_rank_within_groups(rows[order]) < self._k]
        ids = {
            "query_id": self._queries.ids[rows[top_idx]],
            "vec_id": self._entries.ids[columns[top_idx]],
        }
        return pa.table({**ids, "score": scores[top_idx]})


def _group_rows_by_cell(table: pa.Table) -> dict[int, np.ndarray]:
    cells = pc.list_flatten(table["cells"]).to_numpy()
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    rows = pc.list_parent_indices(table["cells"]).to_numpy()[order]
    return dict(zip(unique_cells.tolist(), np.split(rows, starts[1:]), strict=True))


def _search_cells(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Score each query against the entries that share one of its `cells`, and merge this task's candidates."""
    probes = probes.sort_by("id")
    entries = entries.sort_by("id")
    top_k = TopKAccumulator(VectorBatch.of(probes), VectorBatch.of(entries), k)
    entries_by_cell = _group_rows_by_cell(entries)
    for cell, query_rows in _group_rows_by_cell(probes).items():
        top_k.offer(query_rows, entries_by_cell[cell])
    return top_k.reranked()


def _assign_buckets(
    df: DataFrame, bucket_fn: Callable[[np.ndarray], tuple], values_per_row: float
) -> DataFrame:
    """Return one (`id`, `bucket`) row for each bucket that `bucket_fn` assigns to a vector."""
    step = math.ceil(BLOCK_VALUES / (values_per_row + 1))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            counts, bucket_ids = bucket_fn(_to_matrix(block["vector"]))
            yield pa.record_batch(
                {"id": np.repeat(block["id"].to_numpy(), counts), "bucket": bucket_ids}
            )

    return stored(
        df.select("id", "vector").mapInArrow(hash_batches, "id long, bucket long")
    )


def _search_buckets(
    queries: DataFrame, vectors: DataFrame, family: HashFamily, k: int, part_rows: int
) -> DataFrame:
    """Return the top `k` vectors from the buckets that each query probes, with their `rank`."""
    probes = _assign_buckets(
        queries, family.probed_buckets, family.offsets.size + family.expected_probes()
    )
    entries = _assign_buckets(vectors, family.buckets, family.offsets.size)
    # Salt skewed buckets into a grid of cells, each pairing a slice of entries (part) with a slice of probes (lane).
    bucket_sizes = probes.groupBy("bucket").agg(F.count("*").alias("probes"))
    bucket_sizes = bucket_sizes.join(
        entries.groupBy("bucket").agg(F.count("*").alias("entries")), "bucket"
    )
    grid_dims = {
        "lanes": block_count(F.col("probes"), part_rows),
        "parts": block_count(F.col("entries"), part_rows),
    }
    grids = stored(bucket_sizes.withColumns(grid_dims))
    n_rows, n_products = grids.selectExpr(
        "sum(probes * parts + entries * lanes)", "sum(1D * probes * entries)"
    ).first()
    memory_tasks = (n_rows or 1) * family.directions.shape[2] / TASK_COORDINATES
    cpu_tasks = (n_products or 1) / TASK_PRODUCTS
    n_tasks = math.ceil(max(memory_tasks, cpu_tasks))

    def assign_tasks(
        bucketed: DataFrame, vectors_df: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        """Return one row per vector and assigned `task`, with the vector's `cells` in that task."""
        bucketed = lookup_join(
            bucketed, grids.select("bucket", "lanes", "parts"), "bucket"
        )
        bucketed = bucketed.select(
            "*", F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1)).alias("copy")
        )
        bucketed = bucketed.withColumns(
            {
                salt_col: F.pmod(F.xxhash64("id"), salt_col).cast("int"),
                replica_col: F.col("copy"),
            }
        )
        cell = F.xxhash64("bucket", "lanes", "parts")
        bucketed = bucketed.groupBy("id", F.pmod(cell, F.lit(n_tasks)).alias("task"))
        return bucketed.agg(F.collect_list(cell).alias("cells")).join(
            vectors_df.select("id", "vector"), "id"
        )

    def search_cells(probes: pa.Table, entries: pa.Table) -> pa.Table:
        return _search_cells(probes, entries, k)

    query_df = assign_tasks(probes, queries, "lanes", "parts")
    index_df = assign_tasks(entries, vectors, "parts", "lanes")
    candidates = (
        query_df.groupBy("task")
        .cogroup(index_df.groupBy("task"))
        .applyInArrow(search_cells, PAIRS_SCHEMA)
    )
    # Several hash tables can return the same pair with the same score; dense_rank gives the duplicates one rank.
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _scan(
    batches: Iterator[pa.RecordBatch], queries: VectorBatch, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        top_k = TopKAccumulator(queries, VectorBatch.of(batch.sort_by("id")), k)
        top_k.offer(np.arange(len(queries.ids)), np.arange(len(batch)))
        yield from top_k.reranked().to_batches()


def _build_calibration(
    queries: DataFrame, vectors: DataFrame, k: int, sample_size: int, seed: int
) -> Calibration:
    """Sample `sample_size` queries and find their exact neighbours in one scan. Requires at least two vectors."""
    n_vectors, max_norm = vectors.agg(F.count("*"), F.max("length")).first()
    query_sample, vector_sample = (
        VectorBatch.of(
            df.orderBy(F.xxhash64(F.lit([seed, salt]), "id"), "id")
            .limit(sample_size)
            .toArrow()
            .sort_by("id")
        )
        for salt, df in enumerate((queries, vectors))
    )
    scored = vectors.mapInArrow(partial(_scan, queries=query_sample, k=k), PAIRS_SCHEMA)
    nearest = top_k_per_group(
        scored, ["query_id"], k, F.desc("score"), "vec_id"
    ).selectExpr("query_id", "vec_id AS id")
    ground_truth = (
        vectors.join(F.broadcast(nearest), "id")
        .toArrow()
        .sort_by([("query_id", "ascending"), ("id", "ascending")])
    )
    query_idx = np.searchsorted(query_sample.ids, ground_truth["query_id"].to_numpy())
    neighbours = _to_matrix(ground_truth["vector"])
    return Calibration(
        query_sample.matrix,
        query_idx,
        neighbours,
        vector_sample.matrix,
        max_norm,
        queries.count(),
        n_vectors,
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `id`, `vector`, `length` (L2 norm) and `dimension` for the greatest finite, non-zero vector of each id."""
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    df = df.select(F.col("vec_id").cast("long"), "embedding", norm).toDF(
        "id", "vector", "length"
    )
    df = df.filter(
        F.col("id").isNotNull() & (F.col("length") > 0) & (F.col("length") < math.inf)
    )
    df = (
        df.groupBy("id")
        .agg(F.max(F.struct("vector", "length")).alias("best"))
        .select("id", "best.*")
    )
    return stored(df.withColumn("dimension", F.size("vector")))


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.96,
    max_tables: int = 32,
    sample_size: int = 200,
    seed: int = 0,
    part_rows: int = ROWS_PER_PARTITION,
    exact: bool = False,
) -> DataFrame:
    """Find the approximate top `k` `vectors` by inner product for each query. Both inputs have `vec_id`, `embedding`.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the exact inner product in double precision. Ties go to
    the lower id, and a query never matches its own id. The search targets `recall`, measured on `sample_size` queries,
    using up to `max_tables` hash tables and as many probes as needed. A query with fewer than `k` candidates falls
    back to a blockwise brute-force search, so it returns fewer than `k` rows only if there are too few vectors. With
    `exact`, all queries use brute force.

    Vectors of each dimensionality are searched separately, with no limit on dimensionality. Rows are dropped if the id
    is null, or the vector is null, zero, non-finite or contains a null. Duplicate ids are deduplicated by keeping the
    greatest vector. Other columns are ignored, and empty input returns no rows.
    """

    def search_dimension(
        query_df: DataFrame, index_df: DataFrame, n_vectors: int, dimension: int
    ) -> DataFrame:
        # With at most k vectors LSH gains nothing: queries would run out of candidates and fall back to brute force.
        if exact or n_vectors <= k:
            return _search_buckets(
                query_df, index_df, HashFamily.one_bucket(dimension), k, part_rows
            )
        family = cheapest_family(
            _build_calibration(query_df, index_df, k, sample_size, seed),
            recall,
            max_tables,
            seed,
        )
        matches = stored(_search_buckets(query_df, index_df, family, k, part_rows))
        incomplete = stored(
            query_df.join(
                matches.filter(F.col("rank") == k).selectExpr("query_id AS id"),
                "id",
                "left_anti",
            )
        )
        if incomplete.isEmpty():
            return matches
        complete = matches.join(
            incomplete.select(F.col("id").alias("query_id")), "query_id", "left_anti"
        )
        return complete.union(
            _search_buckets(
                incomplete, index_df, HashFamily.one_bucket(dimension), k, part_rows
            )
        )

    def search() -> DataFrame:
        query_df = _select_valid_vectors(queries)
        index_df = _select_valid_vectors(vectors)
        results = [
            query_df.selectExpr(
                "id AS query_id", "0 AS rank", "id AS vec_id", "0D AS score"
            ).limit(0)
        ]
        shared_dims = (
            index_df.groupBy("dimension")
            .count()
            .join(query_df.select("dimension").distinct(), "dimension")
        )
        for dimension, n_vectors in shared_dims.collect():
            inputs = (
                df.filter(F.col("dimension") == dimension)
                for df in (query_df, index_df)
            )
            results.append(search_dimension(*inputs, n_vectors, dimension))
        return union_all(results)

    return materialize_and_cleanup(search)
