"""Near-duplicate detection using SimHash fingerprints and a pivot distance table.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference between their
distances to any pivot. Pairs are pruned using the largest such lower bound, and only the remainder are verified.

The table also generates the candidate pairs. Each pivot is zero outside one block of bits, so the distance to it minus
the distance to zero depends only on that block. Near-duplicates differ in at most `max_distance` blocks and have equal
coordinates in all others, so they share a cell and can be paired with an equi-join. There are no false negatives.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm.frames import block_count, row_digest, temp_column_name, stored
from mostrador.llm.words import (
    LOWERCASE_TABLE,
    TokenizedTexts,
    concat_ranges,
    iter_slices,
)
from mostrador.operators.graphs import connected_components
from mostrador.operators.joins import lookup_join

HASH_SEED = 42
PIVOTS_PER_BLOCK = 12
TILE_FINGERPRINTS = 1024


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = TokenizedTexts(texts, LOWERCASE_TABLE)
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    starts = concat_ranges(words.first[:-1], shingle_counts)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    hashes = words.phrase_hashes(
        starts,
        np.minimum(starts + shingle_words, words.first[text_indices + 1]),
        HASH_SEED,
    )
    bits = np.unpackbits(
        hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    bit_counts = np.zeros((len(texts), 64), np.int32)
    non_empty = np.flatnonzero(shingle_counts)
    for index, text_bits in zip(
        non_empty,
        np.split(bits, np.cumsum(shingle_counts[non_empty])[:-1]),
        strict=False,
    ):
        bit_counts[index] = text_bits.sum(axis=0, dtype=np.int32)
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view(np.int64)
        .ravel()
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. Repeated shingles count every time. A text with fewer
    than `shingle_words` words forms a single shingle, and a null text or one without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(texts[chunk], shingle_words)
                    for chunk in iter_slices(texts, 1 << 20)
                ]
            )
        )

    return fingerprint(text)


def generate_block_pivots(num_blocks: int) -> list[list[int]]:
    """Generate seeded random pivots for each block of bits, as signed 64-bit integers that are zero outside it."""
    random_bits = random.Random(0).getrandbits
    masks = (
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    )
    return [
        [
            ((random_bits(64) & mask) + 2**63) % 2**64 - 2**63
            for _ in range(PIVOTS_PER_BLOCK)
        ]
        for mask in masks
    ]


def _assign_cells(
    fingerprints: DataFrame, max_distance: int, equal_blocks: int
) -> DataFrame:
    """Return one row per fingerprint and combination of blocks, with its pivot `distances` and `cell` join key."""
    pivots = generate_block_pivots(max_distance + equal_blocks)

    def distance_to(pivot: int) -> Column:
        return F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(pivot).cast("long")))

    distances = F.array(
        distance_to(0), *(distance_to(pivot) for block in pivots for pivot in block)
    ).cast("array<byte>")
    block_hashes = F.array(
        *(
            F.xxhash64(*(distance_to(pivot) - distance_to(0) for pivot in block))
            for block in pivots
        )
    )
    distance_table = fingerprints.select(
        "fingerprint", distances.alias("distances"), block_hashes.alias("blocks")
    )
    block_combos = enumerate(combinations(range(len(pivots)), equal_blocks))
    cells = (
        F.xxhash64(F.lit(index), *(F.col("blocks")[block] for block in combo))
        for index, combo in block_combos
    )
    return distance_table.select(
        "fingerprint", "distances", F.explode(F.array(*cells)).alias("cell")
    )


def _compute_spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce `edges` to one edge from each fingerprint to the minimum of its component, preserving connectivity."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    (left, right), roots = node_indices.reshape(2, -1), np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return np.stack([nodes, nodes[roots]])[:, roots != np.arange(len(nodes))]


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    def unpack_parts(parts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        members = parts.flatten()
        offsets = np.cumsum(parts.value_lengths().to_numpy())[:-1]
        distances = (
            members.field("distances").flatten().to_numpy().reshape(len(members), -1)
        )
        return zip(
            np.split(members.field("fingerprint").to_numpy(), offsets),
            np.split(distances, offsets),
            strict=True,
        )

    for batch in filter(len, batches):
        edges = [np.empty((2, 0), np.int64)]
        for (left, left_dists), (right, right_dists) in zip(
            unpack_parts(batch["members"]), unpack_parts(batch["others"]), strict=True
        ):
            for start in range(0, len(left), 64):
                lower_bound = np.abs(
                    left_dists[start : start + 64, None] - right_dists
                ).max(axis=2)
                rows, columns = np.nonzero(lower_bound <= max_distance)
                candidates = np.stack([left[start + rows], right[columns]])
                hamming_dists = np.bitwise_count(
                    (candidates[0] ^ candidates[1]).view(np.uint64)
                )
                edges.append(
                    candidates[:, (hamming_dists > 0) & (hamming_dists <= max_distance)]
                )
            if sum(map(np.size, edges[1:])) > 1 << 18 or len(edges) > 256:
                edges = [_compute_spanning_edges(np.concatenate(edges, axis=1))]
        yield pa.record_batch(
            list(_compute_spanning_edges(np.concatenate(edges, axis=1))), ["src", "dst"]
        )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    equal_blocks: int = 2,
    tile: int = TILE_FINGERPRINTS,
) -> DataFrame:
    """Build edges (`src`, `dst`) with the same connected components as all pairs within `max_distance` bits.

    The input `fingerprint` values must be distinct. A higher `equal_blocks` gives smaller cells but replicates the
    table more; raise it beyond a few billion fingerprints. A large cell is split into parts of about `tile`
    fingerprints, and each pair of parts is one unit of work for a task.
    """
    cells = _assign_cells(fingerprints, max_distance, equal_blocks)
    shared_cells = cells.groupBy("cell").count().filter("count > 1")
    shared_cells = shared_cells.select(
        "cell", block_count(F.col("count"), tile).alias("parts")
    )
    part = F.pmod(F.xxhash64("fingerprint"), "parts").alias("part")
    parts = lookup_join(cells, shared_cells, "cell").groupBy("cell", "parts", part)
    parts = stored(
        parts.agg(F.collect_list(F.struct("fingerprint", "distances")).alias("members"))
    )
    left_parts = parts.select(
        "cell",
        "part",
        F.explode(F.sequence("part", F.col("parts") - 1)).alias("other"),
        "members",
    )
    right_parts = parts.select(
        "cell", F.explode(F.sequence(F.lit(0), "part")), "part", "members"
    )
    right_parts = right_parts.toDF("cell", "part", "other", "others")
    tiles = left_parts.join(right_parts, ["cell", "part", "other"]).select(
        "members", "others"
    )
    return tiles.mapInArrow(
        partial(_find_tile_edges, max_distance=max_distance), "src long, dst long"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, **linking: int
) -> DataFrame:
    """Return `doc_id`, `digest`, `fingerprint`, `component_id` and `is_first` for each row of `docs` (`doc_id`, `text`).

    Documents whose `simhash` differs in at most `max_distance` bits are linked, and `component_id` is the lowest id
    in the connected component. `is_first` flags the row with that id and its exact duplicates; the `digest` of id and
    text breaks ties between equal ids. Texts without words are linked like any other. Null ids sort last.
    Fingerprints are deduplicated before pairing, so a group of any size costs one row per distinct fingerprint.
    Long texts are fingerprinted in full, and empty input returns no rows.
    """
    fingerprint = simhash(F.col("text"), shingle_words)
    hashed_docs = stored(
        docs.select(
            "doc_id", row_digest().alias("digest"), fingerprint.alias("fingerprint")
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    fingerprints = stored(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance, **linking)
    )
    linked = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    linked = lookup_join(
        linked.drop("first"),
        linked.groupBy("component").agg(F.min("first").alias("first")),
        "component",
    )
    canonical = fingerprints.join(
        stored(linked.select("fingerprint", F.col("first").alias("reached"))),
        "fingerprint",
        "left",
    )
    hashed_docs = lookup_join(
        hashed_docs,
        canonical.select("fingerprint", F.coalesce("reached", "first").alias("first")),
        "fingerprint",
    )
    is_first = F.col("digest") == F.col("first.digest")
    return hashed_docs.withColumns(
        {"component_id": F.col("first.doc_id"), "is_first": is_first}
    ).drop("first")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, **linking: int
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one unchanged row, with the lowest id, per `near_duplicate_groups` group."""
    digest_col = temp_column_name()
    row_num_col = temp_column_name()
    groups = near_duplicate_groups(docs, shingle_words, max_distance, **linking)
    canonical_digests = stored(
        groups.filter("is_first").select(F.col("digest").alias(digest_col))
    )
    # Spark also applies the row number limit before the shuffle, so exact duplicates do not cause skew.
    row_num = F.row_number().over(Window.partitionBy(digest_col).orderBy(digest_col))
    distinct_docs = (
        docs.withColumn(digest_col, row_digest())
        .withColumn(row_num_col, row_num)
        .filter(F.col(row_num_col) == 1)
    )
    return distinct_docs.join(
        canonical_digests.distinct(), digest_col, "left_semi"
    ).drop(digest_col, row_num_col)
