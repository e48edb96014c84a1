"""Build literal pushdown predicates from a batch's keys, so that Parquet scans skip unrelated historical data.

Tables that are looked up by key are written with `parquet_lookup_options`. Bloom filters then prune row groups that
contain none of the listed keys, and the page index narrows the remaining row groups to one small page per key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from mostrador.functions.text import sql_name
from mostrador.operators.joins import lookup_join
from mostrador.operators.scratch import materialize
from mostrador.session import MAX_IN_PUSHDOWN_VALUES

MAX_RANGES = 32
MAX_LISTED_KEYS = 1024
HOT_KEY_ROWS = MAX_LISTED_KEYS // 4
LARGE_KEY_COUNT = 50_000
PAGE_ROWS = 500
ROW_GROUP_ROWS = 250_000
# Parquet's codec allocates a buffer per page, and Spark's 64 kB default is 16 times the size of a small page of ids.
SMALL_PAGE_BUFFERS = {"io.file.buffer.size": "4096"}
# Keys this close together usually share a page, so a range over a run of them reads no more than an IN list would.
CLOSE_KEYS, MIN_RUN_KEYS = 100, 8
# Each range adds generated code, which the JVM will not JIT-compile above a certain size. IN lists do not.
MAX_RUN_RANGES = 2
BUCKETS_PER_DOUBLING = 256

Range = tuple[int, int]


def parquet_lookup_options(
    keys: Sequence[str], page_rows: int | None = None
) -> dict[str, str]:
    """Return Parquet write options for lookups in sorted files: small pages and a Bloom filter on each of `keys`."""
    if not keys and not page_rows:
        return {}
    options = {
        "page.row.count.limit": page_rows or PAGE_ROWS,
        "block.row.count.limit": ROW_GROUP_ROWS,
    }
    for key in keys:
        # Every listed key is probed, so the false positive rate must be low. The smallest size that meets it is kept.
        bloom_options = {"enabled": "true", "fpp": 1e-4, "candidates.number": 9}
        options |= {
            f"bloom.filter.{name}#{key}": value for name, value in bloom_options.items()
        }
        options["bloom.filter.adaptive.enabled"] = "true"
    return {
        f"parquet.{name}": str(value) for name, value in options.items()
    } | SMALL_PAGE_BUFFERS


def coalesce_ranges(spans: Sequence[Range], min_gap: int = 1) -> list[Range]:
    """Merge sorted, disjoint `spans` into at most `MAX_RANGES` ranges, split at the widest gaps above `min_gap`."""
    gaps = [
        (right[0] - left[1], index)
        for index, (left, right) in enumerate(zip(spans, spans[1:]), start=1)
    ]
    split_points = sorted(
        index
        for width, index in sorted(gaps, reverse=True)[: MAX_RANGES - 1]
        if width > min_gap
    )
    bounds = zip([0, *split_points], [*split_points, len(spans)], strict=True)
    return [(spans[start][0], spans[end - 1][1]) for start, end in bounds if spans]


def any_of(conditions: Iterable[str]) -> str:
    """Combine SQL conditions with OR. The result is false if there are none."""
    return f"({' OR '.join(conditions) or 'false'})"


def _in_or_between_sql(
    column: str, keys: Iterable[int], ranges: Iterable[Range] = ()
) -> str:
    values = [f"{key}L" for key in sorted(set(keys))]
    chunks = (
        values[start : start + MAX_IN_PUSHDOWN_VALUES]
        for start in range(0, len(values), MAX_IN_PUSHDOWN_VALUES)
    )
    clauses = [f"BETWEEN {low}L AND {high}L" for low, high in ranges] + [
        f"IN ({', '.join(chunk)})" for chunk in chunks
    ]
    return any_of(f"{sql_name(column)} {clause}" for clause in clauses)


def build_key_predicate(
    column: str, keys: Iterable[int], ranges: Sequence[Range] = ()
) -> str:
    """Build a compact SQL predicate covering `keys`, `ranges` and few extra pages of a table sorted by `column`."""
    runs: list[list[int]] = []
    for key in sorted(set(keys)):
        if not runs or key - runs[-1][-1] > CLOSE_KEYS:
            runs.append([])
        runs[-1].append(key)
    # If about half the pages would be read anyway, an IN list is not worth its planning cost.
    if len(runs) >= MIN_RUN_KEYS and runs[-1][-1] - runs[0][0] <= 2 * PAGE_ROWS * len(
        runs
    ):
        return _in_or_between_sql(column, [], [(runs[0][0], runs[-1][-1]), *ranges])
    runs.sort(key=len, reverse=True)
    run_ranges = [
        (run[0], run[-1]) for run in runs[:MAX_RUN_RANGES] if len(run) >= MIN_RUN_KEYS
    ]
    return _in_or_between_sql(
        column,
        (key for run in runs[len(run_ranges) :] for key in run),
        [*run_ranges, *ranges],
    )


def compute_key_ranges(keys: DataFrame, lower_bound: int) -> list[Range]:
    """Return a few ranges covering the single-column `keys` above `lower_bound`, excluding the widest gaps."""
    # Use logarithmic buckets, since one outlier id would make equal-width buckets too coarse.
    bucket = F.floor(
        F.log2(F.col("key").cast("double") - float(lower_bound) + 1)
        * BUCKETS_PER_DOUBLING
    )
    spans = (
        keys.toDF("key")
        .filter(F.col("key") > lower_bound)
        .groupBy(bucket)
        .agg(F.min("key"), F.max("key"))
    )
    spans = sorted((low, high) for _, low, high in spans.collect())
    return coalesce_ranges(
        spans, min_gap=sum(high - low for low, high in spans) // MAX_RANGES + PAGE_ROWS
    )


def collect_lowest_key_rows(df: DataFrame) -> list[Row]:
    """Collect the `MAX_LISTED_KEYS` rows with the lowest `key`, nulls last. A shorter result has every distinct row.

    This needs no shuffle unless a hot key dominates the result, in which case the rows are deduplicated first.
    """
    order = F.col("key").asc_nulls_last()
    lowest_rows = df.orderBy(order).take(MAX_LISTED_KEYS)
    rows_per_key = Counter(row.key for row in lowest_rows if row.key is not None)
    if (
        len(lowest_rows) == MAX_LISTED_KEYS
        and max(rows_per_key.values(), default=0) > HOT_KEY_ROWS
    ):
        return df.distinct().orderBy(order).take(MAX_LISTED_KEYS)
    return lowest_rows


class KeySet:
    """A set of integer keys, taken from a single-column DataFrame, for filtering large tables.

    The keys of the lowest `MAX_LISTED_KEYS` rows are listed explicitly, and the rest are covered by a few ranges. When
    ids increase over time, the former are a batch's late-arriving records, scattered across the history, and the
    latter its bulk of recent ones. `keys` is read more than once, so it should be materialized or cheap to compute.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys.toDF("key").filter("key IS NOT NULL")
        self._listed = [row.key for row in collect_lowest_key_rows(self._keys)]
        self._ranges = (
            compute_key_ranges(self._keys, self._listed[-1])
            if len(self._listed) == MAX_LISTED_KEYS
            else []
        )

    def condition(self, column: str, is_sorted: bool = True) -> str:
        """Return a SQL predicate on `column` that matches every key, with few false positives.

        If the table is not sorted by that column, only Bloom filters can prune it, and they need every key listed.
        """
        if is_sorted or self._ranges:
            return build_key_predicate(column, self._listed, self._ranges)
        return _in_or_between_sql(column, self._listed)

    def near(self, df: DataFrame, column: str, is_sorted: bool = True) -> DataFrame:
        """Prefilter `df` to rows whose `column` may be one of the keys, which is sufficient before joining on it."""
        return df.filter(self.condition(column, is_sorted))

    def pick(self, df: DataFrame, column: str, is_sorted: bool = True) -> DataFrame:
        """Filter `df` to exactly the rows whose `column` is one of the keys."""
        return lookup_join(
            self.near(df, column, is_sorted),
            self._keys.distinct().toDF(column),
            column,
            "left_semi",
        )

    def narrowed_to(self, existing_keys: DataFrame) -> KeySet:
        """Return a key set that selects the same rows from a table whose keys are the single-column `existing_keys`.

        A large batch has too many keys to broadcast, so filtering by them shuffles full historical rows. Most keys are
        new, though. The few existing ones are found from the keys alone and materialized so Spark knows their size.
        """
        if not self._ranges or self._keys.count() <= LARGE_KEY_COUNT:
            return self
        return KeySet(
            materialize(self.pick(existing_keys, *existing_keys.columns).distinct())
        )
