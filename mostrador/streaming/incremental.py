"""Idempotent operations that apply one batch to a stored table.

The tables themselves serve as state. A state store would duplicate the full history, which every
triggered update would have to load, and would shuffle all duplicates of a row to a single task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mostrador.functions.text import sql_name
from mostrador.operators.frames import union_all
from mostrador.operators.pruning import (
    MAX_LISTED_KEYS,
    MAX_RANGES,
    KeySet,
    Range,
    build_key_predicate,
    any_of,
    compute_key_ranges,
    collect_lowest_key_rows,
)
from mostrador.operators.timeline import build_date_predicate
from mostrador.operators.versions import find_new_rows, compute_version_changes
from mostrador.sources.tables import (
    AppendTable,
    MergeTable,
    SnapshotTable,
    period_of_day,
)

# The days whose period partitions are scanned, and the SQL predicate applied to them.
ScanFilter = tuple[set[int | None], str]
# Finding gaps in a delivery's keys takes an extra pass. It is worthwhile when the key range exceeds the row count by
# this factor, and the history holds this many bytes (about ten rows) per delivered row.
SPARSE_KEYS, LONG_HISTORY_BYTES = 4, 256


def _build_key_scan_filter(
    key_days: Sequence[tuple[int, int | None]], key_col: str, time_col: str
) -> ScanFilter:
    """Build a filter that looks up each key only in its own period. Above `MAX_RANGES` periods, adjacent ones share a key list."""
    days = {day for _, day in key_days}
    periods = list(
        dict.fromkeys(
            map(period_of_day, sorted(days, key=lambda day: (day is None, day)))
        )
    )
    bucket_by_period = {
        period: index * MAX_RANGES // len(periods)
        for index, period in enumerate(periods)
    }
    keys_by_bucket = defaultdict(set)
    days_by_bucket = defaultdict(set)
    for key, day in key_days:
        keys_by_bucket[bucket_by_period[period_of_day(day)]].add(key)
        days_by_bucket[bucket_by_period[period_of_day(day)]].add(day)

    def fill_day_gaps(days: set[int | None]) -> set[int | None]:
        non_null_days = days - {None}
        return days | set(
            range(min(non_null_days, default=0), max(non_null_days, default=0))
        )

    return days, any_of(
        f"{build_date_predicate(time_col, fill_day_gaps(days_by_bucket[n]))} AND {build_key_predicate(key_col, keys_by_bucket[n])}"
        for n in keys_by_bucket
    )


def _unlisted_key_ranges(
    keys_df: DataFrame, row_count: int, key_range: Range, table: AppendTable
) -> list[Range]:
    """Return ranges covering the keys within `key_range`, e.g. one for a resent file and one for new rows."""
    min_key, max_key = key_range
    if (
        max_key - min_key > SPARSE_KEYS * row_count
        and table.folder.size() > LONG_HISTORY_BYTES * row_count
    ):
        return [(min_key, min_key), *compute_key_ranges(keys_df, min_key)]
    return [key_range]


def _plan_scan_filters(df: DataFrame, table: AppendTable) -> Iterator[ScanFilter]:
    """Yield filters that together match every stored duplicate of `df`, since duplicates share the key and time.

    The lowest keys, which belong to late-arriving rows when ids increase over time, use point lookups. Any remaining
    rows are covered by the delivery's days and a few key ranges. That is a separate scan, because a range or null
    check in a predicate disables Bloom filter pruning.
    """
    key_col = table.spec.keys[0]
    time_col = table.spec.time
    key_days_df = df.select(
        F.col(key_col).alias("key"), F.unix_date(F.to_date(time_col)).alias("day")
    )
    observation = Observation()
    day_key_flags = F.collect_set(F.struct("day", F.col("key").isNotNull())).alias(
        "kinds"
    )
    key_days_df = key_days_df.observe(
        observation,
        day_key_flags,
        F.max("key").alias("highest"),
        F.count("*").alias("rows"),
    )
    lowest_rows = collect_lowest_key_rows(key_days_df)
    listed_key_days = [tuple(row) for row in lowest_rows if row.key is not None]
    yield _build_key_scan_filter(listed_key_days, key_col, time_col)

    days = set()
    null_key_days = {row.day for row in lowest_rows if row.key is None}
    ranges = []
    if len(lowest_rows) == MAX_LISTED_KEYS:
        metrics = observation.get
        null_key_days = {day for day, has_key in metrics["kinds"] if not has_key}
        if len(listed_key_days) == MAX_LISTED_KEYS:
            days = {day for day, has_key in metrics["kinds"] if has_key}
            ranges = _unlisted_key_ranges(
                df.select(key_col),
                metrics["rows"],
                (lowest_rows[-1].key, metrics["highest"]),
                table,
            )
    if days or null_key_days:
        range_predicate = f"{build_date_predicate(time_col, days)} AND {build_key_predicate(key_col, [], ranges)}"
        yield days | null_key_days, f"{range_predicate} OR {sql_name(key_col)} IS NULL AND {build_date_predicate(time_col, null_key_days)}"


def deduplicate_against_history(
    df: DataFrame, tables: Sequence[AppendTable], batch_id: int
) -> DataFrame:
    """Return the distinct rows of `df` that no earlier batch wrote to any of `tables`.

    The tables must have a time column and a key. The scan is pruned to the periods in `df`, and within them to the
    row groups and pages that may contain its keys, so the cost scales with the delivery rather than the history.
    """
    tables_with_history = [
        table for table in tables if table.numbers(through=batch_id - 1)
    ]
    if not tables_with_history:
        return df.distinct()
    candidate_dfs = (
        union_all(
            table.read(batch_id - 1, set(map(period_of_day, days)))
            for table in tables_with_history
        ).filter(predicate)
        for days, predicate in _plan_scan_filters(df, tables_with_history[0])
    )
    return find_new_rows(df, union_all(candidate_dfs))


def append_new_rows(table: AppendTable, df: DataFrame, batch_id: int) -> DataFrame:
    """Append the rows that are not already in the table, and return the stored batch."""
    if not table.has(batch_id):
        table.append(
            deduplicate_against_history(
                df.select(*table.spec.columns), [table], batch_id
            ),
            batch_id,
        )
    return table.read_batch(batch_id)


def upsert_latest(
    table: MergeTable, df: DataFrame, key_col: str, batch_id: int
) -> None:
    """Upsert the latest version of each key. Late-arriving older versions are ignored."""
    table.apply(
        compute_version_changes(
            table.read(matching=KeySet(df.select(key_col))), df, key_col
        ),
        batch_id,
    )


def recompute_keys(
    table: MergeTable,
    keys_df: DataFrame,
    input_df: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Replace the rows for the keys in `keys_df` with the result of `compute` on all matching rows of `input_df`."""
    affected_keys = KeySet(keys_df)
    table.merge(
        table.read(matching=affected_keys),
        compute(affected_keys.pick(input_df, *keys_df.columns)),
        batch_id,
    )


def increment_totals(
    table: SnapshotTable,
    deltas_df: DataFrame,
    key_cols: Sequence[str],
    count_col: str,
    batch_id: int,
) -> None:
    """Add `deltas_df` to the stored totals per key, and remove keys whose `count_col` drops to zero."""
    measures = [name for name in table.spec.columns if name not in key_cols]
    totals_df = (
        table.read(through=batch_id - 1)
        .unionByName(deltas_df.select(*table.spec.columns))
        .groupBy(*key_cols)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures))
    )
    table.replace(totals_df.filter(F.col(count_col) != 0), version=batch_id)
