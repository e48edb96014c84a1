"""Warehouse tables: plain Parquet directories registered in the catalog.

Rows are written to a staging directory, which is then renamed to a numbered subdirectory of the table.
Readers never see a partial update, and writes are idempotent: a replayed update is a no-op because its
number is already committed. This requires atomic rename, as Spark's streaming checkpoints do.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from mostrador.functions.text import sql_name, sql_string
from mostrador.operators.joins import lookup_join
from mostrador.operators.pruning import (
    PAGE_ROWS,
    SMALL_PAGE_BUFFERS,
    KeySet,
    parquet_lookup_options,
)
from mostrador.operators.versions import CHANGE_COLUMN, difference, compute_net_changes
from mostrador.session import NO_SUCCESS_FILE_CONF
from mostrador.sources.journal import releases
from mostrador.sources.storage import Location
from mostrador.sources.views import ReleaseView, create_or_alter_view
from mostrador.sources.warehouse import LAYERS, Warehouse

# By default, Spark's file source stops tracking files after a week and ignores any with an older timestamp.
NO_FILE_EXPIRY_OPTIONS = {"maxFileAge": "36500d"}
PERIOD = "period"
PERIOD_DAYS = 91
NO_PERIOD = "none"
# Spark's file streams skip directories whose names start with an underscore.
PACKS, PACK_CONTENTS = "_packs", "_contents.json"
BATCH_COLUMN = "_batch"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(
        f"{sql_name(name)} {data_type}" for name, data_type in columns.items()
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's name, description, schema and storage layout.

    Snapshot tables can be partitioned with `partition_by`. Append table batches can be partitioned by the period
    of the `time` column, so that an update reads only the affected periods. Their files are sorted by the first of
    the integer `keys` and support lookups on all of them, with `page_rows` rows per Parquet page.
    Readers of a `released` snapshot see the version in the latest release, so several tables can switch atomically.
    `varied` lists high-cardinality columns, for which dictionary encoding would only slow down writes.
    """

    layer: str
    name: str
    comment: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    time: str | None = None
    keys: tuple[str, ...] = ()
    page_rows: int | None = None
    released: bool = False
    varied: tuple[str, ...] = ()


def period_partition(time_column: str) -> Column:
    """Return the period partition value for `time_column`. Null timestamps get their own partition."""
    period_index = F.floor(F.unix_date(F.to_date(time_column)) / PERIOD_DAYS)
    return F.coalesce(period_index.cast("string"), F.lit(NO_PERIOD)).alias(PERIOD)


def period_of_day(day: int | None) -> str:
    """Return the period partition value for a date given as days since the Unix epoch."""
    return NO_PERIOD if day is None else str(day // PERIOD_DAYS)


def batch_id_from_path() -> Column:
    """Extract the batch ID from a row's file path. The result is null for rows read from a pack."""
    return F.regexp_extract(
        "_metadata.file_path", rf"/batch-(-?\d+)/({PERIOD}=[^/]*/)?[^/]*$", 1
    ).try_cast("bigint")


class Table:
    """Base class for tables stored as committed subdirectories named `<kind>-<number>`."""

    kind: str

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.spec = spec
        self.name = f"{warehouse.namespace(spec.layer)}.{sql_name(spec.name)}"
        self.folder = warehouse.root / spec.layer / spec.name
        self.folder.create_folder()
        self.checkpoint = warehouse.checkpoint(spec.layer, spec.name)

    def numbers(self, through: int | None = None) -> list[int]:
        """Return the sorted commit numbers, optionally only up to and including `through`."""
        return [
            number
            for number in self.folder.numbered(self.kind)
            if through is None or number <= through
        ]

    def next_number(self) -> int:
        """Return the highest commit number plus one, or 0 if there are no commits."""
        return max(self.numbers(), default=-1) + 1

    def has(self, number: int) -> bool:
        """Return whether the given batch or version number is committed."""
        return self._subfolder(number).exists()

    def folders(self) -> list[str]:
        """Return the subdirectories that hold the table's current rows."""
        raise NotImplementedError

    def changes_since(self, previous_dirs: list[str]) -> DataFrame:
        """Return the `difference` between the rows in `previous_dirs` and the table's current rows.

        Committed directories are immutable, so those present in both states are not read.
        """
        previous = set(previous_dirs)
        current = set(self.folders())
        removed, added = (
            [str(self.folder / name) for name in sorted(names)]
            for names in (previous - current, current - previous)
        )
        reader = self.spark.read.schema(to_ddl(self.spec.columns))
        reader = reader.option("recursiveFileLookup", not self.spec.partition_by)
        before_df, after_df = (
            reader.parquet(*paths).select(*self.spec.columns)
            for paths in (removed, added)
        )
        return difference(before_df, after_df, are_disjoint=not (removed and added))

    def claim(self, writer: str) -> None:
        """Register the table's only writer. Others are rejected, as their updates would be mistaken for replays."""
        writers_dir = self.warehouse.root / "writers" / self.spec.layer / self.spec.name
        writers_dir.create_folder()
        for other_writer in {
            name for name in writers_dir.names() if not name.startswith("_")
        } - {writer}:
            raise ValueError(
                f"{self.name} is fed by {other_writer}, so {writer} cannot write to it"
            )
        writers_dir.add_file(writer, "")

    def _subfolder(self, number: int) -> Location:
        return self.folder / f"{self.kind}-{number}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        encoding_options = {
            f"parquet.enable.dictionary#{name}": "false" for name in self.spec.varied
        }
        return df.write.options(
            **NO_SUCCESS_FILE_CONF,
            **encoding_options,
            **parquet_lookup_options(self.spec.keys, self.spec.page_rows),
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        columns = {
            sql_name(name): data_type for name, data_type in self.spec.columns.items()
        }
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in columns.items()
            )
        )


class AppendTable(Table):
    """An append-only table written in atomic batches. It is created on instantiation if it does not exist.

    Multiple batches can be compacted into a single directory, called a pack, in which each row keeps its batch ID.
    Readers then scan the pack instead of the original batches.
    """

    kind = "batch"

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        super().__init__(warehouse, spec)
        if not self.spark.catalog.tableExists(self.name):
            definition = f"{self.name} ({to_ddl(spec.columns)}) USING parquet OPTIONS (recursiveFileLookup 'true')"
            warehouse.create_if_missing("TABLE", definition, spec.comment, self.folder)
            if self.packs():
                self.register()

    def register(self) -> None:
        """Refresh the catalog table to pick up batches and packs committed by other processes."""
        if self.packs():
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {sql_string(str(self.folder.any_of(self.parts())))}"
            )
        self.spark.catalog.refreshTable(self.name)

    def _contents(self) -> dict:
        """Read the latest pack's manifest, which holds the active `packs` and the table's `revision`."""
        if pack_ids := (self.folder / PACKS).numbered("pack"):
            return json.loads(
                (
                    self.folder / PACKS / f"pack-{pack_ids[-1]}" / PACK_CONTENTS
                ).read_text()
            )
        return {"packs": {}, "revision": 0}

    def packs(self) -> dict[str, list[int]]:
        """Map each active pack directory to its batch IDs, oldest first."""
        return self._contents()["packs"]

    def revision(self) -> int:
        """Return the revision, which increases when committed batches change. Each revision is append-only."""
        return self._contents()["revision"]

    def parts(self) -> dict[str, list[int]]:
        """Map the active, non-overlapping directories to their batch IDs, oldest first: packs, then other batches."""
        batch_ids, packs = super().numbers(), self.packs()
        packed_ids = set().union(*packs.values())
        return packs | {
            f"{self.kind}-{batch_id}": [batch_id]
            for batch_id in batch_ids
            if batch_id not in packed_ids
        }

    def folders(self) -> list[str]:
        return list(self.parts())

    def numbers(self, through: int | None = None) -> list[int]:
        batch_ids = sorted(set().union(*self.parts().values()))
        return [
            batch_id for batch_id in batch_ids if through is None or batch_id <= through
        ]

    def has(self, number: int) -> bool:
        return super().has(number) or any(
            number in batch_ids for batch_ids in self.packs().values()
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append `df` as the given batch. No-op if the batch is already committed."""
        if self.has(batch_id):
            return
        with self.warehouse.draft() as staging_dir:
            self.write(df, staging_dir / "rows")
            self.commit(staging_dir / "rows", batch_id)

    def write(self, df: DataFrame, staging_dir: Location) -> None:
        """Write a batch to a staging directory, where it is not yet visible to readers."""
        df = self._conform(df)
        if self.spec.time:
            # Rebalance so that a small period gets one file and a large one is spread across tasks.
            df = df.select("*", period_partition(self.spec.time)).hint(
                "rebalance", PERIOD
            )
        self.write_files(df, staging_dir)

    def write_files(
        self, df: DataFrame, output_dir: Location, *outer_columns: str
    ) -> None:
        """Write `df` in the table's layout: sorted within each task, and partitioned by `outer_columns` and period."""
        partition_columns = (
            [*outer_columns, PERIOD] if self.spec.time else list(outer_columns)
        )
        if sort_columns := [
            *partition_columns,
            *self.spec.keys[:1],
            *filter(None, [self.spec.time]),
        ]:
            df = df.sortWithinPartitions(*sort_columns)
        self._writer(df).parquet(str(output_dir), partitionBy=partition_columns or None)

    def commit(self, staging_dir: Location, batch_id: int) -> None:
        """Commit `staging_dir` as the given batch unless it exists. A missing directory commits an empty batch."""
        if not self.has(batch_id):
            staging_dir.commit_as(self._subfolder(batch_id))
            self.register()

    def commit_pack(
        self, staging_dir: Location, batch_ids: list[int], revision: int | None = None
    ) -> None:
        """Atomically replace the parts holding `batch_ids` with `staging_dir`, whose rows have a `_batch` column."""
        manifest, packs_dir = self._contents(), self.folder / PACKS
        pack_name = f"{PACKS}/pack-{max(packs_dir.numbered('pack'), default=-1) + 1}"
        retained_packs = {
            name: ids
            for name, ids in manifest["packs"].items()
            if set(ids) - set(batch_ids)
        }
        manifest = {
            "packs": {**retained_packs, pack_name: batch_ids},
            "revision": revision or manifest["revision"],
        }
        staging_dir.add_file(PACK_CONTENTS, json.dumps(manifest))
        packs_dir.create_folder()
        staging_dir.commit_as(self.folder / pack_name)
        self.register()

    def read(
        self, through: int | None = None, periods: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the committed rows, optionally up to and including batch `through`. Later appends are not included.

        If `periods` is given and the table is partitioned by time, all other partitions are pruned.
        """
        return self.read_numbered(self.numbers(through), periods).drop(BATCH_COLUMN)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single batch."""
        return self.read_batches([batch_id])

    def read_batches(self, batch_ids: list[int]) -> DataFrame:
        """Read the rows of the given batches."""
        return self.read_numbered(batch_ids).drop(BATCH_COLUMN)

    def read_numbered(
        self, batch_ids: list[int], periods: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the rows of the given batches, with each row's batch ID in the `_batch` column."""
        requested_ids = set(batch_ids)
        parts = {
            name: ids
            for name, ids in self.parts().items()
            if not requested_ids.isdisjoint(ids)
        }
        paths = [self.folder / name for name in parts]
        if periods is not None and self.spec.time and parts:
            # Unpartitioned files directly under a batch directory may contain any period.
            paths = (
                self.folder.any_of(parts)
                .any_of(["part-*", *(f"{PERIOD}={period}" for period in periods)])
                .matches()
            )
        reader = self.spark.read.schema(
            to_ddl({**self.spec.columns, BATCH_COLUMN: "bigint"})
        )
        if self.spec.keys or self.spec.page_rows:
            reader = reader.options(**SMALL_PAGE_BUFFERS)
        df = reader.parquet(*map(str, paths), recursiveFileLookup=True)
        if not all(map(requested_ids.issuperset, parts.values())):
            df = df.filter(
                F.col(BATCH_COLUMN).isNull() | F.col(BATCH_COLUMN).isin(batch_ids)
            )
        return df.withColumn(
            BATCH_COLUMN, F.coalesce(BATCH_COLUMN, batch_id_from_path())
        )

    def read_stream(self) -> DataFrame:
        """Stream the appended rows. Only for tables that are never compacted; others require a `Subscription`."""
        if self.packs():
            raise ValueError(
                f"{self.name} has been packed; follow it through a subscription"
            )
        return self.spark.readStream.options(**NO_FILE_EXPIRY_OPTIONS).table(self.name)


class SnapshotTable(Table):
    """A versioned table that is fully replaced on each write. Its catalog entry is a view of the latest version.

    Earlier versions are retained so that in-flight queries can finish.
    """

    kind = "version"

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        super().__init__(warehouse, spec)
        if not self.spark.catalog.tableExists(self.name):
            self.register()

    def _scan(self, versions: list[int]) -> DataFrame:
        paths = (str(self._subfolder(version)) for version in versions)
        return (
            self.spark.read.schema(to_ddl(self.spec.columns))
            .parquet(*paths)
            .select(*self.spec.columns)
        )

    def _current(self, through: int | None = None) -> list[int]:
        """Return the published version as a single-element list, or an empty list if there is none."""
        if not self.spec.released:
            return self.numbers(through)[-1:]
        release = releases(self.warehouse).read() or {}
        return [release[self.spec.name]] if self.spec.name in release else []

    def folders(self) -> list[str]:
        return [f"{self.kind}-{version}" for version in self._current()]

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Publish `df` as `version`, or as the next version by default. An existing version is not overwritten."""
        if version is not None and self.has(version):
            self.register()
            return
        with self.warehouse.draft() as staging_dir:
            self.write(df, staging_dir / "rows")
            publish_versions({self: self.add_version(staging_dir / "rows", version)})

    def write(self, df: DataFrame, staging_dir: Location) -> None:
        """Write a version to a staging directory, where it is not yet visible to readers."""
        df = self._conform(df)
        partition_columns = self.spec.partition_by
        if not partition_columns:
            self._writer(df).parquet(str(staging_dir))
            return
        # Rebalance so that a small partition gets one file and a large one is spread across tasks.
        df.hint("rebalance", *partition_columns).write.partitionBy(
            *partition_columns
        ).parquet(str(staging_dir))
        if not any("=" in name for name in staging_dir.names()):
            # An empty partitioned write produces no data files, but the view needs one to infer its schema.
            self._scan([]).write.mode("append").parquet(str(staging_dir))

    def add_version(self, staging_dir: Location, version: int | None = None) -> int:
        """Move `staging_dir` into the table, ready for `publish_versions`, and return its version number."""
        version = self.next_number() if version is None else version
        staging_dir.commit_as(self._subfolder(version))
        if self.spec.released:
            ReleaseView(self.warehouse).forget_files(self.spec.name, version)
        return version

    def register(self) -> None:
        """Point the catalog view at the current version, if any. All released tables switch together."""
        versions = self._current()
        if versions and self.spec.released:
            ReleaseView(self.warehouse).show(
                self.spec.name, self.name, self.spec.comment
            )
        elif versions:
            columns = ", ".join(map(sql_name, self.spec.columns))
            create_or_alter_view(
                self.spark,
                self.name,
                self.spec.comment,
                f"SELECT {columns} FROM {self.as_sql(versions[-1])}",
            )

    def as_sql(self, version: int) -> str:
        """Return the SQL table reference for a version."""
        return f"parquet.{sql_name(str(self._subfolder(version)))}"

    def mark_built_from(self, input_state: str) -> None:
        """Write a marker file recording the input state that the current version was computed from."""
        self._subfolder(*self._current()).add_file(f"_built-from-{input_state}", "")

    def is_built_from(self, input_state: str) -> bool:
        """Return whether the current version was computed from the given input state."""
        return any(
            (self._subfolder(version) / f"_built-from-{input_state}").exists()
            for version in self._current()
        )

    def read_version(self, version: int) -> DataFrame:
        """Read a specific version, whether or not it is the published one."""
        return self._scan([version])

    def read(self, through: int | None = None) -> DataFrame:
        """Read the current version, or the latest up to and including `through`. Empty if there is none."""
        return self._scan(self._current(through))


def publish_versions(versions: Mapping[SnapshotTable, int]) -> None:
    """Make the given versions visible to readers. Released tables switch atomically through a new release.

    Their catalog views are updated in a second step. If it is interrupted, it completes when the tables are next opened.
    """
    if released_versions := {
        table.spec.name: version
        for table, version in versions.items()
        if table.spec.released
    }:
        journal = releases(next(iter(versions)).warehouse)
        journal.add((journal.read() or {}) | released_versions)
    for table in versions:
        table.register()


def store(
    df: DataFrame, spec: TableSpec, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite a snapshot table with `df` and read it back. Uses a scratch warehouse if none is given."""
    table = SnapshotTable(warehouse or Warehouse.scratch(df.sparkSession), spec)
    table.replace(df)
    return table.read()


def list_superseded_versions(warehouse: Warehouse) -> list[Location]:
    """List the snapshot versions no reader or restarted stream needs: all but the last two stored or released.

    They are not deleted here, because only the users running queries know when those queries have finished.
    """
    layer_dirs = [warehouse.root / layer for layer in LAYERS if layer != "landing"]
    table_dirs = [
        layer_dir / name
        for layer_dir in layer_dirs
        for name in sorted(layer_dir.names())
    ]
    kind = SnapshotTable.kind
    journal = releases(warehouse)
    recent_releases = (journal.read(journal.last() - offset) or {} for offset in (0, 1))
    in_use = {
        warehouse.root / "gold" / name / f"{kind}-{version}"
        for release in recent_releases
        for name, version in release.items()
    }
    older_dirs = (
        table_dir / f"{kind}-{version}"
        for table_dir in table_dirs
        for version in table_dir.numbered(kind)[:-2]
    )
    return [version_dir for version_dir in older_dirs if version_dir not in in_use]


class MergeTable:
    """A merge-on-read table of distinct rows that supports inserts, updates and deletes without a rewrite.

    Each merge appends its added and removed rows to the change log `<name>_changes`, so only changed rows are
    written. `compact` applies the log to `<name>_base`, after which only later changes are read. Both are sorted
    by the key (the first column), so a merge reads only the Parquet pages that contain the affected keys.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spec = spec
        self._key = next(iter(spec.columns))
        log_overrides = {
            "name": f"{spec.name}_changes",
            "comment": f"Rows added to and removed from {spec.name}",
        }
        log_overrides |= {
            "columns": {**spec.columns, CHANGE_COLUMN: "int"},
            "page_rows": PAGE_ROWS,
        }
        self.changes = AppendTable(warehouse, replace(spec, **log_overrides))
        base_overrides = {
            "name": f"{spec.name}_base",
            "comment": f"{spec.name} when it was last compacted",
        }
        self._base = SnapshotTable(
            warehouse, replace(spec, **base_overrides, keys=(self._key,))
        )
        self.name = f"{warehouse.namespace(spec.layer)}.{sql_name(spec.name)}"
        if not warehouse.spark.catalog.tableExists(self.name):
            self.register()

    def register(self) -> None:
        """Define the catalog view as the base plus subsequent changes. Only those changes are aggregated."""
        spark = self.changes.spark
        quoted_names = list(map(sql_name, self.spec.columns))
        columns = ", ".join(quoted_names)
        versions = self._base.numbers()

        def build_net_query(source: str, condition: str) -> str:
            return f"SELECT {columns} FROM {source} GROUP BY {columns} HAVING sum({CHANGE_COLUMN}) {condition}"

        query = build_net_query(self.changes.name, "> 0")
        if versions:
            batch_id_expr = f"bigint(regexp_extract(_metadata.file_path, '/{self.changes.kind}-(-?[0-9]+)/[^/]*$', 1))"
            log_source = f"{self.changes.name} WHERE {batch_id_expr} > {versions[-1]}"
            join_condition = " AND ".join(
                f"base.{name} <=> removed.{name}" for name in quoted_names
            )
            query = (
                f"SELECT {columns} FROM {self._base.as_sql(versions[-1])} AS base "
                f"ANTI JOIN ({build_net_query(log_source, '< 0')}) AS removed ON {join_condition} UNION ALL {build_net_query(log_source, '> 0')}"
            )
        self.changes.register()
        create_or_alter_view(spark, self.name, self.spec.comment, query)

    def _base_and_log(self) -> tuple[DataFrame, DataFrame]:
        """Return the base from the last compaction and the changes logged since."""
        base_versions = self._base.numbers()[-1:]
        log_df = self.changes.read_batches(
            [
                batch_id
                for batch_id in self.changes.numbers()
                if [batch_id] > base_versions
            ]
        )
        return (
            self._base.read_version(*base_versions)
            if base_versions
            else log_df.drop(CHANGE_COLUMN).limit(0)
        ), log_df

    def stored_keys(self) -> DataFrame:
        """Return the key of every row that a read scans, including superseded and deleted rows."""
        base_df, log_df = self._base_and_log()
        return base_df.select(self._key).union(log_df.select(self._key))

    def read(self, matching: KeySet | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the `matching` keys."""
        base_df, log_df = self._base_and_log()
        if matching is not None:
            base_df = matching.pick(base_df, self._key)
            log_df = matching.pick(log_df, self._key)
        net_changes_df = compute_net_changes(log_df)
        added_df, removed_df = (
            net_changes_df.filter(F.col(CHANGE_COLUMN) * sign > 0).drop(CHANGE_COLUMN)
            for sign in (1, -1)
        )
        if not self._base.numbers():
            return added_df
        return lookup_join(
            base_df, removed_df, list(self.spec.columns), "left_anti", nulls_match=True
        ).unionByName(added_df)

    def merge(self, before_df: DataFrame, after_df: DataFrame, batch_id: int) -> None:
        """Replace the stored rows in `before_df` with `after_df`. No-op if the batch is already committed."""
        self.apply(
            difference(before_df, after_df, are_disjoint=not self.changes.numbers()),
            batch_id,
        )

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Append rows marked as added or removed to the change log. No-op if the batch is already committed."""
        self.changes.append(changes_df.sortWithinPartitions(self._key), batch_id)

    def _stored_rows(self) -> int:
        return self._base.read().union(self.changes.read().drop(CHANGE_COLUMN)).count()

    def dead_rows(self, live_row_count: int | None = None) -> int:
        """Count the superseded rows and tombstones in the base and the change log.

        Pass `live_row_count` if the table was just counted, to avoid aggregating the change log again.
        """
        return self._stored_rows() - (
            self.read().count() if live_row_count is None else live_row_count
        )

    def clear_changes(self) -> None:
        """Truncate the change log batches already compacted into the base. Their batch IDs remain committed."""
        for version in self._base.numbers()[-1:]:
            if f"{self.changes.kind}-{version}" in self.changes.parts():
                with self.changes.warehouse.draft() as staging_dir:
                    self.changes.commit_pack(
                        staging_dir / "rows", self.changes.numbers(through=version)
                    )

    def compact(self) -> None:
        """Write the current rows as the new base, range-partitioned by key."""
        if not (batch_ids := self.changes.numbers()):
            return
        # A lookup reads the page index and one page, so it is cheapest when the page count equals the rows per page.
        page_rows = min(math.isqrt(self._stored_rows()) + 1, PAGE_ROWS)
        base_table = SnapshotTable(
            self._base.warehouse, replace(self._base.spec, page_rows=page_rows)
        )
        # Identical rows land in the same range partition, so they cancel out without an extra shuffle.
        base_df, log_df = self._base_and_log()
        changes_df = (
            base_df.withColumn(CHANGE_COLUMN, F.lit(1))
            .unionByName(log_df)
            .repartitionByRange(self._key)
        )
        compacted_df = (
            compute_net_changes(changes_df)
            .filter(F.col(CHANGE_COLUMN) > 0)
            .drop(CHANGE_COLUMN)
        )
        base_table.replace(compacted_df.sortWithinPartitions(self._key), batch_ids[-1])
        self.register()
