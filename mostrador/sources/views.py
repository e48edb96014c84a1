"""Catalog view helpers, including the view that switches all tables of a release atomically.

A catalog alters one view at a time, so views pointing directly at their own versions could expose a mix of two
releases. Instead, they all select from a single view, the union of the release's tables, and only that view is altered.
Spark resolves a name once per statement and its optimizer prunes the union, so a query scans only the tables it
uses, with the same predicate pushdown and column pruning as a direct read of their directories.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql import SparkSession

from mostrador.functions.text import sql_name, sql_string
from mostrador.sources.journal import releases
from mostrador.sources.warehouse import Warehouse

RELEASE_VIEW = "current_release"
_VIEW_SWAP_LOCK = threading.Lock()


def create_or_alter_view(
    spark: SparkSession, view_name: str, comment: str, query: str
) -> None:
    """Create the view or alter it in place. Replacing it would drop it first, leaving it briefly unavailable."""
    if spark.catalog.tableExists(view_name):
        spark.sql(f"ALTER VIEW {view_name} AS {query}")
    else:
        spark.sql(f"CREATE VIEW {view_name} COMMENT {sql_string(comment)} AS {query}")


def _view_matches_query(spark: SparkSession, view_name: str, query: str) -> bool:
    metadata_rows = (
        spark.sql(f"DESCRIBE EXTENDED {view_name}").collect()
        if spark.catalog.tableExists(view_name)
        else []
    )
    return any(row[:2] == ("View Text", query) for row in metadata_rows)


class ReleaseView:
    """Manages the `gold_versions.current_release` view and a catalog table for each table version it reads."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._releases = releases(warehouse)
        self._namespace = warehouse.namespace("gold", "_versions")
        self._name = f"{self._namespace}.{RELEASE_VIEW}"

    def _entry(self, table: str, version: int) -> str:
        return f"{self._namespace}.{sql_name(f'{table}_{version}')}"

    def _union(self, release: Mapping[str, int]) -> str:
        """Build the union query. Each row has its table name in `dataset` and its data in a struct column of that name."""

        def build_select(table: str) -> str:
            columns = (
                f"{'struct(*)' if name == table else 'NULL'} AS {sql_name(name)}"
                for name in sorted(release)
            )
            source = self._entry(table, release[table])
            return f"SELECT {sql_string(table)} AS dataset, {', '.join(columns)} FROM {source}"

        return " UNION ALL ".join(map(build_select, sorted(release)))

    def _forget_old_entries(self) -> None:
        """Drop catalog tables not used by the last two releases. They are external, so no files are deleted."""
        table_names = [
            row.tableName
            for row in self._spark.sql(f"SHOW TABLES IN {self._namespace}").collect()
        ]
        recent_releases = (
            self._releases.read(self._releases.last() - offset) or {}
            for offset in (0, 1)
        )
        in_use = {
            f"{table}_{version}"
            for release in recent_releases
            for table, version in release.items()
        }
        for name in set(table_names) - in_use:
            if name.rpartition("_")[0] in self._releases.read():
                self._spark.sql(
                    f"DROP TABLE IF EXISTS {self._namespace}.{sql_name(name)}"
                )

    def show(self, table: str, view_name: str, comment: str) -> None:
        """Point the release view at the latest release if it is stale, and expose `table` as `view_name`."""
        with _VIEW_SWAP_LOCK:
            release = self._releases.read()
            if not _view_matches_query(self._spark, self._name, self._union(release)):
                for dataset, version in release.items():
                    version_dir = (
                        self._warehouse.root / "gold" / dataset / f"version-{version}"
                    )
                    definition = f"{self._entry(dataset, version)} USING parquet"
                    self._warehouse.create_if_missing(
                        "TABLE",
                        definition,
                        f"Version {version} of {dataset}",
                        version_dir,
                    )
                create_or_alter_view(
                    self._spark,
                    self._name,
                    "The tables of the newest release",
                    self._union(release),
                )
                self._forget_old_entries()
            query = f"SELECT {sql_name(table)}.* FROM {self._name} WHERE dataset = {sql_string(table)}"
            if not _view_matches_query(self._spark, view_name, query):
                create_or_alter_view(self._spark, view_name, comment, query)

    def forget_files(self, table: str, version: int) -> None:
        """Invalidate any file listing the session cached for this version from an earlier warehouse at the same path."""
        if self._spark.catalog.tableExists(self._entry(table, version)):
            self._spark.catalog.refreshTable(self._entry(table, version))
