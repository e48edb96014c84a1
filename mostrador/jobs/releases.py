"""Time travel, diffs and rollback for star schema releases.

A release only references immutable table versions, so these operations never copy or delete rows. They work for as
long as the referenced versions are retained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.money import TOTAL_AMOUNT_TYPE
from mostrador.functions.text import sql_name, sql_string
from mostrador.jobs.gold import publish
from mostrador.operators.frames import create_local_df, union_all
from mostrador.operators.versions import CHANGE_COLUMN, difference
from mostrador.plans.model import Model
from mostrador.plans.tables import FACT, STAR_TABLES, GoldTable
from mostrador.sources.journal import releases
from mostrador.sources.raw import DELIVERY_COLUMN, RawTables
from mostrador.sources.tables import SnapshotTable, to_ddl, publish_versions
from mostrador.sources.warehouse import Warehouse


def _versions(warehouse: Warehouse, release: int) -> dict[GoldTable, int]:
    """Return the version of each table in a release, raising if the release or any version is missing."""
    journal = releases(warehouse)
    if not 1 <= release <= journal.last():
        raise ValueError(
            f"There is no release {release}; the newest is {journal.last()}"
        )
    manifest = journal.read(release)
    versions = {
        table: manifest[table.spec.name]
        for table in STAR_TABLES
        if table.spec.name in manifest
    }
    for table, version in versions.items():
        if not SnapshotTable(warehouse, table.spec).has(version):
            raise FileNotFoundError(
                f"Release {release} needs version {version} of {table.spec.name}, which is gone"
            )
    return versions


def release_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per `release`, newest first, with a version column named after each star table."""
    journal = releases(warehouse)
    table_names = [table.spec.name for table in STAR_TABLES]
    rows = (
        (release, *map(journal.read(release).get, table_names))
        for release in range(journal.last(), 0, -1)
    )
    return create_local_df(
        warehouse.spark, rows, to_ddl(dict.fromkeys(["release", *table_names], "int"))
    )


def open_release(warehouse: Warehouse, release: int) -> str:
    """Create views for a release in a dedicated namespace, such as `gold_release_7`, and return the namespace.

    Refreshes never modify these views, so any SQL client that queries only them sees a consistent snapshot.
    """
    versions = _versions(warehouse, release)
    namespace = warehouse.namespace("gold", f"_release_{release}")
    for table, version in versions.items():
        view_clause = f"{namespace}.{sql_name(table.spec.name)} COMMENT {sql_string(table.spec.comment)}"
        source_sql = SnapshotTable(warehouse, table.spec).as_sql(version)
        warehouse.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view_clause} AS SELECT * FROM {source_sql}"
        )
    return namespace


def diff_table_releases(
    warehouse: Warehouse,
    table: GoldTable,
    before: int,
    after: int,
    combine: bool = True,
) -> DataFrame:
    """Return a table's row-level diff between two releases; `_change` counts copies added, or removed if negative.

    Release 0 is empty. Duplicates are pre-aggregated before the single shuffle, and a version shared by both releases
    is not read. With `combine=False` duplicates may remain separate rows, so a diff against an empty side needs no
    shuffle.
    """
    snapshot_table = SnapshotTable(warehouse, table.spec)
    old, new = (
        _versions(warehouse, release).get(table) if release else None
        for release in (before, after)
    )
    empty_df = create_local_df(warehouse.spark, [], to_ddl(table.spec.columns))
    # A rollback diffs the same versions as the release it reverts. Sorting them lets both diffs reuse one shuffle.
    versions = sorted(
        (old, new), key=lambda version: -1 if version is None else version
    )
    dfs = (
        (
            empty_df
            if version is None or old == new
            else snapshot_table.read_version(version)
        )
        for version in versions
    )
    diff_df = difference(*dfs, are_disjoint=not combine and None in versions)
    return (
        diff_df
        if versions == [old, new]
        else diff_df.withColumn(CHANGE_COLUMN, -F.col(CHANGE_COLUMN))
    )


def summarize_release_changes(
    warehouse: Warehouse, before: int, after: int
) -> DataFrame:
    """Count the rows added and removed per star table between two releases, plus the fact table's change in sales."""

    def summarize_table(table: GoldTable) -> DataFrame:
        sales_expr = (
            f"coalesce(sum({CHANGE_COLUMN} * monto_total), 0)"
            if table is FACT
            else "NULL"
        )
        return diff_table_releases(
            warehouse, table, before, after, combine=False
        ).selectExpr(
            f"{sql_string(table.spec.name)} AS dataset",
            f"coalesce(sum(greatest({CHANGE_COLUMN}, 0)), 0) AS rows_added",
            f"coalesce(sum(greatest(-{CHANGE_COLUMN}, 0)), 0) AS rows_removed",
            f"CAST({sales_expr} AS {TOTAL_AMOUNT_TYPE}) AS sales_change",
        )

    return union_all(map(summarize_table, STAR_TABLES))


def roll_back(warehouse: Warehouse, release: int) -> int:
    """Restore the tables and rule counts of an earlier release, and return the current release number.

    This publishes a new release unless those versions are already current, so a rollback can itself be reverted.
    Silver is unchanged and the next refresh recomputes gold from it, so fix the root cause first, e.g. by `backfill`.
    """
    journal = releases(warehouse)
    versions = _versions(warehouse, release)
    if missing := journal.read().keys() - journal.read(release).keys():
        raise ValueError(
            f"Release {release} lacks {', '.join(sorted(missing))}, so readers would get a mix of two"
        )
    if journal.read() != journal.read(release):
        publish_versions(
            {
                SnapshotTable(warehouse, table.spec): version
                for table, version in versions.items()
            }
        )
    return journal.last()


def gold_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold without the last delivery, then with it, then roll back, and report what each release changed.

    Returns the rows added and removed per release and table relative to the previous release, plus the change in
    sales for the fact table.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    last_delivery = max(raw.deliveries(), default=0)
    publish(
        warehouse,
        Model(
            lambda entity: raw.read(entity).filter(
                F.col(DELIVERY_COLUMN) < last_delivery
            )
        ),
    )
    publish(warehouse, Model(raw.read))
    latest_release = roll_back(warehouse, 1)
    return union_all(
        summarize_release_changes(warehouse, release - 1, release).select(
            F.lit(release).alias("release"), "*"
        )
        for release in range(1, latest_release + 1)
    )
