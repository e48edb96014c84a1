"""Audit log of table updates: counts of rows checked, kept and flagged with warnings, plus per-rule results."""

from __future__ import annotations

import json
from collections import Counter
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.text import sql_string
from mostrador.session import NO_SUCCESS_FILE_CONF
from mostrador.sources.journal import releases
from mostrador.sources.storage import Location
from mostrador.sources.tables import PACKS, TableSpec
from mostrador.sources.warehouse import Warehouse

_SCHEMA = (
    "layer string, dataset string, update_id bigint, revision int, recorded_at timestamp, "
    "rows_checked bigint, rows_kept bigint, rows_warned bigint, "
    "rules array<struct<rule string, severity string, passed bigint, failed bigint>>"
)
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_LAST_UPDATES_FILE = "_last-updates.json"


class UpdateLog:
    """The `quality.update_log` table, stored as one small JSON file per table update.

    `pack` compacts all entries into a new directory, which becomes the table location and receives later entries.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._name = f"{warehouse.namespace('quality')}.update_log"
        self._root = warehouse.root / "quality" / "update_log"
        self._releases = releases(warehouse)
        self._root.create_folder()
        if not self._spark.catalog.tableExists(self._name):
            comment = "Row and rule counts of every table update"
            warehouse.create_if_missing(
                "TABLE", f"{self._name} ({_SCHEMA}) USING json", comment, self._folder()
            )

    @classmethod
    def if_stored(cls, warehouse: Warehouse) -> UpdateLog | None:
        """Return the warehouse's update log, or None if it has not been created yet."""
        return (
            cls(warehouse)
            if (warehouse.root / "quality" / "update_log").exists()
            else None
        )

    def _packs(self) -> list[Location]:
        return [
            self._root / PACKS / f"pack-{pack_id}"
            for pack_id in (self._root / PACKS).numbered("pack")
        ]

    def _folder(self) -> Location:
        return [self._root, *self._packs()][-1]

    def register(self) -> None:
        """Refresh the catalog table to pick up entries and packs committed by other processes."""
        if packs := self._packs():
            self._spark.sql(
                f"ALTER TABLE {self._name} SET LOCATION {sql_string(str(packs[-1]))}"
            )
        self._spark.catalog.refreshTable(self._name)

    def record(
        self, spec: TableSpec, update_id: int, counts: dict, revision: int = 0
    ) -> None:
        """Record an update's counts under the given revision of the table's rules. Replays are not counted twice.

        Update IDs must increase per table and revision, because a pack tracks only the highest ID of each.
        """
        log_dir = self._folder()
        last_updates = (
            json.loads((log_dir / _LAST_UPDATES_FILE).read_text())
            if log_dir != self._root
            else []
        )
        if any(
            key == [spec.layer, spec.name, revision] and update_id <= last_id
            for *key, last_id in last_updates
        ):
            return
        entry = {
            "layer": spec.layer,
            "dataset": spec.name,
            "update_id": update_id,
            "revision": revision,
            "recorded_at": datetime.now(UTC).isoformat(),
            **counts,
        }
        suffix = f"-revision-{revision}" if revision else ""
        log_dir.add_file(
            f"{spec.layer}-{spec.name}-{update_id}{suffix}.json",
            json.dumps(entry) + "\n",
        )
        self.register()

    def entries(self) -> DataFrame:
        """Read all recorded updates."""
        return self._spark.read.schema(_SCHEMA).json(str(self._folder()))

    def loose_updates(self) -> int:
        """Return the highest number of uncompacted entries for any single table."""
        file_names = (
            name
            for name in self._folder().names()
            if not name.startswith(("_", ".", "part-"))
        )
        return max(
            Counter(tuple(name.split("-")[:2]) for name in file_names).values(),
            default=0,
        )

    def pack(self, min_updates: int = 0) -> None:
        """Compact all entries into as few files as their size allows, if `loose_updates` >= max(`min_updates`, 1)."""
        if self.loose_updates() < max(min_updates, 1):
            return
        entries_df = self.entries()
        packs_dir = self._root / PACKS
        last_updates_df = entries_df.groupBy(
            "layer", "dataset", F.coalesce("revision", F.lit(0))
        ).agg(F.max("update_id"))
        with self._warehouse.draft() as staging_dir:
            writer = entries_df.hint("rebalance", "layer").write.options(
                **NO_SUCCESS_FILE_CONF
            )
            writer.json(str(staging_dir / "entries"), timestampFormat=_TIMESTAMP_FORMAT)
            (staging_dir / "entries").add_file(
                _LAST_UPDATES_FILE, json.dumps(last_updates_df.collect())
            )
            packs_dir.create_folder()
            (staging_dir / "entries").commit_as(
                packs_dir / f"pack-{max(packs_dir.numbered('pack'), default=-1) + 1}"
            )
        self.register()

    def replaced(self) -> list[Location]:
        """List the files and packs superseded by the latest pack."""
        packs = self._packs()
        return [*(self._root / "*.json").matches(), *packs[:-1]] if packs else []

    def _in_effect(self) -> DataFrame:
        """Return the entries for the current data: the latest rule revision in silver, the published version in gold."""
        updates_df = self.entries().withColumn(
            "edition", F.expr("if(layer = 'gold', update_id, coalesce(revision, 0))")
        )
        current_edition = F.max("edition").over(Window.partitionBy("layer", "dataset"))
        for dataset, version in (self._releases.read() or {}).items():
            current_edition = F.when(
                (F.col("layer") == "gold") & (F.col("dataset") == dataset), version
            ).otherwise(current_edition)
        return updates_df.withColumn("current_edition", current_edition).filter(
            "edition = current_edition"
        )

    def rule_counts(self, layer: str) -> DataFrame:
        """Return passed and failed row counts per table and rule for a layer."""
        results_df = (
            self._in_effect()
            .filter(F.col("layer") == layer)
            .select("dataset", F.inline("rules"))
        )
        return results_df.groupBy("dataset", "rule", "severity").agg(
            F.sum("passed").alias("passed"), F.sum("failed").alias("failed")
        )

    def row_counts(self) -> DataFrame:
        """Return per-table counts of rows checked, kept, dropped and kept with a warning."""
        return (
            self._in_effect()
            .groupBy("dataset")
            .agg(
                F.sum("rows_checked").alias("rows_checked"),
                F.sum("rows_kept").alias("rows_kept"),
                F.sum(F.col("rows_checked") - F.col("rows_kept")).alias("rows_dropped"),
                F.sum("rows_warned").alias("rows_warned"),
            )
        )
