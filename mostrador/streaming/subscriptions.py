"""Stream from an append-only table while its small files are compacted and vacuumed.

Spark's file source tracks progress by file, so it would treat a compacted file as new data. A stream therefore keeps
reading the batch folders and records its progress alongside its checkpoint; a folder can be deleted once all streams
have read it. Only a stream that starts after compaction reads packs (compacted folders), and only those present then.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.entities import Entity
from mostrador.plans.tables import bronze_spec
from mostrador.sources.storage import Location
from mostrador.sources.tables import (
    NO_FILE_EXPIRY_OPTIONS,
    AppendTable,
    TableSpec,
    batch_id_from_path,
    to_ddl,
)
from mostrador.sources.warehouse import Warehouse


def _subscription_metadata_name(table: AppendTable) -> str:
    return f"follows-{table.spec.layer}-{table.spec.name}"


class Subscription:
    """Tracks one stream's read position in a table.

    Entering the context returns the table as a stream. The block must run it to completion with the same
    `checkpoint`, because a clean exit marks every batch that existed on entry as read.
    """

    def __init__(self, table: AppendTable, checkpoint: Location):
        self._table = table
        self._checkpoint = checkpoint
        self._notes = checkpoint / _subscription_metadata_name(table)
        self._offered: list[int] = []

    def exists(self) -> bool:
        """Return whether the stream has ever been started on this table."""
        return (self._notes / "start").exists()

    def is_behind(self) -> bool:
        """Return whether the table has a batch that the stream may not have read."""
        return self._table.numbers()[-1:] != self._notes.numbered("read")[-1:]

    def still_needs(self, folder_names: list[str]) -> set[str]:
        """Return the subset of `folder_names` that the stream may still need to read."""
        read_ids = self._notes.numbered("read")
        if not read_ids:
            return set(folder_names)
        unread_ids = (
            batch_id for batch_id in self._table.numbers() if batch_id > read_ids[-1]
        )
        return {
            f"{self._table.kind}-{batch_id}" for batch_id in unread_ids
        }.intersection(folder_names)

    def __enter__(self) -> DataFrame:
        table = self._table
        self._offered = table.numbers()[-1:]
        if not self.exists():
            # A stream that ran without a subscription has already read the compacted rows from their batch folders.
            packs = {} if (self._checkpoint / "offsets").exists() else table.packs()
            self._notes.add_file(
                "start",
                json.dumps(
                    {
                        name: batch_ids[-1]
                        for name, batch_ids in packs.items()
                        if batch_ids
                    }
                ),
            )
        packs = json.loads((self._notes / "start").read_text())
        reader = table.spark.readStream.schema(to_ddl(table.spec.columns))
        reader = reader.options(recursiveFileLookup="true", **NO_FILE_EXPIRY_OPTIONS)
        if not packs:
            return reader.parquet(str(table.folder))
        stream = reader.parquet(str(table.folder.any_of([*packs, f"{table.kind}-*"])))
        return stream.filter(
            F.coalesce(batch_id_from_path() > max(packs.values()), F.lit(True))
        )

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        if exc_type is None and self._offered:
            self._notes.add_file(f"read-{self._offered[0]}", "")


def list_subscriptions(table: AppendTable) -> list[Subscription]:
    """Return all subscriptions to `table` in the warehouse."""
    metadata_dirs = (
        table.warehouse.checkpoint("*", "*") / _subscription_metadata_name(table)
    ).matches()
    return [Subscription(table, folder.parent) for folder in metadata_dirs]


def subscribe_to_bronze(
    warehouse: Warehouse, entity: Entity, target: TableSpec
) -> Subscription:
    """Return the subscription that updates of `target` use to read an entity's bronze table."""
    return Subscription(
        AppendTable(warehouse, bronze_spec(entity)),
        warehouse.checkpoint(target.layer, target.name),
    )
