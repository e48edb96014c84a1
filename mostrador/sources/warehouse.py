"""Warehouse layout: a single root directory, with one catalog namespace per layer."""

from __future__ import annotations

import threading
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

from mostrador.entities import ENTITIES, Entity
from mostrador.functions.text import sql_name, sql_string
from mostrador.session import configure, scratch_path
from mostrador.sources.storage import StagingDir, Location

LAYERS = {
    "landing": "Delivered files, one folder per entity; holds no tables",
    "bronze": "Records as delivered, all text, with their lineage",
    "silver": "Typed, deduplicated and validated records",
    "gold": "The star schema and other tables for reporting",
    "quality": "Rule results and rejected records",
    "live": "Tables that streams keep up to date",
}


class Warehouse:
    """Tables, streaming checkpoints and landing directories under `root`.

    All state is kept in storage, so a new process that opens the same root resumes where the previous one
    stopped, even with an empty catalog. `prefix` is prepended to namespace names so that several warehouses
    can share a catalog. `landing` places the landing directories outside the root. If `upstream` is set, merges
    read that warehouse's silver tables, so a second set of merged tables does not need its own silver layer.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        landing: str | None = None,
        upstream: Warehouse | None = None,
    ):
        self.spark = configure(spark)
        self.upstream = upstream or self
        self.root = Location(spark, root).qualified()
        self._prefix = prefix
        self._landing = (
            Location(spark, landing).qualified() if landing else self.root / "landing"
        )
        self._ready: set[str] = set()
        # Spark's CREATE ... IF NOT EXISTS is not atomic, so two threads could race to create the same object.
        self._creating = threading.Lock()

    @classmethod
    def scratch(
        cls, spark: SparkSession, upstream: Warehouse | None = None
    ) -> Warehouse:
        """Create an empty warehouse in the shared scratch space, with a unique namespace prefix."""
        return cls(
            spark,
            scratch_path(spark, "warehouse"),
            prefix=f"scratch_{uuid.uuid4().hex[:12]}_",
            upstream=upstream,
        )

    def set_up(self) -> None:
        """Create any missing namespaces and landing directories."""
        for layer in LAYERS:
            self.namespace(layer)
        for entity in ENTITIES:
            self.landing_folder(entity)

    def namespace(self, layer: str, suffix: str = "") -> str:
        """Return a layer's catalog namespace, creating it if needed. `suffix` selects an additional one for the layer."""
        name = sql_name(self._prefix + layer + suffix)
        if name not in self._ready:
            layer_dir = self.root / layer
            self.create_if_missing("SCHEMA", name, LAYERS[layer], layer_dir)
            registered_dir = Location(
                self.spark, unquote(self.spark.catalog.getDatabase(name).locationUri)
            )
            if registered_dir.qualified() != layer_dir:
                raise ValueError(
                    f"Namespace {name} belongs to {registered_dir}; give this warehouse another prefix"
                )
            self._ready.add(name)
        return name

    def create_if_missing(
        self, object_type: str, definition: str, comment: str, location: Location
    ) -> None:
        """Create a `SCHEMA` or `TABLE` at `location` if it is not in the catalog. `definition` starts with its name."""
        with self._creating:
            self.spark.sql(
                f"CREATE {object_type} IF NOT EXISTS {definition} "
                f"COMMENT {sql_string(comment)} LOCATION {sql_string(str(location))}"
            )

    def landing_folder(self, entity: Entity) -> Location:
        """Return an entity's landing directory, creating it if needed."""
        landing_dir = self._landing / entity.name
        landing_dir.create_folder()
        return landing_dir

    def checkpoint(self, layer: str, table: str) -> Location:
        """Return the checkpoint location of the stream that writes to a table."""
        return self.root / "checkpoints" / layer / table

    def draft(self) -> StagingDir:
        """Return a private staging directory on the same file system as the tables, for uncommitted writes."""
        return StagingDir(self.root / "drafts")
