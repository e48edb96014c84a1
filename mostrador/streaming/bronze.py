"""Bronze layer: ingest each landing file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mostrador.entities import Entity
from mostrador.plans.tables import bronze_spec
from mostrador.sources.landing import read_landing_files
from mostrador.sources.tables import AppendTable
from mostrador.sources.warehouse import Warehouse
from mostrador.streaming.updates import run_update


class BronzeTable:
    """An entity's raw table and the stream that loads it from the landing folder."""

    def __init__(self, warehouse: Warehouse, entity: Entity):
        self._warehouse = warehouse
        self._entity = entity
        self.table = AppendTable(warehouse, bronze_spec(entity))

    def landed(self) -> DataFrame:
        """Read the landing folder as a streaming DataFrame."""
        return read_landing_files(
            self._warehouse.spark,
            str(self._warehouse.landing_folder(self._entity)),
            self._entity,
        )

    def update(self) -> None:
        """Append the records from files that arrived since the last update."""
        run_update(self.landed(), self.table, self.table.append)
