"""The data model used by reports, either derived from raw rows or read from a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import CUSTOMERS, ENTITIES, LINES, ORDERS, PRODUCTS, Entity
from mostrador.operators.quality import filter_valid_rows
from mostrador.operators.versions import get_latest_versions
from mostrador.plans.sales import join_sales, purchase_days
from mostrador.plans.tables import (
    DIM_DATE,
    STAR_TABLES,
    WIDE_SALES,
    GoldTable,
    bronze_spec,
    silver_spec,
)
from mostrador.sources.journal import releases
from mostrador.sources.raw import DELIVERY_COLUMN, RawTables
from mostrador.sources.tables import AppendTable, SnapshotTable
from mostrador.sources.warehouse import Warehouse

T = TypeVar("T")


class Model:
    """Exposes every layer as a lazy DataFrame derived from the rows that `raw` returns for each entity."""

    def __init__(self, raw: Callable[[Entity], DataFrame]):
        self.raw = raw

    def valid(self, entity: Entity) -> DataFrame:
        """Return the typed rows that pass the drop and fail rules. Use where duplicates do not affect the result."""
        return entity.valid(self.raw(entity))

    def clean(self, entity: Entity) -> DataFrame:
        """Return the silver rows: validated and without exact duplicates. Each id has one row per version."""
        return self.valid(entity).distinct()

    def current(self, entity: Entity) -> DataFrame:
        """Return the latest clean version of each id."""
        return get_latest_versions(self.valid(entity), entity.key)

    def line_count(self) -> int:
        """Return an upper bound on the row count of `sales`, without reading any columns."""
        return self.raw(LINES).count()

    def gold(self, table: GoldTable) -> DataFrame:
        """Return the given star schema table."""
        return filter_valid_rows(table.candidates(self.clean), table.rules).select(
            *table.spec.columns
        )

    def calendar(self) -> DataFrame:
        """Return the date dimension."""
        return DIM_DATE.candidates(self.valid).select(*DIM_DATE.spec.columns)

    def sales(self) -> DataFrame:
        """Return one row per sold order line, built from current versions, with the `WIDE_SALES` columns."""
        return join_sales(
            *map(self.current, (LINES, ORDERS, CUSTOMERS, PRODUCTS))
        ).select(*WIDE_SALES.columns)

    def purchase_days(self) -> DataFrame:
        """Return the distinct (`customer_key`, `fecha`) pairs in the sales."""
        return purchase_days(*map(self.current, (LINES, ORDERS, CUSTOMERS, PRODUCTS)))


class StoredModel(Model):
    """A model that reads from warehouse tables, recomputing any gold table that is stale.

    Silver is pinned to a snapshot taken when the model is opened. Raw rows have a null delivery number.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(self._bronze)
        self._warehouse = warehouse
        silver_tables = {
            entity: AppendTable(warehouse, silver_spec(entity)) for entity in ENTITIES
        }
        batch_ids = {entity: table.numbers() for entity, table in silver_tables.items()}
        self._silver = cache(
            lambda entity: silver_tables[entity].read_batches(batch_ids[entity])
        )
        # Silver is append-only within a revision, so the batch count and revision identify its contents.
        self._states = {
            entity: f"{len(batch_ids[entity])}r{table.revision()}"
            for entity, table in silver_tables.items()
        }

    def state(self, entities: Sequence[Entity] = ENTITIES) -> str:
        """Return a version identifier for the contents of these entities' silver tables."""
        return "-".join(self._states[entity] for entity in entities)

    def _bronze(self, entity: Entity) -> DataFrame:
        return (
            AppendTable(self._warehouse, bronze_spec(entity))
            .read()
            .withColumn(DELIVERY_COLUMN, F.lit(None).cast("int"))
        )

    def valid(self, entity: Entity) -> DataFrame:
        return self._silver(entity)

    def clean(self, entity: Entity) -> DataFrame:
        return self._silver(entity)

    def line_count(self) -> int:
        return self._silver(LINES).count()

    def gold(self, table: GoldTable) -> DataFrame:
        snapshot = SnapshotTable(self._warehouse, table.spec)
        return (
            snapshot.read()
            if snapshot.is_built_from(self.state(table.inputs))
            else super().gold(table)
        )

    def calendar(self) -> DataFrame:
        return self.gold(DIM_DATE)

    def sales(self) -> DataFrame:
        snapshot = SnapshotTable(self._warehouse, WIDE_SALES)
        return (
            snapshot.read() if snapshot.is_built_from(self.state()) else super().sales()
        )


def resolve_in_single_release(warehouse: Warehouse, resolve: Callable[[], T]) -> T:
    """Return the result of calling `resolve` while all star schema tables in the catalog point to the same release.

    A DataFrame stays pinned to the table versions it was resolved against. Retries if a release is published meanwhile.
    """
    journal = releases(warehouse)
    while True:
        release = journal.last()
        for table in STAR_TABLES if release else ():
            SnapshotTable(warehouse, table.spec).register()
        result = resolve()
        if journal.last() == release:
            return result


class PublishedGold(Model):
    """A gold-only model over one star schema release, loaded from the catalog for readers that do not run a refresh."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(self._unavailable)

        def load_catalog_tables() -> dict[str, DataFrame]:
            table_names = releases(warehouse).read() or ()
            return {
                name: warehouse.spark.table(f"{warehouse.namespace('gold')}.{name}")
                for name in table_names
            }

        self._tables = resolve_in_single_release(warehouse, load_catalog_tables)

    @staticmethod
    def _unavailable(entity: Entity) -> DataFrame:
        raise ValueError(
            f"This needs the {entity.label} themselves, which gold does not hold; use a StoredModel"
        )

    def gold(self, table: GoldTable) -> DataFrame:
        if table.spec.name not in self._tables:
            raise ValueError(f"{table.spec.name} has not been published yet")
        return self._tables[table.spec.name]


ModelSource = str | Model


def open_model(spark: SparkSession, source: ModelSource) -> Model:
    """Open a model over a directory of raw tables, or return `source` if it is already a `Model`."""
    return (
        source
        if isinstance(source, Model)
        else Model(RawTables(spark, str(source)).read)
    )
