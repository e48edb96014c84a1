"""Gold layer: recompute tables from the clean rows and publish them to readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mostrador.operators.quality import RuleCounter, enforce_rules, naming_violations
from mostrador.plans.model import Model, ModelSource, StoredModel, open_model
from mostrador.plans.tables import (
    CURRENT_FACT,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT,
    STAR_TABLES,
    WIDE_SALES,
    GoldTable,
)
from mostrador.session import parallel_map
from mostrador.sources.tables import SnapshotTable, store, publish_versions
from mostrador.sources.update_log import UpdateLog
from mostrador.sources.warehouse import Warehouse


def publish(
    warehouse: Warehouse, model: Model, tables: Sequence[GoldTable] = STAR_TABLES
) -> None:
    """Recompute the tables, enforce their quality rules, publish the new versions and record the rule counts.

    All tables are written first and then published atomically. After a failure at any point, readers see either
    all old or all new versions, with the matching rule counts.
    """
    snapshots = {table: SnapshotTable(warehouse, table.spec) for table in tables}
    update_log = UpdateLog(warehouse)
    with warehouse.draft() as staging_dir:

        def stage_table(table: GoldTable) -> dict:
            counter = RuleCounter(table.rules)
            valid_df = enforce_rules(
                counter.watch(table.candidates(model.clean)), table.rules
            )
            with naming_violations():
                snapshots[table].write(valid_df, staging_dir / table.spec.name)
            return counter.counts()

        rule_counts = parallel_map(warehouse.spark, stage_table, tables)
        versions = {
            snapshots[table]: snapshots[table].add_version(
                staging_dir / table.spec.name
            )
            for table in tables
        }
    for (table, version), table_counts in zip(
        versions.items(), rule_counts, strict=True
    ):
        update_log.record(table.spec, version, table_counts)
    publish_versions(versions)


def refresh_gold(
    warehouse: Warehouse, tables: Sequence[GoldTable] = STAR_TABLES, force: bool = False
) -> None:
    """Publish the star schema tables whose silver inputs have changed since they were last built."""
    model = StoredModel(warehouse)
    snapshots = {table: SnapshotTable(warehouse, table.spec) for table in tables}
    if stale_tables := [
        table
        for table in tables
        if force or not snapshots[table].is_built_from(model.state(table.inputs))
    ]:
        publish(warehouse, model, stale_tables)
        for table in stale_tables:
            snapshots[table].mark_built_from(model.state(table.inputs))


def refresh_wide_sales(warehouse: Warehouse) -> None:
    """Materialize the wide sales table from silver if it is stale, so reports can scan it instead of joining."""
    model = StoredModel(warehouse)
    table = SnapshotTable(warehouse, WIDE_SALES)
    if not table.is_built_from(model.state()):
        table.replace(model.sales())
        table.mark_built_from(model.state())


def _publish_table(
    spark: SparkSession,
    source: ModelSource,
    warehouse: Warehouse | None,
    table: GoldTable,
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark)
    publish(warehouse, open_model(spark, source), [table])
    return SnapshotTable(warehouse, table.spec).read()


def dim_customer(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish `gold.dim_cliente`: one row per clean version of a customer, keyed by the customer's id."""
    return _publish_table(spark, source, warehouse, DIM_CUSTOMER)


def dim_product(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish `gold.dim_producto`: one row per clean version of a product, with its list price."""
    return _publish_table(spark, source, warehouse, DIM_PRODUCT)


def dim_date(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish `gold.dim_fecha`: one row per day from the earliest to the latest clean order date."""
    return _publish_table(spark, source, warehouse, DIM_DATE)


def fact_sales(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish `gold.fact_ventas`. Lines without a parent, a date or an amount are counted, then dropped."""
    return _publish_table(spark, source, warehouse, FACT)


def gold_rule_metrics(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the star schema and return the passed and failed row counts recorded for each rule."""
    warehouse = warehouse or Warehouse.scratch(spark)
    publish(warehouse, open_model(spark, source))
    return UpdateLog(warehouse).rule_counts("gold")


def fact_sales_current(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a fact table from current record versions only, so resent records do not inflate sales."""
    return store(open_model(spark, source).sales(), CURRENT_FACT, warehouse)


def sales_wide_export(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a denormalized sales table partitioned by year and month, for tools that cannot join.

    The returned DataFrame omits the three columns stored only for this library's own reports.
    """
    exported_df = store(open_model(spark, source).sales(), WIDE_SALES, warehouse)
    return exported_df.drop("date_key", "precio_unitario", "descuento")
