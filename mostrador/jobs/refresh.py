"""Full warehouse refresh: load landed files or raw tables through silver into the star schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import ENTITIES, LINES, Entity
from mostrador.functions.money import TOTAL_AMOUNT_TYPE, total
from mostrador.jobs.gold import refresh_gold
from mostrador.operators.frames import union_all
from mostrador.operators.joins import salted_anti_join
from mostrador.operators.quality import Severity, violates_rules
from mostrador.operators.scratch import materialize
from mostrador.plans.tables import FACT, STAR_TABLES, bronze_spec, silver_spec
from mostrador.session import parallel_map
from mostrador.sources.archive import land_files, read_archive
from mostrador.sources.raw import DELIVERY_COLUMN, RawTables, list_delivery_numbers
from mostrador.sources.tables import AppendTable, SnapshotTable
from mostrador.sources.update_log import UpdateLog
from mostrador.sources.warehouse import Warehouse
from mostrador.streaming.bronze import BronzeTable
from mostrador.streaming.silver import OnViolation, SilverTable


def ingest(
    warehouse: Warehouse,
    on_violation: OnViolation = OnViolation.STOP,
    strict_types: bool = False,
) -> None:
    """Incrementally load newly landed files into bronze and silver, setting up the warehouse if needed."""

    def ingest_entity(entity: Entity) -> None:
        BronzeTable(warehouse, entity).update()
        SilverTable(warehouse, entity, strict_types).follow_bronze(on_violation)

    warehouse.set_up()
    parallel_map(warehouse.spark, ingest_entity, ENTITIES)


def refresh(
    warehouse: Warehouse,
    on_violation: OnViolation = OnViolation.STOP,
    strict_types: bool = False,
    force_gold: bool = False,
) -> None:
    """Process the files that landed since the last refresh through bronze, silver and gold.

    The refresh is idempotent: it is a no-op without new files, and it resumes after a crash.
    Gold is only replaced once every silver update has succeeded. Set `force_gold` to recompute gold
    even when silver is unchanged, which is required after a change to the gold definitions.
    """
    ingest(warehouse, on_violation, strict_types)
    refresh_gold(warehouse, force=force_gold)


def update_silver(
    warehouse: Warehouse,
    on_violation: OnViolation,
    raw_stream: Callable[[Entity], DataFrame] | None = None,
) -> None:
    """Update the four silver tables in parallel, from `raw_stream` if given and otherwise from bronze."""
    tables = {entity: SilverTable(warehouse, entity) for entity in ENTITIES}

    def update_entity(entity: Entity) -> None:
        if raw_stream:
            tables[entity].update(raw_stream(entity), on_violation)
        else:
            tables[entity].follow_bronze(on_violation)

    parallel_map(warehouse.spark, update_entity, ENTITIES)


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each bronze, silver and gold table, plus total sales for the fact table."""
    tables = [
        *(
            AppendTable(warehouse, spec(entity))
            for spec in (bronze_spec, silver_spec)
            for entity in ENTITIES
        ),
        *(SnapshotTable(warehouse, table.spec) for table in STAR_TABLES),
    ]
    return union_all(
        table.read().agg(
            F.lit(table.spec.layer).alias("layer"),
            F.lit(table.spec.name).alias("dataset"),
            F.count("*").alias("row_count"),
            (
                total("monto_total")
                if table.spec is FACT.spec
                else F.lit(None).cast(TOTAL_AMOUNT_TYPE)
            ).alias("ventas"),
        )
        for table in tables
    )


def landing_to_star_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land all archived files, refresh the warehouse, and return the row counts of its twelve tables."""
    warehouse = warehouse or Warehouse.scratch(spark)
    land_files(read_archive(spark, data_dir), warehouse)
    refresh(warehouse, OnViolation.RECOVER)
    return table_sizes(warehouse)


def incremental_file_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the archived files one delivery at a time, refresh after each, and return the final fact table.

    Refreshes share state only through storage. The final refresh runs with no new files.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    archive_df = read_archive(spark, data_dir)
    for delivery_number in list_delivery_numbers(archive_df):
        land_files(
            archive_df.filter(F.col(DELIVERY_COLUMN) == delivery_number), warehouse
        )
        refresh(warehouse, OnViolation.RECOVER)
    refresh(warehouse)
    return SnapshotTable(warehouse, FACT.spec).read()


def star_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh silver and gold from the raw tables, and return the logged row counts for the eight tables."""
    warehouse = warehouse or Warehouse.scratch(spark)
    update_silver(
        warehouse, OnViolation.RECOVER, RawTables(spark, data_dir).read_stream
    )
    refresh_gold(warehouse)
    return UpdateLog(warehouse).row_counts()


def silver_rule_metrics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update silver without aborting on violations, and return the logged pass and fail counts per quality rule."""
    warehouse = warehouse or Warehouse.scratch(spark)
    update_silver(
        warehouse, OnViolation.SET_ASIDE, RawTables(spark, data_dir).read_stream
    )
    return UpdateLog(warehouse).rule_counts("silver")


def rebuild_without_bad_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild silver and gold without the files that violate a FAIL rule, and return daily fact totals.

    The entire file is excluded, since its other lines come from the same faulty export. The raw tables are
    not modified. The target must be an empty warehouse, so the old one can serve queries during the rebuild.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if any(
        AppendTable(warehouse, silver_spec(entity)).numbers() for entity in ENTITIES
    ):
        raise ValueError(
            f"A rebuild needs an empty warehouse, but {warehouse.root} already has silver rows"
        )
    raw = RawTables(spark, data_dir)
    invalid_df = LINES.typed(raw.read(LINES), "_source_file").filter(
        violates_rules(LINES.rules, Severity.FAIL)
    )
    bad_files_df = materialize(invalid_df.select("_source_file").distinct())

    def exclude_bad_files(lines_df: DataFrame) -> DataFrame:
        # Materialize so Spark cannot push the FAIL rule check below the join and evaluate it on excluded lines.
        return materialize(
            salted_anti_join(
                lines_df.select(*LINES.fields, "_source_file"), bad_files_df
            )
        )

    silver = {entity: SilverTable(warehouse, entity) for entity in ENTITIES}
    filters = {LINES: exclude_bad_files}
    parallel_map(
        spark,
        lambda entity: silver[entity].update(
            raw.read_stream(entity), admit=filters.get(entity)
        ),
        ENTITIES,
    )
    refresh_gold(warehouse)
    fact_df = SnapshotTable(warehouse, FACT.spec).read()
    return fact_df.groupBy("date_key").agg(
        F.count("*").alias("fact_rows"), total("monto_total").alias("ventas")
    )
