"""Backfill a loaded warehouse after its data quality rules change."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import CHANNELS, ENTITIES, ORDERS, Entity
from mostrador.functions.money import TOTAL_AMOUNT_TYPE, total
from mostrador.functions.predicates import is_one_of
from mostrador.jobs.gold import refresh_gold
from mostrador.jobs.refresh import update_silver
from mostrador.operators.frames import create_local_df
from mostrador.operators.quality import Rule, Severity
from mostrador.operators.versions import CHANGE_COLUMN
from mostrador.plans.tables import FACT, STAR_TABLES, silver_spec
from mostrador.session import parallel_map
from mostrador.sources.raw import RawTables
from mostrador.sources.tables import AppendTable, SnapshotTable
from mostrador.sources.warehouse import Warehouse
from mostrador.streaming.replay import replay_deliveries
from mostrador.streaming.silver import OnViolation, SilverTable

# Downgrade the order status rule to a warning, and drop orders without a known sales channel.
CHANNEL_RULES = (
    *(
        (
            replace(rule, severity=Severity.WARN)
            if rule.name == "estado_pedido_permitido"
            else rule
        )
        for rule in ORDERS.rules
    ),
    Rule("canal_venta_permitido", is_one_of("canal_venta", CHANNELS), Severity.DROP),
)


def backfill(
    warehouse: Warehouse,
    entity: Entity,
    rules: Sequence[Rule],
    on_violation: OnViolation = OnViolation.STOP,
) -> None:
    """Rebuild one silver table from bronze with new `rules`, and publish the downstream gold tables.

    Bronze, the other tables and all checkpoints are unchanged. The rules are persisted, so later incremental updates
    use them, and the next merge reprocesses this table from the start. To complete an interrupted backfill, rerun
    it or run the next refresh. The live views still use the rules declared on the entities.
    """
    SilverTable(warehouse, entity).change_rules(rules, on_violation)
    refresh_gold(warehouse)


def rule_change_backfill(
    spark: SparkSession,
    data_dir: str,
    entity: Entity = ORDERS,
    rules: Sequence[Rule] = CHANNEL_RULES,
) -> DataFrame:
    """Load all but the last delivery, backfill one table with new rules, then load the last delivery.

    Returns each silver and gold table's row count, rows added and rows removed after each of the three stages,
    along with total sales for the fact table.
    """
    warehouse = Warehouse.scratch(spark)
    raw = RawTables(spark, data_dir)
    tables = [
        *(
            AppendTable(warehouse, silver_spec(source_entity))
            for source_entity in ENTITIES
        ),
        *(SnapshotTable(warehouse, table.spec) for table in STAR_TABLES),
    ]
    last_folders = {table: table.folders() for table in tables}

    def collect_table_stats(stage: str, table: AppendTable | SnapshotTable) -> tuple:
        previous_folders, last_folders[table] = last_folders[table], table.folders()
        sales = total("monto_total") if table.spec is FACT.spec else F.lit(None)
        row_count, sales = table.read().agg(F.count("*"), sales).first()
        change_aggs = (
            F.coalesce(
                F.sum(F.greatest(sign * F.col(CHANGE_COLUMN), F.lit(0))), F.lit(0)
            )
            for sign in (1, -1)
        )
        return (
            stage,
            table.spec.name,
            row_count,
            *table.changes_since(previous_folders).agg(*change_aggs).first(),
            sales,
        )

    def process_deliveries(max_deliveries: int | None) -> None:
        list(islice(replay, max_deliveries))
        update_silver(warehouse, OnViolation.RECOVER)
        refresh_gold(warehouse)

    replay = replay_deliveries(raw, warehouse, *ENTITIES)
    report = []
    stages = {
        "loaded": lambda: process_deliveries(len(raw.deliveries()[:-1])),
        "backfilled": lambda: backfill(warehouse, entity, rules, OnViolation.RECOVER),
        "resumed": lambda: process_deliveries(None),
    }
    for stage, run_stage in stages.items():
        run_stage()
        report += parallel_map(
            spark, lambda table, stage=stage: collect_table_stats(stage, table), tables
        )
    schema = f"moment string, dataset string, row_count bigint, rows_gained bigint, rows_lost bigint, ventas {TOTAL_AMOUNT_TYPE}"
    return create_local_df(spark, report, schema)
