"""Measure update costs to verify that a daily incremental load is cheap relative to the historical load."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import ENTITIES, LINES, ORDERS, Entity
from mostrador.functions.money import TOTAL_AMOUNT_TYPE
from mostrador.jobs.gold import refresh_gold
from mostrador.jobs.merges import (
    MERGED_FACT,
    load_delivery,
    merge_sales,
    merged_changes,
)
from mostrador.jobs.refresh import table_sizes, update_silver
from mostrador.operators.frames import create_local_df
from mostrador.operators.metering import Cost, measure
from mostrador.plans.tables import bronze_spec
from mostrador.session import parallel_map
from mostrador.sources.raw import DELIVERY_COLUMN, RawTables
from mostrador.sources.storage import Location
from mostrador.sources.tables import AppendTable, MergeTable, TableSpec, to_ddl
from mostrador.sources.warehouse import Warehouse
from mostrador.streaming.replay import claim_replay_table, split_deliveries
from mostrador.streaming.silver import OnViolation

UPDATE_COSTS = TableSpec(
    "quality",
    "update_costs",
    "Per delivery and layer: how long the update took, and the rows that its tasks read and wrote",
    {
        "delivery": "string",
        "layer": "string",
        "seconds": "double",
        "rows_read": "bigint",
        "rows_written": "bigint",
    },
)

# The raw rows of one delivery, keyed by entity. Entities without rows are omitted.
Delivery = Mapping[Entity, DataFrame]


def _store_costs(
    warehouse: Warehouse, delivery: str, batch_id: int, costs: Mapping[str, Cost]
) -> None:
    rows = [(delivery, layer, *cost) for layer, cost in costs.items()]
    AppendTable(warehouse, UPDATE_COSTS).append(
        create_local_df(warehouse.spark, rows, to_ddl(UPDATE_COSTS.columns)), batch_id
    )


def _split_deliveries_around_day(
    raw: RawTables, warehouse: Warehouse, copy_history: bool = True
) -> Iterator[tuple[str, int, Delivery]]:
    """Yield the name, batch ID and DataFrames of three deliveries: the `history`, one typical `day`, and the `rest`.

    The day is the latest ingestion date with both order lines and orders placed on that date. Each delivery is first
    written to its own files, like a real one, so reading it does not scan the others. The history makes up most of
    the raw data, so `copy_history` costs far more than it saves if the caller reads it only once.
    """
    ingest_date = F.to_date("_ingested_at")
    same_day_orders_df = ORDERS.typed(raw.read(ORDERS), "_ingested_at").filter(
        F.col("fecha_pedido") == ingest_date
    )
    order_days_df, line_days_df = (
        df.select(ingest_date.alias("day")).distinct()
        for df in (same_day_orders_df, raw.read(LINES))
    )
    split_date = F.lit(
        order_days_df.join(line_days_df, "day").agg(F.max("day")).first()[0]
    ).cast("date")
    batch_id_col = (
        F.when(ingest_date == split_date, 1)
        .when(ingest_date > split_date, 2)
        .otherwise(0)
    )

    def read_delivery(entity: Entity, folder: Location) -> DataFrame:
        return raw.spark.read.schema(to_ddl(bronze_spec(entity).columns)).parquet(
            str(folder)
        )

    delivery_names = dict(enumerate(("history", "day", "rest")))
    raw_dfs = {
        entity: raw.read(entity).withColumn(DELIVERY_COLUMN, batch_id_col)
        for entity in ENTITIES
    }
    if not copy_history:
        history_dfs = {
            entity: df.filter(F.col(DELIVERY_COLUMN) == 0).drop(DELIVERY_COLUMN)
            for entity, df in raw_dfs.items()
        }
        has_rows = parallel_map(
            raw.spark, lambda df: not df.isEmpty(), history_dfs.values()
        )
        yield delivery_names.pop(0), 0, dict(compress(history_dfs.items(), has_rows))
        raw_dfs = {
            entity: df.filter(F.col("_ingested_at") >= split_date)
            for entity, df in raw_dfs.items()
        }
    with split_deliveries(warehouse, raw_dfs) as deliveries:
        for batch_id, name in delivery_names.items():
            folders = deliveries.get(batch_id, {}).items()
            yield name, batch_id, {
                entity: read_delivery(entity, folder)
                for entity, folder in folders
                if folder.exists()
            }


def measured_update(
    warehouse: Warehouse, delivery: str, batch_id: int, raw_dfs: Delivery
) -> dict[str, Cost]:
    """Process a delivery through all layers as `batch_id`, and record each layer's cost in `quality.update_costs`."""
    spark = warehouse.spark
    bronze_tables = {
        entity: claim_replay_table(warehouse, entity, "measured deliveries")
        for entity in ENTITIES
    }
    steps = {
        "bronze": lambda: parallel_map(
            spark,
            lambda entity: bronze_tables[entity].append(raw_dfs[entity], batch_id),
            raw_dfs,
        ),
        "silver": lambda: update_silver(warehouse, OnViolation.RECOVER),
        "gold": lambda: refresh_gold(warehouse),
    }
    costs = {layer: measure(spark, step) for layer, step in steps.items()}
    _store_costs(warehouse, delivery, batch_id, costs)
    return costs


def refresh_small_delivery(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the history, one typical day, then the rest, and report how each update changed the twelve tables.

    Each layer's task read and write metrics are recorded in `quality.update_costs`. The warehouse should be empty.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    report, previous_counts = [], {}
    for delivery, batch_id, raw_dfs in _split_deliveries_around_day(
        RawTables(spark, data_dir), warehouse, copy_history=False
    ):
        measured_update(warehouse, delivery, batch_id, raw_dfs)
        for _, dataset, row_count, sales in table_sizes(warehouse).collect():
            report.append(
                (
                    delivery,
                    dataset,
                    row_count,
                    row_count - previous_counts.get(dataset, 0),
                    sales,
                )
            )
            previous_counts[dataset] = row_count
    schema = f"delivery string, dataset string, row_count bigint, rows_added bigint, ventas {TOTAL_AMOUNT_TYPE}"
    return create_local_df(spark, report, schema)


def merge_and_record_costs(
    warehouse: Warehouse, delivery: str, batch_id: int, raw_dfs: Delivery
) -> dict[str, Cost]:
    """Load a delivery into silver as `batch_id`, merge it into the line-grain fact table, and record each step's cost.

    The first delivery makes up most of the fact table, so it is then compacted into the layout used by later merges.
    """
    costs = {
        "silver": measure(
            warehouse.spark, partial(load_delivery, warehouse, raw_dfs, batch_id)
        ),
        "merge": measure(warehouse.spark, partial(merge_sales, warehouse, batch_id)),
    }
    if (fact_table := MergeTable(warehouse, MERGED_FACT)).changes.numbers() == [
        batch_id
    ]:
        costs["compaction"] = measure(warehouse.spark, fact_table.compact)
    _store_costs(warehouse, delivery, batch_id, costs)
    return costs


def merge_small_delivery(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the history, one typical day, then the rest into the line-grain fact table, and report each merge.

    `rows_scanned` counts the rows that tasks read from the delivery and from all stored and intermediate tables.
    The warehouse should be empty or contain only this job's earlier merges, which are skipped.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    fact_table = MergeTable(warehouse, MERGED_FACT)
    report, rows_total, sales_total = [], 0, 0
    for delivery, batch_id, raw_dfs in _split_deliveries_around_day(
        RawTables(spark, data_dir), warehouse
    ):
        merge_and_record_costs(warehouse, delivery, batch_id, raw_dfs)
        rows_scanned = (
            AppendTable(warehouse, UPDATE_COSTS)
            .read_batch(batch_id)
            .agg(F.sum("rows_read"))
            .first()[0]
        )
        inserted, updated, deleted, sales_delta = merged_changes(fact_table, batch_id)
        rows_total += inserted - deleted
        sales_total += sales_delta
        rows_in = sum(parallel_map(spark, lambda df: df.count(), raw_dfs.values()))
        report.append(
            (
                delivery,
                rows_in,
                inserted,
                updated,
                deleted,
                rows_total,
                sales_total,
                rows_scanned,
            )
        )
    schema = (
        "delivery string, rows_in bigint, inserted bigint, updated bigint, deleted bigint, rows_total bigint, "
        f"ventas {TOTAL_AMOUNT_TYPE}, rows_scanned bigint"
    )
    return create_local_df(spark, report, schema)
