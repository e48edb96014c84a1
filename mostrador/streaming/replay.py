"""Replay historical data into bronze one delivery at a time, so that streams see the original arrival order."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.entities import Entity
from mostrador.plans.tables import bronze_spec
from mostrador.session import parallel_map
from mostrador.sources.raw import DELIVERY_COLUMN, RawTables
from mostrador.sources.storage import Location
from mostrador.sources.tables import AppendTable
from mostrador.sources.warehouse import Warehouse

# Each delivery is written by only a few tasks. Small row groups let all cores read those files in parallel.
SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": "50000"}


def claim_replay_table(
    warehouse: Warehouse, entity: Entity, writer: str
) -> AppendTable:
    """Claim an entity's bronze table for one replay mode and return it. Raise if it has a different writer."""
    table = AppendTable(warehouse, bronze_spec(entity))
    if table.checkpoint.exists():
        raise ValueError(
            f"{table.name} is fed by a stream of files, so {writer} cannot write to it"
        )
    table.claim(writer)
    return table


@contextmanager
def split_deliveries(
    warehouse: Warehouse, history: Mapping[Entity, DataFrame]
) -> Iterator[dict[int, dict[Entity, Location]]]:
    """Partition each entity's rows by delivery in one pass, and yield the staging folders by ascending delivery id."""
    with warehouse.draft() as staging_dir:

        def write_partitions(entity: Entity) -> set[int]:
            folder = staging_dir / entity.name
            history[entity].write.options(**SMALL_ROW_GROUPS).partitionBy(
                DELIVERY_COLUMN
            ).parquet(str(folder))
            return {
                int(name.partition("=")[2]) for name in folder.names() if "=" in name
            }

        delivery_ids = sorted(
            set().union(*parallel_map(warehouse.spark, write_partitions, history))
        )
        yield {
            n: {
                entity: staging_dir / entity.name / f"{DELIVERY_COLUMN}={n}"
                for entity in history
            }
            for n in delivery_ids
        }


def _require_unchanged(
    table: AppendTable, stored_df: DataFrame, source_df: DataFrame
) -> None:
    """Raise if the source rows treated as already replayed differ from the stored rows, since continuing would lose data."""
    checksum_exprs = (
        F.count("*"),
        F.sum(F.xxhash64(*table.spec.columns).cast("decimal(38,0)")),
    )
    if stored_df.agg(*checksum_exprs).first() != source_df.agg(*checksum_exprs).first():
        raise ValueError(
            f"{table.name} holds an earlier replay of other rows; replay into an empty warehouse"
        )


def replay_deliveries(
    raw_tables: RawTables, warehouse: Warehouse, *entities: Entity
) -> Iterator[int]:
    """Append deliveries to the entities' bronze tables in ascending order, yielding each delivery id.

    Deliveries committed by an earlier replay are not appended again, and must not have changed since.
    """
    tables = {
        entity: claim_replay_table(warehouse, entity, "a replay of deliveries")
        for entity in entities
    }
    for entity, table in tables.items():
        if committed_ids := table.numbers():
            _require_unchanged(
                table,
                table.read(),
                raw_tables.read(entity).filter(
                    F.col(DELIVERY_COLUMN).isin(committed_ids)
                ),
            )
    with split_deliveries(
        warehouse, {entity: raw_tables.read(entity) for entity in entities}
    ) as deliveries:
        for delivery_id, folders in deliveries.items():
            for entity, table in tables.items():
                table.commit(folders[entity], delivery_id)
            yield delivery_id


def replay_by_load_time(
    raw_tables: RawTables, warehouse: Warehouse, entity: Entity, span_days: int
) -> Iterator[None]:
    """Append an entity's rows to bronze in fixed windows of `_ingested_at`, yielding after each window.

    A later call resumes after the latest ingestion time in bronze. It yields once before appending, in case a
    downstream consumer was stopped before it had caught up.
    """
    table = claim_replay_table(warehouse, entity, "a replay by load time")
    source_df = raw_tables.read(entity)
    ingested_micros = F.unix_micros("_ingested_at")
    if table.numbers():
        high_water_mark = table.read().agg(F.max(ingested_micros)).first()[0]
        _require_unchanged(
            table, table.read(), source_df.filter(ingested_micros <= high_water_mark)
        )
        source_df = source_df.filter(ingested_micros > high_water_mark)
        yield
    window_id = F.floor(F.unix_date(F.to_date("_ingested_at")) / span_days)
    with split_deliveries(
        warehouse, {entity: source_df.withColumn(DELIVERY_COLUMN, window_id)}
    ) as windows:
        for folders in windows.values():
            table.commit(folders[entity], table.next_number())
            yield
