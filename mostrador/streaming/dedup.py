"""Streaming deduplication of order lines, without data quality rules."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import LINES
from mostrador.functions.text import sql_string
from mostrador.plans.tables import dedup_state_spec
from mostrador.session import SHUFFLE_PARTITIONS, expected_cores
from mostrador.sources.raw import RawTables
from mostrador.sources.tables import AppendTable, TableSpec, to_ddl
from mostrador.sources.warehouse import Warehouse
from mostrador.streaming.incremental import append_new_rows
from mostrador.streaming.replay import replay_by_load_time
from mostrador.streaming.subscriptions import subscribe_to_bronze
from mostrador.streaming.updates import run_update, start_update

DISTINCT_LINES = dedup_state_spec(
    LINES, "lineas_distintas", "Every distinct typed order line, once"
)
BOUNDED_DEDUP_LINES = TableSpec(
    "live",
    "lineas_sin_repeticion_reciente",
    "Order lines without the repeats that followed soon",
    LINES.fields,
)

DEDUP_WATERMARK_DELAY = "30 days"
STATE_STORES_PER_CORE, MIN_STATE_STORES = 2, 32

# Keep state on executor disk instead of the heap, and checkpoint only the changelog.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Evict expired state during the next update instead of running an empty micro-batch after each one.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def update_distinct_lines(warehouse: Warehouse) -> DataFrame:
    """Append new bronze order lines, deduplicated against the full history, and return the table."""
    table = AppendTable(warehouse, DISTINCT_LINES)
    with subscribe_to_bronze(warehouse, LINES, table.spec) as raw_stream:
        run_update(
            LINES.typed(raw_stream),
            table,
            lambda batch_df, batch_id: append_new_rows(table, batch_df, batch_id),
        )
    return table.read()


def deduplicate_within_watermark(
    stream: DataFrame, time: str, watermark_delay: str
) -> DataFrame:
    """Drop duplicates that arrive within `watermark_delay`, comparing all columns except `time`.

    State is evicted as the watermark advances, so `time` must increase from one batch to the next.
    Spark shuffles all duplicates of a row to the task that holds its state. To limit skew, each Arrow batch is
    deduplicated before the shuffle, which reduces a hot key to one row per few thousand.
    """
    dedup_columns = [name for name in stream.columns if name != time]

    # Nested and self-contained so that executors can run it without this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            earliest = (
                pa.table(batch)
                .group_by(dedup_columns, use_threads=False)
                .aggregate([(time, "min")])
            )
            yield from earliest.rename_columns({f"{time}_min": time}).select(
                batch.schema.names
            ).to_batches()

    prededuped_df = stream.mapInArrow(deduplicate_batches, stream.schema)
    return (
        prededuped_df.withWatermark(time, watermark_delay)
        .dropDuplicatesWithinWatermark(dedup_columns)
        .drop(time)
    )


def _ensure_bounded_dedup_table(warehouse: Warehouse) -> str:
    """Create the target table for Spark's built-in file sink if it is missing, and return its name."""
    spec = BOUNDED_DEDUP_LINES
    name = f"{warehouse.namespace(spec.layer)}.{spec.name}"
    folder = warehouse.root / spec.layer / spec.name
    folder.create_folder()
    warehouse.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(spec.columns)}) USING parquet "
        f"COMMENT {sql_string(spec.comment)} LOCATION {sql_string(str(folder))}"
    )
    return name


def _state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions for a new stream. The checkpoint then fixes this number.

    Streaming partitions are never coalesced, and each task reports a metric for every partition, so traffic to the
    driver grows quadratically. The count therefore scales with the cores rather than the batch shuffle partitions.
    """
    max_partitions = max(
        STATE_STORES_PER_CORE * expected_cores(spark), MIN_STATE_STORES
    )
    return min(int(spark.conf.get(SHUFFLE_PARTITIONS)), max_partitions)


def update_recently_distinct_lines(warehouse: Warehouse) -> None:
    """Append new bronze order lines, deduplicated within a 30-day watermark on ingestion time."""
    table_name = _ensure_bounded_dedup_table(warehouse)
    checkpoint = warehouse.checkpoint(
        BOUNDED_DEDUP_LINES.layer, BOUNDED_DEDUP_LINES.name
    )
    settings = {
        **ROCKSDB_STATE_CONF,
        SHUFFLE_PARTITIONS: str(_state_partition_count(warehouse.spark)),
    }
    with subscribe_to_bronze(warehouse, LINES, BOUNDED_DEDUP_LINES) as raw_stream:
        lines_df = deduplicate_within_watermark(
            LINES.typed(raw_stream, "_ingested_at"),
            "_ingested_at",
            DEDUP_WATERMARK_DELAY,
        )
        query = start_update(
            lines_df,
            checkpoint,
            lambda writer: writer.toTable(table_name, "parquet"),
            settings,
        )
        query.awaitTermination()
    warehouse.spark.catalog.refreshTable(table_name)


def stream_dedup_bounded(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    span_days: int = 180,
) -> DataFrame:
    """Deduplicate order lines within a 30-day watermark and count how many times each row was emitted.

    A duplicate that arrives later than that may be emitted again, which is the trade-off for bounded state.
    History is replayed in windows of `span_days`, and a later call processes the rows ingested since.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    for _ in replay_by_load_time(
        RawTables(spark, data_dir), warehouse, LINES, span_days
    ):
        update_recently_distinct_lines(warehouse)
    emitted_df = spark.table(_ensure_bounded_dedup_table(warehouse))
    return emitted_df.groupBy(*LINES.fields).agg(F.count("*").alias("emitted"))
