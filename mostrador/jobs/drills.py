"""Recovery drills: replay real deliveries into a scratch warehouse, inject faults, and report the results.

They verify on a team's own data and storage that the pipeline tolerates restarts, failures and late-arriving records.
"""

from __future__ import annotations

import uuid
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import ENTITIES, LINES, PRODUCTS, Entity
from mostrador.functions.money import TOTAL_AMOUNT_TYPE, net_amount, total
from mostrador.jobs.gold import publish, refresh_gold
from mostrador.jobs.merges import load_deliveries
from mostrador.operators.frames import create_local_df
from mostrador.operators.joins import lookup_join
from mostrador.operators.quality import RuleViolationError, is_valid
from mostrador.operators.scratch import materialize, release
from mostrador.plans.model import Model
from mostrador.plans.tables import FACT, CleanRowsReader, bronze_spec
from mostrador.session import parallel_map, run_concurrently
from mostrador.sources.archive import land_files, read_archive
from mostrador.sources.raw import DELIVERY_COLUMN, RawTables
from mostrador.sources.tables import AppendTable, SnapshotTable
from mostrador.sources.warehouse import Warehouse
from mostrador.streaming.bronze import BronzeTable
from mostrador.streaming.dedup import update_distinct_lines
from mostrador.streaming.replay import replay_deliveries
from mostrador.streaming.silver import SilverTable
from mostrador.streaming.updates import run_update

INJECTED_FAILURE_MESSAGE = "Stopped on purpose by a recovery drill"


class InjectedFailureError(Exception):
    """Raised by a recovery drill to interrupt an update."""


def cut_off_update(bronze: BronzeTable, committed: bool = False) -> None:
    """Run a bronze update that fails after writing its rows but before checkpointing its progress.

    It leaves an orphaned staging directory, as a killed process would. If `committed` is set, the rows are also
    committed to the table.
    """

    def write_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        bronze.table.write(
            batch_df,
            bronze.table.warehouse.root
            / "drafts"
            / f"draft-{uuid.uuid4().hex}"
            / "rows",
        )
        if committed:
            bronze.table.append(batch_df, batch_id)
        raise InjectedFailureError(INJECTED_FAILURE_MESSAGE)

    with suppress(InjectedFailureError):
        run_update(bronze.landed(), bronze.table, write_then_fail)


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived files one delivery at a time, interrupting and restarting the first update twice.

    The failures occur before and then after the commit. A final update with no new files must be a no-op.
    Returns the file and row counts that each delivery added to each bronze table, with rows read via the catalog.
    """
    warehouse = Warehouse.scratch(spark)
    archive_df = read_archive(spark, data_dir).filter(
        F.col("entidad").isin(*(entity.name for entity in ENTITIES))
    )
    file_counts = {
        (name, batch_id): count
        for name, batch_id, count in archive_df.groupBy("entidad", DELIVERY_COLUMN)
        .count()
        .collect()
    }
    batch_ids = sorted({batch_id for _, batch_id in file_counts})

    def update_and_count(entity: Entity) -> int:
        bronze = BronzeTable(warehouse, entity)
        bronze.update()
        return spark.table(bronze.table.name).count()

    report, previous_counts = [], [0] * len(ENTITIES)
    for batch_id in batch_ids:
        land_files(archive_df.filter(F.col(DELIVERY_COLUMN) == batch_id), warehouse)
        if batch_id == batch_ids[0]:
            bronze_tables = [BronzeTable(warehouse, entity) for entity in ENTITIES]
            for committed in (False, True):
                parallel_map(
                    spark, partial(cut_off_update, committed=committed), bronze_tables
                )
        row_counts = parallel_map(spark, update_and_count, ENTITIES)
        report += [
            (
                entity.name,
                batch_id,
                file_counts[entity.name, batch_id],
                row_count - previous_count,
                row_count,
            )
            for entity, previous_count, row_count in zip(
                ENTITIES, previous_counts, row_counts, strict=True
            )
            if (entity.name, batch_id) in file_counts
        ]
        previous_counts = row_counts
    if parallel_map(spark, update_and_count, ENTITIES) != previous_counts:
        raise RuntimeError("An update without new files changed a bronze table")
    return create_local_df(
        spark,
        report,
        "entidad string, lote int, files bigint, rows_added bigint, rows_total bigint",
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order lines, restarting the update for each delivery, and count new and duplicate rows."""
    warehouse = Warehouse.scratch(spark)
    bronze_table = AppendTable(warehouse, bronze_spec(LINES))
    report, previous_count = [], 0
    for batch_id in replay_deliveries(RawTables(spark, data_dir), warehouse, LINES):
        deduplicated_df = update_distinct_lines(warehouse)
        rows_in, row_count = run_concurrently(
            spark, bronze_table.read_batch(batch_id).count, deduplicated_df.count
        )
        report.append(
            (
                batch_id,
                rows_in,
                row_count - previous_count,
                rows_in - (row_count - previous_count),
                row_count,
            )
        )
        previous_count = row_count
    schema = "lote int, rows_in bigint, rows_new bigint, rows_repeated bigint, rows_total bigint"
    return create_local_df(spark, report, schema)


def expect_fail_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the silver order lines after each delivery with recovery disabled, and report each outcome.

    Once a line with a missing foreign key arrives, every update fails and leaves the table unchanged.
    """
    warehouse = Warehouse.scratch(spark)
    silver = SilverTable(warehouse, LINES)
    report = []
    for batch_id in replay_deliveries(RawTables(spark, data_dir), warehouse, LINES):
        try:
            silver.follow_bronze()
            status, failed_rule = "committed", None
        except RuleViolationError as violation:
            status, failed_rule = "failed", violation.rule
        report.append(
            (batch_id, status, failed_rule, spark.table(silver.table.name).count())
        )
    return create_local_df(
        spark, report, "lote int, status string, failed_rule string, silver_rows bigint"
    )


def _read_fact_totals(warehouse: Warehouse) -> tuple:
    """Return the fact table's row count and total sales, read via the catalog as a consumer would."""
    fact_df = warehouse.spark.table(SnapshotTable(warehouse, FACT.spec).name)
    return tuple(fact_df.agg(F.count("*"), total("monto_total")).first())


def _get_line_dependencies(lines_df: DataFrame) -> DataFrame:
    """Return each clean line's order and product IDs, and whether it passes the fact rules once its parents exist."""
    placeholder_keys = dict.fromkeys(
        ("customer_key", "product_key", "date_key"), F.lit(0)
    )
    candidates_df = lines_df.withColumns(
        {**placeholder_keys, "monto_total": net_amount()}
    )
    return candidates_df.select(
        "order_id", "product_id", is_valid(FACT.rules).alias("is_sound")
    )


def _find_lines_missing_from_fact(
    lines_df: DataFrame, fact_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return the rows of `lines_df` that are missing from `fact_df`.

    `lines_df` must come from `_get_line_dependencies`, and the build of `fact_df` must have included those lines.
    A valid line with a known product is in the fact table if and only if its order is, so orders and customers
    do not need to be joined again.
    """
    joined_df = lookup_join(
        lines_df,
        products_df.selectExpr("product_id", "true AS has_product").distinct(),
        "product_id",
        "left",
    )
    joined_df = lookup_join(
        joined_df,
        fact_df.selectExpr("order_id", "true AS has_order").distinct(),
        "order_id",
        "left",
    )
    return joined_df.filter(
        "(is_sound AND has_product AND has_order) IS NOT TRUE"
    ).select(*lines_df.columns)


def late_arrival_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fact table after each delivery, and count the lines still missing from it and those recovered.

    A line whose order, customer or product is missing stays in silver, and is added to the fact table by
    the first refresh after that parent record arrives.
    """
    warehouse = Warehouse.scratch(spark)
    lines_table, products_table = (
        SilverTable(warehouse, entity).table for entity in (LINES, PRODUCTS)
    )

    def update_missing_lines(
        batch_id: int, previous_df: DataFrame, products_df: DataFrame
    ) -> tuple[DataFrame, int, int]:
        # Silver is append-only, so a line never leaves the fact table. Only check new and previously missing lines.
        new_df = _get_line_dependencies(lines_table.read_batch(batch_id)).withColumn(
            "is_new", F.lit(True)
        )
        candidates_df = new_df.unionByName(
            previous_df.withColumn("is_new", F.lit(False))
        )
        missing_df = materialize(
            _find_lines_missing_from_fact(
                candidates_df, SnapshotTable(warehouse, FACT.spec).read(), products_df
            )
        )
        release(previous_df)
        return (
            missing_df,
            *missing_df.selectExpr("count_if(NOT is_new)", "count_if(is_new)").first(),
        )

    load_next = partial(
        next, load_deliveries(RawTables(spark, data_dir), warehouse, *ENTITIES), None
    )
    report, missing_df, previously_missing = (
        [],
        _get_line_dependencies(lines_table.read()),
        0,
    )
    next_batch_id = load_next()
    while (batch_id := next_batch_id) is not None:
        refresh_gold(warehouse, [FACT])
        # These reads are pinned before the next delivery is loaded, so the load can run concurrently with the counts.
        (
            fact_totals,
            silver_count,
            (missing_df, still_missing, newly_missing),
            next_batch_id,
        ) = run_concurrently(
            spark,
            partial(_read_fact_totals, warehouse),
            lines_table.read().count,
            partial(update_missing_lines, batch_id, missing_df, products_table.read()),
            load_next,
        )
        report.append(
            (
                batch_id,
                silver_count,
                *fact_totals,
                still_missing + newly_missing,
                previously_missing - still_missing,
            )
        )
        previously_missing = still_missing + newly_missing
    release(missing_df)
    schema = (
        f"lote int, silver_lines bigint, fact_rows bigint, ventas {TOTAL_AMOUNT_TYPE}, "
        "lines_out bigint, lines_recovered bigint"
    )
    return create_local_df(spark, report, schema)


def simulate_publish_failure(warehouse: Warehouse, model: Model) -> None:
    """Start publishing the fact table and inject a failure into the last write task."""

    def build_failing_candidates(read_clean: CleanRowsReader) -> DataFrame:
        failing_df = warehouse.spark.range(1, numPartitions=1).select(
            F.raise_error(INJECTED_FAILURE_MESSAGE).cast("bigint").alias("customer_key")
        )
        return FACT.candidates(read_clean).unionByName(
            failing_df, allowMissingColumns=True
        )

    try:
        publish(warehouse, model, [replace(FACT, candidates=build_failing_candidates)])
    except SparkRuntimeException as error:
        if INJECTED_FAILURE_MESSAGE not in str(error):
            raise
    else:
        raise RuntimeError("The drill did not manage to make the write fail")


def gold_safe_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table without the last delivery, fail a refresh mid-write, then retry it.

    Returns the row count and total sales visible to readers after each of the three stages.
    """
    warehouse = Warehouse.scratch(spark)
    raw = RawTables(spark, data_dir)
    last_batch_id = max(raw.deliveries(), default=0)
    publish(
        warehouse,
        Model(
            lambda entity: raw.read(entity).filter(
                F.col(DELIVERY_COLUMN) < last_batch_id
            )
        ),
        [FACT],
    )
    totals_before = _read_fact_totals(warehouse)
    simulate_publish_failure(warehouse, Model(raw.read))
    totals_after_failure = _read_fact_totals(warehouse)
    publish(warehouse, Model(raw.read), [FACT])
    report = [
        ("before", *totals_before),
        ("after_failure", *totals_after_failure),
        ("after_retry", *_read_fact_totals(warehouse)),
    ]
    return create_local_df(
        spark, report, f"moment string, fact_rows bigint, ventas {TOTAL_AMOUNT_TYPE}"
    )
