"""What a fixed delivery reads stays level when the history grows tenfold. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from mostrador.entities import CUSTOMERS, LINES, ORDERS, PRODUCTS, Entity
from mostrador.jobs.costs import UPDATE_COSTS, merge_small_delivery
from mostrador.operators.pruning import MAX_LISTED_KEYS, KeySet
from mostrador.operators.scratch import materialize
from mostrador.sources.tables import AppendTable
from mostrador.streaming.dedup import DISTINCT_LINES
from mostrador.streaming.incremental import append_new_rows
from tests.compare import collect_sorted_rows
from tests.shop import customer, line, order, product, write_tables

HISTORY_SIZES = (20_000, 200_000)
NEW_ROWS, REPEATS = 200, 12


def records(
    spark: SparkSession, entity: Entity, id_range: range, key_expr: str = "id"
) -> DataFrame:
    """Generate raw rows exported 30 minutes apart; every tenth row has a null audit timestamp."""
    entity_exprs = {
        CUSTOMERS: {"segmento": "'Retail'"},
        PRODUCTS: {"precio_unitario": "1", "stock_actual": "5"},
        ORDERS: {
            "customer_id": key_expr,
            "fecha_pedido": "date(exported)",
            "estado_pedido": "'completado'",
        },
        LINES: {
            "order_id": key_expr,
            "product_id": key_expr,
            "cantidad": "1",
            "precio_unitario": "1",
            "descuento": "0",
        },
    }
    column_exprs = (
        dict.fromkeys(entity.fields, "NULL")
        | {entity.key: key_expr}
        | entity_exprs[entity]
    )
    column_exprs |= {
        "audit_timestamp": "if(id % 10 = 0, NULL, exported)",
        "_source_file": "''",
        "_ingested_at": "exported",
    }
    df = spark.range(id_range.start, id_range.stop).selectExpr(
        "id", "timestamp_seconds(1e9 + 1800 * id) AS exported"
    )
    return df.selectExpr(
        *(f"string({expr}) AS {name}" for name, expr in column_exprs.items())
    )


@pytest.mark.parametrize("keyless_every", [3, 1000])
def test_deduplicates_above_key_list_limit_across_periods_and_with_null_keys(
    spark, warehouse, keyless_every
):
    key_expr = f"if(id % {keyless_every} = 0, NULL, xxhash64(id DIV 2))"
    df = LINES.typed(records(spark, LINES, range(200_000), key_expr)).filter(
        "xxhash64(audit_timestamp) % 40 = 2"
    )
    df, table = df.distinct(), AppendTable(warehouse, DISTINCT_LINES)
    deliveries = [
        df.filter(f"pmod(xxhash64(*), {num_buckets}) = 0")
        for num_buckets in (2, 47, 13, 1)
    ]
    for batch_id, delivery_df in enumerate(deliveries):
        append_new_rows(table, delivery_df, batch_id)
    assert deliveries[1].count() < MAX_LISTED_KEYS < deliveries[2].count()
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_key_set_above_list_limit_matches_exactly_and_prunes_range_gaps(spark):
    keys_df = spark.range(3000).selectExpr(
        "60000000000 + id DIV 1000 * 100000 + id AS id"
    )
    keys_df = keys_df.union(spark.sql(f"VALUES (-{2**63 - 1}), ({2**63 - 1})"))
    df = spark.range(60_000_000_000, 60_000_300_000)
    key_set = KeySet(keys_df)
    assert key_set.pick(df, "id").count() == key_set.near(df, "id").count() == 3000


def test_daily_delivery_is_merged_incrementally_and_idempotently(
    spark, warehouse, tmp_path
):
    # Delivery 2 is loaded on 2024-03-19, the date of order 2. It adds line 2's missing product, updates line 1 and invalidates line 6.
    updated_at = "2024-03-19 00:00:00"
    history = [
        customer(1),
        product(1),
        order(1),
        line(1),
        line(2, product_id=2),
        line(6),
    ]
    daily_records = [
        order(2, fecha_pedido="2024-03-19"),
        line(3, order_id=2),
        product(2),
        line(4, order_id=None),
        line(6),
    ]
    daily_records += [
        line(1, cantidad=3, audit_timestamp=updated_at),
        line(6, descuento=None, audit_timestamp=updated_at),
    ]
    data_dir = write_tables(
        tmp_path, [*history, *(record.delivered(2) for record in daily_records)]
    )
    for _ in range(2):
        report = merge_small_delivery(spark, data_dir, warehouse).collect()
        assert [row[:-1] for row in report] == [
            ("history", 6, 2, 0, 0, 2, 20),
            ("day", 7, 2, 1, 1, 3, 50),
            ("rest", 0, 0, 0, 0, 3, 50),
        ]
    logged_rows_read = dict(
        AppendTable(warehouse, UPDATE_COSTS)
        .read()
        .groupBy("delivery")
        .sum("rows_read")
        .collect()
    )
    assert all(
        row.rows_in <= row.rows_scanned == logged_rows_read[row.delivery]
        for row in report
    )


def test_empty_input_produces_three_empty_merges(spark, empty_dir):
    assert [row[1:] for row in merge_small_delivery(spark, empty_dir).collect()] == [
        (0,) * 7
    ] * 3


def test_hot_key_does_not_degrade_key_set_pruning(spark):
    keys_df = spark.range(5000).selectExpr("if(id < 100, 10000 * id, 0) AS id")
    assert KeySet(keys_df).near(spark.range(1_000_000), "id").count() == 100
