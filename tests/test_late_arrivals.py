"""Tests that order lines with late-arriving parent records are tracked without rescanning the history."""

from __future__ import annotations

import pyarrow.parquet as pq

from mostrador.crosscheck import crosscheck_sql
from mostrador.jobs import drills
from mostrador.jobs.gold import fact_sales
from mostrador.plans import star
from tests.compare import assert_same_rows, connect_duckdb, collect_sorted_rows
from tests.shop import customer, line, local_path, order, product, write_tables


def test_each_delivery_joins_history_once_and_counts_all_pending_lines(
    spark, tmp_path, monkeypatch
):
    join_calls = []
    original_join = star.fact_candidates
    monkeypatch.setattr(
        star,
        "fact_candidates",
        lambda *tables: join_calls.append(tables) or original_join(*tables),
    )
    parents = [
        customer(1),
        product(1),
        product(1, stock_actual=7),
        order(1),
        order(1, 9),
        order(2, 2),
    ]
    matched = [line(1), line(1, audit_timestamp=None)]
    pending = [
        line(2, order_id=2),
        line(3, product_id=2),
        line(3, product_id=2, cantidad=2),
        line(4, order_id=4),
    ]
    invalid = [
        order(3, fecha_pedido=None),
        line(5, order_id=3),
        line(6, descuento=None),
        line(7, descuento="1.5"),
    ]
    late = [customer(2), product(2), order(4), line(1), line(8, order_id=8), line(9)]
    data_dir = write_tables(
        tmp_path,
        [
            *parents,
            *matched,
            *pending,
            *invalid,
            *(record.delivered(2) for record in late),
        ],
    )

    report = collect_sorted_rows(drills.late_arrival_refresh(spark, data_dir))
    assert report == [(1, 9, 4, 40, 7, 0), (2, 11, 12, 130, 4, 4)]
    assert_same_rows(
        report,
        connect_duckdb(data_dir)
        .sql(crosscheck_sql(drills.late_arrival_refresh))
        .fetchall(),
    )
    assert len(join_calls) == 2


def test_fact_table_dictionary_encodes_categorical_columns_but_not_ids(spark, tmp_path):
    fact_df = fact_sales(
        spark,
        write_tables(
            tmp_path, [customer(1), product(1), order(1), *map(line, range(200))]
        ),
    )
    metadata = max(
        (pq.read_metadata(local_path(path)) for path in fact_df.inputFiles()),
        key=lambda file: file.num_rows,
    )
    columns = map(metadata.row_group(0).column, range(metadata.num_columns))
    encoded_columns = {
        column.path_in_schema for column in columns if column.has_dictionary_page
    }
    assert "canal_venta" in encoded_columns and encoded_columns.isdisjoint(
        {"order_id", "customer_key", "product_key"}
    )
