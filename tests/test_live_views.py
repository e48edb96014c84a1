"""Tests for live views and merges under crashes, duplicates and late-arriving records."""

from __future__ import annotations

import pytest

from mostrador import Warehouse
from mostrador.crosscheck import crosscheck_sql
from mostrador.entities import LINES
from mostrador.streaming import dedup
from mostrador.streaming.dedup import stream_dedup_bounded
from tests.compare import query_model, collect_sorted_rows, settings
from tests.shop import customer, line, order, product, write_tables


@pytest.fixture(scope="module")
def late_shop(tmp_path_factory):
    """Write a dataset whose second delivery has late-arriving records that revise the results of the first."""

    def make_timestamp(day):
        return f"2024-03-{day:02} 10:00:00"

    first_delivery = [
        customer(1),
        order(1, fecha_pedido="2024-01-01"),
        order(2, fecha_pedido="2024-01-29", estado_pedido="en_proceso"),
        *(
            product(1, stock_actual=5, audit_timestamp=make_timestamp(day))
            for day in (3, 5)
        ),
        *(line(1), line(2, order_id=2), line(3, order_id=3), line(4)),
    ]
    second_delivery = [
        *(
            order(3, fecha_pedido="2024-01-15"),
            order(2, fecha_pedido="2024-01-29", audit_timestamp=make_timestamp(2)),
        ),
        product(1, stock_actual=2, audit_timestamp=make_timestamp(1)),
        product(
            1, stock_actual=30, precio_unitario="12", audit_timestamp=make_timestamp(4)
        ),
        *(line(1), line(4, descuento=None, audit_timestamp=make_timestamp(2))),
    ]
    return write_tables(
        tmp_path_factory.mktemp("late"),
        [*first_delivery, *(record.delivered(2) for record in second_delivery)],
    )


def test_bounded_dedup_emits_first_occurrence_and_drops_duplicates_within_window(
    spark, awkward_dir
):
    fields = ", ".join(LINES.fields)
    limits = query_model(
        awkward_dir,
        f"""SELECT {fields}, 1 + count(*) FILTER (_ingested_at > first_load + INTERVAL 30 DAY)
            FROM (SELECT *, min(_ingested_at) OVER (PARTITION BY {fields}) AS first_load FROM typed_lines)
            GROUP BY ALL""",
    )
    max_counts = {tuple(row): limit for *row, limit in limits}
    emitted_counts = {
        tuple(row): count
        for *row, count in collect_sorted_rows(stream_dedup_bounded(spark, awkward_dir))
    }
    assert emitted_counts.keys() == max_counts.keys()
    assert all(1 <= count <= max_counts[row] for row, count in emitted_counts.items())


def test_bounded_dedup_keeps_state_across_restarts_and_eventually_evicts_it(
    spark, tmp_path
):
    # Four updates of 100 days each. The duplicates of the second row span the first two updates.
    arrivals_by_key = {1: [(0, 0), (4, 0)], 2: [(0, 9), (1, 2)], 3: [(2, 5)]}
    records = [
        line(key).delivered(*arrival)
        for key, arrivals in arrivals_by_key.items()
        for arrival in arrivals
    ]
    emitted_df = stream_dedup_bounded(
        spark, write_tables(tmp_path, records), Warehouse.scratch(spark), span_days=100
    )
    assert collect_sorted_rows(emitted_df.select("order_item_id", "emitted")) == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]


def test_bounded_dedup_resumes_after_source_append(spark, warehouse, tmp_path_factory):
    initial_records = [line(key).delivered(key) for key in range(1, 5)]
    extended_records = [
        *initial_records,
        line(4).delivered(4, 2),
        line(9).delivered(4, 2),
        line(10).delivered(9),
    ]
    for records in (initial_records, extended_records, extended_records):
        emitted_df = stream_dedup_bounded(
            spark, write_tables(tmp_path_factory.mktemp("lines"), records), warehouse
        )
    assert collect_sorted_rows(emitted_df.select("order_item_id", "emitted")) == [
        (key, 1) for key in (1, 2, 3, 4, 9, 10)
    ]
    backdated_dir = write_tables(
        tmp_path_factory.mktemp("lines"), [*extended_records, line(11).delivered(2)]
    )
    with pytest.raises(ValueError, match="earlier replay of other rows"):
        stream_dedup_bounded(spark, backdated_dir, warehouse)


@pytest.mark.parametrize("survived", [1, 2])
def test_bounded_dedup_resumes_after_crash(
    spark, warehouse, tmp_path, monkeypatch, survived
):
    records = [
        line(1).delivered(0),
        line(2).delivered(0, 9),
        line(2).delivered(1, 1),
        line(3).delivered(2, 5),
    ]
    data_dir = write_tables(tmp_path, records)
    original_update = dedup.update_recently_distinct_lines
    calls = []

    def update_or_crash(warehouse):
        if len(calls) == survived:
            raise ConnectionError("made up for the test")
        calls.append(original_update(warehouse))

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(dedup, "update_recently_distinct_lines", update_or_crash)
        stream_dedup_bounded(spark, data_dir, warehouse, span_days=100)
    emitted_df = stream_dedup_bounded(spark, data_dir, warehouse, span_days=100)
    assert collect_sorted_rows(emitted_df.select("order_item_id", "emitted")) == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_bounded_dedup_uses_fewer_state_stores_than_shuffle_partitions(
    spark, warehouse, tmp_path
):
    num_partitions = 20 * spark.sparkContext.defaultParallelism + 100
    spec = dedup.BOUNDED_DEDUP_LINES
    with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        emitted_df = stream_dedup_bounded(
            spark, write_tables(tmp_path, [line(1), line(1), line(2)]), warehouse
        )
    state_stores = [
        name
        for name in (warehouse.checkpoint(spec.layer, spec.name) / "state/0").names()
        if name.isdigit()
    ]
    assert 0 < len(state_stores) < num_partitions / 3
    assert collect_sorted_rows(emitted_df.select("order_item_id", "emitted")) == [
        (1, 1),
        (2, 1),
    ]
