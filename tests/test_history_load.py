"""Tests that the historical load is written to bronze only once."""

from __future__ import annotations

from mostrador.jobs import costs
from tests.shop import customer, line, order, product, write_tables


def test_only_incremental_deliveries_are_staged_before_loading_bronze(
    spark, tmp_path, monkeypatch
):
    staged_counts = []
    delivered_counts = {}
    original_split = costs.split_deliveries

    def spy_split(warehouse, tables):
        staged_counts.extend(df.count() for df in tables.values())
        return original_split(warehouse, tables)

    def fake_update(warehouse, delivery, batch_id, tables):
        delivered_counts[batch_id, delivery] = {
            entity.label: df.count() for entity, df in tables.items()
        }

    monkeypatch.setattr(costs, "split_deliveries", spy_split)
    monkeypatch.setattr(costs, "measured_update", fake_update)
    # Delivery 2 is loaded on 2024-03-19, the date of order 2.
    history = [customer(1), order(1), *map(line, range(20))]
    daily_records = [
        product(1),
        order(2, fecha_pedido="2024-03-19"),
        line(20, order_id=2),
    ]
    records = [
        *history,
        *(record.delivered(2) for record in daily_records),
        line(21).delivered(3),
    ]
    costs.refresh_small_delivery(spark, write_tables(tmp_path, records))
    assert delivered_counts == {
        (0, "history"): {"customers": 1, "orders": 1, "order lines": 20},
        (1, "day"): {"products": 1, "orders": 1, "order lines": 1},
        (2, "rest"): {"order lines": 1},
    }
    assert sum(staged_counts) == 4
