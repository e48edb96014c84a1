"""Tests that compare sketch-based estimates and samples with exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mostrador import Model
from mostrador.operators.frames import create_local_df
from mostrador.reports import estimates
from mostrador.reports.orders import ORDER_SAMPLE, order_sample
from mostrador.sources.raw import RawTables
from mostrador.sources.tables import SnapshotTable
from tests.compare import query_model, collect_sorted_rows


@pytest.fixture(params=["awkward", "sf0.01"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


class StubSalesModel(Model):
    """Model stub that returns a given sales DataFrame, for data volumes too slow to derive from raw tables."""

    def __init__(self, sales):
        super().__init__(raw=None)
        self._sales = sales

    def sales(self):
        return self._sales


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (
        exact > 0 or estimate == 0
    )


def test_monthly_buyers(spark, data_dir):
    query = """SELECT anio, mes, canal_venta, count(*), count(DISTINCT customer_key), count(DISTINCT product_key)
                   FROM sales GROUP BY ALL"""
    exact = {row[:4]: row[4:] for row in query_model(data_dir, query)}
    approx = {
        row[:4]: row[4:]
        for row in collect_sorted_rows(estimates.approx_monthly_buyers(spark, data_dir))
    }
    assert approx.keys() == exact.keys()
    assert all(
        is_within_tolerance(*pair)
        for group in exact
        for pair in zip(approx[group], exact[group], strict=True)
    )


def test_monthly_buyers_beyond_sketch_size_are_independent_of_row_order(spark):
    sales_df = spark.range(600_000).selectExpr(
        "2024 AS anio",
        "1 AS mes",
        "'web' AS canal_venta",
        "id % 200000 AS customer_key",
        "id % 20000 AS product_key",
    )
    orderings = [
        sales_df.coalesce(1),
        sales_df.repartition(13).sortWithinPartitions(F.desc("product_key")),
    ]
    first, second = (
        collect_sorted_rows(estimates.approx_monthly_buyers(spark, StubSalesModel(df)))
        for df in orderings
    )
    assert first == second
    assert is_within_tolerance(first[0][4], 200_000) and is_within_tolerance(
        first[0][5], 20_000
    )


def test_rolling_buyers(spark, data_dir):
    query = """SELECT calendar.fecha, count(DISTINCT customer_key) FILTER (sales.fecha > calendar.fecha - 30),
                          count(DISTINCT customer_key)
                   FROM calendar LEFT JOIN sales ON sales.fecha BETWEEN calendar.fecha - 89 AND calendar.fecha
                   GROUP BY ALL ORDER BY ALL"""
    actual = collect_sorted_rows(estimates.approx_rolling_buyers(spark, data_dir))
    for (day, *approx_counts), (expected_day, *exact_counts) in zip(
        actual, query_model(data_dir, query), strict=True
    ):
        assert day == expected_day
        assert all(
            is_within_tolerance(*pair)
            for pair in zip(approx_counts, exact_counts, strict=True)
        )


def test_amount_quantiles(spark, data_dir):
    query = "SELECT categoria, anio, list(monto_total ORDER BY monto_total) FROM sales GROUP BY ALL"
    amounts_by_group = {
        (category, year): amounts
        for category, year, amounts in query_model(data_dir, query)
    }
    actual = collect_sorted_rows(estimates.approx_amount_quantiles(spark, data_dir))
    expected_keys = Counter(
        (*group, percentile)
        for group in amounts_by_group
        for percentile in (50, 90, 99)
    )
    assert Counter(row[:3] for row in actual) == expected_keys
    for category, year, percentile, row_count, amount in actual:
        amounts = amounts_by_group[category, year]
        assert row_count == len(amounts) and amount in amounts
        assert bisect_left(amounts, amount) <= (percentile + 0.5) / 100 * row_count
        assert bisect_right(amounts, amount) >= (percentile - 0.5) / 100 * row_count


def test_quantile_beyond_double_precision_matches_an_input_amount(spark):
    sales_df = create_local_df(
        spark,
        [("a", 2024, Decimal("21472688986331174.51"))],
        "categoria string, anio int, monto_total decimal(27,2)",
    )
    quantiles_df = estimates.approx_amount_quantiles(spark, StubSalesModel(sales_df))
    assert collect_sorted_rows(
        quantiles_df.select("amount").distinct()
    ) == collect_sorted_rows(sales_df.select("monto_total"))


def test_quantiles_distinguish_amounts_equal_as_doubles_without_changing_the_plan(
    spark,
):
    def check_quantiles_and_get_operators(offset: int):
        rows = [("a", 2024, offset + Decimal(cents) / 100) for cents in range(1, 101)]
        sales_df = create_local_df(
            spark, rows, "categoria string, anio int, monto_total decimal(27,2)"
        )
        quantiles_df = estimates.approx_amount_quantiles(
            spark, StubSalesModel(sales_df)
        )
        assert [
            amount - offset for *_, amount in collect_sorted_rows(quantiles_df)
        ] == [Decimal("0.5"), Decimal("0.9"), Decimal("0.99")]
        plan = quantiles_df._jdf.queryExecution().analyzed().toString()
        return [line.split()[0] for line in plan.replace("+-", "").splitlines()]

    assert check_quantiles_and_get_operators(0) == check_quantiles_and_get_operators(
        10**18
    )


def assert_heavy_hitters(actual, exact_counts):
    row_count = sum(exact_counts.values())
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * row_count
    } <= {key for key, *_ in actual}
    for key, estimate, total in actual:
        assert (
            total == row_count
            and exact_counts[key] >= 0.003 * row_count
            and abs(estimate - exact_counts[key]) <= 0.001 * row_count
        )


def test_heavy_products(spark, data_dir):
    query = "SELECT product_id, count(*) FROM typed_lines WHERE product_id IS NOT NULL GROUP BY ALL"
    exact_counts = dict(query_model(data_dir, query))
    assert_heavy_hitters(
        collect_sorted_rows(estimates.approx_heavy_products(spark, data_dir)),
        exact_counts,
    )


def test_heavy_products_when_cardinality_exceeds_sketch_capacity(spark, empty_dir):
    keys_df = spark.range(3_000_000).selectExpr(
        "string(if(id % 3 = 0, -1, if(id % 190 = 1, -2, id))) AS product_id"
    )
    model = Model(
        lambda entity: RawTables(spark, empty_dir)
        .read(entity)
        .unionByName(keys_df, allowMissingColumns=True)
    )
    exact_counts = Counter(
        -1 if key % 3 == 0 else -2 if key % 190 == 1 else key
        for key in range(3_000_000)
    )
    assert_heavy_hitters(
        collect_sorted_rows(estimates.approx_heavy_products(spark, model)), exact_counts
    )


def test_order_sample_is_deterministic_ten_percent_per_channel_with_all_sales_rows(
    spark, warehouse, data_dir
):
    query = "SELECT order_id, canal_venta, count(*), sum(monto_total) FROM sales GROUP BY ALL"
    orders = set(query_model(data_dir, query))
    sample = collect_sorted_rows(order_sample(spark, data_dir, warehouse))
    channel_counts = Counter(channel for _, channel, *_ in orders)
    assert {row[:4] for row in sample} <= orders
    assert Counter(row[1] for row in sample) == {
        channel: math.ceil(count / 10) for channel, count in channel_counts.items()
    }
    assert all(
        weight == channel_counts[channel] / math.ceil(channel_counts[channel] / 10)
        for _, channel, _, _, weight in sample
    )
    assert SnapshotTable(warehouse, ORDER_SAMPLE).read().count() == sum(
        row[2] for row in sample
    )

    median_order_id = sorted(orders)[len(orders) // 2][0]
    assert 0.3 < sum(row[0] < median_order_id for row in sample) / len(sample) < 0.7
    repartitioned_model = Model(
        lambda entity: RawTables(spark, data_dir).read(entity).repartition(5)
    )
    assert collect_sorted_rows(order_sample(spark, repartitioned_model)) == sample
