"""Tests for reports, each covering one edge case on a small dataset with hand-computed results."""

from __future__ import annotations

import statistics
from datetime import date, timedelta

from mostrador.audits.records import typing_report
from mostrador.reports import orders
from mostrador.reports.customers import cohort_retention, customer_rfm, lapsed_customers
from mostrador.reports.orders import ticket_percentiles
from mostrador.reports.products import category_sales_rollup
from mostrador.reports.trends import monthly_sales_growth, sales_anomalies
from tests.compare import assert_same_rows, get_executed_plan, collect_sorted_rows
from tests.shop import Record, customer, line, order, product, write_tables

MONEY_TYPE = "decimal(37,2)"
START_DATE = date(2024, 1, 1)


def shop(
    sales: list[tuple[int, date | str, int]], product_ids: list[int] | None = None
) -> list[Record]:
    """Build a single-line order per (customer, date, amount), using product 1 unless `product_ids` is given."""
    records = [
        product(1),
        *(customer(key) for key in {customer_id for customer_id, _, _ in sales}),
    ]
    for key, ((customer_id, order_date, amount), product_id) in enumerate(
        zip(sales, product_ids or [1] * len(sales), strict=True)
    ):
        records += [
            order(key, customer_id, fecha_pedido=order_date),
            line(key, key, product_id, precio_unitario=amount),
        ]
    return records


def check(
    report_fn,
    spark,
    data_dir,
    records: list[Record],
    expected_types: str,
    expected_rows: list[tuple],
) -> None:
    result_df = report_fn(spark, write_tables(data_dir, records))
    assert [data_type for _, data_type in result_df.dtypes] == expected_types.split()
    assert_same_rows(collect_sorted_rows(result_df), expected_rows)


def test_tied_customers_get_equal_rfm_scores(spark, tmp_path):
    sales = [
        (1, "2024-01-01", 10),
        (2, "2024-01-01", 10),
        (3, "2024-01-06", 5),
        (3, "2024-01-11", 5),
        (4, "2024-01-11", 99),
    ]
    expected = [
        (1, 10, 1, 10, 1, 1, 1),
        (2, 10, 1, 10, 1, 1, 1),
        (3, 0, 2, 10, 3, 4, 1),
        (4, 0, 1, 99, 3, 1, 4),
    ]
    check(
        customer_rfm,
        spark,
        tmp_path,
        shop(sales),
        f"bigint int bigint {MONEY_TYPE} int int int",
        expected,
    )


def test_cohort_retention_includes_months_without_sales(spark, tmp_path):
    sales = [
        (1, "2023-12-31", 10),
        (2, "2023-12-01", 20),
        (1, "2024-02-01", 7),
        (3, "2024-02-29", 1),
    ]
    december = date(2023, 12, 1)
    february = date(2024, 2, 1)
    expected = [
        (december, 0, 2, 2, 1.0, 30),
        (december, 1, 2, 0, 0.0, 0),
        (december, 2, 2, 1, 0.5, 7),
        (february, 0, 1, 1, 1.0, 1),
    ]
    check(
        cohort_retention,
        spark,
        tmp_path,
        shop(sales),
        f"date int bigint bigint double {MONEY_TYPE}",
        expected,
    )


def test_monthly_growth_is_null_when_previous_month_is_missing(spark, tmp_path):
    sales = [
        (1, "2023-01-05", 10),
        (1, "2023-03-05", 10),
        (1, "2023-03-06", 30),
        (1, "2023-04-01", 30),
        (1, "2024-01-31", 25),
    ]
    expected = [
        ("web", 2023, 1, 10, 10.0, None, None),
        ("web", 2023, 3, 40, 20.0, None, None),
        ("web", 2023, 4, 30, 30.0, -0.25, None),
        ("web", 2024, 1, 25, 25.0, None, 1.5),
    ]
    check(
        monthly_sales_growth,
        spark,
        tmp_path,
        shop(sales),
        f"string int int {MONEY_TYPE} double double double",
        expected,
    )


def test_lapsed_customers_uses_interpolated_median_purchase_interval(spark, tmp_path):
    # Customers 1 and 2 have intervals of 2 and 5 days, so they lapse after 10.5 days. Customer 3 has too few purchase dates.
    day_offsets = {1: (2, 4, 4, 9), 2: (3, 5, 10), 3: (0, 1), 4: (20,)}
    sales = [
        (customer_id, START_DATE + timedelta(day), 1)
        for customer_id, days in day_offsets.items()
        for day in days
    ]
    records = [*shop(sales), customer(5), order(99, 5), line(99, 99, product_id=404)]
    expected = [
        (1, "Retail", "lapsed", 3, 3.5, 11),
        (5, "Retail", "never_bought", 0, None, None),
    ]
    check(
        lapsed_customers,
        spark,
        tmp_path,
        records,
        "bigint string string bigint double int",
        expected,
    )


def test_sales_anomalies_ignores_spike_when_baseline_has_zero_variance(spark, tmp_path):
    monday_sales = [10] * 8 + [500]
    tuesday_sales = [10, 12] * 4 + [20]
    sales = [
        (1, START_DATE + timedelta(7 * week + weekday), amounts[week])
        for weekday, amounts in enumerate((monday_sales, tuesday_sales))
        for week in range(9)
    ]
    expected = [
        (
            "Hogar",
            START_DATE + timedelta(57),
            20,
            11.0,
            9 / statistics.stdev(tuesday_sales[:8]),
        )
    ]
    check(
        sales_anomalies,
        spark,
        tmp_path,
        shop(sales),
        f"string date {MONEY_TYPE} double double",
        expected,
    )


def test_rollup_distinguishes_null_category_from_grand_total(spark, tmp_path):
    records = [
        *shop([(1, START_DATE, 30), (1, START_DATE, 10)], [1, 2]),
        product(2, categoria=None, subcategoria=None),
    ]
    expected = [
        (0, None, None, None, 2, 40, 2, None),
        (1, None, None, None, 1, 10, 1, 0.25),
        (1, "Hogar", None, None, 1, 30, 1, 0.75),
        (2, None, None, None, 1, 10, 1, 1.0),
        (2, "Hogar", "Cocina", None, 1, 30, 1, 1.0),
        (3, None, None, "Norvi", 1, 10, 1, 1.0),
        (3, "Hogar", "Cocina", "Norvi", 1, 30, 1, 1.0),
    ]
    check(
        category_sales_rollup,
        spark,
        tmp_path,
        records,
        f"int string string string bigint {MONEY_TYPE} bigint double",
        expected,
    )


def test_ticket_percentiles_are_not_interpolated(spark, tmp_path):
    records = shop([(1, START_DATE, amount) for amount in (40, 10, 20, 20)])
    expected_types = "string string bigint " + f"{MONEY_TYPE} " * 5
    check(
        ticket_percentiles,
        spark,
        tmp_path,
        records,
        expected_types,
        [("web", "Retail", 4, 10, 20, 40, 40, 40)],
    )


def test_typing_report_counts_equivalent_representations_as_one_value(spark, tmp_path):
    raw_values = ["7", "007", " +7 ", None, "", "siete", "9" * 12]
    expected_counts = (1, 3, 3, 1, "")
    report_df = typing_report(
        spark, write_tables(tmp_path, [line(1, cantidad=value) for value in raw_values])
    )
    assert [
        data_type for _, data_type in report_df.dtypes
    ] == "string string bigint bigint bigint bigint string".split()
    assert report_df.count() == 19
    assert collect_sorted_rows(report_df.filter("field = 'cantidad'")) == [
        ("detalle_pedidos", "cantidad", *expected_counts)
    ]


def test_sales_cube_counts_distinct_customers_exactly_across_key_buckets(
    spark, tmp_path, monkeypatch
):
    customer_ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**32, 2**63 - 1]
    sales = [(key, "2023-05-01", 10) for key in customer_ids] + [
        (key, START_DATE, 10) for key in (63, 63, -1, 5)
    ]
    monkeypatch.setattr(orders, "store", lambda df, *args: df)
    cube_df = orders.sales_cube(spark, write_tables(tmp_path, shop(sales)))
    assert "count(distinct" not in get_executed_plan(cube_df)
    yearly_totals = [(2023, 110, 11, 11), (2024, 40, 4, 3)]
    expected = [
        (grouping_id, *row)
        for grouping_id in range(16)
        for row in ([(None, 150, 15, 12)] if grouping_id & 8 else yearly_totals)
    ]
    assert (
        collect_sorted_rows(
            cube_df.select("rolled_up", "anio", "ventas", "pedidos", "clientes")
        )
        == expected
    )
