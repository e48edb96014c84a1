"""Tests for the parsing, date and money functions."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from mostrador.functions import dates
from mostrador.functions.json_arrays import with_json_objects
from mostrador.functions.money import net_amount, safe_divide, total
from mostrador.functions.parsing import parse_columns
from mostrador.functions.predicates import is_one_of
from mostrador.operators.frames import create_local_df
from tests.compare import collect_sorted_rows

PARSE_CASES = {
    "int": {
        "007": 7,
        " +12 ": 12,
        "-0": 0,
        "2147483648": None,
        "": None,
        "6 u": None,
        "1,5": None,
        "１": None,
    },
    "bigint": {"60000003030": 60000003030, "9" * 19: None, "C-1": None},
    "decimal(12,2)": {
        "12.5": Decimal("12.50"),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " .5 ": Decimal("0.50"),
        "1.5E3": Decimal("1500.00"),
        "9999999999.995": None,
        "84,43": None,
        "10%": None,
        "NaN": None,
        "1.2.3": None,
        "１２.５": None,
        "1e-999999999": None,
    },
    "date": {
        " 2024-02-29 ": date(2024, 2, 29),
        "1900-01-01": date(1900, 1, 1),
        "2023-02-29": None,
        "30/12/2022": None,
        "0000-01-01": None,
        "2024": None,
        "2024-01-01 or so": None,
    },
    "timestamp": {
        "2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30),
        "2024-03-31T02:30:00": datetime(2024, 3, 31, 2, 30),
        "2024-03-31 24:00:00": None,
        "10:30:00": None,
        "now": None,
    },
}


@pytest.mark.parametrize("data_type", PARSE_CASES)
def test_parse_columns_casts_valid_strings_and_nulls_invalid_ones(spark, data_type):
    expected = {**PARSE_CASES[data_type], None: None}
    input_df = create_local_df(
        spark, [(text, text) for text in expected], "value string, text string"
    )
    assert {
        text: value
        for value, text in collect_sorted_rows(
            parse_columns(input_df, {"value": data_type}, "text")
        )
    } == expected


def test_strict_parsing_accepts_null_and_reports_invalid_value(spark):
    def parse(*values):
        return collect_sorted_rows(
            parse_columns(
                create_local_df(spark, zip(values), "n string"),
                {"n": "int"},
                strict=True,
            )
        )

    assert parse("1", None) == [(None,), (1,)]
    with pytest.raises(SparkRuntimeException, match="Cannot read n as int: x"):
        parse("1", "x")


def test_is_one_of_handles_quotes_and_backslashes(spark):
    values = ["it's", "a\\b", "plain"]
    assert collect_sorted_rows(
        create_local_df(spark, zip(values), "v string").filter(
            is_one_of("v", values[:2])
        )
    ) == [("a\\b",), ("it's",)]


def test_json_parsing_preserves_number_literals_and_requires_a_single_array_of_objects(
    spark,
):
    # The malformed inputs here are synthetic.
    expected = {
        '[{"a": 12345678.9, "b": 1.50}, {"a": -0, "b": 0.00001}]': [
            ("12345678.9", "1.50"),
            ("-0", "0.00001"),
        ],
        '[{"A": 1, "b": "", "other": [1, {"a": 2}]}, {}]': [(None, ""), (None, None)],
        '[{"a": "x\\": 1.5,", "b": null}]': [('x": 1.5,', None)],
        '\N{ZERO WIDTH NO-BREAK SPACE}[{"a": "ñ😀"}]\n': [("ñ😀", None)],
        " \n": [],
        "[]": [],
        '[{"a": 1}, {"a": 2': None,
        '[{"a": 1}] and more': None,
        '[{"a": 1}][{"a": 2}]': None,
        '[{"a": 1}], [{"a": 2}]': None,
        '[{"a": 1},]': None,
        "[{'a': 1}]": None,
        '[{"a": 007}]': None,
        '[{"a": 1}, 2]': None,
        "[null]": None,
        '{"a": 1}': None,
    }
    parsed_df = with_json_objects(
        create_local_df(spark, zip(expected), "text string"),
        "text",
        ["a", "b"],
        "objects",
    )
    assert {
        text: objects and [(item.a, item.b) for item in objects]
        for text, objects in parsed_df.collect()
    } == expected


@pytest.mark.parametrize(
    ("quantity", "price", "discount", "amount"),
    [
        (3, "1.15", "0.1", "3.11"),
        (3, "-1.15", "0.1", "-3.11"),
        (5, "9.99", "1", "0.00"),
        (1, "-10", "1.5", "5.00"),
        (2147483647, "9999999999.99", "-9.9999", "236221053686116778946.31"),
    ],
)
def test_net_amount_is_exact_and_rounds_half_away_from_zero(
    spark, quantity, price, discount, amount
):
    schema = "cantidad int, precio_unitario decimal(12,2), descuento decimal(5,4)"
    lines_df = create_local_df(
        spark,
        [(quantity, Decimal(price), rate) for rate in (Decimal(discount), None)],
        schema,
    )
    assert collect_sorted_rows(lines_df.select(net_amount())) == [
        (None,),
        (Decimal(amount),),
    ]


def test_total_of_empty_input_is_zero_and_division_by_zero_is_null(spark):
    assert collect_sorted_rows(
        spark.range(0).agg(total("id"), safe_divide(F.lit(1), F.count("*")))
    ) == [(Decimal("0.00"), None)]


def test_calendar_attributes(spark):
    days_df = create_local_df(
        spark, zip([date(2024, 2, 29), date(2024, 3, 3), None]), "day date"
    )
    attributes = [
        *dates.date_parts("day").values(),
        *dates.date_names("day").values(),
        dates.is_weekend("day"),
    ]
    assert collect_sorted_rows(days_df.select(dates.date_key("day"), *attributes)) == [
        (None, None, None, None, None, None, None, False),
        (20240229, 2024, 1, 2, 29, "February", "Thursday", False),
        (20240303, 2024, 1, 3, 3, "March", "Sunday", True),
    ]
