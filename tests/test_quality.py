"""Tests for data quality rules with WARN, DROP and FAIL severities."""

from __future__ import annotations

import pytest

from mostrador.entities import ENTITIES
from mostrador.operators.frames import create_local_df
from mostrador.operators.quality import (
    Rule,
    RuleCounter,
    RuleViolationError,
    Severity,
    violated_rule_names,
    count_violations,
    enforce_rules,
    apply_expectations,
    naming_violations,
    filter_valid_rows,
)
from mostrador.operators.scratch import materialize
from mostrador.plans.tables import STAR_TABLES
from mostrador.recipes.cleansing import expect_drop, expect_warn
from tests.compare import collect_sorted_rows
from tests.shop import customer, product, write_tables

RULES = (
    Rule("small", "n < 10", Severity.WARN),
    Rule("positive", "n > 0", Severity.DROP),
    Rule("keyed", "key IS NOT NULL", Severity.FAIL),
)


def table(spark, *rows):
    return create_local_df(spark, rows, "key int, n int")


def test_warn_rule_keeps_rows_and_drop_rule_treats_null_as_violation(spark):
    df = table(spark, (1, 5), (2, 50), (3, 0), (4, None))
    assert (
        collect_sorted_rows(enforce_rules(df, RULES))
        == collect_sorted_rows(filter_valid_rows(df, RULES))
        == [(1, 5), (2, 50)]
    )


def test_fail_rule_raises_even_if_row_is_dropped_and_column_is_pruned(spark):
    df = materialize(table(spark, (1, 5), (None, 0)))
    with pytest.raises(RuleViolationError) as exc_info, naming_violations():
        enforce_rules(df, RULES).select("n").collect()
    assert exc_info.value.rule == "keyed"


def test_count_violations_evaluates_every_rule_on_every_row(spark):
    counts_df = count_violations(
        table(spark, (1, 5), (2, 50), (None, 0), (4, None)), RULES
    )
    assert collect_sorted_rows(counts_df) == [
        ("keyed", "fail", 3, 1),
        ("positive", "drop", 2, 2),
        ("small", "warn", 2, 2),
    ]


def test_rule_counter_counts_rows_before_they_are_dropped(spark):
    counter = RuleCounter(RULES)
    valid_df = materialize(
        enforce_rules(
            counter.watch(table(spark, (1, 5), (2, 50), (3, 0), (4, None))), RULES
        )
    )
    counts = counter.counts()
    assert (counts["rows_checked"], counts["rows_kept"], counts["rows_warned"]) == (
        4,
        valid_df.count(),
        1,
    )
    assert [result["failed"] for result in counts["rules"]] == [2, 2, 0]


def test_violated_rule_names_are_ordered_and_exclude_warnings(spark):
    df = table(spark, (None, None), (1, 50))
    assert collect_sorted_rows(df.select(violated_rule_names(RULES))) == [
        ("",),
        ("keyed,positive",),
    ]


def test_warehouse_defines_expected_rule_count_per_severity():
    severities = [
        rule.severity for table in (*ENTITIES, *STAR_TABLES) for rule in table.rules
    ]
    assert [
        severities.count(severity)
        for severity in (Severity.DROP, Severity.WARN, Severity.FAIL)
    ] == [16, 4, 1]


def test_expect_warn_and_expect_drop_add_count_columns_and_treat_null_as_violation(
    spark, tmp_path
):
    products = [
        product(1),
        product(1),
        product(2, stock_actual=-1),
        product(3, stock_actual=None),
    ]
    customers = [
        customer(1),
        customer(1),
        customer(2, segmento=None),
        customer(None, segmento="retail"),
    ]
    data_dir = write_tables(tmp_path, [*products, *customers])
    flagged_df = expect_warn(spark, data_dir).select(
        "product_id", "is_warned", "rows_checked", "failed_stock_no_negativo"
    )
    assert collect_sorted_rows(flagged_df) == [
        (1, False, 3, 2),
        (2, True, 3, 2),
        (3, True, 3, 2),
    ]
    count_columns = (
        "rows_checked",
        "failed_pk_customer_id_no_nulo",
        "failed_segmento_permitido",
    )
    assert (
        collect_sorted_rows(
            expect_drop(spark, data_dir).select("customer_id", *count_columns)
        )
        == [(1, 4, 1, 2)] * 2
    )


def test_apply_expectations_returns_counts_when_all_rows_are_dropped(spark):
    valid_df, counts = apply_expectations(table(spark, (1, None), (2, 0)), RULES)
    assert valid_df.isEmpty() and [result["failed"] for result in counts["rules"]] == [
        1,
        2,
        0,
    ]
    with pytest.raises(RuleViolationError, match="keyed"):
        apply_expectations(table(spark, (None, 1)), RULES)
