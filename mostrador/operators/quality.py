"""Data quality rules that warn about a row, drop it, or fail the whole update."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from mostrador.functions.text import sql_string
from mostrador.operators.scratch import materialize

_VIOLATION_MESSAGE = "A row violates the quality rule <{}>"


class Severity(StrEnum):
    """The action taken when a row violates a rule."""

    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A named row-level SQL condition. A row passes only if it is true; null counts as a violation."""

    name: str
    condition: str
    severity: Severity = Severity.WARN

    @property
    def broken(self) -> str:
        """A SQL predicate that is true for rows that violate the rule. It is never null."""
        return f"(({self.condition}) IS NOT TRUE)"


class RuleViolationError(Exception):
    """Raised when a row violates a FAIL rule. The update commits nothing."""

    def __init__(self, rule: str):
        super().__init__(_VIOLATION_MESSAGE.format(rule))
        self.rule = rule


def violates_rules(rules: Sequence[Rule], *severities: Severity) -> Column:
    """Return whether a row violates any rule with one of the given severities."""
    return F.expr(
        " OR ".join(rule.broken for rule in rules if rule.severity in severities)
        or "false"
    )


def is_valid(rules: Sequence[Rule]) -> Column:
    """Return whether a row passes every DROP and FAIL rule. The result is never null."""
    return ~violates_rules(rules, Severity.DROP, Severity.FAIL)


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep the rows that pass every DROP and FAIL rule, without collecting metrics or aborting."""
    conditions = [
        f"({rule.condition})" for rule in rules if rule.severity != Severity.WARN
    ]
    return df.filter(" AND ".join(conditions) or "true")


def violated_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the sorted, comma-separated names of the DROP and FAIL rules that a row violates."""
    blocking_rules = sorted(
        (rule for rule in rules if rule.severity != Severity.WARN),
        key=lambda rule: rule.name,
    )
    return F.concat_ws(
        ",", *(F.when(F.expr(rule.broken), rule.name) for rule in blocking_rules)
    )


def abort_on_violation(
    df: DataFrame, rules: Sequence[Rule], keep: Column | None = None
) -> DataFrame:
    """Abort the job on the first row that violates a FAIL rule; otherwise keep the rows that match `keep`.

    Both checks share one filter. With separate filters, the optimizer could drop the offending row first.
    """
    predicate = F.lit(True) if keep is None else keep
    for rule in rules:
        if rule.severity == Severity.FAIL:
            predicate = F.when(
                F.expr(rule.broken), F.raise_error(_VIOLATION_MESSAGE.format(rule.name))
            ).otherwise(predicate)
    return df.filter(predicate)


def enforce_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply each rule according to its severity. FAIL takes precedence over DROP."""
    return abort_on_violation(df, rules, keep=~violates_rules(rules, Severity.DROP))


@contextmanager
def naming_violations() -> Iterator[None]:
    """Re-raise a task failure caused by a FAIL rule as a `RuleViolationError`."""
    try:
        yield
    except SparkRuntimeException as error:
        violation = re.search(_VIOLATION_MESSAGE.format("(.+?)"), str(error))
        if violation is None:
            raise
        raise RuleViolationError(violation[1]) from error


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count passed and failed rows per rule in one pass. Every rule checks every row, so failures may overlap."""
    result_exprs = (
        f"struct({sql_string(rule.name)} AS rule, {sql_string(rule.severity)} AS severity, "
        f"count_if(NOT {rule.broken}) AS passed, count_if({rule.broken}) AS failed)"
        for rule in rules
    )
    return df.selectExpr(f"array({', '.join(result_exprs)}) AS rules").select(
        F.inline("rules")
    )


class RuleCounter:
    """Collects rule metrics while the rows are being written, avoiding a second pass."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach an observation to `df` that collects the metrics during the next action.

        Call this after the last shuffle, where Spark counts each partition once regardless of task
        retries. Later filters are not pushed below it, so rows are counted before they are dropped.
        """
        is_valid_row = is_valid(self._rules)
        failure_counts_sql = ", ".join(
            f"count_if({rule.broken})" for rule in self._rules
        )
        return df.observe(
            self._observation,
            F.count("*").alias("rows_checked"),
            F.count_if(is_valid_row).alias("rows_kept"),
            F.count_if(violates_rules(self._rules, Severity.WARN) & is_valid_row).alias(
                "rows_warned"
            ),
            F.expr(f"array({failure_counts_sql}) AS failures"),
        )

    def counts(self) -> dict:
        """Return the checked, kept and warned row counts and the per-rule results, once the action has finished."""
        counts = dict(self._observation.get)
        results = [
            {
                "rule": rule.name,
                "severity": rule.severity,
                "passed": counts["rows_checked"] - failed,
                "failed": failed,
            }
            for rule, failed in zip(self._rules, counts.pop("failures"), strict=True)
        ]
        return {**counts, "rules": results}


def apply_expectations(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, dict]:
    """Apply the rules in one pass and return the materialized valid rows and `RuleCounter` metrics for all rows.

    Raises `RuleViolationError` if a row violates a FAIL rule.
    """
    counter = RuleCounter(rules)
    with naming_violations():
        valid_df = materialize(enforce_rules(counter.watch(df), rules))
    return valid_df, counter.counts()
