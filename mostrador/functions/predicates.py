"""Row-level predicates for data quality rules.

Predicates are SQL strings rather than Column objects, so rules can be declared before a SparkSession exists.
A predicate on a null value evaluates to null, which a rule counts as a failure.
"""

from __future__ import annotations

from collections.abc import Iterable

from mostrador.functions.text import sql_name, sql_string


def present(*columns: str) -> str:
    """Return a predicate that checks that all columns are non-null."""
    return " AND ".join(f"{sql_name(column)} IS NOT NULL" for column in columns)


def is_one_of(column: str, allowed_values: Iterable[str]) -> str:
    """Return a predicate that checks for an exact match in `allowed_values`, including case and whitespace."""
    return f"{sql_name(column)} IN ({', '.join(map(sql_string, allowed_values))})"


def positive(column: str) -> str:
    """Return a predicate that checks that the column is greater than zero."""
    return f"{sql_name(column)} > 0"


def is_non_negative(column: str) -> str:
    """Return a predicate that checks that the column is greater than or equal to zero."""
    return f"{sql_name(column)} >= 0"


def matches(column: str, pattern: str) -> str:
    """Return a predicate that checks that the column contains a match for the regex `pattern`."""
    return f"{sql_name(column)} RLIKE {sql_string(pattern)}"
