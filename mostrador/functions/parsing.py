"""Cast raw string columns to integers, decimals, dates and timestamps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from mostrador.functions.predicates import matches
from mostrador.functions.text import sql_name, sql_string

# A plain cast would accept "2024" as a date and "10:30" as a timestamp for today, so require a full ISO date.
ISO_DATE_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d( *$|[ T]\d\d:\d\d)"
# A plain cast would accept non-ASCII digits, and an exponent such as 1e-999999999 crashes the task.
NUMBER_PATTERN = r"^[ +\-\d.]++([eE][+-]?\d{1,3} *)?$"
TYPE_PATTERNS = {
    "date": ISO_DATE_PATTERN,
    "timestamp": ISO_DATE_PATTERN,
    "decimal": NUMBER_PATTERN,
}


def build_cast_sql(column: str, data_type: str, strict: bool = False) -> str:
    """Build a SQL expression that casts a string column to `data_type`.

    Surrounding spaces, a sign and leading zeros are allowed, and excess decimal places are rounded
    half away from zero. Unparseable values become null, or fail the job if `strict` is set.
    """
    quoted_column = sql_name(column)
    if data_type == "string":
        return quoted_column
    cast_expr = f"try_cast({quoted_column} AS {data_type})"
    if pattern := TYPE_PATTERNS.get(data_type.partition("(")[0]):
        cast_expr = f"CASE WHEN {matches(column, pattern)} THEN {cast_expr} END"
    if strict:
        error_expr = f"raise_error(concat({sql_string(f'Cannot read {column} as {data_type}: ')}, {quoted_column}))"
        cast_expr = f"CASE WHEN {quoted_column} IS NOT NULL THEN coalesce({cast_expr}, {error_expr}) END"
    return cast_expr


def parse_columns(
    raw_df: DataFrame, types: Mapping[str, str], *extra_cols: str, strict: bool = False
) -> DataFrame:
    """Select each column in `types` cast to its target type, followed by `extra_cols` unchanged."""
    cast_exprs = [
        f"{build_cast_sql(name, data_type, strict)} AS {sql_name(name)}"
        for name, data_type in types.items()
    ]
    return raw_df.selectExpr(*cast_exprs, *map(sql_name, extra_cols))
