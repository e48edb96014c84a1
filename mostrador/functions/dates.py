"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SATURDAY = 5


def date_key(date_col: str) -> Column:
    """Return the date as a yyyyMMdd integer. Arithmetic is much cheaper per fact row than string formatting."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_parts(date_col: str) -> dict[str, Column]:
    """Return the year, quarter, month and day of month, keyed by warehouse column name."""
    return {
        "anio": F.year(date_col),
        "trimestre": F.quarter(date_col),
        "mes": F.month(date_col),
        "dia": F.dayofmonth(date_col),
    }


def date_names(date_col: str) -> dict[str, Column]:
    """Return the full English month and weekday names, keyed by warehouse column name."""
    return {
        "nombre_mes": F.date_format(date_col, "MMMM"),
        "nombre_dia": F.date_format(date_col, "EEEE"),
    }


def is_weekend(date_col: str) -> Column:
    """Return true for Saturday and Sunday, and false for other days and null dates."""
    return F.coalesce(F.weekday(date_col) >= SATURDAY, F.lit(False))
