"""Monetary calculations. Amounts use exact decimals; only ratios use floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_AMOUNT_TYPE = "decimal(27,2)"
TOTAL_AMOUNT_TYPE = "decimal(37,2)"


def gross_amount() -> Column:
    """Return the order line amount before discount."""
    return F.col("cantidad") * F.col("precio_unitario")


def net_amount() -> Column:
    """Return the discounted line amount, rounded to cents half away from zero, or null if any input is null."""
    return F.round(gross_amount() * (1 - F.col("descuento")), 2).cast(LINE_AMOUNT_TYPE)


def total(amount: Column | str) -> Column:
    """Return the aggregate sum of `amount`, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_AMOUNT_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    dividend, divisor = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
