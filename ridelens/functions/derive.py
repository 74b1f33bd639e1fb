"""Column expressions shared by profiling, cleaning and modelling.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and can be pushed through projections by the optimizer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def elapsed_minutes(start: str | Column, end: str | Column) -> Column:
    """(end - start) in whole epoch seconds, divided by 60.

    Fractions of a second are dropped from each timestamp before subtracting,
    so 01:00:00.9 to 01:00:01.1 is one second. Negative when end is earlier.
    """
    return (F.unix_timestamp(end) - F.unix_timestamp(start)).cast("double") / F.lit(60.0)


def seconds_to_minutes(seconds: str | Column) -> Column:
    """Whole or fractional seconds as fractional minutes."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return c.cast("double") / F.lit(60.0)


def left_to_right_sum(columns: Sequence[str]) -> Column:
    """Plain ``a + b + ...``: null as soon as any part is null."""
    total = F.col(columns[0])
    for name in columns[1:]:
        total = total + F.col(name)
    return total


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Division that yields null for a zero divisor instead of failing under ANSI mode."""
    return F.try_divide(numerator, denominator)


def month_start(month: str | Column) -> Column:
    """First instant of a ``yyyy-MM`` month as a zone-less timestamp."""
    m = F.col(month) if isinstance(month, str) else month
    return F.to_date(F.concat(m, F.lit("-01")), "yyyy-MM-dd").cast("timestamp_ntz")


def next_month_start(month: str | Column) -> Column:
    """First instant of the following month; December rolls into January."""
    m = F.col(month) if isinstance(month, str) else month
    return F.add_months(F.to_date(F.concat(m, F.lit("-01")), "yyyy-MM-dd"), 1).cast("timestamp_ntz")


def is_missing(name: str, dtype: str) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(name)
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def timestamp_parts(name: str) -> dict[str, Column]:
    """Year, month, day of month, hour and minute of a timestamp column."""
    c = F.col(name)
    return {
        f"{name}_year": F.year(c),
        f"{name}_month": F.month(c),
        f"{name}_day": F.dayofmonth(c),
        f"{name}_hour": F.hour(c),
        f"{name}_minute": F.minute(c),
    }
