"""Column builders for ratios, rounding and elapsed times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio(numerator: Column | str, denominator: Column | str, digits: int | None = 4) -> Column:
    """Null on a null operand or a zero denominator; rounded half to even."""
    value = F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))
    return F.bround(value, digits) if digits is not None else value


def money_out(col: Column | str, digits: int | None = 2) -> Column:
    """Money for output: a decimal sum rounded half to even, then a double."""
    c = _c(col)
    return (F.bround(c, digits) if digits is not None else c).cast("double")


def round_half_even(col: Column | str, digits: int) -> Column:
    return F.bround(_c(col).cast("double"), digits)


def floor_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end, floored: 23:00 to 01:00 the next day is 0, reversed is -1."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("long")


def nearest_days(start: Column | str, end: Column | str) -> Column:
    """Days from start to end rounded to the nearest whole day, halves up."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY)) + F.lit(0.5)).cast("long")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from start to end."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return micros / F.lit(float(MICROS_PER_HOUR))


# --- DuckDB forms -------------------------------------------------------------------

def ratio_sql(num: str, den: str, digits: int | None = 4) -> str:
    value = f"(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0))"
    return f"round_even({value}, {digits})" if digits is not None else value


def money_out_sql(expr: str, digits: int | None = 2) -> str:
    return f"CAST(round_even({expr}, {digits}) AS DOUBLE)" if digits is not None else f"CAST({expr} AS DOUBLE)"


def floor_days_sql(start: str, end: str) -> str:
    return f"CAST(floor(date_diff('microsecond', {start}, {end}) / {float(MICROS_PER_DAY)}) AS BIGINT)"


def nearest_days_sql(start: str, end: str) -> str:
    return f"CAST(floor(date_diff('microsecond', {start}, {end}) / {float(MICROS_PER_DAY)} + 0.5) AS BIGINT)"


def hours_between_sql(start: str, end: str) -> str:
    return f"(date_diff('microsecond', {start}, {end}) / {float(MICROS_PER_HOUR)})"
