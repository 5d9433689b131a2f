"""Column expressions shared by the reports.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.schema import COMPLETED, MONEY_SUM

_WIDE = "decimal(38,0)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_completed(status: str | Column = "status", value: str = COMPLETED) -> Column:
    """Exact status match: case and spaces count, so the filter reaches the Parquet scan."""
    return col(status) == F.lit(value)


def run_day(day: _dt.date | None) -> _dt.date:
    """``day``, or today: a report takes its date once, when it is called."""
    return day or _dt.date.today()


def day_of(ts: str | Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(col(ts))


def month_of(ts: str | Column) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(col(ts), "month")


def week_of(ts: str | Column) -> Column:
    """The Monday on or before the date."""
    return F.trunc(col(ts), "week")


def weekday_name(d: str | Column) -> Column:
    """English three-letter weekday, 'Mon' to 'Sun'."""
    return F.date_format(col(d), "EEE")


def money_total(c: str | Column = "total_amount") -> Column:
    """Sum of a DECIMAL(10,2) money column, nulls counting 0, 0.00 on no rows."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(MONEY_SUM)


def since(ts: str | Column, start) -> Column:
    """``ts >= start`` for a date or timestamp bound."""
    return col(ts) >= F.lit(_as_timestamp(start))


def before(ts: str | Column, end) -> Column:
    """``ts < end`` for a date or timestamp bound."""
    return col(ts) < F.lit(_as_timestamp(end))


def on_or_before_day(ts: str | Column, day: _dt.date) -> Column:
    """``ts`` falls on ``day`` or earlier, at any time of that day.

    Written as a half-open timestamp range so Parquet statistics can skip row
    groups, instead of casting every value to a date.
    """
    return col(ts) < F.lit(_as_timestamp(day + _dt.timedelta(days=1)))


def within_days(ts: str | Column, first: _dt.date, last: _dt.date) -> Column:
    """``first <= date(ts) <= last`` as a pushable timestamp range."""
    return (col(ts) >= F.lit(_as_timestamp(first))) & on_or_before_day(ts, last)


def _as_timestamp(value):
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    if isinstance(value, str):
        return _dt.datetime.fromisoformat(value)
    raise TypeError(f"expected a date or datetime, got {value!r}")


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def _integer(c: Column, scale: int) -> Column:
    """``c * 10**scale`` as an exact DECIMAL(38,0); ``c`` must have at most ``scale`` places."""
    if scale == 0:
        return c.cast(_WIDE)
    return (c.cast(f"decimal(36,{scale})") * F.lit(10 ** scale).cast(_WIDE)).cast(_WIDE)


def _floor_div(x: Column, y: Column) -> Column:
    """Exact ``floor(x / y)`` for non-negative integer decimals ``x`` and positive ``y``."""
    return ((x - F.pmod(x, y)) / y).cast(_WIDE)


def round_ratio(num: str | Column, den: str | Column, places: int = 2, factor: int = 1,
                num_scale: int = 2, den_scale: int = 0) -> Column:
    """``round(factor * num / den, places)``, half away from zero, as a DOUBLE.

    The quotient is rounded in exact integer arithmetic, so no decimal or
    floating-point intermediate can push a value across a rounding boundary,
    however large the totals grow.  ``num_scale`` and ``den_scale`` are the
    decimal places of the inputs (2 for money, 0 for counts).  Null when
    ``den`` is 0 or either input is null.
    """
    a = _integer(col(num), num_scale)
    b = _integer(col(den), den_scale)
    shift = places + den_scale - num_scale
    mult = factor * 10 ** max(shift, 0)
    a_abs = F.abs(a) * F.lit(mult).cast(_WIDE)
    # A zero divisor is replaced by 1 here and masked below, so ANSI mode never
    # sees a division by zero.
    b_abs = F.when(b == 0, F.lit(1).cast(_WIDE)).otherwise(F.abs(b)) \
        * F.lit(10 ** max(-shift, 0)).cast(_WIDE)
    two = F.lit(2).cast(_WIDE)
    rounded = _floor_div(a_abs * two + b_abs, b_abs * two)
    signed = F.when((a < 0) != (b < 0), -rounded).otherwise(rounded)
    out = signed.cast("double") / F.lit(float(10 ** places))
    return F.when(b != 0, out)
