"""Column expressions shared by the jobs. All run inside the JVM (no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerostar.schemas import INT_MAX


def month_key(year: Column | str = "year", month: Column | str = "month") -> Column:
    """The ``yyyymm`` month key, ``year * 100 + month`` as INT; NULL if a part is NULL."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return (y.cast("int") * 100 + m.cast("int")).cast("int")


def month_index(key: Column | str) -> Column:
    """Months since year 0 of a ``yyyymm`` key, so that month steps cross year ends."""
    k = F.col(key) if isinstance(key, str) else key
    return F.floor(k / 100).cast("long") * 12 + (k % 100).cast("long") - 1


def key_from_index(index: Column) -> Column:
    """Inverse of :func:`month_index`."""
    return (F.floor(index / 12) * 100 + (index % 12) + 1).cast("int")


def year_of_key(key: Column | str) -> Column:
    """The year of a ``yyyymm`` key (integer division by 100)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.floor(k / 100).cast("int")


def count_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded ``numerator / denominator`` as DOUBLE; NULL when either side is NULL or the divisor is 0."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


def to_int_checked(c: Column | str, what: str) -> Column:
    """Narrow a 64-bit count to INT, raising instead of wrapping when it does not fit."""
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col.isNull(), F.lit(None).cast("int"))
        .when((col > INT_MAX) | (col < -INT_MAX - 1), F.raise_error(F.lit(f"{what} does not fit in a 32-bit INT")).cast("int"))
        .otherwise(col.cast("int"))
    )


def utc_text(ts: Column | str) -> Column:
    """A timestamp as UTC text ``yyyy-MM-dd HH:mm:ss``, with fractional seconds only when non-zero."""
    c = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(c.cast("timestamp")), epoch).cast("string")


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as missing, for sums that ignore both NULL and NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col.cast("double"))


def is_calendar_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """True when the three parts form a real calendar date (no part NULL, the day exists in its month)."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    d = F.col(day) if isinstance(day, str) else day
    in_range = y.isNotNull() & m.isNotNull() & d.isNotNull() & (y >= 1) & (y <= 9999) & m.between(1, 12) & (d >= 1)
    first = F.make_date(
        F.when(in_range, y).otherwise(F.lit(2000)),
        F.when(in_range, m).otherwise(F.lit(1)),
        F.lit(1),
    )
    return F.coalesce(in_range & (d <= F.dayofmonth(F.last_day(first))), F.lit(False))


def calendar_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The DATE of three parts, NULL when they do not form a real calendar date."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    d = F.col(day) if isinstance(day, str) else day
    ok = is_calendar_date(y, m, d)
    return F.when(ok, F.make_date(F.when(ok, y).otherwise(2000), F.when(ok, m).otherwise(1), F.when(ok, d).otherwise(1)))
