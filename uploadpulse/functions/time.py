"""Time conversions and UTC buckets on epoch-nanosecond longs and timestamps.

Everything here is computed on epoch numbers and dates, so results do not
depend on the session time zone. Keys and differences stay on the long
nanosecond value; a timestamp is derived only where one is shown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_SECOND = 1_000_000_000
US_PER_SECOND = 1_000_000
NS_PER_DAY = 86_400 * NS_PER_SECOND
US_PER_DAY = 86_400 * US_PER_SECOND


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a, b) -> Column:
    """Exact integer division of longs, cut toward zero (SQL ``div``)."""
    a = _col(a)
    b = b if isinstance(b, Column) else F.lit(b)
    return F.call_function("div", a, b)


def floor_div(c, divisor: int) -> Column:
    """Exact integer division rounding toward minus infinity."""
    c = _col(c)
    return int_div(c - F.pmod(c, F.lit(divisor)), divisor)


def from_nanos(c) -> Column:
    """Epoch nanoseconds to a timestamp, cut (not rounded) to microseconds."""
    return F.timestamp_micros(floor_div(c, 1000))


def to_nanos(c) -> Column:
    """A timestamp to epoch nanoseconds."""
    return F.unix_micros(_col(c)) * F.lit(1000)


def utc_day(ns) -> Column:
    """The UTC calendar day of an epoch-nanosecond value, as a date."""
    return F.date_from_unix_date(floor_div(ns, NS_PER_DAY).cast("int"))


def day_of_micros(ts) -> Column:
    """The UTC calendar day of a timestamp, as a date."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), US_PER_DAY).cast("int"))


def day_start_ns(ns) -> Column:
    """Epoch nanoseconds of the UTC day start."""
    return floor_div(ns, NS_PER_DAY) * F.lit(NS_PER_DAY)


def month_start_ns(ns) -> Column:
    """Epoch nanoseconds of the UTC month start."""
    return F.unix_date(F.trunc(utc_day(ns), "month")).cast("long") * F.lit(NS_PER_DAY)


def time_bucket(ts, unit: str) -> Column:
    """Start of the UTC ``second``, ``minute``, ``hour`` or ``day`` holding a timestamp, or the
    first day of its ``month`` or ``year`` (as a timestamp)."""
    widths = {"second": US_PER_SECOND, "minute": 60 * US_PER_SECOND, "hour": 3600 * US_PER_SECOND,
              "day": US_PER_DAY}
    ts = _col(ts)
    if unit in widths:
        w = widths[unit]
        return F.timestamp_micros(floor_div(F.unix_micros(ts), w) * F.lit(w))
    if unit in ("month", "year"):
        day = day_of_micros(ts)
        start = F.trunc(day, "month" if unit == "month" else "year")
        return F.timestamp_micros(F.unix_date(start).cast("long") * F.lit(US_PER_DAY))
    raise ValueError(f"unknown unit {unit!r}")


def partition_key(ns, unit: str) -> Column:
    """Storage partition number of an epoch-nanosecond time: ``yyyymm`` for ``month``,
    ``yyyymmdd`` for ``day``."""
    day = utc_day(ns)
    if unit == "month":
        return (F.year(day) * 100 + F.month(day)).cast("int")
    if unit == "day":
        return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")
    raise ValueError(f"unknown unit {unit!r}")


def shift_time(ns, n: int, unit: str) -> Column:
    """Epoch nanoseconds moved by ``n`` seconds, days, calendar months or years.

    Calendar steps keep the time of day and clamp to the month end
    (31 January plus a month is the last day of February).
    """
    ns = _col(ns)
    fixed = {"second": NS_PER_SECOND, "minute": 60 * NS_PER_SECOND, "hour": 3600 * NS_PER_SECOND,
             "day": NS_PER_DAY}
    if unit in fixed:
        return ns + F.lit(n * fixed[unit])
    if unit in ("month", "year"):
        months = n if unit == "month" else 12 * n
        day = utc_day(ns)
        rest = ns - floor_div(ns, NS_PER_DAY) * F.lit(NS_PER_DAY)
        return F.unix_date(F.add_months(day, months)).cast("long") * F.lit(NS_PER_DAY) + rest
    raise ValueError(f"unknown unit {unit!r}")


def elapsed_seconds(start, end, clamp: bool = False) -> Column:
    """``(end - start) / 1e9`` seconds as a double; ``clamp`` floors it at 0."""
    diff = (_col(end) - _col(start)).cast("double") / F.lit(float(NS_PER_SECOND))
    return F.greatest(diff, F.lit(0.0)) if clamp else diff
