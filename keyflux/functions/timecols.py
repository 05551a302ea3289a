"""Time arithmetic that does not depend on the session time zone.

Windows, hours, days and bucket names are computed from epoch microseconds,
so results are the same whatever ``spark.sql.session.timeZone`` is set to.
Windows are epoch-aligned and half-open: ``[start, start + size)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def size_micros(size: str | int | float) -> int:
    """Window size in microseconds from seconds or a text like ``'2 seconds'``."""
    if isinstance(size, (int, float)):
        return int(round(size * MICROS_PER_SECOND))
    amount, unit = size.strip().split()
    unit = unit.lower().rstrip("s")
    factor = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": MICROS_PER_SECOND,
        "minute": 60 * MICROS_PER_SECOND,
        "hour": MICROS_PER_HOUR,
        "day": MICROS_PER_DAY,
    }[unit]
    return int(float(amount) * factor)


def floor_div(x: Column, d: int) -> Column:
    """Exact integer floor division of a bigint column by a positive constant."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


def floor_time(ts: Column | str, size_us: int) -> Column:
    """Start of the epoch-aligned window of ``size_us`` microseconds holding ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def window_end(start: Column | str, size_us: int) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(start)) + F.lit(size_us))


def hour_start(ts: Column | str) -> Column:
    return floor_time(ts, MICROS_PER_HOUR)


def minute_start(ts: Column | str) -> Column:
    return floor_time(ts, 60 * MICROS_PER_SECOND)


def utc_day(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def hour_bucket(ts: Column | str) -> Column:
    """Hourly folder name ``yyyy-MM-dd--HH`` of ``ts`` in UTC."""
    us = F.unix_micros(_col(ts))
    hour_of_day = floor_div(F.pmod(us, F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR)
    return F.concat(
        utc_day(ts).cast("string"),
        F.lit("--"),
        F.lpad(hour_of_day.cast("int").cast("string"), 2, "0"),
    )


def latency_ms(start: Column | str, end: Column | str) -> Column:
    """Whole milliseconds from ``start`` to ``end``: floor(end us / 1000) - floor(start us / 1000).

    ``unix_millis`` floors, so the difference is exact and may be negative
    (clock skew between the two stamps).
    """
    return F.unix_millis(_col(end)) - F.unix_millis(_col(start))


def whole_millis_between(start: Column | str, end: Column | str) -> Column:
    """Milliseconds from ``start`` to ``end``, truncated toward zero."""
    diff_us = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return ((diff_us - diff_us % F.lit(1000)) / F.lit(1000)).cast("bigint")


def stamp_arrival(df, column: str = "received_at", clock: Column | None = None):
    """Stamp each row with the engine clock (processing time) when it is read.

    ``current_timestamp`` is fixed within a micro-batch, so latencies against
    this stamp need a second, independent stamp from the source.
    """
    return df.withColumn(column, clock if clock is not None else F.current_timestamp())
