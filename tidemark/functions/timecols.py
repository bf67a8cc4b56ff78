"""Time columns as epoch milliseconds and window bounds.

Everything is computed from epoch milliseconds with integer arithmetic, so the
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str) -> Column:
    """Milliseconds since the epoch of a timestamp; microseconds are dropped."""
    return F.unix_millis(_col(ts))


def floor_to(ms: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned interval of ``size_ms`` that holds ``ms``."""
    ms = _col(ms)
    return ms - F.pmod(ms - F.lit(offset_ms), F.lit(size_ms))


def window_starts(ms: Column | str, size_ms: int, slide_ms: int | None = None) -> Column:
    """Array of the starts of every window ``[s, s + size)`` that holds ``ms``.

    Windows start at every multiple of ``slide_ms`` (``size_ms`` when tumbling),
    so a time lies in ``ceil(size / slide)`` windows, or fewer when the slide
    does not divide the size. Starts are listed in ascending order.
    """
    slide_ms = slide_ms or size_ms
    ms = _col(ms)
    last = floor_to(ms, slide_ms)
    count = -(-size_ms // slide_ms)
    starts = [last - F.lit((count - 1 - i) * slide_ms) for i in range(count)]
    arr = F.array(*starts)
    if size_ms % slide_ms == 0:
        return arr
    return F.filter(arr, lambda s: s + F.lit(size_ms) > ms)


def utc_day(ms: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond time."""
    ms = _col(ms)
    days = F.floor(ms / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_bucket(ms: Column | str) -> Column:
    """``yyyy-MM-dd--HH`` of an epoch-millisecond time in UTC."""
    ms = _col(ms)
    hour = F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(3_600_000)).cast("int")
    return F.concat(F.date_format(utc_day(ms), "yyyy-MM-dd"), F.lit("--"), F.lpad(hour.cast("string"), 2, "0"))
