"""Event-time columns, computed from epoch milliseconds so no session time zone is involved.

* ``event_instant``: the instant ``event_time`` ms after 1970-01-01 00:00:00 UTC (TIMESTAMP).
* ``window_start_ms``: the epoch-aligned tumbling window holding an instant, ``[start, start+size)``;
  negative times round down (floor), so 1 ms before 1970 falls in the window starting at -60000.
* ``hhmm_label``: the UTC hour and minute of an instant as ``HH:mm``. It is built with integer
  arithmetic instead of ``date_format``, which follows the session time zone and daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_instant(epoch_ms: Column | str) -> Column:
    """TIMESTAMP for epoch milliseconds; exact to the millisecond, time-zone independent."""
    return F.timestamp_millis(_col(epoch_ms))


def instant_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP (the inverse of ``event_instant``)."""
    return F.unix_millis(_col(ts))


def window_start_ms(epoch_ms: Column | str, size_ms: int) -> Column:
    """Start (epoch ms) of the epoch-aligned tumbling window of ``size_ms`` holding the instant."""
    t = _col(epoch_ms)
    return t - F.pmod(t, F.lit(size_ms).cast("bigint"))


def minus_seconds(ts: Column | str, seconds: int) -> Column:
    """An instant moved ``seconds`` earlier (the watermark bound for a given delay)."""
    return _col(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def hhmm_label(epoch_ms: Column | str) -> Column:
    """24-hour ``HH:mm`` of an instant in UTC, zero padded; repeats daily."""
    minute_of_day = F.pmod(F.floor(_col(epoch_ms) / F.lit(MINUTE_MS)), F.lit(1440))
    hours = F.floor(minute_of_day / 60).cast("int")
    minutes = F.pmod(minute_of_day, F.lit(60)).cast("int")
    return F.concat(
        F.lpad(hours.cast("string"), 2, "0"), F.lit(":"), F.lpad(minutes.cast("string"), 2, "0")
    )
