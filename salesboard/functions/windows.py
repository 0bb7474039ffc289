"""Epoch-aligned tumbling windows over arrival time.

Windows are computed with integer microsecond arithmetic: a sale exactly on a
boundary opens the later window, empty windows produce nothing, and no sale
is ever late (there is no watermark).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_micros(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket holding ts, as epoch microseconds (BIGINT)."""
    size = int(seconds) * 1_000_000
    micros = F.unix_micros(_col(ts))
    return micros - F.pmod(micros, F.lit(size))


def window_start(ts: Column | str, seconds: int) -> Column:
    """Largest multiple of `seconds` since the epoch that is <= ts, as a TIMESTAMP."""
    return F.timestamp_micros(bucket_micros(ts, seconds))


def window_end(ts: Column | str, seconds: int) -> Column:
    """window_start(ts) + seconds, as a TIMESTAMP."""
    return F.timestamp_micros(bucket_micros(ts, seconds) + F.lit(int(seconds) * 1_000_000))


def utc_wall_time(ts: Column | str) -> Column:
    """A TIMESTAMP instant as TIMESTAMP_NTZ holding its UTC wall-clock time, whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
