"""Time columns: epoch microseconds, tumbling windows and join buckets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, functions as F

HOUR = timedelta(hours=1)


def micros(width: timedelta) -> int:
    return int(width / timedelta(microseconds=1))


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def bucket_of(ts: Column | str, width: timedelta) -> Column:
    """Index of the epoch-aligned bucket of ``width`` holding ``ts`` (floor division)."""
    m = epoch_micros(ts)
    w = micros(width)
    # The numerator is an exact multiple of w below 2**53, so the division is exact.
    return ((m - F.pmod(m, F.lit(w))) / F.lit(w)).cast("long")


def window_start(ts: Column | str, width: timedelta = HOUR) -> Column:
    """Start of the epoch-aligned tumbling window of ``width`` holding ``ts``, in UTC."""
    m = epoch_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(micros(width))))
