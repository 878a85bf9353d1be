"""Zone-free time conversions.

Epoch seconds become ``TIMESTAMP_NTZ`` by adding them to the NTZ epoch, so the
result is a UTC wall-clock time whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ctsentry.functions.once import bound

# Year 1 to year 9999 in epoch seconds: the range TIMESTAMP_NTZ can hold.
_MIN_EPOCH_S = -62135596800
_MAX_EPOCH_S = 253402300799


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """Whole epoch seconds (any integral type) to a UTC TIMESTAMP_NTZ; null
    outside the representable range, however large the number is."""
    return bound(seconds.try_cast("bigint"), lambda s: F.when(
        s.between(_MIN_EPOCH_S, _MAX_EPOCH_S),
        F.timestamp_add("SECOND", s, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")),
    ))


def utc_now_ntz() -> Column:
    """The current time as a UTC TIMESTAMP_NTZ (fixed within one query or micro-batch)."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(F.current_timestamp()),
        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def ntz_to_epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch of a TIMESTAMP_NTZ read as UTC."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
