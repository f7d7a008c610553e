"""Epoch seconds and text to wall-clock times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Shanghai"

# Epoch seconds that map to years 0001..9999; anything else reads as null
# instead of failing the job.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799


def epoch_to_local(c: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Wall-clock time in ``zone`` of epoch seconds, as TIMESTAMP_NTZ.

    The seconds are added to the epoch's UTC wall clock, so the session time
    zone and its clock changes play no part.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.between(_MIN_EPOCH, _MAX_EPOCH), _after_epoch(col, zone))


def _after_epoch(seconds: Column, zone: str) -> Column:
    none = F.lit(0)
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        none, none, none, seconds.cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def instant_to_local(c: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Wall-clock time in ``zone`` of a TIMESTAMP (instant) column."""
    col = F.col(c) if isinstance(c, str) else c
    return _after_epoch(F.unix_micros(col).cast("decimal(24,6)") / 1_000_000, zone)


def text_to_local(c: Column | str) -> Column:
    """The wall-clock time that a text names; null if no such date and time exists."""
    return (F.col(c) if isinstance(c, str) else c).try_cast("timestamp_ntz")
