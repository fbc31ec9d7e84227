"""Reading times: local wall-clock times of a city, stored as if UTC.

A reading time is the UTC fetch time plus the city's offset, so windows and
dates computed on it are local hours and local dates.  Message values carry
these times as text; the trailing ``Z`` that some encoders append does not
mean the digits are UTC and is never used to shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms of reading times on the wire.
WALL_CLOCK_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"        # observation messages
ZULU_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"       # metrics and hourly messages
KEY_FORMAT = "yyyy-MM-dd HH:mm:ss"                 # message keys and display


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_reading_time(fetched_at: Column | str, offset_seconds: Column | str) -> Column:
    """UTC fetch time plus a signed offset in seconds, cut to whole seconds."""
    shifted = F.timestamp_add("SECOND", _col(offset_seconds), _col(fetched_at))
    return F.date_trunc("second", shifted)


def parse_wall_clock(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` as a wall-clock time; other text gives null."""
    return F.try_to_timestamp(_col(text), F.lit(WALL_CLOCK_FORMAT))


def parse_zulu_text(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.SSSZ`` keeping its digits; other text gives null."""
    return F.try_to_timestamp(_col(text), F.lit(ZULU_FORMAT))


def wall_clock_text(ts: Column | str) -> Column:
    return F.date_format(_col(ts), WALL_CLOCK_FORMAT)


def zulu_text(ts: Column | str) -> Column:
    return F.date_format(_col(ts), ZULU_FORMAT)


def wall_clock_key(ts: Column | str) -> Column:
    return F.date_format(_col(ts), KEY_FORMAT)
