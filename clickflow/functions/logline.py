"""Column expressions for splitting access-log lines by position.

A line is split on every single space after trailing spaces (U+0020 only) are removed,
so inner empty tokens survive and quoted fields are not kept together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TOKENS = 12

# Zero-based token positions of the hit fields; time_local is tokens 4 and 5.
GUID, REMOTE_ADDR, REMOTE_USER, DATE, CLOCK, REQUEST, STATUS, BYTES, REFERER = 0, 1, 2, 4, 5, 7, 9, 10, 11

# A status must be an optional sign followed by ASCII digits, and fit in 32 bits.
STATUS_PATTERN = r"^[+-]?[0-9]+$"
# Hit times are exactly 'yyyy-MM-dd HH:mm:ss'.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def tokens(value: Column) -> Column:
    """Tokens of a raw line: trailing spaces removed, then split on each single space."""
    return F.split(F.rtrim(value), " ", -1)


def token(toks: Column, index: int) -> Column:
    """Zero-based token, or null when the line is too short."""
    return F.get(toks, index)


def status_code(status: Column) -> Column:
    """The integer value of a status token, or null when it is not a 32-bit integer."""
    return F.when(status.rlike(STATUS_PATTERN), status.try_cast("int"))


def hit_timestamp(time_local: Column) -> Column:
    """time_local as a timestamp, or null unless it is a real 'yyyy-MM-dd HH:mm:ss' time."""
    # The explicit offset makes the instant independent of the session time zone.
    return F.when(time_local.rlike(TIME_PATTERN),
                  F.try_to_timestamp(F.concat(time_local, F.lit(" +0000")), F.lit(TIME_FORMAT + " Z")))


def hit_epoch_ms(time_local: Column) -> Column:
    """Epoch milliseconds of a UTC 'yyyy-MM-dd HH:mm:ss' time, or null when it is not one."""
    return F.unix_millis(hit_timestamp(time_local))


def day_key(time_local: Column) -> Column:
    """'yyyyMMdd' of a validated 'yyyy-MM-dd HH:mm:ss' text."""
    return F.concat(F.substring(time_local, 1, 4), F.substring(time_local, 6, 2), F.substring(time_local, 9, 2))


def digits_value(text: Column) -> Column:
    """A non-negative integer written in ASCII digits, else null (for byte counts)."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))
