"""Date and time columns for grouping, partitioning and run-day selection.

Hit times are UTC text 'yyyy-MM-dd HH:mm:ss'; web-server logs use 'dd/MMM/yyyy:HH:mm:ss',
optionally followed by a UTC offset such as '+0800'. Keys that are plain rearrangements
of validated text are cut from the text, which needs no time zone at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions import logline as L

# Web-log time: day/English month abbreviation/year:time, then optionally ' +hhmm'.
CLF_PATTERN = (r"^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:"
               r"[0-9]{2}:[0-9]{2}:[0-9]{2}( [+-][0-9]{4})?$")
CLF_FORMAT = "dd/MMM/yyyy:HH:mm:ss"
DAY_MS = 86_400_000


def clf_instant(text: Column) -> Column:
    """The instant of a web-log time; without an offset the text is UTC. Null if unreadable."""
    with_offset = F.when(text.rlike(r" [+-][0-9]{4}$"), text).otherwise(F.concat(text, F.lit(" +0000")))
    return F.when(text.rlike(CLF_PATTERN), F.try_to_timestamp(with_offset, F.lit(CLF_FORMAT + " Z")))


def normalize_log_time(df: DataFrame, col: str = "time_local", out: str = "log_time") -> DataFrame:
    """Add ``out``: the web-log time in ``col`` as UTC 'yyyy-MM-dd HH:mm:ss', null when unreadable."""
    return df.withColumn(out, F.date_format(clf_instant(F.col(col)), L.TIME_FORMAT))


def add_time_keys(df: DataFrame, col: str = "time_local") -> DataFrame:
    """Add date, day_key, minute_key, month, hour and clf (web-log text) of a hit time."""
    t = F.col(col)
    return (df.withColumn("date", F.substring(t, 1, 10))
            .withColumn("day_key", L.day_key(t))
            .withColumn("minute_key", F.concat(L.day_key(t), F.substring(t, 12, 2), F.substring(t, 15, 2)))
            .withColumn("month", F.substring(t, 1, 7))
            .withColumn("hour", F.substring(t, 12, 2))
            .withColumn("clf", F.date_format(L.hit_timestamp(t), CLF_FORMAT)))


def add_epoch_millis(df: DataFrame, col: str = "time_local") -> DataFrame:
    """Add epoch_ms of the hit time and day_start_ms of 00:00:00 UTC of its date."""
    ms = L.hit_epoch_ms(F.col(col))
    return df.withColumn("epoch_ms", ms).withColumn("day_start_ms", ms - F.pmod(ms, F.lit(DAY_MS)))


def run_day_key(as_of: dt.date | None = None, offset_days: int = 0) -> Column:
    """'yyyyMMdd' of ``as_of`` (default: today in the session zone) plus ``offset_days``."""
    base = F.lit(as_of) if as_of is not None else F.current_date()
    return F.date_format(F.date_add(base, offset_days), "yyyyMMdd")


def select_run_day(table: DataFrame, as_of: dt.date | None = None, offset_days: int = 0,
                   dt_col: str = "dt") -> DataFrame:
    """Rows of one relative day of a day-partitioned table; prunes partitions at the scan."""
    return table.filter(F.col(dt_col) == run_day_key(as_of, offset_days))
