"""Time arithmetic and formats shared by the counters, rankers and writers.

Window arithmetic is done on whole microseconds since the Unix epoch, so slot
and window boundaries are exact integers and independent of the session time
zone. Text formats assume a UTC session (see ``trendlines.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000

# Clock time written in ranking CSV files.
CLOCK_FORMAT = "HH:mm:ss"
# Time in the banner of a text ranking report.
BANNER_FORMAT = "yyyy/MM/dd HH:mm:ss"
# Creation time in a status document, after its leading weekday and space:
# 'Sat Mar 09 22:30:01 +0000 2024' is read from 'Mar 09 22:30:01 +0000 2024'.
FEED_DATE_FORMAT = "MMM dd HH:mm:ss Z yyyy"
# A well-formed clock time: two digits each, hours 00-23, minutes and seconds 00-59.
CLOCK_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# A status creation time: weekday, month, day, time, '+0000', year.
FEED_DATE_PATTERN = r"\A[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(_col(ts))


def floor_to(ts: str | Column, step_s: int) -> Column:
    """Start of the ``step_s``-second slot holding ``ts``, in epoch microseconds."""
    us = epoch_micros(ts)
    return us - F.pmod(us, F.lit(step_s * MICROS))


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def clock_time(ts: str | Column) -> Column:
    """``HH:mm:ss`` of a timestamp."""
    return F.date_format(_col(ts), CLOCK_FORMAT)


def banner_time(ts: str | Column) -> Column:
    return F.date_format(_col(ts), BANNER_FORMAT)


def parse_clock_time(clock: str | Column, on_date: str) -> Column:
    """Timestamp of ``on_date`` at a ``HH:mm:ss`` clock time; null for bad input."""
    c = _col(clock)
    stamp = F.try_to_timestamp(F.concat_ws(" ", F.lit(on_date), c),
                               F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(c.rlike(CLOCK_PATTERN), stamp)


def parse_feed_date(created_at: str | Column) -> Column:
    """Timestamp of a status's ``created_at`` text; null when it has another form."""
    c = _col(created_at)
    stamp = F.try_to_timestamp(F.substring(c, 5, 2147483647), F.lit(FEED_DATE_FORMAT))
    # The weekday must be the one of the date in UTC; day 0 of the epoch was a Thursday.
    names = F.array(*[F.lit(d) for d in ("Thu", "Fri", "Sat", "Sun", "Mon", "Tue", "Wed")])
    day = F.pmod(F.floor(F.unix_seconds(stamp) / 86400), F.lit(7)).cast("int")
    weekday = F.element_at(names, day + 1)
    return F.when(c.rlike(FEED_DATE_PATTERN) & (weekday == F.substring(c, 1, 3)), stamp)
