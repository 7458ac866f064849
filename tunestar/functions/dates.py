"""Epoch conversion and calendar parts.

Times are epoch milliseconds in the log.  They become UTC wall-clock
``timestamp_ntz`` values by adding milliseconds to the epoch literal, which
does not depend on the session time zone (``timestamp_millis`` would).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    """1970-01-01 00:00:00 as a time-zone-free timestamp."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch plus ``ms`` milliseconds, keeping the milliseconds."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_add("MILLISECOND", ms, epoch())


def timestamp_to_epoch_ms(ts: Column | str) -> Column:
    """Inverse of :func:`epoch_ms_to_timestamp` (milliseconds, truncated)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MILLISECOND", epoch(), ts)


def utc_date(ms: Column | str) -> Column:
    """Calendar date of an epoch-millisecond instant, in UTC."""
    return epoch_ms_to_timestamp(ms).cast("date")


def extract_hour(ts: Column) -> Column:
    return F.hour(ts).cast("smallint")


def extract_day(ts: Column) -> Column:
    return F.dayofmonth(ts).cast("smallint")


def extract_week(ts: Column) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(ts).cast("smallint")


def extract_month(ts: Column) -> Column:
    return F.month(ts).cast("smallint")


def extract_year(ts: Column) -> Column:
    """Calendar year (not the ISO week's year)."""
    return F.year(ts).cast("smallint")


def extract_weekday(ts: Column) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(ts) - 1).cast("smallint")


def iso_week_start(d: Column) -> Column:
    """The Monday of the ISO week holding date ``d``."""
    return F.date_trunc("week", d).cast("date")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def format_millis(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS.mmm' text of a timestamp."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS")
