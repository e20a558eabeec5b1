"""Date and time expressions for the hourly log numbers.

Log times are GMT. The date is a number ``yyyyMMdd`` and the time a number
``HHmmss``, so 03:00 is 30000 and 00:00:01 is 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_text(hour: Column | str) -> Column:
    """Six-digit ``HHmmss`` text of an hour number; 0 and 1 both become midnight.

    Reports keep times as six digits, but a plotting front end that reads them
    as numbers loses the leading zeros; 1 second past midnight is treated as
    midnight, while other seconds are kept. Numbers that no six digits hold stay as
    they are and so form no valid time.
    """
    return F.when(_c(hour).isin(0, 1), F.lit("000000")).otherwise(six_digit_time(hour))


def six_digit_time(hour: Column | str) -> Column:
    """``HHmmss`` text of an hour number, padded with leading zeros; a negative or longer number is written plainly."""
    text = _c(hour).cast("string")
    return F.when(_c(hour).between(0, 999_999), F.lpad(text, 6, "0")).otherwise(text)


def stamp_timestamp(date: Column | str, time: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` from a ``yyyyMMdd`` date number and ``HHmmss`` time text.

    Returns NULL when they do not form a valid date-time: a date outside eight
    digits, a day that does not exist, or an hour, minute or second out of range.
    """
    d = _c(date)
    t = _c(time)
    valid_text = t.rlike(r"^[0-9]{6}\z") & d.between(10000101, 99991231)
    hh = F.substring(t, 1, 2).cast("int")
    mm = F.substring(t, 3, 2).cast("int")
    ss = F.substring(t, 5, 2).cast("int")
    in_range = (hh < 24) & (mm < 60) & (ss < 60)
    return F.when(
        valid_text & in_range,
        F.try_make_timestamp_ntz(
            (d / 10000).cast("int"), ((d / 100) % 100).cast("int"), d % 100, hh, mm, ss
        ),
    )


def shift_hours(ts: Column | str, hours: int) -> Column:
    """``ts`` moved by a fixed number of hours, with no daylight-saving rule."""
    return _c(ts) + F.make_dt_interval(F.lit(0), F.lit(hours))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(3_600_000_000.0)
