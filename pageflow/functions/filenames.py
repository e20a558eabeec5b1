"""Reading the date and time of an hourly log file from its name.

Hourly files are named like ``pagecounts-yyyyMMdd-HHmmss.gz``: a prefix without
hyphens, a hyphen, eight date digits, a hyphen and six time digits; anything
may follow. The date and time exist only in the name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pageflow.functions.timestamps import stamp_timestamp

HOURLY_NAME = r"^[^-]+-([0-9]{8})-([0-9]{6})"


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def name_fits(path: Column | str) -> Column:
    """True when the base name has the hourly-file shape."""
    return F.coalesce(base_name(path).rlike(HOURLY_NAME), F.lit(False))


def name_date(path: Column | str) -> Column:
    """The eight date digits of a fitting name as text, else NULL."""
    return F.when(name_fits(path), F.regexp_extract(base_name(path), HOURLY_NAME, 1))


def name_time(path: Column | str) -> Column:
    """The six time digits of a fitting name as text, else NULL."""
    return F.when(name_fits(path), F.regexp_extract(base_name(path), HOURLY_NAME, 2))


def name_timestamp(path: Column | str) -> Column:
    """The file's date and time as ``TIMESTAMP_NTZ``; NULL when not a valid date-time."""
    return stamp_timestamp(name_date(path).cast("int"), name_time(path))
