"""Splitting log lines into fields and checking integer text.

A log line is split at every single space, so two spaces make an empty field
and a trailing space makes an empty last field. Tabs and carriage returns are
ordinary characters. These expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: an optional minus sign, then ASCII digits only. "\z" is the true
# end of input; Java's "$" would also accept a trailing carriage return.
INTEGER_TEXT = r"^-?[0-9]+\z"


def split_fields(line: Column | str) -> Column:
    """Array of the fields of ``line`` split at every single space."""
    return F.split(F.col(line) if isinstance(line, str) else line, " ", -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field ``index``, or NULL when the line is shorter."""
    return F.get(fields, index)


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is an optional '-' followed by digits only."""
    return F.coalesce(text.rlike(INTEGER_TEXT), F.lit(False))


def integer_or_null(text: Column, type_name: str) -> Column:
    """``text`` as ``type_name`` ('int' or 'bigint') when it is integer text in range, else NULL."""
    return F.when(is_integer_text(text), text.try_cast(type_name))
