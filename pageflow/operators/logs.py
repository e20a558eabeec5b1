"""Parsing, filtering and searching page-view log records.

Dated lines hold ``yyyyMMdd HHmmss lang page hits size`` separated by single
spaces. Parsing keeps lines with at least six fields whose date and hour are
integer text within INT and whose hits are integer text within BIGINT; a bad
size becomes NULL. Everything is expressed with built-in column functions, so a
parse is one pipelined scan with no shuffle and no Python worker.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.functions.fields import field, integer_or_null, split_fields
from pageflow.schemas import PAGEVIEW_COLUMNS

MIN_FIELDS = 6


def drop_partial_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep lines with at least six single-space-separated fields, unchanged."""
    return lines.filter(F.size(split_fields(line_col)) >= MIN_FIELDS)


def _split_once(lines: DataFrame, line_col: str, keep: tuple[str, ...], with_line: bool = True) -> DataFrame:
    """Lines with their field count and first six fields, splitting each line once.

    Each step reads the previous step's columns, and Catalyst keeps such
    projections apart instead of repeating the split inside every field.
    """
    line = [F.col(line_col).alias("line")] if with_line else []
    parts = lines.select(*keep, *line, split_fields(line_col).alias("_f"))
    return parts.select(
        *keep,
        *(["line"] if with_line else []),
        F.size("_f").alias("_n"),
        *[field(F.col("_f"), i).alias(f"_t{i}") for i in range(MIN_FIELDS)],
    )


def classify_lines(
    lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (), with_line: bool = True
) -> DataFrame:
    """Every line with its parsed fields and a ``reason`` it would be dropped.

    ``reason`` is NULL for a line that parses, 'short' for fewer than six
    fields, and 'bad_number' when date, hour or hits is not integer text in
    range. The parsed and rejected sets come from this one expression, so
    together they always account for every input line. Columns in ``keep``
    are carried along in front; ``with_line=False`` leaves out the line itself.
    """
    line = ["line"] if with_line else []
    fields = _split_once(lines, line_col, keep, with_line)
    typed = fields.select(
        *keep,
        *line,
        "_n",
        integer_or_null(F.col("_t0"), "int").alias("date"),
        integer_or_null(F.col("_t1"), "int").alias("hour"),
        F.col("_t2").alias("lang"),
        F.col("_t3").alias("page"),
        integer_or_null(F.col("_t4"), "bigint").alias("hits"),
        F.col("_t5").alias("_size_text"),
    )
    reason = F.when(F.col("_n") < MIN_FIELDS, F.lit("short")).when(
        F.col("date").isNull() | F.col("hour").isNull() | F.col("hits").isNull(), F.lit("bad_number")
    )
    # Later filters must not be pushed below the parse: pushing would inline the
    # whole parse into the filter and evaluate it again there. The size does not
    # decide whether a line is kept, so it is converted above the boundary,
    # where a job that never reads it does not compute it.
    fixed = filter_barrier(
        typed.select(*keep, *line, "date", "hour", "lang", "page", "hits", "_size_text", reason.alias("reason"))
    )
    size = integer_or_null(F.col("_size_text"), "bigint").alias("size")
    return fixed.select(*keep, *line, "date", "hour", "lang", "page", "hits", size, "reason")


def filter_barrier(df: DataFrame) -> DataFrame:
    """``df`` unchanged, behind a boundary that later filters are not pushed through.

    A generator over a one-element array is such a boundary: its output columns
    are new to the optimizer, so a filter on them stays above it. It adds no
    shuffle and stays inside the same code-generated stage.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def parse_pageviews(
    lines: DataFrame, line_col: str = "line", strict: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The typed page-view table of the parseable lines, in the declared schema.

    With ``strict=True`` a bad line raises an error when the plan runs instead
    of being dropped. Columns in ``keep`` are carried along in front.
    """
    classified = classify_lines(lines, line_col, keep, with_line=strict)
    if strict:
        classified = classified.withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(), F.raise_error(F.concat(F.lit("unparseable line: "), F.col("line")))),
        )
    return classified.filter(F.col("reason").isNull()).select(*keep, *PAGEVIEW_COLUMNS)


def rejected_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that parsing drops, unchanged, with the reason: a quarantine."""
    return classify_lines(lines, line_col).filter(F.col("reason").isNotNull()).select("line", "reason")


def delimited_pageviews(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Read lines as headerless space-delimited text with declared types.

    Unlike :func:`parse_pageviews` nothing is dropped for content: missing or
    empty fields are NULL, fields after the sixth are ignored, numbers that are
    not integer text become NULL, and a double quote is an ordinary character.
    Empty lines are skipped, as a text reader skips blank records.
    """
    fields = _split_once(lines.filter(F.col(line_col) != ""), line_col, (), with_line=False)

    def text(i: int) -> Column:
        v = F.col(f"_t{i}")
        return F.when(v != "", v)

    return fields.select(
        integer_or_null(text(0), "int").alias("date"),
        integer_or_null(text(1), "int").alias("hour"),
        text(2).alias("lang"),
        text(3).alias("page"),
        integer_or_null(text(4), "bigint").alias("hits"),
        integer_or_null(text(5), "bigint").alias("size"),
    )


def select_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Project columns, keeping duplicate rows."""
    return df.select(*cols)


def filter_language(df: DataFrame, lang: str | None) -> DataFrame:
    """Rows whose ``lang`` equals ``lang`` exactly ('en' excludes 'en.d' and 'EN'); all rows for None."""
    return df if lang is None else df.filter(F.col("lang") == F.lit(lang))


def topic_match(regex: str, col: str = "page") -> Column:
    """Unanchored, case-sensitive Java regex search on ``col``; never NULL for a non-NULL column."""
    return F.col(col).rlike(regex)


# Characters with a meaning in Java regular expressions; a pattern without any
# of them matches exactly where its text occurs.
REGEX_SYNTAX = frozenset("\\^$.|?*+()[]{}")


def literal_text(regex: str) -> str | None:
    """``regex`` itself when it is plain text with no regex syntax, else None."""
    return regex if regex and not (set(regex) & REGEX_SYNTAX) else None


def required_line_text(regex: str) -> str | None:
    """Text that every parsed line whose page matches ``regex`` must contain, or None.

    A page is the fourth field, so in its line it follows a single space. A
    plain-text pattern must occur in the line; with a leading ``^`` it must
    occur right after a space. A trailing ``$`` is dropped: in Java it also
    matches before a final carriage return, so it promises no following space.
    """
    body, prefix = regex, ""
    if body.startswith("^"):
        body, prefix = body[1:], " "
    if body.endswith("$") and not body.endswith("\\$"):
        body = body[:-1]
    text = literal_text(body)
    return None if text is None else prefix + text


def lines_mentioning(lines: DataFrame, regexes: list[str], line_col: str = "line") -> DataFrame:
    """Lines that may hold a page matching any of ``regexes``: a cheap test before parsing.

    A page is part of its line, so a page matching a plain-text pattern means
    the line holds that text too (see :func:`required_line_text`); lines
    without it cannot match and are dropped before they are split. This is
    only a necessary condition: the page must still be matched after parsing.
    If any pattern has no such text, every line is kept.
    """
    texts = [required_line_text(r) for r in regexes]
    if not texts or any(t is None for t in texts):
        return lines
    test = F.lit(False)
    for t in texts:
        test = test | F.col(line_col).contains(t)
    return lines.filter(test)


def lines_mentioning_any_case(lines: DataFrame, text: str, line_col: str = "line") -> DataFrame:
    """Lines whose lower-cased text contains ``text`` lower-cased: a cheap test before parsing.

    Lower-casing a page gives the same characters as lower-casing it inside
    its line, so a page that mentions ``text`` in any case means its line does
    too. Only a necessary condition: the page must still be checked after
    parsing.
    """
    return lines.filter(F.lower(F.col(line_col)).contains(text.lower()))


def like_required_texts(pattern: str) -> list[str] | None:
    """The literal pieces of a SQL wildcard pattern that every matching page contains.

    '%' and '_' split the pattern; each non-empty piece between them must occur
    in a matching value. A pattern with a backslash escape returns None.
    """
    if "\\" in pattern:
        return None
    return [t for t in re.split(r"[%_]", pattern) if t]


def lines_fitting_like(lines: DataFrame, pattern: str, line_col: str = "line") -> DataFrame:
    """Lines holding every literal piece of ``pattern``: a cheap test before parsing.

    A page is part of its line, so a page fitting the pattern means its line
    holds each piece. Only a necessary condition: the page must still be
    matched after parsing. Lines are all kept when no piece can be used.
    """
    texts = like_required_texts(pattern)
    if not texts:
        return lines
    test = F.lit(True)
    for t in texts:
        test = test & F.col(line_col).contains(t)
    return lines.filter(test)


def find_pages(df: DataFrame, regex: str, lang: str | None = None) -> DataFrame:
    """Rows whose page contains a match of ``regex``, optionally in one language."""
    return filter_language(df, lang).filter(topic_match(regex))


def like_pages(df: DataFrame, pattern: str, lang: str | None = None) -> DataFrame:
    """Rows whose page fits the SQL wildcard ``pattern`` ('%' any run, '_' one character)."""
    return filter_language(df, lang).filter(F.col("page").like(pattern))


def flag_pages(df: DataFrame, regex: str, name: str = "topic") -> DataFrame:
    """Add boolean column ``name``: whether page contains a match of ``regex``; keeps every row."""
    return df.withColumn(name, F.coalesce(topic_match(regex), F.lit(False)))


def filter_flagged(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose boolean column ``flag`` is true."""
    return df.filter(F.col(flag))


def filter_dates(df: DataFrame, after: int, before: int, col: str = "date") -> DataFrame:
    """Rows with ``after < date < before``; both bounds are exclusive."""
    return df.filter((F.col(col) > after) & (F.col(col) < before))


def head_rows(df: DataFrame, n: int, order_by: list[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows under ``order_by``; plans as a per-partition top-k, not a full sort."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def run_sql(df: DataFrame, query: str, view: str = "pageviews") -> DataFrame:
    """Register ``df`` as temporary view ``view`` and run ``query`` against it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query)


def rebalance(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows evenly over ``partitions`` partitions without changing content.

    A fixed count uses round-robin repartitioning, which adaptive execution
    keeps as asked; with no count, the rebalance hint lets adaptive execution
    choose partition sizes.
    """
    if partitions is None:
        return df.hint("rebalance")
    return df.repartition(partitions)
