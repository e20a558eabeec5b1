"""Raw hourly log files: deliveries, stamping of lines, and delivery audits.

A delivery is every row sharing (file_path, landed_at). A file may be delivered
again under the same path with corrections; only its latest delivery counts.

Work that depends only on the file (name checks, stamps, lateness) is done on
the delivery table, which has one row per delivery however large the files
are. Lines meet it in one join on (file_path, landed_at). The delivery table
is checkpointed first and its size measured: under ``MAX_BROADCAST_BYTES`` it
is broadcast, so the lines are never shuffled; above it the join shuffles both
sides and adaptive execution splits skewed partitions, so a huge file does not
land in one task. Leaving the choice to adaptive execution alone would start
the shuffle of every line before the small side's size is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageflow.functions.fields import split_fields
from pageflow.functions.filenames import name_date, name_fits, name_time, name_timestamp
from pageflow.functions.timestamps import hours_between
from pageflow.operators.logs import filter_barrier, lines_mentioning, parse_pageviews
from pageflow.session import shared_dir

# Largest estimated size of a delivery table that is broadcast to every task.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Estimated bytes per delivery row besides its path text (times, flags, stamp, overhead).
_ROW_OVERHEAD_BYTES = 96


def deliveries(raw: DataFrame, counts: bool = False) -> DataFrame:
    """One row per delivery with its latest-delivery flag and number.

    Columns: file_path, landed_at, is_latest, delivery_no (1 for the first
    delivery of a path), and with ``counts`` also lines and short_lines (lines
    with fewer than four fields). Without counts only the two key columns of
    the lines are read.
    """
    aggs = (
        [F.count(F.lit(1)).alias("lines"), F.count_if(F.size(split_fields("line")) < 4).alias("short_lines")]
        if counts
        else []
    )
    per = raw.groupBy("file_path", "landed_at").agg(*aggs) if aggs else raw.select("file_path", "landed_at").distinct()
    # Checks on the file name belong to this one-row-per-delivery table; the
    # barrier keeps them from being pushed below the aggregate onto every line.
    per = filter_barrier(per)
    by_path = Window.partitionBy("file_path")
    return per.withColumns(
        {
            "is_latest": F.col("landed_at") == F.max("landed_at").over(by_path),
            "delivery_no": F.row_number().over(by_path.orderBy("landed_at")).cast("int"),
        }
    )


def file_inventory(raw: DataFrame) -> DataFrame:
    """Per delivery: name validity, stamped date and time text, line counts and latest flag."""
    return deliveries(raw, counts=True).select(
        "file_path",
        "landed_at",
        name_fits("file_path").alias("name_ok"),
        name_date("file_path").alias("date"),
        name_time("file_path").alias("time"),
        "lines",
        "short_lines",
        "is_latest",
    )


def rejected_files(raw: DataFrame) -> DataFrame:
    """Deliveries whose base name lacks the hourly shape; their lines are not ingested."""
    per = filter_barrier(raw.groupBy("file_path", "landed_at").agg(F.count(F.lit(1)).alias("lines")))
    return per.filter(~name_fits("file_path"))


def _stamp() -> Column:
    # NULL for a name without the hourly shape. Rows are kept and dropped only
    # after the join on this NULL, so the name check runs once per delivery and
    # is not copied onto every line as an inferred filter.
    return F.concat(name_date("file_path"), F.lit(" "), name_time("file_path"), F.lit(" "))


def counted_deliveries(raw: DataFrame) -> DataFrame:
    """Latest deliveries of every file with the ``yyyyMMdd HHmmss `` stamp; NULL for unfit names."""
    return deliveries(raw).filter(F.col("is_latest")).select("file_path", "landed_at", _stamp().alias("stamp"))


def attach_deliveries(raw: DataFrame, picked: DataFrame) -> DataFrame:
    """Non-empty lines of the ``picked`` deliveries joined with the deliveries' columns.

    ``picked`` has one row per delivery, keyed by (file_path, landed_at). It is
    checkpointed to the shared folder, so it is computed once and its size is
    known; it is broadcast when its estimated size is at most
    ``MAX_BROADCAST_BYTES`` and joined by a shuffle otherwise.
    """
    shared_dir(raw.sparkSession)
    fixed = picked.checkpoint()
    rows, path_chars = fixed.agg(F.count(F.lit(1)), F.sum(F.length("file_path"))).first()
    estimate = rows * _ROW_OVERHEAD_BYTES + 2 * (path_chars or 0)
    # Beyond the limit a sort-merge join is asked for explicitly, so a raised
    # automatic broadcast threshold cannot broadcast the table anyway.
    side = F.broadcast(fixed) if estimate <= MAX_BROADCAST_BYTES else fixed.hint("merge")
    return raw.filter(F.col("line") != "").join(side, ["file_path", "landed_at"], "inner")


def stamp_all_deliveries(raw: DataFrame, picked: DataFrame | None = None) -> DataFrame:
    """Dated lines of every delivery of every fitting file, with its delivery facts.

    ``picked`` is an optional subset of :func:`deliveries`; only its deliveries'
    lines are stamped, so lines of other deliveries are dropped at the join,
    before any parsing. Columns: file_path, landed_at, delivery_no, is_latest, line.
    """
    d = (deliveries(raw) if picked is None else picked).select(
        "file_path", "landed_at", "delivery_no", "is_latest", _stamp().alias("stamp")
    )
    joined = attach_deliveries(raw, d.filter(F.col("stamp").isNotNull()))
    return joined.select(
        "file_path", "landed_at", "delivery_no", "is_latest", F.concat("stamp", "line").alias("line")
    )


def hourly_contributions(raw: DataFrame, regex: str | None = None) -> DataFrame:
    """Each delivery's parsed hits and rows per (date, hour, lang), optionally for one topic.

    All lines of a file carry the file's stamp, so a delivery contributes to a
    single (date, hour). Columns: file_path, landed_at, delivery_no, is_latest,
    date, hour, lang, hits, rows.
    """
    keep = ("file_path", "landed_at", "delivery_no", "is_latest")
    stamped = stamp_all_deliveries(raw)
    if regex is not None:
        stamped = lines_mentioning(stamped, [regex])
    rows = parse_pageviews(stamped, keep=keep)
    if regex is not None:
        rows = rows.filter(F.col("page").rlike(regex))
    return rows.groupBy(*keep, "date", "hour", "lang").agg(
        F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("rows")
    )


def redelivery_corrections(raw: DataFrame) -> DataFrame:
    """How much re-deliveries changed the hourly totals, per (date, hour, lang).

    Only file paths delivered more than once count. For each, its first and
    latest deliveries are parsed; a group's ``first_hits`` and ``first_rows``
    sum the first deliveries, ``latest_hits`` and ``latest_rows`` the latest
    ones (0 when a side has no rows there), and ``hits_change`` is latest minus
    first. ``files`` counts the re-delivered files with rows in the group.

    Deliveries are picked on the delivery table, so lines of files delivered
    once are never parsed. Totals are summed per file first and then per hour,
    two partial aggregates instead of a distinct count.
    """
    d = deliveries(raw).withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("file_path")))
    picked = d.filter((F.col("_copies") > 1) & ((F.col("delivery_no") == 1) | F.col("is_latest")))
    rows = parse_pageviews(stamp_all_deliveries(raw, picked), keep=("file_path", "delivery_no", "is_latest"))
    first = F.col("delivery_no") == 1
    latest = F.col("is_latest")
    per_file = rows.groupBy("file_path", "date", "hour", "lang").agg(
        F.sum(F.when(first, F.col("hits")).otherwise(F.lit(0))).alias("first_hits"),
        F.sum(F.when(latest, F.col("hits")).otherwise(F.lit(0))).alias("latest_hits"),
        F.count_if(first).alias("first_rows"),
        F.count_if(latest).alias("latest_rows"),
    )
    return per_file.groupBy("date", "hour", "lang").agg(
        F.sum("first_hits").alias("first_hits"),
        F.sum("latest_hits").alias("latest_hits"),
        (F.sum("latest_hits") - F.sum("first_hits")).alias("hits_change"),
        F.sum("first_rows").alias("first_rows"),
        F.sum("latest_rows").alias("latest_rows"),
        F.count(F.lit(1)).alias("files"),
    )


def stamp_lines(raw: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Dated lines of the counted deliveries: the file's stamp then the raw line unchanged.

    Empty lines are skipped; repeated lines are kept; a carriage return stays.
    Columns: file_path, line.
    """
    counted = counted_deliveries(raw) if counted is None else counted
    joined = attach_deliveries(raw, counted.filter(F.col("stamp").isNotNull()))
    return joined.select("file_path", F.concat("stamp", "line").alias("line"))


def late_deliveries(raw: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Deliveries landing more than ``max_delay_hours`` after their hour, or re-deliveries.

    Only files whose name fits and forms a valid date-time are considered.
    """
    d = deliveries(raw).select(
        "file_path", "landed_at", "delivery_no", name_timestamp("file_path").alias("file_time")
    )
    d = d.filter(F.col("file_time").isNotNull()).withColumn(
        "delay_hours", hours_between("file_time", "landed_at")
    )
    return d.filter((F.col("delay_hours") > max_delay_hours) | (F.col("delivery_no") > 1)).select(
        "file_path", "landed_at", "file_time", "delay_hours", "delivery_no"
    )


def missing_hours(raw: DataFrame) -> DataFrame:
    """Whole hours between the first and last covered hour that no valid file covers.

    A file covers the hour of its stamped date and time, minutes and seconds
    dropped, whatever folder or delivery it is in. The grid is as long as the
    covered span, independent of data volume.
    """
    files = raw.select("file_path").distinct()
    covered = (
        files.select(F.date_trunc("hour", name_timestamp("file_path")).cast("timestamp_ntz").alias("hour_start"))
        .filter(F.col("hour_start").isNotNull())
        .distinct()
    )
    bounds = covered.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    grid = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    return grid.join(covered, "hour_start", "left_anti")
