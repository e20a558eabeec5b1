"""Jobs that build tables on storage: the typed Parquet load and the hourly-totals merge."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pageflow.operators import deliveries as dl
from pageflow.operators.logs import classify_lines
from pageflow.plans.lines import dated_lines
from pageflow.plans.raw_files import hour_files
from pageflow.plans.sql_parts import PARSED_LINES_CTE, STAMPED_LINES_CTE, parsed_lines_cte
from pageflow.schemas import PAGEVIEW_COLUMNS, PAGEVIEW_SCHEMA
from pageflow.session import cli_session, work_dir
from pageflow.sources.hourly_totals import read_hourly_totals, rewrite_hours, write_hourly_totals
from pageflow.sources.parquet import write_parquet
from pageflow.sources.text import read_hourly_archive, read_lines, skipped_archive_files

PAGEVIEWS, QUARANTINE = "pageviews", "quarantine"
LOADED = StructType([*PAGEVIEW_SCHEMA, *(StructField(c, StringType()) for c in ("line", "reason", "kind"))])


def run_load(lines: DataFrame, output: str) -> DataFrame:
    """Parse ``lines`` into the table :func:`read_load` returns and the quarantine of :func:`read_quarantine`.

    Both are written in one pass that reads and parses each line once: a single Parquet
    table under ``output/load``, partitioned by kind and then by date. It replaces earlier
    output, so rerunning on the same input leaves the same tables.
    """
    loads = F.col("reason").isNull()
    both = classify_lines(lines).select(
        F.when(loads, PAGEVIEWS).otherwise(QUARANTINE).alias("kind"),
        F.when(loads, F.col("date")).alias("date"),
        *[c for c in PAGEVIEW_COLUMNS if c != "date"],
        F.when(~loads, F.col("line")).alias("line"),
        "reason",
    )
    write_parquet(both, f"{output}/load", partition_by=["kind", "date"])
    return read_load(lines.sparkSession, output)


def read_load(spark: SparkSession, output: str) -> DataFrame:
    """The typed table that :func:`run_load` wrote; a filter on date reads only its folders."""
    loaded = spark.read.schema(LOADED).parquet(f"{output}/load")
    return loaded.where(F.col("kind") == PAGEVIEWS).select(*PAGEVIEW_COLUMNS)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """The lines that :func:`run_load` could not parse, unchanged, with the reason."""
    loaded = spark.read.schema(LOADED).parquet(f"{output}/load")
    return loaded.where(F.col("kind") == QUARANTINE).select("line", "reason")


def run_archive_load(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Load a folder of raw hourly files, gzip or plain, as :func:`run_load` does with dated lines.

    Files whose names lack the hourly shape are listed in ``output/skipped_files`` (CSV).
    """
    skipped = skipped_archive_files(spark, archive).repartition(1)
    skipped.write.mode("overwrite").option("header", "true").csv(f"{output}/skipped_files")
    return run_load(read_hourly_archive(spark, archive), output)


def load_pageviews_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated lines loaded into a date-partitioned Parquet table, read back."""
    return run_load(dated_lines(spark, data_dir), work_dir(spark, "pageview-load"))


LOAD_PAGEVIEWS_PARQUET_SQL = "WITH" + PARSED_LINES_CTE + "\nSELECT * FROM parsed"


def merge_redeliveries(contributions: DataFrame, totals_path: str, changed: DataFrame) -> None:
    """Merge the latest deliveries of the ``changed`` file paths into the totals at ``totals_path``.

    ``contributions`` is :func:`pageflow.operators.deliveries.hourly_contributions`
    of all deliveries. Only the hours those paths cover are recomputed and
    rewritten: rows are updated, inserted or, when no file of the hour still
    has them, deleted.
    """
    touched = contributions.join(changed.select("file_path").distinct(), "file_path", "left_semi")
    hours = touched.select("date", "hour").distinct()
    current = contributions.filter("is_latest").join(hours, ["date", "hour"], "left_semi")
    new_totals = current.groupBy("date", "hour", "lang").agg(
        F.sum("hits").alias("hits"), F.sum("rows").alias("rows")
    )
    rewrite_hours(new_totals, hours, totals_path)


def run_upsert(raw: DataFrame, output: str) -> DataFrame:
    """Build hourly totals from each file's first delivery, then merge all re-deliveries.

    The per-delivery contributions are written once to ``output/contributions``
    so both steps read a stored table rather than re-parsing the raw files.
    """
    spark = raw.sparkSession
    contrib_path = f"{output}/contributions"
    dl.hourly_contributions(raw).write.mode("overwrite").parquet(contrib_path)
    contributions = spark.read.parquet(contrib_path)
    first = contributions.filter(F.col("delivery_no") == 1).groupBy("date", "hour", "lang").agg(
        F.sum("hits").alias("hits"), F.sum("rows").alias("rows")
    )
    totals_path = f"{output}/totals"
    write_hourly_totals(first, totals_path)
    # A re-delivery without any parseable line contributes nothing, yet replaces what its file had.
    changed = dl.deliveries(raw).filter(F.col("delivery_no") > 1).select("file_path")
    merge_redeliveries(contributions, totals_path, changed)
    return read_hourly_totals(spark, totals_path)


def upsert_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals built from first deliveries with later re-deliveries merged in."""
    return run_upsert(hour_files(spark, data_dir), work_dir(spark, "hourly-upsert"))


UPSERT_HOURLY_TOTALS_SQL = (
    "WITH"
    + STAMPED_LINES_CTE
    + ","
    + parsed_lines_cte("stamped")
    + """
SELECT date, hour, lang, CAST(sum(hits) AS BIGINT) AS hits, CAST(count(*) AS BIGINT) AS rows
FROM parsed GROUP BY date, hour, lang"""
)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Command line: load dated lines, or raw hourly files with --raw, into a date-partitioned Parquet table."""
    parser = argparse.ArgumentParser(description="Load page-view logs into a typed Parquet table.")
    parser.add_argument("--input", required=True, help="folder of dated-line text files, or of raw hourly files with --raw")
    parser.add_argument("--output", required=True, help="folder for the typed table and the quarantine of bad lines")
    parser.add_argument("--raw", action="store_true", help="take date and time from the names of the files")
    args = parser.parse_args(argv)
    spark = spark or cli_session("pageview-load")
    if args.raw:
        loaded = run_archive_load(spark, args.input, args.output)
    else:
        loaded = run_load(read_lines(spark, args.input), args.output)
    print(f"loaded {loaded.count()} rows into {args.output}/load")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
