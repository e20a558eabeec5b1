"""A Parquet table of hourly totals that is updated by rewriting only touched hours.

The table holds (date, hour, lang, hits, rows) partitioned by date and hour.
An update recomputes the totals of the affected hours and overwrites just
those partitions (dynamic partition overwrite), leaving every other hour's
files in place. An hour left with no rows keeps a single marker row with
``rows = 0`` and a NULL language, which readers skip; this is how groups are
deleted without removing folders.

An hour holds at most one row per language, so no hour can be skewed. Writes
therefore hash rows by (date, hour) into a fixed number of tasks (the
session's shuffle width): every folder gets one file and the folders are
written in parallel. Adaptive coalescing would instead merge such a small
table into one task that writes every folder in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.schemas import HOURLY_TOTALS_SCHEMA

COLUMNS = [f.name for f in HOURLY_TOTALS_SCHEMA.fields]


def _by_hour(df: DataFrame) -> DataFrame:
    """Rows hashed by (date, hour) into the session's shuffle width, kept at that width."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(tasks, "date", "hour")


def write_hourly_totals(totals: DataFrame, path: str) -> None:
    """Create or replace the whole table at ``path``."""
    _by_hour(totals.select(*COLUMNS)).write.mode("overwrite").partitionBy("date", "hour").parquet(path)


def rewrite_hours(totals: DataFrame, hours: DataFrame, path: str) -> None:
    """Replace the partitions of ``hours`` (date, hour) at ``path`` with ``totals``.

    ``totals`` must hold the complete new rows of exactly those hours; hours
    with no rows get the empty-hour marker.
    """
    empty = hours.select("date", "hour").distinct().join(
        totals.select("date", "hour").distinct(), ["date", "hour"], "left_anti"
    )
    markers = empty.select(
        "date",
        "hour",
        F.lit(None).cast("string").alias("lang"),
        F.lit(0).cast("bigint").alias("hits"),
        F.lit(0).cast("bigint").alias("rows"),
    )
    (
        _by_hour(totals.select(*COLUMNS).unionByName(markers))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date", "hour")
        .parquet(path)
    )


def read_hourly_totals(spark: SparkSession, path: str) -> DataFrame:
    """The table's current rows, without empty-hour markers."""
    return spark.read.schema(HOURLY_TOTALS_SCHEMA).parquet(path).filter(F.col("rows") > 0).select(*COLUMNS)
