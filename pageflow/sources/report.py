"""The hourly report: one headerless CSV file of ``date,time,lang,hits``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.functions.timestamps import six_digit_time
from pageflow.schemas import REPORT_SCHEMA

# Language codes are written as they are; a code holding a comma, quote or
# line break is quoted, leading or trailing blanks are kept, and an empty code
# is written as "" so that it reads back as an empty string, not NULL.
_CSV_WRITE_OPTIONS = {"header": "false", "lineSep": "\n", "emptyValue": '""'}


def write_report(hourly: DataFrame, path: str) -> None:
    """Write (date, hour, lang, hits) rows as one sorted headerless CSV file.

    The time is written as six digits with leading zeros. One task sorts and writes
    the rows, which are already aggregated to one per hour and language.
    """
    out = hourly.select(
        F.col("date").cast("string").alias("date"),
        six_digit_time("hour").alias("time"),
        "lang",
        F.col("hits").cast("string").alias("hits"),
        F.col("hour").alias("_hour"),
        F.col("date").alias("_date"),
    )
    (
        out.orderBy("_date", "_hour", "lang")
        .drop("_date", "_hour")
        .coalesce(1)
        .write.mode("overwrite")
        .options(**_CSV_WRITE_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report back with its declared columns; the first row is data, not a header."""
    return (
        spark.read.schema(REPORT_SCHEMA)
        .option("header", "false")
        .option("lineSep", "\n")
        .option("nullValue", "\u0000")
        .option("mode", "FAILFAST")
        .csv(path)
    )
