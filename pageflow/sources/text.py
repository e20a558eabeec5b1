"""Text sources and sinks for log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.functions.filenames import HOURLY_NAME
from pageflow.schemas import PAGEVIEW_SCHEMA


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``, in column ``line``.

    Lines end only at '\\n', so a bare carriage return stays inside its line.
    Plain files are split across tasks; a gzip file is read by one task.
    """
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def read_raw_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of raw hourly log files with the path and landing time of each file.

    ``landed_at`` is the file's modification time, which is when it was
    delivered to storage. Columns: file_path, landed_at, line.
    """
    df = spark.read.option("lineSep", "\n").text(path)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("line"),
    )


def _is_hourly(name: Column) -> Column:
    return name.rlike(HOURLY_NAME)


def read_hourly_archive(spark: SparkSession, path: str) -> DataFrame:
    """Dated lines of a folder of raw hourly files and its subfolders, in column ``line``.

    Files may be gzip-compressed (``.gz``) or plain, mixed at will. Date and time come
    from each file's name; files with other names and empty lines are skipped. Each file
    counts once, so the folder should hold no second delivery of a file. A gzip file is
    read by one task, a plain one by several.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    name = F.col("_metadata.file_name")
    stamp = F.concat(F.regexp_extract(name, HOURLY_NAME, 1), F.lit(" "), F.regexp_extract(name, HOURLY_NAME, 2))
    return text.where(_is_hourly(name) & (F.col("value") != "")).select(F.concat(stamp, F.lit(" "), "value").alias("line"))


def skipped_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """The files that :func:`read_hourly_archive` skips for their name: (file_path, bytes). No file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    name = F.substring_index("path", "/", -1)
    return files.where(~_is_hourly(name)).select(F.col("path").alias("file_path"), F.col("length").alias("bytes"))


def read_delimited(spark: SparkSession, path: str, schema=PAGEVIEW_SCHEMA, sep: str = " ") -> DataFrame:
    """Headerless delimited text with declared column types and quoting turned off.

    Missing fields are NULL, extra fields are ignored, and a value that does
    not convert becomes NULL without dropping the row.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("quote", "\u0000")
        .option("mode", "PERMISSIVE")
        .option("lineSep", "\n")
        .csv(path)
    )


def write_lines(df: DataFrame, path: str, files: int | None = None, compression: str | None = None) -> None:
    """Write column ``line`` as text files, replacing ``path``.

    ``files`` fixes the number of output files with a round-robin shuffle;
    otherwise each task writes its own file.
    """
    out = df.select("line")
    if files is not None:
        out = out.repartition(files)
    writer = out.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
