"""The typed page-view table in Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageflow.schemas import PAGEVIEW_SCHEMA


def read_parquet(spark: SparkSession, path: str, schema=PAGEVIEW_SCHEMA) -> DataFrame:
    """Load a Parquet table with its declared schema and column order; partitions are discovered."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store ``df`` as Parquet at ``path``, replacing what was there.

    With ``partition_by`` the rows are first rebalanced on those columns, so
    each task writes few folders and adaptive execution splits a hot value
    (one busy date) over several tasks instead of one.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
