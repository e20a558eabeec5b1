"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps then start from files that survive a lost executor instead of
    recomputing everything before them.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Tables of at most so many narrow rows are sent to all tasks rather than shuffled against.
SMALL_ROWS = 1_000_000


def stored_ids(df: DataFrame, name: str) -> DataFrame:
    """Store a table of ids and mark it for broadcast if it turns out small; a large one is joined by a shuffle."""
    ids = stored(df, name)
    return F.broadcast(ids) if ids.count() <= SMALL_ROWS else ids
