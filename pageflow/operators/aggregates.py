"""Counts, sums, rankings and grouped statistics over page-view tables.

Grouped aggregates plan as a partial hash aggregate before the shuffle and a
final one after it, so a hot key such as the main page is combined inside each
map task and never ships its raw rows. Rankings over a per-group top-k use a
row-number filter, which Spark turns into a per-partition group limit before
the exchange, so a language with millions of pages ships only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def count_by_language(df: DataFrame) -> DataFrame:
    """Rows, not hits, per exact ``lang`` value."""
    return df.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))


def _ranked(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    # A window without PARTITION BY gathers its input in one task; it is only
    # applied to tables already reduced to one row per group.
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_languages(df: DataFrame) -> DataFrame:
    """All languages by descending row count, ties by code; ``rank`` starts at 1."""
    counts = count_by_language(df)
    return _ranked(counts, [F.desc("n"), F.asc_nulls_last("lang")]).orderBy("rank")


def top_languages(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` languages with the most rows, with their rank."""
    return rank_languages(df).filter(F.col("rank") <= k)


def top_languages_by_hits(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` languages with the most hits, with hits, row count and rank."""
    per_lang = df.groupBy("lang").agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("n"))
    ranked = _ranked(per_lang, [F.desc("hits"), F.asc_nulls_last("lang")])
    return ranked.filter(F.col("rank") <= k).orderBy("rank")


def hourly_hits(df: DataFrame, with_rows: bool = False) -> DataFrame:
    """Hits per (date, hour, lang); hours without rows stay absent."""
    aggs = [F.sum("hits").alias("hits")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    return df.groupBy("date", "hour", "lang").agg(*aggs)


def daily_language_traffic(df: DataFrame) -> DataFrame:
    """Per (date, lang): rows, hits, bytes served and rows with unknown size."""
    return df.groupBy("date", "lang").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("hits").alias("hits"),
        F.sum("size").alias("bytes"),
        F.count_if(F.col("size").isNull()).alias("null_sizes"),
    )


def hour_of_day_traffic(df: DataFrame) -> DataFrame:
    """Per (lang, GMT hour of day): rows, hits and the hour's share of the language's hits.

    The hour of day is the ``HHmmss`` number divided by 10,000; rows whose
    number is outside 0-235959 are left out, but their hits count in the language's
    total. ``share`` is NULL when that total is zero. The share's window runs over the aggregated
    table, at most 25 rows per language.
    """
    hour = F.col("hour")
    hour_of_day = F.when((hour >= 0) & (hour < 240000), (hour / 10000).cast("int"))
    per_hour = df.groupBy("lang", hour_of_day.alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("hits").alias("hits")
    )
    total = F.sum("hits").over(Window.partitionBy("lang"))
    return per_hour.withColumn(
        "share", F.when(total != 0, F.col("hits").cast("double") / total.cast("double"))
    ).filter(F.col("hour_of_day").isNotNull())


def project_totals(df: DataFrame) -> DataFrame:
    """Per (base, lang): rows, hits, the project's share of its base's hits and the base's project count.

    A language code names a project: the text before its first '.' is the base
    ('en' for 'en', 'en.d' and 'en.b'), so sister projects of one language can be
    compared. ``share`` is NULL when the base's hits sum to zero. The windows run
    over the aggregated table, one row per project code.
    """
    base = F.substring_index(F.col("lang"), ".", 1)
    per_lang = df.groupBy(base.alias("base"), "lang").agg(F.count(F.lit(1)).alias("rows"), F.sum("hits").alias("hits"))
    by_base = Window.partitionBy("base")
    total = F.sum("hits").over(by_base)
    return per_lang.select(
        "base",
        "lang",
        "rows",
        "hits",
        F.when(total != 0, F.col("hits").cast("double") / total.cast("double")).alias("share"),
        F.count(F.lit(1)).over(by_base).alias("projects"),
    )


def page_totals(df: DataFrame) -> DataFrame:
    """Hits and rows per exact (lang, page) over the whole table."""
    return df.groupBy("lang", "page").agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("rows"))


def top_pages_per_language(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages with most hits in each language, ties by page; rank starts at 1."""
    totals = df.groupBy("lang", "page").agg(F.sum("hits").alias("hits"))
    w = Window.partitionBy("lang").orderBy(F.desc("hits"), F.asc("page"))
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("lang", "rank", "page", "hits")
    )


def total_hits(df: DataFrame) -> DataFrame:
    """One row: row count and sum, minimum and maximum of hits and of size."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("hits").alias("hits_sum"),
        F.min("hits").alias("hits_min"),
        F.max("hits").alias("hits_max"),
        F.sum("size").alias("size_sum"),
        F.min("size").alias("size_min"),
        F.max("size").alias("size_max"),
    )


def reduce_column(df: DataFrame, value: str, how: str = "sum") -> DataFrame:
    """Reduce one column of the whole table with sum, min or max."""
    fns = {"sum": F.sum, "min": F.min, "max": F.max}
    if how not in fns:
        raise ValueError(f"unsupported reduction {how!r}; use one of {sorted(fns)}")
    return df.agg(fns[how](value).alias(f"{value}_{how}"))


def group_moments(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: all rows, non-NULL values, mean and sample standard deviation.

    Spark merges partial moments with a numerically stable update, so values
    near 1e9 with a spread of 1 keep their precision; ``sd`` is NULL below two
    values and ``mean`` is NULL with none.
    """
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
    )
