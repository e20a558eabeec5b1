"""Jobs over the typed page-view table (``pageviews``): filters, rankings, totals and sketches."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.operators import aggregates, logs, sketches, traffic
from pageflow.operators.apply import apply_batches as run_batches
from pageflow.plans.lines import TOPIC_REGEX
from pageflow.tables import load_table


def pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "pageviews")


def flag_topic_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page-view row with boolean ``topic``: whether the page matches the topic regex."""
    return logs.flag_pages(pageviews(spark, data_dir), TOPIC_REGEX, "topic")


FLAG_TOPIC_PAGES_SQL = "SELECT *, COALESCE(regexp_matches(page, 'Comet_Tessaly'), false) AS topic FROM pageviews"


def flagged_topic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page-view rows whose topic flag is true, with the six table columns."""
    flagged = logs.flag_pages(pageviews(spark, data_dir), TOPIC_REGEX, "topic")
    return logs.filter_flagged(flagged, "topic").drop("topic")


FLAGGED_TOPIC_ROWS_SQL = "SELECT * FROM pageviews WHERE regexp_matches(page, 'Comet_Tessaly')"


def topic_traffic_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly topic hits per language read from the typed table."""
    return traffic.topic_traffic_typed(pageviews(spark, data_dir), TOPIC_REGEX)


TOPIC_TRAFFIC_TYPED_SQL = """
SELECT date, hour, lang, CAST(sum(hits) AS BIGINT) AS hits FROM pageviews
WHERE regexp_matches(page, 'Comet_Tessaly') GROUP BY date, hour, lang"""


def language_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact language code, ranked from most to fewest."""
    return aggregates.rank_languages(pageviews(spark, data_dir)).withColumn("rank", F.col("rank").cast("int"))


LANGUAGE_ROW_COUNTS_SQL = """
SELECT lang, n, CAST(row_number() OVER (ORDER BY n DESC, lang ASC) AS INTEGER) AS rank
FROM (SELECT lang, CAST(count(*) AS BIGINT) AS n FROM pageviews GROUP BY lang)"""

TOP_LANGUAGES_QUERY = """
SELECT lang, n, CAST(rank AS INT) AS rank FROM (
  SELECT lang, n, row_number() OVER (ORDER BY n DESC, lang ASC) AS rank
  FROM (SELECT lang, count(*) AS n FROM pageviews GROUP BY lang)
) WHERE rank <= 20
ORDER BY rank
"""


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty languages with most rows, in SQL over a view named ``pageviews``."""
    return logs.run_sql(pageviews(spark, data_dir), TOP_LANGUAGES_QUERY, view="pageviews")


TOP_LANGUAGES_SQL = """
SELECT lang, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT lang, n, row_number() OVER (ORDER BY n DESC, lang ASC) AS rank
  FROM (SELECT lang, CAST(count(*) AS BIGINT) AS n FROM pageviews GROUP BY lang)
) WHERE rank <= 20"""


def top_languages_by_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty languages with most hits, with their row counts."""
    top = aggregates.top_languages_by_hits(pageviews(spark, data_dir), 20)
    return top.select("lang", "hits", "n", F.col("rank").cast("int"))


TOP_LANGUAGES_BY_HITS_SQL = """
SELECT lang, hits, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT lang, hits, n, row_number() OVER (ORDER BY hits DESC, lang ASC) AS rank
  FROM (SELECT lang, CAST(sum(hits) AS BIGINT) AS hits, CAST(count(*) AS BIGINT) AS n FROM pageviews GROUP BY lang)
) WHERE rank <= 20"""


def english_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the English project exactly."""
    return logs.filter_language(pageviews(spark, data_dir), "en")


ENGLISH_ROWS_SQL = "SELECT * FROM pageviews WHERE lang = 'en'"

ENGLISH_HEAD_QUERY = """
SELECT date, hour, lang, page, hits, size FROM pageviews
WHERE lang = 'en'
ORDER BY date, hour, page, hits, size NULLS LAST
LIMIT 10
"""


def english_head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten English rows under a fixed order, in SQL."""
    return logs.run_sql(pageviews(spark, data_dir), ENGLISH_HEAD_QUERY, view="pageviews")


ENGLISH_HEAD_ROWS_SQL = ENGLISH_HEAD_QUERY


def select_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page column of every row, duplicates kept."""
    return logs.select_columns(pageviews(spark, data_dir), "page")


SELECT_PAGES_SQL = "SELECT page FROM pageviews"


def total_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and sum, minimum and maximum of hits and of size over the whole table."""
    return aggregates.total_hits(pageviews(spark, data_dir))


TOTAL_HITS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(sum(hits) AS BIGINT) AS hits_sum, min(hits) AS hits_min,
       max(hits) AS hits_max, CAST(sum(size) AS BIGINT) AS size_sum, min(size) AS size_min, max(size) AS size_max
FROM pageviews"""


def hourly_hits_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and rows per GMT date, hour and language over all pages."""
    return aggregates.hourly_hits(pageviews(spark, data_dir), with_rows=True)


HOURLY_HITS_ALL_PAGES_SQL = """
SELECT date, hour, lang, CAST(sum(hits) AS BIGINT) AS hits, CAST(count(*) AS BIGINT) AS rows
FROM pageviews GROUP BY date, hour, lang"""


def language_hour_of_day_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's daily cycle: rows, hits and share of hits per GMT hour of day."""
    return aggregates.hour_of_day_traffic(pageviews(spark, data_dir))


LANGUAGE_HOUR_OF_DAY_TRAFFIC_SQL = """
WITH per_hour AS (
  SELECT lang, CASE WHEN hour >= 0 AND hour < 240000 THEN CAST(hour // 10000 AS INTEGER) END AS hour_of_day,
         CAST(count(*) AS BIGINT) AS rows, CAST(sum(hits) AS BIGINT) AS hits
  FROM pageviews GROUP BY lang, CASE WHEN hour >= 0 AND hour < 240000 THEN CAST(hour // 10000 AS INTEGER) END
), shares AS (
SELECT lang, hour_of_day, rows, hits,
       CASE WHEN sum(hits) OVER (PARTITION BY lang) <> 0
            THEN CAST(hits AS DOUBLE) / CAST(sum(hits) OVER (PARTITION BY lang) AS DOUBLE) END AS share
FROM per_hour)
SELECT * FROM shares WHERE hour_of_day IS NOT NULL"""


def language_project_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and rows of each project code, with its share among projects of the same base language."""
    return aggregates.project_totals(pageviews(spark, data_dir))


LANGUAGE_PROJECT_TOTALS_SQL = """
WITH per_lang AS (
  SELECT split_part(lang, '.', 1) AS base, lang, CAST(count(*) AS BIGINT) AS rows, CAST(sum(hits) AS BIGINT) AS hits
  FROM pageviews GROUP BY split_part(lang, '.', 1), lang
)
SELECT base, lang, rows, hits,
       CASE WHEN sum(hits) OVER (PARTITION BY base) <> 0
            THEN CAST(hits AS DOUBLE) / CAST(sum(hits) OVER (PARTITION BY base) AS DOUBLE) END AS share,
       CAST(count(*) OVER (PARTITION BY base) AS BIGINT) AS projects
FROM per_lang"""


def daily_language_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, hits, bytes and unknown sizes per GMT day and language."""
    return aggregates.daily_language_traffic(pageviews(spark, data_dir))


DAILY_LANGUAGE_TRAFFIC_SQL = """
SELECT date, lang, CAST(count(*) AS BIGINT) AS rows, CAST(sum(hits) AS BIGINT) AS hits,
       CAST(sum(size) AS BIGINT) AS bytes, CAST(count(*) FILTER (WHERE size IS NULL) AS BIGINT) AS null_sizes
FROM pageviews GROUP BY date, lang"""


def page_hits_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and rows per exact (lang, page) over the whole period."""
    return aggregates.page_totals(pageviews(spark, data_dir))


PAGE_HITS_TOTALS_SQL = """
SELECT lang, page, CAST(sum(hits) AS BIGINT) AS hits, CAST(count(*) AS BIGINT) AS rows
FROM pageviews GROUP BY lang, page"""


def top_pages_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-viewed pages of each language."""
    top = aggregates.top_pages_per_language(pageviews(spark, data_dir), 10)
    return top.withColumn("rank", F.col("rank").cast("int"))


TOP_PAGES_PER_LANGUAGE_SQL = """
SELECT lang, CAST(rank AS INTEGER) AS rank, page, hits FROM (
  SELECT lang, page, hits, row_number() OVER (PARTITION BY lang ORDER BY hits DESC, page ASC) AS rank
  FROM (SELECT lang, page, CAST(sum(hits) AS BIGINT) AS hits FROM pageviews GROUP BY lang, page)
) WHERE rank <= 10"""


def page_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (lang, page): first and last GMT date seen, days with traffic, rows and hits."""
    return (
        pageviews(spark, data_dir)
        .groupBy("lang", "page")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("days"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("hits").alias("hits"),
        )
    )


PAGE_ACTIVITY_SPAN_SQL = """
SELECT lang, page, min(date) AS first_date, max(date) AS last_date, CAST(count(DISTINCT date) AS BIGINT) AS days,
       CAST(count(*) AS BIGINT) AS rows, CAST(sum(hits) AS BIGINT) AS hits
FROM pageviews GROUP BY lang, page"""


def approx_distinct_pages_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct pages per language (HyperLogLog++, 1% standard error) and exact rows."""
    return sketches.approx_distinct(pageviews(spark, data_dir), ["lang"], "page", rsd=0.01, name="pages_estimate")


def approx_hits_quantiles_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of hits per language, with exact row counts."""
    return sketches.approx_quantiles(
        pageviews(spark, data_dir), ["lang"], "hits", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], accuracy=10_000
    )


def approx_heavy_hitter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(lang, page) pairs with at least about 1% of all hits, found in one pass."""
    hh = sketches.heavy_hitters(
        pageviews(spark, data_dir), ["lang", "page"], "hits", capacity=2000, threshold=0.0075, limit=50
    )
    return hh.select("lang", "page", F.col("estimate").alias("hits_estimate"), "rank")


def _flag_topic_batch(pdf: pd.DataFrame) -> pd.DataFrame:
    """A user batch function: flag rows whose page matches the topic, row by row."""
    out = pdf.copy()
    out["topic"] = out["page"].str.contains(TOPIC_REGEX, regex=True).fillna(False).astype(bool)
    return out


def apply_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user's pandas batch function run over the whole table: here it flags topic pages.

    The result equals :func:`flag_topic_pages`, which does the same in a JVM expression.
    """
    schema = "date int, hour int, lang string, page string, hits bigint, size bigint, topic boolean"
    return run_batches(pageviews(spark, data_dir), _flag_topic_batch, schema)


APPLY_BATCHES_SQL = FLAG_TOPIC_PAGES_SQL
