"""Jobs about single pages, over the typed log, the dated lines and the daily views by title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageflow.operators import pages
from pageflow.operators.logs import parse_pageviews
from pageflow.plans.lines import TOPIC_REGEX, dated_lines
from pageflow.plans.pageviews import pageviews
from pageflow.plans.sql_parts import PARSED_LINES_CTE
from pageflow.session import work_dir
from pageflow.sources.parquet import write_parquet
from pageflow.tables import load_table

CACHE_PERCENTS = [50, 80, 95, 99]


def pages_for_hit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pages of each language a cache needs to serve half, most or nearly all of its hits."""
    return pages.pages_for_hit_share(pageviews(spark, data_dir), CACHE_PERCENTS)


PAGES_FOR_HIT_SHARE_SQL = """
WITH totals AS (SELECT lang, page, sum(hits) AS hits FROM pageviews GROUP BY lang, page),
running AS (
  SELECT lang, hits, row_number() OVER w AS pages, sum(hits) OVER w AS covered_hits,
         count(*) OVER (PARTITION BY lang) AS all_pages, sum(hits) OVER (PARTITION BY lang) AS all_hits
  FROM totals WINDOW w AS (PARTITION BY lang ORDER BY hits DESC, page ROWS UNBOUNDED PRECEDING)
)
SELECT lang, CAST(percent AS INTEGER) AS percent, min(pages) AS pages, CAST(min_by(covered_hits, pages) AS BIGINT) AS covered_hits,
       CAST(min_by(hits, pages) AS BIGINT) AS last_hits, any_value(all_pages) AS all_pages, CAST(any_value(all_hits) AS BIGINT) AS all_hits
FROM running, unnest([50, 80, 95, 99]) AS p(percent)
WHERE all_hits > 0 AND 100 * covered_hits >= percent * all_hits GROUP BY lang, percent"""


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pages of each day and language that rose most above their mean of the week before."""
    return pages.trending_pages(pageviews(spark, data_dir))


TRENDING_PAGES_SQL = """
WITH dated AS (
  SELECT *, CAST(try_strptime(lpad(CAST(date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS day FROM pageviews
  WHERE date BETWEEN 10000101 AND 99991231
),
daily AS (SELECT lang, page, date, day, CAST(sum(hits) AS BIGINT) AS hits FROM dated WHERE day IS NOT NULL GROUP BY ALL),
compared AS (
  SELECT d.date, d.day, d.lang, d.page, d.hits, CAST(coalesce(sum(p.hits), 0) AS BIGINT) AS week_hits
  FROM daily d LEFT JOIN daily p ON p.lang = d.lang AND p.page = d.page AND p.day BETWEEN d.day - 7 AND d.day - 1
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, lang ORDER BY 7 * hits - week_hits DESC, page) AS rank
  FROM compared WHERE 7 * hits > week_hits AND day >= (SELECT min(day) FROM daily) + 7
)
SELECT date, lang, CAST(rank AS INTEGER) AS rank, page, hits, week_hits, hits - week_hits / 7.0::DOUBLE AS rise
FROM ranked WHERE rank <= 10"""


def pages_moving_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """What else readers looked up while the topic was in the news: each page's correlation with it."""
    return pages.pages_moving_with_topic(pageviews(spark, data_dir), TOPIC_REGEX)


PAGES_MOVING_WITH_TOPIC_SQL = """
WITH days AS (SELECT DISTINCT date FROM pageviews),
daily AS (SELECT lang, page, date, sum(hits) AS x FROM pageviews GROUP BY ALL),
topic AS (SELECT lang, date, sum(x) AS y FROM daily WHERE regexp_matches(page, 'Comet_Tessaly') GROUP BY ALL),
grid AS (
  SELECT p.lang, p.page, d.date, coalesce(daily.x, 0)::HUGEINT AS x, coalesce(topic.y, 0)::HUGEINT AS y, daily.x IS NOT NULL AS seen
  FROM (SELECT DISTINCT lang, page FROM daily WHERE NOT regexp_matches(page, 'Comet_Tessaly')) p CROSS JOIN days d
  LEFT JOIN daily ON daily.lang = p.lang AND daily.page = p.page AND daily.date = d.date
  LEFT JOIN topic ON topic.lang = p.lang AND topic.date = d.date
),
sums AS (
  SELECT lang, page, count(*) FILTER (WHERE seen) AS days, CAST(sum(x) AS BIGINT) AS hits,
         count(*) * sum(x * y)::HUGEINT - sum(x)::HUGEINT * sum(y)::HUGEINT AS xy,
         count(*) * sum(x * x)::HUGEINT - sum(x)::HUGEINT * sum(x)::HUGEINT AS xx,
         count(*) * sum(y * y)::HUGEINT - sum(y)::HUGEINT * sum(y)::HUGEINT AS yy
  FROM grid GROUP BY lang, page
)
SELECT lang, page, days, hits,
       CASE WHEN xx > 0 AND yy > 0 THEN xy::DOUBLE / (sqrt(xx::DOUBLE) * sqrt(yy::DOUBLE)) END AS correlation
FROM sums"""


def page_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of one title, and the hits that a search for just one of them misses."""
    return pages.title_variants(load_table(spark, data_dir, "title_views"))


def run_daily_pages(lines: DataFrame, output: str) -> DataFrame:
    """Compact dated lines into ``output/daily_pages``, partitioned by date, and return the table read back.

    A rerun replaces the table.
    """
    days = pages.daily_pages(parse_pageviews(lines))
    path = f"{output}/daily_pages"
    write_parquet(days, path, partition_by=["date"])
    return lines.sparkSession.read.schema(days.schema).parquet(path).select(*days.columns)


def compact_daily_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page histories by day with an hourly breakdown, stored so that they need no scan of the raw log."""
    return run_daily_pages(dated_lines(spark, data_dir), work_dir(spark, "daily-pages"))


COMPACT_DAILY_PAGES_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + """,
hours AS (
  SELECT date, lang, page, CASE WHEN hour BETWEEN 0 AND 239999 THEN hour // 10000 END AS h, count(*) AS rows, sum(hits) AS hits
  FROM parsed GROUP BY ALL
)
SELECT date, lang, page, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(hits) AS BIGINT) AS hits,
       coalesce(string_agg(h || ':' || hits, ' ' ORDER BY h) FILTER (WHERE h IS NOT NULL), '') AS hourly,
       CAST(coalesce(sum(hits) FILTER (WHERE h IS NULL), 0) AS BIGINT) AS other_hits
FROM hours GROUP BY date, lang, page"""
)


def reconcile_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the daily view table and the hourly log disagree about a title's hits."""
    return pages.compare_views(pageviews(spark, data_dir), load_table(spark, data_dir, "title_views"))


def run_title_index(views: DataFrame, output: str) -> DataFrame:
    """Write the word index of all titles to ``output/title_index`` and return it read back.

    Each file holds a range of words in order, so a search reads few of them; a frequent
    word is spread over several. A rerun replaces the index.
    """
    order = ["word", "lang", "page"]
    index = pages.title_index(views)
    path = f"{output}/title_index"
    write_parquet(index.repartitionByRange(*order).sortWithinPartitions(*order), path)
    return views.sparkSession.read.schema(index.schema).parquet(path)


def title_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored index of title words, so that finding a topic's pages needs no scan of the log."""
    return run_title_index(pageviews(spark, data_dir), work_dir(spark, "title-index"))
