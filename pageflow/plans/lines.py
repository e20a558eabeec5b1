"""Jobs over the dated log lines (``dated_lines``): parsing, quarantine and topic searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageflow.operators import logs, traffic
from pageflow.operators.aggregates import rank_languages
from pageflow.operators.sketches import keyed_sample
from pageflow.plans.sql_parts import PARSED_LINES_CTE
from pageflow.tables import load_table

# The topic followed by the page-view jobs, as a case-sensitive regex on page
# titles as stored, and as the SQL wildcard pattern the SQL front end used.
TOPIC_REGEX = "Comet_Tessaly"
TOPIC_PATTERN = "%Comet_Tessaly%"
TOPIC_MENTION = "tessaly"

# Several topics tracked in one pass: (name, regex).
TOPICS = [("comet", "Comet_Tessaly"), ("front", "^Main_Page$"), ("search", "^Special:Search")]


def dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "dated_lines").select("line")


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parse_pageviews(dated_lines(spark, data_dir))


def parse_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed page-view table of all parseable dated lines."""
    return parsed(spark, data_dir)


PARSE_PAGEVIEWS_SQL = "WITH" + PARSED_LINES_CTE + "\nSELECT * FROM parsed"


def drop_partial_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated lines with at least six fields, unchanged."""
    return logs.drop_partial_lines(dated_lines(spark, data_dir))


DROP_PARTIAL_LINES_SQL = "SELECT line FROM dated_lines WHERE len(string_split(line, ' ')) >= 6"


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated lines that parsing drops, with reason 'short' or 'bad_number'."""
    return logs.rejected_lines(dated_lines(spark, data_dir))


REJECTED_LINES_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + """
SELECT line, CASE WHEN nf < 6 THEN 'short' ELSE 'bad_number' END AS reason
FROM typed_lines
WHERE nf < 6 OR date IS NULL OR hour IS NULL OR hits IS NULL"""
)


def count_topic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts at each stage of the topic job, from one scan."""
    return traffic.stage_counts(dated_lines(spark, data_dir), TOPIC_REGEX, "en")


COUNT_TOPIC_LINES_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + """
SELECT CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE nf >= 6) AS BIGINT) AS full_lines,
       CAST(count(*) FILTER (WHERE nf >= 6 AND date IS NOT NULL AND hour IS NOT NULL AND hits IS NOT NULL) AS BIGINT) AS parsed,
       CAST(count(*) FILTER (WHERE nf >= 6 AND date IS NOT NULL AND hour IS NOT NULL AND hits IS NOT NULL
                             AND regexp_matches(page, 'Comet_Tessaly')) AS BIGINT) AS topic_rows,
       CAST(count(*) FILTER (WHERE nf >= 6 AND date IS NOT NULL AND hour IS NOT NULL AND hits IS NOT NULL
                             AND regexp_matches(page, 'Comet_Tessaly') AND lang = 'en') AS BIGINT) AS topic_en_rows
FROM typed_lines"""
)


def find_topic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed English rows whose page matches the topic regex."""
    lines = logs.lines_mentioning(dated_lines(spark, data_dir), [TOPIC_REGEX])
    return logs.find_pages(logs.parse_pageviews(lines), TOPIC_REGEX, "en")


FIND_TOPIC_ROWS_SQL = (
    "WITH" + PARSED_LINES_CTE + "\nSELECT * FROM parsed WHERE lang = 'en' AND regexp_matches(page, 'Comet_Tessaly')"
)


def like_topic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed English rows whose page fits the wildcard pattern %Comet_Tessaly%."""
    lines = logs.lines_fitting_like(dated_lines(spark, data_dir), TOPIC_PATTERN)
    return logs.like_pages(logs.parse_pageviews(lines), TOPIC_PATTERN, "en")


LIKE_TOPIC_ROWS_SQL = "WITH" + PARSED_LINES_CTE + "\nSELECT * FROM parsed WHERE lang = 'en' AND page LIKE '%Comet_Tessaly%'"


def multi_topic_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly hits per language for several topics from one pass."""
    lines = logs.lines_mentioning(dated_lines(spark, data_dir), [rx for _, rx in TOPICS])
    return traffic.multi_topic_traffic(logs.parse_pageviews(lines), TOPICS)


MULTI_TOPIC_TRAFFIC_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + """,
topics(topic, rx) AS (VALUES ('comet', 'Comet_Tessaly'), ('front', '^Main_Page$'), ('search', '^Special:Search'))
SELECT topic, date, hour, lang, CAST(sum(hits) AS BIGINT) AS hits
FROM parsed JOIN topics ON regexp_matches(page, rx)
GROUP BY topic, date, hour, lang"""
)


def topic_page_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page mentioning the topic in any spelling, and which searches catch it."""
    lines = logs.lines_mentioning_any_case(dated_lines(spark, data_dir), TOPIC_MENTION)
    return traffic.topic_page_totals(logs.parse_pageviews(lines), TOPIC_MENTION, TOPIC_REGEX, TOPIC_PATTERN)


TOPIC_PAGE_TOTALS_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + """
SELECT page, CAST(count(*) AS BIGINT) AS rows, CAST(sum(hits) AS BIGINT) AS hits,
       CAST(count(DISTINCT lang) AS BIGINT) AS langs,
       regexp_matches(page, 'Comet_Tessaly') AS by_regex, page LIKE '%Comet_Tessaly%' AS by_like
FROM parsed WHERE contains(lower(page), 'tessaly')
GROUP BY page"""
)


def top_languages_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty languages with most parsed rows, in SQL over a view of the parsed lines."""
    view = parsed(spark, data_dir)
    return logs.run_sql(
        view,
        """
        SELECT lang, n, CAST(rank AS INT) AS rank FROM (
          SELECT lang, n, row_number() OVER (ORDER BY n DESC, lang ASC) AS rank
          FROM (SELECT lang, count(*) AS n FROM parsed_pageviews GROUP BY lang)
        ) WHERE rank <= 20
        """,
        view="parsed_pageviews",
    )


TOP_LANGUAGES_FROM_LINES_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + """
SELECT lang, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT lang, n, row_number() OVER (ORDER BY n DESC, lang ASC) AS rank
  FROM (SELECT lang, CAST(count(*) AS BIGINT) AS n FROM parsed GROUP BY lang)
) WHERE rank <= 20"""
)


def topic_share_of_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's share of a language's hits that went to topic pages."""
    return traffic.topic_share_of_language(parsed(spark, data_dir), TOPIC_REGEX)


TOPIC_SHARE_OF_LANGUAGE_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + """
SELECT date, lang, topic_hits, all_hits,
       CASE WHEN all_hits <> 0 THEN CAST(topic_hits AS DOUBLE) / CAST(all_hits AS DOUBLE) END AS share
FROM (
  SELECT date, lang,
         CAST(sum(CASE WHEN regexp_matches(page, 'Comet_Tessaly') THEN hits ELSE 0 END) AS BIGINT) AS topic_hits,
         CAST(sum(hits) AS BIGINT) AS all_hits
  FROM parsed GROUP BY date, lang
)"""
)


def topic_language_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: topic rows, hits, first and last date, and distinct topic pages."""
    return traffic.topic_language_totals(parsed(spark, data_dir), TOPIC_REGEX)


TOPIC_LANGUAGE_TOTALS_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + """
SELECT lang, CAST(count(*) AS BIGINT) AS rows, CAST(sum(hits) AS BIGINT) AS hits,
       min(date) AS first_date, max(date) AS last_date, CAST(count(DISTINCT page) AS BIGINT) AS pages
FROM parsed WHERE regexp_matches(page, 'Comet_Tessaly')
GROUP BY lang"""
)

REBALANCE_PARTITIONS = 192


def rebalance_topic_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic matches of all languages spread evenly over 192 partitions."""
    lines = logs.lines_mentioning(dated_lines(spark, data_dir), [TOPIC_REGEX])
    return logs.rebalance(logs.find_pages(logs.parse_pageviews(lines), TOPIC_REGEX), REBALANCE_PARTITIONS)


REBALANCE_TOPIC_MATCHES_SQL = "WITH" + PARSED_LINES_CTE + "\nSELECT * FROM parsed WHERE regexp_matches(page, 'Comet_Tessaly')"


def read_delimited_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated lines read as space-delimited text with declared types, nothing dropped for content."""
    return logs.delimited_pageviews(dated_lines(spark, data_dir))


# One row per non-empty line; empty or non-integer fields become NULL.
DELIMITED_CTE = """
split_lines AS (
  SELECT string_split(line, ' ') AS f FROM dated_lines WHERE line <> ''
),
delimited AS (
  SELECT CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS date,
         CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS hour,
         NULLIF(f[3], '') AS lang,
         NULLIF(f[4], '') AS page,
         CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS hits,
         CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS size
  FROM split_lines
)"""

READ_DELIMITED_PAGEVIEWS_SQL = "WITH" + DELIMITED_CTE + "\nSELECT * FROM delimited"


def delimited_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per language of the delimited reading, ranked; NULL lang is its own group, ranked last on ties."""
    return rank_languages(logs.delimited_pageviews(dated_lines(spark, data_dir)))


DELIMITED_LANGUAGE_COUNTS_SQL = (
    "WITH"
    + DELIMITED_CTE
    + """
SELECT lang, n, CAST(row_number() OVER (ORDER BY n DESC, lang ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT lang, CAST(count(*) AS BIGINT) AS n FROM delimited GROUP BY lang)"""
)

def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped dated lines per reason, with the share of all lines, as a data-quality report."""
    classified = logs.classify_lines(dated_lines(spark, data_dir), with_line=False)
    counts = classified.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
    # At most three groups remain (parsed, short, bad_number), so the share's
    # window over all of them is tiny.
    return counts.select(
        F.coalesce("reason", F.lit("parsed")).alias("status"),
        "lines",
        (F.col("lines") / F.sum("lines").over(Window.partitionBy())).alias("share"),
    )


QUARANTINE_SUMMARY_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + """
SELECT COALESCE(reason, 'parsed') AS status, CAST(count(*) AS BIGINT) AS lines,
       count(*) / sum(count(*)) OVER () AS share
FROM (SELECT CASE WHEN nf < 6 THEN 'short'
                  WHEN date IS NULL OR hour IS NULL OR hits IS NULL THEN 'bad_number' END AS reason
      FROM typed_lines)
GROUP BY reason"""
)

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 7


def keyed_sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of dated lines, decided by line text and seed."""
    return keyed_sample(dated_lines(spark, data_dir), "line", SAMPLE_FRACTION, SAMPLE_SEED)
