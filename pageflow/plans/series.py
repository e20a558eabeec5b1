"""Jobs behind the topic plots: the hourly report, its Eastern-time series and summaries.

The series is read back from the written report, as a plotting front end would
read it, so the report's round trip is part of every series job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageflow.operators import traffic
from pageflow.plans.lines import TOPIC_REGEX, dated_lines
from pageflow.plans.sql_parts import TOPIC_HOURLY_CTE, TOPIC_SERIES_CTE
from pageflow.plans.topic_report import run_topic_report
from pageflow.session import work_dir

ZOOM_AFTER = 20150407
ZOOM_BEFORE = 20150421


def topic_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly topic hits per language, written as a one-file report and read back."""
    out = work_dir(spark, "topic-report")
    return run_topic_report(dated_lines(spark, data_dir), out, TOPIC_REGEX)


TOPIC_TRAFFIC_SQL = "WITH" + TOPIC_HOURLY_CTE + "\nSELECT * FROM topic_hourly"


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_traffic(spark, data_dir)


def traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """English topic hits in Eastern standard time, from the report, sorted by time."""
    return traffic.traffic_series(_report(spark, data_dir), "en")


TRAFFIC_SERIES_SQL = "WITH" + TOPIC_SERIES_CTE + "\nSELECT ts, hits, date, hour FROM series"


def traffic_series_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English series for GMT dates strictly between 7 and 21 April 2015."""
    return traffic.traffic_series(_report(spark, data_dir), "en", after=ZOOM_AFTER, before=ZOOM_BEFORE)


TRAFFIC_SERIES_ZOOM_SQL = (
    "WITH" + TOPIC_SERIES_CTE + "\nSELECT ts, hits, date, hour FROM series WHERE date > 20150407 AND date < 20150421"
)


def topic_daily_hits_eastern(spark: SparkSession, data_dir: str) -> DataFrame:
    """English topic hits per Eastern standard calendar day."""
    return traffic.daily_totals(traffic_series(spark, data_dir))


TOPIC_DAILY_HITS_EASTERN_SQL = (
    "WITH"
    + TOPIC_SERIES_CTE
    + "\nSELECT CAST(ts AS DATE) AS day, CAST(sum(hits) AS BIGINT) AS hits, CAST(count(*) AS BIGINT) AS hours"
    + " FROM series GROUP BY CAST(ts AS DATE)"
)


def topic_hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation and maximum of English topic hits per Eastern hour of day."""
    return traffic.hour_of_day_profile(traffic_series(spark, data_dir))


TOPIC_HOUR_OF_DAY_PROFILE_SQL = (
    "WITH"
    + TOPIC_SERIES_CTE
    + """
SELECT CAST(hour(ts) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS n, avg(hits) AS mean_hits,
       stddev_samp(hits) AS sd_hits, max(hits) AS max_hits
FROM series GROUP BY hour(ts)"""
)


def topic_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, the GMT hour with most topic hits and the language's topic total."""
    return traffic.peak_hours(_report(spark, data_dir))


TOPIC_PEAK_HOURS_SQL = (
    "WITH"
    + TOPIC_HOURLY_CTE
    + """
SELECT lang, date, hour, hits, total_hits FROM (
  SELECT lang, date, hour, hits, CAST(sum(hits) OVER (PARTITION BY lang) AS BIGINT) AS total_hits,
         row_number() OVER (PARTITION BY lang ORDER BY hits DESC, date, hour) AS rn
  FROM topic_hourly
) WHERE rn = 1"""
)


def topic_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English Eastern-time series on a complete hourly grid, zero where no data."""
    return traffic.filled_hourly_series(traffic_series(spark, data_dir))


TOPIC_SERIES_FILLED_SQL = (
    "WITH"
    + TOPIC_SERIES_CTE
    + """,
hourly AS (SELECT date_trunc('hour', ts) AS hour_ts, CAST(sum(hits) AS BIGINT) AS hits FROM series GROUP BY 1),
grid AS (
  SELECT CAST(unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS TIMESTAMP) AS hour_ts
  FROM hourly
)
SELECT g.hour_ts, COALESCE(h.hits, 0) AS hits, h.hits IS NULL AS filled
FROM grid g LEFT JOIN hourly h ON g.hour_ts = h.hour_ts"""
)


def topic_rolling_daily_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """English topic hits per Eastern day with their trailing seven-day mean, days without hits as zero."""
    return traffic.rolling_daily_mean(traffic_series(spark, data_dir), 7)


TOPIC_ROLLING_DAILY_HITS_SQL = (
    "WITH"
    + TOPIC_SERIES_CTE
    + """,
daily AS (SELECT CAST(ts AS DATE) AS day, sum(hits) AS hits FROM series GROUP BY 1),
grid AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
filled AS (SELECT g.day, COALESCE(d.hits, 0) AS hits FROM grid g LEFT JOIN daily d ON g.day = d.day)
SELECT day, CAST(hits AS BIGINT) AS hits, CAST(count(*) OVER w AS INTEGER) AS window_days,
       avg(hits) OVER w AS rolling_mean_hits
FROM filled WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""
)


def topic_burst_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """GMT hours in which a language's topic hits reach three times their trailing 24-hour mean."""
    return traffic.burst_hours(_report(spark, data_dir), factor=3.0, min_hits=10, window_hours=24)


TOPIC_BURST_HOURS_SQL = (
    "WITH"
    + TOPIC_HOURLY_CTE
    + """,
timed AS (
  SELECT lang, hits, date,
         CASE WHEN hour IN (0, 1) THEN '000000' WHEN hour BETWEEN 0 AND 999999 THEN lpad(CAST(hour AS VARCHAR), 6, '0')
              ELSE CAST(hour AS VARCHAR) END AS t
  FROM topic_hourly
),
stamped AS (
  SELECT lang, hits, try_strptime(CAST(date AS VARCHAR) || t, '%Y%m%d%H%M%S') AS gmt
  FROM timed
  WHERE regexp_full_match(t, '[0-9]{6}') AND date BETWEEN 10000101 AND 99991231
    AND CAST(substr(t, 1, 2) AS INTEGER) < 24 AND CAST(substr(t, 3, 2) AS INTEGER) < 60
    AND CAST(substr(t, 5, 2) AS INTEGER) < 60
),
hourly AS (
  SELECT lang, date_trunc('hour', gmt) AS hour_ts, sum(hits) AS hits FROM stamped WHERE gmt IS NOT NULL GROUP BY 1, 2
),
scored AS (
  SELECT h.lang, h.hour_ts, h.hits,
         (SELECT coalesce(sum(p.hits), 0) FROM hourly p
          WHERE p.lang IS NOT DISTINCT FROM h.lang AND p.hour_ts >= h.hour_ts - INTERVAL 24 HOUR
            AND p.hour_ts < h.hour_ts) / 24.0 AS baseline,
         (SELECT min(f.hour_ts) FROM hourly f WHERE f.lang IS NOT DISTINCT FROM h.lang) AS first_ts
  FROM hourly h
)
SELECT lang, CAST(hour_ts AS TIMESTAMP) AS hour_ts, CAST(hits AS BIGINT) AS hits, baseline FROM scored
WHERE hour_ts >= first_ts + INTERVAL 24 HOUR AND hits >= 10 AND hits >= 3 * baseline"""
)
