"""Jobs over raw hourly log files (``hour_files``): ingest, audits and the raw-to-report job.

``hour_files`` holds one row per line of each delivered file with the file's
path and landing time. The same jobs run on real folders of log files through
:func:`pageflow.sources.text.read_raw_log_files`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.operators import deliveries as dl
from pageflow.operators.logs import lines_mentioning
from pageflow.operators.traffic import topic_traffic
from pageflow.plans.lines import TOPIC_REGEX
from pageflow.plans.sql_parts import STAMPED_LINES_CTE, parsed_lines_cte
from pageflow.session import cli_session, work_dir
from pageflow.sources.report import read_report, write_report
from pageflow.sources.text import read_raw_log_files, write_lines
from pageflow.tables import load_table


def hour_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "hour_files").select("file_path", "landed_at", "line")


def run_ingest(raw: DataFrame, output: str, text_files: int | None = None) -> DataFrame:
    """Stamp the latest delivery of each fitting file and write the results under ``output``.

    Writes ``output/staged`` (Parquet of file_path and line), ``output/lines``
    (the dated lines as text, one per row) and ``output/rejected_files`` (CSV of
    deliveries whose name lacks the hourly shape). Returns the staged table read
    back, so later steps start from the written copy instead of the raw scan.
    """
    spark = raw.sparkSession
    staged_path = f"{output}/staged"
    dl.stamp_lines(raw).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    write_lines(staged, f"{output}/lines", files=text_files)
    dl.rejected_files(raw).repartition(1).write.mode("overwrite").option("header", "true").csv(f"{output}/rejected_files")
    return staged


def ingest_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated lines of every fitting file's latest delivery, written as text; rows are (file_path, line)."""
    return run_ingest(hour_files(spark, data_dir), work_dir(spark, "ingest"))


INGEST_RAW_LOGS_SQL = "WITH" + STAMPED_LINES_CTE + "\nSELECT file_path, line FROM stamped"


def run_raw_topic_report(raw: DataFrame, output: str, regex: str, lang: str | None = None) -> DataFrame:
    """From raw files straight to the hourly topic report at ``output/report``; returns it read back.

    Files whose names lack the hourly shape are listed in ``output/rejected_files``.
    """
    # The latest delivery of each file is decided on all lines; only the lines
    # that can hold a matching page are joined to it and stamped.
    candidates = lines_mentioning(raw, [regex])
    stamped = dl.stamp_lines(candidates, counted=dl.counted_deliveries(raw))
    write_report(topic_traffic(stamped, regex, lang), f"{output}/report")
    dl.rejected_files(raw).repartition(1).write.mode("overwrite").option("header", "true").csv(f"{output}/rejected_files")
    return read_report(raw.sparkSession, f"{output}/report")


def topic_traffic_from_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly topic hits per language computed from the raw hourly files in one job."""
    return run_raw_topic_report(hour_files(spark, data_dir), work_dir(spark, "raw-topic-report"), TOPIC_REGEX)


TOPIC_TRAFFIC_FROM_RAW_FILES_SQL = (
    "WITH"
    + STAMPED_LINES_CTE
    + ","
    + parsed_lines_cte("stamped")
    + """
SELECT date, hour, lang, CAST(sum(hits) AS BIGINT) AS hits FROM parsed
WHERE regexp_matches(page, 'Comet_Tessaly') GROUP BY date, hour, lang"""
)


def raw_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivery: name check, stamped date and time, line counts, latest flag."""
    return dl.file_inventory(hour_files(spark, data_dir))


RAW_FILE_INVENTORY_SQL = (
    "WITH"
    + STAMPED_LINES_CTE
    + """
SELECT d.file_path, d.landed_at, d.name_ok,
       CASE WHEN d.name_ok THEN d.d8 END AS date, CASE WHEN d.name_ok THEN d.t6 END AS time,
       c.lines, c.short_lines, d.is_latest
FROM raw_deliveries d JOIN (
  SELECT file_path, landed_at, CAST(count(*) AS BIGINT) AS lines,
         CAST(count(*) FILTER (WHERE len(string_split(line, ' ')) < 4) AS BIGINT) AS short_lines
  FROM hour_files GROUP BY file_path, landed_at
) c ON c.file_path = d.file_path AND c.landed_at = d.landed_at"""
)


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries landing over a day after their hour, or re-delivering a file."""
    return dl.late_deliveries(hour_files(spark, data_dir), 24.0)


LATE_DELIVERIES_SQL = (
    "WITH"
    + STAMPED_LINES_CTE
    + """,
timed AS (
  SELECT file_path, landed_at, delivery_no,
         CASE WHEN CAST(substr(t6, 1, 2) AS INTEGER) < 24 AND CAST(substr(t6, 3, 2) AS INTEGER) < 60
                   AND CAST(substr(t6, 5, 2) AS INTEGER) < 60
              THEN try_strptime(d8 || t6, '%Y%m%d%H%M%S') END AS file_time
  FROM raw_deliveries WHERE name_ok
)
SELECT file_path, landed_at, CAST(file_time AS TIMESTAMP) AS file_time,
       (epoch_us(landed_at) - epoch_us(file_time)) / 3600000000.0 AS delay_hours,
       CAST(delivery_no AS INTEGER) AS delivery_no
FROM timed
WHERE file_time IS NOT NULL
  AND ((epoch_us(landed_at) - epoch_us(file_time)) / 3600000000.0 > 24 OR delivery_no > 1)"""
)


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours inside the covered span that no valid file covers in any folder."""
    return dl.missing_hours(hour_files(spark, data_dir))


MISSING_HOURS_SQL = (
    "WITH"
    + STAMPED_LINES_CTE
    + """,
covered AS (
  SELECT DISTINCT date_trunc('hour', try_strptime(d8 || t6, '%Y%m%d%H%M%S')) AS hour_start
  FROM raw_deliveries
  WHERE name_ok AND CAST(substr(t6, 1, 2) AS INTEGER) < 24 AND CAST(substr(t6, 3, 2) AS INTEGER) < 60
        AND CAST(substr(t6, 5, 2) AS INTEGER) < 60 AND try_strptime(d8 || t6, '%Y%m%d%H%M%S') IS NOT NULL
),
grid AS (
  SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM covered
)
SELECT CAST(hour_start AS TIMESTAMP) AS hour_start FROM grid
WHERE hour_start NOT IN (SELECT hour_start FROM covered)"""
)


def rejected_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose file name lacks the hourly shape, with their line counts; ingest skips them."""
    return dl.rejected_files(hour_files(spark, data_dir))


REJECTED_RAW_FILES_SQL = (
    "WITH"
    + STAMPED_LINES_CTE
    + """
SELECT file_path, landed_at, CAST(count(*) AS BIGINT) AS lines
FROM hour_files WHERE NOT regexp_matches(regexp_extract(file_path, '[^/]*$'), '^[^-]+-[0-9]{8}-[0-9]{6}')
GROUP BY file_path, landed_at"""
)


def redelivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (date, hour, lang): hits and rows of re-delivered files' first and latest deliveries."""
    return dl.redelivery_corrections(hour_files(spark, data_dir))


REDELIVERY_CORRECTIONS_SQL = (
    "WITH"
    + STAMPED_LINES_CTE
    + """,
copies AS (SELECT file_path FROM raw_deliveries GROUP BY file_path HAVING count(*) > 1),
both_ends AS (
  SELECT h.file_path, d.delivery_no, d.is_latest, string_split(d.d8 || ' ' || d.t6 || ' ' || h.line, ' ') AS f
  FROM hour_files h JOIN raw_deliveries d ON h.file_path = d.file_path AND h.landed_at = d.landed_at
  WHERE d.name_ok AND h.line <> '' AND (d.delivery_no = 1 OR d.is_latest)
    AND d.file_path IN (SELECT file_path FROM copies)
),
typed AS (
  SELECT file_path, delivery_no, is_latest, len(f) AS nf,
         CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS date,
         CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS hour,
         f[3] AS lang,
         CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS hits
  FROM both_ends
),
rows_of AS (
  SELECT * FROM typed WHERE nf >= 6 AND date IS NOT NULL AND hour IS NOT NULL AND hits IS NOT NULL
)
SELECT date, hour, lang,
       CAST(coalesce(sum(hits) FILTER (WHERE delivery_no = 1), 0) AS BIGINT) AS first_hits,
       CAST(coalesce(sum(hits) FILTER (WHERE is_latest), 0) AS BIGINT) AS latest_hits,
       CAST(coalesce(sum(hits) FILTER (WHERE is_latest), 0) - coalesce(sum(hits) FILTER (WHERE delivery_no = 1), 0)
            AS BIGINT) AS hits_change,
       CAST(count(*) FILTER (WHERE delivery_no = 1) AS BIGINT) AS first_rows,
       CAST(count(*) FILTER (WHERE is_latest) AS BIGINT) AS latest_rows,
       CAST(count(DISTINCT file_path) AS BIGINT) AS files
FROM rows_of GROUP BY date, hour, lang"""
)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Command line: ingest raw hourly files, or go straight to the topic report with --topic."""
    parser = argparse.ArgumentParser(description="Stamp raw hourly log files into dated lines.")
    parser.add_argument("--input", required=True, help="folder of raw hourly files, or Parquet with --parquet")
    parser.add_argument("--output", required=True, help="folder for the results")
    parser.add_argument("--parquet", action="store_true", help="input is a table of file_path, landed_at, line")
    parser.add_argument("--files", type=int, default=None, help="number of text files to write")
    parser.add_argument("--topic", default=None, help="write the hourly report of this page regex instead")
    parser.add_argument("--lang", default=None, help="exact language for --topic; default all")
    args = parser.parse_args(argv)
    spark = spark or cli_session("raw-log-ingest")
    raw = (
        spark.read.parquet(args.input).select("file_path", "landed_at", "line")
        if args.parquet
        else read_raw_log_files(spark, args.input)
    )
    if args.topic:
        n = run_raw_topic_report(raw, args.output, args.topic, args.lang).count()
        print(f"wrote {n} hourly rows to {args.output}/report")
    else:
        n = run_ingest(raw, args.output, args.files).count()
        print(f"wrote {n} dated lines to {args.output}/lines")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
