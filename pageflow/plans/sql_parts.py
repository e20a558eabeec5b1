"""Shared SQL fragments for cross-checking jobs in another SQL engine.

They use a portable dialect (``string_split`` with one-based indexes,
``regexp_full_match``, ``TRY_CAST``) over views named like the input tables.
"""



def parsed_lines_cte(source: str = "dated_lines") -> str:
    """CTEs ``typed_lines`` and ``parsed`` over the ``line`` column of ``source``.

    Parsed rows have single-space fields, at least six, and integer text for
    date, hour (INT) and hits (BIGINT); a bad size becomes NULL.
    """
    return _PARSED_TEMPLATE.replace("{source}", source)


_PARSED_TEMPLATE = """
split_lines AS (
  SELECT line, string_split(line, ' ') AS f FROM {source}
),
typed_lines AS (
  SELECT line, len(f) AS nf,
         CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS date,
         CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS hour,
         f[3] AS lang,
         f[4] AS page,
         CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS hits,
         CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS size
  FROM split_lines
),
parsed AS (
  SELECT date, hour, lang, page, hits, size FROM typed_lines
  WHERE nf >= 6 AND date IS NOT NULL AND hour IS NOT NULL AND hits IS NOT NULL
)"""

PARSED_LINES_CTE = parsed_lines_cte()

# Hourly hits of the topic 'Comet_Tessaly' over parsed dated lines, all languages.
TOPIC_HOURLY_CTE = (
    PARSED_LINES_CTE
    + """,
topic_hourly AS (
  SELECT date, hour, lang, CAST(sum(hits) AS BIGINT) AS hits FROM parsed
  WHERE regexp_matches(page, 'Comet_Tessaly')
  GROUP BY date, hour, lang
)"""
)

# English topic series in Eastern standard time: GMT date and time minus five hours.
TOPIC_SERIES_CTE = (
    TOPIC_HOURLY_CTE
    + """,
en_hours AS (
  SELECT date, hour, hits,
         CASE WHEN hour IN (0, 1) THEN '000000' WHEN hour BETWEEN 0 AND 999999 THEN lpad(CAST(hour AS VARCHAR), 6, '0')
              ELSE CAST(hour AS VARCHAR) END AS t
  FROM topic_hourly WHERE lang = 'en'
),
valid_hours AS (
  SELECT *, CAST(substr(t, 1, 2) AS INTEGER) AS hh, CAST(substr(t, 3, 2) AS INTEGER) AS mi,
         CAST(substr(t, 5, 2) AS INTEGER) AS ss
  FROM en_hours
  WHERE regexp_full_match(t, '[0-9]{6}') AND date BETWEEN 10000101 AND 99991231
),
series AS (
  SELECT CAST(strptime(CAST(date AS VARCHAR) || t, '%Y%m%d%H%M%S') - INTERVAL 5 HOUR AS TIMESTAMP) AS ts,
         hits, date, hour
  FROM valid_hours
  WHERE hh < 24 AND mi < 60 AND ss < 60
    AND try_strptime(CAST(date AS VARCHAR) || t, '%Y%m%d%H%M%S') IS NOT NULL
)"""
)


# Raw hourly files: deliveries, the fitting base names and the stamped lines of
# each file path's latest delivery (empty lines skipped).
STAMPED_LINES_CTE = """
raw_deliveries AS (
  SELECT file_path, landed_at,
         row_number() OVER (PARTITION BY file_path ORDER BY landed_at) AS delivery_no,
         landed_at = max(landed_at) OVER (PARTITION BY file_path) AS is_latest,
         regexp_matches(regexp_extract(file_path, '[^/]*$'), '^[^-]+-[0-9]{8}-[0-9]{6}') AS name_ok,
         regexp_extract(regexp_extract(file_path, '[^/]*$'), '^[^-]+-([0-9]{8})-([0-9]{6})', 1) AS d8,
         regexp_extract(regexp_extract(file_path, '[^/]*$'), '^[^-]+-([0-9]{8})-([0-9]{6})', 2) AS t6
  FROM (SELECT DISTINCT file_path, landed_at FROM hour_files)
),
stamped AS (
  SELECT h.file_path, d.d8 || ' ' || d.t6 || ' ' || h.line AS line
  FROM hour_files h JOIN raw_deliveries d ON h.file_path = d.file_path AND h.landed_at = d.landed_at
  WHERE d.is_latest AND d.name_ok AND h.line <> ''
)"""
