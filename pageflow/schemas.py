"""Declared schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

# Typed page-view table: one row per hourly log record.
PAGEVIEW_SCHEMA = T.StructType(
    [
        T.StructField("date", T.IntegerType()),  # GMT date as yyyyMMdd
        T.StructField("hour", T.IntegerType()),  # GMT time HHmmss read as a number
        T.StructField("lang", T.StringType()),  # project code such as en, en.d
        T.StructField("page", T.StringType()),  # title, percent-encoded as logged
        T.StructField("hits", T.LongType()),
        T.StructField("size", T.LongType()),  # bytes served; may exceed 2^31
    ]
)

PAGEVIEW_COLUMNS = [f.name for f in PAGEVIEW_SCHEMA.fields]

# Dated log lines: "yyyyMMdd HHmmss lang page hits size".
LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

# Raw hourly files as delivered to storage, one row per line.
RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

# Hourly topic report written as headerless CSV.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("lang", T.StringType()),
        T.StructField("hits", T.LongType()),
    ]
)

# Hourly totals kept up to date by merges and streams.
HOURLY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("lang", T.StringType()),
        T.StructField("hits", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)
