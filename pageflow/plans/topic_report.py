"""The topic report job: dated lines in, one headerless CSV of hourly topic hits out.

Run it as ``python -m pageflow.plans.topic_report --input LINES --output REPORT
[--regex REGEX] [--lang LANG]`` (or through spark-submit). ``LINES`` is a folder
of text files of dated lines, or a Parquet table with a ``line`` column when
``--parquet`` is given. The report holds ``date,time,lang,hits`` with the time
as six digits, sorted by date, time and language.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from pageflow.operators.traffic import topic_traffic
from pageflow.session import cli_session
from pageflow.sources.report import read_report, write_report
from pageflow.sources.text import read_lines


def run_topic_report(lines: DataFrame, output: str, regex: str, lang: str | None = None) -> DataFrame:
    """Write the hourly topic report of ``lines`` to ``output`` and return it read back."""
    write_report(topic_traffic(lines, regex, lang), output)
    return read_report(lines.sparkSession, output)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="dated lines: text folder, or Parquet with --parquet")
    parser.add_argument("--output", required=True, help="folder to write the report into")
    parser.add_argument("--regex", default="Comet_Tessaly", help="case-sensitive Java regex on page titles")
    parser.add_argument("--lang", default=None, help="exact language code to keep; default all")
    parser.add_argument("--parquet", action="store_true", help="read the input as Parquet with a line column")
    args = parser.parse_args(argv)
    spark = spark or cli_session("topic-report")
    lines = spark.read.parquet(args.input).select("line") if args.parquet else read_lines(spark, args.input)
    report = run_topic_report(lines, args.output, args.regex, args.lang)
    print(f"wrote {report.count()} hourly rows to {args.output}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
