"""Inputs that jobs must survive: odd hours, empty partitions, empty re-deliveries, quiet first batches."""

from __future__ import annotations

import datetime as dt

from pageflow.operators import sketches, traffic
from pageflow.plans.upserts import run_upsert
from pageflow.sources.report import read_report, write_report
from pageflow.streaming.deliveries import HourlyJob, LanguageCountJob

RAW = "file_path string, landed_at timestamp_ntz, line string"
DAY = dt.datetime(2015, 3, 2)


def test_odd_hours_survive_the_report_and_stay_out_of_the_series(spark, tmp_path):
    hours = [-5, 1, 30000, 123456, 1234567]
    df = spark.createDataFrame([(20150301, h, "en", 1) for h in hours], "date int, hour int, lang string, hits bigint")
    write_report(df, str(tmp_path / "report"))
    back = read_report(spark, str(tmp_path / "report"))
    assert sorted(r.hour for r in back.collect()) == hours
    stamped = traffic.with_timestamp(back, "ts").filter("ts IS NOT NULL")
    assert sorted(r.hour for r in stamped.collect()) == [1, 30000, 123456]


def test_sketches_survive_tasks_without_rows(spark):
    few = spark.createDataFrame([("en", 5), ("de", 1)], "lang string, hits bigint").repartition(6)
    assert [r.lang for r in sketches.heavy_hitters(few, ["lang"], "hits").collect()] == ["en", "de"]
    assert sketches.heavy_hitters(few.filter("hits > 9"), ["lang"], "hits").count() == 0
    assert sketches.bootstrap_mean_intervals(few, ["lang"], "hits", replicates=20).count() == 2
    assert sketches.bootstrap_mean_intervals(few.filter("hits > 9"), ["lang"], "hits", replicates=20).count() == 0


def test_a_redelivery_without_parseable_lines_removes_the_old_totals(spark, tmp_path):
    path, other = "/in/pagecounts-20150301-030000.gz", "/in/pagecounts-20150301-040000.gz"
    raw = spark.createDataFrame(
        [(path, DAY, "en A 1 1"), (path, DAY + dt.timedelta(1), "broken"), (other, DAY, "en A 2 1"), (other, DAY, "de B 3 1")], RAW
    )
    assert sorted((r.hour, r.lang, r.hits) for r in run_upsert(raw, str(tmp_path)).collect()) == [(40000, "de", 3), (40000, "en", 2)]


def test_first_batches_without_counted_rows(spark, tmp_path):
    quiet = spark.createDataFrame([("/in/pagecounts-20150301-030000.gz", DAY, "en Other 1 1")], RAW)
    unfit = spark.createDataFrame([("/in/notes.txt", DAY, "en Comet 1 1")], RAW)
    busy = spark.createDataFrame([("/in/pagecounts-20150301-040000.gz", DAY, "en Comet 7 1")], RAW)
    for number, first in enumerate([quiet, unfit]):
        job = HourlyJob(str(tmp_path / f"hourly{number}"), regex="Comet")
        job.handle(first, 0)
        assert job.result(spark).count() == 0
        job.handle(busy, 1)
        assert [(r.hour, r.hits) for r in job.result(spark).collect()] == [(40000, 7)]
    counts = LanguageCountJob(str(tmp_path / "counts"))
    counts.handle(unfit, 0)
    counts.handle(busy, 1)
    assert [(r.lang, r.n) for r in counts.result(spark).select("lang", "n").collect()] == [("en", 1)]
