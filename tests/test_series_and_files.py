"""Time normalisation, the report round trip, raw file names and the typed Parquet load."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pageflow.functions.filenames import name_date, name_fits, name_time
from pageflow.functions.timestamps import stamp_timestamp, time_text
from pageflow.operators import deliveries as dl
from pageflow.operators import traffic
from pageflow.plans.upserts import read_quarantine, run_load
from pageflow.sources.report import read_report, write_report
from pageflow.sources.text import read_delimited, read_lines, read_raw_log_files


def test_time_text(spark):
    df = spark.createDataFrame([(h,) for h in [0, 1, 2, 10001, 30000, 230000]], "hour int")
    got = [r[0] for r in df.select(time_text("hour")).collect()]
    assert got == ["000000", "000000", "000002", "010001", "030000", "230000"]


def test_invalid_date_times_are_null(spark):
    df = spark.createDataFrame(
        [(20150431, "000000"), (20150430, "240000"), (20150430, "006000"), (2015043, "000000"), (20150430, "235959")],
        "date int, t string",
    )
    got = [r[0] for r in df.select(stamp_timestamp("date", "t")).collect()]
    assert got[:4] == [None, None, None, None]
    assert got[4] == dt.datetime(2015, 4, 30, 23, 59, 59)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_series_shift_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        report = spark.createDataFrame(
            [(20081101, 230000, "en", 10), (20081102, 1, "en", 20), (20081104, 110000, "en", 13896),
             (20081110, 0, "en", 30), (20081104, 110000, "de", 9), (20150431, 0, "en", 5)],
            "date int, hour int, lang string, hits bigint",
        )
        zoom = traffic.traffic_series(report, "en", -5, after=20081101, before=20081110).collect()
        assert [(r.ts, r.hits) for r in zoom] == [
            (dt.datetime(2008, 11, 1, 19, 0), 20),
            (dt.datetime(2008, 11, 4, 6, 0), 13896),
        ]
        full = traffic.traffic_series(report, "en").collect()
        assert len(full) == 4
        assert [r.ts for r in full] == sorted(r.ts for r in full)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_report_round_trip_keeps_first_row_and_odd_codes(spark):
    out = tempfile.mkdtemp(prefix="report-")
    hourly = spark.createDataFrame(
        [(20081022, 230000, "en", 17), (20081102, 1, "en", 20), (20081104, 110000, "roa-rup.s", 2),
         (20081104, 110000, " en", 4), (20081104, 110000, "a,b", 1), (20081104, 110000, "", 3)],
        "date int, hour int, lang string, hits bigint",
    )
    write_report(hourly, f"{out}/r")
    files = [f for f in os.listdir(f"{out}/r") if f.startswith("part-")]
    assert len(files) == 1
    text = open(f"{out}/r/{files[0]}").read().splitlines()
    assert text[0] == "20081022,230000,en,17"
    assert "20081102,000001,en,20" in text
    back = read_report(spark, f"{out}/r")
    assert sorted(back.collect()) == sorted(hourly.collect())


def test_file_name_rules(spark):
    names = [
        "/data/shard-1/pagecounts-20081104-000001.gz",
        "/data/projectcounts-20150301-120000",
        "/data/md5sums.txt",
        "/data/pagecounts-2015031-120000.gz",
        "/data/pagecounts-20150301-12000.gz",
        "/data/notes.txt",
    ]
    df = spark.createDataFrame([(n,) for n in names], "file_path string")
    got = [tuple(r) for r in df.select(name_fits("file_path"), name_date("file_path"), name_time("file_path")).collect()]
    assert got == [
        (True, "20081104", "000001"),
        (True, "20150301", "120000"),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
    ]


def test_raw_files_from_disk(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    with open(f"{root}/pagecounts-20081104-000001", "w", newline="") as f:
        f.write("en A 1 2\nen B\rC 3 4\n")
    with open(f"{root}/notes.txt", "w") as f:
        f.write("not a log\n")
    raw = read_raw_log_files(spark, root)
    stamped = dl.stamp_lines(raw).collect()
    assert sorted(r.line for r in stamped) == ["20081104 000001 en A 1 2", "20081104 000001 en B\rC 3 4"]
    rejected = dl.rejected_files(raw).collect()
    assert [r.file_path.rsplit("/", 1)[-1] for r in rejected] == ["notes.txt"]
    assert len(read_lines(spark, root).collect()) == 3


def test_latest_delivery_replaces_earlier(spark):
    t1, t2 = dt.datetime(2015, 3, 1, 2), dt.datetime(2015, 3, 4)
    path = "/x/pagecounts-20150301-010000.gz"
    raw = spark.createDataFrame(
        [(path, t1, "en A 1 2"), (path, t1, "en B 1 2"), (path, t2, "en A 5 2"), (path, t2, ""),
         ("/x/md5sums.txt", t1, "abc")],
        "file_path string, landed_at timestamp_ntz, line string",
    )
    assert [r.line for r in dl.stamp_lines(raw).collect()] == ["20150301 010000 en A 5 2"]
    inv = {(r.landed_at, r.name_ok): (r.lines, r.short_lines, r.is_latest) for r in dl.file_inventory(raw).collect()}
    assert inv[(t1, True)] == (2, 0, False)
    assert inv[(t2, True)] == (2, 1, True)
    late = dl.late_deliveries(raw).collect()
    assert [(r.delivery_no, round(r.delay_hours, 3)) for r in late] == [(2, 71.0)]


def test_missing_hours(spark):
    t = dt.datetime(2015, 3, 5)
    raw = spark.createDataFrame(
        [("/a/pagecounts-20150301-000000.gz", t, "x"), ("/b/pagecounts-20150301-030500.gz", t, "x"),
         ("/b/pagecounts-20150301-010000.gz", t, "x"), ("/b/pagecounts-20150231-020000.gz", t, "x")],
        "file_path string, landed_at timestamp_ntz, line string",
    )
    assert [r.hour_start for r in dl.missing_hours(raw).collect()] == [dt.datetime(2015, 3, 1, 2)]


def test_load_is_idempotent_and_delimited_reader(spark):
    out = tempfile.mkdtemp(prefix="load-")
    lines = spark.createDataFrame(
        [("20150301 000000 en A 1 2",), ("20150302 010000 de B 3 x",), ("bad",)], "line string"
    )
    first = sorted(run_load(lines, out).collect())
    second = sorted(run_load(lines, out).collect())
    assert first == second and len(first) == 2
    assert [tuple(r) for r in read_quarantine(spark, out).collect()] == [("bad", "short")]
    dates = sorted(d for d in os.listdir(f"{out}/load/kind=pageviews") if d.startswith("date="))
    assert dates == ["date=20150301", "date=20150302"]
    assert run_load(lines.limit(0), out).count() == 0
    text = tempfile.mkdtemp(prefix="delim-")
    with open(f"{text}/part.txt", "w") as f:
        f.write('20150301 000000 de "Zitat 4 900\n20150301 000000 en A\n')
    rows = read_delimited(spark, text).orderBy("lang").collect()
    assert (rows[0].page, rows[0].hits, rows[0].size) == ('"Zitat', 4, 900)
    assert (rows[1].page, rows[1].hits) == ("A", None)


def test_shuffle_join_of_deliveries_matches_broadcast(spark, sf0001, monkeypatch):
    raw = spark.read.parquet(os.path.join(sf0001, "hour_files.parquet")).select("file_path", "landed_at", "line")
    broadcast_lines = sorted(tuple(r) for r in dl.stamp_lines(raw).collect())
    broadcast_contrib = sorted(tuple(r) for r in dl.hourly_contributions(raw).collect())
    monkeypatch.setattr(dl, "MAX_BROADCAST_BYTES", 0)
    plan = dl.stamp_lines(raw)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" not in plan
    assert sorted(tuple(r) for r in dl.stamp_lines(raw).collect()) == broadcast_lines
    assert sorted(tuple(r) for r in dl.hourly_contributions(raw).collect()) == broadcast_contrib


def test_redelivery_corrections_compare_first_and_latest(spark):
    # Made-up deliveries: a file delivered three times, one delivered once, one
    # whose latest delivery has no parseable line, and a re-delivered file whose
    # name lacks the hourly shape.
    t1, t2, t3 = dt.datetime(2015, 3, 1, 2), dt.datetime(2015, 3, 2), dt.datetime(2015, 3, 3)
    a, b, c = "/x/pagecounts-20150301-010000.gz", "/x/pagecounts-20150301-020000.gz", "/y/pagecounts-20150301-030000"
    raw = spark.createDataFrame(
        [
            (a, t1, "en P 5 1"), (a, t1, "de Q 2 1"), (a, t2, "en P 7 1"), (a, t3, "en P 9 1"), (a, t3, "fr R 1 1"),
            (b, t1, "en P 4 1"),
            (c, t1, "en P 3 1"), (c, t2, "not a log line"),
            ("/x/notes.txt", t1, "en P 1 1"), ("/x/notes.txt", t2, "en P 2 1"),
        ],
        "file_path string, landed_at timestamp_ntz, line string",
    )
    got = {
        (r.date, r.hour, r.lang): (r.first_hits, r.latest_hits, r.hits_change, r.first_rows, r.latest_rows, r.files)
        for r in dl.redelivery_corrections(raw).collect()
    }
    assert got == {
        (20150301, 10000, "en"): (5, 9, 4, 1, 1, 1),
        (20150301, 10000, "de"): (2, 0, -2, 1, 0, 1),
        (20150301, 10000, "fr"): (0, 1, 1, 0, 1, 1),
        (20150301, 30000, "en"): (3, 0, -3, 1, 0, 1),
    }


def test_burst_hours_use_a_full_trailing_day(spark):
    # Made-up hourly report: a steady 10 hits an hour for 30 hours, one hour of 40,
    # a quiet gap, and a language that starts with a spike and has no full day behind it.
    rows = [(20150301 + h // 24, (h % 24) * 10000, "en", 10) for h in range(30)]
    rows += [(20150302, 60000, "en", 40), (20150303, 120000, "en", 12), (20150301, 0, "de", 500)]
    report = spark.createDataFrame(rows, "date int, hour int, lang string, hits bigint")
    got = {(r.lang, r.hour_ts): (r.hits, r.baseline) for r in traffic.burst_hours(report).collect()}
    assert got == {
        ("en", dt.datetime(2015, 3, 2, 6)): (40, pytest.approx(10.0)),
        ("en", dt.datetime(2015, 3, 3, 12)): (12, pytest.approx(0.0)),
    }


def test_no_fitting_file_gives_no_lines(spark):
    # Made-up raw rows of a file whose name lacks the hourly shape.
    raw = spark.createDataFrame(
        [("/x/notes.txt", dt.datetime(2015, 3, 1), "en A 1 2")], "file_path string, landed_at timestamp_ntz, line string"
    )
    assert dl.stamp_lines(raw).count() == 0
    assert dl.hourly_contributions(raw).count() == 0
    assert dl.redelivery_corrections(raw).count() == 0


def test_raw_topic_report_counts_latest_delivery_without_matches(spark):
    # Made-up deliveries: the older copy mentions the topic, the latest does not.
    from pageflow.plans.raw_files import run_raw_topic_report

    t1, t2 = dt.datetime(2015, 3, 1, 2), dt.datetime(2015, 3, 2)
    a, b = "/x/pagecounts-20150301-010000.gz", "/x/pagecounts-20150301-020000.gz"
    raw = spark.createDataFrame(
        [(a, t1, "en Comet_Tessaly 5 1"), (a, t2, "en Other 3 1"), (b, t1, "de Comet_Tessaly 2 1")],
        "file_path string, landed_at timestamp_ntz, line string",
    )
    out = tempfile.mkdtemp(prefix="raw-report-")
    got = [tuple(r) for r in run_raw_topic_report(raw, out, "Comet_Tessaly").collect()]
    assert got == [(20150301, 20000, "de", 2)]
