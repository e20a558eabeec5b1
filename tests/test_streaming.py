"""Streaming jobs on hand-made deliveries: restarts, re-deliveries, out-of-order and late files."""

from __future__ import annotations

import datetime as dt
import tempfile

from pageflow.operators import deliveries as dl
from pageflow.operators.traffic import topic_traffic
from pageflow.streaming.deliveries import HourlyJob, IngestJob, LanguageCountJob, landing_stream, run_until_caught_up

A = "/logs/s1/pagecounts-20150301-010000.gz"
B = "/logs/s2/pagecounts-20150301-020000.gz"
BAD = "/logs/s1/md5sums.txt"
T1 = dt.datetime(2015, 3, 1, 2, 30)
T2 = dt.datetime(2015, 3, 1, 3, 30)
T3 = dt.datetime(2015, 3, 2, 9, 0)
T_LATE = dt.datetime(2015, 3, 5, 0, 0)

# Made-up deliveries: B is re-delivered with a correction, an older copy of A
# lands after the newer one, and B's last copy lands days late.
WAVES = [
    [(A, T2, "en Comet_Tessaly 5 100"), (A, T2, "de Main_Page 7 10"), (BAD, T1, "abc")],
    [(B, T1, "en Comet_Tessaly 1 1"), (B, T1, "en Comet_Tessaly 1 1"), (A, T1, "en Comet_Tessaly 99 1")],
    [(B, T3, "en Comet_Tessaly 2 1"), (B, T3, ""), (B, T3, "fr Comet_Tessaly_x 4 1")],
    [(B, T_LATE, "en Comet_Tessaly 50 1")],
]


def _replay(spark, job, root):
    schema = "file_path string, landed_at timestamp_ntz, line string"
    seen = []
    for i, wave in enumerate(WAVES):
        spark.createDataFrame(wave, schema).coalesce(1).write.parquet(f"{root}/landing/w{i}")
        seen.extend(wave)
        stream = landing_stream(spark, f"{root}/landing/w*", "parquet", files_per_batch=1)
        run_until_caught_up(stream, job, f"{root}/state/_checkpoint")  # a fresh query: a restart
    return spark.createDataFrame(seen, schema)


def test_ingest_equals_one_shot(spark):
    root = tempfile.mkdtemp(prefix="stream-ingest-")
    job = IngestJob(f"{root}/state")
    raw = _replay(spark, job, root)
    got = sorted(tuple(r) for r in job.result(spark).collect())
    want = sorted(tuple(r) for r in dl.stamp_lines(raw).collect())
    assert got == want
    assert ("/logs/s2/pagecounts-20150301-020000.gz", "20150301 020000 en Comet_Tessaly 50 1") in got
    assert all(not line.endswith("99 1") for _, line in got)


def test_topic_hours_replace_redelivered_files(spark):
    root = tempfile.mkdtemp(prefix="stream-topic-")
    job = HourlyJob(f"{root}/state", regex="Comet_Tessaly")
    raw = _replay(spark, job, root)
    got = sorted((r.date, r.hour, r.lang, r.hits) for r in job.result(spark).collect())
    want = sorted(tuple(r) for r in topic_traffic(dl.stamp_lines(raw), "Comet_Tessaly").collect())
    assert got == want == [(20150301, 10000, "en", 5), (20150301, 20000, "en", 50)]


def test_cutoff_drops_late_deliveries(spark):
    root = tempfile.mkdtemp(prefix="stream-cutoff-")
    job = HourlyJob(f"{root}/state", regex=None, max_delay_hours=48.0)
    _replay(spark, job, root)
    got = sorted((r.date, r.hour, r.lang, r.hits) for r in job.result(spark).collect())
    assert got == [(20150301, 10000, "de", 7), (20150301, 10000, "en", 5),
                   (20150301, 20000, "en", 2), (20150301, 20000, "fr", 4)]
    late = job.ledger.listing(spark, "late").collect()
    assert [(r.file_path, r.landed_at) for r in late] == [(B, T_LATE)]
    rejected = job.ledger.listing(spark, "rejected").collect()
    assert [r.file_path for r in rejected] == [BAD]


def test_language_counts_follow_current_deliveries(spark):
    root = tempfile.mkdtemp(prefix="stream-langs-")
    job = LanguageCountJob(f"{root}/state")
    _replay(spark, job, root)
    got = sorted(tuple(r) for r in job.result(spark).collect())
    assert got == [("de", 1, 7), ("en", 2, 55)]
