"""The command-line jobs, run on small files they read from disk."""

from __future__ import annotations

import glob
import gzip
import os
import tempfile

from pageflow.plans import raw_files, topic_report, upserts
from pageflow.sources.parquet import read_parquet
from pageflow.sources.text import read_lines, write_lines

# Made-up dated lines, one of them broken.
DATED = [
    "20150301 010000 en Comet_Tessaly 5 100",
    "20150301 010000 en Comet_Tessaly 2 100",
    "20150301 020000 de Comet_Tessaly_(Komet) 3 100",
    "20150302 010000 en Main_Page 9 100",
    "20150302 010000 en Comet_Tessaly x 100",
]


def _write(path: str, text: str) -> None:
    with open(path, "w", newline="") as f:
        f.write(text)


def _report_rows(folder: str) -> list[str]:
    rows = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part) as f:
            rows += [x.rstrip("\n") for x in f]
    return rows


def test_topic_report_from_text_and_parquet(spark, capsys):
    root = tempfile.mkdtemp(prefix="cli-report-")
    os.makedirs(f"{root}/lines")
    _write(f"{root}/lines/a.txt", "\n".join(DATED) + "\n")
    assert topic_report.main(["--input", f"{root}/lines", "--output", f"{root}/report"], spark) == 0
    assert _report_rows(f"{root}/report") == ["20150301,010000,en,7", "20150301,020000,de,3"]
    spark.createDataFrame([(x,) for x in DATED], "line string").write.parquet(f"{root}/lines.parquet")
    args = ["--input", f"{root}/lines.parquet", "--parquet", "--output", f"{root}/en", "--lang", "en"]
    assert topic_report.main(args, spark) == 0
    assert _report_rows(f"{root}/en") == ["20150301,010000,en,7"]
    assert "wrote 1 hourly rows" in capsys.readouterr().out


def test_raw_files_to_dated_lines_and_report(spark):
    root = tempfile.mkdtemp(prefix="cli-raw-")
    os.makedirs(f"{root}/in")
    _write(f"{root}/in/pagecounts-20150301-010000", "en Comet_Tessaly 5 100\nen Main_Page 9 100\n")
    _write(f"{root}/in/md5sums.txt", "abc pagecounts-20150301-010000\n")
    assert raw_files.main(["--input", f"{root}/in", "--output", f"{root}/dated", "--files", "1"], spark) == 0
    lines = sorted(r.value for r in spark.read.text(f"{root}/dated/lines").collect())
    assert lines == ["20150301 010000 en Comet_Tessaly 5 100", "20150301 010000 en Main_Page 9 100"]
    rejected = spark.read.option("header", "true").csv(f"{root}/dated/rejected_files").collect()
    assert [r.file_path.rsplit("/", 1)[-1] for r in rejected] == ["md5sums.txt"]
    assert raw_files.main(["--input", f"{root}/in", "--output", f"{root}/topic", "--topic", "Comet_Tessaly"], spark) == 0
    assert _report_rows(f"{root}/topic/report") == ["20150301,010000,en,5"]


def test_gzip_files_are_read_like_plain_ones(spark):
    root = tempfile.mkdtemp(prefix="cli-gzip-")
    os.makedirs(f"{root}/in")
    for hour, hits in ("010000", 5), ("020000", 7):
        with gzip.open(f"{root}/in/pagecounts-20150301-{hour}.gz", "wt", newline="") as f:
            f.write(f"en Comet_Tessaly {hits} 100\nen Main_Page 9 100\n")
    assert raw_files.main(["--input", f"{root}/in", "--output", f"{root}/topic", "--topic", "Comet_Tessaly"], spark) == 0
    assert _report_rows(f"{root}/topic/report") == ["20150301,010000,en,5", "20150301,020000,en,7"]
    write_lines(read_lines(spark, f"{root}/in"), f"{root}/out", files=1, compression="gzip")
    assert len(glob.glob(f"{root}/out/part-*.gz")) == 1
    assert sorted(r.line for r in read_lines(spark, f"{root}/out").collect()) == [
        "en Comet_Tessaly 5 100", "en Comet_Tessaly 7 100", "en Main_Page 9 100", "en Main_Page 9 100",
    ]


def test_load_writes_typed_table_and_quarantine(spark):
    root = tempfile.mkdtemp(prefix="cli-load-")
    os.makedirs(f"{root}/lines")
    _write(f"{root}/lines/a.txt", "\n".join(DATED) + "\n")
    for _ in range(2):
        assert upserts.main(["--input", f"{root}/lines", "--output", f"{root}/typed"], spark) == 0
    assert upserts.read_load(spark, f"{root}/typed").count() == 4
    dates = sorted(d for d in os.listdir(f"{root}/typed/load/kind=pageviews") if d.startswith("date="))
    assert dates == ["date=20150301", "date=20150302"]
    quarantine = upserts.read_quarantine(spark, f"{root}/typed").collect()
    assert [(r.line, r.reason) for r in quarantine] == [("20150302 010000 en Comet_Tessaly x 100", "bad_number")]


def test_archive_of_gzip_and_plain_files(spark):
    # Made-up hourly files in subfolders: compressed and plain, odd names, bad and empty lines, carriage returns.
    root = tempfile.mkdtemp(prefix="cli-archive-")
    files = {
        "a/pagecounts-20150301-000000.gz": "en Main_Page 9 100\n\nen Main_Page 9 100\nen Café\r 1 2\n",
        "a/b/pagecounts-20150302-010001.gz": "de Seite 3 x\nshort\n",
        "a/projectcounts-20150302-020000": "en A 1 2\r\nen B x 2",
        "a/pagecounts-2015030-000000.gz": "en Lost 1 2\n",
        "notes.txt": "en Lost 1 2\n",
        "pagecounts-20150303-000000.gz": "",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/in/{name}"), exist_ok=True)
        with (gzip.open if name.endswith(".gz") else open)(f"{root}/in/{name}", "wt", newline="", encoding="utf-8") as f:
            f.write(text)
    for _ in range(2):
        assert upserts.main(["--input", f"{root}/in", "--output", f"{root}/typed", "--raw"], spark) == 0
    rows = sorted(tuple(r) for r in upserts.read_load(spark, f"{root}/typed").collect())
    assert [r[:5] for r in rows] == [
        (20150301, 0, "en", "Café\r", 1), (20150301, 0, "en", "Main_Page", 9), (20150301, 0, "en", "Main_Page", 9),
        (20150302, 10001, "de", "Seite", 3), (20150302, 20000, "en", "A", 1),
    ]
    assert [r[5] for r in rows] == [2, 100, 100, None, None]
    bad = sorted(tuple(r) for r in upserts.read_quarantine(spark, f"{root}/typed").collect())
    assert bad == [("20150302 010001 short", "short"), ("20150302 020000 en B x 2", "bad_number")]
    skipped = spark.read.option("header", "true").csv(f"{root}/typed/skipped_files").collect()
    assert sorted(r.file_path.rpartition("/")[2] for r in skipped) == ["notes.txt", "pagecounts-2015030-000000.gz"]
