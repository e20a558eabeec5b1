"""Page-level jobs against plain Python over made-up rows."""

from __future__ import annotations

import re
from collections import Counter
from statistics import correlation

import pytest

from pageflow.functions.titles import decoded_title, folded_title
from pageflow.operators import pages
from pageflow.plans.pages import run_title_index

VIEWS = "date int, hour int, lang string, page string, hits bigint, size bigint"


def views(spark, rows):
    return spark.createDataFrame([(date, 0, lang, page, hits, 1) for date, lang, page, hits in rows], VIEWS)


def decode(page):
    """The same decoding by Python's own strict UTF-8 reader."""
    try:
        return re.sub(rb"%([0-9A-Fa-f]{2})", lambda m: bytes([int(m[1], 16)]), page.encode()).decode()
    except UnicodeDecodeError:
        return page


def test_titles_are_decoded_once_and_only_to_valid_text(spark):
    titles = ["", "%", "%4", "a%zz%41+_", "%E9", "caf%c3%A9", "%25C3", "ÎΣ İ %C4%B0", "%F0%9F%90%8E", "%ED%A0%80", "%C0%80", "%0A%00", "x%" * 3000]
    found = spark.createDataFrame([(t,) for t in [*titles, None]], "page string").select("page", decoded_title("page"), folded_title("page")).collect()
    assert [(r[1], r[2]) for r in found[:-1]] == [(decode(t), decode(t).lower()) for t in titles]
    assert tuple(found[-1]) == (None, None, None)


def test_shares_count_pages_with_equal_hits_one_by_one(spark):
    rows = [(20150301, "en", f"P{i}", 10) for i in range(10)] + [(20150302, "en", "P0", 90)]
    rows += [(20150301, "de", "Nur", 1), (20150301, "xx", "Leer", 0), (20150301, "xx", "Minus", -1)]
    found = {(r.lang, r.percent): tuple(r)[2:] for r in pages.pages_for_hit_share(views(spark, rows), [50, 80, 95, 99]).collect()}
    assert found == {
        ("en", 50): (1, 100, 100, 10, 190), ("en", 80): (7, 160, 10, 10, 190), ("en", 95): (10, 190, 10, 10, 190),
        ("en", 99): (10, 190, 10, 10, 190), **{("de", p): (1, 1, 1, 1, 1) for p in (50, 80, 95, 99)},
    }
    huge = views(spark, [(20150301, "en", "A", 2**62), (20150301, "en", "B", 2**61)])
    assert [r.pages for r in pages.pages_for_hit_share(huge, [66, 67]).orderBy("percent").collect()] == [1, 2]


def test_trends_look_back_over_calendar_days(spark):
    # February has 28 days; the eighth day of the table is the first to be judged.
    rows = [(20150222, "en", "A", 70), (20150223, "en", "A", 7), (20150301, "en", "A", 12), (20150302, "en", "A", 20)]
    rows += [(20150301, "en", "B", 1), (20150301, "en", "B", 1), (20150301, "en", "b", 2), (20150299, "en", "C", 999), (20150228, "en", "D", 99)]
    found = [tuple(r) for r in pages.trending_pages(views(spark, rows), k=2).orderBy("date", "rank").collect()]
    assert found == [(20150301, "en", 1, "B", 2, 0, 2.0), (20150301, "en", 2, "b", 2, 0, 2.0), (20150302, "en", 1, "A", 20, 19, pytest.approx(20 - 19 / 7))]


def test_correlations_count_days_without_rows(spark):
    days = [20150301, 20150302, 20150303, 20150304, 20150305]
    hits = {("en", "Comet"): [1, 5, 0, 0, 2], ("en", "Comet_tail"): [0, 4, 0, 0, 0], ("en", "Moon"): [0, 8, 0, 0, 3], ("en", "Flat"): [2] * 5}
    hits |= {("en", "Once"): [0, 0, 0, 7, 0], ("de", "Mond"): [0, 1, 0, 0, 0], ("en", "Big"): [10**9, 10**9 + 1, 10**9, 10**9, 10**9]}
    rows = [(day, *key, n) for key, series in hits.items() for day, n in zip(days, series) if n]
    found = {(r.lang, r.page): r for r in pages.pages_moving_with_topic(views(spark, rows), "Comet").collect()}
    topic = [a + b for a, b in zip(hits["en", "Comet"], hits["en", "Comet_tail"])]
    assert set(found) == {key for key in hits if "Comet" not in key[1]}
    for page in ("Moon", "Once", "Big"):
        series = [n - min(hits["en", page]) for n in hits["en", page]]
        assert found["en", page].correlation == pytest.approx(correlation(series, topic), abs=1e-12)
        assert (found["en", page].days, found["en", page].hits) == (sum(map(bool, hits["en", page])), sum(hits["en", page]))
    assert found["en", "Flat"].correlation is None and found["de", "Mond"].correlation is None


def test_variants_share_a_title(spark):
    rows = [("en", "Caf%C3%A9", 5), ("en", "Café", 2), ("en", "café", 1), ("en", "Café", 3), ("de", "Café", 9), ("en", "Other", 4), ("en", "%E9", 1), ("en", "%e9", 2)]
    df = views(spark, [(20150301, *r) for r in rows])
    found = {(r.lang, r.page): (r.title, r.rows, r.hits, r.missed_hits) for r in pages.title_variants(df).collect()}
    assert found == {
        ("en", "Caf%C3%A9"): ("café", 1, 5, 6), ("en", "Café"): ("café", 2, 5, 6), ("en", "café"): ("café", 1, 1, 10),
        ("en", "%E9"): ("%e9", 1, 1, 2), ("en", "%e9"): ("%e9", 1, 2, 1),
    }


def test_days_keep_their_hours(spark):
    rows = [(20150301, h, "en", "A", n, None) for h, n in ((0, 1), (9999, 2), (10000, 4), (235959, 8), (240000, 16), (-1, 32), (30000, 0))]
    [found] = pages.daily_pages(spark.createDataFrame(rows, VIEWS)).collect()
    assert tuple(found) == (20150301, "en", "A", 7, 63, "0:3 1:4 3:0 23:8", 48)
    [odd] = pages.daily_pages(spark.createDataFrame(rows[4:6], VIEWS)).collect()
    assert (odd.hourly, odd.other_hits) == ("", 48)


def test_two_tables_are_compared_by_title(spark):
    log = [(1, "en", "Caf%C3%A9", 5), (1, "en", "Café", 2), (1, "en", "café", 1), (1, "en", "Zero", 0), (1, None, "A", 3), (2, "en", "A", 4), (2, "en", "", 1)]
    daily = [(1, "en", "Caf%c3%a9", 7), (1, "en", "café", 2), (1, None, "A", 3), (2, "de", "A", 4), (1, "en", "Zero", None)]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in pages.compare_views(views(spark, log), views(spark, daily)).collect()}
    assert found == {
        (1, "en", "Café"): (7, 7, "same"), (1, "en", "café"): (1, 2, "differs"), (1, "en", "Zero"): (0, 0, "same"), (1, None, "A"): (3, 3, "same"),
        (2, "en", "A"): (4, None, "log_only"), (2, "en", ""): (1, None, "log_only"), (2, "de", "A"): (None, 4, "daily_only"),
    }


def test_an_index_finds_words_and_phrases(spark, tmp_path):
    titles = {"New_York,_New_York": 5, "York_New": 2, "%E6%9D%B1京タワー2": 3, "Caf%C3%A9_n%C2%BA_7": 1, "_-_": 9, "": 1}
    df = views(spark, [(day, "en", page, n) for page, n in titles.items() for day in (1, 2)])
    for _ in range(2):  # a rerun replaces the index
        index = run_title_index(df, str(tmp_path))
    found = {(r.page, r.word): (r.positions, r.hits) for r in index.collect()}
    assert index.count() == len(found) == 12
    assert found["New_York,_New_York", "new"] == ([1, 3], 10) and found["New_York,_New_York", "york"] == ([2, 4], 10)
    assert [w for (page, w), _ in sorted(found.items(), key=lambda x: x[1][0]) if "京" in page] == ["東", "京", "タ", "ワ", "ー2"]  # The length mark belongs to several scripts.
    assert {w for page, w in found if page.startswith("Caf")} == {"café", "nº", "7"}
    for phrase, pages_found in {"york new": {"New_York,_New_York", "York_New"}, "New York New York": {"New_York,_New_York"}, "york york": set(), "-": set()}.items():
        assert {r.page for r in pages.find_phrase(index, phrase).collect()} == pages_found


def test_empty_tables(spark):
    empty = views(spark, [(20150301, "en", "A", 1)]).limit(0)
    jobs = [lambda d: pages.pages_for_hit_share(d, [50]), pages.trending_pages, lambda d: pages.pages_moving_with_topic(d, "A"), pages.title_variants, pages.daily_pages, pages.title_index, lambda d: pages.compare_views(d, d)]
    assert Counter(job(empty).count() for job in jobs) == {0: len(jobs)}
