"""Parsing, quarantine and search of dated lines on hand-written lines."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pageflow.operators import logs, traffic
from pageflow.plans.sql_parts import parsed_lines_cte
from pageflow.schemas import PAGEVIEW_SCHEMA

# Made-up log lines for the tests, including broken ones.
LINES = [
    "20081022 230000 en Media:En-Harbor_Lantern-tune.ogg 17 52004",
    "20081026 220000 en Drawings_of_Harbor_Lantern 41 88123",
    "20081112 030000 en Early_days_of_Harbor_Lantern 8 30771",
    "20081104 110000 en Harbor_Lantern 5200 3000000007",
    "20081104 110000 en Harbor_Lantern%2C_tower 6 41210",
    "20081104 110000 roa-rup.s Harbor_Lantern 2 900",
    "20081104 110000 en.d Harbor_Lantern 3 900",
    "20081104 110000 en Harbor-Lantern 5 900",
    "20081104 110000 en harbor_lantern 7 900",
    "20081101 230000 en Harbor_Lantern 10 900",
    "20081102 000001 en Harbor_Lantern 20 900",
    "20081110 000000 en Harbor_Lantern 30 900",
    '20081104 110000 de "Zitat 4 900',
    "20081104 110000 de Harbor_Lantern 9 900 extra",
    "20081104 110000 en Harbor_Lantern 11",
    "20081104 110000 en Harbor_Lantern x 900",
    "20081104 110000 fr Harbor_Lantern 1 x",
]

ODD = [
    "",  # empty: one field
    "20150301 000000 en A 1 2 ",  # trailing space: seven fields, parses
    "20150301 000000  en A 1",  # double space: empty lang, page 'en', hits 'A' -> bad number
    "20150301 000000 en A 1 56077\r",  # size with carriage return -> NULL size
    "20150301 000000 en A +1 5",  # plus sign is not integer text
    "20150301 000000 en A 99999999999999999999 5",  # hits beyond BIGINT
    "2015-03-02 030000 en A 1 5",  # malformed date
    "20150301 000000 en\tx A 1 5",  # tab inside lang is ordinary
]


@pytest.fixture()
def dated(spark):
    return spark.createDataFrame([(x,) for x in LINES], "line string")


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame([(x,) for x in ODD], "line string")


def test_counts_of_each_stage(dated):
    assert dated.count() == 17
    assert logs.drop_partial_lines(dated).count() == 16
    parsed = logs.parse_pageviews(dated)
    assert parsed.schema == PAGEVIEW_SCHEMA
    rows = parsed.collect()
    assert len(rows) == 15
    assert [r.size for r in rows if r.lang == "fr"] == [None]
    assert [r.size for r in rows if r.hits == 5200] == [3000000007]


def test_regex_and_like_searches(dated):
    parsed = logs.parse_pageviews(dated)
    assert logs.find_pages(parsed, "Harbor_Lantern").count() == 12
    assert logs.find_pages(parsed, "Harbor_Lantern", "en").count() == 8
    assert logs.like_pages(parsed, "%Harbor_Lantern%", "en").count() == 9


def test_language_ranking(dated):
    from pageflow.operators.aggregates import rank_languages

    ranked = [(r.lang, r.n, r.rank) for r in rank_languages(logs.parse_pageviews(dated)).collect()]
    assert ranked == [("en", 10, 1), ("de", 2, 2), ("en.d", 1, 3), ("fr", 1, 4), ("roa-rup.s", 1, 5)]


def test_topic_traffic_keeps_full_language_codes(dated):
    rows = {(r.date, r.hour, r.lang): r.hits for r in traffic.topic_traffic(dated, "Harbor_Lantern").collect()}
    assert rows[(20081104, 110000, "en")] == 5206
    assert rows[(20081104, 110000, "roa-rup.s")] == 2
    assert rows[(20081102, 1, "en")] == 20
    assert len(rows) == 11
    assert sum(rows.values()) == 5206 + 17 + 41 + 10 + 20 + 9 + 3 + 1 + 2 + 30 + 8


def test_odd_lines(odd):
    classified = {r.line: r.reason for r in logs.classify_lines(odd).collect()}
    assert classified[""] == "short"
    assert classified["20150301 000000 en A 1 2 "] is None
    assert classified["20150301 000000  en A 1"] == "bad_number"
    assert classified["20150301 000000 en A 1 56077\r"] is None
    assert classified["20150301 000000 en A +1 5"] == "bad_number"
    assert classified["20150301 000000 en A 99999999999999999999 5"] == "bad_number"
    assert classified["2015-03-02 030000 en A 1 5"] == "bad_number"
    parsed = {r.size: r for r in logs.parse_pageviews(odd).collect()}
    assert set(parsed) == {2, None, 5}
    assert parsed[5].lang == "en\tx"


def test_parsed_and_rejected_cover_every_line(odd, dated):
    both = odd.unionByName(dated)
    assert logs.parse_pageviews(both).count() + logs.rejected_lines(both).count() == both.count()


def test_strict_parse_raises(odd, spark):
    with pytest.raises(Exception):
        logs.parse_pageviews(odd, strict=True).collect()


def test_delimited_reading_keeps_short_lines(dated):
    rows = logs.delimited_pageviews(dated).collect()
    assert len(rows) == 17
    zitat = [r for r in rows if r.page == '"Zitat']
    assert zitat and zitat[0].hits == 4
    short = [r for r in rows if r.hits == 11]
    assert short[0].size is None


def test_stage_counts_obey_order(dated, odd):
    r = traffic.stage_counts(dated.unionByName(odd), "Harbor_Lantern").first()
    assert r.lines >= r.full_lines >= r.parsed >= r.topic_rows >= r.topic_en_rows
    assert (r.lines, r.parsed) == (25, 18)


def test_flag_keeps_every_row(dated):
    flagged = logs.flag_pages(logs.parse_pageviews(dated), "Harbor_Lantern")
    assert flagged.count() == 15
    assert flagged.filter(F.col("topic").isNull()).count() == 0


def test_small_operators(spark, dated):
    from pageflow.operators.aggregates import count_rows, reduce_column

    parsed = logs.parse_pageviews(dated)
    assert count_rows(parsed).first().rows == 15
    assert reduce_column(parsed, "hits", "max").first()[0] == 5200
    assert reduce_column(parsed, "hits", "min").first()[0] == 1
    with pytest.raises(ValueError):
        reduce_column(parsed, "hits", "median")
    assert logs.select_columns(parsed, "page").count() == 15
    head = logs.head_rows(parsed, 2, [F.desc("hits"), "lang"]).collect()
    assert [r.hits for r in head] == [5200, 41]
    assert logs.filter_dates(parsed, 20081101, 20081110).count() == 10
    sql = logs.run_sql(parsed, "SELECT count(*) AS n FROM v WHERE lang = 'de'", view="v")
    assert sql.first().n == 2


def test_rebalance_spreads_evenly(spark):
    df = spark.range(0, 1920, numPartitions=1)
    spread = logs.rebalance(df, 192)
    assert spread.rdd.getNumPartitions() == 192
    sizes = spread.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(sizes) == 192 and {r["count"] for r in sizes} == {10}
    assert sorted(r.id for r in spread.collect()) == list(range(1920))


# Made-up lines whose pages sit at the edges of the anchored topic patterns.
EDGE_PAGES = [
    "20150301 000000 en Main_Page 5 100",
    "20150301 000000 en Main_Page\r 6 100",  # '$' also matches before a final carriage return
    "20150301 000000 en Main_Page_2 7 100",
    "20150301 000000 en xMain_Page 8 100",
    "20150301 000000 Main_Page en 9 100",  # the text in the language field only
    "20150301 000000 en Special:Search/Comet_Tessaly 3 100",
    "20150301 000000 en Comet_Tessaly",  # short: never parsed
    "20150301 000000 en Comet_Tessalyx 2 100",
]


@pytest.mark.parametrize(
    "regex, text",
    [
        ("Comet_Tessaly", "Comet_Tessaly"),
        ("^Main_Page$", " Main_Page"),
        ("^Special:Search", " Special:Search"),
        ("Page$", "Page"),
        ("Comet.Tessaly", None),
        ("Main\\$", None),
        ("^", None),
        ("", None),
    ],
)
def test_required_line_text(regex, text):
    assert logs.required_line_text(regex) == text


@pytest.mark.parametrize(
    "regexes",
    [["Comet_Tessaly"], ["^Main_Page$"], ["^Special:Search"], ["^Main_Page$", "Comet_Tessaly"], ["Main_Page$"]],
)
def test_line_prefilter_keeps_every_match(spark, regexes):
    lines = spark.createDataFrame([(x,) for x in LINES + ODD + EDGE_PAGES], "line string")

    def matches(df):
        parsed = logs.parse_pageviews(df)
        cond = F.lit(False)
        for rx in regexes:
            cond = cond | logs.topic_match(rx)
        return sorted(tuple(r) for r in parsed.filter(cond).collect())

    assert matches(logs.lines_mentioning(lines, regexes)) == matches(lines)
    assert logs.lines_mentioning(lines, regexes).count() < lines.count()


def test_topic_traffic_equals_unfiltered_parse(spark, dated, odd):
    lines = dated.unionByName(odd)
    for regex in ["Harbor_Lantern", "^Harbor_Lantern$", "Harbor.Lantern"]:
        direct = traffic.hourly_hits(logs.find_pages(logs.parse_pageviews(lines), regex, "en"))
        assert sorted(map(tuple, traffic.topic_traffic(lines, regex, "en").collect())) == sorted(
            map(tuple, direct.collect())
        )


# Made-up field values for generated lines: numbers in and out of range, signs,
# decimals, empty fields, carriage returns, tabs, quotes and non-ASCII text.
TOKENS = [
    "20150301", "000000", "10000", "0", "1", "-1", "+1", "007", "1.5", "2147483648", "-2147483648",
    "9223372036854775807", "9223372036854775808", "en", "en.d", "", "Comet_Tessaly", "x\r", "\r", "a\tb",
    '"q', "é", "１２",
]


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, str(v)) for v in row)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.lists(st.sampled_from(TOKENS), min_size=0, max_size=8).map(" ".join),
        min_size=1,
        max_size=60,
    )
)
def test_parse_matches_sql_on_generated_lines(spark, generated):
    lines = spark.createDataFrame([(x,) for x in generated], "line string")
    con = duckdb.connect()
    con.register("generated_lines", pd.DataFrame({"line": generated}))
    want = con.sql("WITH" + parsed_lines_cte("generated_lines") + "\nSELECT * FROM parsed").fetchall()
    got = [tuple(r) for r in logs.parse_pageviews(lines).collect()]
    assert sorted(got, key=_sort_key) == sorted(want, key=_sort_key)
    assert logs.rejected_lines(lines).count() == len(generated) - len(want)


# Made-up page titles around the anchored topic patterns used below.
TOPIC_TOKENS = TOKENS + ["Main_Page", "Main_Page\r", "xMain_Page", "Main_Page_2", "Special:Search", "Comet_Tessalyx"]
TOPIC_PATTERNS = ["Comet_Tessaly", "^Main_Page$", "^Special:Search", "Main_Page$", "^Comet", "Page\r"]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.lists(st.sampled_from(TOPIC_TOKENS), min_size=4, max_size=8).map(" ".join), min_size=1, max_size=60),
    st.lists(st.sampled_from(TOPIC_PATTERNS), min_size=1, max_size=3, unique=True),
)
def test_prefilter_keeps_matches_of_generated_lines(spark, generated, patterns):
    lines = spark.createDataFrame([(x,) for x in generated], "line string")

    def matches(df):
        cond = F.lit(False)
        for rx in patterns:
            cond = cond | logs.topic_match(rx)
        return sorted((tuple(r) for r in logs.parse_pageviews(df).filter(cond).collect()), key=_sort_key)

    assert matches(logs.lines_mentioning(lines, patterns)) == matches(lines)


def test_any_case_prefilter_keeps_every_mention(spark):
    # Made-up lines mentioning a topic in different cases, in the page or elsewhere.
    made_up = LINES + ODD + [
        "20150301 000000 en COMET_TESSALY 1 1",
        "20150301 000000 en Tessaly_ΑΣ 2 1",
        "20150301 000000 tessaly Other 3 1",
        "20150301 000000 en Other 4 1",
    ]
    lines = spark.createDataFrame([(x,) for x in made_up], "line string")

    def mentioned(df):
        parsed = logs.parse_pageviews(df)
        return sorted(tuple(r) for r in parsed.filter(F.lower("page").contains("tessaly")).collect())

    kept = logs.lines_mentioning_any_case(lines, "Tessaly")
    assert mentioned(kept) == mentioned(lines)
    assert len(mentioned(lines)) == 2 and kept.count() == 3


def test_like_prefilter_keeps_every_fit(spark):
    # Made-up lines around the wildcard pattern: '_' matches any one character.
    made_up = LINES + ODD + EDGE_PAGES + [
        "20150301 000000 en Comet-Tessaly 1 1",
        "20150301 000000 en CometXTessaly_II 2 1",
        "20150301 000000 en Tessaly_Comet 3 1",
        "20150301 000000 en Comet__Tessaly 4 1",
    ]
    lines = spark.createDataFrame([(x,) for x in made_up], "line string")

    def fits(df):
        return sorted(tuple(r) for r in logs.like_pages(logs.parse_pageviews(df), "%Comet_Tessaly%", "en").collect())

    assert fits(logs.lines_fitting_like(lines, "%Comet_Tessaly%")) == fits(lines)
    assert len(fits(lines)) >= 3
    assert logs.like_required_texts("%Comet_Tessaly%") == ["Comet", "Tessaly"]
    assert logs.like_required_texts("a\\_b") is None
