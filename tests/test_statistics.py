"""Grouped moments, matrix operators, keyed draws, regression and sketches."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pageflow.operators import aggregates, matrix, sketches
from pageflow.operators.apply import apply_batches, apply_by_key
from pageflow.operators.logs import flag_pages


def test_group_moments_are_stable(spark):
    df = spark.createDataFrame(
        [("a", 1e9), ("a", 1e9 + 1), ("a", 1e9 + 2), ("b", 5.0), ("c", None), (None, 3.0)], "state string, income double"
    )
    got = {r.state: r for r in aggregates.group_moments(df, ["state"], "income").collect()}
    assert got["a"].sd == pytest.approx(1.0, rel=1e-12)
    assert got["b"].sd is None and got["b"].n == 1
    assert got["c"].mean is None and got["c"].rows == 1 and got["c"].n == 0
    assert got[None].n == 1


def test_gram_and_row_means(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0]), (3, [5.0, 6.0]), (4, []), (5, None), (6, [1.0, None])],
                               "id bigint, x array<double>")
    g = sorted(tuple(r) for r in matrix.gram_matrix(df.repartition(3), "x", 2).collect())
    assert g == [(0, 0, 35.0), (0, 1, 44.0), (1, 1, 56.0)]
    means = {r.id: r.mean for r in matrix.row_means(df, "x", "id").collect()}
    assert means == {1: 1.5, 2: 3.5, 3: 5.5, 4: None, 5: None, 6: None}


def test_gram_of_no_rows_is_all_zero(spark):
    df = spark.createDataFrame([(1, None)], "id bigint, x array<double>")
    g = matrix.gram_matrix(df, "x", 3).collect()
    assert len(g) == 6 and all(r.value == 0.0 for r in g)


def test_gram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 8))
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "id bigint, x array<double>")
    m = matrix.collect_symmetric(matrix.gram_matrix(df.repartition(4), "x", 8), 8)
    assert np.allclose(m, x.T @ x, rtol=1e-12)


def test_column_moments(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 5))
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)] + [(999, [1.0])], "id bigint, x array<double>")
    got = sorted(matrix.column_moments(df, "x", 5).collect())
    assert [r.n for r in got] == [300] * 5
    assert np.allclose([r.mean for r in got], x.mean(axis=0))
    assert np.allclose([r.sd for r in got], x.std(axis=0, ddof=1))


def _training(spark, n=400, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 5))
    y = 1.0 + x @ np.array([2.0, -1.0, 0.5, 0.0, 3.0]) + rng.normal(scale=0.1, size=n)
    return x, y, spark.createDataFrame([(i, x[i].tolist(), float(y[i])) for i in range(n)], "id bigint, features array<double>, y double")


def test_quantiles_within_rank_bound(spark):
    rng = np.random.default_rng(5)
    vals = rng.integers(0, 1000, size=5000)
    df = spark.createDataFrame([("g", int(v)) for v in vals] + [("h", 7)], "k string, v bigint")
    got = {r.k: r for r in sketches.approx_quantiles(df, ["k"], "v", [0.5, 0.9], ["p50", "p90"]).collect()}
    s = np.sort(vals)
    for q, name in [(0.5, "p50"), (0.9, "p90")]:
        value = getattr(got["g"], name)
        ranks = np.nonzero(s == value)[0]
        assert np.min(np.abs(ranks + 1 - q * 5000)) <= 0.01 * 5000
    assert got["h"].p50 == 7 and got["h"].n == 1


def test_heavy_hitters_bounds(spark):
    rng = np.random.default_rng(6)
    keys = [f"p{int(k)}" for k in rng.zipf(1.6, size=20_000) % 5000]
    weights = rng.integers(1, 50, size=20_000)
    pdf = pd.DataFrame({"lang": "en", "page": keys, "hits": weights})
    df = spark.createDataFrame(pdf).repartition(6)
    got = {(r.lang, r.page): r.estimate for r in sketches.heavy_hitters(df, ["lang", "page"], "hits", capacity=200).collect()}
    exact = pdf.groupby("page").hits.sum()
    total = exact.sum()
    for page, h in exact.items():
        if h >= 0.01 * total:
            assert abs(got[("en", page)] - h) <= 0.001 * total + 1e-9 or abs(got[("en", page)] - h) <= total / 201
        if h < 0.005 * total:
            assert ("en", page) not in got


def test_bootstrap_interval_covers_mean(spark):
    rng = np.random.default_rng(7)
    vals = rng.normal(100, 10, size=2000)
    df = spark.createDataFrame([("a" if i % 2 else None, float(v)) for i, v in enumerate(vals)], "s string, v double")
    got = {r.s: r for r in sketches.bootstrap_mean_intervals(df.repartition(3), ["s"], "v", replicates=300).collect()}
    for key in ["a", None]:
        r = got[key]
        assert r.ci_low < r.mean < r.ci_high and r.replicates == 300
        assert r.ci_high - r.ci_low < 3


def test_keyed_sample_is_stable(spark):
    df = spark.range(50_000).select(F.concat(F.lit("line "), F.col("id").cast("string")).alias("line"))
    a = sketches.keyed_sample(df.repartition(3), "line", 0.01, 7)
    b = sketches.keyed_sample(df.repartition(5), "line", 0.01, 7)
    assert sorted(a.collect()) == sorted(b.collect())
    assert abs(a.count() / 50_000 - 0.01) < 0.002
    c = sketches.keyed_sample(df, "line", 0.01, 8)
    assert a.join(c, "line").count() < 20


def test_apply_batches_equals_flag(spark):
    df = spark.createDataFrame([("Comet_Tessaly",), ("x",), ("comet_tessaly",)], "page string")

    def fn(pdf):
        return pdf.assign(topic=pdf.page.str.contains("Comet_Tessaly"))

    got = sorted(apply_batches(df.repartition(2), fn, "page string, topic boolean").collect())
    assert got == sorted(flag_pages(df, "Comet_Tessaly").collect())


def test_apply_by_key_with_shared_data(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 3.0), (2, 10.0)], "k int, v double")

    def fn(rows, shared):
        return pd.DataFrame({"k": [rows.k.iloc[0]], "total": [rows.v.sum() * shared["scale"]]})

    got = sorted(tuple(r) for r in apply_by_key(df, ["k"], fn, "k int, total double", shared={"scale": 2}).collect())
    assert got == [(1, 10.0), (2, 20.0)]


def test_wide_gram_uses_row_arrays_and_matches_numpy(spark):
    rng = np.random.default_rng(3)
    width = matrix.CELL_ROWS_MAX_WIDTH + 6
    x = rng.normal(size=(120, width))
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "row_id int, x array<double>")
    got = matrix.collect_symmetric(matrix.gram_matrix(df.repartition(3), "x", width), width)
    assert np.allclose(got, x.T @ x, rtol=1e-12, atol=1e-9)
    narrow = matrix.collect_symmetric(matrix.gram_matrix(df.select("row_id", F.slice("x", 1, 5).alias("x")), "x", 5), 5)
    assert np.allclose(narrow, x[:, :5].T @ x[:, :5], rtol=1e-12, atol=1e-9)


def test_hour_of_day_and_project_totals_on_edge_rows(spark):
    # Made-up page-view rows: hours out of range, hits summing to zero, sister projects.
    rows = [
        (20150301, 0, "en", "A", 5, 1),
        (20150301, 1, "en", "B", 3, 1),
        (20150301, 235959, "en", "C", 2, 1),
        (20150301, 240000, "en", "D", 100, 1),
        (20150301, -1, "en", "E", 100, 1),
        (20150301, 10000, "en.d", "A", 10, 1),
        (20150301, 10000, "xx", "A", 4, 1),
        (20150301, 20000, "xx", "B", -4, 1),
    ]
    df = spark.createDataFrame(rows, "date int, hour int, lang string, page string, hits bigint, size bigint")
    by_hour = {(r.lang, r.hour_of_day): (r.rows, r.hits, r.share) for r in aggregates.hour_of_day_traffic(df).collect()}
    assert by_hour[("en", 0)] == (2, 8, pytest.approx(8 / 210))
    assert by_hour[("en", 23)] == (1, 2, pytest.approx(2 / 210))
    assert ("en", 24) not in by_hour and len([k for k in by_hour if k[0] == "en"]) == 2
    assert by_hour[("xx", 1)][2] is None and by_hour[("xx", 2)][2] is None
    projects = {r.lang: (r.base, r.hits, r.share, r.projects) for r in aggregates.project_totals(df).collect()}
    assert projects["en"] == ("en", 210, pytest.approx(210 / 220), 2)
    assert projects["en.d"] == ("en", 10, pytest.approx(10 / 220), 2)
    assert projects["xx"] == ("xx", 0, None, 1)
