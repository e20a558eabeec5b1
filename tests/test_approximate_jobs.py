"""Approximate, sampled and fitted jobs checked against exact answers on the test tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from oracle import duckdb_rows
from pageflow.plans import lines, pageviews


def test_distinct_pages_within_five_percent(spark, sf001):
    got = {r.lang: r for r in pageviews.approx_distinct_pages_per_language(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, "SELECT lang, count(DISTINCT page), count(*) FROM pageviews GROUP BY lang")
    assert len(got) == len(exact)
    for lang, pages, rows in exact:
        assert got[lang].rows == rows
        assert abs(got[lang].pages_estimate - pages) <= 0.05 * pages


def _within_rank(sorted_vals, value, q, n):
    ranks = np.nonzero(sorted_vals == value)[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - q * n)) <= max(0.01 * n, 1)


def test_hit_quantiles_within_rank_bound(spark, sf001):
    got = {r.lang: r for r in pageviews.approx_hits_quantiles_per_language(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, "SELECT lang, list(hits ORDER BY hits) FROM pageviews GROUP BY lang")
    for lang, values in rows:
        vals = np.array(values)
        r = got[lang]
        assert r.n == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _within_rank(vals, v, q, len(vals)), (lang, q, v)


def test_heavy_hitters_meet_bounds(spark, sf001):
    got = {(r.lang, r.page): r for r in pageviews.approx_heavy_hitter_pages(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, "SELECT lang, page, sum(hits) FROM pageviews GROUP BY lang, page")
    total = sum(h for _, _, h in rows)
    exact = {(lang, page): h for lang, page, h in rows}
    assert len(got) <= 50
    for key, h in exact.items():
        if h >= 0.01 * total:
            assert key in got
        if h < 0.005 * total:
            assert key not in got
    for key, r in got.items():
        assert abs(r.hits_estimate - exact[key]) <= 0.001 * total
    ranked = sorted(got.values(), key=lambda r: r.rank)
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
    assert all(a.hits_estimate >= b.hits_estimate for a, b in zip(ranked, ranked[1:]))


def test_sample_share_and_stability(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    sample = lines.keyed_sample_lines(spark, d)
    again = lines.keyed_sample_lines(spark, d).repartition(5)
    assert sorted(r.line for r in sample.collect()) == sorted(r.line for r in again.collect())
    texts = lines.dated_lines(spark, d).distinct().count()
    picked = sample.distinct().count()
    if texts >= 100_000:
        assert abs(picked / texts - 0.01) <= 0.002
