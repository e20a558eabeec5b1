"""Neighbours of vectors and trust of hosts against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from pageflow.llm import neighbours
from pageflow.llm.host_trust import Rule, judge_pages, spread
from pageflow.llm.neighbours import hilbert_keys, nearest_neighbours


def test_hilbert_places_are_neighbours():
    grid = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    places = hilbert_keys(grid, 3)
    assert sorted(places) == list(range(512))
    assert np.abs(np.diff(grid[np.argsort(places)], axis=0)).sum(axis=1).max() == 1


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.standard_normal((300, 8)), rng.standard_normal(8) + rng.standard_normal((300, 8)) / 50])
    vectors[400:500] = vectors[400]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(620, None), (640, [0.0] * 8), (660, [float("nan")] * 8), (680, [None] * 8), (700, [1.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), k=20).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    for i in range(0, 600, 20):
        scores = np.einsum("ij,ij->i", np.broadcast_to(vectors[i], vectors.shape), vectors)
        order = [j for j in np.lexsort((np.arange(600), -scores)) if j != i]
        assert got.pop(i) == order[:20]
    assert not got
    few = spark.createDataFrame(rows[:3], "vec_id bigint, embedding array<double>")
    assert nearest_neighbours(few).count() == 2 and nearest_neighbours(few.limit(0)).count() == 0


def test_neighbours_are_found_without_vectors_on_the_driver(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 1)  # a block for each run
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.standard_normal((5, 16)), 400, axis=0) + rng.standard_normal((2000, 16)) / 20
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    with monkeypatch.context() as patch:
        patch.setattr(type(table), "toPandas", lambda self: pytest.fail("vectors were gathered on the driver"))
        found = nearest_neighbours(table, k=5).orderBy("query_id", "rank").collect()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    assert [r.vec_id for r in found] == np.argsort(-scores, axis=1)[:, :5].ravel().tolist()


def test_trust_equals_power_iteration(spark):
    links = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 1), ("d", "a", 1)]
    hosts, trust, distrust = "abcd", np.array([1.0, 0, 0, 0]), np.array([0, 0, 0.5, 0])
    seeds = spark.createDataFrame([(h, float(t), float(d)) for h, t, d in zip(hosts, trust, distrust)], "host string, trust double, distrust double")
    found = {r.host: r for r in spread(seeds, spark.createDataFrame(links, "source string, target string, n bigint"), tolerance=1e-4).collect()}
    m = np.zeros((4, 4))
    for s, t, n in links:
        m[hosts.index(s), hosts.index(t)] = n
    forward = (m / np.maximum(m.sum(axis=1, keepdims=True), 1)).T
    backward = m / np.maximum(m.sum(axis=0, keepdims=True), 1)
    for seed, flow, name in ((trust, forward, "trust"), (distrust, backward, "distrust")):
        exact = np.linalg.solve(np.eye(4) - 0.85 * flow, seed)
        assert np.allclose([found[h][name] for h in hosts], exact, atol=2e-3)


def test_pages_are_judged_by_rules_then_hosts(spark):
    rules = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "bad.org")]
    link = '<p><a class="x" href="http://bad.org/x">x</a>'
    pages = [
        ("http://A.Example.NET/en/1?q#f", None, "example.net/en/", "allow"),
        ("http://a.example.net/de/1", "", "net/", "block"),
        ("http://internet/x", "", None, "allow"),
        ("https://bad.org/1", "", "bad.org/", "block"),
        ("https://friend.org/1", link * 3, None, "block"),  # all that it links to is blocked
        ("https://fine.org/1", '<a href="/own">x</a>', None, "allow"),
        ("no url", link, None, "allow"),
        (None, None, None, "allow"),
    ]
    df = spark.createDataFrame([(i, u, h) for i, (u, h, _, _) in enumerate(pages)], "page_id bigint, url string, html string")
    found = judge_pages(df, rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == [p[2:] for p in pages]
    assert [(r.host, r.path) for r in found][:2] == [("a.example.net", "/en/1"), ("a.example.net", "/de/1")]
    assert found[-1].host == found[-2].host == found[-1].path == ""
    assert judge_pages(df.limit(0), rules).count() == 0


def test_blocked_hosts_without_pages_spread_distrust(spark):
    rules = [Rule("block", "net"), Rule("block", "mixed.org", "/bad/")]
    pages = [
        ("http://a.org/1", '<a href="http://spam.net">x</a>', "block"),
        ("http://b.org/1", '<a href="//mixed.org/bad/1">x</a>', "block"),
        ("http://c.org/1", '<a href="http://other.org/bad/1">x</a>', "allow"),
    ]
    df = spark.createDataFrame([(i, u, h) for i, (u, h, _) in enumerate(pages)], "page_id bigint, url string, html string")
    assert [r.verdict for r in judge_pages(df, rules).orderBy("page_id").collect()] == [p[2] for p in pages]


def test_hosts_are_judged_by_their_own_links(spark):
    def link(*hosts):
        return "".join(f'<a href="http://{h}/">x</a>' for h in hosts)

    clean = [f"site{i}.org" for i in range(3)]
    pages = [(f"http://fan{i}.org/", link("bad.net"), "block") for i in range(5)]  # all they link to is blocked
    pages += [(f"http://stray{i}.org/", link("bad.net", *clean), "allow") for i in range(2)]
    pages += [("http://only.org/", link("rare.net", *clean), "allow")]  # nobody else links to rare.net
    pages += [("http://bad.net/", link("rare.net"), "block"), ("http://rare.net/", link("bad.net"), "block")]
    df = spark.createDataFrame([(i, u, h) for i, (u, h, _) in enumerate(pages)], "page_id bigint, url string, html string")
    found = judge_pages(df, [Rule("block", "net")]).orderBy("page_id").collect()
    assert [r.verdict for r in found] == [p[2] for p in pages]
    assert abs(found[0].risk - 0.85) < 1e-9 and abs(found[5].risk - 0.85 / 4) < 1e-9 and found[-1].risk == 1


def test_support_does_not_thin_out(spark):
    """A host is judged alike whether its trusted supporter links to it alone or to others as well."""
    rules = [Rule("block", "bad.net"), Rule("allow", "good.org")]
    for others in ([], [f"site{i}.org" for i in range(4)]):
        links = "".join(f'<a href="http://{h}/">x</a>' for h in ["torn.org", *others])
        pages = [("http://good.org/", links), ("http://torn.org/", '<a href="http://bad.net/">x</a>')]
        df = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages)], "page_id bigint, url string, html string")
        [torn] = judge_pages(df, rules).where("page_id = 1").collect()
        assert torn.verdict == "allow" and abs(torn.risk - 0.85) < 1e-9 and abs(torn.support - 0.85) < 1e-9
