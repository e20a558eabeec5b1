"""The Merkle manifest against a plain recursion over the same rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from pageflow.llm.merkle import folded_root, leaf_digest, merkle_manifest, proof_digest


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes):
    """The top of a tree over (digest, leaves) nodes, adding each leaf's siblings to ``proofs`` on the way."""
    proofs = {leaf: [] for _, leaves in nodes for leaf in leaves}
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 8):
            run = nodes[i : i + 8]
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    proofs[leaf] += [digest for j, (digest, _) in enumerate(run) if j != k]
            above.append((sha(*[digest for digest, _ in run]), [leaf for _, leaves in run for leaf in leaves]))
        nodes = above
    return nodes[0][0], proofs


def test_manifest_matches_a_plain_tree(spark):
    # Groups of one, of eight and of more leaves, a NULL group, and more groups than fit one run.
    sizes = {None: 3, "": 1, "aa": 8, "de": 9, "en": 150, "é": 65, **{f"l{i}": 1 + i for i in range(6)}}
    rows, doc_id = [], 0
    for n in range(max(sizes.values())):
        for lang, size in sizes.items():
            if n < size:
                doc_id += 1
                rows.append((doc_id, None if doc_id % 7 == 0 else f"Text {doc_id} ž", lang, "x", "y"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, leaf string, tree string").repartition(7)
    spoilt = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    docs = docs.withColumn("seen", leaf_digest(F.col("doc_id"), spoilt))
    manifest = merkle_manifest(docs, leaf_digest(F.col("doc_id"), F.col("text")), keep=["seen", "tree"])
    found = manifest.select("*", folded_root(F.col("seen"), F.col("proof")).alias("folded"), proof_digest(F.col("proof")).alias("siblings")).collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]

    def leaf(row):
        return sha(f"{len(str(row[0]))}:{row[0]}", "-" if row[1] is None else f"{len(row[1].encode())}:{row[1]}")

    groups = {}
    for lang in sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode())):
        groups[lang] = tree([(leaf(r), [r[0]]) for r in rows if r[2] == lang])
    root, upper = tree([(subroot, [lang]) for lang, (subroot, _) in groups.items()])
    lang_of, text_of = {r[0]: r[2] for r in rows}, {r[0]: r[1] for r in rows}
    for r in found:
        subroot, proofs = groups[lang_of[r.doc_id]]
        assert (r.subroot, r.root, r.tree) == (subroot, root, "y")
        assert r.siblings == sha(*proofs[r.doc_id], *upper[lang_of[r.doc_id]])
        assert (r.folded == root) == (r.doc_id % 3 != 0 or text_of[r.doc_id] is None)


def test_small_and_repeated_tables(spark):
    docs = spark.createDataFrame([(1, "a", "en")], "doc_id bigint, text string, lang string")
    leaf = leaf_digest(F.col("text"))
    [only] = merkle_manifest(docs, leaf).collect()
    assert only.leaf == only.subroot == only.root == sha("1:a") and only.proof == []
    assert merkle_manifest(docs.limit(0), leaf).count() == 0
    twice = merkle_manifest(docs.unionAll(docs), leaf).collect()
    assert [r.root for r in twice] == [sha(sha("1:a"), sha("1:a"))] * 2
    odd = spark.createDataFrame([(None, None, None), (1, None, None)], docs.schema)
    assert {r.doc_id for r in merkle_manifest(odd, leaf).collect()} == {None, 1}
