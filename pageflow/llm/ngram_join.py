"""Near-duplicate documents: a Jaccard join on word n-grams with Bayesian pruning.

Equal texts are joined first, and one of them stands for all. Each text gets a
MinHash signature; texts that agree in a band of it are candidates. Their MinHash
values are compared a few at a time, and a pair is dropped as soon as the posterior
probability that its similarity reaches the threshold falls below a tolerance. The
rest is verified exactly on the n-grams.

A large group of candidates is dealt over blocks, each pair of blocks in a task of
its own, and a task returns links per text rather than pairs, so no group has to
fit in one task and no output grows with its square.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator
from math import comb
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.llm.components import connected_components
from pageflow.llm.tables import stored

BANDS, ROWS = 20, 4
VALUES = BANDS * ROWS
#: MinHash values compared at a time.
STEP = 16
#: Texts in a block of a large group.
BLOCK = 256

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 1 << 63, VALUES, np.uint64)


#: Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")


def ngrams(text: str, n: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``n`` lower-cased words; a shorter text is one run.

    Words end at white space; in scripts without it, each character is a word.
    """
    if not text.isascii():
        text = UNSPACED.sub(r" \1 ", text)
    words = text.lower().encode("utf-8", "replace").split()
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    n = min(n, len(words))
    runs = np.zeros(len(words) - n + 1 if n else 0, np.uint64)
    for k in range(n):
        runs = (runs ^ hashes[k : k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def minhash(grams: np.ndarray) -> np.ndarray:
    """The signature of a set of n-grams: VALUES 32-bit minima."""
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(grams), 4096):
        hashed = (_FACTORS[:, None] * grams[None, i : i + 4096] + _SHIFTS[:, None]) >> np.uint64(32)
        least = np.minimum(least, hashed.min(axis=1).astype(np.uint32))
    return least


@functools.cache
def needed_matches(threshold: float, tolerance: float) -> list[int]:
    """For STEP, 2 STEP, ... compared values, the least matches that keep a pair.

    With a uniform prior on the similarity, m matches of n give a Beta(m + 1,
    n - m + 1) posterior. Its tail above ``threshold`` is the chance of at most m
    successes in n + 1 trials at that rate.
    """

    def reaches(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))

    return [next(m for m in range(n + 1) if reaches(m, n) >= tolerance) for n in range(STEP, VALUES + 1, STEP)]


def _signatures(docs: DataFrame, n: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = [minhash(g).tobytes() if len(g := ngrams(t or "", n)) else None for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], batch["copy_key"], pa.array(signed, pa.binary())], ["doc_id", "copy_key", "signature"])

    keyed = docs.withColumn("copy_key", F.unhex(F.md5(F.lower("text"))))
    return keyed.mapInArrow(sign, "doc_id bigint, copy_key binary, signature binary")


def _dealt(members: DataFrame, group: str) -> DataFrame:
    """``members`` in cells: one for each pair of blocks of a group, holding the texts of both; groups of one are left out."""
    sizes = members.groupBy(group).count().where("count > 1").withColumnRenamed(group, "large")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.hash("text_id"), blocks).alias("block")
    other = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    met = members.join(sizes, F.col(group) == F.col("large")).select("text_id", group, own, other)
    cell = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")).alias("cell")
    # A cell of two blocks only compares across them; each block also has a cell of its own.
    return met.select("text_id", "block", (F.col("block") == F.col("other")).alias("alone"), cell)


def _by_cell(cells: DataFrame, work: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Run ``work`` on tables that hold whole cells, sorted by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            cell = batch["cell"].to_numpy()
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on
            if whole or held and len(cell) and held[-1]["cell"][-1].as_py() != cell[-1]:
                yield work(pa.Table.from_batches([*held, batch.slice(0, whole)]))
                held = []
            held.append(batch.slice(whole))
        if held:
            yield work(pa.Table.from_batches(held))

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, schema)


def _pairs(cell: np.ndarray, alone: np.ndarray, block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the texts that meet in a cell: all pairs of one block, or those between its two blocks."""
    first, step = np.arange(len(cell)), 0
    while len(first):
        step += 1
        first = first[first + step < len(cell)]
        first = first[cell[first] == cell[first + step]]
        meet = alone[first] | (block[first] != block[first + step])
        yield first[meet], first[meet] + step


def _links(texts: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """The texts in the pairs (``a``, ``b``), each with a text that stands for all it is connected to here, and its number of pairs."""
    root = np.arange(len(texts))
    while len(a):
        least = np.minimum(root[a], root[b])
        if np.array_equal(root[a], least) and np.array_equal(root[b], least):
            break
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
    count = np.bincount(np.concatenate([a, b]).astype(int), minlength=len(texts))
    own = np.flatnonzero(count)
    return pa.record_batch([pa.array(texts[own]), pa.array(texts[root[own]]), pa.array(count[own])], ["a", "b", "n"])


LINKS = "a bigint, b bigint, n bigint"


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()


def _compare(needed: list[int]) -> Callable[[pa.Table], pa.RecordBatch]:
    """Pairs of a cell that MinHash values don't rule out."""

    def work(table: pa.Table) -> pa.RecordBatch:
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, VALUES)
        kept = []
        for a, b in _pairs(_column(table, "cell"), _column(table, "alone"), _column(table, "block")):
            matches = np.zeros(len(a), int)
            for i, least in enumerate(needed):
                part = slice(i * STEP, (i + 1) * STEP)
                matches += (signatures[a, part] == signatures[b, part]).sum(axis=1)
                stay = matches >= least
                a, b, matches = a[stay], b[stay], matches[stay]
            kept.append((a, b))
        return _links(_column(table, "text_id"), *_joined(kept))

    return work


def _joined(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    none = np.zeros(0, int)
    return np.concatenate([none, *(a for a, _ in pairs)]), np.concatenate([none, *(b for _, b in pairs)])


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets share."""
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(count > 1) - 1  # columns for those in more than one set
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[count[place] > 1]
    column = common[place][count[place] > 1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[part], column[part] - low] = 1
        total += has @ has.T
    return total


def _verify(n: int, threshold: float) -> Callable[[pa.Table], pa.RecordBatch]:
    """Pairs of a cell whose n-grams reach the threshold."""

    def work(table: pa.Table) -> pa.RecordBatch:
        rows = zip(_column(table, "cell").tolist(), _column(table, "text_id").tolist(), table["text"].to_pylist())
        table = table.take(list({row: i for i, row in enumerate(rows)}.values()))  # repeated rows count once
        cell, block, alone = (_column(table, c) for c in ("cell", "block", "alone"))
        starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else []
        found = []
        for start, end in zip(starts, [*starts[1:], len(cell)]):
            sets = [ngrams(t, n) for t in table["text"].slice(start, end - start).to_pylist()]
            sizes = np.array([len(s) for s in sets])
            shared = _shared(sets)
            near = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-6
            if not alone[start]:
                near &= block[start:end, None] != block[start:end]
            a, b = np.nonzero(np.triu(near, 1))
            found.append((a + start, b + start))
        return _links(_column(table, "text_id"), *_joined(found))

    return work


def _bands(signature: Column) -> Column:
    """The keys under which a text meets those that agree in a band."""
    keys = [F.xxhash64(F.lit(i), F.substring(signature, i * ROWS * 4 + 1, ROWS * 4)) for i in range(BANDS)]
    return F.explode(F.array(*keys))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, threshold: float = 0.8, tolerance: float = 1e-4
) -> DataFrame:
    """The near-duplicate class of each document: (doc_id, class_id, copy_of, n_links).

    Documents are linked when the Jaccard similarity of their word ``n``-grams is
    at least ``threshold``; a class is what links connect, named by its smallest id.
    ``copy_of`` is the smallest id with the same text but for case, and ``n_links``
    the number of other texts linked to it. A text that is NULL or has no word is
    a class of its own. Rows with a NULL id are left out. Repeated rows have the same
    result, each counting once as a link; rows that share an id only are in one class.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    signed = stored(_signatures(docs, n), "signatures")
    first = signed.where("signature IS NOT NULL").groupBy("copy_key")
    texts = stored(first.agg(F.min("doc_id").alias("text_id"), F.min_by("signature", "doc_id").alias("signature")), "texts")

    candidates = _dealt(texts.select("text_id", _bands(F.col("signature")).alias("band")), "band")
    candidates = candidates.join(texts.select("text_id", "signature"), "text_id")
    probable = _by_cell(candidates, _compare(needed_matches(threshold, tolerance)), LINKS)
    groups = connected_components(probable).select(F.col("node").alias("text_id"), "component")

    met = _dealt(groups, "component").join(docs.withColumnRenamed("doc_id", "text_id"), "text_id")
    links = stored(_by_cell(met, _verify(n, threshold), LINKS), "links")
    counts = links.groupBy(F.col("a").alias("copy_of")).agg(F.sum("n").alias("n_links"))
    classes = connected_components(links).select(F.col("node").alias("copy_of"), F.col("component").alias("class_id"))

    copies = texts.select("copy_key", F.col("text_id").alias("copy_of")).join(counts.join(classes, "copy_of"), "copy_of", "left")
    return signed.select("doc_id", "copy_key").join(copies, "copy_key", "left").select(
        "doc_id",
        F.coalesce("class_id", "copy_of", "doc_id").alias("class_id"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the smallest id of each near-duplicate class; rows with a NULL id stay, and so do repeats of a row that stays."""
    later = near_duplicates(docs, id_col, text_col).where("doc_id <> class_id").select("doc_id")
    return docs.alias("doc").join(later.alias("later"), F.col(f"doc.{id_col}") == F.col("later.doc_id"), "left_anti")
