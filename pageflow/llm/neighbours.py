"""Nearest neighbours of vectors through shifted space-filling curves.

Vectors are projected to a few dimensions and put in the order of a Hilbert curve,
several times with other projections and shifts. Spark deals each order over ranges
of the curve; a query takes the vectors in a window around its place as candidates
and ranks them on the original vectors. The merged candidates give each query a
score to beat.

A completing pass makes the result exact. Vectors lie in short runs of the first
curve, each with a centre and a radius, and a query looks only into runs whose bound
reaches its score to beat. In clustered data those are few; vectors without any
structure leave no run out, as they would in any exact index. Queries and vectors
meet as blocks in a join, whose condition leaves out pairs of blocks too far apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageflow.llm.tables import stored

CURVES = 4
#: Dimensions and bits of each that a curve orders by.
DIMENSIONS, BITS = 6, 10
#: Vectors on either side of a query that a curve offers.
WINDOW = 128
#: Vectors in a run with a common centre, and runs that are looked into at a time.
RUN, RUNS = 64, 8
#: Numbers in the vectors of a block, if they make up a run at least.
BLOCK = 1 << 16

NEAREST = "query_id bigint, vec_id bigint, score double"
BLOCKS = "ids array<bigint>, vectors array<double>, bound array<double>, beat array<double>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of grid coordinates below 2**bits.

    From the highest bit on, each coordinate's bit decides whether the lower bits of
    the first coordinate are flipped or exchanged with its own; the Gray code of what
    results, read across the dimensions, is the place.
    """
    x = cells.astype(np.uint64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for i in range(len(x)):
            set_here = (x[i] >> np.uint64(bit)) & np.uint64(1) == 1
            swap = np.where(set_here, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_here, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(bit)) & np.uint64(1) == 1, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turn
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            place = (place << np.uint64(1)) | ((row >> np.uint64(bit)) & np.uint64(1))
    return place.astype(np.int64)


def _usable(vector: Column) -> Column:
    """Whether a vector is neither NULL nor zero and holds only finite numbers."""
    odd = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda v: v != 0), F.lit(False))


def _on_curves(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """The places of the vectors' directions on each curve."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    size = vectors.shape[1]
    for curve in range(CURVES):
        random = np.random.default_rng(curve)
        axes = np.linalg.qr(random.standard_normal((size, min(size, DIMENSIONS))))[0]
        spread = unit @ axes * np.sqrt(size) / 8 + 0.5 + random.uniform(-0.1, 0.1, axes.shape[1])
        yield hilbert_keys(np.clip(spread * (1 << BITS), 0, (1 << BITS) - 1), BITS)


def _top(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` best rows, best first, equal scores by smaller id."""
    order = np.lexsort((vec, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def _windows(every: int, k: int):
    """Each query's best candidates among its neighbours on a curve, within a batch."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ids, curve = rows["vec_id"].to_numpy(), rows["curve"].to_numpy()
            vectors = np.vstack(rows["vector"]) if len(rows) else np.zeros((0, 1))
            queries = np.flatnonzero(ids % every == 0)
            offsets = np.concatenate([np.arange(-WINDOW, 0), np.arange(1, WINDOW + 1)])
            for part in np.array_split(queries, len(queries) // 256 + 1):
                near = part[:, None] + offsets
                inside = (near >= 0) & (near < len(ids))
                inside &= curve[near.clip(0, len(ids) - 1)] == curve[part][:, None]
                of, at = np.repeat(part, inside.sum(axis=1)), near[inside]
                score = np.einsum("ij,ij->i", vectors[of], vectors[at])
                best = _top(ids[of], ids[at], score, k)
                yield pd.DataFrame({"query_id": ids[of][best], "vec_id": ids[at][best], "score": score[best]})

    return search


def _blocks(sign: int):
    """Pack rows into blocks in their order.

    The product of the ``bound`` of a block packed with sign 1 and of one packed with
    sign -1 is at least any inner product between their vectors. It is that of the
    centres, less that of the centres' lengths, plus that of the largest lengths which
    the centres and radii allow.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            step = RUN * max(1, BLOCK // RUN // len(rows["vector"].iloc[0])) if len(rows) else 1
            for start in range(0, len(rows), step):
                part = rows.iloc[start : start + step]
                vectors = np.vstack(part["vector"])
                centre = vectors.mean(axis=0)
                length, radius = np.linalg.norm(centre), np.linalg.norm(vectors - centre, axis=1).max()
                bound = [*centre, sign * length, (length + radius) * (1 + 1e-9)]
                yield pd.DataFrame({"ids": [part["vec_id"].to_numpy()], "vectors": [vectors.ravel()], "bound": [bound], "beat": [part["beat"].to_numpy(float)]})

    return pack


def _complete(k: int):
    """The best vectors for each query among those that reach its score to beat, from pairs of blocks."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = (pair for rows in batches for pair in rows.itertuples(index=False))
        for _, same in groupby(pairs, key=lambda pair: pair.block):
            ids = None
            for pair in same:
                if ids is None:
                    ids, beat = np.array(pair.query_ids), np.array(pair.beat)
                    queries = np.array(pair.queries).reshape(len(ids), -1)
                    lengths = np.linalg.norm(queries, axis=1)
                    query, vec, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
                whole = np.asarray(pair.vectors).reshape(len(pair.ids), -1)
                for start in range(0, len(whole), RUN * RUNS):
                    own, vectors = pair.ids[start : start + RUN * RUNS], whole[start : start + RUN * RUNS]
                    reach = np.full(len(queries), -np.inf)
                    for run in np.array_split(vectors, -(-len(vectors) // RUN)):
                        centre = run.mean(axis=0)
                        reach = np.maximum(reach, queries @ centre + lengths * np.linalg.norm(run - centre, axis=1).max())
                    # Rounding may differ between ways to add up, so the exact scores are taken of all that come close.
                    slack = 1e-9 * lengths * np.linalg.norm(vectors, axis=1).max()
                    asked = np.flatnonzero(reach >= beat - slack)
                    i, j = np.nonzero(queries[asked] @ vectors.T >= (beat - slack)[asked, None])
                    i = asked[i]
                    i, j = (x[ids[i] != own[j]] for x in (i, j))
                    if not len(i):
                        continue
                    query, vec = np.concatenate([query, i]), np.concatenate([vec, own[j]])
                    score = np.concatenate([score, np.einsum("ij,ij->i", queries[i], vectors[j])])
                    best = _top(query, vec, score, k)
                    query, vec, score = query[best], vec[best], score[best]
                    last = np.flatnonzero(np.bincount(query, minlength=len(ids))[query] == k)
                    np.maximum.at(beat, query[last][k - 1 :: k], score[last][k - 1 :: k])
            yield pd.DataFrame({"query_id": ids[query], "vec_id": vec, "score": score})

    return search


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, k: int = 20, every: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each id divisible by ``every``.

    Returns (query_id, rank, vec_id, score), nearest first and equal scores by
    smaller id; a query isn't its own neighbour. Vectors that are NULL, zero or of
    another length than most, or hold NULL or non-finite numbers, take no part.
    """
    vectors = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    vectors = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    usual = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    vectors = vectors.where(F.size("vector") == (usual["size"] if usual else 0))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                for curve, keys in enumerate(_on_curves(np.vstack(rows["vector"]))):
                    yield rows.assign(curve=curve, key=keys)

    placed = vectors.mapInPandas(place, "vec_id bigint, vector array<double>, curve int, key bigint")
    ordered = stored(placed.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id"), "curves")
    near = _ranked(ordered.mapInPandas(_windows(every, k), NEAREST).dropDuplicates(["query_id", "vec_id"]), k)
    beat = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("beat"))

    first = ordered.where("curve = 0").select("vec_id", "vector", "key")
    asked = first.where(F.col("vec_id") % every == 0).join(beat, "vec_id", "left").fillna(float("-inf"), "beat")
    asked = asked.orderBy("key", "vec_id").mapInPandas(_blocks(1), BLOCKS).withColumn("block", F.monotonically_increasing_id())
    asked = stored(asked.select("block", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("bound").alias("query_bound"), "beat"), "queries")
    blocks = stored(first.withColumn("beat", F.lit(0.0)).mapInPandas(_blocks(-1), BLOCKS).drop("beat"), "blocks")
    most = F.aggregate(F.zip_with("query_bound", "bound", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    pairs = asked.join(blocks, most >= F.array_min("beat"))
    found = near.select("query_id", "vec_id", "score").unionAll(pairs.drop("query_bound", "bound").mapInPandas(_complete(k), NEAREST))
    return _ranked(found.dropDuplicates(["query_id", "vec_id"]), k).select("query_id", "rank", "vec_id", "score")
