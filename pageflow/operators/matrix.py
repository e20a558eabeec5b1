"""Matrix operators over tables holding one matrix row per table row.

A matrix row is an ``ARRAY<DOUBLE>`` column. Row-wise work stays in JVM
expressions. The cross-product XᵀX runs one NumPy product per Arrow batch in
each task and ships only sums, so the shuffle doesn't grow with the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete_vector(x: Column | str, width: int) -> Column:
    """True when ``x`` is non-NULL with exactly ``width`` non-NULL elements."""
    c = F.col(x) if isinstance(x, str) else x
    return F.coalesce(
        c.isNotNull() & (F.size(c) == width) & F.forall(c, lambda v: v.isNotNull()), F.lit(False)
    )


def row_means(df: DataFrame, features: str, key: str) -> DataFrame:
    """The mean of each row's elements; NULL for a NULL, empty or NULL-holding array."""
    x = F.col(features)
    total = F.aggregate(x, F.lit(0.0).cast("double"), lambda acc, v: acc + v)
    return df.select(key, F.try_divide(total, F.size(x).cast("double")).alias("mean"))


def column_moments(df: DataFrame, features: str, width: int) -> DataFrame:
    """Count, mean and sample standard deviation of each column over complete rows."""
    rows = df.filter(complete_vector(features, width)).select(F.posexplode(features).alias("j", "v"))
    return rows.groupBy(F.col("j").cast("int").alias("j")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd")
    )


def _blocks(batches: Iterator[pa.RecordBatch], column: str, width: int) -> Iterator[np.ndarray]:
    """The rows of each batch as matrices of a bounded size."""
    rows = max(1, PARTIAL_CELLS // width)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            values = batch.column(column).slice(start, rows).flatten().to_numpy(zero_copy_only=False)
            yield values.astype(np.float64).reshape(-1, width)


def _partial_gram_rows(width: int, column: str, start: int, end: int):
    """The task's part of rows ``start`` to ``end`` of the upper triangle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros((end - start, width - start))
        for block in _blocks(batches, column, width):
            acc += block[:, start:end].T @ block[:, start:]
        yield from upper_rows((start + k, acc[k, k:]) for k in range(end - start))

    return run


#: Rows of a triangle are handed over in batches of so many.
BATCH_ROWS = 64


def upper_rows(rows: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Rows (i, upper) of a symmetric matrix: the values from the diagonal rightwards."""
    rows = iter(rows)
    while part := list(islice(rows, BATCH_ROWS)):
        offsets = np.cumsum([0, *(len(upper) for _, upper in part)]).astype(np.int32)
        values = np.concatenate([upper for _, upper in part])
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in part], pa.int32()), lists], names=["i", "upper"])


def _sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        uppers = batch.column("upper")
        for k, i in enumerate(batch.column("i").to_pylist()):
            v = uppers[k].values.to_numpy(zero_copy_only=False)
            if i in sums:
                sums[i] += v
            else:
                sums[i] = v.astype(np.float64, copy=True)
    yield from upper_rows(sorted(sums.items()))


# Widest matrix whose per-task partial is shipped as one row per cell; a task
# then emits at most 64 · 65 / 2 = 2,080 rows.
CELL_ROWS_MAX_WIDTH = 64

#: A task adds up at most so many cells at a time (32 MB), and multiplies blocks of at most so many.
PARTIAL_CELLS = 4_000_000


def _partial_gram_cells(width: int, column: str):
    rows_of = _partial_gram_rows(width, column, 0, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in rows_of(batches):
            i = out.column("i").to_numpy(zero_copy_only=False)
            lengths = width - i
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(i, lengths).astype(np.int32)),
                    pa.array(np.concatenate([np.arange(k, width, dtype=np.int32) for k in i])),
                    out.column("upper").flatten(),
                ],
                names=["i", "j", "value"],
            )

    return run


def summed_rows(partial: DataFrame, width: int) -> DataFrame:
    """Partial triangles (i, upper) of all tasks added up, each row of the matrix in one place."""
    tasks = min(width, int(partial.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    return partial.repartition(tasks, "i").mapInArrow(_sum_rows, ROWS)


ROWS = "i int, upper array<double>"


def gram_rows(df: DataFrame, features: str, width: int, partial_cells: int = PARTIAL_CELLS) -> DataFrame:
    """The upper triangle of XᵀX by matrix row, (i, upper), for matrices of thousands of columns.

    The triangle is cut into bands of rows with at most ``partial_cells`` cells, and each
    band takes a pass of its own over ``df``: at 5,000 columns a task holds 32 MB instead of
    200 MB, for four passes. For that width the product costs far more than reading. Partial
    bands come from as many tasks as there are cores, not from every input split, so the shuffle
    carries the triangle once for each core however tall the matrix is. ``features`` must be
    complete vectors.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    rows = df.select(F.col(features).cast("array<double>").alias("x")).coalesce(cores)
    bands, start = [], 0
    while start < width:
        end = min(width, start + max(1, partial_cells // (width - start)))
        bands.append(rows.mapInArrow(_partial_gram_rows(width, "x", start, end), ROWS))
        start = end
    return summed_rows(reduce(DataFrame.unionAll, bands), width)


def _gram_of_arrays(arrays: DataFrame, name: str, width: int) -> DataFrame:
    """Upper triangle (i, j, value) of XᵀX for an ``array<double>`` column without NULLs.

    Each task multiplies its Arrow batches into one width × width partial. Up
    to ``CELL_ROWS_MAX_WIDTH`` columns the partial is shipped as one row per
    cell and summed by a partial and final hash aggregate. Wider partials are
    shipped as one array per matrix row (:func:`gram_rows`), and only the final
    triangle is exploded into cells.
    """
    if width <= CELL_ROWS_MAX_WIDTH:
        cells = arrays.mapInArrow(_partial_gram_cells(width, name), "i int, j int, value double")
        return cells.groupBy("i", "j").agg(F.sum("value").alias("value"))
    cells = gram_rows(arrays, name, width).select("i", F.posexplode("upper").alias("k", "value"))
    return cells.select("i", (F.col("i") + F.col("k")).cast("int").alias("j"), "value")


def gram_matrix(df: DataFrame, features: str, width: int) -> DataFrame:
    """Upper triangle (i <= j, zero-based) of XᵀX over rows with a complete vector.

    Every (i, j) is present, zero when no row counts.
    """
    rows = df.filter(complete_vector(features, width)).select(F.col(features).cast("array<double>").alias("x"))
    return _gram_of_arrays(rows, "x", width)


def cross_products(df: DataFrame, columns: list[Column], name: str = "z") -> DataFrame:
    """Full XᵀX of the given numeric columns as (i, j, value), for sufficient statistics."""
    width = len(columns)
    arr = df.select(F.array(*[c.cast("double") for c in columns]).alias(name))
    rows = arr.filter(F.forall(name, lambda v: v.isNotNull()))
    return _gram_of_arrays(rows, name, width)


def collect_symmetric(gram: DataFrame, width: int) -> np.ndarray:
    """Gather an upper-triangle (i, j, value) table of fixed width into a symmetric matrix.

    The table has width·(width+1)/2 rows whatever the data size.
    """
    m = np.zeros((width, width))
    for r in gram.collect():
        m[r["i"], r["j"]] = r["value"]
        m[r["j"], r["i"]] = r["value"]
    return m


def collect_rows(gram: DataFrame, width: int) -> np.ndarray:
    """Gather an upper triangle by matrix row, (i, upper), into a symmetric matrix.

    The table has width² / 2 values whatever the data size, 100 MB at 5,000 columns.
    """
    m = np.zeros((width, width))
    for i, upper in zip(*(column.to_numpy() for column in gram.toArrow().select(["i", "upper"]).columns)):
        m[i, i:] = upper
        m[i:, i] = upper
    return m
