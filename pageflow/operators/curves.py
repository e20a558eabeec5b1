"""Free-form curves of every feature's effect on a label, from one penalised regression.

Each feature's range is cut into bins, and every bin is a column that is 1 for the rows
in it. Fifty features of a hundred bins make 5,000 columns, but a row has only fifty ones,
so the cross-product of the columns is counted pair by pair of features instead of multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.operators.matrix import ROWS, collect_rows, complete_vector, summed_rows, upper_rows
from pageflow.tables import stored

CURVES = "feature string, bin int, rows bigint, effect double, intercept double"


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def binned_rows(df: DataFrame, features: str, label: str, width: int, bins: int, per_unit: float) -> DataFrame:
    """(bins, y) of the rows whose features and label are finite: the number of each feature's bin.

    Bins are ``1 / per_unit`` wide, with 0 at the lower edge of the middle one; the outermost
    take all that lies beyond.
    """

    def place(v: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.lit(bins - 1), F.floor(v * per_unit) + bins // 2)).cast("int")

    good = complete_vector(features, width) & F.forall(features, _finite) & _finite(F.col(label))
    return df.where(F.coalesce(good, F.lit(False))).select(F.transform(features, place).alias("bins"), F.col(label).cast("double").alias("y"))


def _counted(width: int, bins: int):
    """The task's part of the cross-product of all bin columns and, as the last column, the label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For each feature, its bins against those of itself and all later features.
        pairs = [np.zeros((bins, (width - a) * bins), np.uint32) for a in range(width)]
        labels, squares = np.zeros((width, bins)), 0.0
        for batch in batches:
            at = batch.column("bins").flatten().to_numpy().reshape(-1, width)
            y = batch.column("y").to_numpy()
            squares += float(y @ y)
            for a in range(width):
                labels[a] += np.bincount(at[:, a], y, bins)
                for b in range(a, width):
                    met = np.bincount(at[:, a] * bins + at[:, b], minlength=bins * bins)
                    pairs[a][:, (b - a) * bins : (b - a + 1) * bins] += met.reshape(bins, bins).astype(pairs[a].dtype)
        columns = ((a * bins + k, np.append(pairs[a][k, k:], labels[a, k])) for a in range(width) for k in range(bins))
        yield from upper_rows(columns)
        yield from upper_rows([(width * bins, np.array([squares]))])

    return run


def bin_cross_product(binned: DataFrame, width: int, bins: int) -> DataFrame:
    """The cross-product of all bin columns and the label (last), by matrix row: (i, upper).

    Partial counts come from as many tasks as there are cores, each with a triangle of
    32-bit counts (50 MB for 5,000 columns).
    """
    cores = binned.sparkSession.sparkContext.defaultParallelism
    return summed_rows(binned.coalesce(cores).mapInArrow(_counted(width, bins), ROWS), width * bins + 1)


def effect_curves(
    df: DataFrame, features: str, label: str, width: int, bins: int = 100, per_unit: float = 20.0, penalty: float = 1.0
) -> DataFrame:
    """The effect of each bin of each feature on the label: (feature, bin, rows, effect, intercept).

    Intercept and effects minimise the squared error plus ``penalty`` times the squared effects.
    The cross-product is stored as a table; the system that it leaves is solved in memory,
    as its size depends on the number of bins alone. Rows with a missing or infinite value are
    left out, and without any other row the result is empty.
    """
    columns = width * bins
    gram = stored(bin_cross_product(binned_rows(df, features, label, width, bins, per_unit), width, bins), "bin-cross-product")
    m = collect_rows(gram, columns + 1)
    counts, sums, system = m.diagonal()[:-1].copy(), m[:-1, -1].copy(), m[:-1, :-1]
    n = counts[:bins].sum()
    if not n:
        return df.sparkSession.createDataFrame([], CURVES)
    mean = sums[:bins].sum() / n
    # With the best intercept for given effects put in, only the effects are left to solve for.
    system -= np.outer(counts, counts / n)
    system[np.diag_indices(columns)] += penalty
    effects = np.linalg.solve(system, sums - counts * mean)
    intercept = float(mean - counts @ effects / n)
    rows = [(f"x{i // bins + 1}", i % bins, int(counts[i]), float(effects[i]) if counts[i] else 0.0, intercept) for i in range(columns)]
    return df.sparkSession.createDataFrame(rows, CURVES)
