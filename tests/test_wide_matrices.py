"""Wide cross-products, effect curves and saved forests against NumPy and known formulas."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

from pageflow.operators import curves
from pageflow.operators.matrix import collect_rows, gram_rows


def table(spark, x, y):
    return spark.createDataFrame([(i, row.tolist(), float(v)) for i, (row, v) in enumerate(zip(x, y))], "id bigint, x array<double>, y double")


@pytest.mark.parametrize("width, rows, cells", [(70, 300, 500), (5000, 30, 4_000_000)])
def test_wide_cross_product_in_bands(spark, width, rows, cells):
    x = np.random.default_rng(1).normal(size=(rows, width))
    df = table(spark, x, x[:, 0]).repartition(3)
    found = collect_rows(gram_rows(df, "x", width, cells), width)
    assert np.allclose(found, x.T @ x, rtol=1e-9, atol=1e-9)
    assert not collect_rows(gram_rows(df.limit(0), "x", width, cells), width).any()


def test_effect_curves_solve_the_penalised_regression(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 3))
    y = np.sin(3 * x[:, 0]) + x[:, 1] + 5 + rng.normal(size=400) / 10
    df = table(spark, x, y).unionAll(spark.createDataFrame([(1, [1.0, None, 1.0], 1.0), (2, None, 1.0), (3, [1.0, float("inf"), 1.0], 1.0), (4, [1.0] * 3, float("nan"))], "id bigint, x array<double>, y double"))
    found = curves.effect_curves(df.repartition(3), "x", "y", 3, bins=10, per_unit=2.0).toPandas()

    bins = np.clip(np.floor(2 * x) + 5, 0, 9).astype(int)
    columns = np.zeros((400, 31))
    columns[:, 30] = 1
    for k in range(3):
        columns[np.arange(400), 10 * k + bins[:, k]] = 1
    penalty = np.diag([1.0] * 30 + [0.0])
    best = np.linalg.solve(columns.T @ columns + penalty, columns.T @ y)
    assert np.allclose(found.effect, best[:30], atol=1e-9) and np.allclose(found.intercept, best[30])
    assert found.rows.tolist() == columns[:, :30].sum(axis=0).tolist()
    assert np.allclose(found.groupby("feature").effect.sum(), 0, atol=1e-9)
    assert curves.effect_curves(df.limit(0), "x", "y", 3, bins=10).count() == 0
