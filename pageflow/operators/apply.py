"""Running a user's pandas function over a table, by batch or by key.

``apply_batches`` hands the function Arrow batches of any partition, so the
function must work row by row: its result may not depend on how rows are
batched. ``apply_by_key`` calls the function once per key with all of that key's
rows, so each key's rows must fit in one task's memory; use keys that bound the
group size (a row id, a fold of a row id) rather than a hot category.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

# Largest pickled size of the shared object sent to every task.
MAX_SHARED_BYTES = 64 * 1024 * 1024


def apply_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to every batch of rows; its output columns are declared by ``schema``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def apply_by_key(
    df: DataFrame,
    keys: list[str],
    fn: Callable[..., pd.DataFrame],
    schema: str,
    shared=None,
) -> DataFrame:
    """Call ``fn(rows)`` once per distinct ``keys`` value, or ``fn(rows, shared)`` with shared data.

    ``shared`` is read-only data every call needs; it is broadcast once to each
    executor, and its pickled size is checked against ``MAX_SHARED_BYTES``.
    """
    if shared is None:
        return df.groupBy(*keys).applyInPandas(fn, schema)
    size = len(pickle.dumps(shared))
    if size > MAX_SHARED_BYTES:
        raise ValueError(f"shared data is {size} bytes pickled; the limit is {MAX_SHARED_BYTES}")
    handle = df.sparkSession.sparkContext.broadcast(shared)

    def call(rows: pd.DataFrame) -> pd.DataFrame:
        return fn(rows, handle.value)

    return df.groupBy(*keys).applyInPandas(call, schema)
