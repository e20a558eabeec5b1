"""Streaming over the turns of conversations, one after another and in order."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: A task hands its rows back in batches of at most so many.
BATCH_ROWS = 2_000


def _tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(0, batch.num_rows, BATCH_ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(i, BATCH_ROWS).columns))


def in_order(turns: DataFrame, order: list[str | Column], work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Run ``work`` over rows sorted by their first column, the conversation, and then by ``order``.

    All rows of a conversation reach one task as a stream that Spark sorts and spills,
    so memory is up to ``work``, not to the length of a conversation.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = work(_tuples(batches))
        while part := list(islice(rows, BATCH_ROWS)):
            yield pa.record_batch([pa.array(values, field.type) for values, field in zip(zip(*part), arrow)], schema=arrow)

    conversation = turns.columns[0]
    return turns.repartition(conversation).sortWithinPartitions(conversation, *order).mapInArrow(run, schema)
