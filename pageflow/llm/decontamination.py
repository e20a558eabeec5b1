"""Finding benchmark passages in training documents.

Words are runs of digits, ASCII letters (case ignored) and non-ASCII characters.
Every run of ``window`` consecutive words of a benchmark item is a window, and an
item with fewer words is one window. The windows go to the tasks as a hash set,
and each document's words are scanned against it in one pass over the table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.llm.tables import stored

#: ASCII characters that are not part of words become spaces; bytes.lower() has dealt with A-Z.
_SEPARATORS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))

#: Items are scanned for in blocks of at most about this many characters, each sent to all tasks. A full
#: block takes about 250 MB in every Python worker.
BLOCK_CHARS = 4_000_000

HITS = "n_words bigint, hits array<struct<item_id: string, start: bigint, end: bigint>>"


def words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().translate(_SEPARATORS).split()


class WindowSet:
    """The windows of benchmark items, by the numbers of their words."""

    def __init__(self, items: Iterable[tuple[str | None, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.items: dict[int, dict[bytes, set[str | None]]] = defaultdict(dict)  # by the window's length
        for item_id, text in items:
            found = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)]
            length = min(window, len(found))
            for i in range(len(found) - length + 1 if found else 0):
                key = np.array(found[i : i + length], np.uint32).tobytes()
                self.items[length].setdefault(key, set()).add(item_id)

    def scan(self, text: str | None) -> tuple[int, list[tuple[str | None, int, int]]]:
        """The number of words, and the item and word span (end excluded) of each stretch of hits."""
        found = words(text or "")
        number = self.numbers.get
        ids = np.fromiter((number(w, 0) for w in found), np.uint32, len(found))
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        spans: dict[str | None, list[list[int]]] = defaultdict(list)
        for length, windows in self.items.items():
            for i in np.flatnonzero(known[length:] - known[:-length] == length).tolist():
                for item in windows.get(ids[i : i + length].tobytes(), ()):
                    if spans[item] and i <= spans[item][-1][1]:
                        spans[item][-1][1] = max(spans[item][-1][1], i + length)
                    else:
                        spans[item].append([i, i + length])
        return len(found), [(item, a, b) for item, parts in spans.items() for a, b in parts]


def _scanned(docs: DataFrame, items: list, window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(WindowSet(items, window))

    @F.pandas_udf(HITS)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.scan(t) for t in texts], columns=["n_words", "hits"])

    return docs.withColumn("found", scan("text")).drop("text").select("*", "found.*").drop("found")


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13
) -> DataFrame:
    """Per document its number of words and the spans of words that occur in benchmark windows.

    Returns (doc_id, n_words, hits), with hits an array of (item_id, start, end)
    in word positions, end excluded. NULL or wordless texts have no hits, and
    NULL or wordless items no windows. A benchmark above BLOCK_CHARS is searched
    for block by block and the hits are merged by row, so ids may repeat or be NULL.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if blocks > 1:  # stored, as every block must see the same numbers
        rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    parts = []
    for b in range(blocks):
        part = _scanned(rows, [tuple(r) for r in items.where(block == b).collect()], window)
        if blocks == 1:
            return part
        parts.append(stored(part, "benchmark-block"))  # one block at a time is in memory
    merged = reduce(DataFrame.unionAll, parts).groupBy("row")
    hits = F.flatten(F.collect_list("hits")).alias("hits")
    return merged.agg(F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), hits).drop("row")


def covered_words(hits: Column) -> Column:
    """The number of words that lie in at least one of the spans."""
    spans = F.array_sort(F.transform(hits, lambda h: F.struct(h["start"].alias("start"), h["end"].alias("end"))))
    none = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("reached"))

    def add(so_far: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0).cast("bigint"), span["end"] - F.greatest(span["start"], so_far["reached"]))
        return F.struct(
            (so_far["words"] + fresh).alias("words"), F.greatest(so_far["reached"], span["end"]).alias("reached")
        )

    return F.aggregate(spans, none, add, lambda total: total["words"])


def contamination(hits: DataFrame, one_in: int = 20) -> DataFrame:
    """``hits`` summed up per document: words hit, the items found, and whether at least one word in ``one_in`` is hit."""
    n_hit = covered_words(F.col("hits"))
    items = F.array_compact(F.array_sort(F.array_distinct(F.col("hits.item_id"))))
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        items.alias("items"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those of which a twentieth or more of the words repeats a benchmark.

    Rows with a NULL id always stay, and rows that share an id go if one of them does.
    """
    found = contamination(benchmark_hits(docs, benchmark, id_col, text_col))
    bad = found.where("contaminated").select("doc_id").distinct()
    return docs.alias("doc").join(bad.alias("bad"), F.col(f"doc.{id_col}") == F.col("bad.doc_id"), "left_anti")
