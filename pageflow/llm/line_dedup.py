"""Near-duplicate lines across a corpus, by an exact set-similarity join in Spark SQL.

A line is the set of its words, split at spaces. A line that reaches the Jaccard
threshold with an earlier line (by document id, then line number) is a later
match and is removed; lines without words always stay.

The join never compares all lines. Words are put in one global order, rare words
first, and two sets that reach the threshold must share a word among the first
few of each (the prefix). Pairs that meet there are cut by length, by the word's
position and by a 128-bit parity map, whose differing bits never outnumber the
differing words. What is left is verified on the words themselves.

Before that, each line is compared with two lines for each of its prefix words: the
earliest that has the word, and the last one before it. That settles nearly all lines of large groups of near copies with a few
comparisons each, so the join proper meets no such group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageflow.llm.tables import stored, stored_ids

#: Words are counted in this many hash buckets; the counts only decide the order.
RARITY_BUCKETS = 1 << 18

#: A word's key has its rarity in the upper bits and a hash of the word in the others.
HASH_BITS = 52

LINE = ["doc_id", "line_no"]


def _bucket(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(F.lit(RARITY_BUCKETS - 1)).cast("int")


def _rarity(lines: DataFrame) -> Column:
    """How often the words of each hash bucket occur, on a scale up to 127, as a constant array."""
    word = F.explode(F.split("line", " ")).alias("word")
    buckets = lines.select(word).groupBy(_bucket(F.xxhash64("word")).alias("b")).count()
    levels = [0] * RARITY_BUCKETS
    for row in buckets.collect():  # at most one row per bucket
        # Equal numbers up to 127 are one object in the JVM, so looking them up stays within the processor's cache.
        levels[row["b"]] = min(127, int(4 * math.log2(row["count"])))
    # The driver keeps this list in the text of every plan that uses it, so its numbers are short.
    return F.split(F.lit(",".join(map(str, levels))), ",").cast("array<int>")


def _word_keys(line: Column, rarity: Column) -> Column:
    """The keys of a line's distinct words, rarest first."""
    hashes = F.array_remove(F.array_distinct(F.transform(F.split(line, " "), lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))
    # Arrays that can't hold a NULL are sorted as plain numbers, which is much faster.
    level = lambda h: F.shiftleft(F.coalesce(F.get(rarity, _bucket(h)), F.lit(0)).cast("bigint"), HASH_BITS)
    return F.sort_array(F.transform(hashes, lambda h: level(h).bitwiseOR(F.shiftrightunsigned(h, 64 - HASH_BITS))))


def _words(line: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(line, " ")), "")


def _parity(half: int) -> Column:
    """64 bits, each telling whether an odd number of the words in one ``half`` falls on it."""
    return F.expr(f"aggregate(filter(words, w -> (w & 1) = {half}), 0L, (bits, w) -> bits ^ shiftleft(1L, int(shiftright(w, 1) & 63)))")


def _distinct_sets(lines: DataFrame, rarity: Column, threshold: float) -> DataFrame:
    """The first line of each set of words: (doc_id, line_no, size, even, odd, prefix), with hashes of the rarest words."""
    sets = lines.withColumn("words", _word_keys(F.col("line"), rarity)).withColumn("size", F.size("words"))
    length = F.col("size") - F.ceil(F.col("size") * threshold - 1e-9).cast("int") + 1
    sets = sets.select(
        *LINE,
        "size",
        _parity(0).alias("even"),
        _parity(1).alias("odd"),
        # A shorter hash makes for less to shuffle; the few more pairs that it lets meet are verified like all others.
        F.transform(F.slice("words", F.lit(1), length), lambda key: F.hash(key)).alias("prefix"),
        # Where a single hash decides, sets are told apart by the words themselves.
        F.when(F.col("size") < 4, F.array_join(F.array_sort(_words(F.col("line"))), " ")).alias("short"),
        F.xxhash64("words").alias("hash"),
    )
    same = Window.partitionBy("hash", "size", "even", "short").orderBy(*LINE)
    return sets.withColumn("copy", F.row_number().over(same)).where("copy = 1").drop("copy", "hash", "short")


def _verified(pairs: DataFrame, lines: DataFrame, threshold: float) -> DataFrame:
    """The lines of ``pairs`` (doc_id, line_no, other_id, other_no) whose words reach the threshold with the other's."""
    pairs = stored_ids(pairs.distinct(), "line-pairs")
    either = pairs.select(*LINE).unionAll(pairs.select("other_id", "other_no")).distinct()
    paired = lines.join(stored_ids(either, "paired-lines"), LINE, "left_semi")
    # Stored as words, since a line is cut into them once here, but may be in many pairs.
    words = stored(paired.select(*LINE, _words(F.col("line")).alias("words")), "paired-words")
    both = pairs.join(words, LINE).join(words.toDF("other_id", "other_no", "other_words"), ["other_id", "other_no"])
    needed = (F.size("words") + F.size("other_words")) * (threshold / (1 + threshold)) - 1e-9
    return both.where(F.size(F.array_intersect("words", "other_words")) >= needed).select(*LINE).distinct()


def _may_match(threshold: float) -> str:
    """Whether sizes and parity maps let a and b reach the threshold."""
    # Double literals: Spark would compute with plain decimal ones in slow exact arithmetic.
    return f"""a.size >= b.size * {threshold!r}D - 1e-9D AND b.size >= a.size * {threshold!r}D - 1e-9D
        AND bit_count(a.even ^ b.even) + bit_count(a.odd ^ b.odd) <= a.size + b.size - 2 * {_needed(threshold)}"""


def _needed(threshold: float) -> str:
    """Shared words that a and b need to reach the threshold."""
    return f"ceil((a.size + b.size) * {threshold / (1 + threshold)!r}D - 1e-9D)"


def _first_and_last_before(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of a line and the first and the last one before it with the same prefix word, if they may reach the threshold."""
    line = F.struct(*LINE, "size", "even", "odd")
    words = sets.select(*LINE, "size", "even", "odd", F.explode("prefix").alias("word"))
    order = Window.partitionBy("word").orderBy(*LINE)
    last = F.lag(line).over(order)
    before = F.when(last.isNotNull(), F.array(F.first(line).over(order), last))
    met = words.select(line.alias("a"), before.alias("before")).select("a", F.explode("before").alias("b"))
    met = met.where("a.doc_id <> b.doc_id OR a.line_no <> b.line_no").where(_may_match(threshold))
    return met.selectExpr("a.doc_id", "a.line_no", "b.doc_id AS other_id", "b.line_no AS other_no")


def _sharing_a_prefix(sets: DataFrame, settled: DataFrame, threshold: float) -> DataFrame:
    """Pairs of a line that isn't settled and an earlier one that share a prefix word and may reach the threshold."""
    marked = sets.join(settled.withColumn("open", F.lit(0)), LINE, "left").withColumn("open", F.coalesce("open", F.lit(1)))
    words = marked.select(*LINE, "size", "even", "odd", "open", F.posexplode("prefix").alias("at", "word"))
    # Both sides use the same columns, also in the test that a is open, so that Spark shuffles the rows only once.
    fits = f"""a.word = b.word AND 2 * a.open > b.open
        AND (b.doc_id < a.doc_id OR b.doc_id = a.doc_id AND b.line_no < a.line_no)
        AND {_may_match(threshold)} AND least(a.size - a.at, b.size - b.at) >= {_needed(threshold)}"""
    met = words.alias("a").join(words.alias("b"), F.expr(fits))
    return met.selectExpr("a.doc_id", "a.line_no", "b.doc_id AS other_id", "b.line_no AS other_no")


def repeated_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", threshold: float = 0.8) -> DataFrame:
    """The lines that match an earlier one: (doc_id, line_no), numbered from 0.

    Rows with a NULL id or text have no lines here.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where("trim(line) <> ''")
    sets = stored(_distinct_sets(lines, _rarity(lines), threshold), "line-sets")
    settled = stored_ids(_verified(_first_and_last_before(sets, threshold), lines, threshold), "later-lines")
    later = settled.unionAll(_verified(_sharing_a_prefix(sets, settled, threshold), lines, threshold))
    kept = sets.select(*LINE).join(later, LINE, "left_anti")
    return lines.select(*LINE).join(kept, LINE, "left_anti")


def dedup_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", threshold: float = 0.8) -> DataFrame:
    """``docs`` with repeated lines cut from the text, their number in ``lines_removed`` and the share of characters left.

    Lines without words stay, and so do all lines of rows with a NULL id. A NULL
    text stays NULL. Rows that share an id share its decisions. Columns ``lines_removed``
    and ``share_left`` that are there already are replaced; all others stay as they are.
    """
    repeated = repeated_lines(docs, text_col, id_col, threshold).groupBy("doc_id")
    repeated = stored_ids(repeated.agg(F.collect_set("line_no").alias("cut")), "repeated-lines")
    docs = docs.drop("lines_removed", "share_left")
    own = [F.col(f"doc.{c}").alias(c) for c in docs.columns]
    joined = docs.alias("doc").join(repeated.alias("found"), F.col(f"doc.{id_col}") == F.col("found.doc_id"), "left")
    text, cut = F.col(f"doc.{text_col}"), F.col("found.cut")
    stays = F.filter(F.split(text, "\n"), lambda line, n: (F.trim(line) == "") | ~F.array_contains(cut, n))
    left = F.when(cut.isNotNull(), F.array_join(stays, "\n")).otherwise(text)
    own[docs.columns.index(text_col)] = left.alias(text_col)
    cut_docs = joined.select(*own, F.when(cut.isNotNull(), F.size(cut)).otherwise(0).alias("lines_removed"), F.length(text).alias("share_left"))
    share = F.when(F.col("lines_removed") > 0, F.length(text_col) / F.col("share_left")).otherwise(1.0)
    return cut_docs.withColumn("share_left", share)
