"""Token counts of whole texts without building their ids.

A text's count is the sum over its words of how many pieces each word has. The words
of many texts are numbered together, so that each distinct word is looked up once for
all of them. Each worker keeps the counts, not the ids, of words that it has met several
times at once; other words are encoded again. Nothing is shuffled: a join of all documents'
words to a table of counts would write several times the size of the texts' files.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pageflow.llm.units import WordCache, split_at_spaces

SPACE = "▁"

#: Texts are counted together up to so many words, which bounds memory; a longer text is counted alone.
WORDS_AT_ONCE = 250_000

#: Words that the library encodes in one call. A call costs as much as some twenty words, and its ids stay in memory until it ends.
WORDS_A_CALL = 10_000


class PieceCounter:
    """Counts the pieces that a ``.model`` file's library gives for texts."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        self.words = WordCache(self._encoded)

    def _encoded(self, words: list[str]) -> Iterator[int]:
        """How many pieces each word has."""
        for at in range(0, len(words), WORDS_A_CALL):
            # The library puts a space before each word; a space alone is one piece.
            yield from (len(ids) or 1 for ids in self.library.encode(words[at : at + WORDS_A_CALL], num_threads=1))

    def _words(self, text: str | None) -> pa.Array:
        words = split_at_spaces(self.library.normalize(text)[1:], SPACE, SPACE) if text else []
        return pa.array(words, pa.large_string())

    def _sums(self, texts: list[pa.Array]) -> np.ndarray:
        """The number of pieces of each text, given as its words."""
        numbered = pa.concat_arrays(texts).dictionary_encode()
        distinct, numbers = numbered.dictionary.to_numpy(zero_copy_only=False), numbered.indices.to_numpy()
        # Most words that stand only once in so much text are rare, and would push others out of the cache.
        repeated = np.bincount(numbers, minlength=len(distinct)) > 1
        pieces = np.zeros(len(distinct), np.int64)
        pieces[repeated] = np.fromiter(self.words.of(distinct[repeated].tolist()), np.int64)
        pieces[~repeated] = np.fromiter(self._encoded(distinct[~repeated].tolist()), np.int64)
        ends = np.cumsum([0, *map(len, texts)])
        return np.diff(np.concatenate([[0], np.cumsum(pieces[numbers])])[ends])

    def count(self, texts: pa.Array) -> pa.Array:
        """The number of pieces of each text; NULL has none."""
        counts, together, size = [np.zeros(0, np.int64)], [], 0
        for text in texts:
            words = self._words(text.as_py())
            if together and size + len(words) > WORDS_AT_ONCE:
                counts.append(self._sums(together))
                together, size = [], 0
            together.append(words)
            size += len(words)
        if together:
            counts.append(self._sums(together))
        return pa.array(np.concatenate(counts))


@functools.lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_pieces(docs: DataFrame, model: bytes, text_col: str = "text", out_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of pieces of each whole text; a NULL text has 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = _counter(shared.value)
        yield from map(own.count, batches)

    return docs.withColumn(out_col, count(text_col))
