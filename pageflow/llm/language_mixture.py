"""Language identification of whole texts as mixtures of languages.

A model holds, for each language, the probabilities of letter trigrams (hashed
into buckets). A text's trigrams are taken as drawn from a mixture of languages:
expectation-maximisation estimates the proportions, and of the sets made of the
most present languages the one with the best penalised likelihood is kept.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.llm.tables import stored_ids

BUCKET_BITS = 14
#: Rounds of expectation-maximisation for one set of languages.
ROUNDS = 15
#: The prediction for a text without letters.
UNDETERMINED = "und"

RESULT = "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigram_counts(text: str) -> np.ndarray | None:
    """How often each bucket's trigrams occur in the lower-cased letters of ``text``; None without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letters = _is_letter()[codes]
    if not letters.any():
        return None
    codes = np.where(letters, codes, 32)
    codes = np.concatenate([[32], codes[(codes != 32) | np.concatenate([[True], codes[:-1] != 32])], [32]]).astype(np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
    return np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKET_BITS), minlength=1 << BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram probabilities of each language, kept only for the buckets that it was seen to use."""

    languages: list[str]
    #: By language, the probability of each bucket that it wasn't seen to use.
    unseen: np.ndarray
    #: By bucket, where its entries begin in ``users`` and ``values``: the languages that use it, and how likely.
    begins: np.ndarray
    users: np.ndarray
    values: np.ndarray

    @classmethod
    def from_counts(cls, languages: list[str], users: np.ndarray, buckets: np.ndarray, counts: np.ndarray) -> LanguageModel:
        """``counts`` says how often the language numbered in ``users`` has trigrams of each of ``buckets``."""
        totals = np.bincount(users, counts, len(languages)) + 0.5 * (1 << BUCKET_BITS)
        order = np.argsort(buckets, kind="stable")
        begins = np.searchsorted(buckets[order], np.arange((1 << BUCKET_BITS) + 1))
        return cls(languages, 0.5 / totals, begins, users[order], ((counts + 0.5) / totals[users])[order])

    def probabilities(self, buckets: np.ndarray) -> np.ndarray:
        """One row per language and one column for each of ``buckets``."""
        found = np.repeat(self.unseen[:, None], len(buckets), axis=1)
        sizes = self.begins[buckets + 1] - self.begins[buckets]
        column = np.repeat(np.arange(len(buckets)), sizes)
        entry = np.arange(len(column)) + (self.begins[buckets] - np.cumsum(sizes) + sizes)[column]
        found[self.users[entry], column] = self.values[entry]
        return found

    def mixture(self, text: str | None, penalty: float = 1.0) -> list[tuple[str, float]]:
        """The languages of ``text`` with their shares, largest first; empty without letters.

        Another language must raise the log-likelihood by more than ``penalty``
        times half the logarithm of the number of trigrams.
        """
        counts = trigram_counts(text or "")
        if counts is None or not self.languages:
            return []
        seen = np.flatnonzero(counts)
        counts, p = counts[seen].astype(float), self.probabilities(seen)
        shares, _ = _fit(p, counts)
        order = np.argsort(-shares, kind="stable")
        single = np.log(p) @ counts
        chosen, best = [int(np.argmax(single))], single.max()
        shares = np.ones(1)
        for size in range(2, len(order) + 1):
            tried, value = _fit(p[order[:size]], counts)
            if value - best <= penalty * (size - len(chosen)) * np.log(counts.sum() + 1) / 2:
                break
            chosen, shares, best = order[:size].tolist(), tried, value
        found = [(self.languages[k], float(share)) for k, share in zip(chosen, shares)]
        return sorted(found, key=lambda x: (-x[1], x[0]))


def _fit(p: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions that make ``counts`` most likely, and the log-likelihood."""
    shares = np.full(len(p), 1 / len(p))
    for _ in range(ROUNDS):
        shares = shares * (p @ (counts / (shares @ p))) / counts.sum()
    return shares, float(counts @ np.log(shares @ p))


def fit_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id", sample: int = 4000
) -> LanguageModel:
    """Learn the trigram probabilities of every language that labels rows of ``docs``.

    About ``sample`` rows of each language are read, chosen by a hash of
    ``key_col``. Rows with a NULL label or text teach nothing.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(key_col).alias("h"))
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = stored_ids(labelled.groupBy("lang").agg(F.count("*").alias("size")), "language-sizes")
    languages = sorted(r["lang"] for r in sizes.select("lang").collect())
    share = F.least(F.lit(1.0), F.lit(float(sample)) / F.col("size"))
    chosen = labelled.join(sizes, "lang").where(F.pmod("h", F.lit(1 << 30)) < share * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                if (found := trigram_counts(text)) is not None:
                    totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            seen = np.flatnonzero(found)
            yield pa.record_batch(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(found[seen].astype(np.int64))],
                ["lang", "bucket", "n"],
            )

    counted = chosen.select("text", "lang").mapInArrow(count, "lang string, bucket int, n bigint")
    summed = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = summed.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("used")).toArrow()  # one row per language
    used = rows["used"].combine_chunks()
    users = np.repeat(np.searchsorted(languages, rows["lang"].to_numpy().astype(str)), used.value_lengths().to_numpy())
    return LanguageModel.from_counts(languages, users, *[used.flatten().field(name).to_numpy() for name in ("bucket", "n")])


def detect_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its share of the text) and the whole ``mixture``.

    A text that is NULL or has no letter is ``und`` with score 0 and no mixture.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def detect(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.mixture(t) for t in texts]
        main = [m[0] if m else (UNDETERMINED, 0.0) for m in found]
        return pd.DataFrame({"lang_pred": [m[0] for m in main], "score": [min(1.0, m[1]) for m in main], "mixture": found})

    columns = ["lang_pred", "score", "mixture"]
    once = detect.asNondeterministic()  # else a filter on the result would run it a second time
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in columns])
    return docs.select(own.alias("doc"), once(text_col).alias("found")).select("doc.*", "found.*")
