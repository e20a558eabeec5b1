"""The shared Spark session, and small documents."""

from __future__ import annotations

import os
import random

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, numbered from 0, with the columns of a corpus table."""

    def make(texts):
        rows = [(i, t, None, None, None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, COLUMNS)

    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up prose: ``words`` words from an invented vocabulary."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8))) for _ in range(3000)]

    def write(words, seed):
        return " ".join(random.Random(seed).choices(vocabulary, k=words))

    return write
