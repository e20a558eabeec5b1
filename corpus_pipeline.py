"""Cleaning a text corpus for training: five stages over a table of documents.

Each stage takes (spark, docs, data_dir) and works on what the stage before kept.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.llm import decontamination, language_mixture, line_dedup, ngram_join, piece_encoding
from pageflow.llm.tables import stored
from pageflow.tables import load_table


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the language found and drop documents without any text in a language."""
    found = language_mixture.detect_languages(docs, language_mixture.fit_languages(docs))
    known = found.where(F.col("lang_pred") != language_mixture.UNDETERMINED)
    return known.withColumn("lang", F.col("lang_pred")).select(docs.columns)


#: A document of which line dedup leaves less than this is a near copy of earlier text, not one of its own.
LEAST_LEFT = 0.2


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that nearly repeat an earlier one, and drop near copies, of which only scraps would stay."""
    cut = line_dedup.dedup_lines(docs)
    left = cut.where((F.col("share_left") >= LEAST_LEFT) & ((F.col("lines_removed") == 0) | (F.trim(F.translate("text", "\n", " ")) != "")))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return ngram_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return decontamination.drop_contaminated(docs, load_table(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts with the SentencePiece model in the folder that TOKENIZER_DIR names."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    encoded = piece_encoding.encode_pieces(docs, model)
    return encoded.select("doc_id", "lang", "source", "piece_ids", F.size("piece_ids").alias("n_pieces"))


STAGES = [
    ("language ID", identify_languages),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result stored before the next stage reads it."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
