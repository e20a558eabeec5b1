"""Corpus jobs over a folder of tables, each ``job(spark, data_dir) -> DataFrame``.

They read ``documents``, ``benchmark``, ``pages`` and ``embeddings``, and the
tokenizer files in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.llm import (
    decontamination,
    host_trust,
    language_mixture,
    licenses,
    line_dedup,
    neighbours,
    ngram_join,
    piece_counts,
    piece_encoding,
    token_files,
)
from pageflow.llm.host_trust import ALLOW, BLOCK, Rule
from pageflow.session import work_dir
from pageflow.tables import load_table

TOKEN_LIMIT = 4096
END_ID = 0

URL_RULES = [
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
]


def _tokenizer(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate class and its number of links to other texts."""
    return ngram_join.near_duplicates(load_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's main language, from a model that never saw a quarter of the documents."""
    docs = load_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_mixture.fit_languages(docs.where(~held_out))
    found = language_mixture.detect_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words that repeat benchmark passages, and a digest of the items they come from."""
    docs, benchmark = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark")
    found = decontamination.contamination(decontamination.benchmark_hits(docs, benchmark))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(load_table(spark, data_dir, "embeddings"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).select("doc_id", "licenses")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by URL rules and the trust of its host."""
    return host_trust.judge_pages(load_table(spark, data_dir, "pages"), URL_RULES)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and SentencePiece tokens of each document, and whether it exceeds the context limit."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = piece_counts.count_pieces(docs, _tokenizer("piece_bpe_32k.model"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    return counted.select("doc_id", size, "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and whether decoding them gives its text back."""
    model = _tokenizer("piece_bpe_32k.model")
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = piece_encoding.decode_pieces(piece_encoding.encode_pieces(docs, model), model)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), same.alias("round_trip"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without lines that nearly repeat an earlier line of the corpus."""
    return line_dedup.dedup_lines(load_table(spark, data_dir, "documents"))


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids to Arrow files and sum up each document as read back from them."""
    folder = work_dir(spark, "token-files")
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    tokenizer = _tokenizer("byte_bpe_50k.json").decode()
    manifest = token_files.write_token_files(load_table(spark, data_dir, "documents"), folder, tokenizer, END_ID)
    return token_files.document_checksums(manifest)
