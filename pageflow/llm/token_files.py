"""Token ids in Arrow files of equal-length sequences.

Documents are encoded in ascending id order, each followed by an end id, and their
ids run on through sequences of ``length`` ids. A file is in Arrow's random-access
stream format: record batches of two fixed-size lists, ``ids`` and ``mask``, the
last sequence padded with masked ids. A reader maps the file and takes any sequence
without copying. Beside it, a ``.docs`` file tells where each document lies.

Files are written under names of their own by each task attempt; the manifest
lists those that count, so a repeated task leaves no half-written file in use.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pageflow.llm.tables import stored
from pageflow.llm.units import WordCache, split_at_spaces

#: Words a worker keeps; most texts then need no library call for words seen before.
KEPT_WORDS = 500_000

#: White space at the end of a word.
BLURRED = re.compile(r"\s(?: |\Z)")

#: Sequences in a record batch.
BATCH = 256

MANIFEST = "file string, first_id bigint, n_documents bigint, n_tokens bigint"


class ByteEncoder:
    """Encodes texts with a tokenizer file, without added special tokens."""

    def __init__(self, tokenizer_json: str):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        # A byte-level tokenizer with its own split pattern starts a new word at every space after a letter or sign.
        pre = self.library.pre_tokenizer
        probe = [] if pre is None else [word for word, _ in pre.pre_tokenize_str("a b! c")]
        self.by_word = self.library.normalizer is None and probe == ["a", "Ġb", "!", "Ġc"]
        self.type = np.uint16 if self.library.get_vocab_size() <= 1 << 16 else np.uint32
        self.words = WordCache(self._encode_words, KEPT_WORDS)
        #: For each id, whether its token starts with a space.
        self.spaced = np.zeros(self.library.get_vocab_size(), bool)
        self.spaced[[i for token, i in self.library.get_vocab().items() if token.startswith("Ġ") and i < len(self.spaced)]] = True

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        code = "H" if self.type is np.uint16 else "I"
        return (array(code, e.ids).tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it.

        The words are encoded as one text, which is cut at the tokens that start with a space.
        Words that hold a space or end in white space would blur these borders.
        """
        text = "".join([f" {w}" for w in words])
        if words and text.count(" ") == len(words) and not BLURRED.search(text):
            (encoded,) = self.library.encode_batch_fast([text], add_special_tokens=False)
            ids = np.array(encoded.ids, self.type)
            starts = np.flatnonzero(self.spaced[ids])
            if len(starts) == len(words):
                size, data = ids.itemsize, ids.tobytes()
                return [data[a:b] for a, b in pairwise([*(starts * size).tolist(), len(data)])]
        return list(self._encode([f" {w}" for w in words]))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian integers of ``type``."""
        first, *rest = split_at_spaces(text) if self.by_word else [text]
        return b"".join(chain(self._encode([first]), self.words.of(rest)))


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> ByteEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    return ByteEncoder(tokenizer_json)


def _sequences(ids: np.ndarray, length: int) -> pa.RecordBatch:
    """``ids`` as full sequences; the last one is padded and masked."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[: len(ids)] = ids
    mask = pa.array(np.arange(rows * length) < len(ids))
    lists = [pa.FixedSizeListArray.from_arrays(values, length) for values in (pa.array(padded), mask)]
    return pa.record_batch(lists, ["ids", "mask"])


def _schema(dtype: type, length: int) -> pa.Schema:
    return pa.schema({"ids": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length)})


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, length: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode ``docs`` into token files under ``folder``, a URI that all executors can write to.

    Returns the manifest, one row per file in the order of ``first_id``. A NULL
    text counts as empty; rows need an id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        end = np.array([end_id], encoder.type).tobytes()
        full = BATCH * length * np.dtype(encoder.type).itemsize
        fs, root = pa.fs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        name, ids, sizes, pending = f"tokens-{uuid.uuid4().hex}", [], [], bytearray()
        with fs.open_output_stream(f"{root}/{name}.arrow") as out, pa.ipc.new_file(out, _schema(encoder.type, length)) as file:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    encoded = encoder.encode(text or "") + end
                    ids.append(doc_id)
                    sizes.append(len(encoded) // np.dtype(encoder.type).itemsize)
                    pending += encoded
                    while len(pending) >= full:
                        file.write_batch(_sequences(np.frombuffer(bytes(pending[:full]), encoder.type), length))
                        del pending[:full]
            if pending:
                file.write_batch(_sequences(np.frombuffer(bytes(pending), encoder.type), length))
        if not ids:
            fs.delete_file(f"{root}/{name}.arrow")
            return
        places = pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())], ["doc_id", "n_tokens"])
        with fs.open_output_stream(f"{root}/{name}.docs") as out, pa.ipc.new_file(out, places.schema) as file:
            file.write_batch(places)
        yield pa.RecordBatch.from_pylist(
            [{"file": f"{folder}/{name}", "first_id": ids[0], "n_documents": len(ids), "n_tokens": sum(sizes)}]
        )

    ordered = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def _open(file: str) -> pa.ipc.RecordBatchFileReader:
    fs, path = pa.fs.FileSystem.from_uri(file)
    return pa.ipc.open_file(pa.memory_map(path) if isinstance(fs, pa.fs.LocalFileSystem) else fs.open_input_file(path))


def read_sequence(file: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence ``number`` of a file and its mask; the ids of a local file aren't copied."""
    batch = _open(f"{file}.arrow").get_batch(number // BATCH)
    ids, mask = (batch.column(i)[number % BATCH].values for i in (0, 1))
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def stored_documents(file: str) -> Iterator[tuple[int, np.ndarray]]:
    """The id and token ids of each document in a file, in order, reading batch by batch."""
    tokens, places = _open(f"{file}.arrow"), _open(f"{file}.docs").read_all()
    batches = (tokens.get_batch(i).column("ids").values.to_numpy() for i in range(tokens.num_record_batches))
    left = np.zeros(0, np.uint16)
    for doc_id, size in zip(places["doc_id"].to_pylist(), places["n_tokens"].to_pylist()):
        parts = [left[:size]]
        left = left[size:]
        while (missing := size - sum(map(len, parts))) > 0:
            left = next(batches)
            parts.append(left[:missing])
            left = left[missing:]
        yield doc_id, np.concatenate([p for p in parts if len(p)])


def document_checksums(manifest: DataFrame) -> DataFrame:
    """Read the files back: each document's place among all ids, its number of ids and their CRC-32.

    ``start`` counts the ids of all documents before it; the CRC is that of the
    ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("offset"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for file, start in chain.from_iterable(b.itertuples(index=False) for b in batches):
            rows = []
            for doc_id, ids in stored_documents(file):
                rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                start += len(ids)
            yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4, "file")
    return spread.mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
