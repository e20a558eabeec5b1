"""SentencePiece encoding and decoding of whole texts.

An Aho-Corasick automaton over the model's pieces runs once over each word and,
at every position, follows its output links to the pieces that end there. Each
piece relaxes the best score of its end from that of its start, and the best path
is read backwards. A BPE model allows a piece only after one with which merging
would leave both as they are; one path stays, the library's own segmentation.
Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pageflow.llm.units import WordCache, split_at_spaces

SPACE = "▁"

#: The score of positions not reached yet.
NEVER = float("-inf")

#: Words, and parts of words, that a worker keeps. They stay in memory while the worker runs other jobs.
KEPT_WORDS, KEPT_PARTS = 150_000, 100_000

#: Where letters and digits meet other characters.
EDGE = re.compile(r"(?<=\w)(?=\W)|(?<=\W)(?=\w)")

#: A worker remembers for so many pairs of pieces whether one may follow the other.
KEPT_PAIRS = 200_000

#: Id lists that are decoded together.
LISTS_AT_ONCE = 500


class PieceModel:
    """Segments normalised text with given pieces and scores.

    ``merges``: the pieces come from merging neighbours, best score first (BPE);
    otherwise the path with the highest sum of scores is taken (unigram).
    """

    def __init__(self, scores: dict[str, float], merges: bool):
        self.scores, self.merges = scores, merges
        #: For each piece, which others may follow it, as far as known.
        self.follows: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.pairs = 0
        #: For each piece that merging can make, when it is made (best score first) and the two pieces it is made of.
        self.made: dict[str, int] = {}
        self.halves: dict[str, tuple[str, str]] = {}
        self.order = {p: i for i, p in enumerate(sorted(scores, key=lambda p: -scores[p]))}
        self.automaton = ahocorasick.Automaton()
        for piece in scores:
            if not merges or self._can_make(piece):
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()

    def _can_make(self, piece: str) -> bool:
        """Merge the best pair of neighbours, the leftmost of equals, until none is a piece; only ``piece`` may be left."""
        parts, order, halves = list(piece), self.order.get, None
        while True:
            pairs = [(made, i) for i, (a, b) in enumerate(pairwise(parts)) if (made := order(a + b)) is not None]
            if not pairs:
                break
            i = min(pairs)[1]
            halves = parts[i], parts[i + 1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if halves and len(parts) == 1:
            self.made[piece], self.halves[piece] = self.order[piece], halves
        return len(parts) == 1

    def may_follow(self, last: str, piece: str) -> bool:
        """Whether merging would leave both pieces as they are.

        Takes the two apart again, the latest merge first. At each step, a piece across their
        border that is made before the merge just undone would have been made instead.
        """
        order, made, halves = self.order.get, self.made.get, self.halves
        a, b, limit = last, piece, len(self.order)
        while order(a + b, limit) >= limit:
            made_a, made_b = made(a, -1), made(b, -1)
            if made_a > made_b:
                limit, a = made_a, halves[a][1]
            elif made_b >= 0:
                limit, b = made_b + 1, halves[b][0]  # of equal merges, the left one comes first
            else:
                break
        else:
            a = ""
        self.pairs += 1
        if self.pairs > KEPT_PAIRS:
            for known in self.follows.values():
                known.clear()
            self.pairs = 0
        fits = self.follows[last][piece] = a != ""
        return fits

    def segment(self, text: str) -> list[str]:
        """The pieces of ``text``; a character that no piece covers stands alone."""
        last = self._merged(text) if self.merges else self._best(text)
        pieces, size = [], len(text)
        while size:
            pieces.append(last[size])
            size -= len(last[size])
        return pieces[::-1]

    def _best(self, text: str) -> list[str]:
        """For each position, the last piece on the path to it with the highest sum of scores."""
        size, scores = len(text), self.scores
        best, last = [0.0] + [NEVER] * size, [""] * (size + 1)
        done = 0
        for at, piece in chain(self.automaton.iter(text), [(size, "")]):
            while done < at:  # positions that no later piece ends at
                done += 1
                if best[done] == NEVER:
                    best[done], last[done] = best[done - 1], text[done - 1]
            if piece:
                score = best[at + 1 - len(piece)] + scores[piece]
                if score > best[at + 1]:
                    best[at + 1], last[at + 1] = score, piece
        return last

    def _merged(self, text: str) -> list[str]:
        """For each position, the last piece on the path to it that merging would leave as it is.

        Only one piece fits each position, so no scores need comparing.
        """
        follows, last, done = self.follows, [""], 0
        after = [{}]  # what may follow the last piece at each position
        for at, piece in self.automaton.iter(text):
            if at < done:
                continue  # a piece that ends here was found already
            while done < at:  # positions that no piece ends at
                last.append(text[done])
                after.append(follows[text[done]])
                done += 1
            start = at + 1 - len(piece)
            if start:
                fits = after[start].get(piece)
                if not (self.may_follow(last[start], piece) if fits is None else fits):
                    continue
            last.append(piece)
            after.append(follows[piece])
            done += 1
        last.extend(text[done:])
        return last


class PieceCodec:
    """Encodes texts to ids for a BPE ``.model`` file with byte pieces."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        special = [i for i in range(size) if self.library.is_control(i) or self.library.is_unknown(i)]
        as_bytes = {i: int(pieces[i][3:5], 16) for i in range(size) if self.library.is_byte(i)}
        self.plain = plain = {p: i for i, p in enumerate(pieces) if i not in as_bytes and i not in special}
        self.byte_ids = {b: i for i, b in as_bytes.items()}
        self.neighbours = {a + b for piece in plain for a, b in pairwise(piece)}
        self.words = WordCache(self._encode_words, KEPT_WORDS)
        self.parts = WordCache(lambda parts: map(self._encode_part, parts), KEPT_PARTS)
        self.table = PieceModel({p: self.library.get_score(i) for p, i in plain.items()}, merges=True)

    def _parts(self, word: str) -> list[str]:
        """``word`` cut where no piece holds both characters, so that punctuation makes no new words."""
        if word[1:].isalpha() and word[:2] in self.neighbours:
            return [word]
        cuts = [i for m in EDGE.finditer(word) if word[(i := m.start()) - 1 : i + 1] not in self.neighbours]
        return [word[a:b] for a, b in pairwise([0, *cuts, len(word)])]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        parts = [self._parts(SPACE + word) for word in words]
        ids = iter(self.parts.of(list(chain.from_iterable(parts))))
        return (b"".join(islice(ids, len(own))) for own in parts)

    def _encode_part(self, part: str) -> bytes:
        """The part's ids as 32-bit integers, which take a fraction of the memory of a tuple."""
        pieces = self.table.segment(part)
        ids = list(map(self.plain.get, pieces))
        if None in ids:
            known = ([i] if i is not None else [self.byte_ids[b] for b in p.encode()] for p, i in zip(pieces, ids))
            ids = list(chain.from_iterable(known))
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids the library gives, without begin and end marks."""
        words = split_at_spaces(self.library.normalize(text)[1:], SPACE, SPACE) if text else []
        return np.frombuffer(b"".join(self.words.of(words)), np.int32)


@functools.lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec per worker and model, so that words stay known between tasks."""
    return PieceCodec(model)


def piece_bytes(model: bytes) -> pa.Array:
    """What each piece id stands for in a text; control pieces stand for nothing."""
    library = SentencePieceProcessor(model_proto=model)

    def one(i: int) -> bytes:
        if library.is_control(i) or library.is_unknown(i):
            return b""
        piece = library.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if library.is_byte(i) else piece.replace(SPACE, " ").encode()

    return pa.array(map(one, range(library.get_piece_size())), pa.large_binary())


def join_pieces(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """The text of each id list, without the space that encoding puts in front; NULL counts as no ids."""
    # The bytes of all lists lie one after another, so a text is what lies between the ends of two lists.
    joined = pieces.take(ids.flatten())
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)])
    _, offsets, data = joined.buffers()
    starts = np.frombuffer(offsets, np.int64, len(joined) + 1)[ends] if len(joined) else ends
    texts = [data[a:b].to_pybytes() if b > a else b"" for a, b in pairwise(starts.tolist())]
    return pa.array([t.decode("utf-8", "replace").removeprefix(" ") for t in texts], pa.string())


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text", out_col: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of each whole text; a NULL text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(shared.value)

        def lists(texts: pa.Array) -> pa.Array:
            ids = [own.encode(t.as_py() or "") for t in texts]
            starts = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return pa.ListArray.from_arrays(starts, np.concatenate([*ids, np.zeros(0, np.int32)]))

        yield from map(lists, batches)  # unlike a loop, this doesn't hold a batch while the next one is read

    once = encode.asNondeterministic()  # else every later use of the ids would encode again
    return docs.withColumn(out_col, once(text_col))


def decode_pieces(docs: DataFrame, model: bytes, ids_col: str = "piece_ids", out_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of each id list; NULL counts as no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_bytes(shared.value)

        def texts(ids: pa.Array) -> pa.Array:
            few = [join_pieces(ids.slice(at, LISTS_AT_ONCE), pieces) for at in range(0, len(ids), LISTS_AT_ONCE)]
            return pa.concat_arrays(few or [pa.array([], pa.string())])

        yield from map(texts, batches)

    return docs.withColumn(out_col, decode(ids_col))
