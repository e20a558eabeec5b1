"""Language mixtures, benchmark passages, licences and tokens, against the libraries or brute force."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pageflow.llm import decontamination, language_mixture, licenses, piece_counts, piece_encoding, token_files

#: Made-up texts with characters that tokenizers treat in special ways.
PARTS = ["a", "the", "Th", "ing", " ", "  ", " " * 17, "\n", "\t", "▁", "é", "漢", "😀", "##", "'s", "12", ".", "\x00", "　", "</s>", "<|endoftext|>"]


def odd_texts(n):
    rng = random.Random(4)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(n)] + ["", None, "word " * 5000]


def test_pieces_equal_the_library(make_docs, tokenizer_dir):
    model = Path(tokenizer_dir, "piece_bpe_32k.model").read_bytes()
    library, texts = SentencePieceProcessor(model_proto=model), odd_texts(400)
    found = piece_encoding.decode_pieces(piece_encoding.encode_pieces(make_docs(texts), model), model)
    found = piece_counts.count_pieces(found, model).orderBy("doc_id").collect()
    expected = [library.encode(t or "") for t in texts]
    assert [r.piece_ids for r in found] == expected
    assert [r.n_tokens for r in found] == list(map(len, expected))
    assert [r.decoded for r in found] == [library.decode(e) for e in expected]


def test_each_word_of_many_texts_is_encoded_once(tokenizer_dir, monkeypatch):
    counter = piece_counts.PieceCounter(Path(tokenizer_dir, "piece_bpe_32k.model").read_bytes())
    library, encoded = counter.library, []

    class Library:
        normalize = staticmethod(library.normalize)

        def encode(self, words, **options):
            encoded.append(sorted(words))
            return library.encode(words, **options)

    counter.library = Library()
    texts = ["one two", "two three two", None, "", " ", "two  one", "four"]
    expected = [len(library.encode(t or "")) for t in texts]
    assert counter.count(pa.array(texts)).to_pylist() == expected
    assert sorted(sum(encoded, [])) == sorted({"one", "two", "three", "four", "▁", "▁one"})
    assert len(encoded) == 2  # words that stand there several times, and the others
    assert counter.count(pa.array([], pa.string())).to_pylist() == []
    assert counter.count(pa.array([None, ""])).to_pylist() == [0, 0]
    for words in (1, 3):  # texts one by one, then a few together
        monkeypatch.setattr(piece_counts, "WORDS_AT_ONCE", words)
        monkeypatch.setattr(piece_counts, "WORDS_A_CALL", words)
        assert counter.count(pa.array(texts)).to_pylist() == expected


def test_id_lists_are_joined_in_one_go():
    pieces = pa.array([b"", b" a", b"b", "é".encode()[:1], "é".encode()[1:], b" "], pa.large_binary())
    lists = [[9], [1, 2, 1], None, [], [0, 1], [3, 4, 2], [3, 2], [5, 5, 2], [0]]
    found = piece_encoding.join_pieces(pa.array(lists, pa.list_(pa.int32())).slice(1), pieces)
    assert found.to_pylist() == ["ab a", "", "", "a", "éb", "\ufffdb", " b", ""]


def test_unigram_path_has_the_best_score():
    scores = {"a": -2.0, "b": -2.0, "ab": -3.5, "ba": -1.0, "aba": -4.0, "bab": -2.5}
    model = piece_encoding.PieceModel(scores, merges=False)

    def best(text):
        return max((scores[text[:i]] + best(text[i:]) for i in range(1, len(text) + 1) if text[:i] in scores), default=0.0 if not text else -1e9)

    for number in range(2, 256):
        text = f"{number:b}"[1:].replace("0", "a").replace("1", "b")
        pieces = model.segment(text)
        assert "".join(pieces) == text and sum(scores[p] for p in pieces) == pytest.approx(best(text))


def test_new_words_of_a_text_are_encoded_in_one_call(tokenizer_dir):
    encoder, calls = token_files.ByteEncoder(Path(tokenizer_dir, "byte_bpe_50k.json").read_text()), []
    encode = encoder._encode
    encoder._encode = lambda texts: calls.append(texts) or encode(texts)
    plain = "One two, three-four don't 12 ünï 中文 a\nb end."
    for text in [plain, "a  b", " x", "c tail \n", "c tab\t next", "c\n d\u00a0 e", "in <|endoftext|> it", "x\u2003 y \n\n z "]:
        found = np.frombuffer(encoder.encode(text), encoder.type)
        assert found.tolist() == encoder.library.encode(text, add_special_tokens=False).ids
        if text == plain:
            assert calls == [["One"]]  # word by word, only the first one


def test_token_files_give_documents_and_sequences_back(make_docs, tokenizer_dir, tmp_path):
    tokenizer = Path(tokenizer_dir, "byte_bpe_50k.json").read_text()
    library, texts = Tokenizer.from_str(tokenizer), odd_texts(300)
    manifest = token_files.write_token_files(make_docs(texts).repartition(3), f"file://{tmp_path}", tokenizer, end_id=0, length=64)
    found = token_files.document_checksums(manifest).orderBy("doc_id").collect()
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    assert [r.n_tokens for r in found] == list(map(len, ids))
    assert [r.start for r in found] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert [r.ids_crc32 for r in found] == [zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids]
    first = manifest.orderBy("first_id").first()
    sequence, mask = token_files.read_sequence(first.file, 1)
    assert sequence.tolist() == sum(ids, [])[64:128] and mask.all()


def test_benchmark_hits_equal_brute_force(make_docs, spark, prose, monkeypatch):
    items = [prose(30, 1), prose(13, 2), prose(4, 3), "", None, prose(30, 1)]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id bigint, text string")
    texts = [prose(50, 9), prose(40, 8) + "; " + items[0].upper() + " " + items[0], items[2] + "!", " ".join(items[0].split()[:12]), None, "", items[1] * 2]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = []
    for text in texts:
        words, hit, found = word.findall((text or "").lower()), set(), set()
        for i, item in enumerate(items):
            own = word.findall((item or "").lower())
            n = min(13, len(own))
            windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found.add(str(i))
        expected.append((len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    for block in (decontamination.BLOCK_CHARS, 100):  # one block of items, then several
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        hits = decontamination.contamination(decontamination.benchmark_hits(make_docs(texts), benchmark)).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r["items"], r.contaminated) for r in hits] == expected
    kept = decontamination.drop_contaminated(make_docs(texts), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, e in enumerate(expected) if not e[3]]


def test_rows_with_equal_or_no_ids_stay_apart(spark, prose, monkeypatch):
    benchmark = spark.createDataFrame([(i, prose(20, i)) for i in range(3)], "item_id bigint, text string")
    rows = [(None, prose(20, 0)), (None, prose(30, 9)), (1, prose(20, 1)), (1, prose(20, 1)), (2, prose(20, 2) + " " + prose(5, 8))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    expected = [(None, 20, 20), (None, 30, 0), (1, 20, 20), (1, 20, 20), (2, 25, 20)]
    for block in (decontamination.BLOCK_CHARS, 100):  # one block of items, then several
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        found = decontamination.contamination(decontamination.benchmark_hits(docs, benchmark)).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_hit) for r in found), key=str) == sorted(expected, key=str)


def test_held_out_languages_and_mixtures(spark):
    # Two invented languages with their own syllables.
    rng = random.Random(2)
    syllables = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["sch", "ein", "ung", "ver"]}

    def text(lang, words):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(words))

    rows = [(i, text(lang, 40), lang) for i, lang in enumerate(["xa", "xb"] * 60)] + [(200, None, "xa"), (201, "abc", None)]
    model = language_mixture.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    tests = [text("xa", 30), text("xb", 30), text("xa", 60) + " " + text("xb", 30), None, "", "12 .", text("xb", 5000)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(tests)], "doc_id bigint, text string, lang_pred string")
    found = language_mixture.detect_languages(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["xa", "xb", "xa", "und", "und", "und", "xb"]
    assert [len(r.mixture) for r in found] == [1, 1, 2, 0, 0, 0, 1]
    assert 0.4 < found[2].score < 0.8 and found[3].score == 0
    assert language_mixture.fit_languages(docs.selectExpr("doc_id", "NULL AS text", "'x' AS lang").limit(0)).languages == []


def test_rare_labels_are_learned_among_many(spark):
    # 300 invented languages with letters of their own; the last hundred label a single document each.
    texts = [" ".join(chr(0x4E00 + 3 * i + k) * 3 for k in (0, 1, 2)) for i in range(300)]
    rows = [(i, t, f"x{i:03}") for i, t in enumerate(texts)] + [(300 + i, t, f"x{i:03}") for i, t in enumerate(texts[:200])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_mixture.fit_languages(docs)
    assert len(model.languages) == 300
    found = language_mixture.detect_languages(docs.where("doc_id < 300"), model)
    assert found.where("lang_pred <> lang").count() == 0


def test_licences(make_docs, prose):
    mit = licenses.TEMPLATES["MIT"][-1]
    texts = [prose(40, 1) + "\nreleased under the MIT license\n" + prose(9, 2), mit, prose(30, 3) + "\n\n" + mit, prose(200, 4), None, "", "The MIT."]
    found = licenses.scan_licenses(make_docs(texts)).orderBy("doc_id").collect()
    assert [[x.license for x in r.licenses] for r in found] == [["MIT"], ["MIT"], ["MIT"], [], [], [], []]


def test_licence_notices_of_any_extent(make_docs, prose):
    mit = re.sub(r"\s+", " ", licenses.TEMPLATES["MIT"][-1]).replace("conditions: The", "conditions:\n\nThe").replace(" THE SOFTWARE IS", "\n\nTHE SOFTWARE IS")
    apache = re.sub(r"\s+", " ", licenses.TEMPLATES["Apache-2.0"][-1]).replace(" You may obtain", "\n\n You may obtain").replace(" Unless", "\n\nUnless")
    assert mit.count("\n\n") == apache.count("\n\n") == 2
    # Made-up notices and prose around them.
    texts = [
        "Copyright 2020 Jane Doe\n\n" + mit,
        prose(300, 1) + "\n" + apache + "\n" + prose(300, 2),
        "Copyright 2020 Jane Doe. Released under the MIT License.",
        prose(20, 3) + " Released under the MIT\nLicense. " + prose(20, 4) + " licensed under CC BY 4.0 " + prose(5, 5),
        mit.split("\n\n")[1],
        (mit + " ") * 3000,
    ]
    found = licenses.scan_licenses(make_docs(texts)).orderBy("doc_id").collect()
    assert [[x.license for x in r.licenses] for r in found] == [["MIT"], ["Apache-2.0"], ["MIT"], ["CC-BY-4.0", "MIT"], [], ["MIT"]]
    assert all(x.score == 1 for r in found for x in r.licenses)


def test_licence_scores_equal_brute_force():
    rng = random.Random(6)
    for threshold in (0.5, 0.8):
        for _ in range(150):
            template, words = rng.choices("abc", k=rng.randint(1, 7)), rng.choices("abcd", k=rng.randint(0, 14))

            def pairs(w):
                return Counter(zip(["", *w], [*w, ""]))

            stretches = [words[i:j] for i in range(len(words)) for j in range(i + 1, len(words) + 1)]
            scores = [2 * (pairs(s) & pairs(template)).total() / (len(s) + len(template) + 2) for s in stretches]
            best = max((s for s in scores if s >= threshold), default=None)
            found = licenses.LicenseScan({"x": [" ".join(template)]}, threshold).scan(" ".join(words))
            assert found == ([] if best is None else [("x", pytest.approx(best))])


def test_closest_licence_wins(make_docs):
    gnu = """This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} Public License
        as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version."""
    conditions = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met:\n
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
        disclaimer.\n
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution.\n\n"""
    clause = """3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission.\n\n"""
    disclaimer = licenses.TEMPLATES["BSD-2-Clause"][-1].partition("THIS SOFTWARE")
    creative = "This work is licensed under a Creative Commons Attribution-{} 4.0 International License."
    notices = {
        "GPL-2.0": gnu.format("program", "General", 2),
        "GPL-3.0": gnu.format("program", "General", 3),
        "LGPL-2.1": gnu.format("library", "Lesser General", 2.1),
        "LGPL-3.0": gnu.format("program", "Lesser General", 3),
        "AGPL-3.0": gnu.format("program", "Affero General", 3),
        "BSD-2-Clause": conditions + "".join(disclaimer[1:]),
        "BSD-3-Clause": conditions + clause + "".join(disclaimer[1:]),
        "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy",
        "CC-BY-NC-4.0": creative.format("NonCommercial"),
        "CC-BY-NC-SA-4.0": creative.format("NonCommercial-ShareAlike"),
    }
    found = licenses.scan_licenses(make_docs(notices.values())).orderBy("doc_id").collect()
    assert [[x.license for x in r.licenses] for r in found] == [[name] for name in notices]
    both = licenses.scan_licenses(make_docs([notices["LGPL-3.0"] + "\n" + notices["GPL-3.0"]])).first()
    assert [x.license for x in both.licenses] == ["GPL-3.0", "LGPL-3.0"]
