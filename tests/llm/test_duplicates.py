"""Near-duplicate documents and lines against brute force over all pairs."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from pageflow.llm import line_dedup
from pageflow.llm.components import connected_components
from pageflow.llm.decontamination import drop_contaminated
from pageflow.llm.language_mixture import detect_languages, fit_languages
from pageflow.llm.line_dedup import dedup_lines
from pageflow.llm.ngram_join import drop_near_duplicates, near_duplicates


def edited(text, changes, seed):
    words, rng = text.split(" "), random.Random(seed)
    for i in rng.sample(range(len(words)), changes):
        words[i] = f"new{seed}{i}"
    return " ".join(words)


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 0.0


def grams(text):
    words = text.lower().split()
    n = min(5, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def test_near_duplicates_match_all_pairs(make_docs, prose):
    texts = [prose(120, i) for i in range(12)]
    texts += [edited(texts[0], n, 50 + n) for n in range(6)]  # a chain of ever fewer shared words
    texts += [edited(texts[1], 1, 90 + n) for n in range(300)]  # more than a block of near copies
    texts += [texts[2], texts[2].upper(), None, "", " \n", None, "two words", "two words", "a " * 9000]
    rows = {r.doc_id: r for r in near_duplicates(make_docs(texts)).orderBy("doc_id").collect()}
    assert sorted(rows) == list(range(len(texts)))

    first = {}
    for i, t in enumerate(texts):
        first.setdefault((t or "").lower() if grams(t or "") else i, i)
    copy_of = [first[(t or "").lower() if grams(t or "") else i] for i, t in enumerate(texts)]
    assert [rows[i].copy_of for i in rows] == copy_of
    sets = {i: grams(texts[i] or "") for i in set(copy_of)}
    root, links = list(range(len(texts))), dict.fromkeys(sets, 0)
    for a, b in itertools.combinations(sorted(sets), 2):
        if jaccard(sets[a], sets[b]) >= 0.8:
            links[a] += 1
            links[b] += 1
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert [rows[i].n_links for i in rows] == [links[c] for c in copy_of]
    assert [rows[i].class_id for i in rows] == [root[c] for c in copy_of]


def test_near_copies_without_spaces_and_repeated_rows(make_docs, spark):
    # Made-up Chinese and Thai characters in random order.
    rng = random.Random(4)
    chinese, thai = ("".join(chr(rng.randrange(low, high)) for _ in range(600)) for low, high in ((0x4E00, 0x9FFF), (0xE01, 0xE2E)))
    texts = [chinese, chinese[:300] + "人" + chinese[301:], thai, thai[:-1], chinese[::-1]]
    docs = make_docs(texts)
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
    assert found == {0: (0, 1), 1: (0, 1), 2: (2, 1), 3: (2, 1), 4: (4, 0)}
    twice = {(r.doc_id, r.class_id, r.n_links) for r in near_duplicates(docs.unionAll(docs)).collect()}
    assert twice == {(i, *found[i]) for i in found}


def test_columns_of_the_input_survive(make_docs, prose, spark):
    text = prose(60, 1)
    benchmark = spark.createDataFrame([("q", prose(40, 3))], "item_id string, text string")
    docs = make_docs([text, text + "\nmore", prose(60, 2)])
    names = ["later", "later_id", "cut", "cut_id", "cut_lines", "found", "found_languages", "bad", "contaminated_id", "doc", "row", "hits"]
    wide = docs.select("*", *[F.lit("mine").alias(n) for n in names])
    model = fit_languages(docs.withColumn("lang", F.lit("en")))
    for result in drop_near_duplicates(wide), dedup_lines(wide), drop_contaminated(wide, benchmark), detect_languages(wide, model):
        assert result.columns[: len(wide.columns)] == wide.columns
        rows = result.collect()
        assert rows and all(r[n] == "mine" for r in rows for n in names)


def test_one_document_of_each_class_stays(make_docs, prose):
    text = prose(60, 1)
    docs = make_docs([text, text, None, None, prose(60, 2)])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)]
    random.Random(1).shuffle(path)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(path, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def murmur(word, seed=42):
    """Spark's 32-bit hash of a text whose length is a multiple of four bytes."""
    h = seed
    for i in range(0, len(word), 4):
        k = int.from_bytes(word[i : i + 4].encode(), "little") * 0xCC9E2D51 & 0xFFFFFFFF
        k = (k << 15 | k >> 17) * 0x1B873593 & 0xFFFFFFFF
        h ^= k & 0xFFFFFFFF
        h = ((h << 13 | h >> 19) & 0xFFFFFFFF) * 5 + 0xE6546B64 & 0xFFFFFFFF
    return h


def test_words_with_equal_hashes_are_different_lines(make_docs, spark):
    seen, pair = {}, None
    for n in itertools.count(10_000_000):
        h = murmur(str(n))
        if h in seen:
            pair = [str(seen[h]), str(n)]
            break
        seen[h] = n
    a, b = spark.createDataFrame([(w,) for w in pair], "w string").select(F.hash("w")).collect()
    assert a == b
    assert [r.text for r in dedup_lines(make_docs(pair)).orderBy("doc_id").collect()] == pair


def test_repeated_lines_match_all_pairs(make_docs, prose):
    lines = [prose(n, n) for n in (1, 3, 5, 12, 20, 40, 90)]
    near = [edited(line, max(1, len(line.split()) // k), 7 * k) for line in lines[2:] for k in (8, 12, 30)]
    pool = lines + near + ["", "  ", "Menu", "a b c d e", "e d c b a", "a  b c d"]
    rng = random.Random(3)
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 6))) for _ in range(40)] + [None, "", "Menu\nMenu\n\n"]
    expected, seen = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            words = set(line.split(" ")) - {""}
            if not words or all(jaccard(words, s) < 0.8 - 1e-9 for s in seen):
                kept.append(line)
            if words:
                seen.append(words)
        expected.append(None if text is None else "\n".join(kept))
    found = dedup_lines(make_docs(texts)).orderBy("doc_id").collect()
    assert [r.text for r in found] == expected
    assert found[-1].lines_removed == 2 and found[-3].lines_removed == 0
    assert dedup_lines(make_docs(texts).limit(0)).count() == 0


def test_word_rarities_take_little_room_in_plans(spark):
    lines = spark.range(400_000).selectExpr("concat('w', id % 200000) AS line")
    assert len(str(line_dedup._rarity(lines))) < 5 * line_dedup.RARITY_BUCKETS + 100


def test_word_rarities_are_small_numbers_in_order(spark):
    lines = spark.range(5000).selectExpr("IF(id % 5 = 0, 'rare', 'common common common') AS line")
    levels = spark.range(1).select(line_dedup._rarity(lines)).first()[0]
    rare, common = sorted(level for level in levels if level)
    assert 0 < rare < common < 128
