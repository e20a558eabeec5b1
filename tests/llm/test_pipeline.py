"""Each stage of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline as pipeline
import pytest


@pytest.fixture(scope="module")
def folder(spark, prose, tmp_path_factory):
    """A data folder that holds a benchmark only."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("item", prose(40, 900))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_documents_without_a_language_go(spark, make_docs, prose, folder):
    docs = make_docs([prose(50, 1), "1234 5678", "", None, prose(50, 2)]).fillna("en", ["lang"])
    result = pipeline.identify_languages(spark, docs, folder)
    assert result.columns == docs.columns and set(kept(result)) == {0, 4}


def test_near_copies_leave_no_scraps(spark, make_docs, prose, folder):
    lines = [prose(20, i) for i in range(30)]
    copy = [prose(20, 100 + i) if i in (7, 19) else line for i, line in enumerate(lines)]
    menu = "\n".join([lines[0], prose(20, 200), prose(20, 201)])
    docs = make_docs(["\n".join(lines), "\n".join(copy), menu, None, ""])
    result = pipeline.drop_repeated_lines(spark, docs, folder)
    found = {r.doc_id: (r.text, r.n_chars) for r in result.collect()}
    rest = menu.partition("\n")[2]
    assert found[0][0] == "\n".join(lines) and found[2] == (rest, len(rest)) and 1 not in found
    assert result.columns == docs.columns


def test_one_of_each_group_of_near_duplicates_stays(spark, make_docs, prose, folder):
    text = prose(200, 1)
    docs = make_docs([text, text + " more", text.upper(), prose(200, 2), None])
    assert set(kept(pipeline.drop_near_duplicates(spark, docs, folder))) == {0, 3, 4}


def test_documents_that_repeat_the_benchmark_go(spark, make_docs, prose, folder):
    docs = make_docs([prose(60, 1) + " " + prose(40, 900), prose(60, 2), None])
    assert set(kept(pipeline.drop_contaminated(spark, docs, folder))) == {1, 2}


def test_texts_are_encoded(spark, make_docs, folder, tokenizer_dir):
    result = pipeline.encode_pieces(spark, make_docs(["Two words", "", None]), folder)
    found = {r.doc_id: (len(r.piece_ids), r.n_pieces) for r in result.collect()}
    assert found[0][0] > 1 and found[1] == found[2] == (0, 0) and all(a == b for a, b in found.values())
