"""Stages of the corpus pipeline on small made-up documents."""

import numpy as np

from corpus_pipeline import STAGES, in_known_language, run, without_near_duplicates, without_toxic
from starweave.llm.duplicates import BANDS, ROWS


def test_documents_stay_when_no_language_is_named(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "漢字", None), (3, "123 !", None), (4, None, None)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in in_known_language(spark, docs, "").collect()} == {1, 2}


def test_copies_that_share_four_fifths_are_dropped(spark):
    words = [f"w{i}" for i in range(54)]
    copy = [*words[:20], "other", *words[21:]]  # shares 45 of 55 runs of five words
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy)), (3, "something else")], "doc_id long, text string")
    assert {r["doc_id"] for r in without_near_duplicates(spark, docs, "").collect()} == {1, 3}
    assert (1 - 0.8 ** ROWS) ** BANDS < 4e-6


def test_copies_are_dropped_by_row_and_not_by_id(spark):
    rows = [(5, "the same text"), (5, "the same text"), (None, "no id here"), (None, "no id here"), (7, "the same text"), (7, "another text"), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in without_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(5, "the same text"), (None, "no id here"), (7, "another text"), (8, None), (8, None)], key=str)


def _folder(spark, tmp_path, documents, labels):
    spark.createDataFrame(documents, "doc_id long, text string, lang string, score string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_all_stages_on_made_up_documents(spark, tmp_path):
    """Invented insults mark the toxic documents; one document is a copy, one has no text."""
    pick = np.random.default_rng(4)
    words = [f"{a}{b}" for a in ("ba", "do", "ki", "lu", "me") for b in ("ran", "mel", "tis", "vo", "pek")]
    rows = [(k, " ".join(pick.choice(words, 40)) + (". you zarg there" if k % 5 == 0 else ""), "en", "own") for k in range(200)]
    rows += [(900, rows[1][1], "en", "own"), (901, None, None, None)]
    folder = _folder(spark, tmp_path, rows, [(k, int(k % 5 == 0)) for k in range(150)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = without_toxic(spark, docs, folder)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {k for k in range(200) if k % 5} | {900, 901}
    assert {r["doc_id"] for r in run(spark, folder).collect()} == {k for k in range(200) if k % 5}
    assert [name for name, _ in STAGES] == ["toxicity", "language", "near duplicates", "packing"]


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    assert run(spark, _folder(spark, tmp_path, [], [])).count() == 0
