"""Reading documents from JSON files and fetched pages."""

import json
import os
import tempfile

import pytest

from starweave.sources.documents import fetch_documents, read_documents
from tests.fixtures import BATCH_1, BATCH_2


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_json_array_and_json_lines_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="docs-")
    array_path = _write(folder, "orders.json", json.dumps(BATCH_1, indent=2))
    lines_path = _write(folder, "orders.jsonl", "\n".join(json.dumps(d) for d in BATCH_2) + "\n")
    from_array = read_documents(spark, array_path, multi_line=True)
    from_lines = read_documents(spark, lines_path)
    assert sorted(r.id for r in from_array.collect()) == [1, 1, 2, 3]
    assert sorted(r.id for r in from_lines.collect()) == [2, 4, 5]
    assert [len(r.line_items) for r in from_lines.orderBy("id").collect()] == [4, 1, 1]


def test_bad_document_fails(spark):
    folder = tempfile.mkdtemp(prefix="docs-")
    # Made-up broken input: an id that is not a number.
    path = _write(folder, "bad.jsonl", json.dumps(dict(BATCH_2[1], id="zz")) + "\n")
    with pytest.raises(Exception):
        read_documents(spark, path)


def test_fetch_documents_with_an_injected_fetch(spark):
    pages = {"u1": json.dumps(BATCH_1[:2]), "u2": json.dumps(BATCH_2), "u3": "<html>busy</html>"}
    urls = spark.createDataFrame([(u,) for u in pages], "url string")
    docs = fetch_documents(urls, pages.get, concurrency=2)
    got = sorted((r.url, r.element_no, r.id) for r in docs.collect())
    assert got == [("u1", 1, 1), ("u1", 2, 1), ("u2", 1, 2), ("u2", 2, 4), ("u2", 3, 5)]
