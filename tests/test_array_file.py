"""One JSON array file read in blocks, against Python's own JSON reader. All texts are made up."""

import json
import os
import random
import tempfile

import pytest

from starweave.sources.array_file import array_elements, read_array_documents


def _file(text: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="array-"), "orders.json")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def _order(pick: random.Random, n: int) -> dict:
    odd = ['{"a": [1}', "]},{", '\\"}', "\\", "\\\\", '"', "é漢}", "", "a,b", "\n"]
    lines = [{"id": k, "product_name": pick.choice(odd) * pick.randrange(4), "price": 1.5} for k in range(pick.randrange(3))]
    return {"id": n, "customer": {"name": pick.choice(odd)}, "created_at": "2020-01-02T03:04:05Z", "tags": [[], {}, [{"x": {}}]], "line_items": lines}


@pytest.mark.parametrize("indent, block_bytes", [(None, 1 << 20), (None, 150), (2, 101), (0, 37)])
def test_elements_equal_those_of_the_whole_text(spark, indent, block_bytes):
    """Braces, quotes and escapes lie inside strings, and block limits fall anywhere."""
    pick = random.Random(indent)
    orders = [_order(pick, n) for n in range(12)] + [{}]
    path = _file(" \n" + json.dumps(orders, indent=indent, ensure_ascii=bool(indent)) + "\r\n ")
    found = array_elements(spark, path, block_bytes=block_bytes)
    assert block_bytes > 1000 or found.rdd.getNumPartitions() > 1
    assert [json.loads(r["body"]) for r in found.orderBy("element_no").collect()] == orders
    assert sorted(r["element_no"] for r in found.collect()) == list(range(1, 14))


def test_documents_are_typed_and_checked(spark):
    order = {"id": 7, "customer": None, "total_price": 10.25, "created_at": "2020-01-02 03:04:05", "line_items": [{"id": 1, "price": 2}]}
    row = read_array_documents(spark, _file(json.dumps([order, order])), block_bytes=40).where("element_no = 2").first()
    assert (row["id"], row["customer"], str(row["total_price"]), str(row["line_items"][0]["price"])) == (7, None, "10.25", "2.00")
    assert read_array_documents(spark, _file(" [ \n ] ")).count() == 0
    with pytest.raises(Exception, match="element 2 is no order document: bad_type"):
        read_array_documents(spark, _file(json.dumps([order, order | {"id": "zz"}]))).collect()


@pytest.mark.parametrize("text", ["", "[", "{}", '{"a": 1}', '[{"id": 1}', '[{"id": 1},]', '[{"id": 1}]}', '[{"id": 1}] x', '[{"id": 1}][{"id": 2}]',
                                  '[{"id": 1} {"id": 2}]', '[,{"id": 1}]', '[{"id": 1},,{"id": 2}]', '[1, {"id": 1}]', '[[{"id": 1}]]', "[1]", '["]"]', '[{"id": "}]'])
def test_anything_but_an_array_of_objects_fails(spark, text):
    with pytest.raises(Exception):
        read_array_documents(spark, _file(text), block_bytes=5).collect()
