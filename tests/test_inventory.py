"""Fields of raw lines against a plain walk over Python's parsed JSON."""

import json
from collections import Counter, defaultdict

from starweave.plans.inventory import inventory_fields, loaded_paths
from starweave.sources.tables import read_table
from tests.compare import data_dir

NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def walk(value, path="$"):
    yield path, NAMES[type(value)]
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from walk(inner, f"{path}.{key}")
    elif isinstance(value, list):
        for inner in value:
            yield from walk(inner, f"{path}[]")


def plainly(lines):
    n, held, files = Counter(), Counter(), defaultdict(set)
    for file, _, body in lines:
        try:
            found = Counter(walk(json.loads(body)))
        except ValueError:
            continue
        n.update(found)
        held.update(set(found))
        for key in found:
            files[key].add(file)
    known = set(loaded_paths())
    return {(*k, n[k], held[k], min(files[k]), max(files[k]), k[0] in known) for k in n}


def test_every_path_of_odd_lines(spark):
    """Made-up lines: keys that look like paths or repeat, nested arrays, empty and broken text."""
    bodies = ['{"a": 1, "a": "x"}', '{"a.b": 1, "a": {"b": 2}}', "[[1, [null]], {}]", "3", "null", '{"": {"é": [true, 1.5e300]}}', "", "{", '{"id": 1} x', '{"customer": {"id": "7"}}', '{"A": []}']
    lines = [(f"f{n % 3}", n, b) for n, b in enumerate(bodies)]
    found = inventory_fields(spark.createDataFrame(lines, "file_name string, line_no int, body string"))
    assert {tuple(r) for r in found.collect()} == plainly(lines)
    assert inventory_fields(spark.createDataFrame([], "file_name string, line_no int, body string")).count() == 0


def test_every_path_of_the_given_lines(spark):
    lines = read_table(spark, data_dir("sf0.001"), "order_json_text")
    assert {tuple(r) for r in inventory_fields(lines).collect()} == plainly([tuple(r) for r in lines.select("file_name", "line_no", "body").collect()])
