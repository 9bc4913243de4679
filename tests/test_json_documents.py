"""JSON Lines classification against a plain-Python statement of the same rules."""

import json
import re

from pyspark.sql import functions as F

from starweave.functions.json import allow_repeated_keys, single_json_value
from starweave.functions.times import order_time
from starweave.sources.json_documents import quarantine_json_lines, read_json_lines
from starweave.sources.tables import read_table
from tests.compare import data_dir

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")


def _int(v):
    return v is None or (isinstance(v, int) and not isinstance(v, bool))


def _num(v):
    return v is None or (isinstance(v, (int, float)) and not isinstance(v, bool))


def _str(v):
    return v is None or isinstance(v, str)


def reason(body: str):
    """The rules, stated directly over Python's JSON reader."""
    if not body.strip():
        return "blank"
    try:
        doc = json.loads(body)
    except ValueError:
        return "not_json"
    if not isinstance(doc, dict):
        return "not_object"
    cust, lines = doc.get("customer"), doc.get("line_items")
    ok = _int(doc.get("id")) and _num(doc.get("total_price")) and _str(doc.get("created_at"))
    ok = ok and (cust is None or (isinstance(cust, dict) and _int(cust.get("id"))
                                  and _str(cust.get("name")) and _str(cust.get("email"))))
    ok = ok and (lines is None or (isinstance(lines, list) and all(
        isinstance(x, dict) and _int(x.get("id")) and _int(x.get("product_id"))
        and _str(x.get("product_sku")) and _str(x.get("product_name")) and _num(x.get("price"))
        for x in lines)))
    if not ok:
        return "bad_type"
    created = doc.get("created_at")
    if created is None or not ISO.match(created):
        return "bad_created_at"
    return None


# Lines made up for the test: good, odd and broken ones.
MADE_UP = [
    '{"id": 1, "customer": {"id": 2, "name": "A", "email": null}, "total_price": 1.5, '
    '"created_at": "2020-01-01T00:00:00Z", "line_items": [], "note": "extra"}',
    '{"id": 1, "created_at": "2020-01-01 00:00:00.123456789+01:00"}',
    '{"id": "zz", "created_at": "2020-01-01T00:00:00Z"}',
    '{"id": 1, "total_price": "1.50", "created_at": "2020-01-01T00:00:00Z"}',
    '{"id": 1, "created_at": "03/07/2020"}',
    '{"id": 1, "created_at": null}',
    '{"id": 1}',
    '[{"id": 1}]',
    '{"id": 1, "created_at": "2020-01-01T00:00:00Z"} trailing',
    '{"id": 1, "created_at": "2020-01-01T00:00:00Z", "line_items": [{"id": 1, "price": 1}',
    '   ',
    '{"id": 1, "created_at": "2020-01-01T00:00:00Z", "line_items": [null]}',
    '{"id": 1, "created_at": "2020-01-01T00:00:00Z", "customer": "Ann"}',
    '{"id": 1.0, "created_at": "2020-01-01T00:00:00Z"}',
    '{"id": 1, "created_at": "2020-01-01T00:00:00Z", "customer": {"id": 3, "name": "Caf\\u00e9"}}',
    '42',
]


def _check(spark, rows):
    df = spark.createDataFrame(rows, "file_name string, line_no int, body string")
    good = {(r.file_name, r.line_no) for r in read_json_lines(df).collect()}
    bad = {(r.file_name, r.line_no): r.reason for r in quarantine_json_lines(df).collect()}
    for f, n, body in rows:
        want = reason(body)
        if want == "blank":
            assert (f, n) not in good and (f, n) not in bad, body
        elif want is None:
            assert (f, n) in good, body
        else:
            assert bad.get((f, n)) == want, body


def test_made_up_lines(spark):
    _check(spark, [("f", i + 1, b) for i, b in enumerate(MADE_UP)])


def test_delivered_lines(spark):
    rows = [tuple(r) for r in read_table(spark, data_dir("sf0.001"), "order_json_text")
            .select("file_name", "line_no", "body").collect()]
    _check(spark, rows)


def test_typed_values_keep_text(spark):
    df = spark.createDataFrame([("f", 1, MADE_UP[14])], "file_name string, line_no int, body string")
    row = read_json_lines(df).select(F.col("customer.name").alias("n")).first()
    assert row.n == "Café"


def test_text_around_a_value_makes_it_unusable(spark):
    # Deliberately broken texts, made up for this test.
    good = ['{"id":1}', '{"id":1,"note":1,"note":2}', "[1,2]", "[]"]
    bad = ['{"id":1}]', '{"id":1}] junk', '[{"id":1}]] junk', '{"id":1} junk', '{"id":1},2', "{", ""]
    allow_repeated_keys(spark)
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", single_json_value(F.col("t")).isNotNull().alias("ok"))
    assert {r["t"] for r in rows.collect() if r["ok"]} == set(good)


def test_order_time_ends_the_text(spark):
    rows = spark.createDataFrame([("2024-01-02T03:04:05Z",), ("2024-01-02T03:04:05Z\n",)], "t string")
    assert [r[0] is not None for r in rows.select(order_time(F.col("t"))).collect()] == [True, False]


def test_order_lines_are_taken_apart_once_to_check_their_types(spark):
    from starweave.sources.json_documents import classify_json_lines

    # Made up for the test: order lines of which some are broken.
    lines = {'[{"id": 1, "price": 2.5}]': None, "[]": None, "null": None, "[null]": "bad_type", "[1]": "bad_type", "[[]]": "bad_type",
             '[{"id": "1"}]': "bad_type", '[{"product_sku": 7}]': "bad_type", '[{"id": 1}, {"price": "2"}]': "bad_type", "{}": "bad_type"}
    bodies = [(f'{{"created_at": "2020-03-06T09:15:00Z", "line_items": {text}}}',) for text in lines]
    found = classify_json_lines(spark.createDataFrame(bodies, "body string").coalesce(1))
    assert [r.reason for r in found.collect()] == list(lines.values())
    assert "$.product_sku" not in found._jdf.queryExecution().analyzed().toString()
