"""Recovering quarantined lines; all lines are made up and broken on purpose."""

import json

from pyspark.sql import functions as F

from starweave.functions.times import order_time
from starweave.plans import load as load_plans
from starweave.plans.repair import load_recovered
from starweave.session import scratch_path
from starweave.sources.warehouse import Warehouse
from tests.fixtures import BATCH_1, quotes

GOOD = dict(BATCH_1[0])


def test_lines_are_recovered_as_a_whole_or_not_at_all(spark):
    text = lambda **other: json.dumps(GOOD | other)
    bodies = {
        1: json.dumps(GOOD), 2: text(total_price="12.50", id="77"), 3: text(created_at="03/07/2020", id=78),
        4: json.dumps([GOOD | {"id": 79}, GOOD | {"id": "80", "created_at": "03/07/2020", "line_items": None}]),
        5: json.dumps([GOOD, 1]), 6: "[]", 7: text(id="7.5"), 8: text(id=" 7"), 9: text(total_price="1,5"), 10: text(created_at="13/07/2020"),
        11: text(created_at=None), 12: json.dumps([GOOD])[:-1], 13: text(total_price="1") + " x", 14: text(id="99999999999999999999"), 15: " ", 16: text(customer=[]), 17: text(total_price="1e1", id=81)}
    lines = spark.createDataFrame([("f", n, body) for n, body in bodies.items()], "file_name string, line_no int, body string")
    wh = Warehouse(spark, scratch_path(spark, "tests", "repair", unique=True))
    found = load_recovered(lines, wh, "r", load_plans.rates_from_quotes(quotes(spark))).orderBy("line_no", "element_no").collect()
    assert [(r["line_no"], r["element_no"], r["reason"], r["order_id"]) for r in found] == [
        (2, 1, "bad_type", 77), (3, 1, "bad_created_at", 78), (4, 1, "not_object", 79), (4, 2, "not_object", 80), (17, 1, "bad_type", 81)]
    assert str(found[0]["total_price"]) == "12.50" and str(found[4]["total_price"]) == "10.00"
    assert str(found[1]["order_datetime"]) == "2020-03-07 00:00:00" and found[1]["date_key"] == 20200307 and found[3]["lines"] == 0
    assert sorted(r["order_id"] for r in wh.read("fact_order").collect()) == [77, 78, 79, 80, 81]
    kept = spark.read.parquet(f"{wh.root}/_repairs/quarantine*", recursiveFileLookup=True)
    assert sorted(r["line_no"] for r in kept.collect()) == [5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 16]


def test_formats_are_tried_in_order_without_a_time_zone(spark):
    """2020-03-08 02:30 doesn't exist in New York; the first fitting format decides."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["03/08/2020 02:30", "08.03.2020 02:30", "2020-03-08T02:30:00+01:00", "x", None]
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(order_time(F.col("t"), ("MM/dd/yyyy HH:mm", "dd.MM.yyyy HH:mm")).cast("string").alias("at"))
        assert [r["at"] for r in rows.collect()] == ["2020-03-08 02:30:00"] * 3 + [None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
