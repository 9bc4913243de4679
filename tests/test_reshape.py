"""Flattening and exploding nested rows of any schema, on made-up rows."""

import pytest

from starweave.operators.reshape import explode_line_items, explode_records, flatten_structs
from tests.fixtures import BATCH_1, documents

SHOPS = "name string, place struct<city:string,at:struct<x:int,y:int>>, orders array<struct<id:int,tags:array<string>,lines:array<struct<id:int,price:int>>>>"
ROWS = [("a", ("Rome", (1, 2)), [(1, ["t", "u"], [(10, 5), (11, 6)]), (2, None, []), (3, [], None)]), ("b", None, None), ("c", ("Oslo", None), [(4, ["v"], [(10, 7)])])]


def test_structs_of_any_depth_become_columns(spark):
    flat = flatten_structs(spark.createDataFrame(ROWS, SHOPS))
    assert flat.columns == ["name", "place_city", "place_at_x", "place_at_y", "orders"]
    assert [tuple(r)[:4] for r in flat.orderBy("name").collect()] == [("a", "Rome", 1, 2), ("b", None, None, None), ("c", "Oslo", None, None)]
    clash = spark.createDataFrame([(1, (2,), (3,), 4)], "a_b int, a struct<b:int>, A_ struct<B:int>, `x.y` int")
    assert flatten_structs(clash).columns == ["a_b", "a_b_2", "A__B", "x.y"] and tuple(flatten_structs(clash).first()) == (1, 2, 3, 4)


def test_records_of_nested_arrays_keep_columns_of_every_level(spark):
    shops = spark.createDataFrame(ROWS, SHOPS)
    lines = explode_records(shops, "orders.lines", ("orders.id", "name", "place.city"), prefix="line_")
    assert lines.columns == ["orders_id", "name", "place_city", "line_id", "line_price"]
    assert sorted(map(tuple, lines.collect())) == [(1, "a", "Rome", 10, 5), (1, "a", "Rome", 11, 6), (4, "c", "Oslo", 10, 7)]
    tags = explode_records(shops, "orders.tags", ("name",))
    assert sorted(map(tuple, tags.collect())) == [("a", "t"), ("a", "u"), ("c", "v")] and tags.columns == ["name", "tags"]
    assert explode_records(shops, "orders").columns == ["id", "tags", "lines"] and explode_records(shops, "orders").count() == 4


def test_an_order_without_lines_is_still_checked(spark):
    bad = documents(spark, [dict(BATCH_1[0], created_at="soon", line_items=[])])
    assert explode_line_items(bad, strict=False).count() == 0
    with pytest.raises(Exception, match="created_at is null or not an ISO-8601"):
        explode_line_items(bad).collect()
