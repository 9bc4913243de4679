"""Checked appends to catalog tables, and loads that leave the stored keys where they lie."""

import tempfile
from decimal import Decimal

import pytest

from starweave.operators.keys import new_rows
from starweave.plans import load as load_plans
from starweave.session import scratch_path
from starweave.sources.catalog_tables import append_rows
from starweave.sources.warehouse import Warehouse
from tests.fixtures import BATCH_1, BATCH_2, documents, quotes


@pytest.fixture()
def table(spark):
    name = "appended_" + tempfile.mktemp(prefix="", dir="").strip("/").replace("-", "_")
    spark.sql(f"CREATE TABLE {name} (id BIGINT, price DECIMAL(18,2), total DECIMAL(18,2)) USING parquet LOCATION '{tempfile.mkdtemp()}/t'")
    yield name
    spark.sql(f"DROP TABLE {name}")


def test_rows_are_appended_by_name_or_by_position(spark, table):
    rows = spark.createDataFrame([(1, Decimal("1.50"), Decimal("2.00"))], "id bigint, price decimal(18,2), total decimal(18,2)")
    append_rows(rows, table, by_name=False)
    append_rows(rows.select("total", "id", "price"), table)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, Decimal("1.50"), Decimal("2.00"))] * 2
    with pytest.raises(ValueError, match="in this order"):
        append_rows(rows.select("id", "total", "price"), table, by_name=False)
    with pytest.raises(ValueError, match="columns"):
        append_rows(rows.drop("price"), table)
    with pytest.raises(ValueError, match="other types than id int"):
        append_rows(rows.selectExpr("int(id) as id", "price", "total"), table)
    assert spark.table(table).count() == 2


def test_loads_into_key_buckets_store_the_same_rows(spark):
    rates = load_plans.rates_from_quotes(quotes(spark))
    plain, bucketed = (Warehouse(spark, scratch_path(spark, "tests", "buckets", unique=True), key_buckets=n) for n in (None, 4))
    for wh in (plain, bucketed):
        for run, batch in (("b1", BATCH_1), ("b2", BATCH_2), ("again", BATCH_2)):
            load_plans.load_warehouse(spark, documents(spark, batch), wh, run, rates)
    for name in load_plans.LOAD_ORDER:
        columns = [c for c in plain.read(name).columns if c != "order_detail_id"]
        rows = [sorted(map(str, wh.read(name).select(*columns).collect())) for wh in (plain, bucketed)]
        assert rows[0] == rows[1] and rows[0]


def test_a_large_batch_does_not_shuffle_stored_keys(spark):
    """No exchange lies between the scan of the stored keys and their join."""
    wh = Warehouse(spark, scratch_path(spark, "tests", "layout", unique=True), key_buckets=4)
    details = wh.table("fact_order_detail")
    rows = spark.range(2000).selectExpr("id as order_detail_id", "id as order_id", "id % 7 as product_order_id", "id % 5 as product_id",
                                        "cast(1 as decimal(18,2)) as sale_price", "20200101 as date_key", "2 as currency_key")
    details.append(rows, "one")
    details.append(rows.selectExpr("order_detail_id + 5000 as order_detail_id", "order_id + 2000 as order_id", *rows.columns[2:]), "two")
    offered = rows.selectExpr("order_detail_id", "order_id + 3000 as order_id", "product_order_id", "(order_id + 3000) % 5 as product_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = new_rows(offered, details.read_keys(), details.keys)
        # The second run's orders 3000 to 3999 have products (id % 5) like the offered ones.
        assert found.count() == 1000
        lines = found._jdf.queryExecution().sparkPlan().toString().splitlines()
        plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    at = next(k for k, line in enumerate(plan) if "FileScan parquet" in line and "keys_" in line)
    above = []
    for line in reversed(plan[:at]):
        if "Join" in line:
            break
        above.append(line)
    assert above and not any("Exchange" in line for line in above), "\n".join(plan)
    assert lines
