"""Jobs that rewrite a loaded warehouse, and revenue revisions, against plain versions."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starweave.plans import load as load_plans
from starweave.plans.customers import anonymize_customers, merge_customers
from starweave.plans.history import monthly_revenue_revisions
from starweave.plans.withdraw import withdraw
from starweave.session import scratch_path
from starweave.sources.tables import read_table
from starweave.sources.warehouse import Warehouse
from tests.compare import data_dir
from tests.fixtures import BATCH_1, BATCH_2, documents, quotes


def _warehouse(spark):
    return Warehouse(spark, scratch_path(spark, "tests", "rewrites", unique=True))


def _rows(wh, name):
    table = wh.read(name)
    return Counter(tuple(r) for r in table.select(*(c for c in table.columns if c != "order_detail_id")).collect())


@pytest.mark.parametrize("batch_no", [1, 2, 3, 9])
def test_withdrawing_equals_never_having_loaded(spark, batch_no):
    rates = load_plans.rates_from_quotes(quotes(spark))
    guest = dict(BATCH_2[1], id=None, customer=None)
    docs = documents(spark, BATCH_1 + [guest], 1).unionByName(documents(spark, BATCH_2 + BATCH_1[:1], 2)).unionByName(
        documents(spark, BATCH_2 + [guest, dict(BATCH_1[3], total_price=6.0)], 3))
    wh, without = _warehouse(spark), _warehouse(spark)
    load_plans.replay_batches(spark, docs, wh, "r", rates)
    load_plans.replay_batches(spark, docs.where(F.col("batch_no") != batch_no), without, "r", rates)
    before = {name: _rows(wh, name) for name in load_plans.LOAD_ORDER}
    ids = {r["order_detail_id"]: r["product_order_id"] for r in wh.read("fact_order_detail").collect()}
    report = {r["table_name"]: (r["removed"], r["added"]) for r in withdraw(spark, docs, wh, "r", batch_no, rates).collect()}
    for name in load_plans.LOAD_ORDER:
        after = _rows(without, name)
        assert _rows(wh, name) == after, name
        assert report[name] == (sum((before[name] - after).values()), sum((after - before[name]).values())), name
    now = [(r["order_detail_id"], r["product_order_id"]) for r in wh.read("fact_order_detail").collect()]
    assert len({i for i, _ in now}) == len(now) and all(ids.get(i, line) == line for i, line in now)


def test_ids_of_one_person_are_merged(spark):
    wh = _warehouse(spark)
    wh.table("dim_customer").append(spark.createDataFrame(
        [(1, "B", None), (1, "A", "y"), (1, "A", "x"), (2, "0", "z"), (3, None, None), (None, "n", "n")], "customer_id long, customer_name string, customer_email string"), "a")
    wh.table("fact_order").append(spark.sql(
        "select order_id, customer_id, cast(total as decimal(18,2)) as total_price, timestamp_ntz'2020-01-01 00:00:00' as order_datetime, 20200101 as date_key, 2 as currency_key "
        "from values (10, 1, 5), (10, 2, 5), (11, 2, null), (null, 2, 1), (12, null, 7), (13, 99, 8) as t(order_id, customer_id, total)"), "a")
    persons = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (99, 99)], "customer_id long, cluster_id long")
    found = {r["customer_id"]: tuple(map(str, r))[1:] for r in merge_customers(persons, wh, "m").collect()}
    assert found == {1: ("A", "x", "2", "2", "11.00"), 3: ("None", "None", "1", "0", "0.00")}
    assert Counter(r["customer_id"] for r in wh.read("fact_order").collect()) == {1: 4, None: 1, 99: 1}
    assert Counter(r["customer_id"] for r in wh.read("dim_customer").collect()) == {1: 1, 3: 1, None: 1}


def test_inactive_customers_lose_names_and_emails_everywhere(spark):
    wh = _warehouse(spark)
    docs = documents(spark, BATCH_1 + BATCH_2 + [dict(BATCH_1[0], id=7, customer=None), dict(BATCH_1[0], id=8, customer={"id": None, "name": "No id", "email": "n"})])
    load_plans.load_warehouse(spark, docs, wh, "r", load_plans.rates_from_quotes(quotes(spark)))
    orders = wh.read("fact_order").count()
    # Two months before 9 May is 9 March: only customer 12 ordered since.
    found = anonymize_customers(docs, wh, "a", "2020-05-09", 2).collect()
    assert {(r["customer_id"], r["customer_name"], r["anonymized"]) for r in found} == {(10, None, True), (11, None, True), (None, None, True), (12, "Cy", False)}
    assert len(found) == wh.read("dim_customer").count() == 7 and wh.read("fact_order").count() == orders
    kept = spark.read.option("recursiveFileLookup", "true").parquet(f"{wh.root}/_documents/order_docs").collect()
    assert len(kept) == docs.count()
    assert {(r["customer"] and r["customer"]["id"], r["customer"] and r["customer"]["name"]) for r in kept} == {(10, None), (11, None), (12, "Cy"), (None, None)}


def test_revenue_revisions_add_up_like_a_plain_replay(spark):
    docs = read_table(spark, data_dir("sf0.001"), "order_docs")
    rows = docs.selectExpr("id", "batch_no", "total_price", "substr(created_at, 1, 7) as month", "replace(substr(created_at, 1, 19), 'T', ' ') as at").where("id is not null").collect()
    by_batch = defaultdict(list)
    for r in rows:
        by_batch[r["batch_no"]].append(r)
    state, last, want = {}, {}, {}
    rank = lambda r: (r["total_price"] is not None, r["total_price"] or 0, r["at"])
    for batch in sorted(by_batch):
        best = {}
        for r in by_batch[batch]:
            if r["id"] not in best or rank(r) > rank(best[r["id"]]):
                best[r["id"]] = r
        state.update(best)
        figures = defaultdict(lambda: [0, 0])
        for r in state.values():
            month = figures[int(r["month"].replace("-", ""))]
            month[0] += 1
            month[1] += r["total_price"] or 0
        for month in set(figures) | set(last):
            now, before = tuple(figures[month]), last.get(month, (0, 0))
            if now != before:
                want[month, batch] = (*now, now[1] - before[1])
            last[month] = now
    found = monthly_revenue_revisions(docs).collect()
    assert {(r["month"], r["batch_no"]): tuple(r)[2:] for r in found} == want and len(found) == len(want)
