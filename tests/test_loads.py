"""Insert-only loads on two small overlapping batches, reruns and interrupted runs."""

import pytest
from pyspark.sql import functions as F

from starweave.plans import load as load_plans
from starweave.plans.reports import monthly_revenue
from starweave.session import scratch_path
from starweave.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.fixtures import BATCH_1, BATCH_2, documents, quotes


def _keys(df, col):
    return sorted(r[0] for r in df.select(col).collect())


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, scratch_path(spark, "tests", "golden", unique=True))


def test_two_batches_then_repeat(spark, warehouse):
    rates = load_plans.rates_from_quotes(quotes(spark))
    b1, b2 = documents(spark, BATCH_1), documents(spark, BATCH_2)
    first = {r.table_name: r for r in load_plans.load_warehouse(spark, b1, warehouse, "b1", rates).collect()}
    assert first["dim_customer"].inserted == 2
    assert first["fact_order_detail"].inserted == 4
    assert _keys(warehouse.table("dim_customer").read_run("b1"), "customer_id") == [10, 11]
    assert _keys(warehouse.table("dim_product").read_run("b1"), "product_id") == [1, 2]
    assert _keys(warehouse.table("fact_exchange_rate").read_run("b1"), "date_key") == [20200306, 20200307]
    assert _keys(warehouse.table("fact_order").read_run("b1"), "order_id") == [1, 2, 3]
    assert _keys(warehouse.table("fact_order_detail").read_run("b1"), "product_order_id") == [101, 102, 201, 202]

    load_plans.load_warehouse(spark, b2, warehouse, "b2", rates)
    assert _keys(warehouse.table("dim_customer").read_run("b2"), "customer_id") == [12, 12]
    assert _keys(warehouse.table("dim_product").read_run("b2"), "product_id") == [3]
    assert _keys(warehouse.table("fact_exchange_rate").read_run("b2"), "date_key") == [20200309]
    assert _keys(warehouse.table("fact_order").read_run("b2"), "order_id") == [4, 5]
    assert _keys(warehouse.table("fact_order_detail").read_run("b2"), "product_order_id") == [204, 401, 501]

    # Stored rows never change: customer 10 keeps its email, order 2 its total, product 2 its name.
    cust = warehouse.read("dim_customer").where("customer_id = 10").collect()
    assert [r.customer_email for r in cust] == ["ada@example.com"]
    order2 = warehouse.read("fact_order").where("order_id = 2").collect()
    assert [str(r.total_price) for r in order2] == ["20.00"]
    assert order2[0].date_key == 20200306  # the written day, although 7 March in UTC
    saturday = warehouse.read("fact_exchange_rate").where("date_key = 20200307").first()
    assert str(saturday.exchange_rate) == "1.3425000000"  # Friday's quote carried

    # Detail ids are unique and the second batch's are above the first batch's.
    ids1 = _keys(warehouse.table("fact_order_detail").read_run("b1"), "order_detail_id")
    ids2 = _keys(warehouse.table("fact_order_detail").read_run("b2"), "order_detail_id")
    assert len(set(ids1 + ids2)) == 7 and min(ids2) > max(ids1)

    again = load_plans.load_warehouse(spark, b2, warehouse, "b2-again", rates)
    assert all(r.inserted == 0 for r in again.collect())

    month = monthly_revenue(warehouse.read("fact_order"), warehouse.read("fact_exchange_rate")).collect()
    assert [(r.month, r.orders, str(r.revenue_usd), str(r.revenue_cad)) for r in month] == \
        [(202003, 5, "90.00", "121.44")]


def test_finished_run_is_not_repeated(spark, warehouse):
    rates = load_plans.rates_from_quotes(quotes(spark))
    b1 = documents(spark, BATCH_1)
    one = sorted(load_plans.load_warehouse(spark, b1, warehouse, "same", rates).collect())
    two = sorted(load_plans.load_warehouse(spark, b1, warehouse, "same", rates).collect())
    assert one == two
    assert warehouse.read("fact_order").count() == 3


def test_interrupted_run_resumes_to_the_same_tables(spark):
    rates = load_plans.rates_from_quotes(quotes(spark))
    docs = documents(spark, BATCH_1 + BATCH_2)
    whole = Warehouse(spark, scratch_path(spark, "tests", "whole", unique=True))
    load_plans.load_warehouse(spark, docs, whole, "run", rates)
    resumed = Warehouse(spark, scratch_path(spark, "tests", "resumed", unique=True))
    with pytest.raises(load_plans.LoadStopped):
        load_plans.load_warehouse(spark, docs, resumed, "run", rates, stop_after="fact_exchange_rate")
    assert resumed.read("fact_order").count() == 0
    load_plans.load_warehouse(spark, docs, resumed, "run", rates)
    for name in load_plans.LOAD_ORDER:
        cols = [c for c in whole.read(name).columns if c != "order_detail_id"]
        assert_same_rows(resumed.read(name).select(cols).collect(),
                         whole.read(name).select(cols).collect(), name)


def test_missing_rate_fails_before_any_append(spark, warehouse):
    early = [dict(BATCH_1[0], created_at="2020-03-01T10:00:00Z")]  # before the first quote
    rates = load_plans.rates_from_quotes(quotes(spark))
    with pytest.raises(Exception):
        load_plans.load_warehouse(spark, documents(spark, early), warehouse, "early", rates)
    for name in load_plans.LOAD_ORDER:
        assert warehouse.read(name).count() == 0


def test_bad_order_time_fails_before_any_append(spark, warehouse):
    bad = [dict(BATCH_1[0], created_at="03/07/2020"), dict(BATCH_1[2], created_at=None)]
    rates = load_plans.rates_from_quotes(quotes(spark))
    with pytest.raises(ValueError):
        load_plans.load_warehouse(spark, documents(spark, bad), warehouse, "bad", rates)
    assert warehouse.read("dim_customer").count() == 0


def test_missing_customer_is_offered_again_each_run(spark, warehouse):
    guest = [dict(BATCH_1[0], customer=None, line_items=None)]
    rates = load_plans.rates_from_quotes(quotes(spark))
    for run in ("g1", "g2"):
        out = {r.table_name: r.inserted for r in
               load_plans.load_warehouse(spark, documents(spark, guest), warehouse, run, rates).collect()}
        assert out["dim_customer"] == 1 and out["fact_order_detail"] == 0
    assert warehouse.read("dim_customer").where(F.col("customer_id").isNull()).count() == 2


def test_replay_equals_sequential_runs(spark):
    """The one-pass replay appends per batch exactly what one run per batch appends."""
    rates = load_plans.rates_from_quotes(quotes(spark))
    b1, b2 = documents(spark, BATCH_1, 1), documents(spark, BATCH_2, 2)
    b3 = documents(spark, [dict(BATCH_2[1], id=6, customer=None)] + BATCH_1[:1], 3)
    seq = Warehouse(spark, scratch_path(spark, "tests", "seq", unique=True))
    expected = []
    for n, b in ((1, b1), (2, b2), (3, b3)):
        for r in load_plans.load_warehouse(spark, b.drop("batch_no"), seq, f"s{n}", rates).collect():
            expected.append((n, r.table_name, r.inserted))
    rep = Warehouse(spark, scratch_path(spark, "tests", "replay", unique=True))
    got = load_plans.replay_batches(spark, b1.unionByName(b2).unionByName(b3), rep, "r", rates)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    for name in load_plans.LOAD_ORDER:
        cols = [c for c in seq.read(name).columns if c != "order_detail_id"]
        assert_same_rows(rep.read(name).select(cols).collect(), seq.read(name).select(cols).collect(), name)
    ids = [r[0] for r in rep.read("fact_order_detail").select("order_detail_id").collect()]
    assert len(ids) == len(set(ids))


def test_lines_keyed_by_line_id_keep_repeat_purchases(spark, warehouse):
    rates = load_plans.rates_from_quotes(quotes(spark))
    for run, batch in (("l1", BATCH_1), ("l2", BATCH_2)):
        load_plans.load_one_table(spark, documents(spark, batch), warehouse, run, "fact_order_detail",
                                  rate_lookup=rates, detail_keys=("product_order_id",))
    assert _keys(warehouse.table("fact_order_detail").read_run("l2"), "product_order_id") == \
        [203, 204, 401, 501]


def test_rates_from_a_live_service_with_an_injected_fetch(spark):
    from datetime import date

    from starweave.sources.rate_service import rates_from_http

    # Made-up answers of the rate service, one per requested day.
    answers = {
        "https://fx.ratesvc.example/api/2020-03-06?symbols=CAD&base=USD": '{"rates": {"CAD": 1.3425}}',
        "https://fx.ratesvc.example/api/2020-03-07?symbols=CAD&base=USD":
            '{"rates": {"CAD": 1.3425}, "date": "2020-03-06"}',
    }
    days = spark.createDataFrame([(date(2020, 3, 6),), (date(2020, 3, 7),), (date(2020, 3, 7),)],
                                 "order_date date")
    got = sorted((r.order_date.isoformat(), str(r.exchange_rate))
                 for r in rates_from_http(answers.get, concurrency=2)(days).collect())
    assert got == [("2020-03-06", "1.3425000000"), ("2020-03-07", "1.3425000000")]
    missing = spark.createDataFrame([(date(2020, 3, 8),)], "order_date date")
    with pytest.raises(Exception):
        rates_from_http(answers.get)(missing).collect()


def test_strict_keys_fail_before_any_append(spark, warehouse):
    rates = load_plans.rates_from_quotes(quotes(spark))
    # Customer 12 comes with two emails, so its key gets two rows.
    with pytest.raises(ValueError, match="dim_customer: several new rows"):
        load_plans.load_warehouse(spark, documents(spark, BATCH_2), warehouse, "twice", rates, on_conflict="error")
    guest = documents(spark, [dict(BATCH_1[0], customer=None)])
    with pytest.raises(ValueError, match="dim_customer: new rows with a null in customer_id"):
        load_plans.load_warehouse(spark, guest, warehouse, "guest", rates, null_keys="error")
    assert all(warehouse.read(name).count() == 0 for name in load_plans.LOAD_ORDER)


@pytest.mark.parametrize("created_at, reason", [("yesterday", "created_at"), ("2020-03-01T10:00:00Z", "no rate")])
def test_replay_keeps_the_batches_before_a_failing_one(spark, warehouse, created_at, reason):
    rates = load_plans.rates_from_quotes(quotes(spark))
    docs = (documents(spark, BATCH_1, 1).unionByName(documents(spark, [dict(BATCH_1[0], id=9, created_at=created_at)], 2))
            .unionByName(documents(spark, BATCH_2, 3)))
    with pytest.raises(ValueError, match=f"batch 2 was not loaded: .*{reason}"):
        load_plans.replay_batches(spark, docs, warehouse, "r", rates)
    assert _keys(warehouse.read("fact_order"), "order_id") == [1, 2, 3]


def test_a_small_batch_does_not_shuffle_the_stored_keys(spark):
    from starweave.operators.keys import new_rows

    root = scratch_path(spark, "tests", "keys", unique=True)
    spark.range(1000).withColumnRenamed("id", "k").write.parquet(f"{root}/stored")
    spark.createDataFrame([(5, 1), (2000, 2), (None, 3)], "k long, v int").write.parquet(f"{root}/offered")
    new = new_rows(spark.read.parquet(f"{root}/offered"), spark.read.parquet(f"{root}/stored"), ["k"])
    assert sorted(r.v for r in new.collect()) == [2, 3]
    assert "Exchange hashpartitioning" not in new._jdf.queryExecution().executedPlan().toString()


def test_a_replaced_table_is_what_the_warehouse_reads(spark):
    root = scratch_path(spark, "tests", "replaced", unique=True)
    schema = "customer_id long, customer_name string, customer_email string"
    spark.createDataFrame([(1, "Ada", "a@example.com")], schema).write.parquet(f"{root}/seed")
    wh = Warehouse(spark, f"{root}/wh", {"dim_customer": [f"{root}/seed"]})
    table = wh.table("dim_customer")
    table.append(spark.createDataFrame([(2, "Bo", None)], schema), "first")
    table.replace(table.read().withColumn("customer_name", F.upper("customer_name")), "upper")
    table.append(spark.createDataFrame([(3, "Cy", None)], schema), "later")
    assert sorted(r.customer_name for r in wh.read("dim_customer").collect()) == ["ADA", "BO", "Cy"]


def test_unique_keys_refuse_null_and_conflicting_rows_only(spark, warehouse):
    rates = load_plans.rates_from_quotes(quotes(spark))
    # Customer 12 comes with two emails and one order has no customer.
    docs = documents(spark, BATCH_2 + [dict(BATCH_1[2], id=7, customer=None)])
    got = {r.table_name: tuple(r)[1:] for r in load_plans.load_with_unique_keys(spark, docs, warehouse, "u", rates).collect()}
    assert got["dim_customer"] == (4, 1, 1, 2)
    assert got["fact_order"] == (4, 4, 0, 0)
    assert got["fact_order_detail"] == (8, 8, 0, 0)
    assert _keys(warehouse.read("dim_customer"), "customer_id") == [10]
    refused = spark.read.parquet(warehouse.refused_path("u", "dim_customer")).collect()
    assert sorted((r.table_name, r.reason) for r in refused) == [("dim_customer", "conflict")] * 2 + [("dim_customer", "null_key")]


def test_sync_replaces_header_and_lines_together(spark, warehouse):
    from starweave.plans.sync import sync_orders

    rates = load_plans.rates_from_quotes(quotes(spark))
    load_plans.load_warehouse(spark, documents(spark, BATCH_1), warehouse, "b1", rates)
    before = {r.product_order_id: r.order_detail_id for r in warehouse.read("fact_order_detail").collect()}
    # Order 2 came again with another total and two more lines, then order 3 without any.
    later = documents(spark, BATCH_1[2:3], 1).unionByName(documents(spark, BATCH_2[:1], 2)).unionByName(documents(spark, BATCH_1[3:], 2))
    for run in ("s1", "s2"):
        sync_orders(later, warehouse, run)
        totals = {r.order_id: str(r.total_price) for r in warehouse.read("fact_order").collect()}
        assert totals == {1: "30.00", 2: "45.00", 3: "5.00"}
        lines = {r.product_order_id: r.order_detail_id for r in warehouse.read("fact_order_detail").collect()}
        assert sorted(lines) == [101, 102, 201, 202, 203, 204] and len(set(lines.values())) == 6
        assert all(lines[k] == before[k] for k in (101, 102))
    with pytest.raises(ValueError, match="created_at"):
        sync_orders(documents(spark, [dict(BATCH_1[0], created_at="soon")], 3), warehouse, "s3")
    assert warehouse.read("fact_order").count() == 3


def test_tables_replaced_together_change_in_one_step(spark, warehouse):
    rows = spark.createDataFrame([(1, "Ada", None)], "customer_id long, customer_name string, customer_email string")
    products = spark.createDataFrame([(5, None, "Mug")], "product_id long, product_sku string, product_name string")
    warehouse.table("dim_customer").append(rows, "old")
    commit, seen = type(warehouse.table("dim_customer")).commit_run, []

    def watched(table, run_id):
        seen.append((warehouse.read("dim_customer").count(), warehouse.read("dim_product").count()))
        commit(table, run_id)
        seen.append((warehouse.read("dim_customer").count(), warehouse.read("dim_product").count()))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(warehouse.table("dim_customer")), "commit_run", watched)
        warehouse.replace_together({"dim_customer": rows.limit(0), "dim_product": products}, "new")
    assert seen == [(1, 0), (0, 1)]


def test_raw_feeds_set_bad_input_aside(spark):
    import json

    from starweave.plans.feeds import split_feeds
    from starweave.sources.snapshots import current_version

    good, bad = json.dumps(BATCH_1[0]), json.dumps(dict(BATCH_1[2], created_at="soon"))
    lines = spark.createDataFrame([("a", 1, good), ("a", 2, good + "]"), ("a", 3, "  ")], "file_name string, line_no int, body string")
    pages = [("u", 200, f"[{good}, {bad}, 7, null]", 1), ("v", 500, "oops", 1), ("w", 200, "[", 2)]  # made-up answers
    fetches = spark.createDataFrame(pages, "url string, status int, body string, fetched_at int")
    root = scratch_path(spark, "tests", "feeds", unique=True)
    docs = split_feeds(spark, lines, fetches, root)
    assert [r.id for r in docs.collect()] == [1, 1] and docs.distinct().count() == 1
    read = lambda name: spark.read.parquet(current_version(spark, root, name)).collect()
    assert [(r.line_no, r.reason) for r in read("bad_lines")] == [(2, "not_json")]
    assert sorted((r.element_no, r.reason) for r in read("bad_elements")) == [(2, "bad_created_at"), (3, "not_object"), (4, "not_object")]
    assert sorted(r.url for r in read("unusable_urls")) == ["v", "w"]


@pytest.mark.parametrize("fails", [False, True])
def test_a_load_leaves_only_tables_and_summaries(spark, warehouse, fails):
    """A day without a rate fails the run after its rows were staged."""
    from starweave.sources.files import list_dirs

    batch = [dict(BATCH_1[0], created_at="2020-03-01T10:00:00Z")] if fails else BATCH_1
    try:
        load_plans.load_warehouse(spark, documents(spark, batch), warehouse, "r", load_plans.rates_from_quotes(quotes(spark)), on_conflict="refuse")
        assert not fails
    except Exception as error:
        assert fails, error
    assert list_dirs(spark, f"{warehouse.root}/_staging") == []
    assert all(list_dirs(spark, f"{warehouse.root}/{name}") == ([] if fails else ["run-r"]) for name in load_plans.LOAD_ORDER)


def test_order_lines_are_shuffled_once_before_copies_are_sought(spark, capsys):
    from starweave.plans.star import build_fact_order_detail
    lines = build_fact_order_detail(documents(spark, BATCH_1))
    lines.explain()
    above, *below = capsys.readouterr().out.split("Exchange")
    assert "HashAggregate" in above and len(below) == 1 and "HashAggregate" not in below[0]
    assert lines.count() == 4


def test_orders_are_shuffled_before_their_lines_are_exploded(spark, capsys):
    from starweave.plans.star import build_fact_order_detail
    build_fact_order_detail(documents(spark, BATCH_1)).explain()
    above, below = capsys.readouterr().out.split("Exchange")
    assert "Generate explode" in above and "Generate" not in below


@pytest.mark.parametrize("table", ["fact_order", "fact_order_detail"])
def test_a_replay_shuffles_orders_and_lines_once(spark, table):
    from starweave.operators.keys import first_new_rows
    from starweave.plans import star

    docs = documents(spark, BATCH_1, 1).unionByName(documents(spark, BATCH_2, 2))
    # Made up for the test: order 3 is stored, and so is the line of order 4.
    if table == "fact_order":
        stored = spark.createDataFrame([(3,), (None,)], "order_id long")
        new = first_new_rows(star.order_headers(docs, keep=("batch_no",)), stored, ["order_id"], "batch_no")
        expected = [(1, 1), (2, 1), (4, 2), (5, 2)]
    else:
        stored = spark.createDataFrame([(4, 2), (5, None)], "order_id long, product_id long")
        new = first_new_rows(star.orders_with_lines(docs, keep=("batch_no",)), stored, ["order_id", "product_id"], "batch_no", star.order_lines)
        expected = [(1, 1), (1, 1), (2, 1), (2, 1), (2, 2), (5, 2)]
    assert new._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.order_id, r.batch_no) for r in new.collect()) == expected


def test_a_replay_numbers_lines_by_batch_where_they_lie(spark):
    from starweave.operators.keys import assign_surrogate_keys, place_rows
    from starweave.operators.sizing import written

    rows = spark.range(400).repartition(4, "id").selectExpr("id", "nullif(cast(id % 5 as int), 0) as batch_no")
    placed = place_rows(rows, ("batch_no",))
    # Sorting over all partitions would find the rows once more for a sample of them.
    assert "rangepartitioning" not in placed._jdf.queryExecution().executedPlan().toString()
    numbered = assign_surrogate_keys(written(placed), "n", 7, ("batch_no",)).orderBy("n").collect()
    assert [r.n for r in numbered] == list(range(7, 407))
    assert [r.batch_no or 0 for r in numbered] == sorted(r.id % 5 for r in numbered)


@pytest.mark.parametrize("per_document", [4, -1])
def test_a_load_finds_the_same_new_rows_by_one_shuffle_or_once_staged(spark, warehouse, monkeypatch, per_document):
    from starweave.operators.keys import NEW, marked_rows
    from starweave.plans import star

    monkeypatch.setattr(load_plans, "STORED_PER_DOCUMENT", per_document)
    rates = load_plans.rates_from_quotes(quotes(spark))
    # Made up for the test: an order without an id, and one delivered twice.
    batch = documents(spark, BATCH_2 + [BATCH_2[0], dict(BATCH_2[0], id=None)])
    load_plans.load_warehouse(spark, documents(spark, BATCH_1), warehouse, "one", rates)
    marks = load_plans.warehouse_loads(batch, warehouse, rates)[-1].mark_new(warehouse.table("fact_order_detail").read_keys())
    assert (marks is None) == (per_document < 0)
    if marks is not None:
        assert marks._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = {r.table_name: (r.offered, r.inserted) for r in load_plans.load_warehouse(spark, batch, warehouse, "two", rates).collect()}
    lines = star.build_fact_order_detail(batch)
    stored = warehouse.table("fact_order_detail").read_run("one")
    new = marked_rows(lines, stored, ["order_id", "product_id"]).where(NEW)
    assert got["fact_order_detail"] == (lines.count(), new.count())
    assert got["fact_order"][0] == star.build_fact_order(batch).count()
    assert warehouse.table("fact_order").read_run("two").where("order_id IS NULL").count() == 1
