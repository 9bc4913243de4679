"""Orders that stream in count once, from their first delivery, without per-order state in memory."""

from decimal import Decimal

from starweave.session import scratch_path
from starweave.streaming import jobs as streams

# Made up for the test: (order id, total, order time) of three deliveries.
DELIVERIES = [
    [(1, "5.00", "2020-01-01T10:00:00Z"), (1, "4.00", "2020-01-02T10:00:00Z"), (1, None, "2020-01-01T09:00:00Z"),
     (None, "1.00", "2020-01-01T10:00:00Z")],
    [(1, "3.00", "2020-01-01T10:00:00Z"), (2, None, "2020-01-03T10:00:00Z"), (None, "1.00", "2020-01-01T10:00:00Z")],
    [(3, "7.00", "2020-01-02T23:30:00-05:00"), (2, "9.00", "2020-01-03T10:00:00Z")],
]


def _run(spark, start, name):
    landing, out = (scratch_path(spark, "tests", name, part, unique=True) for part in ("landing", "out"))
    progress = []
    for batch, orders in enumerate(DELIVERIES, 1):
        rows = [(i, None, total and Decimal(total), at, None, batch) for i, total, at in orders]
        spark.createDataFrame(rows, streams.DOCUMENT_WITH_BATCH).coalesce(1).write.mode("append").parquet(landing)
        # Each delivery is read by a query of its own, as after a stop.
        query = start(streams.order_document_stream(spark, landing), out)
        query.awaitTermination()
        progress += query.recentProgress
    return out, progress


def test_daily_revenue_counts_first_deliveries_without_stored_state(spark):
    out, progress = _run(spark, streams.start_daily_revenue, "daily")
    assert sorted(map(tuple, streams.read_daily_revenue(spark, out).collect())) == [
        (20200102, 2, Decimal("11.00")), (20200103, 1, None)]
    assert progress and not any(p.stateOperators for p in progress)


def test_first_deliveries_pass_once_without_stored_state(spark):
    out, progress = _run(spark, streams.start_dedup_orders, "dedup")
    got = sorted(map(tuple, streams.read_dedup_orders(spark, out).collect()), key=str)
    assert got == [(1, 1, Decimal("4.00"), "2020-01-02T10:00:00Z"), (2, 2, None, "2020-01-03T10:00:00Z"),
                   (3, 3, Decimal("7.00"), "2020-01-02T23:30:00-05:00"), (None, 1, Decimal("1.00"), "2020-01-01T10:00:00Z"),
                   (None, 2, Decimal("1.00"), "2020-01-01T10:00:00Z")]
    assert progress and not any(p.stateOperators for p in progress)


def test_first_deliveries_are_shuffled_once(spark):
    docs = spark.createDataFrame([], streams.DOCUMENT_WITH_BATCH).unionByName(
        spark.range(50).selectExpr("id", "null as customer", "null as total_price", "'2020-01-01' as created_at", "null as line_items", "1 as batch_no"))
    seen = spark.range(40).selectExpr("id as order_id")
    new = streams.first_deliveries(docs, seen)
    # One shuffle brings the orders together, the other one the ids seen before.
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 2
    assert sorted(r.order_id for r in new.collect()) == list(range(40, 50))
