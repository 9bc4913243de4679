"""The skew-safe sequencing operator equals a plain window, also for a hot group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from starweave.operators.sequence import sequence_within_groups


def test_matches_window_with_hot_group(spark):
    # One group holds most rows, as a wholesale customer would.
    rows = [(1 if i % 10 else (i % 7) + 2, (i * 37) % 101, i) for i in range(600)]
    df = spark.createDataFrame(rows, "g int, t int, id int")
    got = sequence_within_groups(df, ["g"], [F.col("t"), F.col("id")], carry=["id", "t"],
                                 num_partitions=6)
    w = Window.partitionBy("g").orderBy("t", "id")
    want = df.select("g", "t", "id", F.row_number().over(w).alias("position"),
                     F.lag("id").over(w).alias("prev_id"), F.lag("t").over(w).alias("prev_t"))
    cols = ["g", "t", "id", "position", "prev_id", "prev_t"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_descending(spark):
    df = spark.createDataFrame([(1, 3), (1, 1), (1, 2), (2, 5)], "g int, t int")
    got = sequence_within_groups(df, ["g"], [F.col("t")], carry=["t"], descending=True,
                                 num_partitions=3)
    assert sorted((r.g, r.t, r.position, r.prev_t) for r in got.collect()) == \
        [(1, 1, 3, 2), (1, 2, 2, 3), (1, 3, 1, None), (2, 5, 1, None)]


def test_orders_are_shuffled_once_unless_a_customer_has_very_many(spark):
    from starweave.plans.history import customer_order_sequence
    orders = spark.range(60).selectExpr(
        "if(id < 40, 1, id % 5 + 2) as customer_id", "id as order_id",
        "timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(cast(id * 7 % 60 as int)) as order_datetime")
    orders = orders.unionByName(orders)
    whole, split = customer_order_sequence(orders), customer_order_sequence(orders, most_rows=50)
    assert whole._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    rows = sorted(map(tuple, whole.collect()))
    assert rows == sorted(map(tuple, split.collect())) and len(rows) == 60
    assert [r[3] for r in rows if r[0] == 1] and sorted(r[3] for r in rows if r[0] == 1) == list(range(1, 41))
