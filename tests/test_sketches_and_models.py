"""Jobs without reference SQL, checked against brute force or held-out data."""

import math

import pandas as pd
from pyspark.sql import functions as F

from starweave import jobs
from tests.compare import data_dir

FOLDER = "sf0.01"


def _fact_order(spark):
    return jobs.loaded_warehouse(spark, data_dir(FOLDER)).read("fact_order")


def test_distinct_customer_estimates(spark):
    exact = (_fact_order(spark).where(F.col("customer_id").isNotNull())
             .groupBy((F.col("date_key") / 100).cast("int").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).toPandas().set_index("month")["n"])
    est = jobs.approx_distinct_customers_monthly(spark, data_dir(FOLDER)).toPandas().set_index("month")
    assert set(est.index) == set(exact.index)
    for month, n in exact.items():
        got = est.loc[month, "customers_est"]
        assert got == n if n < 100 else abs(got - n) <= 0.05 * n, month


def test_quantiles_within_rank_error(spark):
    totals = (_fact_order(spark).where(F.col("total_price").isNotNull())
              .select((F.col("date_key") / 100).cast("int").alias("month"),
                      F.col("total_price").cast("double").alias("t")).toPandas())
    got = jobs.approx_order_total_quantiles(spark, data_dir(FOLDER)).toPandas().set_index("month")
    for month, group in totals.groupby("month"):
        values = sorted(group["t"])
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got.loc[month, col]
            assert v in values, (month, col)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (month, col)


def test_top_products_bound(spark):
    detail = jobs.loaded_warehouse(spark, data_dir(FOLDER)).read("fact_order_detail")
    counts = (detail.where(F.col("product_id").isNotNull()).groupBy("product_id").count()
              .toPandas().set_index("product_id")["count"])
    n = counts.sum()
    top = jobs.approx_top_products(spark, data_dir(FOLDER)).toPandas().set_index("product_id")["lines_est"]
    assert len(top) <= 20
    twentieth = sorted(counts, reverse=True)[19]
    for pid, c in counts.items():
        if c > twentieth + 0.001 * n:
            assert pid in top.index
    for pid, est in top.items():
        assert abs(est - counts[pid]) <= 0.001 * n


def test_segments_cover_customers_once(spark):
    seg = jobs.customer_segments(spark, data_dir(FOLDER)).toPandas()
    assert seg["customer_id"].is_unique
    assert set(seg["segment"]) <= {1, 2, 3, 4}
    spend = seg.groupby("segment")["monetary"].apply(lambda s: float(sum(s)) / len(s))
    assert list(spend.sort_index()) == sorted(spend, reverse=True)


def test_anomaly_scores_match_pandas(spark):
    wh = jobs.loaded_warehouse(spark, data_dir(FOLDER))
    got = jobs.order_anomaly_scores(spark, data_dir(FOLDER)).toPandas().set_index("order_id")
    orders = (wh.read("fact_order").where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
              .groupBy("order_id", "customer_id").agg(F.max("total_price").alias("total"),
                                                      F.min("order_datetime").alias("ts")).toPandas())
    lines = wh.read("fact_order_detail").groupBy("order_id").count().toPandas().set_index("order_id")["count"]
    orders["x_total"] = orders["total"].map(lambda v: math.log1p(max(float(v), 0.0)) if v is not None else None)
    orders["x_lines"] = orders["order_id"].map(lambda o: float(lines.get(o, 0)))
    orders["x_hour"] = pd.to_datetime(orders["ts"]).dt.hour.astype(float)
    sample = orders.groupby("customer_id").filter(lambda g: len(g) >= 4).head(200)
    for _, row in sample.iterrows():
        others = orders[(orders["customer_id"] == row["customer_id"]) & (orders["order_id"] != row["order_id"])]
        want = (row["x_lines"] - others["x_lines"].mean()) / max(others["x_lines"].std(), 0.1)
        assert abs(got.loc[row["order_id"], "lines_z"] - want) < 1e-6


def test_forecast_horizon(spark):
    fc = jobs.revenue_forecast(spark, data_dir(FOLDER)).toPandas()
    assert len(fc) == 28 and fc["day"].is_unique
    assert (fc["revenue_usd_forecast"] >= 0).all()
