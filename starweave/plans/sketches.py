"""Approximate answers from small, mergeable summaries.

Distinct customers per month keep an HLL sketch per month (``hll_sketch_agg``), which
can be merged into any coarser period with ``hll_union_agg``; months small enough that
an estimate could be off are counted exactly instead. Quantiles use Spark's
``percentile_approx`` (a mergeable quantile summary with bounded rank error). Product
line counts are exact partial aggregates: one row per product per task is already
smaller than any frequency sketch that meets the same error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.times import month_of_key


def monthly_customer_sketches(fact_order: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One HLL sketch of the distinct non-null customer ids per month."""
    rows = fact_order.where(F.col("customer_id").isNotNull())
    return rows.groupBy(month_of_key(F.col("date_key")).alias("month")).agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch"))


def approx_distinct_customers_monthly(fact_order: DataFrame, exact_below: int = 100,
                                      lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per month; exact for months estimated under ``exact_below``.

    The sketch's relative error is about 0.8% (one standard error at ``lg_config_k=14``).
    Months whose estimate is small are recounted exactly; that recount touches only the
    rows of small months.
    """
    sketches = monthly_customer_sketches(fact_order, lg_config_k).select(
        "month", F.hll_sketch_estimate("sketch").alias("estimate"))
    small = sketches.where(F.col("estimate") < exact_below).select("month")
    rows = fact_order.where(F.col("customer_id").isNotNull()).withColumn(
        "month", month_of_key(F.col("date_key")))
    exact = (rows.join(F.broadcast(small), "month").groupBy("month")
             .agg(F.count_distinct("customer_id").alias("exact")))
    return sketches.join(exact, "month", "left").select(
        F.col("month").cast("int"),
        F.coalesce(F.col("exact"), F.col("estimate")).cast("bigint").alias("customers_est"))


def approx_order_total_quantiles(fact_order: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of non-null order totals per month."""
    rows = fact_order.where(F.col("total_price").isNotNull())
    q = F.percentile_approx(F.col("total_price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(month_of_key(F.col("date_key")).alias("month")).agg(q.alias("q")).select(
        F.col("month").cast("int"), F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_top_products(fact_order_detail: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the most order lines and their line counts."""
    counts = (fact_order_detail.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_est")))
    return counts.orderBy(F.desc("lines_est"), F.asc("product_id")).limit(n)
