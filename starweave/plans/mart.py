"""The wide order-line table that a revenue dashboard reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.sizing import written


def order_line_mart(dim_customer: DataFrame, dim_product: DataFrame, fact_exchange_rate: DataFrame,
                    fact_order: DataFrame, fact_order_detail: DataFrame) -> DataFrame:
    """Every stored order line with its customer, its product and its price in CAD.

    A line gives exactly one row, so counts and sums are those of the line facts. Where the
    warehouse holds several versions, the smallest customer id of the order, the smallest name
    of the customer, the product with the smallest name (then SKU) and the largest rate of the
    day are taken. What isn't found is null, and null ids match nothing.

    Each looked-up side has one row per key and is written first, so that lines of a hot
    product or without an order id can be split over many tasks.
    """
    names = written(dim_customer.where("customer_id is not null").groupBy("customer_id")
                    .agg(F.min("customer_name").alias("customer_name")))
    buyers = fact_order.where("order_id is not null").groupBy("order_id").agg(F.min("customer_id").alias("customer_id"))
    orders = written(buyers.join(names, "customer_id", "left").select("order_id", "customer_id", "customer_name"))

    # Nulls last: a missing name or SKU ranks behind every present one.
    rank = F.struct(F.col("product_name").isNull(), "product_name", F.col("product_sku").isNull(), "product_sku")
    products = written(dim_product.where("product_id is not null").groupBy("product_id")
                       .agg(F.min_by(F.struct("product_sku", "product_name"), rank).alias("p"))
                       .select("product_id", "p.product_sku", "p.product_name"))
    rates = written(fact_exchange_rate.groupBy("date_key", "currency_key").agg(F.max("exchange_rate").alias("rate")))

    lines = (fact_order_detail.join(orders, "order_id", "left").join(products, "product_id", "left")
             .join(rates, ["date_key", "currency_key"], "left"))
    return lines.select(
        "order_id", "product_order_id", "date_key", "customer_id", "customer_name", "product_id",
        "product_sku", "product_name", "sale_price",
        F.round(F.col("sale_price") * F.col("rate"), 2).cast("decimal(38,2)").alias("sale_price_cad"))
