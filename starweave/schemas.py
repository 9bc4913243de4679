"""Schemas of the order documents and of the star-schema tables."""

from __future__ import annotations

from pyspark.sql import types as T

#: Currency key stamped on every order, line and rate row: the USD to CAD pair.
DEFAULT_CURRENCY_KEY = 2

#: Monday of the first delivery week; order weeks are counted from it.
FIRST_WEEK_START = "2019-01-07"

LINE_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.DecimalType(18, 2)),
])

CUSTOMER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
])

#: One order document as delivered: the customer is embedded, lines are an array.
ORDER_DOCUMENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer", CUSTOMER),
    T.StructField("total_price", T.DecimalType(18, 2)),
    T.StructField("created_at", T.StringType()),
    T.StructField("line_items", T.ArrayType(LINE_ITEM)),
])

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 10)
SUM_MONEY = T.DecimalType(38, 2)

DIM_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_email", T.StringType()),
])

DIM_PRODUCT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
])

FACT_EXCHANGE_RATE = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("currency_key", T.IntegerType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("exchange_rate", RATE),
])

FACT_ORDER = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("total_price", MONEY),
    T.StructField("order_datetime", T.TimestampNTZType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("currency_key", T.IntegerType()),
])

FACT_ORDER_DETAIL = T.StructType([
    T.StructField("order_detail_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("sale_price", MONEY),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("currency_key", T.IntegerType()),
])

#: The five warehouse tables in load order, with their stored schema and load key.
WAREHOUSE_TABLES = {
    "dim_customer": (DIM_CUSTOMER, ("customer_id",)),
    "dim_product": (DIM_PRODUCT, ("product_id",)),
    "fact_exchange_rate": (FACT_EXCHANGE_RATE, ("date_key", "currency_key")),
    "fact_order": (FACT_ORDER, ("order_id",)),
    "fact_order_detail": (FACT_ORDER_DETAIL, ("order_id", "product_id")),
}

#: Name of the input table each warehouse table is seeded from in a data folder.
STORED_TABLE_NAMES = {
    "dim_customer": "dw_customer",
    "dim_product": "dw_product",
    "fact_exchange_rate": "dw_exchange_rate",
    "fact_order": "dw_order",
    "fact_order_detail": "dw_order_detail",
}
