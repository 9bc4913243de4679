"""Histories and merges of what the documents say about customers, products and orders.

The insert-only warehouse keeps the first version of everything; these jobs give the
other views: the latest version per key (an upsert), every version with its validity
interval (a type-2 history), and per-customer order sequences. "Latest" is a
``max_by`` aggregate over a ranking struct, which Spark computes partially per task, so
a hot key never gathers its rows in one place; ordered histories use the skew-safe
sequencing operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.operators.reshape import explode_line_items, flatten_orders
from starweave.operators.sequence import sequence_within_groups
from starweave.operators.sizing import written
from starweave.plans.star import build_fact_order


def _desc_nulls_first(col: Column) -> list[Column]:
    """Parts of a max-ranking key that rank a null above every value, then larger values."""
    return [col.isNull(), col]


def upsert_customers_latest(docs: DataFrame, dw_customer: DataFrame) -> DataFrame:
    """Each customer id with the name and email of its most recently delivered version.

    Versions rank by batch (stored rows count as batch 0), then written order time, then
    the larger email, then name, nulls first.
    """
    stored = dw_customer.select(
        "customer_id", "customer_name", "customer_email",
        F.lit(0).alias("batch_no"), F.lit(None).cast("timestamp_ntz").alias("order_datetime"))
    offered = flatten_orders(docs, strict=False).select(
        "customer_id", "customer_name", "customer_email", "batch_no", "order_datetime")
    versions = stored.unionByName(offered).where(F.col("customer_id").isNotNull())
    rank = F.struct(F.col("batch_no"), F.col("order_datetime"),
                    *_desc_nulls_first(F.col("customer_email")),
                    *_desc_nulls_first(F.col("customer_name")))
    best = versions.groupBy("customer_id").agg(
        F.max_by(F.struct("customer_name", "customer_email"), rank).alias("v"))
    return best.select("customer_id", F.col("v.customer_name").alias("customer_name"),
                       F.col("v.customer_email").alias("customer_email"))


def upsert_products_latest(docs: DataFrame, dw_product: DataFrame) -> DataFrame:
    """Each product id with its most recently delivered SKU and name.

    Versions rank by batch (stored rows count as batch 0), then order time, then the
    larger name, then SKU, nulls first.
    """
    stored = dw_product.select(
        "product_id", "product_sku", "product_name",
        F.lit(0).alias("batch_no"), F.lit(None).cast("timestamp_ntz").alias("order_datetime"))
    offered = explode_line_items(docs, strict=False, keep_batch=True).select(
        "product_id", "product_sku", "product_name", "batch_no", "order_datetime")
    versions = stored.unionByName(offered).where(F.col("product_id").isNotNull())
    rank = F.struct(F.col("batch_no"), F.col("order_datetime"),
                    *_desc_nulls_first(F.col("product_name")),
                    *_desc_nulls_first(F.col("product_sku")))
    best = versions.groupBy("product_id").agg(
        F.max_by(F.struct("product_sku", "product_name"), rank).alias("v"))
    return best.select("product_id", F.col("v.product_sku").alias("product_sku"),
                       F.col("v.product_name").alias("product_name"))


def upsert_orders_latest(docs: DataFrame, dw_order: DataFrame) -> DataFrame:
    """Each order id with the header of its latest delivery.

    Candidates rank by batch (stored rows count as batch 0), then the larger total
    (nulls first), then the later order time, then the larger customer id.
    """
    cols = ["order_id", "customer_id", "total_price", "order_datetime", "date_key", "currency_key"]
    stored = dw_order.select(*cols, F.lit(0).alias("batch_no"))
    offered = build_fact_order(docs, keep=("batch_no",))
    versions = stored.unionByName(offered).where(F.col("order_id").isNotNull())
    rank = F.struct(F.col("batch_no"), *_desc_nulls_first(F.col("total_price")),
                    F.col("order_datetime"), F.col("customer_id"))
    best = versions.groupBy("order_id").agg(F.max_by(F.struct(*cols[1:]), rank).alias("v"))
    return best.select("order_id", *[F.col(f"v.{c}").alias(c) for c in cols[1:]])


def customer_history_scd2(docs: DataFrame) -> DataFrame:
    """Validity-dated versions of each customer's (name, email) as seen in the documents.

    A customer's rows are ordered by order time, batch, name and email (each ascending,
    nulls last); a version starts
    at the first row and wherever (name, email) differs from the previous row. A version
    is valid until the next one starts; the last one is current.
    """
    rows = flatten_orders(docs, strict=False).where(F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_name", "customer_email", "order_datetime", "batch_no")
    # Rows equal in every ordering column are interchangeable (their name and email are
    # equal too), so collapsing them leaves a total order.
    rows = rows.distinct()
    # Ascending with nulls last: a document without a readable time sorts after the
    # others, a missing name or email after the present ones.
    order = [F.struct(F.col("order_datetime").isNull(), F.col("order_datetime")),
             F.col("batch_no"),
             F.struct(F.col("customer_name").isNull(), F.col("customer_name")),
             F.struct(F.col("customer_email").isNull(), F.col("customer_email"))]
    seq = sequence_within_groups(rows, ["customer_id"], order,
                                 carry=["customer_name", "customer_email"])
    starts = seq.where(
        (F.col("position") == 1)
        | ~F.col("customer_name").eqNullSafe(F.col("prev_customer_name"))
        | ~F.col("customer_email").eqNullSafe(F.col("prev_customer_email")))
    versions = starts.select("customer_id", "customer_name", "customer_email", "batch_no",
                             "order_datetime", F.col("order_datetime").alias("valid_from"))
    following = sequence_within_groups(versions, ["customer_id"], order, carry=["valid_from"],
                                       position_col="_from_end", descending=True)
    return following.select(
        "customer_id", "customer_name", "customer_email", "valid_from",
        F.col("prev_valid_from").alias("valid_to"),
        F.col("prev_valid_from").isNull().alias("is_current"))


def customer_order_sequence(fact_order: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Each customer's orders numbered in time, with days since the previous order.

    Orders are shuffled once, by customer. Only those of customers with more than ``most_rows``
    rows are spread over several tasks.
    """
    rows = (fact_order.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
            .select("customer_id", "order_id", "order_datetime"))
    # At most one customer per most_rows rows, so this list stays short.
    large = written(rows.groupBy("customer_id").count().where(F.col("count") > most_rows).select("customer_id"))
    in_turn = Window.partitionBy("customer_id").orderBy("order_datetime", "order_id")
    seq = rows.join(F.broadcast(large), "customer_id", "left_anti").repartition("customer_id").distinct().select(
        "*", F.row_number().over(in_turn).alias("order_number"), F.lag("order_datetime").over(in_turn).alias("prev_order_datetime"))
    if not large.isEmpty():
        seq = seq.unionByName(sequence_within_groups(
            rows.join(F.broadcast(large), "customer_id", "left_semi").distinct(), ["customer_id"],
            [F.col("order_datetime"), F.col("order_id")], carry=["order_datetime"], position_col="order_number"))
    return seq.select(
        "customer_id", "order_id", "order_datetime", "order_number",
        F.datediff(F.col("order_datetime").cast("date"),
                   F.col("prev_order_datetime").cast("date")).cast("int").alias("days_since_previous"))


def monthly_revenue_revisions(docs: DataFrame) -> DataFrame:
    """How each month's orders and revenue changed with every delivery batch.

    After a batch, an order counts once, by its latest delivery so far: the highest batch, in
    it the largest total, then the latest order time, nulls lowest. So a corrected total
    replaces the old one, and an order whose date moved leaves its month. Returns ``month,
    batch_no, orders, revenue_usd, change_usd`` wherever a month's figures changed.
    """
    month = (F.col("date_key") / 100).cast("int")
    offered = flatten_orders(docs).where(F.col("order_id").isNotNull()).groupBy("order_id", "batch_no").agg(
        F.max(F.struct("total_price", "order_datetime", month.alias("month"))).alias("now"))
    # An order has at most one row a batch, so its own history is short.
    in_turn = Window.partitionBy("order_id").orderBy("batch_no")
    steps = offered.select("batch_no", "now", F.lag("now").over(in_turn).alias("before"))
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v")))
    moves = steps.select("batch_no", F.inline(sides)).where(F.col("v").isNotNull())
    changes = moves.groupBy(F.col("v.month").alias("month"), "batch_no").agg(
        F.sum("sign").alias("new_orders"), F.sum(F.coalesce("v.total_price", F.lit(0)) * F.col("sign")).cast("decimal(38,2)").alias("change_usd"))
    changes = changes.where("new_orders != 0 or change_usd != 0")
    so_far = Window.partitionBy("month").orderBy("batch_no")
    return changes.select(
        "month", "batch_no", F.sum("new_orders").over(so_far).alias("orders"),
        F.sum("change_usd").over(so_far).cast("decimal(38,2)").alias("revenue_usd"), "change_usd")
