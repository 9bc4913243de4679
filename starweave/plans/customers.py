"""Rewriting the customers of a warehouse: merging the ids of one person, removing personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.sizing import written
from starweave.sources.snapshots import write_snapshot
from starweave.sources.warehouse import Warehouse


def merge_customers(persons: DataFrame, wh: Warehouse, run_id: str) -> DataFrame:
    """Give all customer ids of a person that person's id, in the dimension and in the orders.

    persons: ``customer_id, cluster_id``. The dimension keeps one row for each person: of the
    rows that had the person's id before, the one with the smallest name, then email, nulls
    last. Null ids, and ids of orders that the dimension lacks, stay as they are. Both tables
    change in one step. Returns per person ``customer_id, customer_name, customer_email,
    merged_ids, orders, revenue_usd``.
    """
    customers, orders = wh.read("dim_customer"), wh.read("fact_order")
    known = customers.where("customer_id is not null").select("customer_id").distinct()
    person = written(known.join(persons.select("customer_id", "cluster_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("cluster_id", "customer_id").alias("person_id")))

    last = lambda c: F.struct(F.col(c).isNull(), F.col(c))
    best = F.min_by(F.struct("customer_name", "customer_email"), F.struct(last("customer_name"), last("customer_email")))
    own = customers.join(person.where("customer_id = person_id"), "customer_id").groupBy("customer_id").agg(best.alias("v")).select("customer_id", "v.*")
    merged = written(own.join(person.groupBy(F.col("person_id").alias("customer_id")).agg(F.count("*").alias("merged_ids")), "customer_id"))

    moved = orders.join(person, "customer_id", "left").withColumn("customer_id", F.coalesce("person_id", "customer_id")).select(*orders.columns)
    rows = merged.drop("merged_ids").unionByName(customers.where("customer_id is null"))
    wh.replace_together({"dim_customer": rows, "fact_order": moved}, run_id)

    totals = wh.read("fact_order").groupBy("customer_id").agg(F.countDistinct("order_id").alias("orders"), F.sum("total_price").alias("revenue_usd"))
    return merged.join(totals, "customer_id", "left").select(
        "customer_id", "customer_name", "customer_email", "merged_ids", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue_usd", F.lit(0)).cast("decimal(38,2)").alias("revenue_usd"))


def anonymize_customers(docs: DataFrame, wh: Warehouse, run_id: str, as_of: str, months: int) -> DataFrame:
    """Remove names and emails of customers without an order in the ``months`` before ``as_of``.

    The customer dimension is rewritten, and so are the order documents, as the table
    ``_documents/order_docs`` beside the warehouse. A null id matches no order, so its names go
    too. Ids, rows and orders stay. Returns the dimension's rows and whether each was anonymized.
    """
    since = F.add_months(F.lit(as_of).cast("date"), -months).cast("timestamp_ntz")
    active = written(wh.read("fact_order").where(F.col("customer_id").isNotNull() & (F.col("order_datetime") >= since)).select("customer_id").distinct())
    seen = active.withColumn("active", F.lit(True))
    marked = written(wh.read("dim_customer").join(seen, "customer_id", "left").select(
        "customer_id", F.when(F.col("active"), F.col("customer_name")).alias("customer_name"),
        F.when(F.col("active"), F.col("customer_email")).alias("customer_email"), F.col("active").isNull().alias("anonymized")))
    wh.replace_together({"dim_customer": marked}, run_id)

    joined = docs.join(seen.withColumnRenamed("customer_id", "_id"), F.col("customer.id") == F.col("_id"), "left")
    hidden = F.when(F.col("active") | F.col("customer").isNull(), F.col("customer")).otherwise(
        F.col("customer").withField("name", F.lit(None).cast("string")).withField("email", F.lit(None).cast("string")))
    write_snapshot(docs.sparkSession, joined.withColumn("customer", hidden).select(*docs.columns), f"{wh.root}/_documents", "order_docs")
    return marked
