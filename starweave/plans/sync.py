"""Bringing stored orders in line with what was delivered last.

The insert-only loads keep an order as it first came. Here the header and the lines of every
delivered order are replaced together by those of its latest delivery, so corrected totals
and added lines reach the warehouse.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.times import order_time
from starweave.operators.keys import assign_surrogate_keys, place_rows
from starweave.operators.sizing import stage, written
from starweave.plans.load import validate_documents
from starweave.plans.star import build_fact_order, build_fact_order_detail
from starweave.sources.warehouse import Warehouse


def latest_deliveries(docs: DataFrame, written: Callable[[DataFrame], DataFrame] = written) -> DataFrame:
    """The documents of each order's latest delivery; those without an id are left out.

    That is the highest batch. If its headers differ, the largest total decides, then the
    latest order time, then the largest customer id, nulls lowest. Several documents with
    that header all belong to the delivery.
    """
    rank = F.struct("batch_no", "total_price", order_time(F.col("created_at")).alias("at"), F.col("customer.id").alias("customer"))
    ranked = docs.where("id is not null").withColumn("_rank", rank)
    best = written(ranked.groupBy("id").agg(F.max("_rank").alias("_best")))
    return ranked.join(best, "id").where(F.col("_rank").eqNullSafe(F.col("_best"))).select(docs.columns)


def sync_orders(docs: DataFrame, wh: Warehouse, run_id: str) -> None:
    """Replace the stored header and lines of every delivered order by its latest delivery's.

    Other stored rows stay as they are, with their detail ids. Both tables change in one step,
    so no reader finds a header and lines of different deliveries. An order time that is null
    or unreadable fails the run before anything is written. A finished run isn't repeated.
    """
    headers, details = wh.table("fact_order"), wh.table("fact_order_detail")
    if headers.has_run(run_id):
        return
    validate_documents(docs)
    with stage(docs.sparkSession) as written:
        latest = written(latest_deliveries(docs, written))
        delivered = written(latest.select(F.col("id").alias("order_id")).distinct())

        placed = written(place_rows(build_fact_order_detail(latest)))
        lines = assign_surrogate_keys(placed, "order_detail_id", (details.max_of("order_detail_id") or 0) + 1)
        # A null order id matches nothing in these joins, so such rows stay.
        orders = headers.read().join(delivered, "order_id", "left_anti").unionByName(build_fact_order(latest))
        lines = details.read().join(delivered, "order_id", "left_anti").unionByName(lines)
        wh.replace_together({"fact_order": orders, "fact_order_detail": lines}, run_id)
