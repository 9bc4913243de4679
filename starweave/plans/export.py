"""Month-partitioned exports of the fact tables for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.times import month_of_key
from starweave.sources.snapshots import write_snapshot
from starweave.sources.warehouse import Warehouse

EXPORTED = ("fact_order", "fact_order_detail", "fact_exchange_rate")


def export_facts(spark: SparkSession, wh: Warehouse, root: str,
                 tables: tuple[str, ...] = EXPORTED) -> DataFrame:
    """Write each fact table in full under ``root/<table>``, partitioned by ``month``.

    Each table is written as a new version and switched to atomically, so a reader sees
    the old export or the new one, never a mix. Returns ``table_name, month, rows`` read
    back from what was written.
    """
    reports = []
    for name in tables:
        rows = wh.read(name).withColumn("month", month_of_key(F.col("date_key")))
        # Range-partition on (month, date_key): each task writes one or two month folders,
        # so folders get few files, while a large month is still split over many tasks.
        rows = rows.repartitionByRange(F.col("month"), F.col("date_key"))
        written = write_snapshot(spark, rows, root, name, partition_by=["month"])
        reports.append(written.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(name).alias("table_name"), F.col("month").cast("int"), "rows"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
