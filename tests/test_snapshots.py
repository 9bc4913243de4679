"""Table rewrites switch versions atomically; month exports round-trip."""

from pyspark.sql import functions as F

from starweave.plans.export import export_facts
from starweave.session import scratch_path
from starweave.sources.snapshots import current_version, write_snapshot
from starweave.sources.warehouse import Warehouse


def test_rewrite_switches_to_the_new_version(spark):
    root = scratch_path(spark, "tests", "snapshots", unique=True)
    first = write_snapshot(spark, spark.range(3), root, "t")
    v1 = current_version(spark, root, "t")
    second = write_snapshot(spark, spark.range(5), root, "t")
    v2 = current_version(spark, root, "t")
    assert v1 != v2
    assert first.count() == 3 and second.count() == 5
    assert spark.read.parquet(v2).count() == 5


def test_month_export_counts_what_it_wrote(spark):
    wh = Warehouse(spark, scratch_path(spark, "tests", "export-wh", unique=True))
    rows = spark.createDataFrame(
        [(1, 10, None, None, 20200306, 2), (2, 10, None, None, 20200307, 2), (3, 11, None, None, 20200401, 2)],
        "order_id bigint, customer_id bigint, total_price decimal(18,2), order_datetime timestamp_ntz, "
        "date_key int, currency_key int")
    wh.table("fact_order").append(rows, "r1")
    out = scratch_path(spark, "tests", "export-out", unique=True)
    report = export_facts(spark, wh, out, tables=("fact_order",))
    assert sorted(tuple(r) for r in report.collect()) == [("fact_order", 202003, 2), ("fact_order", 202004, 1)]
    written = spark.read.parquet(current_version(spark, out, "fact_order"))
    assert sorted(r.month for r in written.select("month").distinct().collect()) == [202003, 202004]
    assert written.where(F.col("month") == 202003).count() == 2
