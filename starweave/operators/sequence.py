"""Ordered numbering and previous-row lookups within groups that may be very large.

A window ``partitionBy(group).orderBy(...)`` sends every row of a group to one task;
when one customer holds a third of all orders that task holds a third of the data.
Here the rows are range-partitioned on (group, order) instead, so Spark's sampled
range boundaries split a hot group over many partitions. Each partition numbers its
slice of a group locally; a small table with one row per (partition, group) slice
gives every slice its offset and the last row of the slice before it, which are
joined back. The result equals the plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_within_groups(df: DataFrame, group: list[str], order: list[Column],
                           carry: list[str], num_partitions: int | None = None,
                           position_col: str = "position", prev_prefix: str = "prev_",
                           descending: bool = False) -> DataFrame:
    """Add the 1-based ``position`` of each row in its group and its predecessor's values.

    ``order`` lists value expressions that order the rows of a group totally (add a
    unique tie-breaker), ascending with nulls first, or all descending with nulls last
    when ``descending``. ``carry`` names the columns whose previous-row value is added
    as ``prev_<name>`` (null for the first row of a group). The range-partitioned input
    is checkpointed to the session's shared folder so partition ids are stable between
    the two passes.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_names = [f"_o{i}" for i in range(len(order))]
    keyed = df.select("*", *[o.alias(nm) for o, nm in zip(order, order_names)])

    def sort(name):
        return F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_first()

    ranged = keyed.repartitionByRange(n, *[F.col(g) for g in group], *[sort(nm) for nm in order_names])
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)

    local_w = Window.partitionBy("_pid", *group).orderBy(*[sort(nm) for nm in order_names])
    local = ranged.select(
        "*", F.row_number().over(local_w).alias("_local_pos"),
        *[F.lag(c).over(local_w).alias(f"_lag_{c}") for c in carry])

    # One row per (partition, group) slice, straight from the checkpointed rows: its size
    # and its last row in sort order (the largest key ascending; descending, the
    # smallest, where nulls, sorted last, compare smallest).
    carried = F.struct(*[F.col(c).alias(c) for c in carry]) if carry else F.lit(None)
    key = F.struct(*[F.col(nm) for nm in order_names])
    last_of = F.min_by if descending else F.max_by
    slices = ranged.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_n"), last_of(carried, key).alias("_last"))
    slice_w = Window.partitionBy(*group).orderBy("_pid")
    slices = slices.select(
        "_pid", *group,
        F.coalesce(F.sum("_n").over(slice_w.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lag("_last").over(slice_w).alias("_prev_last"))

    joined = local.join(slices, ["_pid", *group])
    out = joined.withColumn(position_col, (F.col("_offset") + F.col("_local_pos")).cast("int"))
    for c in carry:
        out = out.withColumn(
            prev_prefix + c,
            F.when(F.col("_local_pos") == 1, F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}")))
    drop = ["_pid", "_local_pos", "_offset", "_prev_last", *order_names,
            *[f"_lag_{c}" for c in carry]]
    return out.drop(*drop)
