"""Taking one delivery batch out of a warehouse as if it had never arrived."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.operators.keys import all_not_null, assign_surrogate_keys, place_rows
from starweave.operators.sizing import stage, written
from starweave.plans.load import GENERATED_KEY, LOAD_ORDER, rate_completion
from starweave.plans.star import offered_rows
from starweave.sources.warehouse import Warehouse


def withdraw(spark: SparkSession, docs: DataFrame, wh: Warehouse, run_id: str, batch_no: int, rate_lookup: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rewrite all tables without a batch that a replay of ``docs`` loaded.

    Loads only add keys, so other batches' rows don't depend on the withdrawn ones, but for
    this: a key that the batch brought first was not taken from any later batch. The next
    batch that offers it now fills the gap. Only those keys are looked up in the documents.
    Rows that stay keep their generated ids. All tables change in one step.

    Returns per table how many rows are gone and how many are new, compared in all columns
    but the generated id.
    """
    with stage(spark) as keep:
        later = keep(offered_rows(docs.where(F.col("batch_no") > batch_no), keep=("batch_no",)))
        after, changes = {}, []
        for name in LOAD_ORDER:
            table = wh.table(name)
            schema = T.StructType([*table.schema.fields, T.StructField("batch_no", T.IntegerType())])
            stored = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*table.locations())
            gone = keep(stored.where(F.col("batch_no") == batch_no))
            keys = gone.where(all_not_null(table.keys)).select(*table.keys).distinct()
            own = [c for c in table.schema.names if c in later.columns]
            offered = later.where(F.col("table_name") == name).select(*own, "batch_no").join(keys, list(table.keys), "left_semi")
            first = offered.groupBy(*table.keys).agg(F.min("batch_no").alias("batch_no"))
            new = offered.join(first, [*table.keys, "batch_no"], "left_semi")
            if name == "fact_exchange_rate":
                new = rate_completion(rate_lookup, ("batch_no",))(new, "")
            if name == GENERATED_KEY:
                new = assign_surrogate_keys(keep(place_rows(new)), "order_detail_id", (table.max_of("order_detail_id") or 0) + 1)
            new = keep(new.select(*schema.names))
            after[name] = stored.where(~F.col("batch_no").eqNullSafe(F.lit(batch_no))).unionByName(new)
            compared = [c for c in table.schema.names if c != "order_detail_id"]
            both = gone.select(*compared, F.lit(1).alias("n")).unionByName(new.select(*compared, F.lit(-1).alias("n")))
            net = both.groupBy(*compared).agg(F.sum("n").alias("n"))
            changes.append(net.agg(F.sum(F.greatest("n", F.lit(0))).alias("removed"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("added")).select(
                F.lit(name).alias("table_name"), F.coalesce("removed", F.lit(0)).alias("removed"), F.coalesce("added", F.lit(0)).alias("added")))
        report = written(reduce(DataFrame.unionByName, changes))
        wh.replace_together(after, f"{run_id}-without-{batch_no}", keep=("batch_no",))
    return report
