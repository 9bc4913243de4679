"""Streaming jobs over arriving order documents and raw JSON Lines files.

Each ``start_*`` function takes a streaming DataFrame and an output root, starts the
query and returns it; each ``read_*`` function reads the final result from the sinks.
Every job gives the same result however the arriving files are grouped into
micro-batches, as long as files arrive in delivery order: within a micro-batch the
rows of the earliest delivery win, exactly as if each delivery had been its own
micro-batch.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starweave.functions.times import date_key, order_time, order_week
from starweave.operators.asof import asof_rates
from starweave.plans.load import replay_batches
from starweave.schemas import ORDER_DOCUMENT
from starweave.sources.files import list_dirs
from starweave.sources.json_documents import classify_json_lines, typed_document
from starweave.sources.warehouse import Warehouse

DOCUMENT_WITH_BATCH = T.StructType(list(ORDER_DOCUMENT.fields)
                                   + [T.StructField("batch_no", T.IntegerType())])


# --- sources -------------------------------------------------------------------------------

def order_document_stream(spark: SparkSession, landing: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Order documents arriving as Parquet files (oldest first) under ``landing``."""
    reader = spark.readStream.schema(DOCUMENT_WITH_BATCH)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def json_lines_file_stream(spark: SparkSession, landing: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw JSON Lines files arriving under ``landing``: one row per line.

    Each file is read whole so line numbers are exact; its name comes from the
    ``file_name`` partition folder it lands in. A final newline ends the last line.
    """
    reader = spark.readStream.option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.schema("value string, file_name string").text(landing, wholetext=True)
    content = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    return files.select("file_name", F.posexplode(F.split(content, r"\r?\n", -1)).alias("pos", "body")) \
        .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "body")


def _write_epoch(df: DataFrame, root: str, epoch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replayed epoch overwrites it."""
    df.write.mode("overwrite").parquet(posixpath.join(root, f"epoch={epoch_id}"))


def _start(df_writer, checkpoint: str, name: str | None = None) -> StreamingQuery:
    writer = df_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    return writer.start()


# --- first deliveries ------------------------------------------------------------------------

FIRST_DELIVERY = "order_id long, batch_no int, total_price decimal(18,2), created_at string"


def _earlier_epochs(spark: SparkSession, root: str, epoch_id: int, schema: str) -> DataFrame:
    """What the micro-batches before ``epoch_id`` wrote below ``root``, with their ``epoch``."""
    earlier = [d for d in list_dirs(spark, root) if d.startswith("epoch=") and int(d[len("epoch="):]) < epoch_id]
    if not earlier:
        return spark.range(0).select(F.from_json(F.lit("{}"), f"{schema}, epoch int").alias("row")).select("row.*")
    return spark.read.schema(f"{schema}, epoch int").option("basePath", root).parquet(
        *[posixpath.join(root, d) for d in earlier])


def first_deliveries(docs: DataFrame, seen: DataFrame) -> DataFrame:
    """The first delivery of each order id in ``docs`` that is not among the ``seen`` ones; rows without an id all stay.

    That is the lowest batch, then the smallest total (nulls last), then the smallest
    ``created_at`` text. The orders lie by id when their first delivery is found, so the
    join with the seen ids needn't move them again.
    """
    rows = docs.select(F.col("id").alias("order_id"), "batch_no", "total_price", "created_at")
    order = [x for c in ("batch_no", "total_price", "created_at") for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    best = rows.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min(F.struct(*order)).alias("first"))
    new = best.join(seen.where(F.col("order_id").isNotNull()).select("order_id"), "order_id", "left_anti")
    return new.select("order_id", "first.batch_no", "first.total_price", "first.created_at").unionByName(
        rows.where(F.col("order_id").isNull()))


def _write_first_deliveries(df: DataFrame, root: str, epoch_id: int) -> DataFrame:
    """Write a micro-batch's orders that no earlier one wrote below ``root``; return them.

    The written orders are the memory of the stream: it survives restarts, and joins with it
    spill to disk instead of filling the executors. A replayed epoch looks only at those before it.
    """
    seen = _earlier_epochs(df.sparkSession, posixpath.join(root, "orders"), epoch_id, FIRST_DELIVERY)
    _write_epoch(first_deliveries(df, seen), posixpath.join(root, "orders"), epoch_id)
    return df.sparkSession.read.schema(FIRST_DELIVERY).parquet(posixpath.join(root, "orders", f"epoch={epoch_id}"))


def start_dedup_orders(stream: DataFrame, out_root: str) -> StreamingQuery:
    """Pass on each order once (first delivery) into a Parquet sink."""
    return _start(stream.writeStream.foreachBatch(lambda df, epoch: _write_first_deliveries(df, out_root, epoch)),
                  posixpath.join(out_root, "_checkpoint"))


def read_dedup_orders(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(FIRST_DELIVERY).option("recursiveFileLookup", "true").parquet(
        posixpath.join(out_root, "orders"))


# --- daily revenue -------------------------------------------------------------------------

DAILY_REVENUE = "date_key int, orders bigint, revenue_usd decimal(38,2)"


def _latest_days(updates: DataFrame) -> DataFrame:
    latest = updates.groupBy("date_key").agg(F.max_by(F.struct("orders", "revenue_usd"), "epoch").alias("v"))
    return latest.select("date_key", "v.orders", "v.revenue_usd")


def start_daily_revenue(stream: DataFrame, out_root: str) -> StreamingQuery:
    """Per order day, orders and USD revenue of first deliveries; updated days per epoch."""
    updates = posixpath.join(out_root, "updates")

    def update(df: DataFrame, epoch: int) -> None:
        firsts = _write_first_deliveries(df, out_root, epoch).where(F.col("order_id").isNotNull())
        added = firsts.groupBy(date_key(order_time(F.col("created_at"))).alias("date_key")).agg(
            F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("revenue_usd"))
        before = _latest_days(_earlier_epochs(df.sparkSession, updates, epoch, DAILY_REVENUE))
        days = added.withColumn("updated", F.lit(True)).unionByName(before.withColumn("updated", F.lit(False)))
        totals = days.groupBy("date_key").agg(
            F.sum("orders").alias("orders"), F.sum("revenue_usd").cast("decimal(38,2)").alias("revenue_usd"),
            F.max("updated").alias("updated"))
        _write_epoch(totals.where("updated").drop("updated"), updates, epoch)

    return _start(stream.writeStream.foreachBatch(update), posixpath.join(out_root, "_checkpoint"))


def read_daily_revenue(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest value of every day across all emitted updates."""
    return _latest_days(spark.read.schema(f"{DAILY_REVENUE}, epoch int").parquet(posixpath.join(out_root, "updates")))


# --- late documents ------------------------------------------------------------------------

def start_late_document_quarantine(stream: DataFrame, out_root: str, max_weeks: int = 4) -> StreamingQuery:
    """Route documents ``max_weeks`` or more batches after their order week to a quarantine."""
    week = order_week(order_time(F.col("created_at")).cast("date"))
    # A document without a readable order time has no order week and is not late.
    tagged = stream.withColumn("order_week", week).withColumn(
        "late", F.coalesce((F.col("batch_no") - F.col("order_week")) >= max_weeks, F.lit(False)))

    def route(df: DataFrame, epoch: int) -> None:
        df = df.persist()
        _write_epoch(df.where(~F.col("late")).drop("late"), posixpath.join(out_root, "accepted"), epoch)
        _write_epoch(df.where(F.col("late")).drop("late"), posixpath.join(out_root, "quarantine"), epoch)
        df.unpersist()

    return _start(tagged.writeStream.foreachBatch(route), posixpath.join(out_root, "_checkpoint"))


def read_late_document_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Per batch, rows accepted into the main sink and rows quarantined."""
    schema = T.StructType(list(DOCUMENT_WITH_BATCH.fields) + [T.StructField("order_week", T.IntegerType())])
    accepted = spark.read.schema(schema).option("recursiveFileLookup", "true") \
        .parquet(posixpath.join(out_root, "accepted")).select("batch_no", F.lit(1).alias("a"), F.lit(0).alias("q"))
    late = spark.read.schema(schema).option("recursiveFileLookup", "true") \
        .parquet(posixpath.join(out_root, "quarantine")).select("batch_no", F.lit(0).alias("a"), F.lit(1).alias("q"))
    return accepted.unionByName(late).groupBy("batch_no").agg(
        F.sum("a").cast("bigint").alias("accepted"), F.sum("q").cast("bigint").alias("quarantined"))


# --- new customers ------------------------------------------------------------------------

NEW_CUSTOMER = "customer_id long, first_batch int, documents_in_first_batch long"


def _first_sighting(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        for _ in pdfs:
            pass
        return
    # Chunk by chunk: the earliest batch seen so far and how many rows it has.
    first, count = None, 0
    for pdf in pdfs:
        low = int(pdf["batch_no"].min())
        here = int((pdf["batch_no"] == low).sum())
        if first is None or low < first:
            first, count = low, here
        elif low == first:
            count += here
    state.update((first,))
    yield pd.DataFrame({"customer_id": [key[0]], "first_batch": [first],
                        "documents_in_first_batch": [count]})


def start_new_customers(stream: DataFrame, stored_customers: DataFrame, out_root: str) -> StreamingQuery:
    """Report each customer id absent from the stored dimension when first seen."""
    seen = stream.select(F.col("customer.id").alias("customer_id"), "batch_no").where(
        F.col("customer_id").isNotNull())
    stored = stored_customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    new = seen.join(stored, "customer_id", "left_anti")
    firsts = new.groupBy("customer_id").applyInPandasWithState(
        _first_sighting, NEW_CUSTOMER, "first_batch int", "append", GroupStateTimeout.NoTimeout)
    return _start(firsts.writeStream.format("parquet").outputMode("append")
                  .option("path", posixpath.join(out_root, "customers")),
                  posixpath.join(out_root, "_checkpoint"))


def read_new_customers(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(NEW_CUSTOMER).parquet(posixpath.join(out_root, "customers"))


# --- rate enrichment -----------------------------------------------------------------------

def start_rate_enrichment(stream: DataFrame, quotes: DataFrame, out_root: str, base: str = "USD",
                          symbol: str = "CAD") -> StreamingQuery:
    """Attach the day's rate (latest quote on or before it) and the CAD total to each document."""
    timed = stream.select("batch_no", F.col("id").alias("order_id"), "total_price",
                          order_time(F.col("created_at")).alias("order_datetime"))

    def enrich(df: DataFrame, epoch: int) -> None:
        df = df.withColumn("order_date", F.col("order_datetime").cast("date")).persist()
        rates = asof_rates(df.select("order_date"), quotes, base, symbol, strict=False)
        out = df.join(rates, "order_date", "left").select(
            "batch_no", "order_id", date_key(F.col("order_datetime")).alias("date_key"),
            "exchange_rate",
            F.round(F.col("total_price") * F.col("exchange_rate"), 2).cast("decimal(38,2)").alias("total_cad"))
        _write_epoch(out, posixpath.join(out_root, "enriched"), epoch)
        df.unpersist()

    return _start(timed.writeStream.foreachBatch(enrich), posixpath.join(out_root, "_checkpoint"))


def read_rate_enrichment(spark: SparkSession, out_root: str) -> DataFrame:
    schema = "batch_no int, order_id long, date_key int, exchange_rate decimal(18,10), total_cad decimal(38,2)"
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(
        posixpath.join(out_root, "enriched"))


# --- JSON Lines ingest -----------------------------------------------------------------------

def start_json_lines_ingest(lines: DataFrame, out_root: str) -> StreamingQuery:
    """Split arriving JSON Lines into good documents and quarantined lines, each file once."""
    def split(df: DataFrame, epoch: int) -> None:
        classified = classify_json_lines(df).persist()
        good = classified.where(F.col("reason").isNull()).select(
            "file_name", "line_no", *typed_document(F.col("_doc")))
        bad = classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "body", "reason")
        _write_epoch(good, posixpath.join(out_root, "documents"), epoch)
        _write_epoch(bad, posixpath.join(out_root, "quarantine"), epoch)
        classified.unpersist()

    return _start(lines.writeStream.foreachBatch(split), posixpath.join(out_root, "_checkpoint"))


def read_json_lines_documents(spark: SparkSession, out_root: str) -> DataFrame:
    from starweave.sources.json_documents import CUSTOMER_TYPE, LINE_TYPE
    schema = (f"file_name string, line_no int, id bigint, customer {CUSTOMER_TYPE}, "
              f"total_price decimal(18,2), created_at string, line_items array<{LINE_TYPE}>")
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(
        posixpath.join(out_root, "documents"))


def read_json_lines_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    schema = "file_name string, line_no int, body string, reason string"
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(
        posixpath.join(out_root, "quarantine"))


# --- continuous warehouse load -----------------------------------------------------------

def start_load_warehouse(stream: DataFrame, wh: Warehouse, rate_lookup, out_root: str) -> StreamingQuery:
    """Load each micro-batch of documents into the warehouse, deliveries in batch order.

    A micro-batch is one incremental run named after its epoch: rerunning an epoch after
    a failure finds the run's finished appends and completes only the rest.
    """
    def load(df: DataFrame, epoch: int) -> None:
        docs = df.persist()
        replay_batches(df.sparkSession, docs, wh, f"epoch-{epoch}", rate_lookup)
        docs.unpersist()

    return _start(stream.writeStream.foreachBatch(load), posixpath.join(out_root, "_checkpoint"))


def read_load_totals(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rows appended to each table by all runs (stored seed rows excluded)."""
    from starweave.plans.load import LOAD_ORDER
    counts = []
    for name in LOAD_ORDER:
        table = wh.table(name)
        runs = table.committed_runs()
        n = 0
        if runs:
            n = spark.read.schema(table.schema).option("recursiveFileLookup", "true").parquet(
                *[posixpath.join(table.location, r) for r in runs]).count()
        counts.append((name, n))
    return spark.createDataFrame(counts, "table_name string, inserted bigint")
