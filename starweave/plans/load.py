"""Incremental, insert-only loads of the star schema.

A run offers rows to each of the five tables and appends those whose load key the table
lacks: customers by ``customer_id``, products by ``product_id``, rates by
``(date_key, currency_key)``, orders by ``order_id`` and order lines by
``(order_id, product_id)``. Stored rows never change; every version of a new key is
appended; a null key never matches and is appended on every run.

How a run is made safe:

1. Every document is validated before anything is written.
2. The rows offered to each table are staged, reading only the fields that the table needs, so
   that order lines are shuffled without the columns of other tables. Those whose key is new go to the table's ``run-<id>`` folder, which readers ignore until it is committed. Rates
   are looked up only for new days, and new order lines get their detail ids, on the way.
   A missing rate therefore fails the run before the first table changes.
3. The run folders are committed in the order customers, products, rates, orders, details.
   A rerun after a crash keeps committed tables and writes the other folders anew, so a
   resumed run ends with exactly the tables of an uninterrupted one.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.times import date_key, order_time
from starweave.operators.asof import asof_rates
from starweave.operators.keys import NEW, PLACE, all_not_null, assign_surrogate_keys, first_new_rows, marked_rows, new_rows, place_rows
from starweave.operators.sizing import stage, written
from starweave.plans.star import (
    build_dim_customer, build_dim_product, build_fact_order, build_fact_order_detail, order_days, order_headers, order_lines,
    orders_with_lines,
)
from starweave.schemas import DEFAULT_CURRENCY_KEY
from starweave.sources.files import committed, mark_committed, read_text, remove_own, write_text
from starweave.sources.warehouse import Warehouse

LOAD_ORDER = ("dim_customer", "dim_product", "fact_exchange_rate", "fact_order",
              "fact_order_detail")

SUMMARY_SCHEMA = "table_name string, offered bigint, inserted bigint"
BATCH_SUMMARY_SCHEMA = "batch_no int, table_name string, inserted bigint"


class LoadStopped(RuntimeError):
    """Raised by ``stop_after`` to simulate a run that dies between two appends."""


@dataclass
class TableLoad:
    """What one table of a run offers and how its new rows are completed before they are written.

    ``find_new`` may give the new rows for the stored keys; the offered rows are then not staged.
    ``mark_new`` may give the offered rows for the stored keys with a mark on the new ones (see
    :func:`~starweave.operators.keys.marked_rows`), or None if it is better to compare them once staged.
    """

    name: str
    offered: DataFrame
    keys: tuple[str, ...]
    complete: Callable[[DataFrame, str], DataFrame] | None = None
    find_new: Callable[[DataFrame], DataFrame] | None = None
    mark_new: Callable[[DataFrame], DataFrame | None] | None = None


def validate_documents(docs: DataFrame, sample: int = 5) -> None:
    """Fail unless every document's ``created_at`` parses as an order time."""
    bad = (docs.select("created_at").where(order_time(F.col("created_at")).isNull())
           .limit(sample).collect())
    if bad:
        shown = ", ".join(repr(r.created_at) for r in bad)
        raise ValueError(f"documents with a null or unparseable created_at, e.g. {shown}")


def rates_from_quotes(quotes: DataFrame, base: str = "USD", symbol: str = "CAD"):
    """Rate source over a quote table: latest quote on or before each new day.

    A rate source maps distinct days (``order_date``) to ``order_date, exchange_rate``. A
    day without a rate fails the job, or has a null rate if ``strict`` is false.
    """
    def lookup(new_days: DataFrame, strict: bool = True) -> DataFrame:
        return asof_rates(new_days, quotes, base, symbol, strict=strict).select("order_date", "exchange_rate")
    return lookup


#: Table whose own key is generated, so that its load key may repeat or hold nulls.
GENERATED_KEY = "fact_order_detail"


def _refuse(rows: DataFrame, wh: Warehouse, run_id: str, load: TableLoad, on_conflict: str, null_keys: str) -> DataFrame:
    """Set aside the new rows that a table with a primary key can't take; return the others.

    Refused rows are written with their table and the reason, null_key or conflict. Of several
    rows for one key none is taken.
    """
    known = all_not_null(load.keys)
    repeated = written(rows.where(known).groupBy(*load.keys).count().where("count > 1").drop("count"), wh.staging_path(run_id, load.name, "repeated"))
    refused = rows.where(F.lit(False)).withColumn("reason", F.lit(""))
    if null_keys == "refuse":
        refused = refused.unionByName(rows.where(~known).withColumn("reason", F.lit("null_key")))
        rows = rows.where(known)
    if on_conflict == "refuse":
        refused = refused.unionByName(rows.join(repeated, list(load.keys), "left_semi").withColumn("reason", F.lit("conflict")))
        rows = rows.join(repeated, list(load.keys), "left_anti")
    refused.withColumn("table_name", F.lit(load.name)).write.mode("overwrite").parquet(wh.refused_path(run_id, load.name))
    return rows


def _check_keys(rows: DataFrame, load: TableLoad, on_conflict: str, null_keys: str) -> None:
    """Fail if the rows about to be appended break the rules a strict target has for keys."""
    if load.name == GENERATED_KEY:
        return
    known = all_not_null(load.keys)
    if null_keys == "error" and not rows.where(~known).isEmpty():
        raise ValueError(f"{load.name}: new rows with a null in {', '.join(load.keys)}")
    if on_conflict == "error":
        twice = rows.where(known).groupBy(*load.keys).count().where("count > 1").drop("count").first()
        if twice is not None:
            raise ValueError(f"{load.name}: several new rows for {twice.asDict()}")


def _offered(spark: SparkSession, wh: Warehouse, run_id: str, load: TableLoad) -> DataFrame:
    """The rows offered to a table, staged at the first call."""
    path = wh.staging_path(run_id, load.name)
    if not committed(spark, path):
        load.offered.write.mode("overwrite").option("compression", "zstd").parquet(path)
        mark_committed(spark, path)
    return spark.read.schema(load.offered.schema).parquet(path)


def _marked(spark: SparkSession, wh: Warehouse, run_id: str, load: TableLoad, marked: DataFrame) -> DataFrame:
    """The new ones of the marked rows, which are staged anew: marks of an interrupted run may be out of date."""
    path = wh.staging_path(run_id, load.name)
    marked.write.mode("overwrite").option("compression", "zstd").parquet(path)
    mark_committed(spark, path)
    return spark.read.schema(marked.schema).parquet(path).where(NEW).drop(NEW)


def _write_new_rows(spark: SparkSession, wh: Warehouse, run_id: str, load: TableLoad,
                    batch_col: str | None, on_conflict: str, null_keys: str, begun: list[str]) -> None:
    """Write the table's new rows to its run folder, which readers ignore until it is committed.

    The folder is added to ``begun`` before anything is written there.
    """
    table = wh.table(load.name)
    stored = table.read_keys(load.keys)
    if load.find_new is not None:
        rows = load.find_new(stored)
    elif load.mark_new is not None and (marked := load.mark_new(stored)) is not None:
        rows = _marked(spark, wh, run_id, load, marked)
    else:
        rows = new_rows(_offered(spark, wh, run_id, load), stored, load.keys, batch_col)
    if load.name != GENERATED_KEY and "refuse" in (on_conflict, null_keys):
        rows = _refuse(rows, wh, run_id, load, on_conflict, null_keys)
    if load.complete is not None:
        rows = load.complete(rows, wh.staging_path(run_id, load.name, "work"))
    begun.append(table.run_path(run_id))
    table.write_run(rows, run_id, keep=(batch_col,) if batch_col else (),
                    record_max=("order_detail_id",) if load.name == "fact_order_detail" else ())
    _check_keys(table.read_run(run_id), load, on_conflict, null_keys)


def _detail_ids(wh: Warehouse, column: str = "order_detail_id", batch_col: str | None = None):
    """Completion step for order lines: distinct ids above the stored maximum.

    An id is the row's place (its partition and position), so the rows needn't be written and
    counted first; such ids leave gaps between partitions. With ``batch_col`` later batches get
    higher ids: the rows are then found once, written where they lie, and numbered by batch.
    """
    def complete(rows: DataFrame, scratch: str) -> DataFrame:
        start = (wh.table("fact_order_detail").max_of(column) or 0) + 1
        if batch_col is None:
            return place_rows(rows).withColumn(column, F.col(PLACE) + F.lit(start)).drop(PLACE)
        placed = written(place_rows(rows, (batch_col,)), scratch, "overwrite")
        return assign_surrogate_keys(placed, column, start, (batch_col,))
    return complete


def _counts(spark: SparkSession, wh: Warehouse, run_id: str, load: TableLoad,
            batch_col: str | None) -> list[tuple]:
    """What a committed table was offered and got, or what it got from each batch."""
    if batch_col is None:
        return [(load.name, _offered(spark, wh, run_id, load).count(), wh.table(load.name).read_run(run_id).count())]
    batches = spark.read.schema(T.StructType([load.offered.schema[batch_col]])).parquet(
        wh.table(load.name).run_path(run_id))
    return [(r[batch_col], load.name, r["count"]) for r in batches.groupBy(batch_col).count().collect()]


def run_loads(spark: SparkSession, wh: Warehouse, run_id: str, loads: list[TableLoad],
              stop_after: str | None = None, batch_col: str | None = None,
              parallelism: int = 5, on_conflict: str = "keep", null_keys: str = "insert") -> DataFrame:
    """Write every table's new rows, then commit them in the given order; return the counts.

    Tables are written concurrently (independent Spark jobs share the cluster) and committed
    strictly in order. With ``batch_col`` the offered rows carry a delivery batch number and
    the run stands for the batches loaded one after another (see
    :func:`~starweave.operators.keys.new_rows`); counts are then reported per batch.

    A load key may get several rows at once and null keys are appended, as into a table
    without constraints. ``on_conflict="error"`` and ``null_keys="error"`` fail the run
    instead, before anything is committed, as a primary key would; ``"refuse"`` sets such rows
    aside and loads the rest. Order lines have a generated key and are always appended.
    """
    if on_conflict not in ("keep", "error", "refuse") or null_keys not in ("insert", "error", "refuse"):
        raise ValueError("on_conflict is 'keep', 'error' or 'refuse', null_keys is 'insert', 'error' or 'refuse'")
    summary_path = wh.run_summary_path(run_id)
    schema = SUMMARY_SCHEMA if batch_col is None else BATCH_SUMMARY_SCHEMA
    done = read_text(spark, summary_path)
    if done is not None:
        return spark.createDataFrame([tuple(r) for r in json.loads(done)], schema)

    pending = [load for load in loads if not wh.table(load.name).has_run(run_id)]
    begun: list[str] = []
    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(pending)))) as pool:
            list(pool.map(lambda load: _write_new_rows(spark, wh, run_id, load, batch_col, on_conflict, null_keys, begun),
                          pending))
    except Exception:
        # Nothing of these tables is committed yet, so what this run wrote is of no use.
        remove_own(spark, wh.staging_root(run_id))
        for folder in begun:
            remove_own(spark, folder)
        raise

    for load in loads:
        table = wh.table(load.name)
        if not table.has_run(run_id):
            table.commit_run(run_id)
        if stop_after == load.name:
            raise LoadStopped(f"run {run_id} stopped after appending {load.name}")
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = pool.map(lambda load: _counts(spark, wh, run_id, load, batch_col), loads)
        results = [row for rows in counts for row in rows]

    write_text(spark, summary_path, json.dumps(results))
    remove_own(spark, wh.staging_root(run_id))
    return spark.createDataFrame(results, schema)


def rate_completion(rate_lookup: Callable[[DataFrame], DataFrame], keep: tuple[str, ...] = ()):
    """Completion step for rate rows: look up a rate for each new day (once per day)."""
    def complete(new_days: DataFrame, _scratch: str) -> DataFrame:
        rates = rate_lookup(new_days.select("order_date").distinct())
        return new_days.join(rates.select("order_date", "exchange_rate"), "order_date").select(
            "date_key", "currency_key", "order_date", "exchange_rate", *keep)
    return complete


#: Stored rows for each document up to which a load shuffles the stored keys together with the documents.
STORED_PER_DOCUMENT = 4


def _mark_new(docs: DataFrame, wh: Warehouse, offered: DataFrame, keys: tuple[str, ...],
              unpack: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> Callable[[DataFrame], DataFrame | None] | None:
    """How a large batch finds new orders or lines: by one shuffle instead of one to stage them and more to compare them.

    A batch that is small beside the table is compared once staged, so that the stored keys stay
    where they are. So is one whose table keeps its keys in buckets.
    """
    if wh.key_buckets or keys[0] != "order_id":
        return None

    def mark(stored: DataFrame) -> DataFrame | None:
        if stored.count() > STORED_PER_DOCUMENT * docs.count():
            return None
        return marked_rows(offered, stored, keys, unpack=unpack)
    return mark


def warehouse_loads(docs: DataFrame, wh: Warehouse, rate_lookup: Callable[[DataFrame], DataFrame],
                    currency_key: int = DEFAULT_CURRENCY_KEY,
                    detail_keys: tuple[str, ...] = ("order_id", "product_id"),
                    tables: tuple[str, ...] = LOAD_ORDER,
                    batch_col: str | None = None) -> list[TableLoad]:
    """The table loads of one batch of documents (or of several, with ``batch_col``)."""
    keep = (batch_col,) if batch_col else ()
    rate_rows = rate_completion(rate_lookup, keep)

    plans = {
        "dim_customer": lambda: TableLoad(
            "dim_customer", build_dim_customer(docs, keep), ("customer_id",)),
        "dim_product": lambda: TableLoad(
            "dim_product", build_dim_product(docs, keep), ("product_id",)),
        "fact_exchange_rate": lambda: TableLoad(
            "fact_exchange_rate", order_days(docs, currency_key, keep),
            ("date_key", "currency_key"), rate_rows),
        "fact_order": lambda: TableLoad(
            "fact_order", build_fact_order(docs, currency_key, keep), ("order_id",),
            mark_new=_mark_new(docs, wh, order_headers(docs, currency_key, keep), ("order_id",))),
        "fact_order_detail": lambda: TableLoad(
            "fact_order_detail", build_fact_order_detail(docs, currency_key, keep),
            tuple(detail_keys), _detail_ids(wh, batch_col=batch_col),
            mark_new=_mark_new(docs, wh, orders_with_lines(docs, currency_key, keep), tuple(detail_keys), order_lines)),
    }
    return [plans[t]() for t in tables]


def load_warehouse(spark: SparkSession, docs: DataFrame, wh: Warehouse, run_id: str,
                   rate_lookup: Callable[[DataFrame], DataFrame],
                   currency_key: int = DEFAULT_CURRENCY_KEY, stop_after: str | None = None,
                   validate: bool = True, on_conflict: str = "keep", null_keys: str = "insert") -> DataFrame:
    """One whole run: validate, write the new rows of all five tables, commit in load order.

    Returns one row per table: ``table_name, offered, inserted``. Rerunning a finished
    run returns its recorded counts and writes nothing; rerunning an interrupted run
    finishes it without duplicating what was already appended. ``on_conflict`` and
    ``null_keys`` are those of :func:`run_loads`.
    """
    if validate and not wh.has_finished(run_id):
        validate_documents(docs)
    loads = warehouse_loads(docs, wh, rate_lookup, currency_key)
    return run_loads(spark, wh, run_id, loads, stop_after=stop_after, on_conflict=on_conflict, null_keys=null_keys)


def load_with_unique_keys(spark: SparkSession, docs: DataFrame, wh: Warehouse, run_id: str,
                          rate_lookup: Callable[[DataFrame], DataFrame],
                          on_conflict: str = "refuse", null_keys: str = "refuse") -> DataFrame:
    """One whole run into tables that enforce their keys.

    Returns ``table_name, offered, inserted, null_keys, conflicts``; the last two count the
    rows refused because their key holds a null or has several new rows. The refused rows
    stay in the warehouse's ``_refused`` folder. With ``"error"`` such a row fails the run.
    """
    counts = load_warehouse(spark, docs, wh, run_id, rate_lookup, on_conflict=on_conflict, null_keys=null_keys)
    refused = spark.createDataFrame([], "table_name string, reason string")
    if "refuse" in (on_conflict, null_keys):
        for name in LOAD_ORDER:
            if name != GENERATED_KEY:
                rows = spark.read.schema("table_name string, reason string").parquet(wh.refused_path(run_id, name))
                refused = refused.unionByName(rows)
    reasons = refused.groupBy("table_name").agg(
        F.count_if(F.col("reason") == "null_key").alias("null_keys"), F.count_if(F.col("reason") == "conflict").alias("conflicts"))
    return counts.join(reasons, "table_name", "left").select(
        "table_name", "offered", "inserted", F.coalesce("null_keys", F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce("conflicts", F.lit(0)).cast("bigint").alias("conflicts"))


def load_one_table(spark: SparkSession, docs: DataFrame, wh: Warehouse, run_id: str,
                   table: str, rate_lookup: Callable[[DataFrame], DataFrame] | None = None,
                   detail_keys: tuple[str, ...] = ("order_id", "product_id"),
                   currency_key: int = DEFAULT_CURRENCY_KEY) -> DataFrame:
    """Load a single table of the star schema and return the rows it appended."""
    loads = warehouse_loads(docs, wh, rate_lookup or (lambda d: d), currency_key,
                            detail_keys=detail_keys, tables=(table,))
    run_loads(spark, wh, run_id, loads)
    return wh.table(table).read_run(run_id)


def _before(docs: DataFrame, batch_col: str, batch: int | None) -> DataFrame:
    """Documents of the batches before ``batch``; a null batch number comes before all others."""
    if batch is None:
        return docs.where(F.lit(False))
    return docs.where(F.col(batch_col).isNull() | (F.col(batch_col) < batch))


def _loadable_batches(docs: DataFrame, wh: Warehouse, keep: Callable[[DataFrame], DataFrame],
                      rate_lookup: Callable[..., DataFrame], batch_col: str, currency_key: int):
    """Documents of the batches before the first that must fail, with the rates they need.

    Returns the documents, the new rows of the rate table (a rate is asked for once per new day)
    and, if a batch must fail, its number and the reason. Order times are parsed once for all this:
    the days of each batch are kept (by ``keep``, a :func:`~starweave.operators.sizing.stage`).
    """
    failure = None
    day = order_time(F.col("created_at")).cast("date")
    seen = keep(docs.select(batch_col, day.alias("order_date"), F.when(day.isNull(), F.col("created_at")).alias("created_at")).distinct())
    bad = (seen.where(F.col("order_date").isNull())
           .agg(F.min(F.struct(batch_col, "created_at")).alias("first")).first()["first"])
    if bad is not None:
        failure = (bad[0], f"null or unparseable created_at, e.g. {bad[1]!r}")
        docs, seen = _before(docs, batch_col, bad[0]), _before(seen, batch_col, bad[0])
    days = seen.where(F.col("order_date").isNotNull()).select(date_key(F.col("order_date")).alias("date_key"), F.lit(currency_key).cast("int").alias("currency_key"),
                       "order_date", batch_col)
    table = wh.table("fact_exchange_rate")
    new_days = keep(new_rows(days, table.read_keys(), table.keys, batch_col))
    rates = keep(rate_lookup(new_days.select("order_date").distinct(), strict=False))
    missing = (new_days.join(rates.where(F.col("exchange_rate").isNull()), "order_date")
               .agg(F.min(F.struct(batch_col, "order_date")).alias("first")).first()["first"])
    if missing is not None:
        failure = (missing[0], f"no rate for {missing[1]}")
        docs, new_days = _before(docs, batch_col, missing[0]), _before(new_days, batch_col, missing[0])
    return docs, new_days.join(rates, "order_date"), failure


def _replay_loads(docs: DataFrame, wh: Warehouse, new_rates: DataFrame, batch_col: str, currency_key: int) -> list[TableLoad]:
    """The table loads of several batches at once.

    Orders and their lines mostly have keys of their own, so these rows are shuffled just once,
    together with the stored keys.
    """
    loads = {load.name: load for load in warehouse_loads(docs, wh, lambda days: days, currency_key, batch_col=batch_col)}
    rates, orders, lines = loads["fact_exchange_rate"], loads["fact_order"], loads["fact_order_detail"]
    rates.complete, rates.find_new = None, lambda _stored: new_rates
    orders.find_new = lambda stored: first_new_rows(order_headers(docs, currency_key, (batch_col,), strict=False), stored, orders.keys, batch_col)
    lines.find_new = lambda stored: first_new_rows(
        orders_with_lines(docs, currency_key, (batch_col,), strict=False), stored, lines.keys, batch_col, order_lines)
    return list(loads.values())


def replay_batches(spark: SparkSession, docs: DataFrame, wh: Warehouse, run_id: str,
                   rate_lookup: Callable[..., DataFrame], batch_col: str = "batch_no",
                   currency_key: int = DEFAULT_CURRENCY_KEY) -> DataFrame:
    """Load every delivery batch in ascending order, each on what earlier ones left.

    Because loads are insert-only, a key is stored before batch ``b`` exactly when the
    warehouse held it or an earlier batch offered it. So instead of one full run per
    batch (each re-reading every target key), one pass finds for every batch the rows
    its run appends: null keys always, other keys only in the first batch offering them.
    Detail ids rise with the batch. Returns ``batch_no, table_name, inserted`` for every
    batch present and every table.

    A batch with an unreadable order time or a new day without a rate writes nothing and
    fails the job there: the batches before it are loaded, then the error is raised.
    """
    failure, loads = None, []
    with stage(spark) as keep:
        if not wh.has_finished(run_id):
            docs, new_rates, failure = _loadable_batches(docs, wh, keep, rate_lookup, batch_col, currency_key)
            loads = _replay_loads(docs, wh, new_rates, batch_col, currency_key)
        counts = run_loads(spark, wh, f"{run_id}-before-{failure[0]}" if failure else run_id, loads, batch_col=batch_col)
    if failure:
        raise ValueError(f"batch {failure[0]} was not loaded: {failure[1]}")
    batches = docs.select(F.col(batch_col).alias("batch_no")).distinct()
    grid = batches.select("batch_no", F.explode(F.array(*[F.lit(t) for t in LOAD_ORDER]))
                          .alias("table_name"))
    return grid.join(counts, ["batch_no", "table_name"], "left").select(
        F.col("batch_no").cast("int"), "table_name",
        F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint").alias("inserted"))


def backfill_exchange_rates(spark: SparkSession, wh: Warehouse, run_id: str,
                            rate_lookup: Callable[[DataFrame], DataFrame],
                            currency_key: int = DEFAULT_CURRENCY_KEY) -> DataFrame:
    """Append the missing rates of days that stored orders and lines already use.

    Needed days are the distinct ``(date_key, currency_key)`` of the order and line
    facts for the pair; those the rate fact lacks get a rate and are appended. Returns
    the appended rows.
    """
    from starweave.functions.times import date_from_key

    used = (wh.read("fact_order").select("date_key", "currency_key")
            .unionByName(wh.read("fact_order_detail").select("date_key", "currency_key"))
            .where(F.col("currency_key") == currency_key).distinct())
    needed = used.select("date_key", "currency_key",
                         date_from_key(F.col("date_key")).alias("order_date"))
    load = TableLoad("fact_exchange_rate", needed, ("date_key", "currency_key"),
                     rate_completion(rate_lookup))
    run_loads(spark, wh, run_id, [load])
    return wh.table("fact_exchange_rate").read_run(run_id)
