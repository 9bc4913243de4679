"""Flattening nested order documents into one row per order or one row per line.

Both shapes are plain projections (plus one ``explode`` for lines), so Catalyst prunes
the nested fields a job does not use and pushes its filters to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.times import date_key, order_time
from starweave.schemas import DEFAULT_CURRENCY_KEY


def with_order_time(docs: DataFrame, strict: bool = True, text_col: str = "created_at",
                    currency_key: int = DEFAULT_CURRENCY_KEY) -> DataFrame:
    """Add ``order_datetime``, ``date_key`` and ``currency_key`` derived from ``created_at``.

    With ``strict`` a null or unparseable text fails the job when the column is computed.
    """
    timed = docs.withColumn("order_datetime", order_time(F.col(text_col)))
    if strict:
        # A filter rather than a projected check, so the check survives column pruning
        # when a consumer only counts rows.
        timed = timed.where(F.when(F.col("order_datetime").isNull(), F.raise_error(F.concat(
            F.lit("created_at is null or not an ISO-8601 date and time: "),
            F.coalesce(F.col(text_col), F.lit("<null>"))))).otherwise(F.lit(True)))
    return (timed
            .withColumn("date_key", date_key(F.col("order_datetime")))
            .withColumn("currency_key", F.lit(currency_key).cast("int")))


def _leaves(column: Column, kind: T.DataType, name: str, sep: str) -> Iterator[tuple[str, Column]]:
    if isinstance(kind, T.StructType):
        for field in kind.fields:
            yield from _leaves(column.getField(field.name), field.dataType, f"{name}{sep}{field.name}", sep)
    else:
        yield name, column


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Lift the fields of all structs, however deep, to columns named by their path.

    Arrays, maps and the number of rows stay as they are; fields of a null struct are null. If
    two columns would get one name (ignoring case), the later one gets a number: ``a_b_2``.
    """
    taken, columns = set(), []
    for field in df.schema.fields:
        for name, column in _leaves(F.col(f"`{field.name}`"), field.dataType, field.name, sep):
            number, free = 2, name
            while free.lower() in taken:
                number, free = number + 1, f"{name}{sep}{number}"
            taken.add(free.lower())
            columns.append(column.alias(free))
    return df.select(*columns)


def explode_records(df: DataFrame, path: str, meta: tuple[str, ...] = (), prefix: str = "", sep: str = "_") -> DataFrame:
    """One row for each record of the array at ``path``, with columns of the records above it.

    ``path`` names fields from the row down, such as ``orders.line_items``; every array on the
    way is exploded, and null or empty ones give no row. ``meta`` names what each row carries
    along, also by path: ``id``, ``customer.name`` or, from the array above, ``orders.id``. Its
    columns are named by path. The record's own fields follow, with ``prefix`` before their
    names; a record that is no struct is one column named by the end of the path.
    """
    kept: list[tuple[str, Column]] = []
    waiting = {m: m.split(".") for m in meta}
    steps, depth = path.split("."), 0
    record: Column | None = None
    kind: T.DataType = df.schema

    def at(record: Column | None, names: list[str]) -> Column:
        column = record
        for name in names:
            column = F.col(f"`{name}`") if column is None else column.getField(name)
        return column

    for level, step in enumerate(steps, 1):
        kind = next(f.dataType for f in kind.fields if f.name == step)
        if not isinstance(kind, T.ArrayType):
            continue
        # What lies on the way to this array comes from the record above; the rest waits for a deeper one.
        here = [m for m, names in waiting.items() if names[:level] != steps[:level]]
        found = kept + [(m, at(record, waiting.pop(m)[depth:])) for m in here]
        df = df.select(*(column.alias(m) for m, column in found), F.explode(at(record, steps[depth:level])).alias("_record"))
        kept = [(m, F.col(f"`{m}`")) for m, _ in found]
        record, kind, depth = F.col("_record"), kind.elementType, level
    kept += [(m, at(record, names[depth:])) for m, names in waiting.items()]
    kept.sort(key=lambda named: meta.index(named[0]))
    own = [(f.name, record.getField(f.name)) for f in kind.fields] if isinstance(kind, T.StructType) else [(steps[-1], record)]
    return df.select(*(column.alias(m.replace(".", sep)) for m, column in kept), *(column.alias(prefix + name) for name, column in own))


def flatten_orders(docs: DataFrame, strict: bool = True,
                   currency_key: int = DEFAULT_CURRENCY_KEY) -> DataFrame:
    """One row per document: ids, customer fields, total, parsed time, date and currency key.

    Repeated documents stay repeated; text is kept exactly as written.
    """
    batch = ["batch_no"] if "batch_no" in docs.columns else []
    flat = flatten_structs(docs.select("id", "customer", "total_price", "created_at", *batch)).withColumnRenamed("id", "order_id")
    return with_order_time(flat, strict, currency_key=currency_key).select(
        "order_id", "customer_id", "customer_name", "customer_email", "total_price",
        "created_at", "order_datetime", "date_key", "currency_key", *batch)


def explode_line_items(docs: DataFrame, strict: bool = True,
                       currency_key: int = DEFAULT_CURRENCY_KEY,
                       keep_batch: bool = False) -> DataFrame:
    """One row per order line, carrying its order's id, total, time and keys.

    Documents whose ``line_items`` is null or empty produce no row, but with ``strict`` their
    order time is checked like any other. ``keep_batch`` also carries the document's ``batch_no``.
    """
    batch = ["batch_no"] if keep_batch and "batch_no" in docs.columns else []
    timed = with_order_time(docs, strict, currency_key=currency_key)
    carried = ("id", "total_price", "created_at", "order_datetime", "date_key", "currency_key", *batch)
    lines = explode_records(timed, "line_items", carried, prefix="line_")
    return lines.select(
        F.col("id").alias("order_id"), "total_price", "created_at", "line_id",
        F.col("line_product_id").alias("product_id"), F.col("line_product_sku").alias("product_sku"),
        F.col("line_product_name").alias("product_name"), F.col("line_price").alias("price"),
        "order_datetime", "date_key", "currency_key", *batch)
