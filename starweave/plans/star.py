"""Star-schema builders: the rows one batch of order documents offers to each table.

Every builder is a projection followed by ``distinct``: rows equal in every column
(nulls equal) collapse, rows that differ in anything (a re-cased email, a new total)
stay separate. Nothing is deduplicated by key here; the loads decide per key.
``distinct`` plans as a partial (map-side) plus final hash aggregate, so a key that
holds a third of all rows is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.operators.asof import asof_rates
from starweave.operators.reshape import flatten_orders, with_order_time
from starweave.schemas import DEFAULT_CURRENCY_KEY, LINE_ITEM


def build_dim_customer(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct customers embedded in the orders; a missing customer gives an all-null row.

    ``keep`` names document columns (such as ``batch_no``) carried into the distinct.
    """
    return docs.select(
        F.col("customer.id").alias("customer_id"),
        F.col("customer.name").alias("customer_name"),
        F.col("customer.email").alias("customer_email"),
        *keep,
    ).distinct()


def build_dim_product(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct products embedded in the order lines; a renamed product gives one row per name."""
    lines = docs.select(F.explode("line_items").alias("line"), *keep)
    return lines.select(
        F.col("line.product_id").alias("product_id"),
        F.col("line.product_sku").alias("product_sku"),
        F.col("line.product_name").alias("product_name"),
        *keep,
    ).distinct()


def _distinct_facts(rows: DataFrame) -> DataFrame:
    """``distinct`` for rows of which few are copies.

    They are shuffled first: looking for copies before that would hold nearly all rows of a
    task's input in memory, or spill them, and remove next to nothing. The currency key is the
    same in all rows; shuffling by it too would make Spark shuffle again to find the copies.
    """
    return rows.repartition(*[c for c in rows.columns if c != "currency_key"]).distinct()


def order_headers(docs: DataFrame, currency_key: int = DEFAULT_CURRENCY_KEY,
                  keep: tuple[str, ...] = (), strict: bool = True) -> DataFrame:
    """The order header of each document; the total is copied as delivered, never recomputed."""
    return flatten_orders(docs, strict, currency_key=currency_key).select(
        "order_id", "customer_id", "total_price", "order_datetime", "date_key", "currency_key", *keep)


def build_fact_order(docs: DataFrame, currency_key: int = DEFAULT_CURRENCY_KEY,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct order headers."""
    return _distinct_facts(order_headers(docs, currency_key, keep))


#: Fields of an order line and the columns that the order-line fact has for them.
LINE_FIELDS = {"id": "product_order_id", "product_id": "product_id", "price": "sale_price"}


def orders_with_lines(docs: DataFrame, currency_key: int = DEFAULT_CURRENCY_KEY,
                      keep: tuple[str, ...] = (), strict: bool = True) -> DataFrame:
    """One row per document with its lines still together: an array for each of their columns."""
    timed = with_order_time(docs, strict, currency_key=currency_key)
    return timed.select(F.col("id").alias("order_id"), "date_key", "currency_key", *keep,
                        *[F.col(f"line_items.{field}").alias(name) for field, name in LINE_FIELDS.items()])


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per line of what :func:`orders_with_lines` gives; other columns come along."""
    names = list(LINE_FIELDS.values())
    others = [c for c in orders.columns if c not in names]
    lines = orders.select(*others, F.explode(F.arrays_zip(*names)).alias("line"))
    return lines.select(*others, *[f"line.{name}" for name in names])


def build_fact_order_detail(docs: DataFrame, currency_key: int = DEFAULT_CURRENCY_KEY,
                            keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct order lines with their order's date key; the line id keeps repeat buys apart.

    Copies of a line have the same order and day, so documents are shuffled by these before their
    lines are exploded: an order then travels once and not with each of its lines.
    """
    lines = order_lines(orders_with_lines(docs, currency_key, keep).repartition("order_id", "date_key"))
    return lines.select("product_order_id", "order_id", "product_id", "sale_price",
                        "date_key", "currency_key", *keep).distinct()


def order_days(docs: DataFrame, currency_key: int = DEFAULT_CURRENCY_KEY,
               keep: tuple[str, ...] = (), strict: bool = True) -> DataFrame:
    """The distinct order days that need a rate: ``date_key, currency_key, order_date``.

    With ``strict`` a null or unparseable ``created_at`` fails the job; otherwise such
    documents have no day and are left out.
    """
    timed = with_order_time(docs.select("created_at", *keep), strict=strict, currency_key=currency_key)
    if not strict:
        timed = timed.where(F.col("order_datetime").isNotNull())
    return timed.select(
        "date_key", "currency_key", F.col("order_datetime").cast("date").alias("order_date"),
        *keep,
    ).distinct()


def build_fact_exchange_rate(docs: DataFrame, quotes: DataFrame, base: str = "USD",
                             symbol: str = "CAD",
                             currency_key: int = DEFAULT_CURRENCY_KEY) -> DataFrame:
    """One rate row per order day: the latest quote of the pair on or before the day.

    Weekend and holiday days borrow the previous quote and are stored under their own
    day. A day without any earlier quote fails the job.
    """
    days = order_days(docs, currency_key)
    rates = asof_rates(days, quotes, base, symbol)
    return fact_rates_for_days(days, rates)


def fact_rates_for_days(days: DataFrame, rates: DataFrame) -> DataFrame:
    """Join per-day rates (``order_date, exchange_rate``) to the order days."""
    return days.join(rates.select("order_date", "exchange_rate"), "order_date").select(
        "date_key", "currency_key", "order_date", "exchange_rate")


#: What an order document offers to the five tables, as columns that they share.
OFFERED = {
    "customer_id": "bigint", "customer_name": "string", "customer_email": "string",
    "product_id": "bigint", "product_sku": "string", "product_name": "string",
    "order_id": "bigint", "total_price": "decimal(18,2)", "order_datetime": "timestamp_ntz",
    "product_order_id": "bigint", "sale_price": "decimal(18,2)",
    "date_key": "int", "currency_key": "int", "order_date": "date",
}


def offered_rows(docs: DataFrame, currency_key: int = DEFAULT_CURRENCY_KEY, keep: tuple[str, ...] = ()) -> DataFrame:
    """The distinct rows that documents offer to all five tables, from one scan of the documents.

    ``table_name`` says which table a row is for; columns that the table lacks are null. Per
    table the rows are those of ``build_dim_customer``, ``build_dim_product``, ``order_days``,
    ``build_fact_order`` and ``build_fact_order_detail``. Unreadable order times fail the job.
    """
    def row(table: str, **columns: Column) -> Column:
        known = {"date_key": F.col("date_key"), "currency_key": F.col("currency_key")} if table.startswith("fact") else {}
        values = {**known, **columns}
        return F.struct(F.lit(table).alias("table_name"), *(values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in OFFERED.items()))

    order = F.array(
        row("dim_customer", customer_id=F.col("customer.id"), customer_name=F.col("customer.name"), customer_email=F.col("customer.email")),
        row("fact_exchange_rate", order_date=F.col("order_datetime").cast("date")),
        row("fact_order", order_id=F.col("id"), customer_id=F.col("customer.id"), total_price=F.col("total_price"), order_datetime=F.col("order_datetime")))
    lines = F.coalesce("line_items", F.array().cast("array<" + LINE_ITEM.simpleString() + ">"))
    products = F.transform(lines, lambda x: row("dim_product", product_id=x.product_id, product_sku=x.product_sku, product_name=x.product_name))
    details = F.transform(lines, lambda x: row("fact_order_detail", product_order_id=x.id, order_id=F.col("id"), product_id=x.product_id, sale_price=x.price))
    timed = with_order_time(docs, currency_key=currency_key)
    return timed.select(F.explode(F.concat(order, products, details)).alias("row"), *keep).select("row.*", *keep).distinct()
