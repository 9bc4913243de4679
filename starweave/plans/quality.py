"""Checks and reports on the delivered documents and on what a load would do with them.

They answer the questions an insert-only warehouse raises: which documents came twice,
which changes the load ignores, which lines its (order, product) key drops, which days
borrow an earlier rate, which documents break an input rule. Each is a projection plus
a grouped aggregate or a key join, planned with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.times import (
    date_key, order_time, order_time_or_fail, order_week, utc_date,
    written_offset_minutes,
)
from starweave.operators.asof import asof_rates, exact_rates
from starweave.operators.keys import anti_join
from starweave.operators.reshape import explode_line_items, with_order_time
from starweave.plans.star import (
    build_dim_customer, build_dim_product, build_fact_order, build_fact_order_detail,
)

SUM_MONEY = "decimal(38,2)"
DOCUMENT_FIELDS = ["id", "customer", "total_price", "created_at", "line_items"]


def parse_order_times(docs: DataFrame) -> DataFrame:
    """Each distinct non-null ``created_at`` with its wall-clock time, day and date key."""
    texts = docs.select("created_at").where(F.col("created_at").isNotNull()).distinct()
    return with_order_time(texts).select(
        "created_at", "order_datetime", F.col("order_datetime").cast("date").alias("order_date"),
        "date_key")


def preview_tables(tables: dict[str, tuple[DataFrame, str]], n: int = 2) -> DataFrame:
    """First ``n`` rows of each table by its first load key (nulls last), ties by the rest.

    Each preview is a take-ordered (top-n per task, then merged), never a full sort.
    """
    parts = []
    for name, (df, key) in tables.items():
        order = [F.asc_nulls_last(key)] + [F.asc_nulls_last(c) for c in df.columns if c != key]
        top = df.orderBy(*order).limit(n)
        numbered = top.select(F.lit(name).alias("table_name"),
                              F.row_number().over(Window.orderBy(*order)).cast("int")
                              .alias("position"),
                              F.col(key).cast("bigint").alias("key_value"))
        parts.append(numbered)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weekend_rate_carry(docs: DataFrame, quotes: DataFrame, base: str = "USD",
                       symbol: str = "CAD") -> DataFrame:
    """Order days without a quote of their own, with the earlier quote they borrow."""
    days = (with_order_time(docs.select("created_at"), strict=False)
            .where(F.col("order_datetime").isNotNull())
            .select(F.col("order_datetime").cast("date").alias("order_date")))
    per_day = days.groupBy("order_date").agg(F.count(F.lit(1)).alias("documents"))
    own = exact_rates(per_day, quotes, base, symbol).where(F.col("exchange_rate").isNull())
    borrowed = asof_rates(own, quotes, base, symbol, strict=False)
    return (own.select("order_date").join(borrowed, "order_date").join(per_day, "order_date")
            .select("order_date", "rate_date",
                    F.datediff("order_date", "rate_date").cast("int").alias("days_carried"),
                    F.col("documents").cast("bigint")))


def late_documents(docs: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Documents delivered ``min_weeks`` or more weekly batches after their order week."""
    rows = docs.select(F.col("id").alias("order_id"), "created_at", "batch_no").distinct()
    week = order_week(order_time_or_fail(F.col("created_at")).cast("date"))
    return (rows.withColumn("order_week", week)
            .withColumn("weeks_late", (F.col("batch_no") - F.col("order_week")).cast("int"))
            .where(F.col("weeks_late") >= min_weeks))


def utc_day_shift_orders(docs: DataFrame) -> DataFrame:
    """Orders whose written day differs from their day in UTC (numeric offsets only)."""
    rows = (docs.select(F.col("id").alias("order_id"), "created_at")
            .where(written_offset_minutes(F.col("created_at")).isNotNull())
            .distinct())
    return (rows.select("order_id", "created_at",
                        order_time(F.col("created_at")).cast("date").alias("written_date"),
                        utc_date(F.col("created_at")).alias("utc_date"))
            .where(F.col("written_date") != F.col("utc_date")))


def orders_without_lines(docs: DataFrame) -> DataFrame:
    """Per month: documents, and those whose line list is absent or empty."""
    month = (date_key(order_time_or_fail(F.col("created_at"))) / 100).cast("int")
    return docs.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("line_items").isNull(), 1)).alias("null_lines"),
        F.count(F.when(F.size("line_items") == 0, 1)).alias("empty_lines"))


def order_total_reconciliation(docs: DataFrame) -> DataFrame:
    """Each distinct document's total against the exact sum of its line prices."""
    distinct_docs = docs.select(*DOCUMENT_FIELDS).where(F.col("id").isNotNull()).distinct()
    zero = F.lit(0).cast(SUM_MONEY)
    line_total = F.aggregate(
        F.coalesce(F.col("line_items"), F.array().cast(docs.schema["line_items"].dataType)), zero,
        lambda acc, x: (acc + F.coalesce(x["price"], zero)).cast(SUM_MONEY))
    return distinct_docs.select(
        F.col("id").alias("order_id"), "total_price",
        F.coalesce(F.size("line_items"), F.lit(0)).cast("int").alias("lines"),
        line_total.alias("line_total")
    ).select("order_id", "total_price", F.greatest(F.col("lines"), F.lit(0)).alias("lines"),
             "line_total",
             (F.col("total_price") - F.col("line_total")).cast(SUM_MONEY).alias("difference"))


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """Order ids delivered more than once: copies, distinct versions and batches."""
    doc = F.struct(*[F.col(c) for c in DOCUMENT_FIELDS])
    per = (docs.where(F.col("id").isNotNull())
           .groupBy(F.col("id").alias("order_id")).agg(
               F.count(F.lit(1)).alias("copies"),
               F.count_distinct(F.to_json(doc)).alias("versions"),
               F.count_distinct("batch_no").alias("batches"),
               F.min("batch_no").alias("first_batch"), F.max("batch_no").alias("last_batch")))
    return per.where(F.col("copies") > 1).select(
        "order_id", "copies", F.col("versions").cast("bigint"), F.col("batches").cast("bigint"),
        "first_batch", "last_batch")


def sku_shared_by_products(docs: DataFrame) -> DataFrame:
    """SKUs carried by two or more distinct product ids, with their line counts."""
    lines = docs.select(F.explode("line_items").alias("l")).select(
        F.col("l.product_sku").alias("product_sku"), F.col("l.product_id").alias("product_id"))
    per = lines.where(F.col("product_sku").isNotNull()).groupBy("product_sku").agg(
        F.count_distinct("product_id").alias("product_ids"), F.count(F.lit(1)).alias("lines"))
    return per.where(F.col("product_ids") >= 2).select(
        "product_sku", F.col("product_ids").cast("bigint"), "lines")


def normalized_email(col):
    """An email compared loosely: surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def customer_email_versions(docs: DataFrame) -> DataFrame:
    """Customers seen with two or more exact email texts, and how many remain once normalized."""
    rows = docs.select(F.col("customer.id").alias("customer_id"),
                       F.col("customer.email").alias("email")).where(
        F.col("customer_id").isNotNull() & F.col("email").isNotNull())
    per = rows.groupBy("customer_id").agg(
        F.count_distinct("email").alias("exact_emails"),
        F.count_distinct(normalized_email(F.col("email"))).alias("normalized_emails"))
    return per.where(F.col("exact_emails") >= 2).select(
        "customer_id", F.col("exact_emails").cast("bigint"), F.col("normalized_emails").cast("bigint"))


def product_name_history(docs: DataFrame) -> DataFrame:
    """Every name a product carried, with the first and last order time and line count."""
    lines = explode_line_items(docs, strict=False).where(
        F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
    return lines.groupBy("product_id", "product_name").agg(
        F.min("order_datetime").alias("first_seen"), F.max("order_datetime").alias("last_seen"),
        F.count(F.lit(1)).alias("lines"))


VALIDATION_RULES = ["created_at_null", "created_at_unparseable", "id_null", "customer_null",
                    "customer_id_null", "total_price_null", "line_items_null",
                    "line_id_null", "product_id_null", "price_null", "price_negative"]


def validate_order_batch(docs: DataFrame) -> DataFrame:
    """Number of documents (or lines) breaking each input rule; every rule gets a row."""
    text = F.col("created_at")

    def n(cond):
        return F.count(F.when(cond, 1))

    doc_counts = docs.agg(
        n(text.isNull()).alias("created_at_null"),
        n(text.isNotNull() & order_time(text).isNull()).alias("created_at_unparseable"),
        n(F.col("id").isNull()).alias("id_null"),
        n(F.col("customer").isNull()).alias("customer_null"),
        n(F.col("customer").isNotNull() & F.col("customer.id").isNull()).alias("customer_id_null"),
        n(F.col("total_price").isNull()).alias("total_price_null"),
        n(F.col("line_items").isNull()).alias("line_items_null"))
    lines = docs.select(F.explode("line_items").alias("l"))
    line_counts = lines.agg(
        n(F.col("l.id").isNull()).alias("line_id_null"),
        n(F.col("l.product_id").isNull()).alias("product_id_null"),
        n(F.col("l.price").isNull()).alias("price_null"),
        n(F.col("l.price") < 0).alias("price_negative"))
    both = doc_counts.unionByName(line_counts, allowMissingColumns=True)
    summed = both.agg(*[F.sum(F.coalesce(F.col(r), F.lit(0))).alias(r) for r in VALIDATION_RULES])
    stack = "stack({}, {}) as (rule, rows)".format(
        len(VALIDATION_RULES), ", ".join(f"'{r}', {r}" for r in VALIDATION_RULES))
    return summed.selectExpr(stack).select("rule", F.col("rows").cast("bigint"))


# --- offered versus stored ------------------------------------------------------------


def ignored_customer_changes(docs: DataFrame, dw_customer: DataFrame) -> DataFrame:
    """Offered customer versions the insert-only load ignores because the id is stored."""
    offered = build_dim_customer(docs).where(F.col("customer_id").isNotNull()).alias("o")
    stored = dw_customer.alias("s")
    versions = dw_customer.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("stored_versions"))
    same = (F.col("o.customer_id") == F.col("s.customer_id")) \
        & F.col("o.customer_name").eqNullSafe(F.col("s.customer_name")) \
        & F.col("o.customer_email").eqNullSafe(F.col("s.customer_email"))
    changed = offered.join(stored, same, "left_anti")
    return changed.join(versions, "customer_id").select(
        "customer_id", F.col("customer_name").alias("offered_name"),
        F.col("customer_email").alias("offered_email"), "stored_versions")


def ignored_product_renames(docs: DataFrame, dw_product: DataFrame) -> DataFrame:
    """Offered product versions the insert-only load ignores because the id is stored."""
    offered = build_dim_product(docs).where(F.col("product_id").isNotNull()).alias("o")
    stored = dw_product.alias("s")
    ids = dw_product.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    same = (F.col("o.product_id") == F.col("s.product_id")) \
        & F.col("o.product_sku").eqNullSafe(F.col("s.product_sku")) \
        & F.col("o.product_name").eqNullSafe(F.col("s.product_name"))
    changed = offered.join(stored, same, "left_anti")
    return changed.join(ids, "product_id", "left_semi").select(
        "product_id", F.col("product_sku").alias("offered_sku"),
        F.col("product_name").alias("offered_name"))


def order_versions_in_batch(docs: DataFrame, dw_order: DataFrame) -> DataFrame:
    """Order ids offered in several versions, and whether the load would store them all."""
    per = (build_fact_order(docs).where(F.col("order_id").isNotNull())
           .groupBy("order_id").agg(F.count(F.lit(1)).alias("versions"))
           .where(F.col("versions") >= 2))
    stored = dw_order.where(F.col("order_id").isNotNull()).select("order_id").distinct() \
        .withColumn("_stored", F.lit(True))
    return per.join(stored, "order_id", "left").select(
        "order_id", "versions", F.col("_stored").isNull().alias("all_inserted"))


def lost_detail_lines(docs: DataFrame, dw_order_detail: DataFrame) -> DataFrame:
    """New lines the (order, product) load key drops because the pair is already stored."""
    offered = build_fact_order_detail(docs)
    stored_lines = dw_order_detail.select("product_order_id").where(F.col("product_order_id").isNotNull())
    new_lines = anti_join(offered, stored_lines, ["product_order_id"])
    pairs = dw_order_detail.select("order_id", "product_id").where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    return new_lines.join(pairs, ["order_id", "product_id"], "left_semi").select(
        "product_order_id", "order_id", "product_id", "sale_price")


def rate_revision_report(dw_exchange_rate: DataFrame, quotes: DataFrame, currency_key: int = 2,
                         base: str = "USD", symbol: str = "CAD") -> DataFrame:
    """Stored rates that differ from what the quote feed now gives for their day."""
    stored = dw_exchange_rate.where(F.col("currency_key") == currency_key)
    quoted = asof_rates(stored, quotes, base, symbol, strict=False).select(
        "order_date", F.col("exchange_rate").alias("quoted_rate"))
    rows = stored.join(quoted, "order_date", "left")
    return rows.where(F.col("quoted_rate").isNull()
                      | (F.col("exchange_rate") != F.col("quoted_rate"))).select(
        "date_key", F.col("exchange_rate").alias("stored_rate"), "quoted_rate",
        (F.col("exchange_rate") - F.col("quoted_rate")).cast("decimal(19,10)").alias("difference"))


def rate_feed_gaps(quotes: DataFrame) -> DataFrame:
    """Weekdays between a pair's first and last quote that have no quote.

    The calendar of each pair is generated from its first and last date, so the work is
    bounded by the number of calendar days, not by the number of quote rows.
    """
    spans = quotes.groupBy("base", "symbol").agg(F.min("rate_date").alias("lo"),
                                                 F.max("rate_date").alias("hi"))
    calendar = spans.select("base", "symbol", F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    weekdays = calendar.where(F.dayofweek("missing_date").between(2, 6))
    have = quotes.select("base", "symbol", F.col("rate_date").alias("missing_date"))
    return weekdays.join(have, ["base", "symbol", "missing_date"], "left_anti")


def warehouse_key_conflicts(tables: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Per table: load keys stored more than once, the rows they hold, and null-key rows.

    Insert-only loads append every version of a new key and every null key, so these
    counts say how much cleaning a primary key on the load key would need.
    """
    parts = []
    for name, (df, keys) in tables.items():
        groups = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("null_key", ~_all_not_null(keys)))
        repeated = ~F.col("null_key") & (F.col("n") > 1)
        parts.append(groups.agg(
            F.count(F.when(repeated, 1)).alias("repeated_keys"),
            F.coalesce(F.sum(F.when(repeated, F.col("n"))), F.lit(0)).alias("rows_of_repeated_keys"),
            F.coalesce(F.sum(F.when(F.col("null_key"), F.col("n"))), F.lit(0)).alias("null_key_rows"),
        ).select(F.lit(name).alias("table_name"), F.col("repeated_keys").cast("bigint"),
                 F.col("rows_of_repeated_keys").cast("bigint"), F.col("null_key_rows").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _all_not_null(keys):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
