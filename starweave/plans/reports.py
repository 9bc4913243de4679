"""Reports over the loaded warehouse (fact and dimension tables as stored).

All of them are aggregations that Spark plans as a partial aggregate before the shuffle,
so a customer or product holding a third of all rows costs one partial row per task.
Revenue in another currency is computed per day first (order totals summed per day,
rates per day) and only then multiplied, so the fact table is never joined row by row
to the rate table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.times import date_from_key, month_of_key
from starweave.schemas import DEFAULT_CURRENCY_KEY

# Exact products of money (scale 2) and rates (scale 10) fit decimal(38,12) when day
# totals stay below 10^19 and rates below 10^6.
_DAY_TOTAL = "decimal(21,2)"
_RATE_FOR_PRODUCT = "decimal(16,10)"
SUM_MONEY = "decimal(38,2)"


def _day_totals(fact_order: DataFrame) -> DataFrame:
    return fact_order.groupBy("date_key", "currency_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_price").alias("revenue_usd"))


def _days_with_rates(fact_order: DataFrame, fact_exchange_rate: DataFrame) -> DataFrame:
    """Per (date_key, currency_key): orders, USD revenue and the unrounded converted revenue.

    The converted revenue is the sum over pairs of an order row and a rate row equal in
    (date_key, currency_key) of total x rate. Summing totals and rates per key first is
    exact: the sum over all pairs equals the product of the two sums. One scan of the
    order facts feeds both currencies.
    """
    day_rates = fact_exchange_rate.groupBy("date_key", "currency_key").agg(
        F.sum("exchange_rate").alias("rate_sum"))
    return _day_totals(fact_order).join(day_rates, ["date_key", "currency_key"], "left").select(
        "date_key", "currency_key", "orders", "revenue_usd",
        (F.col("revenue_usd").cast(_DAY_TOTAL) * F.col("rate_sum").cast(_RATE_FOR_PRODUCT))
        .alias("converted"))


def monthly_revenue(fact_order: DataFrame, fact_exchange_rate: DataFrame) -> DataFrame:
    """Orders, USD revenue and CAD revenue per month (``yyyyMM``) of the order facts."""
    days = _days_with_rates(fact_order, fact_exchange_rate)
    return days.groupBy(month_of_key(F.col("date_key")).alias("month")).agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue_usd").cast(SUM_MONEY).alias("revenue_usd"),
        F.round(F.sum("converted"), 2).cast(SUM_MONEY).alias("revenue_cad"),
    ).select(F.col("month").cast("int"), "orders", "revenue_usd", "revenue_cad")


def daily_revenue(fact_order: DataFrame, fact_exchange_rate: DataFrame,
                  currency_key: int = DEFAULT_CURRENCY_KEY) -> DataFrame:
    """Per order day: orders, USD revenue, the day's rate and CAD revenue."""
    days = _days_with_rates(fact_order, fact_exchange_rate).groupBy("date_key").agg(
        F.sum("orders").alias("orders"), F.sum("revenue_usd").alias("revenue_usd"),
        F.round(F.sum("converted"), 2).alias("revenue_cad"))
    rate = (fact_exchange_rate.where(F.col("currency_key") == currency_key)
            .groupBy("date_key").agg(F.max("exchange_rate").alias("exchange_rate")))
    return (days.join(rate, "date_key", "left")
            .select(F.col("date_key").cast("int"), F.col("orders").cast("bigint"),
                    F.col("revenue_usd").cast(SUM_MONEY),
                    F.col("exchange_rate").cast("decimal(18,10)"),
                    F.col("revenue_cad").cast(SUM_MONEY)))


def revenue_by_weekday_hour(fact_order: DataFrame) -> DataFrame:
    """Orders and USD revenue by ISO weekday (1 = Monday) and hour of the stored wall clock."""
    ts = F.col("order_datetime")
    weekday = ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")
    return fact_order.groupBy(weekday.alias("weekday"), F.hour(ts).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_price").cast(SUM_MONEY).alias("revenue_usd"))


def rolling_7day_revenue(fact_order: DataFrame) -> DataFrame:
    """Daily USD revenue from the first to the last order day, with a trailing 7-day total.

    The day series is bounded by the calendar (one row per day), so the gap filling and
    the 7-day range window run over a few thousand rows whatever the order volume.
    """
    daily = fact_order.groupBy(F.col("order_datetime").cast("date").alias("day")).agg(
        F.sum("total_price").alias("revenue"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    series = calendar.join(daily, "day", "left").select(
        "day", F.coalesce(F.col("revenue"), F.lit(0)).cast(SUM_MONEY).alias("revenue_usd"))
    w = (Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    return series.select("day", "revenue_usd",
                         F.sum("revenue_usd").over(w).cast(SUM_MONEY).alias("revenue_7d"))


def top_customers_by_revenue(fact_order: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the most USD revenue (ties by smaller id)."""
    per = (fact_order.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"),
                                       F.sum("total_price").cast(SUM_MONEY).alias("revenue_usd")))
    return _ranked(per, [F.desc_nulls_last("revenue_usd"), F.asc("customer_id")], n,
                   ["customer_id", "orders", "revenue_usd"])


def top_products_by_revenue(fact_order_detail: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` products with the most line revenue (ties by smaller id)."""
    per = (fact_order_detail.where(F.col("product_id").isNotNull())
           .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"),
                                      F.sum("sale_price").cast(SUM_MONEY).alias("revenue_usd")))
    return _ranked(per, [F.desc_nulls_last("revenue_usd"), F.asc("product_id")], n,
                   ["product_id", "lines", "revenue_usd"])


def _ranked(per: DataFrame, order, n: int, cols: list[str]) -> DataFrame:
    """Top ``n`` rows by ``order`` numbered 1..n; planned as a take-ordered, then numbered."""
    top = per.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


def product_monthly_sales(fact_order_detail: DataFrame) -> DataFrame:
    """Lines and line revenue per product (null kept as a group) and month."""
    return fact_order_detail.groupBy(
        "product_id", month_of_key(F.col("date_key")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sale_price").cast(SUM_MONEY).alias("revenue_usd"))


def average_selling_price_monthly(fact_order_detail: DataFrame) -> DataFrame:
    """Average (exact, rounded half up), lowest and highest sale price per product and month."""
    priced = fact_order_detail.where(F.col("product_id").isNotNull() & F.col("sale_price").isNotNull())
    return priced.groupBy("product_id", month_of_key(F.col("date_key")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.round(F.sum("sale_price") / F.count(F.lit(1)), 2).cast("decimal(18,2)").alias("avg_price"),
        F.min("sale_price").alias("min_price"), F.max("sale_price").alias("max_price"))


def product_price_history(fact_order_detail: DataFrame) -> DataFrame:
    """Each (product, sale price) with the first and last date key it occurred on."""
    rows = fact_order_detail.where(F.col("product_id").isNotNull() & F.col("sale_price").isNotNull())
    return rows.groupBy("product_id", "sale_price").agg(
        F.min("date_key").alias("first_date_key"), F.max("date_key").alias("last_date_key"),
        F.count(F.lit(1)).alias("lines"))


def basket_size_histogram(fact_order: DataFrame, fact_order_detail: DataFrame) -> DataFrame:
    """How many orders have each number of stored lines (0 included)."""
    orders = fact_order.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    lines = fact_order_detail.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"))
    sized = orders.join(lines, "order_id", "left").select(
        F.coalesce(F.col("lines"), F.lit(0)).cast("int").alias("lines"))
    return sized.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))


def customer_lifetime_summary(fact_order: DataFrame, fact_order_detail: DataFrame) -> DataFrame:
    """Per customer: first and last order time, orders, revenue and distinct products."""
    orders = fact_order.where(F.col("customer_id").isNotNull())
    base = orders.groupBy("customer_id").agg(
        F.min("order_datetime").alias("first_order_at"),
        F.max("order_datetime").alias("last_order_at"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_price").cast(SUM_MONEY).alias("revenue_usd"))
    owners = orders.where(F.col("order_id").isNotNull()).select("customer_id", "order_id").distinct()
    products = (fact_order_detail.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
                .select("order_id", "product_id").distinct()
                .join(owners, "order_id")
                .groupBy("customer_id").agg(F.count_distinct("product_id").alias("distinct_products")))
    return base.join(products, "customer_id", "left").select(
        "customer_id", "first_order_at", "last_order_at", F.col("orders").cast("bigint"),
        "revenue_usd",
        F.coalesce(F.col("distinct_products"), F.lit(0)).cast("bigint").alias("distinct_products"))


def customer_rfm(fact_order: DataFrame, as_of: str = "2023-01-02") -> DataFrame:
    """Recency (days since the last order day), frequency and monetary value per customer."""
    per = fact_order.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_datetime").cast("date").alias("last_order_date"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("total_price").cast(SUM_MONEY).alias("monetary"))
    return per.select(
        "customer_id", "last_order_date",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint"), "monetary")


def _first_months(fact_order: DataFrame) -> DataFrame:
    return (fact_order.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.min(month_of_key(F.col("date_key"))).alias("first_month")))


def new_vs_returning_revenue(fact_order: DataFrame) -> DataFrame:
    """Per month: customers ordering for the first time vs returning, with their revenue."""
    # A customer's month is one row before customers are put together, however many orders.
    months = fact_order.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", month_of_key(F.col("date_key")).alias("month")).agg(F.sum("total_price").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    rows = months.withColumn("is_new", F.col("month") == first)
    return rows.groupBy("month").agg(
        F.count_if("is_new").alias("new_customers"),
        F.sum(F.when(F.col("is_new"), F.col("revenue"))).cast(SUM_MONEY).alias("new_revenue"),
        F.count_if(~F.col("is_new")).alias("returning_customers"),
        F.sum(F.when(~F.col("is_new"), F.col("revenue"))).cast(SUM_MONEY).alias("returning_revenue"),
    ).select(F.col("month").cast("int"), F.col("new_customers").cast("bigint"), "new_revenue",
             F.col("returning_customers").cast("bigint"), "returning_revenue")


def customer_cohort_retention(fact_order: DataFrame) -> DataFrame:
    """Monthly cohorts of first-time customers and how many are active in each later month."""
    def months_index(m):
        return (m / 100).cast("int") * 12 + (m % 100)

    active = (fact_order.where(F.col("customer_id").isNotNull())
              .select("customer_id", month_of_key(F.col("date_key")).alias("month")).distinct())
    firsts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (active.join(firsts, "customer_id")
             .withColumn("months_since", (months_index(F.col("month"))
                                          - months_index(F.col("cohort_month"))).cast("int")))
    counts = since.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active"))
    return counts.join(sizes, "cohort_month").select(
        F.col("cohort_month").cast("int"), "months_since",
        F.col("cohort_size").cast("bigint"), F.col("active").cast("bigint"))


def orphan_fact_rows(dim_customer: DataFrame, dim_product: DataFrame, fact_exchange_rate: DataFrame,
                     fact_order: DataFrame, fact_order_detail: DataFrame) -> DataFrame:
    """Fact rows pointing at a missing customer, product, order or day's rate."""
    def count_missing(rows, keys, ref, name, require_keys=True):
        cond = F.lit(True)
        if require_keys:
            for k in keys:
                cond = cond & F.col(k).isNotNull()
        missing = rows.where(cond).join(ref.select(*keys), list(keys), "left_anti")
        return missing.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("check_name"), F.col("rows"))

    checks = [
        count_missing(fact_order, ["customer_id"], dim_customer, "order_customer"),
        count_missing(fact_order_detail, ["product_id"], dim_product, "detail_product"),
        count_missing(fact_order_detail, ["order_id"], fact_order, "detail_order", require_keys=False),
        count_missing(fact_order, ["date_key", "currency_key"], fact_exchange_rate, "order_rate",
                      require_keys=False),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def order_totals_in_currencies(fact_order: DataFrame, day_rates: DataFrame) -> DataFrame:
    """Every distinct stored order total converted at each symbol's rate of its day.

    ``day_rates`` holds ``order_date, symbol, exchange_rate`` for the order days (one
    row per calendar day and symbol), small enough to broadcast once size-checked.
    """
    orders = (fact_order.select("order_id", "date_key", "total_price").distinct()
              .withColumn("order_date", date_from_key(F.col("date_key"))))
    joined = orders.join(day_rates, "order_date", "left")
    return joined.select(
        "order_id", "date_key", "total_price", "symbol",
        F.round(F.col("total_price") * F.col("exchange_rate"), 2).cast(SUM_MONEY)
        .alias("total_converted"))
