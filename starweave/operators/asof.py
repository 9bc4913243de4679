"""Daily rate lookups: the latest quote on or before a day, or the quote of that day.

Quotes and order days are both bounded by the calendar (one row per day and currency
pair), not by the number of orders, so the as-of match runs as one ordered window per
currency pair over the union of quote days and order days. Order rows are reduced to
their distinct days before they get here, and the per-day result is joined back to
order-level data with an equi-join on the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quotes_for(quotes: DataFrame, base: str | None = "USD", symbol: str | None = "CAD") -> DataFrame:
    """Distinct ``(base, symbol, rate_date, rate)`` quotes, optionally for one pair.

    Repeated quote rows are identical, so ``distinct`` keeps exactly one of each.
    """
    q = quotes.select("base", "symbol", "rate_date", "rate")
    if base is not None:
        q = q.where(F.col("base") == base)
    if symbol is not None:
        q = q.where(F.col("symbol") == symbol)
    return q.distinct()


def asof_rates(days: DataFrame, quotes: DataFrame, base: str = "USD", symbol: str = "CAD",
               day_col: str = "order_date", strict: bool = True) -> DataFrame:
    """For each distinct day, the latest quote of the pair dated on or before it.

    Returns ``day_col``, ``rate_date`` (the quote's own date) and ``exchange_rate``. With
    ``strict`` a day that has no earlier quote fails the job; otherwise both are null.
    """
    distinct_days = days.select(F.col(day_col).alias("d")).where(F.col("d").isNotNull()).distinct()
    pair_quotes = quotes_for(quotes, base, symbol)
    return _asof(distinct_days.withColumn("base", F.lit(base)).withColumn("symbol", F.lit(symbol)),
                 pair_quotes, strict).select(
        F.col("d").alias(day_col), "rate_date", "exchange_rate")


def asof_rates_all_symbols(days: DataFrame, quotes: DataFrame, base: str = "USD",
                           day_col: str = "order_date",
                           symbols: list[str] | None = None) -> DataFrame:
    """Latest quote on or before each day for every symbol quoted against ``base``.

    Returns ``day_col``, ``symbol``, ``rate_date`` and ``exchange_rate`` (null when the
    symbol has no quote on or before the day). ``symbols`` defaults to those quoted;
    the list of currency codes is tiny and is read to the driver once.
    """
    pair_quotes = quotes_for(quotes, base, None)
    if symbols is None:
        symbols = sorted(r.symbol for r in pair_quotes.select("symbol").distinct().collect())
    if not symbols:
        symbols = []
    distinct_days = days.select(F.col(day_col).alias("d")).where(F.col("d").isNotNull()).distinct()
    wanted = distinct_days.select(
        "d", F.lit(base).alias("base"),
        F.explode(F.array(*[F.lit(s) for s in symbols]) if symbols
                  else F.array().cast("array<string>")).alias("symbol"))
    return _asof(wanted, pair_quotes, strict=False).select(
        F.col("d").alias(day_col), "symbol", "rate_date", "exchange_rate")


def _asof(wanted: DataFrame, pair_quotes: DataFrame, strict: bool) -> DataFrame:
    """``wanted`` has ``base, symbol, d``; match each to the latest quote dated <= d."""
    quote_rows = pair_quotes.select(
        "base", "symbol", F.col("rate_date").alias("d"), F.lit(0).alias("kind"),
        F.col("rate_date").alias("q_date"), F.col("rate").alias("q_rate"))
    day_rows = wanted.select(
        "base", "symbol", "d", F.lit(1).alias("kind"),
        F.lit(None).cast("date").alias("q_date"), F.lit(None).cast("decimal(18,10)").alias("q_rate"))
    # Quote rows sort before day rows of the same date, so a day sees its own quote.
    w = (Window.partitionBy("base", "symbol").orderBy("d", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (quote_rows.unionByName(day_rows)
               .withColumn("rate_date", F.last("q_date", ignorenulls=True).over(w))
               .withColumn("exchange_rate", F.last("q_rate", ignorenulls=True).over(w))
               .where(F.col("kind") == 1))
    if strict:
        message = F.concat(F.lit("no quote on or before "), F.col("d").cast("string"),
                           F.lit(" for "), F.col("base"), F.lit("/"), F.col("symbol"))
        matched = matched.withColumn(
            "exchange_rate",
            F.when(F.col("exchange_rate").isNull(), F.raise_error(message))
             .otherwise(F.col("exchange_rate")))
    return matched.drop("kind", "q_date", "q_rate")


def exact_rates(days: DataFrame, quotes: DataFrame, base: str = "USD", symbol: str = "CAD",
                day_col: str = "order_date") -> DataFrame:
    """For each distinct day, the pair's quote of exactly that day, else null."""
    distinct_days = days.select(F.col(day_col)).where(F.col(day_col).isNotNull()).distinct()
    pair_quotes = quotes_for(quotes, base, symbol).select(
        F.col("rate_date").alias(day_col), F.col("rate").alias("exchange_rate"))
    return distinct_days.join(pair_quotes, day_col, "left")
