"""Named jobs, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder of Parquet tables named as the inputs: ``order_docs`` (order
documents with their delivery ``batch_no``), ``order_json_text`` (raw JSON Lines),
``doc_fetches`` (logged fetches of order export pages), ``rate_quotes`` (daily quotes),
``rate_responses`` (answers of the rate service) and the stored warehouse ``dw_customer``,
``dw_product``, ``dw_exchange_rate``, ``dw_order``, ``dw_order_detail``.

Jobs never write into ``data_dir``. Loads write to a warehouse below the session's
shared folder (``spark.checkpoint.dir``) whose stored rows start as the ``dw_*`` tables
(read in place, not copied). Reports "over the loaded warehouse" first run the whole
load of every order document into such a warehouse; the run is recorded, so later
reports reuse it instead of loading again.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession

from starweave import __version__
from starweave.plans import load as load_plans
from starweave.plans import graphs, history, models, quality, reports, sketches, star
from starweave.session import scratch_path
from starweave.sources.files import content_version
from starweave.sources.tables import read_table, table_path
from starweave.sources.warehouse import Warehouse

#: Run id of the load of all order documents used by the warehouse reports.
FULL_LOAD_RUN = "all-documents"

#: Tables that the recorded load reads, besides the stored warehouse.
LOAD_INPUTS = ("order_docs", "rate_quotes", "dw_customer", "dw_product", "dw_exchange_rate",
               "dw_order", "dw_order_detail")

_LOAD_LOCKS: dict[str, threading.Lock] = {}

#: Layout version of recorded loads; part of their folder name, so a changed layout
#: never reuses a load recorded by an older one.
LOAD_LAYOUT = "3"


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_docs")


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_quotes")


def _digest(*parts: str) -> str:
    return hashlib.sha1("|".join((__version__, LOAD_LAYOUT) + parts).encode()).hexdigest()[:16]


def fresh_warehouse(spark: SparkSession, data_dir: str, purpose: str, key_buckets: int | None = None) -> Warehouse:
    """A new warehouse seeded with the stored ``dw_*`` tables of ``data_dir``."""
    return Warehouse.seeded_from(spark, scratch_path(spark, "warehouses", purpose, unique=True),
                                 data_dir, key_buckets)


def loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse after one load of all order documents of ``data_dir``.

    The load is recorded under a folder named for the files it reads; calling again finds
    the finished run and loads nothing, until a file is added or changes. Calls from
    several threads of one process wait for each other, since one run id has one writer.
    """
    root = scratch_path(spark, "loaded", _digest(content_version(spark, [table_path(data_dir, t) for t in LOAD_INPUTS])))
    with _LOAD_LOCKS.setdefault(root, threading.Lock()):
        wh = Warehouse.seeded_from(spark, root, data_dir)
        load_plans.load_warehouse(spark, _docs(spark, data_dir), wh, FULL_LOAD_RUN,
                                  load_plans.rates_from_quotes(_quotes(spark, data_dir)))
    return wh


def _own_copy(spark: SparkSession, data_dir: str, purpose: str) -> Warehouse:
    """A warehouse whose stored rows start as those of the loaded one, for jobs that rewrite tables."""
    loaded = loaded_warehouse(spark, data_dir)
    seeds = {name: loaded.table(name).locations() for name in load_plans.LOAD_ORDER}
    return Warehouse(spark, scratch_path(spark, "warehouses", purpose, unique=True), seeds)


# --- star-schema builders -------------------------------------------------------------

def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows offered by all order documents."""
    return star.build_dim_customer(_docs(spark, data_dir))


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows offered by all order lines."""
    return star.build_dim_product(_docs(spark, data_dir))


def build_fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order header rows offered by all order documents."""
    return star.build_fact_order(_docs(spark, data_dir))


def build_fact_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order line rows offered by all order documents."""
    return star.build_fact_order_detail(_docs(spark, data_dir))


def build_fact_exchange_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One USD to CAD rate row per order day, from the quote table."""
    return star.build_fact_exchange_rate(_docs(spark, data_dir), _quotes(spark, data_dir))


def order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order days that need a rate."""
    return star.order_days(_docs(spark, data_dir))


# --- warehouse reports ----------------------------------------------------------------

def monthly_revenue_usd_cad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue in USD and CAD per month of the loaded warehouse."""
    wh = loaded_warehouse(spark, data_dir)
    return reports.monthly_revenue(wh.read("fact_order"), wh.read("fact_exchange_rate"))


def daily_revenue_cad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, USD revenue, rate and CAD revenue per order day of the loaded warehouse."""
    wh = loaded_warehouse(spark, data_dir)
    return reports.daily_revenue(wh.read("fact_order"), wh.read("fact_exchange_rate"))


def revenue_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and USD revenue by weekday and hour of the written order time."""
    return reports.revenue_by_weekday_hour(loaded_warehouse(spark, data_dir).read("fact_order"))


def rolling_7day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily USD revenue with a trailing seven-day total, days without orders included."""
    return reports.rolling_7day_revenue(loaded_warehouse(spark, data_dir).read("fact_order"))


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred customers with the most USD revenue."""
    return reports.top_customers_by_revenue(loaded_warehouse(spark, data_dir).read("fact_order"))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred products with the most line revenue."""
    return reports.top_products_by_revenue(
        loaded_warehouse(spark, data_dir).read("fact_order_detail"))


def product_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and line revenue per product and month."""
    return reports.product_monthly_sales(
        loaded_warehouse(spark, data_dir).read("fact_order_detail"))


def average_selling_price_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, lowest and highest selling price per product and month."""
    return reports.average_selling_price_monthly(
        loaded_warehouse(spark, data_dir).read("fact_order_detail"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each price a product sold at, with its first and last date key."""
    return reports.product_price_history(
        loaded_warehouse(spark, data_dir).read("fact_order_detail"))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders have each number of stored lines."""
    wh = loaded_warehouse(spark, data_dir)
    return reports.basket_size_histogram(wh.read("fact_order"), wh.read("fact_order_detail"))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: first and last order, orders, revenue and distinct products."""
    wh = loaded_warehouse(spark, data_dir)
    return reports.customer_lifetime_summary(wh.read("fact_order"), wh.read("fact_order_detail"))


def customer_rfm(spark: SparkSession, data_dir: str, as_of: str = "2023-01-02") -> DataFrame:
    """Recency, frequency and monetary value of every customer as of ``as_of``."""
    return reports.customer_rfm(loaded_warehouse(spark, data_dir).read("fact_order"), as_of)


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of first-time versus returning customers."""
    return reports.new_vs_returning_revenue(loaded_warehouse(spark, data_dir).read("fact_order"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly first-order cohorts and their activity in later months."""
    return reports.customer_cohort_retention(loaded_warehouse(spark, data_dir).read("fact_order"))


def orphan_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows pointing at a missing customer, product, order or rate."""
    wh = loaded_warehouse(spark, data_dir)
    return reports.orphan_fact_rows(wh.read("dim_customer"), wh.read("dim_product"),
                                    wh.read("fact_exchange_rate"), wh.read("fact_order"),
                                    wh.read("fact_order_detail"))


def order_totals_in_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored order total converted into each quoted currency at its day's rate."""
    from starweave.functions.times import date_from_key
    from starweave.operators.asof import asof_rates_all_symbols
    from starweave.operators.sizing import bounded_broadcast
    from pyspark.sql import functions as F

    fact_order = loaded_warehouse(spark, data_dir).read("fact_order")
    days = fact_order.select(date_from_key(F.col("date_key")).alias("order_date"))
    day_rates = asof_rates_all_symbols(days, _quotes(spark, data_dir))
    return reports.order_totals_in_currencies(fact_order, bounded_broadcast(day_rates))


# --- documents, offered rows and what a load would do ---------------------------------

def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order document with parsed time, date key and currency key."""
    from starweave.operators.reshape import flatten_orders as flatten
    return flatten(_docs(spark, data_dir))


def explode_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line with its order's id, total, time and keys."""
    from starweave.operators.reshape import explode_line_items as explode
    return explode(_docs(spark, data_dir))


def parse_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order-time text with its wall-clock time, day and date key."""
    return quality.parse_order_times(_docs(spark, data_dir))


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two rows of each offered star-schema table in load-key order."""
    docs, quotes = _docs(spark, data_dir), _quotes(spark, data_dir)
    return quality.preview_tables({
        "dim_customer": (star.build_dim_customer(docs), "customer_id"),
        "dim_product": (star.build_dim_product(docs), "product_id"),
        "fact_exchange_rate": (star.build_fact_exchange_rate(docs, quotes), "date_key"),
        "fact_order": (star.build_fact_order(docs), "order_id"),
        "fact_order_detail": (star.build_fact_order_detail(docs), "order_id"),
    })


def rate_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate-service request url of every distinct order day."""
    from pyspark.sql import functions as F
    from starweave.functions.rates import rate_request_url
    days = star.order_days(_docs(spark, data_dir), strict=False).select("order_date").distinct()
    return days.select("order_date", rate_request_url(F.col("order_date")).alias("request_url"))


def rates_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day, the latest USD to CAD quote on or before it, with the quote's date."""
    from starweave.operators.asof import asof_rates
    return asof_rates(star.order_days(_docs(spark, data_dir)), _quotes(spark, data_dir))


def rates_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day, the USD to CAD quote of exactly that day, or null."""
    from starweave.operators.asof import exact_rates
    return exact_rates(star.order_days(_docs(spark, data_dir), strict=False), _quotes(spark, data_dir))


def weekend_rate_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order days without their own quote, with the earlier quote they borrow."""
    return quality.weekend_rate_carry(_docs(spark, data_dir), _quotes(spark, data_dir))


def late_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents delivered two or more weekly batches after their order week."""
    return quality.late_documents(_docs(spark, data_dir))


def utc_day_shift_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose written day differs from their day in UTC."""
    return quality.utc_day_shift_orders(_docs(spark, data_dir))


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, documents without lines, split into absent and empty lists."""
    return quality.orders_without_lines(_docs(spark, data_dir))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct document's total against the sum of its line prices."""
    return quality.order_total_reconciliation(_docs(spark, data_dir))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders delivered more than once, with copies, versions and batches."""
    return quality.duplicate_documents(_docs(spark, data_dir))


def sku_shared_by_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs that several product ids carry."""
    return quality.sku_shared_by_products(_docs(spark, data_dir))


def customer_email_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with several email texts, before and after normalizing."""
    return quality.customer_email_versions(_docs(spark, data_dir))


def product_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name a product carried, with first and last sighting."""
    return quality.product_name_history(_docs(spark, data_dir))


def validate_order_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and lines breaking each input rule."""
    return quality.validate_order_batch(_docs(spark, data_dir))


def ignored_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offered customer versions the load ignores because the id is stored."""
    return quality.ignored_customer_changes(_docs(spark, data_dir),
                                            read_table(spark, data_dir, "dw_customer"))


def ignored_product_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offered product versions the load ignores because the id is stored."""
    return quality.ignored_product_renames(_docs(spark, data_dir),
                                           read_table(spark, data_dir, "dw_product"))


def order_versions_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids offered in several versions and whether all would be stored."""
    return quality.order_versions_in_batch(_docs(spark, data_dir),
                                           read_table(spark, data_dir, "dw_order"))


def lost_detail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """New lines dropped because their (order, product) pair is already stored."""
    return quality.lost_detail_lines(_docs(spark, data_dir),
                                     read_table(spark, data_dir, "dw_order_detail"))


def rate_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rates that differ from what the quote feed now gives."""
    return quality.rate_revision_report(read_table(spark, data_dir, "dw_exchange_rate"),
                                        _quotes(spark, data_dir))


def rate_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays on which the quote feed has no rate for a pair."""
    return quality.rate_feed_gaps(_quotes(spark, data_dir))


# --- loads ------------------------------------------------------------------------------

def _load_one(spark: SparkSession, data_dir: str, table: str, **kw) -> DataFrame:
    # Tables built from order times fail while staging (before any append) on a bad
    # created_at; customers and products do not depend on it.
    wh = fresh_warehouse(spark, data_dir, f"load-{table}")
    docs = _docs(spark, data_dir)
    return load_plans.load_one_table(
        spark, docs, wh, "load", table,
        rate_lookup=load_plans.rates_from_quotes(_quotes(spark, data_dir)), **kw)


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append offered customers whose id the dimension lacks; return the appended rows."""
    return _load_one(spark, data_dir, "dim_customer")


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append offered products whose id the dimension lacks; return the appended rows."""
    return _load_one(spark, data_dir, "dim_product")


def load_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rates for order days the rate fact lacks; return the appended rows."""
    return _load_one(spark, data_dir, "fact_exchange_rate")


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append offered orders whose id the fact lacks; return the appended rows."""
    return _load_one(spark, data_dir, "fact_order")


_DETAIL_OUT = ["order_detail_id", "product_order_id", "order_id", "product_id", "sale_price",
               "date_key", "currency_key"]


def load_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append lines whose (order, product) pair is not stored, with new detail ids."""
    return _load_one(spark, data_dir, "fact_order_detail").select(*_DETAIL_OUT)


def load_order_details_by_line_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append lines whose own line id is not stored, with new detail ids."""
    return _load_one(spark, data_dir, "fact_order_detail",
                     detail_keys=("product_order_id",)).select(*_DETAIL_OUT)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole run over all documents; rows offered and inserted per table."""
    wh = fresh_warehouse(spark, data_dir, "load-warehouse")
    return load_plans.load_warehouse(spark, _docs(spark, data_dir), wh, "load",
                                     load_plans.rates_from_quotes(_quotes(spark, data_dir)))


def load_warehouse_with_key_buckets(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """The whole run into a warehouse that keeps its load keys in buckets, so only offered keys are shuffled."""
    wh = fresh_warehouse(spark, data_dir, "load-key-buckets", key_buckets=buckets)
    return load_plans.load_warehouse(spark, _docs(spark, data_dir), wh, "load",
                                     load_plans.rates_from_quotes(_quotes(spark, data_dir)))


def reload_same_batch_noop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents twice; the second run appends only rows with null keys."""
    from pyspark.sql import functions as F
    wh = fresh_warehouse(spark, data_dir, "reload")
    docs, rates = _docs(spark, data_dir), load_plans.rates_from_quotes(_quotes(spark, data_dir))
    load_plans.load_warehouse(spark, docs, wh, "first", rates)
    second = load_plans.load_warehouse(spark, docs, wh, "second", rates)
    return second.select("table_name", F.col("inserted").alias("second_inserted"))


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run right after the rate fact is appended, rerun it, report the final rows."""
    wh = fresh_warehouse(spark, data_dir, "resume")
    docs, rates = _docs(spark, data_dir), load_plans.rates_from_quotes(_quotes(spark, data_dir))
    try:
        load_plans.load_warehouse(spark, docs, wh, "resumed", rates, stop_after="fact_exchange_rate")
    except load_plans.LoadStopped:
        pass
    load_plans.load_warehouse(spark, docs, wh, "resumed", rates)
    counts = [(name, wh.read(name).count()) for name in load_plans.LOAD_ORDER]
    return spark.createDataFrame(counts, "table_name string, final_rows bigint")


def load_batches_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery batch in ascending order; rows each batch's run appended."""
    wh = fresh_warehouse(spark, data_dir, "replay")
    return load_plans.replay_batches(spark, _docs(spark, data_dir), wh, "replay",
                                     load_plans.rates_from_quotes(_quotes(spark, data_dir)))


def replay_batches_from_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery batch in ascending order with the rate service's answers.

    Each new order day is asked for once, whatever number of batches hold it.
    """
    from starweave.sources.rate_service import rates_from_responses
    wh = fresh_warehouse(spark, data_dir, "replay-from-service")
    return load_plans.replay_batches(spark, _docs(spark, data_dir), wh, "replay",
                                     rates_from_responses(read_table(spark, data_dir, "rate_responses")))


def load_warehouse_with_unique_keys(spark: SparkSession, data_dir: str, on_conflict: str = "refuse",
                                    null_keys: str = "refuse") -> DataFrame:
    """The whole run into tables that enforce their keys; rows appended and refused per table."""
    wh = fresh_warehouse(spark, data_dir, "load-unique-keys")
    return load_plans.load_with_unique_keys(
        spark, _docs(spark, data_dir), wh, "load", load_plans.rates_from_quotes(_quotes(spark, data_dir)), on_conflict, null_keys)


def load_warehouse_from_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run from raw JSON Lines and fetched pages; rows offered and inserted per table.

    Bad lines, bad page elements and urls without a usable page are written as tables beside
    the warehouse and never stop the run.
    """
    from starweave.plans.feeds import split_feeds
    wh = fresh_warehouse(spark, data_dir, "load-raw-feeds")
    docs = split_feeds(spark, read_table(spark, data_dir, "order_json_text"), read_table(spark, data_dir, "doc_fetches"),
                       f"{wh.root}/_feeds")
    return load_plans.load_warehouse(spark, docs, wh, "load", load_plans.rates_from_quotes(_quotes(spark, data_dir)))


def sync_orders_to_latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored order lines after headers and lines were replaced by each order's latest delivery."""
    from starweave.plans.sync import sync_orders
    wh = fresh_warehouse(spark, data_dir, "sync")
    sync_orders(_docs(spark, data_dir), wh, "sync")
    return wh.read("fact_order_detail").select("order_detail_id", "product_order_id", "order_id", "product_id",
                                               "sale_price", "date_key", "currency_key")


def order_line_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored order line with its customer, product and price in CAD, written as a table."""
    from starweave.plans.mart import order_line_mart as mart
    wh = loaded_warehouse(spark, data_dir)
    return _rewrite(spark, mart(*(wh.read(name) for name in load_plans.LOAD_ORDER)), "order_line_mart")


# --- rate service ------------------------------------------------------------------------

def extract_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CAD rate and quote date read out of every rate-service response."""
    from pyspark.sql import functions as F
    from starweave.functions.rates import extract_rate, quote_date
    responses = read_table(spark, data_dir, "rate_responses")
    return responses.select("request_url", "attempt", "status",
                            extract_rate(F.col("body")).alias("rate"),
                            quote_date(F.col("body")).alias("quote_date"))


def rates_from_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD to CAD rate of each order day from the rate service's recorded answers."""
    from starweave.sources.rate_service import rates_from_responses
    days = star.order_days(_docs(spark, data_dir), strict=False)
    lookup = rates_from_responses(read_table(spark, data_dir, "rate_responses"))
    # Stage the answers so later actions on the result never ask the service again.
    rates = lookup(days).checkpoint(eager=True)
    return days.join(rates, "order_date").select("date_key", "currency_key", "order_date",
                                                 "exchange_rate")


def load_warehouse_from_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run with rates from the rate service's answers for new days only."""
    from starweave.sources.rate_service import rates_from_responses
    wh = fresh_warehouse(spark, data_dir, "load-from-service")
    return load_plans.load_warehouse(
        spark, _docs(spark, data_dir), wh, "load",
        rates_from_responses(read_table(spark, data_dir, "rate_responses")))


# --- histories and merges ------------------------------------------------------------------

def upsert_customers_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension rewritten with each id's latest delivered name and email."""
    merged = history.upsert_customers_latest(_docs(spark, data_dir),
                                             read_table(spark, data_dir, "dw_customer"))
    return _replace_stored(spark, data_dir, merged, "dim_customer")


def upsert_products_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension rewritten with each id's latest delivered SKU and name."""
    merged = history.upsert_products_latest(_docs(spark, data_dir),
                                            read_table(spark, data_dir, "dw_product"))
    return _replace_stored(spark, data_dir, merged, "dim_product")


def upsert_orders_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact rewritten with each order's latest delivered header."""
    merged = history.upsert_orders_latest(_docs(spark, data_dir),
                                          read_table(spark, data_dir, "dw_order"))
    return _replace_stored(spark, data_dir, merged, "fact_order")


def customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity-dated history of each customer's name and email, written as a table."""
    return _rewrite(spark, history.customer_history_scd2(_docs(spark, data_dir)),
                    "customer_history")


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's orders numbered in time with days since the previous one."""
    return history.customer_order_sequence(loaded_warehouse(spark, data_dir).read("fact_order"))


def _replace_stored(spark: SparkSession, data_dir: str, rows: DataFrame, table: str) -> DataFrame:
    """Make ``rows`` the content of a warehouse table and return what the warehouse then holds."""
    wh = fresh_warehouse(spark, data_dir, f"upsert-{table}")
    wh.table(table).replace(rows, "upsert")
    return wh.read(table).select(*rows.columns)


def _rewrite(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as a new version of table ``name`` and return what was written."""
    from starweave.sources.snapshots import write_snapshot
    root = scratch_path(spark, "rewritten", unique=True)
    return write_snapshot(spark, rows, root, name)


# --- raw JSON ---------------------------------------------------------------------------

def ingest_order_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good order documents of the raw JSON Lines files."""
    from starweave.sources.json_documents import read_json_lines
    return read_json_lines(read_table(spark, data_dir, "order_json_text"))


def quarantine_order_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON lines that cannot be read, with place and reason."""
    from starweave.sources.json_documents import quarantine_json_lines
    return quarantine_json_lines(read_table(spark, data_dir, "order_json_text"))


def ingest_fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order documents from each url's latest complete export page."""
    from starweave.sources.json_documents import documents_from_pages
    return documents_from_pages(read_table(spark, data_dir, "doc_fetches"))


def backfill_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append missing rates for order days already stored; return the appended rows."""
    wh = fresh_warehouse(spark, data_dir, "backfill")
    return load_plans.backfill_exchange_rates(
        spark, wh, "backfill", load_plans.rates_from_quotes(_quotes(spark, data_dir)))


def export_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loaded fact tables month-partitioned; rows written per table and month."""
    from starweave.plans.export import export_facts
    wh = loaded_warehouse(spark, data_dir)
    return export_facts(spark, wh, scratch_path(spark, "exports", _digest(data_dir.rstrip("/"))))


# --- graphs and sketches ----------------------------------------------------------------

def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids linked through shared emails, grouped into one person."""
    return graphs.customer_identity_resolution(_docs(spark, data_dir),
                                               read_table(spark, data_dir, "dw_customer"))


def frequent_product_pairs(spark: SparkSession, data_dir: str, min_support: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_support`` orders."""
    return graphs.frequent_product_pairs(
        loaded_warehouse(spark, data_dir).read("fact_order_detail"), min_support)


def product_copurchase_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of products bought together, from the stored order lines."""
    return graphs.product_copurchase_communities(
        loaded_warehouse(spark, data_dir).read("fact_order_detail"))


def approx_distinct_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per month from mergeable sketches."""
    return sketches.approx_distinct_customers_monthly(
        loaded_warehouse(spark, data_dir).read("fact_order"))


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per month."""
    return sketches.approx_order_total_quantiles(loaded_warehouse(spark, data_dir).read("fact_order"))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products with the most order lines."""
    return sketches.approx_top_products(loaded_warehouse(spark, data_dir).read("fact_order_detail"))


# --- models --------------------------------------------------------------------------------

def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers clustered into segments by recency, frequency and spend."""
    return models.customer_segments(loaded_warehouse(spark, data_dir).read("fact_order"))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily USD and CAD revenue forecast for the next four weeks."""
    wh = loaded_warehouse(spark, data_dir)
    return models.revenue_forecast(wh.read("fact_order"), wh.read("fact_exchange_rate"))


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each order is relative to its customer's other orders."""
    wh = loaded_warehouse(spark, data_dir)
    return models.order_anomaly_scores(wh.read("fact_order"), wh.read("fact_order_detail"))


def repurchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each customer orders again within 90 days."""
    return models.repurchase_propensity(loaded_warehouse(spark, data_dir).read("fact_order"))


def pages_without_usable_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched export urls that never returned a complete JSON array with status 200."""
    from starweave.sources.json_documents import pages_without_usable_response as unusable
    return unusable(read_table(spark, data_dir, "doc_fetches"))


def warehouse_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load keys stored more than once and null-key rows, per table of the loaded warehouse."""
    from starweave.schemas import WAREHOUSE_TABLES
    wh = loaded_warehouse(spark, data_dir)
    return quality.warehouse_key_conflicts(
        {name: (wh.read(name), keys) for name, (_, keys) in WAREHOUSE_TABLES.items()})


def inventory_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the raw order lines with its JSON types, and whether loads read it."""
    from starweave.plans.inventory import inventory_fields
    return inventory_fields(read_table(spark, data_dir, "order_json_text"))


def repair_quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders recovered from quarantined lines and loaded into a warehouse of their own run."""
    from starweave.plans.repair import load_recovered
    return load_recovered(read_table(spark, data_dir, "order_json_text"), fresh_warehouse(spark, data_dir, "repair"), "repair",
                          load_plans.rates_from_quotes(_quotes(spark, data_dir)))


def monthly_revenue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's orders and revenue changed from one delivery batch to the next."""
    return history.monthly_revenue_revisions(_docs(spark, data_dir))


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per person after the customer ids of one person were merged."""
    from starweave.plans.customers import merge_customers
    return merge_customers(customer_identity_resolution(spark, data_dir), _own_copy(spark, data_dir, "merged-customers"), "merge")


def anonymize_inactive_customers(spark: SparkSession, data_dir: str, as_of: str = "2023-01-02", months: int = 24) -> DataFrame:
    """The customer dimension after names and emails of long inactive customers were removed."""
    from starweave.plans.customers import anonymize_customers
    wh = _own_copy(spark, data_dir, "anonymized")
    return anonymize_customers(_docs(spark, data_dir), wh, "anonymize", as_of, months)


def withdraw_batch(spark: SparkSession, data_dir: str, batch_no: int = 190) -> DataFrame:
    """Rows that left and entered each table when one delivery batch was taken out of the warehouse."""
    from starweave.plans.withdraw import withdraw
    wh, docs, rates = fresh_warehouse(spark, data_dir, "withdraw"), _docs(spark, data_dir), load_plans.rates_from_quotes(_quotes(spark, data_dir))
    load_plans.replay_batches(spark, docs, wh, "replay", rates)
    return withdraw(spark, docs, wh, "replay", batch_no, rates)
