"""Recovering orders from quarantined lines whose fault is only one of form.

Some senders wrap their orders in an array, write numbers as strings or dates their own way.
Such lines hold all that a good document holds, so they can be read after all. A line is
recovered as a whole or not at all; text that was cut off or followed by more never is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.json import is_array, is_object, reads_as_integer, reads_as_number
from starweave.functions.times import date_key, order_time
from starweave.plans.load import load_warehouse
from starweave.schemas import ORDER_DOCUMENT
from starweave.sources.json_documents import classify_json_lines, fields_well_typed, typed_document
from starweave.sources.snapshots import write_snapshot
from starweave.sources.warehouse import Warehouse

#: Ways to write a date, besides ISO-8601, that are known to occur.
DATE_FORMATS = ("MM/dd/yyyy",)


def recovered_documents(lines: DataFrame, formats: tuple[str, ...] = DATE_FORMATS) -> DataFrame:
    """Documents of the bad lines of raw JSON Lines that become good once their form is mended.

    Three repairs apply, alone or together: an array of objects stands for its elements, a
    string that is a JSON number stands for the number, and ``created_at`` may have any of
    ``formats``. Returns file_name, line_no, element_no (place in the array, or 1), reason (of
    the quarantine) and the document's fields, with ``created_at`` as ISO-8601 text.
    """
    def good(v: F.Column) -> F.Column:
        known = order_time(F.try_variant_get(v, "$.created_at", "string"), formats).isNotNull()
        return is_object(v) & fields_well_typed(v, reads_as_integer, reads_as_number) & known

    bad = classify_json_lines(lines).where("reason is not null and _doc is not null")
    parts = F.when(is_array(F.col("_doc")), F.try_variant_get("_doc", "$", "array<variant>")).otherwise(F.array("_doc"))
    whole = bad.select("file_name", "line_no", "reason", parts.alias("parts")).where((F.size("parts") > 0) & F.forall("parts", good))
    each = whole.select("file_name", "line_no", "reason", F.posexplode("parts").alias("place", "_doc"))
    documents = each.select("file_name", "line_no", (F.col("place") + 1).alias("element_no"), "reason", *typed_document(F.col("_doc")))
    written = F.when(order_time(F.col("created_at")).isNotNull(), F.col("created_at")).otherwise(order_time(F.col("created_at"), formats).cast("string"))
    return documents.withColumn("created_at", written)


def load_recovered(lines: DataFrame, wh: Warehouse, run_id: str, rate_lookup: Callable[[DataFrame], DataFrame],
                   formats: tuple[str, ...] = DATE_FORMATS) -> DataFrame:
    """Load what can be recovered from the bad lines and keep the others in quarantine.

    Beside the warehouse's tables it writes ``_repairs/recovered`` and ``_repairs/quarantine``
    (file_name, line_no, body and reason). Returns a row for each recovered document.
    """
    spark, root = lines.sparkSession, f"{wh.root}/_repairs"
    found = write_snapshot(spark, recovered_documents(lines, formats), root, "recovered")
    bad = classify_json_lines(lines).where("reason is not null").select("file_name", "line_no", "body", "reason")
    write_snapshot(spark, bad.join(found.select("file_name", "line_no").distinct(), ["file_name", "line_no"], "left_anti"), root, "quarantine")
    load_warehouse(spark, found.select(*ORDER_DOCUMENT.names), wh, run_id, rate_lookup)
    at = order_time(F.col("created_at"))
    return found.select(
        "file_name", "line_no", "element_no", "reason", F.col("id").alias("order_id"), F.col("customer.id").alias("customer_id"), "total_price",
        at.alias("order_datetime"), date_key(at).alias("date_key"), F.coalesce(F.array_size("line_items"), F.lit(0)).alias("lines"))
