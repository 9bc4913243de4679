"""Order documents from raw JSON text: JSON Lines files and fetched export pages.

Text is parsed once into Spark's variant type; every check (one JSON value, an object,
each schema field of its JSON type, a parseable ``created_at``) and the typed read are
built-in expressions over that variant, so nothing leaves the JVM. Lines that fail a
check are kept with a reason for quarantine instead of being dropped silently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.json import (
    allow_repeated_keys,
    field, is_absent_or_null, is_array, is_integer, is_number, is_object, is_string,
    single_json_value,
)
from starweave.functions.times import order_time
from starweave.schemas import CUSTOMER, LINE_ITEM, ORDER_DOCUMENT

#: Field types of the explicit order-document schema, as used to type parsed JSON.
CUSTOMER_TYPE = CUSTOMER.simpleString()
LINE_TYPE = LINE_ITEM.simpleString()

#: Order lines with fields of any JSON type; a line that is no object becomes null.
RAW_LINES = f"array<struct<{', '.join(f'{name}: variant' for name in LINE_ITEM.names)}>>"

#: Reasons a non-blank line is quarantined, in order of precedence.
REASONS = ("not_json", "not_object", "bad_type", "bad_created_at")


def _opt(v: Column, check) -> Column:
    return is_absent_or_null(v) | check(v)


def fields_well_typed(v: Column, integer: Callable = is_integer, number: Callable = is_number) -> Column:
    """True when every present schema field of a document has its JSON type (or is null).

    ``integer`` and ``number`` say what counts as one.
    """
    def line_ok(x: Column) -> Column:
        return x.isNotNull() & _opt(x["id"], integer) & _opt(x["product_id"], integer) \
            & _opt(x["product_sku"], is_string) & _opt(x["product_name"], is_string) & _opt(x["price"], number)

    customer = field(v, "$.customer")
    customer_ok = is_absent_or_null(customer) | (
        is_object(customer) & _opt(field(customer, "$.id"), integer)
        & _opt(field(customer, "$.name"), is_string) & _opt(field(customer, "$.email"), is_string))
    lines = field(v, "$.line_items")
    lines_ok = is_absent_or_null(lines) | (
        is_array(lines) & F.forall(F.try_variant_get(lines, "$", RAW_LINES), line_ok))
    return (_opt(field(v, "$.id"), integer) & customer_ok
            & _opt(field(v, "$.total_price"), number)
            & _opt(field(v, "$.created_at"), is_string) & lines_ok)


def document_reason(text: Column, parsed: Column | None = None) -> Column:
    """Why a text is not a good order document, or null when it is.

    ``parsed`` may pass the already parsed variant of ``text``.
    """
    v = single_json_value(text) if parsed is None else parsed
    created = F.try_variant_get(v, "$.created_at", "string")
    return (F.when(v.isNull(), F.lit("not_json"))
            .when(~is_object(v), F.lit("not_object"))
            .when(~fields_well_typed(v), F.lit("bad_type"))
            .when(order_time(created).isNull(), F.lit("bad_created_at")))


def typed_document(v: Column) -> list[Column]:
    """The document fields of a variant, typed by the explicit order-document schema.

    Absent fields are null; keys outside the schema are ignored.
    """
    return [F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString()).alias(f.name)
            for f in ORDER_DOCUMENT.fields]


def classify_json_lines(lines: DataFrame, body_col: str = "body") -> DataFrame:
    """Non-blank lines with ``_doc`` (their variant) and ``reason`` (null when good)."""
    allow_repeated_keys(lines.sparkSession)
    text = F.col(body_col)
    non_blank = lines.where(~text.rlike(r"^\s*$"))
    # Parse once. Produced by a generator (the one element of a one-element array), the
    # parsed value stays a column: the optimizer cannot substitute the parse back into
    # every check and filter that reads it, as it would for a projected alias.
    parsed = non_blank.select("*", F.explode(F.array(single_json_value(text))).alias("_doc"))
    return parsed.select("*", document_reason(text, F.col("_doc")).alias("reason"))


def read_json_lines(lines: DataFrame) -> DataFrame:
    """Good order documents of raw JSON Lines (``file_name, line_no, body``)."""
    classified = classify_json_lines(lines)
    return classified.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *typed_document(F.col("_doc")))


def quarantine_json_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not good documents, with their place, text and reason."""
    classified = classify_json_lines(lines)
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "body", "reason")


def usable_pages(fetches: DataFrame) -> DataFrame:
    """Per url, the latest status-200 body that is one complete JSON array; of several, the largest."""
    allow_repeated_keys(fetches.sparkSession)
    v = single_json_value(F.col("body"))
    ok = fetches.where((F.col("status") == 200) & is_array(v))
    return ok.groupBy("url").agg(F.max_by("body", F.struct("fetched_at", "body")).alias("body"))


def classify_page_elements(fetches: DataFrame) -> DataFrame:
    """Elements of each url's usable page, held to the same rules as lines.

    Adds ``_doc`` (the variant), ``body`` (its text) and ``reason`` (null when good).
    """
    elements = usable_pages(fetches).select(
        "url", F.posexplode(F.variant_get(F.parse_json("body"), "$", "array<variant>")).alias("pos", "_doc"))
    return elements.select("url", (F.col("pos") + 1).cast("int").alias("element_no"), "_doc", F.to_json("_doc").alias("body"),
                           document_reason(F.lit(None), F.col("_doc")).alias("reason"))


def documents_from_pages(fetches: DataFrame) -> DataFrame:
    """One row per object element of each url's usable page, in array order."""
    pages = usable_pages(fetches)
    elements = pages.select(
        "url", F.posexplode(F.variant_get(F.parse_json("body"), "$", "array<variant>"))
        .alias("pos", "doc"))
    return elements.where(is_object(F.col("doc"))).select(
        "url", (F.col("pos") + 1).cast("int").alias("element_no"), *typed_document(F.col("doc")))


def pages_without_usable_response(fetches: DataFrame) -> DataFrame:
    """Urls that were fetched but never returned a usable page."""
    return fetches.select("url").distinct().join(usable_pages(fetches), "url", "left_anti")
