"""Splitting raw order feeds into documents to load and input to set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.sources.json_documents import (
    classify_json_lines, classify_page_elements, pages_without_usable_response, typed_document,
)
from starweave.sources.snapshots import write_snapshot


def split_feeds(spark: SparkSession, lines: DataFrame, fetches: DataFrame, root: str) -> DataFrame:
    """The good documents of raw JSON Lines and of fetched pages, as one written table.

    Below ``root`` it also writes ``bad_lines`` and ``bad_elements``, with place, text and
    reason, and ``unusable_urls``, which never returned a complete page.
    """
    of_lines, of_pages = classify_json_lines(lines), classify_page_elements(fetches)
    bad = F.col("reason").isNotNull()
    write_snapshot(spark, of_lines.where(bad).select("file_name", "line_no", "body", "reason"), root, "bad_lines")
    write_snapshot(spark, of_pages.where(bad).select("url", "element_no", "body", "reason"), root, "bad_elements")
    write_snapshot(spark, pages_without_usable_response(fetches), root, "unusable_urls")
    good = [rows.where(~bad).select(*typed_document(F.col("_doc"))) for rows in (of_lines, of_pages)]
    return write_snapshot(spark, good[0].unionByName(good[1]), root, "documents")
