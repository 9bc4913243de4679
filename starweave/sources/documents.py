"""Reading order documents from JSON files and from export pages fetched over HTTP."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.schemas import ORDER_DOCUMENT
from starweave.session import scratch_path
from starweave.sources.fetch_log import FetchLog
from starweave.sources.json_documents import documents_from_pages


def read_documents(spark: SparkSession, paths: str | list[str], multi_line: bool = False,
                   schema: T.StructType = ORDER_DOCUMENT, validate: bool = True) -> DataFrame:
    """Order documents from JSON files, read with an explicit schema.

    ``multi_line`` reads files that each hold one JSON array (or pretty-printed objects);
    otherwise files are JSON Lines, which split across tasks and suit large inputs.
    Malformed records fail the read (``FAILFAST``). Spark checks only the columns a
    query reads, so with ``validate`` every column is materialised once up front (the
    result stays persisted for the jobs that follow).
    """
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if multi_line:
        reader = reader.option("multiLine", "true")
    docs = reader.json(paths)
    if validate:
        docs = docs.persist()
        docs.write.format("noop").mode("overwrite").save()
    return docs


def fetch_documents(urls: DataFrame, fetch: Callable[[str], str | None],
                    concurrency: int = 4, log: FetchLog | None = None) -> DataFrame:
    """Fetch export pages (``url`` column) on the executors and read their documents.

    ``fetch`` maps a url to a response body (it must be picklable); ``concurrency``
    partitions bound the simultaneous requests. Each url is fetched once; bodies that are
    not a complete JSON array give no documents. Answers are kept in ``log``: with the log of
    a run that was stopped, only the pages that it lacks are fetched.
    """
    log = log or FetchLog(urls.sparkSession, scratch_path(urls.sparkSession, "fetched", unique=True))
    log.fetch(urls, fetch, concurrency)
    pages = log.answers().join(urls.select("url").distinct(), "url", "left_semi")
    return documents_from_pages(pages.withColumn("status", F.lit(200)))
