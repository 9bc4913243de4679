"""Fetching many urls with a log of answers, so that no answer is asked for twice.

Each task writes every answer to a file of its own as soon as it arrives. A task that is
repeated first reads what its earlier attempts left, and a run that is started again asks
only for the urls that the whole log lacks. The log is a folder of JSON Lines files that all
executors reach and whose file system keeps what was flushed, such as a shared mount or HDFS.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.sources.files import list_dirs

ANSWER = "url string, body string, fetched_at timestamp_ntz"


def _opened(folder: str):
    """The file system of a folder and the folder's path there, also for Spark's file:/x form."""
    from pyarrow.fs import FileSystem

    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return FileSystem.from_uri(folder)


def _answered_before(fs, folder: str, part: int) -> set[str]:
    """Urls whose answers earlier attempts of a task logged; a line cut off at the end is none."""
    from pyarrow.fs import FileSelector

    found = set()
    for file in fs.get_file_info(FileSelector(folder, allow_not_found=True)):
        if file.base_name.startswith(f"{part}-"):
            with fs.open_input_stream(file.path) as stream:
                lines = stream.read().split(b"\n")
            found.update(json.loads(line)["url"] for line in lines[:-1])
    return found


class FetchLog:
    """Answers to GET requests, kept below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def answers(self) -> DataFrame:
        """One answer for each logged url, the latest: ``url, body, fetched_at``."""
        runs = [posixpath.join(self.folder, d) for d in list_dirs(self.spark, self.folder)]
        if not runs:
            return self.spark.createDataFrame([], ANSWER)
        logged = self.spark.read.schema(f"{ANSWER}, _broken string").json(runs, mode="PERMISSIVE", columnNameOfCorruptRecord="_broken")
        whole = logged.where(F.col("_broken").isNull() & F.col("url").isNotNull())
        return whole.groupBy("url").agg(F.max_by("body", F.struct("fetched_at", "body")).alias("body"), F.max("fetched_at").alias("fetched_at"))

    def fetch(self, urls: DataFrame, get: Callable[[str], str | None], concurrency: int = 4) -> DataFrame:
        """Ask for every url of ``urls`` that has no logged answer; return those that gave none.

        ``get`` maps a url to the body of its answer, or to None if there is none; it runs on
        the executors, in ``concurrency`` tasks. Null urls are left out. A url without an answer never
        stops the others, and the next call asks for it again.
        """
        wanted = urls.where(F.col("url").isNotNull()).select("url").distinct()
        missing = wanted.join(self.answers().select("url"), "url", "left_anti")
        folder = posixpath.join(self.folder, f"run-{uuid4().hex}")

        def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            task = TaskContext.get()
            fs, here = _opened(folder)
            done = _answered_before(fs, here, task.partitionId())
            fs.create_dir(here)
            with fs.open_output_stream(f"{here}/{task.partitionId()}-{task.taskAttemptId()}.json") as log:
                for batch in batches:
                    silent = []
                    for url in batch.column("url").to_pylist():
                        if url in done:
                            continue
                        body = get(url)
                        if body is None:
                            silent.append(url)
                            continue
                        now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
                        log.write(json.dumps({"url": url, "body": body, "fetched_at": now}).encode() + b"\n")
                        log.flush()
                    yield pa.record_batch([pa.array(silent, pa.string())], ["url"])

        return missing.repartition(concurrency, "url").mapInArrow(asked, "url string").checkpoint()
