"""Replacing a whole table (or a whole export) so readers never see half of it.

A table root holds immutable version folders named by the time they were begun. A rewrite
writes a new version completely and then marks it finished, which is one file creation; the
current version is the newest finished one. A reader resolves it once and reads one complete
version, and there is no moment without one.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from starweave.sources.files import committed, list_dirs, mark_committed


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the current version of table ``name`` under ``root``, or None."""
    table_root = posixpath.join(root, name)
    for version in reversed(list_dirs(spark, table_root)):
        path = posixpath.join(table_root, version)
        if version.startswith("v-") and committed(spark, path):
            return path
    return None


def write_snapshot(spark: SparkSession, rows: DataFrame, root: str, name: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``rows`` as the new current version of ``name`` and return it read back."""
    path = posixpath.join(root, name, f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    writer = rows.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    mark_committed(spark, path)
    return spark.read.parquet(path) if partition_by else spark.read.schema(rows.schema).parquet(path)
