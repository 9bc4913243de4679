"""Small file-system helpers over Hadoop's FileSystem API (works for any cluster store)."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` was marked finished by :func:`mark_committed`."""
    return path_exists(spark, path.rstrip("/") + "/_COMMITTED")


def mark_committed(spark: SparkSession, path: str) -> None:
    """Record that the write to ``path`` finished (independent of committer settings)."""
    write_text(spark, path.rstrip("/") + "/_COMMITTED", "")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def content_version(spark: SparkSession, paths: list[str]) -> str:
    """A text that changes when a file below ``paths`` is added, removed or written anew.

    Path, length and modification time of every file are hashed in a Spark job, so the number
    of files is no burden for the driver. No content is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    one = F.xxhash64("path", "length", "modificationTime")
    found = files.agg(F.count("*").alias("n"), F.bit_xor(one).alias("all"), F.bit_xor(F.xxhash64(one)).alias("again")).first()
    return f"{found['n']} {found['all']} {found['again']}"


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote itself (stages and scratch outputs only)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file (run summaries, markers), replacing it."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by :func:`write_text`, or None when absent."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
