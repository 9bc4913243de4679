"""Broadcasting only what is proven small."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.session import scratch_path
from starweave.sources.files import remove_own

#: Row bound under which a lookup table is broadcast. Per-day rate tables hold one row
#: per calendar day and pair (a few thousand rows for a decade), far below it.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    The count is taken on a persisted copy, so the check itself is not paid for twice.
    Above the bound the frame is returned unhinted and the join shuffles as usual.
    """
    df = df.persist()
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


@contextmanager
def stage(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """``written`` for tables that nobody needs after the block, which deletes them, also if it fails."""
    folder = scratch_path(spark, "stages", unique=True)
    try:
        yield lambda df: written(df, f"{folder}/{uuid4().hex}")
    finally:
        remove_own(spark, folder)


def written(df: DataFrame, path: str | None = None, mode: str = "error") -> DataFrame:
    """The rows of ``df`` as a table in the shared folder, whose size Spark knows.

    As one side of a join it is broadcast if small. If not, both sides come straight from a
    shuffle, so adaptive execution can split a key that holds many rows.
    """
    path = path or scratch_path(df.sparkSession, "written", unique=True)
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
