"""Hold-out folds and bounded samples, both decided by an id alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(key: str | Column, folds: int = 5) -> Column:
    """Fold 0 to folds-1 of an id: the crc32 of its text. A null id has a null fold."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string").cast("binary")) % folds


def sampled(key: str | Column, rate: float | Column) -> Column:
    """True for about the share `rate` of ids, always the same ones."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < F.lit(1 << 30) * rate
