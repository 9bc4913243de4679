"""Key matching and key generation for insert-only loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Column that :func:`marked_rows` adds: whether the row's key is new.
NEW = "_new"

#: Column that :func:`place_rows` adds: the row's partition in the high bits, its place below.
PLACE = "_place"


def all_not_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def anti_join(batch: DataFrame, existing: DataFrame, keys) -> DataFrame:
    """Rows of ``batch`` whose key equals no key of ``existing``.

    A null in any key column never matches, so such rows always pass. This is the
    outer-join-then-null-test of a classic insert, written as the ``left_anti`` join
    Catalyst plans directly (and which, unlike ``NOT IN``, does not return nothing once
    the target holds a null key).
    """
    keys = list(keys)
    return batch.join(existing.select(*keys), keys, "left_anti")


def new_rows(offered: DataFrame, stored: DataFrame, keys, batch_col: str | None = None) -> DataFrame:
    """The offered rows that an insert-only load appends.

    A row is new when its key is not stored or holds a null. With ``batch_col`` the rows
    span several delivery batches loaded one after the other: a key is then new only in the
    first batch that offers it, since from then on it is stored.

    Stored keys are first cut down to the offered ones. ``offered`` should be a written
    table, whose size Spark knows: a small batch is then broadcast, and the stored keys are
    scanned where they lie instead of being shuffled. Rows with null keys skip the joins.
    """
    keys = list(keys)
    keyed = offered.where(all_not_null(keys))
    hits = stored.select(*keys).join(keyed.select(*keys), keys, "left_semi")
    new = anti_join(keyed, hits, keys)
    if batch_col is not None:
        firsts = new.groupBy(*keys).agg(F.min(batch_col).alias("_first_batch"))
        new = new.join(firsts, keys).where(F.col(batch_col).eqNullSafe(F.col("_first_batch")))
    return new.select(*offered.columns).unionByName(offered.where(~all_not_null(keys)))


def marked_rows(offered: DataFrame, stored: DataFrame, keys, batch_col: str | None = None,
                unpack: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """The distinct offered rows, with ``NEW`` true for those that :func:`new_rows` finds, with a single shuffle.

    Offered rows and stored keys are shuffled together by the first key, and all that has to be
    known of a key is then found where its rows lie. This suits tables of which few rows share
    the first key. Columns of ``offered`` may be arrays that ``unpack`` explodes, the same for
    stored keys and offered rows, so that rows are shuffled before they multiply.
    """
    first, *others = keys
    arrays = {f.name for f in offered.schema.fields if isinstance(f.dataType, T.ArrayType)}

    def stored_column(field: T.StructField) -> Column:
        value = F.col(field.name) if field.name in keys else F.lit(None)
        return (F.array(value) if field.name in arrays else value).cast(field.dataType).alias(field.name)

    known = stored.where(all_not_null(keys)).select(*[stored_column(f) for f in offered.schema.fields], F.lit(True).alias("_stored"))
    # Rows without the first key are no versions of each other and needn't meet in one task.
    spread = F.when(F.col(first).isNull(), F.xxhash64(*[c for c in offered.columns if c not in arrays]))
    rows = unpack(offered.withColumn("_stored", F.lit(False)).unionByName(known)
                  .withColumn("_spread", spread).repartition(first, "_spread"))
    key = Window.partitionBy(first, "_spread", *others)
    is_new = ~F.max("_stored").over(key)
    if batch_col is not None:
        is_new = is_new & F.col(batch_col).eqNullSafe(F.min(batch_col).over(key))
    rows = rows.withColumn(NEW, is_new).where(~F.col("_stored"))
    return rows.select(*offered.columns, (~all_not_null(keys) | F.col(NEW)).alias(NEW), "_spread").distinct().drop("_spread")


def first_new_rows(offered: DataFrame, stored: DataFrame, keys, batch_col: str,
                   unpack: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """The distinct rows that :func:`new_rows` finds for several batches, by :func:`marked_rows`."""
    return marked_rows(offered, stored, keys, batch_col, unpack).where(NEW).drop(NEW)


def place_rows(rows: DataFrame, order_by: tuple[str, ...] = ()) -> DataFrame:
    """Add each row's place for :func:`assign_surrogate_keys`; ``order_by`` sorts the rows of each partition."""
    if order_by:
        rows = rows.sortWithinPartitions(*order_by)
    return rows.withColumn(PLACE, F.monotonically_increasing_id())


def assign_surrogate_keys(placed: DataFrame, column: str, start: int, order_by: tuple[str, ...] = ()) -> DataFrame:
    """Give every row a distinct ``column`` value: ``start``, ``start + 1``, ... by place.

    ``placed`` must be a written result of :func:`place_rows`. Places are stored with the
    rows, so however later scans are split, the numbers stay complete and distinct. With the
    ``order_by`` of the places, numbers rise with these columns over all partitions, and no
    row has to move for it. Only row counts, one per partition that wrote and value of
    ``order_by``, pass a single-task window.
    """
    group = F.struct(*order_by, F.shiftright(PLACE, 33).alias("_part"))
    counts = placed.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_n"), F.min(PLACE).alias("_first"))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    # The rows of a group have places in a row, so one offset turns them into numbers.
    offsets = counts.select("_group", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    grouped = placed.withColumn("_of", group)
    return (grouped.join(F.broadcast(offsets), F.col("_of").eqNullSafe(F.col("_group")))
            .withColumn(column, (F.lit(int(start)) + F.col("_offset") + F.col(PLACE)).cast("long"))
            .drop("_of", "_group", "_offset", PLACE))
