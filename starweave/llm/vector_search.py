"""Exact search for the vectors with the greatest inner products, as a Voronoi join.

Vectors are grouped by their nearest pivot. One more coordinate gives all candidates the
same length, after which the greatest inner product is the smallest distance. Summaries of
the groups (radius, and distances of the members nearest to the pivot) bound how far the
k-th neighbour of any query of a group can be. A candidate is sent only to the groups of
queries for which the triangle inequality leaves it within that bound, and each group is
solved by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Fewest and most pivots, and so groups; in between their number grows with the root of the
#: table, as more groups bound the search more closely.
PIVOTS = 16, 1024

#: Queries that one task holds, and candidates of a group that one task reads.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 50_000


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of little-endian 64-bit integers, shorter ones filled with zeros."""
    rows = [np.frombuffer(v.as_buffer(), dtype="<i8") for v in column]
    width = max(map(len, rows), default=0)
    if all(len(r) == width for r in rows):
        return np.array(rows, dtype=np.float64).reshape(len(rows), width)
    return np.array([np.pad(r, (0, width - len(r))) for r in rows], dtype=np.float64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of a and b; exact below 2**53."""
    width = min(a.shape[1], b.shape[1])
    return a[:, :width] @ b[:, :width].T


def _distances(a: np.ndarray, pivots: np.ndarray, longest: float, lifted: bool) -> np.ndarray:
    """Distances to lifted pivots; rows of a are lifted to equal length, or get a 0."""
    own, other = (a * a).sum(axis=1), (pivots * pivots).sum(axis=1)
    up = np.sqrt(np.maximum(longest - own, 0)) if lifted else np.zeros(len(a))
    top = np.sqrt(np.maximum(longest - other, 0))
    square = own[:, None] + other[None, :] - 2 * _products(a, pivots) + (up[:, None] - top[None, :]) ** 2
    return np.sqrt(np.maximum(square, 0))


def _best(query: np.ndarray, vector: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best candidates, ties to the smaller id."""
    order = np.lexsort((vector, -score, query))
    begins = np.flatnonzero(np.diff(query[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    return order[rank < k]


def top_products(vectors: DataFrame, *, scale: int = 64, k: int = 20, every: int = 20) -> DataFrame:
    """For each vec_id divisible by `every`, the k vectors with the greatest inner products.

    vectors: vec_id and embedding, whose components x become floor(scale * x). Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. A query never
    finds rows with its own id. Rows whose id is null or whose vector is null or has a null
    or non-finite component take no part; of several vectors with one id only one does.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    good = ~F.exists("embedding", lambda x: x.isNull() | x.isNaN() | (F.abs(x) == float("inf")))

    @F.arrow_udf("binary")
    def packed(lists: pa.Array) -> pa.Array:
        flat, offsets = lists.flatten().to_numpy(zero_copy_only=False).astype("<i8"), np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
        return pa.array([flat[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())

    data = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & good).select("vec_id", packed(whole).alias("v"), F.aggregate(whole, F.lit(0.0), lambda s, x: s + x * x).alias("square"))
    data = data.groupBy("vec_id").agg(F.min(F.struct("v", "square")).alias("one")).select("vec_id", "one.*").checkpoint()
    number = min(max(PIVOTS[0], isqrt(data.count()) // 16), PIVOTS[1])
    pivots = _matrix(pa.array([r["v"] for r in data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(number).select("v").collect()], pa.binary()))
    longest = data.agg(F.coalesce(F.max("square"), F.lit(0.0))).first()[0]

    @F.arrow_udf("struct<cell:int,far:double,query_cell:int,query_far:double>")
    def placed(v: pa.Array) -> pa.Array:
        x = _matrix(v)
        columns = []
        for lifted in (True, False):
            far = _distances(x, pivots, longest, lifted)
            columns += [pa.array(far.argmin(axis=1), pa.int32()), pa.array(far.min(axis=1))]
        return pa.StructArray.from_arrays(columns, ["cell", "far", "query_cell", "query_far"])

    if not len(pivots):
        return data.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("bigint").alias("score"))
    cells = data.withColumn("at", placed("v")).select("vec_id", "v", "at.*").checkpoint()
    queries = cells.where(F.col("vec_id") % every == 0)

    # Bounds: the k + 1 members nearest to each pivot and the radius of each query group.
    groups = {r["query_cell"]: r for r in queries.groupBy("query_cell").agg(F.max("query_far").alias("radius"), F.count("*").alias("n")).collect()}
    # Spark keeps no more than these of each task before it ranks them by group.
    place = F.row_number().over(Window.partitionBy("cell").orderBy("far"))
    nearest = cells.select("cell", "far", place.alias("place")).where(F.col("place") <= k + 1).select("cell", "far").collect()
    apart = _distances(pivots, pivots, longest, True)
    bound = np.full(len(pivots), -1.0)
    for cell, group in groups.items():
        reach = sorted(group["radius"] + apart[cell, r["cell"]] + r["far"] for r in nearest)
        bound[cell] = reach[k] if len(reach) > k else np.inf
    radius = np.array([groups[c]["radius"] if c in groups else 0.0 for c in range(len(pivots))])
    blocks = np.array([-(-groups[c]["n"] // QUERY_BLOCK) if c in groups else 0 for c in range(len(pivots))])
    parts = max(1, -(-cells.count() // CANDIDATE_BLOCK))
    slack = 1e-6 * (1 + float(np.sqrt(longest)))

    @F.arrow_udf("array<int>")
    def wanted(cell: pa.Array, far: pa.Array) -> pa.Array:
        least = apart[:, cell.to_numpy()] - radius[:, None] - far.to_numpy()[None, :]
        needs = (least <= bound[:, None] + slack) & (blocks[:, None] > 0)
        return pa.array([np.flatnonzero(column) for column in needs.T], pa.list_(pa.int32()))

    task = F.xxhash64("group", "block", "part").alias("task")
    count = F.element_at(F.array(*(F.lit(int(b)) for b in blocks)), F.col("group") + 1)
    sent = cells.select("vec_id", "v", F.explode(wanted("cell", "far")).alias("group")).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    sent = sent.select("*", F.explode(F.sequence(F.lit(0), count - 1)).alias("block")).select(task, F.lit(1).alias("kind"), "vec_id", "v")
    asked = queries.select("vec_id", "v", F.col("query_cell").alias("group")).withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), count).cast("int"))
    asked = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")).select(task, F.lit(0).alias("kind"), "vec_id", "v")

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, asking, ids, best = None, [], None, None

        def result() -> Iterator[pa.RecordBatch]:
            if best is not None and len(best[0]):
                yield pa.record_batch([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2].astype(np.int64))], ["query_id", "vec_id", "score"])

        for batch in batches:
            for a in range(0, batch.num_rows, 1024):
                rows = batch.slice(a, 1024)
                key = rows.column("task").to_numpy()
                kind = rows.column("kind").to_numpy()
                cuts = np.flatnonzero((np.diff(key) != 0) | (np.diff(kind) != 0)) + 1
                for b, e in zip([0, *cuts], [*cuts, len(key)]):
                    if key[b] != now:
                        yield from result()
                        now, asking, ids, best = key[b], [], None, None
                    x, own = _matrix(rows.column("v").slice(b, e - b)), rows.column("vec_id").to_numpy()[b:e]
                    if kind[b] == 0:
                        asking.append((own, x))
                        continue
                    if not asking:
                        continue
                    if ids is None:
                        ids, held = np.concatenate([i for i, _ in asking]), np.concatenate([m for _, m in asking])
                        best = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0)
                        floor = np.full(len(ids), -np.inf)
                    score = _products(held, x)
                    q, c = np.nonzero((score >= floor[:, None]) & (ids[:, None] != own[None, :]))
                    query, vector, value = np.append(best[0], q), np.append(best[1], own[c]), np.append(best[2], score[q, c])
                    kept = _best(query, vector, value, k)
                    best = query[kept], vector[kept], value[kept]
                    full = np.bincount(best[0], minlength=len(ids)) == k
                    lowest = np.full(len(ids), np.inf)
                    np.minimum.at(lowest, best[0], best[2])
                    floor = np.where(full, lowest, -np.inf)
        yield from result()

    found = asked.unionByName(sent).repartition("task").sortWithinPartitions("task", "kind").mapInArrow(solved, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
