"""Near-duplicate documents: SetSketch registers find candidates, full sets confirm them.

A document is the set of its runs of five words. Two documents are linked if the sets share
enough of their union, and linked documents form a component.

1. Each set gets a SetSketch: registers that hold exponentially spaced, truncated minima of
   random values over the set. Sketches of parts merge by maximum, and two sets agree in a
   register about as often as their similarity says. Equal sets are one class from here on,
   so thousands of copies cost one sketch.
2. Bands of registers are bucket keys. Within a bucket, sketches are compared by the
   likelihood estimate of their similarity.
3. First only a spanning tree of each bucket's most similar pairs is confirmed on the full
   sets, which joins most of a group at linear cost. Then buckets that still hold several
   components compare the full sets across these and report one link for each two components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.words import mix, shingle_hashes, slices, word_hashes
from starweave.operators.components import connected_components

#: Registers of a band and number of bands. Sets with a similarity of 0.8 share no band
#: with a probability of 3 in a million.
ROWS, BANDS = 8, 70
REGISTERS = ROWS * BANDS

#: Rate and base of the registers' exponential scale, and their largest value: a byte each.
RATE, SPACING, TOP = 20.0, 1.1, 255

#: Sketches compared at once within one bucket; larger buckets are compared block by block.
BLOCK = 2048

#: Standard errors by which an estimate may fall short of the threshold.
SLACK = 5.0

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)

SKETCH = "struct<n_shingles:bigint,set_id:binary,registers:binary>"


def registers(hashes: np.ndarray) -> np.ndarray:
    """SetSketch of a non-empty set of 64-bit hashes. The sketch of a union is the maximum."""
    x = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, (1 << 32) - 1, dtype=np.uint32)
    for a in range(0, len(x), 512):
        np.minimum(least, (x[None, a: a + 512] * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1), out=least)
    value = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(SPACING)), 0, TOP).astype(np.uint8)


def similarity(equal: np.ndarray, larger: np.ndarray, smaller: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of sets of sizes n and m.

    equal, larger, smaller: registers in which the first sketch equals, exceeds or falls
    below the second. The likelihood's maximum is the smaller root of a quadratic. Minima of
    different value can share a register, which raises the estimate by up to 0.05 (1 - J).
    """
    u, v = n / (n + m), m / (n + m)
    a = u * v * (equal + larger + smaller)
    b = equal * (u * u + v * v) + larger * v * v + smaller * u * u
    return (b - np.sqrt(np.maximum(b * b - 4 * a * equal * u * v, 0))) / (2 * a)


def shingle_sketches(docs: DataFrame, *, text: str = "text", size: int = 5) -> DataFrame:
    """Add n_shingles, set_id (128 bits that name the set) and registers to documents.

    Texts without words get 0 and nulls.
    """
    @F.arrow_udf(SKETCH)
    def sketched(texts: pa.Array) -> pa.Array:
        out: list[tuple] = []
        for part in slices(texts):
            words = word_hashes(part)
            for a, b in zip(words.bounds, words.bounds[1:]):
                own = np.unique(shingle_hashes(words.hashes[a:b], size))
                if len(own):
                    name = np.array([own.sum(), mix(own).sum()], dtype="<u8").tobytes()
                    out.append((len(own), name, registers(own).tobytes()))
                else:
                    out.append((0, None, None))
        n, name, sketch = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(name, pa.binary()), pa.array(sketch, pa.binary())], ["n_shingles", "set_id", "registers"])

    return docs.withColumn("_sketch", sketched(F.col(text))).select(*docs.columns, "_sketch.*")


def _buckets(sets: DataFrame) -> DataFrame:
    """(bucket, set_id) of the sets that share a band of registers with another set.

    Bands that hold the same sets make one bucket.
    """
    keys = F.array(*(F.xxhash64(F.lit(k), F.substring("registers", 1 + k * ROWS, ROWS)) for k in range(BANDS)))
    band = Window.partitionBy("band")
    return (sets.select("set_id", F.explode(keys).alias("band"))
            .select("set_id", F.count("*").over(band).alias("n"), F.bit_xor(F.xxhash64("set_id")).over(band).alias("members"))
            .where("n > 1").select(F.xxhash64("n", "members").alias("bucket"), "set_id").distinct())


def _grouped(batches: Iterator[pa.RecordBatch], key: str, limit: int) -> Iterator[pa.Table]:
    """Consecutive rows with the same key, at most `limit` at a time.

    A longer group comes in several tables, each of which repeats the group's first row.
    """
    held: pa.Table | None = None
    first: pa.Table | None = None

    def parts(table: pa.Table, last: bool) -> Iterator[pa.Table]:
        nonlocal held, first
        keys = table.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if first is not None and first.column(key)[0].as_py() != keys[a]:
                first = None
            at = a
            while b - at > limit:
                own = table.slice(at, limit)
                yield own if first is None else pa.concat_tables([first, own])
                first = first or own.slice(0, 1)
                at += limit
            rest = table.slice(at, b - at)
            if k == len(cuts) - 2 and not last:
                held = rest
            else:
                yield rest if first is None else pa.concat_tables([first, rest])

    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table, held = (pa.concat_tables([held, table]) if held is not None else table), None
            yield from parts(table, False)
    if held is not None:
        yield from parts(held, True)


def _sketch_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    sketch = np.frombuffer(b"".join(table.column("registers").to_pylist()), dtype=np.uint8).reshape(-1, REGISTERS)
    return sketch, table.column("n_shingles").to_numpy().astype(np.float64), table.column("set_id").to_pylist()


def _estimates(sketch: np.ndarray, n: np.ndarray, one: np.ndarray, size: float) -> np.ndarray:
    """Estimated similarity of every row of sketch to the sketch `one`."""
    equal = np.count_nonzero(sketch == one, axis=1).astype(np.float64)
    larger = np.count_nonzero(sketch > one, axis=1)
    return similarity(equal, larger, REGISTERS - equal - larger, n, np.full(len(n), size))


def _least_estimate(threshold: float) -> float:
    return threshold - SLACK * float(np.sqrt(threshold * (1 - threshold) / REGISTERS))


def _links(a: list[bytes], b: list[bytes]) -> pa.RecordBatch:
    low, high = [min(x, y) for x, y in zip(a, b)], [max(x, y) for x, y in zip(a, b)]
    return pa.record_batch([pa.array(low, pa.binary()), pa.array(high, pa.binary())], ["a", "b"])


def _tree_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """For each bucket the pairs of a spanning tree of greatest estimated similarity."""
    least = _least_estimate(threshold)

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a: list[bytes] = []
        b: list[bytes] = []
        for group in _grouped(batches, "bucket", BLOCK):
            sketch, n, name = _sketch_matrix(group)
            inside = np.zeros(len(n), dtype=bool)
            best, parent, at = np.full(len(n), -1.0), np.zeros(len(n), dtype=np.int64), 0
            for _ in range(len(n) - 1):
                inside[at] = True
                now = _estimates(sketch, n, sketch[at], n[at])
                nearer = now > best
                best[nearer], parent[nearer] = now[nearer], at
                at = int(np.where(inside, -2.0, best).argmax())
                if best[at] >= least:
                    a.append(name[parent[at]])
                    b.append(name[at])
            if len(a) > 10_000:
                yield _links(a, b)
                a, b = [], []
        yield _links(a, b)

    return members.repartition("bucket").sortWithinPartitions("bucket", "set_id").mapInArrow(trees, "a binary, b binary").distinct()


def _shared(sets: list[np.ndarray], some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of some of the sets with others."""
    sizes = np.array([len(x) for x in sets])
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(len(sets)), sizes), count[element] > 1
    number = np.cumsum(count > 1) - 1
    element, owner = number[element[common]], owner[common]
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    total = np.zeros((len(some), len(others)), dtype=np.float32)
    for first in range(0, int(number[-1]) + 1, BLOCK):
        a, b = np.searchsorted(element, [first, first + BLOCK])
        holds = np.zeros((len(sets), BLOCK), dtype=np.float32)
        holds[owner[a:b], element[a:b] - first] = 1
        total += holds[some] @ holds[others].T
    return total


def _cross_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets of a bucket that lie in different components.

    members: bucket, set_id, component; sets: set_id, shingles. Rows outside the bucket's largest component
    visit every block of the bucket; the others stay in theirs. One link is reported for
    each visitor and component.
    """
    parts = members.groupBy("bucket", "component").count()
    sizes = parts.groupBy("bucket").agg(F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("all"), F.count("*").alias("parts"))
    sizes = sizes.where("parts > 1 and all > 2").select(
        "bucket", F.col("main.component").alias("main"), F.ceil(F.col("all") / BLOCK).alias("blocks"),
        F.ceil((F.col("all") - F.col("main.count")) / BLOCK).alias("guests"))
    rows = members.join(sizes, "bucket")
    block = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    # In a bucket of one block, which nearly all are, guests are at home.
    home = rows.select("*", block("blocks").alias("x"), every("guests").alias("y"), ((F.col("component") != F.col("main")) & (F.col("blocks") == 1)).alias("guest"), F.lit(True).alias("home"))
    away = rows.where("component != main and blocks > 1").select("*", every("blocks").alias("x"), block("guests").alias("y"), F.lit(True).alias("guest"), F.lit(False).alias("home"))
    tasks = home.unionByName(away).select(F.xxhash64("bucket", "x", "y").alias("task"), "guest", "home", "set_id", "component").join(sets, "set_id")

    def crossing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _grouped(batches, "task", 1 << 62):
            guest, home = (np.flatnonzero(group.column(c).to_numpy()) for c in ("guest", "home"))
            if not len(guest) or not len(home):
                continue
            sets = [np.asarray(v.values) for v in group.column("shingles")]
            size = np.array([len(x) for x in sets])
            component = np.unique(np.array(group.column("component").to_pylist(), dtype=object), return_inverse=True)[1]
            shared = _shared(sets, guest, home)
            linked = 100 * shared >= percent * (size[guest][:, None] + size[home][None, :] - shared)
            a, b = np.nonzero(linked & (component[guest][:, None] != component[home][None, :]))
            first = np.unique(np.stack([a, component[home[b]]]), axis=1, return_index=True)[1] if len(a) else a
            name = group.column("set_id").to_pylist()
            yield _links([name[k] for k in guest[a[first]]], [name[k] for k in home[b[first]]])

    return tasks.repartition("task").sortWithinPartitions("task").mapInArrow(crossing, "a binary, b binary").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: Column) -> DataFrame:
    """Pairs (a, b) whose full sets of shingles share at least `threshold` of their union."""
    second = pairs.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("other")), "b")
    both = second.join(sets.select(F.col("set_id").alias("a"), "shingles"), "a")
    shared = F.size(F.array_intersect("shingles", "other"))
    return both.where(shared >= threshold * (F.size("shingles") + F.size("other") - shared)).select("a", "b")


def _maybe_wanted(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Leave out most rows whose key is not among the wanted ones, without a shuffle.

    The keys set bits of a map of 2**24 bits (2 MB whatever the size of the input), which is
    small enough to broadcast. Rows of other keys stay if they meet a bit that is set.
    """
    slot = lambda column: F.pmod(column, F.lit(1 << 24)) + 1
    bits = wanted.select(slot(F.col(key)).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("_map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits"))
    place = F.bitmap_bit_position(slot(F.col(key)))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    met = rows.withColumn("_map", F.bitmap_bucket_number(slot(F.col(key)))).join(F.broadcast(bits), "_map")
    return met.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(rows.columns)


def _full_sets(docs: DataFrame, wanted: DataFrame, text: str, size: int) -> DataFrame:
    """set_id and shingles of the wanted classes (doc_id and text_hash of one member each)."""
    @F.arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            words = word_hashes(part)
            out += [np.unique(shingle_hashes(words.hashes[a:b], size)).view(np.int64) for a, b in zip(words.bounds, words.bounds[1:])]
        return pa.array(out, pa.list_(pa.int64()))

    keyed = docs.select(F.col("doc_id").alias("own_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("own_text"))
    found = _maybe_wanted(keyed, wanted, "text_hash").withColumnRenamed("text_hash", "own_hash").join(
        wanted, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash")))
    return found.dropDuplicates(["set_id"]).select("set_id", shingles("own_text").alias("shingles"))


def near_duplicates(docs: DataFrame, *, text: str = "text", size: int = 5, percent: int = 85) -> DataFrame:
    """Component of near duplicates of each document: doc_id, n_shingles, component_id, kept.

    Documents are linked if 100 * shared shingles >= percent * all shingles of the two.
    component_id is the smallest doc_id of the component, and kept marks the document that
    has it. A text that is null or has no words is linked with nothing and kept. Rows with
    the same doc_id are kept or not together. A null doc_id can be linked but names no
    component; it is kept only if the whole component has no id.
    """
    threshold = percent / 100
    rows = shingle_sketches(docs.select("doc_id", F.col(text).alias("text"), F.xxhash64(text).alias("text_hash")), size=size).drop("text").checkpoint()
    classes = rows.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("one"), F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
    classes = classes.select("set_id", "one.doc_id", "one.text_hash", "least_id", "n_shingles", "registers").checkpoint()
    members = _buckets(classes).checkpoint()
    sets = _full_sets(docs, members.select("set_id").distinct().join(classes.drop("registers"), "set_id"), text, size).checkpoint()

    pairs = _tree_pairs(members.join(classes.select("set_id", "n_shingles", "registers"), "set_id"), threshold)
    found = connected_components(_confirmed(pairs, sets, F.lit(percent) / 100))
    placed = members.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    more = _cross_links(placed, sets, percent).checkpoint()
    roots = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    whole = found if more.isEmpty() else connected_components(roots.unionByName(more))

    member_of = classes.select("set_id", "least_id").join(whole.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least_of = member_of.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named_sets = member_of.join(least_of, "component").select("set_id", "component_id").checkpoint()
    out = rows.select("doc_id", "n_shingles", "set_id").join(named_sets, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
