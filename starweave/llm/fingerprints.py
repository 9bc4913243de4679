"""SimHash fingerprints of texts, and the search for all fingerprints within a radius.

Each word and each pair of neighbouring words votes with the bits of its hash; longer words
weigh more, as short ones are common to all texts of a language. The sign of each bit's sum
is a bit of the fingerprint, so texts that share most of their terms share most bits.

Two fingerprints that differ in at most r bits agree in at least b - r of b blocks. One
table of keys for each choice of b - r blocks therefore finds all such pairs by equality.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.words import NO_LETTER, mix, slices, word_hashes

BITS = 128

#: Words end at every ASCII character that is neither letter nor digit.
_BREAKS = NO_LETTER.copy()
_BREAKS[48:58] = False

#: Terms whose bits are spread out at once.
_SPREAD = 1 << 14


def fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprint of each text as hexadecimal digits. Texts without letters and digits share one."""
    out = []
    for part in slices(texts):
        words = word_hashes(part, _BREAKS)
        weight = np.minimum(words.ends - words.starts, 12).astype(np.float32) ** 2
        pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])
        for a, b in zip(words.bounds, words.bounds[1:]):
            inner = max(a, b - 1)
            terms = np.concatenate([words.hashes[a:b], pairs[a:inner]])
            weights = np.concatenate([weight[a:b], weight[a:inner] + weight[a + 1: inner + 1]])
            votes = np.zeros(BITS, dtype=np.float64)
            for k in range(0, len(terms), _SPREAD):
                some = terms[k: k + _SPREAD]
                bits = np.unpackbits(np.stack([mix(some + np.uint64(n)) for n in range(BITS // 64)], axis=1).view(np.uint8), axis=1)
                own = weights[k: k + _SPREAD]
                votes += 2 * (own @ bits.astype(np.float32)) - own.sum()
            out.append(np.packbits(votes > 0).tobytes().hex())
    return out


def differing_bits(a: str | Column, b: str | Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    digits = range(1, BITS // 4 + 1, 8)
    part = lambda x, at: F.conv(F.substring(x, at, 8), 16, 10).cast("bigint")
    return sum((F.bit_count(part(a, at).bitwiseXOR(part(b, at))) for at in digits), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine similarity of the texts behind two fingerprints, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(F.lit(np.pi / BITS) * differing_bits(a, b)))


def within_radius(queries: DataFrame, prints: DataFrame, *, radius: int = 4, blocks: int = 8, shares: int = 16) -> DataFrame:
    """All pairs of a query's fingerprint and another one that differ in at most radius bits.

    Both inputs have a column fingerprint. Equal fingerprints are searched once: the result
    has distinct pairs (query, fingerprint, distance) and callers join their ids to these.
    Null fingerprints are left out. Fingerprints with one key are dealt to `shares` tasks,
    each of which gets the queries with that key, so many near copies don't meet in one task.
    """
    width = BITS // 4 // blocks
    chosen = list(combinations(range(blocks), blocks - radius))
    keys = [F.concat(F.lit(f"{n}:"), *(F.substring("fingerprint", 1 + k * width, width) for k in some)) for n, some in enumerate(chosen)]
    distinct = lambda df: df.where("fingerprint is not null").select("fingerprint").distinct()
    asked = distinct(queries).select("fingerprint", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shares - 1).cast("bigint"))).alias("share"))
    asked = asked.select(F.col("fingerprint").alias("query"), "share", F.explode(F.array(*keys)).alias("key"))
    share = F.pmod(F.xxhash64("fingerprint"), F.lit(shares)).alias("share")
    held = distinct(prints).select("fingerprint", share, F.posexplode(F.array(*keys)).alias("table", "key"))
    both = asked.join(held, ["key", "share"])
    near = both.select("query", "fingerprint", "table", differing_bits("query", "fingerprint").alias("distance")).where(F.col("distance") <= radius)
    # A pair that several tables find counts in the first of them.
    same = [F.substring("query", 1 + k * width, width) == F.substring("fingerprint", 1 + k * width, width) for k in range(blocks)]
    agrees = F.array(*(reduce(and_, (same[k] for k in some)) for some in chosen))
    return near.where(F.array_position(agrees, True) == F.col("table") + 1).drop("table")


#: Bytes of text whose documents one task compares with the next ones.
PART_BYTES = 64 << 20

EDITED = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string"


def _compared(ids: list, texts: list[str]) -> pa.RecordBatch:
    """EDITED of every text but the last, which only follows the one before it."""
    from hashlib import sha256

    edited = [text[: len(text) - len(text) // 4] + after[: len(text) // 4] for text, after in zip(texts, texts[1:])]
    own, changed = fingerprints(pa.array(texts, pa.large_string())), fingerprints(pa.array(edited, pa.large_string()))
    columns = [ids[:-1], [len(t) for t in texts[:-1]], [sha256(e.encode()).hexdigest() for e in edited], own[:-1], changed, own[1:]]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 4]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in EDITED.split(", ")])


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How far fingerprints of documents(doc_id, text) withstand an edit.

    The last quarter of a text's characters gives way to as many from the start of the next
    document by doc_id (after the last: the first). Returns doc_id, n_chars, edited_sha256, the
    fingerprints of the text, the edited text and the next text, and near_edited and near_next,
    how alike the first is to the other two. Null texts are empty. Rows with a null doc_id come
    first, and rows that repeat one are ordered by a hash of their text.

    Documents are sorted in parts. The first and the last text of each part are handed on, and
    the last one is compared with the first of the next part.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, first, held = TaskContext.get().partitionId(), None, None
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                ids = batch.column("doc_id").slice(at, len(texts)).to_pylist()
                at, texts = at + len(texts), texts.to_pylist()
                if held is None:
                    first = texts[0]
                else:
                    ids, texts = [held[0], *ids], [held[1], *texts]
                held = ids[-1], texts[-1]
                found = _compared(ids, texts)
                for name in ("part", "first", "last"):
                    found = found.append_column(name, pa.nulls(len(found), pa.int64() if name == "part" else pa.string()))
                yield found
        if held is not None:
            row = {"doc_id": held[0], "part": part, "first": first, "last": held[1]}
            yield pa.RecordBatch.from_pylist([row], found.schema)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _compared([row["doc_id"], None], [row["last"], row["after"]])

    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // PART_BYTES))
    ordered = docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    found = ordered.mapInArrow(compared, EDITED + ", part bigint, first string, last string").checkpoint()
    ends = found.where("part is not null")
    # Numbers of the parts alone are few, so one task can tell which part follows which.
    order = ends.select("part", F.lead("part").over(Window.orderBy("part")).alias("next"), F.min("part").over(Window.partitionBy()).alias("least"))
    follows = order.select("part", F.coalesce("next", "least").alias("next"))
    pairs = ends.join(follows, "part").join(ends.select(F.col("part").alias("next"), F.col("first").alias("after")), "next").select("doc_id", "last", "after")
    rows = found.where("part is null").drop("part", "first", "last").unionByName(pairs.mapInArrow(joined, EDITED))
    return rows.select("*", likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"), likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
