"""Packing tokenized documents into sequences of a fixed length.

A document longer than a sequence is cut; every other one stays whole. Pieces are placed by
the sum-of-squares rule: of all open sequences that have room, take the one that makes the
sum, over all gap sizes, of the squared number of sequences with that gap smallest. That
keeps many different gaps open, so later pieces find one that fits exactly. The longest
pieces go first and a new sequence is opened only if a piece fits nowhere.

Placing needs only lengths, so token ids never travel with it. Pieces are dealt at random to
groups of a bounded size, which are packed side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.tokens import encoder
from starweave.llm.words import slices

#: Pieces that one group packs. Beyond some thousands, more hardly save any sequence.
GROUP_PIECES = 1 << 14

PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"


def _pieces(documents: list[np.ndarray], capacity: int) -> pa.Array:
    """Cut each document's token ids into pieces, a list of them for each document."""
    lengths = np.array([len(ids) for ids in documents])
    counts = -(-lengths // capacity)
    ends = np.cumsum(counts)
    piece = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
    first = np.repeat((lengths - 1) % capacity + 1, counts)
    length = np.where(piece == 0, first, capacity)
    start = np.where(piece == 0, 0, first + (piece - 1) * capacity)
    # Pieces follow each other in the joined ids, so these are stored as they are.
    limits = np.append(0, np.cumsum(4 * length)).astype(np.int32)
    ids = pa.Array.from_buffers(pa.binary(), len(piece), [None, pa.py_buffer(limits), pa.py_buffer(np.concatenate(documents))])
    parts = pa.StructArray.from_arrays([pa.array(piece, pa.int32()), pa.array(start), pa.array(length), ids], ["piece", "start", "length", "ids"])
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), parts)


def tokenized_pieces(docs: DataFrame, tokenizer: str, *, capacity: int = 2048, text: str = "text", end_id: int = 0) -> DataFrame:
    """Add piece, start, length and ids (little-endian 32-bit) to documents, a row per piece.

    tokenizer: the text of a tokenizers JSON file. A document's tokens are those of its text
    (null: none) and end_id. More than `capacity` of them are cut into pieces of that
    length, of which the first may be shorter. Columns of these names are replaced.
    """
    @F.arrow_udf(PIECES)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, end = encoder(tokenizer), np.array([end_id], dtype="<u4")
        for texts in batches:
            for part in slices(texts):
                yield _pieces([np.append(ids, end) for ids in encode(part)], capacity)

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("piece", "start", "length", "ids")]
    return docs.withColumn("_piece", F.explode(cut(F.col(text)))).select(*kept, "_piece.*")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece by the sum-of-squares rule, longest first."""
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    count = np.zeros(capacity + 1)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    for at in np.argsort(-lengths, kind="stable"):
        size = int(lengths[at])
        wide = count[size:]
        # Half of what the sum of squares changes by when a sequence's gap shrinks by `size`,
        # less 1; a full sequence is closed and no longer counts.
        change = count[: capacity + 1 - size] - wide
        change[0] = -0.5 - wide[0]
        change[wide == 0] = np.inf
        left = int(change.argmin()) if size else 0
        if size and change[left] < np.inf:
            chosen = open_by_gap[left + size].pop()
            count[left + size] -= 1
        else:
            chosen, left = used, capacity - size
            used += 1
        sequence[at], offset[at] = chosen, capacity - left - size
        if left:
            open_by_gap[left].append(chosen)
            count[left] += 1
    return sequence, offset


def pack(pieces: DataFrame, *, capacity: int = 2048, length: str = "length") -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to `capacity` tokens.

    Pieces are dealt to groups by chance and not by any value, so repeated rows and equal
    lengths spread evenly. Columns of these names are replaced. The input is written to the
    checkpoint folder first: its size decides how many groups there are.
    """
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    columns = pieces.columns

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        rows = list(batches)
        if rows:
            table = pa.Table.from_batches(rows)
            sequence, offset = place(table.column(length).to_numpy(), capacity)
            sequence += TaskContext.get().partitionId() << 40
            table = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
            yield from table.to_batches(max_chunksize=10_000)

    schema = pieces.selectExpr("*", "0L as sequence_id", "0L as offset").schema
    return pieces.repartition(groups).mapInArrow(packed, schema).select(*columns, "sequence_id", "offset")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, length and ids, from packed pieces with ids."""
    joined = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(joined, F.lit(b""), lambda got, x: F.concat(got, x["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), ids.alias("ids"))
