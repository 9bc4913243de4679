"""Reading one large JSON array file with the work shared among tasks.

A JSON array has no line ends to split at, and whether a brace opens an object or lies in a
string depends on everything before it. So the file is read twice in blocks. First every
block reports how it changes nesting and quoting, once for a start outside of strings and
once for a start inside of one. Put together in the order of the file, these reports tell
where each block really starts and how many elements end before it. The second pass then
cuts out the elements; only those that a block's limit divides are put together afterwards.

The blocks are Spark's own splits of a text file whose lines end in ``}``, so any file
system that Spark reads will do. The file must not be compressed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.session import scratch_path
from starweave.sources.json_documents import classify_json_lines, typed_document

#: Bytes of the file that one task reads.
BLOCK_BYTES = 128 << 20

#: How each character outside of strings changes the nesting.
_NESTING = np.zeros(256, dtype=np.int64)
_NESTING[[ord("{"), ord("[")]] = 1
_NESTING[[ord("}"), ord("]")]] = -1

#: A block: where it starts, its bytes, whether it has an odd number of quotes, and for a
#: start outside and inside of a string how it changes the nesting and how often ``}`` leads
#: to each depth.
REPORT = ("start bigint, file_bytes bigint, bytes bigint, odd boolean, "
          "change array<bigint>, ends array<map<bigint,bigint>>")


def _blocks(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """The file's text up to each ``}``, with the start of its block.

    A session of its own pins the settings that splits depend on, as both passes need the same blocks.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.files.openCostInBytes", str(block_bytes))
    text = session.read.option("lineSep", "}").text(path)
    return text.select("value", F.col("_metadata.file_block_start").alias("start"), F.col("_metadata.file_size").alias("file_bytes"))


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that belong to one block."""
    start = batch.column("start").to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(start)) + 1), len(start)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _scanned(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text with its ``}`` back, where each ends, and per ``}`` the quotes and both depths.

    Depths are relative to the first character, for a start outside and inside of a string.
    """
    joined = pc.binary_join_element_wise(values.cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()), pa.scalar(b"}", pa.large_binary()))
    offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset: joined.offset + len(joined) + 1]
    raw = np.frombuffer(joined.buffers()[2], dtype=np.uint8)[offsets[0]: offsets[-1]]
    ends = offsets[1:] - offsets[0] - 1
    quote = raw == ord('"')
    slash = np.flatnonzero(raw == ord("\\"))
    if len(slash):
        # In a run of backslashes every other one escapes the character after it.
        first = np.flatnonzero(np.diff(slash, prepend=-2) != 1)
        place = np.arange(len(slash)) - np.repeat(first, np.diff(np.append(first, len(slash))))
        quote[slash[place % 2 == 0] + 1] = False
    quotes = np.cumsum(quote)
    step = _NESTING[raw]
    outside = np.where(quotes % 2 == 0, step, 0)
    depths = np.stack([np.cumsum(outside), np.cumsum(step - outside)])
    return raw, ends, quotes[ends], depths[:, ends]


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of REPORT for each block."""
    now: dict | None = None

    def row() -> pa.RecordBatch:
        ends = [list(counts.items()) for counts in now["ends"]]
        return pa.record_batch([
            pa.array([now["start"]], pa.int64()), pa.array([now["file_bytes"]], pa.int64()), pa.array([now["bytes"]], pa.int64()),
            pa.array([now["odd"]], pa.bool_()), pa.array([now["change"]], pa.list_(pa.int64())),
            pa.array([ends], pa.list_(pa.map_(pa.int64(), pa.int64())))], ["start", "file_bytes", "bytes", "odd", "change", "ends"])

    for part in (part for batch in batches for part in _runs(batch)):
        start = part.column("start")[0].as_py()
        if now is None or now["start"] != start:
            if now is not None:
                yield row()
            now = {"start": start, "file_bytes": part.column("file_bytes")[0].as_py(), "bytes": 0, "odd": False, "change": [0, 0], "ends": [Counter(), Counter()]}
        raw, _, quotes, depths = _scanned(part.column("value"))
        before = list(now["change"])
        for inside in (0, 1):
            # The part may itself start inside of a string: then both readings swap.
            reading = inside ^ now["odd"]
            outside = (quotes + reading) % 2 == 0
            found, n = np.unique(depths[reading][outside] + before[inside], return_counts=True)
            now["ends"][inside].update(dict(zip(found.tolist(), n.tolist())))
            now["change"][inside] = before[inside] + int(depths[reading][-1])
        now["odd"] ^= bool(quotes[-1] % 2)
        now["bytes"] += len(raw)
    if now is not None:
        yield row()


def _starts(reports: list) -> tuple[dict[int, tuple[int, int, int]], int]:
    """For each block: inside of a string or not, depth and elements before it; then all elements."""
    inside, depth, elements, found = 0, 0, 0, {}
    for block in sorted(reports, key=lambda r: r["start"]):
        found[block["start"]] = (inside, depth, elements)
        elements += block["ends"][inside].get(1 - depth, 0)
        depth += block["change"][inside]
        inside ^= block["odd"]
    return found, elements


def array_elements(spark: SparkSession, path: str, *, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``element_no`` (from 1) and ``body``, the text of every element of an array of objects.

    Fails if the file isn't one array in which commas separate objects; the objects' own text
    is not checked. An element has to fit in a task's memory, the file or a block doesn't.
    """
    blocks = _blocks(spark, path, block_bytes)
    reports = blocks.mapInArrow(_reported, REPORT).collect()
    starts, elements = _starts(reports)
    broken = ValueError(f"{path} is not one complete JSON array of objects")
    # The last text has no '}' after it, so all texts with theirs are one byte longer than the file.
    if not reports or sum(r["bytes"] for r in reports) != reports[0]["file_bytes"] + 1:
        raise broken

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, held = None, []

        def rows(number: list[int], whole: list[bool], text: list[bytes]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(number, pa.int64()), pa.array([start] * len(number), pa.int64()), pa.array(whole, pa.bool_()),
                                    pa.array(text, pa.binary()).cast(pa.string())], ["element_no", "part", "whole", "body"])

        for part in (part for batch in batches for part in _runs(batch)):
            if part.column("start")[0].as_py() != start:
                if held:
                    yield rows([count + 1], [False], [b"".join(held)])
                start, held = part.column("start")[0].as_py(), []
                inside, depth, count = starts[start]
                first = count + 1
            raw, ends, quotes, depths = _scanned(part.column("value"))
            closing = np.flatnonzero(((quotes + inside) % 2 == 0) & (depths[inside] + depth == 1))
            at, texts = 0, []
            for end in ends[closing] + 1:
                texts.append(b"".join([*held, raw[at:end].tobytes()]))
                at, held = end, []
            if at < len(raw):
                held.append(raw[at:].tobytes())
            numbers = range(count + 1, count + 1 + len(texts))
            # What comes before a block's first end may have begun in an earlier block.
            yield rows(list(numbers), [n > first for n in numbers], texts)
            count += len(texts)
            depth += int(depths[inside][-1])
            inside ^= int(quotes[-1] % 2)
        if held:
            yield rows([count + 1], [False], [b"".join(held)])

    kind, folder = "element_no bigint, part bigint, whole boolean, body string", scratch_path(spark, "array-elements", unique=True)
    blocks.mapInArrow(cut, kind).write.parquet(folder)
    pieces = spark.read.schema(kind).parquet(folder)
    divided = pieces.where("not whole").groupBy("element_no").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "body"))), lambda p: p["body"]), "").alias("body"))
    texts = pieces.where("whole").select("element_no", "body").unionByName(divided)
    rest = divided.where(F.col("element_no") == elements + 1).first()
    if rest is None or rest["body"][:-1].translate(dict.fromkeys(b" \t\r\n")) != ("]" if elements else "[]"):
        raise broken
    mark = F.when(F.col("element_no") == 1, "[").otherwise(",")
    body = F.ltrim(F.col("body"), F.lit(" \t\r\n"))
    well_separated = F.when(body.startswith(mark), True).otherwise(F.raise_error(F.concat(F.lit("no comma or bracket before element "), F.col("element_no").cast("string"))))
    return texts.where(F.col("element_no") <= elements).where(well_separated).select("element_no", F.substring(body, 2, 2 ** 31 - 1).alias("body"))


def read_array_documents(spark: SparkSession, path: str, *, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Order documents of one JSON array file: ``element_no`` (from 1) and the document's fields.

    An element that isn't a good order document, by the rules for lines of raw JSON, fails
    the job that reads the result.
    """
    checked = classify_json_lines(array_elements(spark, path, block_bytes=block_bytes))
    message = F.concat(F.lit("element "), F.col("element_no").cast("string"), F.lit(" is no order document: "), F.col("reason"))
    good = F.when(F.col("reason").isNull(), True).otherwise(F.raise_error(message))
    return checked.where(good).select("element_no", *typed_document(F.col("_doc")))
