"""How the words of each source differ from those of its language and of the other sources.

Terms are counted inside the tasks that read the texts. A term of up to 16 bytes is packed
into one or two 64-bit words, so that sorting terms is sorting integers by their digits, and
equal terms become runs whose lengths are their counts. Longer terms lie in buckets of
similar length, sorted as bytes. Only counts per source and term are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.words import NO_LETTER, text_bytes

#: Bytes of text whose terms are sorted at once.
CHUNK = 4 << 20

#: Counts that one task compares between sources.
CELLS = 1 << 19

COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """Stable order of rows by unsigned 64-bit keys, the most significant key first.

    Sorts by one digit of 16 bits after another, from the lowest up; numpy sorts 16-bit
    integers by counting them.
    """
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        for shift in (0, 16, 32, 48):
            digit = (key >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(changes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, length and number of different texts of each run; changes: where runs begin."""
    begins = np.flatnonzero(changes)
    anew = changes.copy()
    anew[1:] |= text[1:] != text[:-1]
    return begins, np.diff(np.append(begins, len(text))), np.add.reduceat(anew.astype(np.int64), begins)


def _short_terms(raw: np.ndarray, begin: np.ndarray, size: np.ndarray, words: int, group: np.ndarray, text: np.ndarray) -> tuple:
    """Group, term, count and texts of terms with at most 8 * words bytes."""
    eight = np.ndarray(len(raw) - 7, dtype=">u8", buffer=raw, strides=(1,))
    packed = []
    for k in range(words):
        unused = np.clip(8 * (k + 1) - size, 0, 7).astype(np.uint64) * np.uint64(8)
        packed.append(eight[begin + 8 * k].astype(np.uint64) >> unused << unused)
    order = radix_order([group, *packed])
    keys = [key[order] for key in (group, *packed)]
    changes = np.ones(len(order), dtype=bool)
    changes[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    first, n, docs = _runs(changes, text[order])
    letters = np.stack([key[first] for key in keys[1:]], axis=1).astype(">u8").view(np.uint8)
    ends = np.append(0, np.cumsum(size[order][first])).astype(np.int32)
    term = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(letters[letters != 0])])
    return keys[0][first], term, n, docs


def _long_terms(raw: np.ndarray, begin: np.ndarray, size: np.ndarray, group: np.ndarray, text: np.ndarray) -> tuple:
    """The same of terms of similar length, sorted as bytes."""
    held = np.array([raw[a: a + n].tobytes() for a, n in zip(begin, size)], dtype=f"S{size.max()}")
    order = np.argsort(held, kind="stable")
    order = order[radix_order([group[order]])]
    held, group = held[order], group[order]
    changes = np.ones(len(order), dtype=bool)
    changes[1:] = (held[1:] != held[:-1]) | (group[1:] != group[:-1])
    first, n, docs = _runs(changes, text[order])
    return group[first], pa.array(held[first].tolist(), pa.binary()).cast(pa.string()), n, docs


def count_terms(texts: pa.Array, group: np.ndarray) -> pa.Table:
    """Columns group, term, n and docs (texts that hold the term) of a column of texts.

    Terms are runs of ASCII letters and of all characters beyond ASCII; A-Z are lower-cased.
    """
    raw, offsets = text_bytes(texts)
    raw = np.append(_LOWER[raw], np.zeros(16, dtype=np.uint8))
    letter = ~NO_LETTER[raw]
    before = np.append(False, letter[:-1])
    before[offsets[:-1]] = False
    after = np.append(letter[1:], False)
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    begin = np.flatnonzero(letter & ~before)
    size = np.flatnonzero(letter & ~after) + 1 - begin
    text = np.searchsorted(offsets, begin, side="right") - 1
    own = group[text].astype(np.uint64)
    bucket = np.where(size <= 8, 3, np.ceil(np.log2(np.maximum(size, 1)))).astype(int)
    parts = []
    for width in np.unique(bucket):
        at = np.flatnonzero(bucket == width)
        rows = begin[at], size[at]
        found = _short_terms(raw, *rows, width - 2, own[at], text[at]) if width <= 4 else _long_terms(raw, *rows, own[at], text[at])
        parts.append(pa.table(dict(zip(("group", "term", "n", "docs"), found))))
    kind = pa.schema([("group", pa.uint64()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
    return pa.concat_tables([kind.empty_table(), *parts])


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text in pieces of about CHUNK bytes, none of which ends inside a term."""
    at = 0
    while at < len(text):
        to = min(at + CHUNK, len(text))
        while to < len(text) and not NO_LETTER[text[to]]:
            to += 1
        yield text[at:to]
        at = to


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the terms of rows (lang, source, text), summed over chunks of rows."""
    for batch in batches:
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK, side="right")))
            texts = batch.column("text").slice(at, to - at)
            if to - at == 1 and pc.binary_length(texts)[0].as_py() > CHUNK:
                own = [count_terms(pa.array([p], pa.binary()).cast(pa.string()), group[at:to]) for p in _pieces(texts[0].as_py().encode())]
                found = pa.concat_tables(own).group_by(["group", "term"]).aggregate([("n", "sum"), ("docs", "max")]).rename_columns(["group", "term", "n", "docs"])
            else:
                found = count_terms(texts, group[at:to])
            code = found.column("group").to_numpy().astype(np.int64)
            named = [lang.dictionary.take(pa.array(code // len(source.dictionary))), source.dictionary.take(pa.array(code % len(source.dictionary)))]
            yield from pa.table([*named, *found.columns[1:]], schema=COUNTS).to_batches(max_chunksize=1 << 16)
            at = to


def _compared(cells: pa.Table) -> pa.Table:
    """Sums of absolute differences between all sources over one block of a language's terms.

    Rows without a term give each source's share of a term that it lacks.
    """
    names = cells.filter(pc.is_null(cells.column("term")))
    held = cells.filter(pc.is_valid(cells.column("term")))
    source, absent = names.column("source").combine_chunks(), names.column("p").to_numpy()
    row = held.column("term").combine_chunks().dictionary_encode()
    share = np.tile(absent, (len(row.dictionary), 1))
    share[row.indices.to_numpy(), pc.index_in(held.column("source").combine_chunks(), source).to_numpy()] = held.column("p").to_numpy()
    apart = np.array([np.abs(share - share[:, [a]]).sum(axis=0) for a in range(len(source))])
    one, other = (~np.eye(len(source), dtype=bool)).nonzero()
    lang = pa.array([names.column("lang")[0].as_py()] * len(one), pa.string())
    return pa.table({"lang": lang, "source": source.take(pa.array(one)), "item": source.take(pa.array(other)), "value": apart[one, other]})


def audit_sources(docs: DataFrame, *, min_docs: int = 30, top: int = 50, smoothing: int = 5) -> DataFrame:
    """Compare the term frequencies of all sources of documents(text, lang, source).

    Nulls count as ''. Each lang keeps the terms that at least min_docs of its documents
    hold. A source's share of a kept term is 1 + floor(10^9 * (count + smoothing) / (all its
    kept terms + smoothing * number of kept terms)); a lang's share likewise. Returns lang,
    source, part, item, value and rank:

    - part 'pair': every other source of the lang, by the sum of absolute differences
      between the shares of all kept terms (0 without any);
    - part 'term': the `top` terms of the source whose shares exceed the lang's most.

    Ranks start at 1 in each source and part; ties go to the smaller item in UTF-8 order.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kind = "lang string, source string, term string, n bigint, docs bigint"
    counts = docs.mapInArrow(_counted, kind).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).checkpoint()
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs").checkpoint()
    cells = counts.drop("docs").join(kept, ["lang", "term"]).checkpoint()

    sums = cells.groupBy("lang", "source").agg(F.sum("n").alias("own"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("all"))
    groups = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["own", "terms", "all"])
    groups = groups.withColumn("sources", F.count("*").over(Window.partitionBy("lang"))).checkpoint()

    def share(count: str, total: str) -> F.Column:
        """Exact even where 10^9 times a count exceeds 64 bits; 0 without kept terms."""
        found = f"1 + cast({count} + {smoothing} as decimal(20, 0)) * 1000000000BD div cast({total} + {smoothing} * terms as decimal(20, 0))"
        return F.expr(f"case when terms > 0 then {found} else 0 end")

    shared = cells.join(groups, ["lang", "source"]).select("lang", "source", "term", "terms", "sources", share("n", "own").alias("p"), share("lang_n", "all").alias("q"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    telling = ranked(shared.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("p - q").alias("value")), "term").where(F.col("rank") <= top)

    blocks = F.expr(f"1 + terms * sources div {CELLS}")
    block = F.pmod(F.xxhash64("term"), blocks)
    absent = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), share("0", "own").alias("p"))
    both = absent.unionByName(shared.select("lang", block.alias("block"), "source", "term", "p"))
    apart = both.groupBy("lang", "block").applyInArrow(_compared, "lang string, source string, item string, value bigint")
    return ranked(apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pair").unionByName(telling)
