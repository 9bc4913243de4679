"""Numbers of tokens of whole texts, without making the tokens' ids.

A vocabulary's pre-tokenizer cuts a text into words, marks and white space, and the token
count of each such pre-token is the same wherever it stands. So the distinct pre-tokens of
all texts are tokenized once each, and a text's count is the sum over its pre-tokens of how
often they occur times how many tokens they make. Frequent pre-tokens are looked up where
the texts are read; rare ones are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.tokens import in_letters, pre_tokenizer
from starweave.operators.sizing import written

#: Bytes of the table of frequent pre-tokens that every task holds, at 32 an entry and its letters.
BROADCAST = 16 << 20


def pre_token_frequencies(texts: DataFrame, definition: str) -> DataFrame:
    """All distinct pre-tokens of texts(text): word, and n, how often it occurs."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _, _ in pre_tokenizer(definition).chunks(batch.column("text")):
                found = words.value_counts()
                yield pa.record_batch([found.field("values").cast(pa.string()), found.field("counts")], ["word", "n"])

    return texts.select("text").mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _most_useful(known: DataFrame, size: int) -> pa.Table:
    """Pre-tokens that occur most often for the room they take, at most `size` bytes of them."""
    room = F.octet_length("word") + 32
    use = F.floor(F.log2(F.col("n") / room))
    taken, least = 0, None
    for row in sorted(known.groupBy(use.alias("use")).agg(F.sum(room).alias("room")).collect(), reverse=True):
        taken += row["room"]
        if taken > size:
            break
        least = row["use"]
    chosen = known.where(use >= least) if least is not None else known.where("false")
    return chosen.select("word", "tokens").toArrow()


def count_tokens(docs: DataFrame, definition: str, *, broadcast: int = BROADCAST) -> DataFrame:
    """Token counts of documents(doc_id, text) under a byte-level vocabulary.

    definition: the text of a tokenizers JSON file. The names of special tokens inside texts
    count as one token each; none are added. Returns a row per row: doc_id, n_bytes (UTF-8)
    and n_tokens, both 0 for null and empty texts. broadcast bounds the bytes of the table of
    frequent pre-tokens; all others are joined.
    """
    @F.arrow_udf("int")
    def tokens(words: pa.Array) -> pa.Array:
        tokenize = pre_tokenizer(definition).tokenize
        return pa.array([len(tokenize(in_letters(word))) for word in words.to_pylist()], pa.int32())

    known = written(pre_token_frequencies(docs, definition).withColumn("tokens", tokens("word")))
    frequent = _most_useful(known, broadcast)
    lookup = docs.sparkSession.sparkContext.broadcast((frequent["word"].combine_chunks().cast(pa.large_string()), frequent["tokens"].to_numpy()))

    @F.arrow_udf("struct<tokens:bigint,rare:array<struct<word:string,n:bigint>>>")
    def summed(texts: pa.Array) -> pa.Array:
        words, sizes = lookup.value
        sizes = np.append(sizes, 0)
        total = np.zeros(len(texts), dtype=np.int64)
        rows, names, counts = [np.empty(0, dtype=np.int64)], [pa.array([], pa.string())], [np.empty(0, dtype=np.int64)]
        for found, row, special in pre_tokenizer(definition).chunks(texts):
            coded = found.dictionary_encode()
            place = pc.index_in(coded.dictionary, words).fill_null(len(words)).to_numpy()
            own = coded.indices.to_numpy()
            total += special + np.bincount(row, sizes[place][own], len(texts)).astype(np.int64)
            rare = place[own] == len(words)
            pairs, n = np.unique(row[rare] * len(place) + own[rare], return_counts=True)
            rows.append(pairs // max(1, len(place)))
            names.append(coded.dictionary.take(pa.array(pairs % max(1, len(place)))).cast(pa.string()))
            counts.append(n)
        # Chunks follow the rows' order, so each row's rare pre-tokens lie together.
        ends = np.searchsorted(np.concatenate(rows), np.arange(len(texts) + 1)).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.concat_arrays(names), pa.array(np.concatenate(counts), pa.int64())], ["word", "n"])
        return pa.StructArray.from_arrays([pa.array(total), pa.ListArray.from_arrays(pa.array(ends), pairs)], ["tokens", "rare"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    base = written(docs.select("doc_id", size, summed("text").alias("found")).select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_bytes", "found.*"))
    joined = base.select("row", F.inline("rare")).join(known.select("word", F.col("tokens").alias("each")), "word")
    more = joined.groupBy("row").agg(F.sum(F.col("n") * F.col("each")).alias("more"))
    return base.join(more, "row", "left").select("doc_id", "n_bytes", (F.col("tokens") + F.coalesce("more", F.lit(0))).alias("n_tokens"))
