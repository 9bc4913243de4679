"""A hidden Markov language model over whole documents, and a word-frequency baseline.

Every word has a symbol: the most frequent words their own, the others one that they share
with words that begin alike. A hidden state emits symbols; which word of a symbol it is
follows from the word frequencies. States thus learn languages and registers of text, while
the number of parameters stays fixed and every word of the corpus keeps its own count.

Word counts cover all training documents. Frequent words, bounded in number, are looked up
in memory; rare words, which no single key dominates, are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.words import CHUNK_BYTES, Words, slices, word_hashes

#: Words whose counts every task holds in memory: at most so many, the most frequent ones.
TABLE_WORDS = 1 << 19

#: Frequent words with a symbol of their own, and symbols for the beginnings of all others.
OWN_SYMBOLS, SHARED_SYMBOLS = 4096, 1024
SYMBOLS = OWN_SYMBOLS + SHARED_SYMBOLS

STATES = 8

#: Longer texts are trained in stretches of so many words, side by side and joined exactly.
STRETCH = 2048

#: Hash that stands for the end of a document, which counts as a word.
END = np.uint64(0x0E0D)

#: Rounds of training, each over all documents.
ROUNDS = 7


@dataclass
class WordTable:
    """Frequent words by ascending hash, their counts and own symbols (-1: none)."""

    hashes: np.ndarray
    counts: np.ndarray
    own: np.ndarray


@dataclass
class MarkovModel:
    """start[i], move[i, j] and emit[symbol, i] of the states; mass: each symbol's word mass."""

    table: WordTable
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray
    mass: np.ndarray
    words: int
    distinct: int


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and shared symbols of all words with an end after each text, and the bounds."""
    texts = len(words.bounds) - 1
    at = np.arange(len(words.hashes)) + np.repeat(np.arange(texts), np.diff(words.bounds))
    hashes = np.full(len(words.hashes) + texts, END)
    shared = np.full(len(hashes), OWN_SYMBOLS, dtype=np.int32)
    hashes[at] = words.hashes
    shared[at] = OWN_SYMBOLS + (words.prefixes[0] % np.uint64(SHARED_SYMBOLS)).astype(np.int32)
    return hashes, shared, words.bounds + np.arange(texts + 1)


def _look_up(table: WordTable, hashes: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count (0: not in the table) and symbol of each word."""
    at = np.minimum(np.searchsorted(table.hashes, hashes), len(table.hashes) - 1)
    found = table.hashes[at] == hashes
    own = np.where(found, table.own[at], -1)
    return np.where(found, table.counts[at], 0), np.where(own >= 0, own, shared)


def count_words(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """word (64-bit hash), symbol (the shared one) and n of all words of documents.

    The end of each document counts as a word, also for null and empty texts.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                hashes, shared, _ = _tokens(word_hashes(part, prefixes=(3,)))
                word, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(shared[first]), pa.array(n)], ["word", "symbol", "n"])

    partial = docs.select(text).mapInArrow(counted, "word bigint, symbol int, n bigint")
    return partial.groupBy("word").agg(F.min("symbol").alias("symbol"), F.sum("n").alias("n"))


def _word_table(counts: DataFrame) -> WordTable:
    """The most frequent words, at most TABLE_WORDS, by a limit on their count."""
    size = F.floor(8 * F.log2("n")).cast("int")
    sizes = counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
    total, least = 0, None
    for row in sizes:
        total += row["count"]
        if total > TABLE_WORDS:
            break
        least = row["size"]
    rows = counts.where(size >= (least if least is not None else 1 << 20)).select("word", "n").toArrow()
    hashes, n = rows.column("word").to_numpy().view(np.uint64), rows.column("n").to_numpy()
    order = np.argsort(hashes)
    hashes, n = hashes[order], n[order]
    own = np.full(len(n), -1, dtype=np.int32)
    top = np.lexsort((hashes, -n))[:OWN_SYMBOLS]
    own[top] = np.arange(len(top))
    if not len(n):
        return WordTable(np.array([END]), np.zeros(1, dtype=np.int64), own=np.full(1, -1, dtype=np.int32))
    return WordTable(hashes, n, own)


def _seams(symbols: np.ndarray, first: np.ndarray, length: np.ndarray, follows: np.ndarray, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How likely each state is before each stretch, and what follows it from each state on.

    follows: whether a stretch continues the one before it. Stretches are read side by side,
    each as a matrix from the states before it to those after it; these are then joined in
    the order of their text. So long texts are no longer than others for all but this last step.
    """
    before, after = np.tile(start, (len(first), 1)), np.ones((len(first), len(start)), dtype=start.dtype)
    joined = np.flatnonzero(follows | np.append(follows[1:], False))
    if not len(joined):
        return before, after
    order = joined[np.argsort(-length[joined], kind="stable")]
    passed = emit[symbols[first[order]]][:, :, None] * np.eye(len(start), dtype=start.dtype)
    for t in range(1, length[order[0]]):
        n = np.searchsorted(-length[order], -t, side="left")
        passed[:n] = (passed[:n] @ move) * emit[symbols[first[order[:n]] + t]][:, None, :]
        if t % 2 == 0:
            passed[:n] /= passed[:n].sum(axis=(1, 2), keepdims=True)
    through = dict(zip(order.tolist(), passed))
    for at in joined[follows[joined]]:
        state = before[at - 1] @ through[at - 1] @ move
        before[at] = state / state.sum()
    for at in joined[follows[joined]][::-1]:
        rest = move @ (through[at] @ after[at])
        after[at - 1] = rest / rest.sum()
    return before, after


def _forward_backward(symbols: np.ndarray, bounds: np.ndarray, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of whole texts."""
    cuts = np.unique(np.concatenate([bounds, *(np.arange(a, b, STRETCH) for a, b in zip(bounds, bounds[1:]) if b - a > STRETCH)]))
    follows = ~np.isin(cuts[:-1], bounds)
    before, after = _seams(symbols, cuts[:-1], np.diff(cuts), follows, start, move, emit)
    order = np.argsort(-np.diff(cuts), kind="stable")
    first, length = cuts[:-1][order], np.diff(cuts)[order]
    active = np.searchsorted(-length, -np.arange(length[0]), side="left")
    # A product with ones sums short rows faster than sum does.
    ones = np.ones_like(move)
    ahead, chances = [], []
    for t, n in enumerate(active):
        chances.append(emit[symbols[first[:n] + t]])
        now = chances[t] * (now[:n] @ move if t else before[order])
        now /= now @ ones
        ahead.append(now)
    moves, weight = np.zeros(move.shape), np.zeros((len(symbols), len(start)), dtype=move.dtype)
    back = after[order]

    def moved(ahead: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        earlier = seen @ move.T
        return earlier, (ahead / ((ahead * earlier) @ ones)).T @ seen

    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        chance = ahead[t] * back[:n]
        weight[first[:n] + t] = chance / (chance @ ones)
        seen = chances[t] * back[:n]
        if t:
            earlier, found = moved(ahead[t - 1][:n], seen)
            moves += found
            back[:n] = earlier / (earlier @ ones)
    if follows.any():
        # The moves from the last word of a stretch to the first of the next.
        place = np.argsort(order)
        later = np.flatnonzero(follows)
        last = np.array([ahead[length[k] - 1][k] for k in place[later - 1]])
        moves += moved(last, seen[place[later]])[1]
    emitted = np.stack([np.bincount(symbols, weight[:, k], SYMBOLS) for k in range(len(start))], axis=1)
    return weight[bounds[:-1]].sum(axis=0, dtype=np.float64), moves * move, emitted


def fit_markov(docs: DataFrame, counts: DataFrame, *, text: str = "text") -> MarkovModel:
    """Baum-Welch training on documents whose words count_words has counted.

    Every round reads all documents: tasks sum expected counts over their texts and Spark
    adds these up. The texts' symbols are written to the checkpoint folder first, so words
    are hashed once and not in every round, by length, so texts read side by side end
    together. Without documents all states are alike.
    """
    table = _word_table(counts)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    space = total["n"] + 0.5 * (total["v"] + 1)
    # A shared symbol has the words without their own, and room for one unknown word.
    mass = np.full(SYMBOLS, 0.5)
    for row in counts.groupBy("symbol").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        mass[row["symbol"]] += row["n"] + 0.5 * row["v"]
    mine = table.own >= 0
    if mine.any():
        named = counts.where(F.col("n") >= int(table.counts[mine].min())).select("word", "symbol", "n").toArrow()
        word, symbol, n = (named.column(c).to_numpy() for c in ("word", "symbol", "n"))
        at = np.searchsorted(table.hashes, word.view(np.uint64))
        own = table.own[at] >= 0
        np.subtract.at(mass, symbol[own], n[own] + 0.5)
        mass[table.own[at][own]] = n[own] + 0.5
    mass /= space

    random = np.random.default_rng(5)
    start = np.full(STATES, 1 / STATES)
    move = np.full((STATES, STATES), 0.05 / (STATES - 1)) + np.eye(STATES) * (0.95 - 0.05 / (STATES - 1))
    emit = mass[:, None] * random.gamma(4.0, 0.25, (SYMBOLS, STATES))
    emit /= emit.sum(axis=0)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                hashes, shared, bounds = _tokens(word_hashes(part, prefixes=(3,)))
                symbols = _look_up(table, hashes, shared)[1].astype("<u2")
                yield pa.record_batch([pa.array([symbols[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], ["symbols"])

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Chances are scaled at every step, so 32 bits are precise enough; sums have 64.
        now = [x.astype(np.float32) for x in (start, move, emit)]
        got = np.zeros((1 + STATES + SYMBOLS, STATES))
        for batch in batches:
            for part in slices(batch.column(0), CHUNK_BYTES):
                symbols = np.frombuffer(b"".join(part.to_pylist()), dtype="<u2")
                bounds = np.append(0, np.cumsum(pc.binary_length(part).to_numpy(), dtype=np.int64)) // 2
                begun, moved, emitted = _forward_backward(symbols, bounds, *now)
                got += np.vstack([begun[None, :], moved, emitted])
        at = np.flatnonzero(got)
        yield pa.record_batch([pa.array(at), pa.array(got.ravel()[at])], ["cell", "n"])

    read = docs.select(text).mapInArrow(numbered, "symbols binary").sortWithinPartitions(F.length("symbols")).checkpoint()
    for _ in range(ROUNDS):
        sums = read.mapInArrow(expected, "cell bigint, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        got = np.zeros((1 + STATES + SYMBOLS) * STATES)
        got[sums.column("cell").to_numpy()] = sums.column("n").to_numpy()
        got = got.reshape(-1, STATES)
        start = (got[0] + 0.1) / (got[0] + 0.1).sum()
        move = (got[1: 1 + STATES] + 0.1) / (got[1: 1 + STATES] + 0.1).sum(axis=1, keepdims=True)
        emit = got[1 + STATES:] + 20.0 * mass[:, None]
        emit = emit / emit.sum(axis=0)
    return MarkovModel(table, start, move, emit, mass, int(total["n"]), int(total["v"]))


def _log_likelihood(symbols: np.ndarray, bounds: np.ndarray, model: MarkovModel) -> np.ndarray:
    """Natural log-probability of each text's symbols by the scaled forward recursion."""
    result = np.zeros(len(bounds) - 1)
    long = np.diff(bounds) > STRETCH
    for at in np.flatnonzero(long):
        result[at] = _long_likelihood(symbols[bounds[at]: bounds[at + 1]], model)
    if long.all():
        return result
    start, length = bounds[:-1][~long], np.diff(bounds)[~long]
    order = np.argsort(-length, kind="stable")
    first, length = start[order], length[order]
    active = np.searchsorted(-length, -np.arange(length[0]), side="left")
    found = np.zeros(len(order))
    now = model.start * model.emit[symbols[first]]
    for t, n in enumerate(active):
        if t:
            now = (now[:n] @ model.move) * model.emit[symbols[first[:n] + t]]
        ends = n if t + 1 == len(active) else active[t + 1]
        if t % 16 == 15 or ends < n or t + 1 == len(active):
            size = now.sum(axis=1)
            found[:n] += np.log(size)
            now /= size[:, None]
    result[np.flatnonzero(~long)[order]] = found
    return result


def _long_likelihood(symbols: np.ndarray, model: MarkovModel) -> float:
    """The same for one long text, whose stretches are read side by side.

    Each stretch is a matrix from the states before it to those after it; their product in
    order is the recursion over the whole text. The last stretch is filled up with words that
    change nothing.
    """
    width = max(64, round(len(symbols) ** 0.5))
    rows = -(-len(symbols) // width)
    padded = np.append(symbols, np.zeros(rows * width - len(symbols), dtype=symbols.dtype)).reshape(rows, width)
    passed, total = np.tile(np.eye(len(model.start)), (rows, 1, 1)), np.zeros(rows)
    rest = len(symbols) - (rows - 1) * width
    for t in range(width):
        n = rows if t < rest else rows - 1
        passed[:n] = (passed[:n] @ model.move if t else passed[:n]) * model.emit[padded[:n, t]][:, None, :]
        if t % 16 == 15 or t + 1 == width:
            size = passed.sum(axis=(1, 2))
            total += np.log(size)
            passed /= size[:, None, None]
    now, result = model.start, float(total.sum())
    for k, through in enumerate(passed):
        now = (now @ model.move if k else now) @ through
        result += float(np.log(now.sum()))
        now = now / now.sum()
    return result


def score_markov(docs: DataFrame, counts: DataFrame, model: MarkovModel, *, text: str = "text") -> DataFrame:
    """Add n_tokens, n_known, base_score and score to documents.

    base_score is the log10 probability of the text from word frequencies alone (half an
    occurrence is added to every word and to one unknown word), score that of the model. An
    empty or null text is an end alone. Columns of these names that docs has are replaced.
    """
    names = ("n_tokens", "n_known", "base_score", "score")
    table, mass = model.table, np.log10(model.mass)

    @F.arrow_udf("struct<n_tokens:bigint,n_known:bigint,frequent:double,gain:double,rare:array<bigint>>")
    def scored(texts: pa.Array) -> pa.Array:
        out = []
        # More texts side by side take fewer steps.
        for part in slices(texts, 8 * CHUNK_BYTES):
            hashes, shared, bounds = _tokens(word_hashes(part, prefixes=(3,)))
            n, symbols = _look_up(table, hashes, shared)
            known = n > 0
            sums = lambda x: np.add.reduceat(x, bounds[:-1])
            gain = _log_likelihood(symbols, bounds, model) / np.log(10) - sums(mass[symbols])
            at = np.flatnonzero(~known)
            rare = pa.LargeListArray.from_arrays(np.searchsorted(at, bounds), hashes[at].view(np.int64)).cast(pa.list_(pa.int64()))
            out.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(bounds)), pa.array(sums(known.astype(np.int64))), pa.array(sums(np.where(known, np.log10(n + 0.5), 0.0))), pa.array(gain), rare],
                ["n_tokens", "n_known", "frequent", "gain", "rare"]))
        kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("frequent", pa.float64()), ("gain", pa.float64()), ("rare", pa.list_(pa.int64()))])
        return pa.concat_arrays(out) if out else pa.array([], kind)

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in names and c != text]
    rows = docs.withColumn("_scored", scored(F.col(text))).select(F.struct(*kept).alias("_row"), "_scored.*")
    rows = rows.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    each = rows.select("_at", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = each.groupBy("_at").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_sum"), F.count("n").alias("rare_known"))
    space = float(np.log10(model.words + 0.5 * (model.distinct + 1)))
    base = F.col("frequent") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * space
    return rows.join(rare, "_at", "left").select(
        "_row.*", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), base.alias("base_score"), (base + F.col("gain")).alias("score"))
