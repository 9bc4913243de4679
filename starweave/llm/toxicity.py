"""Toxicity of documents by multiple-instance learning.

Only whole documents are labelled, but a few sentences make a document toxic. Each sentence
gets a probability from a linear model over its words and word beginnings; a document is
toxic if any sentence is (noisy-or: one minus the product of the sentences' complements).
Sentences without evidence stay out of the product, so length alone makes no text toxic.
The model is trained through that product from document labels, so afterwards it can also
say which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.samples import sampled
from starweave.llm.words import NO_LETTER, Words, slices, word_hashes

#: Hashed features of the linear model.
BUCKETS = 1 << 20

#: Bytes of the word beginnings that are features besides the words.
PREFIXES = (4, 6)

#: Log-odds of a sentence before its evidence is added.
BIAS = -12.0

_SENTENCE_ENDS = np.zeros(256, dtype=bool)
_SENTENCE_ENDS[[0x0A, 0x21, 0x2E, 0x3F]] = True

RESULT = "struct<score:double,sentences:array<struct<start:bigint,text:string,score:double>>>"


@dataclass
class ToxicityModel:
    """Weights of the hashed features, in log-odds of a sentence."""

    weights: np.ndarray


def _features(words: Words) -> np.ndarray:
    """Feature numbers, a row for each kind of feature and a column for each word."""
    kinds = np.vstack([words.hashes[None, :], words.prefixes])
    salts = np.arange(len(kinds), dtype=np.uint64)[:, None]
    return ((kinds + salts) % np.uint64(BUCKETS)).astype(np.int32)


def _sentence_starts(words: Words) -> np.ndarray:
    """Numbers of the words that begin a sentence (a text's first word always does)."""
    ended = np.concatenate([[0], np.cumsum(_SENTENCE_ENDS[words.raw])])[words.starts]
    begins = np.ones(len(words.starts), dtype=bool)
    begins[1:] = ended[1:] != ended[:-1]
    begins[words.bounds[:-1][words.bounds[:-1] < len(begins)]] = True
    return np.flatnonzero(begins)


def _log_clean(z: np.ndarray) -> np.ndarray:
    """log(1 - sigmoid(z))"""
    return -np.logaddexp(0, z)


def _train(x: np.ndarray, sentence: np.ndarray, document: np.ndarray, toxic: np.ndarray, useful: np.ndarray, rounds: int, sparsity: float) -> np.ndarray:
    """Weights that make the noisy-or of each document's sentences fit its label.

    x: features of each word that has a useful one; sentence: its sentence; document: each
    sentence's document. Weights are never negative, as a word can only add to the evidence,
    so only useful features get a weight. Sentences without any add nothing to the product.
    """
    w, squares = np.zeros(BUCKETS), np.full(BUCKETS, 1e-10)
    balance = np.where(toxic, 0.5 / toxic.sum(), 0.5 / max(1, (~toxic).sum()))
    for step in range(rounds):
        # The bias sinks from an even start, so that early gradients reach every sentence.
        bias = max(BIAS, -4.0 - 0.25 * step)
        z = bias + np.bincount(sentence, w[x].sum(axis=1), len(document))
        clean = np.bincount(document, _log_clean(z), len(toxic))
        pull = np.where(toxic, np.exp(clean) / np.maximum(-np.expm1(clean), 1e-12), -1.0) * balance
        by_word = (pull[document] * np.exp(-np.logaddexp(0, -z)))[sentence]
        gradient = sum(np.bincount(x[:, k], by_word, BUCKETS) for k in range(x.shape[1]))
        squares += gradient ** 2
        pace = 1.0 / np.sqrt(squares)
        w = np.where(useful, np.maximum(w + pace * (gradient - sparsity), 0), 0)
    return w


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other documents hold each feature; feature -1 counts all with a word."""
    for batch in batches:
        at = 0
        for part in slices(batch.column("text")):
            toxic = batch.column("toxic").slice(at, len(part)).to_numpy().astype(bool)
            at += len(part)
            words = word_hashes(part, NO_LETTER, PREFIXES)
            size = np.diff(words.bounds)
            document = np.repeat(np.arange(len(part), dtype=np.int64), size)
            pairs = np.concatenate([np.unique(document * BUCKETS + kind) for kind in _features(words)])
            feature = np.append(pairs % BUCKETS, np.full(int((size > 0).sum()), -1))
            bad = np.append(toxic[pairs // BUCKETS], toxic[size > 0])
            found, place = np.unique(feature, return_inverse=True)
            counts = [np.bincount(place, side, len(found)).astype(np.int64) for side in (bad, ~bad)]
            yield pa.record_batch([pa.array(found), *map(pa.array, counts)], ["feature", "bad", "good"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, max_documents: int = 4096, rounds: int = 100, sparsity: float = 5e-5) -> ToxicityModel:
    """Train on documents(doc_id, text) with labels(doc_id, toxic 0 or 1).

    About max_documents documents of each class, chosen by a hash of their id, are used.
    Features are counted where the documents lie; useful are those that at least 3 toxic
    documents hold, and these 4 times as often as others. The training process only gets the
    words with such features, so long texts don't fill it. Rows with a null id, label or text
    are left out. Without any toxic example the model finds nothing toxic.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    rate = F.when(F.col("toxic") == 1, min(1.0, max_documents / max(1, sizes.get(1, 0)))).otherwise(min(1.0, max_documents / max(1, sizes.get(0, 0))))
    chosen = F.broadcast(labels.where(sampled("doc_id", rate)))
    examples = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text")

    counts = examples.mapInArrow(_counted, "feature bigint, bad bigint, good bigint").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).checkpoint()
    everything = counts.where("feature = -1").first()
    if everything is None or not everything["bad"]:
        return ToxicityModel(np.zeros(BUCKETS, dtype=np.float32))
    telling = counts.where("feature >= 0 and bad >= 3").where(F.col("bad") * everything["good"] >= 4 * (F.col("good") + 1) * everything["bad"])
    useful = np.zeros(BUCKETS, dtype=bool)
    useful[telling.select("feature").toArrow()["feature"].to_numpy()] = True

    @F.arrow_udf("struct<features:binary,sentences:binary,words:bigint>")
    def numbered(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in (part for texts in batches for part in slices(texts)):
            features, sentences = [], []
            words = word_hashes(part, NO_LETTER, PREFIXES)
            number = np.ascontiguousarray(_features(words).T)
            sentence = np.searchsorted(_sentence_starts(words), np.arange(len(number)), side="right").astype(np.int32)
            some = np.flatnonzero(useful[number].any(axis=1))
            limits = np.searchsorted(some, words.bounds)
            for a, b in zip(limits, limits[1:]):
                features.append(number[some[a:b]].tobytes())
                sentences.append(sentence[some[a:b]].tobytes())
            kinds = [pa.array(features, pa.binary()), pa.array(sentences, pa.binary()), pa.array(np.diff(words.bounds), pa.int64())]
            yield pa.StructArray.from_arrays(kinds, ["features", "sentences", "words"])

    rows = examples.select("toxic", numbered("text").alias("x")).select("toxic", "x.*").where("words > 0").select("toxic", "features", "sentences").toArrow()
    joined = lambda name: np.frombuffer(b"".join(rows.column(name).to_pylist()), np.int32)
    x, own = joined("features").reshape(-1, 1 + len(PREFIXES)), joined("sentences")
    held = np.array([len(s) // 4 for s in rows.column("sentences").to_pylist()])
    # Sentences are numbered anew over all documents, those without a useful feature left out.
    pairs, sentence = np.unique(np.repeat(np.arange(len(held)), held) * (1 << 32) + own, return_inverse=True)
    return ToxicityModel(_train(x, sentence, pairs >> 32, rows.column("toxic").to_numpy().astype(bool), useful, rounds, sparsity).astype(np.float32))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text") -> DataFrame:
    """Add `score` (0 to 1) and `sentences`, the offending ones, to documents.

    sentences holds start (code points before the sentence's first word), text and score of
    every sentence that is more likely toxic than not. A null or empty text, or one without
    letters, scores 0. Columns of these names that docs has already are replaced.
    """
    weights = model.weights

    @F.arrow_udf(RESULT)
    def judged(texts: pa.Array) -> pa.Array:
        scores: list[np.ndarray] = [np.empty(0)]
        found: list[list[dict]] = []
        for part in slices(texts):
            words = word_hashes(part, NO_LETTER, PREFIXES)
            starts = _sentence_starts(words)
            documents = len(part)
            own: list[list[dict]] = [[] for _ in range(documents)]
            total = np.zeros(documents)
            if len(starts):
                evidence = np.add.reduceat(weights[_features(words)].sum(axis=0, dtype=np.float64), starts)
                z = BIAS + evidence
                at = np.searchsorted(words.bounds, starts, side="right") - 1
                total = np.bincount(at, np.where(evidence > 0, _log_clean(z), 0.0), documents)
                for s in np.flatnonzero(z >= 0):
                    a = words.starts[starts[s]]
                    stop = words.offsets[at[s] + 1]
                    b = min(stop, words.starts[starts[s + 1]]) if s + 1 < len(starts) else stop
                    before = words.raw[words.offsets[at[s]]: a]
                    own[at[s]].append({"start": int(np.count_nonzero((before & 0xC0) != 0x80)), "text": words.raw[a:b].tobytes().decode().strip(), "score": float(np.exp(-np.logaddexp(0, -z[s])))})
            scores.append(0.0 - np.expm1(total))
            found += own
        kind = pa.list_(pa.struct([("start", pa.int64()), ("text", pa.string()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(found, kind)], ["score", "sentences"])

    kept = [c for c in docs.columns if c.lower() not in ("score", "sentences")]
    scored = docs.withColumn("_judged", judged(F.col(text)))
    return scored.select(*(F.col(f"`{c}`") for c in kept), "_judged.score", "_judged.sentences")
