"""Language identification with error-correcting output codes over letter n-grams.

Every known language gets a codeword of +1 and -1. For each position of the code a binary
classifier weighs byte trigrams for one half of the languages against the other. A text
gets the language whose codeword loses least against all classifiers' margins, so a few
wrong classifiers do not change the answer, and a close second is reported as ambiguity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.samples import sampled
from starweave.llm.words import NO_LETTER, slices, text_bytes

#: Hashed trigrams; the last one stands for trigrams without letters.
GRAMS = (1 << 16) + 1

UNKNOWN = "und"

_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32
_FOLDED[NO_LETTER] = 32


@dataclass
class LanguageModel:
    """languages[i] has codeword code[i]; weights: log-odds of each trigram for each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Trigram number at every byte, and the offsets of the texts; none spans two texts."""
    raw, offsets = text_bytes(texts)
    b = np.full(len(raw) + 2, 32, dtype=np.uint32)
    b[:-2] = _FOLDED[raw]
    joined = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    gram = ((joined * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int32)
    gram[joined == 0x202020] = GRAMS - 1
    ends = offsets[1:][np.diff(offsets) > 0]
    gram[ends - 1] = GRAMS - 1
    gram[np.maximum(ends - 2, 0)] = GRAMS - 1
    return gram, offsets


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language, far apart from every other row.

    Up to 7 languages get every way to halve them; more get the best of 50 random codes of
    15 log2(n) bits.
    """
    if languages < 2:
        return np.ones((languages, 1), dtype=np.int8)
    if languages <= 7:
        splits = np.arange(1, 1 << (languages - 1))
        return np.where((splits[None, :] >> np.arange(languages)[:, None]) & 1, 1, -1).astype(np.int8)
    random = np.random.default_rng(7)
    tries = [random.choice(np.array([-1, 1], dtype=np.int8), (languages, 15 * int(np.ceil(np.log2(languages))))) for _ in range(50)]
    return min(tries, key=lambda c: int((c.astype(np.int32) @ c.T.astype(np.int32) - 2 * c.shape[1] * np.eye(languages, dtype=np.int32)).max()))


def fit_language(docs: DataFrame, *, max_documents: int = 2000) -> LanguageModel:
    """Learn the languages in documents(doc_id, text, lang).

    About max_documents documents of each language, chosen by a hash of their id, are used,
    which bounds the groups that are counted. Rows with a null id, text or language are left
    out; without any row the model knows no language.
    """
    docs = docs.where("doc_id is not null and text is not null and lang is not null")
    sizes = docs.groupBy("lang").count()
    rated = docs.select("doc_id", "text", "lang").join(F.broadcast(sizes), "lang")
    chosen = rated.where(sampled("doc_id", F.least(F.lit(1.0), max_documents / F.col("count"))))

    def count(table: pa.Table) -> pa.Table:
        total = np.zeros(GRAMS, dtype=np.int64)
        for chunk in table.column("text").chunks:
            for part in slices(chunk):
                total += np.bincount(_trigrams(part)[0], minlength=GRAMS)
        return pa.table({"lang": [table.column("lang")[0].as_py()], "counts": [total.tobytes()]})

    rows = chosen.select("lang", "text").groupBy("lang").applyInArrow(count, "lang string, counts binary").orderBy("lang").collect()
    code = codewords(len(rows))
    if not rows:
        return LanguageModel([], code, np.zeros((GRAMS, 1), dtype=np.float32))
    counts = np.array([np.frombuffer(r["counts"], dtype=np.int64) for r in rows], dtype=np.float64)
    counts[:, -1] = 0
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    weights = np.zeros((GRAMS, code.shape[1]), dtype=np.float32)
    for k, bit in enumerate(code.T):
        if (bit == 1).any() and (bit == -1).any():
            weights[:, k] = np.log(shares[bit == 1].mean(axis=0) / shares[bit == -1].mean(axis=0))
    weights[-1] = 0
    return LanguageModel([r["lang"] for r in rows], code, weights)


def identify_language(docs: DataFrame, model: LanguageModel, *, text: str = "text", least_lead: float = 0.2) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1) and `ambiguous` to documents.

    lang_pred is 'und' with score 0 where the text is null, has no letter, or no language is
    known. ambiguous marks texts whose best language leads the second by less than
    least_lead of the score. Columns of these names that docs has already are replaced.
    """
    languages, code, weights = np.array([*model.languages, UNKNOWN]), model.code.astype(np.float64), model.weights

    @F.arrow_udf("struct<lang_pred:string,score:double,ambiguous:boolean>")
    def judged(texts: pa.Array) -> pa.Array:
        best, score, close = [], [], []
        for part in slices(texts):
            gram, offsets = _trigrams(part)
            known = pc.fill_null(pc.match_substring_regex(part, r"\p{L}"), False).to_numpy(zero_copy_only=False) & (len(code) > 0)
            sums = np.zeros((len(part), weights.shape[1]))
            full = np.flatnonzero(np.diff(offsets))
            if len(full):
                for k in range(weights.shape[1]):
                    sums[full, k] = np.add.reduceat(weights[:, k][gram], offsets[:-1][full], dtype=np.float64)
            margins = sums / np.sqrt(np.maximum(1, np.diff(offsets)))[:, None]
            if len(code):
                fit = -np.logaddexp(0, -margins[:, None, :] * code[None, :, :]).sum(axis=2)
                share = np.exp(fit - fit.max(axis=1, keepdims=True))
                share /= share.sum(axis=1, keepdims=True)
            else:
                share = np.zeros((len(part), 1))
            order = np.sort(share, axis=1)
            lead = order[:, -1] - (order[:, -2] if share.shape[1] > 1 else 0)
            best.append(np.where(known, share.argmax(axis=1), len(languages) - 1))
            score.append(np.where(known, order[:, -1], 0.0))
            close.append(known & (lead < least_lead))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, dtype=kind)
        return pa.StructArray.from_arrays([pa.array(languages[join(best, int)], pa.string()), pa.array(join(score, float)), pa.array(join(close, bool))], ["lang_pred", "score", "ambiguous"])

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "ambiguous")]
    return docs.withColumn("_judged", judged(F.col(text))).select(*(F.col(f"`{c}`") for c in kept), "_judged.*")
