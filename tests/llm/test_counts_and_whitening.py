"""Token counts, source comparison and whitening against plain versions, on made-up rows."""

import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from starweave.llm import divergence
from starweave.llm.divergence import audit_sources, count_terms
from starweave.llm.token_counts import count_tokens
from starweave.llm.whitening import Spectrum, whiten

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


@pytest.mark.parametrize("broadcast", [1 << 23, 1 << 9])
def test_token_counts_equal_the_library(spark, broadcast):
    """With a small table of frequent pre-tokens most are joined; the counts stay the same."""
    from tokenizers import Tokenizer

    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    letters = [*"ab'st  \n\t.,12é漢 🙂-", "<|endoftext|>", "'s", " the", "\n\n", " antidisestablishment"]
    pick = random.Random(3)
    texts = [None, "", " ", "x" * 5000, "a " * 3000] + ["".join(pick.choice(letters) for _ in range(pick.randrange(40))) for _ in range(400)]
    rows = [(k // 2, text, "other") for k, text in enumerate(texts)] + [(None, "a b", "null id")]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), definition, broadcast=broadcast).collect()
    library = Tokenizer.from_str(definition)
    want = Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows)
    assert Counter(map(tuple, found)) == want
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), definition).count() == 0


def test_packed_terms_are_counted_like_words():
    """Terms of every length around the limits of one and two packed words."""
    pick = random.Random(5)
    words = ["ab" * n + "é" * m for n in range(12) for m in range(4)] + ["Ab", "x" * 300, "漢" * 40]
    texts = [" ".join(pick.choices(words, k=60)) for _ in range(30)] + ["", "a", "b", "1,2"]
    group = np.array([k % 3 for k in range(len(texts))])
    got = {(r["group"], r["term"]): (r["n"], r["docs"]) for r in count_terms(pa.array(texts), group).to_pylist()}
    n, docs = Counter(), Counter()
    for g, text in zip(group, texts):
        n.update((g, t) for t in terms(text))
        docs.update({(g, t) for t in terms(text)})
    assert got == {k: (n[k], docs[k]) for k in n}


def compared_plainly(rows, min_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        counts[lang or "", source or ""].update(terms(text))
        docs[lang or ""].update(set(terms(text)))
    out = []
    for lang, held in docs.items():
        kept = [t for t, n in held.items() if n >= min_docs]
        own = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(c):
            return {t: 1 + 10 ** 9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}

        all_shares, share = shares(sum(own.values(), Counter())), {s: shares(c) for s, c in own.items()}
        for s in own:
            pairs = sorted((-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode()) for o in own if o != s)
            told = sorted((all_shares[t] - share[s][t], t.encode()) for t in kept if own[s][t] and share[s][t] > all_shares[t])[:top]
            out += [(lang, s, part, item.decode(), -v, k + 1) for part, found in (("pair", pairs), ("term", told)) for k, (v, item) in enumerate(found)]
    return Counter(out)


def test_sources_compared_like_plainly(spark, monkeypatch):
    pick = random.Random(7)
    words = ["the", "The", "é", "a" * 20, *(f"w{chr(97 + k)}" for k in range(20)), "internationally"]
    rows = [(pick.choice(["en", "de", None]), pick.choice(["s1", "s1", "s2", "ß", None]), " ".join(pick.choices(words, k=pick.randrange(9)))) for _ in range(500)]
    rows += [("en", "no terms", "1 2"), ("fr", "rare", "seul"), ("fr", "rarer", None), ("en", "long", "the end " * 3000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, rank int")
    want = compared_plainly(rows, 10, 5)
    assert Counter(map(tuple, audit_sources(docs, min_docs=10, top=5).collect())) == want
    # The same with terms dealt over many comparing tasks, and with texts cut into pieces.
    monkeypatch.setattr(divergence, "CELLS", 30)
    assert Counter(map(tuple, audit_sources(docs, min_docs=10, top=5).collect())) == want
    monkeypatch.setattr(divergence, "CHUNK", 100)
    pieces = list(divergence._counted([pa.record_batch([pa.array(c, pa.string()) for c in zip(*[(a or "", b or "", t or "") for a, b, t in rows])], ["lang", "source", "text"])]))
    total = Counter()
    for r in pa.Table.from_batches(pieces).to_pylist():
        total[r["lang"], r["term"]] += r["docs"]
    assert total == Counter((lang or "", t) for lang, _, text in rows for t in set(terms(text)))
    assert audit_sources(docs.where("false")).count() == 0


def test_spectra_grow_and_merge_exactly():
    rng = np.random.default_rng(1)
    for width, n in ((1, 9), (6, 4), (12, 300)):
        rows = rng.integers(-30, 30, (n, width)) + 10 ** 6
        rows[n // 2: n // 2 + 3] = rows[0]
        rows[:, 0] = 10 ** 6 + 1
        one, other = Spectrum.empty(width), Spectrum.empty(width)
        for k, x in enumerate(rows):
            (one if k % 3 else other).add(x)
        one.merge(other)
        apart = rows - rows.mean(axis=0)
        assert np.allclose(one.vectors * one.values @ one.vectors.T, apart.T @ apart, atol=1e-6)
        assert np.allclose(one.vectors.T @ one.vectors, np.eye(width), atol=1e-12) and (one.sums == rows.sum(axis=0)).all()


def test_whitened_vectors_have_the_components_of_the_covariance(spark):
    rng = np.random.default_rng(2)
    made = rng.normal(size=(700, 8)) * np.arange(1, 9) + rng.normal(size=(700, 1)) * 3
    rows = [(k, v.tolist(), k) for k, v in enumerate(made)]
    odd = [(900, None, 0), (901, [1.0, None] * 4, 0), (902, [float("nan")] * 8, 0), (903, [float("inf")] * 8, 0), (904, [], 0)]
    kind = "vec_id long, embedding array<double>, component int"
    found = whiten(spark.createDataFrame(rows + odd, kind).repartition(40), components=5).orderBy("vec_id", "component").toPandas()
    x = np.floor(64 * made).astype(np.int64) + 10 ** 6
    apart = len(x) * x - x.sum(axis=0)
    values, vectors = np.linalg.eigh((apart / len(x)).T @ (apart / len(x)) / len(x))
    want = apart / len(x) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = found.whitened.to_numpy().reshape(-1, 5)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert (found.deviation.to_numpy().reshape(-1, 5) == (apart * apart).sum(axis=1)[:, None]).all()
    assert np.allclose(found.explained[:5], values[::-1][:5] / values.sum()) and found.identity_error.max() < 1e-9
    assert set(found.n) == {700} and list(found.component[:5]) == [1, 2, 3, 4, 5]


def test_whitening_of_few_or_no_vectors(spark):
    """Components without variance are 0; shorter vectors are filled up with zeros."""
    kind = "vec_id long, embedding array<float>"
    found = whiten(spark.createDataFrame([(1, [1.0, 0.0, 0.0]), (2, [2.0]), (2, [2.0])], kind)).orderBy("vec_id", "component").collect()
    assert Counter((r["vec_id"], r["component"]) for r in found) == Counter({(i, c): i for i in (1, 2) for c in (1, 2, 3)}) and found[0]["identity_error"] < 1e-9
    assert all(abs(r["whitened"]) < 1e-12 for r in found if r["component"] > 1) and abs(abs(found[0]["whitened"]) - 2 ** 0.5) < 1e-12
    assert whiten(spark.createDataFrame([(1, None)], kind)).count() == 0
